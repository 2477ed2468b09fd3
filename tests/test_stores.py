"""Versioned lookups and the per-day profile store: upserts and reruns."""

from adlens.plans import geo, lookups, profiles
from adlens.sinks.stores import DailyProfileStore, VersionedTable
from adlens.workspace import new_run_folder
from tests.conftest import sf_dir


def _rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_publish_app_dictionary_is_idempotent(spark):
    d = sf_dir("0.001")
    root = new_run_folder(spark, "test_lookup")
    first = _rows(lookups.publish_app_dictionary(spark, d, store_root=root))
    second = _rows(lookups.publish_app_dictionary(spark, d, store_root=root))
    assert first == second
    assert len({r[0] for r in first}) == len(first)


def test_refresh_geo_cache_is_idempotent(spark):
    d = sf_dir("0.001")
    root = new_run_folder(spark, "test_cache")
    assert _rows(geo.refresh_geo_cache(spark, d, store_root=root)) == _rows(geo.refresh_geo_cache(spark, d, store_root=root))


def test_daily_store_upsert_keeps_other_users_and_days(spark):
    # Stored profiles made up for the test.
    seed = spark.createDataFrame(
        [("u1", "d1", "a,1"), ("u2", "d1", "b,2"), ("u1", "d0", "c,3")], "user_id string, day string, tags string"
    )
    store = DailyProfileStore(spark, new_run_folder(spark, "test_store"), seed=seed)
    weights = spark.createDataFrame([("u1", "x", 2), ("u1", "a", 1), ("u3", "y", 1)], "user_id string, tag string, weight long")
    once = _rows(profiles.upsert_daily_profiles(store, weights, "d1"))
    assert once == [("u1", "d0", "c,3"), ("u1", "d1", "a,1,x,2"), ("u2", "d1", "b,2"), ("u3", "d1", "y,1")]
    assert _rows(profiles.upsert_daily_profiles(store, weights, "d1")) == once


def test_daily_store_starts_empty_without_seed(spark):
    store = DailyProfileStore(spark, new_run_folder(spark, "test_store_empty"))
    weights = spark.createDataFrame([("u1", "x", 2)], "user_id string, tag string, weight long")
    assert _rows(profiles.upsert_daily_profiles(store, weights, "d1")) == [("u1", "d1", "x,2")]


def test_versioned_table_reads_latest_commit(spark):
    t = VersionedTable(spark, new_run_folder(spark, "test_versions"))
    assert not t.exists()
    t.commit(spark.createDataFrame([(1,)], "a int"))
    t.commit(spark.createDataFrame([(2,)], "a int"))
    assert _rows(t.current()) == [(2,)]


def test_store_adopts_existing_files_in_place(spark):
    # Stored profiles made up for the test.
    folder = new_run_folder(spark, "test_store_adopt")
    spark.createDataFrame(
        [("u1", "d1", "a,1"), ("u2", "d1", "b,2"), ("u1", "d0", "c,3")], "user_id string, day string, tags string"
    ).write.parquet(f"{folder}/existing")
    store = DailyProfileStore(spark, f"{folder}/store", seed_path=f"{folder}/existing")
    weights = spark.createDataFrame([("u1", "x", 2)], "user_id string, tag string, weight long")
    got = _rows(profiles.upsert_daily_profiles(store, weights, "d1"))
    assert got == [("u1", "d0", "c,3"), ("u1", "d1", "x,2"), ("u2", "d1", "b,2")]
    paths = {r["path"] for r in store.manifest.current().collect()}
    assert f"{folder}/existing" in paths


def test_daily_profiles_job_rerun_gives_the_same_store(spark):
    d = sf_dir("0.001")
    root = new_run_folder(spark, "test_store_job")
    first = _rows(profiles.daily_profiles_store(spark, d, store_root=root))
    second = _rows(profiles.daily_profiles_store(spark, d, store_root=root))
    assert first == second
    assert len({(r[0], r[1]) for r in first}) == len(first)


def test_the_last_commit_is_current_whatever_the_clock_says(spark):
    table = VersionedTable(spark, new_run_folder(spark, "counter"))
    for n in range(1, 12):
        table.commit(spark.range(n))
    assert table.current().count() == 11
    assert table.current_version().startswith("000000000011-")


def test_two_days_and_a_published_cache_share_one_store(spark):
    d = sf_dir("0.001")
    root = new_run_folder(spark, "test_shared_store")
    refreshed = geo.refresh_geo_cache(spark, d, store_root=root)
    assert _rows(profiles.profile_lookups(spark, d, store_root=root)[2].select("geohash")) == _rows(refreshed.select("geohash"))
    given = {r["day"] for r in spark.read.parquet(f"{d}/profile_store.parquet").select("day").distinct().collect()}
    for day in ("2031-01-01", "2031-01-02"):
        stored = profiles.daily_profiles_store(spark, d, day=day, store_root=root)
    sizes = {r["day"]: r["count"] for r in stored.groupBy("day").count().collect()}
    assert set(sizes) == given | {"2031-01-01", "2031-01-02"}
    assert sizes["2031-01-01"] == sizes["2031-01-02"] > 0
