"""Log-structured stores: writes, replays, merging, and components kept from day to day."""

import random

from pyspark.sql import functions as F

from adlens.operators.graph import connected_components
from adlens.plans import identity
from adlens.sinks.components import ComponentStore
from adlens.sinks.deltas import DeltaStore
from adlens.workspace import new_run_folder
from tests.conftest import sf_dir


def _rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_writes_show_once_committed_and_only_once(spark):
    store = DeltaStore(spark, new_run_folder(spark, "test_deltas"))
    assert _rows(store.read("a", "x long")) == []
    for key in ("k0", "k1", "k0"):
        if write := store.begin(key):
            assert _rows(write.add("a", spark.range(2).select(F.col("id").alias("x")))) == [(0,), (1,)]
            write.commit()
    store.begin("k2").add("a", spark.range(9).select(F.col("id").alias("x")))  # stopped before its commit
    assert _rows(store.read("a", "x long")) == [(0, 0), (0, 1), (1, 0), (1, 1)]
    store.compact_if_due("a", spark.range(1).select(F.lit(7).cast("long").alias("x")), after=2)
    assert len(store.live_folders("a")) == 2
    store.compact_if_due("a", spark.range(1).select(F.lit(7).cast("long").alias("x")), after=1)
    assert _rows(store.read("a", "x long")) == [(7, 2)] and store.begin("k1") is None


def test_components_by_day_equal_a_full_rebuild(spark):
    rng = random.Random(5)
    store = ComponentStore(spark, new_run_folder(spark, "test_components"))
    edges, before = [], {}
    for day in ("d1", "d2", "d3", "d4"):
        new = [(f"v{rng.randrange(60):02d}", f"v{rng.randrange(60):02d}") for _ in range(14)]
        edges += new
        store.add_day(day, spark.createDataFrame(new, "src string, dst string"))
        store.add_day(day, spark.createDataFrame([("v00", "v59")], "src string, dst string"))  # a day counts once
        now = dict(_rows(store.labels()))
        assert now == dict(_rows(connected_components(spark.createDataFrame(edges, "src string, dst string"))))
        want = {(day, before[i], now[i]) for i in before if before[i] != now[i]}
        assert set(_rows(store.merges().filter(F.col("day") == day))) == want
        before = now
    assert store.merges().count() > 3


def test_following_merges_leads_to_todays_components(spark):
    d = sf_dir("0.001")
    root = new_run_folder(spark, "test_merges")
    merges = identity.identity_merges_by_day(spark, d, root)
    rows = _rows(merges)
    assert rows and all(new < old for _, old, new in rows) and len({r[:2] for r in rows}) == len(rows)
    assert _rows(ComponentStore(spark, f"{root}/components").labels()) == _rows(identity.identity_components(spark, d))
    assert _rows(identity.identity_merges_by_day(spark, d, root)) == rows


def test_the_profile_store_is_read_in_one_scan(spark):
    from adlens.sinks.stores import DailyProfileStore

    store = DailyProfileStore(spark, new_run_folder(spark, "test_one_scan"))
    for day in ("d1", "d2", "d3", "d2"):
        # Profiles made up for the test.
        store.upsert(spark.createDataFrame([("u", f"t{day},1"), (day, "x,1")], "user_id string, tags string"), day)
    got = store.current()
    assert _rows(got) == sorted([("u", d, f"t{d},1") for d in ("d1", "d2", "d3")] + [(d, d, "x,1") for d in ("d1", "d2", "d3")])
    plan = store.current()._jdf.queryExecution().executedPlan().toString()
    assert plan.count("FileScan parquet") == 1
