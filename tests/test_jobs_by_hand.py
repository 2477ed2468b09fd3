"""Jobs on small tables built by hand, and sums that must agree between jobs."""

from pyspark.sql import functions as F

from adlens.plans import geo, identity, ingest, profiles, reports
from adlens.workspace import new_run_folder
from tests.conftest import sf_dir
from tests.helpers import log_rows


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=str)


def _folder(spark, **tables):
    folder = new_run_folder(spark, "test_tables")
    for name, table in tables.items():
        table.write.parquet(f"{folder}/{name}.parquet")
    return folder


def test_stored_profiles_are_read_back_with_commas_in_tags(spark):
    # Stored profiles made up for the test.
    store = spark.createDataFrame(
        [
            ("u", "d1", "a,1,b,c,2,5,7, a,3"),
            ("u", "d2", "a,4,a,1,left over"),
            ("v", "d1", ",6,1234567890123456789,8"),
            ("w", "d1", ""), ("x", "d1", None), ("y", "d1", "," * 50_000 + "z,1"),
        ],
        "user_id string, day string, tags string",
    )
    got = _rows(profiles.profile_history(store).filter("user_id <> 'y'"))
    assert got == sorted(
        [
            ("u", "a", 6, 2, "d1", "d2"), ("u", "b,c", 2, 1, "d1", "d1"), ("u", "5", 7, 1, "d1", "d1"), ("u", " a", 3, 1, "d1", "d1"),
            ("v", "", 6, 1, "d1", "d1"), ("v", "1234567890123456789", 8, 1, "d1", "d1"),
        ],
        key=str,
    )
    assert [len(r["tag"]) for r in profiles.profile_history(store).filter("user_id = 'y'").collect()] == [50_001]


def test_session_steps(spark):
    log = log_rows(spark, [
        {"sessionid": "s", "requestmode": 1, "requestdate": "2"}, {"sessionid": "s", "requestmode": 1, "requestdate": "1"},
        {"sessionid": "s", "requestmode": 2, "iseffective": 1, "requestdate": "3"},
        {"sessionid": "s", "requestmode": 3, "iseffective": 0, "requestdate": "4"},
        {"sessionid": "", "requestmode": 3, "iseffective": 1, "requestdate": "5"}, {"sessionid": "other"},
    ])
    got = _rows(reports.session_journeys(spark, _folder(spark, adlog=log)))
    assert got == sorted([("s", "1", "3", None), ("", None, None, "5"), ("other", None, None, None)], key=str)


def test_landing_files_are_judged_and_dropped_lines_kept(spark):
    good = ["x"] + ["1"] * 84
    bad = list(good)
    bad[1] = "1x"  # the second field is an int
    lines = [(",".join(good) + "\r", "a"), (",".join(bad), "a"), (",".join(good + ["more"]), "a"), ("short", "a"), ("", "b"), (None, "b")]
    folder = _folder(spark, adlog_raw=spark.createDataFrame(lines, "value string, source_file string"))
    assert _rows(ingest.landing_file_report(spark, folder)) == [("a", 4, 3, 1, 1, 1), ("b", 2, 0, 2, 0, 0)]


def test_text_files_become_a_typed_log(spark):
    d, folder = sf_dir("0.001"), new_run_folder(spark, "test_text_ingest")
    lines = spark.read.parquet(f"{d}/adlog_raw.parquet").select("value").filter("value not like '%\\n%' and value not like '%\\r%'")
    lines.write.text(f"{folder}/lines")
    got = ingest.ingest_text_files(spark, f"{folder}/lines", f"{folder}/log")
    assert got.exceptAll(ingest.ingest_log(lines)).isEmpty() and got.count() == ingest.ingest_log(lines).count() > 0


def test_region_lines_write_counts_as_doubles(spark):
    row = {"provincename": "P,1", "cityname": None, "requestmode": 1, "processnode": 3}
    got = reports.region_funnel_text(spark, _folder(spark, adlog=log_rows(spark, [row, row])))
    assert _rows(got) == [("P,1", None, "P,1,null,2.0,2.0,2.0,0.0,0.0,0.0,0.0,0.0,0.0")]


def test_tag_weights_agree_between_jobs(spark):
    d = sf_dir("0.001")
    weights = profiles.user_tag_weights(spark, d)
    by_day = profiles.user_tag_weights_by_day(spark, d).groupBy("user_id", "tag").agg(F.sum("weight"))
    assert _rows(by_day) == _rows(weights)
    audiences = profiles.tag_audiences(spark, d)
    assert _rows(audiences.select("tag", "users", "weight")) == _rows(weights.groupBy("tag").agg(F.count("user_id"), F.sum("weight")))
    assert audiences.filter("persons > users or persons < 1").isEmpty()


def test_component_sizes(spark):
    # Device ids made up for the test.
    log = log_rows(spark, [{"imei": "a", "mac": "m"}, {"imei": "b", "mac": "m"}, {"imei": "b"}, {"mac": "z"}, {}])
    assert _rows(identity.identity_component_sizes(spark, _folder(spark, adlog=log))) == [("IM:a", 3, 2, 3), ("MAC:z", 1, 1, 1)]


def test_store_of_all_days_is_the_same_after_a_rerun(spark):
    d, root = sf_dir("0.001"), new_run_folder(spark, "test_all_days")
    first = _rows(profiles.profile_store_all_days(spark, d, root))
    assert _rows(profiles.profile_store_all_days(spark, d, root)) == first
    assert len({r[:2] for r in first}) == len(first)


def test_new_replies_answer_open_cells(spark):
    d, root = sf_dir("0.001"), new_run_folder(spark, "test_new_cells")
    cells = geo.resolve_new_geo_cells(spark, d, root).collect()
    log = spark.read.parquet(f"{d}/adlog.parquet")
    refreshed = geo.versioned_lookup(spark, d, "geo_cache", root).current()
    still_open = {r["geohash"] for r in geo.geo.unresolved_geo_cells(log, refreshed).collect()}
    assert {r["geohash"] for r in cells if r["state"] in ("empty", "open")} == still_open
    assert {r["state"] for r in cells} >= {"cached", "resolved"}
    again = {r["geohash"]: r["areas"] for r in geo.resolve_new_geo_cells(spark, d, root).collect()}
    assert again == {r["geohash"]: r["areas"] for r in cells}
