"""Geohash cells, geocoder replies and the area cache."""

from pyspark.sql import functions as F

from adlens.functions.geohash import with_geohash
from adlens.operators.geo import (
    merge_geo_cache,
    poi_area_counts,
    poi_type_counts,
    refresh_geo_cache,
    reply_area_lists,
    valid_replies,
)

# Replies made up for the test, in the shapes the geocoder sends.
REPLIES = [
    '{"status":"1","regeocode":{"addressComponent":{"businessAreas":[[]]},"pois":[{"type":"a;b","businessarea":[]}]}}',
    '{"status":1,"regeocode":{"addressComponent":{"businessAreas":[{"name":"A"},[],{"name":"B"}]},"pois":[{"type":"a","businessarea":"Z"}]}}',
    '{"status":"0"}',
    '{"status":"1","regeocode":[]}',
    "oops",
    '{"status":"1","regeocode":{"pois":[{"type":""},{"businessarea":""}]}',
    "<html>error</html>",
    '{"status":"1","regeocode":{}} {"status":"1","regeocode":{}}',
    '{"status":"1","regeocode":{}} junk}',
    '{"status":"1","regeocode":{}}, {}',
    '[{"status":"1","regeocode":{}}]',
    "",
]


def _replies(spark):
    rows = [(i, "wx4ew8q6", "116.3,39.9", f"2026-12-{8 + i % 3:02d} 00:00:00", body) for i, body in enumerate(REPLIES)]
    df = spark.createDataFrame(rows, "response_id long, geohash string, location string, ts string, body string")
    return df.withColumn("fetched_at", F.col("ts").cast("timestamp_ntz")).drop("ts")


def test_cells(spark):
    pts = spark.createDataFrame([(116.31003, 39.991957), (73.0, 3.0), (135.0, 54.0), (180.0, 90.0)], "lon double, lat double")
    got = [r["geohash"] for r in with_geohash(pts, "lon", "lat").collect()]
    assert got == ["wx4ew8q6", "t8ecj4hu", "z1850n2h", "zzzzzzzz"]


def test_reply_parsing(spark):
    replies = _replies(spark)
    assert sorted(r["response_id"] for r in valid_replies(replies).collect()) == [0, 1]
    areas = {r["response_id"]: r["areas"] for r in reply_area_lists(replies).collect()}
    assert areas == {0: [], 1: ["A", "B"]}
    types = {r["poi_type"]: r["ct"] for r in poi_type_counts(replies).collect()}
    assert types == {"a": 2, "b": 1}
    assert {r["businessarea"]: r["ct"] for r in poi_area_counts(replies).collect()} == {"Z": 1}


def test_cache_refresh_never_replaces_non_blank(spark):
    cache = spark.createDataFrame([("c1", "Old"), ("c2", ""), ("c3", " ")], "geohash string, areas string")
    fresh = spark.createDataFrame([("c1", "New"), ("c2", "X,Y"), ("c4", "")], "geohash string, areas string")
    got = {r["geohash"]: r["areas"] for r in merge_geo_cache(cache, fresh).collect()}
    assert got == {"c1": "Old", "c2": "X,Y", "c3": " ", "c4": ""}


def test_latest_reply_wins(spark):
    base = _replies(spark).filter("response_id = 1")
    older = base.withColumn("response_id", F.lit(9)).withColumn("fetched_at", F.col("fetched_at") - F.expr("INTERVAL 1 DAY"))
    older = older.withColumn("body", F.lit('{"status":1,"regeocode":{"addressComponent":{"businessAreas":[{"name":"Q"}]}}}'))
    cache = spark.createDataFrame([], "geohash string, areas string")
    got = refresh_geo_cache(cache, base.unionByName(older)).collect()
    assert [(r["geohash"], r["areas"]) for r in got] == [("wx4ew8q6", "A,B")]


def test_only_strict_json_and_string_fields_count(spark):
    """Replies made up for the test."""
    from adlens.operators.geo import poi_area_counts, poi_type_counts, reply_area_lists

    good = (
        '{"status":1,"regeocode":{"addressComponent":{"businessAreas":[{"name":"A"},{"name":[]},{"name":7}]},'
        '"pois":[{"type":"x;y","businessarea":"B"},{"type":12,"businessarea":5},{"type":[],"businessarea":["X"]}]}}'
    )
    rows = [(1, good), (2, good + " more"), (3, good.replace('"', "'"))]
    replies = spark.createDataFrame(rows, "response_id long, body string").selectExpr("*", "'w' geohash", "current_timestamp() fetched_at")
    assert [(r["response_id"], r["areas"]) for r in reply_area_lists(replies).collect()] == [(1, ["A"])]
    assert sorted(r["poi_type"] for r in poi_type_counts(replies).collect()) == ["x", "y"]
    assert [r["businessarea"] for r in poi_area_counts(replies).collect()] == ["B"]


def test_replies_are_parsed_once(spark):
    plan = poi_type_counts(_replies(spark).filter("response_id < 9"))._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("parse_json") + plan.count("parseJson") == 1


def test_categories_of_areas_from_text_files(spark):
    from adlens.operators.geo import business_area_categories, reply_lines
    from adlens.workspace import new_run_folder

    folder = new_run_folder(spark, "test_reply_text")
    _replies(spark).select("body").write.text(folder)
    got = business_area_categories(reply_lines(spark, folder)).collect()
    assert [tuple(r) for r in got] == [("Z", "a", 1)]
