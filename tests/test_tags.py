"""Profile tags on rows built by hand, under both rule sets."""

from pyspark.sql import functions as F

from adlens.operators.ids import with_user_id
from adlens.operators.tags import AS_WRITTEN, INTENDED, TagRules, device_tagger, row_tags, sum_tags
from adlens.plans.profiles import tag_weights, unify_weights
from adlens.operators.graph import identity_components
from tests.helpers import log_rows

# A log row made up for the test; the device ids are placeholders.
ROW = {
    "imei": "A", "mac": "M", "adspacetype": 9, "adspacetypename": "插屏", "appid": "app1", "appname": "Reader",
    "adplatformproviderid": 0, "keywords": "news|the|tv|ninechars", "provincename": "P1", "cityname": "",
    "long": "116.31003", "lat": "39.991957", "client": 3, "networkmannername": "4G", "ispname": "其它",
}


def _lookups(spark):
    apps = spark.createDataFrame([("app1", "Reader")], "appid string, appname string")
    words = spark.createDataFrame([("the",)], "word string")
    cache = spark.createDataFrame([("wx4ew8q6", ["North", "Park"])], "geohash string, areas array<string>")
    return apps, words, cache


def _weights(spark, rows, rules):
    apps, words, cache = _lookups(spark)
    got = tag_weights(log_rows(spark, rows), apps, words, cache, rules).collect()
    return {(r["user_id"], r["tag"]): r["weight"] for r in got}


def test_tags_as_written(spark):
    got = _weights(spark, [ROW], AS_WRITTEN)
    assert got == {
        ("IM:A", "LCO9"): 1, ("IM:A", "LN插屏"): 1, ("IM:A", "APPReader"): 2, ("IM:A", "CN0"): 1,
        ("IM:A", "Kthe"): 1, ("IM:A", "ZPP1"): 1, ("IM:A", "North"): 1, ("IM:A", "Park"): 1,
    }


def test_tags_intended(spark):
    got = _weights(spark, [ROW], INTENDED)
    assert got[("IM:A", "LC09")] == 1
    assert got[("IM:A", "APPReader")] == 1
    assert ("IM:A", "Knews") in got and ("IM:A", "Kthe") not in got


def test_missing_app_and_repeated_keywords(spark):
    row = dict(ROW, appid="nope", appname=" ", keywords="the|the|x|")
    got = _weights(spark, [row], AS_WRITTEN)
    assert got[("IM:A", "APPNoKnow")] == 1
    assert got[("IM:A", "Kthe")] == 2
    got = _weights(spark, [row], TagRules(app_missing="null"))
    assert got[("IM:A", "APPnull")] == 1


def test_whitespace_only_ids_are_skipped(spark):
    rows = [dict(ROW, imei=" ", mac="\t"), dict(ROW, imei="　", mac="")]
    assert _weights(spark, rows, AS_WRITTEN) == {}


def test_out_of_bounds_points_get_no_area(spark):
    got = _weights(spark, [dict(ROW, long="39.991957", lat="116.31003"), dict(ROW, long="NaN")], AS_WRITTEN)
    assert ("IM:A", "North") not in got


def test_device_tags(spark):
    log = log_rows(spark, [ROW, dict(ROW, client=1, networkmannername="WIFI", ispname="移动")])
    rows = with_user_id(log)
    written = {r["tag"]: r["weight"] for r in sum_tags(row_tags(rows, [device_tagger(False)])).collect()}
    assert written == {"WinPhone  D00010003": 1, "Android D00010001": 1, "D00020001 ": 2, "D000300014": 1, "D00030001": 1}
    fixed = {r["tag"] for r in sum_tags(row_tags(rows, [device_tagger(True)])).collect()}
    assert fixed == {"WinPhone  D00010003", "Android D00010001", "D00020002", "D00020001", "D00030004", "D00030001"}


def test_people_merge_profiles(spark):
    base = {k: v for k, v in ROW.items() if k not in ("imei", "mac")}
    rows = [dict(base, imei="A", mac="M"), dict(base, mac="M", idfa="F"), dict(base, idfa="F")]
    apps, words, cache = _lookups(spark)
    log = log_rows(spark, rows)
    weights = tag_weights(log, apps, words, cache)
    assert {r["user_id"] for r in weights.collect()} == {"IM:A", "MAC:M", "IDFA:F"}
    unified = unify_weights(weights, identity_components(log)).collect()
    assert {r["component"] for r in unified} == {"IDFA:F"}
    assert {r["tag"]: r["weight"] for r in unified}["ZPP1"] == 3
    total = sum(r["weight"] for r in weights.collect())
    assert sum(r["weight"] for r in unified) == total


def test_lookups_of_any_size_give_the_same_tags(spark, monkeypatch):
    from adlens.operators import joins
    from adlens.operators.ids import with_user_id
    from adlens.operators.tags import default_taggers, row_tags, sum_tags
    from adlens.plans.profiles import profile_lookups
    from tests.conftest import sf_dir

    d = sf_dir("0.001")
    log = spark.read.parquet(f"{d}/adlog.parquet")
    # Some rows lose their keywords, which the table itself always has.
    log = log.withColumn("keywords", F.when(F.col("adspacetype") > 1, F.col("keywords")))
    apps, words, cache = profile_lookups(spark, d)
    for rules in (AS_WRITTEN, INTENDED):
        apart = sum_tags(row_tags(with_user_id(log), default_taggers(apps, words, cache, rules)))
        want = sorted(tuple(r) for r in apart.collect())
        assert sorted(tuple(r) for r in tag_weights(log, apps, words, cache, rules).collect()) == want
        monkeypatch.setattr(joins, "fits_broadcast", lambda *a, **k: False)
        assert sorted(tuple(r) for r in tag_weights(log, apps, words, cache, rules).collect()) == want
        monkeypatch.undo()


def test_rows_of_a_hot_app_are_split_over_tasks(spark, monkeypatch):
    """A dictionary too large to broadcast is joined with the rows of a hot
    app read as a split, skewed partition."""
    from adlens.operators import joins
    from adlens.plans.reports import with_app
    from adlens.sources.lookups import app_dictionary
    from tests.helpers import skew_settings

    log = spark.range(40_000, numPartitions=8).selectExpr("if(id % 3 > 0, 'hot', cast(id as string)) as appid", "'' as appname", "uuid() as pad")
    lines = spark.range(3_000).selectExpr("id as line_no", "concat_ws('\t', '', 'name', '', '', if(id = 1, 'hot', cast(id as string)), 'end') as value")
    monkeypatch.setattr(joins, "fits_broadcast", lambda *a, **k: False)
    with skew_settings(spark):
        out = with_app(log, app_dictionary(lines))
        assert {r["app"] for r in out.filter("appid = 'hot'").select("app").distinct().collect()} == {"name"}
        out.collect()
        assert "skew=true" in out._jdf.queryExecution().executedPlan().toString()


def test_people_keep_the_total_weight(spark):
    from pyspark.sql import functions as F

    from adlens.plans import profiles
    from tests.conftest import sf_dir

    d = sf_dir("0.001")
    users = profiles.user_tag_weights(spark, d).agg(F.sum("weight")).first()[0]
    people = profiles.unified_tag_weights(spark, d).agg(F.sum("weight")).first()[0]
    assert users == people > 0
