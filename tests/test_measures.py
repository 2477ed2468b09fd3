"""The nine measures under both rule sets, on rows whose results were worked out by hand."""

import pytest
from pyspark.sql import functions as F

from adlens.operators.funnel import funnel_report
from adlens.plans.reports import dimension_funnels, with_app, with_device_class, with_os
from adlens.schema import MEASURES, REGION_KEYS
from tests.conftest import sf_dir

ROWS = [
    (1, 1, 0, 0, 0, 0, 0, 0.0, 0.0),
    (1, 2, 0, 0, 0, 0, 0, 0.0, 0.0),
    (1, 3, 1, 1, 1, 0, 0, 0.0, 0.0),
    (1, 4, 0, 0, 0, 0, 0, 0.0, 0.0),
    (2, 0, 1, 1, 1, 1, 7, 1000.0, 2000.0),
    (2, 0, 1, 1, 0, 1, 7, 3000.0, 4000.0),
    (3, 0, 1, 1, 0, 1, 0, 5000.0, 6000.0),
    (3, 0, 0, 1, 1, 1, 7, 9000.0, 9000.0),
]
SCHEMA = "requestmode int, processnode int, iseffective int, isbilling int, isbid int, iswin int, adorderid int, winprice double, adpayment double"


def _report(spark, rules):
    df = spark.createDataFrame(ROWS, SCHEMA).selectExpr("'k' AS key", "*")
    row = funnel_report(df, ["key"], rules).first()
    return [row[m] for m in MEASURES]


def test_independent_rules(spark):
    assert _report(spark, "independent") == [4, 3, 1, 2, 1, 2, 2, 9.0, 12.0]


def test_exclusive_rules(spark):
    assert _report(spark, "exclusive") == [3, 2, 1, 2, 1, 2, 1, 5.0, 6.0]


def test_every_dimension_sums_to_the_log_totals(spark):
    from adlens.sources.lookups import app_dictionary

    d = sf_dir("0.01")
    log = spark.read.parquet(f"{d}/adlog.parquet")
    apps = app_dictionary(spark.read.parquet(f"{d}/app_dict_lines.parquet"))
    long = dimension_funnels(with_app(with_os(with_device_class(log)), apps))
    totals = long.groupBy("dimension").agg(*[F.sum(m).alias(m) for m in MEASURES])
    rows = totals.collect()
    assert len(rows) == 7
    whole = funnel_report(log.selectExpr("1 AS k", "*"), ["k"], "exclusive").first()
    for r in rows:
        for m in MEASURES:
            assert abs(r[m] - whole[m]) < 1e-6, (r["dimension"], m)


def test_exclusive_never_exceeds_independent(spark):
    log = spark.read.parquet(f"{sf_dir('0.01')}/adlog.parquet")
    ex = {tuple(r[k] for k in REGION_KEYS): r for r in funnel_report(log, REGION_KEYS, "exclusive").collect()}
    ind = {tuple(r[k] for k in REGION_KEYS): r for r in funnel_report(log, REGION_KEYS, "independent").collect()}
    assert ex.keys() == ind.keys()
    for k in ex:
        for m in MEASURES[:7]:
            assert ex[k][m] <= ind[k][m]


def test_result_does_not_depend_on_partitioning(spark):
    log = spark.read.parquet(f"{sf_dir('0.01')}/adlog.parquet")
    a, b = (
        {tuple(r[k] for k in REGION_KEYS): [r[m] for m in MEASURES] for r in funnel_report(rows, REGION_KEYS).collect()}
        for rows in (log, log.repartition(13))
    )
    assert a.keys() == b.keys()
    for key in a:  # sums of money may differ in their last digits
        assert a[key][:7] == b[key][:7] and a[key][7:] == pytest.approx(b[key][7:], rel=1e-12)


def test_money_follows_floating_point_rules_for_non_finite_prices(spark):
    inf, nan = float("inf"), float("nan")
    # Paid rows (billed, no bid, won, no order id) by group.
    rows = [("a", 2000.0), ("a", 3000.5), ("b", nan), ("b", 1.0), ("c", inf), ("c", 5.0), ("d", inf), ("d", -inf)]
    rows += [("e", 1e30), ("e", 1000.0), ("f", 1e-11), ("f", 1e-11)] + [("g", 9e27)] * 20
    df = spark.createDataFrame(
        [(k, 1, 0, 1, 1, 0, 1, 0, p, p) for k, p in rows],
        "key string, requestmode int, processnode int, iseffective int, isbilling int, isbid int, iswin int, adorderid int, winprice double, adpayment double",
    )
    got = {r["key"]: r["ad_spend"] for r in funnel_report(df, ["key"], "exclusive").collect()}
    assert got["a"] == pytest.approx(5.0005)
    assert got["b"] != got["b"]
    assert got["c"] == inf
    assert got["d"] != got["d"]
    assert [got[k] for k in "efg"] == [pytest.approx(x, rel=1e-12) for x in (1e27 + 1, 2e-14, 1.8e26)]
