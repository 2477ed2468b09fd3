"""The stored regional report: files count once, in one run or in several."""

import pytest
from pyspark.sql import functions as F

from adlens.operators.funnel import funnel_report
from adlens.operators.ids import primary_user_id
from adlens.plans.region_report import RegionReport, region_report_update
from adlens.schema import COUNT_MEASURES, MONEY_MEASURES, REGION_KEYS
from adlens.sources.log import ingest_log
from adlens.workspace import new_run_folder
from tests.conftest import sf_dir


def _table(report):
    return {(r["provincename"], r["cityname"]): r for r in report.collect()}


def _check(got, log):
    want = _table(funnel_report(log, REGION_KEYS))
    users = _table(log.groupBy(*REGION_KEYS).agg(F.count_distinct(primary_user_id()).alias("n")))
    assert got.keys() == want.keys()
    for key, row in got.items():
        assert [row[m] for m in COUNT_MEASURES] == [want[key][m] for m in COUNT_MEASURES]
        assert [row[m] for m in MONEY_MEASURES] == pytest.approx([want[key][m] for m in MONEY_MEASURES], nan_ok=True)
        assert abs(row["reach"] - users[key]["n"]) <= max(2, 0.05 * users[key]["n"])


def test_one_run_over_the_tables(spark):
    d = sf_dir("0.01")
    log, lines = (spark.read.parquet(f"{d}/{t}.parquet") for t in ("adlog", "adlog_raw"))
    root = new_run_folder(spark, "test_region_report")
    got = _table(region_report_update(spark, d, root))
    _check(got, log.unionByName(ingest_log(lines)))
    assert _table(region_report_update(spark, d, root)) == got


def test_files_in_several_runs(spark):
    lines = spark.read.parquet(f"{sf_dir('0.001')}/adlog_raw.parquet")
    report = RegionReport(spark, new_run_folder(spark, "test_region_report"))
    assert report.report().count() == 0
    early = F.col("source_file") < "rtb/2026-12-15/12"
    report.add_files(lines.filter(early))
    report.add_files(lines)
    assert 0 < lines.filter(early).count() < lines.count()
    _check(_table(report.report()), ingest_log(lines))
