"""Plan shape: no Python in the hot path, pruned scans, pushed filters."""

import contextlib
import io

import pytest

from adlens.plans import profiles, reports
from tests.conftest import sf_dir


def _plan(df) -> str:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain("formatted")
    return buf.getvalue()


def test_reports_read_only_needed_columns(spark):
    plan = _plan(reports.carrier_funnel_independent(spark, sf_dir("0.001")))
    scan = [line for line in plan.splitlines() if "ReadSchema" in line][0]
    for unused in ("title", "keywords", "imei", "sessionid"):
        assert unused not in scan
    assert "ispname" in scan and "winprice" in scan


def test_no_python_udfs(spark):
    for df in (
        reports.all_dimension_funnels(spark, sf_dir("0.001")),
        profiles.user_tag_weights(spark, sf_dir("0.001")),
    ):
        plan = _plan(df)
        assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_reach_estimate_is_close(spark, folder):
    import os

    from pyspark.sql import functions as F

    from adlens.operators.ids import with_user_id
    from tests.conftest import data_root

    log = spark.read.parquet(os.path.join(data_root(), folder, "adlog.parquet"))
    got = {(r["provincename"], r["cityname"]): (r["reach"], r["rows"]) for r in reports.region_reach(log).collect()}
    exact = with_user_id(log).groupBy("provincename", "cityname").agg(
        F.countDistinct("user_id").alias("n"), F.count(F.lit(1)).alias("rows")
    )
    for r in exact.collect():
        reach, rows = got[(r["provincename"], r["cityname"])]
        assert rows == r["rows"]
        assert abs(reach - r["n"]) <= max(2, 0.05 * r["n"])
    assert len(got) == exact.count()


def test_profiles_read_the_log_once(spark):
    plan = _plan(profiles.user_tag_weights(spark, sf_dir("0.001")))
    log_scans = [line for line in plan.splitlines() if "ReadSchema" in line and "adspacetype" in line]
    assert len(log_scans) == 1
    assert "SortMergeJoin" not in plan


def test_all_dimensions_share_one_scan(spark):
    plan = _plan(reports.all_dimension_funnels(spark, sf_dir("0.001")))
    log_scans = [line for line in plan.splitlines() if "ReadSchema" in line and "requestmode" in line]
    assert len(log_scans) == 1
    assert "Expand" in plan
