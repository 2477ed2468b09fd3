"""Text exports of reports and profiles."""

from adlens.plans.profiles import profile_text_lines
from adlens.sinks.files import preview, report_csv_lines, report_tuple_lines, show_all
from adlens.schema import MEASURES

ROW = ("移动", 3, 2, 1, 2, 1, 2, 1, 5.0, 12345678.5)
SCHEMA = "ispname string, " + ", ".join(f"{m} bigint" for m in MEASURES[:7]) + ", ad_spend double, ad_cost double"


def test_tuple_lines(spark):
    df = spark.createDataFrame([ROW], SCHEMA)
    line = report_tuple_lines(df, "ispname").first()[0]
    assert line == "(移动,List(3.0, 2.0, 1.0, 2.0, 1.0, 2.0, 1.0, 5.0, 1.23456785E7))"


def test_csv_lines_print_missing_keys_as_null(spark):
    df = spark.createDataFrame([(None, "C1", *ROW[1:])], "provincename string, cityname string, " + SCHEMA.split(", ", 1)[1])
    line = report_csv_lines(df, ["provincename", "cityname"]).first()[0]
    assert line == "null,C1,3.0,2.0,1.0,2.0,1.0,2.0,1.0,5.0,1.23456785E7"


def test_profile_lines_are_sorted_by_tag(spark):
    weights = spark.createDataFrame([("IM:A", "b", 2), ("IM:A", "a", 1), ("MAC:M", "x", 5)], "user_id string, tag string, weight long")
    lines = sorted(r[0] for r in profile_text_lines(weights).collect())
    assert lines == ["(IM:A,List((a,1), (b,2)))", "(MAC:M,List((x,5)))"]


def test_preview_is_ordered(spark):
    df = spark.range(100).selectExpr("100 - id AS v")
    assert [r[0] for r in preview(df, ["v"], 3).collect()] == [1, 2, 3]


def test_show_all_prints_every_row(spark, capsys):
    show_all(spark.createDataFrame([("a", 1), (None, 2)], "city string, ct int").repartition(2))
    header, *rows = capsys.readouterr().out.splitlines()
    assert header == "city\tct"
    assert sorted(rows) == ["NULL\t2", "a\t1"]
