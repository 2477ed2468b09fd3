"""Ingest, lenient numbers, blank tests, splitting and the app dictionary."""

from pyspark.sql import functions as F

from adlens.functions.text import lenient_double, lenient_int, nonblank, split_drop_trailing, utf16_length
from adlens.schema import LOG_COLUMNS, N_LOG_FIELDS
from adlens.sources.log import ingest_log, read_log_by_region
from adlens.sources.lookups import app_dictionary
from adlens.sinks.files import write_log_by_region
from adlens.workspace import new_run_folder
from tests.conftest import sf_dir


def _line(first: str = "a", extra: int = 0) -> str:
    return first + "," * (N_LOG_FIELDS - 1 + extra)


def test_schema_matches_the_stored_log(spark):
    stored = spark.read.parquet(f"{sf_dir('0.001')}/adlog.parquet")
    assert stored.columns == LOG_COLUMNS
    from adlens.schema import LOG_SCHEMA

    assert [f.dataType for f in stored.schema.fields] == [f.dataType for f in LOG_SCHEMA.fields]


def test_incomplete_lines_are_dropped(spark):
    # Log lines made up for the test, some deliberately cut short or malformed.
    lines = ["", "x," * 83 + "x", "," * (N_LOG_FIELDS - 1), _line(), _line(extra=1), "q\"a,b\"" + "," * (N_LOG_FIELDS - 1)]
    df = ingest_log(spark.createDataFrame([(v,) for v in lines], "value string"))
    rows = df.collect()
    assert len(rows) == 3
    assert rows[0]["sessionid"] == "a" and rows[0]["adorderid"] == 0 and rows[0]["winprice"] == 0.0
    assert rows[0]["appname"] == ""
    # A comma inside quotes still splits.
    assert rows[2]["sessionid"] == 'q"a'


def test_lenient_numbers(spark):
    ints = {"+1": 1, "007": 7, " 1": 0, "1.5": 0, "": 0, "2147483648": 0, "-2147483648": -2147483648, "１２": 12, "3\r": 0, "-": 0}
    doubles = {" 1.5 ": 1.5, "1e3": 1000.0, "1d": 1.0, "nan": 0.0, "inf": 0.0, "": 0.0, "-": 0.0, "2": 2.0}
    df = spark.createDataFrame([(k,) for k in ints], "s string").select("s", lenient_int(F.col("s")).alias("v"))
    assert {r["s"]: r["v"] for r in df.collect()} == ints
    df = spark.createDataFrame([(k,) for k in doubles], "s string").select("s", lenient_double(F.col("s")).alias("v"))
    assert {r["s"]: r["v"] for r in df.collect()} == doubles


def test_blank_and_lengths(spark):
    cases = [("", False), (" ", False), ("\t", False), ("　", False), (" ", True), ("a", True), (None, False)]
    df = spark.createDataFrame(cases, "s string, want boolean")
    assert all(r["got"] == r["want"] for r in df.select("want", nonblank(F.col("s")).alias("got")).collect())
    n = spark.createDataFrame([("a\U0001F600",)], "s string").select(utf16_length(F.col("s"))).first()[0]
    assert n == 3


def test_split_drops_trailing_empty_fields(spark):
    df = spark.createDataFrame([("a||b||",), ("||",), ("x",)], "s string")
    got = [r[0] for r in df.select(split_drop_trailing(F.col("s"), "|")).collect()]
    assert got == [["a", "", "b"], [], ["x"]]


def test_app_dictionary_rules(spark):
    # Dictionary lines made up for the test.
    lines = [
        (1, "seq\tname\tdev\tcat\tappid\tver\tdesc"),
        (2, "1\tFive\tdev\tcat\tapp5\t"),
        (3, "2\tOld\tdev\tcat\tapp1\tv\td"),
        (4, "3\tNew\tdev\tcat\tapp1\tv\td"),
        (5, ""),
        (6, "4\t　Spaced\tdev\tcat\t \tv"),
    ]
    got = {r["appid"]: r["appname"] for r in app_dictionary(spark.createDataFrame(lines, "line_no long, value string")).collect()}
    assert got == {"appid": "name", "app1": "New", " ": "　Spaced"}


def test_partitioned_round_trip_reads_by_name(spark):
    log = spark.read.parquet(f"{sf_dir('0.001')}/adlog.parquet")
    path = new_run_folder(spark, "test_partitioned") + "/log"
    write_log_by_region(log, path)
    back = read_log_by_region(spark, path)
    assert back.columns == LOG_COLUMNS
    assert back.count() == log.count()
    want = log.select(F.coalesce("provincename", F.lit("")).alias("p"), "sessionid").groupBy("p").count()
    got = back.groupBy(F.col("provincename").alias("p")).count()
    assert sorted(want.collect()) == sorted(got.collect())


def test_dictionary_file_keeps_the_last_listing_across_splits(spark):
    from adlens.sources.lookups import app_dictionary_lines

    # Dictionary lines made up for the test: every id is listed twice, the
    # later listing carrying the name that must win.
    folder = new_run_folder(spark, "test_dict_file")
    n = 3000
    lines = [f"{i}\tfirst{i}\tdev\tcat\tapp{i % 1000}\tv\tdesc" for i in range(n)]
    spark.createDataFrame([(line,) for line in lines], "value string").coalesce(1).write.text(folder)
    previous = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "4096")
    try:
        parsed = app_dictionary(app_dictionary_lines(spark, folder))
        assert app_dictionary_lines(spark, folder).rdd.getNumPartitions() > 10
        got = {r["appid"]: r["appname"] for r in parsed.collect()}
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", previous)
    assert got == {f"app{k}": f"first{k + 2000}" for k in range(1000)}


def test_ingest_from_text_files_equals_ingest_from_lines(spark):
    from adlens.sources.log import scan_raw_lines

    raw = spark.read.parquet(f"{sf_dir('0.001')}/adlog_raw.parquet").select("value")
    # Lines holding a line break cannot survive a text file; the others must
    # type identically whether read from the table or from the files.
    kept = raw.filter(~F.col("value").rlike("[\\n\\r](?!\\z)"))
    folder = new_run_folder(spark, "test_raw_text")
    kept.write.text(folder)
    from_table = ingest_log(kept)
    from_files = ingest_log(scan_raw_lines(spark, folder).select("value"))

    def rows(df):
        # A 'NaN' price parses to NaN, which never equals itself.
        return sorted((tuple("NaN" if v != v else v for v in r) for r in df.collect()), key=str)

    assert rows(from_table) == rows(from_files)
