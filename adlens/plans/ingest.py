"""Ingest and region-count jobs: raw lines to the typed log, partitioned
copies, and JSON exports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adlens.operators.funnel import funnel_report
from adlens.plans.reference_sql import lenient_double_sql, lenient_int_sql
from adlens.plans.reports import funnel_sql, materialise, region_counts_of
from adlens.schema import LOG_FIELDS, N_LOG_FIELDS, REGION_KEYS
from adlens.sinks.files import write_json_by_region, write_log, write_log_by_region
from adlens.sinks.jdbc import append_to_configured_table, write_jdbc_create
from adlens.sources.log import (
    has_bad_number,
    ingest_log,
    is_complete,
    read_log,
    read_log_by_region,
    scan_raw_lines,
    scan_raw_log,
    sql_on_log,
)
from adlens.sources.tables import read_table
from adlens.workspace import new_run_folder


def ingest_raw_table(spark: SparkSession, data_dir: str, out_path: str) -> DataFrame:
    """Type the ``adlog_raw`` lines, write them as Snappy Parquet at
    ``out_path`` and return the written log."""
    write_log(ingest_log(read_table(spark, data_dir, "adlog_raw").select("value")), out_path)
    return read_log(spark, out_path)


def ingest_log_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw landing lines to the typed 85-column log, written and read back."""
    return ingest_raw_table(spark, data_dir, new_run_folder(spark, "ingest") + "/log")


def ingest_text_files(spark: SparkSession, lines_path: str, out_path: str) -> DataFrame:
    """Type the log lines of the text files under ``lines_path``, write them as
    Snappy Parquet at ``out_path`` and return the written log."""
    write_log(ingest_log(scan_raw_lines(spark, lines_path)), out_path)
    return read_log(spark, out_path)


def landing_file_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per landing file, how many lines load, are dropped, hold more fields than
    the layout has, or hold a number that cannot be read.  The dropped lines are
    set aside as a table of ``source_file`` and ``value``."""
    lines = scan_raw_log(read_table(spark, data_dir, "adlog_raw").select("source_file", "value"))
    dropped = lines.filter(~is_complete()).select("source_file", "value")
    dropped.write.parquet(new_run_folder(spark, "dropped_lines"))
    loaded = is_complete()
    return lines.groupBy("source_file").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_if(loaded).alias("loaded"),
        F.count_if(~loaded).alias("dropped"),
        F.count_if(loaded & (F.size("fields") > N_LOG_FIELDS)).alias("extra_fields"),
        F.count_if(loaded & has_bad_number()).alias("bad_numbers"),
    )


def raw_to_region_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """From raw lines to the exclusive-rule funnel per province and city:
    ingest, write the typed log, then aggregate it."""
    log = ingest_raw_table(spark, data_dir, new_run_folder(spark, "raw_funnel") + "/log")
    return funnel_report(log, REGION_KEYS, "exclusive")


def read_log_by_region_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The log written partitioned by province and city and read back by
    column name: every row returns, columns in canonical order, with '' for
    a key that the folder layout turned into NULL."""
    path = new_run_folder(spark, "log_by_region") + "/log"
    write_log_by_region(read_table(spark, data_dir, "adlog"), path)
    return read_log_by_region(spark, path)


def region_counts_from_partitioned(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows per province and city over a copy of the log partitioned by the
    two keys and read back by column name."""
    path = new_run_folder(spark, "log_by_region") + "/log"
    write_log_by_region(read_table(spark, data_dir, "adlog"), path)
    return region_counts_of(read_log_by_region(spark, path))


def region_counts_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Region row counts written as JSON partitioned by province, then city,
    and read back with the partition values as strings.  A folder cannot
    tell '' from NULL, so both come back as NULL."""
    path = new_run_folder(spark, "region_counts_json") + "/json"
    write_json_by_region(region_counts_of(read_table(spark, data_dir, "adlog")), path)
    back = spark.read.schema("ct bigint, provincename string, cityname string").json(path)
    return back.select(*REGION_KEYS, F.col("ct"))


# ---------------------------------------------------------------- reference SQL


def typed_log_sql(source: str = "adlog_raw") -> str:
    """SQL typing raw lines into the 85-column log, as ``ingest_log`` does."""

    cols = []
    for i, (name, code) in enumerate(LOG_FIELDS):
        f = f"parts[{i + 1}]"
        if code == "i":
            cols.append(f"{lenient_int_sql(f)} AS \"{name}\"")
        elif code == "d":
            cols.append(f"{lenient_double_sql(f)} AS \"{name}\"")
        else:
            cols.append(f"{f} AS \"{name}\"")
    return (
        f"SELECT {', '.join(cols)} FROM ("
        f"SELECT v, string_split(v, ',') AS parts FROM (SELECT regexp_replace(value, '\\r$', '') AS v FROM {source})"
        f") WHERE len(parts) >= 85 AND length(v) >= 85"
    )


def ingest_reference_sql() -> dict[str, str]:

    return {
        "read_log_by_region": (
            "SELECT * REPLACE (coalesce(provincename, '') AS provincename, coalesce(cityname, '') AS cityname) FROM adlog"
        ),
        "region_counts_sql": (
            "SELECT provincename, cityname, CAST(count(*) AS BIGINT) AS ct FROM adlog GROUP BY provincename, cityname"
        ),
        "ingest_log": typed_log_sql(),
        "raw_to_region_funnel": funnel_sql("provincename, cityname", "provincename, cityname", "exclusive", f"({typed_log_sql()})"),
        "region_counts_from_partitioned": (
            "SELECT coalesce(provincename, '') AS provincename, coalesce(cityname, '') AS cityname, "
            "CAST(count(*) AS BIGINT) AS ct FROM adlog GROUP BY 1, 2"
        ),
        "region_counts_json": (
            "SELECT nullif(provincename, '') AS provincename, nullif(cityname, '') AS cityname, "
            "CAST(count(*) AS BIGINT) AS ct FROM adlog GROUP BY provincename, cityname"
        ),
    }


def region_counts_sql(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows per province and city, written in SQL over the log as a view."""

    return sql_on_log(
        spark,
        read_table(spark, data_dir, "adlog"),
        "SELECT provincename, cityname, count(*) AS ct FROM log GROUP BY provincename, cityname",
    )


def region_counts_to_new_table(spark: SparkSession, data_dir: str, url: str, table: str, properties: dict[str, str]) -> DataFrame:
    """Write region counts (``ct, provincename, cityname``) to a new database
    table and return the rows read back from it."""

    counts = region_counts_of(read_table(spark, data_dir, "adlog")).select("ct", *REGION_KEYS)
    write_jdbc_create(counts, url, table, properties)
    return spark.read.jdbc(url, table, properties=properties)


def region_counts_append_configured(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count regions in SQL and append them to the database table named in
    the session settings; returns this run's rows."""


    counts = materialise(spark, region_counts_sql(spark, data_dir), "region_counts_append")
    append_to_configured_table(spark, counts)
    return counts
