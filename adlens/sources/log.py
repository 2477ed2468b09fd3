"""The ad log: raw comma-separated lines, the typed table and its readers.

A raw line holds 85 or more comma-separated fields with no header, quoting or
escaping, so a comma inside a title shifts every later field; that is how
the producers write it and it is kept.  Typing is lenient: text stays as it
is, and a number that does not parse becomes 0.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from adlens.functions.text import lenient_double, lenient_int, parse_double, parse_int, split_keep_empties
from adlens.schema import LOG_COLUMNS, LOG_FIELDS, LOG_SCHEMA, N_LOG_FIELDS, REGION_KEYS


def scan_raw_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read landing text files as one ``value`` row per line, with the file
    each line came from."""
    return spark.read.text(path).select("value", F.col("_metadata.file_path").alias("source_file"))


def scan_raw_log(lines: DataFrame) -> DataFrame:
    """Split each line on every comma, keeping empty fields, into ``fields``.

    A trailing carriage return is the rest of a CR-LF line ending, not data,
    and is removed first."""
    value = F.regexp_replace(F.col("value"), r"\r\z", "")
    return lines.withColumn("value", value).withColumn("fields", split_keep_empties(F.col("value"), ","))


def is_complete() -> Column:
    """True for lines with at least 85 fields.  The line must also be 85 characters
    long, so that a line made only of 84 commas does not count as complete."""
    return F.coalesce((F.size("fields") >= N_LOG_FIELDS) & (F.length("value") >= N_LOG_FIELDS), F.lit(False))


def has_bad_number() -> Column:
    """True if a number among the first 85 fields is neither empty nor readable, and so becomes 0."""
    parsers = {"i": parse_int, "d": parse_double}
    numbers = [(F.get("fields", i), parsers[code]) for i, (_, code) in enumerate(LOG_FIELDS) if code in parsers]
    return reduce(Column.__or__, [(field != "") & parse(field).isNull() for field, parse in numbers])


def complete_records(raw: DataFrame) -> DataFrame:
    """Keep the lines that are complete (see ``is_complete``)."""
    return raw.filter(is_complete())


def typed_log(raw: DataFrame) -> DataFrame:
    """Name and type the first 85 fields; fields past the 85th are ignored."""
    cols = []
    for i, (name, code) in enumerate(LOG_FIELDS):
        field = F.get(F.col("fields"), i)
        if code == "i":
            cols.append(lenient_int(field).alias(name))
        elif code == "d":
            cols.append(lenient_double(field).alias(name))
        else:
            cols.append(field.alias(name))
    return raw.select(*cols)


def ingest_log(lines: DataFrame) -> DataFrame:
    """Raw lines (a ``value`` column) to the typed 85-column ad log."""
    return typed_log(complete_records(scan_raw_log(lines)))


def read_log(spark: SparkSession, path: str) -> DataFrame:
    """Read a typed ad log by column name, in canonical column order.

    Older copies name longitude ``_long``; it is accepted as ``long``."""
    df = spark.read.parquet(path)
    if "long" not in df.columns and "_long" in df.columns:
        df = df.withColumnRenamed("_long", "long")
    return df.select(*LOG_COLUMNS)


def read_log_by_region(spark: SparkSession, path: str) -> DataFrame:
    """Read a copy of the log partitioned by province and city.

    Partition values are read as strings so that '01' stays '01', columns are
    taken by name (partitioning moves the two keys to the end), and a key that
    came back NULL is restored to '': a folder cannot tell the two apart."""
    schema = T.StructType(
        [f for f in LOG_SCHEMA.fields if f.name not in REGION_KEYS]
        + [T.StructField(k, T.StringType(), True) for k in REGION_KEYS]
    )
    df = spark.read.schema(schema).parquet(path)
    df = df.withColumns({k: F.coalesce(F.col(k), F.lit("")) for k in REGION_KEYS})
    return df.select(*LOG_COLUMNS)


def sql_on_log(spark: SparkSession, log: DataFrame, sql: str, view: str = "log") -> DataFrame:
    """Expose ``log`` as the temporary view ``view`` and run ``sql`` over it."""
    log.createOrReplaceTempView(view)
    return spark.sql(sql)
