"""Relational-database exports of report tables.

The connection comes from configuration, never from code: the session
settings ``spark.adlens.jdbc.url``, ``spark.adlens.jdbc.table``,
``spark.adlens.jdbc.user``, ``spark.adlens.jdbc.password`` and
``spark.adlens.jdbc.driver`` (any may be absent except the URL and table).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

_PREFIX = "spark.adlens.jdbc."


def jdbc_config(spark: SparkSession) -> tuple[str, str, dict[str, str]]:
    """(url, table, connection properties) from the session settings."""
    url = spark.conf.get(_PREFIX + "url", None)
    table = spark.conf.get(_PREFIX + "table", None)
    if not url or not table:
        raise ValueError(f"set {_PREFIX}url and {_PREFIX}table to export to a database")
    props = {}
    for key in ("user", "password", "driver"):
        value = spark.conf.get(_PREFIX + key, None)
        if value:
            props[key] = value
    return url, table, props


def write_jdbc_create(df: DataFrame, url: str, table: str, properties: dict[str, str]) -> None:
    """Write ``df`` to a new table; fails if the table already exists."""
    df.write.jdbc(url, table, mode="errorifexists", properties=properties)


def write_jdbc_append(df: DataFrame, url: str, table: str, properties: dict[str, str]) -> None:
    """Append ``df`` to a table; a rerun appends the rows again."""
    df.write.jdbc(url, table, mode="append", properties=properties)


def append_to_configured_table(spark: SparkSession, df: DataFrame) -> None:
    """Append ``df`` to the table named in the session settings."""
    url, table, props = jdbc_config(spark)
    write_jdbc_append(df, url, table, props)
