"""File outputs: typed logs, partitioned copies and text reports."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from adlens.schema import MEASURES, REGION_KEYS


def write_log(log: DataFrame, path: str) -> None:
    """Write the typed log as Snappy Parquet; fails if ``path`` exists."""
    log.write.mode("errorifexists").option("compression", "snappy").parquet(path)


def write_log_by_region(log: DataFrame, path: str, keys: Sequence[str] = tuple(REGION_KEYS)) -> None:
    """Write the log partitioned by province, then city.

    Rows are rebalanced on the keys first, so each folder gets few files,
    while adaptive execution splits a key that holds a large share of rows."""
    log.hint("rebalance", *keys).write.mode("errorifexists").partitionBy(*keys).parquet(path)


def write_json_by_region(df: DataFrame, path: str, keys: Sequence[str] = tuple(REGION_KEYS)) -> None:
    """Write rows as JSON files partitioned by the keys."""
    df.hint("rebalance", *keys).write.mode("errorifexists").partitionBy(*keys).json(path)


def _text(c: Column) -> Column:
    # A missing key prints as the word null, as string formatting does.
    return F.coalesce(c.cast("string"), F.lit("null"))


def report_value_list(measures: Sequence[str] = tuple(MEASURES)) -> Column:
    """The measures as ``List(v1, ..., v9)``, every value printed as a double."""
    return F.concat(F.lit("List("), F.concat_ws(", ", *[F.col(m).cast("double").cast("string") for m in measures]), F.lit(")"))


def report_tuple_lines(report: DataFrame, key: str, measures: Sequence[str] = tuple(MEASURES)) -> DataFrame:
    """One ``(key,List(v1, ..., v9))`` line per report row."""
    line = F.concat(F.lit("("), _text(F.col(key)), F.lit(","), report_value_list(measures), F.lit(")"))
    return report.select(line.alias("value"))


def csv_line(keys: Sequence[str], measures: Sequence[str] = tuple(MEASURES)) -> Column:
    """The keys, then the measures, joined by commas."""
    parts = [_text(F.col(k)) for k in keys] + [F.col(m).cast("double").cast("string") for m in measures]
    return F.concat_ws(",", *parts)


def report_csv_lines(report: DataFrame, keys: Sequence[str], measures: Sequence[str] = tuple(MEASURES)) -> DataFrame:
    """One ``csv_line`` per report row."""
    return report.select(csv_line(keys, measures).alias("value"))


def write_text(lines: DataFrame, path: str) -> None:
    """Write a one-column ``value`` DataFrame as text files."""
    lines.write.mode("errorifexists").text(path)


def show_all(df: DataFrame) -> None:
    """Print the column names and every row, tab-separated.  The driver holds
    one partition of the report at a time, never the whole."""
    print(*df.columns, sep="\t")
    for row in df.toLocalIterator():
        print(*("NULL" if value is None else value for value in row), sep="\t")


def preview(df: DataFrame, order: Sequence[str], n: int = 20) -> DataFrame:
    """The first ``n`` rows in ``order``, so that a preview is repeatable."""
    return df.orderBy(*order).limit(n)
