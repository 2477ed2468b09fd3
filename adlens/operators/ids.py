"""Device identifiers: which rows identify a user, and with which ids."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from adlens.functions.text import nonblank
from adlens.schema import DEVICE_ID_PREFIXES


def _prefixed_ids() -> list[Column]:
    return [F.when(nonblank(F.col(c)), F.concat(F.lit(p), F.col(c))) for c, p in DEVICE_ID_PREFIXES]


def has_device_id() -> Column:
    """True when any of the 15 id columns is non-blank."""
    tests = [nonblank(F.col(c)) for c, _ in DEVICE_ID_PREFIXES]
    out = tests[0]
    for t in tests[1:]:
        out = out | t
    return out


def identified_rows(log: DataFrame) -> DataFrame:
    """Rows carrying at least one non-blank device id; a row whose only id is
    white space is dropped."""
    return log.filter(has_device_id())


def primary_user_id() -> Column:
    """The row's first non-blank id in priority order, with its prefix."""
    return F.coalesce(*_prefixed_ids())


def all_user_ids() -> Column:
    """Every non-blank id of the row in priority order, prefixed; repeats kept.
    Built with ``concat`` of small arrays, which stays inside generated code."""
    parts = [
        F.when(nonblank(F.col(c)), F.array(F.concat(F.lit(p), F.col(c)))).otherwise(F.array().cast("array<string>"))
        for c, p in DEVICE_ID_PREFIXES
    ]
    return F.concat(*parts)


def with_user_id(log: DataFrame, name: str = "user_id") -> DataFrame:
    """Identified rows with their primary id as column ``name``."""
    return identified_rows(log).withColumn(name, primary_user_id())
