"""Lookup joins that broadcast a side only after checking its size."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adlens.workspace import cut_lineage

# Lookups up to this many rows and this much text are sent whole to every task.
BROADCAST_MAX_ROWS = 1_000_000
BROADCAST_MAX_BYTES = 128 << 20


def fits_broadcast(lookup: DataFrame, max_rows: int = BROADCAST_MAX_ROWS, max_bytes: int = BROADCAST_MAX_BYTES) -> bool:
    """True when ``lookup`` has at most ``max_rows`` rows, which take at most
    ``max_bytes`` when written as JSON."""
    sizes = lookup.select(F.octet_length(F.to_json(F.struct("*"))).alias("size"))
    found = sizes.agg(F.count(F.lit(1)).alias("rows"), F.sum("size").alias("bytes")).first()
    return found["rows"] <= max_rows and (found["bytes"] or 0) <= max_bytes


def lookup_join(
    facts: DataFrame,
    lookup: DataFrame,
    on,
    how: str = "left",
    max_rows: int = BROADCAST_MAX_ROWS,
) -> DataFrame:
    """Join ``facts`` to ``lookup``, broadcasting the lookup when it is proven
    small.  A larger one is written first and both sides are shuffled on the
    key: adaptive execution splits a hot key only if neither side of the join
    is itself an aggregation, and most lookups are."""
    side = F.broadcast(lookup) if fits_broadcast(lookup, max_rows) else cut_lineage(lookup, "lookup")
    return facts.join(side, on, how)
