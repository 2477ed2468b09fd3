"""Embedding near-duplicates by lattice hashing.

Each of several tables projects the unit vectors at random onto two groups of
eight dimensions and rounds both to the nearest point of the E8 lattice, the
densest packing there is in eight dimensions.  The two points name a cell.
Near vectors mostly share a cell; those split by a cell's border are met by
also probing the neighbouring cells, where one of the two points is replaced
by the nearest of the lattice's other half.  Vectors that share a cell are
compared by cosine.

A cell may hold a large group of copies.  It is cut into blocks, each pair of
blocks is one piece of work, and a piece returns how many links each vector
has and which vectors hang together, never the pairs themselves.  Equal
vectors are merged first and count as often as they occur.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType

from adlens.operators.graph import connected_components
from adlens.workspace import cut_lineage

TABLES = 8
# Lattice points per cell and how far the projections are stretched: more of
# either makes cells smaller, for more vectors.
POINTS = 2
SCALE = 0.6
CELLS_PER_TABLE = 1 + POINTS

LEAST_COSINE = 0.95
BLOCK_ROWS = 256


def nearest_even(x: np.ndarray) -> np.ndarray:
    """The nearest integer points with an even coordinate sum (the D8 lattice)."""
    point = np.rint(x)
    error = x - point
    worst = np.abs(error).argmax(axis=1)
    rows = np.arange(len(x))
    step = np.where(error[rows, worst] >= 0, 1.0, -1.0)
    point[rows, worst] += step * (point.sum(axis=1) % 2)
    return point


def nearest_e8(x: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The nearest E8 points, and the nearest of the half they are not in."""
    whole, half = nearest_even(x), nearest_even(x - 0.5) + 0.5
    first = (((x - whole) ** 2).sum(axis=1) <= ((x - half) ** 2).sum(axis=1))[:, None]
    return np.where(first, whole, half), np.where(first, half, whole)


def cells(unit: np.ndarray) -> np.ndarray:
    """Cell keys of unit vectors: for each table the own cell and the probed ones."""
    size = unit.shape[1]
    keys = np.empty((len(unit), TABLES * CELLS_PER_TABLE), dtype=np.int64)
    for table in range(TABLES):
        rng = np.random.default_rng((table, size))
        own, other = [], []
        for _ in range(POINTS):
            points = nearest_e8(unit @ rng.normal(scale=SCALE, size=(size, 8)) + rng.uniform(size=8))
            own.append((2 * points[0]).astype(np.int64))
            other.append((2 * points[1]).astype(np.int64))
        mix = rng.integers(-(1 << 62), 1 << 62, (POINTS, 8))
        parts = [p @ m for p, m in zip(own, mix, strict=True)]
        home = sum(parts) + table
        keys[:, table * CELLS_PER_TABLE] = home
        for i in range(POINTS):
            keys[:, table * CELLS_PER_TABLE + 1 + i] = home - parts[i] + other[i] @ mix[i]
    return keys


@F.arrow_udf(ArrayType(LongType()))
def vector_cells(vectors: pa.Array) -> pa.Array:
    """Cell keys of each vector; null where a cosine is not defined."""
    out: list[np.ndarray | None] = [None] * len(vectors)
    sizes = np.array([-1 if n is None else n for n in vectors.value_lengths().to_pylist()])
    for size in set(sizes[sizes > 0].tolist()):
        rows = np.flatnonzero(sizes == size)
        values = vectors.take(pa.array(rows)).flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(-1, size)
        largest = np.abs(values).max(axis=1)
        good = np.isfinite(largest) & (largest > 0)
        if good.any():
            for row, keys in zip(rows[good], cells(unit_rows(values[good])), strict=True):
                out[row] = keys
    return pa.array(out, pa.list_(pa.int64()))


def unit_rows(values: np.ndarray) -> np.ndarray:
    scaled = values / np.abs(values).max(axis=1, keepdims=True)  # so that squares neither overflow nor vanish
    return scaled / np.linalg.norm(scaled, axis=1, keepdims=True)


def _roots(pairs: tuple[np.ndarray, np.ndarray], ids: np.ndarray) -> np.ndarray:
    """The smallest id that each row reaches over ``pairs``."""
    roots = ids.copy()
    while True:
        before = roots.copy()
        low = np.minimum(roots[pairs[0]], roots[pairs[1]])
        np.minimum.at(roots, pairs[0], low)
        np.minimum.at(roots, pairs[1], low)
        if (roots == before).all():
            return roots


def _compare(rows: pa.Table, cell: int, least: float) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Ids with links, their number of links and roots, in one piece of one cell."""
    ids, copies, block = (rows[c].to_numpy() for c in ("id", "copies", "block"))
    unit = unit_rows(rows["vector"].combine_chunks().flatten().to_numpy().astype(np.float64).reshape(len(ids), -1))
    near = np.triu(unit @ unit.T >= least, 1)
    if block.min() != block.max():  # pairs within a block belong to that block's own piece
        near &= block[:, None] != block[None, :]
    a, b = np.nonzero(near)
    # Of all cells that a pair shares, the one with the smallest key counts it.
    keys = rows["cells"].combine_chunks().flatten().to_numpy().reshape(len(ids), TABLES, CELLS_PER_TABLE)
    shared = (keys[a][:, :, :, None] == keys[b][:, :, None, :]).any(axis=3)
    counts = np.where(shared, keys[a], np.iinfo(np.int64).max).min(axis=(1, 2), initial=np.iinfo(np.int64).max) == cell
    a, b = a[counts], b[counts]
    links = np.bincount(a, copies[b], len(ids)) + np.bincount(b, copies[a], len(ids))
    linked = links > 0
    return ids[linked], links[linked].astype(np.int64), _roots((a, b), ids)[linked]


def _compare_pieces(least: float):
    piece = ("size", "cell", "low", "high")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rest: pa.Table | None = None

        def compared(table: pa.Table, last: bool) -> Iterator[pa.RecordBatch]:
            nonlocal rest
            marks = np.stack([table[c].to_numpy() for c in piece])
            starts = np.concatenate([[0], np.flatnonzero((marks[:, 1:] != marks[:, :-1]).any(axis=0)) + 1, [table.num_rows]])
            whole = len(starts) - 1 if last else len(starts) - 2
            rest = table.slice(starts[whole])
            found = [_compare(table.slice(s, e - s), marks[1, s], least) for s, e in zip(starts[:whole], starts[1 : whole + 1], strict=True) if e - s > 1]
            if found:
                yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(c)) for c in zip(*found, strict=True)], names=["id", "links", "root"])

        for batch in batches:
            if batch.num_rows:
                new = pa.Table.from_batches([batch])
                yield from compared(pa.concat_tables([rest, new]) if rest is not None else new, last=False)
        if rest is not None and rest.num_rows:
            yield from compared(rest, last=True)

    return run


def embedding_links(
    vectors: DataFrame, least_cosine: float = LEAST_COSINE, id_col: str = "vec_id", vector_col: str = "embedding"
) -> DataFrame:
    """One row per row of ``vectors``: ``id_col``, ``n_links`` (other vectors
    found with a cosine of at least ``least_cosine``), ``component_id`` (the
    smallest id reachable over links) and ``kept`` (whether that is its own).

    Vectors that are null, empty, zero or hold null or non-finite components
    link with nothing, nor do vectors of different length.  Ids must be
    integers; rows without an id are left out, rows that repeat one count as
    further vectors."""
    rows = vectors.select(F.col(id_col).cast("long").alias("id"), F.col(vector_col).alias("vector")).filter("id is not null")
    merged = rows.groupBy("vector").agg(F.min("id").alias("id"), F.count(F.lit(1)).alias("copies"))
    distinct = cut_lineage(merged.select("id", "copies", "vector", vector_cells("vector").alias("cells")), "lattice-vectors")
    entries = distinct.filter("cells is not null").withColumn("size", F.size("vector")).select("*", F.explode(F.array_distinct("cells")).alias("cell"))

    full = entries.groupBy("size", "cell").agg(F.count(F.lit(1)).alias("n")).filter("n > 1")
    full = full.select("size", "cell", F.ceil(F.col("n") / BLOCK_ROWS).alias("blocks"))
    placed = entries.join(cut_lineage(full, "lattice-cells"), ["size", "cell"]).withColumn("block", F.pmod(F.xxhash64("id"), "blocks"))
    pieces = placed.select("*", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)).alias("with")).select(
        "size", "cell", F.least("block", "with").alias("low"), F.greatest("block", "with").alias("high"), "block", "id", "copies", "cells", "vector"
    )
    piece = ["size", "cell", "low", "high"]
    found = pieces.repartition(*piece).sortWithinPartitions(*piece).mapInArrow(_compare_pieces(least_cosine), "id long, links long, root long")
    found = cut_lineage(found, "lattice-links")

    links = found.groupBy("id").agg(F.sum("links").alias("links"))
    components = connected_components(found.select(F.col("id").alias("src"), F.col("root").alias("dst")))
    alone = F.when(F.col("cells").isNull(), 0).otherwise(F.col("copies") - 1)
    groups = distinct.join(links, "id", "left").join(components, "id", "left").select(
        F.col("vector").alias("same"), F.col("cells").isNotNull().alias("valid"),
        (alone + F.coalesce("links", F.lit(0))).alias("n_links"), F.coalesce("component", "id").alias("component_id"),
    )
    groups = cut_lineage(groups.filter("valid"), "lattice-groups")
    return rows.join(groups, F.col("vector") == F.col("same"), "left").select(
        F.col("id").alias(id_col),
        F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
        F.coalesce("component_id", "id").alias("component_id"),
        (F.coalesce("component_id", "id") == F.col("id")).alias("kept"),
    )


def near_embeddings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Near-duplicate groups of the ``embeddings`` table."""
    return embedding_links(spark.read.parquet(f"{sf_dir}/embeddings.parquet"))
