"""Whitening of embeddings: projections on the principal components, scaled to
unit variance, with Spark's distributed block matrices.

Vectors are put on an integer grid, so that their sums are exact whatever the
order of adding.  The centred rows are indexed and cut into the blocks of a
matrix; its transpose times itself is the scatter matrix, whose size depends
only on the number of dimensions.  That small matrix is decomposed on the
driver, and a second product of block matrices projects all rows.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.ml.functions import array_to_vector
from pyspark.mllib.linalg import DenseMatrix
from pyspark.mllib.linalg.distributed import BlockMatrix, IndexedRowMatrix
from pyspark.mllib.util import MLUtils
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from adlens.workspace import cut_lineage

COMPONENTS = 8

# Grid points per unit, and a shift that keeps values of common embeddings positive.
GRID, SHIFT = 1024, 100_000

# Numbers held by one block of the matrix.
BLOCK_VALUES = 1 << 18

# Blocks whose products are added up by one task.
BLOCKS_PER_TASK = 64

WHITENED = "row long, whitened array<double>"


@dataclass(frozen=True)
class Whitening:
    """What was learnt from ``n`` vectors: per-dimension ``sums``, the share of
    the variance that each component explains, and the largest difference
    between the covariance of the whitened rows and the identity."""

    n: int
    sums: list[int]
    explained: list[float]
    identity_error: float


def on_grid(vector: Column) -> Column:
    """A vector's entries as integers."""
    return F.transform(vector, lambda c: F.floor(c.cast("double") * GRID) + SHIFT)


def usable(vector: Column) -> Column:
    """True for vectors that are not null or empty and hold finite numbers only."""
    odd = lambda c: c.isNull() | F.isnan(c) | (F.abs(c) == float("inf"))
    return F.coalesce((F.size(vector) > 0) & ~F.exists(vector, odd), F.lit(False))


def numbered(rows: DataFrame) -> DataFrame:
    """``rows`` written with a column ``row`` that counts them from 0.

    Rows are numbered within their task first; what the driver adds up is one
    count per task."""
    stored = cut_lineage(rows.withColumn("_at", F.monotonically_increasing_id()), "numbered")
    task = F.shiftright("_at", 33)
    counts = sorted(map(tuple, stored.groupBy(task.alias("task")).count().collect()))
    starts = np.cumsum([0] + [n for _, n in counts]).tolist()
    offsets = stored.sparkSession.createDataFrame([(t, s) for (t, _), s in zip(counts, starts, strict=False)], "_task long, _start long")
    placed = stored.join(F.broadcast(offsets), task == F.col("_task"))
    return placed.withColumn("row", F.col("_start") + F.col("_at") - F.shiftleft("_task", 33)).drop("_at", "_task", "_start")


def block_matrix(rows: DataFrame, n: int, size: int) -> BlockMatrix:
    """The matrix of ``rows`` (``row``, ``vector`` array<double> of ``size``), cut into blocks of whole rows."""
    vectors = rows.select("row", array_to_vector("vector").alias("vector"))
    indexed = IndexedRowMatrix(MLUtils.convertVectorColumnsFromML(vectors, "vector"), n, size)
    return indexed.toBlockMatrix(max(1, BLOCK_VALUES // size), size)


def scatter(matrix: BlockMatrix) -> np.ndarray:
    """The transpose of a tall matrix times itself."""
    blocks = -(-matrix.numRows() // matrix.rowsPerBlock)
    parts = -(-blocks // BLOCKS_PER_TASK)
    # The product is a single block.  Cutting the rows into parts, which only the JVM's method offers, keeps one task
    # from reading them all.
    wrapper, other = matrix.transpose()._java_matrix_wrapper, matrix._java_matrix_wrapper._java_model
    size = matrix.numCols()
    return BlockMatrix(wrapper.call("multiply", other, parts), size, size).toLocalMatrix().toArray()


def whiten(vectors: DataFrame, components: int = COMPONENTS) -> tuple[DataFrame, Whitening]:
    """Project ``vectors`` (``row`` from 0 without gaps, ``vector`` array<long>
    of equal sizes; at least one) on their first ``components`` principal
    components, each scaled to a variance of 1.

    Returns ``row`` and ``whitened`` for every row, and what was learnt.  A
    component without variance, as for a single vector, is NaN in all rows."""
    spark = vectors.sparkSession
    sums = vectors.select(F.posexplode("vector")).groupBy("pos").agg(F.count(F.lit(1)).alias("n"), F.sum("col").alias("sum")).orderBy("pos").collect()
    n, size = sums[0]["n"], len(sums)
    mean = F.array(*[F.lit(s["sum"] / n) for s in sums])
    centred = block_matrix(vectors.select("row", F.zip_with("vector", mean, lambda x, m: x - m).alias("vector")), n, size)

    covariance = scatter(centred) / n
    values, axes = np.linalg.eigh(covariance)
    values, axes = values[::-1][:components], axes[:, ::-1][:, :components]
    flat = values <= np.finfo(float).eps * size * max(values[0], 1.0)
    scaled = np.where(flat, 0.0, axes / np.sqrt(np.where(flat, 1.0, values)))
    block = DenseMatrix(*scaled.shape, scaled.ravel(order="F"))
    projected = centred.multiply(BlockMatrix(spark.sparkContext.parallelize([((0, 0), block)], 1), *scaled.shape))

    error = np.abs(scatter(projected) / n - np.diag(1.0 - flat)).max()
    height, missing = projected.rowsPerBlock, np.where(flat, np.nan, 0.0)
    rows = projected.blocks.flatMap(lambda b: enumerate((b[1].toArray() + missing).tolist(), b[0][0] * height))
    total = np.trace(covariance)
    explained = (np.where(flat, 0.0, values) / (total or 1.0)).tolist()
    return spark.createDataFrame(rows, WHITENED), Whitening(n, [s["sum"] for s in sums], explained, float(error))


def whitened_rows(vectors: DataFrame, components: int = COMPONENTS, id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """One row per usable vector and component: ``id_col``, ``component`` (from
    1), ``n``, ``deviation``, ``whitened``, ``explained`` and ``identity_error``.

    Vectors that are null, empty or hold null or non-finite entries are left
    out, and so are those whose length is not the most common one.  Repeated
    rows count as often as they occur.  ``deviation``, the exact squared
    distance of ``n`` times a vector from the sum of all, is null where 64 bits
    can't hold it; ``whitened`` is null for components without variance."""
    spark, id_type = vectors.sparkSession, vectors.schema[id_col].dataType.simpleString()
    schema = f"`{id_col}` {id_type}, component int, n long, deviation long, whitened double, explained double, identity_error double"
    rows = vectors.select(F.col(id_col).alias("id"), F.col(vector_col).alias("vector")).filter(usable(F.col("vector")))
    common = rows.groupBy(F.size("vector").alias("size")).count().orderBy(F.desc("count"), "size").first()
    if common is None:
        return spark.createDataFrame([], schema)
    grid = numbered(rows.filter(F.size("vector") == common["size"]).select("id", on_grid(F.col("vector")).alias("vector")))
    whitened, learnt = whiten(grid, components)

    sums = F.array(*[F.lit(s).cast("long") for s in learnt.sums])
    apart = F.zip_with("vector", sums, lambda x, s: learnt.n * x - s)
    deviation = F.aggregate(apart, F.lit(0).cast("long"), lambda total, x: F.try_add(total, F.try_multiply(x, x)))
    explained = F.get(F.array(*map(F.lit, learnt.explained)), F.col("component") - 1)
    joined = grid.select("id", "row", deviation.alias("deviation")).join(whitened, "row")
    out = joined.select("id", "deviation", F.posexplode("whitened").alias("pos", "value")).withColumn("component", F.col("pos") + 1)
    return out.select(
        F.col("id").alias(id_col), "component", F.lit(learnt.n).cast("long").alias("n"), "deviation",
        F.when(~F.isnan("value"), F.col("value")).alias("whitened"), explained.alias("explained"), F.lit(learnt.identity_error).alias("identity_error"),
    )


def whitened_embeddings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The first eight whitened components of every embedding."""
    return whitened_rows(spark.read.parquet(f"{sf_dir}/embeddings.parquet"))
