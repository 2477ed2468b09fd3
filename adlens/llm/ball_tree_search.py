"""Ranked lexical search: exact inner products over sparse ball trees.

A document is a sparse vector of its terms' scores, and a query adds up the
scores of its own terms.  Only terms that some query asks for matter, so the
other dimensions are dropped first.  Each task builds ball trees over its
documents: a node knows the centre and the radius of the vectors below it, and
no document there can score more than the centre does plus the radius times
the length of the query.  A query takes nodes best first and stops when no
open node can reach its results so far.  Rounding only ever widens a bound,
and leaves are scored in integers, so the results are exact.

Queries come in blocks of bounded size, each searched over all documents.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from heapq import heappop, heappush

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType

from adlens.workspace import cut_lineage

RESULTS = 10

# Queries searched at a time, and the numbers that one tree may hold.
QUERY_BLOCK = 500
TREE_VALUES = 1 << 22
LEAF_ROWS = 16

# A node is halved if its smaller part would hold less than this fraction of its rows.
LEAST_SPLIT = 16

# A text is cut into terms piece by piece, so that a very long one takes little memory.
CHUNK_BYTES = 1 << 20

# Terms are runs of ASCII letters and digits and of all other characters, in UTF-8; only A to Z are lower-cased.
_TERM_BYTES = bytes(b if b >= 128 or chr(b).isalnum() else 32 for b in range(256)).lower()

MATCHES = "item int, doc_id long, score long"


def terms(text: bytes) -> Iterator[list[bytes]]:
    """The terms of a text, in lists."""
    start = 0
    while start < len(text):
        piece = text[start : start + CHUNK_BYTES].translate(_TERM_BYTES)
        if start + CHUNK_BYTES < len(text):
            end = piece.rfind(b" ") + 1
            while not end:  # a term longer than a chunk
                more = text[start + len(piece) : start + 2 * len(piece)].translate(_TERM_BYTES)
                end = len(piece) + more.find(b" ") + 1 if b" " in more else 0
                piece += more
                if not more:
                    end = len(piece)
            piece = piece[:end]
        start += len(piece)
        yield piece.split()


@dataclass(frozen=True)
class Statistics:
    """Documents with a term, terms in all documents, and the documents that hold each term asked for."""

    documents: int
    terms: int
    holding: np.ndarray

    def weights(self) -> np.ndarray:
        """What a term counts for: more, the fewer documents hold it."""
        return np.array([math.floor(1000 * math.log((2 * self.documents + 2) / (2 * df + 1))) for df in self.holding.tolist()], dtype=np.int64)

    def scores(self, counts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
        """Score of a term that occurs ``counts`` times among the ``sizes`` terms of a document."""
        length = 10 + 90 * sizes * self.documents // max(1, self.terms)
        return 1_000_000_000 * counts // (1000 * counts + 8 * length)


class BallTree:
    """A ball tree over the rows of ``scores`` (documents by terms, integers)
    with terms weighed by ``weights``."""

    def __init__(self, scores: np.ndarray, weights: np.ndarray) -> None:
        self.scores, self.weights = scores, weights
        self.leaves: dict[int, np.ndarray] = {}  # rows by node
        self.children: dict[int, tuple[int, int]] = {}
        centres, radii = [], []
        vectors = scores * weights.astype(np.float64)
        norms = (vectors**2).sum(axis=1)
        waiting = [(0, np.arange(len(scores)))]
        while waiting:
            node, rows = waiting.pop()
            while len(centres) <= node:
                centres.append(None)
                radii.append(0.0)
            inside = vectors[rows]
            centre = inside.mean(axis=0)
            apart = norms[rows] - 2 * (inside @ centre) + centre @ centre
            centres[node] = centre
            radii[node] = math.sqrt(max(0.0, apart.max()) + 1e-12 * norms[rows].max())
            if len(rows) <= LEAF_ROWS:
                self.leaves[node] = rows
                continue
            # Each row goes to the nearer of two ends: the row farthest from the centre and the one farthest from that.
            one = rows[apart.argmax()]
            two = rows[(norms[rows] - 2 * (inside @ vectors[one])).argmax()]
            lean = 2 * (inside @ (vectors[two] - vectors[one])) + norms[one] - norms[two]
            order = np.argsort(lean, kind="stable")
            cut = int((lean < 0).sum())
            if min(cut, len(rows) - cut) < len(rows) // LEAST_SPLIT:  # keeps the tree shallow, and splits equal rows
                cut = len(rows) // 2
            self.children[node] = (len(centres), len(centres) + 1)
            for child, half in zip(self.children[node], (order[:cut], order[cut:]), strict=True):
                centres.append(None)
                radii.append(0.0)
                waiting.append((child, rows[half]))
        self.centres, self.radii = np.array(centres), np.array(radii)

    def bounds(self, queries: list[np.ndarray]) -> np.ndarray:
        """The most that a row below each node can score for each query."""
        most = np.stack([self.centres[:, q].sum(axis=1) + self.radii * math.sqrt(len(q)) for q in queries], axis=1)
        return most * (1 + 1e-9) + 1

    def leaf_scores(self, node: int, query: np.ndarray) -> np.ndarray:
        return self.scores[np.ix_(self.leaves[node], query)].astype(np.int64) @ self.weights[query]


def search(tree: BallTree, ids: list[int | None], queries: list[np.ndarray], best: list[list[tuple]], results: int) -> None:
    """Add the tree's rows to the ``best`` of each query: up to ``results`` of
    ``(-score, has no id, id)``, in order."""
    bounds = tree.bounds(queries)
    for number, query in enumerate(queries):
        found, reach = best[number], bounds[:, number].tolist()
        least = -found[-1][0] if len(found) == results else 1
        open_ = [(-reach[0], 0)]
        while open_ and -open_[0][0] >= least:
            _, node = heappop(open_)
            if node in tree.children:
                for child in tree.children[node]:
                    if reach[child] >= least:
                        heappush(open_, (-reach[child], child))
                continue
            scores = tree.leaf_scores(node, query)
            good = np.flatnonzero(scores >= least)
            if len(good):
                rows = tree.leaves[node][good].tolist()
                found += [(-s, ids[r] is None, ids[r] or 0) for s, r in zip(scores[good].tolist(), rows, strict=True)]
                found.sort()
                del found[results:]
                least = -found[-1][0] if len(found) == results else 1


def _count_terms(slots: dict[bytes, int]):
    """Per document with a term: its id, its number of terms, and which terms asked for it holds how often."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch["doc_id"].to_pylist(), batch["text"], strict=True):
                size, counts = 0, {}
                for part in terms(text.as_py() or b""):
                    size += len(part)
                    for slot in filter(None, map(slots.get, part)):
                        counts[slot] = counts.get(slot, 0) + 1
                if size:
                    rows.append((doc_id, size, [s - 1 for s in counts], list(counts.values())))
            columns = zip(*rows, strict=True) if rows else [[]] * 4
            types = pa.int64(), pa.int64(), pa.list_(pa.int32()), pa.list_(pa.int64())
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types, strict=True)], names=["doc_id", "size", "slots", "counts"])

    return run


def _search_task(queries: list[np.ndarray], statistics: Statistics, results: int):
    """The best documents of one task for each query."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        weights = statistics.weights()
        width = len(weights)
        best: list[list[tuple]] = [[] for _ in queries]
        for batch in batches:
            step = max(LEAF_ROWS, TREE_VALUES // width)
            for start in range(0, batch.num_rows, step):
                part = batch.slice(start, step)
                held = part["slots"].value_lengths().to_numpy()
                rows = np.repeat(np.arange(part.num_rows), held)
                sizes = np.repeat(part["size"].to_numpy(), held)
                scores = np.zeros((part.num_rows, width), dtype=np.int32)
                scores[rows, part["slots"].flatten().to_numpy()] = statistics.scores(part["counts"].flatten().to_numpy(), sizes)
                search(BallTree(scores, weights), part["doc_id"].to_pylist(), queries, best, results)
        found = [(item, None if no_id else doc_id, -score) for item, top in enumerate(best) for score, no_id, doc_id in top]
        columns = zip(*found, strict=True) if found else [[]] * 3
        types = pa.int32(), pa.int64(), pa.int64()
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types, strict=True)], names=["item", "doc_id", "score"])

    return run


@F.arrow_udf(ArrayType(BinaryType()))
def distinct_terms(texts: pa.Array) -> pa.Array:
    return pa.array([sorted({t for part in terms(x.as_py() or b"") for t in part}) for x in texts], pa.list_(pa.binary()))


def _search_block(docs: DataFrame, items: list[tuple[int | None, list[bytes]]], results: int) -> DataFrame:
    """The best ``results`` documents for each of a bounded number of items."""
    spark = docs.sparkSession
    slots = {term: i for i, term in enumerate(sorted({t for _, ts in items for t in ts}), 1)}
    counted = docs.mapInArrow(_count_terms(slots), "doc_id long, size long, slots array<int>, counts array<long>")
    counted = cut_lineage(counted, "term-counts")
    total = counted.agg(F.count(F.lit(1)).alias("documents"), F.coalesce(F.sum("size"), F.lit(0)).alias("terms")).first()
    holding = np.zeros(len(slots), dtype=np.int64)
    for row in counted.select(F.explode("slots").alias("slot")).groupBy("slot").count().collect():
        holding[row["slot"]] = row["count"]
    queries = [np.array([slots[t] - 1 for t in ts], dtype=np.int64) for _, ts in items]
    task = _search_task(queries, Statistics(total["documents"], total["terms"], holding), results)
    found = counted.filter(F.size("slots") > 0).mapInArrow(task, MATCHES)

    order = Window.partitionBy("item").orderBy(F.desc("score"), F.asc_nulls_last("doc_id"))
    ranked = found.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= results)
    ids = spark.createDataFrame([(i, item_id) for i, (item_id, _) in enumerate(items)], "item int, item_id long")
    return ranked.join(F.broadcast(ids), "item").select("item_id", "rank", "doc_id", "score")


def search_documents(docs: DataFrame, items: DataFrame, results: int = RESULTS) -> DataFrame:
    """``item_id``, ``rank`` (from 1), ``doc_id`` and ``score`` of the best
    ``results`` documents (``doc_id``, ``text``) for each of ``items``
    (``item_id``, ``text``); fewer if fewer score above 0.

    Of equal scores, the smaller id comes first, documents without an id last.
    Rows that repeat a ``doc_id`` are ranked each on its own.  Rows that repeat
    an ``item_id``, or have none, are one item with the terms of all.  Null
    texts have no terms.  Ids must be integers."""
    docs = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("binary").alias("text"))
    asked = items.select(F.col("item_id").cast("long"), F.explode(distinct_terms(F.col("text").cast("binary"))).alias("term"))
    asked = asked.groupBy("item_id").agg(F.array_sort(F.collect_set("term")).alias("terms"))
    blocks = -(-asked.count() // QUERY_BLOCK)
    asked = cut_lineage(asked.withColumn("block", F.pmod(F.xxhash64("item_id"), F.lit(max(1, blocks)))), "queries")
    found = docs.sparkSession.createDataFrame([], "item_id long, rank int, doc_id long, score long")
    for block in range(blocks):
        rows = asked.filter(F.col("block") == block).select("item_id", "terms").collect()
        if rows:
            found = found.unionByName(_search_block(docs, [(r["item_id"], [bytes(t) for t in r["terms"]]) for r in rows], results))
    return found


def benchmark_matches(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The ten documents most like each benchmark item."""
    return search_documents(spark.read.parquet(f"{sf_dir}/documents.parquet"), spark.read.parquet(f"{sf_dir}/benchmark.parquet"))
