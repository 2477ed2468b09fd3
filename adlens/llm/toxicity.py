"""Toxicity scores from a character n-gram linear classifier whose features
are scaled by naive Bayes log-count ratios.

Training takes a bounded sample of labelled documents.  Spark counts, per
hashed n-gram, how many toxic and how many clean sample documents hold it.
The smoothed log ratio of the two rates is the feature's value wherever the
n-gram occurs, so a linear model starts from the evidence of naive Bayes and
only learns how far to trust each n-gram.  The n-grams whose ratio stands out
most from chance are kept as features.

Scoring is one pass over whole texts: hash every n-gram, look its slot up in
a table, and add each occurring feature's weight once.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, IntegerType

from adlens.llm.logistic import fit_logistic, sigmoid
from adlens.workspace import cut_lineage

NGRAM_SIZES = (3, 4, 5)
BUCKET_BITS = 20
CHUNK_CHARS = 100_000

# Bounds of the fitted model: labelled rows used, and n-gram features kept.
TRAINING_ROWS = 20_000
FEATURES = 4_096

TOXIC_FROM = 0.3


def ngram_buckets(text: str) -> Iterator[np.ndarray]:
    """Hash buckets of all character n-grams of the lower-cased text, padded
    with a space at both ends; long texts come in overlapping pieces."""
    codes = np.frombuffer(f" {text.lower()} ".encode("utf-32-le"), dtype="<u4").astype(np.uint64)
    longest = max(NGRAM_SIZES)
    for start in range(0, len(codes), CHUNK_CHARS):
        part = codes[start : start + CHUNK_CHARS + longest - 1]
        rolling = part
        for size in range(2, longest + 1):
            if len(part) < size:
                break
            rolling = rolling[:-1] * np.uint64(0x100000001B3) + part[size - 1 :]
            if size in NGRAM_SIZES:
                yield ((rolling + np.uint64(size)) * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(64 - BUCKET_BITS)


def present_slots(text: str, slots: np.ndarray) -> np.ndarray:
    """Distinct feature slots (from 0) whose n-grams occur in ``text``;
    ``slots`` maps a bucket to its slot plus one, or to 0."""
    found = [hit[hit > 0] for hit in (slots[b] for b in ngram_buckets(text))]
    return np.unique(np.concatenate(found)) - 1 if found else np.zeros(0, dtype=np.int64)


@dataclass(frozen=True)
class ToxicityModel:
    """``buckets[i]`` is feature i's hash bucket, ``weights[i]`` what it adds."""

    buckets: np.ndarray
    weights: np.ndarray
    intercept: float

    def score(self, text: Column) -> Column:
        """Probability that each text is toxic; a null text counts as empty."""
        slots, weights, intercept = _slot_table(self.buckets), self.weights, self.intercept
        del self

        @F.arrow_udf(DoubleType())
        def scores(texts: pa.Array) -> pa.Array:
            sums = [weights[present_slots(t.as_py() or "", slots)].sum() for t in texts]
            return pa.array(sigmoid(np.array(sums, dtype=np.float64) + intercept))

        return scores(text)


def _slot_table(buckets: np.ndarray) -> np.ndarray:
    slots = np.zeros(1 << BUCKET_BITS, dtype=np.int16)
    slots[buckets] = np.arange(1, len(buckets) + 1)
    return slots


def _count_buckets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Documents per bucket among toxic and clean rows of one partition."""
    counts = np.zeros((2, 1 << BUCKET_BITS), dtype=np.int32)
    for batch in batches:
        for text, toxic in zip(batch["text"], batch["toxic"], strict=True):
            seen = np.unique(np.concatenate([np.zeros(0, np.uint64), *ngram_buckets(text.as_py() or "")]))
            counts[toxic.as_py(), seen.astype(np.int64)] += 1
    used = np.flatnonzero(counts.any(axis=0))
    for part in np.array_split(used, len(used) // 65536 + 1):
        columns = [pa.array(part.astype(np.int32)), pa.array(counts[1, part]), pa.array(counts[0, part])]
        yield pa.RecordBatch.from_arrays(columns, names=["bucket", "toxic", "clean"])


def fit_toxicity(docs: DataFrame, labels: DataFrame, max_rows: int = TRAINING_ROWS, features: int = FEATURES) -> ToxicityModel:
    """Fit on up to ``max_rows`` rows of ``labels`` (``doc_id``, ``toxic`` 0 or
    1), drawn evenly by a hash of the id; labels that are null or name no
    document are left out.  Without any labelled document every score is 0.5."""
    usable = labels.select("doc_id", F.col("toxic").cast("int").alias("toxic")).filter("toxic in (0, 1) and doc_id is not null")
    drawn = usable.orderBy(F.xxhash64("doc_id"), "doc_id", "toxic").limit(max_rows)  # bounded, so it may be broadcast
    sample = cut_lineage(docs.select("doc_id", "text").join(F.broadcast(drawn), "doc_id").select("text", "toxic"), "toxicity-sample")

    totals = {r["toxic"]: r["count"] for r in sample.groupBy("toxic").count().collect()}
    toxic, clean = totals.get(1, 0), totals.get(0, 0)
    counts = sample.repartition(8).mapInArrow(_count_buckets, "bucket int, toxic int, clean int")
    counts = counts.groupBy("bucket").agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean"))
    ratio = F.log((F.col("toxic") + 1) / (toxic + 2)) - F.log((F.col("clean") + 1) / (clean + 2))
    noise = F.sqrt(1 / (F.col("toxic") + 1) + 1 / (F.col("clean") + 1))
    best = counts.select("bucket", ratio.alias("ratio"), (F.abs(ratio) / noise).alias("signal"))
    chosen = best.orderBy(F.desc("signal"), "bucket").limit(features).collect()
    buckets = np.array([r["bucket"] for r in chosen], dtype=np.int64)
    ratios = np.array([r["ratio"] for r in chosen], dtype=np.float64)
    slots = _slot_table(buckets)

    @F.arrow_udf(ArrayType(IntegerType()))
    def slot_lists(texts: pa.Array) -> pa.Array:
        return pa.array([present_slots(t.as_py() or "", slots).astype(np.int32) for t in texts], pa.list_(pa.int32()))

    held = sample.select("toxic", slot_lists("text").alias("slots")).toArrow()
    cols = held["slots"].combine_chunks().flatten().to_numpy().astype(np.int64)
    sizes = held["slots"].combine_chunks().value_lengths().to_numpy()
    rows = np.repeat(np.arange(len(sizes)), sizes)
    target = held["toxic"].to_numpy().astype(np.float64)
    weights, intercept = fit_logistic(rows, cols, ratios[cols], target, len(buckets))
    return ToxicityModel(buckets, weights * ratios, intercept)


def score_toxicity(docs: DataFrame, model: ToxicityModel, threshold: float = TOXIC_FROM) -> DataFrame:
    """``doc_id``, ``score`` and ``predicted`` (1 from ``threshold`` on) for
    every row of ``docs``; repeated rows are scored alike."""
    scored = docs.select("doc_id", model.score(F.col("text")).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= threshold).cast("int"))


def held_out(doc_id: Column) -> Column:
    """The quarter of ids whose labels are kept from training, to test on."""
    return F.coalesce(F.crc32(doc_id.cast("string")) % 4 == 2, F.lit(False))


def document_toxicity(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Toxicity of every document, learnt from the labels outside the held-out quarter."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    labels = spark.read.parquet(f"{sf_dir}/labels.parquet").filter(~held_out(F.col("doc_id")))
    scored = score_toxicity(docs, fit_toxicity(docs, labels))
    return scored.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "score", "predicted")
