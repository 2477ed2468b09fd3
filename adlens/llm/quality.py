"""Document quality by co-training.

Two classifiers see a document from different sides: one its text, the other
its metadata (source, language and length).  Both start from the labelled
documents.  In each round, each names the unlabelled documents it is sure of,
and these pseudo-labels join the *other* one's training set.  A labelled part
that neither has trained on then calibrates both views and weighs them
against each other.  A view that knows little is never sure, teaches nothing
and gets little weight.

Training takes bounded samples; scoring covers every whole text in one pass.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType

from adlens.llm.logistic import fit_logistic, sigmoid

# Bounds of the fitted model: labelled and unlabelled documents used.
LABELLED_ROWS = 20_000
UNLABELLED_ROWS = 20_000

ROUNDS = 4
SURE = 0.98
KEPT_FROM = 0.5

# Characters that are rare in prose and common in tables, shouting and debris.
ODD_CHARACTERS = "|!%*$&#<>{}=_~^\\"

SOURCE_SLOTS, LANGUAGE_SLOTS = 64, 16


def text_view(text: str | None) -> list[float]:
    """What the text classifier sees: repetition, shouting, odd characters and word shapes."""
    text = text or ""
    words = text.split()
    n = max(1, len(words))
    lines = text.split("\n")
    repeats = sum(a == b for a, b in zip(words, words[1:], strict=False))
    shouted = sum(map(str.isupper, words))
    odd = [min(1.0, text.count(c) / n) for c in ODD_CHARACTERS]
    return [
        np.log1p(len(words)), len(set(words)) / n, repeats / n, shouted / n, len(text) / n / 10, len(set(lines)) / len(lines), sum(odd), *odd
    ]


def metadata_view(source: str | None, lang: str | None, n_chars: int | None) -> list[float]:
    """What the metadata classifier sees: hashed source and language, and length."""
    size = np.log1p(max(0, n_chars or 0))
    slots = [0.0] * (SOURCE_SLOTS + LANGUAGE_SLOTS)
    slots[crc32((source or "").encode()) % SOURCE_SLOTS] = 1.0
    slots[SOURCE_SLOTS + crc32((lang or "").encode()) % LANGUAGE_SLOTS] = 1.0
    return [size, size * size / 10, *slots]


@dataclass(frozen=True)
class View:
    """A linear classifier over standardised features; ``scale`` and ``shift``
    calibrate its log-odds."""

    mean: np.ndarray
    spread: np.ndarray
    weights: np.ndarray
    intercept: float
    scale: float = 1.0
    shift: float = 0.0

    def logit(self, x: np.ndarray) -> np.ndarray:
        raw = np.clip((x - self.mean) / self.spread, -10, 10) @ self.weights + self.intercept
        return np.clip(raw * self.scale + self.shift, -30, 30)


def _dense_fit(x: np.ndarray, y: np.ndarray, l2: float = 1.0) -> tuple[np.ndarray, float]:
    n, width = x.shape
    return fit_logistic(np.repeat(np.arange(n), width), np.tile(np.arange(width), n), x.ravel(), y, width, l2)


def fit_view(x: np.ndarray, y: np.ndarray) -> View:
    mean, spread = x.mean(axis=0), x.std(axis=0) + 1e-3
    return View(mean, spread, *_dense_fit(np.clip((x - mean) / spread, -10, 10), y))


def _calibrated(view: View, x: np.ndarray, y: np.ndarray) -> View:
    scale, shift = _dense_fit(view.logit(x)[:, None], y)
    return View(view.mean, view.spread, view.weights, view.intercept, float(scale[0]), shift)


def co_train(
    labelled: tuple[np.ndarray, np.ndarray], target: np.ndarray, unlabelled: tuple[np.ndarray, np.ndarray], rounds: int = ROUNDS
) -> tuple[tuple[View, View], np.ndarray, float]:
    """Both calibrated views, their weights and the intercept of their sum.
    Every fifth labelled row is kept from training, to calibrate on."""
    kept = np.arange(len(target)) % 5 == 4
    if not kept.any():
        kept[:] = True
    train = ~kept if (~kept).any() else kept
    taught = [np.full(len(unlabelled[0]), np.nan) for _ in range(2)]  # pseudo-labels, by the view that learns from them
    for step in range(rounds + 1):
        views = []
        for side in range(2):
            known = ~np.isnan(taught[side])
            x = np.concatenate([labelled[side][train], unlabelled[side][known]])
            y = np.concatenate([target[train], taught[side][known]])
            views.append(_calibrated(fit_view(x, y), labelled[side][kept], target[kept]))
        if step == rounds or not len(unlabelled[0]):
            break
        for side in range(2):
            chance = sigmoid(views[side].logit(unlabelled[side]))
            taught[1 - side] = np.where(chance >= SURE, 1.0, np.where(chance <= 1 - SURE, 0.0, np.nan))
    both = np.stack([v.logit(x[kept]) for v, x in zip(views, labelled, strict=True)], axis=1)
    weights, intercept = _dense_fit(both, target[kept])
    return (views[0], views[1]), weights, intercept


@F.arrow_udf(ArrayType(DoubleType()))
def text_features(texts: pa.Array) -> pa.Array:
    return pa.array([text_view(t.as_py()) for t in texts], pa.list_(pa.float64()))


def _sample(docs: DataFrame, drawn: DataFrame) -> tuple[tuple[np.ndarray, np.ndarray], np.ndarray]:
    """Both views and the target of the documents in ``drawn``, a bounded table."""
    rows = docs.join(F.broadcast(drawn), "doc_id").select("source", "lang", "n_chars", "quality", text_features("text").alias("x")).collect()
    text = np.array([r["x"] for r in rows]).reshape(len(rows), len(text_view("")))
    metadata = np.array([metadata_view(r["source"], r["lang"], r["n_chars"]) for r in rows]).reshape(len(rows), len(metadata_view("", "", 0)))
    return (text, metadata), np.array([r["quality"] for r in rows], dtype=np.float64)


def fit_quality(
    docs: DataFrame, labels: DataFrame, labelled_rows: int = LABELLED_ROWS, unlabelled_rows: int = UNLABELLED_ROWS
) -> Callable[[Column, Column, Column, Column], Column]:
    """Learn from up to ``labelled_rows`` rows of ``labels`` (``doc_id``,
    ``quality`` 0 or 1) and ``unlabelled_rows`` other documents, both drawn
    evenly by a hash of the id.  Returns the score as a function of the
    columns text, source, lang and n_chars; 0.5 for all without any label."""
    known = labels.select("doc_id", F.col("quality").cast("int").alias("quality")).filter("quality in (0, 1) and doc_id is not null")
    docs = docs.select("doc_id", "text", "source", "lang", "n_chars")
    drawn = lambda table, n: table.orderBy(F.xxhash64("doc_id"), *table.columns).limit(n)
    others = docs.select("doc_id").filter("doc_id is not null").join(known, "doc_id", "left_anti").withColumn("quality", F.lit(-1))
    labelled, target = _sample(docs, drawn(known, labelled_rows))
    unlabelled, _ = _sample(docs, drawn(others, unlabelled_rows))
    model = co_train(labelled, target, unlabelled) if len(target) else None

    @F.arrow_udf(DoubleType())
    def scores(texts: pa.Array, sources: pa.Array, langs: pa.Array, sizes: pa.Array) -> pa.Array:
        if model is None:
            return pa.array(np.full(len(texts), 0.5))
        (text, metadata), weights, intercept = model
        x = np.array([text_view(t.as_py()) for t in texts]).reshape(len(texts), -1)
        rows = zip(sources.to_pylist(), langs.to_pylist(), sizes.to_pylist(), strict=True)
        y = np.array([metadata_view(*r) for r in rows]).reshape(len(texts), -1)
        if not len(texts):
            return pa.array([], pa.float64())
        return pa.array(sigmoid(np.stack([text.logit(x), metadata.logit(y)], axis=1) @ weights + intercept))

    return scores


def document_quality(spark: SparkSession, sf_dir: str) -> DataFrame:
    """``doc_id``, ``score`` (0 to 1, higher is better) and ``keep`` for every document."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    score = fit_quality(docs, spark.read.parquet(f"{sf_dir}/labels.parquet"))
    scored = docs.select("doc_id", score("text", "source", "lang", "n_chars").alias("score"))
    return scored.withColumn("keep", F.col("score") >= KEPT_FROM)
