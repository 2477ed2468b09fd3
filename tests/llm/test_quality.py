"""Accuracy on labels kept from training, and odd rows."""

import numpy as np
from pyspark.sql import functions as F

from adlens.llm.quality import co_train, fit_quality


def test_views_teach_each_other():
    """With four labels, the strong view's pseudo-labels make the other one useful."""
    rng = np.random.default_rng(4)
    truth = rng.integers(0, 2, 2000).astype(float)
    strong = truth[:, None] * 6 + rng.normal(size=(2000, 2))
    weak = truth[:, None] * 2 + rng.normal(size=(2000, 6))
    few = np.concatenate([np.flatnonzero(truth == 0)[:10], np.flatnonzero(truth == 1)[:10]])
    views, weights, intercept = co_train((strong[few], weak[few]), truth[few], (strong, weak))
    both = np.stack([views[0].logit(strong), views[1].logit(weak)], axis=1) @ weights + intercept
    assert ((both > 0) == truth).mean() > 0.97


def test_held_out_accuracy(spark, sf001):
    folder = sf001.replace("sf0.01", "sf0.1")
    docs, labels = spark.read.parquet(f"{folder}/documents.parquet"), spark.read.parquet(f"{folder}/labels.parquet")
    score = fit_quality(docs, labels.filter(F.crc32(F.col("doc_id").cast("string")) % 4 != 2))
    held = labels.filter(F.crc32(F.col("doc_id").cast("string")) % 4 == 2).select("doc_id", "quality")
    rows = docs.join(held, "doc_id").select("quality", score("text", "source", "lang", "n_chars").alias("score")).collect()
    good = [r["score"] >= 0.5 for r in rows if r["quality"] == 1]
    poor = [r["score"] >= 0.5 for r in rows if r["quality"] == 0]
    assert np.mean(good) > 0.97 and np.mean(poor) < 0.25


def test_odd_rows(spark):
    schema = "doc_id long, text string, source string, lang string, n_chars long, score int"
    docs = spark.createDataFrame([(1, "a", "s", "en", 1, 0), (2, None, None, None, None, 0), (None, "", "s", "x", -5, 0), (1, "a", "s", "en", 1, 0)], schema)
    labels = spark.createDataFrame([(1, 1), (2, 0), (None, 1), (2, None)], "doc_id long, quality int")
    for known in (labels, labels.limit(0)):
        rows = docs.select(fit_quality(docs, known)("text", "source", "lang", "n_chars").alias("p")).collect()
        assert len(rows) == 4 and all(0 <= r["p"] <= 1 for r in rows)
    empty = docs.limit(0)
    assert empty.select(fit_quality(empty, labels)("text", "source", "lang", "n_chars")).count() == 0
