"""Held-out accuracy on the labelled documents, and odd rows."""

import numpy as np

from adlens.llm.logistic import fit_logistic, sigmoid
from adlens.llm.toxicity import document_toxicity, fit_toxicity, ngram_buckets, score_toxicity


def test_logistic_reaches_the_optimum():
    rng = np.random.default_rng(1)
    x = rng.normal(size=(300, 4))
    y = (x @ [2, -1, 0, 0.5] + rng.normal(size=300) > 0.3).astype(float)
    rows, cols = np.repeat(np.arange(300), 4), np.tile(np.arange(4), 300)
    w, b = fit_logistic(rows, cols, x.ravel(), y, 4, steps=2000)
    error = sigmoid(x @ w + b) - y
    assert np.abs(x.T @ error + w).max() < 1e-2 and abs(error.sum()) < 1e-2


def test_long_texts_lose_no_ngram(monkeypatch):
    text = "abcdefgh" * 40 + "xyz"
    whole = set(np.concatenate(list(ngram_buckets(text))))
    monkeypatch.setattr("adlens.llm.toxicity.CHUNK_CHARS", 7)
    assert set(np.concatenate(list(ngram_buckets(text)))) == whole


def test_held_out_accuracy(spark, sf001):
    sf01 = sf001.replace("sf0.01", "sf0.1")
    scored = document_toxicity(spark, sf01)
    labels = spark.read.parquet(f"{sf01}/labels.parquet")
    rows = scored.filter("held_out").join(labels, "doc_id").select("predicted", "toxic").collect()
    toxic = [r["predicted"] for r in rows if r["toxic"] == 1]
    clean = [r["predicted"] for r in rows if r["toxic"] == 0]
    # With about 3,000 labels to learn from, the rarer languages' abuse is only partly seen.
    assert np.mean(toxic) > 0.75 and np.mean(clean) < 0.02


def test_odd_rows(spark):
    docs = spark.createDataFrame([(1, "you fool"), (1, "you fool"), (2, None), (None, ""), (3, "nice day")], "doc_id long, text string")
    labels = spark.createDataFrame([(1, 1), (3, 0), (None, 1), (2, None), (77, 1)], "doc_id long, toxic int")
    scored = score_toxicity(docs, fit_toxicity(docs, labels)).collect()
    assert len(scored) == 5 and all(0 <= r["score"] <= 1 for r in scored)
    none = fit_toxicity(docs.limit(0), labels.limit(0))
    assert [r["score"] for r in score_toxicity(docs, none).collect()] == [0.5] * 5
