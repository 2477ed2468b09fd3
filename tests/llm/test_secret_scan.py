"""Spans against Python's regular expressions.  All credentials are made up."""

import random
import re

from pyspark.sql import functions as F

from adlens.llm import secret_scan
from adlens.llm.secret_scan import SECRET_RULES, read_ledger, redact, scan_versions
from adlens.workspace import new_run_folder

BASE = (
    ("assign", r"""(?:(?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 6),
    ("access", r"(AKIA[A-Z0-9]+)", 20),
    ("hex", r"([0-9a-f]+)", 24),
)


def _spans(text):
    found = []
    for rank, (kind, pattern, least) in enumerate(BASE):
        found += [(m.start(), rank, m.end(), kind) for m in re.finditer(pattern, text or "") if len(m[1]) >= least]
    return sorted(found)


def _texts():
    rng = random.Random(8)
    pieces = ["token", "TOKEN", "apikey", "api_key", "=", ":", " ", '"', "'", "abc", "abcdef0123", "AKIA", "QWERTYUIOP12", "é🙂", "\n", "deadbeef" * 3, "-"]
    return ["", None, "token: token: abcdefgh", "passwd='x'", "AKIA" * 6] + ["".join(rng.choices(pieces, k=rng.randrange(40))) for _ in range(300)]


def test_spans_equal_python(spark):
    texts = _texts()
    docs = spark.createDataFrame(list(enumerate(texts + texts[:50])), "doc_id long, text string").withColumn("blob", F.lit("x"))
    got = {r["doc_id"]: [tuple(s) for s in r["spans"]] for r in scan_versions(docs, new_run_folder(spark, "test")).collect()}
    assert got == {i: _spans(t) for i, t in enumerate(texts + texts[:50])}


def test_only_unseen_content_is_scanned(spark):
    ledger = new_run_folder(spark, "test")
    first = spark.createDataFrame([(1, "token=abcdefgh"), (2, "token=abcdefgh"), (3, "x")], "doc_id long, text string")
    scan_versions(first, ledger)
    assert read_ledger(spark, ledger).count() == 2
    later = first.union(spark.createDataFrame([(None, "new"), (None, "x"), (1, "token=abcdefgh")], first.schema))
    assert sorted(len(r["spans"]) for r in scan_versions(later, ledger).collect()) == [0, 0, 0, 1, 1, 1]
    assert read_ledger(spark, ledger).count() == 3
    # Without rules nothing is found; under their version all contents count as unseen.
    assert scan_versions(later, ledger, SECRET_RULES[:1], "other").count() == 6
    assert read_ledger(spark, ledger, "other").count() == 3
    assert scan_versions(first.limit(0), new_run_folder(spark, "test")).count() == 0


def test_many_unseen_contents(spark, monkeypatch):
    """Beyond the broadcast's bound texts are picked out by marks, with the same result."""
    monkeypatch.setattr(secret_scan, "BROADCAST_UNSEEN", 0)
    docs = spark.createDataFrame([(1, "token=abcdefgh"), (2, "token=abcdefgh"), (3, None)], "doc_id long, text string")
    assert sorted(len(r["spans"]) for r in scan_versions(docs, new_run_folder(spark, "test")).collect()) == [0, 1, 1]


def test_many_unseen_contents_leave_texts_in_place(spark, monkeypatch):
    """Only addresses and matches are shuffled or written, not texts; repeated rows change no span."""
    docs = spark.createDataFrame([(i % 900, f"{i % 900} token=abcdefgh{i % 900} " + "x y " * 20) for i in range(1000)], "doc_id long, text string")
    unseen = docs.select(secret_scan.blob_of(F.col("text")).alias("blob"), F.col("doc_id").alias("id"), "text")
    marked = secret_scan._marked(unseen, unseen.filter("id < 450").select("blob", "id").distinct())
    assert "Exchange hashpartitioning(_bucket" not in marked.filter("id >= 0")._jdf.queryExecution().executedPlan().toString().split("BroadcastExchange")[0]
    ids = [r["id"] for r in marked.select("id").collect()]
    assert {i for i in ids if i < 450} == set(range(450)) and len([i for i in ids if i >= 450]) < 100
    for bound in (0, 100_000):
        monkeypatch.setattr(secret_scan, "BROADCAST_UNSEEN", bound)
        got = sorted((r["doc_id"], *map(tuple, r["spans"])) for r in scan_versions(docs, new_run_folder(spark, "test")).collect())
        assert got == sorted((i % 900, *_spans(f"{i % 900} token=abcdefgh{i % 900} ")) for i in range(1000))


def test_redacted_text_holds_no_secret(spark):
    docs = spark.createDataFrame([(t,) for t in _texts()], "text string").select("text", redact(F.col("text")).alias("safe"))
    for row in docs.collect():
        if not _spans(row["text"]):
            continue
        for start, _, end, _ in _spans(row["text"]):
            assert row["text"][start:end] not in row["safe"]
