"""Ranked search against a direct computation over all documents."""

import math
import re
from collections import Counter

import numpy as np
import pytest

from adlens.llm import ball_tree_search
from adlens.llm.ball_tree_search import BallTree, benchmark_matches, search, search_documents, terms

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def words(text):
    lower = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    return TERM.findall(lower)


def expected(docs, items):
    """Every item's ten best documents by scoring all; ids are unique."""
    counts = {d: Counter(words(t)) for d, t in docs if words(t)}
    total, number = sum(c.total() for c in counts.values()), len(counts)
    holding = Counter(t for c in counts.values() for t in c)
    out = []
    for item, text in items:
        scores = []
        for doc, held in counts.items():
            length = 10 + 90 * held.total() * number // total
            score = 0
            for t in set(words(text)) & held.keys():
                weight = math.floor(1000 * math.log((2 * number + 2) / (2 * holding[t] + 1)))
                score += weight * (10**9 * held[t] // (1000 * held[t] + 8 * length))
            scores.append((-score, doc))
        out += [(item, rank, doc, -s) for rank, (s, doc) in enumerate(sorted(scores)[:10], 1) if s < 0]
    return sorted(out)


def rows(frame):
    return sorted(tuple(r) for r in frame.select("item_id", "rank", "doc_id", "score").collect())


def test_whole_tables(spark, sf001):
    docs, items = (spark.read.parquet(f"{sf001}/{t}.parquet").collect() for t in ("documents", "benchmark"))
    want = expected([(r["doc_id"], r["text"]) for r in docs], [(r["item_id"], r["text"]) for r in items])
    assert len(want) == 400 and rows(benchmark_matches(spark, sf001)) == want


def test_a_tree_leaves_out_nodes_but_no_result():
    rng = np.random.default_rng(3)
    groups = rng.integers(0, 40, 800)
    scores = np.where(rng.random((800, 400)) < 0.02, 9, 0) + 1000 * (np.arange(400) // 10 == groups[:, None])
    tree, visited = BallTree(scores.astype(np.int32), rng.integers(1, 50, 400)), []
    score_leaf = tree.leaf_scores
    tree.leaf_scores = lambda node, query: visited.append(node) or score_leaf(node, query)
    queries = [np.arange(10 * g, 10 * g + 10) for g in range(40)]
    best = [[] for _ in queries]
    search(tree, list(range(800)), queries, best, 5)
    for query, found in zip(queries, best, strict=True):
        total = scores[:, query].astype(np.int64) @ tree.weights[query]
        assert found == sorted((-s, False, i) for i, s in enumerate(total.tolist()) if s > 0)[:5]
    assert len(visited) < len(queries) * len(tree.leaves) / 4


def test_odd_rows_in_several_blocks(spark, monkeypatch):
    monkeypatch.setattr(ball_tree_search, "QUERY_BLOCK", 1)
    monkeypatch.setattr(ball_tree_search, "TREE_VALUES", 1)
    texts = ["Ab, cd", None, "", "-- !", "ab ab É", "é ab", "x" * 3_000_000 + " cd", "cd " * 5000, *["same text"] * 30, "ÀB"]
    docs = spark.createDataFrame([(i, t, 0) for i, t in enumerate(texts)], "doc_id int, text string, rank int")
    asked = [(1, "AB ab"), (2, "é cd"), (3, None), (4, "text"), (5, "nowhere")]
    items = spark.createDataFrame(asked, "item_id int, text string")
    assert rows(search_documents(docs, items)) == expected(list(enumerate(texts)), asked)
    assert search_documents(docs.limit(0), items).count() == search_documents(docs, items.limit(0)).count() == 0


def test_repeated_and_missing_ids(spark):
    docs = spark.createDataFrame([(None, "a b"), (7, "a b"), (7, "a b"), (8, "z")], "doc_id long, text string")
    items = spark.createDataFrame([(None, "a"), (1, "a"), (1, "b")], "item_id long, text string")
    got = search_documents(docs, items).collect()
    assert sorted((str(r["item_id"]), r["rank"], r["doc_id"]) for r in got) == [(i, k, d) for i in ("1", "None") for k, d in ((1, 7), (2, 7), (3, None))]


@pytest.mark.parametrize("size", [1, 3, 10, 1 << 20])
def test_terms_do_not_depend_on_chunks(monkeypatch, size):
    monkeypatch.setattr(ball_tree_search, "CHUNK_BYTES", size)
    text = "One two-three  FÜNF_6, " * 3 + "a" * 25 + " " * 12 + "end"
    assert [t for part in terms(text.encode()) for t in part] == [w.encode() for w in words(text)]
