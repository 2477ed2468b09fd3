"""Exact duplicates against a direct grouping, and the perfect hash on its own."""

import hashlib
import re
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from adlens.llm import exact_dedup
from adlens.llm.exact_dedup import duplicate_documents, exact_duplicates, perfect_hash, slots_of


def expected(rows):
    """doc_id, keep_id, group_size, kept and digest by a plain grouping; ids are unique."""
    groups = defaultdict(list)
    for doc_id, text in rows:
        groups[re.sub(r"[\x20\x09-\x0D]", "", text or "")].append((-len(text or ""), doc_id))
    out = []
    for text, members in groups.items():
        keep = min(members)[1]
        out += [(i, keep, len(members), i == keep, hashlib.sha256(text.encode()).hexdigest()) for _, i in members]
    return sorted(out)


def test_perfect_hash_gives_each_digest_its_own_slot():
    words = np.random.default_rng(1).integers(0, 1 << 63, (5000, 4), dtype=np.uint64)
    levels = perfect_hash(words)
    assert sorted(slots_of(words, levels)) == list(range(5000))
    assert max(slots_of(words + np.uint64(1), levels)) < 5000
    assert perfect_hash(words[:0]) == []


@pytest.mark.parametrize("earlier", [None, "doc_id % 2 = 0", "doc_id > 3", "true"])
def test_groups_do_not_depend_on_the_history(spark, monkeypatch, earlier):
    monkeypatch.setattr(exact_dedup, "SHARD_DIGESTS", 3)
    texts = ["a b", "ab", "a\tb\n", None, "", " \r\x0b\x0c", "A b", "é　", "é", "x" * 100_000, "x " * 100_000, "ab", "a b", "\x00"]
    rows = list(enumerate(texts))
    docs = spark.createDataFrame([(i, t, "k", 1) for i, t in rows], "doc_id int, text string, digest string, row int")
    got = exact_duplicates(docs, None if earlier is None else F.expr(earlier)).withColumn("digest", F.lower(F.hex("digest")))
    assert sorted(map(tuple, got.collect())) == expected(rows)


def test_one_row_stays_where_ids_repeat_or_lack(spark):
    docs = spark.createDataFrame([(None, "ab"), (5, "a b"), (5, "a b"), (None, "zz"), (None, "z z"), (2, "b")], "doc_id long, text string")
    got = sorted((str(r["keep_id"]), r["group_size"], r["kept"]) for r in exact_duplicates(docs, F.col("doc_id") == 5).collect())
    assert got == [("2", 1, True), ("5", 3, False), ("5", 3, False), ("5", 3, True), ("None", 2, False), ("None", 2, True)]
    assert exact_duplicates(docs.limit(0)).count() == 0


def test_whole_table(spark, sf001):
    rows = [(r["doc_id"], r["text"]) for r in spark.read.parquet(f"{sf001}/documents.parquet").collect()]
    assert sorted(map(tuple, duplicate_documents(spark, sf001).collect())) == expected(rows)
