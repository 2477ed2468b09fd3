"""Fingerprints against a direct count, links against all pairs."""

import random

import numpy as np
import xxhash

from adlens.llm.simhash_dedup import fuzzy_keys, simhash_components, text_fingerprint


def _slow_fingerprint(text, k=3):
    words = "".join(c.lower() if "A" <= c <= "Z" else c for c in text).replace("\x0b", " ").replace("\x0c", " ")
    words = [w for w in words.replace("\t", " ").replace("\n", " ").replace("\r", " ").split(" ") if w]
    shingles = [" ".join(words[i : i + k]) for i in range(len(words) - k + 1)] or ([" ".join(words)] if words else [])
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def _groups(ids, prints, bits):
    label = {i: i for i in ids}
    changed = True
    while changed:
        changed = False
        for a in ids:
            for b in ids:
                if (prints[a] ^ prints[b]).bit_count() <= bits and label[a] < label[b]:
                    label[b] = label[a]
                    changed = True
    return label


def test_fingerprint_counts_bits():
    for text in ("", " \t", "One", "Ä b", "a b c", "a b c a b c a b c d", "É x Y\x0bz w"):
        assert text_fingerprint(text, 3) == _slow_fingerprint(text)
    assert text_fingerprint(None, 3) == 0


def test_fingerprints_within_two_bits_share_a_key():
    rng = random.Random(3)
    for _ in range(2000):
        a = rng.getrandbits(64)
        b = a ^ (1 << rng.randrange(64)) ^ (1 << rng.randrange(64))
        keys, used = fuzzy_keys(np.array([a, b], dtype=np.uint64).view(np.int64))
        assert set(keys[0][used[0]]) & set(keys[1][used[1]])


def test_components_equal_all_pairs(spark):
    rng = random.Random(5)
    base = [" ".join(rng.choice("abcdefghij") * 3 for _ in range(400)) for _ in range(6)]
    texts = ["", None, "  ", "one", "One"]
    for text in base:
        for _ in range(12):
            words = text.split()
            for _ in range(rng.randrange(6)):
                words[rng.randrange(len(words))] = "x"
            texts.append(" ".join(words))
    rows = list(enumerate(texts))
    rng.shuffle(rows)
    prints = {i: text_fingerprint(t, 3) for i, t in rows}
    docs = spark.createDataFrame([(i, t, "x", 0) for i, t in rows], "doc_id long, text string, fp string, rep int")
    for bits in (1, 2):
        got = {r["doc_id"]: r for r in simhash_components(docs, max_bits=bits).collect()}
        assert {i: r["component_id"] for i, r in got.items()} == _groups(sorted(prints), prints, bits)
        assert all(int(r["fingerprint"], 16) == prints[i] for i, r in got.items())


def test_odd_rows(spark):
    schema = "doc_id long, text string"
    assert simhash_components(spark.createDataFrame([], schema)).count() == 0
    rows = [(None, "a b c"), (4, "a b c"), (4, "a b c"), (None, "far away from all of them"), (9, "a b c")]
    got = [(r["doc_id"], r["component_id"]) for r in simhash_components(spark.createDataFrame(rows, schema)).collect()]
    assert sorted(got, key=str) == sorted([(None, 4), (4, 4), (4, 4), (None, None), (9, 4)], key=str)
