"""Lattice points and links against brute force."""

import itertools

import numpy as np

from adlens.llm import lattice_dedup
from adlens.llm.lattice_dedup import embedding_links, near_embeddings, nearest_e8


def _brute(vectors, least=0.95):
    unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    near = unit @ unit.T >= least
    np.fill_diagonal(near, False)
    return near


def _labels(near):
    label = np.arange(len(near))
    while True:
        low = np.where(near, label[None, :], len(near)).min(axis=1)
        new = np.minimum(label, low)
        if (new == label).all():
            return label
        label = new


def test_nearest_lattice_point():
    rng = np.random.default_rng(1)
    x = rng.uniform(-0.5, 0.5, (40, 8))
    whole = np.array([p for p in itertools.product((-1, 0, 1), repeat=8) if sum(p) % 2 == 0], dtype=float)
    half = np.array([p for p in itertools.product((-0.5, 0.5), repeat=8) if sum(p) % 2 == 0])
    best = ((x[:, None, :] - np.vstack([whole, half])[None]) ** 2).sum(axis=2).min(axis=1)
    assert np.allclose(((x - nearest_e8(x)[0]) ** 2).sum(axis=1), best)


def test_links_equal_brute_force(spark, sf001):
    rows = spark.read.parquet(f"{sf001}/embeddings.parquet").filter("embedding is not null").orderBy("vec_id").collect()
    near = _brute(np.array([r["embedding"] for r in rows], dtype=np.float64))
    got = {r["vec_id"]: r for r in near_embeddings(spark, sf001).collect()}
    found = np.array([got[r["vec_id"]]["n_links"] for r in rows])
    assert (found <= near.sum(axis=1)).all()
    assert found.sum() >= 0.9 * near.sum()


def test_recall_over_near_cosines(spark):
    rng = np.random.default_rng(5)
    first, noise = rng.normal(size=(2, 400, 64))
    first /= np.linalg.norm(first, axis=1, keepdims=True)
    noise -= (noise * first).sum(axis=1, keepdims=True) * first
    noise /= np.linalg.norm(noise, axis=1, keepdims=True)
    cosines = np.linspace(0.9501, 1, 400)[:, None]
    vectors = np.vstack([first, cosines * first + np.sqrt(1 - cosines**2) * noise])
    near = _brute(vectors)
    assert near.sum() >= 800
    table = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors)], "vec_id long, embedding array<double>")
    found = np.array([r["n_links"] for r in sorted(embedding_links(table).collect())])
    assert (found <= near.sum(axis=1)).all()
    assert found.sum() >= 0.9 * near.sum()


def test_a_large_group_counts_every_link_once(spark, monkeypatch):
    monkeypatch.setattr(lattice_dedup, "BLOCK_ROWS", 16)
    rng = np.random.default_rng(3)
    vectors = np.vstack([c + rng.normal(scale=0.01, size=(n, 12)) for c, n in zip(rng.normal(size=(3, 12)), (150, 40, 1), strict=True)])
    vectors = np.vstack([vectors, vectors[:5], vectors[:5]])
    near = _brute(vectors)
    table = spark.createDataFrame([(i, v.tolist(), 1) for i, v in enumerate(vectors)], "vec_id long, embedding array<double>, cells int")
    got = sorted(embedding_links(table).collect())
    assert [r["n_links"] for r in got] == near.sum(axis=1).tolist()
    assert [r["component_id"] for r in got] == _labels(near).tolist()
    assert [r["kept"] for r in got] == (_labels(near) == np.arange(len(near))).tolist()


def test_odd_vectors_link_with_nothing(spark):
    nan, inf = float("nan"), float("inf")
    odd = [None, [], [0.0, 0.0], [1.0, None], [nan, 1.0], [inf, 1.0], [nan, 1.0], [1.0, 0.0, 0.0]]
    rows = [(i, v) for i, v in enumerate(odd)] + [(20, [1.0, 0.0]), (21, [2.0, 0.0]), (20, [1.0, 0.0]), (None, [1.0, 0.0])]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<float>")
    got = sorted(tuple(r) for r in embedding_links(table).collect())
    assert got == [(i, 0, i, True) for i in range(8)] + [(20, 2, 20, True), (20, 2, 20, True), (21, 2, 20, False)]
    assert embedding_links(table.limit(0)).count() == 0
