"""Whitened components against NumPy on the same vectors, and odd rows."""

import numpy as np
from pyspark.sql import functions as F

from adlens.llm import whitening
from adlens.llm.whitening import whitened_embeddings, whitened_rows


def check(got, vectors):
    """``got`` holds the rows for ``vectors``, a dict of usable vectors by id."""
    x = np.array([[int(np.floor(1024 * float(c))) + 100_000 for c in v] for v in vectors.values()])
    n, sums = len(x), x.sum(axis=0)
    centred = x - sums / n
    values, axes = np.linalg.eigh(centred.T @ centred / n)
    want = centred @ axes[:, ::-1][:, :8] / np.sqrt(values[::-1][:8])
    deviation = dict(zip(vectors, ((n * x - sums) ** 2).sum(axis=1).tolist(), strict=True))
    table = {(r["vec_id"], r["component"]): r for r in got}
    assert len(got) == len(table) == n * want.shape[1]
    for c in range(want.shape[1]):
        column = np.array([table[v, c + 1]["whitened"] for v in vectors])
        assert min(np.abs(column - want[:, c]).max(), np.abs(column + want[:, c]).max()) < 1e-8
    for (vec_id, component), r in table.items():
        assert (r["n"], r["deviation"]) == (n, deviation[vec_id]) and r["identity_error"] < 1e-9
        assert np.isclose(r["explained"], values[-component] / values.sum(), rtol=1e-9)


def test_embeddings_table(spark, sf001, monkeypatch):
    monkeypatch.setattr(whitening, "BLOCK_VALUES", 64 * 30)  # many blocks, in several parts
    monkeypatch.setattr(whitening, "BLOCKS_PER_TASK", 4)
    rows = spark.read.parquet(f"{sf001}/embeddings.parquet").collect()
    check(whitened_embeddings(spark, sf001).collect(), {r["vec_id"]: r["embedding"] for r in rows})


def test_odd_rows(spark):
    good = {i: np.random.default_rng(i).normal(size=3).tolist() for i in range(20)}
    odd = [(50, None), (51, []), (52, [1.0, None, 2.0]), (53, [1.0, float("nan"), 0.0]), (54, [float("-inf"), 0.0, 0.0]), (55, [1.0])]
    vectors = spark.createDataFrame([(i, v, 1) for i, v in [*good.items(), *odd]], "vec_id long, embedding array<double>, row int")
    check(whitened_rows(vectors).collect(), good)
    assert whitened_rows(vectors.filter("vec_id >= 50 and vec_id < 55")).count() == 0


def test_vectors_without_variance(spark):
    same = spark.createDataFrame([(1, [1.0, 2.0])] * 3, "vec_id long, embedding array<double>")
    got = whitened_rows(same).collect()
    assert len(got) == 6 and {(r["deviation"], r["whitened"], r["explained"], r["identity_error"]) for r in got} == {(0, None, 0.0, 0.0)}
    line = spark.createDataFrame([(i, [float(i), 0.0]) for i in range(4)], "vec_id long, embedding array<double>")
    got = whitened_rows(line).filter(F.col("whitened").isNotNull()).collect()
    assert {r["component"] for r in got} == {1} and np.isclose(sum(r["whitened"] ** 2 for r in got), 4)
