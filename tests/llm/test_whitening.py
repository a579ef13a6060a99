"""Whitening against a plain eigendecomposition, and the rank-one updates by themselves."""

import math

import numpy as np
import pytest

from velovault.llm import whitening


@pytest.mark.parametrize("size", [1, 2, 9, 40])
def test_spectra_grow_and_join_like_a_full_decomposition(size):
    random = np.random.default_rng(size)
    x = np.floor(random.normal(size=(150, size)) * random.integers(1, 50, size)).astype(np.int64)
    x[:, size // 2] = x[:, 0]  # equal columns, a constant one and repeated rows call for deflation
    x[:, size - 1] = 7
    x[20:30] = x[0]
    parts = [whitening.Spectrum.empty(size) for _ in range(3)]
    for i, row in enumerate(x):
        parts[i % 2].add(row)
    for other in parts[1:]:
        parts[0].join(other)
    found, centred = parts[0], x - x.mean(axis=0)
    scatter = centred.T @ centred
    assert found.n == 150 and (found.sums == x.sum(axis=0)).all()
    assert np.allclose(found.vectors @ np.diag(found.values) @ found.vectors.T, scatter, atol=1e-6 * max(1, np.abs(scatter).max()))
    assert np.allclose(found.vectors.T @ found.vectors, np.eye(size), atol=1e-10)


def expected(x: np.ndarray, components: int):
    different = np.unique(x, axis=0)
    n, mean = len(different), different.mean(axis=0)
    values, vectors = np.linalg.eigh((different - mean).T @ (different - mean) / n)
    values, vectors = values[::-1][:components], vectors[:, ::-1][:, :components]
    return n, (x - mean) @ vectors / np.sqrt(values), values / np.trace((different - mean).T @ (different - mean) / n)


def test_whitened_vectors(spark):
    random = np.random.default_rng(1)
    vectors = random.normal(size=(300, 12)) * np.linspace(1, 3, 12)
    vectors[100:200] = vectors[0]  # a third of all rows are copies
    rows = [(i, v.tolist(), 0, 0) for i, v in enumerate(vectors)]
    odd = [(1000, None), (1001, []), (1002, [1.0] * 11 + [None]), (1003, [math.nan] * 12), (1004, [math.inf] * 12), (1005, [1.0] * 5)]
    rows += [(i, v, 0, 0) for i, v in odd]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>, n int, x int").repartition(20)
    got = whitening.whiten(table).toPandas().sort_values(["id", "component"])
    x = np.floor(vectors * 256).astype(np.int64)
    n, white, explained = expected(x, 4)
    assert got.id.tolist() == np.repeat(np.arange(300), 4).tolist() and (got.n == n).all()
    found = got.whitened.to_numpy().reshape(300, 4)
    found = found * np.sign((found * white).sum(axis=0))
    assert np.allclose(found, white, atol=1e-8)
    assert np.allclose(got.explained[:4], explained, rtol=1e-9) and got.identity_error.max() < 1e-9
    different = np.unique(x, axis=0)
    assert got.deviation[::4].tolist() == ((n * x - different.sum(axis=0)) ** 2).sum(axis=1).tolist()


def test_no_variance_and_no_rows(spark):
    table = spark.createDataFrame([(1, [2.0, 3.0]), (1, [2.0, 3.0]), (None, [2.0, 3.0])], "vec_id long, embedding array<double>")
    rows = whitening.whiten(table).collect()
    assert len(rows) == 6 and all(r.whitened is None and r.explained == 0 and r.deviation == 0 for r in rows)
    assert whitening.whiten(table.limit(0)).count() == 0
