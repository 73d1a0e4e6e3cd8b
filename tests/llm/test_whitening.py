"""Whitened embeddings against the linear algebra of numpy."""

from __future__ import annotations

import math

import numpy as np
import pytest

from bronzewing.llm.eigen import leading_eigenvectors
from bronzewing.llm.whitening import whitened, whitened_embeddings


def symmetric(kind: str, n: int = 30) -> np.ndarray:
    a = np.random.default_rng(1).standard_normal((n, n))
    q, _ = np.linalg.qr(a)
    spectrum = {
        "spread": np.arange(1.0, n + 1),
        "equal": np.repeat([5.0, 2.0, 1.0], n // 3),
        "close": 1 + 1e-9 * np.arange(n),
        "low rank": np.r_[np.zeros(n - 4), 1, 1, 2, 1e6],
    }
    return np.diag(np.repeat([3.0, 1.0], n // 2)) if kind == "diagonal" else (q * spectrum[kind]) @ q.T


@pytest.mark.parametrize("kind", ["spread", "equal", "close", "low rank", "diagonal"])
def test_eigenvectors(kind):
    m = symmetric(kind)
    m = (m + m.T) / 2
    values, vectors = leading_eigenvectors(m, 12)
    norm = np.abs(m).max()
    assert np.allclose(values, np.linalg.eigvalsh(m)[::-1][:12], atol=1e-13 * norm * 30, rtol=0)
    assert np.abs(m @ vectors - vectors * values).max() < 1e-12 * norm * 30
    assert np.abs(vectors.T @ vectors - np.eye(12)).max() < 1e-9


def test_one_and_two_dimensions():
    assert leading_eigenvectors(np.array([[4.0]]), 1)[0][0] == pytest.approx(4)
    values, vectors = leading_eigenvectors(np.array([[2.0, 1.0], [1.0, 2.0]]), 2)
    assert values == pytest.approx([3, 1]) and np.abs(vectors) == pytest.approx(np.full((2, 2), 0.5**0.5))


def check(rows, vectors: dict, components: int) -> None:
    """Compare the rows with a plain computation over the vectors, by id."""
    x = np.floor(np.array(list(vectors.values()), dtype=float) * 64).astype(int) + 1_000_000
    n, apart = len(x), len(x) * x - x.sum(axis=0)
    centred = apart / n
    v = centred.T @ centred / n
    values = np.linalg.eigvalsh(v)[::-1]
    got = np.zeros((n, components))
    place = {i: k for k, i in enumerate(vectors)}
    assert len(rows) == n * components
    for r in rows:
        k = place[r.vec_id]
        got[k, r.component - 1] = r.whitened
        assert (r.n, r.deviation) == (n, int((apart[k].astype(object) ** 2).sum()))
        assert r.explained == pytest.approx(values[r.component - 1] / np.trace(v), rel=1e-9) and r.identity_error < 1e-8
    assert np.abs(got.T @ got / n - np.eye(components)).max() < 1e-8
    back = centred.T @ got / n  # each component's direction, times the root of its eigenvalue
    assert np.abs(v @ back - back * values[:components]).max() < 1e-8 * values[0] ** 1.5


def test_odd_vectors(spark):
    pick = np.random.default_rng(3)
    good = {k: [float(c) for c in pick.standard_normal(5) * (1, 2, 3, 4, 5)] for k in range(60)}
    odd = [(100, None), (101, []), (102, [1.0, None, 1.0, 1.0, 1.0]), (103, [math.nan] * 5), (104, [math.inf] * 5), (105, [1.0, 2.0])]
    rows = [(k, v, "x", 1) for k, v in [*good.items(), *odd]]
    df = spark.createDataFrame(rows, "vec_id int, embedding array<double>, vector string, n int").repartition(4)
    check(whitened(df, components=3).collect(), good, 3)
    check(whitened(df).collect(), good, 5)


@pytest.mark.parametrize("vectors", [[], [None], [[1.0, 2.0]], [[1.0, 2.0]] * 9, [[]]])
def test_vectors_without_variance_have_no_components(spark, vectors):
    df = spark.createDataFrame(list(enumerate(vectors)), "vec_id long, embedding array<float>")
    assert whitened(df).count() == 0


def test_stored_embeddings(spark, small):
    source = spark.read.parquet(f"{small}/embeddings.parquet").collect()
    check(whitened_embeddings(spark, small).collect(), {r.vec_id: r.embedding for r in source}, 32)
