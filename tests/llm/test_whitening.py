"""Whitened embeddings against a dense eigenvalue solver."""

from __future__ import annotations

import numpy as np

from linkhoard.llm import whitening


def expected(rows, count=4):
    x = np.floor(256 * np.float32([v for _, v in rows]).astype(float)).astype(np.int64)
    fit = np.unique(x, axis=0)
    centred = fit - fit.sum(axis=0) / len(fit)
    values, axes = np.linalg.eigh(centred.T @ centred / len(fit))
    values, axes = values[::-1][:count], axes[:, ::-1][:, :count]
    deviation = ((len(fit) * x - fit.sum(axis=0)) ** 2).sum(axis=1)
    return len(fit), deviation, (x - fit.sum(axis=0) / len(fit)) @ axes / np.sqrt(values), \
        values / centred.var(axis=0).sum()


def test_components_equal_those_of_a_dense_solver(spark):
    rng = np.random.default_rng(1)
    vectors = (rng.normal(size=(700, 40)) * np.linspace(1, 3, 40) @ rng.normal(size=(40, 40)) / 20).astype(np.float32)
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)] + [(i, vectors[3].tolist()) for i in (700, 701)]
    odd = [(800, None), (801, [None] * 40), (802, [float("nan")] * 40), (803, [float("inf")] * 40), (804, [1.0]),
           (805, [])]
    table = spark.createDataFrame([(*r, "a", 1) for r in rows + odd],
                                  "vec_id long, embedding array<float>, component string, n int").repartition(5)
    got = sorted(whitening.whiten(table).collect())
    assert [(r.vec_id, r.component) for r in got] == [(i, c) for i, _ in rows for c in (1, 2, 3, 4)]
    n, deviation, white, explained = expected(rows)
    assert {r.n for r in got} == {n} and [r.deviation for r in got[::4]] == deviation.tolist()
    result = np.array([r.whitened for r in got]).reshape(-1, 4)
    signs = np.sign(result[0] * white[0])
    assert np.abs(result * signs - white).max() < 1e-10
    assert np.allclose([r.explained for r in got[:4]], explained, rtol=1e-12)
    assert len({r.identity_error for r in got}) == 1 and got[0].identity_error < 1e-10


def test_few_vectors(spark):
    schema = "vec_id long, embedding array<double>"
    assert whitening.whiten(spark.createDataFrame([], schema)).count() == 0
    assert whitening.whiten(spark.createDataFrame([(1, [1.0, 2.0]), (2, [1.0, 2.0])], schema)).count() == 0
    rows = whitening.whiten(spark.createDataFrame([(1, [1.0, 1e30]), (2, [3.0, 1e30])], schema)).collect()
    assert [(r.component, abs(round(r.whitened, 9)), r.explained) for r in rows] == [(1, 1, 1)] * 2


def test_close_eigenvalues_are_told_apart():
    rng = np.random.default_rng(2)
    axes = np.linalg.qr(rng.normal(size=(64, 64)))[0]
    values = np.concatenate([[5, 4.99, 4.98, 4.97, 4.96], np.linspace(1, 4.9, 59)])
    matrix = axes * values @ axes.T
    calls = []
    found, vectors = whitening.leading_eigenvectors(lambda b: calls.append(1) or matrix @ b, 64, 4)
    assert np.allclose(found, values[:4], rtol=1e-13)
    assert np.abs(np.abs((vectors * axes[:, :4]).sum(axis=0)) - 1).max() < 1e-12
    assert len(calls) < 80
