"""Whitening against an eigendecomposition of the exact covariance, on made-up vectors."""

from __future__ import annotations

import math

import numpy as np
import pytest

from ledgerflow.llm import whitening


@pytest.mark.parametrize("size", [1, 2, 7, 64])
def test_factor_and_rotations_give_the_eigenvalues(size):
    draw = np.random.default_rng(size)
    rows = draw.normal(size=(3 * size, size)) * np.logspace(0, -4, size)
    scatter = rows.T @ rows
    factor = whitening.cholesky(scatter)
    assert np.allclose(factor @ factor.T, scatter, rtol=1e-12, atol=1e-14 * scatter.max())
    rotated = whitening.orthogonal_columns(factor)
    products = rotated.T @ rotated
    assert np.abs(products - np.diag(np.diag(products))).max() < 1e-12 * products.max()
    assert np.allclose(np.sort(np.diag(products)), np.linalg.eigvalsh(scatter), rtol=1e-9)


def expected(vectors):
    """Each usable vector's n, exact deviation and place on the components, whose signs are free."""
    good = {k: [math.floor(256 * c) for c in v] for k, v in vectors.items()}
    fitted = np.array(sorted(set(map(tuple, good.values()))))
    n, sums = len(fitted), [int(total) for total in fitted.sum(axis=0)]
    centred = fitted - fitted.mean(axis=0)
    values, axes = np.linalg.eigh(centred.T @ centred / n)
    found = {}
    for k, x in good.items():
        places = (np.array(x) - fitted.mean(axis=0)) @ axes[:, ::-1][:, :4] / np.sqrt(values[::-1][:4])
        found[k] = (n, sum((n * a - s) ** 2 for a, s in zip(x, sums, strict=True)), places)
    return found, values[::-1] / values.sum()


def test_whitened_rows_match_a_plain_computation(spark):
    draw = np.random.default_rng(3)
    vectors = {k: (draw.normal(size=6) * [5, 3, 2, 1, 1, 0.5]).tolist() for k in range(80)}
    vectors |= {100 + k: vectors[7] for k in range(50)}
    rows = [(k, v, 1) for k, v in vectors.items()]
    odd = [None, [], [1.0, None, 0.0, 0.0, 0.0, 0.0], [float("nan")] * 6, [float("inf")] * 6, [1.0, 2.0]]
    frame = spark.createDataFrame(rows + [(900 + k, v, 1) for k, v in enumerate(odd)], "vec_id long, embedding array<double>, component int")
    found: dict = {}
    for row in whitening.whitened(frame, whitening.fit(frame)).orderBy("component").collect():
        found.setdefault(row.vec_id, []).append(row)
    wanted, explained = expected(vectors)
    signs = np.sign([r.whitened for r in found[0]] * wanted[0][2])
    assert found.keys() == wanted.keys()
    for k, (n, deviation, places) in wanted.items():
        assert [(r.component, r.n, int(r.deviation)) for r in found[k]] == [(c, n, deviation) for c in (1, 2, 3, 4)]
        assert np.allclose([r.whitened for r in found[k]] * signs, places, rtol=1e-9, atol=1e-9)
        assert np.allclose([r.explained for r in found[k]], explained[:4], rtol=1e-9)
        assert 0 <= found[k][0].identity_error < 1e-9


def test_large_entries_stay_exact(spark):
    vectors = {1: [2.0**40, 0.0], 2: [-(2.0**41), 3.0], 3: [5.0, 2.0**39]}
    frame = spark.createDataFrame(list(vectors.items()), "vec_id long, embedding array<double>")
    found = {r.vec_id: int(r.deviation) for r in whitening.whitened(frame, whitening.fit(frame)).where("component = 1").collect()}
    assert found == {k: deviation for k, (_, deviation, _) in expected(vectors)[0].items()}


def test_tables_without_variance_give_no_rows(spark):
    frame = spark.createDataFrame([(1, [1.0, 2.0]), (2, [1.0, 2.0]), (3, None)], "vec_id long, embedding array<float>")
    for rows in (frame, frame.limit(0), frame.where("vec_id = 3")):
        assert whitening.whitened(rows, whitening.fit(rows)).count() == 0
