"""Whitening against a plain eigendecomposition, on vectors drawn for the test."""

import math

import numpy as np
import pytest

from riverbed.llm.whitening import bidiagonalise, right_vectors, squared_singular_values, whiten_vectors

SCHEMA = "vec_id long, embedding array<float>, id string, steps string, component string"


def table(spark, rows):
    return spark.createDataFrame([(i, None if v is None else [None if c is None else float(c) for c in v], "x", "y", "z") for i, v in rows], SCHEMA)


def brute_force(rows, components):
    grid = {i: np.array([math.floor(64 * float(np.float32(c))) for c in v]) for i, v in rows}
    fit = np.array(sorted({tuple(x) for x in grid.values()}))
    centred = fit - fit.mean(axis=0)
    values, vectors = np.linalg.eigh(centred.T @ centred / len(fit))
    values, vectors = values[::-1][:components], vectors[:, ::-1][:, :components]
    sums = [int(s) for s in fit.sum(axis=0)]
    deviation = {i: sum((len(fit) * int(c) - s) ** 2 for c, s in zip(x, sums)) for i, x in grid.items()}
    return len(fit), deviation, {i: (x - fit.mean(axis=0)) @ vectors / np.sqrt(values) for i, x in grid.items()}, values / (centred**2).sum() * len(fit)


def test_equals_eigendecomposition(spark):
    rng = np.random.default_rng(4)
    rows = [(k, v) for k, v in enumerate(rng.standard_normal((900, 20)) * np.linspace(3, 0.5, 20))]
    rows += [(1000 + k, rows[0][1]) for k in range(300)]
    odd = [(2000, None), (2001, [1.0, None]), (2002, [float("nan")] * 20), (2003, [float("inf")] * 20)]
    found = whiten_vectors(table(spark, rows + odd).repartition(7)).collect()
    n, deviation, whitened, explained = brute_force(rows, 16)
    assert len(found) == 16 * len(rows)
    signs = {r.component: np.sign(r.whitened * whitened[0][r.component - 1]) for r in found if r.vec_id == 0}
    for r in found:
        assert r.n == n and r.deviation == deviation[r.vec_id]
        assert abs(r.whitened * signs[r.component] - whitened[r.vec_id][r.component - 1]) < 1e-8
        assert abs(r.explained - explained[r.component - 1]) < 1e-12 and r.identity_error < 1e-10


def test_deviation_is_exact_beyond_64_bits(spark):
    rows = [(1, [2.0**33, 1.0]), (2, [-(2.0**33), 0.5]), (3, [0.0, 0.25])]
    found = {r.vec_id: int(r.deviation) for r in whiten_vectors(table(spark, rows)).where("component = 1").collect()}
    assert found == brute_force(rows, 1)[1] and max(found.values()) > 2**63


@pytest.mark.parametrize("rows", [[], [(1, None)], [(1, [1.0, 2.0])], [(k, [0.5, 0.5]) for k in range(5)], [(1, [])]])
def test_no_variance_gives_no_rows(spark, rows):
    assert whiten_vectors(table(spark, rows)).collect() == []


def test_shorter_vectors_are_filled_with_zeros(spark):
    full, short = ([(1, [1.0, 0.0]), (2, last), (3, [0.5, 2.0])] for last in ([3.0, 0.0], [3.0]))
    assert whiten_vectors(table(spark, full)).collect() == whiten_vectors(table(spark, short)).collect()


def test_close_singular_values_keep_right_angles():
    rng = np.random.default_rng(2)
    sizes = np.r_[[1, 1, 1, 1 + 1e-9, 1 + 1e-13], np.logspace(-1, -6, 40)]
    r = np.linalg.qr(np.linalg.qr(rng.standard_normal((45, 45)))[0] * sizes @ np.linalg.qr(rng.standard_normal((45, 45)))[0], mode="r")
    diagonal, above, w = bidiagonalise(r)
    values = squared_singular_values(diagonal, above)
    assert np.abs(np.sqrt(values) / np.sort(sizes)[::-1] - 1).max() < 1e-9
    z = w @ right_vectors(diagonal, above, values[:16])
    assert np.abs(z.T @ z - np.eye(16)).max() < 1e-13
    assert np.abs(r.T @ (r @ z) - z * values[:16]).max() < 1e-13
