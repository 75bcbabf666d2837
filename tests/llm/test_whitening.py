"""Whitening against numpy's own eigenvectors and exact integers. All vectors here are made up."""

from __future__ import annotations

import numpy as np
import pytest

from tripwise.llm import polar, whitening


@pytest.mark.parametrize("values", [[3, 2, 1], [1, 1, 1, 0, 0], [0, 0], [5], [9, 1, 1e-9, 0], list(range(-6, 7)), list(range(40))])
def test_eigenpairs_of_known_spectra(values):
    random = np.random.default_rng(len(values))
    basis = np.linalg.qr(random.normal(size=(len(values),) * 2))[0]
    matrix = (basis * values) @ basis.T
    found, vectors = polar.symmetric_eigenpairs(matrix)
    scale = np.linalg.norm(matrix) + 1e-300
    assert np.allclose(found, sorted(values, reverse=True), atol=1e-13 * scale)
    assert np.linalg.norm(matrix @ vectors - vectors * found) <= 1e-13 * scale
    assert np.allclose(vectors.T @ vectors, np.eye(len(values)), atol=1e-12)


def test_polar_factor_is_the_matrix_sign():
    random = np.random.default_rng(3)
    matrix = random.normal(size=(12, 12))
    values, vectors = np.linalg.eigh(matrix + matrix.T)
    assert np.allclose(polar.polar_factor(matrix + matrix.T), (vectors * np.sign(values)) @ vectors.T, atol=1e-12)


def frame(spark, vectors):
    rows = [(i, None if v is None else [None if x is None else float(x) for x in v], 7, "x") for i, v in enumerate(vectors)]
    return spark.createDataFrame(rows, "vec_id long, embedding array<float>, x int, parts string").repartition(3)


def test_whitened_vectors_match_numpy(spark):
    random = np.random.default_rng(5)
    data = (random.normal(size=(300, 9)) * np.arange(1, 10) + 40).astype(np.float32)
    # A third of the rows repeat one vector, which weighs once.
    odd = [None, [], [1.0] * 8, [float("nan")] * 9, [None] * 9, [float("inf")] + [0] * 8]
    vectors = [*data, *[data[0]] * 150, *odd]
    rows = whitening.whiten(frame(spark, vectors), components=4).collect()
    assert len(rows) == 450 * 4 and len({(r["vec_id"], r["component"]) for r in rows}) == 1800
    grid = np.floor(data.astype(float) * 256).astype(np.int64)
    n, sums = len(grid), grid.sum(axis=0)
    centred = grid - sums / n
    values, basis = np.linalg.eigh(centred.T @ centred / n)
    for component in range(1, 5):
        mine = np.zeros(450)
        for r in rows:
            if r["component"] == component:
                mine[r["vec_id"]] = r["whitened"]
                assert r["explained"] == pytest.approx(values[-component] / values.sum(), rel=1e-12)
                assert r["n"] == n and r["identity_error"] < 1e-10
        want = np.r_[centred, np.repeat(centred[:1], 150, axis=0)] @ basis[:, -component] / np.sqrt(values[-component])
        assert min(np.abs(mine - want).max(), np.abs(mine + want).max()) < 1e-9
    exact = ((n * grid.astype(object) - sums) ** 2).sum(axis=1)
    assert all(r["deviation"] == exact[r["vec_id"]] for r in rows if r["vec_id"] < n)


def test_few_or_equal_vectors_have_no_variance(spark):
    same = whitening.whiten(frame(spark, [[1, 2], [1, 2], None])).collect()
    assert [(r["component"], r["n"], r["deviation"], r["whitened"], r["explained"], r["identity_error"]) for r in same] == [
        (1, 1, 0, None, None, None), (2, 1, 0, None, None, None)] * 2
    flat = {(r["vec_id"], r["component"]): r["whitened"] for r in whitening.whiten(frame(spark, [[0, 0], [1, 1]])).collect()}
    assert abs(flat[0, 1]) == pytest.approx(1) and flat[0, 2] is None
    assert whitening.whiten(frame(spark, [None, [1.0]]).limit(0)).count() == 0


def test_deviations_beyond_64_bits_are_null():
    found = whitening.Whitening(3, np.array([3 * 10**9]), np.eye(1), np.ones(1), np.ones(1)).deviations(np.array([[10**9], [10**9 + 5], [-(10**9)]]))
    assert found == [0, 225, None]
