"""Whitening against a full eigendecomposition, with ties, missing variance and odd rows."""

from __future__ import annotations

import numpy as np
import pytest

from ledgerlens.llm import whitening

SCHEMA = "vec_id long, embedding array<float>, n long, component string"


def covariances() -> dict[str, np.ndarray]:
    rng = np.random.default_rng(2)
    turn = np.linalg.qr(rng.standard_normal((40, 40)))[0]
    few = rng.standard_normal((5, 30))
    return {
        "one": np.array([[2.0]]), "plain": np.cov(rng.standard_normal((90, 24)).T), "equal": 3 * np.eye(12),
        "clusters": (turn * ([5.0] * 4 + [3.0] * 16 + [1.0] * 20)) @ turn.T, "few vectors": np.cov(few.T),
        "apart": np.diag([1e8, 1.0, 1e-3]), "nothing": np.zeros((4, 4)),
    }


@pytest.mark.parametrize("name", covariances())
def test_leading_eigenvectors(name):
    matrix = covariances()[name]
    values, vectors = whitening.leading_eigenvectors(matrix, 10)
    full = np.linalg.eigvalsh(matrix)[::-1][:10]
    size = max(full[0], 1e-300)
    assert len(values) == (full > 1e-12 * size).sum()
    assert np.abs(values - full[: len(values)]).max(initial=0) <= 1e-12 * size
    assert np.abs(vectors.T @ vectors - np.eye(len(values))).max(initial=0) <= 1e-12
    assert np.abs(matrix @ vectors - vectors * values).max(initial=0) <= 1e-12 * size


def test_counts_of_eigenvalues_above():
    matrix = covariances()["plain"]
    values = np.linalg.eigvalsh(matrix)
    shifts = np.r_[-1.0, (values[1:] + values[:-1]) / 2, 100.0]
    assert whitening.count_above(*whitening.tridiagonal(matrix), shifts).tolist() == list(range(24, -1, -1))


def test_whitened_vectors(spark):
    rng = np.random.default_rng(7)
    vectors = (rng.standard_normal((400, 40)) * np.linspace(0.1, 2, 40)).astype(np.float32)
    rows = [(i, v.tolist(), 1, "x") for i, v in enumerate(vectors)] + [(5, vectors[5].tolist(), None, None)] * 3
    odd = [(900, None, 1, "x"), (901, [None] * 40, 1, "x"), (902, [float("inf")] * 40, 1, "x"), (903, [], 1, "x"), (904, [1.0], 1, "x")]
    found = whitening.whitened_components(spark.createDataFrame(rows + odd, SCHEMA).repartition(6)).toPandas()

    x = np.floor(64 * np.array([r[1] for r in rows], np.float32).astype(float)).astype(int) + 1_000_000
    n, total = len(x), x.sum(0)
    first = found[found["component"] == 1]
    assert sorted(zip(first["vec_id"], first["deviation"])) == sorted((r[0], int(((n * v - total) ** 2).sum())) for r, v in zip(rows, x))
    variances, directions = np.linalg.eigh(np.cov(x.T, bias=True))
    own = ((x[:400] - total / n) @ directions / np.sqrt(variances))[:, ::-1][:, :32]
    once = found.drop_duplicates(["vec_id", "component"]).pivot(index="vec_id", columns="component", values="whitened").to_numpy()
    assert np.abs(np.abs(once) - np.abs(own)).max() < 1e-8
    assert found["explained"].to_numpy() == pytest.approx((variances[::-1] / variances.sum())[found["component"] - 1], rel=1e-9)
    assert len(found) == 32 * n and set(found["n"]) == {n} and found["identity_error"].max() < 1e-9


def test_sums_of_squares_stay_exact():
    large = np.array([[2**30, 3], [2**33, 1]])
    assert whitening._squares(large) == [2**60 + 9, None]


def test_tables_without_variance_give_no_rows(spark):
    for rows in ([], [(1, None, 1, "x")], [(1, [1.0, 2.0], 1, "x")] * 3):
        assert whitening.whitened_components(spark.createDataFrame(rows, SCHEMA)).collect() == []
