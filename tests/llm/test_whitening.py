"""Whitening against exact integers and a dense eigenvalue solver."""

import math

import numpy as np
import pytest

from tillroll.llm import whitening

SCHEMA = "vec_id long, embedding array<float>, whitened string"  # the last clashes on purpose


def spectrum(values, seed=1):
    turn, _ = np.linalg.qr(np.random.default_rng(seed).normal(size=(len(values), len(values))))
    return turn @ np.diag(values) @ turn.T


@pytest.mark.parametrize("values", [[9, 5, 4, 1.5, 1, 0.1], [3, 3, 3, 2, 2, 1], [7, 6.999999, 1, 1, 0, 0], [5, 0, 0, 0, 0, 0]])
def test_leading_eigenpairs(values):
    matrix = spectrum(values)
    found, vectors = whitening.leading_eigenpairs(matrix, 4)
    assert np.allclose(found, [v for v in values[:4] if v > 0], rtol=1e-12)
    assert np.allclose(matrix @ vectors.T, vectors.T * found, atol=1e-11)
    assert np.allclose(vectors @ vectors.T, np.eye(len(found)), atol=1e-12)


def test_counts_of_eigenvalues_above_a_shift():
    for seed in range(20):
        matrix = np.random.default_rng(seed).normal(size=(17, 17))
        matrix += matrix.T
        np.fill_diagonal(matrix, 0)  # forces pivots of two
        values = np.linalg.eigvalsh(matrix)
        assert [whitening.eigenvalues_above(matrix, s) for s in (-3, 0, 0.5, 4)] == [(values > s).sum() for s in (-3, 0, 0.5, 4)]


def test_whitened_components_match_brute_force(spark, tmp_path):
    random = np.random.default_rng(2)
    good = (random.normal(size=(300, 12)) @ random.normal(size=(12, 12)) + 3).astype(np.float32)
    good[0] = 0
    rows = [(i, v.tolist(), "x") for i, v in enumerate(good)] + [(7, good[7].tolist(), "x")]
    odd = [(900, None, "x"), (901, [math.nan] * 12, "x"), (902, [1.0, None] * 6, "x"), (903, [math.inf] * 12, "x"), (904, [], None), (905, [1.0], "x")]
    spark.createDataFrame(rows + odd, SCHEMA).repartition(5).write.parquet(f"{tmp_path}/embeddings.parquet")
    found = whitening.whitened_embeddings(spark, str(tmp_path)).collect()

    x = np.floor(np.array([r[1] for r in rows]) * 1024).astype(np.int64) + 100_000
    n, sums = len(x), x.sum(axis=0)
    values, vectors = np.linalg.eigh(np.cov(x.T, bias=True))
    values, vectors = values[::-1], vectors[:, ::-1]
    projected = (x - sums / n) @ vectors / np.sqrt(values)
    assert len(found) == 8 * n
    by_key = {(r.vec_id, r.component): r for r in found}
    sign = {c: np.sign(by_key[1, c].whitened * projected[1, c - 1]) for c in range(1, 9)}
    for place, row in enumerate(rows):
        for c in range(1, 9):
            r = by_key[row[0], c]
            assert (r.n, r.deviation) == (n, sum((n * int(a) - int(s)) ** 2 for a, s in zip(x[place], sums)))
            assert r.whitened == pytest.approx(sign[c] * projected[place, c - 1], abs=1e-9)
            assert r.explained == pytest.approx(values[c - 1] / values.sum(), rel=1e-9)
            assert r.identity_error < 1e-9


def test_sums_of_large_numbers_stay_exact(spark):
    rows = [(i, [2.0**31 * (i % 3), float(i), -(2.0**20) * i]) for i in range(9)]
    vectors = whitening.usable_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>"))
    fitted = whitening.fit_whitening(vectors)
    x = [[int(c * 1024) + 100_000 for c in r[1]] for r in rows]
    sums = [sum(c) for c in zip(*x)]
    found = {r.vec_id: int(r.deviation) for r in whitening.whiten(vectors, fitted).collect()}
    assert found == {i: sum((9 * a - s) ** 2 for a, s in zip(v, sums)) for i, v in enumerate(x)}


@pytest.mark.parametrize("rows", [[], [(1, None)], [(1, [1.0, 2.0])], [(1, [1.0, 2.0]), (None, [1.0, 2.0])]])
def test_tables_without_variance_have_no_components(spark, tmp_path, rows):
    spark.createDataFrame(rows, "vec_id long, embedding array<float>").write.parquet(f"{tmp_path}/embeddings.parquet")
    assert whitening.whitened_embeddings(spark, str(tmp_path)).count() == 0
