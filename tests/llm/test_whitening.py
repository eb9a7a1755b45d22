"""Whitening against NumPy's own eigenvalues, and odd vectors."""

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from linetally.llm.spectrum import count_above, leading_eigenvectors
from linetally.llm.whitening import (
    comparable_vectors,
    embedding_components,
    fit_whitening,
    identity_error,
    whitened,
)

SCHEMA = "vec_id long, embedding array<float>, whitened string"


@settings(max_examples=60, deadline=None)
@given(st.integers(1, 24), st.integers(0, 24), st.integers(0, 2**32 - 1))
def test_counts_and_vectors_match_a_full_decomposition(size, equal, seed):
    random = np.random.default_rng(seed)
    turned = np.linalg.qr(random.standard_normal((size, size)))[0]
    values = np.sort(random.uniform(-2, 5, size))[::-1]
    values[:equal] = values[0]
    matrix = turned.T @ np.diag(values) @ turned
    matrix = (matrix + matrix.T) / 2
    for shift in (-3.0, float(values.mean()) + 1e-4, 6.0):
        assert count_above(matrix, shift) == (np.linalg.eigvalsh(matrix) > shift).sum()
    found, vectors = leading_eigenvectors(matrix, 6)
    assert np.allclose(found, np.linalg.eigvalsh(matrix)[::-1][:6], atol=1e-12)
    assert np.allclose(vectors @ vectors.T, np.eye(len(vectors)), atol=1e-12)
    assert np.allclose(matrix @ vectors.T, vectors.T * found, atol=1e-12)


def test_whitened_vectors_match_numpy(spark):
    random = np.random.default_rng(3)
    points = (random.standard_normal((500, 6)) @ np.diag([9, 5, 3, 2, 1, 0.5]) + 1000).astype(np.float32)
    # One vector repeated on a third of all rows.
    points[::3] = points[0]
    rows = [(i, [float(x) for x in p], "x") for i, p in enumerate(points)]
    odd = [(None, None, "x"), (-1, [], "x"), (-2, [1.0, None, 1.0, 1.0, 1.0, 1.0], "x"),
           (-3, [float("nan")] * 6, "x"), (-4, [float("-inf")] * 6, "x"), (-5, [1.0, 2.0], "x")]
    table = comparable_vectors(spark.createDataFrame(rows + odd, SCHEMA).repartition(4), "embedding")
    fit = fit_whitening(table, "embedding", 4)
    result = whitened(table, "embedding", fit)
    got = {r.vec_id: r.whitened for r in result.collect()}
    assert result.columns == ["vec_id", "embedding", "whitened"] and sorted(got) == list(range(500))
    exact = points.astype(float)
    values, vectors = np.linalg.eigh(np.cov(exact.T, bias=True))
    expected = (exact - exact.mean(axis=0)) @ vectors[:, ::-1][:, :4] / np.sqrt(values[::-1][:4])
    assert np.allclose(np.abs([got[i] for i in range(500)]), np.abs(expected), atol=1e-7)
    assert identity_error(result, "whitened") < 1e-9


@pytest.mark.parametrize("vectors", [[], [[1.0, 2.0]] * 3, [[1.0, 2.0], [2.0, 4.0], [3.0, 6.0]]])
def test_components_of_flat_or_missing_vectors(spark, tmp_path, vectors):
    rows = [(i, v) for i, v in enumerate(vectors)]
    spark.createDataFrame(rows, "vec_id long, embedding array<float>").write.parquet(f"{tmp_path}/embeddings.parquet")
    result = embedding_components(spark, str(tmp_path)).collect()
    directions = 1 if len(set(map(tuple, vectors))) > 1 else 0
    assert [(r.vec_id, r.component, r.n) for r in sorted(result)] == [(i, 1, 3) for i in range(3 * directions)]
    if result:
        points = 1024 * np.array(vectors) + 100_000
        deviations = ((3 * points - points.sum(axis=0)) ** 2).sum(axis=1)
        assert [r.deviation for r in sorted(result)] == deviations.tolist()
        assert all(abs(r.explained - 1) < 1e-12 and r.identity_error < 1e-12 for r in result)
