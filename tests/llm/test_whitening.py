"""Whitening against a full eigendecomposition."""

import numpy as np
import pytest

from tripflow.llm import whitening

SCHEMA = "vec_id long, embedding array<float>"


def _table(spark, vectors, odd=()):
    return spark.createDataFrame([(n, [float(c) for c in v]) for n, v in enumerate(vectors)] + list(odd), SCHEMA)


@pytest.mark.parametrize("width", [1, 2, 5, 20, 64, 130])
def test_leading_eigenvectors_are_exact(width):
    rng = np.random.default_rng(width)
    sample = rng.standard_normal((500, width)) * np.linspace(2, 1, width)
    matrix = sample.T @ sample / 500
    values, found, products = whitening.leading_eigenvectors(lambda block: matrix @ block, width, 4, np.trace(matrix))
    exact, vectors = np.linalg.eigh(matrix)
    assert np.allclose(values, exact[::-1][:4], rtol=1e-13)
    assert np.allclose(np.abs((found * vectors[:, ::-1][:, :4]).sum(axis=0)), 1, atol=1e-12)
    assert np.allclose(products, matrix @ found, atol=1e-12)


def test_whitened_vectors_match_numpy(spark):
    rng = np.random.default_rng(2)
    vectors = (rng.standard_normal((300, 12)) * np.linspace(3, 1, 12)).astype(np.float32)
    vectors[50:150] = vectors[50]  # copies count once in the fit
    odd = [(900, None), (901, []), (902, [None] + [1.0] * 11), (903, [float("nan")] * 12), (904, [float("inf")] * 12), (7, vectors[7].tolist())]
    x = whitening.on_grid(_table(spark, vectors, [(i, v if v is None else [None if c is None else float(c) for c in v]) for i, v in odd]))
    model = whitening.fit(x)
    grid = np.floor(256 * vectors.astype(float))
    distinct = np.unique(grid, axis=0)
    centred = distinct - distinct.mean(axis=0)
    values, directions = np.linalg.eigh(centred.T @ centred / len(distinct))
    assert (model.count, model.sums) == (len(distinct), distinct.sum(axis=0).astype(int).tolist())
    assert np.allclose(model.variances, values[::-1][:4], rtol=1e-12) and model.total_variance == pytest.approx(values.sum(), rel=1e-12)
    assert model.identity_error < 1e-12
    expected = np.abs((grid - distinct.mean(axis=0)) @ directions[:, ::-1][:, :4] / np.sqrt(values[::-1][:4]))
    rows = whitening.whiten(x, model).collect()
    assert len(rows) == 301
    assert all(np.allclose(np.abs(row.whitened), expected[row.vec_id], atol=1e-9) for row in rows)


def test_directions_without_variance_are_left_out(spark):
    one = whitening.on_grid(_table(spark, [[1, 2, 3]] * 5))
    model = whitening.fit(one)
    assert model.count == 1 and model.directions.shape == (3, 0)
    assert {tuple(row.whitened) for row in whitening.whiten(one, model).collect()} == {()}
    line = whitening.on_grid(_table(spark, [[1, 2, 3], [2, 4, 6], [3, 6, 9]]))
    model = whitening.fit(line)
    assert len(model.variances) == 1
    assert sorted(row.whitened[0] for row in whitening.whiten(line, model).collect()) == pytest.approx([-(1.5**0.5), 0, 1.5**0.5])
    assert whitening.fit(whitening.on_grid(_table(spark, []))) is None


def test_narrow_vectors_are_filled_up_with_zeros(spark):
    x = whitening.on_grid(_table(spark, [[1, 2], [1]]))
    assert sorted(row.x for row in x.collect()) == [[256, 0], [256, 512]]


def test_great_numbers_are_summed_exactly(spark):
    x = whitening.on_grid(spark.createDataFrame([(1, [2.0**50, -1.0]), (2, [2.0**50 + 4, 0.0])], "vec_id long, embedding array<double>"))
    assert whitening.fit(x).sums == [2**59 + 1024, -256]
