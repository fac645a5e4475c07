"""Whitening against numpy's own decomposition and exact sums, on made-up vectors."""

from fractions import Fraction

import numpy as np
import pytest

from starkit.llm import whitening

SCHEMA = "vec_id long, embedding array<float>, x string"


def table(spark, rows):
    """With a further column whose name clashes with an inner one."""
    return spark.createDataFrame([(k, v, "taken") for k, v in rows], SCHEMA)


@pytest.fixture
def vectors():
    rng = np.random.default_rng(5)
    data = rng.standard_normal((400, 20)) @ np.diag(np.linspace(2, 0.1, 20)) @ rng.standard_normal((20, 20)) + 300
    rows = [(k, v.astype(np.float32).tolist()) for k, v in enumerate(data)]
    return rows + [(1000 + k, rows[7][1]) for k in range(300)]  # many copies of one vector


def test_same_as_a_whole_decomposition(spark, vectors):
    odd = [(2000, None), (2001, [None] * 20), (2002, [float("nan")] + [0.0] * 19), (2003, [float("inf")] * 20), (2004, [1.0]), (2005, [])]
    out, model = whitening.whitened(table(spark, vectors + odd), components=6)
    got = {r.vec_id: r for r in out.collect()}
    assert set(got) == {k for k, _ in vectors}

    x = {k: np.floor(64 * np.array(v, np.float32).astype(float)).astype(int) for k, v in vectors}
    distinct = np.array(sorted({tuple(v.tolist()) for v in x.values()}))
    n, total = len(distinct), distinct.sum(axis=0)
    assert model.n == n == 400
    centred = distinct - total / n
    values, axes = np.linalg.eigh(centred.T @ centred / n)
    values, axes = values[::-1][:6], axes[:, ::-1][:, :6]
    np.testing.assert_allclose(model.variances, values, rtol=1e-9)
    np.testing.assert_allclose(model.explained, values / np.trace(centred.T @ centred / n), rtol=1e-9)
    assert model.identity_error < 1e-9
    for key, own in x.items():
        assert got[key].deviation == sum((n * int(v) - int(t)) ** 2 for v, t in zip(own, total))
        expected = (own - total / n) @ axes / np.sqrt(values)
        np.testing.assert_allclose(np.abs(got[key].whitened), np.abs(expected), atol=1e-7)


def test_nothing_to_whiten(spark):
    for rows in ([], [(1, None)], [(1, [1.0, 2.0]), (2, [1.0, 2.0])]):
        out, model = whitening.whitened(table(spark, rows))
        assert out.collect() == [] and model is None


def test_fewer_independent_directions_than_components(spark):
    out, model = whitening.whitened(table(spark, [(k, [float(k), 2.0 * k, 5.0]) for k in range(5)]))
    assert len(model.variances) == 1 and model.explained[0] == pytest.approx(1)
    assert all(len(r.whitened) == 1 for r in out.collect())


def test_deviation_beyond_a_long_is_null():
    near, off = np.array([[1, -2], [3_000_000, 4]]), np.array([1, 0])
    n = 1000
    exact = [sum((n * int(v) - int(o)) ** 2 for v, o in zip(row, off)) for row in near]
    assert whitening.deviations(near, n, off) == [exact[0], exact[1] if exact[1] < 2**63 else None]
    assert whitening.deviations(near, 10**9, off)[1] is None


@pytest.mark.parametrize("spectrum", [[3.0], [5, 5, 5], [1, 0, 0, 1], [4, 4, 2, 2, 1], [1e8, 1, 1e-8], [2, -2, 0]])
def test_leading_components_of_awkward_spectra(spectrum):
    rng = np.random.default_rng(2)
    turn = np.linalg.qr(rng.standard_normal((len(spectrum),) * 2))[0]
    a = turn @ np.diag(np.array(spectrum, float)) @ turn.T
    values, vectors = whitening.leading((a + a.T) / 2, 2)
    size = max(map(abs, spectrum))
    np.testing.assert_allclose(values, sorted(spectrum, reverse=True)[:2], atol=1e-13 * size)
    np.testing.assert_allclose(a @ vectors, vectors * values, atol=1e-13 * size)
    np.testing.assert_allclose(vectors.T @ vectors, np.eye(len(values)), atol=1e-13)


def test_mean_is_kept_exact_far_from_zero(spark):
    rows = [(k, [1e4 + k / 64, float(k % 3)]) for k in range(64)]
    _, model = whitening.whitened(table(spark, rows))
    assert [Fraction(int(c)) + Fraction(int(o), model.n) for c, o in zip(model.centre, model.off)][0] == Fraction(64 * 10**4 * 64 + sum(range(64)), 64)
