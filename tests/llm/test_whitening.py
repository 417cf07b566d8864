"""Whitened vectors against plain linear algebra, and odd rows."""

import numpy as np
import pytest

from shelfmark.llm.whitening import principal_directions, whiten

SCHEMA = "vec_id bigint, embedding array<float>, n bigint, component string"


def _matrices():
    rng = np.random.default_rng(3)
    turn = np.linalg.qr(rng.normal(size=(30, 30)))[0]
    near = np.diag(np.abs(np.arange(21) - 10.0) + 20) + np.diag(np.ones(20), 1) + np.diag(np.ones(20), -1)
    return {"random": rng.normal(size=(60, 60)), "equal values": turn @ np.diag([5.0] * 12 + [1.0] * 18) @ turn.T,
            "diagonal": np.diag([3.0, 3, 3, 1, 1, 1, 0, 0]), "nearly equal values": np.linalg.cholesky(near).T,
            "few rows": np.vstack([rng.normal(size=(6, 40)), np.zeros((34, 40))]), "nothing": np.zeros((4, 4)),
            "many sizes": rng.normal(size=(25, 25)) * np.logspace(0, -12, 25), "single": np.array([[2.0]])}


@pytest.mark.parametrize("name", list(_matrices()))
def test_directions_are_singular_vectors(name):
    a = _matrices()[name]
    values, directions, total = principal_directions(a, 16)
    exact = np.linalg.svd(a, compute_uv=False) ** 2
    assert np.allclose(values, exact[:len(values)], rtol=1e-12, atol=0)
    assert len(values) == min(16, int((exact > exact[0] * 1e-26).sum()))
    assert np.isclose(total, exact.sum()) and np.allclose(directions.T @ directions, np.eye(len(values)), atol=1e-10)
    assert np.abs(a.T @ a @ directions - directions * values).max(initial=0) <= 1e-12 * exact[0]


def test_whitened_rows_equal_plain_linear_algebra(make):
    rng = np.random.default_rng(4)
    vectors = (rng.normal(size=(300, 24)) @ rng.normal(size=(24, 24)) / 5).astype(np.float32)
    vectors[7] = vectors[8]  # one of them counts for the fit
    rows = [(i, v.tolist(), 1, "x") for i, v in enumerate(vectors)]
    odd = [(900, None, 1, "x"), (901, [None] * 24, 1, "x"), (902, [float("nan")] * 24, 1, "x"),
           (903, [float("inf")] * 24, 1, "x"), (904, [1.0, 2.0], 1, "x"), (905, [], 1, "x")]
    found = whiten(make(rows + rows[:1] + odd, SCHEMA)).collect()
    x = np.floor(vectors.astype(float) * 64).astype(int) + 1_000_000
    fit = np.unique(x, axis=0)
    n, total = len(fit), fit.sum(axis=0)
    values, directions = np.linalg.eigh(np.cov(fit.T, bias=True))
    values, directions = values[::-1], directions[:, ::-1]
    assert n == 299 and len(found) == 301 * 16
    for k in range(16):
        got = {r.vec_id: r for r in found if r.component == k + 1}
        want = (x - total / n) @ directions[:, k] / values[k] ** 0.5
        have = np.array([got[i].whitened for i in range(300)])
        assert min(np.abs(have - want).max(), np.abs(have + want).max()) < 1e-8
        assert np.isclose(got[0].explained, values[k] / values.sum(), rtol=1e-9)
    for r in found:
        assert r.n == n and r.identity_error < 1e-9
        assert r.deviation == sum((n * int(a) - int(s)) ** 2 for a, s in zip(x[r.vec_id], total))


def test_vectors_without_variance_give_no_rows(make):
    assert whiten(make([], SCHEMA)).collect() == []
    assert whiten(make([(1, None, 1, "x")], SCHEMA)).collect() == []
    assert whiten(make([(1, [1.0, 2.0], 1, "x"), (2, [1.0, 2.0], 1, "x")], SCHEMA)).collect() == []
    two = whiten(make([(1, [1.0, 2.0], 1, "x"), (None, [3.0, 2.0], 1, "x")], SCHEMA)).collect()
    assert sorted(round(abs(r.whitened), 9) for r in two) == [1, 1] and {r.vec_id for r in two} == {1, None}


def test_deviation_beyond_a_long_is_null(make):
    rows = [(i, [float(2 ** 28 * i), 1.0], 1, "x") for i in range(3)]
    assert {r.deviation for r in whiten(make(rows, SCHEMA)).collect() if r.vec_id != 1} == {None}
