import numpy as np
import pytest

from tagmerge.llm import whitening
from tagmerge.llm.symmetric_eigen import decompose
from tagmerge.llm.vectors import fixed_point


@pytest.mark.parametrize("values", [
    np.linspace(1, 50, 40), np.r_[np.ones(20), np.full(20, 1 + 1e-9)], [3, 3, 0, 0, 0], np.logspace(0, 12, 30), [2.0], np.zeros(4),
])
def test_refined_eigenvectors_are_exact_and_orthogonal(values):
    rng, d = np.random.default_rng(3), len(values)
    q, _ = np.linalg.qr(rng.normal(size=(d, d)))
    a = q @ np.diag(values) @ q.T
    found, x = decompose(a)
    size = max(1e-300, np.abs(a).max())
    assert np.abs(found - np.sort(values)[::-1]).max() <= 1e-13 * size
    assert np.abs(x.T @ x - np.eye(d)).max() < 1e-14
    assert np.abs(a @ x - x * found).max() <= 1e-13 * size


def test_whitened_rows_match_a_plain_computation(spark):
    rng = np.random.default_rng(4)
    values = rng.normal(0, 0.2, (300, 12)) @ np.diag(np.linspace(1, 3, 12))
    values[50:200] = values[50]  # copies count once in the fit, and each gets its row
    rows = [(i, [float(x) for x in v], "mine") for i, v in enumerate(values)] + [(7, [float(x) for x in values[7]], "again")]
    rows += [(900, None, ""), (901, [None] * 12, ""), (902, [float("nan")] * 12, ""), (903, [1.0], ""), (904, [], "")]
    vectors = fixed_point(spark.createDataFrame(rows, "vec_id long, embedding array<double>, whitened string"), 64, 1000)
    model = whitening.fit(vectors, 5)
    out = whitening.transform(vectors, model).collect()
    assert sorted(r.vec_id for r in out) == sorted([*range(300), 7])

    x = np.floor(64 * values).astype(np.int64) + 1000
    distinct = np.unique(x, axis=0)
    n, total = len(distinct), distinct.sum(axis=0)
    centred = distinct - total / n
    e, axes = np.linalg.eigh(centred.T @ centred / n)
    e, axes = e[::-1][:5], axes[:, ::-1][:, :5]
    assert model.n == n and model.identity_error < 1e-9 and np.allclose(model.variances, e, rtol=1e-12)
    for r in out:
        assert r.deviation == sum(int(d) ** 2 for d in n * x[r.vec_id] - total)
        assert np.allclose(np.abs(r.whitened), np.abs((x[r.vec_id] - total / n) @ axes / np.sqrt(e)), atol=1e-9)


def test_tables_without_vectors_or_variance_and_with_huge_components(spark):
    schema = "vec_id long, embedding array<double>"
    none = fixed_point(spark.createDataFrame([(1, None)], schema), 64)
    assert whitening.transform(none, whitening.fit(none)).count() == 0
    same = fixed_point(spark.createDataFrame([(1, [1.0, 2.0]), (2, [1.0, 2.0])], schema), 64)
    assert [(r.whitened, r.deviation) for r in whitening.transform(same, whitening.fit(same)).collect()] == [([], 0)] * 2
    huge = fixed_point(spark.createDataFrame([(1, [1e9, 0.0]), (2, [0.0, 1.0]), (3, [1e300, 5.0])], schema), 64)
    out = {r.vec_id: r for r in whitening.transform(huge, whitening.fit(huge)).collect()}
    assert len(out) == 3 and len(out[1].whitened) == 1  # the other variance is lost in rounding
    total = [64 * 10**9 + 2**50, 64 * 6]
    assert out[1].deviation == (3 * 64 * 10**9 - total[0]) ** 2 + total[1] ** 2
