import numpy as np

from tagmerge.llm import vector_search as v


def brute_force(rows, asked, k):
    out = set()
    for q, a in asked:
        scored = sorted((-int(np.dot(a, b)), i) for i, b in rows if i != q and len(a) == len(b))[:k]
        out |= {(q, n + 1, i, -s) for n, (s, i) in enumerate(scored)}
    return out


def test_matches_brute_force_with_ties_and_odd_rows(spark, monkeypatch):
    monkeypatch.setattr(v, "BLOCK_ROWS", 90)
    monkeypatch.setattr(v, "BLOCK_QUERIES", 7)
    rng = np.random.default_rng(5)
    values = rng.normal(0, 0.2, (300, 16))
    values[40:90] = values[40]  # many equal vectors
    values[100] = 0
    rows = [(i, [float(x) for x in r]) for i, r in enumerate(values)]
    rows += [(900, None), (920, [None] * 16), (940, [float("nan")] * 16), (960, [float("inf")] * 16), (980, [0.5] * 3), (1000, [])]
    vectors = v.quantised(spark.createDataFrame(rows, "vec_id long, embedding array<float>"))
    known = [(r.vec_id, r.v) for r in vectors.collect()]
    assert {i for i, _ in known} == {*range(300), 980, 1000}
    asked = vectors.where("vec_id % 20 = 0")
    found = {tuple(r) for r in v.search(vectors, asked, 5).collect()}
    assert found == brute_force(known, [x for x in known if x[0] % 20 == 0], 5)
    assert v.search(vectors.limit(0), asked, 5).count() == 0


def test_repeated_ids_and_huge_components(spark):
    rows = [(i, [float(i), 1.0]) for i in range(50)] + [(20, [20.0, 1.0])] * 3 + [(60, [1e9, 1e9]), (61, [-1e9, 5.0]), (62, [1e300, 0.0])]
    vectors = v.quantised(spark.createDataFrame(rows, "vec_id long, embedding array<double>"))
    known = {r.vec_id: r.v for r in vectors.collect()}
    hold = lambda s: max(-(2**63) + 1, min(2**63 - 1, s))
    expected = set()
    for q in (0, 20, 40, 60):
        scored = sorted((-hold(sum(x * y for x, y in zip(known[q], w))), i) for i, w in known.items() if i != q)[:5]
        expected |= {(q, n + 1, i, -s) for n, (s, i) in enumerate(scored)}
    found = [tuple(r) for r in v.search(vectors, vectors.where("vec_id % 20 = 0"), 5).collect()]
    assert len(found) == 20 and set(found) == expected


def test_low_impacts_are_not_read_once_the_best_are_proven():
    rng = np.random.default_rng(7)
    rows = rng.integers(-3, 4, (5000, 64))
    rows[np.arange(5000), rng.integers(0, 64, 5000)] = rng.integers(500, 1000, 5000)
    index = v.ImpactIndex(np.arange(5000), rows)
    query, found, score = index.search(np.arange(5), rows[:5], 10)
    assert index.read < 0.2 * np.count_nonzero(rows)
    exact = rows[:5] @ rows.T
    exact[np.arange(5), np.arange(5)] = -(10**9)
    for q in range(5):
        assert score[query == q].tolist() == np.sort(exact[q])[::-1][:10].tolist()


def test_stops_early_only_when_the_rest_cannot_matter():
    rng = np.random.default_rng(6)
    rows = rng.normal(0, 8, (4000, 64)).astype(np.int32)
    index = v.ImpactIndex(np.arange(4000), rows)
    query, found, score = index.search(np.arange(3), rows[:3], 20)
    exact = rows[:3].astype(int) @ rows.T.astype(int)
    for q in range(3):
        exact[q, q] = -10**9
        assert score[query == q].tolist() == np.sort(exact[q])[::-1][:20].tolist()
