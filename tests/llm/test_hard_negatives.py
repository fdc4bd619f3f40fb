import numpy as np

from tagmerge.llm import hard_negatives as h
from tagmerge.llm.vectors import fixed_point


def brute_force(rows, is_anchor, positives=5, negatives=10, low=30, high=90):
    out = set()
    for a, label, v in rows:
        if not is_anchor(a):
            continue
        scored = sorted((-sum(x * y for x, y in zip(v, w)), i, m) for i, m, w in rows if i != a and len(w) == len(v))
        for s, p, _ in [r for r in scored if r[2] == label][:positives]:
            fitting = [(-t, i) for t, i, m in scored if m != label and low * -s <= 100 * -t <= high * -s]
            out |= {(a, p, n + 1, i, -s, t) for n, (t, i) in enumerate(fitting[:negatives])}
    return out


def embeddings(spark):
    rng = np.random.default_rng(8)
    centres = rng.normal(0, 0.3, (4, 11))
    labels = rng.integers(0, 4, 400)
    values = centres[labels] + rng.normal(0, 0.2, (400, 11))
    values[100:180], labels[100:140] = values[100], 1  # equal vectors under several labels
    rows = [(i, [float(x) for x in v], int(m)) for i, (v, m) in enumerate(zip(values, labels))]
    rows += [rows[0], rows[3], (1000, None, 1), (1020, [float("inf")] * 11, 1), (1040, rows[5][1], None), (None, rows[5][1], 1)]
    rows += [(1060, [1e9] * 11, 2), (1080, [0.5], 3), (1081, [0.25], 3), (1082, [0.125], 1), (1100, [0.0] * 11, 0)]
    return fixed_point(spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int"), 256)


def test_matches_brute_force_with_ties_copies_and_odd_rows(spark, monkeypatch):
    monkeypatch.setattr(h, "ANCHORS_AT_ONCE", 6)
    vectors = embeddings(spark)
    rows = {r.vec_id: (r.vec_id, r.label, r.v) for r in vectors.where("vec_id IS NOT NULL AND label IS NOT NULL").collect()}
    found = [tuple(r) for r in h.mine(vectors, "vec_id % 20 = 0").collect()]
    expected = brute_force(list(rows.values()), lambda i: i % 20 == 0)
    assert len(found) == len(set(found)) and set(found) == expected
    assert any(a == 1080 for a, *_ in found)
    assert h.mine(vectors.limit(0), "vec_id % 20 = 0").count() == 0


def test_a_search_ends_once_nothing_better_can_follow():
    rng = np.random.default_rng(9)
    centres = rng.normal(0, 300, (40, 16))
    vectors = (centres[rng.integers(0, 40, 50_000)] + rng.normal(0, 5, (50_000, 16))).astype(np.int64)
    centroids = h.fit_centroids(vectors[:5000, :8]), h.fit_centroids(vectors[:5000, 8:])
    index = h.MultiIndex(np.arange(50_000), np.zeros(50_000, int), vectors, centroids)
    bounds = [bound for bound, *_ in index.cells(vectors[0])]
    assert bounds == sorted(bounds, reverse=True)
    none = np.zeros(0, np.int64)
    one = h.Wanted(0, 0, vectors[0], True, np.array([-(2**63)]), np.array([2**63 - 1]), [none], [none])
    assert one.search(index, 5) < 25_000
    scores = vectors @ vectors[0]
    assert one.ids[0].tolist() == [i for i in np.lexsort((np.arange(50_000), -scores)) if i != 0][:5]
