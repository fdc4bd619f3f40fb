import random
import re

import numpy as np
import pyarrow as pa

from tagmerge.llm import components, near_duplicates


def least_reachable(nodes, links):
    found = {n: n for n in nodes}
    changed = True
    while changed:
        changed = False
        for a, b in links:
            low = min(found[a], found[b])
            changed |= found[a] != low or found[b] != low
            found[a] = found[b] = low
    return found


def brute_force(rows):
    sets = {}
    for i, text in rows:
        words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        sets[i] = {tuple(words[k : k + 5]) for k in range(max(1, len(words) - 4))} if words else set()
    alike = lambda a, b: 100 * len(a & b) >= 75 * len(a | b) and len(a) > 0
    found = least_reachable(sets, [(i, j) for i in sets for j in sets if i < j and alike(sets[i], sets[j])])
    return {(i, len(s), found[i], found[i] == i) for i, s in sets.items()}


def test_groups_match_brute_force(spark):
    rng = random.Random(9)
    rows, number = [], iter(rng.sample(range(10_000), 400))
    for _ in range(60):
        words = [f"W{rng.randrange(400)}" for _ in range(rng.choice([1, 3, 4, 5, 6, 40, 90, 200]))]
        for _ in range(rng.choice([1, 1, 2, 5])):
            copy = list(words)
            for _ in range(int(len(words) * rng.choice([0, 0, 0.005, 0.02, 0.05]))):
                copy[rng.randrange(len(copy))] = f"x{rng.randrange(10**6)}"
            rows.append((next(number), rng.choice([" ", "\n"]).join(copy).swapcase()))
    rows += [(20_000, None), (20_001, ""), (20_002, " \t"), (20_003, "É a"), (20_004, "é a"), (20_005, "É A")]
    docs = spark.createDataFrame([(*r, 0) for r in rows], "doc_id long, text string, n_shingles int").repartition(4)
    found = {tuple(r) for r in near_duplicates.find_groups(docs).collect()}
    assert found == brute_force(rows)


def test_many_noisy_copies_and_repeated_rows(spark):
    rng = random.Random(2)
    words = [f"w{i}" for i in range(150)]
    rows = [(i, " ".join(f"x{rng.randrange(10**6)}" if rng.random() < 0.006 else w for w in words)) for i in range(150)]
    rows += [(900, "same text here")] * 3 + [(None, "same text here")]
    found = near_duplicates.find_groups(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert len(found) == len(rows)
    expected = {(i, c) for i, _, c, _ in brute_force([r for r in rows if r[0] is not None])}
    assert {(r.doc_id, r.component_id) for r in found if r.doc_id is not None} == expected
    assert [r.component_id for r in found if r.doc_id is None] == [None]
    assert near_duplicates.find_groups(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_links_that_no_pivot_has(spark, monkeypatch):
    # One bucket for all: a family of copies, unrelated texts, and chains of links among these.
    signatures = near_duplicates._signatures
    monkeypatch.setattr(near_duplicates, "_signatures", lambda texts: [*signatures(texts)[:3], pa.array([[1]] * len(texts), pa.list_(pa.int64()))])
    rows = [(i, " ".join([*(f"w{k}" for k in range(60)), f"end{i}"])) for i in range(40)]
    for chain in range(12):
        rows += [(100 + 10 * chain + i, " ".join(f"c{chain}x{k}" for k in range(6 * i, 6 * i + 60))) for i in range(3)]
    for repeats in (1, 20):
        docs = spark.createDataFrame(rows[:40] + rows[40:] * repeats, "doc_id long, text string")
        assert {tuple(r) for r in near_duplicates.find_groups(docs).collect()} == brute_force(rows)


def test_repeated_rows_are_kept_once(spark):
    rows = [(1, "same text here", "x")] * 3 + [(2, "same text here", "x"), (3, "another one", "x")]
    rows += [(None, "no id", "x")] * 3 + [(None, "no id either", "x")]
    left = near_duplicates.drop_duplicates(spark.createDataFrame(rows, "doc_id long, text string, source string"))
    expected = [(1, "same text here", "x"), (3, "another one", "x"), (None, "no id", "x"), (None, "no id either", "x")]
    assert sorted(map(tuple, left.collect()), key=str) == sorted(expected, key=str)


def test_minima_and_maxima_agree_as_often_as_the_sets_are_similar(monkeypatch):
    monkeypatch.setattr(near_duplicates, "BANDS", 400)
    monkeypatch.setattr(near_duplicates, "BAND_VALUES", 2)
    words = [f"w{i}" for i in range(1004)]
    texts = pa.array([" ".join(words), " ".join(words[:854] + [f"y{i}" for i in range(150)])])
    keys = near_duplicates.band_keys(*near_duplicates.shingles(texts))
    assert abs(np.mean(keys[0] == keys[1]) - (850 / 1150) ** 2) < 0.08


def test_components_of_a_long_path_and_a_hub(spark, scratch):
    links = [(i, i + 1) for i in range(1, 40)] + [(100, i) for i in range(101, 160)] + [(159, 90), (5, 5)]
    found = components.connected_components(spark.createDataFrame(links, "a long, b long"), f"{scratch}/c").collect()
    expected = least_reachable({x for link in links for x in link}, links)
    assert {r.node: r.component for r in found} == {n: c for n, c in expected.items() if n != c}
