"""Audiences of tag combinations, counted from bitmaps and by a plain filter."""

from __future__ import annotations

import random
from collections import Counter

from pyspark.sql import functions as F

from tagmerge.plans.audiences import Holds, best_matches, count_audiences, write_tag_index
from tagmerge.plans.tables import DEVICE_SCHEMA


def test_bitmaps_count_like_a_filter(spark, scratch):
    rng = random.Random(1)
    rows = [(f"k{i}", ["common"] * (i % 10 > 0) + rng.sample(["a", "b", "c", ""], rng.randint(0, 4)) or None, 0) for i in range(70_000)]
    rows += [("rare", ["rare", "a", "a", None], 1)]
    table = spark.createDataFrame(rows, DEVICE_SCHEMA).repartition(2)
    table.write.parquet(f"{scratch}/table")
    table = spark.read.parquet(f"{scratch}/table")
    write_tag_index(table, f"{scratch}/index")
    tag = Holds.tag
    cases = {
        "one": (tag("a"), "a"), "both": (tag("a") & tag("b"), "a AND b"), "either": (tag("a") | tag("rare"), "a OR rare"),
        "none": (~(tag("a") | tag("b") | tag("common")), "NOT (a OR b OR common)"), "unknown": (tag("nobody"), "nobody"),
        "others": (~tag("nobody"), "NOT nobody"), "mixed": ((tag("common") & ~tag("a")) | tag(""), "(common AND NOT a) OR empty"),
    }
    held = {c: F.coalesce(F.array_contains("tag", "" if c == "empty" else c), F.lit(False)) for c in ("a", "b", "common", "rare", "nobody", "empty")}
    flags = table.select(*[e.alias(c) for c, e in held.items()])
    expected = flags.select(*[F.count_if(F.expr(sql)).alias(name) for name, (_, sql) in cases.items()]).first().asDict()
    index = spark.read.parquet(f"{scratch}/index")
    assert dict(map(tuple, count_audiences(index, {n: h for n, (h, _) in cases.items()}).collect())) == expected
    assert expected["others"] == 70_001 and expected["none"] > 0
    write_tag_index(table.limit(0), f"{scratch}/empty")
    assert count_audiences(spark.read.parquet(f"{scratch}/empty"), {"one": tag("a")}).first().n_devices == 0


def test_each_task_returns_only_the_best_matches_of_every_list(spark):
    rng, most = random.Random(2), 5
    tags = [f"t{i}" for i in range(12)]
    rows = [(f"d{i:03}", sorted(rng.sample(tags, rng.randint(1, 4)))) for i in range(400)]
    lists = {name: {did for did, _ in rng.sample(rows, 30)} for name in ("a", "b", "c")}
    n_all = Counter(t for _, own in rows for t in own)
    held = {name: Counter(t for did, own in rows if did in lists[name] for t in own) for name in lists}
    expected = {}
    for name, dids in lists.items():
        scores = [(len(dids) * -sum(n_all[t] for t in own) + len(rows) * sum(held[name][t] for t in own), did) for did, own in rows if did not in dids]
        expected[name] = sorted((-score, did) for score, did in scores if score > 0)[:most]
    devices = [(did, own, sum(n_all[t] for t in own), [n for n in lists if did in lists[n]] or None) for did, own in rows]
    table = spark.createDataFrame(devices, "did STRING, tag ARRAY<STRING>, n_all BIGINT, own ARRAY<STRING>").repartition(3)
    counts = spark.createDataFrame([(n, t, c) for n in lists for t, c in held[n].items()], "list_name STRING, one STRING, n_list BIGINT")
    sizes = spark.createDataFrame([(n, len(dids)) for n, dids in lists.items()], "list_name STRING, size BIGINT")
    for cells in (1 << 22, 12):  # all lists at once, and one by one
        found = best_matches(table, counts, sizes, len(rows), most, cells).collect()
        assert len(found) <= 3 * len(lists) * most
        assert {n: sorted((-r.score, r.did) for r in found if r.list_name == n)[:most] for n in lists} == expected
    assert best_matches(table, counts.limit(0), sizes.limit(0), len(rows), most).count() == 0
