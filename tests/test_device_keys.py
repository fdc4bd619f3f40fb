"""Erasing devices and unifying their keys, however their ids are spelled."""

from __future__ import annotations

import glob

from tagmerge.plans.device_keys import erase_from_feed, unify_keys
from tagmerge.plans.tables import DEVICE_SCHEMA

FEED = "did string, os int, tag array<string>, seq bigint"


def _rows(df):
    return {r.did: (r.tag, r.os) for r in df.collect()}


def test_erased_feed_keeps_rows_without_an_id(spark, scratch):
    feed = spark.createDataFrame([("ab-C", 1), ("x", 2), (None, 3), ("", 4)], "did string, seq bigint")
    out = erase_from_feed(spark, feed, spark.createDataFrame([("AB-C",)], "did string"), f"{scratch}/feed")
    assert sorted(r.seq for r in out.collect()) == [2, 3, 4]


def test_unified_keys_merge_spellings_and_stay_as_they_are(spark):
    table = spark.createDataFrame([("ABCD", ["a"], 1), ("abcd", ["b", "a"], 5), ("X-y", None, None), ("Q", ["q"], 7)], DEVICE_SCHEMA)
    feed = spark.createDataFrame([("aBcD", None, ["z", ""], 9), ("abcd", 3, ["c"], 8), ("x-Y", 2, None, 1)], FEED)
    once = unify_keys(table, feed)
    expected = {"abcd": (["", "a", "b", "c", "z"], None), "X-Y": (None, 2), "q": (["q"], 7)}
    assert _rows(once) == expected
    assert _rows(unify_keys(once, feed)) == _rows(unify_keys(once, feed.limit(0))) == expected
