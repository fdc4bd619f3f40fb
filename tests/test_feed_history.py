"""Tag histories and stale tags on small hand-written feeds."""

from __future__ import annotations

import datetime

from tagmerge.plans.feed_history import device_tag_history, drop_stale_tags
from tagmerge.plans.tables import DEVICE_SCHEMA

FEED = "did string, tags string, os bigint, seq bigint, ts timestamp, src string"


def _ts(day, hour=0):
    return datetime.datetime(2026, 12, day, hour)


def test_periods_run_across_days_and_gaps(spark, scratch):
    rows = [
        ("a-b", "x,y", 1, 1, _ts(1), "s"), ("A-B", "y,x,x", 1, 2, _ts(1, 5), "s"), ("a-B", "x,y", 1, 9, _ts(4), "s"),
        ("A-B", None, 1, 3, _ts(4, 1), "s"), ("A-B", None, 1, 4, _ts(6), "s"), ("A-B", "z", 1, 5, _ts(6, 2), "s"),
        ("A-B", "old", 1, 1, _ts(6, 2), "s"), ("k", None, 1, 1, _ts(2), "s"), ("k", "q", 1, 1, None, "s"), ("", "q", 1, 1, _ts(2), "s"),
    ]
    spark.createDataFrame(rows, FEED).write.parquet(f"{scratch}/tag_feed.parquet")
    out = sorted((tuple(r) for r in device_tag_history(spark, scratch).collect()), key=lambda r: (r[0], r[2]))
    assert out == [
        ("A-B", ["x", "y"], _ts(1), _ts(4, 1)), ("A-B", None, _ts(4, 1), _ts(6, 2)), ("A-B", ["z"], _ts(6, 2), None), ("k", None, _ts(2), None),
    ]


def test_stale_tags_go_once(spark):
    table = spark.createDataFrame([("a", ["new", "old", "stored", "undated"], 1), ("b", ["old"], 2)], DEVICE_SCHEMA)
    feed = spark.createDataFrame(
        [("a", ["old", "new"], _ts(1)), ("a", ["new"], _ts(16)), ("a", ["undated"], None), ("b", ["old"], _ts(2)), ("c", ["x"], _ts(1, 23))],
        "did string, tag array<string>, ts timestamp",
    )
    fresh, stale = drop_stale_tags(table, feed)
    expected = [("a", ["new", "stored", "undated"], 1), ("b", ["old"], 2)]  # exactly 14 days is not too old
    assert sorted(map(tuple, fresh.collect())) == expected and stale.count() == 2
    assert sorted(map(tuple, drop_stale_tags(fresh, feed)[0].collect())) == expected
