"""Whole jobs on small tables the tests write: resumable replays and the file loader."""

from __future__ import annotations

import datetime
import glob
import json
import os

import pytest
from tagmerge.jobs import expected_sql
from tagmerge.plans.device_loads import export_to_keyed_store, load_feed, load_feed_upsert, replay_daily_loads
from tagmerge.plans.tables import DEVICE_SCHEMA
from tagmerge.sources.snapshots import SnapshotStore
from tests.conftest import data_root

FEED = "did string, tags string, os bigint, seq bigint, ts timestamp, src string"


def _ts(day, hour=0):
    return datetime.datetime(2026, 12, day, hour)


def _tables(spark, folder, feed_rows):
    spark.createDataFrame([("k1", ["old"], 0), ("k9", ["keep"], 9)], DEVICE_SCHEMA).write.parquet(f"{folder}/device_tags.parquet")
    spark.createDataFrame(feed_rows, FEED).write.parquet(f"{folder}/tag_feed.parquet")


ROWS = [
    ("k1", "a", 1, 50, _ts(1), "sdk"),
    ("k1", "b", 2, 10, _ts(2), "sdk"),  # later day, smaller seq: still wins
    ("k2", "x", 3, 5, _ts(2, 5), "s2s"),
    ("k2", "y", 4, 9, _ts(2, 1), "s2s"),
    ("k3", "z", 5, 1, None, "sdk"),  # no day: skipped
    ("", "q", 6, 2, _ts(3), "sdk"),
]


def test_operation_is_checked_before_reading(spark, scratch):
    table = spark.createDataFrame([], DEVICE_SCHEMA)
    with pytest.raises(ValueError):
        load_feed(spark, table, f"{scratch}/does-not-exist", f"{scratch}/store", operation="merge")


def test_json_file_load_quarantines_and_reports(spark, scratch):
    feed = f"{scratch}/feed/dt=2026-12-01"
    os.makedirs(feed)
    # Made-up feed lines; the second is deliberately cut off.
    with open(f"{feed}/part-0.json", "w", encoding="utf-8") as f:
        f.write('{"did":"ab-cd","tags":"a,b","os":4294967298}\n{"did":"x","tags":"\n\n{"did":"ab-cd","tags":"c"}\n')
    table = spark.createDataFrame([("AB-CD", ["z"], 1)], DEVICE_SCHEMA)
    store = f"{scratch}/store"
    out = load_feed(spark, table, f"{scratch}/feed", store, format="json", operation="APPEND")
    assert [tuple(r) for r in out.collect()] == [("AB-CD", ["a", "b", "c", "z"], None)]
    bad = SnapshotStore(spark, f"{store}/_quarantine").read()
    assert [(r["line_no"], r["reason"]) for r in bad.collect()] == [(2, "not_object")]
    latest = SnapshotStore(spark, store).latest_path()
    with open(latest.replace("file:", "") + "/_load_report.json", encoding="utf-8") as f:
        assert json.load(f) == {"operation": "append", "rows_read": 2, "rows_rejected": 0}


def test_export_goes_through_any_writer_format(spark, scratch):
    folder = os.path.join(data_root(), "sf0.001")
    out = export_to_keyed_store(spark, folder, format="orc", target=f"{scratch}/store")
    expected = load_feed_upsert(spark, folder)
    assert sorted(map(tuple, out.collect())) == sorted(map(tuple, expected.collect()))
