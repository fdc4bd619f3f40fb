"""Streams folded micro-batch by micro-batch equal one-shot jobs, across restarts."""

from __future__ import annotations

import datetime
import decimal
import threading

import pytest

from tagmerge.functions import is_valid_key
from tagmerge.operators.changes import apply_changes
from tagmerge.operators.lookup import bulk_lookup
from tagmerge.plans.device_loads import merge_feed
from tagmerge.plans.tables import DEVICE_SCHEMA
from tagmerge.sources.feed import feed_records
from tagmerge.streaming.lookup_stream import stream_lookups
from tagmerge.streaming.student_stream import stream_changes

FEED_SCHEMA = "did string, tags string, os bigint, seq bigint"
BATCHES = [
    [("k1", "a,b", 1, 10), ("k2", "x", 5, 3)],
    [("k1", "c", 2, 4), ("K-1", "z", 7, 11), ("", "q", 1, 1)],
    [("k2", None, 9, 3), ("k-1", "y", 8, 11), ("k1", "a", 3, 10)],
]


def _table(spark):
    return spark.createDataFrame([("k1", ["old"], 0), ("k9", ["keep"], 9)], DEVICE_SCHEMA)


def _write_batch(spark, rows, path):
    spark.createDataFrame(rows, FEED_SCHEMA).coalesce(1).write.mode("append").parquet(path)


def _as_dict(df):
    return {r["did"]: (r["tag"], r["os"]) for r in df.collect()}


def _one_shot(spark, operation):
    rows = [r for b in BATCHES for r in b]
    records = feed_records(spark.createDataFrame(rows, FEED_SCHEMA), ("seq",)).where(is_valid_key("did"))
    return _as_dict(merge_feed(_table(spark), records, operation))


LOG_SCHEMA = "seq bigint, id bigint, op string, column_names array<string>, name string"


def test_change_stream_out_of_order(spark, scratch):
    table = spark.createDataFrame([(1, "a"), (2, "b")], "id bigint, name string")
    log = [
        [(9, 1, "update", ["name"], "late-but-newest")],
        [(5, 1, "update", ["name"], "older"), (7, 2, "delete_row", None, None)],
        [(6, 2, "update", ["name"], "before-delete"), (8, 3, "insert", ["name"], "c"), (8, 3, "bogus", ["name"], "x")],
    ]
    source, store = f"{scratch}/changes", f"{scratch}/students"
    for part in log:
        spark.createDataFrame(part, LOG_SCHEMA).coalesce(1).write.mode("append").parquet(source)
    out = stream_changes(spark, source, table, store, key="id", columns=("name",), max_files_per_trigger=1)
    whole = apply_changes(table, spark.createDataFrame([r for p in log for r in p], LOG_SCHEMA), "id", ["name"])
    assert sorted(map(tuple, out.collect())) == sorted(map(tuple, whole.collect())) == [(1, "late-but-newest"), (3, "c")]


def test_lookup_stream_answers_each_line_once(spark, scratch):
    table = spark.createDataFrame([("AB-CD", ["t"], 1), ("abcd", None, 2)], DEVICE_SCHEMA)
    source = f"{scratch}/lines"
    lines = [("l1", 1, "ab-cd"), ("l1", 2, "ABCD"), ("l1", 3, "abc"), ("l2", 1, "nope")]
    for i in range(0, 4, 2):
        spark.createDataFrame(lines[i : i + 2], "list_name string, line_no int, line string").coalesce(1).write.mode(
            "append"
        ).parquet(source)
    out = stream_lookups(spark, source, table, f"{scratch}/answers", max_files_per_trigger=1)
    again = stream_lookups(spark, source, table, f"{scratch}/answers", max_files_per_trigger=1)
    expected = bulk_lookup(spark.createDataFrame(lines, "list_name string, line_no int, line string"), table)
    assert sorted(map(tuple, out.collect())) == sorted(map(tuple, again.collect())) == sorted(map(tuple, expected.collect()))
    assert out.count() == 3


def test_decimal_columns_survive_snapshots(spark, scratch):
    table = spark.createDataFrame([(1, decimal.Decimal(10**30))], "id bigint, fees decimal(38,0)")
    source = f"{scratch}/fees"
    spark.createDataFrame([(1, 1, "update", ["fees"], decimal.Decimal(5))], "seq bigint, id bigint, op string, column_names array<string>, fees decimal(38,0)").write.parquet(source)
    out = stream_changes(spark, source, table, f"{scratch}/fees_table", key="id", columns=("fees",))
    assert out.schema == table.schema and out.first()["fees"] == 5
