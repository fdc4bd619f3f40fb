"""Readers and snapshots on small files the tests write."""

from __future__ import annotations

import glob
import os
import random
import re

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tagmerge.plans.device_reports import lookup_list_files
from tagmerge.sources.feed import classify_feed_lines, feed_problems, invalid_lines, read_json_feed
from tagmerge.sources.id_lists import read_id_lists
from tagmerge.sources.snapshots import SnapshotStore, save_snapshot, scan_table


def _write(path, text):
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w", encoding="utf-8", newline="") as f:
        f.write(text)


def test_id_lists_keep_lines_exactly(spark, scratch):
    _write(f"{scratch}/ids/a.csv", "﻿ABCD-ef\nab,cd\n\n \tx \nlast")
    _write(f"{scratch}/ids/b.v2.csv", "one\n")
    _write(f"{scratch}/ids/empty.csv", "")
    got = sorted(tuple(r) for r in read_id_lists(spark, f"{scratch}/ids").collect())
    assert got == [
        ("a", 1, "﻿ABCD-ef"), ("a", 2, "ab,cd"), ("a", 3, ""), ("a", 4, " \tx "), ("a", 5, "last"),
        ("b.v2", 1, "one"),
    ]


# Made-up feed lines for the test, some deliberately malformed.
JSON_LINES = [
    ('{"did":"ab-cd","tags":"a,b","os":2}', None),
    ('  {"os": -3, "did": "x\\u4eba", "tags": null, "ext": {"k": [1, 2]}}  ', None),
    ('{"did":"y"}', None),
    ("", "blank"),
    ("   ", "blank"),
    ('{"did":"z","tags":"a"', "not_object"),
    ('[{"did":"z"}]', "not_object"),
    ('{"did":"z"} trailing', "not_object"),
    ('{"did":"z"}{"did":"w"}', "not_object"),
    ('{"tags":"a"}', "bad_did"),
    ('{"did":null}', "bad_did"),
    ('{"did":""}', "bad_did"),
    ('{"did":12}', "bad_did"),
    ('{"did":"q","tags":["a"]}', "bad_tags"),
    ('{"did":"q","os":"2"}', "bad_os"),
    ('{"did":"q","os":2.5}', "bad_os"),
    ('{"did":"q","os":9223372036854775808}', "bad_os"),
    ('{"did":"q","os":9223372036854775807}', None),
]


def test_json_line_reasons(spark):
    lines = spark.createDataFrame(
        [("f", i + 1, line) for i, (line, _) in enumerate(JSON_LINES)], "source_file string, line_no int, line string"
    )
    got = {r["line_no"]: ("blank" if r["blank"] else r["reason"]) for r in classify_feed_lines(lines).collect()}
    assert got == {i + 1: reason for i, (_, reason) in enumerate(JSON_LINES)}
    rows = {r["line_no"]: r for r in classify_feed_lines(lines).collect()}
    assert (rows[2]["did"], rows[2]["tags"], rows[2]["os"]) == ("x人", None, -3)
    # An empty id is read as written, and only a load rejects it.
    assert rows[12]["readable"] and rows[12]["did"] == "" and rows[12]["reason"] == "bad_did"
    assert not rows[13]["readable"] and rows[13]["did"] is None
    assert invalid_lines(classify_feed_lines(lines)).count() == sum(1 for _, r in JSON_LINES if r not in (None, "blank"))


def test_json_feed_files(spark, scratch):
    _write(f"{scratch}/feed/dt=1/a.json", '{"did":"a","tags":"x","os":1}\nnot json\n\n{"did":"b"}\n')
    good, bad = read_json_feed(spark, f"{scratch}/feed")
    assert sorted(tuple(r) for r in good.collect()) == [("dt=1/a.json", 1, "a", "x", 1), ("dt=1/a.json", 4, "b", None, None)]
    assert [tuple(r) for r in bad.collect()] == [("dt=1/a.json", 2, "not json", "not_object")]


def test_feed_problems(spark):
    df = spark.createDataFrame(
        [(1, None, "a", 1), (2, "", "a", 2**40), (3, "x", None, 2**31), (4, " ", "a", -(2**31)), (5, "y", "a", None)],
        "seq bigint, did string, tags string, os bigint",
    )
    assert {r["seq"]: r["reason"] for r in feed_problems(df).collect()} == {1: "null_did", 2: "empty_did", 3: "os_wrapped"}


def test_snapshots_skip_incomplete_and_keep_previous(spark, scratch):
    root = f"{scratch}/table"
    store = SnapshotStore(spark, root)
    first = spark.range(3).withColumnRenamed("id", "k")
    assert sorted(r["k"] for r in save_snapshot(spark, first, root).collect()) == [0, 1, 2]
    # A snapshot that stops half way: files but no completion marker.
    spark.range(10).write.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "false").parquet(f"{root}/v000002")
    assert scan_table(spark, root).count() == 3
    # A failing write leaves the previous snapshot readable.
    failing = spark.range(5).select(F.when(F.col("id") == 4, F.raise_error(F.lit("boom"))).otherwise(F.col("id")).alias("k"))
    with pytest.raises(Exception):
        store.write(failing)
    assert scan_table(spark, root).count() == 3
    path = store.write(spark.range(4).withColumnRenamed("id", "k"))
    assert path.endswith("v000004") and scan_table(spark, root).count() == 4
    assert store.create(spark.range(9)) == path


def test_missing_id_list_raises(spark, scratch):
    with pytest.raises(Exception):
        read_id_lists(spark, f"{scratch}/no-such-lists").collect()


def test_bytes_outside_utf8_are_set_aside(spark, scratch):
    os.makedirs(f"{scratch}/feed")
    with open(f"{scratch}/feed/a.json", "wb") as f:
        f.write(b'{"did":"ok"}\n{"did":"b\xffd"}\n')
    good, bad = read_json_feed(spark, f"{scratch}/feed")
    assert [r["did"] for r in good.collect()] == ["ok"]
    assert [tuple(r) for r in bad.collect()] == [("a.json", 2, '{"did":"b\ufffdd"}', "not_object")]


def test_id_lists_with_windows_line_ends(spark, scratch):
    _write(f"{scratch}/ids/a.csv", "abcd\r\nx\ry\r\n")
    assert {r["line"] for r in read_id_lists(spark, f"{scratch}/ids").collect()} == {"abcd\r", "x\ry\r"}
    assert {r["line"] for r in read_id_lists(spark, f"{scratch}/ids", windows_line_ends=True).collect()} == {"abcd", "x\ry"}


def test_all_line_ends_across_file_splits(spark, scratch):
    rng = random.Random(4)
    for name, mark in (("a", ""), ("b", "﻿")):
        lines = [f"{name}{i}" + "x" * rng.randint(0, 40) if i % 7 else "" for i in range(3000)]
        _write(f"{scratch}/ids/{name}.csv", mark + "".join(line + rng.choice(["\r\n", "\n", "\r"]) for line in lines[:-1]) + lines[-1])
        text = open(f"{scratch}/ids/{name}.csv", encoding="utf-8", newline="").read()
        expected = re.split("\r\n|\r|\n", text)
        before = spark.conf.get("spark.sql.files.maxPartitionBytes")
        spark.conf.set("spark.sql.files.maxPartitionBytes", "7000")
        try:
            rows = read_id_lists(spark, f"{scratch}/ids/{name}.csv", any_line_end=True).orderBy("line_no").collect()
            assert [r.line for r in rows] == expected and [r.line_no for r in rows] == list(range(1, len(expected) + 1))
        finally:
            spark.conf.set("spark.sql.files.maxPartitionBytes", before)


def test_lines_are_numbered_without_being_shuffled(spark, scratch):
    _write(f"{scratch}/ids/a.csv", "some-device-id\n" * 20_000)
    limit = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "100000")  # a third of the file
    try:
        lines = read_id_lists(spark, f"{scratch}/ids")
        assert lines.count() == 20_000
        plan = lines._jdf.queryExecution().executedPlan().toString()
        assert "BroadcastHashJoin" in plan and "Exchange hashpartitioning" not in plan
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)


def test_each_list_file_is_answered_in_the_order_of_its_lines(spark, scratch):
    for name, n in (("long", 4000), ("short", 3)):
        _write(f"{scratch}/ids/{name}.csv", "".join(f"key{i * 7919 % n}\r\n" for i in range(n)))
    table = spark.createDataFrame([("key1", ["t"], 1)], "did string, tag array<string>, os int")
    out = lookup_list_files(spark, f"{scratch}/ids", table, f"{scratch}/answers").collect()
    assert [(r.list_name, r.line_no) for r in out] == [("long", i + 1) for i in range(4000)] + [("short", i + 1) for i in range(3)]
    for name, n in (("long", 4000), ("short", 3)):
        files = sorted(glob.glob(f"{scratch}/answers/list_name={name}/*.parquet"))
        assert [v for f in files for v in pq.ParquetFile(f).read()["line_no"].to_pylist()] == list(range(1, n + 1))
