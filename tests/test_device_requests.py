"""Reads of a few devices from tables stored for them."""

from __future__ import annotations

from pyspark.sql import functions as F

from tagmerge.plans.device_requests import answer_requests, read_devices, store_for_requests


def _rows_scanned(df):
    """Rows that the scan of a collected query gave out before any filter of Spark's own."""
    df.collect()
    plan = df._jdf.queryExecution().executedPlan()
    leaves = plan.collectLeaves()
    return sum(leaves.apply(i).metrics().apply("numOutputRows").value() for i in range(leaves.size()))


def test_reads_by_key_and_by_another_column_skip_row_groups(spark, scratch):
    rows = spark.range(200_000).select(
        F.format_string("%016x", F.xxhash64("id")).alias("did"), F.array(F.lit("t")).alias("tag"), F.xxhash64("id", F.lit(1)).alias("owner")
    )
    rows.write.parquet(f"{scratch}/rows")
    rows = spark.read.parquet(f"{scratch}/rows")
    store_for_requests(rows, f"{scratch}/stored", ["owner"], row_group_bytes=1 << 18)
    stored = spark.read.parquet(f"{scratch}/stored")
    one = rows.limit(1).first()
    by_key, by_owner = read_devices(stored, [one.did]), read_devices(stored, [one.owner], "owner")
    assert by_key.count() == by_owner.count() == 1
    assert _rows_scanned(by_key) < 30_000
    # Owners are in no order, so only a Bloom filter can tell that a row group lacks one.
    assert _rows_scanned(by_owner) < 60_000
    assert read_devices(stored, []).count() == 0


def test_many_requests_are_answered_like_few(spark, scratch):
    table = spark.createDataFrame([("AB-C", ["a"], 1), ("ab-c", ["b", "a"], 1), ("x", None, 1)], "did string, tag array<string>, os int")
    feed = spark.createDataFrame([("Ab-c", "z,", "sdk", None), (None, "q", "sdk", None), ("y", None, "s2s", None)], "did string, tags string, src string, ts timestamp")
    store_for_requests(table, f"{scratch}/table")
    store_for_requests(feed, f"{scratch}/feed")
    stored = [spark.read.parquet(f"{scratch}/{n}") for n in ("table", "feed")]
    asked = spark.createDataFrame([("AB-C",), ("x",), ("y",), ("nobody",)], "did string")
    few, many = ({r.did: tuple(r)[1:] for r in answer_requests(asked, *stored, most=n).collect()} for n in (100, 2))
    assert few == many == {
        "AB-C": (2, ["a", "b"], 1, ["", "z"], ["sdk"], None, None),
        "x": (1, None, 0, None, None, None, None),
        "y": (0, None, 1, None, ["s2s"], None, None),
        "nobody": (0, None, 0, None, None, None, None),
    }
