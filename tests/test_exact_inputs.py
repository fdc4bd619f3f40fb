"""Inputs that are easy to misread: odd JSON lines, letters that change with case, column types."""

from __future__ import annotations

from pyspark.sql import functions as F

from tagmerge import api
from tagmerge.functions import normalize_lookup_id
from tagmerge.plans.device_loads import load_feed
from tagmerge.sources.feed import classify_feed_lines

# Lines made up for this test, with the reason a load gives for rejecting each.
LINES = {
    '{"did":"a","tags":"x","os":1}': None,
    '{"did":"a","tags":"x"}]': "not_object",
    '{"did":"a","tags":"x"}] junk': "not_object",
    '{"did":"a","tags":"x"} {"did":"b"}': "not_object",
    '{"did":"a","x":1,"x":2}': None,
    '{"did":"a","ext":{"y":1,"y":[2]},"tags":null}': None,
    '[{"did":"a"}]': "not_object",
    '{"did":"a","tags":"x': "not_object",
    "{'did':'a'}": "not_object",
    '{"did":7}': "bad_did",
    '{"did":"a","tags":["x"]}': "bad_tags",
    '{"did":"a","os":"1"}': "bad_os",
}


def test_only_whole_json_objects_are_loaded(spark):
    lines = spark.createDataFrame([(x,) for x in LINES], "line string")
    assert {r.line: r.reason for r in classify_feed_lines(lines).collect()} == LINES


def test_lookup_keys_are_lowered_before_they_are_raised(spark, scratch):
    spark.createDataFrame([("ẞ-abcd",), ("K-abcd",), ("AbCd",)], "line string").write.parquet(f"{scratch}/ids")
    found = spark.read.parquet(f"{scratch}/ids").select("line", normalize_lookup_id("line").alias("key")).collect()
    assert {r.line: r.key for r in found} == {"ẞ-abcd": "SS-ABCD", "K-abcd": "K-ABCD", "AbCd": "abcd"}


def test_feed_without_an_order_column_takes_the_greatest_values(spark, scratch):
    feed = [("a-b", "x,y", 1), ("A-B", "y", 0), ("c", None, None)]
    spark.createDataFrame(feed, "did string, tags string, os long").write.parquet(f"{scratch}/feed")
    table = spark.createDataFrame([("A-B", ["z"], 5), ("d", ["q"], 2)], api.DEVICE_SCHEMA)
    rows = load_feed(spark, table, f"{scratch}/feed", f"{scratch}/table").collect()
    assert {(r.did, tuple(r.tag or ()), r.os) for r in rows} == {("A-B", ("y",), 1), ("c", (), None), ("d", ("q",), 2)}


def test_table_keeps_its_types_and_other_sets(spark):
    spec = api.TableSpec("k string, os int, s array<string>, t array<string>", ("k",), ("s", "t"))
    table = api.KeyedTable(spark.createDataFrame([("a", 1, ["x"], ["y"])], spec.schema), spec)
    rows = spark.createDataFrame([("a", 2, ["p"], ["q"])], "k string, os long, s array<string>, t array<string>")
    assert dict(api.upsert(table, rows.select("k", "os")).df.dtypes)["os"] == "int"
    assert tuple(api.overwrite_set(table, rows, "s").df.first()) == ("a", 2, ["p"], ["y"])


def test_a_bucketed_save_writes_one_file_for_each_bucket(spark, scratch):
    rows = spark.range(400).repartition(6).select(F.col("id").cast("string").alias("did"), F.array(F.lit("t")).alias("tag"), F.lit(1).alias("os"))
    path = api.save(api.KeyedTable(rows, api.DEVICES), f"{scratch}/t", buckets=4)
    assert len(spark.read.parquet(path).inputFiles()) == 4
