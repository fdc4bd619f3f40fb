"""Answers to questions about single devices, from tables stored for reads of a few keys."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tagmerge.functions import is_valid_key, normalize_lookup_id, split_tags, to_set
from tagmerge.plans.tables import read_table
from tagmerge.workspace import new_run_dir

#: Keys that are written out in one filter, so that each is checked against every row group.
KEYS_AT_ONCE = 200
KEY = "key"


def store_for_requests(rows: DataFrame, path: str, others: Sequence[str] = (), row_group_bytes: int = 16 << 20) -> None:
    """Store rows by device, in `key`, so that reads of a few devices skip most of the table.

    Rows are sorted by key, which leaves few row groups with a device's range. Bloom filters on
    the key and on `others` let reads by those columns skip row groups as well. A device with
    very many rows is spread over several files.
    """
    spread = rows.withColumn(KEY, normalize_lookup_id("did")).withColumn("_row", F.xxhash64(*rows.columns))
    writer = spread.repartitionByRange(KEY, "_row").sortWithinPartitions(KEY).drop("_row").write
    for column in (KEY, *others):
        writer = writer.option(f"parquet.bloom.filter.enabled#{column}", "true")
    writer.option("parquet.block.size", row_group_bytes).parquet(path)


def read_devices(stored: DataFrame, keys: Sequence[str], column: str = KEY) -> DataFrame:
    """The rows whose `column` is one of a few values, without reading row groups that hold none."""
    keys = sorted(set(keys))

    def filters() -> Iterator[Column]:
        for low in range(0, len(keys), KEYS_AT_ONCE):
            yield reduce(or_, [F.col(column) == F.lit(k) for k in keys[low : low + KEYS_AT_ONCE]])

    return reduce(DataFrame.union, [stored.where(f) for f in filters()]) if keys else stored.limit(0)


def answer_requests(asked: DataFrame, table: DataFrame, feed: DataFrame, most: int = 20 * KEYS_AT_ONCE) -> DataFrame:
    """All that a table and a kept feed, both stored for requests, hold on the devices in `asked`.

    `asked` has one lookup key per row in `did`. Up to `most` keys are written into the filters of
    the reads; more of them are joined instead, with the same result.
    """
    some = [r[0] for r in asked.limit(most + 1).collect()]
    if len(some) <= most:
        table, feed = read_devices(table, some), read_devices(feed, some)
    else:
        table, feed = (rows.join(asked.withColumnRenamed("did", KEY), KEY, "left_semi") for rows in (table, feed))

    def tags_of(rows: DataFrame, name: str) -> DataFrame:
        held = rows.select(KEY, F.explode("tag").alias("tag")).distinct()
        return held.groupBy(KEY).agg(to_set(F.collect_list("tag")).alias(name))

    stored = table.groupBy(KEY).agg(F.count("*").alias("n_stored"))
    rows = feed.groupBy(KEY).agg(
        F.count("*").alias("n_feed_rows"),
        to_set(F.collect_set("src")).alias("sources"),
        F.min("ts").alias("first_ts"),
        F.max("ts").alias("last_ts"),
    )
    out = asked.withColumnRenamed("did", KEY)
    for part in (stored, tags_of(table, "stored_tags"), rows, tags_of(feed.withColumn("tag", split_tags("tags")), "feed_tags")):
        out = out.join(part, KEY, "left")
    number = lambda c: F.coalesce(c, F.lit(0)).cast("bigint").alias(c)
    return out.select(
        F.col(KEY).alias("did"), number("n_stored"), "stored_tags", number("n_feed_rows"), "feed_tags", "sources", "first_ts", "last_ts"
    )


def answer_access_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is held on each device that the late feed names, in the device table and the kept feed."""
    root = new_run_dir(spark, "requests")
    store_for_requests(read_table(spark, data_dir, "device_tags"), f"{root}/device_tags", ["os"])
    store_for_requests(read_table(spark, data_dir, "tag_feed"), f"{root}/tag_feed", ["src"])
    named = read_table(spark, data_dir, "tag_feed_delta").where(is_valid_key("did"))
    asked = named.select(normalize_lookup_id("did").alias("did")).distinct()
    return answer_requests(asked, spark.read.parquet(f"{root}/device_tags"), spark.read.parquet(f"{root}/tag_feed"))
