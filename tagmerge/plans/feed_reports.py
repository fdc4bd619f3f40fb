"""Looks at a tag feed before it is loaded: its prepared shape, its problems, its keys."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tagmerge.functions import is_valid_key, normalize_id, split_tags, utc_day
from tagmerge.operators.shape import preview
from tagmerge.plans.device_loads import quarantine
from tagmerge.plans.tables import read_table
from tagmerge.sources.feed import classify_feed_lines, feed_problems, feed_records, invalid_lines
from tagmerge.sources.feed import prepare_feed as prepare_feed_rows
from tagmerge.workspace import new_run_dir


def read_parquet_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every row and column of the Parquet tag feed, as stored."""
    return read_table(spark, data_dir, "tag_feed")


def normalize_feed_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each distinct feed id with the key the loader stores it under."""
    ids = read_table(spark, data_dir, "tag_feed").select("did").where(F.col("did").isNotNull()).distinct()
    return ids.select("did", normalize_id("did").alias("did_norm"))


def split_feed_tags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each feed row's tag string split on ',' with nothing cleaned."""
    feed = read_table(spark, data_dir, "tag_feed")
    return feed.select("seq", "tags", split_tags("tags").alias("tag"))


def prepare_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Feed rows in the loader's shape, bad ids kept: did, tag, os, seq."""
    return prepare_feed_rows(read_table(spark, data_dir, "tag_feed"), keep=("seq",))


def to_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed feed records with os narrowed to its low 32 bits: did, os, tag, seq."""
    return feed_records(read_table(spark, data_dir, "tag_feed"), keep=("seq",))


def preview_feed(spark: SparkSession, data_dir: str, n: int = 20) -> DataFrame:
    """The first prepared rows by did (NULL last), seq, then os (NULL last)."""
    rows = prepare_feed(spark, data_dir)
    order = [F.col("did").asc_nulls_last(), F.col("seq").asc(), F.col("os").asc_nulls_last()]
    return preview(rows, n, order)


def validate_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Feed rows a load rejects or alters, with the reason, written as a quarantine table."""
    bad = feed_problems(read_table(spark, data_dir, "tag_feed"))
    root = new_run_dir(spark, "feed_quarantine")
    return spark.read.parquet(quarantine(spark, bad, root))


def validate_json_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Non-blank JSON lines that cannot be loaded, with the reason, as a quarantine table."""
    bad = invalid_lines(classify_feed_lines(read_table(spark, data_dir, "feed_json_lines")))
    root = new_run_dir(spark, "json_quarantine")
    return spark.read.parquet(quarantine(spark, bad, root))


def count_feed_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows before keys collapse, rows a load rejects, and the distinct keys the rest reach."""
    feed = read_table(spark, data_dir, "tag_feed").select("did")
    valid = is_valid_key("did")
    return feed.agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.sum(F.when(valid, 0).otherwise(1)).cast("bigint").alias("n_rejected"),
        F.count_distinct(F.when(valid, normalize_id("did"))).alias("n_keys"),
    ).select(
        "n_rows", F.coalesce(F.col("n_rejected"), F.lit(0)).cast("bigint").alias("n_rejected"), "n_keys"
    )


def merged_feed_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored keys that the id normalisation reaches from two or more spellings.

    Rows are first counted per (key, spelling), so a key with a huge share of the rows
    reaches the per-key step as a handful of spellings.
    """
    feed = read_table(spark, data_dir, "tag_feed").select("did").where(is_valid_key("did"))
    spellings = feed.groupBy(normalize_id("did").alias("key"), F.col("did").alias("spelling")).count()
    per_key = spellings.groupBy("key").agg(
        F.count(F.lit(1)).alias("n_spellings"),
        F.array_sort(F.collect_list("spelling")).alias("spellings"),
        F.sum("count").alias("n_rows"),
    )
    return per_key.where(F.col("n_spellings") >= 2).select(
        F.col("key").alias("did"), "n_spellings", "spellings", F.col("n_rows").cast("bigint").alias("n_rows")
    )


def feed_daily_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows, rejected rows and distinct keys per UTC day of `ts` and upstream channel.

    Watches a feed before it is loaded: a channel that goes quiet, or starts sending
    rows without ids, shows at once. Rows with NULL `ts` form their own day (NULL).
    The distinct count reduces map-side per (day, channel, key) before the shuffle.
    """
    feed = read_table(spark, data_dir, "tag_feed").select("did", "ts", "src")
    valid = is_valid_key("did")
    return feed.groupBy(utc_day("ts").alias("day"), F.col("src")).agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.sum(F.when(valid, 0).otherwise(1)).cast("bigint").alias("n_rejected"),
        F.count_distinct(F.when(valid, normalize_id("did"))).alias("n_keys"),
    )
