"""Jobs on whole devices, whatever way their ids are spelled: erasing them, and unifying their keys.

Two ids name one device if lookups use the same key for them: the id lower-cased, then
upper-cased if it contains '-'.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tagmerge.functions import is_valid_key, normalize_lookup_id
from tagmerge.operators.lookup import lookup_keys
from tagmerge.operators.merge import merge_rows
from tagmerge.plans.device_loads import SEQ_ORDER, load_into_buckets
from tagmerge.plans.tables import DEVICE_KEY, DEVICE_SCHEMA, DEVICE_SET, DEVICE_VALUES, read_table
from tagmerge.sources.bucket_table import BucketTable
from tagmerge.sources.feed import feed_records
from tagmerge.sources.snapshots import save_snapshot
from tagmerge.workspace import new_run_dir


def _spelled(rows: DataFrame, keys: DataFrame, how: str) -> DataFrame:
    """Rows whose `did` names one of the devices in `keys` (left_semi), or none of them (left_anti)."""
    return rows.withColumn("_key", normalize_lookup_id("did")).join(keys.withColumnRenamed("did", "_key"), "_key", how).drop("_key")


def erase_devices(stored: BucketTable, keys: DataFrame) -> list[str]:
    """Erase devices from a stored table and from all its older versions.

    `keys` holds a lookup key per row in `did`. Only the buckets that hold such devices are
    written anew. Afterwards no version with an erased device can be read; returns the folders
    of earlier runs that still hold them and must be deleted by the table's owner.
    """
    touched = stored.touched(_spelled(stored.read(), keys, "left_semi"))
    return stored.retire_older(stored.change(touched, lambda rows: _spelled(rows, keys, "left_anti"), "erased"))


def erase_from_feed(spark: SparkSession, feed: DataFrame, keys: DataFrame, path: str) -> DataFrame:
    """Write a kept feed anew without the devices in `keys`; rows without an id stay."""
    _spelled(feed, keys, "left_anti").write.parquet(path)
    return spark.read.parquet(path)


def erase_listed_devices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Erase all listed devices from the table and the kept feed, then load that feed.

    The loaded table holds none of them, and the versions before it cannot be read any more.
    """
    root = new_run_dir(spark, "erased")
    keys = lookup_keys(read_table(spark, data_dir, "lookup_lines")).select("did").distinct()
    keys.write.parquet(f"{root}/keys")
    keys = spark.read.parquet(f"{root}/keys")
    stored = BucketTable(spark, f"{root}/device_tags", DEVICE_KEY)
    stored.write(read_table(spark, data_dir, "device_tags"))
    erase_devices(stored, keys)
    feed = erase_from_feed(spark, read_table(spark, data_dir, "tag_feed"), keys, f"{root}/tag_feed")
    return load_into_buckets(stored, feed_records(feed.select("did", "tags", "os", *SEQ_ORDER), SEQ_ORDER))


def unify_keys(table: DataFrame, records: DataFrame) -> DataFrame:
    """The device table under lookup keys, with feed records merged in.

    All rows of a device, stored or fed, give it their tags. Its os is that of the feed row with
    the greatest `seq`, or without feed rows the greatest stored one.
    """
    rekeyed = [rows.withColumn("did", normalize_lookup_id("did")) for rows in (table, records)]
    shape = (DEVICE_KEY, "append", (DEVICE_SET,), DEVICE_VALUES)
    none = table.sparkSession.createDataFrame([], DEVICE_SCHEMA)
    return merge_rows(merge_rows(none, rekeyed[0], *shape), rekeyed[1], *shape, SEQ_ORDER)


def unify_device_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bring device table and feed under the keys that lookups use, so that every listed device is found."""
    feed = read_table(spark, data_dir, "tag_feed").select("did", "tags", "os", *SEQ_ORDER)
    records = feed_records(feed, SEQ_ORDER).where(is_valid_key("did"))
    unified = unify_keys(read_table(spark, data_dir, "device_tags"), records)
    return save_snapshot(spark, unified, new_run_dir(spark, "device_tags"), sort_by=list(DEVICE_KEY))
