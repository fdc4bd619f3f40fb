"""The loader: read a tag feed, prepare it and merge it into the device table.

`load_feed` is the whole job for files; `load_records` merges feed rows already read.
Each load writes the new table as a new snapshot and returns that snapshot read back,
so the previous version stays readable if the job stops and a rerun gives the same
table. Rows with a NULL or empty id are counted and rejected; the counts of rows read
and rejected are kept beside the snapshot.
"""

from __future__ import annotations

import json
from collections.abc import Sequence

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from tagmerge.functions import is_valid_key, set_minus, split_tags, to_set, utc_day
from tagmerge.operators.folds import Fold, fold_rows, merge_fold, start_table
from tagmerge.operators.merge import (
    REPLACE,
    check_operation,
    merge_rows,
    reduce_rows,
)
from tagmerge.plans.tables import DEVICE_KEY, DEVICE_SET, DEVICE_VALUES, read_input, read_table
from tagmerge.sources.feed import (
    classify_feed_lines,
    feed_records,
    invalid_lines,
    loadable_lines,
    read_parquet_feed,
)
from tagmerge.sources.bucket_table import BucketTable
from tagmerge.sources.snapshots import SnapshotStore, read_snapshot
from tagmerge.sources.text_lines import read_text_lines
from tagmerge.workspace import bucket_count, new_run_dir

SEQ_ORDER = ("seq",)
EVENT_TIME_ORDER = ("ts", "seq")
LINE_ORDER = ("source_file", "line_no")


def merge_feed(table: DataFrame, records: DataFrame, operation: str, order_by: Sequence[str] = SEQ_ORDER) -> DataFrame:
    """The device table after merging valid typed feed records (`did, os, tag, order...`)."""
    return merge_rows(table, records, DEVICE_KEY, operation, (DEVICE_SET,), DEVICE_VALUES, order_by)


def _counted(records: DataFrame, name: str) -> tuple[DataFrame, Observation]:
    obs = Observation(name)
    rejected = F.sum(F.when(~is_valid_key("did"), 1).otherwise(0))
    observed = records.observe(obs, F.count(F.lit(1)).alias("rows_read"), rejected.alias("rows_rejected"))
    return observed.where(is_valid_key("did")), obs


def write_report(spark: SparkSession, snapshot: str, report: dict) -> None:
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(f"{snapshot}/_load_report.json")
    fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    out = fs.create(path, False)
    out.write(bytearray(json.dumps(report, sort_keys=True).encode("utf-8")))
    out.close()


def load_records(
    spark: SparkSession,
    table: DataFrame,
    records: DataFrame,
    store_root: str,
    operation: str = "upsert",
    order_by: Sequence[str] = SEQ_ORDER,
) -> DataFrame:
    """Merge typed feed records (bad keys included) into `table`, save, and read back."""
    check_operation(operation)
    valid, obs = _counted(records, "feed")
    merged = merge_feed(table, valid, operation, order_by)
    store = SnapshotStore(spark, store_root, key=list(DEVICE_KEY), buckets=bucket_count(spark))
    path = store.write(merged)
    report = dict(obs.get)
    report["operation"] = operation.lower()
    write_report(spark, path, report)
    return read_snapshot(spark, path)


def load_feed(
    spark: SparkSession,
    table: DataFrame,
    feed_path: str,
    store_root: str,
    format: str = "parquet",
    operation: str = "upsert",
    order_by: Sequence[str] | None = None,
) -> DataFrame:
    """The loader: read a Parquet or JSON-lines feed, prepare it and merge it by key.

    The operation is checked before anything is read. A Parquet feed is ordered by its `seq`
    column unless `order_by` names others; without any, a key gets the greatest of its values.
    JSON lines that cannot be loaded are written to a quarantine table beside the snapshots, with file and line number.
    """
    check_operation(operation)
    if format == "parquet":
        feed = read_parquet_feed(spark, feed_path)
        order = tuple(c for c in SEQ_ORDER if c in feed.columns) if order_by is None else tuple(order_by)
        records = feed_records(feed.select("did", "tags", "os", *order), order)
    elif format == "json":
        order = tuple(order_by or LINE_ORDER)
        classified = classify_feed_lines(read_text_lines(spark, feed_path, "source_file"))
        return _load_classified(spark, table, classified, store_root, operation, order)
    else:
        raise ValueError(f"unknown feed format {format!r}")
    return load_records(spark, table, records, store_root, operation, order)


def _load_classified(
    spark: SparkSession, table: DataFrame, classified: DataFrame, store_root: str, operation: str, order: Sequence[str]
) -> DataFrame:
    """Quarantine the bad lines and merge the good ones; the lines are parsed once and
    kept while both writes read them."""
    classified.persist()
    try:
        quarantine(spark, invalid_lines(classified), f"{store_root}/_quarantine")
        records = feed_records(loadable_lines(classified), tuple(order))
        return load_records(spark, table, records, store_root, operation, order)
    finally:
        classified.unpersist()


def quarantine(spark: SparkSession, bad: DataFrame, root: str, label: str | None = None) -> str:
    """Write rejected rows as a new snapshot of a quarantine table.

    With a `label` (a stream's batch id) a complete snapshot of that label is kept
    as it is, so a replayed batch is not set aside twice.
    """
    store = SnapshotStore(spark, root)
    existing = store.find(label) if label else None
    return existing if existing is not None else store.write(bad, label=label)


def _parquet_load(spark: SparkSession, data_dir: str, operation: str, order_by: Sequence[str]) -> DataFrame:
    check_operation(operation)
    table = read_table(spark, data_dir, "device_tags")
    feed = read_input(spark, data_dir, "tag_feed", ["did", "tags", "os", *order_by])
    records = feed_records(feed, tuple(order_by))
    return load_records(spark, table, records, new_run_dir(spark, "device_tags"), operation, order_by)


def load_feed_without_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert a feed that has only ids, tags and os codes: each key gets its greatest values."""
    return _parquet_load(spark, data_dir, "upsert", ())


def _json_load(spark: SparkSession, data_dir: str, operation: str) -> DataFrame:
    check_operation(operation)
    root = new_run_dir(spark, "device_tags")
    classified = classify_feed_lines(read_input(spark, data_dir, "feed_json_lines"))
    table = read_table(spark, data_dir, "device_tags")
    return _load_classified(spark, table, classified, root, operation, LINE_ORDER)


def load_feed_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Default load: each feed key takes the tag set and os of its greatest-seq row."""
    return _parquet_load(spark, data_dir, "upsert", SEQ_ORDER)


def load_feed_append(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each feed key's stored tag set gains the tags of all its rows; os from the greatest seq."""
    return _parquet_load(spark, data_dir, "append", SEQ_ORDER)


def load_feed_remove(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each feed key's stored tag set loses the tags of all its rows; no row is deleted."""
    return _parquet_load(spark, data_dir, "remove", SEQ_ORDER)


def load_feed_overwrite(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each feed key's tag set and os are replaced; keys outside the feed stay as stored."""
    return _parquet_load(spark, data_dir, "overwrite", SEQ_ORDER)


def load_feed_upsert_by_event_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert where the greatest `ts` wins, then seq, so late rows never replace newer tags."""
    return _parquet_load(spark, data_dir, "upsert", EVENT_TIME_ORDER)


def load_json_feed_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert from JSON lines; the last valid line by file, then line number, wins."""
    return _json_load(spark, data_dir, "upsert")


def load_json_feed_append(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append tags from JSON lines; os from the last valid line."""
    return _json_load(spark, data_dir, "append")


def load_json_feed_remove(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove tags named by JSON lines; os from the last valid line."""
    return _json_load(spark, data_dir, "remove")


def load_json_feed_overwrite(spark: SparkSession, data_dir: str) -> DataFrame:
    """Overwrite tag set and os from the last valid JSON line of each key."""
    return _json_load(spark, data_dir, "overwrite")


def create_device_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """A first full load: the device table built from the feed alone, one row per key."""
    records = feed_records(read_input(spark, data_dir, "tag_feed", ["did", "tags", "os", "seq"]), SEQ_ORDER)
    valid = records.where(is_valid_key("did"))
    table = merge_rows(None, valid, DEVICE_KEY, "upsert", (DEVICE_SET,), DEVICE_VALUES, SEQ_ORDER)
    table = table.select("did", "tag", "os")
    path = SnapshotStore(spark, new_run_dir(spark, "device_tags")).create(table, sort_by=list(DEVICE_KEY))
    return read_snapshot(spark, path)


def snapshot_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """What an upsert of the feed changes: new keys and, per changed key, tags added and removed.

    Only keys the feed names can change, so the reduced feed is joined to the table
    (a left join from the feed side) instead of comparing two whole tables.
    """
    table = read_table(spark, data_dir, "device_tags")
    records = feed_records(read_input(spark, data_dir, "tag_feed", ["did", "tags", "os", "seq"]), SEQ_ORDER)
    inc = reduce_rows(records.where(is_valid_key("did")), DEVICE_KEY, REPLACE, (DEVICE_SET,), DEVICE_VALUES, SEQ_ORDER)
    after = inc.select("did", F.col("__tag.v").alias("tag_after"), F.col("__os.v").alias("os_after"))
    before = table.select("did", F.lit(True).alias("_stored"), F.col("tag").alias("tag_before"), F.col("os").alias("os_before"))
    j = after.join(before, on="did", how="left")
    is_new = F.col("_stored").isNull()
    changed = ~F.col("tag_after").eqNullSafe(F.col("tag_before")) | ~F.col("os_after").eqNullSafe(F.col("os_before"))
    return j.where(is_new | changed).select(
        "did",
        F.when(is_new, F.lit("new")).otherwise(F.lit("changed")).alias("status"),
        set_minus("tag_after", "tag_before").alias("added"),
        set_minus("tag_before", "tag_after").alias("removed"),
        "os_before",
        "os_after",
    )


DAY_ORDER = ("day", "seq")


def device_fold(operation: str, order_types: Sequence[tuple[str, str]]) -> Fold:
    """Feed records folded into the device table in any batches, ordered by the columns of `order_types`."""
    return merge_fold(DEVICE_KEY, check_operation(operation), (DEVICE_SET,), DEVICE_VALUES, order_types, ("did", "tag", "os"))


def replay_daily_loads(spark: SparkSession, data_dir: str, store_root: str | None = None) -> DataFrame:
    """Rebuild the table by upserting the feed one calendar day (UTC) of `ts` at a time.

    Days are loaded oldest first, each making a version of the table labelled `day-<date>`
    that stays readable; rows with NULL `ts` belong to no day. The feed is first written by
    day, so that each load reads its own day only, and writes the keys of that day. A rerun with the same `store_root`
    resumes after the last day whose version is complete.
    """
    feed = read_table(spark, data_dir, "tag_feed").where("ts IS NOT NULL").withColumn("day", utc_day("ts"))
    days_path = f"{new_run_dir(spark, 'feed_by_day')}/feed"
    feed_records(feed, DAY_ORDER).where(is_valid_key("did")).write.partitionBy("day").parquet(days_path)
    stored = BucketTable(spark, store_root or new_run_dir(spark, "device_tags"), DEVICE_KEY)
    fold = device_fold("upsert", [("day", "date"), ("seq", dict(feed.dtypes)["seq"])])
    start_table(stored, fold, read_table(spark, data_dir, "device_tags"))
    days = feed.select("day").distinct().orderBy("day").collect()
    records = spark.read.schema(f"did STRING, os INT, tag ARRAY<STRING>, seq {dict(feed.dtypes)['seq']}, day DATE").parquet(days_path)
    for (day,) in days:
        fold_rows(stored, fold, records.where(F.col("day") == F.lit(day)), f"day-{day}")
    return stored.read()


def load_into_buckets(
    stored: BucketTable, records: DataFrame, operation: str = "upsert", order_by: Sequence[str] = SEQ_ORDER
) -> DataFrame:
    """Merge typed feed records (bad keys included) into a table stored by key bucket.

    Only the buckets that valid keys fall into are read, merged and written again; the new
    version shares the files of all others with the one before, which stays readable. Rows
    read and rejected are reported in `_reports/<version>` beside the versions. As in every
    load, a later load replaces what earlier ones wrote, whatever their order columns say.
    """
    check_operation(operation)
    valid = records.where(is_valid_key("did"))
    touched, n_read = stored.touched(valid), records.count()

    def merge(before: DataFrame) -> DataFrame:
        return merge_feed(before.select("did", "tag", "os"), valid, operation, order_by)

    version = stored.change(touched, merge)
    report = {"operation": operation.lower(), "rows_read": n_read, "rows_rejected": n_read - sum(touched.values())}
    write_report(stored.spark, f"{stored.root}/_reports/{version.number:09d}", report)
    return stored.read(version)


def load_feed_upsert_incremental(spark: SparkSession, data_dir: str, buckets: int | None = None) -> DataFrame:
    """Upsert a small late feed, rewriting only the key buckets of the device table that it touches."""
    stored = BucketTable(spark, new_run_dir(spark, "device_tags"), DEVICE_KEY, buckets)
    stored.write(read_table(spark, data_dir, "device_tags"))
    feed = read_input(spark, data_dir, "tag_feed_delta", ["did", "tags", "os", *SEQ_ORDER])
    return load_into_buckets(stored, feed_records(feed, SEQ_ORDER))


def export_to_keyed_store(
    spark: SparkSession,
    data_dir: str,
    format: str = "parquet",
    options: dict | None = None,
    target: str | None = None,
) -> DataFrame:
    """Upsert the feed and hand the merged table to a keyed store through its connector.

    The merge leaves rows partitioned by key, and they are sorted within each partition, so a connector
    that writes per partition sends each store node a key range in order. With the
    default file formats the target folder is read back.
    """
    table = read_table(spark, data_dir, "device_tags")
    records = feed_records(read_input(spark, data_dir, "tag_feed", ["did", "tags", "os", "seq"]), SEQ_ORDER)
    merged = merge_feed(table, records.where(is_valid_key("did")), "upsert", SEQ_ORDER)
    out = target or new_run_dir(spark, "keyed_store")
    writer = merged.sortWithinPartitions("did").write.format(format).options(**(options or {}))
    writer.mode("append").save(out)
    return spark.read.format(format).options(**(options or {})).load(out)


def feed_tag_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each feed row's tags as the set a set-typed column stores."""
    feed = read_table(spark, data_dir, "tag_feed")
    return feed.select("seq", "tags", to_set(split_tags("tags")).alias("tag"))
