"""Reads of the device table: scans, lookups, id-list audits and summaries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tagmerge.functions import is_lookup_line, normalize_lookup_id, tag_count as tag_count_of
from tagmerge.operators.lookup import bulk_lookup, bulk_lookup_in_buckets, lookup_keys, point_lookup as point_lookup_rows
from tagmerge.operators.shape import preview, select_where
from tagmerge.plans.device_loads import SEQ_ORDER, load_records
from tagmerge.plans.tables import read_input, read_table
from tagmerge.sources.feed import feed_records
from tagmerge.sources.id_lists import read_id_lists
from tagmerge.sources.snapshots import save_snapshot as save_table_snapshot
from tagmerge.workspace import new_run_dir

ALL_ZERO_ID = "00000000-0000-0000-0000-000000000000"


def save_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the device table as a new snapshot and read it back."""
    table = read_table(spark, data_dir, "device_tags")
    return save_table_snapshot(spark, table, new_run_dir(spark, "device_tags"), sort_by=["did"])


def point_lookup(spark: SparkSession, data_dir: str, key: str = ALL_ZERO_ID) -> DataFrame:
    """The stored did and tag set for one key, used exactly as given."""
    return point_lookup_rows(read_table(spark, data_dir, "device_tags"), key)


def select_devices_by_os(spark: SparkSession, data_dir: str, os: int = 0) -> DataFrame:
    """Stored devices whose os equals `os`; NULL never matches."""
    return select_where(read_table(spark, data_dir, "device_tags"), F.col("os") == F.lit(os))


def tag_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number of tags in each stored set, 0 for NULL."""
    table = read_table(spark, data_dir, "device_tags")
    return table.select("did", tag_count_of("tag").alias("n_tags"))


def preview_device_table(spark: SparkSession, data_dir: str, n: int = 3) -> DataFrame:
    """The stored rows with the smallest ids."""
    return preview(read_table(spark, data_dir, "device_tags"), n, [F.col("did").asc()])


def device_table_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows, stored tags, NULL sets, NULL os and distinct tag strings, in one row.

    Distinct tags come from the exploded sets, reduced per tag before they meet; the
    two partial results are stacked and summed, so no join is needed.
    """
    table = read_table(spark, data_dir, "device_tags")
    zero = F.lit(0).cast("bigint")
    rows = table.agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.sum(tag_count_of("tag")).cast("bigint").alias("n_tags"),
        F.sum(F.when(F.col("tag").isNull(), 1).otherwise(0)).cast("bigint").alias("n_null_sets"),
        F.sum(F.when(F.col("os").isNull(), 1).otherwise(0)).cast("bigint").alias("n_null_os"),
    ).withColumn("n_distinct_tags", zero)
    tags = table.select(F.explode("tag").alias("t")).distinct().agg(F.count(F.lit(1)).alias("n_distinct_tags"))
    tags = tags.select(zero.alias("n_rows"), zero.alias("n_tags"), zero.alias("n_null_sets"), zero.alias("n_null_os"), "n_distinct_tags")
    cols = ["n_rows", "n_tags", "n_null_sets", "n_null_os", "n_distinct_tags"]
    return rows.unionByName(tags).agg(*[F.coalesce(F.sum(c), zero).cast("bigint").alias(c) for c in cols])


def tag_audience(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audience size per tag: how many stored devices hold each tag.

    Sets hold each tag once, so counting exploded elements counts devices. A tag held
    by most devices is reduced map-side to one partial count per task.
    """
    table = read_table(spark, data_dir, "device_tags")
    return table.select(F.explode("tag").alias("tag")).groupBy("tag").agg(F.count(F.lit(1)).alias("n_devices"))


def unreachable_device_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored ids no lookup can produce: too short, or changed by the lookup's case rule."""
    table = read_table(spark, data_dir, "device_tags")
    did = F.col("did")
    reason = F.when(~is_lookup_line(did), F.lit("short")).when(normalize_lookup_id(did) != did, F.lit("case"))
    return table.select("did", reason.alias("reason"), "tag").where(F.col("reason").isNotNull())


def filter_short_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Id-list lines longer than three characters, unchanged."""
    lines = read_table(spark, data_dir, "lookup_lines")
    return lines.where(is_lookup_line("line")).select("list_name", "line_no", "line")


def normalize_lookup_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every id-list line with the key a lookup uses for it."""
    lines = read_table(spark, data_dir, "lookup_lines")
    return lines.select("list_name", "line_no", "line", normalize_lookup_id("line").alias("did"))


def count_id_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines per list and the lines long enough to be looked up."""
    lines = read_table(spark, data_dir, "lookup_lines")
    return lines.groupBy("list_name").agg(
        F.count(F.lit(1)).alias("n_lines"),
        F.sum(F.when(is_lookup_line("line"), 1).otherwise(0)).cast("bigint").alias("n_kept"),
    )


def lookup_id_files(spark: SparkSession, ids_path: str, table: DataFrame) -> DataFrame:
    """Look up every line of the id-list files under `ids_path` in one job."""
    return bulk_lookup(read_id_lists(spark, ids_path), table)


def lookup_list_files(spark: SparkSession, ids_path: str, table: DataFrame, out_path: str) -> DataFrame:
    """Look up uploaded id-list files, whatever their line ends, and write one answer per file.

    The answer to a list is the folder `list_name=<name>` under `out_path`. Its files, in the order
    of their names, hold the answers in the order of the lines; only a long list has several.
    """
    answers = bulk_lookup(read_id_lists(spark, ids_path, any_line_end=True), table)
    ordered = answers.repartitionByRange("list_name", "line_no").sortWithinPartitions("list_name", "line_no")
    ordered.write.partitionBy("list_name").parquet(out_path)
    written = spark.read.schema(answers.schema).parquet(out_path).select(*answers.columns)
    return written.orderBy("list_name", "line_no")


def bulk_lookup_after_append(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the tag feed to the device table, then look up every listed id in the new snapshot."""
    table = read_table(spark, data_dir, "device_tags")
    records = feed_records(read_input(spark, data_dir, "tag_feed", ["did", "tags", "os", "seq"]), SEQ_ORDER)
    appended = load_records(spark, table, records, new_run_dir(spark, "device_tags"), "append", SEQ_ORDER)
    return bulk_lookup_in_buckets(read_table(spark, data_dir, "lookup_lines"), appended)


def lookup_miss_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per list: lines, kept lines, hits, misses, misses due only to case, and tags found.

    Repeated lines are collapsed to (list, key, count) before either join, so a key
    listed very often costs one row. The case check joins misses to the distinct
    lower-cased stored ids.
    """
    lines = read_table(spark, data_dir, "lookup_lines")
    table = read_table(spark, data_dir, "device_tags")
    n_lines = lines.groupBy("list_name").agg(F.count(F.lit(1)).alias("n_lines"))
    keys = lookup_keys(lines).groupBy("list_name", "did").agg(F.count(F.lit(1)).alias("n"))
    stored = table.select("did", F.lit(True).alias("_found"), tag_count_of("tag").alias("_size"))
    found = keys.join(stored, on="did", how="left")
    lowered = table.select(F.lower("did").alias("_lower")).distinct().withColumn("_case", F.lit(True))
    found = found.withColumn("_lower", F.lower("did")).join(lowered, on="_lower", how="left")
    hit = F.col("_found").isNotNull()
    per_list = found.groupBy("list_name").agg(
        F.sum("n").alias("n_kept"),
        F.sum(F.when(hit, F.col("n")).otherwise(0)).alias("n_found"),
        F.sum(F.when(~hit & F.col("_case").isNotNull(), F.col("n")).otherwise(0)).alias("n_case_missed"),
        F.sum(F.when(hit, F.col("n") * F.col("_size")).otherwise(0)).alias("n_tags"),
    )
    out = n_lines.join(per_list, on="list_name", how="left")
    zero = F.lit(0).cast("bigint")
    kept = F.coalesce(F.col("n_kept"), zero).cast("bigint")
    found_n = F.coalesce(F.col("n_found"), zero).cast("bigint")
    return out.select(
        "list_name",
        F.col("n_lines").cast("bigint").alias("n_lines"),
        kept.alias("n_kept"),
        found_n.alias("n_found"),
        (kept - found_n).alias("n_missed"),
        F.coalesce(F.col("n_case_missed"), zero).cast("bigint").alias("n_case_missed"),
        F.coalesce(F.col("n_tags"), zero).cast("bigint").alias("n_tags"),
    )
