"""What a kept feed tells beyond the current table: channels' shares, tag histories and stale tags."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tagmerge.functions import is_valid_key, normalize_id, set_minus, split_tags, to_set, utc_day
from tagmerge.plans.device_loads import SEQ_ORDER, merge_feed, write_report
from tagmerge.plans.tables import DEVICE_KEY, read_table
from tagmerge.sources.feed import feed_records
from tagmerge.sources.snapshots import SnapshotStore, read_snapshot
from tagmerge.workspace import bucket_count, new_run_dir

FRESH_DAYS = 14


def channel_contribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each upstream channel: the devices and device tags it delivers, and those only it delivers.

    Devices and their tags are reduced together, a device standing as one more tag of itself.
    """
    feed = read_table(spark, data_dir, "tag_feed")
    tags = F.coalesce(F.array_distinct(split_tags("tags")), F.array().cast("array<string>"))
    valid = feed.where(is_valid_key("did")).select("src", normalize_id("did").alias("did"), tags.alias("tags"))
    held = valid.select("src", "did", F.explode(F.array_append("tags", F.lit(None))).alias("tag"))
    owners = held.groupBy("did", "tag").agg(F.collect_set("src").alias("src"))
    each = owners.select(F.explode("src").alias("src"), F.col("tag").isNull().alias("device"), (F.size("src") == 1).alias("sole"))
    counts = each.groupBy("src").agg(
        F.count_if(F.col("device")).alias("n_devices"),
        F.count_if(F.col("device") & F.col("sole")).alias("n_sole_devices"),
        F.count_if(~F.col("device")).alias("n_device_tags"),
        F.count_if(~F.col("device") & F.col("sole")).alias("n_sole_device_tags"),
    )
    return feed.select("src").distinct().join(counts, "src", "left").fillna(0, counts.columns[1:])


def device_tag_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which tag set each device had from when to when.

    Neighbouring rows are compared within a device's days, and days by their first and last row
    only. So the rows of one device spread over as many tasks as it has days.
    """
    feed = read_table(spark, data_dir, "tag_feed").where(is_valid_key("did") & F.col("ts").isNotNull())
    chosen = F.max(F.struct("seq", to_set(split_tags("tags")).alias("tag"))).alias("last")
    states = feed.groupBy(normalize_id("did").alias("did"), "ts").agg(chosen).select("did", "ts", "last.tag", utc_day("ts").alias("day"))
    in_day, days = (Window.partitionBy(*by).orderBy(order) for by, order in ((("did", "day"), "ts"), (("did",), "day")))
    state = F.struct("tag")  # a struct, so that a NULL set differs from no earlier row

    ends = states.groupBy("did", "day").agg(F.max(F.struct("ts", "tag")).alias("end"))
    ends = ends.select("did", "day", F.lag(F.struct("end.tag")).over(days).alias("day_before"))
    seen = states.withColumn("before", F.lag(state).over(in_day)).join(ends, ["did", "day"])
    begun = seen.where(~state.eqNullSafe(F.coalesce("before", "day_before"))).select("did", "day", "ts", "tag")

    starts = begun.groupBy("did", "day").agg(F.min("ts").alias("start"))
    starts = starts.select("did", "day", F.lead("start").over(days).alias("day_after"))
    periods = begun.withColumn("after", F.lead("ts").over(in_day)).join(starts, ["did", "day"])
    return periods.select("did", "tag", F.col("ts").alias("valid_from"), F.coalesce("after", "day_after").alias("valid_to"))


def drop_stale_tags(table: DataFrame, feed: DataFrame, days: int = FRESH_DAYS) -> tuple[DataFrame, DataFrame]:
    """The table without tags last delivered more than `days` days before the feed's newest row.

    `feed` has `did`, `tag` lists and `ts`. Tags that no dated row delivers stay. Also returns the
    stale device tags, one row each.
    """
    newest = feed.agg(F.max("ts")).first()[0]
    dated = feed.select("did", "ts", F.explode("tag").alias("tag")).groupBy("did", "tag").agg(F.max("ts").alias("ts"))
    stale = dated.where(F.col("ts") < F.lit(newest) - F.expr(f"INTERVAL {24 * days} HOURS")).select("did", "tag")
    lists = stale.groupBy("did").agg(F.collect_list("tag").alias("_stale"))
    kept = F.when(F.col("_stale").isNull(), F.col("tag")).otherwise(set_minus("tag", "_stale")).alias("tag")
    return table.join(lists, "did", "left").select(*[kept if c == "tag" else c for c in table.columns]), stale


def expire_stale_tags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the feed to the device table and drop tags not delivered again for two weeks.

    The new snapshot's report counts the device tags that expired.
    """
    feed = read_table(spark, data_dir, "tag_feed").select("did", "tags", "os", "seq", "ts")
    records = feed_records(feed, ("seq", "ts")).where(is_valid_key("did"))
    appended = merge_feed(read_table(spark, data_dir, "device_tags"), records, "append", SEQ_ORDER)
    fresh, stale = drop_stale_tags(appended, records)
    path = SnapshotStore(spark, new_run_dir(spark, "device_tags"), key=list(DEVICE_KEY), buckets=bucket_count(spark)).write(fresh)
    write_report(spark, path, {"operation": "expire", "tags_expired": stale.count()})
    return read_snapshot(spark, path)
