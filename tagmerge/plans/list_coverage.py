"""How much of every id list the device table answered after each day of a daily feed."""

from __future__ import annotations

import datetime
import re

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tagmerge.functions import is_lookup_line, tag_count
from tagmerge.operators.lookup import lookup_keys
from tagmerge.sources.bucket_table import BucketTable

_DAY = re.compile(r"^day-(\d{4,}-\d\d-\d\d)")


def list_coverage(stored: BucketTable, lines: DataFrame) -> DataFrame:
    """`list_name, day, n_kept, n_found, n_tags` for every list and every day with a version.

    Works on a table that a daily load or stream keeps, also while that goes on. What the days
    stored is read once, not once per day: for each listed key it tells when the key appeared and
    when its tags changed, and the days add these changes up.
    """
    last = {}  # a day's last version counts
    for number, label in stored.labels():
        if found := _DAY.match(label):
            last[datetime.date.fromisoformat(found[1])] = (number, label)
    spark, shape = stored.spark, "list_name STRING, day DATE, n_kept BIGINT, n_found BIGINT, n_tags BIGINT"
    if not last:
        return spark.createDataFrame([], shape)
    day_of = {number: day for day, (number, _) in last.items()}
    rows, added = stored.read_history([stored.version(*at) for at in last.values()])
    # A key's tags are those of its greatest row so far, since every row keeps what it was chosen by.
    history = rows.select("did", "version", F.struct("__order.*", F.col("tag").alias("v")).alias("row"))
    if added is not None:
        history = history.unionByName(added.select("did", "version", F.col("__tag").alias("row")))

    keys = lookup_keys(lines).groupBy("list_name", "did").agg(F.count("*").alias("n"))
    by_key = Window.partitionBy("did").orderBy("version")
    sizes = history.join(keys.select("did").distinct(), "did", "left_semi").select("did", "version", tag_count(F.max("row").over(by_key)["v"]).alias("size"))
    before = F.lag("size").over(by_key)
    changes = sizes.select("did", "version", before.isNull().cast("int").alias("new"), (F.col("size") - F.coalesce(before, F.lit(0))).alias("more"))
    changes = changes.where("new = 1 OR more <> 0")
    per_version = keys.join(changes, "did").groupBy("list_name", "version").agg(F.sum(F.col("n") * F.col("new")).alias("n_found"), F.sum(F.col("n") * F.col("more")).alias("n_tags"))

    days = F.broadcast(spark.createDataFrame(list(day_of.items()), "number INT, day DATE"))
    found = per_version.join(days, F.col("version") <= F.col("number")).groupBy("list_name", "day").agg(F.sum("n_found").alias("n_found"), F.sum("n_tags").alias("n_tags"))
    kept = lines.groupBy("list_name").agg(F.count_if(is_lookup_line("line")).alias("n_kept")).crossJoin(days.select("day"))
    counts = [F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in ("n_found", "n_tags")]
    return kept.join(found, ["list_name", "day"], "left").select("list_name", "day", "n_kept", *counts)
