"""Joins that stay even when a few keys hold a large share of all rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Keys that are broadcast. Any other key holds less than a thousandth of the counted rows.
COMMON_KEYS = 1000


def join_facts(rows: DataFrame, facts: DataFrame, keys: list[str], count: str, folder: str, common: int = COMMON_KEYS) -> DataFrame:
    """Inner join of `rows` with `facts`, which has one row for each key and its number of rows in `count`.

    Rows of the most common keys meet a broadcast table of `common` rows at most and stay in
    their partitions; only the others are shuffled by key. `facts` is written to `folder` first,
    so that both ways see the same keys. Rows with a null key match nothing.
    """
    facts.write.parquet(folder)
    facts = rows.sparkSession.read.parquet(folder)
    top = facts.orderBy(F.desc(count), *keys).limit(common)
    others = rows.join(F.broadcast(top.select(*keys)), keys, "left_anti").join(facts, keys)
    return rows.join(F.broadcast(top), keys).unionByName(others)


def join_large_facts(rows: DataFrame, facts: DataFrame, keys: DataFrame, key: str, other: str, task_rows: int = 10_000, common: int = COMMON_KEYS) -> DataFrame:
    """Inner join of `rows` with `facts`, one row for each key, that may be too large to broadcast.

    Where a key has more than `task_rows` rows they are dealt over several tasks by the column
    `other`, and each of these gets a copy of the key's fact. `keys` has the same values of `key`
    as `rows` and is only counted.
    """
    counts = keys.groupBy(key).agg(F.count("*").alias("__rows")).where(F.col("__rows") > task_rows)
    busy = F.broadcast(counts.orderBy(F.desc("__rows"), key).limit(common))
    parts = F.coalesce(F.ceil(F.col("__rows") / task_rows), F.lit(1)).cast("int")
    dealt = rows.join(busy, key, "left").withColumn("__part", F.pmod(F.xxhash64(other), parts).cast("int"))
    copies = facts.join(busy, key, "left").withColumn("__part", F.explode(F.sequence(F.lit(0), parts - 1)))
    return dealt.drop("__rows").join(copies.drop("__rows"), [key, "__part"]).drop("__part")
