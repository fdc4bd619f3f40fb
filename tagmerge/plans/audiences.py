"""Audiences: which devices hold which tags, in id lists, in pairs of tags and in any combination."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tagmerge.operators.lookup import lookup_keys
from tagmerge.plans.tables import read_table
from tagmerge.workspace import new_run_dir


def _tags(c: str = "tag") -> Column:
    """The distinct tags of a set; a NULL element is none."""
    return F.array_compact(F.array_distinct(c))


def profile_id_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every list and tag, how many of the list's devices hold it, against all stored devices.

    Lines are reduced to a list's distinct keys before the join, and tags are counted in both
    places before their counts meet, so neither a much-listed device nor a common tag is a hot key.
    """
    table = read_table(spark, data_dir, "device_tags").select("did", _tags().alias("tag"))
    keys = lookup_keys(read_table(spark, data_dir, "lookup_lines")).select("list_name", "did").distinct()
    listed = keys.join(table, "did")
    sizes = listed.groupBy("list_name").agg(F.count("*").alias("size"))
    held = listed.select("list_name", F.explode("tag").alias("tag")).groupBy("list_name", "tag").agg(F.count("*").alias("n_devices"))
    everywhere = table.select(F.explode("tag").alias("tag")).groupBy("tag").agg(F.count("*").alias("n_all"))
    shares = held.join(everywhere, "tag").join(sizes, "list_name")
    list_share, table_share = F.col("n_devices") / F.col("size"), F.col("n_all") / F.lit(table.count())
    return shares.select(
        "list_name", "tag", "n_devices", list_share.alias("list_share"), table_share.alias("table_share"), (list_share / table_share).alias("lift")
    )


def tag_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every two tags that some device holds together: how many devices hold both, either or only one.

    Only tags of one device are paired, and pairs are counted within each task first. The counts
    with one tag alone follow from the tags' own audiences.
    """
    table = read_table(spark, data_dir, "device_tags").select(F.sort_array(_tags()).alias("tag"))
    alone = table.select(F.explode("tag").alias("tag")).groupBy("tag").agg(F.count("*").alias("n"))
    first = table.where(F.size("tag") > 1).select("tag", F.posexplode("tag").alias("place", "tag_a"))
    pairs = first.select("tag_a", F.explode(F.expr("slice(tag, place + 2, size(tag))")).alias("tag_b"))
    both = pairs.groupBy("tag_a", "tag_b").agg(F.count("*").alias("n_both"))
    for side in ("a", "b"):
        both = both.join(alone.select(F.col("tag").alias(f"tag_{side}"), F.col("n").alias(f"n_{side}")), f"tag_{side}")
    only = [(F.col(f"n_{side}") - F.col("n_both")).alias(f"n_only_{side}") for side in ("a", "b")]
    return both.select("tag_a", "tag_b", "n_both", (F.col("n_a") + F.col("n_b") - F.col("n_both")).alias("n_either"), *only)


@dataclass(frozen=True)
class Holds:
    """A condition on a device's tags, built as `(Holds.tag("a") | Holds.tag("b")) & ~Holds.tag("c")`."""

    tags: frozenset[str]
    test: Callable[[Callable[[str], np.ndarray]], np.ndarray]

    @staticmethod
    def tag(name: str) -> Holds:
        return Holds(frozenset([name]), lambda bits: bits(name))

    def __and__(self, other: Holds) -> Holds:
        return Holds(self.tags | other.tags, lambda bits: self.test(bits) & other.test(bits))

    def __or__(self, other: Holds) -> Holds:
        return Holds(self.tags | other.tags, lambda bits: self.test(bits) | other.test(bits))

    def __invert__(self) -> Holds:
        return Holds(self.tags, lambda bits: ~self.test(bits))


def write_tag_index(table: DataFrame, path: str) -> None:
    """Store a bitmap of devices for every tag and block of 32,768 devices, sorted by tag.

    A row without tag marks all devices of its block. Sorting lets a later read skip all files
    and row groups but those of the tags it names.
    """
    numbered = table.select(F.monotonically_increasing_id().alias("n"), F.coalesce(_tags(), F.array().cast("array<string>")).alias("tag"))
    held = numbered.select("n", F.explode(F.array_append("tag", F.lit(None))).alias("tag"))
    place = {"block": F.call_function("bitmap_bucket_number", "n"), "bit": F.call_function("bitmap_bit_position", "n")}
    bitmaps = held.withColumns(place).groupBy("tag", "block").agg(F.call_function("bitmap_construct_agg", "bit").alias("bits"))
    bitmaps.repartitionByRange("tag", "block").sortWithinPartitions("tag", "block").write.parquet(path)


def count_audiences(index: DataFrame, audiences: dict[str, Holds]) -> DataFrame:
    """`audience, n_devices` for any combinations of tags, from a stored index.

    Only the bitmaps of the tags named are read. Each block is combined on its own, so no task
    holds more than a few kilobytes for each tag.
    """
    wanted = sorted(set().union(*(a.tags for a in audiences.values())))
    rows = index.where(F.col("tag").isNull() | F.col("tag").isin(wanted))

    def count(block: pa.Table) -> pa.Table:
        bits = {t: np.frombuffer(b, np.uint8) for t, b in zip(block["tag"].to_pylist(), block["bits"].to_pylist(), strict=True)}
        none = np.zeros_like(bits[None])
        sizes = [int(np.bitwise_count(a.test(lambda t: bits.get(t, none)) & bits[None]).sum()) for a in audiences.values()]
        return pa.table({"audience": pa.array(audiences, pa.string()), "n": pa.array(sizes, pa.int64())})

    counted = rows.groupBy("block").applyInArrow(count, "audience STRING, n LONG")
    names = index.sparkSession.createDataFrame([(a,) for a in audiences], "audience STRING")
    found = names.join(counted.groupBy("audience").agg(F.sum("n").alias("n")), "audience", "left")
    return found.select("audience", F.coalesce("n", F.lit(0)).alias("n_devices"))


def best_matches(devices: DataFrame, held: DataFrame, sizes: DataFrame, n_devices: int, most: int, cells: int = 1 << 22) -> DataFrame:
    """Per list, every device that may be among the `most` with the greatest scores above 0.

    `devices` has `did, tag, n_all, own`: its distinct tags, how many devices hold them, summed,
    and the lists it is left out of. `held` has `list_name, one, n_list` and `sizes` has
    `list_name, size`. A score for each list and device would be far more rows than either table,
    so each task scores its devices against many lists at once and returns only its own best.
    Lists are taken in blocks whose counts, lists times tags, are at most `cells`.
    """
    spark, lists = devices.sparkSession, sorted(map(tuple, sizes.select("list_name", "size").collect()))
    step = max(1, cells // max(1, held.select("one").distinct().count())) if lists else 1
    found = [spark.createDataFrame([], "list_name STRING, did STRING, score BIGINT")]
    for begin in range(0, len(lists), step):
        block = lists[begin : begin + step]
        numbers = spark.createDataFrame([(name, n) for n, (name, _) in enumerate(block)], "list_name STRING, n INT")
        counts = held.join(F.broadcast(numbers), "list_name").groupBy("one").agg(F.collect_list(F.struct("n", "n_list")).alias("held"))
        found.append(_best_of_block(devices, counts.toArrow(), block, n_devices, most))
    return reduce(DataFrame.unionByName, found)


def _best_of_block(devices: DataFrame, counts: pa.Table, block: list[tuple[str, int]], n_devices: int, most: int) -> DataFrame:
    pairs = counts["held"].combine_chunks()
    matrix = np.zeros((len(counts) + 1, len(block)), dtype=np.int64)  # the last row is for tags of no list
    rows = np.repeat(np.arange(len(counts)), pc.list_value_length(pairs).to_numpy(zero_copy_only=False))
    matrix[rows, pairs.flatten().field(0).to_numpy()] = pairs.flatten().field(1).to_numpy()
    shared = devices.sparkSession.sparkContext.broadcast((counts["one"].combine_chunks(), matrix))
    names, size = pa.array([name for name, _ in block], pa.string()), np.array([size for _, size in block], dtype=np.int64)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tags, held = shared.value
        least = np.ones(len(size), dtype=np.int64)  # scores below are not among a list's best
        best = pa.table({"n": pa.array([], pa.int64()), "did": pa.array([], pa.string()), "score": pa.array([], pa.int64())})

        def trim(rows: pa.Table) -> pa.Table:
            rows = rows.sort_by([("n", "ascending"), ("score", "descending"), ("did", "ascending")]).combine_chunks()
            n = rows["n"].to_numpy()
            place = np.arange(len(n)) - np.searchsorted(n, n)
            last = np.flatnonzero(place == most - 1)
            least[n[last]] = rows["score"].to_numpy()[last]
            return rows.filter(pa.array(place < most))

        for batch in batches:
            for low in range(0, len(batch), 1000):
                part = batch.slice(low, 1000)
                own, tag = part["own"], part["tag"]
                at = pc.fill_null(pc.index_in(tag.flatten(), tags), len(tags)).to_numpy(zero_copy_only=False)
                starts = np.append(0, np.cumsum(pc.list_value_length(tag).to_numpy(zero_copy_only=False)))[:-1]
                scores = np.add.reduceat(held[at], starts, axis=0) * n_devices - part["n_all"].to_numpy()[:, None] * size
                listed = np.repeat(np.arange(len(part)), pc.fill_null(pc.list_value_length(own), 0).to_numpy(zero_copy_only=False))
                place = pc.index_in(own.flatten(), names)
                here = place.is_valid().to_numpy(zero_copy_only=False)
                scores[listed[here], place.drop_null().to_numpy()] = 0
                row, n = np.nonzero(scores >= least)
                more = pa.table({"n": n, "did": part["did"].take(pa.array(row)), "score": scores[row, n]})
                best = pa.concat_tables([best, more])
                if len(best) > 2 * most * len(size):
                    best = trim(best)
        best = trim(best)
        yield from pa.table({"list_name": names.take(best["n"].combine_chunks()), "did": best["did"], "score": best["score"]}).to_batches(10_000)

    return devices.mapInArrow(run, "list_name STRING, did STRING, score BIGINT")


def lookalike_devices(spark: SparkSession, data_dir: str, most: int = 1000) -> DataFrame:
    """The stored devices whose tags are most like those of each id list, without the list's own.

    A tag that a of a list's L devices and b of all N devices hold weighs a * N - b * L, and a
    device scores the sum of its tags' weights. That is N times its sum of a less L times its sum
    of b; the latter is summed once for equal tag sets, whatever the number of lists.
    """
    table = read_table(spark, data_dir, "device_tags").select("did", F.sort_array(_tags()).alias("tag"))
    keys = lookup_keys(read_table(spark, data_dir, "lookup_lines")).select("list_name", "did").distinct()
    listed = keys.join(table, "did")
    sizes = listed.groupBy("list_name").agg(F.count("*").alias("size"))
    held = listed.select("list_name", F.explode("tag").alias("one")).groupBy("list_name", "one").agg(F.count("*").alias("n_list"))
    # Read back, its size is known: Spark broadcasts it if it is small, and no tag is shuffled for it.
    folder = new_run_dir(spark, "tag_counts")
    table.select(F.explode("tag").alias("one")).groupBy("one").agg(F.count("*").alias("n_all")).write.parquet(folder)
    sets = table.select("tag").distinct().select("tag", F.explode("tag").alias("one"))
    common = sets.join(spark.read.parquet(folder), "one").groupBy("tag").agg(F.sum("n_all").alias("n_all"))
    own = keys.groupBy("did").agg(F.collect_list("list_name").alias("own"))
    devices = table.join(common, "tag").join(own, "did", "left").select("did", "tag", "n_all", "own")
    found = best_matches(devices, held, sizes, table.count(), most)
    order = Window.partitionBy("list_name").orderBy(F.desc("score"), "did")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= most).select("list_name", "rank", "did", "score")
