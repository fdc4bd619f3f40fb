"""Command line: load a feed into a table, look up id lists, or run a named job.

    python -m tagmerge load --table /tables/device_tags --feed /feeds/2026-12-31 \\
        --format json --operation append --initial /exports/device_tags.parquet
    python -m tagmerge lookup --table /tables/device_tags --ids /lists/today --out /results/today
    python -m tagmerge stream --table /tables/device_tags --source /landing/feed --operation append --every "1 minute"
    python -m tagmerge job load_feed_append /data/tables --show 20
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession

from tagmerge.jobs import JOBS
from tagmerge.operators.lookup import bulk_lookup_in_buckets
from tagmerge.operators.merge import OPERATIONS, check_operation
from tagmerge.plans.device_loads import SEQ_ORDER, load_feed, load_into_buckets
from tagmerge.plans.tables import DEVICE_KEY, DEVICE_SCHEMA
from tagmerge.sources.bucket_table import BucketTable
from tagmerge.sources.feed import feed_records, read_parquet_feed
from tagmerge.sources.id_lists import read_id_lists
from tagmerge.sources.snapshots import SnapshotStore
from tagmerge.streaming.device_stream import stream_feed_merge, stream_json_feed_merge


def _stored(spark: SparkSession, root: str) -> SnapshotStore | BucketTable:
    """The table kept at `root`, in key buckets (by a stream or incremental loads) or as snapshots."""
    in_buckets = BucketTable(spark, root, DEVICE_KEY)
    return in_buckets if in_buckets.newest() else SnapshotStore(spark, root)


def _initial(spark: SparkSession, path: str | None) -> DataFrame:
    return spark.read.parquet(path) if path else spark.createDataFrame([], DEVICE_SCHEMA)


def _load(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    stored = _stored(spark, args.table)
    if args.incremental or isinstance(stored, BucketTable):
        if isinstance(stored, SnapshotStore):
            start = stored.read() if stored.latest_path() else _initial(spark, args.initial)
            stored = BucketTable(spark, args.table, DEVICE_KEY)
            stored.write(start)
        if args.format != "parquet":
            raise ValueError("a table kept in key buckets is loaded from Parquet feeds")
        feed = read_parquet_feed(spark, args.feed)
        order = tuple(c for c in SEQ_ORDER if c in feed.columns)
        return load_into_buckets(stored, feed_records(feed, order), args.operation, order)
    table = stored.read() if stored.latest_path() else _initial(spark, args.initial)
    return load_feed(spark, table, args.feed, args.table, args.format, args.operation)


def _emit(df: DataFrame, out: str | None, show: int) -> None:
    if out:
        df.write.mode("errorifexists").parquet(out)
    else:
        df.show(show, truncate=False)


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="tagmerge", description=__doc__.splitlines()[0])
    sub = parser.add_subparsers(dest="command", required=True)

    load = sub.add_parser("load", help="merge a tag feed into a device table and save a new snapshot")
    load.add_argument("--table", required=True, help="folder of the table's snapshots")
    load.add_argument("--feed", required=True, help="feed folder or file")
    load.add_argument("--format", choices=["parquet", "json"], default="parquet")
    load.add_argument("--operation", default="upsert", help=f"one of {sorted(OPERATIONS)}, any case")
    load.add_argument("--initial", help="Parquet table to start from when the folder has no snapshot yet")
    load.add_argument("--incremental", action="store_true", help="keep the table in key buckets and rewrite only those that the feed touches")
    load.add_argument("--show", type=int, default=20)

    lookup = sub.add_parser("lookup", help="look up every line of id-list files in a device table")
    lookup.add_argument("--table", required=True, help="folder of the table's snapshots")
    lookup.add_argument("--ids", required=True, help="folder or file of id lists, one id per line")
    lookup.add_argument("--any-line-end", action="store_true", help="lines may end with \\r\\n or \\r as well as \\n")
    lookup.add_argument("--out", help="write the answers here as Parquet instead of showing them")
    lookup.add_argument("--show", type=int, default=20)

    stream = sub.add_parser("stream", help="keep a device table current from feed files landing in a folder")
    stream.add_argument("--table", required=True, help="folder of the table's versions and checkpoint; `lookup` reads it at any time")
    stream.add_argument("--source", required=True, help="folder the feed files land in")
    stream.add_argument("--format", choices=["parquet", "json"], default="parquet")
    stream.add_argument("--operation", default="append", help=f"one of {sorted(OPERATIONS)}, any case")
    stream.add_argument("--initial", help="Parquet table to start from when the folder has no version yet")
    stream.add_argument("--every", help="run continuously with this trigger interval; default: drain and stop")
    stream.add_argument("--files-per-batch", type=int, default=None)
    stream.add_argument("--out", help="also write the table, once drained, as a new snapshot of this folder")
    stream.add_argument("--show", type=int, default=20)

    job = sub.add_parser("job", help="run one named job over a data folder")
    job.add_argument("name", choices=sorted(JOBS))
    job.add_argument("data_dir", help="folder holding the input tables as <name>.parquet")
    job.add_argument("--out", help="write the result here as Parquet instead of showing it")
    job.add_argument("--show", type=int, default=20)

    args = parser.parse_args(argv)
    if args.command in ("load", "stream"):
        check_operation(args.operation)
    spark = SparkSession.builder.appName(f"tagmerge {args.command}").getOrCreate()
    if args.command == "load":
        _emit(_load(spark, args), None, args.show)
    elif args.command == "stream":
        initial = _initial(spark, args.initial)
        trigger = {"processingTime": args.every} if args.every else None
        merge = stream_feed_merge if args.format == "parquet" else stream_json_feed_merge
        result = merge(
            spark, args.source, initial, args.table, args.operation,
            max_files_per_trigger=args.files_per_batch, trigger=trigger,
        )
        if args.out:
            result = SnapshotStore(spark, args.out).read_after_write(result)
        _emit(result, None, args.show)
    elif args.command == "lookup":
        table = _stored(spark, args.table).read()
        _emit(bulk_lookup_in_buckets(read_id_lists(spark, args.ids, any_line_end=args.any_line_end), table), args.out, args.show)
    else:
        _emit(JOBS[args.name](spark, args.data_dir), args.out, args.show)


if __name__ == "__main__":
    main()
