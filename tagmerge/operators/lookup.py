"""Key lookups: one key, or whole id lists in one join.

A list line is looked up only if it is longer than three characters; its key is the line
lower-cased, then upper-cased if it contains '-'. Each kept line gives one result row,
repeats and misses included, with `found` telling whether the table holds that exact key.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tagmerge.functions import is_lookup_line, normalize_lookup_id


def point_lookup(table: DataFrame, key_value: str, key: str = "did", columns: Sequence[str] = ("did", "tag")) -> DataFrame:
    """The row stored under `key_value`, used exactly as given; no row if there is none.

    The equality filter reaches the Parquet scan, so row groups whose key range
    excludes the value are skipped.
    """
    return table.where(F.col(key) == F.lit(key_value)).select(*columns).limit(1)


def lookup_keys(lines: DataFrame, line_column: str = "line", key: str = "did") -> DataFrame:
    """Kept lines with their lookup key in column `key`."""
    return lines.where(is_lookup_line(line_column)).withColumn(key, normalize_lookup_id(line_column))


def bulk_lookup(
    lines: DataFrame,
    table: DataFrame,
    line_column: str = "line",
    key: str = "did",
    columns: Sequence[str] = ("tag",),
    carry: Sequence[str] = ("list_name", "line_no"),
) -> DataFrame:
    """`carry..., key, found, columns...` for every kept line of `lines`.

    One left join on the key: the table is scanned once for the whole list instead of
    once per id. A key listed very often lands in one join partition; adaptive
    execution splits such a partition of the list side unless the table is stored in
    buckets, for which there is `bulk_lookup_in_buckets`.
    """
    probe = lookup_keys(lines, line_column, key).select(*carry, key)
    stored = table.select(key, F.lit(True).alias("_found"), *columns)
    joined = probe.join(stored, on=key, how="left")
    return joined.select(
        *carry, key, F.coalesce(F.col("_found"), F.lit(False)).alias("found"), *[F.col(c) for c in columns]
    )


def bulk_lookup_in_buckets(
    lines: DataFrame,
    table: DataFrame,
    line_column: str = "line",
    key: str = "did",
    columns: Sequence[str] = ("tag",),
    carry: Sequence[str] = ("list_name", "line_no"),
    parts: int = 32,
) -> DataFrame:
    """`bulk_lookup` for a table bucketed by key, which stays where it is.

    Lines are dealt to `parts` parts. The table is asked once for each key and part, and the
    answers are joined back on both, so that no task gets all lines of a key listed very often.
    """
    probe = lookup_keys(lines, line_column, key).select(*carry, key, F.pmod(F.xxhash64(*carry), F.lit(parts)).alias("_part"))
    stored = table.select(key, F.lit(True).alias("_found"), *columns)
    answers = probe.select(key, "_part").distinct().join(stored, on=key, how="left")
    joined = probe.join(answers, on=[key, "_part"])
    return joined.select(*carry, key, F.coalesce(F.col("_found"), F.lit(False)).alias("found"), *columns)
