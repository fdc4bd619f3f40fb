"""Table-level API: a keyed table is a DataFrame plus its key and set columns.

Every function returns a new `KeyedTable` (or DataFrame) and writes nothing, except
`save`, which persists a snapshot. The functions are thin: each names one operator of
`tagmerge.operators` with the table's key and set columns filled in.

    t = create_table(spark, DEVICES, rows)
    t = append_to_set(t, prepare_feed(read_feed(spark, path), keep=("seq",)), "tag", order_by=["seq"])
    save(t, "hdfs:///tables/device_tags")
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tagmerge.functions import is_lookup_line, to_set
from tagmerge.functions import tag_count as size_of
from tagmerge.operators import changes as _changes
from tagmerge.operators import lookup as _lookup
from tagmerge.operators import shape as _shape
from tagmerge.operators.merge import merge_rows
from tagmerge.plans.tables import DEVICE_SCHEMA
from tagmerge.sources.feed import FEED_SCHEMA, prepare_feed, read_json_feed, to_records
from tagmerge.sources.id_lists import read_id_lists
from tagmerge.sources.snapshots import SnapshotStore, read_snapshot


@dataclass(frozen=True)
class TableSpec:
    """Schema, key columns and set-valued columns of a keyed table."""

    schema: T.StructType
    key: tuple[str, ...]
    set_columns: tuple[str, ...] = ()

    @property
    def value_columns(self) -> tuple[str, ...]:
        return tuple(f.name for f in self.schema.fields if f.name not in self.key and f.name not in self.set_columns)


@dataclass(frozen=True)
class KeyedTable:
    df: DataFrame
    spec: TableSpec

    def with_df(self, df: DataFrame) -> KeyedTable:
        return replace(self, df=df.select(*self.df.columns) if set(self.df.columns) <= set(df.columns) else df)


DEVICES = TableSpec(DEVICE_SCHEMA, ("did",), ("tag",))


# Sources and sinks


def read_feed(spark: SparkSession, path: str, format: str = "parquet", schema: T.StructType = FEED_SCHEMA) -> DataFrame:
    """A Parquet feed as stored, or the loadable rows of JSON-lines files read with `schema`."""
    if format == "parquet":
        return spark.read.parquet(path)
    if format == "json":
        good, _ = read_json_feed(spark, path)
        return good.select("source_file", "line_no", *schema.fieldNames())
    raise ValueError(f"unknown feed format {format!r}")


def read_ids(spark: SparkSession, path: str) -> DataFrame:
    """Id-list files as `list_name, line_no, line`, lines exactly as written."""
    return read_id_lists(spark, path)


def scan(spark: SparkSession, root: str, spec: TableSpec) -> KeyedTable:
    """The newest complete snapshot of the table stored at `root`."""
    return KeyedTable(SnapshotStore(spark, root).read(), spec)


def save(t: KeyedTable, root: str, buckets: int | None = None) -> str:
    """Persist `t` as a new snapshot under `root` and return its path."""
    store = SnapshotStore(t.df.sparkSession, root, key=list(t.spec.key), buckets=buckets)
    # Rows of a bucket meet in one task first, which then writes one file for it.
    rows = t.df.repartition(buckets, *t.spec.key) if buckets else t.df
    return store.write(rows, sort_by=list(t.spec.key))


def save_tuples(t: KeyedTable, rows: DataFrame) -> KeyedTable:
    """Upsert unnamed tuples, binding their fields to the table's columns by position."""
    return upsert(t, _shape.bind_by_position(rows, t.df.columns))


def create_table(spark: SparkSession, spec: TableSpec, rows: DataFrame | None = None, order_by: Sequence[str] = ()) -> KeyedTable:
    """A typed keyed table: empty, or `rows` cast to the schema with one row per key."""
    return KeyedTable(_shape.create_table(spark, spec.schema, spec.key, rows, spec.set_columns, order_by), spec)


# Keyed writes


def _written(t: KeyedTable, rows: DataFrame, order_by: Sequence[str], exclude: Sequence[str] = ()) -> list[str]:
    skip = set(t.spec.key) | set(order_by) | set(exclude)
    return [c for c in rows.columns if c in t.df.columns and c not in skip]


def upsert(t: KeyedTable, rows: DataFrame, order_by: Sequence[str] | None = None) -> KeyedTable:
    """New keys are added; existing keys take the values of their chosen row.

    Only the columns `rows` carries are written; the others keep their stored value,
    or are NULL in a new row. Set columns are stored as sets.
    """
    order = list(order_by or ())
    cols = _written(t, rows, order)
    sets = [c for c in cols if c in t.spec.set_columns]
    values = [c for c in cols if c not in sets]
    return t.with_df(merge_rows(t.df, rows, t.spec.key, "upsert", sets, values, order))


insert = upsert


def _set_write(t: KeyedTable, rows: DataFrame, column: str, operation: str, order_by: Sequence[str] | None) -> KeyedTable:
    order = list(order_by or ())
    values = [c for c in _written(t, rows, order, exclude=[column]) if c not in t.spec.set_columns]
    return t.with_df(merge_rows(t.df, rows, t.spec.key, operation, (column,), values, order))


def append_to_set(t: KeyedTable, rows: DataFrame, column: str, order_by: Sequence[str] | None = None) -> KeyedTable:
    """Stored set plus the elements of all the key's rows; other columns carried are replaced."""
    return _set_write(t, rows, column, "append", order_by)


add_to_set = append_to_set


def remove_from_set(t: KeyedTable, rows: DataFrame, column: str, order_by: Sequence[str] | None = None) -> KeyedTable:
    """Stored set minus the elements of all the key's rows; a new key gets a row."""
    return _set_write(t, rows, column, "remove", order_by)


def overwrite_set(t: KeyedTable, rows: DataFrame, column: str, order_by: Sequence[str] | None = None) -> KeyedTable:
    """The chosen row's set replaces the stored one in `column`; other columns carried are
    replaced, other set columns are left as stored."""
    others = [c for c in t.spec.set_columns if c != column]
    return upsert(t, rows.drop(*others), order_by)


def update(t: KeyedTable, keys: DataFrame, assignments: Mapping[str, Column]) -> KeyedTable:
    """`UPDATE t SET col = expr ... WHERE key IN keys`; an unknown key gets a row."""
    rows = keys.select(*t.spec.key).distinct().withColumns(dict(assignments))
    return upsert(t, rows)


def delete_rows(t: KeyedTable, keys: DataFrame) -> KeyedTable:
    """Remove the rows whose key is in `keys`."""
    return t.with_df(t.df.join(keys.select(*t.spec.key).distinct(), on=list(t.spec.key), how="left_anti"))


def delete_cells(t: KeyedTable, keys: DataFrame, columns: Sequence[str]) -> KeyedTable:
    """Set `columns` to NULL in the rows whose key is in `keys`; rows are kept."""
    marked = keys.select(*t.spec.key).distinct().withColumn("_clear", F.lit(True))
    joined = t.df.join(marked, on=list(t.spec.key), how="left")
    types = dict((f.name, f.dataType) for f in t.df.schema.fields)
    out = joined.select(
        *[
            F.when(F.col("_clear").isNull(), F.col(c)).otherwise(F.lit(None).cast(types[c])).alias(c)
            if c in columns
            else F.col(c)
            for c in t.df.columns
        ]
    )
    return t.with_df(out)


def apply_batch(t: KeyedTable, changes: DataFrame) -> KeyedTable:
    """Apply a change log (seq, key, op, column_names, values) as one change."""
    if len(t.spec.key) != 1:
        raise ValueError("change logs take a one-column key")
    (key,) = t.spec.key
    columns = [c for c in t.df.columns if c != key]
    return t.with_df(_changes.apply_changes(t.df, changes, key, columns))


# Reads


def get(t: KeyedTable, key_value, columns: Sequence[str] = ("tag",)) -> DataFrame:
    """`SELECT columns FROM t WHERE key = key_value LIMIT 1`; the key is used as given."""
    (key,) = t.spec.key
    return _lookup.point_lookup(t.df, key_value, key, columns)


def lookup(t: KeyedTable, ids: DataFrame, columns: Sequence[str] = ("tag",)) -> DataFrame:
    """Every kept id-list line with `found` and the stored columns of its key."""
    (key,) = t.spec.key
    return _lookup.bulk_lookup(ids, t.df, key=key, columns=columns)


def valid_ids(df: DataFrame, column: str = "line") -> DataFrame:
    """Id-list lines longer than three characters."""
    return df.where(is_lookup_line(column))


def select_where(t: KeyedTable, condition: Column, columns: Sequence[str] | None = None) -> DataFrame:
    return _shape.select_where(t.df, condition, columns)


def count_records(df: DataFrame) -> DataFrame:
    """Rows of `df`, repeats included, as a one-row DataFrame."""
    return df.agg(F.count(F.lit(1)).alias("n_rows"))


def tag_count(t: KeyedTable, column: str = "tag") -> DataFrame:
    return t.df.select(*t.spec.key, size_of(column).alias("n_tags"))


def preview(df: DataFrame, n: int = 20, order_by: Sequence[Column] | None = None) -> DataFrame:
    return _shape.preview(df, n, order_by)


# Table shape


def add_column(t: KeyedTable, name: str, data_type: str | T.DataType) -> KeyedTable:
    df = _shape.add_column(t.df, name, data_type)
    added = df.schema[name]
    return KeyedTable(df, replace(t.spec, schema=T.StructType([*t.spec.schema.fields, added])))


def drop_column(t: KeyedTable, name: str) -> KeyedTable:
    df = _shape.drop_column(t.df, name, t.spec.key)
    schema = T.StructType([f for f in t.spec.schema.fields if f.name != name])
    sets = tuple(c for c in t.spec.set_columns if c != name)
    return KeyedTable(df, replace(t.spec, schema=schema, set_columns=sets))


def truncate(t: KeyedTable) -> KeyedTable:
    return t.with_df(_shape.truncate(t.df))


def read(t: KeyedTable) -> DataFrame:
    return t.df


__all__ = [
    "DEVICES", "KeyedTable", "TableSpec", "add_column", "add_to_set", "append_to_set", "apply_batch",
    "count_records", "create_table", "delete_cells", "delete_rows", "drop_column", "get", "insert",
    "lookup", "overwrite_set", "prepare_feed", "preview", "read", "read_feed", "read_ids", "read_snapshot",
    "remove_from_set", "save", "save_tuples", "scan", "select_where", "tag_count", "to_records", "to_set",
    "truncate", "update", "upsert", "valid_ids",
]
