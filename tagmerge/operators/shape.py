"""Table shape and simple reads: create, add or drop a column, truncate, select, preview."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tagmerge.operators.merge import merge_rows


def create_table(
    spark: SparkSession,
    schema: T.StructType,
    key: Sequence[str],
    rows: DataFrame | None = None,
    set_columns: Sequence[str] = (),
    order_by: Sequence[str] = (),
) -> DataFrame:
    """A typed keyed table: empty, or `rows` cast to `schema` with one row per key.

    Rows sharing a key are reduced as an upsert would: the greatest `order_by` wins,
    ties give each column its greatest value; set columns are stored as sets.
    """
    if rows is None:
        return spark.createDataFrame([], schema)
    cast = rows.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields], *order_by)
    values = [f.name for f in schema.fields if f.name not in key and f.name not in set_columns]
    return merge_rows(None, cast, key, "upsert", set_columns, values, order_by).select(*schema.fieldNames())


def add_column(table: DataFrame, name: str, data_type: str | T.DataType) -> DataFrame:
    """Add a column that is NULL in every existing row; an existing name is an error."""
    if name in table.columns:
        raise ValueError(f"column {name!r} already exists")
    return table.withColumn(name, F.lit(None).cast(data_type))


def drop_column(table: DataFrame, name: str, key: Sequence[str]) -> DataFrame:
    """Drop a column and its data; key columns cannot be dropped."""
    if name in key:
        raise ValueError(f"cannot drop key column {name!r}")
    if name not in table.columns:
        raise ValueError(f"no column {name!r}")
    return table.drop(name)


def truncate(table: DataFrame) -> DataFrame:
    """No rows, same schema."""
    return table.limit(0)


def select_where(table: DataFrame, condition: Column, columns: Sequence[str] | None = None) -> DataFrame:
    """Rows matching `condition` on any column; no index is needed, the filter reaches the scan."""
    out = table.where(condition)
    return out.select(*columns) if columns else out


def preview(df: DataFrame, n: int = 20, order_by: Sequence[Column] | None = None) -> DataFrame:
    """The first `n` rows in a repeatable order: a top-n per task, then one small merge."""
    return (df.orderBy(*order_by) if order_by else df).limit(n)


def bind_by_position(df: DataFrame, names: Sequence[str]) -> DataFrame:
    """Rename columns by position, whatever they were called, as unnamed tuples are bound."""
    if len(df.columns) != len(names):
        raise ValueError(f"expected {len(names)} fields, got {len(df.columns)}")
    return df.toDF(*names)
