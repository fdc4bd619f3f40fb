"""Keyed merges of a feed into a table with set-valued columns.

Every write has the same shape: reduce the incoming rows to one row per key, full-outer
join that to the table on the key, and choose each column's value.

Operations:

- `upsert` / `overwrite`: a key named by the feed takes the values of its chosen row,
  set columns included (a NULL list clears the set). The chosen row has the greatest
  `order_by`; rows tied on it give each column its own greatest value, NULL least.
- `append` (alias `add`): set columns become the stored set plus the elements of all the
  key's rows; other columns are replaced as above.
- `remove`: set columns become the stored set minus the elements of all the key's rows;
  a key with no stored row gets one. Other columns are replaced as above.

Keys the feed does not name keep their row. Results never depend on row order or
partitioning: choices use `max` over `(order_by..., value)` structs, never first/last.

The merge is written over a *state*: the table plus, for each replaced column, the
struct its value was chosen by. A stored value that no load has touched carries a
version below every loaded row. Because combining states is associative, commutative
and idempotent, a feed can be merged whole or in any number of micro-batches, in any
arrival order, with the same result. `merge_rows` is the one-shot form.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tagmerge.functions import set_minus, set_union, to_set

REPLACE = "replace"
APPEND = "append"
REMOVE = "remove"

# Operation names a load accepts (case-insensitive) and the merge each one means.
OPERATIONS = {"upsert": REPLACE, "overwrite": REPLACE, "append": APPEND, "add": APPEND, "remove": REMOVE}

_LOADED = "_loaded"
_HIT = "_hit"


def check_operation(operation: str) -> str:
    """The merge mode of an operation name; raises before any data is read."""
    if not isinstance(operation, str) or operation.lower() not in OPERATIONS:
        raise ValueError(f"unknown operation {operation!r}; expected one of {sorted(OPERATIONS)}")
    return OPERATIONS[operation.lower()]


def version_column(c: str) -> str:
    return f"__{c}"


def _incoming_set(c: str) -> str:
    return f"__{c}_in"


def _version(order_by: Sequence[str], value: Column) -> Column:
    return F.struct(F.lit(True).alias(_LOADED), *[F.col(o) for o in order_by], value.alias("v"))


def replaced_columns(mode: str, set_columns: Sequence[str], value_columns: Sequence[str]) -> list[str]:
    return list(set_columns) + list(value_columns) if mode == REPLACE else list(value_columns)


def reduce_rows(
    rows: DataFrame,
    key: Sequence[str],
    mode: str,
    set_columns: Sequence[str] = (),
    value_columns: Sequence[str] = (),
    order_by: Sequence[str] = (),
) -> DataFrame:
    """One row per key holding what the rows contribute to each column.

    Replaced columns get `max(struct(order_by..., value))`, which Spark combines map-side
    before the shuffle. Sets that are appended to or removed from are built from distinct
    (key, element) pairs first: the pairs shuffle on key *and* element, so a key with a
    huge share of the rows is spread over many tasks and reaches its final task already
    reduced to its distinct elements. The other columns of such a merge are reduced per
    key on their own, and the two results, one row per key each, are joined on the key.
    """
    key = list(key)
    replaced = replaced_columns(mode, set_columns, value_columns)
    versions = {
        version_column(c): _version(order_by, to_set(c) if c in set_columns else F.col(c)) for c in replaced
    }
    if mode == REPLACE or not set_columns:
        projected = rows.select(*key, *[v.alias(n) for n, v in versions.items()])
        aggs = [F.max(n).alias(n) for n in versions]
        return projected.groupBy(*key).agg(*aggs).withColumn(_HIT, F.lit(True))
    if len(set_columns) != 1:
        raise ValueError("append and remove take exactly one set column")
    (sc,) = set_columns
    if versions:
        projected = rows.select(*key, *[v.alias(n) for n, v in versions.items()])
        per_key = projected.groupBy(*key).agg(*[F.max(n).alias(n) for n in versions])
    else:
        per_key = rows.select(*key).distinct()
    # Distinct pairs need no aggregation buffer, so they reduce in a hash aggregate.
    pairs = rows.select(*key, F.explode(sc).alias("_e")).where(F.col("_e").isNotNull()).distinct()
    elements = pairs.groupBy(*key).agg(F.collect_list("_e").alias(_incoming_set(sc)))
    return per_key.join(elements, on=key, how="left").withColumn(_HIT, F.lit(True))


def combine_reduced(
    reduced: DataFrame, key: Sequence[str], mode: str, set_columns: Sequence[str] = (), value_columns: Sequence[str] = ()
) -> DataFrame:
    """One row per key of what `reduce_rows` left of several batches, as if they had been one."""
    found = [F.max(version_column(c)).alias(version_column(c)) for c in replaced_columns(mode, set_columns, value_columns)]
    if mode != REPLACE:
        found += [F.array_distinct(F.flatten(F.collect_list(_incoming_set(c)))).alias(_incoming_set(c)) for c in set_columns]
    return reduced.groupBy(*key).agg(*found, F.lit(True).alias(_HIT))


def initial_state(
    table: DataFrame,
    key: Sequence[str],
    mode: str,
    set_columns: Sequence[str] = (),
    value_columns: Sequence[str] = (),
    order_types: Sequence[tuple[str, str]] = (),
) -> DataFrame:
    """A stored table as merge state: replaced columns carry a version below any load.

    Columns the merge does not write are carried along unchanged.
    """
    replaced = replaced_columns(mode, set_columns, value_columns)
    kept = [c for c in table.columns if c not in key and c not in replaced]

    def stored(c: str) -> Column:
        return F.struct(
            F.lit(False).alias(_LOADED), *[F.lit(None).cast(t).alias(o) for o, t in order_types], F.col(c).alias("v")
        ).alias(version_column(c))

    return table.select(*key, *kept, *[stored(c) for c in replaced])


def combine_state(
    state: DataFrame,
    inc: DataFrame,
    key: Sequence[str],
    mode: str,
    set_columns: Sequence[str] = (),
    value_columns: Sequence[str] = (),
) -> DataFrame:
    """Merge reduced rows into a state; one full outer join on the key."""
    key = list(key)
    replaced = replaced_columns(mode, set_columns, value_columns)
    versions = {version_column(c) for c in replaced}
    s, n = state.alias("s"), inc.alias("n")
    hit = F.col(f"n.{_HIT}").isNotNull()
    cols = []
    for c in state.columns:
        if c in key or c in versions:
            continue
        if c in set_columns:
            incoming = F.col(f"n.{_incoming_set(c)}")
            merged = set_union(F.col(f"s.{c}"), incoming) if mode == APPEND else set_minus(F.col(f"s.{c}"), incoming)
            cols.append(F.when(hit, merged).otherwise(F.col(f"s.{c}")).alias(c))
        else:
            cols.append(F.col(f"s.{c}").alias(c))
    for c in replaced:
        vc = version_column(c)
        cols.append(F.greatest(F.col(f"s.{vc}"), F.col(f"n.{vc}")).alias(vc))
    joined = s.join(n, on=key, how="full")
    return joined.select(*key, *cols)


def materialize(
    state: DataFrame,
    key: Sequence[str],
    mode: str,
    set_columns: Sequence[str] = (),
    value_columns: Sequence[str] = (),
    columns: Sequence[str] | None = None,
) -> DataFrame:
    """The table a state stands for, with columns in `columns` order."""
    replaced = replaced_columns(mode, set_columns, value_columns)
    versions = {version_column(c) for c in replaced}
    hidden = versions | {_HIT} | {_incoming_set(c) for c in set_columns}
    exprs = {c: F.col(c) for c in state.columns if c not in hidden}
    for c in replaced:
        exprs[c] = F.col(f"{version_column(c)}.v")
    order = list(columns) if columns is not None else list(exprs)
    return state.select(*[exprs[c].alias(c) for c in order])


def order_types(rows: DataFrame, order_by: Sequence[str]) -> list[tuple[str, str]]:
    types = dict((f.name, f.dataType.simpleString()) for f in rows.schema.fields)
    return [(o, types[o]) for o in order_by]


def merge_rows(
    table: DataFrame | None,
    rows: DataFrame,
    key: Sequence[str],
    operation: str,
    set_columns: Sequence[str] = (),
    value_columns: Sequence[str] = (),
    order_by: Sequence[str] = (),
) -> DataFrame:
    """Merge `rows` into `table` (or build a table from them when `table` is None)."""
    mode = check_operation(operation)
    stored_columns = table.columns if table is not None else [*set_columns, *value_columns]
    columns = list(key) + [c for c in stored_columns if c not in key]
    inc = reduce_rows(rows, key, mode, set_columns, value_columns, order_by)
    if table is None:
        if mode != REPLACE:
            empty = rows.sparkSession.createDataFrame([], rows.select(*key, *set_columns, *value_columns).schema)
            return merge_rows(empty, rows, key, operation, set_columns, value_columns, order_by)
        return materialize(inc, key, mode, set_columns, value_columns, columns)
    state = initial_state(table, key, mode, set_columns, value_columns, order_types(rows, order_by))
    merged = combine_state(state, inc, key, mode, set_columns, value_columns)
    out = materialize(merged, key, mode, set_columns, value_columns, columns)
    # The table keeps its column types, whatever types the rows came with.
    stored, found = (dict(x.dtypes) for x in (table, out))
    return out.select(*[F.col(c) if found[c] == stored[c] else F.col(c).cast(stored[c]).alias(c) for c in columns])
