"""Change logs: inserts, updates, cell deletes and row deletes applied as one change.

A change names a key, a `seq`, an `op` and the columns it touches (`column_names`),
with new values in the columns of the same names. Valid changes apply in `seq` order:

- `insert` and `update` set each named column, NULL included, creating the row if it is
  absent; unnamed columns keep their value, or are NULL in a new row;
- `delete_cells` sets the named columns to NULL if the row exists;
- `delete_row` removes the row; a later write creates it anew.

At equal `seq` for one key, deletes take effect after writes, and among writes of one
column the greatest value wins, NULL least. Repeating a change changes nothing.

No row-by-row replay is needed. Per key the log reduces to the last row delete `D`, the
last write `W` and, per column, the last change touching it as `(seq, is_delete, value)`.
The row exists if it was stored and never deleted, or if `W > D`; a column takes its last
change when that is later than `D`, else NULL after a delete, else the stored value.
These maxima combine in any order, so the same code applies a log in one batch or as a
stream of micro-batches arriving out of order.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

INSERT = "insert"
UPDATE = "update"
DELETE_CELLS = "delete_cells"
DELETE_ROW = "delete_row"
CHANGE_OPS = (INSERT, UPDATE, DELETE_CELLS, DELETE_ROW)
WRITE_OPS = (INSERT, UPDATE)

# Reasons a change is ignored, in the order they are tested.
NULL_KEY = "null_key"
BAD_OP = "bad_op"
BAD_COLUMNS = "bad_columns"

_STORED = "_stored"
_DELETED = "_deleted"
_WRITTEN = "_written"


def _op() -> Column:
    return F.lower(F.col("op"))


def change_reason(key: str, columns: Sequence[str]) -> Column:
    """Why a change is ignored, or NULL if it is valid."""
    names = F.col("column_names")
    names_ok = (F.size(names) > 0) & F.forall(names, lambda x: x.isin(*columns))
    return (
        F.when(F.col(key).isNull(), F.lit(NULL_KEY))
        .when(~F.coalesce(_op().isin(*CHANGE_OPS), F.lit(False)), F.lit(BAD_OP))
        .when((_op() != F.lit(DELETE_ROW)) & ~F.coalesce(names_ok, F.lit(False)), F.lit(BAD_COLUMNS))
    )


def change_problems(changes: DataFrame, key: str, columns: Sequence[str]) -> DataFrame:
    """The changes a batch ignores, with the first reason that applies."""
    return changes.withColumn("reason", change_reason(key, columns)).where(F.col("reason").isNotNull())


def valid_changes(changes: DataFrame, key: str, columns: Sequence[str], ops: Sequence[str] = CHANGE_OPS) -> DataFrame:
    """Valid changes whose op (any case) is one of `ops`, with `op` lower-cased."""
    valid = changes.where(change_reason(key, columns).isNull() & _op().isin(*ops))
    return valid.withColumn("op", _op())


def _column_version(seq: Column, is_delete: Column, value: Column) -> Column:
    return F.struct(seq.alias("seq"), is_delete.alias("is_delete"), value.alias("v"))


def version_column(c: str) -> str:
    return f"__{c}"


def reduce_changes(changes: DataFrame, key: str, columns: Sequence[str]) -> DataFrame:
    """One row per key: last row delete, last write and, per column, its last change.

    Expects valid changes with lower-case `op`; one aggregation, combined map-side.
    """
    op, seq = F.col("op"), F.col("seq")
    is_write = op.isin(*WRITE_OPS)
    aggs = [
        F.max(F.when(op == F.lit(DELETE_ROW), seq)).alias(_DELETED),
        F.max(F.when(is_write, seq)).alias(_WRITTEN),
    ]
    for c in columns:
        touches = (op != F.lit(DELETE_ROW)) & F.array_contains(F.col("column_names"), c)
        is_delete = op == F.lit(DELETE_CELLS)
        version = _column_version(seq, is_delete, F.when(~is_delete, F.col(c)))
        aggs.append(F.max(F.when(touches, version)).alias(version_column(c)))
    return changes.groupBy(key).agg(*aggs).withColumn(_STORED, F.lit(False))


def change_state(table: DataFrame, key: str, columns: Sequence[str], seq_type: str = "bigint") -> DataFrame:
    """A stored table as change state: every cell is a change older than any logged one."""
    no_seq = F.lit(None).cast(seq_type)
    return table.select(
        key,
        F.lit(True).alias(_STORED),
        no_seq.alias(_DELETED),
        no_seq.alias(_WRITTEN),
        *[_column_version(no_seq, F.lit(False), F.col(c)).alias(version_column(c)) for c in columns],
    )


def combine_changes(state: DataFrame, inc: DataFrame, key: str, columns: Sequence[str]) -> DataFrame:
    """Fold reduced changes into a state; one full outer join on the key."""
    s, n = state.alias("s"), inc.alias("n")
    cols = [
        (F.coalesce(F.col(f"s.{_STORED}"), F.lit(False)) | F.coalesce(F.col(f"n.{_STORED}"), F.lit(False))).alias(
            _STORED
        ),
        F.greatest(F.col(f"s.{_DELETED}"), F.col(f"n.{_DELETED}")).alias(_DELETED),
        F.greatest(F.col(f"s.{_WRITTEN}"), F.col(f"n.{_WRITTEN}")).alias(_WRITTEN),
    ]
    for c in columns:
        vc = version_column(c)
        cols.append(F.greatest(F.col(f"s.{vc}"), F.col(f"n.{vc}")).alias(vc))
    return s.join(n, on=key, how="full").select(key, *cols)


def change_rows(state: DataFrame, key: str, columns: Sequence[str], gone: str, keep: Sequence[Column] = ()) -> DataFrame:
    """Every key of a change state with its cells; `gone` marks keys that have no row."""
    deleted, written = F.col(_DELETED), F.col(_WRITTEN)
    exists = (deleted.isNull() & (F.col(_STORED) | written.isNotNull())) | F.coalesce(written > deleted, F.lit(False))
    values = []
    for c in columns:
        last = F.col(version_column(c))
        after_delete = deleted.isNull() | (last["seq"] > deleted)
        values.append(F.when(after_delete, F.when(~last["is_delete"], last["v"])).alias(c))
    return state.select(key, *values, (~exists).alias(gone), *keep)


def materialize_changes(state: DataFrame, key: str, columns: Sequence[str]) -> DataFrame:
    """The rows a change state stands for."""
    return change_rows(state, key, columns, "_gone").where("NOT _gone").drop("_gone")


def apply_changes(
    table: DataFrame,
    changes: DataFrame,
    key: str,
    columns: Sequence[str],
    ops: Sequence[str] = CHANGE_OPS,
) -> DataFrame:
    """`table` after the valid changes of `changes` whose op is in `ops`."""
    valid = valid_changes(changes, key, columns, ops)
    seq_type = dict((f.name, f.dataType.simpleString()) for f in changes.schema.fields)["seq"]
    state = combine_changes(change_state(table, key, columns, seq_type), reduce_changes(valid, key, columns), key, columns)
    out = materialize_changes(state, key, columns)
    types = dict((f.name, f.dataType) for f in table.schema.fields)
    return out.select(*[F.col(c).cast(types[c]).alias(c) for c in table.columns])
