"""Change logs: the notes' batch, validation, a replay model and out-of-order folding."""

from __future__ import annotations

import decimal

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from tagmerge.operators.changes import (
    apply_changes,
    change_problems,
    change_state,
    combine_changes,
    materialize_changes,
    reduce_changes,
    valid_changes,
)
from tests.models import replay_changes

COLUMNS = ["name", "fees"]
TABLE_SCHEMA = "id bigint, name string, fees decimal(38,0)"
LOG_SCHEMA = "seq bigint, id bigint, op string, column_names array<string>, name string, fees decimal(38,0)"


def _d(v):
    return None if v is None else decimal.Decimal(v)


def _rows(df):
    return {r["id"]: {"name": r["name"], "fees": None if r["fees"] is None else int(r["fees"])} for r in df.collect()}


def test_batch_of_the_notes(spark):
    table = spark.createDataFrame([(1, "A", _d(100)), (2, "B", _d(200)), (3, "C", _d(300))], TABLE_SCHEMA)
    log = spark.createDataFrame(
        [
            (1, 4, "insert", ["name", "fees"], "Sumlee", _d(5500)),
            (1, 3, "update", ["fees"], None, _d(8000)),
            (1, 2, "delete_cells", ["fees"], None, None),
        ],
        LOG_SCHEMA,
    )
    got = _rows(apply_changes(table, log, "id", COLUMNS))
    assert got == {1: {"name": "A", "fees": 100}, 2: {"name": "B", "fees": None},
                   3: {"name": "C", "fees": 8000}, 4: {"name": "Sumlee", "fees": 5500}}


def test_tie_rules(spark):
    table = spark.createDataFrame([(1, "A", _d(1)), (2, "B", _d(2))], TABLE_SCHEMA)
    log = spark.createDataFrame(
        [
            (5, 1, "update", ["name"], "x", None),
            (5, 1, "UPDATE", ["name"], "y", None),
            (5, 1, "update", ["name"], None, None),
            (6, 2, "insert", ["name"], "new", None),
            (6, 2, "delete_row", None, None, None),
            (7, 3, "delete_cells", ["fees"], None, None),
            (8, 3, "Insert", ["fees"], None, _d(9)),
            (9, 2, "update", ["fees"], None, _d(5)),
        ],
        LOG_SCHEMA,
    )
    got = _rows(apply_changes(table, log, "id", COLUMNS))
    # Key 2: the delete at seq 6 wins over the write at seq 6; the update at 9 recreates the row.
    assert got == {1: {"name": "y", "fees": 1}, 2: {"name": None, "fees": 5}, 3: {"name": None, "fees": 9}}


def test_problems(spark):
    log = spark.createDataFrame(
        [
            (1, None, "insert", ["name"], None, None),
            (2, 1, "upsert", ["name"], None, None),
            (3, 1, None, ["name"], None, None),
            (4, 1, "", ["name"], None, None),
            (5, 1, "update", [], None, None),
            (6, 1, "update", None, None, None),
            (7, 1, "insert", ["name", "email"], None, None),
            (8, 1, "insert", ["id"], None, None),
            (9, 1, "delete_row", None, None, None),
            (10, 1, "DELETE_CELLS", ["fees"], None, None),
        ],
        LOG_SCHEMA,
    )
    got = {r["seq"]: r["reason"] for r in change_problems(log, "id", COLUMNS).collect()}
    assert got == {1: "null_key", 2: "bad_op", 3: "bad_op", 4: "bad_op", 5: "bad_columns", 6: "bad_columns",
                   7: "bad_columns", 8: "bad_columns"}


ops = st.sampled_from(["insert", "update", "delete_cells", "delete_row", "Update", "bogus"])
names = st.one_of(st.none(), st.lists(st.sampled_from(["name", "fees", "other"]), max_size=2, unique=True))
changes = st.lists(
    st.tuples(st.integers(0, 5), st.sampled_from([1, 2, 3, None]), ops, names,
              st.one_of(st.none(), st.sampled_from(["a", "b", "c"])), st.one_of(st.none(), st.integers(0, 3))),
    max_size=14,
)
tables = st.dictionaries(st.sampled_from([1, 2, 4]), st.tuples(st.sampled_from(["p", None]), st.one_of(st.none(), st.integers(0, 3))), max_size=3)


def _model(table, log):
    t = {k: {"name": n, "fees": f} for k, (n, f) in table.items()}
    chs = [{"seq": s, "key": k, "op": o, "column_names": c, "name": n, "fees": f} for s, k, o, c, n, f in log]
    return replay_changes(t, chs, COLUMNS)


def _frames(spark, table, log):
    t = spark.createDataFrame([(k, n, _d(f)) for k, (n, f) in table.items()], TABLE_SCHEMA)
    lg = spark.createDataFrame([(s, k, o, c, n, _d(f)) for s, k, o, c, n, f in log], LOG_SCHEMA)
    return t, lg


@settings(max_examples=30, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(table=tables, log=changes)
def test_apply_equals_replay(spark, table, log):
    t, lg = _frames(spark, table, log)
    assert _rows(apply_changes(t, lg, "id", COLUMNS)) == _model(table, log)


@settings(max_examples=10, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(table=tables, log=changes, cut=st.integers(0, 14), data=st.data())
def test_folding_batches_in_any_order(spark, table, log, cut, data):
    t, _ = _frames(spark, table, log)
    shuffled = data.draw(st.permutations(log))
    parts = [shuffled[:cut], shuffled[cut:]]
    state = change_state(t, "id", COLUMNS)
    for part in parts:
        _, lg = _frames(spark, {}, part)
        state = combine_changes(state, reduce_changes(valid_changes(lg, "id", COLUMNS), "id", COLUMNS), "id", COLUMNS)
        state = spark.createDataFrame(state.collect(), state.schema)
    assert _rows(materialize_changes(state, "id", COLUMNS)) == _model(table, log)
