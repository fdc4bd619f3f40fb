"""Keyed merges: the merge-mode table, a row-by-row model, and order independence."""

from __future__ import annotations

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from tagmerge.functions import is_valid_key
from tagmerge.operators.merge import check_operation
from tagmerge.plans.device_loads import merge_feed
from tagmerge.plans.tables import DEVICE_SCHEMA
from tagmerge.sources.feed import feed_records
from tests.models import merge_model

FEED_SCHEMA = "did string, tags string, os bigint, seq bigint"

STORED = {
    "k1": (["a", "b"], 1),
    "k2": (["a"], 1),
    "k4": (["a"], 1),
    "k5": (["a"], 1),
    "k6": (["a", "b"], 1),
    "k7": (["a"], 1),
}
FEED = [
    ("k1", "b,c", 2, 1),
    ("k3", "x", 2, 2),
    ("k4", "a", 2, 3),
    ("k5", None, 2, 4),
    ("k6", "a", 3, 5),
    ("k6", "c", 2, 6),
    ("k7", "b", None, 7),
]
EXPECTED = {
    "append": {"k1": (["a", "b", "c"], 2), "k2": (["a"], 1), "k3": (["x"], 2), "k4": (["a"], 2),
               "k5": (["a"], 2), "k6": (["a", "b", "c"], 2), "k7": (["a", "b"], None)},
    "remove": {"k1": (["a"], 2), "k2": (["a"], 1), "k3": (None, 2), "k4": (None, 2),
               "k5": (["a"], 2), "k6": (["b"], 2), "k7": (["a"], None)},
    "overwrite": {"k1": (["b", "c"], 2), "k2": (["a"], 1), "k3": (["x"], 2), "k4": (["a"], 2),
                  "k5": (None, 2), "k6": (["c"], 2), "k7": (["b"], None)},
}
EXPECTED["upsert"] = EXPECTED["overwrite"]


def _table(spark, rows: dict):
    return spark.createDataFrame([(k, t, o) for k, (t, o) in rows.items()], DEVICE_SCHEMA)


def _merge(spark, stored: dict, feed: list, operation: str, partitions: int | None = None) -> dict:
    raw = spark.createDataFrame(feed, FEED_SCHEMA)
    if partitions:
        raw = raw.repartition(partitions)
    records = feed_records(raw, ("seq",)).where(is_valid_key("did"))
    out = merge_feed(_table(spark, stored), records, operation)
    return {r["did"]: (r["tag"], r["os"]) for r in out.collect()}


@pytest.mark.parametrize("operation", ["append", "remove", "overwrite", "upsert"])
def test_merge_mode_table(spark, operation):
    assert _merge(spark, STORED, FEED, operation) == EXPECTED[operation]


def test_operation_names():
    assert check_operation("ADD") == check_operation("append")
    with pytest.raises(ValueError):
        check_operation("merge")


def test_ties_take_each_column_greatest(spark):
    # Two rows of one key share the greatest seq: tags and os are chosen separately.
    feed = [("k", "b", 1, 5), ("k", "a,z", 7, 5), ("k", "zz", 9, 4), ("K-1", "x", None, 3), ("k-1", "y", 2, 3)]
    got = _merge(spark, {}, feed, "upsert")
    assert got == {"k": (["b"], 7), "K-1": (["y"], 2)}


def test_bad_keys_are_rejected(spark):
    assert _merge(spark, {}, [(None, "a", 1, 1), ("", "b", 1, 2), (" ", "c", 1, 3)], "append") == {" ": (["c"], 1)}


ids = st.sampled_from(["k1", "k2", "K-a", "k-A", "k3", "", None])
tag_strings = st.one_of(st.none(), st.lists(st.sampled_from(["a", "b", "", " a", "B", "é"]), max_size=4).map(",".join))
rows = st.tuples(ids, tag_strings, st.one_of(st.none(), st.integers(-(2**40), 2**40)), st.integers(0, 6))
stored_tables = st.dictionaries(
    st.sampled_from(["k1", "k2", "K-A", "k9"]),
    st.tuples(st.one_of(st.none(), st.lists(st.sampled_from(["a", "b", "c"]), min_size=1, unique=True).map(sorted)),
              st.one_of(st.none(), st.integers(-5, 5))),
    max_size=4,
)


@settings(max_examples=25, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(stored=stored_tables, feed=st.lists(rows, max_size=12), operation=st.sampled_from(["append", "remove", "upsert"]))
def test_merge_equals_row_model(spark, stored, feed, operation):
    assert _merge(spark, stored, feed, operation) == merge_model(stored, feed, operation)


@settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(feed=st.lists(rows, min_size=1, max_size=12), operation=st.sampled_from(["append", "remove", "upsert"]))
def test_merge_is_idempotent_and_partition_independent(spark, feed, operation):
    once = _merge(spark, STORED, feed, operation)
    assert _merge(spark, STORED, feed, operation, partitions=5) == once
    assert _merge(spark, once, feed, operation) == once


def test_hot_key_with_a_third_of_the_rows(spark):
    # One key carries a third of the rows, each with many tags; results must stay whole.
    hot = "00000000-0000-0000-0000-000000000000"
    feed = []
    for i in range(3000):
        if i % 3 == 0:
            feed.append((hot, ",".join(f"t{(i * 7 + j) % 97}" for j in range(40)), i % 5, i))
        else:
            feed.append((f"k{i % 211}", f"t{i % 13},u{i % 7}", i % 3, i))
    stored = {hot: (["old"], 1), "k1": (["t1"], 0)}
    for operation in ("append", "remove", "upsert"):
        assert _merge(spark, stored, feed, operation, partitions=16) == merge_model(stored, feed, operation)
