"""Physical plans: no Python in any job, filters and column pruning reach the scan."""

from __future__ import annotations

import os

import pytest

from tagmerge.functions import is_valid_key
from tagmerge.jobs import JOBS
from tagmerge.operators.lookup import bulk_lookup, bulk_lookup_in_buckets
from tagmerge.plans.device_loads import merge_feed
from tagmerge.plans.tables import read_table
from tagmerge.sources.feed import feed_records
from tagmerge.sources.snapshots import SnapshotStore
from tests.conftest import data_root


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(scope="module")
def small():
    return os.path.join(data_root(), "sf0.001")


@pytest.mark.parametrize("name", sorted(JOBS))
def test_no_python_in_plans(spark, small, name):
    plan = _plan(JOBS[name](spark, small))
    assert "Python" not in plan and "ArrowEval" not in plan


def test_point_lookup_filter_reaches_scan(spark, small):
    plan = _plan(JOBS["point_lookup"](spark, small))
    assert "PushedFilters: [IsNotNull(did), EqualTo(did,00000000-0000-0000-0000-000000000000)]" in plan


def test_merge_reads_only_needed_feed_columns(spark, small):
    table = read_table(spark, small, "device_tags")
    feed = read_table(spark, small, "tag_feed").select("did", "tags", "os", "seq")
    records = feed_records(feed, ("seq",)).where(is_valid_key("did"))
    plan = _plan(merge_feed(table, records, "append"))
    assert "ReadSchema: struct<did:string,tags:string,os:bigint,seq:bigint>" in plan or (
        "ReadSchema: struct<did:string,os:bigint,seq:bigint>" in plan and "ReadSchema: struct<did:string,tags:string>" in plan
    )
    assert "ts:" not in plan and "src:" not in plan


def test_hot_keys_are_spread_by_element(spark, small):
    # Tag pairs shuffle on key and tag together, so one key's rows reach many tasks.
    table = read_table(spark, small, "device_tags")
    feed = read_table(spark, small, "tag_feed").select("did", "tags", "os", "seq")
    records = feed_records(feed, ("seq",)).where(is_valid_key("did"))
    plan = _plan(merge_feed(table, records, "append"))
    assert "hashpartitioning(did#" in plan and ", _e#" in plan
    assert "HashAggregate(keys=[did#" in plan


def test_much_listed_id_is_spread_over_a_bucketed_table(spark, scratch):
    stored = spark.createDataFrame([(f"k{i:04}", [str(i)]) for i in range(50)], "did string, tag array<string>")
    store = SnapshotStore(spark, f"{scratch}/t", key=["did"], buckets=4)
    store.write(stored)
    lines = [("l" if i % 7 else None, i, "k0001" if i % 3 == 0 else f"k{i:04}") for i in range(90)] + [("l", 99, "abc")]
    lines = spark.createDataFrame(lines, "list_name string, line_no int, line string")
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        found = bulk_lookup_in_buckets(lines, store.read())
        plan = _plan(found)
        got = sorted(map(tuple, found.collect()), key=repr)
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
    assert len(got) == 90 and got == sorted(map(tuple, bulk_lookup(lines, stored).collect()), key=repr)
    shuffles = [line for line in plan.splitlines() if "Exchange hashpartitioning" in line]
    assert sum("_part" in line for line in shuffles) >= 2
    scan = next(i for i, line in enumerate(plan.splitlines()) if "FileScan" in line)
    assert "Exchange" not in "".join(plan.splitlines()[scan - 3 : scan])
