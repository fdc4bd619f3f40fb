"""Id, tag and integer rules on hand-made values."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from tagmerge.functions import (
    is_lookup_line,
    is_valid_key,
    low_int32,
    normalize_id,
    normalize_lookup_id,
    split_tags,
    tag_count,
    to_set,
)

ID_CASES = [
    # (input, stored as, looked up as or None when the line is dropped)
    ("ab-cd", "AB-CD", "AB-CD"),
    ("Ab-cD", "AB-CD", "AB-CD"),
    ("abcd", "abcd", "abcd"),
    ("ABCD", "ABCD", "abcd"),
    ("a-b", "A-B", None),
    (" ab ", " ab ", " ab "),
    ("ab,cd", "ab,cd", "ab,cd"),
    ("﻿AB-cd", "﻿AB-CD", "﻿AB-CD"),
    ("\tabc", "\tabc", "\tabc"),
    ("", "", None),
]


def test_id_rules(spark):
    df = spark.createDataFrame([(i,) for i, _, _ in ID_CASES], "v string")
    got = {
        r["v"]: (r["stored"], r["lookup"] if r["kept"] else None)
        for r in df.select(
            "v",
            normalize_id("v").alias("stored"),
            normalize_lookup_id("v").alias("lookup"),
            is_lookup_line("v").alias("kept"),
        ).collect()
    }
    assert got == {i: (s, k) for i, s, k in ID_CASES}


def test_null_id(spark):
    r = spark.createDataFrame([(None,)], "v string").select(normalize_id("v").alias("n"), is_valid_key("v").alias("ok")).first()
    assert r["n"] is None and r["ok"] is False


TAG_CASES = [
    ("b,a,b", ["b", "a", "b"], ["a", "b"]),
    ("a, a", ["a", " a"], [" a", "a"]),
    ("a,,b,", ["a", "", "b", ""], ["", "a", "b"]),
    ("", [""], [""]),
    (None, None, None),
    ("B,a,é,b", ["B", "a", "é", "b"], ["B", "a", "b", "é"]),
]


@pytest.mark.parametrize("tags,split,as_set", TAG_CASES)
def test_tag_rules(spark, tags, split, as_set):
    r = spark.createDataFrame([(tags,)], "t string").select(
        split_tags("t").alias("split"), to_set(split_tags("t")).alias("set"), tag_count(to_set(split_tags("t"))).alias("n")
    ).first()
    assert r["split"] == split
    assert r["set"] == as_set
    assert r["n"] == (len(as_set) if as_set else 0)


def test_to_set_drops_nulls_and_empties(spark):
    df = spark.createDataFrame([([None, "x", None],), ([None],), ([],)], "t array<string>")
    assert [r["s"] for r in df.select(to_set("t").alias("s")).collect()] == [["x"], None, None]


@pytest.mark.parametrize(
    "value,expected",
    [(4294967298, 2), (2147483648, -2147483648), (-1, -1), (0, 0), (2147483647, 2147483647),
     (-2147483649, 2147483647), (9223372036854775807, -1), (-9223372036854775808, 0), (None, None)],
)
def test_low_int32(spark, value, expected):
    r = spark.createDataFrame([(value,)], "os bigint").select(low_int32("os").alias("v")).first()
    assert r["v"] == expected


def test_no_python_in_column_functions(spark):
    df = spark.createDataFrame([("a-b", "x,y")], "did string, tags string")
    plan = df.select(normalize_id("did"), to_set(split_tags("tags")), F.lit(1)).select("*")._jdf.queryExecution().executedPlan().toString()
    assert "Python" not in plan
