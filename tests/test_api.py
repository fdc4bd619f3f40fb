"""The table-level API on small hand-made tables."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tagmerge import api

STUDENT = api.TableSpec(
    T.StructType(
        [
            T.StructField("id", T.IntegerType()),
            T.StructField("name", T.StringType()),
            T.StructField("fees", T.DecimalType(38, 0)),
        ]
    ),
    ("id",),
)


def _rows(t):
    return sorted(tuple(r) for r in t.df.collect())


def test_device_table_round_trip(spark, scratch):
    raw = spark.createDataFrame(
        [("ab-cd", "b,a", 1, 1), ("AB-CD", "c", 2, 2), ("xyzw", None, 3, 1)], "did string, tags string, os bigint, seq bigint"
    )
    feed = api.to_records(api.prepare_feed(raw, keep=("seq",)), keep=("seq",))
    t = api.create_table(spark, api.DEVICES)
    t = api.append_to_set(t, feed, "tag", order_by=["seq"])
    assert _rows(t) == [("AB-CD", ["a", "b", "c"], 2), ("xyzw", None, 3)]
    t = api.remove_from_set(t, feed.where(F.col("seq") == 2), "tag", order_by=["seq"])
    assert _rows(t) == [("AB-CD", ["a", "b"], 2), ("xyzw", None, 3)]
    path = api.save(t, f"{scratch}/devices", buckets=4)
    back = api.scan(spark, f"{scratch}/devices", api.DEVICES)
    assert _rows(back) == _rows(t) and path.endswith("v000001")
    assert [tuple(r) for r in api.get(back, "AB-CD").collect()] == [(["a", "b"],)]
    ids = spark.createDataFrame([("l", 1, "ab-CD"), ("l", 2, "XYZW"), ("l", 3, "ab")], "list_name string, line_no int, line string")
    assert sorted(tuple(r) for r in api.lookup(back, ids).collect()) == [("l", 1, "AB-CD", True, ["a", "b"]), ("l", 2, "xyzw", True, None)]


def test_insert_update_delete(spark):
    t = api.create_table(spark, STUDENT, spark.createDataFrame([(1, "a", 10), (2, "b", 20)], "id int, name string, fees int"))
    t = api.insert(t, spark.createDataFrame([(3, "c")], "id int, name string"))
    assert _rows(t) == [(1, "a", 10), (2, "b", 20), (3, "c", None)]
    t = api.update(t, spark.createDataFrame([(1,), (1,), (4,)], "id int"), {"fees": F.lit(99).cast("decimal(38,0)")})
    assert _rows(t) == [(1, "a", 99), (2, "b", 20), (3, "c", None), (4, None, 99)]
    t = api.delete_cells(t, spark.createDataFrame([(2,), (7,)], "id int"), ["name"])
    t = api.delete_rows(t, spark.createDataFrame([(3,)], "id int"))
    assert _rows(t) == [(1, "a", 99), (2, None, 20), (4, None, 99)]
    t = api.truncate(api.add_column(t, "email", "string"))
    assert t.df.columns == ["id", "name", "fees", "email"] and t.df.count() == 0
    with pytest.raises(ValueError):
        api.drop_column(t, "id")


def test_save_tuples_binds_by_position(spark):
    words = api.TableSpec(T.StructType([T.StructField("word", T.StringType()), T.StructField("cnt", T.IntegerType())]), ("word",))
    t = api.save_tuples(api.create_table(spark, words), spark.createDataFrame([("of", 1200), ("the", 863), ("of", 5)], "_1 string, _2 int"))
    assert _rows(t) == [("of", 1200), ("the", 863)]
