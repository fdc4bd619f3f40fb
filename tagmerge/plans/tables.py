"""Names, keys and schemas of the tables the jobs read, and where they are found.

A data folder holds one Parquet table per name, `<folder>/<name>.parquet`.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

DEVICE_KEY = ("did",)
DEVICE_SET = "tag"
DEVICE_VALUES = ("os",)
DEVICE_SCHEMA = T.StructType(
    [
        T.StructField("did", T.StringType()),
        T.StructField("tag", T.ArrayType(T.StringType())),
        T.StructField("os", T.IntegerType()),
    ]
)

STUDENT_KEY = "student_id"
STUDENT_COLUMNS = ("student_name", "student_city", "student_fees", "student_phone")

SONG_KEY = ("id",)
SONG_SCHEMA = T.StructType(
    [
        T.StructField("id", T.StringType()),
        T.StructField("title", T.StringType()),
        T.StructField("album", T.StringType()),
        T.StructField("artist", T.StringType()),
        T.StructField("tags", T.ArrayType(T.StringType())),
        T.StructField("data", T.BinaryType()),
    ]
)

PLAYLIST_KEY = ("id", "title", "album", "artist")
WORD_COLUMNS = ("word", "cnt")


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


def read_input(spark: SparkSession, data_dir: str, name: str, columns: Sequence[str] | None = None) -> DataFrame:
    """An incoming table (a feed or a change log), cut to `columns`."""
    df = read_table(spark, data_dir, name)
    return df.select(*columns) if columns else df
