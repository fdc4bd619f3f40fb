"""Apply a change log that arrives as a stream, out of order, to the student table.

A stored row keeps when it was last deleted and written and when each cell last changed, so a
late change with a smaller `seq` lands exactly where it would have in one batch, and a
repeated change changes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tagmerge.operators.changes import change_problems, valid_changes
from tagmerge.operators.folds import change_fold
from tagmerge.plans.device_loads import quarantine
from tagmerge.plans.tables import STUDENT_COLUMNS, STUDENT_KEY
from tagmerge.sources.bucket_table import BucketTable
from tagmerge.streaming.micro_batches import fold_stream


def stream_changes(
    spark: SparkSession,
    source_path: str,
    table: DataFrame,
    store_root: str,
    key: str = STUDENT_KEY,
    columns: tuple[str, ...] = STUDENT_COLUMNS,
    max_files_per_trigger: int | None = None,
    trigger: dict | None = None,
) -> DataFrame:
    """Fold change-log Parquet files arriving under `source_path` into the table at `store_root`.

    A new table starts as `table`, whose columns and types it keeps. Invalid changes of each
    batch go to a quarantine snapshot labelled with the batch. Returns the table after the last batch.
    """
    schema = spark.read.parquet(source_path).schema
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)

    def set_aside(batch: DataFrame, label: str) -> None:
        bad = change_problems(batch, key, columns).select("seq", key, "op", "reason")
        quarantine(spark, bad, f"{store_root}/_quarantine", label)

    return fold_stream(
        reader.parquet(source_path),
        BucketTable(spark, store_root, [key]),
        change_fold(key, columns, dict(table.dtypes), schema["seq"].dataType.simpleString()),
        table,
        trigger=trigger,
        on_batch=set_aside,
        valid=lambda batch: valid_changes(batch, key, columns),
    )
