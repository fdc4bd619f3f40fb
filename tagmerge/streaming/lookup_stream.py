"""Answer id lookups continuously as lines of id lists arrive.

A stream-static left join of the arriving lines with the device table; results are
appended to a Parquet output table whose commit log, kept with the checkpoint, makes
every line answered exactly once across restarts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tagmerge.operators.lookup import bulk_lookup
from tagmerge.sources.snapshots import SnapshotStore
from tagmerge.workspace import bucket_count


def stream_lookups(
    spark: SparkSession,
    source_path: str,
    table: DataFrame,
    output_path: str,
    checkpoint: str | None = None,
    max_files_per_trigger: int | None = None,
    trigger: dict | None = None,
) -> DataFrame:
    """Look up each line of the id-list rows (`list_name, line_no, line`) arriving as Parquet files.

    The table is first stored in key buckets beside the output, so that a micro-batch shuffles
    its own lines only, not the table. Returns the output table read back once the available
    input is answered.
    """
    stored = SnapshotStore(spark, f"{output_path}_table", key=["did"], buckets=bucket_count(spark))
    table = stored.read_after_write(table.select("did", "tag"))
    schema = spark.read.parquet(source_path).schema
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    answers = bulk_lookup(reader.parquet(source_path), table)
    query = (
        answers.writeStream.format("parquet")
        .option("path", output_path)
        .option("checkpointLocation", checkpoint or f"{output_path}_checkpoint")
        .outputMode("append")
        .trigger(**(trigger or {"availableNow": True}))
        .start()
    )
    query.awaitTermination()
    return spark.read.parquet(output_path)
