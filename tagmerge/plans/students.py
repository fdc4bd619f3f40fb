"""Jobs on the keyed student table and its change log.

Every job reduces to one operator, `apply_changes`, restricted to some kinds of change:
inserts only, updates only, row deletes only, cell deletes only, or the whole log.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tagmerge.operators.changes import (
    CHANGE_OPS,
    DELETE_CELLS,
    DELETE_ROW,
    INSERT,
    UPDATE,
    apply_changes,
    change_problems,
)
from tagmerge.operators.shape import add_column, drop_column, select_where, truncate
from tagmerge.plans.device_loads import quarantine
from tagmerge.plans.tables import STUDENT_COLUMNS, STUDENT_KEY, read_input, read_table
from tagmerge.sources.snapshots import SnapshotStore, read_snapshot
from tagmerge.workspace import new_run_dir


def _tables(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, data_dir, "students"), read_input(spark, data_dir, "student_changes")


def invalid_student_changes(changes: DataFrame) -> DataFrame:
    return change_problems(changes, STUDENT_KEY, STUDENT_COLUMNS).select("seq", STUDENT_KEY, "op", "reason")


def validate_student_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Change-log rows a batch ignores, with the reason, written as a quarantine table."""
    _, changes = _tables(spark, data_dir)
    root = new_run_dir(spark, "student_quarantine")
    return spark.read.parquet(quarantine(spark, invalid_student_changes(changes), root))


def apply_student_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """The student table after the whole change log, written as one new snapshot.

    The snapshot is complete only when every file is committed, so readers see either
    the old table or the whole new one.
    """
    students, changes = _tables(spark, data_dir)
    root = new_run_dir(spark, "students")
    quarantine(spark, invalid_student_changes(changes), f"{root}/_quarantine")
    result = apply_changes(students, changes, STUDENT_KEY, STUDENT_COLUMNS, CHANGE_OPS)
    path = SnapshotStore(spark, root).write(result, sort_by=[STUDENT_KEY])
    return read_snapshot(spark, path)


def insert_students(spark: SparkSession, data_dir: str) -> DataFrame:
    """The table after only the logged inserts, writing just the columns each names."""
    students, changes = _tables(spark, data_dir)
    return apply_changes(students, changes, STUDENT_KEY, STUDENT_COLUMNS, (INSERT,))


def update_students(spark: SparkSession, data_dir: str) -> DataFrame:
    """The table after only the logged updates (UPDATE ... SET ... WHERE per key)."""
    students, changes = _tables(spark, data_dir)
    return apply_changes(students, changes, STUDENT_KEY, STUDENT_COLUMNS, (UPDATE,))


def delete_students(spark: SparkSession, data_dir: str) -> DataFrame:
    """The table without the rows any valid row delete names."""
    students, changes = _tables(spark, data_dir)
    return apply_changes(students, changes, STUDENT_KEY, STUDENT_COLUMNS, (DELETE_ROW,))


def delete_student_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """The table with the cells named by valid cell deletes set to NULL; rows are kept."""
    students, changes = _tables(spark, data_dir)
    return apply_changes(students, changes, STUDENT_KEY, STUDENT_COLUMNS, (DELETE_CELLS,))


def truncate_and_insert_students(spark: SparkSession, data_dir: str) -> DataFrame:
    """Empty the table, keeping its schema, then apply the logged inserts."""
    students, changes = _tables(spark, data_dir)
    return apply_changes(truncate(students), changes, STUDENT_KEY, STUDENT_COLUMNS, (INSERT,))


def select_students_by_name(spark: SparkSession, data_dir: str, name: str = "Wei Zhang") -> DataFrame:
    """Students whose name equals `name` exactly."""
    students, _ = _tables(spark, data_dir)
    return select_where(students, F.col("student_name") == F.lit(name))


def add_student_email(spark: SparkSession, data_dir: str) -> DataFrame:
    """The table with a new text column student_email, NULL in every row."""
    students, _ = _tables(spark, data_dir)
    return add_column(students, "student_email", "string")


def drop_student_phone(spark: SparkSession, data_dir: str) -> DataFrame:
    """The table without student_phone; dropping the key is refused."""
    students, _ = _tables(spark, data_dir)
    return drop_column(students, "student_phone", [STUDENT_KEY])
