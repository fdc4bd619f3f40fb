"""Where jobs keep what they write: snapshots, quarantine tables and stream checkpoints.

Everything lives under the cluster's shared checkpoint folder, read from the session
(`spark.checkpoint.dir`). Only a local session with no such setting gets a fresh folder
of its own, so that tests and single-machine runs work out of the box.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession


def shared_root(spark: SparkSession) -> str:
    sc = spark.sparkContext
    root = sc.getCheckpointDir()
    if root is None:
        root = spark.conf.get("spark.checkpoint.dir", None)
        if root:
            sc.setCheckpointDir(root)
            root = sc.getCheckpointDir()
    if root is None:
        if not sc.master.startswith("local"):
            raise RuntimeError("spark.checkpoint.dir must name a folder shared by the cluster")
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="tagmerge-"))
        root = sc.getCheckpointDir()
    return root.rstrip("/")


def new_run_dir(spark: SparkSession, job: str) -> str:
    """A folder no earlier run used, for one run of one job."""
    return f"{shared_root(spark)}/tagmerge/{job}-{uuid.uuid4().hex[:12]}"


def bucket_count(spark: SparkSession) -> int:
    """Buckets for keyed snapshots: the session's shuffle partitions, so that a join's
    other side is shuffled straight into the table's buckets."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))
