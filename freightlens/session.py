"""Session helpers shared by the jobs."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def use_utc(spark: SparkSession) -> None:
    """Calendar parts in every job are UTC; pin the session time zone once per job."""
    if spark.conf.get("spark.sql.session.timeZone", None) != "UTC":
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared work folder, as named by ``spark.checkpoint.dir``.

    Jobs write intermediate tables and streaming checkpoints under it so that a lost
    executor never loses work that was cut from its lineage. A session with a local master
    may leave it unset: driver and executors then share one machine, and a temporary folder
    serves. On a cluster that would scatter the files over the machines, so it is an error.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        if not (sc.master == "local" or sc.master.startswith("local[")):
            raise ValueError("set spark.checkpoint.dir to a folder that the driver and all executors share")
        configured = tempfile.mkdtemp(prefix="freightlens-")
    sc.setCheckpointDir(configured)
    return configured


def new_work_path(spark: SparkSession, name: str) -> str:
    """A fresh folder name under the shared work folder for one run's output."""
    base = shared_dir(spark).rstrip("/")
    return f"{base}/{name}-{uuid.uuid4().hex}"


def stored_path(spark: SparkSession, name: str) -> str:
    """Where a job keeps the table of this name when its caller names no folder: the same place in every run."""
    return f"{shared_dir(spark).rstrip('/')}/stored/{name}"


def reuse(df: DataFrame) -> DataFrame:
    """Compute ``df`` once and cut its lineage at a reliable checkpoint in the shared folder.

    For jobs whose branches each need the same derived table: without it, every branch would
    re-scan and re-shuffle the raw input (branches prune different columns, so Spark cannot
    reuse one branch's shuffle for another). The checkpoint is eager, and a lost executor
    re-reads the checkpoint files instead of recomputing the branch inputs.
    """
    shared_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def sized(df: DataFrame) -> DataFrame:
    """Compute ``df`` once as a table in the shared folder, so that Spark knows its bytes when it plans a join with it."""
    path = new_work_path(df.sparkSession, "sized")
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)
