"""Shared storage for checkpoints, snapshots and stream state.

On a cluster these must live in the shared folder named by the session's
``spark.checkpoint.dir``. Only a local session without that setting (tests,
a laptop) gets a fresh private folder under the system temp directory.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

FILE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder of this session, set up if needed."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        if not sc.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a shared folder for this cluster")
        root = tempfile.mkdtemp(prefix="optiledger-")
    sc.setCheckpointDir(root)
    return sc.getCheckpointDir().rstrip("/")


def new_folder(spark: SparkSession, purpose: str) -> str:
    """A fresh, unused folder path under the shared checkpoint folder."""
    root = checkpoint_root(spark)
    path = f"{root}/{purpose}-{uuid.uuid4().hex[:12]}"
    if "://" not in path or path.startswith("file:"):
        os.makedirs(path.removeprefix("file:"), exist_ok=False)
    return path


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialise a DataFrame in the shared checkpoint folder.

    Used between chained writes and before a result is read twice, so that
    both readers see the same rows and plans stay small. Survives the loss
    of executors, unlike a local checkpoint.

    The shuffle files behind it are removed at once: nothing reads them again,
    and a job of many steps would otherwise keep those of every step on disk.
    """
    spark = df.sparkSession
    checkpoint_root(spark)
    before = spark.conf.get(FILE_CLEANUP, None)
    spark.conf.set(FILE_CLEANUP, "true")
    try:
        own = df.select("*")  # the setting holds for frames that are made under it
    finally:
        if before is None:
            spark.conf.unset(FILE_CLEANUP)
        else:
            spark.conf.set(FILE_CLEANUP, before)
    return own.checkpoint(eager=True)
