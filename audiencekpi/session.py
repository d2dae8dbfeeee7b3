"""Where a run keeps its working tables.

Jobs write their working tables under the shared folder the cluster names in
``spark.checkpoint.dir`` (read from the session). Only a local session without one, as in a
test, gets a fresh local folder, which is then set as its checkpoint folder; a cluster
session without one is an error, since a machine-local folder is not shared by executors.
"""

from __future__ import annotations

import hashlib
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    sc = spark.sparkContext
    root = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        if not sc.master.startswith("local"):
            raise ValueError("set spark.checkpoint.dir to a shared folder: jobs keep their tables there")
        root = tempfile.mkdtemp(prefix="audiencekpi-")
        sc.setCheckpointDir(root)
        root = sc.getCheckpointDir() or root
    elif not sc.getCheckpointDir():
        sc.setCheckpointDir(root)
    return root.rstrip("/")


def work_folder(spark: SparkSession, name: str) -> str:
    """A new folder for one run of a job, under the checkpoint root."""
    return f"{checkpoint_root(spark)}/audiencekpi/{name}-{uuid.uuid4().hex[:12]}"


def lasting_folder(spark: SparkSession, tables_dir: str, name: str) -> str:
    """Where a job over ``tables_dir`` keeps its table from run to run, under the checkpoint root."""
    return f"{checkpoint_root(spark)}/audiencekpi/tables/{hashlib.sha256(tables_dir.rstrip('/').encode()).hexdigest()[:12]}/{name}"


def written_once(df: DataFrame, name: str) -> DataFrame:
    """Write a table that several later steps read, under a new working folder, and read it back.

    Unlike a cached plan it belongs to this call alone: the next run reads its input anew.
    """
    path = work_folder(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
