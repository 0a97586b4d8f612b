"""Session helpers: where a job may write its intermediate and final files.

Jobs write under the folder the cluster names in `spark.checkpoint.dir`,
which is shared storage every executor can reach.  Only when that setting is
absent and Spark runs in local mode (tests, a laptop) is a private folder
created and registered as the checkpoint folder.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """The session's checkpoint folder, registering a local one only when unset in local mode."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        if not sc.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder on shared storage")
        configured = tempfile.mkdtemp(prefix="riskframe-checkpoints-")
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir() or configured


def job_folder(spark: SparkSession, job: str) -> str:
    """A new, unused folder for one run of a job, under the checkpoint folder."""
    return f"{checkpoint_root(spark).rstrip('/')}/riskframe/{job}-{uuid.uuid4().hex[:12]}"


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write a table once to a new job folder and read it back, so that every later use sees the same rows."""
    folder = job_folder(df.sparkSession, name)
    df.write.parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)
