"""Session settings the jobs rely on, and the shared folder for written state."""

from __future__ import annotations

import logging
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

log = logging.getLogger(__name__)


def work_root(spark: SparkSession) -> str:
    """The shared folder named by `spark.checkpoint.dir`.

    On a cluster this setting names storage every executor can reach, and it
    must be set: a folder local to the driver machine would not survive the
    loss of an executor.  Only a local session (as in tests) with the setting
    unset takes a fresh local folder.
    """
    context = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None)
    if root:
        if context.getCheckpointDir() is None:
            context.setCheckpointDir(root)
        return root.rstrip("/")
    if not context.master.startswith("local"):
        raise ValueError("set spark.checkpoint.dir to a folder shared by the whole cluster")
    if context.getCheckpointDir() is None:
        context.setCheckpointDir(tempfile.mkdtemp(prefix="ledgerwatch-"))
        log.warning("spark.checkpoint.dir is unset; using %s", context.getCheckpointDir())
    return context.getCheckpointDir().rstrip("/")


def new_store_path(spark: SparkSession, name: str) -> str:
    """A folder of its own under the shared root, for one job's written state."""
    return f"{work_root(spark)}/ledgerwatch/{name}-{uuid.uuid4().hex[:12]}"


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write an intermediate result to the shared folder and read it back.

    Later steps then start from files that every executor can reach, whatever
    happens to the executors that computed them.
    """
    path = new_store_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
