"""Scratch locations for jobs that materialise intermediate tables.

Intermediate tables go under the shared folder the cluster names in
``spark.checkpoint.dir``, so they survive the loss of any executor and are
visible to all of them. Only on a local master, where every task runs on
one machine, is a temporary folder created when no such folder is set.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """The session's checkpoint folder, setting a local one only on a local master."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "spark.checkpoint.dir is not set; point it at a folder shared by all executors")
        configured = tempfile.mkdtemp(prefix="lakemetrics-")
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir()


def new_workspace(spark: SparkSession, name: str) -> str:
    """A fresh, uniquely named folder path under the checkpoint root (not yet created)."""
    return os.path.join(checkpoint_root(spark), f"{name}-{uuid.uuid4().hex[:12]}")


def keep(df: DataFrame, name: str) -> DataFrame:
    """Store ``df`` as Parquet in a fresh workspace and read it back.

    For results that several later steps read: they are computed once, each
    reader scans only the columns it needs, and lost executors lose nothing.
    """
    path = new_workspace(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
