"""Writers for whole datasets and for individual partitions.

All writes go through Spark's own save modes. ``replace_table`` replaces a
whole dataset, ``replace_partitions`` only the partitions present in the
written rows, and ``empty_partitions`` leaves named partitions holding no
rows (Spark's overwrite of those partition folders with an empty frame).
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T


def _balanced(df: DataFrame, partition_by: list[str]) -> DataFrame:
    # A rebalance on the partition columns gives each output partition few,
    # evenly sized files; adaptive execution splits a hot value over tasks.
    return df.hint("rebalance", *partition_by) if partition_by else df


def replace_table(df: DataFrame, path: str, partition_by: list[str] | None = None) -> None:
    """Replace the whole dataset at ``path``, optionally partitioned."""
    partition_by = list(partition_by or [])
    writer = (_balanced(df, partition_by).write.mode("overwrite")
              .option("partitionOverwriteMode", "static"))
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def replace_partitions(df: DataFrame, path: str, partition_by: list[str]) -> None:
    """Replace only the partitions that occur in ``df``; others are kept."""
    (_balanced(df, partition_by).write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic")
     .partitionBy(*partition_by).parquet(path))


def replace_partition(df: DataFrame, path: str, values: dict[str, object]) -> None:
    """Replace one named partition with ``df``, even when ``df`` holds no rows."""
    df.write.mode("overwrite").parquet(partition_path(path, values))


def append_rows(df: DataFrame, path: str, partition_by: list[str] | None = None) -> None:
    """Append rows to a dataset, creating it when absent."""
    writer = df.write.mode("append")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def partition_path(path: str, values: dict[str, object]) -> str:
    """Folder of one partition in the ``key=value`` layout, where NULL has a name of its own."""
    parts = [f"{k}={'__HIVE_DEFAULT_PARTITION__' if v is None else v}" for k, v in values.items()]
    return os.path.join(path, *parts)


def empty_partitions(spark: SparkSession, path: str, data_schema: T.StructType,
                     partitions: list[dict[str, object]]) -> None:
    """Leave each listed partition of ``path`` holding no rows.

    ``data_schema`` is the schema without the partition columns; Spark writes
    an empty file with that schema, so the partition reads back as zero rows.
    """
    empty = spark.createDataFrame([], data_schema)
    for values in partitions:
        empty.coalesce(1).write.mode("overwrite").parquet(partition_path(path, values))
