"""Readers: Parquet datasets, catalog partitions, JDBC tables.

All readers take explicit schemas so that Catalyst can prune columns and
push filters into the scan without a schema-inference pass.
"""

from __future__ import annotations

import os

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lakemetrics.schemas import TABLES


def table_path(data_dir: str, name: str) -> str:
    """Location of table ``name`` in a lake folder holding ``<name>.parquet``."""
    return os.path.join(data_dir, f"{name}.parquet")


def stream_source_path(data_dir: str, name: str) -> str:
    """Path for streaming table ``name``: a glob matching exactly its location.

    The file stream source needs a folder or a glob; the glob form accepts a
    table stored either as a single Parquet file or as a folder of files.
    """
    path = table_path(data_dir, name)
    return f"{path[:-1]}[{path[-1]}]"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one of the lake's tables with its declared schema."""
    return scan_parquet(spark, table_path(data_dir, name), TABLES.get(name))


def scan_parquet(spark: SparkSession, path: str, schema: T.StructType | str | None = None) -> DataFrame:
    """Read a Parquet dataset; ``schema`` keeps partition values typed as declared."""
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(path)


def scan_or_empty(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read a dataset that may not exist yet; a missing path reads as no rows.

    Only a missing path counts as empty. Any other error, such as a corrupt
    file, propagates, so a damaged target is never mistaken for a first run.
    """
    try:
        return scan_parquet(spark, path, schema)
    except AnalysisException as exc:
        if "PATH_NOT_FOUND" in (exc.getCondition() or "") or "Path does not exist" in str(exc):
            return spark.createDataFrame([], schema)
        raise


def partition_filter(values: dict[str, object]) -> Column:
    """AND of equality tests, one per column, for partition pruning."""
    cond = F.lit(True)
    for name, value in values.items():
        cond = cond & (F.col(name) == F.lit(value))
    return cond


def scan_catalog_partition(spark: SparkSession, table: str, values: dict[str, object]) -> DataFrame:
    """Read one partition of a catalog table, e.g. ``{"year": "2024", "month": "1"}``."""
    return spark.table(table).where(partition_filter(values))


def scan_jdbc(spark: SparkSession, url: str, table: str, columns: list[str], *,
              properties: dict[str, str] | None = None, partition_column: str | None = None,
              lower_bound=None, upper_bound=None, num_partitions: int | None = None,
              where: Column | None = None) -> DataFrame:
    """Parallel read of named columns of a relational table.

    With ``partition_column`` and bounds, Spark issues ``num_partitions``
    range queries in parallel. A ``where`` predicate on plain columns is
    pushed into each query's WHERE clause by the JDBC source. Credentials go
    in ``properties`` and are never logged.
    """
    reader = spark.read.format("jdbc").option("url", url).option("dbtable", table)
    for key, value in (properties or {}).items():
        reader = reader.option(key, value)
    if partition_column is not None:
        reader = (reader.option("partitionColumn", partition_column)
                  .option("lowerBound", str(lower_bound))
                  .option("upperBound", str(upper_bound))
                  .option("numPartitions", str(num_partitions or 1)))
    df = reader.load().select(*columns)
    return df if where is None else df.where(where)
