"""Crash-safe replacement of some partitions of a Parquet dataset, and keyed merges.

Replacing partitions in place with Spark's dynamic overwrite is not atomic:
a job stopped in the middle of the commit can leave a partition removed but
not yet replaced. Here the new content of every touched partition is first
written to a staging folder inside the dataset (hidden from readers by its
leading underscore), then recorded in a journal, and only then published. A
publish that did not finish is found in the journal and repeated from
staging before the next change reads the dataset; publishing is idempotent,
so repeating it is always safe.

:func:`merge_by_key` builds a keyed upsert on top: rows are spread over hash
buckets of the key, and a merge rewrites only the buckets its keys fall in.

The protocol assumes one writer per dataset at a time, so at most one change
is pending. The journal holds that change alone and is emptied once its
publish is done; it does not grow with the number of changes. The staged copy
is cleared by the run that made it.
"""

from __future__ import annotations

import json
import os
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lakemetrics.sources.sinks import empty_partitions, replace_partitions
from lakemetrics.sources.tables import partition_filter, scan_or_empty, scan_parquet

STAGING_DIR = "_staging"

# One row per touched partition of the change being published.
JOURNAL_SCHEMA = T.StructType([
    T.StructField("staging", T.StringType()),
    T.StructField("partition", T.StringType()),
    T.StructField("has_rows", T.BooleanType()),
])


def _journal_path(target: str) -> str:
    return os.path.join(target, STAGING_DIR, "pending")


def _write_journal(spark: SparkSession, target: str, rows: list[tuple]) -> None:
    (spark.createDataFrame(rows, JOURNAL_SCHEMA).coalesce(1)
     .write.mode("overwrite").parquet(_journal_path(target)))


def in_partitions(partitions: list[dict]) -> Column:
    """True for rows in any of the listed partitions.

    Partitions that differ only in their last column share one IN list, so
    the condition stays shallow however many there are. A last value may be NULL.
    """
    lists: dict[tuple, list] = {}
    for values in partitions:
        *outer, (last, value) = values.items()
        lists.setdefault((tuple(outer), last), []).append(value)
    cond = F.lit(False)
    for (outer, last), values in lists.items():
        listed = F.col(last).isin([v for v in values if v is not None])
        cond = cond | (partition_filter(dict(outer)) & (listed | F.col(last).isNull() if None in values else listed))
    return cond


def stage(spark: SparkSession, target: str, merged: DataFrame, partition_cols: list[str],
          partitions: list[tuple[dict, bool]], in_place: bool = False) -> list[tuple]:
    """Write ``merged`` (the full new content of ``partitions``) to staging and journal it.

    ``partitions`` lists each touched partition with whether it keeps rows.
    ``in_place`` says that ``merged`` holds stored rows as they were read, file
    by file, so they need no shuffle to meet the others of their partition.
    Returns the journal entries.
    """
    staging = os.path.join(target, STAGING_DIR, uuid.uuid4().hex)
    rows = merged if in_place else merged.hint("rebalance", *partition_cols)
    (rows.write.mode("overwrite")
     .partitionBy(*partition_cols).parquet(os.path.join(staging, "data")))
    entries = [(staging, json.dumps(values), has_rows) for values, has_rows in partitions]
    if entries:
        _write_journal(spark, target, entries)
    return entries


def publish(spark: SparkSession, target: str, schema: T.StructType, partition_cols: list[str],
            entries: list[tuple]) -> tuple[list[dict], list[dict]]:
    """Publish a staged change: replace its non-empty partitions, empty the others.

    Returns the replaced and the emptied partitions.
    """
    if not entries:
        return [], []
    staging = entries[0][0]
    replaced = [json.loads(values) for _, values, has_rows in entries if has_rows]
    emptied = [json.loads(values) for _, values, has_rows in entries if not has_rows]
    if replaced:
        staged = scan_parquet(spark, os.path.join(staging, "data"), schema)
        replace_partitions(staged.where(in_partitions(replaced)), target, partition_cols)
    data_schema = T.StructType([f for f in schema.fields if f.name not in partition_cols])
    empty_partitions(spark, target, data_schema, emptied)
    _write_journal(spark, target, [])
    return replaced, emptied


def release(spark: SparkSession, entries: list[tuple], schema: T.StructType) -> None:
    """Clear the staged copy of a change this run staged and has published.

    Only the run that wrote the staging folder calls this; the staged rows are
    overwritten with an empty frame, leaving the journal intact.
    """
    if entries:
        (spark.createDataFrame([], schema).coalesce(1).write.mode("overwrite")
         .parquet(os.path.join(entries[0][0], "data")))


def pending(spark: SparkSession, target: str) -> list[tuple]:
    """Journal entries of the staged change whose publish never completed, if there is one."""
    return [tuple(r) for r in scan_or_empty(spark, _journal_path(target), JOURNAL_SCHEMA).collect()]


def complete_pending(spark: SparkSession, target: str, schema: T.StructType,
                     partition_cols: list[str]) -> None:
    """Finish a half-published change; call before reading the dataset to change it."""
    publish(spark, target, schema, partition_cols, pending(spark, target))


# ---- keyed merge into hash buckets ----------------------------------------------------

BUCKET = "bucket"


def bucket_of(keys: list[str], num_buckets: int) -> Column:
    """Hash bucket of a key, stable across runs and engines that use xxhash64."""
    return F.pmod(F.xxhash64(*[F.col(k) for k in keys]), F.lit(num_buckets)).cast("int")


def bucketed_schema(data_schema: T.StructType) -> T.StructType:
    return T.StructType(list(data_schema.fields) + [T.StructField(BUCKET, T.IntegerType())])


def read_bucketed(spark: SparkSession, target: str, data_schema: T.StructType) -> DataFrame:
    """A bucketed table's rows without the bucket column; a missing table is empty."""
    return scan_or_empty(spark, target, bucketed_schema(data_schema)).drop(BUCKET)


def merge_by_key(spark: SparkSession, target: str, updates: DataFrame, keys: list[str],
                 data_schema: T.StructType, num_buckets: int,
                 bucket_keys: list[str] | None = None) -> list[int]:
    """Replace the rows of ``updates``' keys (NULL keys match NULL) and insert new keys.

    ``updates`` must hold one row per key. Rows are bucketed on
    ``bucket_keys`` (default: the whole key), and only the buckets the
    updates fall in are read and rewritten; an empty target is written
    directly. Returns the touched buckets.
    """
    schema = bucketed_schema(data_schema)
    complete_pending(spark, target, schema, [BUCKET])
    columns = [f.name for f in data_schema.fields]
    incoming = updates.select(*columns).withColumn(BUCKET, bucket_of(bucket_keys or keys, num_buckets))
    touched = sorted(r[BUCKET] for r in incoming.select(BUCKET).distinct().collect())
    if not touched:
        return []
    existing = scan_or_empty(spark, target, schema)
    parts = [{BUCKET: b} for b in touched]
    stored = existing.where(in_partitions(parts))
    if stored.isEmpty():
        replace_partitions(incoming, target, [BUCKET])
        return touched
    incoming_keys = incoming.select(*keys)
    on = None
    for k in keys:
        c = stored[k].eqNullSafe(incoming_keys[k])
        on = c if on is None else on & c
    kept = stored.join(incoming_keys, on, "left_anti")
    entries = stage(spark, target, kept.unionByName(incoming), [BUCKET], [(p, True) for p in parts])
    publish(spark, target, schema, [BUCKET], entries)
    release(spark, entries, schema)
    return touched
