"""Structured Streaming versions of the ingest and curate jobs.

Each job reads a folder of Parquet files as a stream and keeps its running
aggregates in Spark's fault-tolerant state store (under a checkpoint
folder). The query runs in update mode: after every micro-batch,
``foreachBatch`` receives only the keys whose aggregates changed and merges
them into the published tables, which are hash-bucketed on the key so a
batch rewrites only the buckets it touches (see
:func:`lakemetrics.sources.staged.merge_by_key`). Progress lives in the
checkpoint, so a restarted query resumes after the last committed batch; a
replayed batch carries the same changed rows, and merging them again
changes nothing.

* :func:`stream_customer_snapshot` keeps, per customer, the version with the
  greatest ``(updated_at, change_id)``: a late row never replaces a newer one.
* :func:`stream_customer_stats` keeps per (customer, category) partial sums,
  counts and extremes, and rebuilds the lifetime measures of touched buckets.
* :func:`stream_product_metrics` keeps per (item, customer) partials, rebuilds
  per-item measures of touched buckets, and republishes the product mart
  (items are bounded by the product dimension, so the in-category ranks are
  recomputed over all items).
* :func:`stream_daily_sales` publishes the figures of each sale day once, when
  the day closes, and sets later lines apart. It keeps the lines of open days only.

The aggregations are all mergeable (sums, counts, min, max, max of a
struct), and distinct counts are counted over the state's own keys, so the
results do not depend on how the input is split into batches.
"""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from lakemetrics.plans import curate
from lakemetrics.plans.ingest import KEY, VERSION_COLUMNS, VERSION_ORDER
from lakemetrics.schemas import CUSTOMER_VERSIONS, STORE_SALES
from lakemetrics.sources import staged
from lakemetrics.sources.sinks import partition_path, replace_partition, replace_partitions, replace_table
from lakemetrics.sources.tables import scan_or_empty, scan_parquet

# Hash buckets of the published tables; a batch rewrites the buckets it touches.
DEFAULT_BUCKETS = 64


def read_stream(spark: SparkSession, folder: str, schema, file_glob: str | None = None,
                max_files_per_trigger: int | None = None) -> DataFrame:
    """A Parquet file stream over ``folder``, optionally only files matching ``file_glob``."""
    reader = spark.readStream.schema(schema)
    if file_glob:
        reader = reader.option("pathGlobFilter", file_glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(folder)


# Keeps the state on executors' disks instead of in their memory, since the
# state of lifetime measures grows with the number of keys and never closes.
STATE_STORE = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"

# Trigger interval of a stream left running (``available_now=False``).
DEFAULT_TRIGGER = "1 minute"


def _start(aggregated: DataFrame, publish, checkpoint: str, available_now: bool,
           trigger: str = DEFAULT_TRIGGER, state_partitions: int | None = None) -> StreamingQuery:
    """Start the update-mode query: drain what is there now, or run every ``trigger``.

    A stateful query fixes its number of state partitions when it first
    starts (from ``spark.sql.shuffle.partitions``; restarts keep the value in
    the checkpoint). ``state_partitions`` and the state store are set for this
    query only: the query copies the session's settings when it starts, and
    the session's own values are restored right after.
    """
    writer = (aggregated.writeStream.outputMode("update").foreachBatch(publish)
              .option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=trigger)
    settings = {"spark.sql.streaming.stateStore.providerClass": STATE_STORE}
    if state_partitions is not None:
        settings["spark.sql.shuffle.partitions"] = str(state_partitions)
    conf = aggregated.sparkSession.conf
    previous = {key: conf.get(key) for key in settings}
    try:
        for key, value in settings.items():
            conf.set(key, value)
        return writer.start()
    finally:
        for key, value in previous.items():
            conf.set(key, value)


# ---- customer snapshot from the change log ---------------------------------------------

def snapshot_state(versions: DataFrame) -> DataFrame:
    """Per customer, the newest version as a struct ordered by (updated_at, change_id)."""
    payload = VERSION_ORDER + [c for c in VERSION_COLUMNS if c not in VERSION_ORDER and c != KEY]
    return versions.groupBy(KEY).agg(F.max(F.struct(*payload)).alias("_v"))


def finalize_snapshot(state: DataFrame) -> DataFrame:
    payload = [c for c in VERSION_COLUMNS if c != KEY]
    return state.select(KEY, *[F.col(f"_v.{c}").alias(c) for c in payload])


SNAPSHOT_SCHEMA = T.StructType([f for f in CUSTOMER_VERSIONS.fields if f.name in VERSION_COLUMNS])
SNAPSHOT_SCHEMA = T.StructType([SNAPSHOT_SCHEMA[c] for c in VERSION_COLUMNS])


def read_snapshot(spark: SparkSession, output_path: str) -> DataFrame:
    """The published snapshot, one row per customer."""
    return staged.read_bucketed(spark, output_path, SNAPSHOT_SCHEMA)


def stream_customer_snapshot(spark: SparkSession, source_folder: str, output_path: str,
                             checkpoint: str, *, file_glob: str | None = None,
                             max_files_per_trigger: int | None = None,
                             available_now: bool = True, trigger: str = DEFAULT_TRIGGER,
                             num_buckets: int = DEFAULT_BUCKETS,
                             state_partitions: int | None = None) -> StreamingQuery:
    """Keep the customer snapshot current from a stream of change-log files."""
    stream = read_stream(spark, source_folder, CUSTOMER_VERSIONS, file_glob, max_files_per_trigger)

    def publish(batch: DataFrame, batch_id: int) -> None:
        staged.merge_by_key(spark, output_path, finalize_snapshot(batch), [KEY], SNAPSHOT_SCHEMA,
                            num_buckets)

    return _start(snapshot_state(stream), publish, checkpoint, available_now, trigger,
                  state_partitions)


# ---- customer stats from the sales fact ------------------------------------------------

STATS_SCHEMA = T.StructType([
    T.StructField("ss_customer_sk", T.LongType()),
    T.StructField("total_orders", T.LongType()),
    T.StructField("total_spend", T.DecimalType(22, 2)),
    T.StructField("avg_order_value", T.DecimalType(16, 6)),
    T.StructField("total_items_bought", T.LongType()),
    T.StructField("total_gross_profit", T.DecimalType(34, 2)),
    T.StructField("unique_categories", T.LongType()),
    T.StructField("last_purchase_date_sk", T.LongType()),
    T.StructField("first_purchase_date_sk", T.LongType()),
    T.StructField("unprofitable_orders", T.LongType()),
    T.StructField("anonymous_orders", T.LongType()),
])

def _schema_of(df: DataFrame) -> T.StructType:
    return T.StructType([T.StructField(f.name, f.dataType, True) for f in df.schema.fields])


def read_customer_stats(spark: SparkSession, output_path: str) -> DataFrame:
    """The published lifetime measures, one row per customer group."""
    return scan_or_empty(spark, os.path.join(output_path, "stats"),
                         staged.bucketed_schema(STATS_SCHEMA)).drop(staged.BUCKET)


def stream_customer_stats(spark: SparkSession, source_folder: str, products: DataFrame,
                          output_path: str, checkpoint: str, *, file_glob: str | None = None,
                          max_files_per_trigger: int | None = None,
                          available_now: bool = True, trigger: str = DEFAULT_TRIGGER,
                          num_buckets: int = DEFAULT_BUCKETS,
                          state_partitions: int | None = None) -> StreamingQuery:
    """Keep per-customer lifetime measures current from a stream of sales files.

    Each line is enriched with the product dimension (a stream-static join
    with the dimension broadcast after a size check). No line is dropped for
    arriving late: the state has no watermark, because lifetime measures
    never close. ``output_path`` holds the merged partials and, under
    ``stats``, the measures (read them with :func:`read_customer_stats`).
    The stats of a touched bucket are rebuilt from its partials, so they are
    recomputed correctly if a batch is replayed after a stop.
    """
    stream = read_stream(spark, source_folder, STORE_SALES, file_glob, max_files_per_trigger)
    enriched = curate.enrich_sales(stream, products)
    partials = curate.customer_category_partials(enriched)
    partials_schema = _schema_of(partials)
    keys = [curate.CUSTOMER_KEY, "i_category"]
    partials_path = os.path.join(output_path, "partials")

    def publish(batch: DataFrame, batch_id: int) -> None:
        # Partials are bucketed by customer alone, so every customer's
        # categories share a bucket and its stats can be rebuilt from it.
        touched = staged.merge_by_key(spark, partials_path, batch, keys, partials_schema,
                                      num_buckets, bucket_keys=[curate.CUSTOMER_KEY])
        if not touched:
            return
        parts = [{staged.BUCKET: b} for b in touched]
        stored = scan_or_empty(spark, partials_path, staged.bucketed_schema(partials_schema)).where(
            staged.in_partitions(parts))
        stats = curate.stats_from_partials(stored).withColumn(
            staged.BUCKET, staged.bucket_of([curate.CUSTOMER_KEY], num_buckets))
        replace_partitions(stats, os.path.join(output_path, "stats"), [staged.BUCKET])

    return _start(partials, publish, checkpoint, available_now, trigger, state_partitions)


# ---- product metrics from the sales fact -----------------------------------------------

def stream_product_metrics(spark: SparkSession, source_folder: str, products: DataFrame,
                           output_path: str, checkpoint: str, *, file_glob: str | None = None,
                           max_files_per_trigger: int | None = None,
                           available_now: bool = True, trigger: str = DEFAULT_TRIGGER,
                           num_buckets: int = DEFAULT_BUCKETS,
                           state_partitions: int | None = None) -> StreamingQuery:
    """Keep the product metrics mart current from a stream of sales files.

    Changed (item, customer) partials are merged into bucketed storage under
    ``output_path``, and the per-item measures of the touched buckets are
    rebuilt. After every batch the mart is republished whole under ``mart``,
    one folder per category, from the per-item table (one row per item,
    bounded by the product dimension), with ranks and flags reflecting every
    line seen so far and ``curated_at`` set to the publish time.
    """
    stream = read_stream(spark, source_folder, STORE_SALES, file_glob, max_files_per_trigger)
    partials = curate.item_customer_partials(stream)
    partials_schema = _schema_of(partials)
    keys = [curate.ITEM_KEY, curate.CUSTOMER_KEY]
    partials_path = os.path.join(output_path, "_partials")

    items_path = os.path.join(output_path, "_items")
    items_schema = _schema_of(curate.item_measures(partials))

    def publish(batch: DataFrame, batch_id: int) -> None:
        touched = staged.merge_by_key(spark, partials_path, batch, keys, partials_schema,
                                      num_buckets, bucket_keys=[curate.ITEM_KEY])
        if touched:
            # Rebuild the per-item measures of the touched buckets only.
            parts = [{staged.BUCKET: b} for b in touched]
            stored = scan_or_empty(spark, partials_path, staged.bucketed_schema(partials_schema))
            items = curate.item_measures(stored.where(staged.in_partitions(parts))).withColumn(
                staged.BUCKET, staged.bucket_of([curate.ITEM_KEY], num_buckets))
            replace_partitions(items, items_path, [staged.BUCKET])
        all_items = scan_parquet(spark, items_path, items_schema)
        metrics = curate.product_mart(all_items, products, dt.datetime.now(dt.timezone.utc))
        curate.write_product_mart(metrics, os.path.join(output_path, "mart"))

    return _start(partials, publish, checkpoint, available_now, trigger, state_partitions)


# ---- daily sales, published when a day closes ------------------------------------------

DAY = "ss_sold_date_sk"
BATCH = "batch"
DAY_MICROS = 86_400_000_000
EPOCH_DAY_KEY = 2440588  # day key of 1970-01-01

DAILY_SCHEMA = T.StructType([
    T.StructField(DAY, T.LongType()),
    T.StructField("lines", T.LongType()),
    T.StructField("tickets", T.LongType()),
    T.StructField("units", T.LongType()),
    T.StructField("revenue", T.DecimalType(22, 2)),
])
# What the figures of a day need of its lines, kept until the day closes.
OPEN_SCHEMA = T.StructType([STORE_SALES[c] for c in ("ss_ticket_number", "ss_quantity", "ss_net_paid", DAY)])
CLOSINGS_SCHEMA = T.StructType([T.StructField("closed_through", T.LongType())])


def _by_batch(schema: T.StructType) -> T.StructType:
    return T.StructType([*schema.fields, T.StructField(BATCH, T.LongType())])


def last_closed_day(loaded_at: Column, grace: dt.timedelta) -> Column:
    """The last sale day (a day key) that is closed at ``loaded_at``: it ended at least ``grace`` before."""
    micros = F.unix_micros(loaded_at) - F.lit(grace // dt.timedelta(microseconds=1))
    days = (micros - F.pmod(micros, F.lit(DAY_MICROS))) / DAY_MICROS
    return days.cast("long") - 1 + EPOCH_DAY_KEY


def read_daily_sales(spark: SparkSession, output_path: str) -> DataFrame:
    """The published figures, one row per closed day."""
    return scan_or_empty(spark, os.path.join(output_path, "daily"), _by_batch(DAILY_SCHEMA)).drop(BATCH)


def read_late_lines(spark: SparkSession, output_path: str) -> DataFrame:
    """The sales lines that landed after their day had closed, as they came."""
    return scan_or_empty(spark, os.path.join(output_path, "late"), _by_batch(STORE_SALES)).drop(BATCH)


def read_open_lines(spark: SparkSession, output_path: str) -> DataFrame:
    """The lines held for days that have not closed yet."""
    return scan_or_empty(spark, os.path.join(output_path, "open"), _by_batch(OPEN_SCHEMA)).drop(BATCH)


def _daily_figures(lines: DataFrame) -> DataFrame:
    return lines.groupBy(DAY).agg(
        F.count(F.lit(1)).alias("lines"), F.count_distinct("ss_ticket_number").alias("tickets"),
        F.sum("ss_quantity").alias("units"), F.sum("ss_net_paid").alias("revenue"))


def stream_daily_sales(spark: SparkSession, source_folder: str, output_path: str, checkpoint: str, *,
                       grace: dt.timedelta = dt.timedelta(days=2), file_glob: str | None = None,
                       max_files_per_trigger: int | None = None, available_now: bool = True,
                       trigger: str = DEFAULT_TRIGGER) -> StreamingQuery:
    """Publish each day's sales once, when the day closes ``grace`` after its end at midnight UTC.

    The greatest ``ss_loaded_at`` seen so far tells which days are closed.
    Lines of open days wait in ``open``, written once and cleared when their
    day is published in ``daily``. A line that landed after its day had closed,
    came in after the day was published, or has no day, goes to ``late``. So
    every line is in exactly one place.

    Each batch writes folders of its own and notes in ``closings`` that days
    were published before it clears their lines. A batch that is repeated after
    a stop therefore either starts afresh from the same lines or only clears.
    """
    stream = read_stream(spark, source_folder, STORE_SALES, file_glob, max_files_per_trigger)
    daily, late, waiting, closings = (os.path.join(output_path, name) for name in ("daily", "late", "open", "closings"))

    def clear(closed: int) -> None:
        days = scan_or_empty(spark, waiting, _by_batch(OPEN_SCHEMA)).where(F.col(DAY) <= closed).select(DAY).distinct()
        nothing = spark.createDataFrame([], _by_batch(T.StructType(OPEN_SCHEMA.fields[:-1])))
        for row in days.collect():
            replace_table(nothing, partition_path(waiting, {DAY: row[DAY]}), [BATCH])

    def publish(batch: DataFrame, batch_id: int) -> None:
        noted = scan_or_empty(spark, closings, _by_batch(CLOSINGS_SCHEMA)).orderBy(F.desc(BATCH)).first()
        before = noted["closed_through"] if noted else 0
        if noted and noted[BATCH] == batch_id:
            clear(before)
            return
        closed = max(before, batch.agg(F.max(last_closed_day(F.col("ss_loaded_at"), grace))).first()[0] or 0)
        lines = batch.withColumn(BATCH, F.lit(batch_id).cast("long"))
        on_time = F.coalesce((F.col(DAY) > last_closed_day(F.col("ss_loaded_at"), grace)) & (F.col(DAY) > before), F.lit(False))
        replace_partitions(lines.where(~on_time), late, [BATCH])
        held = lines.where(on_time).select(*OPEN_SCHEMA.names, BATCH)
        replace_partitions(held.where(F.col(DAY) > closed), waiting, [DAY, BATCH])
        if closed == before:
            return
        earlier = scan_or_empty(spark, waiting, _by_batch(OPEN_SCHEMA)).where(F.col(DAY) <= closed)
        figures = _daily_figures(earlier.unionByName(held.where(F.col(DAY) <= closed)))
        replace_partitions(figures.withColumn(BATCH, F.lit(batch_id).cast("long")), daily, [BATCH])
        replace_partition(spark.createDataFrame([(closed,)], CLOSINGS_SCHEMA).coalesce(1), closings, {BATCH: batch_id})
        clear(closed)

    return _start(stream, publish, checkpoint, available_now, trigger)
