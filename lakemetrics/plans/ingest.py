"""The ingest job: change capture of the customer table into a partitioned snapshot.

One run:

1. looks up the job's watermark ``W``: the greatest ``SUCCESS`` watermark in
   the control log (failed runs never move it);
2. extracts the source rows changed after ``W`` (minus an optional
   ``lookback``) that are visible at the run time ``T``, and reduces them to
   the newest version per customer (ties broken by ``change_id``);
3. with no changes, leaves the snapshot alone and logs ``SUCCESS`` with 0 rows;
4. otherwise plans the partitions it touches: those of the new rows and
   those holding old versions of the changed keys;
5. writes the merged content of the touched partitions to a staging folder,
   journals them, and publishes: Spark's dynamic partition overwrite
   replaces the non-empty partitions, and partitions left without rows are
   overwritten empty, so no stale copy of a moved row survives. Into an
   empty target the rows are written directly, as there is nothing to lose;
6. appends a ``SUCCESS`` record with watermark ``T``.

A run that fails logs ``FAILED`` with 0 rows and re-raises. A run stopped
after its journal entries are written but before its publish finished
leaves them in the journal; the next run publishes it again from
staging (the publish is idempotent) before reading the snapshot, so no row
is lost, duplicated or left in a stale partition. The design assumes one
writer at a time; readers may see a partly published run.

The snapshot is partitioned by the UTC year and month of ``updated_at``, as
unpadded text, and read back with its declared schema so ``'3'`` stays text.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lakemetrics.functions.columns import (
    full_name, is_equal_flag, to_utc, utc_month_text, utc_year_text,
)
from lakemetrics.operators.incremental import (
    extract_changes, latest_per_key, snapshot_as_of, upsert_by_key, upsert_in_turn,
)
from lakemetrics.operators.intervals import locate_between
from lakemetrics.schemas import CDC_SNAPSHOT, SOURCE_CUSTOMER_COLUMNS, require_columns
from lakemetrics.sources import runlog, staged
from lakemetrics.sources.sinks import replace_partitions
from lakemetrics.sources.tables import scan_or_empty
from lakemetrics.sources.workspace import checkpoint_root, keep

JOB_NAME = "customers_cdc"
KEY = "customer_id"
VERSION_ORDER = ["updated_at", "change_id"]
PARTITION_COLUMNS = ["year", "month"]
# Change batches with at most this many keys are broadcast to the snapshot scan.
DELTA_BROADCAST_KEYS = 5_000_000

# The snapshot as stored: the source's version id, the ten source columns,
# and the columns the job derives.
SNAPSHOT_SCHEMA = T.StructType([T.StructField("change_id", T.LongType())] + list(CDC_SNAPSHOT.fields))
SNAPSHOT_COLUMNS = [f.name for f in CDC_SNAPSHOT.fields]
SNAPSHOT_DATA_SCHEMA = T.StructType(
    [f for f in SNAPSHOT_SCHEMA.fields if f.name not in PARTITION_COLUMNS])
VERSION_COLUMNS = ["customer_id", "change_id"] + [c for c in SOURCE_CUSTOMER_COLUMNS if c != KEY]

@dataclass
class SyncResult:
    """What one ingest run did."""
    run_time: dt.datetime
    watermark: dt.datetime
    status: str
    records_processed: int
    replaced: list[dict] = field(default_factory=list)
    emptied: list[dict] = field(default_factory=list)
    customers: int = 0  # new or replaced in the snapshot


def iso_micros(ts: dt.datetime) -> str:
    """ISO text of a UTC time with microseconds, e.g. ``2024-06-10T00:00:00.000000``."""
    return to_utc(ts).replace(tzinfo=None).isoformat(timespec="microseconds")


def derive_snapshot_columns(delta: DataFrame, processed_at: dt.datetime) -> DataFrame:
    """The stored row for each changed customer: source columns plus derived ones."""
    return delta.select(
        *[F.col(c) for c in ["change_id"] + SOURCE_CUSTOMER_COLUMNS],
        full_name("first_name", "last_name").alias("full_name"),
        is_equal_flag("customer_segment", "premium").alias("is_premium"),
        F.lit(iso_micros(processed_at)).alias("processed_at"),
        utc_year_text("updated_at").alias("year"),
        utc_month_text("updated_at").alias("month"),
    )


def reduce_changes(versions: DataFrame, watermark: dt.datetime, run_time: dt.datetime,
                   lookback: dt.timedelta = dt.timedelta(0)) -> DataFrame:
    """The delta of a run: newest extracted version per key, with ``_extracted`` rows per key."""
    if "change_id" not in versions.columns:
        versions = versions.withColumn("change_id", F.lit(None).cast("long"))
    if "committed_at" not in versions.columns:
        versions = versions.withColumn("committed_at", F.lit(to_utc(run_time)))
    extract = extract_changes(versions.select(*VERSION_COLUMNS, "committed_at"), watermark,
                              run_time, lookback=lookback).drop("committed_at")
    payload = VERSION_ORDER + [c for c in VERSION_COLUMNS if c not in VERSION_ORDER and c != KEY]
    return (extract.groupBy(KEY)
            .agg(F.max(F.struct(*payload)).alias("_v"), F.count(F.lit(1)).alias("_extracted"))
            .select(KEY, *[F.col(f"_v.{c}").alias(c) for c in payload if c != KEY], "_extracted"))


def partition_plan(existing: DataFrame, new_rows: DataFrame,
                   changed_keys: DataFrame | None = None) -> DataFrame:
    """Per partition: rows before and after the upsert, touched and emptied flags.

    One aggregation over the stored snapshot's keys and partitions (the keys
    of the change batch are broadcast when small) and one over the new rows.
    """
    keys = new_rows.select(KEY) if changed_keys is None else changed_keys
    changed = keys.select(F.col(KEY).alias("_k"))
    flagged = existing.select(KEY, *PARTITION_COLUMNS).join(
        changed, F.col(KEY) == F.col("_k"), "left")
    before = flagged.groupBy(*PARTITION_COLUMNS).agg(
        F.count(F.lit(1)).alias("rows_before"),
        F.count("_k").alias("_moved_out"))
    arriving = new_rows.groupBy(*PARTITION_COLUMNS).agg(F.count(F.lit(1)).alias("_moved_in"))
    plan = before.join(arriving, PARTITION_COLUMNS, "full").fillna(
        0, ["rows_before", "_moved_out", "_moved_in"])
    return (plan.withColumn("rows_after", F.col("rows_before") - F.col("_moved_out") + F.col("_moved_in"))
            .withColumn("touched", (F.col("_moved_out") > 0) | (F.col("_moved_in") > 0))
            .withColumn("emptied", (F.col("rows_before") > 0) & (F.col("rows_after") == 0))
            .select(*PARTITION_COLUMNS, "rows_before", "rows_after", "touched", "emptied"))


def read_snapshot(spark: SparkSession, target_path: str) -> DataFrame:
    """The stored snapshot, or no rows when the target does not exist yet."""
    return scan_or_empty(spark, target_path, SNAPSHOT_SCHEMA)


def stage_run(spark: SparkSession, target_path: str, existing: DataFrame, new_rows: DataFrame,
              plan_rows: list, changed_keys: DataFrame | None = None) -> list[tuple]:
    """Stage the merged rows of the touched partitions and journal them as ready.

    Returns the journal entries, one per touched partition.
    """
    touched = [r for r in plan_rows if r["touched"]]
    keys = new_rows.select(KEY) if changed_keys is None else changed_keys
    parts = [{"year": r["year"], "month": r["month"]} for r in touched]
    kept = existing.where(staged.in_partitions(parts)).join(keys, KEY, "left_anti")
    merged = kept.unionByName(new_rows.select(*existing.columns))
    return staged.stage(spark, target_path, merged, PARTITION_COLUMNS,
                        [(p, r["rows_after"] > 0) for p, r in zip(parts, touched)])


def sync_customers(spark: SparkSession, source: DataFrame, target_path: str, run_log_path: str,
                   run_time: dt.datetime, *, job_name: str = JOB_NAME,
                   lookback: dt.timedelta = dt.timedelta(0),
                   processed_at: dt.datetime | None = None) -> SyncResult:
    """Run the ingest job once at ``run_time``; see the module docstring."""
    require_columns(source, SOURCE_CUSTOMER_COLUMNS, "source customers")
    run_time = to_utc(run_time)
    checkpoint_root(spark)
    log = runlog.read_run_log(spark, run_log_path)
    watermark = runlog.last_watermark(log, job_name, before=run_time)
    try:
        staged.complete_pending(spark, target_path, SNAPSHOT_SCHEMA, PARTITION_COLUMNS)
        delta = reduce_changes(source, watermark, run_time, lookback).checkpoint(eager=True)
        sizes = delta.agg(F.sum("_extracted").alias("n"), F.count(F.lit(1)).alias("keys"),
                          F.count_if(F.col(KEY).isNull()).alias("null_keys")).first()
        if sizes["null_keys"]:
            raise ValueError(f"change batch holds rows with a NULL {KEY}")
        extracted = sizes["n"] or 0
        if extracted == 0:
            runlog.append_run_record(spark, run_log_path, job_name, run_time, run_time,
                                     runlog.SUCCESS, 0)
            return SyncResult(run_time, watermark, runlog.SUCCESS, 0)
        new_rows = derive_snapshot_columns(
            delta, processed_at or dt.datetime.now(dt.timezone.utc))
        existing = read_snapshot(spark, target_path)
        keys = delta.select(KEY)
        if sizes["keys"] <= DELTA_BROADCAST_KEYS:
            keys = F.broadcast(keys)
        plan_rows = partition_plan(existing, new_rows, keys).where(F.col("touched")).collect()
        if all(r["rows_before"] == 0 for r in plan_rows):
            # Nothing stored yet, so a publish cut short loses nothing: the
            # retry re-extracts every key. Write the new rows directly.
            replace_partitions(new_rows.select(*existing.columns), target_path, PARTITION_COLUMNS)
            replaced = [{"year": r["year"], "month": r["month"]} for r in plan_rows]
            emptied = []
        else:
            entries = stage_run(spark, target_path, existing, new_rows, plan_rows, keys)
            replaced, emptied = staged.publish(spark, target_path, SNAPSHOT_SCHEMA,
                                               PARTITION_COLUMNS, entries)
            staged.release(spark, entries, SNAPSHOT_SCHEMA)
    except Exception as exc:
        runlog.append_run_record(spark, run_log_path, job_name, run_time, run_time,
                                 runlog.FAILED, 0, error=f"{type(exc).__name__}: {exc}")
        raise
    runlog.append_run_record(spark, run_log_path, job_name, run_time, run_time,
                             runlog.SUCCESS, extracted)
    return SyncResult(run_time, watermark, runlog.SUCCESS, int(extracted), replaced, emptied, sizes["keys"])


def snapshot_rows(spark: SparkSession, target_path: str) -> DataFrame:
    """The stored snapshot in its published column order."""
    return read_snapshot(spark, target_path).select(*SNAPSHOT_COLUMNS)


def changes_by_run(versions: DataFrame, run_times: list[dt.datetime]) -> DataFrame:
    """Every version with the number (``run``, from 0) of each scheduled run that extracts it.

    Run ``i`` extracts what is committed by its time and changed after the
    time of run ``i - 1``. So the first run to extract a version is the first
    at or after its commit, and the last is the first at or after its change;
    versions committed too late for that fall to no run.
    """
    spark = versions.sparkSession
    times = spark.createDataFrame(list(enumerate(run_times)), "number int, at timestamp")
    seen = locate_between(versions.where(F.col("updated_at") > F.lit(runlog.EPOCH_WATERMARK))
                          .select(*VERSION_COLUMNS, "committed_at"),
                          "committed_at", times, "at", "_before_commit", "_seen")
    due = locate_between(seen.where(F.col("_seen").isNotNull()), "updated_at", times, "at",
                         "_before_change", "_due")
    # One row per run, so both sides are as small as the schedule.
    first = F.broadcast(times.select(F.col("number").alias("_first"), F.col("at").alias("_seen")))
    last = F.broadcast(times.select(F.col("number").alias("_last"), F.col("at").alias("_due")))
    runs = due.join(first, "_seen").join(last, "_due", "left").withColumn(
        "_last", F.coalesce("_last", F.lit(len(run_times) - 1)))
    return runs.where(F.col("_first") <= F.col("_last")).select(
        *VERSION_COLUMNS, F.explode(F.sequence("_first", "_last")).alias("run"))


def batches_of_runs(extracted: list[int], least: int) -> list[range]:
    """Consecutive runs, by the changes each extracted, in batches that grow with what the runs before them left.

    A batch ends once it holds ``least`` changes and as many as all batches
    before it, so merging them all costs about as much as reading the changes
    a few times, however many runs there are.
    """
    batches, start, before, held = [], 0, 0, 0
    for run, changes in enumerate(extracted):
        held += changes
        if held >= max(least, before) or run == len(extracted) - 1:
            batches.append(range(start, run + 1))
            start, before, held = run + 1, before + held, 0
    return batches


def replay_schedule(spark: SparkSession, versions: DataFrame, run_log: DataFrame,
                    replay_log_path: str, job_name: str = JOB_NAME,
                    least_changes: int = 10_000) -> DataFrame:
    """Re-run a job's logged ``SUCCESS`` schedule in order; return the final snapshot.

    One pass over the change log assigns each version to the runs that
    extract it and stores them ordered by run. Each run's changes are reduced
    per key and replace the rows that the run before it left, exactly as
    :func:`sync_customers` does. Runs are applied in turn in batches (see
    :func:`batches_of_runs`), each to the stored state that the batch before
    it left, and the records of a batch's runs are appended right then: a
    replay that stops leaves a log of the runs whose result it kept. The
    schedule itself is small (one entry per logged run), so it is collected
    to drive the runs.
    """
    checkpoint_root(spark)
    times = [r["watermark"].astimezone(dt.timezone.utc) for r in
             runlog.successful_watermarks(run_log, job_name).orderBy("watermark").collect()]
    state = spark.createDataFrame([], T.StructType(
        [f for f in SNAPSHOT_SCHEMA.fields if f.name in VERSION_COLUMNS])).select(*VERSION_COLUMNS)
    if not times:
        return state
    changes = keep(changes_by_run(versions, times).repartitionByRange("run").sortWithinPartitions("run"),
                   "changes_by_run")
    counted = {r["run"]: r["count"] for r in changes.groupBy("run").count().collect()}
    extracted = [counted.get(run, 0) for run in range(len(times))]
    for runs in batches_of_runs(extracted, least_changes):
        if any(extracted[run] for run in runs):
            deltas = latest_per_key(changes.where(F.col("run").between(runs[0], runs[-1])),
                                    ["run", KEY], VERSION_ORDER)
            state = keep(upsert_in_turn(state, deltas, [KEY], "run"), "replayed_state")
        runlog.append_run_records(spark, replay_log_path, [
            runlog.run_record(job_name, times[run], times[run], runlog.SUCCESS, extracted[run])
            for run in runs])
    return state


# ---- audits of the control log and the change log --------------------------------------

def watermark_report(run_log: DataFrame) -> DataFrame:
    """Per job: last successful watermark, latest run and failures since the watermark."""
    log = run_log.distinct().withColumn("_run_time", runlog.parse_utc_text("run_id")).withColumn(
        "_wm", runlog.parse_utc_text("last_run_timestamp"))
    per_run = log.groupBy("job_name", "run_id", "_run_time").agg(
        F.max(F.when(F.col("status") == runlog.SUCCESS, F.col("_wm"))).alias("_run_wm"),
        F.when(F.count_if(F.col("status") == runlog.FAILED) > 0, F.lit(runlog.FAILED))
        .otherwise(F.min("status")).alias("_status"))
    jobs = per_run.groupBy("job_name").agg(
        F.coalesce(F.max("_run_wm"), F.lit(runlog.EPOCH_WATERMARK)).alias("watermark"),
        F.max_by(F.struct("run_id", "_status"), F.struct("_run_time", "run_id")).alias("_last"))
    failures = per_run.where(F.col("_status") == runlog.FAILED).select(
        "job_name", "run_id", "_run_time")
    counted = jobs.join(failures, "job_name", "left").groupBy("job_name", "watermark", "_last").agg(
        F.count_distinct(F.when(F.col("_run_time") > F.col("watermark"), F.col("run_id")))
        .alias("failed_after"))
    return counted.select("job_name", "watermark", F.col("_last.run_id").alias("last_run_id"),
                          F.col("_last._status").alias("last_status"), "failed_after")


def run_summary(run_log: DataFrame) -> DataFrame:
    """Monthly runs, failures, empty runs and rows moved per job (UTC run months)."""
    log = run_log.distinct().withColumn("_t", F.convert_timezone(None, 
        F.lit("UTC"), runlog.parse_utc_text("run_id").cast("timestamp_ntz")))
    success = F.col("status") == runlog.SUCCESS
    return log.groupBy("job_name", F.year("_t").alias("run_year"),
                       F.month("_t").alias("run_month")).agg(
        F.count_distinct("run_id").alias("runs"),
        F.count_distinct(F.when(F.col("status") == runlog.FAILED, F.col("run_id"))).alias("failed_runs"),
        F.count_distinct(F.when(success & (F.col("records_processed") == 0), F.col("run_id")))
        .alias("empty_runs"),
        F.coalesce(F.sum(F.when(success, F.col("records_processed"))), F.lit(0)).cast("long")
        .alias("records"))


def _watermark_bounds(versions: DataFrame, run_log: DataFrame, job_name: str, ts_col: str,
                      before: str, after: str) -> DataFrame:
    wms = runlog.successful_watermarks(run_log, job_name)
    return locate_between(versions, ts_col, wms, "watermark", before, after)


def missed_late_commits(versions: DataFrame, run_log: DataFrame, job_name: str = JOB_NAME) -> DataFrame:
    """Versions no logged run extracted because they committed after a watermark passed them.

    Run ``i`` extracts what is committed by ``w(i)`` and changed after
    ``w(i-1)``, so a version is missed exactly when the first watermark at or
    after its ``updated_at`` comes before its ``committed_at``. That watermark
    is found with an interval lookup against the (small) watermark list.
    """
    last = runlog.successful_watermarks(run_log, job_name).agg(F.max("watermark").alias("wk")).first()
    wk = last["wk"] if last else None
    if wk is None:
        return versions.sparkSession.createDataFrame(
            [], "change_id bigint, customer_id bigint, updated_at timestamp, "
                "committed_at timestamp, passed_by timestamp")
    candidates = versions.where(F.col("updated_at").isNotNull()
                                & (F.col("committed_at") <= F.lit(wk)))
    located = _watermark_bounds(candidates.select("change_id", "customer_id", "updated_at",
                                                  "committed_at"),
                                run_log, job_name, "updated_at", "_prev", "passed_by")
    return (located.where(F.col("passed_by") < F.col("committed_at"))
            .select("change_id", "customer_id", "updated_at", "committed_at", "passed_by"))


def replayed_snapshot(versions: DataFrame, run_log: DataFrame, job_name: str = JOB_NAME) -> DataFrame:
    """The snapshot the logged runs leave, computed in one distributed pass.

    A version is extracted by some run exactly when it is committed by the
    last watermark and changed after the last watermark strictly before its
    commit; each key ends with its newest extracted version. This equals
    :func:`replay_schedule`'s result and is used for audits.
    """
    last = runlog.successful_watermarks(run_log, job_name).agg(F.max("watermark").alias("wk")).first()
    wk = last["wk"] if last else None
    if wk is None:
        return versions.select(*VERSION_COLUMNS).where(F.lit(False))
    candidates = versions.where(F.col("updated_at").isNotNull() & (F.col("committed_at") <= F.lit(wk)))
    located = _watermark_bounds(candidates, run_log, job_name, "committed_at", "_prev", "_next")
    since = F.coalesce(F.col("_prev"), F.lit(runlog.EPOCH_WATERMARK))
    extracted = located.where(F.col("updated_at") > since)
    return latest_per_key(extracted.select(*VERSION_COLUMNS), [KEY], VERSION_ORDER)


def snapshot_drift(versions: DataFrame, run_log: DataFrame, job_name: str = JOB_NAME) -> DataFrame:
    """Keys where the replayed snapshot disagrees with the true table at the last watermark."""
    last = runlog.successful_watermarks(run_log, job_name).agg(F.max("watermark").alias("wk")).first()
    wk = last["wk"] if last and last["wk"] is not None else runlog.EPOCH_WATERMARK
    replay = replayed_snapshot(versions, run_log, job_name).select(
        F.col(KEY).alias("_rk"), F.col("change_id").alias("replay_change_id"),
        F.col("updated_at").alias("replay_updated_at"))
    truth = snapshot_as_of(versions.select(*VERSION_COLUMNS, "committed_at"), wk, [KEY],
                           VERSION_ORDER).select(
        KEY, F.col("change_id").alias("source_change_id"),
        F.col("updated_at").alias("source_updated_at"))
    joined = truth.join(replay, F.col(KEY) == F.col("_rk"), "left")
    kind = (F.when(F.col("_rk").isNull(), F.lit("missing"))
            .when(F.col("replay_change_id") != F.col("source_change_id"), F.lit("stale")))
    return (joined.withColumn("kind", kind).where(F.col("kind").isNotNull())
            .select(KEY, "kind", "replay_change_id", "source_change_id", "replay_updated_at",
                    "source_updated_at"))


def touched_partitions(stored: DataFrame, delta: DataFrame, processed_at: dt.datetime) -> DataFrame:
    """The partition plan a run would follow for snapshot ``stored`` and change batch ``delta``."""
    new_rows = derive_snapshot_columns(delta, processed_at)
    existing = stored if "year" in stored.columns else derive_snapshot_columns(stored, processed_at)
    return partition_plan(existing, new_rows)


def upsert_versions(stored: DataFrame, delta: DataFrame) -> DataFrame:
    """Keyed upsert of a reduced change batch into a snapshot of versions."""
    return upsert_by_key(stored.select(*VERSION_COLUMNS), delta.select(*VERSION_COLUMNS), [KEY])
