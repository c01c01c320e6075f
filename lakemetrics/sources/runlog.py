"""The ingest control log: one record per run, appended as Parquet.

A record holds the job name, a run id, the watermark the run reached (as
text in the ``yyyy-MM-dd-HH:mm:ss`` form, UTC), the status, the number of
changed rows extracted and any error text. Only ``SUCCESS`` records move
a job's watermark.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakemetrics.functions.columns import parse_utc_text, to_utc
from lakemetrics.schemas import RUN_LOG
from lakemetrics.sources.sinks import append_rows
from lakemetrics.sources.tables import scan_or_empty

SUCCESS = "SUCCESS"
FAILED = "FAILED"
EPOCH_WATERMARK = dt.datetime(1900, 1, 1, tzinfo=dt.timezone.utc)


def format_run_time(ts: dt.datetime) -> str:
    """Run time as control-log text, ``yyyy-MM-dd-HH:mm:ss`` in UTC."""
    return to_utc(ts).strftime("%Y-%m-%d-%H:%M:%S")


def read_run_log(spark: SparkSession, path: str) -> DataFrame:
    """The control log at ``path``; a log not yet written reads as empty."""
    return scan_or_empty(spark, path, RUN_LOG)


def run_record(job_name: str, run_time: dt.datetime, watermark: dt.datetime, status: str,
               records_processed: int, error: str | None = None) -> tuple:
    """One control-log row."""
    return (job_name, format_run_time(run_time), format_run_time(watermark), status,
            int(records_processed), None if error is None else str(error))


def append_run_records(spark: SparkSession, path: str, records: list[tuple]) -> None:
    """Append run records to the control log in one write."""
    if records:
        append_rows(spark.createDataFrame(records, RUN_LOG).coalesce(1), path)


def append_run_record(spark: SparkSession, path: str, job_name: str, run_time: dt.datetime,
                      watermark: dt.datetime, status: str, records_processed: int,
                      error: str | None = None) -> None:
    """Append one run record to the control log."""
    append_run_records(spark, path, [run_record(job_name, run_time, watermark, status,
                                                records_processed, error)])


def successful_watermarks(run_log: DataFrame, job_name: str,
                          before: dt.datetime | None = None) -> DataFrame:
    """Distinct parsed watermarks of a job's ``SUCCESS`` records, as column ``watermark``."""
    wm = parse_utc_text("last_run_timestamp")
    df = run_log.where((F.col("job_name") == job_name) & (F.col("status") == SUCCESS))
    df = df.select(wm.alias("watermark")).where(F.col("watermark").isNotNull())
    if before is not None:
        df = df.where(F.col("watermark") < F.lit(to_utc(before)))
    return df.distinct()


def last_watermark(run_log: DataFrame, job_name: str,
                   before: dt.datetime | None = None,
                   default: dt.datetime = EPOCH_WATERMARK) -> dt.datetime:
    """Where a job left off: its greatest ``SUCCESS`` watermark, or ``default``.

    Failed runs never move the watermark. With ``before``, only watermarks
    earlier than that time count, as seen by a run starting then.
    """
    row = successful_watermarks(run_log, job_name, before).agg(
        F.max("watermark").alias("w")).first()
    value = row["w"] if row is not None else None
    # Collected timestamps are naive local times; astimezone reads them as such.
    return default if value is None else value.astimezone(dt.timezone.utc)
