"""The whole lake in one nightly run: change capture, cleansing and both marts.

The stages run in order, and after a failure the later ones are skipped. Both
marts are written into a folder of their own for each run. What publishes them
is the run's log entry, one file written at the end: readers follow the last
entry whose run succeeded, so they see both new marts or both old ones.

Everything stored depends only on the inputs and the time of the run. So a run
repeated for the same time, once the cause of a failure is gone, stores what a
run without the failure would have stored. Marts of earlier runs stay on disk.
"""

from __future__ import annotations

import datetime as dt
import logging
import os
import uuid
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakemetrics.functions.columns import to_utc
from lakemetrics.plans import cleanse, curate, ingest
from lakemetrics.sources.runlog import FAILED, SUCCESS
from lakemetrics.sources.sinks import append_rows, replace_table
from lakemetrics.sources.tables import scan_or_empty, scan_parquet
from lakemetrics.sources.workspace import keep

log = logging.getLogger(__name__)

SKIPPED = "SKIPPED"
INGEST, CLEANSE, CUSTOMER_360, PRODUCT_METRICS = STAGES = ("ingest", "cleanse", "customer_360", "product_metrics")
STAGE_LOG = "run_time timestamp, logged_at timestamp, run string, stage string, status string, rows bigint, error string"


@dataclass(frozen=True)
class Lake:
    """Where the layers of a lake are stored."""
    snapshot: str
    ingest_log: str
    raw_customers: str
    processed_customers: str
    marts: str

    @property
    def stage_log(self) -> str:
        return os.path.join(self.marts, "stage_log")

    def mart(self, run: str, name: str) -> str:
        return os.path.join(self.marts, run, name)


def _attempt(stages: list[tuple[str, Callable[[], int]]]) -> dict[str, tuple[str, int, str | None]]:
    """Run the stages in order up to the first failure: status, rows and error text of each."""
    outcomes: dict[str, tuple[str, int, str | None]] = {}
    for name, stage in stages:
        if any(status != SUCCESS for status, _, _ in outcomes.values()):
            outcomes[name] = SKIPPED, 0, None
            continue
        try:
            outcomes[name] = SUCCESS, stage(), None
        except Exception as exc:  # a stage may fail for any reason; the log keeps it
            log.exception("stage %s failed", name)
            outcomes[name] = FAILED, 0, f"{type(exc).__name__}: {exc}"
    return outcomes


def run(spark: SparkSession, lake: Lake, source: DataFrame, sales: DataFrame, products: DataFrame,
        now: dt.datetime) -> DataFrame:
    """Run all stages at ``now`` and return one row per stage: its status and the rows it stored.

    Profiles come from the raw months up to that of ``now``, each cleansed as
    of its date so that all ages agree; sales are those landed by then. If only
    the second mart fails, the first is not published either and counts as failed.
    """
    now = to_utc(now)
    day, name = now.date(), f"run-{uuid.uuid4().hex[:12]}"
    summed_sales: list[DataFrame] = []

    def take_changes() -> int:
        return ingest.sync_customers(spark, source, lake.snapshot, lake.ingest_log, now, processed_at=now).customers

    def cleanse_month() -> int:
        return cleanse.cleanse_month(spark, lake.raw_customers, str(day.year), str(day.month),
                                     lake.processed_customers, day, now).rows_out

    def build_customer_360() -> int:
        # One read of the sales serves both marts.
        landed = sales.where(F.col("ss_loaded_at") <= F.lit(now))
        pairs = keep(curate.item_customer_partials(landed, for_customers=True), "item_customer_partials")
        summed_sales.append(pairs)
        period = F.col("year").cast("int") * 100 + F.col("month").cast("int")
        raw = cleanse.read_raw(spark, lake.raw_customers).where(period <= day.year * 100 + day.month)
        customers = cleanse.current_customers(
            cleanse.transform_customers(raw, day, now).select(*cleanse.PROCESSED_COLUMNS))
        spend = keep(curate.category_partials_from_items(pairs, products), "spend_partials")
        replace_table(curate.customer_360_from_partials(customers, spend, now), lake.mart(name, CUSTOMER_360), ["rfm_segment"])
        return scan_parquet(spark, lake.mart(name, CUSTOMER_360)).count()

    def build_product_metrics() -> int:
        curate.write_product_mart(curate.product_mart(curate.item_measures(summed_sales[0]), products, now),
                                  lake.mart(name, PRODUCT_METRICS))
        return curate.read_product_mart(spark, lake.mart(name, PRODUCT_METRICS)).count()

    outcomes = _attempt(list(zip(STAGES, (take_changes, cleanse_month, build_customer_360, build_product_metrics))))
    if outcomes[PRODUCT_METRICS][0] == FAILED:
        outcomes[CUSTOMER_360] = FAILED, 0, f"built but not published, since {PRODUCT_METRICS} failed"
    logged_at = dt.datetime.now(dt.timezone.utc)
    rows = spark.createDataFrame([(now, logged_at, name, stage, *outcomes[stage]) for stage in STAGES], STAGE_LOG)
    append_rows(rows.coalesce(1), lake.stage_log)
    return scan_parquet(spark, lake.stage_log, STAGE_LOG).where(F.col("run") == name).select("stage", "status", "rows")


def published_marts(spark: SparkSession, lake: Lake) -> dict[str, str]:
    """Paths of both marts as last published; empty before the first successful run."""
    done = scan_or_empty(spark, lake.stage_log, spark.createDataFrame([], STAGE_LOG).schema).where(
        (F.col("stage") == PRODUCT_METRICS) & (F.col("status") == SUCCESS))
    last = done.agg(F.max_by("run", "logged_at")).first()[0]
    return {} if last is None else {mart: lake.mart(last, mart) for mart in (CUSTOMER_360, PRODUCT_METRICS)}
