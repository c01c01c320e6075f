"""The cleanse job: raw positional customer rows into typed, gated customers.

Each raw row gives exactly one processed row: the 18 positional columns get
business names (the login is dropped), email and country are normalised in
place, and full name, birth date, age, a missing-email flag and an audit
time are derived. Two gates run before anything is written: at least 95% of
the input rows must survive, and the output must not be empty. A month is
written with dynamic partition overwrite, so other months are kept.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakemetrics.functions.columns import (
    age_in_years, audit_timestamp, date_from_parts, full_name, is_missing_text,
    normalize_email, title_case,
)
from lakemetrics.operators.quality import GateReport, QualityGateError, gate_row_retention
from lakemetrics.schemas import PROCESSED_CUSTOMERS, RAW_CUSTOMERS, require_columns
from lakemetrics.sources.sinks import replace_partitions
from lakemetrics.sources.tables import partition_filter, scan_catalog_partition, scan_parquet

PARTITION_COLUMNS = ["year", "month"]

# Business names of the raw table's positional columns col0 to col17, in order.
POSITIONAL_NAMES = [
    "c_customer_sk", "c_customer_id", "c_current_cdemo_sk", "c_current_hdemo_sk",
    "c_current_addr_sk", "c_first_shipto_date_sk", "c_first_sales_date_sk", "c_salutation",
    "c_first_name", "c_last_name", "c_preferred_cust_flag", "c_birth_day", "c_birth_month",
    "c_birth_year", "c_birth_country", "c_login", "c_email_address", "c_last_review_date_sk",
]
COLUMN_MAPPING = {f"col{i}": name for i, name in enumerate(POSITIONAL_NAMES)}
DROPPED_COLUMNS = ["c_login"]
PROCESSED_COLUMNS = [f.name for f in PROCESSED_CUSTOMERS.fields]


def rename_positional(raw: DataFrame, mapping: dict[str, str] = COLUMN_MAPPING) -> DataFrame:
    """Give positional columns their names; other columns pass through.

    The positional columns are checked first, because a rename of an absent
    column is silently ignored by Spark.
    """
    require_columns(raw, list(mapping), "raw customers")
    return raw.withColumnsRenamed(mapping)


def transform_customers(raw: DataFrame, as_of: dt.date | None = None,
                        now: dt.datetime | None = None) -> DataFrame:
    """Rename and derive; one output row per input row.

    ``as_of`` is the date ages are computed at and ``now`` the audit time;
    both default to the clock.
    """
    df = rename_positional(raw)
    df = df.withColumns({
        "c_email_address": normalize_email("c_email_address"),
        "c_birth_country": title_case("c_birth_country"),
        "c_full_name": full_name("c_first_name", "c_last_name"),
        "c_birth_date": date_from_parts("c_birth_year", "c_birth_month", "c_birth_day"),
    })
    df = df.withColumns({
        "c_age": age_in_years("c_birth_date", as_of).cast("long"),
        "has_missing_email": is_missing_text("c_email_address"),
        "processed_at": audit_timestamp(now),
    })
    return df.drop(*DROPPED_COLUMNS)


def read_raw(spark: SparkSession, raw_path: str) -> DataFrame:
    """The raw table with its declared types.

    The columns are checked in the files' own schema first: read with a
    declared schema, an absent column would come back as NULLs.
    """
    require_columns(scan_parquet(spark, raw_path), list(COLUMN_MAPPING), "raw customers")
    return scan_parquet(spark, raw_path, RAW_CUSTOMERS)


def read_raw_month(spark: SparkSession, raw_path: str, year: str, month: str) -> DataFrame:
    """One (year, month) partition of the raw table, compared as text."""
    return read_raw(spark, raw_path).where(
        partition_filter({"year": str(year), "month": str(month)}))


def gate_month(raw_month: DataFrame, processed: DataFrame, min_ratio: float = 0.95) -> GateReport:
    """Count input and output rows (two scans of the pruned partition) and check them."""
    return gate_row_retention(raw_month.count(), processed.count(), min_ratio)


def cleanse_month(spark: SparkSession, raw_path: str, year: str, month: str, target_path: str,
                  as_of: dt.date | None = None, now: dt.datetime | None = None,
                  min_ratio: float = 0.95) -> GateReport:
    """Cleanse one raw month, gate it and write it, replacing only that partition.

    Raises :class:`QualityGateError` before any write when a gate fails.
    """
    raw_month = read_raw_month(spark, raw_path, year, month)
    return cleanse_raw_month(raw_month, year, month, target_path, as_of, now, min_ratio)


def cleanse_catalog_month(spark: SparkSession, table: str, year: str, month: str,
                          target_path: str, as_of: dt.date | None = None,
                          now: dt.datetime | None = None, min_ratio: float = 0.95) -> GateReport:
    """As :func:`cleanse_month`, reading the month from a catalog table such as ``raw.customers``."""
    raw_month = scan_catalog_partition(spark, table, {"year": str(year), "month": str(month)})
    return cleanse_raw_month(raw_month, year, month, target_path, as_of, now, min_ratio)


def cleanse_raw_month(raw_month: DataFrame, year: str, month: str, target_path: str,
                      as_of: dt.date | None = None, now: dt.datetime | None = None,
                      min_ratio: float = 0.95) -> GateReport:
    """Transform, gate and write one month already read from the raw layer."""
    processed = transform_customers(raw_month, as_of, now).select(*PROCESSED_COLUMNS)
    report = gate_month(raw_month, processed, min_ratio).enforce(f"customers {year}-{month}")
    replace_partitions(processed, target_path, PARTITION_COLUMNS)
    return report


def month_reports(raw: DataFrame, processed: DataFrame) -> DataFrame:
    """Input and output row counts per (year, month), in one aggregation each."""
    rows_in = raw.groupBy(*PARTITION_COLUMNS).agg(F.count(F.lit(1)).alias("rows_in"))
    rows_out = processed.groupBy(*PARTITION_COLUMNS).agg(F.count(F.lit(1)).alias("rows_out"))
    return rows_in.join(rows_out, PARTITION_COLUMNS, "full").fillna(0, ["rows_in", "rows_out"])


def cleanse_all_months(spark: SparkSession, raw_path: str, target_path: str,
                       as_of: dt.date | None = None, now: dt.datetime | None = None,
                       min_ratio: float = 0.95) -> list[GateReport]:
    """Backfill every raw month at once, gated month by month.

    The transform is row by row, so one distributed pass over all months
    gives each month's result exactly as a run on that month alone would.
    Every month's gates are checked before the single write, which replaces
    the months present and leaves any other month in the target untouched.
    """
    raw = read_raw(spark, raw_path)
    processed = transform_customers(raw, as_of, now).select(*PROCESSED_COLUMNS)
    counts = month_reports(raw, processed).collect()
    reports = []
    for r in counts:
        report = gate_row_retention(r["rows_in"], r["rows_out"], min_ratio)
        report.enforce(f"customers {r['year']}-{r['month']}")
        reports.append(report)
    if not counts:
        raise QualityGateError("raw customers: no rows produced")
    replace_partitions(processed, target_path, PARTITION_COLUMNS)
    return reports


def current_customers(processed: DataFrame) -> DataFrame:
    """The distinct rows of each customer's latest (year, month), compared as integers.

    A customer holds only a few months, so the per-customer window is small.
    """
    from pyspark.sql import Window

    period = F.col("year").cast("int") * 100 + F.col("month").cast("int")
    w = Window.partitionBy("c_customer_sk")
    latest = (processed.withColumn("_period", period)
              .withColumn("_latest", F.max("_period").over(w))
              .where(F.col("_period") == F.col("_latest"))
              .drop("_period", "_latest"))
    return latest.distinct()
