"""Command-line entry points for the three jobs, for ``spark-submit`` or ``python -m``.

::

    python -m lakemetrics ingest  --source PATH --target PATH --run-log PATH [--run-time T] [--lookback-hours H]
    python -m lakemetrics ingest  --jdbc-url URL --source TABLE ... [--jdbc-partition-column C --jdbc-lower L --jdbc-upper U --jdbc-partitions N]
    python -m lakemetrics cleanse --raw PATH --target PATH (--year Y --month M | --all-months) [--as-of D]
    python -m lakemetrics curate  --customers PATH --sales PATH --products PATH --curated PATH [--now T]

* ``ingest`` runs one change-capture run of a source customer table (or its
  change log) into the year/month-partitioned snapshot and logs the run.
* ``cleanse`` cleanses one raw month (or every month), gates it and writes
  the processed layer without touching other months.
* ``curate`` builds the customer 360 and product metrics marts from the
  processed customers, the sales fact and the product dimension, replacing
  both, and prints the rows each mart partition received.

Times are ISO text and read as UTC; they default to now.
"""

from __future__ import annotations

import argparse
import datetime as dt
import json
import os

from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from lakemetrics.plans import cleanse, ingest
from lakemetrics.plans.catalog import build_marts
from lakemetrics.schemas import PROCESSED_CUSTOMERS, SOURCE_CUSTOMER_COLUMNS, TABLES
from lakemetrics.sources.tables import scan_jdbc, scan_parquet


def _time(text: str | None) -> dt.datetime:
    if not text:
        return dt.datetime.now(dt.timezone.utc)
    value = dt.datetime.fromisoformat(text)
    return value.replace(tzinfo=dt.timezone.utc) if value.tzinfo is None else value


def _date(text: str | None) -> dt.date:
    return dt.date.fromisoformat(text) if text else dt.datetime.now(dt.timezone.utc).date()


def _jdbc_source(spark: SparkSession, args):
    """The source customer table read over JDBC, split into parallel range reads.

    The run's ``updated_at`` predicate is applied to this DataFrame, and
    Spark's JDBC source pushes it into each range query. The password comes
    from the environment variable the caller names and is never logged.
    """
    props = {}
    if args.jdbc_user:
        props["user"] = args.jdbc_user
    if args.jdbc_password_env:
        props["password"] = os.environ[args.jdbc_password_env]
    return scan_jdbc(spark, args.jdbc_url, args.source, SOURCE_CUSTOMER_COLUMNS, properties=props,
                     partition_column=args.jdbc_partition_column, lower_bound=args.jdbc_lower,
                     upper_bound=args.jdbc_upper, num_partitions=args.jdbc_partitions)


def run_ingest(spark: SparkSession, args) -> dict:
    """One change-capture run; returns what it did."""
    if args.jdbc_url:
        source = _jdbc_source(spark, args)
    else:
        schema = TABLES["customer_versions"] if args.change_log else None
        source = scan_parquet(spark, args.source, schema)
    result = ingest.sync_customers(spark, source, args.target, args.run_log, _time(args.run_time),
                                   job_name=args.job_name,
                                   lookback=dt.timedelta(hours=args.lookback_hours))
    return {"status": result.status, "records_processed": result.records_processed,
            "watermark": result.watermark.isoformat(), "replaced": result.replaced,
            "emptied": result.emptied}


def run_cleanse(spark: SparkSession, args) -> dict:
    """Cleanse one month or every month; raises before writing when a gate fails."""
    as_of, now = _date(args.as_of), _time(args.now)
    if args.all_months:
        reports = cleanse.cleanse_all_months(spark, args.raw, args.target, as_of, now)
        return {"months": len(reports), "rows": sum(r.rows_out for r in reports)}
    if args.table:
        report = cleanse.cleanse_catalog_month(spark, args.raw, args.year, args.month, args.target,
                                               as_of, now)
    else:
        report = cleanse.cleanse_month(spark, args.raw, args.year, args.month, args.target, as_of, now)
    return {"rows_in": report.rows_in, "rows_out": report.rows_out, "retention": report.retention}


def run_curate(spark: SparkSession, args) -> dict:
    """Build and replace both marts; returns the rows per mart partition."""
    processed = scan_parquet(spark, args.customers, PROCESSED_CUSTOMERS)
    customers = cleanse.current_customers(processed)
    sales = scan_parquet(spark, args.sales, TABLES["store_sales"])
    products = scan_parquet(spark, args.products, TABLES["products"])
    now = _time(args.now)
    paths = build_marts(spark, customers, sales, products, args.curated, now)
    counts = {}
    for mart, column in [("customer_360", "rfm_segment"), ("product_metrics", "i_category")]:
        rows = (scan_parquet(spark, paths[mart], f"{column} string").groupBy(column)
                .agg(F.count(F.lit(1)).alias("rows")).collect())
        counts[mart] = {str(r[column]): r["rows"] for r in rows}
    return counts


def parser() -> argparse.ArgumentParser:
    p = argparse.ArgumentParser(prog="lakemetrics", description=__doc__.split("::")[0].strip())
    sub = p.add_subparsers(dest="job", required=True)

    i = sub.add_parser("ingest", help="one change-capture run into the partitioned snapshot")
    i.add_argument("--source", required=True,
                   help="Parquet source table or change log, or the table name with --jdbc-url")
    i.add_argument("--jdbc-url", help="read the source table over JDBC from this URL")
    i.add_argument("--jdbc-user")
    i.add_argument("--jdbc-password-env", help="environment variable holding the password")
    i.add_argument("--jdbc-partition-column", help="numeric column splitting the parallel reads")
    i.add_argument("--jdbc-lower", type=int)
    i.add_argument("--jdbc-upper", type=int)
    i.add_argument("--jdbc-partitions", type=int, default=1)
    i.add_argument("--change-log", action="store_true",
                   help="the source is a change log with change_id and committed_at")
    i.add_argument("--target", required=True, help="snapshot path, partitioned by year/month")
    i.add_argument("--run-log", required=True, help="control log path")
    i.add_argument("--run-time", help="UTC run time (default: now)")
    i.add_argument("--lookback-hours", type=float, default=0.0)
    i.add_argument("--job-name", default=ingest.JOB_NAME)

    c = sub.add_parser("cleanse", help="cleanse raw customer months into the processed layer")
    c.add_argument("--raw", required=True, help="raw table path, or catalog table with --table")
    c.add_argument("--table", action="store_true", help="--raw names a catalog table")
    c.add_argument("--target", required=True)
    c.add_argument("--year")
    c.add_argument("--month")
    c.add_argument("--all-months", action="store_true")
    c.add_argument("--as-of", help="date ages are computed at (default: today)")
    c.add_argument("--now", help="audit time (default: now)")

    m = sub.add_parser("curate", help="build the customer 360 and product metrics marts")
    m.add_argument("--customers", required=True, help="processed customers path")
    m.add_argument("--sales", required=True)
    m.add_argument("--products", required=True)
    m.add_argument("--curated", required=True, help="folder receiving both marts")
    m.add_argument("--now", help="audit time stamped on both marts (default: now)")
    return p


def main(argv: list[str] | None = None) -> dict:
    args = parser().parse_args(argv)
    if args.job == "cleanse" and not args.all_months and not (args.year and args.month):
        parser().error("cleanse needs --year and --month, or --all-months")
    spark = SparkSession.builder.appName(f"lakemetrics-{args.job}").getOrCreate()
    runners = {"ingest": run_ingest, "cleanse": run_cleanse, "curate": run_curate}
    outcome = runners[args.job](spark, args)
    print(json.dumps(outcome, default=str))
    return outcome
