"""Ready-made queries over a lake folder.

Each function takes a session and a folder holding the lake's tables as
``<name>.parquet`` (``customer_versions``, ``cdc_runs``, ``raw_customers``,
``store_sales``, ``products``) and returns a DataFrame. Jobs that write
(cleansing, the marts, ingest runs) write into a fresh folder under the
session's checkpoint folder and return what they wrote, read back.

Time parameters default to fixed report values below so that reruns give
identical results; pass explicit values for production runs.
"""

from __future__ import annotations

import datetime as dt
import logging
import os
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lakemetrics.operators import incremental
from lakemetrics.plans import behaviour, cleanse, curate, erasure, ingest, reports, rollup, sales_layer
from lakemetrics.functions.columns import day_of_key
from lakemetrics.schemas import PROCESSED_CUSTOMERS, RAW_CUSTOMERS
from lakemetrics.sources import runlog
from lakemetrics.sources.sinks import replace_partition, replace_table
from lakemetrics.sources.tables import read_table, scan_parquet, stream_source_path, table_path
from lakemetrics.sources.workspace import keep, new_workspace

UTC = dt.timezone.utc
log = logging.getLogger(__name__)

# Default report parameters.
REPORT_DATE = dt.date(2024, 6, 10)                       # ages are computed at this date
REPORT_TIME = dt.datetime(2024, 6, 10, tzinfo=UTC)       # audit time stamped on written rows
RUN_TIME = dt.datetime(2024, 7, 1, tzinfo=UTC)           # ingest run time
RETRY_TIME = dt.datetime(2024, 7, 8, tzinfo=UTC)         # retry of a stopped ingest run
EXTRACT_WATERMARK = dt.datetime(2024, 6, 1, tzinfo=UTC)  # watermark of a stand-alone extract
LOOKBACK = dt.timedelta(days=7)                          # overlap re-read before the watermark
CLEANSE_YEAR, CLEANSE_MONTH = "2024", "6"                # month cleansed by the monthly job
SCORES_DATE = dt.date(2023, 12, 31)                      # cut-off of back-dated RFM scores
TRANSITION_FROM = dt.date(2023, 12, 31)                  # segment transitions: first cut-off
TRANSITION_TO = dt.date(2024, 6, 30)                     # segment transitions: second cut-off
HISTORY_RUNS = (dt.datetime(2024, 3, 31, tzinfo=UTC),    # dated customer 360 snapshots: the last
                dt.datetime(2024, 6, 30, tzinfo=UTC),    # run repeats the date of the one before
                dt.datetime(2024, 6, 30, 18, tzinfo=UTC))
TOP_CUSTOMERS = 100
TOP_PRODUCTS = 10
LOAD_TIMES = (dt.datetime(2024, 1, 1, tzinfo=UTC),       # loads of the sales layer: all earlier lines,
              EXTRACT_WATERMARK, RUN_TIME)               # then what landed since
CLOSE_GRACE = dt.timedelta(days=2)                       # wait for late lines before a sale day closes
SPELL_GAP_DAYS = 90                                      # a longer break starts a new purchase spell
PREDICTION_DATE = dt.date(2024, 6, 30)                    # last day that purchase forecasts know of
PREDICTION_DAYS = 90                                     # days after it that they speak about
FORECAST_MONTH = dt.date(2024, 7, 1)                      # first month of the demand forecast
FORECAST_MONTHS = 3                                      # months that it covers
RECOMMENDATIONS = 10                                     # products recommended to each customer
ERASED_CUSTOMERS = tuple(range(2, 200, 11))              # customers who asked to be forgotten
MIN_TICKETS = 5                                          # tickets that products must share to be reported


def _sales(spark, data_dir):
    return read_table(spark, data_dir, "store_sales")


def _products(spark, data_dir):
    return read_table(spark, data_dir, "products")


def _enriched(spark, data_dir):
    return curate.enrich_sales(_sales(spark, data_dir), _products(spark, data_dir))


def _stats(spark, data_dir):
    return curate.customer_stats(_enriched(spark, data_dir))


def _scored(spark, data_dir, **options):
    return curate.score_customers(_stats(spark, data_dir), **options)


def _kept_stats(spark, data_dir):
    """Lifetime stats stored once, for reports that read them several times."""
    return keep(_stats(spark, data_dir), "customer_stats")


def _kept_partials(sales, products):
    """(customer, category) partials stored once, so the sales fact is read once."""
    return keep(curate.customer_category_partials(curate.enrich_sales(sales, products)), "spend_partials")


# ---- curated marts and their parts ------------------------------------------------------

def enrich_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sales lines with product attributes and gross profit."""
    return _enriched(spark, data_dir)


def customer_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lifetime purchase measures per customer group."""
    return _stats(spark, data_dir)


def rfm_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """RFM tiles, score and segment of every customer group."""
    return curate.rfm_scores(_scored(spark, data_dir))


def rfm_scores_newest_high(spark: SparkSession, data_dir: str) -> DataFrame:
    """RFM scores where the most recent buyers get the highest recency tile."""
    return curate.rfm_scores(_scored(spark, data_dir, recency="newest_high"))


def rfm_scores_known_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """RFM scores over identified customers only."""
    return curate.rfm_scores(_scored(spark, data_dir, include_anonymous=False))


def rfm_scores_as_of(spark: SparkSession, data_dir: str, day: dt.date = SCORES_DATE) -> DataFrame:
    """RFM scores from the lines sold on or before ``day``."""
    return reports.scores_up_to(_enriched(spark, data_dir), reports.date_key(day))


def revenue_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Global spend rank and percentile of every customer group."""
    return curate.revenue_ranking(_scored(spark, data_dir))


def category_spend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Spend per customer group and category."""
    return curate.category_spend(_enriched(spark, data_dir))


def preferred_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Top-spend categories per customer group, ties kept."""
    return curate.preferred_category(curate.category_spend(_enriched(spark, data_dir)))


def preferred_category_single(spark: SparkSession, data_dir: str) -> DataFrame:
    """One top-spend category per customer group."""
    return curate.preferred_category(curate.category_spend(_enriched(spark, data_dir)), ties="first")


def processed_customers(spark: SparkSession, data_dir: str, as_of: dt.date = REPORT_DATE,
                        now: dt.datetime = REPORT_TIME) -> DataFrame:
    """Every raw month cleansed (not written), as the processed layer would hold it."""
    raw = read_table(spark, data_dir, "raw_customers")
    return cleanse.transform_customers(raw, as_of, now).select(*cleanse.PROCESSED_COLUMNS)


def processed_customers_current(spark: SparkSession, data_dir: str, as_of: dt.date = REPORT_DATE,
                                now: dt.datetime = REPORT_TIME) -> DataFrame:
    """Each customer's rows of its latest month in the processed layer."""
    return cleanse.current_customers(processed_customers(spark, data_dir, as_of, now))


def _curate_inputs(spark, data_dir, as_of, now, workspace):
    """Cleanse every raw month into ``workspace`` and read it back as the curate job does."""
    processed_path = os.path.join(workspace, "processed", "customers")
    cleanse.cleanse_all_months(spark, table_path(data_dir, "raw_customers"), processed_path,
                               as_of, now)
    customers = scan_parquet(spark, processed_path, PROCESSED_CUSTOMERS)
    return cleanse.current_customers(customers)


def build_marts(spark: SparkSession, customers: DataFrame, sales: DataFrame, products: DataFrame,
                curated_path: str, now: dt.datetime) -> dict[str, str]:
    """Build and write both marts from one read of the sales; return their paths.

    The sales are summed once per item and customer, and both marts roll up
    from that. Both carry the same ``curated_at``, and each rerun replaces them whole.
    """
    pairs = keep(curate.item_customer_partials(sales, for_customers=True), "item_customer_partials")
    spend = keep(curate.category_partials_from_items(pairs, products), "spend_partials")
    c360 = curate.customer_360_from_partials(customers, spend, now)
    metrics = curate.product_mart(curate.item_measures(pairs), products, now)
    paths = {"customer_360": os.path.join(curated_path, "customer_360"),
             "product_metrics": os.path.join(curated_path, "product_metrics")}
    replace_table(c360, paths["customer_360"], ["rfm_segment"])
    curate.write_product_mart(metrics, paths["product_metrics"])
    return paths


def customer_360(spark: SparkSession, data_dir: str, as_of: dt.date = REPORT_DATE,
                 now: dt.datetime = REPORT_TIME) -> DataFrame:
    """The customer 360 mart, written partitioned by ``rfm_segment`` and read back."""
    ws = new_workspace(spark, "customer_360")
    customers = _curate_inputs(spark, data_dir, as_of, now, ws)
    partials = _kept_partials(_sales(spark, data_dir), _products(spark, data_dir))
    c360 = curate.customer_360_from_partials(customers, partials, now)
    path = os.path.join(ws, "curated", "customer_360")
    replace_table(c360, path, ["rfm_segment"])
    return scan_parquet(spark, path, c360.schema).select(*curate.CUSTOMER_360_COLUMNS)


def customer_360_history(spark: SparkSession, data_dir: str,
                         run_times: Sequence[dt.datetime] = HISTORY_RUNS) -> DataFrame:
    """The customer 360 as it stood at each run, kept as one stored snapshot per date.

    A run sees the sales that had landed and the customer months that had
    begun by its time. It replaces the snapshot of its own date and no other,
    so segment moves can be audited without recomputing old scores. The sales
    are read once and summed by the first run that sees them.
    """
    path = os.path.join(new_workspace(spark, "customer_360_history"), "customer_360_history")
    period = F.col("year").cast("int") * 100 + F.col("month").cast("int")
    times = sorted(set(run_times))
    first_seen = F.coalesce(*[F.when(F.col("ss_loaded_at") <= F.lit(at), i) for i, at in enumerate(times)])
    landed = _enriched(spark, data_dir).withColumn("_first_seen", first_seen).where("_first_seen IS NOT NULL")
    spend = keep(curate.customer_category_partials(landed, "_first_seen"), "spend_by_run")
    for now in run_times:
        day = now.astimezone(UTC).date()
        profiles = processed_customers(spark, data_dir, day, now).where(
            period <= F.lit(day.year * 100 + day.month))
        seen = curate.merged_category_partials(spend.where(F.col("_first_seen") <= times.index(now)))
        c360 = curate.customer_360_from_partials(cleanse.current_customers(profiles), seen, now)
        replace_partition(c360, path, {"snapshot_date": day})
    schema = T.StructType([T.StructField("snapshot_date", T.DateType()), *c360.schema.fields])
    return scan_parquet(spark, path, schema).select("snapshot_date", *curate.CUSTOMER_360_COLUMNS)


def product_metrics(spark: SparkSession, data_dir: str, now: dt.datetime = REPORT_TIME) -> DataFrame:
    """The product metrics mart, written partitioned by category and read back."""
    metrics = curate.product_metrics(_sales(spark, data_dir), _products(spark, data_dir), now)
    path = os.path.join(new_workspace(spark, "product_metrics"), "product_metrics")
    curate.write_product_mart(metrics, path)
    return curate.read_product_mart(spark, path)


def curated_refresh(spark: SparkSession, data_dir: str, as_of: dt.date = REPORT_DATE,
                    now: dt.datetime = REPORT_TIME) -> DataFrame:
    """Run the whole curate job and report the rows each mart partition received."""
    ws = new_workspace(spark, "curated_refresh")
    customers = _curate_inputs(spark, data_dir, as_of, now, ws)
    products = _products(spark, data_dir)
    log.info("curate inputs: %d customers, %d products", customers.count(), products.count())
    paths = build_marts(spark, customers, _sales(spark, data_dir), products,
                        os.path.join(ws, "curated"), now)
    c360 = scan_parquet(spark, paths["customer_360"], "rfm_segment string").groupBy(
        F.lit("customer_360").alias("mart"), F.col("rfm_segment").alias("partition_value"))
    pm = curate.read_product_mart(spark, paths["product_metrics"]).groupBy(
        F.lit("product_metrics").alias("mart"), F.col("i_category").alias("partition_value"))
    return (c360.agg(F.count(F.lit(1)).alias("rows"))
            .unionByName(pm.agg(F.count(F.lit(1)).alias("rows"))))


def top_customers_by_spend(spark: SparkSession, data_dir: str, k: int = TOP_CUSTOMERS) -> DataFrame:
    """Customer groups ranked ``k`` or better by total spend."""
    return reports.top_customers_by_spend(_scored(spark, data_dir), k)


def rfm_segment_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Size, spend and score range per RFM segment."""
    return reports.rfm_segment_summary(_scored(spark, data_dir))


def rfm_segment_transitions(spark: SparkSession, data_dir: str, first: dt.date = TRANSITION_FROM,
                            second: dt.date = TRANSITION_TO) -> DataFrame:
    """Segment moves of customer groups between two cut-off dates."""
    return reports.rfm_segment_transitions(_sales(spark, data_dir), reports.date_key(first),
                                           reports.date_key(second))


def segment_category_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Spend of each RFM segment in each category."""
    partials = _kept_partials(_sales(spark, data_dir), _products(spark, data_dir))
    scored = curate.score_customers(curate.stats_from_partials(partials))
    return reports.segment_category_mix(curate.spend_from_partials(partials), scored)


def non_buying_customers(spark: SparkSession, data_dir: str, as_of: dt.date = REPORT_DATE,
                         now: dt.datetime = REPORT_TIME) -> DataFrame:
    """Current customers without any sales line."""
    return reports.non_buying_customers(processed_customers_current(spark, data_dir, as_of, now),
                                        _sales(spark, data_dir))


def unknown_customer_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sales of customer keys missing from the customer records."""
    return reports.unknown_customer_sales(_sales(spark, data_dir),
                                          read_table(spark, data_dir, "raw_customers"))


def unknown_item_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sales of item keys missing from the product dimension."""
    return reports.unknown_item_sales(_sales(spark, data_dir), _products(spark, data_dir))


def unsold_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Products no sales line names."""
    return reports.unsold_products(_products(spark, data_dir), _sales(spark, data_dir))


def category_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Revenue, profit, margin and reach per product category."""
    return reports.category_performance(_enriched(spark, data_dir))


def top_products_per_category(spark: SparkSession, data_dir: str, n: int = TOP_PRODUCTS) -> DataFrame:
    """The top ``n`` products by revenue in every category, ties included."""
    metrics = curate.product_metrics(_sales(spark, data_dir), _products(spark, data_dir), REPORT_TIME)
    return reports.top_products_per_category(metrics, n)


def approx_unique_customers_per_product(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sketched distinct buyers per item."""
    return reports.approx_unique_customers_per_product(_sales(spark, data_dir))


def approx_spend_quintile_cutoffs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sketched quintile cut-offs of customer lifetime spend."""
    return reports.approx_spend_quintile_cutoffs(_kept_stats(spark, data_dir))


def approx_revenue_percentile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sketched spend percentile per customer group."""
    return reports.approx_revenue_percentile(_kept_stats(spark, data_dir))


# ---- buying behaviour -------------------------------------------------------------------

def revenue_by_segment_at_sale(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly revenue by the segment each buyer held on the day of the sale."""
    return behaviour.revenue_by_segment_at_sale(_sales(spark, data_dir), _versions(spark, data_dir))


def customer_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every state of each source customer with the period in which it was current."""
    return behaviour.customer_history(_versions(spark, data_dir))


def customer_cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customers and spend by month of first purchase and months since."""
    return behaviour.cohort_retention(_sales(spark, data_dir))


def purchase_spells(spark: SparkSession, data_dir: str, max_gap_days: int = SPELL_GAP_DAYS) -> DataFrame:
    """Each customer's runs of purchases without a break longer than ``max_gap_days``."""
    return behaviour.purchase_spells(_sales(spark, data_dir), max_gap_days)


def customer_identity_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customer keys that belong together by shared email addresses."""
    return behaviour.customer_identity_groups(read_table(spark, data_dir, "raw_customers"))


def products_bought_together(spark: SparkSession, data_dir: str, min_tickets: int = MIN_TICKETS) -> DataFrame:
    """Pairs of products that share at least ``min_tickets`` tickets."""
    return behaviour.products_bought_together(_sales(spark, data_dir), min_tickets)


def sales_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sales totals and approximate buyers at every level of month, category and country."""
    summaries = rollup.sales_summaries(_enriched(spark, data_dir), processed_customers_current(spark, data_dir))
    return rollup.roll_up(keep(summaries, "sales_summaries"))


def repeat_purchase_model(spark: SparkSession, data_dir: str, day: dt.date = PREDICTION_DATE,
                          horizon: int = PREDICTION_DAYS) -> DataFrame:
    """Learned probability that each customer buys within ``horizon`` days after ``day``."""
    from lakemetrics.plans import prediction

    return prediction.repeat_purchase_model(_sales(spark, data_dir), reports.date_key(day), horizon)


def product_demand_forecast(spark: SparkSession, data_dir: str, first_month: dt.date = FORECAST_MONTH,
                            months: int = FORECAST_MONTHS) -> DataFrame:
    """Learned forecast of the units each product sells in the ``months`` from ``first_month`` on."""
    from lakemetrics.plans import demand

    return demand.demand_forecast(_sales(spark, data_dir), first_month, months)


def product_recommendations(spark: SparkSession, data_dir: str, day: dt.date = PREDICTION_DATE,
                            k: int = RECOMMENDATIONS) -> DataFrame:
    """The ``k`` products that each customer is most likely to buy next, of those not bought by ``day``."""
    from lakemetrics.plans import recommend

    return recommend.product_recommendations(_sales(spark, data_dir), _products(spark, data_dir), reports.date_key(day), k)


# ---- erasure ----------------------------------------------------------------------------

def stored_layers(spark: SparkSession, data_dir: str, workspace: str, as_of: dt.date = REPORT_DATE,
                  now: dt.datetime = REPORT_TIME, run_time: dt.datetime = RUN_TIME) -> list[erasure.Layer]:
    """Write every layer that holds customers into ``workspace``: raw, processed, snapshot, customer 360 and sales."""
    by_month = ["year", "month"]
    raw_path, sales_path, snapshot_path, c360_path = (
        os.path.join(workspace, name) for name in ("raw_customers", "store_sales", "customer_snapshot", "customer_360"))
    replace_table(read_table(spark, data_dir, "raw_customers"), raw_path, by_month)
    day = day_of_key("ss_sold_date_sk")
    sales = _sales(spark, data_dir).withColumns({"year": F.year(day), "month": F.month(day)})
    replace_table(sales, sales_path, by_month)
    customers = _curate_inputs(spark, data_dir, as_of, now, workspace)
    c360 = curate.customer_360_from_partials(customers, _kept_partials(_sales(spark, data_dir), _products(spark, data_dir)), now)
    replace_table(c360, c360_path, ["rfm_segment"])
    ingest.sync_customers(spark, _versions(spark, data_dir), snapshot_path, os.path.join(workspace, "cdc_runs"), run_time,
                          processed_at=run_time)
    return [
        erasure.Layer("raw_customers", raw_path, RAW_CUSTOMERS, by_month, "col0"),
        erasure.Layer("processed_customers", os.path.join(workspace, "processed", "customers"), PROCESSED_CUSTOMERS,
                      by_month, "c_customer_sk"),
        erasure.Layer("customer_snapshot", snapshot_path, ingest.SNAPSHOT_SCHEMA, by_month, "customer_id"),
        erasure.Layer("customer_360", c360_path, c360.schema, ["rfm_segment"], "c_customer_sk"),
        erasure.Layer("store_sales", sales_path, sales.schema, by_month, "ss_customer_sk", keep_rows=True)]


def erase_customers(spark: SparkSession, data_dir: str, customers: Sequence[int] = ERASED_CUSTOMERS) -> DataFrame:
    """Store all layers, erase ``customers`` from them, and report what each lost."""
    layers = stored_layers(spark, data_dir, new_workspace(spark, "erasure"))
    return erasure.erase_customers(spark, layers, customers)


# ---- cleansing --------------------------------------------------------------------------

def customers_raw_to_processed(spark: SparkSession, data_dir: str, year: str = CLEANSE_YEAR,
                               month: str = CLEANSE_MONTH, as_of: dt.date = REPORT_DATE,
                               now: dt.datetime = REPORT_TIME) -> DataFrame:
    """Cleanse, gate and write one raw month; return the written month."""
    target = os.path.join(new_workspace(spark, "processed"), "customers")
    cleanse.cleanse_month(spark, table_path(data_dir, "raw_customers"), year, month, target,
                          as_of, now)
    return scan_parquet(spark, target, PROCESSED_CUSTOMERS).select(*cleanse.PROCESSED_COLUMNS)


def cleanse_all_months(spark: SparkSession, data_dir: str, as_of: dt.date = REPORT_DATE,
                       now: dt.datetime = REPORT_TIME) -> DataFrame:
    """Backfill every raw month into the processed layer; return what was written."""
    target = os.path.join(new_workspace(spark, "processed"), "customers")
    cleanse.cleanse_all_months(spark, table_path(data_dir, "raw_customers"), target, as_of, now)
    return scan_parquet(spark, target, PROCESSED_CUSTOMERS).select(*cleanse.PROCESSED_COLUMNS)


def cleanse_quality_gate(spark: SparkSession, data_dir: str, year: str = CLEANSE_YEAR,
                         month: str = CLEANSE_MONTH) -> DataFrame:
    """The gate report of the monthly cleanse for one month, without raising."""
    raw_month = cleanse.read_raw_month(spark, table_path(data_dir, "raw_customers"), year, month)
    report = cleanse.gate_month(raw_month, cleanse.transform_customers(raw_month))
    row = (str(year), str(month), report.rows_in, report.rows_out, report.retention,
           report.retention_passed, report.non_empty_passed)
    return spark.createDataFrame(
        [row], "year string, month string, rows_in bigint, rows_out bigint, retention double, "
               "retention_passed boolean, non_empty_passed boolean")


def raw_customers_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-month volume, repeats and defects of the raw customers."""
    return reports.raw_customers_profile(read_table(spark, data_dir, "raw_customers"))


# ---- change capture ---------------------------------------------------------------------

def _versions(spark, data_dir):
    return read_table(spark, data_dir, "customer_versions")


def _run_log(spark, data_dir):
    return read_table(spark, data_dir, "cdc_runs")


def cdc_watermark_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each ingest job's last successful watermark and latest run state."""
    return ingest.watermark_report(_run_log(spark, data_dir))


def cdc_run_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly runs, failures and rows moved per ingest job."""
    return ingest.run_summary(_run_log(spark, data_dir))


def cdc_incremental_extract(spark: SparkSession, data_dir: str,
                            watermark: dt.datetime = EXTRACT_WATERMARK,
                            extract_time: dt.datetime = RUN_TIME) -> DataFrame:
    """Source rows changed after ``watermark`` as visible at ``extract_time``."""
    return incremental.extract_changes(_versions(spark, data_dir), watermark, extract_time).select(
        "change_id", *ingest.SOURCE_CUSTOMER_COLUMNS)


def cdc_latest_per_key(spark: SparkSession, data_dir: str,
                       watermark: dt.datetime = EXTRACT_WATERMARK,
                       extract_time: dt.datetime = RUN_TIME) -> DataFrame:
    """The newest version per customer of an extract."""
    batch = cdc_incremental_extract(spark, data_dir, watermark, extract_time)
    return incremental.latest_per_key(batch, [ingest.KEY], ingest.VERSION_ORDER).select(
        *ingest.VERSION_COLUMNS)


def customers_snapshot_as_of(spark: SparkSession, data_dir: str, at: dt.datetime = RUN_TIME) -> DataFrame:
    """The source customer table as it stood at ``at``."""
    return incremental.snapshot_as_of(
        _versions(spark, data_dir).select(*ingest.VERSION_COLUMNS, "committed_at"), at,
        [ingest.KEY], ingest.VERSION_ORDER).select(*ingest.VERSION_COLUMNS)


def cdc_upsert_by_key(spark: SparkSession, data_dir: str, stored_at: dt.datetime = EXTRACT_WATERMARK,
                      changes_at: dt.datetime = RUN_TIME) -> DataFrame:
    """The snapshot at ``stored_at`` with the reduced changes up to ``changes_at`` upserted."""
    stored = customers_snapshot_as_of(spark, data_dir, stored_at)
    delta = cdc_latest_per_key(spark, data_dir, stored_at, changes_at)
    return ingest.upsert_versions(stored, delta)


def cdc_touched_partitions(spark: SparkSession, data_dir: str, run_time: dt.datetime = RUN_TIME) -> DataFrame:
    """Partitions an ingest run at ``run_time`` rewrites or empties, from the logged state."""
    versions = _versions(spark, data_dir)
    watermark = runlog.last_watermark(_run_log(spark, data_dir), ingest.JOB_NAME, before=run_time)
    stored = incremental.snapshot_as_of(
        versions.where(F.col("updated_at").isNotNull()).select(*ingest.VERSION_COLUMNS, "committed_at"),
        watermark, [ingest.KEY], ingest.VERSION_ORDER)
    delta = ingest.reduce_changes(versions, watermark, run_time)
    return ingest.touched_partitions(stored, delta, REPORT_TIME)


def cdc_initial_load(spark: SparkSession, data_dir: str, run_time: dt.datetime = RUN_TIME) -> DataFrame:
    """First ingest run into an absent target; return the snapshot it wrote."""
    ws = new_workspace(spark, "cdc_initial_load")
    target, log = os.path.join(ws, "snapshot"), os.path.join(ws, "cdc_runs")
    ingest.sync_customers(spark, _versions(spark, data_dir), target, log, run_time,
                          processed_at=run_time)
    return ingest.snapshot_rows(spark, target)


def cdc_replay_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the logged schedule of successful runs; return the final snapshot."""
    log_path = os.path.join(new_workspace(spark, "cdc_replay"), "cdc_runs")
    return ingest.replay_schedule(spark, _versions(spark, data_dir), _run_log(spark, data_dir),
                                  log_path)


def cdc_missed_late_commits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Source versions the logged runs never extracted."""
    return ingest.missed_late_commits(_versions(spark, data_dir), _run_log(spark, data_dir))


def cdc_snapshot_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keys where the replayed snapshot differs from the true table at the last watermark."""
    return ingest.snapshot_drift(_versions(spark, data_dir), _run_log(spark, data_dir))


def sales_incremental_extract(spark: SparkSession, data_dir: str,
                              watermark: dt.datetime = EXTRACT_WATERMARK,
                              load_time: dt.datetime = RUN_TIME) -> DataFrame:
    """Sales lines that landed after ``watermark`` and by ``load_time``."""
    sales = _sales(spark, data_dir)
    landed = incremental.changed_since(sales, "ss_loaded_at", watermark)
    return incremental.visible_at(landed, "ss_loaded_at", load_time).select(*curate.SALES_COLUMNS)


def sales_layer_load(spark: SparkSession, data_dir: str, load_times: Sequence[dt.datetime] = LOAD_TIMES) -> DataFrame:
    """Load sales lines into the layer stored by month of sale, at each of ``load_times``; return what each month holds."""
    path = new_workspace(spark, "sales_layer")
    for at in sorted(set(load_times)):
        sales_layer.load_sales(spark, _sales(spark, data_dir), path, at)
    return sales_layer.stored_months(sales_layer.read_layer(spark, path))


# ---- streaming --------------------------------------------------------------------------

def _stream_sizes(df: DataFrame) -> tuple[int, int]:
    """Bucket count of a stream's published tables and its state partitions, from its source rows."""
    rows = df.count()
    return max(4, min(1024, -(-rows // 2_000_000))), max(4, min(2000, -(-rows // 500_000)))


def _run_stream(start) -> None:
    query = start()
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def cdc_stream_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """The customer snapshot kept by streaming the change log; returned as last published."""
    from lakemetrics.streaming import jobs

    ws = new_workspace(spark, "cdc_stream")
    out = os.path.join(ws, "snapshot")
    buckets, states = _stream_sizes(_versions(spark, data_dir))
    _run_stream(lambda: jobs.stream_customer_snapshot(
        spark, stream_source_path(data_dir, "customer_versions"), out,
        os.path.join(ws, "checkpoint"), num_buckets=buckets, state_partitions=states))
    return jobs.read_snapshot(spark, out).select(*ingest.VERSION_COLUMNS)


def sales_stream_customer_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customer stats kept by streaming the sales fact; returned as last published."""
    from lakemetrics.streaming import jobs

    ws = new_workspace(spark, "sales_stream_stats")
    out = os.path.join(ws, "customer_stats")
    buckets, states = _stream_sizes(_sales(spark, data_dir))
    _run_stream(lambda: jobs.stream_customer_stats(
        spark, stream_source_path(data_dir, "store_sales"), _products(spark, data_dir), out,
        os.path.join(ws, "checkpoint"), num_buckets=buckets, state_partitions=states))
    return jobs.read_customer_stats(spark, out).select(*curate.STATS_COLUMNS)


def sales_stream_product_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """The product mart kept by streaming the sales fact; returned as last published."""
    from lakemetrics.streaming import jobs

    ws = new_workspace(spark, "sales_stream_products")
    out = os.path.join(ws, "product_metrics")
    buckets, states = _stream_sizes(_sales(spark, data_dir))
    _run_stream(lambda: jobs.stream_product_metrics(
        spark, stream_source_path(data_dir, "store_sales"), _products(spark, data_dir), out,
        os.path.join(ws, "checkpoint"), num_buckets=buckets, state_partitions=states))
    return curate.read_product_mart(spark, os.path.join(out, "mart"))


def daily_sales_close_stream(spark: SparkSession, data_dir: str, grace: dt.timedelta = CLOSE_GRACE) -> DataFrame:
    """Daily sales figures published by a stream as each day closes, ``grace`` after its end."""
    from lakemetrics.streaming import jobs

    ws = new_workspace(spark, "daily_sales")
    out = os.path.join(ws, "sales")
    _run_stream(lambda: jobs.stream_daily_sales(
        spark, stream_source_path(data_dir, "store_sales"), out, os.path.join(ws, "checkpoint"), grace=grace))
    return jobs.read_daily_sales(spark, out)


def rfm_kmeans_segments(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """Learned customer segments from k-means on scaled recency, frequency and spend."""
    from lakemetrics.plans import segmentation

    return segmentation.kmeans_segments(_kept_stats(spark, data_dir), k=k)


# ---- data-quality monitors --------------------------------------------------------------

def late_landing_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per sale month, sales lines that landed late and the longest landing delay."""
    return reports.late_landing_sales(_sales(spark, data_dir))


def duplicate_sales_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per sale month, sales lines delivered more than once."""
    return reports.duplicate_sales_lines(_sales(spark, data_dir))


def cdc_commit_delay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per month of change time, late and same-timestamp versions of the customer change log."""
    return reports.cdc_commit_delay(_versions(spark, data_dir))


def category_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Product category texts that differ only by case or surrounding spaces."""
    return reports.category_variants(_products(spark, data_dir), _sales(spark, data_dir))


def product_price_issues(spark: SparkSession, data_dir: str) -> DataFrame:
    """Products with a missing cost, a zero price or a cost above price, with their sales."""
    return reports.product_price_issues(_products(spark, data_dir), _sales(spark, data_dir))


def processed_customers_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customers whose profile fields changed between consecutive raw months, and which fields."""
    return reports.processed_customers_changes(processed_customers(spark, data_dir))
