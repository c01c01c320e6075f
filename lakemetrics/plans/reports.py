"""Reports built on the curated data: segment views, data-quality audits,
orphan keys, category roll-ups and approximate dashboards.

Each function takes DataFrames and returns a DataFrame; none collects rows
to the driver except the few hundred cut-off values of a quantile sketch.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakemetrics.functions.columns import day_of_key, margin_pct
from lakemetrics.operators.approximate import approx_cdf, approx_distinct, quantile_cutoffs
from lakemetrics.operators.joins import anti_join, broadcast_if_small
from lakemetrics.plans import curate
from lakemetrics.plans.cleanse import transform_customers
from lakemetrics.sources.workspace import keep

KEY = curate.CUSTOMER_KEY


def date_key(day: dt.date) -> int:
    """Julian day number used by the sales fact's date keys (1970-01-01 is 2440588)."""
    return (day - dt.date(1970, 1, 1)).days + 2440588


def rfm_segment_summary(scored: DataFrame) -> DataFrame:
    """Size, spend and score range of each RFM segment."""
    return scored.groupBy("rfm_segment").agg(
        F.count(F.lit(1)).alias("customers"),
        F.sum("total_spend").alias("total_spend"),
        F.avg("rfm_score").cast("double").alias("avg_rfm_score"),
        F.min("rfm_score").alias("min_rfm_score"),
        F.max("rfm_score").alias("max_rfm_score"),
    )


def scores_up_to(enriched: DataFrame, last_date_key: int) -> DataFrame:
    """RFM scores computed only from lines sold on or before ``last_date_key``."""
    stats = curate.customer_stats(enriched.where(F.col("ss_sold_date_sk") <= F.lit(last_date_key)))
    return curate.rfm_scores(curate.score_customers(stats))


def rfm_segment_transitions(sales: DataFrame, before_key: int, after_key: int) -> DataFrame:
    """How customer groups moved between segments from one cut-off date to a later one.

    One aggregation of the sales gives the scored measures at both dates. A
    group with no lines by the first date has a NULL ``segment_before``.
    """
    measures = []
    for name, last in [("before", before_key), ("after", after_key)]:
        by_then = F.col("ss_sold_date_sk") <= F.lit(last)
        measures.append(F.struct(
            F.count(F.when(by_then, F.col("ss_ticket_number"))).alias("total_orders"),
            F.sum(F.when(by_then, F.col("ss_net_paid"))).alias("total_spend"),
            F.max(F.when(by_then, F.col("ss_sold_date_sk"))).alias("last_purchase_date_sk")).alias(name))
    stats = keep(sales.groupBy(KEY).agg(*measures), "stats_at_cutoffs")

    def segments(name):
        bought = stats.where(F.col(f"{name}.last_purchase_date_sk").isNotNull())
        return curate.score_customers(bought.select(KEY, f"{name}.*")).select(
            F.col(KEY).alias(f"{name}_key"), F.col("rfm_segment").alias(f"segment_{name}"))

    before, after = segments("before"), segments("after")
    moved = after.join(before, after["after_key"].eqNullSafe(before["before_key"]), "left")
    return moved.groupBy("segment_before", "segment_after").agg(
        F.count(F.lit(1)).alias("customers"))


def segment_category_mix(spend: DataFrame, scored: DataFrame) -> DataFrame:
    """Spend of each RFM segment in each category; the NULL group keeps its own segment."""
    seg = scored.select(F.col(KEY).alias("_k"), "rfm_segment")
    joined = spend.join(seg, spend[KEY].eqNullSafe(seg["_k"]), "inner")
    return joined.groupBy("rfm_segment", "i_category").agg(
        F.count(F.lit(1)).alias("customers"),
        F.sum("category_spend").alias("spend"))


def top_customers_by_spend(scored: DataFrame, k: int = 100) -> DataFrame:
    """Customer groups ranked ``k`` or better by spend; ties at the cut are all kept."""
    return (scored.where(F.col("revenue_rank") <= F.lit(k))
            .select(KEY, "total_spend", "total_orders", "revenue_rank", "rfm_segment"))


def non_buying_customers(current: DataFrame, sales: DataFrame) -> DataFrame:
    """Current customers that no sales line names."""
    return (anti_join(current, sales, "c_customer_sk", KEY)
            .select("c_customer_sk", "c_customer_id", "c_full_name", "c_email_address",
                    "has_missing_email", "year", "month"))


def unknown_customer_sales(sales: DataFrame, raw_customers: DataFrame) -> DataFrame:
    """Sales per customer key that no raw customer row carries in any month.

    Lines are aggregated per key first, so only one row per key meets the
    anti-join.
    """
    per_key = (sales.where(F.col(KEY).isNotNull()).groupBy(KEY).agg(
        F.count(F.lit(1)).alias("lines"),
        F.sum("ss_net_paid").alias("total_spend"),
        F.min("ss_sold_date_sk").alias("first_sold_date_sk"),
        F.max("ss_sold_date_sk").alias("last_sold_date_sk")))
    return anti_join(per_key, raw_customers, KEY, "col0")


def unknown_item_sales(sales: DataFrame, products: DataFrame) -> DataFrame:
    """Sales per item key that is NULL or absent from the product dimension."""
    per_item = sales.groupBy(curate.ITEM_KEY).agg(
        F.count(F.lit(1)).alias("lines"),
        F.sum("ss_quantity").alias("total_units_sold"),
        F.sum("ss_net_paid").alias("total_revenue"),
        F.min("ss_sold_date_sk").alias("first_sold_date_sk"),
        F.max("ss_sold_date_sk").alias("last_sold_date_sk"))
    known = broadcast_if_small(products.select("i_item_sk"))
    return per_item.join(known, per_item[curate.ITEM_KEY] == known["i_item_sk"], "left_anti")


def unsold_products(products: DataFrame, sales: DataFrame) -> DataFrame:
    """Products that no sales line names."""
    return (anti_join(products, sales, "i_item_sk", curate.ITEM_KEY)
            .select("i_item_sk", "i_product_name", "i_category", "i_current_price", "is_active"))


def category_performance(enriched: DataFrame) -> DataFrame:
    """Revenue, profit, margin and reach of every category over all lines.

    Lines are first summed per category, item and customer, so the distinct
    counts see each combination once instead of every line.
    """
    combined = enriched.groupBy("i_category", curate.ITEM_KEY, KEY).agg(
        F.count(F.lit(1)).alias("lines"),
        F.sum("ss_quantity").alias("units"),
        F.sum("ss_net_paid").alias("revenue"),
        F.sum("ss_gross_profit").alias("profit"))
    agg = combined.groupBy("i_category").agg(
        F.count_distinct(curate.ITEM_KEY).alias("products_sold"),
        F.sum("lines").alias("lines"),
        F.sum("units").alias("total_units_sold"),
        F.sum("revenue").cast("decimal(22,2)").alias("total_revenue"),
        F.sum("profit").cast("decimal(34,2)").alias("total_profit"),
        F.count_distinct(KEY).alias("unique_customers"))
    return agg.withColumn("profit_margin_pct", margin_pct("total_profit", "total_revenue"))


def top_products_per_category(metrics: DataFrame, n: int = 10) -> DataFrame:
    """The products ranked ``n`` or better within their category, ties included."""
    return (metrics.where(F.col("category_rank") <= F.lit(n))
            .select("i_category", "ss_item_sk", "i_product_name", "total_revenue",
                    "total_units_sold", "profit_margin_pct", "category_rank"))


def raw_customers_profile(raw: DataFrame) -> DataFrame:
    """Per-month volume, repeats and defects of the raw customer table.

    Defects are counted with the cleansing job's own derivations, so the
    profile says exactly what that job will flag or turn into NULLs.
    """
    cleansed = transform_customers(raw)
    measures = cleansed.groupBy("year", "month").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct("c_customer_sk").alias("customers"),
        F.count_if(F.col("has_missing_email")).alias("missing_email"),
        F.count_if(F.col("c_full_name").isNull()).alias("null_full_name"),
        F.count_if(F.col("c_birth_date").isNull()).alias("null_birth_date"),
        F.count_if(F.col("c_birth_country").isNull()).alias("null_country"))
    distinct_rows = raw.distinct().groupBy("year", "month").agg(
        F.count(F.lit(1)).alias("_distinct_rows"))
    return (measures.join(distinct_rows, ["year", "month"])
            .withColumn("repeated_rows", F.col("rows") - F.col("_distinct_rows"))
            .select("year", "month", "rows", "customers", "repeated_rows", "missing_email",
                    "null_full_name", "null_birth_date", "null_country"))


def approx_unique_customers_per_product(sales: DataFrame, lg_config_k: int = 12) -> DataFrame:
    """Exact line counts and sketched distinct buyers per item.

    The sketch aggregates map-side like any partial aggregate, so a hot item
    costs one small sketch per task rather than a set of its buyers.
    """
    return sales.groupBy(curate.ITEM_KEY).agg(
        F.count(F.lit(1)).alias("lines"),
        approx_distinct(KEY, lg_config_k).alias("approx_unique_customers"))


def approx_spend_quintile_cutoffs(stats: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Sketched quintile cut-offs of lifetime spend, with the exact count at or below each.

    The four cut-offs come from one sketch pass; their exact counts from one
    more aggregation with four conditional counts.
    """
    values = stats.where(F.col("total_spend").isNotNull()).select("total_spend")
    cuts = quantile_cutoffs(values, "total_spend", [0.2, 0.4, 0.6, 0.8], accuracy)
    spark = stats.sparkSession
    if not cuts:
        return spark.createDataFrame([], "quintile int, cutoff_spend decimal(22,2), values_at_or_below bigint")
    counts = values.agg(*[F.count_if(F.col("total_spend") <= F.lit(c)).alias(f"q{i}")
                          for i, c in enumerate(cuts, start=1)])
    return counts.select(F.explode(F.array(*[
        F.struct(F.lit(i).alias("quintile"), F.lit(c).cast("decimal(22,2)").alias("cutoff_spend"),
                 F.col(f"q{i}").alias("values_at_or_below"))
        for i, c in enumerate(cuts, start=1)])).alias("q")).select("q.*")


def approx_revenue_percentile(stats: DataFrame, grid: int = 1000) -> DataFrame:
    """Sketched spend percentile per customer group, 0.0 for the top spender.

    The percentile is the share of the other groups with greater spend:
    ``(non-NULL groups - estimated groups at or below) / (groups - 1)``. A
    NULL spend ranks after every value, as in the exact ranking.
    """
    counts = stats.agg(F.count(F.lit(1)).alias("n"), F.count("total_spend").alias("nn")).first()
    n, nn = counts["n"], counts["nn"]
    with_cdf = approx_cdf(stats, "total_spend", "_cdf", grid=grid)
    if n <= 1:
        pct = F.lit(0.0)
    else:
        above = F.when(F.col("total_spend").isNull(), F.lit(float(nn))).otherwise(
            F.lit(float(nn)) * (F.lit(1.0) - F.col("_cdf")))
        pct = F.least(F.lit(1.0), F.greatest(F.lit(0.0), above / F.lit(float(n - 1))))
    return with_cdf.select(KEY, "total_spend", pct.cast("double").alias("approx_percentile"))


def late_landing_sales(sales: DataFrame, late_after_days: int = 2) -> DataFrame:
    """Per sale month: lines, lines that landed more than ``late_after_days`` after the sale,
    and the longest landing delay in days (UTC landing date minus sale date).

    Late lines are what incremental loads and the sales streams must absorb
    without dropping; the longest delay bounds how far back a reload must go.
    """
    from lakemetrics.functions.columns import utc_wall_clock

    sold = day_of_key("ss_sold_date_sk")
    delay = F.datediff(F.to_date(utc_wall_clock("ss_loaded_at")), sold)
    return (sales.select(F.year(sold).alias("sale_year"), F.month(sold).alias("sale_month"),
                         delay.alias("_delay"))
            .groupBy("sale_year", "sale_month").agg(
                F.count(F.lit(1)).alias("lines"),
                F.count_if(F.col("_delay") > F.lit(late_after_days)).alias("late_lines"),
                F.max("_delay").alias("max_delay_days")))


def duplicate_sales_lines(sales: DataFrame) -> DataFrame:
    """Per sale month: lines, distinct lines and the extra copies of repeated lines.

    The marts count every delivered line, so repeats inflate them; this
    report sizes the effect. Identical lines are grouped with one hash
    aggregate that combines copies map-side.
    """
    sold = day_of_key("ss_sold_date_sk")
    copies = sales.groupBy(*sales.columns).agg(F.count(F.lit(1)).alias("_copies"))
    with_month = copies.withColumn("sale_year", F.year(sold)).withColumn("sale_month", F.month(sold))
    return (with_month.groupBy("sale_year", "sale_month").agg(
        F.sum("_copies").alias("lines"),
        F.count(F.lit(1)).alias("distinct_lines"))
        .withColumn("repeated_lines", F.col("lines") - F.col("distinct_lines")))


def cdc_commit_delay(versions: DataFrame, late_after: dt.timedelta = dt.timedelta(hours=1)) -> DataFrame:
    """Per UTC month of ``updated_at``: versions, late commits, the longest commit delay,
    and versions sharing their ``updated_at`` with another version of the same customer.

    Late and same-timestamp versions are the ones a strict watermark can miss;
    the longest delay is the ``lookback`` that would have caught them all.
    """
    from lakemetrics.functions.columns import utc_wall_clock

    stamped = versions.where(F.col("updated_at").isNotNull())
    delay_us = F.unix_micros("committed_at") - F.unix_micros("updated_at")
    late_us = int(late_after.total_seconds() * 1_000_000)
    per_time = stamped.groupBy("customer_id", "updated_at").agg(
        F.count(F.lit(1)).alias("_n"),
        F.count_if(delay_us > F.lit(late_us)).alias("_late"),
        F.max(delay_us).alias("_max_delay_us"))
    wall = utc_wall_clock("updated_at")
    return (per_time.groupBy(F.year(wall).alias("year"), F.month(wall).alias("month")).agg(
        F.sum("_n").alias("versions"),
        F.sum("_late").alias("late_versions"),
        F.floor(F.max("_max_delay_us") / F.lit(1_000_000)).cast("long").alias("max_delay_seconds"),
        F.coalesce(F.sum(F.when(F.col("_n") > 1, F.col("_n"))), F.lit(0)).cast("long")
        .alias("same_time_versions")))


def category_variants(products: DataFrame, sales: DataFrame) -> DataFrame:
    """Category texts that collide once case and surrounding spaces are ignored.

    The marts compare categories as exact text, so ``'Books'``, ``'books'`` and
    ``'Books '`` are ranked and reported apart. One row per exact text whose
    normalised form (trimmed, lower-cased) is shared with another text: how
    many products carry it and how many sales lines name those products.
    """
    norm = F.lower(F.trim(F.col("i_category")))
    texts = (products.where(F.col("i_category").isNotNull())
             .groupBy("i_category").agg(F.count(F.lit(1)).alias("products"))
             .withColumn("normalized_category", norm))
    shared = (texts.groupBy("normalized_category").agg(F.count(F.lit(1)).alias("_texts"))
              .where(F.col("_texts") > 1).drop("_texts"))
    lines = (sales.groupBy(curate.ITEM_KEY).agg(F.count(F.lit(1)).alias("_lines"))
             .join(broadcast_if_small(products.select("i_item_sk", "i_category")),
                   F.col(curate.ITEM_KEY) == F.col("i_item_sk"))
             .groupBy("i_category").agg(F.sum("_lines").alias("sales_lines")))
    return (texts.join(shared, "normalized_category")
            .join(lines, "i_category", "left")
            .select("normalized_category", "i_category", "products",
                    F.coalesce(F.col("sales_lines"), F.lit(0)).cast("long").alias("sales_lines")))


def product_price_issues(products: DataFrame, sales: DataFrame) -> DataFrame:
    """Products whose prices make profit or margin meaningless, with the sales they carry.

    One row per product and issue: ``missing_cost`` (NULL wholesale cost, so
    gross profit is NULL), ``zero_price`` (a current price of 0.00) and
    ``cost_above_price`` (every sale at list price loses money). Sales are
    aggregated per item first and joined to the few flagged products.
    """
    issues = products.select(
        "i_item_sk", "i_product_name", "i_category", "i_current_price", "i_wholesale_cost",
        F.explode(F.array_compact(F.array(
            F.when(F.col("i_wholesale_cost").isNull(), F.lit("missing_cost")),
            F.when(F.col("i_current_price") == 0, F.lit("zero_price")),
            F.when(F.col("i_wholesale_cost") > F.col("i_current_price"), F.lit("cost_above_price")),
        ))).alias("issue"))
    per_item = sales.groupBy(curate.ITEM_KEY).agg(
        F.count(F.lit(1)).alias("sales_lines"), F.sum("ss_net_paid").alias("revenue"))
    joined = issues.join(per_item, issues["i_item_sk"] == per_item[curate.ITEM_KEY], "left")
    return joined.select(
        "i_item_sk", "i_product_name", "i_category", "i_current_price", "i_wholesale_cost", "issue",
        F.coalesce(F.col("sales_lines"), F.lit(0)).cast("long").alias("sales_lines"),
        F.col("revenue").cast("decimal(22,2)").alias("revenue"))


# Profile fields compared between a customer's consecutive months.
PROFILE_FIELDS = [
    "c_customer_id", "c_current_cdemo_sk", "c_current_hdemo_sk", "c_current_addr_sk",
    "c_first_shipto_date_sk", "c_first_sales_date_sk", "c_salutation", "c_first_name",
    "c_last_name", "c_preferred_cust_flag", "c_birth_day", "c_birth_month", "c_birth_year",
    "c_birth_country", "c_email_address", "c_last_review_date_sk",
]


def processed_customers_changes(processed: DataFrame) -> DataFrame:
    """Profile fields that changed between each customer's consecutive months.

    For every month of a customer after its first, the set of values of each
    field in that month (NULLs ignored, repeats collapsed) is compared with
    the set in the customer's previous month. One row per customer and month
    with at least one changed field, listing the changed fields in name
    order. A customer holds a few months, so the per-customer window is small.
    """
    from pyspark.sql import Window

    period = F.col("year").cast("int") * 100 + F.col("month").cast("int")
    per_month = processed.groupBy("c_customer_sk", "year", "month").agg(
        *[F.array_sort(F.collect_set(c)).alias(c) for c in PROFILE_FIELDS]).withColumn("_p", period)
    w = Window.partitionBy("c_customer_sk").orderBy("_p")
    with_prev = per_month.select(
        "c_customer_sk", "year", "month",
        F.lag("year").over(w).alias("prev_year"), F.lag("month").over(w).alias("prev_month"),
        *[F.col(c).alias(f"_now_{c}") for c in PROFILE_FIELDS],
        *[F.lag(c).over(w).alias(f"_prev_{c}") for c in PROFILE_FIELDS])
    changed = F.array_compact(F.array(*[
        F.when(~F.col(f"_now_{c}").eqNullSafe(F.col(f"_prev_{c}")), F.lit(c))
        for c in sorted(PROFILE_FIELDS)]))
    return (with_prev.where(F.col("prev_year").isNotNull())
            .select("c_customer_sk", "year", "month", "prev_year", "prev_month",
                    changed.alias("changed_fields"))
            .where(F.size("changed_fields") > 0)
            .withColumn("n_changed", F.size("changed_fields")))
