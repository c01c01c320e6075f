"""The curate job: customer 360 and product metrics marts.

Data flow::

    store_sales --(broadcast left join products)--> enriched sales
    enriched --(group by customer)--> customer stats --(three orderings)--> RFM scores, revenue rank
    enriched --(group by customer, category)--> category spend --> preferred category
    processed customers + scored stats + preferred category --> customer_360
    store_sales --(group by item)--> + product attributes --> product_metrics

Behaviours kept on purpose: sales with a NULL customer form one group that
is scored and ranked like any other (and then has no profile to join to);
recency is ranked newest-first so the most recent buyers get ``r_score`` 1
unless ``recency="newest_high"``; tied top categories all survive and repeat
the customer in the 360 unless ``ties="first"``; unsold products are absent
from the product mart.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lakemetrics.functions.columns import (
    audit_timestamp, gross_profit, margin_pct, score_sum, segment_label,
)
from lakemetrics.operators.joins import DEFAULT_BROADCAST_ROWS, broadcast_if_small
from lakemetrics.operators.ranking import (
    POS, asc, ntile_of_position, ordered_positions, percent_rank_of, rank_in_group, tie_start_column,
    top_per_group,
)
from lakemetrics.schemas import require_columns
from lakemetrics.sources.sinks import replace_table
from lakemetrics.sources.tables import scan_parquet
from lakemetrics.sources.workspace import checkpoint_root

CUSTOMER_KEY = "ss_customer_sk"
ITEM_KEY = "ss_item_sk"
SALES_COLUMNS = [
    "ss_ticket_number", "ss_item_sk", "ss_customer_sk", "ss_sold_date_sk", "ss_quantity",
    "ss_sales_price", "ss_discount_pct", "ss_net_paid", "is_profitable",
    "has_missing_customer", "ss_loaded_at",
]
PRODUCT_ATTRIBUTES = ["i_category", "i_product_name", "i_current_price", "i_wholesale_cost"]
STATS_COLUMNS = [
    "ss_customer_sk", "total_orders", "total_spend", "avg_order_value", "total_items_bought",
    "total_gross_profit", "unique_categories", "last_purchase_date_sk", "first_purchase_date_sk",
    "unprofitable_orders", "anonymous_orders",
]
RFM_COLUMNS = [
    "ss_customer_sk", "total_orders", "total_spend", "last_purchase_date_sk",
    "r_score", "f_score", "m_score", "rfm_score", "rfm_segment",
]
PROFILE_COLUMNS = [
    "c_customer_sk", "c_customer_id", "c_full_name", "c_email_address", "c_birth_country",
    "c_age", "c_birth_date", "c_preferred_cust_flag",
]
CUSTOMER_360_COLUMNS = PROFILE_COLUMNS + [
    "total_orders", "total_spend", "avg_order_value", "total_items_bought",
    "total_gross_profit", "unique_categories", "unprofitable_orders",
    "r_score", "f_score", "m_score", "rfm_score", "rfm_segment",
    "revenue_rank", "revenue_percentile", "preferred_category", "preferred_category_spend",
    "curated_at",
]
PRODUCT_METRICS_SCHEMA = T.StructType([
    T.StructField("ss_item_sk", T.LongType()),
    T.StructField("i_product_name", T.StringType()),
    T.StructField("i_category", T.StringType()),
    T.StructField("i_current_price", T.DecimalType(12, 2)),
    T.StructField("i_wholesale_cost", T.DecimalType(12, 2)),
    T.StructField("total_sales", T.LongType()),
    T.StructField("total_units_sold", T.LongType()),
    T.StructField("total_revenue", T.DecimalType(22, 2)),
    T.StructField("total_profit", T.DecimalType(34, 2)),
    T.StructField("avg_selling_price", T.DecimalType(16, 6)),
    T.StructField("avg_discount_pct", T.DecimalType(9, 6)),
    T.StructField("unique_customers", T.LongType()),
    T.StructField("profit_margin_pct", T.DecimalType(38, 2)),
    T.StructField("curated_at", T.TimestampType()),
    T.StructField("category_rank", T.IntegerType()),
    T.StructField("is_top_10_in_category", T.BooleanType()),
])
PRODUCT_METRICS_COLUMNS = PRODUCT_METRICS_SCHEMA.names
# The product mart's folders are named by a copy of the category. The exact
# text stays in the files, since a folder name cannot tell '' from NULL.
CATEGORY_PARTITION = "category_partition"


def product_dimension(products: DataFrame) -> DataFrame:
    """The product columns the marts use, keyed by ``i_item_sk``."""
    require_columns(products, ["i_item_sk"] + PRODUCT_ATTRIBUTES, "products")
    return products.select("i_item_sk", *PRODUCT_ATTRIBUTES)


def enrich_sales(sales: DataFrame, products: DataFrame,
                 max_broadcast_rows: int = DEFAULT_BROADCAST_ROWS) -> DataFrame:
    """Every sales line with its product's attributes and ``ss_gross_profit``.

    A left join keeps lines whose item is NULL or unknown, with NULL
    attributes. The product side is broadcast after a row-count check, so the
    fact is never shuffled for this join.
    """
    require_columns(sales, SALES_COLUMNS, "sales")
    dim = broadcast_if_small(product_dimension(products), max_broadcast_rows)
    joined = sales.select(*SALES_COLUMNS).join(dim, F.col(ITEM_KEY) == dim["i_item_sk"], "left")
    return joined.select(
        *SALES_COLUMNS, *PRODUCT_ATTRIBUTES,
        gross_profit("ss_net_paid", "ss_quantity", "i_wholesale_cost").alias("ss_gross_profit"))


def customer_category_partials(enriched: DataFrame, *also: str) -> DataFrame:
    """Mergeable partial measures per (customer group, category), and per value of the columns ``also`` given.

    Both the lifetime stats and the category spend roll up from this one
    aggregate, far smaller than the fact (one row per customer and category
    bought). A job that needs both stores it, so it reads the fact once.
    """
    return enriched.groupBy(CUSTOMER_KEY, "i_category", *also).agg(
        F.count("ss_ticket_number").alias("n_tickets"),
        F.sum("ss_net_paid").alias("sum_paid"),
        F.count("ss_net_paid").alias("n_paid"),
        F.sum("ss_quantity").alias("sum_quantity"),
        F.sum("ss_gross_profit").alias("sum_profit"),
        F.max("ss_sold_date_sk").alias("last_date"),
        F.min("ss_sold_date_sk").alias("first_date"),
        F.count_if(F.col("is_profitable") == F.lit(False)).alias("n_unprofitable"),
        F.count_if(F.col("has_missing_customer") == F.lit(True)).alias("n_anonymous"),
    )


def merged_category_partials(partials: DataFrame) -> DataFrame:
    """The (customer, category) partials of all lines, from those of parts of them.

    They are dealt out by customer, so that rolling them up to customers moves no row again.
    """
    sums = ["n_tickets", "sum_paid", "n_paid", "sum_quantity", "sum_profit", "n_unprofitable", "n_anonymous"]
    return partials.repartition(CUSTOMER_KEY).groupBy(CUSTOMER_KEY, "i_category").agg(
        *[F.sum(c).alias(c) for c in sums], F.max("last_date").alias("last_date"), F.min("first_date").alias("first_date"))


def item_customer_partials(sales: DataFrame, for_customers: bool = False) -> DataFrame:
    """Mergeable partial measures per (item, customer): the ones the product mart needs.

    With ``for_customers`` they also carry what the customer 360 needs, so
    that both marts can be built from one read of the fact.
    """
    both = F.col("ss_net_paid").isNotNull() & F.col("ss_quantity").isNotNull()
    customer_measures = [
        F.count("ss_net_paid").alias("n_paid"),
        F.max("ss_sold_date_sk").alias("last_date"),
        F.min("ss_sold_date_sk").alias("first_date"),
        F.count_if(F.col("is_profitable") == F.lit(False)).alias("n_unprofitable"),
        F.count_if(F.col("has_missing_customer") == F.lit(True)).alias("n_anonymous"),
    ]
    return sales.groupBy(ITEM_KEY, CUSTOMER_KEY).agg(
        F.count("ss_ticket_number").alias("n_tickets"),
        F.sum("ss_quantity").alias("sum_quantity"),
        F.sum("ss_net_paid").alias("sum_paid"),
        F.sum(F.when(both, F.col("ss_net_paid"))).alias("sum_paid_priced"),
        F.sum(F.when(both, F.col("ss_quantity"))).alias("sum_units_priced"),
        F.sum("ss_sales_price").alias("sum_price"),
        F.count("ss_sales_price").alias("n_price"),
        F.sum("ss_discount_pct").alias("sum_discount"),
        F.count("ss_discount_pct").alias("n_discount"),
        *(customer_measures if for_customers else []),
    )


def category_partials_from_items(partials: DataFrame, products: DataFrame) -> DataFrame:
    """The (customer, category) partials from (item, customer) partials kept ``for_customers``.

    Profit over the lines that have both a payment and a quantity is their
    payments minus the item's cost times their units, which equals the sum of
    the lines' ``ss_gross_profit``.
    """
    dim = broadcast_if_small(products.select("i_item_sk", "i_category", "i_wholesale_cost"))
    profit = F.col("sum_paid_priced") - F.col("i_wholesale_cost") * F.col("sum_units_priced")
    return (partials.join(dim, F.col(ITEM_KEY) == dim["i_item_sk"], "left")
            .groupBy(CUSTOMER_KEY, "i_category").agg(
                *[F.sum(c).alias(c) for c in ["n_tickets", "sum_paid", "n_paid", "sum_quantity"]],
                F.sum(profit).alias("sum_profit"),
                F.max("last_date").alias("last_date"),
                F.min("first_date").alias("first_date"),
                *[F.sum(c).alias(c) for c in ["n_unprofitable", "n_anonymous"]]))


def stats_from_partials(partials: DataFrame) -> DataFrame:
    """Lifetime measures per customer group from (customer, category) partials.

    Sums are cast back to the types a direct aggregate gives before the mean
    is taken, so the mean is rounded exactly as ``avg`` rounds it; distinct
    categories are the group's non-NULL category keys.
    """
    agg = partials.groupBy(CUSTOMER_KEY).agg(
        F.sum("n_tickets").alias("total_orders"),
        F.sum("sum_paid").cast("decimal(22,2)").alias("total_spend"),
        F.sum("n_paid").alias("_n_paid"),
        F.sum("sum_quantity").alias("total_items_bought"),
        F.sum("sum_profit").cast("decimal(34,2)").alias("total_gross_profit"),
        F.count("i_category").alias("unique_categories"),
        F.max("last_date").alias("last_purchase_date_sk"),
        F.min("first_date").alias("first_purchase_date_sk"),
        F.sum("n_unprofitable").alias("unprofitable_orders"),
        F.sum("n_anonymous").alias("anonymous_orders"),
    )
    mean = F.try_divide(F.col("total_spend"), F.col("_n_paid").cast("decimal(20,0)"))
    return agg.withColumn("avg_order_value", mean.cast("decimal(16,6)")).select(*STATS_COLUMNS)


def customer_stats(enriched: DataFrame) -> DataFrame:
    """Lifetime purchase measures per customer key; NULL customers form one group."""
    return stats_from_partials(customer_category_partials(enriched))


def _entry(ordering: str, measure: str, measure_up: bool, key_up: bool):
    """One row of an ordering, with columns that sort it when all of them ascend.

    NULL sorts below every value; a descending column is negated, which also
    puts its NULLs last.
    """
    value, key = F.col(measure).cast("decimal(24,2)"), F.col(CUSTOMER_KEY)

    def has_value(column, up):
        return F.when(column.isNull(), F.lit(0 if up else 2)).otherwise(F.lit(1))

    return F.struct(
        F.lit(ordering).alias("ordering"),
        has_value(value, measure_up).alias("has_measure"),
        (value if measure_up else -value).alias("measure"),
        has_value(key, key_up).alias("has_key"),
        (key if key_up else F.bitwise_not(key)).alias("key_order"))


def _standings(stats: DataFrame, n: int, recency: str, num_partitions: int | None) -> DataFrame:
    """Each customer group's place in the orderings by frequency, spend and recency.

    The three orderings are numbered in one pass over narrow rows, one per
    ordering and group. Spend descends with the key descending, the exact
    reverse of spend ascending with the key ascending, so its place yields both
    the monetary tile and the revenue rank.
    """
    if recency not in ("oldest_high", "newest_high"):
        raise ValueError(f"recency must be 'oldest_high' or 'newest_high', not {recency!r}")
    rows = stats.select(CUSTOMER_KEY, F.inline(F.array(
        _entry("frequency", "total_orders", measure_up=True, key_up=True),
        _entry("spend", "total_spend", measure_up=False, key_up=False),
        _entry("recency", "last_purchase_date_sk", measure_up=recency == "newest_high", key_up=True))))
    order = [asc(c) for c in ["ordering", "has_measure", "measure", "has_key", "key_order"]]
    numbered, _ = ordered_positions(rows, order, tie_prefixes=[1, 3], total_rows=3 * n,
                                    num_partitions=num_partitions)
    before = F.col(tie_start_column(1)) - F.lit(1)

    def of(ordering, position):
        return F.max(F.when(F.col("ordering") == ordering, F.col(position) - before))

    return numbered.groupBy(F.col(CUSTOMER_KEY).alias("_standing_key")).agg(
        of("frequency", POS).alias("_frequency_place"),
        of("spend", POS).alias("_spend_place"),
        of("spend", tie_start_column(3)).alias("_spend_rank"),
        of("recency", POS).alias("_recency_place"))


def score_customers(stats: DataFrame, *, recency: str = "oldest_high",
                    include_anonymous: bool = True, n_tiles: int = 5,
                    num_partitions: int | None = None) -> DataFrame:
    """Stats plus RFM tiles, score, segment, revenue rank and percentile.

    Tiles are ``ntile`` over a total order (ties broken by the customer key,
    NULL first); ranks have no tie-breaker, so equal spends share a rank. The
    statistics are materialised once and ranked on the whole cluster.
    """
    if not include_anonymous:
        stats = stats.where(F.col(CUSTOMER_KEY).isNotNull())
    checkpoint_root(stats.sparkSession)
    base = stats.checkpoint(eager=True)
    n = base.count()
    places = _standings(base, n, recency, num_partitions)
    df = base.join(places, base[CUSTOMER_KEY].eqNullSafe(places["_standing_key"]))
    return df.select(
        *[base[c] for c in base.columns],
        ntile_of_position(F.col("_recency_place"), n, n_tiles).alias("r_score"),
        ntile_of_position(F.col("_frequency_place"), n, n_tiles).alias("f_score"),
        ntile_of_position(F.lit(n + 1) - F.col("_spend_place"), n, n_tiles).alias("m_score"),
        F.col("_spend_rank").cast("int").alias("revenue_rank"),
        percent_rank_of(F.col("_spend_rank"), n).alias("revenue_percentile"),
    ).withColumn("rfm_score", score_sum("r_score", "f_score", "m_score").cast("int")).withColumn(
        "rfm_segment", segment_label(F.col("rfm_score")))


def rfm_scores(scored: DataFrame) -> DataFrame:
    """RFM columns of scored customer stats."""
    return scored.select(*RFM_COLUMNS)


def revenue_ranking(scored: DataFrame) -> DataFrame:
    """Rank and percentile of each customer group's total spend, highest first."""
    return scored.select(CUSTOMER_KEY, "total_spend", "revenue_rank", "revenue_percentile")


def category_spend(enriched: DataFrame) -> DataFrame:
    """Spend per (customer group, category); category text is compared exactly."""
    return spend_from_partials(customer_category_partials(enriched))


def spend_from_partials(partials: DataFrame) -> DataFrame:
    """Category spend from (customer, category) partials."""
    return partials.select(CUSTOMER_KEY, "i_category",
                           F.col("sum_paid").cast("decimal(22,2)").alias("category_spend"))


def preferred_category(spend: DataFrame, ties: str = "all") -> DataFrame:
    """Each customer group's top-spend category.

    ``ties="all"`` keeps every tied category; ``ties="first"`` keeps the
    smallest category text in binary order, a NULL category last.
    """
    top = top_per_group(spend, [CUSTOMER_KEY], "category_spend", ties=ties,
                        tie_breaker=asc("i_category", nulls_first=False))
    return top.select(CUSTOMER_KEY, F.col("i_category").alias("preferred_category"),
                      F.col("category_spend").alias("preferred_category_spend"))


def build_customer_360(customers: DataFrame, scored: DataFrame, preferred: DataFrame,
                       now: dt.datetime | None = None) -> DataFrame:
    """Profile, lifetime measures, scores, ranks and preferred category per customer.

    Customers without sales keep one row with NULL measures; tied preferred
    categories repeat the customer. Keys are renamed on each side before the
    joins so no column is ambiguous.
    """
    require_columns(customers, PROFILE_COLUMNS, "customers")
    stats = scored.withColumnRenamed(CUSTOMER_KEY, "_stats_key")
    pref = preferred.withColumnRenamed(CUSTOMER_KEY, "_pref_key")
    joined = (customers.select(*PROFILE_COLUMNS)
              .join(stats, F.col("c_customer_sk") == F.col("_stats_key"), "left")
              .join(pref, F.col("c_customer_sk") == F.col("_pref_key"), "left"))
    return joined.select(*CUSTOMER_360_COLUMNS[:-1], audit_timestamp(now).alias("curated_at"))


def customer_360_from_partials(customers: DataFrame, partials: DataFrame,
                               now: dt.datetime | None = None) -> DataFrame:
    """The customer 360 from current profiles and stored (customer, category) partials."""
    scored = score_customers(stats_from_partials(partials))
    return build_customer_360(customers, scored, preferred_category(spend_from_partials(partials)), now)


def item_measures(partials: DataFrame) -> DataFrame:
    """Per-item sums and counts from (item, customer) partials."""
    return partials.groupBy(ITEM_KEY).agg(
        F.sum("n_tickets").alias("total_sales"),
        F.sum("sum_quantity").alias("total_units_sold"),
        F.sum("sum_paid").cast("decimal(22,2)").alias("total_revenue"),
        F.sum("sum_paid_priced").cast("decimal(22,2)").alias("_paid_priced"),
        F.sum("sum_units_priced").alias("_units_priced"),
        F.sum("sum_price").cast("decimal(22,2)").alias("_sum_price"),
        F.sum("n_price").alias("_n_price"),
        F.sum("sum_discount").cast("decimal(15,2)").alias("_sum_discount"),
        F.sum("n_discount").alias("_n_discount"),
        F.count(CUSTOMER_KEY).alias("unique_customers"),
    )


def product_mart(items: DataFrame, products: DataFrame, now: dt.datetime | None = None,
                 top_n: int = 10, max_broadcast_rows: int = DEFAULT_BROADCAST_ROWS) -> DataFrame:
    """The product mart from per-item measures.

    Product attributes are attached to one row per item, so the long product
    names never travel with the sales lines.
    """
    dim = broadcast_if_small(product_dimension(products), max_broadcast_rows)
    joined = items.join(dim, F.col(ITEM_KEY) == dim["i_item_sk"], "left")
    profit = F.col("_paid_priced") - F.col("i_wholesale_cost") * F.col("_units_priced")

    def mean(total, count, kind):
        return F.try_divide(F.col(total), F.col(count).cast("decimal(20,0)")).cast(kind)

    metrics = (joined
               .withColumn("total_profit", profit.cast("decimal(34,2)"))
               .withColumn("avg_selling_price", mean("_sum_price", "_n_price", "decimal(16,6)"))
               .withColumn("avg_discount_pct", mean("_sum_discount", "_n_discount", "decimal(9,6)"))
               .withColumn("profit_margin_pct", margin_pct("total_profit", "total_revenue"))
               .withColumn("curated_at", audit_timestamp(now)))
    ranked = rank_in_group(metrics, ["i_category"], "total_revenue", "category_rank", key=ITEM_KEY)
    ranked = ranked.withColumn("is_top_10_in_category", F.col("category_rank") <= F.lit(top_n))
    return ranked.select(*PRODUCT_METRICS_COLUMNS)


def product_metrics(sales: DataFrame, products: DataFrame, now: dt.datetime | None = None,
                    top_n: int = 10) -> DataFrame:
    """Sales, margin and in-category revenue rank per sold product."""
    return product_mart(item_measures(item_customer_partials(sales)), products, now, top_n)


def write_product_mart(metrics: DataFrame, path: str) -> None:
    """Replace the product mart at ``path``, one folder per category."""
    replace_table(metrics.withColumn(CATEGORY_PARTITION, F.col("i_category")), path, [CATEGORY_PARTITION])


def read_product_mart(spark: SparkSession, path: str) -> DataFrame:
    """The written product mart, its category texts exactly as they were."""
    return scan_parquet(spark, path, PRODUCT_METRICS_SCHEMA).select(*PRODUCT_METRICS_COLUMNS)
