"""How customers buy over time: history of their records, cohorts, spells, baskets and shared identities.

The sales fact is summed to one row per customer and day before anything else
is done with it. The anonymous sales and the house account, which hold a large
part of all lines, so shrink to as many rows as there are days.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lakemetrics.functions.columns import day_of_key, normalize_email
from lakemetrics.operators.asof import current_periods, latest_before
from lakemetrics.operators.graph import components
from lakemetrics.operators.joins import broadcast_if_small
from lakemetrics.schemas import SOURCE_CUSTOMER_COLUMNS
from lakemetrics.sources.workspace import keep

CUSTOMER, DAY, TICKET, ITEM = "ss_customer_sk", "ss_sold_date_sk", "ss_ticket_number", "ss_item_sk"
HISTORY_COLUMNS = ["customer_id", "version_no", "change_id",
                   *[c for c in SOURCE_CUSTOMER_COLUMNS if c != "customer_id"], "valid_from", "valid_to"]
# Items of one basket that are paired in one group; a larger basket is split over several.
BASKET_PART = 256


def _month(day_key: str) -> Column:
    return F.trunc(day_of_key(day_key), "month")


def _money(total: Column) -> Column:
    return total.cast("decimal(22,2)")


def customer_days(sales: DataFrame) -> DataFrame:
    """Lines and revenue per customer and sale day."""
    return sales.groupBy(CUSTOMER, DAY).agg(F.count(F.lit(1)).alias("lines"), F.sum("ss_net_paid").alias("revenue"))


def revenue_by_segment_at_sale(sales: DataFrame, versions: DataFrame) -> DataFrame:
    """Monthly revenue by the segment each buyer held at the end of the day of the sale.

    The segment is that of the newest change before the day ended, whenever it
    was committed. Sales without such a change have ``has_profile`` false.
    """
    next_midnight = F.timestamp_seconds(F.unix_date(day_of_key(DAY)).cast("long") * 86_400 + 86_400)
    profiled = latest_before(
        customer_days(sales), versions.select("customer_id", "updated_at", "change_id", "customer_segment"),
        row_key=CUSTOMER, row_time=next_midnight, log_key="customer_id", log_order=["updated_at", "change_id"],
        out="profile")
    # One row per customer first, so that distinct customers are plain counts.
    group = [_month(DAY).alias("sold_month"), F.col("profile").isNotNull().alias("has_profile"),
             F.col("profile.customer_segment").alias("customer_segment")]
    per_customer = profiled.groupBy(*group, CUSTOMER).agg(F.sum("lines").alias("lines"), F.sum("revenue").alias("revenue"))
    return per_customer.groupBy("sold_month", "has_profile", "customer_segment").agg(
        F.sum("lines").alias("lines"), F.count(CUSTOMER).alias("customers"), _money(F.sum("revenue")).alias("revenue"))


def customer_history(versions: DataFrame) -> DataFrame:
    """Every state a source customer was ever in, with the period in which it was the current one."""
    return current_periods(versions, "customer_id", ["updated_at", "change_id"], "committed_at", "change_id").select(
        *HISTORY_COLUMNS)


def cohort_retention(sales: DataFrame) -> DataFrame:
    """Per month of first purchase and months since: customers who bought again, and what they spent."""
    months = sales.where(F.col(CUSTOMER).isNotNull()).groupBy(CUSTOMER, _month(DAY).alias("month")).agg(
        F.sum("ss_net_paid").alias("revenue"))
    dated = months.withColumn("cohort_month", F.min("month").over(Window.partitionBy(CUSTOMER)))
    since = (F.year("month") - F.year("cohort_month")) * 12 + F.month("month") - F.month("cohort_month")
    grid = dated.groupBy("cohort_month", since.alias("months_since")).agg(
        F.count(F.lit(1)).alias("active_customers"), _money(F.sum("revenue")).alias("revenue"))
    # All customers of a cohort are active in its first month.
    first = F.max(F.when(F.col("months_since") == 0, F.col("active_customers"))).over(Window.partitionBy("cohort_month"))
    return grid.withColumn("cohort_customers", first).select(
        "cohort_month", "months_since", "cohort_customers", "active_customers",
        (F.col("active_customers") / F.col("cohort_customers")).alias("retention"), "revenue")


def purchase_spells(sales: DataFrame, max_gap_days: int) -> DataFrame:
    """Runs of each customer's sale days in which no break is longer than ``max_gap_days``.

    Anonymous sales form one group, like a customer.
    """
    in_time = Window.partitionBy(CUSTOMER).orderBy(DAY)
    gap = F.col(DAY) - F.lag(DAY).over(in_time)
    spells = (customer_days(sales).withColumn("gap", gap)
              .withColumn("spell_no", (F.count_if(F.col("gap") > max_gap_days).over(in_time) + 1).cast("int"))
              .groupBy(CUSTOMER, "spell_no"))
    return spells.agg(
        F.min(DAY).alias("first_date_sk"), F.max(DAY).alias("last_date_sk"), F.count(F.lit(1)).alias("purchase_days"),
        F.sum("lines").alias("lines"), _money(F.sum("revenue")).alias("revenue"),
        F.min_by("gap", DAY).alias("days_since_previous"))


def customer_identity_groups(raw_customers: DataFrame) -> DataFrame:
    """Customer keys joined by a shared email address, directly or through other keys."""
    address = normalize_email("col16")
    known = keep(raw_customers.select(F.col("col0").alias("customer"), F.when(address != "", address).alias("address"))
                 .distinct(), "addresses")
    # One link per key and address, to the least key, however many keys share it.
    least = known.where("address IS NOT NULL").groupBy("address").agg(
        F.min("customer").alias("b"), F.count(F.lit(1)).alias("keys")).where("keys > 1")
    links = known.join(least, "address").select(F.col("customer").alias("a"), "b")
    roots = components(links).withColumnRenamed("a", "member")
    grouped = known.select("customer").distinct().join(roots, F.col("customer") == F.col("member"), "left").select(
        "customer", F.coalesce("root", "customer").alias("group_id"))
    sizes = grouped.groupBy("group_id").agg(F.count(F.lit(1)).alias("group_customers"))
    return grouped.join(sizes, "group_id").select(F.col("customer").alias("c_customer_sk"), "group_id", "group_customers")


def products_bought_together(sales: DataFrame, min_tickets: int, basket_part: int = BASKET_PART) -> DataFrame:
    """Pairs of products found on at least ``min_tickets`` tickets together, and their lift over chance.

    Products on fewer tickets than that cannot be in such a pair and are left
    out before any pair is made. A basket of more than ``basket_part`` items is
    cut into parts, and every two parts are paired in a group of their own.
    """
    lines = keep(sales.where(F.col(TICKET).isNotNull() & F.col(ITEM).isNotNull())
                 .select(F.col(TICKET).alias("ticket"), F.col(ITEM).alias("item")).distinct(), "basket_lines")
    baskets = lines.agg(F.count_distinct("ticket")).first()[0]
    items = keep(lines.groupBy("item").agg(F.count(F.lit(1)).alias("tickets")).where(F.col("tickets") >= min_tickets),
                 "basket_items")
    frequent = lines.join(broadcast_if_small(items.select("item")), "item", "left_semi")

    large = frequent.groupBy("ticket").count().where(F.col("count") > basket_part).select(
        "ticket", F.ceil(F.col("count") / basket_part).cast("int").alias("parts"))
    dealt = (frequent.join(broadcast_if_small(keep(large, "large_baskets")), "ticket", "left")
             .withColumn("parts", F.coalesce("parts", F.lit(1)))
             .withColumn("part", F.pmod(F.xxhash64("item"), F.col("parts")).cast("int"))
             .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("parts") - 1))))
    groups = dealt.groupBy("ticket", F.least("part", "other").alias("low"), F.greatest("part", "other").alias("high")).agg(
        F.collect_list(F.struct("item", "part")).alias("members"))
    partners = F.filter("members", lambda m: (m["item"] > F.col("a.item")) & (
        (F.col("low") == F.col("high")) | (m["part"] != F.col("a.part"))))
    pairs = (groups.where(F.size("members") > 1).withColumn("a", F.explode("members"))
             .select(F.col("a.item").alias("item_a"), F.explode(partners).alias("b"))
             .groupBy("item_a", F.col("b.item").alias("item_b")).agg(F.count(F.lit(1)).alias("tickets_together"))
             .where(F.col("tickets_together") >= min_tickets))

    def tickets(side: str) -> DataFrame:
        return broadcast_if_small(items.select(F.col("item").alias(f"item_{side}"), F.col("tickets").alias(f"tickets_{side}")))

    by_chance = F.col("tickets_a").cast("double") * F.col("tickets_b")
    return pairs.join(tickets("a"), "item_a").join(tickets("b"), "item_b").select(
        "item_a", "item_b", "tickets_together", "tickets_a", "tickets_b",
        (F.col("tickets_together") * F.lit(float(baskets)) / by_chance).alias("lift"))
