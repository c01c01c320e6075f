"""Declared schemas of the lake's tables and a required-column check.

Tables are read with these schemas rather than inferred ones, so partition
values such as ``month='03'`` keep their text and a missing column fails
early with a clear message instead of deep inside a plan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import types as T

MONEY = T.DecimalType(12, 2)


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


# Change log of the mutable source customer table: one row per committed version.
CUSTOMER_VERSIONS = _schema(
    ("change_id", T.LongType()),
    ("customer_id", T.LongType()),
    ("first_name", T.StringType()),
    ("last_name", T.StringType()),
    ("email", T.StringType()),
    ("phone", T.StringType()),
    ("country", T.StringType()),
    ("customer_segment", T.StringType()),
    ("lifetime_value", MONEY),
    ("created_at", T.TimestampType()),
    ("updated_at", T.TimestampType()),
    ("committed_at", T.TimestampType()),
)

# The ten columns the ingest job extracts from the source customer table.
SOURCE_CUSTOMER_COLUMNS = [
    "customer_id", "first_name", "last_name", "email", "phone", "country",
    "customer_segment", "lifetime_value", "created_at", "updated_at",
]

# Control log of the ingest jobs, one row per run.
RUN_LOG = _schema(
    ("job_name", T.StringType()),
    ("run_id", T.StringType()),
    ("last_run_timestamp", T.StringType()),
    ("status", T.StringType()),
    ("records_processed", T.LongType()),
    ("error_message", T.StringType()),
)

# Customer snapshot written by the ingest job, partitioned by year and month.
CDC_SNAPSHOT = _schema(
    *[(f.name, f.dataType) for f in CUSTOMER_VERSIONS.fields
      if f.name in SOURCE_CUSTOMER_COLUMNS],
    ("full_name", T.StringType()),
    ("is_premium", T.BooleanType()),
    ("processed_at", T.StringType()),
    ("year", T.StringType()),
    ("month", T.StringType()),
)

# Raw customer rows with positional columns, partitioned by year and month.
RAW_CUSTOMERS = _schema(
    ("col0", T.LongType()),
    ("col1", T.StringType()),
    ("col2", T.LongType()),
    ("col3", T.LongType()),
    ("col4", T.LongType()),
    ("col5", T.LongType()),
    ("col6", T.LongType()),
    ("col7", T.StringType()),
    ("col8", T.StringType()),
    ("col9", T.StringType()),
    ("col10", T.StringType()),
    ("col11", T.IntegerType()),
    ("col12", T.IntegerType()),
    ("col13", T.IntegerType()),
    ("col14", T.StringType()),
    ("col15", T.StringType()),
    ("col16", T.StringType()),
    ("col17", T.LongType()),
    ("year", T.StringType()),
    ("month", T.StringType()),
)

# Processed customers written by the cleansing job.
PROCESSED_CUSTOMERS = _schema(
    ("c_customer_sk", T.LongType()),
    ("c_customer_id", T.StringType()),
    ("c_current_cdemo_sk", T.LongType()),
    ("c_current_hdemo_sk", T.LongType()),
    ("c_current_addr_sk", T.LongType()),
    ("c_first_shipto_date_sk", T.LongType()),
    ("c_first_sales_date_sk", T.LongType()),
    ("c_salutation", T.StringType()),
    ("c_first_name", T.StringType()),
    ("c_last_name", T.StringType()),
    ("c_preferred_cust_flag", T.StringType()),
    ("c_birth_day", T.IntegerType()),
    ("c_birth_month", T.IntegerType()),
    ("c_birth_year", T.IntegerType()),
    ("c_birth_country", T.StringType()),
    ("c_email_address", T.StringType()),
    ("c_last_review_date_sk", T.LongType()),
    ("year", T.StringType()),
    ("month", T.StringType()),
    ("c_full_name", T.StringType()),
    ("c_birth_date", T.DateType()),
    ("c_age", T.LongType()),
    ("has_missing_email", T.BooleanType()),
    ("processed_at", T.TimestampType()),
)

# Line-level sales fact.
STORE_SALES = _schema(
    ("ss_ticket_number", T.LongType()),
    ("ss_item_sk", T.LongType()),
    ("ss_customer_sk", T.LongType()),
    ("ss_sold_date_sk", T.LongType()),
    ("ss_quantity", T.IntegerType()),
    ("ss_sales_price", MONEY),
    ("ss_discount_pct", T.DecimalType(5, 2)),
    ("ss_net_paid", MONEY),
    ("is_profitable", T.BooleanType()),
    ("has_missing_customer", T.BooleanType()),
    ("ss_loaded_at", T.TimestampType()),
)

# Product dimension.
PRODUCTS = _schema(
    ("i_item_sk", T.LongType()),
    ("i_item_id", T.StringType()),
    ("i_product_name", T.StringType()),
    ("i_category", T.StringType()),
    ("i_current_price", MONEY),
    ("i_wholesale_cost", MONEY),
    ("i_margin", MONEY),
    ("i_margin_pct", T.DecimalType(7, 2)),
    ("is_active", T.BooleanType()),
)

TABLES: dict[str, T.StructType] = {
    "customer_versions": CUSTOMER_VERSIONS,
    "cdc_runs": RUN_LOG,
    "raw_customers": RAW_CUSTOMERS,
    "store_sales": STORE_SALES,
    "products": PRODUCTS,
}


class MissingColumnsError(ValueError):
    """A DataFrame lacks columns an operator needs."""


def require_columns(df: DataFrame, columns, what: str = "input") -> DataFrame:
    """Return ``df`` unchanged, or raise if any of ``columns`` is absent."""
    present = set(df.columns)
    missing = [c for c in columns if c not in present]
    if missing:
        raise MissingColumnsError(f"{what} is missing columns: {', '.join(missing)}")
    return df
