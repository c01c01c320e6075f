"""DuckDB SQL stating what each catalog query returns, for comparison tests.

Each constant is a complete query over the lake's tables registered as
views under their own names (``store_sales``, ``products``,
``raw_customers``, ``customer_versions``, ``cdc_runs``), with the same
report parameters as :mod:`lakemetrics.plans.catalog`. Timestamps are
returned as UTC wall-clock values.

DuckDB divides decimals in floating point, so averages and margins are
computed here with integer arithmetic that rounds half away from zero, the
way Spark rounds decimals.
"""

from __future__ import annotations

import datetime as dt

from lakemetrics.plans import catalog
from lakemetrics.plans.reports import date_key


def _ts(value: dt.datetime) -> str:
    """A UTC instant as a TIMESTAMPTZ literal."""
    return f"TIMESTAMPTZ '{value.astimezone(dt.timezone.utc).strftime('%Y-%m-%d %H:%M:%S')}+00'"


def _utc(expr: str) -> str:
    """A TIMESTAMPTZ expression as its UTC wall-clock TIMESTAMP."""
    return f"({expr} AT TIME ZONE 'UTC')"


def _half_up(num: str, den: str) -> str:
    """Integer ``num / den`` rounded half away from zero."""
    return (f"(CASE WHEN ({num}) * SIGN({den}) >= 0 "
            f"THEN (2 * ABS({num}) + ABS({den})) // (2 * ABS({den})) "
            f"ELSE -((2 * ABS({num}) + ABS({den})) // (2 * ABS({den}))) END)")


def _avg6(col: str, out: str) -> str:
    """Mean of a two-place decimal, rounded half-up to six places."""
    cents = f"CAST(sum({col}) * 100 AS HUGEINT)"
    q = _half_up(f"{cents} * 10000", f"count({col})")
    return (f"CASE WHEN count({col}) = 0 THEN NULL ELSE CAST(CAST({q} AS DECIMAL(38,0)) "
            f"* CAST('0.000001' AS DECIMAL(7,6)) AS {out}) END")


def _margin(profit: str, revenue: str) -> str:
    """profit * 100 / revenue, rounded half-up to two places."""
    p = f"CAST(({profit}) * 100 AS HUGEINT)"
    r = f"CAST(({revenue}) * 100 AS HUGEINT)"
    q2 = _half_up(f"{p} * 10000", r)
    return (f"CASE WHEN ({revenue}) = 0 OR ({revenue}) IS NULL OR ({profit}) IS NULL THEN NULL "
            f"ELSE CAST(CAST({q2} AS DECIMAL(38,0)) * CAST('0.01' AS DECIMAL(3,2)) AS DECIMAL(38,2)) END")


def _initcap(expr: str) -> str:
    """Upper-case the first letter of each space-separated word, lower the rest."""
    return (f"array_to_string(list_transform(string_split(lower({expr}), ' '), "
            f"lambda w: upper(w[1]) || w[2:]), ' ')")


def _parsed(text: str) -> str:
    """Control-log run-time text in either form, as a UTC TIMESTAMPTZ."""
    return f"(try_strptime({text}, ['%Y-%m-%d-%H:%M:%S', '%Y-%m-%d %H:%M:%S']) AT TIME ZONE 'UTC')"


SALES_COLUMNS = ("ss_ticket_number, ss_item_sk, ss_customer_sk, ss_sold_date_sk, ss_quantity, "
                 "ss_sales_price, ss_discount_pct, ss_net_paid, is_profitable, "
                 "has_missing_customer")
SALES_SELECT = f"{SALES_COLUMNS}, {_utc('ss_loaded_at')} AS ss_loaded_at"

ENRICHED_CTE = f"""enriched AS (
  SELECT s.ss_ticket_number, s.ss_item_sk, s.ss_customer_sk, s.ss_sold_date_sk, s.ss_quantity,
         s.ss_sales_price, s.ss_discount_pct, s.ss_net_paid, s.is_profitable,
         s.has_missing_customer, {_utc('s.ss_loaded_at')} AS ss_loaded_at,
         p.i_category, p.i_product_name, p.i_current_price, p.i_wholesale_cost,
         CAST(s.ss_net_paid - s.ss_quantity * p.i_wholesale_cost AS DECIMAL(24,2)) AS ss_gross_profit
  FROM store_sales s LEFT JOIN products p ON s.ss_item_sk = p.i_item_sk)"""


def _stats_cte(where: str = "") -> str:
    return f"""stats AS (
  SELECT ss_customer_sk,
         count(ss_ticket_number) AS total_orders,
         CAST(sum(ss_net_paid) AS DECIMAL(22,2)) AS total_spend,
         {_avg6('ss_net_paid', 'DECIMAL(16,6)')} AS avg_order_value,
         CAST(sum(ss_quantity) AS BIGINT) AS total_items_bought,
         CAST(sum(ss_gross_profit) AS DECIMAL(34,2)) AS total_gross_profit,
         count(DISTINCT i_category) AS unique_categories,
         max(ss_sold_date_sk) AS last_purchase_date_sk,
         min(ss_sold_date_sk) AS first_purchase_date_sk,
         count(*) FILTER (WHERE is_profitable = false) AS unprofitable_orders,
         count(*) FILTER (WHERE has_missing_customer = true) AS anonymous_orders
  FROM enriched {where}
  GROUP BY ss_customer_sk)"""


def _segment(score: str) -> str:
    return (f"CASE WHEN {score} >= 13 THEN 'champions' WHEN {score} >= 10 THEN 'loyal_customers' "
            f"WHEN {score} >= 7 THEN 'potential_loyalists' WHEN {score} >= 5 THEN 'at_risk' "
            f"ELSE 'lost' END")


def _scored_cte(source: str = "stats", recency: str = "DESC NULLS LAST") -> str:
    return f"""tiles AS (
  SELECT *,
         CAST(ntile(5) OVER (ORDER BY last_purchase_date_sk {recency}, ss_customer_sk ASC NULLS FIRST) AS INTEGER) AS r_score,
         CAST(ntile(5) OVER (ORDER BY total_orders ASC NULLS FIRST, ss_customer_sk ASC NULLS FIRST) AS INTEGER) AS f_score,
         CAST(ntile(5) OVER (ORDER BY total_spend ASC NULLS FIRST, ss_customer_sk ASC NULLS FIRST) AS INTEGER) AS m_score,
         CAST(rank() OVER (ORDER BY total_spend DESC NULLS LAST) AS INTEGER) AS revenue_rank,
         CAST(percent_rank() OVER (ORDER BY total_spend DESC NULLS LAST) AS DOUBLE) AS revenue_percentile
  FROM {source}),
scored AS (
  SELECT *, r_score + f_score + m_score AS rfm_score,
         {_segment('(r_score + f_score + m_score)')} AS rfm_segment
  FROM tiles)"""


RFM_SELECT = ("SELECT ss_customer_sk, total_orders, total_spend, last_purchase_date_sk, r_score, "
              "f_score, m_score, rfm_score, rfm_segment FROM scored")

CATEGORY_SPEND_CTE = """category_spend AS (
  SELECT ss_customer_sk, i_category, CAST(sum(ss_net_paid) AS DECIMAL(22,2)) AS category_spend
  FROM enriched GROUP BY ss_customer_sk, i_category)"""

PREFERRED_CTE = CATEGORY_SPEND_CTE + """,
preferred AS (
  SELECT ss_customer_sk, i_category AS preferred_category, category_spend AS preferred_category_spend
  FROM (SELECT *, rank() OVER (PARTITION BY ss_customer_sk ORDER BY category_spend DESC NULLS LAST) AS r
        FROM category_spend)
  WHERE r = 1)"""


def _cleansed_cte(as_of: dt.date, now: dt.datetime, where: str = "") -> str:
    email = "lower(trim(col16, ' '))"
    return f"""cleansed AS (
  SELECT col0 AS c_customer_sk, col1 AS c_customer_id, col2 AS c_current_cdemo_sk,
         col3 AS c_current_hdemo_sk, col4 AS c_current_addr_sk, col5 AS c_first_shipto_date_sk,
         col6 AS c_first_sales_date_sk, col7 AS c_salutation, col8 AS c_first_name,
         col9 AS c_last_name, col10 AS c_preferred_cust_flag, col11 AS c_birth_day,
         col12 AS c_birth_month, col13 AS c_birth_year, {_initcap('col14')} AS c_birth_country,
         {email} AS c_email_address, col17 AS c_last_review_date_sk, year, month,
         col8 || ' ' || col9 AS c_full_name, bd AS c_birth_date,
         CAST(floor(date_diff('day', bd, DATE '{as_of.isoformat()}') / 365) AS BIGINT) AS c_age,
         ({email} IS NULL OR {email} = '') AS has_missing_email,
         TIMESTAMP '{now.astimezone(dt.timezone.utc).strftime('%Y-%m-%d %H:%M:%S')}' AS processed_at
  FROM (SELECT *, CASE WHEN col13 BETWEEN 1 AND 9999 AND col12 BETWEEN 1 AND 12 THEN
                 (CASE WHEN col11 BETWEEN 1 AND day(last_day(make_date(col13, col12, 1)))
                       THEN make_date(col13, col12, col11) END) END AS bd
        FROM raw_customers {where}))"""


CURRENT_CTE = """current_customers AS (
  SELECT DISTINCT * EXCLUDE (_period, _latest) FROM (
    SELECT *, CAST(year AS INTEGER) * 100 + CAST(month AS INTEGER) AS _period,
           max(CAST(year AS INTEGER) * 100 + CAST(month AS INTEGER)) OVER (PARTITION BY c_customer_sk) AS _latest
    FROM cleansed)
  WHERE _period = _latest)"""

PROCESSED_COLUMNS = (
    "c_customer_sk, c_customer_id, c_current_cdemo_sk, c_current_hdemo_sk, c_current_addr_sk, "
    "c_first_shipto_date_sk, c_first_sales_date_sk, c_salutation, c_first_name, c_last_name, "
    "c_preferred_cust_flag, c_birth_day, c_birth_month, c_birth_year, c_birth_country, "
    "c_email_address, c_last_review_date_sk, year, month, c_full_name, c_birth_date, c_age, "
    "has_missing_email, processed_at")

REPORT_NOW = f"TIMESTAMP '{catalog.REPORT_TIME.strftime('%Y-%m-%d %H:%M:%S')}'"

# ---- curated marts ---------------------------------------------------------------------

ENRICH_SALES_SQL = f"WITH {ENRICHED_CTE} SELECT * FROM enriched"

CUSTOMER_STATS_SQL = f"WITH {ENRICHED_CTE}, {_stats_cte()} SELECT * FROM stats"

RFM_SCORES_SQL = f"WITH {ENRICHED_CTE}, {_stats_cte()}, {_scored_cte()} {RFM_SELECT}"

RFM_SCORES_NEWEST_HIGH_SQL = (f"WITH {ENRICHED_CTE}, {_stats_cte()}, "
                              f"{_scored_cte(recency='ASC NULLS FIRST')} {RFM_SELECT}")

RFM_SCORES_KNOWN_CUSTOMERS_SQL = (
    f"WITH {ENRICHED_CTE}, {_stats_cte()}, known AS (SELECT * FROM stats WHERE ss_customer_sk IS NOT NULL), "
    f"{_scored_cte('known')} {RFM_SELECT}")

RFM_SCORES_AS_OF_SQL = (
    f"WITH {ENRICHED_CTE}, {_stats_cte(f'WHERE ss_sold_date_sk <= {date_key(catalog.SCORES_DATE)}')}, "
    f"{_scored_cte()} {RFM_SELECT}")

REVENUE_RANKING_SQL = (f"WITH {ENRICHED_CTE}, {_stats_cte()}, {_scored_cte()} "
                       f"SELECT ss_customer_sk, total_spend, revenue_rank, revenue_percentile FROM scored")

CATEGORY_SPEND_SQL = f"WITH {ENRICHED_CTE}, {CATEGORY_SPEND_CTE} SELECT * FROM category_spend"

PREFERRED_CATEGORY_SQL = f"WITH {ENRICHED_CTE}, {PREFERRED_CTE} SELECT * FROM preferred"

PREFERRED_CATEGORY_SINGLE_SQL = f"""WITH {ENRICHED_CTE}, {CATEGORY_SPEND_CTE}
SELECT ss_customer_sk, i_category AS preferred_category, category_spend AS preferred_category_spend
FROM (SELECT *, row_number() OVER (PARTITION BY ss_customer_sk
                                   ORDER BY category_spend DESC NULLS LAST, i_category ASC NULLS LAST) AS r
      FROM category_spend)
WHERE r = 1"""

PRODUCT_METRICS_SQL = f"""WITH {ENRICHED_CTE},
per_item AS (
  SELECT ss_item_sk, i_product_name, i_category, i_current_price, i_wholesale_cost,
         count(ss_ticket_number) AS total_sales,
         CAST(sum(ss_quantity) AS BIGINT) AS total_units_sold,
         CAST(sum(ss_net_paid) AS DECIMAL(22,2)) AS total_revenue,
         CAST(sum(ss_gross_profit) AS DECIMAL(34,2)) AS total_profit,
         {_avg6('ss_sales_price', 'DECIMAL(16,6)')} AS avg_selling_price,
         {_avg6('ss_discount_pct', 'DECIMAL(9,6)')} AS avg_discount_pct,
         count(DISTINCT ss_customer_sk) AS unique_customers
  FROM enriched
  GROUP BY ss_item_sk, i_product_name, i_category, i_current_price, i_wholesale_cost)
SELECT ss_item_sk, i_product_name, i_category, i_current_price, i_wholesale_cost, total_sales,
       total_units_sold, total_revenue, total_profit, avg_selling_price, avg_discount_pct,
       unique_customers, {_margin('total_profit', 'total_revenue')} AS profit_margin_pct,
       {REPORT_NOW} AS curated_at,
       CAST(rank() OVER (PARTITION BY i_category ORDER BY total_revenue DESC NULLS LAST) AS INTEGER) AS category_rank,
       rank() OVER (PARTITION BY i_category ORDER BY total_revenue DESC NULLS LAST) <= 10 AS is_top_10_in_category
FROM per_item"""

def _customer_360(as_of: dt.date, now: dt.datetime, inputs: str = "") -> str:
    """The customer 360 at ``now``; ``inputs`` are CTEs that narrow the tables it reads."""
    return f"""WITH {inputs}{ENRICHED_CTE}, {_stats_cte()}, {_scored_cte()}, {PREFERRED_CTE},
{_cleansed_cte(as_of, now)}, {CURRENT_CTE}
SELECT c.c_customer_sk, c.c_customer_id, c.c_full_name, c.c_email_address, c.c_birth_country,
       c.c_age, c.c_birth_date, c.c_preferred_cust_flag, s.total_orders, s.total_spend,
       s.avg_order_value, s.total_items_bought, s.total_gross_profit, s.unique_categories,
       s.unprofitable_orders, s.r_score, s.f_score, s.m_score, s.rfm_score, s.rfm_segment,
       s.revenue_rank, s.revenue_percentile, p.preferred_category, p.preferred_category_spend,
       TIMESTAMP '{now.astimezone(dt.timezone.utc).strftime('%Y-%m-%d %H:%M:%S')}' AS curated_at
FROM current_customers c
LEFT JOIN scored s ON c.c_customer_sk = s.ss_customer_sk
LEFT JOIN preferred p ON c.c_customer_sk = p.ss_customer_sk"""


def _snapshot(now: dt.datetime) -> str:
    """The customer 360 of one run, from what had arrived by then."""
    inputs = (f"store_sales AS (SELECT * FROM main.store_sales WHERE ss_loaded_at <= {_ts(now)}), "
              "raw_customers AS (SELECT * FROM main.raw_customers WHERE CAST(year AS INTEGER) * 100 "
              f"+ CAST(month AS INTEGER) <= {now.year * 100 + now.month}), ")
    return (f"SELECT DATE '{now.date().isoformat()}' AS snapshot_date, * "
            f"FROM ({_customer_360(now.date(), now, inputs)})")


CUSTOMER_360_SQL = _customer_360(catalog.REPORT_DATE, catalog.REPORT_TIME)

# The last run of each date counts.
CUSTOMER_360_HISTORY_SQL = " UNION ALL ".join(
    _snapshot(now) for now in {run.date(): run for run in catalog.HISTORY_RUNS}.values())

CURATED_REFRESH_SQL = f"""WITH c360 AS ({CUSTOMER_360_SQL}), pm AS ({PRODUCT_METRICS_SQL})
SELECT 'customer_360' AS mart, rfm_segment AS partition_value, count(*) AS rows FROM c360 GROUP BY rfm_segment
UNION ALL
SELECT 'product_metrics', i_category, count(*) FROM pm GROUP BY i_category"""

TOP_CUSTOMERS_BY_SPEND_SQL = f"""WITH {ENRICHED_CTE}, {_stats_cte()}, {_scored_cte()}
SELECT ss_customer_sk, total_spend, total_orders, revenue_rank, rfm_segment
FROM scored WHERE revenue_rank <= {catalog.TOP_CUSTOMERS}"""

RFM_SEGMENT_SUMMARY_SQL = f"""WITH {ENRICHED_CTE}, {_stats_cte()}, {_scored_cte()}
SELECT rfm_segment, count(*) AS customers, CAST(sum(total_spend) AS DECIMAL(32,2)) AS total_spend,
       CAST(avg(rfm_score) AS DOUBLE) AS avg_rfm_score, min(rfm_score) AS min_rfm_score,
       max(rfm_score) AS max_rfm_score
FROM scored GROUP BY rfm_segment"""


def _segments_at(name: str, day: dt.date) -> str:
    stats = _stats_cte(f"WHERE ss_sold_date_sk <= {date_key(day)}").replace("stats AS", f"{name}_stats AS", 1)
    scored = (_scored_cte(f"{name}_stats").replace("tiles AS", f"{name}_tiles AS", 1)
              .replace("FROM tiles", f"FROM {name}_tiles").replace("scored AS", f"{name} AS", 1))
    return f"{stats}, {scored}"


RFM_SEGMENT_TRANSITIONS_SQL = f"""WITH {ENRICHED_CTE}, {_segments_at('seg_before', catalog.TRANSITION_FROM)},
{_segments_at('seg_after', catalog.TRANSITION_TO)}
SELECT b.rfm_segment AS segment_before, a.rfm_segment AS segment_after, count(*) AS customers
FROM seg_after a LEFT JOIN seg_before b ON a.ss_customer_sk IS NOT DISTINCT FROM b.ss_customer_sk
GROUP BY b.rfm_segment, a.rfm_segment"""

SEGMENT_CATEGORY_MIX_SQL = f"""WITH {ENRICHED_CTE}, {_stats_cte()}, {_scored_cte()}, {CATEGORY_SPEND_CTE}
SELECT s.rfm_segment, c.i_category, count(*) AS customers,
       CAST(sum(c.category_spend) AS DECIMAL(32,2)) AS spend
FROM category_spend c JOIN scored s ON c.ss_customer_sk IS NOT DISTINCT FROM s.ss_customer_sk
GROUP BY s.rfm_segment, c.i_category"""

NON_BUYING_CUSTOMERS_SQL = f"""WITH {_cleansed_cte(catalog.REPORT_DATE, catalog.REPORT_TIME)}, {CURRENT_CTE}
SELECT c_customer_sk, c_customer_id, c_full_name, c_email_address, has_missing_email, year, month
FROM current_customers
WHERE c_customer_sk NOT IN (SELECT ss_customer_sk FROM store_sales WHERE ss_customer_sk IS NOT NULL)"""

UNKNOWN_CUSTOMER_SALES_SQL = """SELECT ss_customer_sk, count(*) AS lines,
       CAST(sum(ss_net_paid) AS DECIMAL(22,2)) AS total_spend,
       min(ss_sold_date_sk) AS first_sold_date_sk, max(ss_sold_date_sk) AS last_sold_date_sk
FROM store_sales
WHERE ss_customer_sk IS NOT NULL
  AND ss_customer_sk NOT IN (SELECT col0 FROM raw_customers WHERE col0 IS NOT NULL)
GROUP BY ss_customer_sk"""

UNKNOWN_ITEM_SALES_SQL = """SELECT ss_item_sk, count(*) AS lines,
       CAST(sum(ss_quantity) AS BIGINT) AS total_units_sold,
       CAST(sum(ss_net_paid) AS DECIMAL(22,2)) AS total_revenue,
       min(ss_sold_date_sk) AS first_sold_date_sk, max(ss_sold_date_sk) AS last_sold_date_sk
FROM store_sales
WHERE ss_item_sk IS NULL OR ss_item_sk NOT IN (SELECT i_item_sk FROM products)
GROUP BY ss_item_sk"""

UNSOLD_PRODUCTS_SQL = """SELECT i_item_sk, i_product_name, i_category, i_current_price, is_active
FROM products
WHERE i_item_sk NOT IN (SELECT ss_item_sk FROM store_sales WHERE ss_item_sk IS NOT NULL)"""

CATEGORY_PERFORMANCE_SQL = f"""WITH {ENRICHED_CTE},
per_category AS (
  SELECT i_category, count(DISTINCT ss_item_sk) AS products_sold, count(*) AS lines,
         CAST(sum(ss_quantity) AS BIGINT) AS total_units_sold,
         CAST(sum(ss_net_paid) AS DECIMAL(22,2)) AS total_revenue,
         CAST(sum(ss_gross_profit) AS DECIMAL(34,2)) AS total_profit,
         count(DISTINCT ss_customer_sk) AS unique_customers
  FROM enriched GROUP BY i_category)
SELECT *, {_margin('total_profit', 'total_revenue')} AS profit_margin_pct FROM per_category"""

TOP_PRODUCTS_PER_CATEGORY_SQL = f"""WITH pm AS ({PRODUCT_METRICS_SQL})
SELECT i_category, ss_item_sk, i_product_name, total_revenue, total_units_sold, profit_margin_pct,
       category_rank
FROM pm WHERE category_rank <= {catalog.TOP_PRODUCTS}"""

# ---- cleansing --------------------------------------------------------------------------

_MONTH_FILTER = f"WHERE year = '{catalog.CLEANSE_YEAR}' AND month = '{catalog.CLEANSE_MONTH}'"

CUSTOMERS_RAW_TO_PROCESSED_SQL = (
    f"WITH {_cleansed_cte(catalog.REPORT_DATE, catalog.REPORT_TIME, _MONTH_FILTER)} "
    f"SELECT {PROCESSED_COLUMNS} FROM cleansed")

CLEANSE_ALL_MONTHS_SQL = (f"WITH {_cleansed_cte(catalog.REPORT_DATE, catalog.REPORT_TIME)} "
                          f"SELECT {PROCESSED_COLUMNS} FROM cleansed")

PROCESSED_CUSTOMERS_CURRENT_SQL = (
    f"WITH {_cleansed_cte(catalog.REPORT_DATE, catalog.REPORT_TIME)}, {CURRENT_CTE} "
    f"SELECT {PROCESSED_COLUMNS} FROM current_customers")

CLEANSE_QUALITY_GATE_SQL = f"""WITH {_cleansed_cte(catalog.REPORT_DATE, catalog.REPORT_TIME, _MONTH_FILTER)},
counts AS (SELECT (SELECT count(*) FROM raw_customers {_MONTH_FILTER}) AS rows_in,
                  (SELECT count(*) FROM cleansed) AS rows_out)
SELECT '{catalog.CLEANSE_YEAR}' AS year, '{catalog.CLEANSE_MONTH}' AS month, rows_in, rows_out,
       CASE WHEN rows_in = 0 THEN NULL ELSE CAST(rows_out AS DOUBLE) / rows_in END AS retention,
       rows_out >= 0.95 * rows_in AS retention_passed, rows_out > 0 AS non_empty_passed
FROM counts"""

RAW_CUSTOMERS_PROFILE_SQL = f"""WITH {_cleansed_cte(catalog.REPORT_DATE, catalog.REPORT_TIME)},
measures AS (
  SELECT year, month, count(*) AS rows, count(DISTINCT c_customer_sk) AS customers,
         count(*) FILTER (WHERE has_missing_email) AS missing_email,
         count(*) FILTER (WHERE c_full_name IS NULL) AS null_full_name,
         count(*) FILTER (WHERE c_birth_date IS NULL) AS null_birth_date,
         count(*) FILTER (WHERE c_birth_country IS NULL) AS null_country
  FROM cleansed GROUP BY year, month),
distinct_rows AS (SELECT year, month, count(*) AS n FROM (SELECT DISTINCT * FROM raw_customers)
                  GROUP BY year, month)
SELECT m.year, m.month, m.rows, m.customers, m.rows - d.n AS repeated_rows, m.missing_email,
       m.null_full_name, m.null_birth_date, m.null_country
FROM measures m JOIN distinct_rows d USING (year, month)"""

# ---- change capture ---------------------------------------------------------------------

SOURCE_COLUMNS = ("first_name, last_name, email, phone, country, customer_segment, lifetime_value, "
                  f"{_utc('created_at')} AS created_at, {_utc('updated_at')} AS updated_at")
VERSION_SELECT = f"customer_id, change_id, {SOURCE_COLUMNS}"


def _extract(watermark: str, at: str) -> str:
    return (f"SELECT * FROM customer_versions WHERE committed_at <= {at} "
            f"AND updated_at > {watermark}")


def _latest(source: str) -> str:
    return (f"SELECT * EXCLUDE (_r) FROM (SELECT *, row_number() OVER (PARTITION BY customer_id "
            f"ORDER BY updated_at DESC NULLS LAST, change_id DESC) AS _r FROM ({source})) WHERE _r = 1")


_SUCCESS_WMS = (f"SELECT DISTINCT {_parsed('last_run_timestamp')} AS wm FROM cdc_runs "
                f"WHERE job_name = 'customers_cdc' AND status = 'SUCCESS' "
                f"AND {_parsed('last_run_timestamp')} IS NOT NULL")


def _watermark_before(t: str) -> str:
    return (f"(SELECT coalesce(max(wm), TIMESTAMPTZ '1900-01-01 00:00:00+00') FROM ({_SUCCESS_WMS}) "
            f"WHERE wm < {t})")


CDC_INCREMENTAL_EXTRACT_SQL = (
    f"SELECT change_id, customer_id, {SOURCE_COLUMNS} FROM "
    f"({_extract(_ts(catalog.EXTRACT_WATERMARK), _ts(catalog.RUN_TIME))})")

CDC_LATEST_PER_KEY_SQL = (
    f"SELECT {VERSION_SELECT} FROM "
    f"({_latest(_extract(_ts(catalog.EXTRACT_WATERMARK), _ts(catalog.RUN_TIME)))})")

CUSTOMERS_SNAPSHOT_AS_OF_SQL = (
    f"SELECT {VERSION_SELECT} FROM "
    f"({_latest(f'SELECT * FROM customer_versions WHERE committed_at <= {_ts(catalog.RUN_TIME)}')})")

CDC_UPSERT_BY_KEY_SQL = f"""WITH stored AS ({_latest(f'SELECT * FROM customer_versions WHERE committed_at <= {_ts(catalog.EXTRACT_WATERMARK)}')}),
delta AS ({_latest(_extract(_ts(catalog.EXTRACT_WATERMARK), _ts(catalog.RUN_TIME)))})
SELECT {VERSION_SELECT} FROM stored WHERE customer_id NOT IN (SELECT customer_id FROM delta)
UNION ALL
SELECT {VERSION_SELECT} FROM delta"""


def _iso(value: dt.datetime) -> str:
    return value.astimezone(dt.timezone.utc).strftime("%Y-%m-%dT%H:%M:%S.%f")


def sync_sql(run_time: dt.datetime, lookback: dt.timedelta = dt.timedelta(0),
             extract_time: dt.datetime | None = None) -> str:
    """Snapshot after an ingest run at ``run_time`` that starts from the state at its watermark.

    The state holds the newest version per customer committed by the
    watermark (written with that watermark as its ``processed_at``); the
    changes are those committed by ``extract_time`` (default ``run_time``)
    and changed after the watermark minus ``lookback``.
    """
    extract_time = extract_time or run_time
    w = _watermark_before(_ts(run_time))
    since = f"({w} - INTERVAL '{int(lookback.total_seconds())} seconds')"
    return f"""WITH stored AS ({_latest(f'SELECT * FROM customer_versions WHERE committed_at <= {w} AND updated_at IS NOT NULL')}),
delta AS ({_latest(_extract(since, _ts(extract_time)))}),
merged AS (SELECT *, false AS _new FROM stored WHERE customer_id NOT IN (SELECT customer_id FROM delta)
           UNION ALL SELECT *, true FROM delta)
SELECT customer_id, {SOURCE_COLUMNS},
       first_name || ' ' || last_name AS full_name,
       coalesce(customer_segment = 'premium', false) AS is_premium,
       CASE WHEN _new THEN '{_iso(extract_time)}'
            ELSE strftime({_utc(w)}, '%Y-%m-%dT%H:%M:%S.%f') END AS processed_at,
       CAST(year({_utc('updated_at')}) AS VARCHAR) AS year,
       CAST(month({_utc('updated_at')}) AS VARCHAR) AS month
FROM merged"""


CDC_INITIAL_LOAD_SQL = f"""WITH delta AS ({_latest(_extract("TIMESTAMPTZ '1900-01-01 00:00:00+00'", _ts(catalog.RUN_TIME)))})
SELECT customer_id, {SOURCE_COLUMNS},
       first_name || ' ' || last_name AS full_name,
       coalesce(customer_segment = 'premium', false) AS is_premium,
       '{_iso(catalog.RUN_TIME)}' AS processed_at,
       CAST(year({_utc('updated_at')}) AS VARCHAR) AS year,
       CAST(month({_utc('updated_at')}) AS VARCHAR) AS month
FROM delta"""


CDC_TOUCHED_PARTITIONS_SQL = f"""WITH w AS (SELECT {_watermark_before(_ts(catalog.RUN_TIME))} AS w),
stored AS ({_latest(f"SELECT * FROM customer_versions WHERE committed_at <= (SELECT w FROM w) AND updated_at IS NOT NULL")}),
delta AS ({_latest(_extract("(SELECT w FROM w)", _ts(catalog.RUN_TIME)))}),
merged AS (SELECT * FROM stored WHERE customer_id NOT IN (SELECT customer_id FROM delta)
           UNION ALL SELECT * FROM delta),
part AS (
  SELECT 'before' AS side, customer_id, CAST(year({_utc('updated_at')}) AS VARCHAR) AS year,
         CAST(month({_utc('updated_at')}) AS VARCHAR) AS month FROM stored
  UNION ALL
  SELECT 'after', customer_id, CAST(year({_utc('updated_at')}) AS VARCHAR),
         CAST(month({_utc('updated_at')}) AS VARCHAR) FROM merged
  UNION ALL
  SELECT 'delta', customer_id, CAST(year({_utc('updated_at')}) AS VARCHAR),
         CAST(month({_utc('updated_at')}) AS VARCHAR) FROM delta)
SELECT year, month,
       count(*) FILTER (WHERE side = 'before') AS rows_before,
       count(*) FILTER (WHERE side = 'after') AS rows_after,
       (count(*) FILTER (WHERE side = 'delta') > 0
        OR count(*) FILTER (WHERE side = 'before' AND customer_id IN (SELECT customer_id FROM delta)) > 0) AS touched,
       (count(*) FILTER (WHERE side = 'before') > 0 AND count(*) FILTER (WHERE side = 'after') = 0) AS emptied
FROM part
GROUP BY year, month
HAVING count(*) FILTER (WHERE side IN ('before', 'after')) > 0"""

CDC_WATERMARK_LOOKUP_SQL = f"""WITH log AS (SELECT DISTINCT * FROM cdc_runs),
runs AS (
  SELECT job_name, run_id, {_parsed('run_id')} AS run_time,
         CASE WHEN bool_or(status = 'FAILED') THEN 'FAILED' ELSE min(status) END AS status
  FROM log GROUP BY job_name, run_id),
wm AS (
  SELECT j.job_name,
         coalesce((SELECT max({_parsed('l.last_run_timestamp')}) FROM log l
                   WHERE l.job_name = j.job_name AND l.status = 'SUCCESS'),
                  TIMESTAMPTZ '1900-01-01 00:00:00+00') AS watermark
  FROM (SELECT DISTINCT job_name FROM log) j)
SELECT w.job_name, {_utc('w.watermark')} AS watermark,
       (SELECT r.run_id FROM runs r WHERE r.job_name = w.job_name
        ORDER BY r.run_time DESC NULLS LAST, r.run_id DESC LIMIT 1) AS last_run_id,
       (SELECT r.status FROM runs r WHERE r.job_name = w.job_name
        ORDER BY r.run_time DESC NULLS LAST, r.run_id DESC LIMIT 1) AS last_status,
       (SELECT count(DISTINCT r.run_id) FROM runs r WHERE r.job_name = w.job_name
        AND r.status = 'FAILED' AND r.run_time > w.watermark) AS failed_after
FROM wm w"""

CDC_RUN_SUMMARY_SQL = f"""WITH log AS (SELECT DISTINCT *, {_utc(_parsed('run_id'))} AS t FROM cdc_runs)
SELECT job_name, CAST(year(t) AS INTEGER) AS run_year, CAST(month(t) AS INTEGER) AS run_month,
       count(DISTINCT run_id) AS runs,
       count(DISTINCT run_id) FILTER (WHERE status = 'FAILED') AS failed_runs,
       count(DISTINCT run_id) FILTER (WHERE status = 'SUCCESS' AND records_processed = 0) AS empty_runs,
       CAST(coalesce(sum(records_processed) FILTER (WHERE status = 'SUCCESS'), 0) AS BIGINT) AS records
FROM log GROUP BY job_name, year(t), month(t)"""

CDC_MISSED_LATE_COMMITS_SQL = f"""WITH wms AS ({_SUCCESS_WMS}),
candidates AS (
  SELECT v.change_id, v.customer_id, v.updated_at, v.committed_at, min(w.wm) AS passed_by
  FROM customer_versions v JOIN wms w ON w.wm >= v.updated_at
  WHERE v.updated_at IS NOT NULL AND v.committed_at <= (SELECT max(wm) FROM wms)
  GROUP BY v.change_id, v.customer_id, v.updated_at, v.committed_at)
SELECT change_id, customer_id, {_utc('updated_at')} AS updated_at, {_utc('committed_at')} AS committed_at,
       {_utc('passed_by')} AS passed_by
FROM candidates WHERE passed_by < committed_at"""

_REPLAYED_CTE = f"""wms AS ({_SUCCESS_WMS}),
extracted AS (
  SELECT v.* FROM customer_versions v
  WHERE v.updated_at IS NOT NULL AND v.committed_at <= (SELECT max(wm) FROM wms)
    AND v.updated_at > coalesce((SELECT max(wm) FROM wms WHERE wm < v.committed_at),
                                TIMESTAMPTZ '1900-01-01 00:00:00+00')),
replayed AS ({_latest('SELECT * FROM extracted')})"""

CDC_REPLAY_RUNS_SQL = f"WITH {_REPLAYED_CTE} SELECT {VERSION_SELECT} FROM replayed"

CDC_SNAPSHOT_DRIFT_SQL = f"""WITH {_REPLAYED_CTE},
truth AS ({_latest("SELECT * FROM customer_versions WHERE committed_at <= (SELECT coalesce(max(wm), TIMESTAMPTZ '1900-01-01 00:00:00+00') FROM wms)")})
SELECT t.customer_id,
       CASE WHEN r.customer_id IS NULL THEN 'missing' ELSE 'stale' END AS kind,
       r.change_id AS replay_change_id, t.change_id AS source_change_id,
       {_utc('r.updated_at')} AS replay_updated_at, {_utc('t.updated_at')} AS source_updated_at
FROM truth t LEFT JOIN replayed r ON t.customer_id = r.customer_id
WHERE r.customer_id IS NULL OR r.change_id <> t.change_id"""

SALES_INCREMENTAL_EXTRACT_SQL = (
    f"SELECT {SALES_SELECT} FROM store_sales WHERE ss_loaded_at > {_ts(catalog.EXTRACT_WATERMARK)} "
    f"AND ss_loaded_at <= {_ts(catalog.RUN_TIME)}")

_SALE_DATE = "(DATE '1970-01-01' + CAST(ss_sold_date_sk - 2440588 AS INTEGER))"

LATE_LANDING_SALES_SQL = f"""SELECT CAST(year({_SALE_DATE}) AS INTEGER) AS sale_year,
       CAST(month({_SALE_DATE}) AS INTEGER) AS sale_month, count(*) AS lines,
       count(*) FILTER (WHERE date_diff('day', {_SALE_DATE}, CAST({_utc('ss_loaded_at')} AS DATE)) > 2) AS late_lines,
       CAST(max(date_diff('day', {_SALE_DATE}, CAST({_utc('ss_loaded_at')} AS DATE))) AS INTEGER) AS max_delay_days
FROM store_sales GROUP BY 1, 2"""

DUPLICATE_SALES_LINES_SQL = f"""SELECT CAST(year({_SALE_DATE}) AS INTEGER) AS sale_year,
       CAST(month({_SALE_DATE}) AS INTEGER) AS sale_month,
       CAST(sum(n) AS BIGINT) AS lines, count(*) AS distinct_lines,
       CAST(sum(n) - count(*) AS BIGINT) AS repeated_lines
FROM (SELECT *, count(*) AS n FROM store_sales GROUP BY ALL)
GROUP BY 1, 2"""

CDC_COMMIT_DELAY_SQL = f"""WITH per_time AS (
  SELECT customer_id, updated_at, count(*) AS n,
         count(*) FILTER (WHERE epoch_us(committed_at) - epoch_us(updated_at) > 3600000000) AS late,
         max(epoch_us(committed_at) - epoch_us(updated_at)) AS max_delay_us
  FROM customer_versions WHERE updated_at IS NOT NULL GROUP BY customer_id, updated_at)
SELECT CAST(year({_utc('updated_at')}) AS INTEGER) AS year, CAST(month({_utc('updated_at')}) AS INTEGER) AS month,
       CAST(sum(n) AS BIGINT) AS versions, CAST(sum(late) AS BIGINT) AS late_versions,
       CAST(floor(max(max_delay_us) / 1000000) AS BIGINT) AS max_delay_seconds,
       CAST(coalesce(sum(n) FILTER (WHERE n > 1), 0) AS BIGINT) AS same_time_versions
FROM per_time GROUP BY 1, 2"""

CATEGORY_VARIANTS_SQL = """WITH texts AS (
  SELECT i_category, count(*) AS products, lower(trim(i_category, ' ')) AS normalized_category
  FROM products WHERE i_category IS NOT NULL GROUP BY i_category),
shared AS (SELECT normalized_category FROM texts GROUP BY normalized_category HAVING count(*) > 1),
lines AS (SELECT p.i_category, count(*) AS n FROM store_sales s JOIN products p ON s.ss_item_sk = p.i_item_sk
          GROUP BY p.i_category)
SELECT t.normalized_category, t.i_category, t.products, CAST(coalesce(l.n, 0) AS BIGINT) AS sales_lines
FROM texts t JOIN shared USING (normalized_category) LEFT JOIN lines l ON l.i_category = t.i_category"""

PRODUCT_PRICE_ISSUES_SQL = """WITH issues AS (
  SELECT i_item_sk, i_product_name, i_category, i_current_price, i_wholesale_cost, 'missing_cost' AS issue
  FROM products WHERE i_wholesale_cost IS NULL
  UNION ALL
  SELECT i_item_sk, i_product_name, i_category, i_current_price, i_wholesale_cost, 'zero_price'
  FROM products WHERE i_current_price = 0
  UNION ALL
  SELECT i_item_sk, i_product_name, i_category, i_current_price, i_wholesale_cost, 'cost_above_price'
  FROM products WHERE i_wholesale_cost > i_current_price),
per_item AS (SELECT ss_item_sk, count(*) AS n, sum(ss_net_paid) AS revenue FROM store_sales GROUP BY ss_item_sk)
SELECT i.*, CAST(coalesce(p.n, 0) AS BIGINT) AS sales_lines, CAST(p.revenue AS DECIMAL(22,2)) AS revenue
FROM issues i LEFT JOIN per_item p ON p.ss_item_sk = i.i_item_sk"""

def _changes_sql() -> str:
    from lakemetrics.plans.reports import PROFILE_FIELDS

    sets = ", ".join(f"list_sort(list_distinct(list({c}))) AS {c}" for c in PROFILE_FIELDS)
    lags = ", ".join(f"lag({c}) OVER w AS prev_{c}" for c in PROFILE_FIELDS)
    changed = ", ".join(f"CASE WHEN {c} IS DISTINCT FROM prev_{c} THEN '{c}' END"
                        for c in sorted(PROFILE_FIELDS))
    return f"""WITH {_cleansed_cte(catalog.REPORT_DATE, catalog.REPORT_TIME)},
per_month AS (
  SELECT c_customer_sk, year, month, CAST(year AS INTEGER) * 100 + CAST(month AS INTEGER) AS p, {sets}
  FROM cleansed GROUP BY c_customer_sk, year, month),
with_prev AS (
  SELECT *, lag(year) OVER w AS prev_year, lag(month) OVER w AS prev_month, {lags}
  FROM per_month WINDOW w AS (PARTITION BY c_customer_sk ORDER BY p)),
diffs AS (
  SELECT c_customer_sk, year, month, prev_year, prev_month,
         list_filter([{changed}], lambda x: x IS NOT NULL) AS changed_fields
  FROM with_prev WHERE prev_year IS NOT NULL)
SELECT c_customer_sk, year, month, prev_year, prev_month, changed_fields,
       CAST(len(changed_fields) AS INTEGER) AS n_changed
FROM diffs WHERE len(changed_fields) > 0"""


PROCESSED_CUSTOMERS_CHANGES_SQL = _changes_sql()

CDC_STREAM_UPSERT_SQL = f"SELECT {VERSION_SELECT} FROM ({_latest('SELECT * FROM customer_versions')})"

_SOLD_MONTH = f"CAST(date_trunc('month', {_SALE_DATE}) AS DATE)"

REVENUE_BY_SEGMENT_AT_SALE_SQL = f"""
WITH lines AS (
  SELECT ss_customer_sk, ss_net_paid, {_SOLD_MONTH} AS sold_month,
         (SELECT max(struct_pack(t := updated_at, c := change_id)) FROM customer_versions v
          WHERE v.customer_id = s.ss_customer_sk
            AND v.updated_at AT TIME ZONE 'UTC' < {_SALE_DATE} + INTERVAL 1 DAY) AS newest
  FROM store_sales s)
SELECT sold_month, newest IS NOT NULL AS has_profile, v.customer_segment, count(*) AS lines,
       count(DISTINCT ss_customer_sk) AS customers, CAST(sum(ss_net_paid) AS DECIMAL(22,2)) AS revenue
FROM lines LEFT JOIN customer_versions v ON v.change_id = newest.c
GROUP BY ALL"""

# A version was current at its own commit, or never: only newer ones follow it.
CUSTOMER_HISTORY_SQL = f"""
WITH current AS (
  SELECT * FROM customer_versions v WHERE NOT EXISTS (
    SELECT 1 FROM customer_versions o
    WHERE o.customer_id = v.customer_id AND o.committed_at <= v.committed_at
      AND (coalesce(o.updated_at, TIMESTAMPTZ '0001-01-01 00:00:00+00'), o.change_id)
        > (coalesce(v.updated_at, TIMESTAMPTZ '0001-01-01 00:00:00+00'), v.change_id)))
SELECT customer_id, CAST(row_number() OVER c AS INTEGER) AS version_no, change_id, first_name, last_name, email, phone,
       country, customer_segment, lifetime_value, {_utc("created_at")} AS created_at, {_utc("updated_at")} AS updated_at,
       {_utc("committed_at")} AS valid_from, {_utc("lead(committed_at) OVER c")} AS valid_to
FROM current WINDOW c AS (PARTITION BY customer_id ORDER BY committed_at)"""

CUSTOMER_COHORT_RETENTION_SQL = f"""
WITH lines AS (SELECT ss_customer_sk AS customer, {_SOLD_MONTH} AS month, ss_net_paid FROM store_sales
               WHERE ss_customer_sk IS NOT NULL),
cohorts AS (SELECT customer, min(month) AS cohort_month FROM lines GROUP BY customer),
sizes AS (SELECT cohort_month, count(*) AS cohort_customers FROM cohorts GROUP BY cohort_month)
SELECT cohort_month, CAST(date_diff('month', cohort_month, month) AS INTEGER) AS months_since, cohort_customers,
       count(DISTINCT customer) AS active_customers, count(DISTINCT customer) / cohort_customers AS retention,
       CAST(sum(ss_net_paid) AS DECIMAL(22,2)) AS revenue
FROM lines JOIN cohorts USING (customer) JOIN sizes USING (cohort_month)
GROUP BY cohort_month, month, cohort_customers"""

PURCHASE_SPELLS_SQL = f"""
WITH days AS (SELECT DISTINCT ss_customer_sk, ss_sold_date_sk AS day FROM store_sales),
gaps AS (SELECT *, day - lag(day) OVER (PARTITION BY ss_customer_sk ORDER BY day) AS gap FROM days),
numbered AS (SELECT *, 1 + count(*) FILTER (gap > {catalog.SPELL_GAP_DAYS}) OVER (
               PARTITION BY ss_customer_sk ORDER BY day) AS spell_no FROM gaps)
SELECT n.ss_customer_sk, CAST(spell_no AS INTEGER) AS spell_no, min(day) AS first_date_sk, max(day) AS last_date_sk,
       count(DISTINCT day) AS purchase_days, count(*) AS lines, CAST(sum(ss_net_paid) AS DECIMAL(22,2)) AS revenue,
       max(CASE WHEN gap > {catalog.SPELL_GAP_DAYS} THEN gap END) AS days_since_previous
FROM numbered n JOIN store_sales s ON s.ss_customer_sk IS NOT DISTINCT FROM n.ss_customer_sk AND s.ss_sold_date_sk = day
GROUP BY n.ss_customer_sk, spell_no"""

PRODUCTS_BOUGHT_TOGETHER_SQL = f"""
WITH lines AS (SELECT DISTINCT ss_ticket_number AS ticket, ss_item_sk AS item FROM store_sales
               WHERE ss_ticket_number IS NOT NULL AND ss_item_sk IS NOT NULL),
items AS (SELECT item, count(*) AS tickets FROM lines GROUP BY item),
pairs AS (SELECT a.item AS item_a, b.item AS item_b, count(*) AS tickets_together
          FROM lines a JOIN lines b ON a.ticket = b.ticket AND a.item < b.item
          GROUP BY ALL HAVING count(*) >= {catalog.MIN_TICKETS})
SELECT item_a, item_b, tickets_together, a.tickets AS tickets_a, b.tickets AS tickets_b,
       tickets_together * (SELECT count(DISTINCT ticket) FROM lines)::DOUBLE / (a.tickets::DOUBLE * b.tickets) AS lift
FROM pairs JOIN items a ON a.item = item_a JOIN items b ON b.item = item_b"""

DAILY_SALES_CLOSE_STREAM_SQL = f"""
WITH lines AS (SELECT *, epoch_us(ss_loaded_at) AS landed, (ss_sold_date_sk - 2440588 + 1) * 86400000000
                         + {catalog.CLOSE_GRACE.days} * 86400000000 AS closes FROM store_sales)
SELECT ss_sold_date_sk, count(*) AS lines, count(DISTINCT ss_ticket_number) AS tickets,
       CAST(sum(ss_quantity) AS BIGINT) AS units, CAST(sum(ss_net_paid) AS DECIMAL(22,2)) AS revenue
FROM lines WHERE landed < closes AND closes <= (SELECT max(landed) FROM lines)
GROUP BY ss_sold_date_sk"""

_LOAD_TIMES = ", ".join(f"({_ts(at)})" for at in catalog.LOAD_TIMES)

SALES_LAYER_LOAD_SQL = f"""
WITH loads(load_time) AS (VALUES {_LOAD_TIMES}),
lines AS (SELECT s.*, l.load_time FROM store_sales s ASOF JOIN loads l ON s.ss_loaded_at <= l.load_time)
SELECT CAST(year({_SALE_DATE}) AS INTEGER) AS year, CAST(month({_SALE_DATE}) AS INTEGER) AS month, count(*) AS lines,
       CAST(sum(ss_net_paid) AS DECIMAL(22,2)) AS revenue, count(DISTINCT load_time) AS loads, max(load_time) AS last_load
FROM lines GROUP BY ALL"""

# Query name -> SQL, for the queries whose result SQL states exactly.
ORACLE_SQL = {
    "enrich_sales": ENRICH_SALES_SQL,
    "customer_stats": CUSTOMER_STATS_SQL,
    "rfm_scores": RFM_SCORES_SQL,
    "rfm_scores_newest_high": RFM_SCORES_NEWEST_HIGH_SQL,
    "rfm_scores_known_customers": RFM_SCORES_KNOWN_CUSTOMERS_SQL,
    "rfm_scores_as_of": RFM_SCORES_AS_OF_SQL,
    "revenue_ranking": REVENUE_RANKING_SQL,
    "category_spend": CATEGORY_SPEND_SQL,
    "preferred_category": PREFERRED_CATEGORY_SQL,
    "preferred_category_single": PREFERRED_CATEGORY_SINGLE_SQL,
    "customer_360": CUSTOMER_360_SQL,
    "customer_360_history": CUSTOMER_360_HISTORY_SQL,
    "product_metrics": PRODUCT_METRICS_SQL,
    "curated_refresh": CURATED_REFRESH_SQL,
    "top_customers_by_spend": TOP_CUSTOMERS_BY_SPEND_SQL,
    "rfm_segment_summary": RFM_SEGMENT_SUMMARY_SQL,
    "rfm_segment_transitions": RFM_SEGMENT_TRANSITIONS_SQL,
    "segment_category_mix": SEGMENT_CATEGORY_MIX_SQL,
    "non_buying_customers": NON_BUYING_CUSTOMERS_SQL,
    "unknown_customer_sales": UNKNOWN_CUSTOMER_SALES_SQL,
    "unknown_item_sales": UNKNOWN_ITEM_SALES_SQL,
    "unsold_products": UNSOLD_PRODUCTS_SQL,
    "category_performance": CATEGORY_PERFORMANCE_SQL,
    "top_products_per_category": TOP_PRODUCTS_PER_CATEGORY_SQL,
    "customers_raw_to_processed": CUSTOMERS_RAW_TO_PROCESSED_SQL,
    "cleanse_all_months": CLEANSE_ALL_MONTHS_SQL,
    "processed_customers_current": PROCESSED_CUSTOMERS_CURRENT_SQL,
    "cleanse_quality_gate": CLEANSE_QUALITY_GATE_SQL,
    "raw_customers_profile": RAW_CUSTOMERS_PROFILE_SQL,
    "cdc_watermark_lookup": CDC_WATERMARK_LOOKUP_SQL,
    "cdc_run_summary": CDC_RUN_SUMMARY_SQL,
    "cdc_incremental_extract": CDC_INCREMENTAL_EXTRACT_SQL,
    "cdc_latest_per_key": CDC_LATEST_PER_KEY_SQL,
    "customers_snapshot_as_of": CUSTOMERS_SNAPSHOT_AS_OF_SQL,
    "cdc_upsert_by_key": CDC_UPSERT_BY_KEY_SQL,
    "cdc_touched_partitions": CDC_TOUCHED_PARTITIONS_SQL,
    "cdc_initial_load": CDC_INITIAL_LOAD_SQL,
    "cdc_replay_runs": CDC_REPLAY_RUNS_SQL,
    "cdc_missed_late_commits": CDC_MISSED_LATE_COMMITS_SQL,
    "cdc_snapshot_drift": CDC_SNAPSHOT_DRIFT_SQL,
    "sales_incremental_extract": SALES_INCREMENTAL_EXTRACT_SQL,
    "cdc_stream_upsert": CDC_STREAM_UPSERT_SQL,
    "sales_stream_customer_stats": CUSTOMER_STATS_SQL,
    "late_landing_sales": LATE_LANDING_SALES_SQL,
    "duplicate_sales_lines": DUPLICATE_SALES_LINES_SQL,
    "cdc_commit_delay": CDC_COMMIT_DELAY_SQL,
    "category_variants": CATEGORY_VARIANTS_SQL,
    "product_price_issues": PRODUCT_PRICE_ISSUES_SQL,
    "processed_customers_changes": PROCESSED_CUSTOMERS_CHANGES_SQL,
    "revenue_by_segment_at_sale": REVENUE_BY_SEGMENT_AT_SALE_SQL,
    "customer_history": CUSTOMER_HISTORY_SQL,
    "customer_cohort_retention": CUSTOMER_COHORT_RETENTION_SQL,
    "purchase_spells": PURCHASE_SPELLS_SQL,
    "products_bought_together": PRODUCTS_BOUGHT_TOGETHER_SQL,
    "sales_layer_load": SALES_LAYER_LOAD_SQL,
    "daily_sales_close_stream": DAILY_SALES_CLOSE_STREAM_SQL,
}
