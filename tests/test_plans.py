"""Physical plans: broadcast joins, pushed filters, pruned columns."""

import datetime as dt

from lakemetrics.plans import catalog, cleanse, curate
from lakemetrics.sources.tables import read_table, table_path


def plan_text(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_enrich_broadcasts_products(spark, small_dir):
    plan = plan_text(catalog.enrich_sales(spark, small_dir))
    assert "BroadcastHashJoin" in plan or "BroadcastExchange" in plan


def test_extract_pushes_time_filters(spark, small_dir):
    plan = plan_text(catalog.cdc_incremental_extract(spark, small_dir))
    assert "PushedFilters" in plan and "updated_at" in plan.split("PushedFilters")[1]


def test_month_read_pushes_partition_filter(spark, small_dir):
    raw = cleanse.read_raw_month(spark, table_path(small_dir, "raw_customers"), "2024", "6")
    plan = plan_text(raw)
    assert "EqualTo(year,2024)" in plan and "EqualTo(month,6)" in plan


def test_product_metrics_reads_only_needed_columns(spark, small_dir):
    sales = read_table(spark, small_dir, "store_sales")
    plan = plan_text(curate.item_measures(curate.item_customer_partials(sales)))
    assert "ss_sales_price" in plan
    assert "ss_loaded_at" not in plan and "is_profitable" not in plan


def test_watermark_lookup_joins_by_broadcast(spark, small_dir):
    plan = plan_text(catalog.cdc_missed_late_commits(spark, small_dir))
    assert "BroadcastHashJoin" in plan


def test_ingest_plan_broadcasts_changed_keys(spark, small_dir):
    import datetime as dt

    from pyspark.sql import functions as F

    from lakemetrics.plans import ingest
    from lakemetrics.sources import runlog

    versions = read_table(spark, small_dir, "customer_versions")
    delta = ingest.reduce_changes(versions, runlog.EPOCH_WATERMARK,
                                  dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc))
    new_rows = ingest.derive_snapshot_columns(delta, dt.datetime(2024, 1, 1))
    stored = new_rows.select(*[f.name for f in ingest.SNAPSHOT_SCHEMA.fields])
    plan = plan_text(ingest.partition_plan(stored, new_rows, F.broadcast(delta.select(ingest.KEY))))
    assert "BroadcastHashJoin" in plan


def test_broadcast_is_size_checked(spark):
    from pyspark.sql import functions as F

    from lakemetrics.operators.joins import broadcast_if_small, estimated_size

    # Made-up dimension with long names: few rows, many bytes.
    dim = spark.range(1000).select(F.col("id").alias("k"), F.repeat(F.lit("x"), 500).alias("name"))
    rows, size = estimated_size(dim)
    assert rows == 1000 and size >= 500_000
    def hinted(df):
        return "broadcast" in df._jdf.queryExecution().analyzed().toString().lower()

    assert hinted(broadcast_if_small(dim))
    assert not hinted(broadcast_if_small(dim, max_bytes=100_000))
    assert not hinted(broadcast_if_small(dim, max_rows=999))


def test_scores_and_product_ranks_avoid_single_task_windows(spark, small_dir):
    sales = read_table(spark, small_dir, "store_sales")
    products = read_table(spark, small_dir, "products")
    stats = curate.customer_stats(curate.enrich_sales(sales, products))
    scored = curate.score_customers(stats, num_partitions=4)
    metrics = curate.product_metrics(sales, products, dt.datetime(2024, 1, 1))
    for df in (scored, metrics):
        plan = plan_text(df)
        assert "SinglePartition" not in plan
        assert "Window" not in plan


def test_dated_snapshots_read_the_sales_once(spark, small_dir, monkeypatch):
    read = []
    monkeypatch.setattr(catalog, "_sales", lambda *args: read.append(args) or read_table(*args, "store_sales"))
    assert catalog.customer_360_history(spark, small_dir).select("snapshot_date").distinct().count() == 2
    assert len(read) == 1


def test_merged_partials_roll_up_to_customers_in_one_shuffle(spark, small_dir):
    partials = curate.customer_category_partials(catalog.enrich_sales(spark, small_dir), "ss_loaded_at").localCheckpoint()
    plan = plan_text(curate.stats_from_partials(curate.merged_category_partials(partials)))
    assert plan.count("Exchange") == 1
