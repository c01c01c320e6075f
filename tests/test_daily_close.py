"""Daily sales published by a stream as days close, whatever the batches, stops and restarts."""

import os

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from lakemetrics.plans import catalog_sql
from lakemetrics.sources.tables import read_table
from lakemetrics.streaming import jobs
from tests.compare import diff, duckdb_connection

PARTS = 4


def land(sales, folder, parts):
    """Write the lines of the given quarters of the loading period, one folder for each."""
    first, last = sales.agg(F.min(F.unix_micros("ss_loaded_at")), F.max(F.unix_micros("ss_loaded_at"))).first()
    part = F.least(F.lit(PARTS - 1), F.floor((F.unix_micros("ss_loaded_at") - first) * PARTS / (last - first)))
    for n in parts:
        sales.where(part == n).coalesce(1).write.parquet(os.path.join(folder, f"part{n}"))


def run(spark, tmp_dir):
    jobs.stream_daily_sales(spark, os.path.join(tmp_dir, "landing", "part*"), os.path.join(tmp_dir, "out"),
                            os.path.join(tmp_dir, "checkpoint"), max_files_per_trigger=1).awaitTermination()


# Where the run is stopped: before the published days are noted, or after it, before their lines are cleared.
@pytest.mark.parametrize("stopped_at", ["replace_partition", "replace_table"])
def test_days_are_published_once_and_no_line_is_lost(spark, small_dir, tmp_dir, monkeypatch, stopped_at):
    sales = read_table(spark, small_dir, "store_sales")
    landing, out = os.path.join(tmp_dir, "landing"), os.path.join(tmp_dir, "out")
    land(sales, landing, [0, 1])
    run(spark, tmp_dir)
    published = {tuple(r) for r in jobs.read_daily_sales(spark, out).collect()}
    assert published

    def stop(*args):
        raise RuntimeError("stopped")

    land(sales, landing, [2, 3])
    with monkeypatch.context() as patch:
        patch.setattr(jobs, stopped_at, stop)
        with pytest.raises(StreamingQueryException):
            run(spark, tmp_dir)
    run(spark, tmp_dir)

    daily = jobs.read_daily_sales(spark, out)
    assert published <= {tuple(r) for r in daily.collect()}
    only_stream, only_sql, _, _ = diff(daily, duckdb_connection(small_dir), catalog_sql.DAILY_SALES_CLOSE_STREAM_SQL)
    assert not only_stream and not only_sql

    late, waiting = jobs.read_late_lines(spark, out), jobs.read_open_lines(spark, out)
    assert daily.agg(F.sum("lines")).first()[0] + late.count() + waiting.count() == sales.count()
    assert late.exceptAll(sales).isEmpty()
    assert waiting.join(daily, jobs.DAY).isEmpty()
