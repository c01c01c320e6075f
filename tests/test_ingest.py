"""State sequences of the ingest job on small, made-up change logs."""

import datetime as dt
import glob
import os
from decimal import Decimal as D

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from lakemetrics.operators import incremental
from lakemetrics.plans import ingest
from lakemetrics.schemas import CUSTOMER_VERSIONS, RUN_LOG
from lakemetrics.sources import runlog, staged

from .stopping import stop_after

UTC = dt.timezone.utc


def t(month, day, hour=0):
    return dt.datetime(2024, month, day, hour, tzinfo=UTC)


def version(change_id, key, updated, committed=None, name="Ann"):
    return (change_id, key, name, "Lee", f"c{key}@mail.test", "555", "Japan", "premium",
            D("1.00"), t(1, 1), updated, committed or updated)


def snapshot(spark, target):
    rows = ingest.snapshot_rows(spark, target).collect()
    return sorted((r["customer_id"], r["year"], r["month"]) for r in rows)


def records(spark, log):
    return (runlog.read_run_log(spark, log).orderBy("run_id", "status")
            .select("status", "records_processed", "last_run_timestamp").collect())


def test_run_sequence(spark, tmp_dir):
    target, log = os.path.join(tmp_dir, "snap"), os.path.join(tmp_dir, "log")
    rows = [version(1, 1, t(1, 10)), version(2, 2, t(2, 5))]
    src = lambda r: spark.createDataFrame(r, CUSTOMER_VERSIONS)

    # Run 1: first run, no target yet.
    res = ingest.sync_customers(spark, src(rows), target, log, t(2, 6))
    assert res.records_processed == 2
    assert snapshot(spark, target) == [(1, "2024", "1"), (2, "2024", "2")]

    # Run 2: nothing changed; the snapshot files are untouched.
    before = sorted(glob.glob(os.path.join(target, "year=*", "month=*", "*.parquet")))
    res = ingest.sync_customers(spark, src(rows), target, log, t(2, 7))
    assert res.records_processed == 0
    assert sorted(glob.glob(os.path.join(target, "year=*", "month=*", "*.parquet"))) == before

    # Run 3: key 1 moves to March; January is emptied, not left stale.
    rows.append(version(3, 1, t(3, 1)))
    res = ingest.sync_customers(spark, src(rows), target, log, t(3, 1, 12))
    assert res.emptied == [{"year": "2024", "month": "1"}]
    assert snapshot(spark, target) == [(1, "2024", "3"), (2, "2024", "2")]

    # Run 4: key 3 arrives but the run fails; the watermark stays.
    rows.append(version(4, 3, t(3, 2)))
    failing = src(rows).withColumn(
        "first_name", F.when(F.col("customer_id") == 3, F.raise_error(F.lit("source read failed")))
        .otherwise(F.col("first_name")))
    with pytest.raises(Exception):
        ingest.sync_customers(spark, failing, target, log, t(3, 2, 12))
    assert snapshot(spark, target) == [(1, "2024", "3"), (2, "2024", "2")]
    log_rows = records(spark, log)
    assert [r["status"] for r in log_rows][-1] == runlog.FAILED
    assert runlog.last_watermark(runlog.read_run_log(spark, log), ingest.JOB_NAME) == t(3, 1, 12)

    # Run 5: the retry picks key 3 up.
    res = ingest.sync_customers(spark, src(rows), target, log, t(3, 2, 13))
    assert res.records_processed == 1
    assert [k for k, _, _ in snapshot(spark, target)] == [1, 2, 3]

    # Run 6: key 4 is stamped before the watermark but commits after it:
    # missed without a lookback, picked up with one.
    rows.append(version(5, 4, t(3, 2, 6), committed=t(3, 2, 14)))
    ingest.sync_customers(spark, src(rows), target, log, t(3, 2, 15))
    assert 4 not in [k for k, _, _ in snapshot(spark, target)]
    ingest.sync_customers(spark, src(rows), target, log, t(3, 2, 16), lookback=dt.timedelta(days=1))
    assert 4 in [k for k, _, _ in snapshot(spark, target)]

    # Run 8: a corrupt target file makes the run fail and leaves it unchanged.
    rows.append(version(6, 5, t(3, 3)))
    victim = sorted(glob.glob(os.path.join(target, "year=2024", "month=3", "*.parquet")))[0]
    with open(victim, "wb") as fh:
        fh.write(b"made-up corrupt bytes for the test")
    with pytest.raises(Exception):
        ingest.sync_customers(spark, src(rows), target, log, t(3, 4))
    assert records(spark, log)[-1]["status"] == runlog.FAILED


@pytest.mark.parametrize("stops", [[0], [1, 2]])
def test_restart_after_stop_equals_clean_run(spark, tmp_dir, monkeypatch, stops):
    rows = [version(i, i % 7, t(1 + i % 4, 1 + i % 20)) for i in range(1, 40)]
    versions = spark.createDataFrame(rows, CUSTOMER_VERSIONS)
    clean_t, clean_l = os.path.join(tmp_dir, "a"), os.path.join(tmp_dir, "al")
    stop_t, stop_l = os.path.join(tmp_dir, "b"), os.path.join(tmp_dir, "bl")
    for target, log in [(clean_t, clean_l), (stop_t, stop_l)]:
        ingest.sync_customers(spark, versions.where(F.col("updated_at") < t(2, 1)), target, log, t(2, 1))
    for count in stops:
        with monkeypatch.context() as patch:
            patch.setattr(staged, "replace_partitions", stop_after(count, ingest.SNAPSHOT_DATA_SCHEMA))
            with pytest.raises(OSError):
                ingest.sync_customers(spark, versions, stop_t, stop_l, t(6, 1, count), processed_at=t(6, 1))
    failed = runlog.read_run_log(spark, stop_l).where(F.col("status") == runlog.FAILED).collect()
    assert sorted(r["error_message"] for r in failed) == [
        f"OSError: storage lost after {count} partitions" for count in stops]
    ingest.sync_customers(spark, versions, clean_t, clean_l, t(6, 2), processed_at=t(6, 2))
    ingest.sync_customers(spark, versions, stop_t, stop_l, t(6, 2), processed_at=t(6, 2))
    a = ingest.snapshot_rows(spark, clean_t).collect()
    b = ingest.snapshot_rows(spark, stop_t).collect()
    assert sorted(map(tuple, a)) == sorted(map(tuple, b))
    assert len({r["customer_id"] for r in b}) == len(b)


def test_upsert_laws(spark):
    rows = [version(i, i % 5, t(1 + i % 3, 1 + i)) for i in range(1, 20)]
    versions = spark.createDataFrame(rows, CUSTOMER_VERSIONS)
    stored = incremental.snapshot_as_of(versions.select(*ingest.VERSION_COLUMNS, "committed_at"),
                                        t(2, 1), ["customer_id"], ingest.VERSION_ORDER)
    delta = incremental.latest_per_key(
        incremental.extract_changes(versions, t(2, 1), t(12, 1)).drop("committed_at"),
        ["customer_id"], ingest.VERSION_ORDER)
    once = ingest.upsert_versions(stored, delta)
    twice = ingest.upsert_versions(once, delta)
    assert sorted(map(tuple, once.collect())) == sorted(map(tuple, twice.collect()))
    assert once.select("customer_id").distinct().count() == once.count()


def test_replay_equals_set_based_replay(spark, small_dir, tmp_dir):
    from lakemetrics.sources.tables import read_table
    versions = read_table(spark, small_dir, "customer_versions")
    log = read_table(spark, small_dir, "cdc_runs")
    replayed = ingest.replay_schedule(spark, versions, log, os.path.join(tmp_dir, "log"))
    direct = ingest.replayed_snapshot(versions, log)
    assert sorted(map(tuple, replayed.collect())) == sorted(map(tuple, direct.select(*replayed.columns).collect()))
    n_runs = runlog.successful_watermarks(log, ingest.JOB_NAME).count()
    assert runlog.read_run_log(spark, os.path.join(tmp_dir, "log")).count() == n_runs


def test_batches_stay_few_however_many_runs_there_are():
    for extracted in ([3] * 20_000, [0] * 50 + [500] + [1] * 5_000, [0, 0], [7]):
        batches = ingest.batches_of_runs(extracted, 10)
        assert [run for runs in batches for run in runs] == list(range(len(extracted)))
        assert len(batches) <= 20


def test_turns_replace_what_the_turns_before_left(spark):
    rows = "key int, value string"
    stored = spark.createDataFrame([(1, "a"), (2, "b"), (None, "c")], rows)
    deltas = spark.createDataFrame([(1, "d", 10), (1, "e", 9), (3, "f", 9), (None, "g", 10)], f"{rows}, turn int")
    one_by_one = stored
    for turn in (9, 10):
        one_by_one = incremental.upsert_by_key(one_by_one, deltas.where(f"turn = {turn}").drop("turn"), ["key"])
    got = incremental.upsert_in_turn(stored, deltas, ["key"], "turn")
    assert sorted(map(str, got.collect())) == sorted(map(str, one_by_one.collect()))
    assert {(1, "d"), (2, "b"), (3, "f")} <= set(map(tuple, got.collect()))


def test_replay_hands_its_state_from_batch_to_batch(spark, tmp_dir):
    # Made-up versions; those of customer 0 commit after later ones have been extracted.
    rows = [version(i, i % 6, t(1 + i // 5, 1 + i % 5), *([t(1 + i // 5, 20)] if i % 6 == 0 else [])) for i in range(1, 50)]
    versions = spark.createDataFrame(rows, CUSTOMER_VERSIONS)
    log = spark.createDataFrame([(ingest.JOB_NAME, f"2024-{m:02}-{d:02}-00:00:00", f"2024-{m:02}-{d:02}-00:00:00", "SUCCESS", 0, None)
                                 for m in range(1, 13) for d in (3, 10, 28)], RUN_LOG)
    replayed = ingest.replay_schedule(spark, versions, log, os.path.join(tmp_dir, "log"), least_changes=5)
    direct = ingest.replayed_snapshot(versions, log).select(*replayed.columns)
    assert sorted(map(tuple, replayed.collect())) == sorted(map(tuple, direct.collect()))
    assert runlog.read_run_log(spark, os.path.join(tmp_dir, "log")).count() == 36


def test_run_log_parsing(spark):
    log = spark.createDataFrame(
        [("customers_cdc", "2024-03-01-10:00:00", "2024-03-01-10:00:00", "SUCCESS", 5, None),
         ("customers_cdc", "2024-03-02-10:00:00", "2024-03-02 10:00:00", "SUCCESS", 0, None),
         ("customers_cdc", "2024-03-03-10:00:00", "2024-03-03-10:00:00", "FAILED", 0, "boom")],
        RUN_LOG)
    assert runlog.last_watermark(log, "customers_cdc") == t(3, 2, 10)
    assert runlog.last_watermark(log, "customers_cdc", before=t(3, 2)) == t(3, 1, 10)
    assert runlog.last_watermark(log, "other") == runlog.EPOCH_WATERMARK


@settings(max_examples=3, deadline=None, suppress_health_check=list(HealthCheck))
@given(cuts=st.lists(st.integers(min_value=1, max_value=11), min_size=1, max_size=3, unique=True))
def test_any_run_schedule_gives_the_same_snapshot(spark, cuts):
    import tempfile

    # Made-up versions that commit when they are stamped, so no run misses one.
    rows = [version(i, i % 6, t(1 + i % 12, 1 + (i * 7) % 27)) for i in range(1, 50)]
    versions = spark.createDataFrame(rows, CUSTOMER_VERSIONS)
    ws = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    target, log = os.path.join(ws, "snap"), os.path.join(ws, "log")
    for month in sorted(cuts) + [12]:
        ingest.sync_customers(spark, versions, target, log, t(month, 28), processed_at=t(12, 31))
    got = ingest.read_snapshot(spark, target).select(*ingest.VERSION_COLUMNS).collect()
    want = incremental.snapshot_as_of(versions.select(*ingest.VERSION_COLUMNS, "committed_at"),
                                      t(12, 28), ["customer_id"], ingest.VERSION_ORDER).collect()
    assert sorted(map(tuple, got)) == sorted(map(tuple, want))
