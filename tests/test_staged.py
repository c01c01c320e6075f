"""Keyed bucket merges, with and without a publish stopped part-way."""

import glob
import os

import pytest

from lakemetrics.sources import staged

from .stopping import stop_after

SCHEMA = "k bigint, v string"


def frame(spark, rows):
    return spark.createDataFrame(rows, SCHEMA)


def table(spark, path):
    return sorted((r["k"] if r["k"] is not None else -1, r["v"])
                  for r in staged.read_bucketed(spark, path, frame(spark, []).schema).collect())


def test_merges_replace_keys_and_keep_the_rest(spark, tmp_dir):
    path = os.path.join(tmp_dir, "t")
    schema = frame(spark, []).schema
    staged.merge_by_key(spark, path, frame(spark, [(k, "a") for k in range(20)] + [(None, "a")]),
                        ["k"], schema, 4)
    staged.merge_by_key(spark, path, frame(spark, [(3, "b"), (25, "b"), (None, "b")]), ["k"], schema, 4)
    want = sorted([(k, "a") for k in range(20) if k != 3] + [(3, "b"), (25, "b"), (-1, "b")])
    assert table(spark, path) == want


def test_stopped_publish_is_finished_by_the_next_merge(spark, tmp_dir, monkeypatch):
    clean, stopped = os.path.join(tmp_dir, "clean"), os.path.join(tmp_dir, "stopped")
    schema = frame(spark, []).schema
    first = frame(spark, [(k, "a") for k in range(40)])
    second = frame(spark, [(k, "b") for k in range(0, 40, 3)])
    third = frame(spark, [(k, "c") for k in range(0, 40, 7)])
    for path in (clean, stopped):
        staged.merge_by_key(spark, path, first, ["k"], schema, 8)
    staged.merge_by_key(spark, clean, second, ["k"], schema, 8)
    with monkeypatch.context() as patch:
        patch.setattr(staged, "replace_partitions", stop_after(1, schema))
        with pytest.raises(OSError):
            staged.merge_by_key(spark, stopped, second, ["k"], schema, 8)
    assert len(table(spark, stopped)) < 40
    for path in (clean, stopped):
        staged.merge_by_key(spark, path, third, ["k"], schema, 8)
    assert table(spark, stopped) == table(spark, clean)
    assert len(table(spark, clean)) == 40


def test_journal_does_not_grow(spark, tmp_dir):
    path, schema = os.path.join(tmp_dir, "t"), frame(spark, []).schema
    sizes = []
    for value in "abcdef":
        staged.merge_by_key(spark, path, frame(spark, [(k, value) for k in range(9)]), ["k"], schema, 4)
        sizes.append(len(glob.glob(os.path.join(path, staged.STAGING_DIR, "pending", "*.parquet"))))
    assert max(sizes) <= 1
    assert staged.pending(spark, path) == []


def test_merge_touches_a_thousand_buckets(spark, tmp_dir):
    path, schema = os.path.join(tmp_dir, "t"), frame(spark, []).schema
    keys = spark.range(6000).selectExpr("id as k")
    staged.merge_by_key(spark, path, keys.selectExpr("k", "'a' as v"), ["k"], schema, 1024)
    touched = staged.merge_by_key(spark, path, keys.selectExpr("k", "'b' as v"), ["k"], schema, 1024)
    assert len(touched) > 1000
    assert table(spark, path) == [(k, "b") for k in range(6000)]
