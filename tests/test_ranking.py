"""Distributed positions and ranks equal Spark's single-task window functions."""

import random

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import Window
from pyspark.sql import functions as F

from lakemetrics.operators.ranking import (
    POS, TIE_START, asc, desc, ntile_of_position, ordered_positions, rank_in_group,
)


def window_positions(df, order, tie_prefix):
    """The expected columns, from Spark's own windows."""
    return (df.withColumn(POS, F.row_number().over(Window.orderBy(*[k.expr() for k in order])))
            .withColumn(TIE_START, F.rank().over(Window.orderBy(*[k.expr() for k in order[:tie_prefix]]))))


@pytest.mark.parametrize("n_rows", range(1, 61))
def test_ntile_formula(spark, n_rows):
    df = spark.range(1, n_rows + 1).withColumnRenamed("id", "pos")
    got = df.select("pos", ntile_of_position(F.col("pos"), n_rows, 5).alias("a"),
                    F.ntile(5).over(Window.orderBy("pos")).alias("b")).collect()
    assert all(r["a"] == r["b"] for r in got)


values = st.one_of(st.none(), st.integers(min_value=0, max_value=4))


@settings(max_examples=15, deadline=None, suppress_health_check=list(HealthCheck))
@given(metrics=st.lists(values, min_size=1, max_size=60), parts=st.integers(1, 7),
       descending=st.booleans())
def test_distributed_equals_window(spark, metrics, parts, descending):
    # Unique keys with one NULL key, heavy ties and NULL metrics.
    keys = list(range(len(metrics)))
    keys[0] = None
    random.Random(len(metrics)).shuffle(keys)
    df = spark.createDataFrame(list(zip(keys, metrics)), "k bigint, m int")
    order = [desc("m") if descending else asc("m"), asc("k")]
    dist, n = ordered_positions(df, order, tie_prefix=1, num_partitions=parts)
    win = window_positions(df, order, tie_prefix=1)
    a = sorted((r["k"] if r["k"] is not None else -1, r[POS], r[TIE_START]) for r in dist.collect())
    b = sorted((r["k"] if r["k"] is not None else -1, r[POS], r[TIE_START]) for r in win.collect())
    assert n == len(metrics)
    assert a == b


def test_hot_value_is_split_over_partitions(spark):
    # A third of the rows share one value; positions stay exact and the
    # range partitioning spreads that value over several partitions.
    rows = [(i, 7 if i % 3 == 0 else i) for i in range(3000)]
    df = spark.createDataFrame(rows, "k bigint, m bigint")
    order = [asc("m"), asc("k")]
    dist, _ = ordered_positions(df, order, tie_prefix=1, num_partitions=6)
    win = window_positions(df, order, tie_prefix=1)
    assert sorted(map(tuple, dist.select("k", POS, TIE_START).collect())) == \
        sorted(map(tuple, win.select("k", POS, TIE_START).collect()))
    spread = (df.repartitionByRange(6, *[k.expr() for k in order])
              .where(F.col("m") == 7).select(F.spark_partition_id().alias("p")).distinct().count())
    assert spread > 1


def test_distributed_plan_has_no_single_partition_window(spark):
    df = spark.range(100).withColumn("m", F.col("id") % 7)
    dist, _ = ordered_positions(df, [asc("m"), asc("id")], tie_prefix=1, num_partitions=4)
    plan = dist._jdf.queryExecution().executedPlan().toString()
    assert "SinglePartition" not in plan
    assert "Window" not in plan


@settings(max_examples=10, deadline=None, suppress_health_check=list(HealthCheck))
@given(rows=st.lists(st.tuples(st.sampled_from(["a", "b", None]), values), min_size=1, max_size=50),
       parts=st.integers(1, 5))
def test_rank_in_group_distributed_equals_window(spark, rows, parts):
    data = [(i if i else None, g, m) for i, (g, m) in enumerate(rows)]
    df = spark.createDataFrame(data, "k bigint, g string, m int")
    a = df.withColumn("r", F.rank().over(Window.partitionBy("g").orderBy(F.desc_nulls_last("m")))).collect()
    b = rank_in_group(df, ["g"], "m", "r", key="k", num_partitions=parts).collect()
    norm = lambda rs: sorted(((r["k"] if r["k"] is not None else -1), r["r"]) for r in rs)
    assert norm(a) == norm(b)


def test_some_hundred_thousand_rows_are_ranked_by_several_tasks(spark):
    rows = spark.range(500_000).select(F.bitwise_not("id").alias("k"))
    ranked, _ = ordered_positions(rows, [asc("k")])
    assert ranked.where(F.col(POS) != F.col("k") + 500_001).isEmpty()
    tasks = ranked.groupBy(F.spark_partition_id()).count().collect()
    assert len(tasks) > 1
