"""Exact global ranking at any scale, and ranking within groups.

Spark evaluates a window with no ``partitionBy`` in a single task: every row
is shuffled to one partition and sorted there. That is fine for a small
table and fatal for a large one. :func:`ordered_positions` computes the same
row numbers and ranks with the work spread over the cluster:

1. range-partition on the full ordering, with a unique tie-breaker as its
   last column, so even a value held by a third of the rows is split over
   many partitions, and sort inside each partition;
2. in one vectorised pass per partition (Arrow batches, no per-row Python),
   number the rows and mark where each run of equal values starts;
3. checkpoint that result, so partition numbers stay fixed, and reduce it to
   one summary row per partition (row count, first and last value);
4. turn the summaries into offsets with a running sum and resolve runs that
   continue across partition borders, then add them back with a broadcast
   join on the partition number. The summary has one row per partition, so
   its size is bounded by the partition count, not by the data.

Row ``i`` of the ordering then has ``_pos = offset + local position`` and
``_tie_start``, the position of the first row with equal tie values, which
is exactly ``rank()``. ``ntile`` follows from ``_pos`` and the row count.

Small inputs take the same path with a single partition.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lakemetrics.sources.workspace import checkpoint_root

POS = "_pos"
TIE_START = "_tie_start"
_PID = "_pid"
_LPOS = "_lpos"
_LSTART = "_lstart"

# Target rows per range partition: few enough that a ranking of some million rows already uses the whole cluster.
DEFAULT_ROWS_PER_PARTITION = 200_000


@dataclass(frozen=True)
class SortKey:
    """One column of an ordering: direction and where NULLs go."""
    column: str
    ascending: bool = True
    nulls_first: bool | None = None

    def expr(self) -> Column:
        c = F.col(self.column)
        nulls_first = self.ascending if self.nulls_first is None else self.nulls_first
        if self.ascending:
            return c.asc_nulls_first() if nulls_first else c.asc_nulls_last()
        return c.desc_nulls_first() if nulls_first else c.desc_nulls_last()


def asc(column: str, nulls_first: bool = True) -> SortKey:
    return SortKey(column, True, nulls_first)


def desc(column: str, nulls_first: bool = False) -> SortKey:
    return SortKey(column, False, nulls_first)


def ntile_of_position(pos: Column, total: Column | int, n: int) -> Column:
    """The tile ``ntile(n)`` gives the row at 1-based position ``pos`` of ``total`` rows.

    The first ``total mod n`` tiles hold one row more than the others.
    """
    total = F.lit(total) if isinstance(total, int) else total
    q = F.floor(total / F.lit(n)).cast("long")
    r = (total - q * F.lit(n)).cast("long")
    big = r * (q + F.lit(1))
    in_big = F.floor((pos - F.lit(1)) / (q + F.lit(1))) + F.lit(1)
    in_small = r + F.floor((pos - F.lit(1) - big) / F.greatest(q, F.lit(1))) + F.lit(1)
    return F.when(pos <= big, in_big).otherwise(in_small).cast("int")


def _same_as_previous(arrays: list[pa.Array]) -> np.ndarray:
    """For rows 1..n-1, whether every tie column equals the row before (NULL equals NULL)."""
    n = len(arrays[0])
    same = np.ones(max(n - 1, 0), dtype=bool)
    if n < 2:
        return same
    for a in arrays:
        cur, prev = a.slice(1), a.slice(0, n - 1)
        eq = pc.fill_null(pc.equal(cur, prev), False)
        both_null = pc.and_(pc.is_null(cur), pc.is_null(prev))
        same &= pc.or_(eq, both_null).to_numpy(zero_copy_only=False)
    return same


def _number_partition(tie_sets: list[list[str]]):
    """mapInArrow function numbering the sorted rows of one partition.

    For every set of tie columns it also marks, per row, the local position
    where the row's run of equal values started, carrying runs across the
    partition's Arrow batches.
    """

    def run(batches):
        pid = TaskContext.get().partitionId()
        seen = 0
        prev_values = [None] * len(tie_sets)
        prev_start = [0] * len(tie_sets)
        for batch in batches:
            n = batch.num_rows
            if n == 0:
                continue
            positions = np.arange(seen + 1, seen + n + 1, dtype=np.int64)
            starts_out = []
            for i, cols in enumerate(tie_sets):
                arrays = [batch.column(batch.schema.get_field_index(c)) for c in cols]
                new_run = np.empty(n, dtype=bool)
                new_run[1:] = ~_same_as_previous(arrays)
                first = tuple(a[0].as_py() for a in arrays)
                new_run[0] = prev_values[i] is None or first != prev_values[i]
                starts = np.where(new_run, positions, 0)
                if not new_run[0]:
                    starts[0] = prev_start[i]
                starts = np.maximum.accumulate(starts)
                prev_values[i] = tuple(a[n - 1].as_py() for a in arrays)
                prev_start[i] = int(starts[-1])
                starts_out.append(pa.array(starts))
            seen += n
            yield pa.RecordBatch.from_arrays(
                list(batch.columns) + [pa.array(np.full(n, pid, dtype=np.int32)),
                                       pa.array(positions)] + starts_out,
                names=list(batch.schema.names) + [_PID, _LPOS]
                + [f"{_LSTART}{i}" for i in range(len(tie_sets))])

    return run


def _partition_offsets(summary_rows) -> list[tuple[int, int, int]]:
    """Offsets and first-run starts per partition from per-partition summaries.

    Each summary is (pid, rows, first tie values, last tie values, start of
    the last run). A run continuing from the previous non-empty partition
    inherits that run's global start.
    """
    out = []
    offset = 0
    prev_last_values = None
    prev_last_run_start = None
    for row in sorted(summary_rows, key=lambda r: r[0]):
        pid, rows, first_values, last_values, last_start = row
        if prev_last_values is not None and first_values == prev_last_values:
            first_run_start = prev_last_run_start
        else:
            first_run_start = offset + 1
        out.append((pid, offset, first_run_start))
        prev_last_run_start = first_run_start if last_start == 1 else offset + last_start
        prev_last_values = last_values
        offset += rows
    return out


def tie_start_column(prefix: int) -> str:
    """Name of the run-start column for ties on the first ``prefix`` sort keys."""
    return f"{TIE_START}_{prefix}"


def _prefixes(order_by, tie_prefix, tie_prefixes) -> list[int]:
    return list(tie_prefixes) if tie_prefixes else [tie_prefix or len(order_by)]


def _name_tie_columns(df: DataFrame, prefixes: list[int], several: bool) -> DataFrame:
    """``_tie_start`` for the first prefix, plus ``_tie_start_<p>`` per prefix when asked for several."""
    if several:
        for p in prefixes:
            df = df.withColumn(tie_start_column(p), F.col(f"{TIE_START}{p}"))
    return df.withColumn(TIE_START, F.col(f"{TIE_START}{prefixes[0]}")).drop(
        *[f"{TIE_START}{p}" for p in prefixes])


def ordered_positions(df: DataFrame, order_by: list[SortKey], tie_prefix: int | None = None, *,
                      tie_prefixes: list[int] | None = None,
                      num_partitions: int | None = None,
                      rows_per_partition: int = DEFAULT_ROWS_PER_PARTITION,
                      total_rows: int | None = None) -> tuple[DataFrame, int]:
    """Add ``_pos`` (row number) and ``_tie_start`` (rank) over a total ordering.

    ``order_by`` must end in a column that makes the ordering total (a unique
    key) so row numbers are deterministic; ``tie_prefix`` says how many
    leading sort keys define ties for ``_tie_start`` (default: all of them).
    With ``tie_prefixes``, a ``_tie_start_<p>`` column is added for each
    prefix length ``p`` (``_tie_start`` is the first). Returns the frame and
    its row count.
    """
    spark = df.sparkSession
    checkpoint_root(spark)
    prefixes = _prefixes(order_by, tie_prefix, tie_prefixes)
    tie_sets = [[k.column for k in order_by[:p]] for p in prefixes]
    if total_rows is None:
        total_rows = df.count()
    if num_partitions is None:
        num_partitions = max(1, math.ceil(total_rows / rows_per_partition))
    exprs = [k.expr() for k in order_by]
    out_schema = T.StructType(list(df.schema.fields) + [
        T.StructField(_PID, T.IntegerType(), False),
        T.StructField(_LPOS, T.LongType(), False),
    ] + [T.StructField(f"{_LSTART}{i}", T.LongType(), False) for i in range(len(tie_sets))])
    numbered = (df.repartitionByRange(num_partitions, *exprs)
                .sortWithinPartitions(*exprs)
                .mapInArrow(_number_partition(tie_sets), out_schema)
                .checkpoint(eager=True))
    aggs = [F.count(F.lit(1)).alias("rows")]
    for i, cols in enumerate(tie_sets):
        tie_struct = F.struct(*[F.col(c) for c in cols])
        aggs += [F.min_by(tie_struct, F.col(_LPOS)).alias(f"first{i}"),
                 F.max_by(tie_struct, F.col(_LPOS)).alias(f"last{i}"),
                 F.max(f"{_LSTART}{i}").alias(f"last_start{i}")]
    summary = numbered.groupBy(_PID).agg(*aggs).collect()
    per_set = [
        {pid: (offset, first) for pid, offset, first in _partition_offsets(
            [(r[_PID], r["rows"], tuple(r[f"first{i}"]), tuple(r[f"last{i}"]), r[f"last_start{i}"])
             for r in summary])}
        for i in range(len(tie_sets))]
    rows = [(pid, per_set[0][pid][0], *[per_set[i][pid][1] for i in range(len(tie_sets))])
            for pid in per_set[0]]
    offsets_df = spark.createDataFrame(rows, T.StructType(
        [T.StructField(_PID, T.IntegerType()), T.StructField("_offset", T.LongType())]
        + [T.StructField(f"_first_run_start{i}", T.LongType()) for i in range(len(tie_sets))]))
    positioned = numbered.join(F.broadcast(offsets_df), _PID).withColumn(
        POS, F.col("_offset") + F.col(_LPOS))
    for i, p in enumerate(prefixes):
        positioned = positioned.withColumn(
            f"{TIE_START}{p}",
            F.when(F.col(f"{_LSTART}{i}") == 1, F.col(f"_first_run_start{i}"))
            .otherwise(F.col("_offset") + F.col(f"{_LSTART}{i}")))
    positioned = positioned.drop(_PID, _LPOS, "_offset",
                                 *[f"{_LSTART}{i}" for i in range(len(tie_sets))],
                                 *[f"_first_run_start{i}" for i in range(len(tie_sets))])
    return _name_tie_columns(positioned, prefixes, bool(tie_prefixes)), total_rows


def percent_rank_of(rank: Column, total: int) -> Column:
    """``(rank - 1) / (total - 1)``, and 0.0 for a single row."""
    if total <= 1:
        return F.lit(0.0)
    return ((rank - F.lit(1)) / F.lit(total - 1)).cast("double")


def top_per_group(df: DataFrame, group: list[str], metric: str, ties: str = "all",
                  tie_breaker: SortKey | None = None) -> DataFrame:
    """Rows holding their group's greatest ``metric`` (NULLs last).

    ``ties="all"`` keeps every tied row; ``ties="first"`` keeps one, chosen by
    ``tie_breaker``. Groups are bounded in size here (one row per category of
    a customer), so a window per group is the right tool.
    """
    order = [F.col(metric).desc_nulls_last()]
    if ties == "all":
        w = Window.partitionBy(*group).orderBy(*order)
        return df.withColumn("_r", F.rank().over(w)).where(F.col("_r") == 1).drop("_r")
    if tie_breaker is not None:
        order.append(tie_breaker.expr())
    w = Window.partitionBy(*group).orderBy(*order)
    return df.withColumn("_r", F.row_number().over(w)).where(F.col("_r") == 1).drop("_r")


def rank_in_group(df: DataFrame, group: list[str], metric: str, out: str, *, key: str,
                  num_partitions: int | None = None) -> DataFrame:
    """``rank()`` of ``metric`` descending (NULLs last) within each group.

    ``key`` must be unique. The rank comes from positions over (group, metric
    descending, key): it is the start of the row's (group, metric) run minus
    the start of its group's run, plus one. A group holding a large share of
    the rows is so spread over many partitions instead of one task.
    """
    g = len(group)
    order = [asc(c) for c in group] + [desc(metric), asc(key)]
    # The input is usually an aggregate; materialise it once so counting it
    # and ranking it do not both recompute it.
    checkpoint_root(df.sparkSession)
    ranked, _ = ordered_positions(df.checkpoint(eager=True), order, tie_prefixes=[g, g + 1],
                                  num_partitions=num_partitions)
    rank = F.col(tie_start_column(g + 1)) - F.col(tie_start_column(g)) + F.lit(1)
    return (ranked.withColumn(out, rank.cast("int"))
            .drop(POS, TIE_START, tie_start_column(g), tie_start_column(g + 1)))
