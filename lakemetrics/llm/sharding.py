"""Deal documents into shards of near-equal bytes, keeping equal texts together.

Longest-processing-time scheduling: groups of equal texts, largest first, each
go to the shard with the least load, taken from a heap. Groups of one size are
interchangeable, so the schedule is made from the number of groups of each
size, and only those numbers reach the driver. There are at most as many
sizes as the root of twice the corpus' bytes, and far fewer in practice.
"""

from __future__ import annotations

import heapq

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakemetrics.llm.storage import number_within, store
from lakemetrics.operators.joins import broadcast_if_small


def _fill(heap: list[tuple[int, int]], load: int, groups: int) -> list[int]:
    """How many of ``groups`` each shard of ``heap`` takes before any load exceeds one common level."""
    def taken(level: int) -> list[int]:
        return [max(0, (level - total) // load + 1) for total, _ in heap]

    low, high = min(heap)[0] - 1, max(heap)[0] + load * groups
    while low < high:
        level = (low + high + 1) // 2
        low, high = (level, high) if sum(taken(level)) <= groups else (low, level - 1)
    return taken(low)


def longest_first(counts: dict[int, int], shards: int) -> list[tuple[int, int, int, int]]:
    """Rows (load, first, groups, shard): where the groups of each load go, by their number from 0.

    ``counts`` maps loads to numbers of groups. Loads end up as if groups had
    been placed one by one; of many equal ones, whole layers are placed at once.
    """
    heap, plan = [(0, shard) for shard in range(shards)], []
    for load, groups in sorted(counts.items(), reverse=True):
        first = 0
        if groups > shards and load:
            taken = _fill(heap, load, groups)
            for n, (_, shard) in zip(taken, heap):
                if n:
                    plan.append((load, first, n, shard))
                    first += n
            heap = [(total + n * load, shard) for n, (total, shard) in zip(taken, heap)]
            heapq.heapify(heap)
        for number in range(first, groups):
            total, shard = heap[0]
            heapq.heapreplace(heap, (total + load, shard))
            plan.append((load, number, 1, shard))
    return plan


def balance_shards(docs: DataFrame, shards: int, id_column: str = "doc_id", text_column: str = "text",
                   row_bytes: int = 8) -> DataFrame:
    """One row per document: its id, ``size``, ``text_crc32``, ``shard`` and ``slot``.

    ``size`` is the text's UTF-8 bytes plus ``row_bytes``. Documents with equal
    texts share a shard. ``slot`` numbers a shard's documents from 0 without
    gaps. A null text counts as an empty one; null and repeated ids are
    ordinary rows. Other columns are not read. An empty table gives no rows.
    """
    text = F.coalesce(F.col(text_column), F.lit(""))
    sized = store(docs.select(
        F.monotonically_increasing_id().alias("row_id"), F.col(id_column).alias(id_column),
        (F.octet_length(text) + F.lit(row_bytes)).cast("long").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"), F.sha2(text.cast("binary"), 256).alias("digest")), "sized")

    groups = store(sized.groupBy("digest").agg(F.sum("size").alias("load")), "groups")
    counts = {r.load: r["count"] for r in groups.groupBy("load").count().collect()}
    plan = sized.sparkSession.createDataFrame(longest_first(counts, shards), "plan_load long, first long, groups long, shard int")
    within = F.col("number") - F.col("first")
    placed = number_within(groups, "load", "digest", "number").join(
        broadcast_if_small(plan), (F.col("load") == F.col("plan_load")) & (within >= 0) & (within < F.col("groups")))
    dealt = store(sized.join(placed.select("digest", "shard"), "digest")
                  .select("row_id", id_column, "size", "text_crc32", "shard"), "dealt")
    return number_within(dealt, "shard", "row_id", "slot").drop("row_id")
