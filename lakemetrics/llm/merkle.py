"""Merkle manifest of a dataset: one root digest, and a proof for every row.

The rows of each group form a tree. While more than one node is left, every
``FAN_OUT`` consecutive ones become the SHA-256 of their digests, written as
text one after another. The groups' roots are joined into one root likewise.

Nodes are handled in aligned blocks of a few levels. A block keeps each level
as one string of hex digests: fixed-width pieces of it are what the parents
hash, and what stands beside a node in its piece is its siblings. The blocks'
own roots are then the nodes of the next, smaller round.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakemetrics.llm.storage import store
from lakemetrics.operators.ranking import POS, TIE_START, asc, ordered_positions

FAN_OUT = 8
BLOCK_LEVELS = 3
BLOCK_NODES = FAN_OUT ** BLOCK_LEVELS
DIGEST = 64
RUN = FAN_OUT * DIGEST
# Rows that one task numbers.
ROWS_PER_PARTITION = 500_000


def row_digest(*values: Column) -> Column:
    """SHA-256 of a row's values, each written as its UTF-8 length, a colon and its text, or a dash if null."""
    def written(value: Column) -> Column:
        text = value.cast("string")
        return F.coalesce(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text), F.lit("-"))

    return F.sha2(F.concat(*map(written, values)).cast("binary"), 256)


def folded_root(digest: Column, proof: Column) -> Column:
    """The root that a row's digest leads to with the siblings of its proof."""
    return F.aggregate(proof, digest, lambda node, step: F.sha2(
        F.concat(step["left"], node, step["right"]).cast("binary"), 256))


def _parents(level: Column) -> Column:
    """The next level of a block, as one string of digests."""
    runs = F.sequence(F.lit(0), F.ceil(F.octet_length(level) / RUN).cast("int") - 1)
    return F.array_join(F.transform(runs, lambda i: F.sha2(F.substr(level, i * RUN + 1, F.lit(RUN)).cast("binary"), 256)), "")


def _siblings(level: Column, node: Column) -> Column:
    """What stands left and right of a node in its run."""
    run = F.substr(level, F.floor(node / FAN_OUT).cast("int") * RUN + 1, F.lit(RUN))
    at = (node % FAN_OUT) * DIGEST
    return F.struct(F.substr(run, F.lit(1), at).alias("left"), F.substr(run, at + DIGEST + 1, F.lit(RUN)).alias("right"))


def _climb(nodes: DataFrame, finish: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """``nodes`` (tree, place, digest, item) with ``roots`` and ``proof``.

    ``place`` counts a tree's nodes from 0. Once every tree has one node left,
    ``finish`` gives its roots and the proof from there on.
    """
    block = F.floor(F.col("place") / BLOCK_NODES).cast("long")
    blocks = nodes.groupBy("tree", block.alias("block")).agg(
        F.sort_array(F.collect_list(F.struct("place", "digest", "item"))).alias("nodes"))
    blocks = blocks.withColumn("level0", F.array_join(F.transform("nodes", lambda n: n["digest"]), ""))
    for k in range(BLOCK_LEVELS):
        # A first block shows how small its tree is; any other belongs to a larger one.
        left = (F.col("block") > 0) | (F.size("nodes") > FAN_OUT ** k)
        blocks = blocks.withColumn(f"level{k + 1}", F.when(left, _parents(F.col(f"level{k}"))))
    levels = [f"level{k}" for k in range(BLOCK_LEVELS + 1)]
    blocks = store(blocks, "manifest-blocks")

    tops = blocks.select("tree", F.col("block").alias("place"), F.coalesce(*reversed(levels)).alias("digest"),
                         F.lit(0).alias("item"))
    done = blocks.where("block > 0").isEmpty()
    above = (finish(tops) if done else _climb(tops, finish)).select(
        F.col("tree").alias("above_tree"), F.col("place").alias("above_place"), "roots", F.col("proof").alias("above"))

    def proved(node: Column, i: Column) -> Column:
        steps = F.array(*[F.when(F.col(levels[k + 1]).isNotNull(), _siblings(
            F.col(levels[k]), F.floor(i / FAN_OUT ** k).cast("int"))) for k in range(BLOCK_LEVELS)])
        return F.struct(node["place"].alias("place"), node["digest"].alias("digest"), node["item"].alias("item"),
                        F.concat(F.filter(steps, lambda s: s.isNotNull()), F.col("above")).alias("proof"))

    joined = blocks.join(above, (F.col("tree") == F.col("above_tree")) & (F.col("block") == F.col("above_place")))
    return joined.select("tree", "roots", F.explode(F.transform("nodes", proved)).alias("node")).select(
        "tree", "roots", "node.*")


def _join_trees(tops: DataFrame) -> DataFrame:
    """Roots and proofs for the one node left of each tree, by a tree over them all."""
    numbered, _ = ordered_positions(tops.select("tree", "digest"), [asc("tree")], rows_per_partition=ROWS_PER_PARTITION)
    nodes = numbered.select(F.lit(0).cast("long").alias("tree"), (F.col(POS) - 1).alias("place"), "digest",
                            F.col("tree").alias("item"))
    none = F.array().cast("array<struct<left: string, right: string>>")
    joined = _climb(nodes, lambda top: top.select("tree", "place", F.col("digest").alias("roots"), none.alias("proof")))
    return joined.select(F.col("item").alias("tree"), F.lit(0).cast("long").alias("place"),
                         F.struct(F.col("digest").alias("subroot"), F.col("roots").alias("root")).alias("roots"), "proof")


def prove_rows(rows: DataFrame, digest: str, order: str, group: str) -> DataFrame:
    """Every row as ``row``, with its group's ``subroot``, the ``root`` of all and its ``proof``.

    Column ``digest`` holds the rows' digests (see :func:`row_digest`). Groups
    and, inside them, rows ascend by columns ``group`` and ``order``, nulls
    first; rows that repeat both are ordered by digest. ``proof`` lists the
    siblings on the way to the root, as texts ``left`` and ``right`` of the
    node, both empty for a node alone in its run. All columns are carried
    along, so texts are best left out. An empty table gives no rows.
    """
    keyed = store(rows.select(F.col(group).alias("group"), F.col(order).alias("order"), F.col(digest).alias("digest"),
                              F.struct("*").alias("item")), "digests")
    numbered, _ = ordered_positions(keyed, [asc("group"), asc("order"), asc("digest")], tie_prefix=1,
                                    rows_per_partition=ROWS_PER_PARTITION)
    nodes = numbered.select(F.col(TIE_START).alias("tree"), (F.col(POS) - F.col(TIE_START)).alias("place"), "digest", "item")
    return _climb(nodes, _join_trees).select(F.col("item").alias("row"), "roots.subroot", "roots.root", "proof")
