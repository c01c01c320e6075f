"""Exact duplicates by deterministic block naming.

Each text is cut into blocks of fixed size. Equal blocks get the same integer
name and different blocks different ones, because names come from sorting
the blocks themselves, not from a hash of them. Adjacent names are then
paired and the pairs named the same way, again and again, until one name is
left per document. Two texts are equal exactly when they took equally many
steps to the same name.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lakemetrics.llm.storage import store

BLOCK_BYTES = 4096
# Sorting is split over this many buckets of values; a name is the value's
# place in its bucket and the bucket's number.
BUCKETS = 1 << 20
# So many of the most frequent values are named from a broadcast list, and
# their rows dealt over all tasks, so one common block does not fill a task.
FREQUENT = 500
_NO_NAME = -(1 << 62)


def name_values(rows: DataFrame, value: str, row_id: str, out: str) -> DataFrame:
    """``rows`` with ``value`` replaced by ``out``: an integer equal for equal values only."""
    digest = F.xxhash64(value)
    common = (rows.groupBy(digest.alias("digest")).count().where("count > 1")
              .orderBy(F.desc("count"), "digest").limit(FREQUENT).collect())
    order = Window.orderBy("_value")
    named = (rows.where(digest.isin([r.digest for r in common])).select(F.col(value).alias("_value")).distinct()
             .select("_value", (-F.row_number().over(order)).cast("long").alias("_common")))
    joined = rows.join(F.broadcast(named), F.col(value) == F.col("_value"), "left")
    is_common = F.col("_common").isNotNull()
    dealt = joined.select(
        *[c for c in rows.columns if c != value], "_common", F.when(~is_common, F.col(value)).alias("_value"),
        F.when(is_common, -1 - F.pmod(F.xxhash64(row_id), F.lit(BUCKETS)))
        .otherwise(F.pmod(digest, F.lit(BUCKETS))).alias("_bucket"))
    place = F.dense_rank().over(Window.partitionBy("_bucket").orderBy("_value")).cast("long")
    return (dealt.withColumn(out, F.coalesce("_common", place * BUCKETS + F.col("_bucket")))
            .drop("_common", "_value", "_bucket"))


def exact_duplicates(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """One row per document: its id, ``keep_id``, ``group_size``, ``kept`` and ``text_sha256``.

    Of equal texts the row with the largest id stays, and one of them if ids
    repeat; a null id is smaller than any other. A null text counts as an
    empty one. Other columns are not read. An empty table gives no rows.
    """
    text = F.coalesce(F.col(text_column), F.lit("")).cast("binary")
    whole = docs.select(F.monotonically_increasing_id().alias("row_id"), F.col(id_column).alias("id"), text.alias("text"))
    places = F.sequence(F.lit(0), F.greatest(F.lit(0), F.floor((F.octet_length("text") - 1) / BLOCK_BYTES)).cast("int"))
    blocks = whole.select("row_id", "id", "text", F.posexplode(places)).select(
        "row_id", F.col("pos").alias("place"),
        F.greatest(F.lit(1), F.ceil(F.octet_length("text") / BLOCK_BYTES)).cast("int").alias("blocks"),
        F.when(F.col("pos") == 0, F.struct("id", F.sha2("text", 256).alias("sha256"))).alias("document"),
        F.expr(f"substring(text, pos * {BLOCK_BYTES} + 1, {BLOCK_BYTES})").alias("block"))
    level = store(name_values(blocks, "block", "row_id", "name"), "blocks")
    documents = level.where("place = 0").select("row_id", "document")

    steps, names = 0, []
    while True:
        names.append(level.where("blocks = 1").select("row_id", F.lit(steps).alias("steps"), "name"))
        level = level.where("blocks > 1")
        if level.isEmpty():
            break
        half = F.col("place") % 2
        pairs = level.groupBy("row_id", F.floor(F.col("place") / 2).cast("int").alias("place")).agg(
            F.ceil(F.max("blocks") / 2).cast("int").alias("blocks"),
            F.max(F.when(half == 0, F.col("name"))).alias("left"),
            F.coalesce(F.max(F.when(half == 1, F.col("name"))), F.lit(_NO_NAME)).alias("right"))
        pairs = pairs.select("row_id", "place", "blocks", F.struct("left", "right").alias("pair"))
        level = store(name_values(pairs, "pair", "row_id", "name"), "pairs")
        steps += 1

    identity = names[0]
    for more in names[1:]:
        identity = identity.unionAll(more)
    identified = store(documents.join(identity, "row_id").select("row_id", "document.*", "steps", "name"), "identities")
    groups = store(identified.groupBy("steps", "name").agg(
        F.max(F.struct("id", "row_id")).alias("keeper"), F.count(F.lit(1)).alias("group_size")), "groups")
    return identified.join(groups, ["steps", "name"]).select(
        F.col("id").alias(id_column), F.col("keeper.id").alias("keep_id"), "group_size",
        (F.col("keeper.row_id") == F.col("row_id")).alias("kept"), F.col("sha256").alias("text_sha256"))
