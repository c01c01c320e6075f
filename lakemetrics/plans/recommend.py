"""Learned product recommendations: what each customer is most likely to buy next among products new to them.

A factor model of who bought what says how well a product fits a customer, and
its number of buyers says how well it sells at all; products are ranked by the
two multiplied. Products are scored in blocks, those that can score most first. A
customer takes no part in a block none of whose products can reach the ``k`` best
found so far, so every customer gets the best of all products on sale, while
products that sell little are scored only for those whom they might suit.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.ml.recommendation import ALS
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lakemetrics.operators.joins import broadcast_if_small
from lakemetrics.operators.ranking import POS, asc, desc, ordered_positions
from lakemetrics.sources.workspace import checkpoint_root, keep

CUSTOMER, ITEM, DAY = "ss_customer_sk", "ss_item_sk", "ss_sold_date_sk"
FACTORS = 32
# Products sent to every task at once: their factors take 32 MB at most.
PRODUCT_BLOCK = 1 << 18
# Products scored before a task looks which customers can still find better ones.
STEP = 1 << 11
# Scores that a task holds at once.
SCORES = 1 << 23
# Added to every fit: evens out what the model learned from chance, and lets sales decide among products that fit nowhere.
COMMON_FIT = 0.02


def _numbered(rows: DataFrame, key: str, number: str) -> DataFrame:
    """The distinct values of ``key`` numbered from 1, since the factor model takes 32-bit numbers only."""
    numbered, _ = ordered_positions(rows.select(key).distinct(), [asc(key)])
    return keep(numbered.select(key, F.col(POS).cast("int").alias(number)), number)


def _norm(vector: str) -> Column:
    return F.sqrt(F.aggregate(vector, F.lit(0.0), lambda total, x: total + x.cast("double") * x))


def _reach(norm, strongest, most_bought):
    """The highest score possible for a customer of that norm; a little more than exact, for rounding."""
    return (norm * float(strongest) + COMMON_FIT * float(most_bought)) * 1.0001


def _best(factors: np.ndarray, buyers: np.ndarray, numbers: np.ndarray, items: np.ndarray, k: int):
    """A function that gives customers their ``k`` best products of one block, leaving out what they bought.

    Products that cannot beat a customer's ``floor``, or ``k`` better ones of the block, may be missing.
    """
    strength = np.linalg.norm(factors, axis=1) * buyers
    by_number = np.argsort(numbers)
    ascending = numbers[by_number]

    def best(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            for start in range(0, len(frame), SCORES // STEP):
                yield found(frame.iloc[start:start + SCORES // STEP])

    def found(part: pd.DataFrame) -> pd.DataFrame:
        taste = np.stack(part["taste"].to_numpy()).astype(np.float32)
        norm, floor = part["norm"].to_numpy(), part["floor"].to_numpy()
        # Where in the block each customer's bought products are.
        owners = np.repeat(np.arange(len(part)), part["bought"].map(len))
        bought = np.concatenate(part["bought"].to_numpy())
        place = np.minimum(np.searchsorted(ascending, bought), len(numbers) - 1)
        known = ascending[place] == bought
        owners, place = owners[known], by_number[place[known]]
        top = np.full((len(part), k), -1, np.float32)
        which = np.zeros((len(part), k), np.int64)
        for first in range(0, len(numbers), STEP):
            least = np.maximum(floor, top.min(axis=1))
            able = np.flatnonzero(_reach(norm, strength[first:].max(), buyers[first:].max()) >= least)
            if not len(able):
                break
            here = slice(first, first + STEP)
            scores = (np.maximum(taste[able] @ factors[here].T, 0) + COMMON_FIT) * buyers[here]
            row = np.full(len(part), -1)
            row[able] = np.arange(len(able))
            hit = (place >= first) & (place < first + STEP) & (row[owners] >= 0)
            scores[row[owners[hit]], place[hit] - first] = -1
            width = min(k, scores.shape[1])
            new = np.argpartition(-scores, width - 1, axis=1)[:, :width]
            both = np.hstack([top[able], np.take_along_axis(scores, new, axis=1)])
            places = np.hstack([which[able], new + first])
            chosen = np.argpartition(-both, k - 1, axis=1)[:, :k]
            top[able], which[able] = np.take_along_axis(both, chosen, axis=1), np.take_along_axis(places, chosen, axis=1)
        rows = pd.DataFrame({CUSTOMER: np.repeat(part[CUSTOMER].to_numpy(), k), ITEM: items[which].ravel(),
                             "score": top.ravel().astype(np.float64)})
        return rows[rows["score"] >= 0]
    return best


def product_recommendations(sales: DataFrame, products: DataFrame, last_day: int, k: int) -> DataFrame:
    """Per customer who bought a listed product by ``last_day``: ``k`` active products not bought yet, likeliest first.

    A customer with fewer such products gets all of them. Sales after ``last_day`` are never read.
    """
    spark = sales.sparkSession
    checkpoint_root(spark)
    listed = products.select(F.col("i_item_sk").alias(ITEM), F.col("is_active"))
    bought = keep(sales.where((F.col(DAY) <= last_day) & F.col(CUSTOMER).isNotNull()).select(CUSTOMER, ITEM).distinct()
                  .join(broadcast_if_small(listed.select(ITEM)), ITEM, "left_semi"), "bought")
    customers, items = _numbered(bought, CUSTOMER, "customer"), _numbered(listed, ITEM, "item")
    pairs = keep(bought.join(customers, CUSTOMER).join(broadcast_if_small(items), ITEM)
                 .select(CUSTOMER, "customer", "item"), "pairs")
    if pairs.isEmpty():
        return spark.createDataFrame([], f"{CUSTOMER} bigint, rank int, {ITEM} bigint")
    model = ALS(rank=FACTORS, maxIter=8, regParam=1.0, alpha=10.0, implicitPrefs=True, seed=1, userCol="customer",
                itemCol="item", ratingCol="rating").fit(pairs.select("customer", "item", F.lit(1.0).alias("rating")))
    described = keep(pairs.groupBy(CUSTOMER, "customer").agg(F.collect_list("item").alias("bought"))
                     .join(model.userFactors.withColumnsRenamed({"id": "customer", "features": "taste"}), "customer")
                     .select(CUSTOMER, "taste", "bought", _norm("taste").alias("norm")), "tastes")
    # A product nobody bought yet comes after all others.
    sold = F.coalesce("buyers", F.lit(0)) + F.lit(1e-3)
    offered = (listed.where("is_active").join(items, ITEM)
               .join(pairs.groupBy("item").agg(F.count(F.lit(1)).alias("buyers")), "item", "left")
               .join(model.itemFactors.withColumnRenamed("id", "item"), "item", "left")
               .select(ITEM, "item", "features", sold.alias("sold"),
                       (sold * (F.coalesce(_norm("features"), F.lit(0.0)) + COMMON_FIT)).alias("potential")))
    ordered, count = ordered_positions(keep(offered, "offered"), [desc("potential"), asc("item")])
    ordered = keep(ordered, "ordered")

    found, likeliest = None, Window.partitionBy(CUSTOMER).orderBy(F.desc("score"), ITEM)
    customers = described.withColumn("floor", F.lit(-1.0))
    for first in range(1, count + 1, PRODUCT_BLOCK):
        block = ordered.where(F.col(POS).between(first, first + PRODUCT_BLOCK - 1)).orderBy(POS).toPandas()
        factors = np.stack([np.zeros(FACTORS) if f is None else f for f in block["features"]]).astype(np.float32)
        buyers = block["sold"].to_numpy(np.float32)
        strongest = (np.linalg.norm(factors, axis=1) * buyers).max()
        able = customers.where(_reach(F.col("norm"), strongest, buyers.max()) >= F.col("floor"))
        if found is not None and able.isEmpty():
            continue
        best = able.mapInPandas(_best(factors, buyers, block["item"].to_numpy(), block[ITEM].to_numpy(), k),
                                f"{CUSTOMER} bigint, {ITEM} bigint, score double")
        if found is None and count > PRODUCT_BLOCK:
            # What the first block gave is the least that products of later ones must reach.
            best = keep(best, "best")
            floors = best.groupBy(CUSTOMER).agg(
                F.when(F.count(F.lit(1)) >= k, F.min("score")).otherwise(-1.0).alias("floor"))
            customers = keep(described.join(floors, CUSTOMER, "left").fillna(-1.0, ["floor"]), "floors")
        found = best if found is None else found.unionByName(best)
    if found is None:
        return spark.createDataFrame([], f"{CUSTOMER} bigint, rank int, {ITEM} bigint")
    return found.withColumn("rank", F.row_number().over(likeliest)).where(F.col("rank") <= k).select(CUSTOMER, "rank", ITEM)
