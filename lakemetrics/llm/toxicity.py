"""Toxicity scores: gradient-boosted trees over dense text features, calibrated by isotonic regression.

Which words and word beginnings mark toxic texts is learned from the labelled
rows, so any language with labels is covered. A text is then described by a
few numbers: how dense such terms are, how close they stand to words that
address the reader, how many show only once digits and signs put in place of
letters are undone, and its shares of capitals and punctuation.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import IsotonicRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lakemetrics.llm.storage import store

# Labelled rows used for training, at most (as a hash-based sample).
SAMPLE_ROWS = 20_000
MAX_TERMS = 400
# Lowest log odds, at the lower end of their confidence interval, of a toxic term.
LEAST_ODDS = 2.0
PREFIX_LETTERS = (4, 5, 6)
# Words that address the reader, in English, German, French and Spanish.
SECOND_PERSON = "you your yours youre u du dich dir dein deine ihr euch tu te toi ton ta vous votre tus ti usted ustedes".split()
NEAR_BYTES = 40

_LOWER = bytes.maketrans(bytes(range(65, 91)), bytes(range(97, 123)))
_SIGNS = bytes(b for b in range(128) if not chr(b).isalnum())
_WORDS = bytes(32 if b in _SIGNS else b for b in _LOWER)
# Digits and signs that stand in for letters.
_UNDONE = bytes.maketrans(b"013457@$!", b"oieastasi")
_YOU = re.compile(rb" (?:" + "|".join(SECOND_PERSON).encode() + rb")(?= )")
_CAPITALS = bytes(range(65, 91))
_MARKS = b"!?*#"


class TextFeatures:
    """Dense features of texts, given toxic terms (a trailing space marks a whole word) and their weights."""

    def __init__(self, terms: list[tuple[str, float]]):
        self.terms = ahocorasick.Automaton()
        for term, weight in terms:
            self.terms.add_word(" " + term.encode().decode("latin-1"), weight)
        if terms:
            self.terms.make_automaton()

    def _hits(self, text: bytes) -> list[tuple[int, float]]:
        return list(self.terms.iter(text.decode("latin-1"))) if len(self.terms) else []

    def of(self, text: str) -> list[float]:
        raw = text.encode("utf-8", "surrogatepass")
        plain = b" " + raw.translate(_WORDS) + b" "
        words, size = max(1, len(plain.split())), max(1, len(raw))
        hits = self._hits(plain)
        undone = self._hits(b" " + raw.translate(_UNDONE).translate(_WORDS) + b" ")
        near = 0
        if hits:
            at = np.array([end for end, _ in hits])
            you = np.array([m.start() for m in _YOU.finditer(plain)])
            if len(you):
                place = np.searchsorted(you, at)
                gap = np.minimum(abs(at - you[np.minimum(place, len(you) - 1)]), abs(at - you[np.maximum(place - 1, 0)]))
                near = int((gap <= NEAR_BYTES).sum())
        weight = sum(w for _, w in hits)
        return [100 * len(hits) / words, float(np.log1p(len(hits))), 100 * weight / words, float(np.log1p(weight)),
                100 * near / words, 100 * max(0, len(undone) - len(hits)) / words,
                (size - len(raw.translate(None, _CAPITALS))) / size, (size - len(raw.translate(None, _SIGNS))) / size,
                (size - len(raw.translate(None, _MARKS))) / size, float(np.log1p(words))]


def toxic_terms(labelled: DataFrame) -> list[tuple[str, float]]:
    """Words and word beginnings over-represented in rows with label 1, with their log odds."""
    totals = {r.label: r["count"] for r in labelled.groupBy("label").count().collect()}
    words = F.array_distinct(F.split(F.lower("text"), r"[^\p{L}]+"))
    by_word = (labelled.select("label", F.explode(words).alias("word")).where("word != ''")
               .groupBy("word").agg(F.sum("label").alias("toxic"), F.sum(1 - F.col("label")).alias("other")))
    terms = F.array(F.concat("word", F.lit(" ")), *[F.when(F.length("word") >= n, F.substring("word", 1, n)) for n in PREFIX_LETTERS])
    toxic, other = F.col("toxic") + 0.5, F.col("other") + 0.5
    odds = F.log(toxic / (totals[1] + 1.0)) - F.log(other / (totals[0] + 1.0)) - 1.96 * F.sqrt(1 / toxic + 1 / other)
    found = (by_word.select(F.explode(terms).alias("term"), "toxic", "other").where("term is not null")
             .groupBy("term").agg(F.sum("toxic").alias("toxic"), F.sum("other").alias("other"))
             .select("term", odds.alias("odds")).where(F.col("odds") > LEAST_ODDS)
             .orderBy(F.desc("odds"), "term").limit(MAX_TERMS).collect())
    return [(r.term, r.odds) for r in found]


def features(rows: DataFrame, keep: Column, text: Column, terms: list[tuple[str, float]]) -> DataFrame:
    """(kept, features) of each row; ``keep`` is any column to carry along."""
    chosen = rows.select(keep.alias("kept"), F.coalesce(text, F.lit("")).alias("text"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        measured = TextFeatures(terms)
        for batch in batches:
            found = pa.array([measured.of(t) for t in batch.column(1).to_pylist()], pa.list_(pa.float64()))
            yield pa.RecordBatch.from_arrays([batch.column(0), found], names=["kept", "features"])

    return chosen.mapInArrow(run, T.StructType([chosen.schema["kept"], T.StructField("features", T.ArrayType(T.DoubleType()))]))


class ToxicityModel:
    """Scores texts from 0 to 1. Build it with :func:`train`."""

    def __init__(self, terms, trees=None, calibration=None):
        self.terms, self.trees, self.calibration = terms, trees, calibration

    def _raw(self, described: DataFrame) -> DataFrame:
        scored = self.trees.transform(described.withColumn("vector", array_to_vector("features")))
        return scored.withColumn("raw", vector_to_array("probability")[1])

    def score(self, docs: DataFrame, keep: Column, text: Column) -> DataFrame:
        """(kept, score) of each row of ``docs``; 0 for all if there was nothing to learn from."""
        described = features(docs, keep, text, self.terms)
        if self.trees is None:
            return described.select("kept", F.lit(0.0).alias("score"))
        scored = self.calibration.transform(self._raw(described))
        return scored.select("kept", F.greatest(F.lit(0.0), F.least(F.lit(1.0), "calibrated")).alias("score"))


def train(docs: DataFrame, labels: DataFrame, label: str = "toxic", id_column: str = "doc_id",
          text_column: str = "text", sample_rows: int = SAMPLE_ROWS) -> ToxicityModel:
    """Learn from the rows of ``docs`` that ``labels`` marks 0 or 1, up to about ``sample_rows`` of them.

    Three quarters of the sample train the terms and the trees, the rest
    calibrates the scores. Rows with null ids or labels are not used, and equal texts are used once. Without
    labelled rows of both kinds the model scores every text 0.
    """
    marked = labels.where(F.col(label).isin(0, 1)).groupBy(F.col(id_column).alias("marked")).agg(F.max(label).cast("int").alias("label"))
    share = min(1.0, sample_rows / max(1, marked.count()))
    part = F.pmod(F.xxhash64("marked"), F.lit(1_000_000))
    chosen = marked.where(part < int(share * 1_000_000)).select("marked", "label")
    sample = store(docs.join(F.broadcast(chosen), F.col(id_column) == F.col("marked"))
                   .select(F.coalesce(F.col(text_column), F.lit("")).alias("text"), "label"), "labelled")
    sample = sample.dropDuplicates(["text"]).withColumn("part", F.pmod(F.xxhash64("text", F.lit(1)), F.lit(4)))
    known = sample.where("part > 0")
    if known.select("label").distinct().count() < 2:
        return ToxicityModel([])
    model = ToxicityModel(toxic_terms(known))
    described = store(features(sample, F.struct("label", "part"), F.col("text"), model.terms)
                      .select("kept.label", "kept.part", "features").coalesce(4), "features")
    fit = described.where("part > 0").withColumn("vector", array_to_vector("features"))
    model.trees = GBTClassifier(featuresCol="vector", labelCol="label", maxIter=20, maxDepth=3, seed=7).fit(fit)
    held = described.where("part = 0")
    held = described if held.select("label").distinct().count() < 2 else held
    model.calibration = IsotonicRegression(featuresCol="raw", labelCol="label", predictionCol="calibrated").fit(
        model._raw(held).select("raw", "label"))
    return model
