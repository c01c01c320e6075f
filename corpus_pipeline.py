"""Prepare a corpus for training: filter, deduplicate, redact and pack its documents.

Each stage takes (spark, docs, data_dir) and works on all that the one before
it kept. All but the last return the columns of the documents.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakemetrics.llm import private_data, queries
from lakemetrics.llm.exact_dedup import exact_duplicates
from lakemetrics.llm.packing import pack
from lakemetrics.llm.simhash import near_duplicates
from lakemetrics.llm.storage import store
from lakemetrics.llm.tokens import tokenize
from lakemetrics.sources.tables import table_path

# The workers of the last stage still hold what the earlier ones loaded, so they keep fewer words than one that only tokenizes.
WORD_BYTES = 24 << 20


def drop_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that the toxicity model scores below one half."""
    model = queries.toxicity_model(spark, docs, data_dir)
    scored = model.score(docs, F.struct(*[F.col(c) for c in docs.columns]), F.col("text"))
    return scored.where("score < 0.5").select("kept.*")


def _numbered(docs: DataFrame) -> DataFrame:
    """A stored copy of ``docs`` in column ``doc`` with ``key``: its id, made unique by a row number."""
    return store(docs.select(F.struct("doc_id", F.monotonically_increasing_id().alias("row_id")).alias("key"),
                             F.struct("*").alias("doc")), "documents")


def _only(numbered: DataFrame, kept: DataFrame) -> DataFrame:
    rows = kept.select(F.col("key.row_id").alias("kept_row"))
    return numbered.join(rows, F.col("key.row_id") == F.col("kept_row"), "left_semi").select("doc.*")


def drop_exact_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group of equal texts: the one with the largest id."""
    numbered = _numbered(docs)
    return _only(numbered, exact_duplicates(numbered, "key", "doc.text").where("kept"))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group of near-duplicates: the one with the smallest id."""
    numbered = _numbered(docs)
    found = near_duplicates(numbered, queries.SHINGLE_WORDS, queries.MAX_BITS, "key", "doc.text")
    return _only(numbered, found.where("key = component_id"))


def redact_private_data(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """All documents, with personal data in their texts replaced."""
    return private_data.redact(docs, private_data.train(spark))


def pack_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Pieces of tokenized documents with their places in training sequences."""
    tokens = tokenize(docs, queries.tokenizer_file("word_bpe_49k.json"), queries.END_OF_DOCUMENT,
                      word_bytes=WORD_BYTES)
    return pack(tokens, queries.SEQUENCE_TOKENS)


STAGES = [
    ("drop toxic documents", drop_toxic),
    ("drop exact duplicates", drop_exact_duplicates),
    ("drop near-duplicates", drop_near_duplicates),
    ("redact personal data", redact_private_data),
    ("pack sequences", pack_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents of ``data_dir``; each result is stored before the next stage reads it."""
    docs = spark.read.parquet(table_path(data_dir, "documents"))
    for name, stage in STAGES:
        docs = store(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return docs
