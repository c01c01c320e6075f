"""Ready-made corpus jobs over a lake folder, with production parameters.

Each takes a session and a folder that holds ``documents.parquet`` and, where
needed, ``labels.parquet``, runs one operator over the whole table and derives
digests of what it made, so that a result can be compared or audited without
moving the texts.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lakemetrics.llm import bpe, private_data, toxicity
from lakemetrics.llm.chat import format_conversations, read_loss_text, read_turns
from lakemetrics.llm.exact_dedup import exact_duplicates
from lakemetrics.llm.licenses import find_licenses
from lakemetrics.llm.packing import pack
from lakemetrics.llm.periodic import find_periodic_runs
from lakemetrics.llm.quality import judge
from lakemetrics.llm.sharding import balance_shards
from lakemetrics.llm.simhash import near_duplicates
from lakemetrics.llm.storage import store
from lakemetrics.llm.tokens import tokenize
from lakemetrics.llm.vectors import near_duplicate_vectors
from lakemetrics.sources.tables import table_path

SHARDS = 24
SEQUENCE_TOKENS = 4096
END_OF_DOCUMENT = 2
SHINGLE_WORDS = 4
MAX_BITS = 4
MIN_COSINE = 0.9


def _documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, "documents"))


def tokenizer_file(name: str) -> str:
    """A file of the tokenizer folder that the environment names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def balanced_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents dealt into shards of near-equal bytes, equal texts together."""
    dealt = balance_shards(_documents(spark, data_dir), SHARDS)
    return dealt.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard",
                        F.col("slot").cast("long").alias("slot"), F.lit(None).cast("int").alias("grown_shard"))


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents tokenized and packed into training sequences."""
    tokens = tokenize(_documents(spark, data_dir), tokenizer_file("word_bpe_49k.json"), END_OF_DOCUMENT)
    return pack(tokens, SEQUENCE_TOKENS).select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def exact_duplicate_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents with equal texts, and which one stays."""
    return exact_duplicates(_documents(spark, data_dir))


def near_duplicate_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """SimHash fingerprints and the groups of documents they link."""
    found = near_duplicates(_documents(spark, data_dir), SHINGLE_WORDS, MAX_BITS)
    return found.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def text_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality measures of every document and whether it is kept."""
    judged = judge(_documents(spark, data_dir))
    base_failed = (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    return judged.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                         base_failed.alias("base_failed"), (~base_failed & F.col("kept")).alias("kept"), "failed")


def bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Digests of every document's BPE ids and of the text decoded from them."""
    vocabulary = tokenizer_file("byte_bpe_50k.json")
    decoded = bpe.decode(bpe.encode(_documents(spark, data_dir), vocabulary), vocabulary)
    return store(decoded.select(
        "doc_id", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"), F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2(F.col("text").cast("binary"), 256).alias("decoded_sha256")), "round_trip")


def license_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents that are a known licence, or hold a line that grants one."""
    return find_licenses(_documents(spark, data_dir))


def held_out() -> Column:
    """Whether a labelled document is kept out of training, to measure accuracy on: one in five, by its id."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0, F.lit(False))


def toxicity_model(spark: SparkSession, docs: DataFrame, data_dir: str) -> toxicity.ToxicityModel:
    return toxicity.train(docs, spark.read.parquet(table_path(data_dir, "labels")).where(~held_out()))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every document, from a model that has not seen the held-out ones' labels."""
    docs = _documents(spark, data_dir)
    scored = toxicity_model(spark, docs, data_dir).score(docs, F.col("doc_id"), F.col("text"))
    return store(scored.withColumnRenamed("kept", "doc_id").select(
        "doc_id", held_out().alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted")), "scores")


def conversation_digests(rows: DataFrame) -> DataFrame:
    """Format conversations for training, and describe what can be read back from the result."""
    formatted = format_conversations(rows)
    turns = F.transform(read_turns(F.col("formatted")), lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n")))
    read = formatted.select("conv_id", turns.alias("turns"), read_loss_text(F.col("segments")).alias("loss_text"),
                            F.char_length("formatted").cast("long").alias("formatted_chars"))
    return read.select(
        "conv_id", F.size("turns").cast("long").alias("n_turns"),
        F.sha2(F.array_join("turns", "").cast("binary"), 256).alias("turns_sha256"),
        F.char_length("loss_text").cast("long").alias("loss_chars"),
        F.sha2(F.col("loss_text").cast("binary"), 256).alias("loss_sha256"), "formatted_chars")


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Personal data of every document: counts and digest of the strict spans, and all spans."""
    found = private_data.find_private_data(_documents(spark, data_dir), private_data.train(spark))

    def listed(spans: str) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    counts = [F.size(private_data.of_kind(F.col("strict"), kind)).cast("long").alias(f"n_{kind}")
              for kind in private_data.KINDS]
    return found.select("doc.doc_id", *counts, F.sha2(listed("strict").cast("binary"), 256).alias("base_sha256"),
                        listed("spans").alias("spans"))


def run_digests(docs: DataFrame) -> DataFrame:
    """Periodic runs of every document: how many, the one repeated most often, and digests of all and of what is left."""
    found = find_periodic_runs(docs)

    def more_often(best: Column, run: Column) -> Column:
        better = best.isNull() | (run["length"] * best["period"] > best["length"] * run["period"])
        return F.when(better, run).otherwise(best)

    none = F.lit(None).cast("struct<start: bigint, length: bigint, period: bigint>")
    lines = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n")))
    return found.select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), F.aggregate("runs", none, more_often).alias("best"),
        F.sha2(F.array_join(lines, "").cast("binary"), 256).alias("runs_sha256"),
        F.sha2(F.col("collapsed").cast("binary"), 256).alias("collapsed_sha256"),
    ).select("doc_id", "n_runs", "best.*", F.expr("1000 * best.length div best.period").alias("exponent_milli"),
             "runs_sha256", "collapsed_sha256")


def near_duplicate_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Embeddings linked by cosine, and the groups they form."""
    return near_duplicate_vectors(spark.read.parquet(table_path(data_dir, "embeddings")), MIN_COSINE)
