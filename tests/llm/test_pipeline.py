"""The corpus pipeline's stages on small made-up documents with nulls, copies and clashing column names."""

import os

import pytest

import corpus_pipeline as pipeline

INSULT = "you are a stupid worthless idiot and everybody hates you "
PLAIN = "the river runs past the old stone bridge and the quiet garden near the market "
SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, kept string, key int, score string"


@pytest.fixture(scope="module")
def lake(spark, tmp_path_factory):
    """A folder with labelled documents: insults marked toxic, prose not."""
    folder = str(tmp_path_factory.mktemp("lake"))
    # Prose of any length, down to one word, and as much of it behind the insults, so that only these tell the two kinds apart.
    texts = {i: (INSULT if i % 2 else "") + " ".join((PLAIN * 60).split()[:4 * (i // 2 % 15) ** 2]) + f" number{i}" for i in range(120)}
    texts |= {200: None, 201: "", 202: PLAIN * 6 + "one", 203: PLAIN * 6 + "one", 204: PLAIN * 60 + "two", 205: PLAIN * 60 + "six",
              206: PLAIN + "write to ann.lee@mail.test now"}
    rows = [(i, t, None if i % 7 == 0 else "en", "s", None, "k", 1, "s") for i, t in texts.items()]
    spark.createDataFrame(rows, SCHEMA).write.parquet(os.path.join(folder, "documents.parquet"))
    spark.createDataFrame([(i, 1, i % 2) for i in range(100)], "doc_id long, quality int, toxic int").write.parquet(
        os.path.join(folder, "labels.parquet"))
    return folder


def test_each_stage_works_on_what_the_one_before_kept(spark, lake):
    docs = spark.read.parquet(os.path.join(lake, "documents.parquet"))
    ids = []
    for _, stage in pipeline.STAGES[:-1]:
        columns = docs.columns
        docs = pipeline.store(stage(spark, docs, lake), "stage")
        assert docs.columns == columns
        ids.append({r.doc_id for r in docs.select("doc_id").collect()})
    polite, distinct, apart, redacted = ids
    # A model of a hundred labelled rows misjudges a few; its accuracy has tests of its own.
    assert len({i for i in range(120) if i % 2 == 0} ^ {i for i in polite if i < 120}) <= 10
    # Of equal texts the largest id stays, and a null text equals an empty one.
    texts = {r.doc_id: r.text or "" for r in spark.read.parquet(os.path.join(lake, "documents.parquet")).collect()}
    assert distinct == set({texts[i]: i for i in sorted(polite)}.values())
    assert apart < distinct and not {204, 205} <= apart
    assert redacted == apart
    text = {r.doc_id: r.text for r in docs.collect()}.get(206)
    assert text is None or "ann.lee" not in text
    pieces = pipeline.pack_sequences(spark, docs, lake).collect()
    assert {r.doc_id for r in pieces} == redacted


def test_stages_accept_an_empty_table(spark, lake):
    none = spark.read.parquet(os.path.join(lake, "documents.parquet")).where("false")
    for _, stage in pipeline.STAGES:
        assert stage(spark, none, lake).count() == 0
