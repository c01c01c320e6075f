"""Rule-based quality filter: a table of thresholds compiled into one projection.

Every measure is a Spark expression over a document's text, so the filter
runs inside the scan: no shuffle, no user function, one pass.
"""

from __future__ import annotations

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SPACE = r"\x20\x09-\x0D"
SYMBOLS = "#*$%&|<>"
REPEAT_WORDS = 3
# Common function words of English, German, French and Spanish.
STOP_WORDS = ("the of and to in is that it for was as with be by on not he this are or his from at which but have an "
              "der die und das ist ein eine zu den mit von für auf nicht sich des "
              "le la les et de des un une est que qui dans en du pour pas "
              "el los las y que en un una es por con para del se").split()


class Threshold(NamedTuple):
    """A document fails when ``measure`` lies outside ``least``..``most`` (None: open)."""
    name: str
    measure: str
    least: float | None = None
    most: float | None = None


# Ratios are per word, but for dup_line_ratio, which is per line with a word.
THRESHOLDS = (
    Threshold("too_short", "n_words", least=50),
    Threshold("repeated_phrases", "repeat_ratio", most=0.5),
    Threshold("word_length", "mean_word_chars", least=2, most=15),
    Threshold("symbols", "symbol_ratio", most=0.3),
    Threshold("repeated_lines", "dup_line_ratio", most=0.5),
    Threshold("stop_words", "stop_word_ratio", least=0.01),
)


def _bound(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed once, however often it is used."""
    return F.element_at(F.transform(F.array(value), use), 1)


def repeated_words(words: Column) -> Column:
    """How many words lie in windows of three words that the text holds twice or more."""
    count = F.size(words)

    def covered(windows: Column) -> Column:
        repeated = F.filter(windows, lambda w, i: (
            (F.get(windows, i - 1)["digest"] == w["digest"]) | (F.get(windows, i + 1)["digest"] == w["digest"])))
        places = F.sort_array(F.transform(repeated, lambda w: w["place"]))
        return _bound(places, lambda p: F.aggregate(
            F.transform(p, lambda x, i: F.least(F.lit(REPEAT_WORDS), F.coalesce(F.get(p, i + 1) - x, F.lit(REPEAT_WORDS)))),
            F.lit(0), lambda total, x: total + x))

    def counted(digests: Column) -> Column:
        windows = F.sort_array(F.transform(digests, lambda d, i: F.struct(d.alias("digest"), i.alias("place"))))
        return F.when(F.size(F.array_distinct(digests)) == F.size(digests), F.lit(0)).otherwise(_bound(windows, covered))

    digests = F.transform(F.slice(words, 1, F.greatest(F.lit(0), count - (REPEAT_WORDS - 1))),
                          lambda w, i: F.xxhash64(w, F.get(words, i + 1), F.get(words, i + 2)))
    return F.when(count < REPEAT_WORDS, F.lit(0)).otherwise(_bound(digests, counted))


def _ratio(part: Column, whole: Column) -> Column:
    return F.when(whole > 0, part / whole).otherwise(F.lit(0.0))


def measures(text: Column) -> Column:
    """A struct of the measures that thresholds can name, from a text that is not null."""
    words = F.array_remove(F.split(text, f"[{SPACE}]+"), "")
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(f"[^{SPACE}]"))

    def counts(w: Column) -> Column:
        return F.struct(
            F.size(w).cast("long").alias("n_words"),
            F.char_length(F.array_join(w, "")).cast("long").alias("word_chars"),
            repeated_words(w).cast("long").alias("n_repeat_words"),
            F.size(F.filter(w, lambda x: F.lower(x).isin(STOP_WORDS))).alias("n_stop_words"))

    def line_counts(x: Column) -> Column:
        return F.struct(F.size(x).alias("n_lines"), (F.size(x) - F.size(F.array_distinct(x))).cast("long").alias("n_dup_lines"))

    n_symbols = F.regexp_count(text, F.lit(f"[{SYMBOLS}]")).cast("long")
    counted = F.struct(_bound(words, counts).alias("w"), _bound(lines, line_counts).alias("l"), n_symbols.alias("n_symbols"))
    return _bound(counted, lambda c: F.struct(
        c["w"]["n_words"].alias("n_words"), c["w"]["word_chars"].alias("word_chars"), c["n_symbols"].alias("n_symbols"),
        c["l"]["n_dup_lines"].alias("n_dup_lines"), c["w"]["n_repeat_words"].alias("n_repeat_words"),
        _ratio(c["w"]["word_chars"], c["w"]["n_words"]).alias("mean_word_chars"),
        _ratio(c["n_symbols"], c["w"]["n_words"]).alias("symbol_ratio"),
        _ratio(c["l"]["n_dup_lines"], c["l"]["n_lines"]).alias("dup_line_ratio"),
        _ratio(c["w"]["n_repeat_words"], c["w"]["n_words"]).alias("repeat_ratio"),
        _ratio(c["w"]["n_stop_words"], c["w"]["n_words"]).alias("stop_word_ratio")))


def failed_rules(measured: Column, thresholds: tuple[Threshold, ...] = THRESHOLDS) -> Column:
    """Names of the thresholds that ``measured`` (see :func:`measures`) breaks."""
    def broken(t: Threshold) -> Column:
        value = measured[t.measure]
        low = value < t.least if t.least is not None else F.lit(False)
        return low | (value > t.most if t.most is not None else F.lit(False))

    return F.array_compact(F.array(*[F.when(broken(t), F.lit(t.name)) for t in thresholds]))


def judge(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text",
          thresholds: tuple[Threshold, ...] = THRESHOLDS) -> DataFrame:
    """One row per document: its id, the measures, ``failed`` (rule names) and ``kept``.

    A null text counts as one without words, which fails the length rule.
    Repeated windows are found by 64-bit digests compared inside one text.
    Null and repeated ids are ordinary rows. Other columns are not read. An
    empty table gives no rows.
    """
    measured = docs.select(F.col(id_column).alias("id"), measures(F.coalesce(F.col(text_column), F.lit(""))).alias("m"))
    return (measured.select("id", "m", failed_rules(F.col("m"), thresholds).alias("failed"))
            .select(F.col("id").alias(id_column), "m.*", "failed", (F.size("failed") == 0).alias("kept")))
