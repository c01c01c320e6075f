"""Find and redact personal data: e-mail addresses, IP addresses, card and phone numbers.

Strict patterns find what certainly has the form of personal data. High-recall
patterns propose further spans, which may overlap: numbers without a country
code, several cards in a row, spelled-out addresses. Boosted trees score each
proposal by its format and the words before it, and a threshold per kind,
calibrated for precision, selects those to add. The trees are compiled into a
Spark expression, so texts are scanned without any user function or shuffle.
"""

from __future__ import annotations

import random
from collections.abc import Callable
from typing import NamedTuple

from pyspark.ml.classification import GBTClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

KINDS = ("email", "ip", "card", "phone")
# Private-use characters stand in for a dot inside a name and for a gap inside a number.
_DOT, _GAP = "\ue000", "\ue001"
_LOCAL = rf"A-Za-z0-9._%+{_DOT}-"
_HEX, _GAPS = "[0-9a-f]{1,4}", "[ ./-]{1,2}"
_PART = "0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])"

# Proposals by kind, and what a text must match to be searched at all.
PROPOSALS = (
    ("email", r"(?i)(?<![a-z0-9._%+-])[a-z0-9._%+-]{1,64} ?[(\[{]at[)\]}] ?[a-z0-9-]{1,63}(?: ?(?:\.|[(\[{]dot[)\]}]) ?[a-z0-9-]{2,63}){1,3}",
     r"(?i)[(\[{]at[)\]}]"),
    ("ip", rf"(?i)(?<![0-9a-f:])(?:{_HEX}:){{7}}{_HEX}(?![0-9a-f:])|(?<![0-9a-z:])(?:{_HEX}(?::{_HEX}){{0,6}}::(?:{_HEX}(?::{_HEX}){{0,5}})?|::{_HEX}(?::{_HEX}){{0,6}})(?![0-9a-z:])",
     r"(?i)[0-9a-f]:[0-9a-f]{0,4}:|::[0-9a-f]"),
    ("card", r"(?<![0-9])[0-9](?:[ .-]?[0-9]){12,18}(?![0-9])", r"[0-9][ .-]?[0-9]{3}"),
    # Six digits or more, in one group or several.
    ("phone", rf"(?<![0-9+(.-])\(?(?:[0-9]{{6,15}}\)?|[0-9]{{2,5}}\)?{_GAPS}(?:[0-9]{{4,10}}|[0-9]{{2,3}}{_GAPS}[0-9]{{2,10}})|[0-9]{{3,5}}\)?{_GAPS}[0-9]{{3}})"
              rf"(?:{_GAPS}[0-9]{{2,10}}){{0,3}}(?![0-9])", r"[0-9][) ./-]{1,3}[0-9]{2}|[0-9]{6}"),
)
CUES = r"(?i)(?:phone|tel|call|mobile|cell|fax|card|visa|master|amex|paid|mail|contact|write|host|address|server)\P{L}*(?:\p{L}{1,6}\P{L}+)?$"
OTHER_CUES = r"(?i)(?:order|isbn|serial|version|page|token|ticket|invoice|item|score|year|total|no|id|ref)\P{L}*$"
CONTEXT_CHARS = 24

TRAINING_TEXTS = 8_000
LEAST_PRECISION = 0.98


def _bound(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed once, however often it is used."""
    return F.element_at(F.transform(F.array(value), use), 1)


def _runs(items: Column) -> Column:
    """``items`` cut into about as many runs as a run has items, at least one.

    A list that grows item by item is copied at every step; built run by run,
    it costs far less where a text has very many spans.
    """
    length = F.greatest(F.lit(1), F.ceil(F.sqrt(F.size(items))).cast("int"))
    return _bound(length, lambda n: F.transform(
        F.sequence(F.lit(1), F.greatest(F.lit(1), F.size(items)), n), lambda first: F.slice(items, first, n)))


def _digits(text: Column) -> Column:
    return F.regexp_replace(text, "[^0-9]", "")


def _luhn(number: Column) -> Column:
    return F.call_function("luhn_check", number)


def _no_spans() -> Column:
    return F.array().cast("array<struct<start:int,end:int,text:string,before:string>>")


def _matches(text: Column, pattern: str, valid: Callable[[Column], Column], before: int = 0) -> Column:
    """Valid matches as structs of start, end, text and up to ``before`` characters of what precedes them."""
    found = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))

    def placed(matches: Column) -> Column:
        pairs = F.zip_with(matches, F.slice(F.split(text, pattern, -1), F.lit(1), F.size(matches)),
                           lambda m, gap: F.struct(m.alias("text"), gap.alias("gap")))

        def step(state: Column, pair: Column) -> Column:
            first = state["at"] + F.char_length(pair["gap"])
            last = first + F.char_length(pair["text"])
            context = F.substring(pair["gap"], -before, before) if before else F.lit("")
            one = F.array(F.struct(first.alias("start"), last.alias("end"), pair["text"].alias("text"), context.alias("before")))
            return F.struct(last.alias("at"), F.when(valid(pair["text"]), F.concat(state["found"], one)).otherwise(state["found"]).alias("found"))

        def run(state: Column, run_pairs: Column) -> Column:
            done = F.aggregate(run_pairs, F.struct(state["at"].alias("at"), _no_spans().alias("found")), step)
            return _bound(done, lambda d: F.struct(d["at"].alias("at"), F.concat(state["runs"], F.array(d["found"])).alias("runs")))

        start = F.struct(F.lit(0).alias("at"), F.array(_no_spans()).alias("runs"))
        return F.aggregate(_bound(pairs, _runs), start, run, lambda state: F.flatten(state["runs"]))

    return F.when(F.size(found) > 0, _bound(found, placed)).otherwise(_no_spans())


def strict_spans(text: Column) -> dict[str, Column]:
    """Per kind, the spans that have its exact form: leftmost, not overlapping within the kind."""
    plain = F.replace(F.replace(text, F.lit(_DOT), F.lit("~")), F.lit(_GAP), F.lit("~"))
    dotted = F.regexp_replace(plain, r"(?<=[A-Za-z0-9-])\.(?=[A-Za-z0-9-])", _DOT)
    joined = F.regexp_replace(plain, r"(?<=[0-9])[\x20-](?=[0-9])", _GAP)

    def card(found: Column) -> Column:
        return _bound(_digits(found), lambda d: F.when(F.length(d).between(13, 19), _luhn(d)).otherwise(F.lit(False)))

    return {
        "email": F.when(F.contains(text, F.lit("@")), _matches(
            dotted, rf"(?:\G|(?<![{_LOCAL}]))[{_LOCAL}]++@[A-Za-z0-9-]+{_DOT}[A-Za-z0-9{_DOT}-]+", lambda m: F.lit(True))).otherwise(_no_spans()),
        "ip": _matches(text, r"(?:\G|(?<![0-9]))[0-9]++\.[0-9]++\.[0-9]++\.[0-9]+", lambda m: m.rlike(rf"^{_PART}(?:\.{_PART}){{3}}$")),
        "card": _matches(joined, rf"[0-9][0-9{_GAP}]+", card),
        "phone": F.when(F.contains(text, F.lit("+")), _matches(
            text, r"\+[0-9][\x20().0-9-]+[0-9]", lambda m: F.length(_digits(m)).between(9, 15))).otherwise(_no_spans()),
    }


def _features(kind: int, span: Column) -> Column:
    digits = _digits(span["text"])
    number = F.length(digits)
    luhn = F.when(number.between(13, 19), _luhn(digits)).otherwise(F.lit(False))
    tests = [*[F.lit(kind == k) for k in range(len(KINDS))], luhn, span["before"].rlike(CUES), span["before"].rlike(OTHER_CUES),
             span["before"].rlike(r"\w$"), span["text"].rlike(r"^[(0]"), span["text"].rlike(r"^(?:19|20)[0-9]{2}\D")]
    return F.array(*[t.cast("double") for t in tests], number.cast("double"), F.char_length(span["text"]).cast("double"),
                   F.length(F.regexp_replace(span["text"], r"[A-Za-z0-9]", "")).cast("double"))


def proposed_spans(text: Column, kind: str, pattern: str, needs: str) -> Column:
    """High-recall spans of one kind, each with its features."""
    found = F.when(text.rlike(needs), _matches(text, pattern, lambda m: F.lit(True), CONTEXT_CHARS))
    found = F.coalesce(found, _no_spans())
    return F.transform(found, lambda s: F.struct(
        F.lit(kind).alias("kind"), s["start"].alias("start"), s["end"].alias("end"), _features(KINDS.index(kind), s).alias("features")))


class SpanModel(NamedTuple):
    """Trees as nested (feature, threshold, low, high) tuples with numbers as leaves, and a threshold per kind."""
    trees: list
    thresholds: dict[str, float]

    def score(self, features: Column) -> Column:
        def of(node) -> Column:
            if isinstance(node, float):
                return F.lit(node)
            feature, threshold, low, high = node
            return F.when(F.get(features, F.lit(feature)) <= threshold, of(low)).otherwise(of(high))

        total = F.lit(0.0)
        for tree in self.trees:
            total = total + of(tree)
        return 1 / (1 + F.exp(-2 * total))


def _made_up_texts(count: int) -> list[tuple[str, int, int]]:
    """Made-up training texts, each with the place of its personal data (or -1, -1). '#' is a digit, '*' ends a valid card."""
    rng = random.Random(11)
    private = ["call me on 0## #### ####", "tel: (0##) ### ####", "phone ###-###-####", "fax 0###/######", "mobile 00## ### ### ####",
               "card #### #### #### ###*", "visa ####.####.####.###*", "paid with ###############*", "###############* ", "####-####-####-###*",
               "write to ann.lee (at) mail (dot) org", "contact sales [at] shop.example", "host 20##:0db8:0:0:0:0:ff##:##",
               "call 0## #######", "phone ###-####", "mobile 0#########", "tel. 0####/#####", "call me on 0##########", "server 20##:db8::ff##:##", "address fe80::#:##"]
    other = ["order ####-####-####", "isbn 978-#-###-#####-#", "serial ####-####-####-####", "token ################", "################",
             "from 2019-0#-1# to 2020-0#-1#", "pages ##-## and ###-###", "score ##-## ##-## ##-##", "total # ### ### ###", "rows ## ## ## ##",
             "1990-1995 2001-2005", "ticket ### ### ###", "#### #### ####",
             "order #######", "id ########", "item ###-####", "invoice ####-####", "total ######", "########", "in 19##-20##", "on 20##-0#-1#", "#### #### rows",
             "version ##.####", "type add::feed", "at #::##", "bad::#", "ed#f#c########", "key b#e0#########"]
    words = "the report was read by our team on monday and all of them said that it went well so far".split()
    texts = []
    for i in range(count):
        good = i % 2 == 0
        text = "".join(str(rng.randrange(10)) if c == "#" else c for c in rng.choice(private if good else other))
        if "*" in text:
            digits = [int(c) for c in text if c.isdigit()]
            total = sum(d if k % 2 else d * 2 - 9 * (d > 4) for k, d in enumerate(reversed(digits)))
            text = text.replace("*", str(-total % 10))
        lead = " ".join(rng.choices(words, k=rng.randrange(1, 6))) + " "
        texts.append((f"{lead}{text} {rng.choice(words)}", len(lead) if good else -1, len(lead) + len(text) if good else -1))
    return texts


def _nested(node):
    """A fitted tree's node as nested tuples."""
    if node.getClass().getSimpleName() == "LeafNode":
        return float(node.prediction())
    split = node.split()
    return split.featureIndex(), float(split.threshold()), _nested(node.leftChild()), _nested(node.rightChild())


def train(spark: SparkSession, texts: int = TRAINING_TEXTS) -> SpanModel:
    """Fit trees and thresholds on ``texts`` made-up texts whose personal data is known."""
    rows = spark.createDataFrame(_made_up_texts(texts), "text string, first int, last int").coalesce(1)
    spans = F.flatten(F.array(*[proposed_spans(F.col("text"), *p) for p in PROPOSALS]))
    marked = (rows.select("text", "first", "last", F.explode(spans).alias("span"))
              .select((F.col("span.start") < F.col("last")).cast("int").alias("label"), "span.kind", "span.features",
                      F.pmod(F.xxhash64("text"), F.lit(3)).alias("part"), array_to_vector("span.features").alias("vector")))
    marked = marked.cache()
    fitted = GBTClassifier(featuresCol="vector", labelCol="label", maxIter=10, maxDepth=4, seed=7).fit(marked.where("part > 0"))
    trees = [_weighted(_nested(tree._java_obj.rootNode()), weight) for tree, weight in zip(fitted.trees, fitted.treeWeights)]
    model = SpanModel(trees, {})
    held = marked.where("part = 0").select("kind", "label", model.score(F.col("features")).alias("score")).collect()
    marked.unpersist()
    for kind in KINDS:
        scores = sorted(((r.score, r.label) for r in held if r.kind == kind), reverse=True)
        right, threshold = 0, 1.0
        for n, (score, label) in enumerate(scores, 1):
            right += label
            if score >= 0.5 and right >= LEAST_PRECISION * n and (n == len(scores) or scores[n][0] < score):
                threshold = score
        model.thresholds[kind] = threshold
    return model


def _weighted(node, weight: float):
    if isinstance(node, float):
        return node * weight
    feature, threshold, low, high = node
    return feature, threshold, _weighted(low, weight), _weighted(high, weight)


def _as_spans(found: Column, kind: Column) -> Column:
    return F.transform(found, lambda s: F.struct(kind.alias("kind"), s["start"].alias("start"), s["end"].alias("end")))


def of_kind(spans: Column, kind: str) -> Column:
    return F.filter(spans, lambda s: s["kind"] == kind)


def find_private_data(docs: DataFrame, model: SpanModel, text_column: str = "text") -> DataFrame:
    """``docs`` as column ``doc`` (a struct), with ``strict`` and ``spans``.

    Both are arrays of (kind, start, end), in code points with the end
    exclusive, by kind and start. ``spans`` holds all strict ones and those the
    model adds, which overlap none of them. A null text has no spans.
    """
    text = F.coalesce(F.col("doc")[text_column], F.lit(""))
    packed = docs.select(F.struct("*").alias("doc"))
    strict = strict_spans(text)
    strict = F.flatten(F.array(*[_as_spans(strict[kind], F.lit(kind)) for kind in KINDS]))

    # Runs of strict spans with the part of the text that each reaches over, so that a proposal is compared with few.
    runs = F.transform(_runs(F.col("strict")), lambda run: F.struct(
        F.array_min(run["start"]).alias("start"), F.array_max(run["end"]).alias("end"), run.alias("spans")))

    def overlap(a: Column, b: Column) -> Column:
        return (a["start"] < b["end"]) & (b["start"] < a["end"])

    def accepted(kind: str, pattern: str, needs: str) -> Column:
        return F.filter(proposed_spans(text, kind, pattern, needs), lambda p: (
            ~F.exists("runs", lambda run: F.when(overlap(run, p), F.exists(run["spans"], lambda s: overlap(s, p))).otherwise(F.lit(False)))
            & _bound(p["features"], lambda f: model.score(f) >= model.thresholds[kind])))

    added = F.transform(F.flatten(F.array(*[accepted(*p) for p in PROPOSALS])),
                        lambda p: F.struct(p["kind"].alias("kind"), p["start"].alias("start"), p["end"].alias("end")))
    both = (packed.select("doc", strict.alias("strict")).select("doc", "strict", runs.alias("runs"))
            .select("doc", "strict", added.alias("added")))
    by_kind = F.flatten(F.array(*[F.array_sort(of_kind(F.concat("strict", "added"), kind)) for kind in KINDS]))
    return both.select("doc", "strict", F.when(F.size("added") == 0, F.col("strict")).otherwise(by_kind).alias("spans"))


def redacted(text: Column, spans: Column) -> Column:
    """``text`` with each span replaced by its kind in capitals; overlapping spans are replaced together."""
    by_start = F.array_sort(F.transform(spans, lambda s: F.struct(s["start"].alias("start"), s["end"].alias("end"), s["kind"].alias("kind"))))

    def run(state: Column, spans_of_run: Column) -> Column:
        """Redact the text from where the last run ended to the end of this one."""
        end = F.greatest(state["at"], F.array_max(spans_of_run["end"]))
        part = F.substring(text, state["at"] + 1, end - state["at"])

        def parts(part: Column) -> Column:
            def step(inner: Column, s: Column) -> Column:
                apart = s["start"] >= inner["at"]
                more = F.concat(F.substring(part, inner["at"] - state["at"] + 1, s["start"] - inner["at"]),
                                F.lit("["), F.upper(s["kind"]), F.lit("]"))
                return F.struct(F.greatest(inner["at"], s["end"]).alias("at"),
                                F.when(apart, F.concat(inner["out"], more)).otherwise(inner["out"]).alias("out"))

            return F.aggregate(spans_of_run, F.struct(state["at"].alias("at"), F.lit("").alias("out")), step, lambda inner: inner["out"])

        return F.struct(end.alias("at"), F.concat(state["runs"], F.array(_bound(part, parts))).alias("runs"))

    start = F.struct(F.lit(0).alias("at"), F.array(F.lit("")).alias("runs"))
    return F.when(F.size(spans) > 0, F.aggregate(_bound(by_start, _runs), start, run, lambda state: F.concat(
        F.array_join(state["runs"], ""), F.substring(text, state["at"] + 1, F.lit(2**31 - 1))))).otherwise(text)


def redact(docs: DataFrame, model: SpanModel, text_column: str = "text") -> DataFrame:
    """``docs`` with personal data in ``text_column`` replaced; all columns and rows stay, a null text too."""
    found = find_private_data(docs, model, text_column)
    return found.select(*[(redacted(F.col("doc")[c], F.col("spans")) if c == text_column else F.col("doc")[c]).alias(c)
                          for c in docs.columns])
