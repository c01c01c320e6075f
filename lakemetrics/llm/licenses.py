"""Find licence texts by canonical digests.

A text and every line of it are put into a canonical form: lower case,
copyright lines, titles and punctuation gone, equivalent spellings made one.
The digest of that whole form is looked up among those of known licences.
"""

from __future__ import annotations

import re
from collections import Counter
from importlib import resources

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakemetrics.llm.storage import store

# Short licences and the standard sentences that grant longer ones, by SPDX name. Files in license_texts hold the longer ones.
KNOWN = (
    ("MIT", "Released under the MIT License."),
    ("MIT", "Licensed under the MIT License."),
    ("MIT", 'Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated '
            'documentation files (the "Software"), to deal in the Software without restriction, including without limitation '
            'the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and '
            'to permit persons to whom the Software is furnished to do so, subject to the following conditions: The above '
            'copyright notice and this permission notice shall be included in all copies or substantial portions of the '
            'Software. THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT '
            'LIMITED TO THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT '
            'SHALL THE AUTHORS OR COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION '
            'OF CONTRACT, TORT OR OTHERWISE, ARISING FROM, OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER '
            'DEALINGS IN THE SOFTWARE.'),
    ("ISC", 'Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby '
            'granted, provided that the above copyright notice and this permission notice appear in all copies. THE SOFTWARE '
            'IS PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS SOFTWARE INCLUDING ALL IMPLIED '
            'WARRANTIES OF MERCHANTABILITY AND FITNESS. IN NO EVENT SHALL THE AUTHOR BE LIABLE FOR ANY SPECIAL, DIRECT, '
            'INDIRECT, OR CONSEQUENTIAL DAMAGES OR ANY DAMAGES WHATSOEVER RESULTING FROM LOSS OF USE, DATA OR PROFITS, WHETHER '
            'IN AN ACTION OF CONTRACT, NEGLIGENCE OR OTHER TORTIOUS ACTION, ARISING OUT OF OR IN CONNECTION WITH THE USE OR '
            'PERFORMANCE OF THIS SOFTWARE.'),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    ("GPL-3.0-only", "This work is licensed under the GNU General Public License, version 3."),
    ("LGPL-3.0-only", "This work is licensed under the GNU Lesser General Public License, version 3."),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."),
    ("CC-BY-4.0", "Licensed under CC BY 4.0."),
    ("CC-BY-SA-4.0", "Licensed under CC BY-SA 4.0."),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0."),
    ("CC0-1.0", "Released under CC0 1.0."),
)
# Spellings that mean the same in a licence, after punctuation is gone.
EQUIVALENT = (
    ("licen[cs]e", "license"), ("licen[cs]ed", "licensed"), ("sub ?licen[cs]e", "sublicense"), ("v(?:er(?:sion)?)? (?=[0-9])", "version "),
    ("copyright owners?", "copyright holder"), ("copyright holders", "copyright holder"),
    ("non infringement", "noninfringement"), ("https", "http"), ("released under", "licensed under"),
    ("this (?:work|software|project) is licensed", "licensed"),
    # Numbers of list items, names of holders and addresses differ between copies.
    ("[1-3a-c] (?=redistributions |neither the name )", ""), ("neither the names? of .{1,150}? nor", "neither the name of holder nor"),
    ("provided by .{1,150}? as is", "provided by holder as is"), ("in no event shall .{1,150}? be liable", "in no event shall holder be liable"),
    ("as is and .{1,150}? disclaims? ", "as is and holder disclaims "), ("the names of (?:any other|any|other|project) contributors", "the names of its contributors"),
    ("(?:51 franklin|59 temple|675 mass) .{1,60}? usa", ""), ("http fsf org", ""), ("library general public", "lesser general public"),
    # Advice on how to apply a licence is not part of its terms, and many copies leave it out.
    ("end of terms and conditions(?: (?:appendix )?how to apply (?:the apache license to your work|these terms to your new) .{0,2600})?$", ""),
)
# A line that only states a copyright, not one of running text that begins with this word.
COPYRIGHT_LINE = (r"(?m)^[^\p{L}\n]*(?:(?i:copyright[ :,]*+(?:\(c\)|[0-9©<\[{]|by |$)|all rights reserved|©)|Copyright:? (?!and |or |notice|licen|law)\p{L}"
                  r"|\([cC]\) *(?!You )[\p{Lu}0-9<\[])[^\n]*$")
# What may stand before the terms of a licence, in canonical form.
TITLE = (r"^ *(?:(?:(?:the )?(?:mit|isc|expat|(?:new |modified |revised |simplified )?(?:[23] clause )?bsd(?: [23] clause)?)"
         r"(?: new or revised| simplified| new| revised)? license(?: mit| isc| expat| bsd)?"
         r"|license(?: mit)?|apache license version 2 0 january 2004(?: http www apache org licenses)?"
         r"|gnu (?:lesser |library )?general public license version [0-9 ]+ [a-z]+ [0-9]{4}|mozilla public license version 2 0"
         r"|(?:creative commons )?(?:legal code )?(?:cc0 1 0 universal|attribution(?: sharealike)? 4 0 international)) )+(?=[^ ])")


def canonical(text: Column) -> Column:
    """A text in the form in which two copies of one licence are equal."""
    out = F.regexp_replace(text, COPYRIGHT_LINE, " ")
    out = F.trim(F.regexp_replace(F.lower(out), r"[^\p{L}\p{N}]+", " "))
    for spelling, one in EQUIVALENT:
        out = F.regexp_replace(out, rf"\b{spelling}" + ("" if spelling.endswith(")") else r"\b"), one)
    return F.regexp_replace(F.trim(F.regexp_replace(out, " {2,}", " ")), TITLE, "")


def known_licenses() -> list[tuple[str, str]]:
    """Names and texts: :data:`KNOWN` and the files of license_texts."""
    files = resources.files("lakemetrics.llm").joinpath("license_texts").iterdir()
    return [*KNOWN, *((file.name.removesuffix(".txt"), file.read_text(encoding="utf-8")) for file in files)]


def telling_words(forms: list[str]) -> list[str]:
    """Words of which any text with one of these canonical forms holds one, each as rare among the forms as can be.

    A word that equivalent spellings are turned into doesn't count, since a
    text may hold another spelling. A form of nothing else gives an empty word.
    """
    written = {word for _, one in EQUIVALENT for word in one.split()}
    counts = Counter(word for form in forms for word in set(form.split()))
    return sorted({min(set(form.split()) - written, key=lambda w: (counts[w], -len(w), w), default="") for form in forms})


def find_licenses(docs: DataFrame, known: DataFrame | None = None, id_column: str = "doc_id",
                  text_column: str = "text") -> DataFrame:
    """One row per document: its id, ``text_license`` and ``line_licenses``.

    ``text_license`` names the licence that the whole text is, or is null;
    ``line_licenses`` lists, sorted, those that a line of it is. ``known`` has
    columns ``license`` and ``text`` and must be small enough to broadcast;
    the built-in list is :func:`known_licenses`. Null and empty texts have no licence.
    A copy is not recognised if it names a holder in over 150 characters, or
    gives over 2,600 of advice after its terms. Only texts and lines with a
    word that tells a known licence apart are put into canonical form.
    Null and repeated ids are ordinary rows. Other columns are not read. An
    empty table gives no rows.
    """
    if known is None:
        known = docs.sparkSession.createDataFrame(known_licenses(), "license string, text string")
    known = (known.select("license", canonical(F.col("text")).alias("form")).where("form != ''")
             .groupBy("form").agg(F.min("license").alias("license")))
    forms = known.collect()
    digests = docs.sparkSession.createDataFrame([(r.form, r.license) for r in forms], "form string, license string").select(
        F.sha2("form", 256).alias("known_digest"), "license")
    words = "|".join(map(re.escape, telling_words([r.form for r in forms])))
    telling = rf"(?<![\p{{L}}\p{{N}}])(?:{words})(?![\p{{L}}\p{{N}}])"
    texts = docs.select(F.monotonically_increasing_id().alias("row_id"), F.col(id_column).alias("id"),
                        F.coalesce(F.col(text_column), F.lit("")).alias("text"))

    def told(text: Column) -> Column:
        return F.lower(text).rlike(telling)

    # Part 0 is the whole text, so every document has a row; later ones are its lines.
    lines = F.filter(F.array_distinct(F.split("text", "\n")), lambda line: (line != "") & told(line))
    parts = texts.select("row_id", "id", F.posexplode(F.when(told(F.col("text")), F.concat(F.array("text"), lines))
                                                      .otherwise(F.array(F.lit("")))).alias("part", "text"))
    parts = parts.select("row_id", "id", "part", F.when(F.col("text") != "", F.sha2(canonical(F.col("text")), 256)).alias("digest"))
    found = parts.join(F.broadcast(digests), F.col("digest") == F.col("known_digest"), "left").where("part = 0 or license is not null")
    found = store(found.select("row_id", "id", "part", "license"), "found")
    return (found.groupBy("row_id").agg(
        F.max(F.when(F.col("part") == 0, F.struct("id", "license"))).alias("whole"),
        F.array_sort(F.collect_set(F.when(F.col("part") > 0, F.col("license")))).alias("line_licenses"))
        .select(F.col("whole.id").alias(id_column), F.col("whole.license").alias("text_license"), "line_licenses"))
