"""Detection of known licence texts by the digest of their canonical form."""

from __future__ import annotations

import re
from importlib.resources import files

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

_PERMISSION = """Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is
hereby granted{notice}."""
_AS_IS = """THE SOFTWARE IS PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS SOFTWARE
INCLUDING ALL IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS. IN NO EVENT SHALL THE AUTHOR BE LIABLE FOR ANY SPECIAL,
DIRECT, INDIRECT, OR CONSEQUENTIAL DAMAGES OR ANY DAMAGES WHATSOEVER RESULTING FROM LOSS OF USE, DATA OR PROFITS, WHETHER
IN AN ACTION OF CONTRACT, NEGLIGENCE OR OTHER TORTIOUS ACTION, ARISING OUT OF OR IN CONNECTION WITH THE USE OR PERFORMANCE
OF THIS SOFTWARE."""

# Licence identifier and text: whole licences, and the notices that place a text under one.
KNOWN_TEXTS = (
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    ("MIT", "Released under the MIT License."),
    ("MIT", "Licensed under the MIT License."),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0."),
    ("CC-BY-4.0", "Licensed under CC BY 4.0."),
    ("GPL-3.0", "This work is licensed under the GNU General Public License, version 3."),
    ("0BSD", _PERMISSION.format(notice="") + "\n" + _AS_IS),
    (
        "ISC",
        _PERMISSION.format(
            notice=", provided that the above copyright notice and this permission notice appear in all copies"
        )
        + "\n"
        + _AS_IS,
    ),
    (
        "MIT",
        """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated
documentation files (the "Software"), to deal in the Software without restriction, including without limitation the rights
to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit persons to
whom the Software is furnished to do so, subject to the following conditions:
The above copyright notice and this permission notice shall be included in all copies or substantial portions of the
Software.
THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO THE
WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS OR
COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR OTHERWISE,
ARISING FROM, OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE.""",
    ),
)
# Wordings that mean the same in a licence, owners' names included, as pattern and replacement. They
# apply to text in lower case, without punctuation and singly spaced.
SPELLINGS = (
    (r"\blicence", "license"),
    (r"\bsub license", "sublicense"),
    (r"\bnon infringement\b", "noninfringement"),
    (r"\bcopyright owner", "copyright holder"),
    (r"\bmerchantibility\b", "merchantability"),
    (r"\bhttps\b", "http"),
    (r"\bneither the names? .{1,100}? nor ", "neither the name of the copyright holder nor "),
    (r"\bprovided by .{1,100}? as is\b", "provided by the copyright holder as is"),
    (r"\bas is and .{1,100}? disclaims?\b", "as is and the author disclaims"),
    (r"\bin no event shall .{1,100}? be liable\b", "in no event shall the copyright holder be liable"),
    (r"\b(51 franklin|59 temple|675 mass) [a-z0-9 ]{1,40}? ma \d{5}( \d{4})?( usa)?\b", ""),
)
# A line that only says who holds the rights, and the words that any licence text has at least one of.
COPYRIGHT_LINE = r"(?im)^\W*(copyright\b|\(c\)|©)[^\n]*(\d{4}|\d\dyy|yyyy|[<\[]year|all rights reserved)[^\n]*$"
MARKERS = r"(?i)licen[cs]|permission|copyright|redistribution"
# Lines above the terms: the licence's name, version, date and address, and owners named without a year.
# Within the terms, a wrapped line may begin with "copyright", so only the first lines are judged so.
_NAMES = (
    r"the|mit|x11|expat|isc|0?bsd|zero|two|three|clause|simplified|new|modified|revised|free|apache|software|mozilla|gnu|lesser"
    r"|general|public|licen[cs]e|version|v?\d+|january|february|june"
)
_RULE = r"[\s=*#/-]*"
HEADING = (
    rf"(?i)\A{_RULE}(?:(?:(?:(?:{_NAMES})\b[^\w\n]*){{1,15}}|https?://\S*[^\w\n]*|<https?://\S*[^\w\n]*"
    rf"|(?:copyright\b|\(c\)|©)[^\n]*|all rights reserved\W*?)\n{_RULE}){{1,20}}"
)


def canonical(text: Column) -> Column:
    """The text in lower case, without title, copyright lines and punctuation, in common wording, singly spaced."""
    text = F.lower(F.regexp_replace(F.regexp_replace(text, COPYRIGHT_LINE, ""), HEADING, ""))
    text = F.regexp_replace(text, r"[^\p{L}\p{N}]+", " ")
    for pattern, common in SPELLINGS:
        text = F.regexp_replace(text, pattern, common)
    return F.trim(F.regexp_replace(text, " +", " "))


def whole_licenses() -> list[tuple[str, str]]:
    """Identifier and text of the licences in ``license_texts``, in the forms that they are passed on in.

    That is with and without the advice after the terms, and with and without numbers before the clauses.
    """
    found = []
    for file in sorted((files("kestrel.llm") / "license_texts").iterdir(), key=lambda file: file.name):
        text, name = file.read_text("utf-8"), file.name.removesuffix(".txt")
        terms = re.split(r"(?<=END OF TERMS AND CONDITIONS)", text)[0]
        found += [(name, form) for whole in (text, terms) for form in (whole, re.sub(r"(?m)^ *\d+\. ", "", whole))]
    return found


def known_digests(spark: SparkSession, known=None) -> DataFrame:
    """``digest`` of each known text's canonical form, with its ``license``; ``known`` replaces the library's texts."""
    known = [*KNOWN_TEXTS, *whole_licenses()] if known is None else list(known)
    texts = spark.createDataFrame(known, "license string, text string")
    return texts.select(F.sha2(canonical(F.col("text")), 256).alias("digest"), "license").dropDuplicates(["digest"])


def scan_licenses(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", known=None) -> DataFrame:
    """Each row's id, ``license`` if its entire text is a known one, and ``notices``, the sorted
    licences that a line of it names in full.

    Texts are looked up as wholes by digest: a licence inside other text counts only where it
    stands as a line of its own. Texts without a word that every licence has are not normalised.
    Null and empty texts match nothing. Ids are taken to be unique.
    """
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    lines = F.filter(F.split("text", "\n"), lambda line: line.rlike(MARKERS))
    wanted = rows.where(F.col("text").rlike(MARKERS))
    units = wanted.select("id", F.posexplode(F.concat(F.array("text"), lines)).alias("unit", "text"))
    units = units.select("id", "unit", F.sha2(canonical(F.col("text")), 256).alias("digest"))
    found = units.join(F.broadcast(known_digests(docs.sparkSession, known)), "digest").groupBy("id").agg(
        F.max(F.when(F.col("unit") == 0, F.col("license"))).alias("license"),
        F.array_sort(F.collect_set(F.when(F.col("unit") > 0, F.col("license")))).alias("notices"),
    )
    joined = rows.select("id").join(found, "id", "left")
    notices = F.coalesce("notices", F.array().cast("array<string>")).alias("notices")
    return joined.select(F.col("id").alias(id_col), "license", notices)
