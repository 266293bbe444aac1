"""License scans: texts and lines that are a known licence or licence notice, found by digest."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rawloom.llm.license_digests import FULL_TEXTS

#: Spellings that mean the same in licence texts, after punctuation is gone.
SPELLINGS = {"licence": "license", "sub license": "sublicense", "non infringement": "noninfringement",
             "merchantibility": "merchantability", "per cent": "percent", "copyright holder": "copyright owner",
             "https ": "http "}

#: Words after which "copyright" or "(c)" at the start of a line is part of a licence's own text.
_OWN_TEXT = ("notices?|owners?|ownership|holders?|licen[cs]es?|statements?|disclaimers?|laws?|interests?|treaty|treaties|permissions?"
             "|doctrines?|and|or|on|are|if|in|is|to|of|as|you|the$|the (?:software|library|program)")
#: A line that states a copyright: the word or sign before a sign, a year, a placeholder or a name.
STATEMENT = (r"(?m)^[^\S\n]*(?:copyright\b|\(c\)|©):?[^\S\n]*(?:\(c\)|©|[\[{<\d]|(?!(?:" + _OWN_TEXT + r")(?!\p{L}))\p{L})[^\n]*")

_MIT = """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and
associated documentation files (the "Software"), to deal in the Software without restriction, including without
limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the
Software, and to permit persons to whom the Software is furnished to do so, subject to the following conditions:

The above copyright notice and this permission notice shall be included in all copies or substantial portions of
the Software.

THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO
THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL THE
AUTHORS OR COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT,
TORT OR OTHERWISE, ARISING FROM, OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE
SOFTWARE."""
_ISC = """Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is
hereby granted, provided that the above copyright notice and this permission notice appear in all copies.

THE SOFTWARE IS PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS SOFTWARE INCLUDING ALL
IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS. IN NO EVENT SHALL THE AUTHOR BE LIABLE FOR ANY SPECIAL, DIRECT,
INDIRECT, OR CONSEQUENTIAL DAMAGES OR ANY DAMAGES WHATSOEVER RESULTING FROM LOSS OF USE, DATA OR PROFITS, WHETHER IN
AN ACTION OF CONTRACT, NEGLIGENCE OR OTHER TORTIOUS ACTION, ARISING OUT OF OR IN CONNECTION WITH THE USE OR
PERFORMANCE OF THIS SOFTWARE."""

#: Licence texts and the notices that stand for them, as (identifier, text).
KNOWN = [
    ("MIT", "MIT License\n\n" + _MIT),
    ("MIT", _MIT),
    ("ISC", "ISC License\n\n" + _ISC),
    ("ISC", _ISC),
    ("MIT", "Released under the MIT License."),
    ("MIT", "Licensed under the MIT License."),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0 (the \"License\");"),
    ("GPL-3.0", "This work is licensed under the GNU General Public License, version 3."),
    ("GPL-3.0", "Licensed under the GNU General Public License, version 3."),
    ("GPL-2.0", "This work is licensed under the GNU General Public License, version 2."),
    ("CC-BY-4.0", "Licensed under CC BY 4.0."),
    ("CC-BY-SA-4.0", "Licensed under CC BY-SA 4.0."),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0."),
    ("CC0-1.0", "Released under CC0 1.0."),
    ("proprietary", "All rights reserved."),
]


def _usual_spelling(plain: Column) -> Column:
    for spelling, usual in SPELLINGS.items():
        plain = F.replace(plain, F.lit(spelling), F.lit(usual))
    return plain


def canonical(text: Column) -> Column:
    """A text without case, copyright statements and punctuation, in one spelling; line breaks stay."""
    plain = F.regexp_replace(F.lower(text), STATEMENT, "")
    plain = F.regexp_replace(plain, r"[^\p{L}\p{N}\n]+", " ")
    return _usual_spelling(plain)


def _digest(text: Column) -> Column:
    return F.sha2(F.btrim(text), 256)


def _whole(plain: Column) -> Column:
    """A canonical text on one line, also with one spelling for words that a line break parted."""
    return _usual_spelling(F.regexp_replace(plain, r"\s+", " "))


def known_digests(spark: SparkSession, known: list[tuple[str, str]]) -> DataFrame:
    """(digest, license) of the given licence texts; one licence per digest."""
    rows = spark.createDataFrame(known, "license string, body string")
    return rows.groupBy(_digest(_whole(canonical(F.col("body")))).alias("digest")).agg(F.min("license").alias("license"))


def common_digests(spark: SparkSession) -> DataFrame:
    """(digest, license) of the common full licence texts and of :data:`KNOWN`."""
    full = spark.createDataFrame([(d, name) for name, digests in FULL_TEXTS.items() for d in digests], "digest string, license string")
    return full.union(known_digests(spark, KNOWN)).groupBy("digest").agg(F.min("license").alias("license"))


def find_licenses(docs: DataFrame, key: str = "doc_id", text: str = "text",
                  known: list[tuple[str, str]] | DataFrame | None = None) -> DataFrame:
    """Documents that are, or hold a line that is, a known licence or notice.

    Whole texts and single lines are compared in canonical form by SHA-256. Returns one row per
    key and licence found: the key, ``license``, ``whole_text`` and ``n_lines``, the number of
    lines that match. ``known`` is a list of (licence, text), or a DataFrame (digest, license)
    of any size; without it, :func:`common_digests` holds. Null and empty texts and those without a known licence give no row.
    """
    if known is None:
        table = common_digests(docs.sparkSession)
    else:
        table = known if isinstance(known, DataFrame) else known_digests(docs.sparkSession, known)
    plain = docs.select(docs[key].alias("key"), canonical(docs[text]).alias("plain"))
    lines = F.transform(F.filter(F.split("plain", "\n"), lambda x: F.btrim(x) != ""),
                        lambda x: F.struct(_digest(x).alias("digest"), F.lit(False).alias("whole")))
    whole = F.array(F.struct(_digest(_whole(F.col("plain"))).alias("digest"), F.lit(True).alias("whole")))
    parts = plain.select("key", F.explode(F.concat(whole, lines)).alias("part")).select("key", "part.*")
    return (parts.join(table, "digest").groupBy("key", "license")
            .agg(F.bool_or("whole").alias("whole_text"), F.count_if(~F.col("whole")).alias("n_lines"))
            .withColumnRenamed("key", key))
