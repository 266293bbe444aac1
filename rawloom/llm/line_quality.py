"""Quality rules: word and repetition limits, and lines that recur across the documents of a host.

Site templates (menus, licence notes, footers) repeat the same line in many documents of one
host, each time amid other text. Such lines are counted once per document and host, removed
from the texts, and documents of which too little is left are rejected. Everything is built
from DataFrame functions.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rawloom.llm.texts import SPACES, let, settle, words

#: Everything but the symbols that mark code, tables and markup debris.
SYMBOLS = "[^#*$%&|<>]+"


@dataclass(frozen=True)
class QualityLimits:
    """Limits of the rules; the defaults are meant for production."""

    min_words: int = 10
    max_repeat_percent: int = 20  #: of words inside repeated windows
    window: int = 5
    max_host_documents: int = 100  #: a line in more documents of one host is template text
    min_left_percent: int = 20  #: of a document's characters that must survive


def repeated_words(tokens: Column, window: int) -> Column:
    """Number of words covered by ``window``-word runs that occur at least twice in ``tokens``."""

    def covered(starts: Column) -> Column:
        gaps = F.transform(starts, lambda at, i: F.least(F.lit(window), F.coalesce(F.get(starts, i + 1) - at, F.lit(window))))
        return F.aggregate(gaps, F.lit(0), lambda total, gap: total + gap)

    def starts_of_repeats(ordered: Column) -> Column:
        twice = F.filter(ordered, lambda run, i: (run["run"] == F.get(ordered, i - 1)["run"])
                         | F.coalesce(run["run"] == F.get(ordered, i + 1)["run"], F.lit(False)))
        return F.sort_array(F.transform(twice, lambda run: run["at"]))

    def count(runs: Column) -> Column:
        ordered = F.sort_array(F.transform(runs, lambda run, i: F.struct(run.alias("run"), i.alias("at"))))
        return F.when(F.size(F.array_distinct(runs)) == F.size(runs), F.lit(0)).otherwise(
            let(ordered, lambda o: let(starts_of_repeats(o), covered)))

    def runs(hashes: Column) -> Column:
        first = F.slice(hashes, F.lit(1), F.greatest(F.size(hashes) - (window - 1), F.lit(0)))
        return F.transform(first, lambda h, i: F.xxhash64(h, *(F.get(hashes, i + k) for k in range(1, window))))

    return let(F.transform(tokens, lambda w: F.xxhash64(w)), lambda hashes: let(runs(hashes), count))


def text_measures(text: Column, limits: QualityLimits) -> Column:
    """The measures of one text as a struct; a null text counts as empty."""
    whole = F.coalesce(text, F.lit(""))
    lines = F.filter(F.split(whole, "\n"), lambda line: F.btrim(line, F.lit(SPACES)) != "")
    return let(words(whole), lambda tokens: F.struct(
        F.size(tokens).cast("long").alias("n_words"),
        F.length(F.array_join(tokens, "")).cast("long").alias("word_chars"),
        F.length(F.regexp_replace(whole, SYMBOLS, "")).cast("long").alias("n_symbols"),
        let(lines, lambda x: F.size(x) - F.size(F.array_distinct(x))).cast("long").alias("n_dup_lines"),
        repeated_words(tokens, limits.window).cast("long").alias("n_repeat_words")))


def line_hash(line: Column) -> Column:
    """Hash of a line without its case and outer white space."""
    return F.xxhash64(F.lower(F.btrim(line, F.lit(SPACES))))


def set_hash(hashes: Column) -> Column:
    """One hash for a set of hashes, whatever their order; taking a subset's hash out again by XOR leaves that of the rest."""
    return F.reduce(F.array_distinct(hashes), F.lit(0).cast("long"), lambda total, h: total.bitwiseXOR(h))


def document_lines(docs: DataFrame, key: str, text: str, host: str) -> DataFrame:
    """One row per document and line with a word: host, id, ``whole`` (hash of all its lines), line, chars."""
    parts = F.filter(F.split(docs[text], "\n"), lambda line: F.btrim(line, F.lit(SPACES)) != "")
    hashed = F.transform(parts, lambda line: F.struct(line_hash(line).alias("line"), F.length(line).alias("chars")))
    lines = docs.select(docs[host].alias("host"), docs[key].alias("id"), hashed.alias("lines"))
    return (lines.withColumn("whole", set_hash(F.col("lines.line")))
            .select("host", "id", "whole", F.explode("lines").alias("each")).select("host", "id", "whole", "each.*"))


def _of_host_lines(lines: DataFrame, some: DataFrame) -> DataFrame:
    """The rows of ``lines`` whose (host, line) is in ``some``."""
    return lines.join(some.select(F.col("host").alias("h"), F.col("line").alias("l")),
                      F.col("host").eqNullSafe(F.col("h")) & (F.col("line") == F.col("l"))).drop("h", "l")


def frequent_lines(lines: DataFrame, max_host_documents: int) -> DataFrame:
    """Per document, its lines found in more than the allowed number of the host's documents.

    ``own`` is the hash of the document's other lines. Copies of a document share it; documents
    that only have a template in common do not, however many lines the template has.
    """
    often = lines.groupBy("host", "line").agg(F.count_distinct("id").alias("docs")).where(F.col("docs") > max_host_documents)
    found = (_of_host_lines(lines, often).groupBy("host", "id", "whole")
             .agg(F.collect_list(F.struct("line", "chars")).alias("lines")))
    return found.select("host", "id", F.col("whole").bitwiseXOR(set_hash(F.col("lines.line"))).alias("own"), "lines")


def template_lines(frequent: DataFrame, max_host_documents: int) -> DataFrame:
    """(host, line) of frequent lines that stand amid other text in most of their documents, or in more than the allowed number."""
    return (frequent.select("host", "id", "own", F.explode(F.array_distinct("lines.line")).alias("line"))
            .groupBy("host", "line", "own").agg(F.count_distinct("id").alias("docs"))
            .groupBy("host", "line").agg(F.sum("docs").alias("docs"), F.count(F.lit(1)).alias("settings"))
            .where((F.col("settings") > max_host_documents) | (2 * F.col("settings") > F.col("docs")))
            .select("host", "line"))


def judge_documents(docs: DataFrame, key: str = "doc_id", text: str = "text", host: str = "source",
                    limits: QualityLimits = QualityLimits()) -> DataFrame:
    """Measures and verdict of every document, with the hashes of its lines that are template text.

    Returns one row per input row: the key, the measures of :func:`text_measures`,
    ``base_failed``, ``kept`` and ``removed_lines`` (null if none). A null text has no words and
    fails; documents without a host share one; rows without a key are judged by their own
    measures alone; repeated rows all get the same verdict.
    """
    frequent = settle(frequent_lines(document_lines(docs, key, text, host), limits.max_host_documents))
    lines = frequent.select("host", "id", F.explode("lines").alias("each")).select("host", "id", "each.*")
    removed = (_of_host_lines(lines, template_lines(frequent, limits.max_host_documents))
               .groupBy(F.col("id").alias("_id")).agg(F.sum("chars").alias("_lost"), F.collect_set("line").alias("removed_lines")))
    measured = (docs.select(docs[key], text_measures(docs[text], limits).alias("_m"), F.length(docs[text]).alias("_chars"))
                .select(key, "_m.*", "_chars"))
    few = F.col("n_words") < limits.min_words
    repeats = 100 * F.col("n_repeat_words") > limits.max_repeat_percent * F.col("n_words")
    left = 100 * (F.col("_chars") - F.coalesce("_lost", F.lit(0)))
    return (measured.join(removed, measured[key] == removed["_id"], "left")
            .withColumn("base_failed", few | repeats)
            .withColumn("kept", ~F.col("base_failed") & (left >= limits.min_left_percent * F.col("_chars")))
            .drop("_id", "_lost", "_chars"))


def keep_good_documents(docs: DataFrame, key: str = "doc_id", text: str = "text", host: str = "source",
                        limits: QualityLimits = QualityLimits()) -> DataFrame:
    """The documents that pass, in their own columns, their texts without the host's template lines."""
    verdicts = (judge_documents(docs, key, text, host, limits).where("kept")
                .select(F.col(key).alias("_kept_key"), F.col("removed_lines").alias("_removed")).dropDuplicates(["_kept_key"]))
    clean = F.array_join(F.filter(F.split(docs[text], "\n"),
                                  lambda line: ~F.array_contains(F.col("_removed"), line_hash(line))), "\n")
    kept = docs.join(verdicts, docs[key] == F.col("_kept_key"))
    return kept.select(*(F.when(F.col("_removed").isNull(), docs[c]).otherwise(clean).alias(c) if c == text else docs[c]
                         for c in docs.columns))
