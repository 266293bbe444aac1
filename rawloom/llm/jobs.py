"""The training-data operators with production settings over whole tables, as functions of (session, folder)."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rawloom.llm import decontaminate, html_text, language_id, licenses, line_quality, minhash, mixing, repeats, simhash, token_counts, url_filter
from rawloom.llm.texts import words

#: URL rules of the crawl: (verdict, host, path prefix).
URL_RULES = [url_filter.Rule(*r) for r in (
    ("allow", "org", "/"), ("block", "example.org", "/es/"), ("block", "example.org", "/en/1"),
    ("allow", "com", "/fr/"), ("block", "com", "/de/"))]


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Word measures of every document and whether the quality rules keep it."""
    return line_quality.judge_documents(_table(spark, folder, "documents")).drop("removed_lines")


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    return simhash.near_duplicates(_table(spark, folder, "documents"))


def similar_document_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Group of every document by common three-word shingles, 85 % and more, and whether it stands for the group."""
    return minhash.similar_documents(_table(spark, folder, "documents"), shingle=3, percent=85)


def languages(spark: SparkSession, folder: str) -> DataFrame:
    """Language of every document, learned from four fifths of the labelled ones; the rest is held out."""
    docs = _table(spark, folder, "documents")
    held_out = F.crc32(docs["doc_id"].cast("string")) % 5 == 0
    trees = language_id.learn_from(docs.where(~held_out))
    found = language_id.identify(docs, trees)
    return found.select("doc_id", (F.crc32(found["doc_id"].cast("string")) % 5 == 0).alias("held_out"), "lang_pred", "score")


def license_notices(spark: SparkSession, folder: str) -> DataFrame:
    """Known licences and notices in the documents."""
    return licenses.find_licenses(_table(spark, folder, "documents"))


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Verdict on the URL of every page."""
    return url_filter.filter_urls(_table(spark, folder, "pages"), URL_RULES)


def token_counts_of_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Tokens of every document under the 49k-word vocabulary in the folder ``TOKENIZER_DIR`` names."""
    return token_counts.count_tokens(_table(spark, folder, "documents"), f"{os.environ['TOKENIZER_DIR']}/word_bpe_49k.json")


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Turn of every document in a mix that weighs sources by the square root of their size."""
    mixed = mixing.mix_sources(_table(spark, folder, "documents"))
    return mixed.select("doc_id", "source", "mix_block", "mix_turn", "mix_order", "mix_release", "mix_deadline")


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that hold benchmark items, with the share of each item they cover."""
    return decontaminate.find_leaks(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"))


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Main text of every page."""
    return html_text.extract_text(_table(spark, folder, "pages"), html_text.fit(spark))


def documents_without_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """Words that every document loses because a document with a smaller id has the passage, and a digest of the rest."""
    cut = repeats.remove_repeats(_table(spark, folder, "documents").select("doc_id", "text"))
    kept = F.array_join(words(cut["text"]), " ")
    return cut.select("doc_id", "n_words", "n_removed", F.sha2(kept, 256).alias("kept_sha256"))
