"""From raw documents to a training corpus, stage by stage.

Each stage takes (session, documents, table folder) and returns documents in the same columns;
the last adds each document's turn in the mix. Stages are written as Parquet and read back by
the next, so a stopped run can go on from the last stage that ended.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rawloom.llm import decontaminate, line_quality, mixing, repeats, simhash
from rawloom.session import fresh_dir


def _with_length(docs: DataFrame) -> DataFrame:
    """The documents with ``n_chars`` as their texts now are, if they have that column."""
    kind = dict(docs.dtypes).get("n_chars")
    return docs.withColumn("n_chars", F.length("text").cast(kind)) if kind else docs


def good_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that fail the quality rules, and template lines from the others."""
    return _with_length(line_quality.keep_good_documents(docs))


def one_of_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    return simhash.keep_representatives(docs)


def without_repeats(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Cut passages that an earlier document holds; documents of which nothing is left go."""
    cut = repeats.remove_repeats(docs)
    left = (F.col("n_removed") == 0) | (F.col("n_words") > F.col("n_removed"))
    return _with_length(cut.where(left).select(*docs.columns))


def without_benchmarks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that hold a benchmark item."""
    return decontaminate.drop_leaks(docs, spark.read.parquet(f"{folder}/benchmark.parquet"))


def mixed_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Put the documents in the order of a mix of all sources."""
    return mixing.mix_sources(docs).orderBy("mix_turn", "mix_order")


STAGES = [
    ("quality rules", good_documents),
    ("near duplicates", one_of_near_duplicates),
    ("repeated passages", without_repeats),
    ("benchmark decontamination", without_benchmarks),
    ("source mix", mixed_sources),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents of a table folder; every stage's result is kept in the shared work folder."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    out = fresh_dir(spark, "corpus")
    for n, (name, stage) in enumerate(STAGES):
        path = f"{out}/{n}-{name.replace(' ', '-')}"
        stage(spark, docs, folder).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
