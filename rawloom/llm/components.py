"""Connected components of a graph whose edges are rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rawloom.llm.texts import settle


def _stars(edges: DataFrame, both_ways: bool) -> DataFrame:
    """Tie the larger neighbours of each node (all its smaller ones, if not ``both_ways``) to its smallest."""
    ends = edges.unionByName(edges.select(F.col("low").alias("high"), F.col("high").alias("low"))) if both_ways else edges
    least = ends.groupBy("high").agg(F.min("low").alias("least")).select(
        F.col("high").alias("node"), F.least("high", "least").alias("least"))
    tied = ends.join(least, F.col("high") == F.col("node"))
    if both_ways:
        pairs = tied.where(F.col("low") > F.col("high")).select(F.col("low").alias("high"), F.col("least").alias("low"))
    else:
        pairs = tied.select(F.col("low").alias("high"), F.col("least").alias("low")).union(least)
    return pairs.where(F.col("high") > F.col("low")).distinct()


def components(edges: DataFrame) -> DataFrame:
    """(node, component) for every node with an edge; the component is its smallest node.

    ``edges`` has two columns of ids; order, direction, loops and repeats don't matter. Each
    pass replaces edges by edges to smaller neighbours (alternating large and small stars)
    until every component is one star, which takes a number of passes logarithmic in its
    size. Every pass is settled in the checkpoint folder, so a lost executor costs one pass.
    """
    a, b = edges.columns
    now = settle(edges.select(F.greatest(a, b).alias("high"), F.least(a, b).alias("low")).where("high > low").distinct())
    seen = None
    while (state := now.agg(F.count("*"), F.bit_xor(F.xxhash64("high", "low"))).first()) != seen:
        seen = state
        now = settle(_stars(_stars(now, both_ways=True), both_ways=False))
    return (now.select(F.col("high").alias("node"), F.col("low").alias("component"))
            .union(now.select("low", "low").distinct()))
