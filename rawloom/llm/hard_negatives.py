"""Hard negatives for contrastive training: rows of another label that score high, yet clearly below a positive.

The search is exact. Anchors are clustered by direction. For a cluster and a block of candidates, an
angle to the cluster's centre bounds every member's score: no member is further from the centre than
its spread, so a candidate at angle t scores at most its length times cos(t - spread), times the
member's own length. One list sorted by that bound serves all members. Each walks down the list until
the bound proves that nothing further can enter its result.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rawloom.llm.texts import settle

RESULT = "anchor_id long, positive_id long, rank int, negative_id long, positive_score long, negative_score long"
FOUND = "anchor long, positive long, positive_score long, other long, score long"
_FIRST_STEP = 256


def valid_vectors(rows: DataFrame, is_anchor: Column, key: str, label: str, vector: str, scale: int) -> DataFrame:
    """(id, label, vector, anchor) of the rows that take part, once per key, components as whole numbers floor(scale * x)."""
    given = rows.select(rows[key].cast("long").alias("id"), rows[label].alias("label"), rows[vector].cast("array<double>").alias("vector"),
                        F.coalesce(is_anchor, F.lit(False)).alias("anchor"))
    finite = F.forall("vector", lambda x: F.coalesce(~F.isnan(x) & (F.abs(x) < float("inf")), F.lit(False)))
    whole = F.transform("vector", lambda x: F.floor(x * scale))
    return (given.dropna().where(finite).withColumn("vector", whole)
            .groupBy("id").agg(F.min(F.struct("label", "vector", "anchor")).alias("row")).select("id", "row.*"))


def cluster_anchors(anchors: DataFrame, count: int, members: int, team_rows: int) -> DataFrame:
    """Add ``cluster``, by direction, and ``team``: clusters that are searched together, about ``team_rows`` anchors.

    A cluster of more than ``members`` anchors is dealt to several teams.
    """
    # The last component, the same in all, gives even a zero vector a direction.
    points = anchors.withColumn("features", array_to_vector(F.concat(F.col("vector").cast("array<double>"), F.array(F.lit(1e-3)))))
    clusters = min(1_000, -(-count // members))
    if clusters > 1:
        model = KMeans(k=clusters, seed=1, maxIter=5, distanceMeasure="cosine", predictionCol="cluster").fit(points)
        points = model.transform(points)
    else:
        points = points.withColumn("cluster", F.lit(0))
    part = F.pmod(F.xxhash64("id"), F.lit(max(1, count // (members * clusters))))
    return points.drop("features").withColumn("team", F.pmod(F.xxhash64("cluster", part), F.lit(-(-count // team_rows))))


def _scores(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Exact inner products of whole-number vectors."""
    small = float(np.abs(a).max(initial=0)) * float(np.abs(b).max(initial=0)) * a.shape[1] < 2 ** 53
    return (a.astype(float) @ b.T.astype(float)).astype(np.int64) if small else a @ b.T


def walk(anchors: pd.DataFrame, vectors: np.ndarray, others: pd.DataFrame, candidates: np.ndarray, same_label: bool, count: int) -> pd.DataFrame:
    """The first ``count`` candidates of each anchor row whose score lies between its ``low`` and ``high``.

    Candidates are of the anchor's label or of other labels, never the anchor itself. Higher
    scores come first, then smaller ids. Rows of ``anchors`` may share an anchor.
    """
    lengths, other_lengths = (np.sqrt((v.astype(float) ** 2).sum(1)) for v in (vectors, candidates))
    units = vectors / np.maximum(lengths, 1e-300)[:, None]
    centre = units.sum(0) / max(float(np.linalg.norm(units.sum(0))), 1e-300)
    spread = np.arccos(np.clip(units @ centre, -1, 1)).max()
    angles = np.arccos(np.clip(candidates @ centre / np.maximum(other_lengths, 1e-300), -1, 1))
    # A little more than the exact bound, so that rounding cannot end a walk early.
    bounds = other_lengths * np.minimum(np.cos(np.maximum(angles - spread - 1e-6, 0)) + 1e-9, 1)
    order = np.argsort(-bounds)
    bounds = np.r_[bounds[order], -np.inf]
    ids, unique, at_vector = np.unique(anchors["anchor"].to_numpy(), return_index=True, return_inverse=True)
    vectors, lengths = vectors[unique], lengths[unique]
    ids, label = ids[at_vector], anchors["label"].to_numpy()
    low, high = (anchors[c].to_numpy(np.int64) for c in ("low", "high"))
    other_ids, other_labels = others["id"].to_numpy()[order], others["label"].to_numpy()[order]
    candidates = candidates[order]
    least, active = low.copy(), np.arange(len(anchors))
    found = np.zeros((3, 0), np.int64)
    start, step = 0, _FIRST_STEP
    while start < len(order) and len(active):
        here = slice(start, start + step)
        needed, which = np.unique(at_vector[active], return_inverse=True)
        scores = _scores(vectors[needed], candidates[here])[which]
        fits = (scores >= least[active][:, None]) & (scores <= high[active][:, None])
        fits &= ((label[active][:, None] == other_labels[here]) == same_label) & (ids[active][:, None] != other_ids[here])
        row, column = np.nonzero(fits)
        found = np.concatenate([found, [active[row], scores[row, column], start + column]], axis=1)
        found = found[:, np.lexsort((other_ids[found[2]], -found[1], found[0]))]
        rank = np.arange(found.shape[1]) - np.searchsorted(found[0], found[0])
        full = rank == count - 1
        least[found[0][full]] = found[1][full]
        found = found[:, rank < count]
        start, step = start + step, 2 * step
        # Equal scores can still enter by their id, so only a bound below the last place ends a walk.
        active = active[lengths[at_vector[active]] * bounds[min(start, len(order))] + 1e-3 >= least[active]]
    return anchors.iloc[found[0]][["anchor", "positive", "positive_score"]].assign(other=other_ids[found[2]], score=found[1])


def search(anchors: DataFrame, rows: DataFrame, teams: int, blocks: int, same_label: bool, count: int) -> DataFrame:
    """The first ``count`` rows, by :func:`walk`, for each anchor and each of the ranges that it asks for.

    ``anchors`` has arrays of equal length that describe the ranges: ``positive`` and
    ``positive_score``, which are handed on, ``low`` and ``high``. Every team meets every block of rows.
    """
    def all_below(n: int) -> Column:
        return F.explode(F.sequence(F.lit(0).cast("long"), F.lit(n - 1).cast("long")))

    dealt = rows.withColumn("block", F.pmod(F.xxhash64("id"), F.lit(blocks))).withColumn("team", all_below(teams))
    asking = anchors.withColumn("block", all_below(blocks))

    def meet(a: pd.DataFrame, b: pd.DataFrame) -> pd.DataFrame:
        found = [pd.DataFrame({c: np.zeros(0, np.int64) for c in ("anchor", "positive", "positive_score", "other", "score")})]
        candidates = np.stack(b["vector"]) if len(b) else []
        for _, cluster in a.groupby("cluster") if len(b) else ():
            vectors = np.stack(cluster["vector"])
            asked = (cluster.drop(columns="vector").rename(columns={"id": "anchor"}).assign(at=np.arange(len(cluster)))
                     .explode(["positive", "positive_score", "low", "high"]))
            found.append(walk(asked, vectors[asked["at"].to_numpy()], b, candidates, same_label, count))
        return pd.concat(found)

    found = asking.groupBy("team", "block").cogroup(dealt.groupBy("team", "block")).applyInPandas(meet, FOUND)
    first = Window.partitionBy("anchor", "positive").orderBy(F.desc("score"), "other")
    return found.withColumn("rank", F.row_number().over(first)).where(F.col("rank") <= count)


def mine_hard_negatives(rows: DataFrame, is_anchor: Column, key: str = "vec_id", label: str = "label", vector: str = "embedding",
                        positives: int = 5, negatives: int = 10, low_percent: int = 30, high_percent: int = 90, scale: int = 256,
                        members: int = 256, team_rows: int = 8_192, block_rows: int = 8_192) -> DataFrame:
    """For each anchor and each of its ``positives`` nearest rows of the same label, the highest-scoring ``negatives``.

    A score is the inner product of two vectors whose components are ``floor(scale * x)``, so results are
    exact; it must stay below 2^45. A negative has another label and scores between ``low_percent`` and
    ``high_percent`` of the positive. Higher scores come first, ties by the smaller key. Returns
    ``anchor_id``, ``positive_id``, ``rank``, ``negative_id``, ``positive_score`` and ``negative_score``.

    Rows with a null in key, label or vector, a null or non-finite component or another vector length
    than most take no part. Keys are whole numbers; rows that repeat a key count as one. ``is_anchor`` is
    a condition on the input's columns. ``members`` sets the size of anchor clusters, ``team_rows`` and
    ``block_rows`` how many anchors and rows meet in one task.
    """
    given = settle(valid_vectors(rows, is_anchor, key, label, vector, scale))
    usual = given.groupBy(F.size("vector").alias("length")).agg(F.count(F.lit(1)).alias("n"), F.count_if("anchor").alias("anchors")) \
        .orderBy(F.desc("n"), "length").first()
    if usual is None or not usual.anchors:
        return rows.sparkSession.createDataFrame([], RESULT)
    given = given.where(F.size("vector") == usual.length)
    anchors = settle(cluster_anchors(given.where("anchor").drop("anchor"), usual.anchors, members, team_rows))
    others = given.drop("anchor").toDF("id", "label", "vector")
    teams, blocks = -(-usual.anchors // team_rows), -(-usual.n // block_rows)

    def ranges(**columns: Column) -> dict[str, Column]:
        return {name: F.array(value.cast("long")) for name, value in columns.items()}

    anything = ranges(positive=F.lit(0), positive_score=F.lit(0), low=F.lit(-(1 << 63)), high=F.lit((1 << 63) - 1))
    near = search(anchors.withColumns(anything), others, teams, blocks, True, positives)
    # A negative score has no range below it: 30 % of it is more than 90 %.
    chosen = near.where("score >= 0").groupBy(F.col("anchor").alias("id")).agg(
        F.collect_list("other").alias("positive"), F.collect_list("score").alias("positive_score"))
    limits = {"low": F.transform("positive_score", lambda s: F.ceil(s * low_percent / 100)),
              "high": F.transform("positive_score", lambda s: F.floor(s * high_percent / 100))}
    found = search(anchors.join(chosen, "id").withColumns(limits), others, teams, blocks, False, negatives)
    return found.select(F.col("anchor").alias("anchor_id"), F.col("positive").alias("positive_id"), F.col("rank"),
                        F.col("other").alias("negative_id"), "positive_score", F.col("score").alias("negative_score"))
