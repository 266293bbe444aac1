"""Main text of web pages: boosted trees over the page's blocks, decoded as a hierarchy.

A block counts as open if main text lies in it or below it. Gradient-boosted trees estimate
that from the block's text density, links, names, depth and siblings. Decoding then picks the
likeliest labels in which every open block lies in open blocks, and takes the text of these.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.linalg import Vectors
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rawloom.llm.dom import Node, parse
from rawloom.llm.page_samples import MARK, sample_page


def names_of(node: Node) -> list[str]:
    """Tokens that tell a block's purpose: its tag and the words of its class, id and role."""
    return ["<" + node.tag, *node.names]


def features(nodes: list[Node], leaning: dict[str, float]) -> np.ndarray:
    """One row per block. ``leaning`` has the log odds of open blocks for known name tokens."""
    n = len(nodes)
    parent = np.array([max(x.parent, 0) for x in nodes])
    own = np.array([sum(len(t) for _, t in x.text) for x in nodes], float)
    sums = np.stack([own, [x.link_chars for x in nodes], np.ones(n), [x.tag == "p" for x in nodes],
                     [sum(t.count(". ") + t.endswith(".") for _, t in x.text) for x in nodes]]).astype(float)
    for k in range(n - 1, 0, -1):
        sums[:, parent[k]] += sums[:, k]
    chars, links, blocks, paragraphs, stops = sums
    scores = [[leaning.get(t, 0.0) for t in names_of(x)] for x in nodes]
    tag = np.array([s[0] for s in scores])
    low = np.array([min(s[1:], default=0.0) for s in scores])
    high = np.array([max(s[1:], default=0.0) for s in scores])
    above = np.minimum(tag, low)
    children = np.zeros(n)
    place = np.zeros(n)
    for k in range(1, n):
        above[k] = min(above[k], above[parent[k]])
        place[k] = children[parent[k]]
        children[parent[k]] += 1
    total = max(chars[0], 1.0)
    return np.stack([
        tag, low, high, above, [x.depth for x in nodes], np.log1p(chars), np.log1p(own), links / np.maximum(chars, 1),
        chars / blocks, chars / total, chars / np.maximum(chars[parent], 1), paragraphs, stops / np.maximum(chars, 1),
        place / np.maximum(children[parent], 1), children[parent], children,
        (np.cumsum(own) - own) / total], axis=1)


@dataclass(frozen=True)
class PageModel:
    """Fitted trees as arrays: split feature (-1 at leaves), threshold, children and value of each tree node."""

    leaning: dict[str, float]
    feature: np.ndarray
    threshold: np.ndarray
    left: np.ndarray
    right: np.ndarray
    value: np.ndarray
    roots: np.ndarray
    depth: int

    def log_odds(self, nodes: list[Node]) -> np.ndarray:
        """Log odds that each block is open."""
        x = features(nodes, self.leaning)
        rows = np.arange(len(nodes))[:, None]
        at = np.broadcast_to(self.roots, (len(nodes), len(self.roots)))
        for _ in range(self.depth):
            split = self.feature[at]
            below = x[rows, np.maximum(split, 0)] <= self.threshold[at]
            at = np.where(split < 0, at, np.where(below, self.left[at], self.right[at]))
        return 2 * self.value[at].sum(1)

    def main_text(self, page: str | None) -> str:
        """Text blocks of the page's article, in page order, one per line."""
        nodes = parse(page or "")
        gain = self.log_odds(nodes)  # of calling a block open instead of closed
        best = gain.copy()
        for k in range(len(nodes) - 1, 0, -1):
            best[nodes[k].parent] += max(best[k], 0.0)
        is_open = np.ones(len(nodes), bool)
        for k in range(1, len(nodes)):
            is_open[k] = is_open[nodes[k].parent] and best[k] > 0
        return "\n".join(t for _, t in sorted(t for x, keep in zip(nodes, is_open) if keep for t in x.text))


def _is_open(nodes: list[Node]) -> np.ndarray:
    """Labels of a training page's blocks, from the marks in its text; the marks are taken out."""
    found = np.array([any(MARK in t for _, t in x.text) for x in nodes])
    for k in range(len(nodes) - 1, 0, -1):
        found[nodes[k].parent] |= found[k]
    for x in nodes:
        x.text = [(at, t.replace(MARK, "")) for at, t in x.text]
    return found


def fit(spark: SparkSession, pages: int = 600, trees: int = 12, depth: int = 4, seed: int = 7) -> PageModel:
    """Learn from ``pages`` training pages, whose number bounds what the driver holds."""
    parsed = [parse(sample_page(seed * 1_000_000 + k)) for k in range(pages)]
    labels = [_is_open(nodes) for nodes in parsed]
    seen = {True: Counter(), False: Counter()}
    for nodes, opened in zip(parsed, labels):
        for node, label in zip(nodes, opened):
            seen[bool(label)].update(set(names_of(node)))
    leaning = {t: float(np.log((seen[True][t] + 1) / (seen[False][t] + 1))) for t in seen[True] | seen[False]}
    rows = [(float(label), Vectors.dense(x)) for nodes, opened in zip(parsed, labels)
            for label, x in zip(opened, features(nodes, leaning))]
    model = GBTClassifier(maxIter=trees, maxDepth=depth, stepSize=0.3, seed=seed).fit(
        spark.createDataFrame(rows, ["label", "features"]).coalesce(1))
    table: list[list[float]] = []

    def add(node, weight: float) -> int:
        at = len(table)
        table.append([-1, 0.0, 0, 0, weight * node.prediction()])
        if node.subtreeDepth():
            split = node.split()
            table[at][:2] = [split.featureIndex(), split.threshold()]
            table[at][2:4] = [add(node.leftChild(), weight), add(node.rightChild(), weight)]
        return at

    roots = [add(tree._call_java("rootNode"), weight) for tree, weight in zip(model.trees, model.treeWeights)]
    feature, threshold, left, right, value = np.array(table).T
    return PageModel(leaning, feature.astype(int), threshold, left.astype(int), right.astype(int), value, np.array(roots), depth)


def extract_text(pages: DataFrame, model: PageModel, key: str = "page_id", url: str = "url", page: str = "html") -> DataFrame:
    """Main text of every page: the key, the url, ``text`` and ``n_chars``; null and empty pages have empty text."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [model.main_text(p.as_py()) for p in batch.column(2)]
            yield pa.record_batch([batch.column(0), batch.column(1), pa.array(texts, pa.string())], names=["id", "url", "text"])

    kind, url_kind = (pages.schema[c].dataType.simpleString() for c in (key, url))
    found = pages.select(key, url, page).mapInArrow(run, f"id {kind}, url {url_kind}, text string")
    return found.select(F.col("id").alias(key), F.col("url").alias(url), "text", F.length("text").cast("long").alias("n_chars"))
