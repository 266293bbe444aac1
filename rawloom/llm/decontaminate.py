"""Benchmark decontamination by greedy string tiling.

Documents and benchmark items meet where they share a run of tokens (a seed). Around such
places the longest common runs are marked first, then shorter ones in what is left, so that an
item is found also where its sentences were put in another order. The share of an item's
tokens under tiles tells whether a document gives it away.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import repeat

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_TOKEN = regex.compile(r"[\p{L}\p{N}\p{M}]+")
_BASE = np.uint64(0x9E3779B97F4A7C15)


def tokens(text: str | None) -> list[str]:
    """Lower-case runs of letters and digits."""
    return _TOKEN.findall((text or "").lower())


def run_hashes(ids: np.ndarray, length: int) -> np.ndarray:
    """Karp-Rabin hash of every run of ``length`` ids."""
    total = np.zeros(max(len(ids) - length + 1, 0), np.uint64)
    for k in range(length):
        total = total * _BASE + ids[k:k + len(total)].astype(np.uint64)
    return total


def _common_runs(text: np.ndarray, item: np.ndarray, free_text: np.ndarray, free_item: np.ndarray,
                 length: int) -> list[tuple[int, int, int]]:
    """(size, text start, item start) of longest common runs of unmarked tokens, of at least ``length``."""
    places: dict[int, list[int]] = {}
    for at, h in enumerate(run_hashes(item, length).tolist()):
        places.setdefault(h, []).append(at)
    hashes = run_hashes(text, length)
    found, ends = [], {}
    for t in np.nonzero(np.isin(hashes, np.fromiter(places, np.uint64)))[0].tolist():
        for i in places[int(hashes[t])]:
            if ends.get(t - i, -1) > t:
                continue
            size = 0
            while (t + size < len(text) and i + size < len(item) and text[t + size] == item[i + size]
                   and free_text[t + size] and free_item[i + size]):
                size += 1
            if size >= length:
                ends[t - i] = t + size
                found.append((size, t, i))
    return found


def greedy_tiles(text: np.ndarray, item: np.ndarray, least: int) -> list[tuple[int, int, int]]:
    """Non-overlapping common runs (size, text start, item start), longest first, of at least ``least`` tokens."""
    free_text, free_item = text > 0, item > 0
    tiles, length = [], max(least, len(item) // 2)
    while True:
        while found := _common_runs(text, item, free_text, free_item, length):
            for size, t, i in sorted(found, key=lambda m: (-m[0], m[1], m[2])):
                if free_text[t:t + size].all() and free_item[i:i + size].all():
                    free_text[t:t + size] = free_item[i:i + size] = False
                    tiles.append((size, t, i))
        if length == least:
            return tiles
        length = max(least, length // 2)


@dataclass(frozen=True)
class Seeds:
    """A bounded set of benchmark items with an index of their token runs."""

    keys: list
    items: list[np.ndarray]
    vocabulary: dict[str, int]
    hashes: np.ndarray  #: of all seeds, sorted
    owners: np.ndarray  #: item of each seed
    least: int

    @staticmethod
    def of(rows: list[tuple], least: int) -> Seeds:
        split = [(key, tokens(text)) for key, text in rows]
        vocabulary: dict[str, int] = {}
        items = [np.array([vocabulary.setdefault(w, len(vocabulary) + 1) for w in words], np.int64) for _, words in split]
        runs = [run_hashes(item, least) for item in items]
        hashes = np.concatenate([np.zeros(0, np.uint64), *runs])
        owners = np.repeat(np.arange(len(items)), [len(r) for r in runs])
        order = np.argsort(hashes, kind="stable")
        return Seeds([k for k, _ in split], items, vocabulary, hashes[order], owners[order], least)

    def matches(self, text: str | None) -> Iterator[tuple[int, int, int]]:
        """(item, covered tokens, tiles) of every item that shares a seed with a text."""
        words = tokens(text)
        ids = np.fromiter(map(self.vocabulary.get, words, repeat(0)), np.int64, len(words))
        known = np.convolve(ids > 0, np.ones(self.least, int), "valid") == self.least if len(ids) >= self.least else ids[:0]
        starts = np.nonzero(known)[0]
        if not len(starts) or not len(self.hashes):
            return
        runs = run_hashes(ids, self.least)[starts]
        low, high = (np.searchsorted(self.hashes, runs, side) for side in ("left", "right"))
        met: dict[int, list[int]] = {}
        for at, a, b in zip(starts[high > low].tolist(), low[high > low].tolist(), high[high > low].tolist()):
            for owner in set(self.owners[a:b].tolist()):
                met.setdefault(owner, []).append(at)
        for owner, places in met.items():
            near = np.zeros(len(ids) + 1, np.int64)
            reach = len(self.items[owner])
            np.add.at(near, np.maximum(np.array(places) - reach, 0), 1)
            np.add.at(near, np.minimum(np.array(places) + reach, len(ids)), -1)
            inside = np.cumsum(near[:-1]) > 0
            keep = inside | np.roll(inside, 1)  # one blank token between places that are apart
            tiles = greedy_tiles(np.where(inside, ids, 0)[keep], self.items[owner], self.least)
            yield owner, sum(t[0] for t in tiles), len(tiles)


def find_leaks(docs: DataFrame, benchmark: DataFrame, key: str = "doc_id", text: str = "text", item_key: str = "item_id",
               item_text: str = "text", least: int = 5, min_coverage: float = 0.5, part_chars: int = 4_000_000) -> DataFrame:
    """Documents that hold at least ``min_coverage`` of a benchmark item's tokens in runs of ``least`` or more.

    Returns one row per document row and item: the key, the item's key, ``coverage`` and
    ``n_tiles``. Null and empty texts match nothing, nor do items of fewer than ``least`` tokens.
    The benchmark is sent to the executors in parts of about ``part_chars`` characters, and the
    documents are read once per part, so its size is not limited by memory.
    """
    items = benchmark.select(F.col(item_key).alias("item"), F.col(item_text).alias("body")).where("body is not null")
    parts = int((items.agg(F.sum(F.length("body"))).first()[0] or 0) // part_chars) + 1
    kind, item_kind = docs.schema[key].dataType.simpleString(), benchmark.schema[item_key].dataType.simpleString()

    def search(part: int) -> DataFrame:
        seeds = Seeds.of([tuple(r) for r in items.where(F.pmod(F.xxhash64("item", "body"), F.lit(parts)) == part).collect()], least)

        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                found = [(k.as_py(), seeds.keys[i], covered / len(seeds.items[i]), n) for k, t in zip(*batch.columns)
                         for i, covered, n in seeds.matches(t.as_py()) if covered >= min_coverage * len(seeds.items[i])]
                columns = list(zip(*found)) or [[], [], [], []]
                kinds = (batch.schema.types[0], None, pa.float64(), pa.int32())
                yield pa.record_batch([pa.array(c, t) if t else pa.array(c, pa.int64() if item_kind == "bigint" else None)
                                       for c, t in zip(columns, kinds)], names=["id", "item", "coverage", "n_tiles"])

        return docs.select(key, text).mapInArrow(run, f"id {kind}, item {item_kind}, coverage double, n_tiles int")

    found = search(0)
    for part in range(1, parts):
        found = found.unionByName(search(part))
    return found.select(F.col("id").alias(key), F.col("item").alias(item_key), "coverage", "n_tiles")


def drop_leaks(docs: DataFrame, benchmark: DataFrame, key: str = "doc_id", **settings) -> DataFrame:
    """The documents that give no benchmark item away, in their own columns; settings as for :func:`find_leaks`."""
    leaks = find_leaks(docs, benchmark, key, **settings).select(F.col(key).alias("_leak")).distinct()
    return docs.join(leaks, docs[key] == F.col("_leak"), "left_anti")
