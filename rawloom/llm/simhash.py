"""Near-duplicate documents by SimHash fingerprints that differ in few bits."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rawloom.llm.components import components
from rawloom.llm.texts import settle

BITS = 64
SEED = 42
_STEP = 1 << 16


def fingerprint(text: str | None, shingle: int) -> int:
    """SimHash of a text's word shingles: a bit is set if over half of the shingle hashes set it.

    ASCII letters are lower-cased and words split at ASCII white space. A text with fewer
    words than a shingle is one shingle; one without words has fingerprint zero.
    """
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    size = min(shingle, len(words))
    count = len(words) - size + 1
    ones = np.zeros(BITS, np.int64)
    for start in range(0, count, _STEP):
        part = words[start:min(start + _STEP, count) + size - 1]
        joined = map(b" ".join, zip(*(part[k:] for k in range(size))))
        hashes = np.fromiter((xxhash.xxh64_intdigest(s, SEED) for s in joined), np.uint64)
        ones += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, dtype=np.int64)
    return int(np.packbits(2 * ones > count, bitorder="little").view(np.uint64)[0])


def fingerprints(docs: DataFrame, key: str, text: str, shingle: int) -> DataFrame:
    """(key, fingerprint as long) of every row."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            prints = np.fromiter((fingerprint(t.as_py(), shingle) for t in batch.column(1)), np.uint64, batch.num_rows)
            yield pa.record_batch([batch.column(0), pa.array(prints.view(np.int64))], names=["id", "print"])

    kind = docs.schema[key].dataType.simpleString()
    return docs.select(key, text).mapInArrow(run, f"id {kind}, print long")


def block_masks(max_bits: int, spare: int) -> list[int]:
    """Bit masks such that prints differing in ``max_bits`` bits agree under at least one of them.

    The bits are cut into ``max_bits + spare`` blocks. Differing bits touch at most ``max_bits``
    blocks, so some choice of ``spare`` whole blocks is equal.
    """
    edges = np.linspace(0, BITS, max_bits + spare + 1).astype(int)
    blocks = [sum(1 << bit for bit in range(a, b)) for a, b in zip(edges, edges[1:])]
    return [sum(chosen) for chosen in combinations(blocks, spare)]


def spanning_links(prints: np.ndarray, max_bits: int) -> Iterator[tuple[int, int]]:
    """Index pairs that connect exactly those prints which chains of close pairs connect.

    Each search step compares one print with those not yet reached, so a group of ``n`` close
    prints gives ``n - 1`` pairs instead of all.
    """
    left = np.arange(len(prints))
    while len(left) > 1:
        queue, left = [left[0]], left[1:]
        while queue and len(left):
            at = queue.pop()
            near = np.bitwise_count(prints[left] ^ prints[at]) <= max_bits
            reached = left[near]
            left = left[~near]
            queue.extend(reached)
            for other in reached:
                yield int(at), int(other)


def _link_buckets(max_bits: int):
    """Function over partitions sorted by bucket, emitting the links within each bucket."""

    def links(node: np.ndarray, prints: np.ndarray, starts: np.ndarray) -> pa.RecordBatch:
        found = [(node[a + i], node[a + j]) for a, b in zip(starts, starts[1:]) if b - a > 1
                 for i, j in spanning_links(prints[a:b], max_bits)]
        pairs = np.array(found, np.int64).reshape(-1, 2)
        return pa.record_batch([pa.array(pairs[:, 0]), pa.array(pairs[:, 1])], names=["a", "b"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[np.ndarray] = []
        for batch in batches:
            if not batch.num_rows:
                continue
            rows = np.stack([batch.column(i).to_numpy() for i in range(5)])
            if held and (rows[:3, -1] == held[0][:3, 0]).all():
                held.append(rows)
                continue
            rows = np.concatenate([*held, rows], axis=1)
            starts = np.concatenate([[0], np.nonzero((rows[:3, 1:] != rows[:3, :-1]).any(0))[0] + 1])
            held = [rows[:, starts[-1]:]]
            yield links(rows[4], rows[3].view(np.uint64), starts)
        if held:
            rows = np.concatenate(held, axis=1)
            yield links(rows[4], rows[3].view(np.uint64), np.array([0, rows.shape[1]]))

    return run


def close_links(nodes: DataFrame, max_bits: int, spare: int, tile: int) -> DataFrame:
    """Links (a, b) between nodes (``node``, ``print``) that connect all prints within ``max_bits`` bits.

    Prints meet in buckets of equal blocks. A bucket of more than ``tile`` prints is dealt into
    parts of about that size, and every two parts meet in a task of their own.
    """
    masks = F.array(*(F.lit(m - (1 << BITS) if m >> (BITS - 1) else m) for m in block_masks(max_bits, spare)))
    keyed = (nodes.select("node", "print", F.posexplode(masks).alias("choice", "mask"))
             .select("choice", F.col("print").bitwiseAND(F.col("mask")).alias("bucket"), "print", "node"))
    shared = (keyed.groupBy("choice", "bucket").agg(F.count(F.lit(1)).alias("n")).where("n > 1")
              .select(F.col("choice").alias("c"), F.col("bucket").alias("k"), F.ceil(F.col("n") / tile).alias("parts")))
    met = keyed.join(shared, (F.col("choice") == F.col("c")) & (F.col("bucket") == F.col("k")))
    part = F.pmod(F.xxhash64("print"), F.col("parts"))
    tiles = (met.withColumn("part", part)
             .withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("parts") - 1)))
             .select(F.col("choice").cast("long").alias("choice"), "bucket",
                     (F.least("part", "other") * F.col("parts") + F.greatest("part", "other")).alias("tile"), "print", "node"))
    order = ["choice", "bucket", "tile"]
    return (tiles.repartition(*order).sortWithinPartitions(*order)
            .mapInArrow(_link_buckets(max_bits), "a long, b long"))


def near_duplicates(docs: DataFrame, key: str = "doc_id", text: str = "text", shingle: int = 3, max_bits: int = 3,
                    spare: int = 3, tile: int = 20_000) -> DataFrame:
    """Group documents whose fingerprints are linked, directly or through others, by few differing bits.

    Returns one row per input row with a key: the key, ``fingerprint`` (16 hex digits) and
    ``component_id``, the smallest key of its group. Null and empty texts have fingerprint zero
    and are linked like any other. Rows with a null key are left out, as nothing could refer to
    them. Exact copies share a fingerprint and count as one node in all later steps. ``spare``
    sets how many equal blocks a bucket asks for: more suit larger collections.
    """
    prints = settle(fingerprints(docs.where(docs[key].isNotNull()), key, text, shingle))
    nodes = settle(prints.groupBy("print").agg(F.min("id").cast("long").alias("node")))
    groups = components(close_links(nodes, max_bits, spare, tile)).withColumnRenamed("node", "member")
    named = nodes.join(groups, nodes["node"] == groups["member"], "left").select(
        F.col("print").alias("_print"), F.coalesce("component", "node").alias("component_id"))
    return prints.join(named, F.col("print") == F.col("_print"), "left").select(
        F.col("id").alias(key), F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint"), "component_id")


def keep_representatives(docs: DataFrame, key: str = "doc_id", text: str = "text", shingle: int = 3,
                         max_bits: int = 3) -> DataFrame:
    """One document of each near-duplicate group: the one with the smallest key, once. Columns stay as they are."""
    first = (near_duplicates(docs, key, text, shingle, max_bits).where(F.col(key) == F.col("component_id"))
             .select(F.col(key).alias("_first")).distinct())
    return docs.join(first, docs[key] == F.col("_first"), "left_semi")
