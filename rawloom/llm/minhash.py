"""Near-duplicate documents by the share of word shingles they have in common.

1. One-permutation hashing: the hashes of a document's shingles fall into bins by their leading
   bits, and every bin keeps its least hash. An empty bin takes the value of the first filled one
   in an order of its own (optimal densification), so each bin agrees with the chance of a shingle.
2. Bands of a few bins make buckets. Within a bucket, a star of candidate edges goes from one
   document to those whose bins mostly agree, then on from these, so a bucket of n documents gives
   fewer than n edges. Documents that such edges connect are a family.
3. Within each family full shingle sets are compared, again along stars. Only these links count.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rawloom.llm.components import components
from rawloom.llm.texts import settle

BINS = 64
BAND = 4
#: Bins that must agree for a candidate. At 85 % common shingles 54 do on average; fewer than 42 in 1 of 50,000 pairs.
AGREEING = 42
_MIX = np.uint64(0x9E3779B97F4A7C15)
_ORDERS = np.random.default_rng(1).permuted(np.tile(np.arange(BINS), (BINS, 1)), axis=1)
_STEP = 1 << 16


def shingle_set(text: str | None, shingle: int) -> np.ndarray:
    """Sorted distinct hashes of a text's word shingles; of the whole text if it has fewer words, of none without words."""
    words = (text or "").encode().lower().split()
    size = min(shingle, len(words))
    parts = [np.zeros(0, np.uint64)]
    for start in range(0, len(words) - size + 1 if words else 0, _STEP):
        part = words[start:start + _STEP + size - 1]
        joined = map(b" ".join, zip(*(part[k:] for k in range(size))))
        parts.append(np.unique(np.fromiter(map(xxhash.xxh64_intdigest, joined), np.uint64)))
    return np.unique(np.concatenate(parts)) if len(parts) > 2 else parts[-1]


def bin_values(hashes: np.ndarray) -> np.ndarray:
    """The least hash of each bin, or for an empty bin the one of the first filled bin in its order."""
    bins = (hashes >> np.uint64(58)).astype(np.int64)
    first = np.minimum(np.searchsorted(bins, np.arange(BINS)), len(bins) - 1)
    filled = bins[first] == np.arange(BINS)
    source = np.where(filled, np.arange(BINS), _ORDERS[np.arange(BINS), filled[_ORDERS].argmax(1)])
    return hashes[first[source]]


def sketches(docs: DataFrame, key: str, text: str, shingle: int) -> DataFrame:
    """(id, size, digest, bands, bits) of every row: of its shingle set the size, a digest, the band hashes and a byte per bin."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        weights = _MIX ** np.arange(1, BAND + 1, dtype=np.uint64)
        for batch in batches:
            out: list[tuple] = []
            for text_of_row in batch.column(1):
                hashes = shingle_set(text_of_row.as_py(), shingle)
                if not len(hashes):
                    out.append((0, None, None, None))
                    continue
                mixed = bin_values(hashes) * _MIX
                bands = ((mixed ^ (mixed >> np.uint64(31))).reshape(-1, BAND) * weights).sum(1) + np.arange(BINS // BAND, dtype=np.uint64)
                out.append((len(hashes), xxhash.xxh3_128_digest(hashes), bands.view(np.int64), (mixed >> np.uint64(56)).astype(np.uint8).tobytes()))
            columns = list(zip(*out)) or [[]] * 4
            kinds = (pa.int64(), pa.binary(), pa.list_(pa.int64()), pa.binary())
            yield pa.record_batch([batch.column(0), *(pa.array(c, k) for c, k in zip(columns, kinds))], names=["id", "size", "digest", "bands", "bits"])

    rows = docs.where(docs[key].isNotNull()).select(docs[key].cast("long").alias("id"), docs[text].alias("text"))
    return rows.mapInArrow(run, "id long, size long, digest binary, bands array<long>, bits binary")


def star_links(count: int, near: Callable[[int, np.ndarray], np.ndarray]) -> Iterator[tuple[int, int]]:
    """Index pairs that connect exactly what chains of near items connect, each from an item to ones not yet reached.

    ``near(i, others)`` tells which of the other items are near item ``i``.
    """
    left = np.arange(count)
    while len(left) > 1:
        queue, left = [int(left[0])], left[1:]
        while queue and len(left):
            at = queue.pop()
            hit = near(at, left)
            queue += (reached := left[hit].tolist())
            left = left[~hit]
            yield from ((at, other) for other in reached)


def links_by_bits(rows: list[tuple]) -> Iterator[tuple[int, int]]:
    """Links between nodes (node, bits) of which enough bins agree."""
    bits = np.frombuffer(b"".join(r[1] for r in rows), np.uint8).reshape(-1, BINS)
    return star_links(len(rows), lambda at, others: (bits[others] == bits[at]).sum(1) >= AGREEING)


def links_by_sets(sets: list[np.ndarray], percent: int) -> Iterator[tuple[int, int]]:
    """Links between sets of which the common part is at least ``percent`` of the union."""
    sizes = np.array([len(s) for s in sets])
    ends = np.cumsum(sizes)
    codes = np.unique(np.concatenate(sets), return_inverse=True)[1]
    marked = np.zeros(len(codes), bool)

    def near(at: int, others: np.ndarray) -> np.ndarray:
        own = codes[ends[at] - sizes[at]:ends[at]]
        marked[own] = True
        common = np.add.reduceat(marked[codes], ends - sizes, dtype=np.int64)[others]
        marked[own] = False
        return 100 * common >= percent * (sizes[others] + sizes[at] - common)

    return star_links(len(sets), near)


def meet_in_groups(rows: DataFrame, group: str, weight: Column, limit: int) -> DataFrame:
    """Add a column ``tile`` so that every two rows of a ``group`` meet in some (group, tile).

    Groups of one row vanish; one whose weights sum to more than ``limit`` is cut into parts of
    about that weight, and every two parts meet in a tile.
    """
    sums = (rows.groupBy(group).agg(F.count(F.lit(1)).alias("_n"), F.ceil(F.sum(weight) / limit).cast("long").alias("_parts"))
            .where("_n > 1").drop("_n"))
    part = F.pmod(F.xxhash64("node", F.lit(7)), F.col("_parts"))
    return (rows.join(sums, group).withColumn("_part", part)
            .withColumn("_other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("_parts") - 1)))
            .withColumn("tile", F.least("_part", "_other") * F.col("_parts") + F.greatest("_part", "_other"))
            .drop("_parts", "_part", "_other"))


def links_in_tiles(rows: DataFrame, read: Callable[[pa.RecordBatch], Iterator[tuple | None]],
                   link: Callable[[list[tuple]], Iterator[tuple[int, int]]]) -> DataFrame:
    """Links (a, b) within each tile, which the first two columns of ``rows`` name.

    ``read`` gives (node, value) of each row of a batch, or None for a row to leave out.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        now, held = None, []

        def links() -> pa.RecordBatch:
            pairs = np.array([(held[i][0], held[j][0]) for i, j in link(held)] if len(held) > 1 else [], np.int64).reshape(-1, 2)
            return pa.record_batch([pa.array(pairs[:, 0]), pa.array(pairs[:, 1])], names=["a", "b"])

        for batch in batches:
            runs = zip(batch.column(0).to_pylist(), batch.column(1).to_pylist())
            for place, row in zip(runs, read(batch)):
                if place != now:
                    yield links()
                    now, held = place, []
                if row is not None:
                    held.append(row)
        yield links()

    tile = rows.columns[:2]
    return rows.repartition(*tile).sortWithinPartitions(*tile).mapInArrow(run, "a long, b long")


def similar_documents(docs: DataFrame, key: str = "doc_id", text: str = "text", shingle: int = 5, percent: int = 80,
                      tile_rows: int = 20_000, tile_shingles: int = 1_000_000) -> DataFrame:
    """Group documents that share at least ``percent`` of their distinct word shingles, directly or through others.

    ASCII letters are lower-cased and words split at ASCII white space; a text with fewer words than a
    shingle is one shingle. Returns one row per input row with a key, which must be a whole number:
    the key, ``n_shingles``, ``component_id`` (the smallest key of the group) and ``kept`` (whether
    that is the row's own). Texts without words have no shingles and are in no group but their own.
    Rows of equal shingle sets count as one from the first step on. Buckets and families of more than
    ``tile_rows`` documents or ``tile_shingles`` shingles are compared in parts, by several tasks.
    The bins are made for shares of 80 % and more.
    """
    drawn = settle(sketches(docs, key, text, shingle))
    nodes = settle(drawn.where("size > 0").groupBy("digest").agg(
        F.min("id").alias("node"), F.first("size").alias("size"), F.first("bands").alias("bands"), F.first("bits").alias("bits")))
    placed = nodes.select("node", F.explode("bands").alias("band"))
    crowded = placed.groupBy("band").agg(F.count(F.lit(1)).alias("n")).where("n > 1").select("band")
    buckets = placed.join(crowded, "band", "left_semi").join(nodes.select("node", "bits"), "node").select("band", "node", "bits")

    def read_bits(batch: pa.RecordBatch) -> Iterator[tuple]:
        return zip(batch.column(2).to_pylist(), batch.column(3).to_pylist())

    tiles = meet_in_groups(buckets, "band", F.lit(1), tile_rows).select("band", "tile", "node", "bits")
    families = components(links_in_tiles(tiles, read_bits, links_by_bits))
    members = settle(nodes.join(families.withColumnRenamed("component", "family"), "node").select("family", "node", "size", "digest"))

    def read_sets(batch: pa.RecordBatch) -> Iterator[tuple | None]:
        for node, digest, body in zip(*(batch.column(c) for c in (2, 3, 4))):
            hashes = shingle_set(body.as_py(), shingle)
            # A key may stand on several texts; only the one that the node means takes part.
            yield (node.as_py(), hashes) if len(hashes) and xxhash.xxh3_128_digest(hashes) == digest.as_py() else None

    dealt = meet_in_groups(members, "family", F.col("size"), tile_shingles)
    bodies = docs.select(docs[key].cast("long").alias("node"), docs[text].alias("body"))
    full = dealt.join(bodies, "node").select("family", "tile", "node", "digest", "body")
    confirmed = links_in_tiles(full, read_sets, lambda rows: links_by_sets([r[1] for r in rows], percent))
    groups = components(confirmed).withColumnRenamed("node", "member")
    named = nodes.join(groups, nodes["node"] == groups["member"], "left").select("digest", F.coalesce("component", "node").alias("component"))
    return drawn.join(named, "digest", "left").select(
        F.col("id").alias(key), F.col("size").alias("n_shingles"), F.coalesce("component", "id").alias("component_id"),
        (F.coalesce("component", "id") == F.col("id")).alias("kept"))
