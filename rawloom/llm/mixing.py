"""Mixing sources to target weights by proportionate fair (Pfair) scheduling.

Each source's documents are dealt into blocks of equal text. The blocks take turns: block
``j`` of a source with weight ``w`` is released at turn ``j / w`` and due by ``(j + 1) / w``, and
each turn goes to the released block with the earliest deadline. So at any turn no source is
a whole block ahead of or behind its share, however many blocks and sources there are. Only the
turns of the blocks are computed in one place; documents are placed by DataFrame functions.
"""

from __future__ import annotations

import heapq
from array import array

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Weights are whole multiples of this part of their sum, so that releases and deadlines are exact.
_PARTS = 1 << 48
#: Columns that a mix adds.
ADDED = ("mix_order", "mix_block", "mix_turn", "mix_release", "mix_deadline")


def target_weights(chars: dict[str, int], weights: dict[str, float] | None, exponent: float, period: int) -> dict[str, float]:
    """The share of each source, given its size.

    Without weights a share follows the source's size to the power ``exponent``. Sources without
    a weight together get one turn in ``period``.
    """
    if weights is None:
        raw = {name: float(max(n, 1)) ** exponent for name, n in chars.items()}
    else:
        raw = {name: max(float(weights.get(name, 0.0)), 0.0) for name in chars}
    total, without = sum(raw.values()), sum(w == 0 for w in raw.values())
    rest = (total / period or 1.0) / max(without, 1)
    total += rest * without
    return {name: (w or rest) / total for name, w in raw.items()}


def block_turns(blocks: list[int], weights: list[float]) -> tuple[array, ...]:
    """Source (by position), block, turn, release and deadline of every block; ``blocks`` has each source's number of them.

    Turns of a source that ran out stay free.
    """
    parts = [max(1, round(w * _PARTS)) for w in weights]
    total = sum(parts)
    out = tuple(array("q") for _ in range(5))
    waiting, ready, now = [(0, i, 0) for i, n in enumerate(blocks) if n], [], 0
    while waiting or ready:
        if not ready:
            now = max(now, waiting[0][0])
        while waiting and waiting[0][0] <= now:
            release, i, j = heapq.heappop(waiting)
            heapq.heappush(ready, (-(-(j + 1) * total // parts[i]), i, j, release))
        deadline, i, j, release = heapq.heappop(ready)
        for column, value in zip(out, (i, j, now, release, deadline)):
            column.append(value)
        if j + 1 < blocks[i]:
            heapq.heappush(waiting, ((j + 1) * total // parts[i], i, j + 1))
        now += 1
    return out


def mix_sources(docs: DataFrame, key: str = "doc_id", text: str = "text", source: str = "source",
                weights: dict[str, float] | None = None, exponent: float = 0.5, block_chars: int = 100_000,
                period: int = 1_000) -> DataFrame:
    """Give every document its turn in a mix of the sources; reading by ``mix_turn, mix_order`` gives the mix.

    Adds to the input's columns ``mix_block`` (the source's block), ``mix_turn``, ``mix_release``
    and ``mix_deadline`` (the turns between which the block is due) and ``mix_order`` (order
    within a turn), replacing columns of these names. Every row is placed exactly once; when a
    source runs out, the others go on by their weights. Documents without a source form one of
    their own; null and empty texts take no room. Within a source the order is shuffled by a
    hash of the key.
    """
    name = F.coalesce(F.col(source).cast("string"), F.lit(""))
    sized = docs.withColumns({"_source": name, "_chars": F.coalesce(F.length(text), F.lit(0)).cast("long"),
                              "mix_order": F.xxhash64(F.col(key), F.lit("mix"))})
    chars = dict(sized.groupBy("_source").agg(F.sum("_chars")).collect())
    # Running totals come from shards of each source, about as many as there are rows in one.
    shards = max(1, int(sum(chars.values()) ** 0.5 / 100))
    sized = sized.withColumn("_shard", F.pmod(F.shiftrightunsigned("mix_order", 20), F.lit(shards)))
    before = Window.partitionBy("_s_source").orderBy("_s_shard").rowsBetween(Window.unboundedPreceding, -1)
    shard_start = (sized.groupBy(F.col("_source").alias("_s_source"), F.col("_shard").alias("_s_shard")).agg(F.sum("_chars").alias("_s_chars"))
                   .select("_s_source", "_s_shard", F.coalesce(F.sum("_s_chars").over(before), F.lit(0)).alias("_s_start")))
    within = Window.partitionBy("_source", "_shard").orderBy("mix_order").rowsBetween(Window.unboundedPreceding, -1)
    placed = (sized.withColumn("_at", F.coalesce(F.sum("_chars").over(within), F.lit(0)))
              .join(shard_start, (F.col("_source") == F.col("_s_source")) & (F.col("_shard") == F.col("_s_shard")))
              .withColumn("mix_block", F.floor((F.col("_at") + F.col("_s_start")) / block_chars)))
    share = target_weights(chars, weights, exponent, period)
    # A text without room may follow the last full block, hence one more.
    at, *turns = block_turns([n // block_chars + 1 for n in chars.values()], list(share.values()))
    names = pa.array(list(chars), pa.string()).take(pa.array(np.array(at, "int64")))
    columns = ("_t_block", "mix_turn", "mix_release", "mix_deadline")
    schedule = docs.sparkSession.createDataFrame(pa.table({"_t_source": names, **{c: np.array(t, "int64") for c, t in zip(columns, turns)}}))
    placed = placed.drop("mix_turn", "mix_release", "mix_deadline").join(
        schedule, (F.col("_source") == F.col("_t_source")) & (F.col("mix_block") == F.col("_t_block")))
    return placed.select(*(c for c in docs.columns if c not in ADDED), *ADDED)
