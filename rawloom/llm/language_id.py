"""Language identification by prediction by partial matching (PPM) over bytes.

Per language, a tree of byte contexts of up to three bytes holds how often each byte followed.
The code length of a text under frozen trees is exact: a byte seen in the longest known
context costs its share there, any other byte an escape plus its cost in the next shorter
context without the bytes already ruled out. The language with the shortest code wins. As the
trees are frozen, the cost of every (context, byte) is tabled once and texts are scored by lookups.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

UNKNOWN = "und"
_LETTER = regex.compile(r"\p{L}")
_STEP = 1 << 20


@dataclass(frozen=True)
class ContextTrees:
    """Frozen statistics of all languages: ``bits[language, row, symbol]`` with one row per context."""

    languages: list[str]
    symbol_of: np.ndarray  #: of each byte
    row_of: np.ndarray  #: of each three-symbol context: its own row, else that of its last two symbols
    bits: np.ndarray

    def code_lengths(self, text: bytes) -> np.ndarray:
        """Bits that each language needs for a text, which counts as preceded by three spaces."""
        n = self.bits.shape[2]
        total = np.zeros(len(self.languages))
        padded = b"   " + text
        for at in range(0, len(text), _STEP):
            s = self.symbol_of[np.frombuffer(padded[at:at + _STEP + 3], np.uint8)]
            cells = self.row_of[(s[:-3] * n + s[1:-2]) * n + s[2:-1]] * n + s[3:]
            total += np.array([table.reshape(-1)[cells].sum(dtype=np.float64) for table in self.bits])
        return total


def _symbols(texts: list[bytes]) -> np.ndarray:
    """Symbol of each byte: letters without case, one for digits, one for other ASCII, one for unseen bytes."""
    seen = np.zeros(256, bool)
    for t in texts:
        seen[np.frombuffer(t, np.uint8)] = True
    table = np.zeros(256, np.int64)
    table[48:58] = 1
    letters = np.arange(97, 123)
    table[letters] = table[letters - 32] = np.arange(2, 28)
    high = np.nonzero(seen[128:])[0] + 128
    table[128:] = 28
    table[high] = np.arange(29, 29 + len(high))
    return table


def _refine(counts: np.ndarray, shorter: np.ndarray) -> np.ndarray:
    """Byte probabilities per context row, from its counts and the probabilities of the shorter context."""
    total = counts.sum(1, keepdims=True)
    kinds = (counts > 0).sum(1, keepdims=True)
    rest = np.where(counts > 0, 0, shorter)
    mass = rest.sum(1, keepdims=True)
    escape = np.where(mass > 0, kinds / np.maximum(total + kinds, 1), 0)
    seen = counts / np.maximum(total, 1) * (1 - escape)
    return np.where(total > 0, seen + escape * rest / np.maximum(mass, 1e-300), shorter)


def learn(samples: dict[str, list[str]], min_count: int = 3) -> ContextTrees:
    """Context trees from example texts by language; three-byte contexts seen under ``min_count`` times are cut."""
    encoded = {lang: [t.encode() for t in texts] for lang, texts in sorted(samples.items())}
    symbol_of = _symbols([t for texts in encoded.values() for t in texts])
    n = int(symbol_of.max()) + 1
    grams = []
    for texts in encoded.values():
        s = symbol_of[np.frombuffer(b"   " + b"   ".join(texts), np.uint8)]
        grams.append(np.unique(((s[:-3] * n + s[1:-2]) * n + s[2:-1]) * n + s[3:], return_counts=True))
    contexts = np.concatenate([np.repeat(g // n, c) for g, c in grams] or [np.zeros(0, np.int64)])
    deep, uses = np.unique(contexts, return_counts=True)
    deep = deep[uses >= min_count]
    row_of = np.arange(n ** 3) % n ** 2
    row_of[deep] = n ** 2 + np.arange(len(deep))
    bits = np.empty((len(encoded), n ** 2 + len(deep), n), np.float32)
    for table, (gram, count) in zip(bits, grams):
        pairs = np.bincount(gram % n ** 3, count, n ** 3).reshape(n ** 2, n)
        singles = pairs.reshape(n, n, n).sum(0)
        none = _refine(singles.sum(0, keepdims=True), np.full((1, n), 1 / n))
        two = _refine(pairs, np.tile(_refine(singles, np.tile(none, (n, 1))), (n, 1)))
        known = np.isin(gram // n, deep)
        triples = np.zeros((len(deep), n))
        triples[np.searchsorted(deep, gram[known] // n), gram[known] % n] = count[known]
        table[:] = -np.log2(np.concatenate([two, _refine(triples, two[deep % n ** 2])]))
    return ContextTrees(list(encoded), symbol_of, row_of, bits)


def learn_from(labelled: DataFrame, text: str = "text", lang: str = "lang", per_language: int = 300,
               max_chars: int = 20_000) -> ContextTrees:
    """Trees from a bounded sample: about ``per_language`` rows of each language, cut to ``max_chars`` characters.

    Rows are picked by a hash of their text, so the sample is the same in every run. Rows
    without text or language are left out.
    """
    rows = labelled.select(F.col(text).alias("t"), F.col(lang).alias("l")).where("t is not null and l is not null")
    sizes = rows.groupBy("l").count().withColumnRenamed("l", "of")
    share = F.pmod(F.xxhash64("t"), F.lit(1_000_000)) * F.col("count") < F.lit(1_000_000 * per_language)
    picked = rows.join(F.broadcast(sizes), F.col("l") == F.col("of")).where(share).select("l", F.substring("t", 1, max_chars))
    samples: dict[str, list[str]] = {}
    for row in picked.toLocalIterator():
        samples.setdefault(row[0], []).append(row[1])
    return learn(samples)


def identify(docs: DataFrame, trees: ContextTrees, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Language of every whole text: the key, ``lang_pred`` and ``score``.

    ``score`` is the probability of the language if all are equally likely beforehand. Null
    texts, texts without a letter, and all texts if nothing was learned are ``und`` with score 0.
    """

    def judge(value: str | None) -> tuple[str, float]:
        if not value or not trees.languages or not _LETTER.search(value):
            return UNKNOWN, 0.0
        bits = trees.code_lengths(value.encode())
        best = int(bits.argmin())
        return trees.languages[best], float(1 / np.exp2(np.maximum(bits[best] - bits, -1000)).sum())

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [judge(t.as_py()) for t in batch.column(1)]
            yield pa.record_batch([batch.column(0), pa.array([f[0] for f in found], pa.string()),
                                   pa.array([f[1] for f in found], pa.float64())], names=["id", "lang_pred", "score"])

    kind = docs.schema[key].dataType.simpleString()
    return docs.select(key, text).mapInArrow(run, f"id {kind}, lang_pred string, score double").withColumnRenamed("id", key)
