"""Removal of passages that repeat across documents, found with repeated-phrase automata.

1. Every document gives a sample of its phrases: of the phrases in each window, the one with
   the least hash. Equal windows give equal phrases, so documents that share a passage share one.
2. Where phrases recur, all windows are hashed. A window found in two documents is confirmed;
   the document with the smallest id owns it. Blocks of an owner's windows are its passages.
3. Passages travel to the documents that share a window with them. There, automata over pieces
   of the passages (Aho-Corasick) find every occurrence, which is compared word by word and cut.

Hashes only propose candidates; what is removed has been compared as text.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from collections.abc import Iterator
from functools import lru_cache

import ahocorasick
import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rawloom.llm.texts import settle

_WORD = re.compile("[^\x20\x09-\x0D]+")
_SPACE = np.isin(np.arange(256), list(b" \t\n\x0b\x0c\r"))
_BASE = 0x9E3779B97F4A7C15
_STEP_BYTES = 1 << 20
_SHARD_CHARS = 2_000_000
#: Windows in a passage, at most.
_BLOCK = 256


@lru_cache(maxsize=2)
def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the hash base and of its inverse, modulo 2^64."""
    return tuple(np.cumprod(np.r_[np.uint64(1), np.full(size, b, np.uint64)]) for b in (_BASE, pow(_BASE, -1, 1 << 64)))


def _run_hashes(values: np.ndarray, starts: np.ndarray | slice, ends: np.ndarray | slice) -> np.ndarray:
    """Polynomial hash of each run of values, the same wherever the run stands."""
    up, down = _powers(1 << max(20, len(values).bit_length()))
    sums = np.r_[np.uint64(0), np.cumsum(values * down[:len(values)])]
    mixed = (sums[ends] - sums[starts]) * up[:len(sums)][starts]
    mixed ^= mixed >> np.uint64(32)
    mixed *= np.uint64(0xD6E8FEB86659FD93)
    return mixed ^ (mixed >> np.uint64(29))


class Hashed:
    """Word places, window hashes and phrases of a few texts at once."""

    def __init__(self, texts: list[bytes], window: int, phrase: int):
        self.page, self.window = b"\n".join(texts), window
        codes = np.frombuffer(self.page, np.uint8)
        edges = np.flatnonzero(np.diff(np.r_[True, _SPACE[codes], True]))
        self.starts, self.ends = edges[::2], edges[1::2]
        self.first = np.searchsorted(self.starts, np.cumsum([0, *(len(t) + 1 for t in texts)])).tolist()
        words = _run_hashes(codes + np.uint64(1), self.starts, self.ends)
        count = len(words)
        self.windows = _run_hashes(words, slice(0, max(count - window + 1, 0)), slice(window, None)).view(np.int64)
        least = _run_hashes(words, slice(0, max(count - phrase + 1, 0)), slice(phrase, None)).view(np.int64)
        wide, span = 1, window - phrase + 1
        while wide < span:  # the least phrase hash among the first 1, 2, 4, ... and finally all of a window
            step = min(wide, span - wide)
            least, wide = np.minimum(least[:-step], least[step:]), wide + step
        self.phrases = least

    def of(self, text: int) -> slice:
        """The windows of one text."""
        return slice(self.first[text], max(self.first[text], self.first[text + 1] - self.window + 1))

    def packed(self, first: int, last: int) -> bytes:
        """The words from window ``first`` to window ``last``, compressed."""
        run = self.page[self.starts[first]:self.ends[last + self.window - 1]]
        return zstandard.compress(b" ".join(run.split()), 1)


def _hashed(texts: Iterator[bytes], window: int, phrase: int) -> Iterator[tuple[int, Hashed, slice]]:
    """(number, hashes, windows) of each text, hashing texts of about a megabyte together."""
    held: list[bytes] = []
    done = size = 0
    for text in texts:
        held.append(text)
        size += len(text)
        if size > _STEP_BYTES:
            hashes = Hashed(held, window, phrase)
            yield from ((done + k, hashes, hashes.of(k)) for k in range(len(held)))
            done, size, held = done + len(held), 0, []
    if held:
        hashes = Hashed(held, window, phrase)
        yield from ((done + k, hashes, hashes.of(k)) for k in range(len(held)))


def _stretches(chosen: np.ndarray) -> Iterator[tuple[int, int]]:
    """(start, end) of runs of true values."""
    edges = np.flatnonzero(np.diff(np.r_[False, chosen, False]))
    return zip(edges[::2].tolist(), edges[1::2].tolist())


def _unpack(bodies: pa.Array) -> Iterator[bytes]:
    return (zstandard.decompress(b.as_py()) for b in bodies)


def _with_packed(docs: DataFrame, text: str) -> DataFrame:
    """The rows with their texts compressed, which halves what a shuffle moves."""
    names = docs.columns
    at = names.index(text)

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            columns = batch.columns
            columns[at] = pa.array([zstandard.compress(t.as_py().encode(), 1) if t.is_valid else None for t in columns[at]], pa.binary())
            yield pa.record_batch(columns, names=names)

    return docs.mapInArrow(pack, T.StructType([T.StructField(f.name, T.BinaryType() if f.name == text else f.dataType) for f in docs.schema]))


def _changes(values: np.ndarray) -> np.ndarray:
    """The values without direct repetitions."""
    return values[np.r_[True, values[1:] != values[:-1]]] if len(values) else values


def shared_passages(docs: DataFrame, key: str, text: str, window: int, phrase: int) -> tuple[DataFrame, DataFrame]:
    """Passages with their owners, and which document needs which.

    Returns (owner, at, body) and (id, owner, at); ``body`` is the passage's packed words. A
    document needs the passages of smaller ids with which it shares a window.
    """
    texts = docs.select(docs[key].cast("long").alias("id"), docs[text].alias("body")).dropna()

    def sample(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            bodies = (b.as_py().encode() for b in batch.column(1))
            found = [_changes(h.phrases[own]) for _, h, own in _hashed(bodies, window, phrase)]
            yield pa.record_batch([pa.array(np.repeat(batch.column(0).to_numpy(), [len(f) for f in found])),
                                   pa.array(np.concatenate([np.zeros(0, np.int64), *found]))], names=["id", "phrase"])

    def mark(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, wanted = batch.column("id").to_pylist(), batch.column("phrases")
            ids_out, at_out, bodies = [], [], []
            for n, h, own in _hashed(_unpack(batch.column("body")), window, phrase):
                for a, b in _stretches(np.isin(h.phrases[own], wanted[n].values.to_numpy())):
                    ids_out.append(ids[n])
                    at_out.append(a)
                    bodies.append(h.packed(own.start + a, own.start + b - 1))
            yield pa.record_batch([pa.array(ids_out, pa.int64()), pa.array(at_out, pa.int64()), pa.array(bodies, pa.binary())],
                                  names=["id", "at", "body"])

    def hash_windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            starts = batch.column("at").to_numpy()
            found, at = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
            for n, h, own in _hashed(_unpack(batch.column("body")), window, phrase):
                values, first = np.unique(h.windows[own], return_index=True)
                found.append(values)
                at.append(starts[n] + first // _BLOCK * _BLOCK)
            times = [len(f) for f in found[1:]]
            yield pa.record_batch([*(pa.array(np.repeat(batch.column(c).to_numpy(), times)) for c in ("kind", "id", "last")),
                                   pa.array(np.concatenate(at)), pa.array(np.concatenate(found))], names=["kind", "id", "last", "at", "window"])

    def cut_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out: list[tuple] = []
            for owner, start, wanted, body in zip(*(batch.column(c).to_pylist() for c in ("id", "at", "blocks")), _unpack(batch.column("body"))):
                words = body.split(b" ")
                for at in sorted(wanted):
                    if start <= at <= start + len(words) - window:
                        block = words[at - start:at - start + _BLOCK + window - 1]
                        out.append((owner, at, zstandard.compress(b" ".join(block), 1)))
            columns = list(zip(*out)) or [[]] * 3
            yield pa.record_batch([pa.array(c, t) for c, t in zip(columns, (pa.int64(), pa.int64(), pa.binary()))], names=["owner", "at", "body"])

    sampled = texts.mapInArrow(sample, "id long, phrase long")
    recurring = (sampled.groupBy("phrase").agg(F.min("id").alias("low"), F.max("id").alias("high"))
                 .where("low < high").select("phrase"))
    wanted = sampled.join(recurring, "phrase").groupBy("id").agg(F.collect_list("phrase").alias("phrases"))
    stretches = settle(_with_packed(texts, "body").join(wanted, "id")
                       .mapInArrow(mark, "id long, at long, body binary"))
    # Equal stretches, as exact copies have, are one from here on: the first of the smallest id stands for all.
    kind = F.xxhash64("body").alias("kind")
    members = stretches.select("id", kind)
    spans = stretches.groupBy(kind).agg(F.min(F.struct("id", "at")).alias("first"), F.max("id").alias("last")).select("kind", "first.*", "last")
    distinct = settle(stretches.select("*", kind).join(spans, ["kind", "id", "at"]))
    # A window counts once for each kind of stretch, however often it repeats there, and has one owner.
    windows = distinct.mapInArrow(hash_windows, "kind long, id long, last long, at long, window long")
    shared = (windows.groupBy("window").agg(F.min("id").alias("owner"), F.min_by("at", "id").alias("place"), F.max("last").alias("end"))
              .where("owner < end").drop("end"))
    needs = settle(windows.drop("id", "at").join(shared, "window").where("owner < last")
                   .select("kind", "owner", F.col("place").alias("at")).distinct())
    blocks = needs.groupBy(F.col("owner").alias("id")).agg(F.collect_set("at").alias("blocks"))
    passages = distinct.join(blocks, "id").mapInArrow(cut_blocks, "owner long, at long, body binary")
    return passages, needs.join(members, "kind").where("owner < id").select("id", "owner", "at").distinct()


class PhraseAutomaton:
    """Finds occurrences of at least ``window`` words of given passages.

    The automaton looks for short pieces, spaced so that every such occurrence holds a whole
    one. Each piece found is then extended as far as passage and text agree.
    """

    def __init__(self, passages: list[tuple[int, list[str]]], window: int, piece: int = 8):
        self.passages, self.window, self.piece = passages, window, min(piece, window)
        places: dict[str, list[tuple[int, int]]] = {}
        for n, (_, words) in enumerate(passages):
            for at in range(0, len(words) - self.piece + 1, window - self.piece + 1):
                places.setdefault(f" {' '.join(words[at:at + self.piece])} ", []).append((n, at))
        self.automaton = ahocorasick.Automaton()
        for piece, found in places.items():
            self.automaton.add_word(piece, (len(piece), found))
        self.automaton.make_automaton()

    def repeated(self, key: int, words: list[str]) -> np.ndarray:
        """Which words of document ``key`` repeat a passage of a smaller id."""
        gone = np.zeros(len(words), bool)
        offsets = np.cumsum([0, *(len(w) + 1 for w in words)]).tolist()
        reached: dict[tuple[int, int], int] = {}
        for end, (size, places) in self.automaton.iter(f" {' '.join(words)} "):
            start = bisect_left(offsets, end - size + 1)
            for n, at in places:
                owner, passage = self.passages[n]
                if owner >= key or reached.get((n, start - at), 0) > start:
                    continue
                low, high = 0, self.piece
                while start > low and at > low and words[start - low - 1] == passage[at - low - 1]:
                    low += 1
                while start + high < len(words) and at + high < len(passage) and words[start + high] == passage[at + high]:
                    high += 1
                reached[n, start - at] = start + high
                if low + high >= self.window:
                    gone[start - low:start + high] = True
        return gone


def _cut(text: str, gone: np.ndarray) -> str:
    """The text without the chosen words and the white space after them."""
    starts = [*(m.start() for m in _WORD.finditer(text)), len(text)]
    kept, at = [], 0
    for a, b in _stretches(gone):
        kept.append(text[at:starts[a]])
        at = starts[b]
    return "".join(kept) + text[at:]


def remove_repeats(docs: DataFrame, key: str = "doc_id", text: str = "text", window: int = 50, phrase: int = 20) -> DataFrame:
    """Remove every word in a run of ``window`` words that a document with a smaller id also holds.

    Words are split at ASCII white space and compared as they are; runs are judged on the input,
    not on what is left. Returns the input's rows and columns with the shortened text, plus
    ``n_words`` (of the input) and ``n_removed``, replacing columns of these names. White space
    between kept words stays. Null texts stay null and have no words; rows without a key keep
    their text, as do repeated rows of one key towards each other.
    """
    passages, needs = shared_passages(docs, key, text, window, phrase)
    given = (needs.join(passages, ["owner", "at"]).groupBy(F.col("id").alias("_id"))
             .agg(F.collect_list(F.struct("owner", "at", "body")).alias("_passages")))
    base = docs.drop("n_words", "n_removed")
    packed = _with_packed(base, text)
    rows = packed.join(given, packed[key] == F.col("_id"), "left").drop("_id")
    names = base.columns
    at_key, at_text = names.index(key), names.index(text)

    def shorten(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [zstandard.decompress(t.as_py()).decode() if t.is_valid else None for t in batch.column(at_text)]
            counts = []
            removed = [0] * len(texts)
            held: dict[tuple[int, int], list[str]] = {}
            waiting: list[int] = []
            chars = 0

            def run_shard() -> None:
                automaton = PhraseAutomaton([(owner, words) for (owner, _), words in held.items()], window)
                for n in waiting:
                    words = b" ".join(texts[n].encode().split()).decode().split(" ")
                    gone = automaton.repeated(batch.column(at_key)[n].as_py(), words)
                    if gone.any():
                        removed[n] = int(gone.sum())
                        texts[n] = _cut(texts[n], gone)
                held.clear()
                waiting.clear()

            for n, passages in enumerate(batch.column(batch.num_columns - 1)):
                counts.append(len((texts[n] or "").encode().split()))
                for p in passages.as_py() or []:
                    if (p["owner"], p["at"]) not in held:
                        held[p["owner"], p["at"]] = words = zstandard.decompress(p["body"]).decode().split(" ")
                        chars += sum(map(len, words))
                if passages.is_valid:
                    waiting.append(n)
                if chars > _SHARD_CHARS:
                    run_shard()
                    chars = 0
            if waiting:
                run_shard()
            columns = batch.columns[:-1]
            columns[at_text] = pa.array(texts, pa.string())
            yield pa.record_batch([*columns, pa.array(counts, pa.int64()), pa.array(removed, pa.int64())],
                                  names=[*names, "n_words", "n_removed"])

    return rows.mapInArrow(shorten, T.StructType([*base.schema, T.StructField("n_words", T.LongType()), T.StructField("n_removed", T.LongType())]))
