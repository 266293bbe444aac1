"""Exact token counts of texts of any length."""

from __future__ import annotations

import os
from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

_WORD_START = regex.compile(r"(?<=\S\s)\S")
_MEMO_WORDS = 600_000

#: Tokens of a piece of text, as (start, end, id) with offsets into the piece.
Encode = Callable[[str], list[tuple[int, int, int]]]


def _splice(text: str, left: list, right: list, start: int, end: int) -> int | None:
    """A word start in ``text[start:end]`` around which two encodings agree, or None.

    Both encodings must have the same tokens for the word before and the word after it. A
    word start after a single white space is a place no token and no merge reaches across,
    so what one encoding says left of it and the other right of it holds for the whole text.
    """
    starts = [m.start() for m in _WORD_START.finditer(text, max(start, 0), end)]
    at = len(starts) // 2
    for k in [*range(at, len(starts) - 1), *range(at - 1, 0, -1)]:
        if 0 < k < len(starts) - 1:
            low, high = starts[k - 1], starts[k + 1]
            one, two = ([t for t in side if t[1] > low and t[0] < high] for side in (left, right))
            if one and one == two:
                return starts[k]
    return None


def count_in_chunks(text: str, encode: Encode, chunk: int, overlap: int) -> int:
    """Number of tokens of a text, from overlapping chunks of about ``chunk`` characters.

    Neighbouring chunks are spliced at a word start in their overlap where both encodings
    agree. Without one the overlap doubles, in the end to the whole rest of the text.
    """

    def encoded(start: int, end: int) -> list[tuple[int, int, int]]:
        return [(a + start, b + start, i) for a, b, i in encode(text[start:end])]

    total, done, end = 0, 0, min(chunk, len(text))
    now = encoded(0, end)
    while end < len(text):
        wide, cut = overlap, None
        while cut is None:
            start, stop = end - wide, min(end + chunk, len(text))
            if start <= done:  # no splice in this chunk: lengthen it instead
                end = min(done + 2 * (end - done), len(text))
                now = encoded(done, end)
                break
            after = encoded(start, stop)
            window = min(wide, 4 * overlap)
            cut = _splice(text, now[-8 * window:], after[:8 * window], start, end)
            wide *= 2
        else:
            total += sum(done <= t[0] < cut for t in now)
            now, done, end = [t for t in after if t[0] >= cut], cut, stop
    return total + sum(t[0] >= done for t in now)


@lru_cache(maxsize=4)
def _counter(path: str, huge: int, overlap: int) -> Callable[[str], int]:
    """Counter for one tokenizer file; it remembers counts of frequent words between texts."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs a worker per core already
    tokenizer = Tokenizer.from_file(path)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    memo: dict[bytes, int] = {}

    def encode(text: str) -> list[tuple[int, int, int]]:
        e = tokenizer.encode(text, add_special_tokens=False)
        return [(a, b, i) for (a, b), i in zip(e.offsets, e.ids)]

    # A tokenizer that drops white space encodes every word by itself.
    by_word = not encode(" ") and [i for *_, i in encode("of all")] == [i for w in ("of", "all") for *_, i in encode(w)]

    def count(text: str) -> int:
        if len(text) > huge:
            return count_in_chunks(text, encode, huge, overlap)
        if not by_word:
            return len(encode(text))
        words = text.encode().split()
        if len(memo) > _MEMO_WORDS:
            memo.clear()
        if new := [w for w in dict.fromkeys(words) if w not in memo]:
            line = b" ".join(new).decode()
            ends = np.flatnonzero(np.array(list(line + " ")) == " ")
            starts = [a for a, _ in tokenizer.encode(line, add_special_tokens=False).offsets]
            memo.update(zip(new, np.bincount(np.searchsorted(ends, starts), minlength=len(new)).tolist()))
        return sum(map(memo.__getitem__, words))

    return count


def count_tokens(docs: DataFrame, tokenizer: str, key: str = "doc_id", text: str = "text", limit: int = 2048,
                 huge: int = 65_536, overlap: int = 1_024) -> DataFrame:
    """Tokens of every text, without begin, end or added tokens; ``tokenizer`` is a ``.json`` file on every executor.

    Returns one row per input row: the key, ``n_bytes`` (UTF-8), ``n_tokens`` and
    ``over_limit``. A null text is empty. Texts of more than ``huge`` characters are encoded in
    chunks of that size, so memory stays bounded and the count exact.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        count = _counter(tokenizer, huge, overlap)
        for batch in batches:
            tokens = [count(t.as_py() or "") for t in batch.column(1)]
            yield pa.record_batch([batch.column(0), batch.column(2), pa.array(tokens, pa.int64())],
                                  names=["id", "n_bytes", "n_tokens"])

    size = F.coalesce(F.octet_length(text), F.lit(0)).cast("long")
    kind = docs.schema[key].dataType.simpleString()
    return (docs.select(key, text, size).mapInArrow(run, f"id {kind}, n_bytes long, n_tokens long")
            .select(F.col("id").alias(key), "n_bytes", "n_tokens", (F.col("n_tokens") > limit).alias("over_limit")))
