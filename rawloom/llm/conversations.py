"""Repair of conversations: the cheapest edits after which an optional system turn leads into pairs of user and assistant.

A conversation is a sequence of symbols, one per turn, for its role and its fault. A matrix tells what a
run of symbols costs from each state of the wanted structure to each other, with the edits that reach it.
Matrices of adjoining runs combine by least sum, so equal runs need one matrix, wherever they stand.
Re-Pair finds such runs: it replaces the most frequent pair of neighbours by a rule until no pair
recurs. Each rule's matrix comes from those of its two halves and serves all conversations.
"""

from __future__ import annotations

import hashlib
from collections import Counter, defaultdict
from collections.abc import Iterable, Iterator
from itertools import pairwise

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rawloom.llm.texts import settle

#: States: nothing yet, after a system turn, after a user turn, after an assistant turn.
NEXT = {(0, "s"): 1, (0, "u"): 2, (1, "u"): 2, (2, "a"): 3, (3, "u"): 2}
ENDS = (0, 3)
#: Costs of an edit; a truncated turn that stays costs 1 more.
KEEP, REROLE, DELETE, INSERT = 0, 2, 3, 2
MUST_GO = "x"
_PIECE = 64
_BATCH_SYMBOLS = 200_000
_MOST_RULES = 50_000


class Rope:
    """Edits joined from two parts, spelled out only when they are read."""

    __slots__ = ("parts", "text")

    def __init__(self, *parts: Rope | str):
        self.parts, self.text = parts, None

    def __str__(self) -> str:
        if self.text is None:
            out, waiting = [], [*reversed(self.parts)]
            while waiting:
                part = waiting.pop()
                if isinstance(part, Rope) and part.text is None:
                    waiting += reversed(part.parts)
                else:
                    out.append(str(part))
            self.text, self.parts = "".join(out), ()
        return self.text


#: (from state, to state) -> (cost, edits)
Matrix = dict[tuple[int, int], tuple[int, Rope | str]]


def _least(routes: Iterable[tuple[tuple[int, int], int, Rope | str]]) -> Matrix:
    """The cheapest route for each pair of states, ties by the edits' spelling."""
    best: Matrix = {}
    for ends, cost, edits in routes:
        known = best.get(ends)
        if known is None or cost < known[0] or cost == known[0] and str(edits) < str(known[1]):
            best[ends] = cost, edits
    return best


def then(first: Matrix, second: Matrix) -> Matrix:
    """The matrix of two adjoining runs."""
    return _least(((i, j), a + b, Rope(x, y)) for (i, k), (a, x) in first.items() for (m, j), (b, y) in second.items() if k == m)


def _step(role: str, cost: int, edit: str) -> list[tuple[tuple[int, int], int, str]]:
    return [((i, j), cost, edit) for (i, r), j in NEXT.items() if r == role]


_STAY: Matrix = {(i, i): (0, "") for i in range(4)}
_ONE = _least([*((e, *r) for e, r in _STAY.items()), *_step("u", INSERT, "I"), *_step("a", INSERT, "I")])
#: Turns inserted at one place; more than two never pay.
INSERTED = then(_ONE, _ONE)


def turn_matrix(symbol: str) -> Matrix:
    """One turn with what is inserted before it: an initial of its role, in upper case if truncated, or MUST_GO."""
    routes = [((i, i), DELETE, "D") for i in range(4)]
    if symbol != MUST_GO:
        more = int(symbol.isupper())
        routes += _step(symbol.lower(), KEEP + more, "K") + _step("u", REROLE + more, "R") + _step("a", REROLE + more, "R")
    return then(INSERTED, _least(routes))


def product(matrices: list[Matrix]) -> Matrix:
    """The matrix of adjoining runs, combined by halves."""
    if len(matrices) < 2:
        return matrices[0] if matrices else _STAY
    half = len(matrices) // 2
    return then(product(matrices[:half]), product(matrices[half:]))


class Grammar:
    """Rules over symbols and the matrix of each, made once, after those of its halves."""

    def __init__(self):
        self.numbers: dict[str | tuple[int, int], int] = {}
        self.matrices: list[Matrix] = []

    def number(self, run: str | tuple[int, int]) -> int:
        """The number of a symbol or of a rule for two numbers."""
        if run not in self.numbers:
            made = turn_matrix(run) if isinstance(run, str) else then(self.matrices[run[0]], self.matrices[run[1]])
            self.numbers[run] = len(self.matrices)
            self.matrices.append(made)
        return self.numbers[run]

    def shorten(self, sequences: list[list[int]]) -> None:
        """Replace the most frequent pair of neighbours by its rule, in place, until none occurs twice."""
        counts: Counter = Counter()
        places: dict[tuple[int, int], set[int]] = defaultdict(set)

        def enter(n: int, sign: int) -> None:
            for pair in pairwise(sequences[n]):
                counts[pair] += sign
                if sign > 0:
                    places[pair].add(n)

        for n in range(len(sequences)):
            enter(n, 1)
        while counts and (most := max(counts.items(), key=lambda c: (c[1], c[0])))[1] > 1:
            pair = most[0]
            rule = self.number(pair)
            for n in places.pop(pair):
                old, new, at = sequences[n], [], 0
                enter(n, -1)
                while at < len(old):
                    both = tuple(old[at:at + 2]) == pair
                    new.append(rule if both else old[at])
                    at += 1 + both
                sequences[n] = new
                enter(n, 1)
            del counts[pair]

    def repairs(self, conversations: list[str]) -> list[tuple[int, str]]:
        """(cost, edits) of each conversation, given as its turns' symbols."""
        pieces = list({c[at:at + _PIECE] for c in conversations for at in range(0, len(c), _PIECE)})
        sequences = [[self.number(symbol) for symbol in piece] for piece in pieces]
        self.shorten(sequences)
        runs = {piece: product([self.matrices[n] for n in found]) for piece, found in zip(pieces, sequences)}
        results = {}
        for turns in set(conversations):
            whole = then(product([runs[turns[at:at + _PIECE]] for at in range(0, len(turns), _PIECE)]), INSERTED)
            cost, edits = min((whole[0, end][0], str(whole[0, end][1])) for end in ENDS if (0, end) in whole)
            results[turns] = cost, edits
        return [results[c] for c in conversations]


def _find_repairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(id, cost, audit) of conversations whose turns (id, place, symbol) come one after another."""
    grammar, ids, turns, size = Grammar(), [], [], 0

    def results(count: int) -> pa.RecordBatch:
        found = grammar.repairs(["".join(t) for t in turns[:count]])
        out = pa.record_batch([pa.array(ids[:count], pa.int64()), pa.array([c for c, _ in found], pa.int64()),
                               pa.array([e for _, e in found], pa.string())], names=["id", "cost", "audit"])
        del ids[:count], turns[:count]
        return out

    for batch in batches:
        for key, symbol in zip(batch.column(0).to_pylist(), batch.column(2).to_pylist()):
            if not ids or ids[-1] != key:
                if size > _BATCH_SYMBOLS:
                    yield results(len(ids))
                    size = 0
                    if len(grammar.matrices) > _MOST_RULES:
                        grammar = Grammar()
                ids.append(key)
                turns.append([])
            turns[-1].append(symbol)
            size += 1
    yield results(len(ids))


class _Repaired:
    """Digest of a conversation as its edits leave it, fed turn by turn."""

    def __init__(self, audit: str):
        self.audit, self.at, self.last, self.digest = audit, 0, "", hashlib.sha256()

    def _write(self, role: str, text: str) -> None:
        self.digest.update(f"{chr(10) if self.last else ''}{role}:{text}".encode())
        self.last = role

    def _wanted(self) -> str:
        return "assistant" if self.last.startswith("u") else "user"

    def insert(self) -> None:
        while self.audit[self.at:self.at + 1] == "I":
            self._write(self._wanted(), "")
            self.at += 1

    def turn(self, role: str, text: str) -> None:
        self.insert()
        edit = self.audit[self.at]
        self.at += 1
        if edit != "D":
            self._write(role if edit == "K" else self._wanted(), text)


def _digest_repaired(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(id, repaired_sha256) from rows (id, place, role, text) in order; place 0 holds the audit instead of a role."""
    key, repaired = None, None

    def result(ids: list[int], digests: list[str]) -> pa.RecordBatch:
        return pa.record_batch([pa.array(ids, pa.int64()), pa.array(digests, pa.string())], names=["id", "repaired_sha256"])

    for batch in batches:
        ids, digests = [], []
        for row_key, place, role, text in zip(*(c.to_pylist() for c in batch.columns)):
            if place:
                repaired.turn(role, text)
                continue
            if repaired:
                repaired.insert()
                ids.append(key)
                digests.append(repaired.digest.hexdigest())
            key, repaired = row_key, _Repaired(role)
        yield result(ids, digests)
    if repaired:
        repaired.insert()
        yield result([key], [repaired.digest.hexdigest()])


def repair_conversations(turns: DataFrame, known: DataFrame | None = None, key: str = "conv_id", turn: str = "turn",
                         role: str = "role", text: str = "text") -> DataFrame:
    """Faults of each conversation and its cheapest repair.

    Turns are read in order of ``turn`` (nulls first, ties by role and text); a null role or text counts as
    one space, and turns without a conversation's key are left out. A turn's first fault counts: ``blank``
    (only white space), ``duplicate`` (role and text as in an earlier turn) or ``truncated`` (no ``.``,
    ``!`` or ``?`` at the end). Edits keep a turn (cost 0), give it the role user or assistant (2), delete it
    (3; blank and duplicate turns must go) or insert an empty turn (2); truncated turns that stay cost 1 more.

    Returns the key, a whole number; ``gaps`` (turn numbers missing between the first and the last); the
    number of turns with each fault; ``illegal`` (neighbours out of order); ``cost``; ``audit``, the initials of
    the edits in order, the first in ASCII order among the cheapest; and ``repaired_sha256``, a digest of the
    repaired lines ``role:text``. Conversations that only ``known`` has are empty: all zeros and no edits.
    """
    blank = F.lit(" ")
    given = turns.where(turns[key].isNotNull()).select(
        turns[key].cast("long").alias("id"), turns[turn].alias("turn"), F.coalesce(turns[role], blank).alias("role"),
        F.coalesce(turns[text], blank).alias("text"))
    order = Window.partitionBy("id").orderBy(F.asc_nulls_first("turn"), "role", "text")
    placed = given.withColumn("place", F.row_number().over(order))
    fault = (F.when(~F.col("text").rlike(r"[^\x20\x09-\x0D]"), "blank")
             .when(F.row_number().over(Window.partitionBy("id", "role", "text").orderBy("place")) > 1, "duplicate")
             .when(~F.col("text").rlike(r"[.!?][\x20\x09-\x0D]*\z"), "truncated"))
    initial = F.substring("role", 1, 1)
    plain = F.when(initial.isin("s", "u", "a"), initial).otherwise("o")
    symbol = (F.when(F.col("fault").isin("blank", "duplicate"), MUST_GO).when(F.col("fault") == "truncated", F.upper(plain)).otherwise(plain))
    pair = F.concat(F.lag(initial).over(Window.partitionBy("id").orderBy("place")), initial)
    marked = settle(placed.withColumn("fault", fault).select("id", "place", "turn", "fault", symbol.alias("symbol"), pair.alias("pair")))

    def count(name: str, condition: str) -> F.Column:
        return F.count_if(F.expr(condition)).alias(name)

    counted = marked.groupBy("id").agg(
        F.coalesce(F.max("turn") - F.min("turn") + 1 - F.count_distinct("turn"), F.lit(0)).cast("long").alias("gaps"),
        *(count(name, f"fault = '{name}'") for name in ("blank", "duplicate", "truncated")),
        count("illegal", "pair not in ('su', 'ua', 'au')"))
    repairs = settle(marked.select("id", "place", "symbol").repartition("id").sortWithinPartitions("id", "place")
                     .mapInArrow(_find_repairs, "id long, cost long, audit string"))
    lines = placed.select("id", "place", "role", "text").union(repairs.select("id", F.lit(0), "audit", F.lit(None)))
    digests = lines.repartition("id").sortWithinPartitions("id", "place").mapInArrow(_digest_repaired, "id long, repaired_sha256 string")
    result = counted.join(repairs, "id").join(digests, "id")
    if known is not None:
        every = known.select(known[key].cast("long").alias("id")).dropna().distinct()
        result = every.join(result, "id", "left").fillna(0).fillna({"audit": "", "repaired_sha256": hashlib.sha256().hexdigest()})
    return result.withColumnRenamed("id", key)
