"""Similar documents, hard negatives and conversation repair against brute force. All rows are made up for the tests."""

from __future__ import annotations

import hashlib
import heapq
import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from rawloom.llm import conversations, hard_negatives, minhash, repeats
from tests.llm.test_operators import documents, some_texts

FOLLOWS = {"": "su", "s": "u", "u": "a", "a": "u"}


@pytest.mark.parametrize("limits", [{}, {"tile_rows": 3, "tile_shingles": 200}])
def test_similar_documents_match_brute_force(spark, limits):
    r = random.Random(11)
    rows = some_texts(11)
    base = [f"w{n}" for n in range(200)]
    for n in range(60):  # a chain of edits, whose ends have little in common, and many near copies of its start
        base = [*base] if n % 2 else [f"w{k}" for k in range(200)]
        for _ in range(r.randint(1, 6)):
            base[r.randrange(200)] = f"edit{n}"
        rows.append((200 + n, " ".join(base).upper(), "a"))
    sets = {}
    for key, text, _ in rows:
        words = (text or "").lower().split()
        sets[key] = {tuple(words[i:i + 3]) for i in range(max(len(words) - 2, 1))} if words else set()
    group = {k: k for k in sets}
    links = [(a, b) for a in sets for b in sets if a < b and 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b]) > 0]
    for _ in sets:
        for a, b in links:
            group[a] = group[b] = min(group[a], group[b])
    got = minhash.similar_documents(documents(spark, rows), shingle=3, percent=85, **limits).collect()
    assert len(got) == len(rows) and len(links) > 100
    assert {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in got} == {k: (len(sets[k]), group[k], group[k] == k) for k in sets}


def test_empty_bins_agree_as_often_as_sets_do():
    r = np.random.default_rng(3)
    agree = []
    for _ in range(300):
        common = r.integers(0, 1 << 63, 8, np.uint64) * np.uint64(2)
        one, other = (np.unique(np.r_[common, r.integers(0, 1 << 63, 1, np.uint64) * np.uint64(2)]) for _ in "ab")
        agree.append((minhash.bin_values(one) == minhash.bin_values(other)).mean())
    assert abs(np.mean(agree) - 0.8) < 0.03


def best_negatives(rows: list[tuple], anchors: set[int]) -> set[tuple]:
    """Plain search over rows (id, label, vector)."""
    whole = {i: (label, [int(np.floor(256 * x)) for x in v]) for i, label, v in rows
             if label is not None and v is not None and all(x is not None and np.isfinite(x) for x in v)}
    out = set()
    for a in anchors & set(whole):
        ranked = sorted((-sum(x * y for x, y in zip(whole[a][1], v)), i, label) for i, (label, v) in whole.items() if i != a)
        for p, positive, _ in [x for x in ranked if x[2] == whole[a][0]][:5]:
            fit = [(s, i) for s, i, label in ranked if label != whole[a][0] and 30 * -p <= 100 * -s <= 90 * -p][:10]
            out |= {(a, positive, n + 1, i, -p, -s) for n, (s, i) in enumerate(fit)}
    return out


@pytest.mark.parametrize("sizes", [{}, {"members": 4, "team_rows": 7, "block_rows": 60}])
def test_hard_negatives_match_brute_force(spark, sizes):
    r = random.Random(12)
    centres = [[r.gauss(0, 1) for _ in range(6)] for _ in range(5)]
    rows = [(n, r.randrange(3), [round(c + r.gauss(0, 0.3), 1) for c in r.choice(centres)]) for n in range(400)]
    rows += [(400 + n, r.randrange(3), rows[0][2]) for n in range(30)]  # ties
    rows += [(500, None, rows[0][2]), (510, 1, None), (520, 1, [1.0, None, 0.0, 0.0, 0.0, 0.0]), (530, 1, [float("nan")] * 6),
             (540, 1, [float("inf")] * 6), (550, 1, [0.0] * 6), (560, 2, [-5.0] * 6)]
    df = spark.createDataFrame([(*x, "x") for x in rows], "vec_id long, label int, embedding array<float>, team string")
    got = hard_negatives.mine_hard_negatives(df, F.col("vec_id") % 10 == 0, **sizes).collect()
    want = best_negatives([(i, label, v and [None if x is None else float(np.float32(x)) for x in v]) for i, label, v in rows],
                          {i for i, _, _ in rows if i % 10 == 0})
    assert len(got) == len(want) > 500 and {tuple(x) for x in got} == want
    assert hard_negatives.mine_hard_negatives(df.limit(0), F.col("vec_id") == 0).count() == 0


def test_walks_end_early_where_directions_differ():
    import pandas as pd

    r = np.random.default_rng(4)
    near, far = (np.round(100 * r.normal(c, 0.05, (5_000, 3))).astype(np.int64) for c in ([1, 0, 0], [0, 1, 0]))
    asked = pd.DataFrame({"anchor": [-1], "label": [0], "positive": [0], "positive_score": [0], "low": [-1 << 62], "high": [1 << 62]})
    others = pd.DataFrame({"id": np.arange(10_000), "label": 0})
    seen = []
    plain, hard_negatives._scores = hard_negatives._scores, lambda a, b: seen.append(len(b)) or a @ b.T
    try:
        found = hard_negatives.walk(asked, np.array([[100, 0, 0]]), others, np.concatenate([near, far]), True, 3)
    finally:
        hard_negatives._scores = plain
    assert found["other"].tolist() == sorted(range(5_000), key=lambda i: (-near[i][0], i))[:3] and sum(seen) < 6_000


def cheapest(turns: list[tuple[str, str, str | None]]) -> tuple[int, str, str]:
    """(cost, audit, repaired lines) by a shortest-path search over the edits of turns (role, text, fault)."""
    heap, seen = [(0, "", 0, "", ())], set()
    while heap:
        cost, audit, done, last, out = heapq.heappop(heap)
        if done == len(turns) and last in ("", "a"):
            return cost, audit, "\n".join(out)
        if (done, last) in seen:
            continue
        seen.add((done, last))
        fitting = [r for r in ("user", "assistant") if r[0] in FOLLOWS[last]]
        for new in fitting:
            heapq.heappush(heap, (cost + 2, audit + "I", done, new[0], (*out, f"{new}:")))
        if done < len(turns):
            role, text, fault = turns[done]
            heapq.heappush(heap, (cost + 3, audit + "D", done + 1, last, out))
            if fault in (None, "truncated"):
                for edit, new, more in [("K", role, 0)] * (role[0] in FOLLOWS[last]) + [("R", x, 2) for x in fitting]:
                    heapq.heappush(heap, (cost + more + (fault is not None), audit + edit, done + 1, new[0], (*out, f"{new}:{text}")))


def test_conversation_repairs_match_a_shortest_path_search(spark):
    r = random.Random(13)
    rows = [(n, None if r.random() < 0.05 else turn, r.choice(["system", "user", "assistant", "user", "assistant", "tool", None]),
             r.choice(["Yes.", "No", " \n", "Why?\t", "", None, f"Turn {turn}!", f"Turn {turn}"]))
            for n in range(120) for turn in range(r.choice([1, 3, 6, 9, 150] if n < 5 else [1, 2, 4, 8]))]
    schema = "conv_id long, turn long, role string, text string"
    df = spark.createDataFrame([*rows, (None, 1, "user", "Lost.")], schema).withColumn("place", F.lit("x"))
    known = spark.createDataFrame([(n,) for n in (0, 1, 500, 500, None)], "conv_id long")
    got = {x.conv_id: tuple(x)[1:] for x in conversations.repair_conversations(df).collect()}
    for n in range(120):
        turns, seen = [], set()
        mine = sorted((x for x in rows if x[0] == n), key=lambda x: (x[1] is not None, x[1] or 0, x[2] or " ", " " if x[3] is None else x[3]))
        for _, _, role, text in mine:
            role, text = role or " ", " " if text is None else text
            marks = re.findall("[^\x20\x09-\x0D]", text)
            turns.append((role, text, "blank" if not marks else "duplicate" if (role, text) in seen else None if marks[-1] in ".!?" else "truncated"))
            seen.add((role, text))
        numbers = [x[1] for x in mine if x[1] is not None]
        pairs = [a[0][0] + b[0][0] for a, b in zip(turns, turns[1:])]
        cost, audit, lines = cheapest(turns)
        assert got[n] == (max(numbers) - min(numbers) + 1 - len(set(numbers)) if numbers else 0,
                          *(sum(t[2] == f for t in turns) for f in ("blank", "duplicate", "truncated")),
                          sum(p not in ("su", "ua", "au") for p in pairs), cost, audit, hashlib.sha256(lines.encode()).hexdigest())
    all_known = {x.conv_id: tuple(x)[1:] for x in conversations.repair_conversations(df, known).collect()}
    assert all_known == {0: got[0], 1: got[1], 500: (0, 0, 0, 0, 0, 0, "", hashlib.sha256().hexdigest())}


def test_a_passage_repeated_many_times_is_joined_once(spark):
    passage = " ".join(f"p{n}" for n in range(60))
    rows = [(n, " ".join([f"own{n}", *[f"{passage} x{n}y{k}" for k in range(20)]]), "a") for n in range(20)]
    docs = documents(spark, rows)
    passages, needs = repeats.shared_passages(docs, "doc_id", "text", 50, 20)
    assert needs.count() == 19 and passages.count() <= 20  # one passage of the first document, once for each other one
    got = {r.doc_id: r.n_removed for r in repeats.remove_repeats(docs).collect()}
    assert got == {0: 0, **{n: 20 * 60 for n in range(1, 20)}}
