"""The training-data operators on small built rows, against brute force or known answers.

All texts, URLs and pages here are made up for the tests.
"""

from __future__ import annotations

import os
import random
import re
import textwrap
from collections import Counter

import pytest
import xxhash
from pyspark.sql import functions as F

from rawloom.llm import (components, decontaminate, html_text, language_id, licenses, line_quality, mixing, repeats, simhash,
                         token_counts, url_filter)
from rawloom.llm.page_samples import MARK, sample_page

WORD = re.compile("[^\x20\x09-\x0D]+")
#: Columns whose names clash with those that operators compute or use inside.
EXTRA = "kept string, n_words string, id string, line string, mix_turn string, n_removed string, coverage string, license string"


def documents(spark, rows):
    """Documents (doc_id, text, source) with clashing extra columns."""
    names = EXTRA.count(",") + 1
    return spark.createDataFrame([(*r, *["x"] * names) for r in rows], f"doc_id long, text string, source string, {EXTRA}")


def some_texts(seed: int, count: int = 60) -> list[tuple[int, str | None, str | None]]:
    """Texts of few different words, with copies, near copies, shared passages and odd rows."""
    r = random.Random(seed)
    words = ["".join(r.choices("abcdeé", k=r.randint(1, 6))) for _ in range(80)]
    passages = [r.choices(words, k=r.choice([49, 50, 51, 90])) for _ in range(4)]
    rows = [(0, None, "a"), (1, "", None), (2, " \n\t ", "a"), (3, "one", "b")]
    for n in range(4, count):
        text = r.choices(words, k=r.randint(1, 120)) + (r.choice(passages) if r.random() < 0.6 else []) + r.choices(words, k=3)
        if r.random() < 0.3 and rows[-1][1]:
            text = rows[-1][1].split()
            text[r.randrange(len(text))] = "edit"
        rows.append((n, "".join(w + r.choice([" ", " ", "\n", "  "]) for w in text), r.choice(["a", "b", None])))
    return [*rows, rows[-1]]


def test_quality_measures_match_brute_force(spark):
    rows = some_texts(1)
    got = {r.doc_id: r for r in line_quality.judge_documents(documents(spark, rows)).collect()}
    for key, text, _ in rows:
        words = WORD.findall(text or "")
        runs = Counter(tuple(words[i:i + 5]) for i in range(len(words) - 4))
        repeated = {j for i in range(len(words) - 4) if runs[tuple(words[i:i + 5])] > 1 for j in range(i, i + 5)}
        lines = [x for x in (text or "").split("\n") if WORD.search(x)]
        assert (got[key].n_words, got[key].n_repeat_words, got[key].n_dup_lines) == (len(words), len(repeated), len(lines) - len(set(lines)))
        assert got[key].base_failed == (len(words) < 10 or 100 * len(repeated) > 20 * len(words))


def test_template_lines_go_and_depleted_documents_are_rejected(spark):
    own = " ".join(f"w{n}" for n in range(30))
    rows = [(n, f"Site menu and imprint of this host\n{own} {n}", "host") for n in range(12)]
    rows += [(50, "Site menu and imprint of this host\nSite menu and imprint of this host\n1 2 3 4", "host"),
             (51, "Site menu and imprint of this host\nlonely words of another host are here too", "other")]
    rows += [(100 + n, "The same text as a copy\nin all of its ten words", "host") for n in range(12)]
    limits = line_quality.QualityLimits(max_host_documents=5, max_repeat_percent=100)
    kept = {r.doc_id: r.text for r in line_quality.keep_good_documents(documents(spark, rows), limits=limits).collect()}
    assert 50 not in kept and kept[3] == f"{own} 3" and kept[51] == rows[13][1]
    assert all(100 + n in kept for n in range(12))  # copies of one document are no template


def test_templates_of_many_lines_are_found(spark):
    menu = "\n".join(f"Entry {n} of the menu" for n in range(10))
    rows = [(n, f"{menu}\n" + "\n".join(f"own words {n} {k}" for k in range(3)), "host") for n in range(40)]
    rows += [(100 + n, menu, "host") for n in range(60)]  # pages of nothing else do not hide the template
    rows += [(200 + n, f"An article that many pages copy\nwith all its lines\nEntry {n % 10} of the menu", "host") for n in range(30)]
    limits = line_quality.QualityLimits(max_host_documents=20, max_repeat_percent=100, min_words=1, min_left_percent=5)
    kept = {r.doc_id: r.text for r in line_quality.keep_good_documents(documents(spark, rows), limits=limits).collect()}
    assert all(kept[n] == "\n".join(f"own words {n} {k}" for k in range(3)) for n in range(40))
    assert not any(100 + n in kept for n in range(60))
    assert all(kept[200 + n] == "An article that many pages copy\nwith all its lines" for n in range(30))


def test_near_duplicates_match_brute_force(spark):
    rows = some_texts(2)
    prints = {}
    for key, text, _ in rows:
        words = (text or "").encode().lower().split()
        shingles = [b" ".join(words[i:i + 3]) for i in range(len(words) - 2)] or ([b" ".join(words)] if words else [])
        hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
        prints[key] = sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))
    group = {k: k for k in prints}
    for _ in prints:
        for a in prints:
            for b in prints:
                if (prints[a] ^ prints[b]).bit_count() <= 3:
                    group[a] = group[b] = min(group[a], group[b])
    for tile in (20_000, 2):
        got = simhash.near_duplicates(documents(spark, rows), tile=tile).collect()
        assert len(got) == len(rows)
        assert {r.doc_id: (int(r.fingerprint, 16), r.component_id) for r in got} == {k: (prints[k], group[k]) for k in prints}


def test_long_chains_are_one_component(spark):
    edges = spark.createDataFrame([(n, n + 1) for n in range(40)] + [(100, 101), (7, 7)], "a long, b long")
    got = dict(components.components(edges).collect())
    assert got == {**{n: 0 for n in range(41)}, 100: 100, 101: 100}


def test_repeated_passages_match_brute_force(spark):
    rows = some_texts(3, 90)
    first: dict[tuple, int] = {}
    want = {}
    for key, text, _ in sorted(rows[:-1]):
        words = WORD.findall(text or "")
        gone = set()
        for i in range(len(words) - 49):
            if first.setdefault(tuple(words[i:i + 50]), key) < key:
                gone.update(range(i, i + 50))
        want[key] = [w for n, w in enumerate(words) if n not in gone]
    got = repeats.remove_repeats(documents(spark, rows)).collect()
    assert len(got) == len(rows) and sum(r.n_removed for r in got) > 100
    for r in got:
        assert WORD.findall(r.text or "") == want[r.doc_id] and r.n_words - r.n_removed == len(want[r.doc_id])


def test_reordered_benchmark_item_is_found(spark):
    items = spark.createDataFrame([(1, "alpha beta gamma delta epsilon zeta. One two three four five six seven"), (2, None), (3, "too short")],
                                  "item_id long, text string")
    rows = [(1, "intro One, two three FOUR five six seven - and then alpha beta gamma delta epsilon zeta end", "a"),
            (2, "alpha beta gamma delta epsilon only", "a"), (3, None, "a"), (4, "", "a"), (5, "too short", "a")]
    docs = documents(spark, rows)
    got = decontaminate.find_leaks(docs, items).collect()
    assert [(r.doc_id, r.item_id, r.coverage, r.n_tiles) for r in got] == [(1, 1, 1.0, 2)]
    assert decontaminate.find_leaks(docs, items, part_chars=20).count() == 1
    assert {r.doc_id for r in decontaminate.drop_leaks(docs, items).collect()} == {2, 3, 4, 5}


def test_every_block_of_the_mix_is_on_time(spark):
    rows = [(n, "x" * (n % 7 * 10), "big" if n % 3 else ("small" if n % 2 else None)) for n in range(400)]
    got = mixing.mix_sources(documents(spark, rows), block_chars=100, period=20, weights={"big": 0.6, "small": 0.3}).collect()
    assert len(got) == 400 and all(r.mix_release <= r.mix_turn < r.mix_deadline for r in got)
    assert all(len({r.source for r in got if r.mix_turn == t}) == 1 for t in {r.mix_turn for r in got})


def test_a_mix_keeps_to_its_target_weights():
    for sizes in ([n * n * 1_000 for n in range(1, 21)], [9_000_000, *[100] * 2_000]):
        chars = {str(n): size for n, size in enumerate(sizes)}
        weights = None if len(sizes) == 20 else {name: 0.7 / 2_000 for name in chars} | {"0": 0.3}
        share = list(mixing.target_weights(chars, weights, 0.5, 1_000).values())
        if weights:
            assert abs(share[0] - 0.3) < 1e-9
        taken = [0] * len(sizes)
        source, _, turn, _, _ = mixing.block_turns([int(20_000 * w) for w in share], share)
        for i, t in zip(source, turn):
            assert abs(taken[i] - share[i] * t) < 1 and abs(taken[i] + 1 - share[i] * (t + 1)) < 1
            taken[i] += 1


def test_languages_are_told_apart(spark):
    r = random.Random(5)
    speak = {"aa": ["lorem", "ipsum", "dolor", "amet"], "bb": ["haus", "straße", "über", "wort"]}
    rows = [(" ".join(r.choices(words, k=20)), lang) for lang, words in speak.items() for _ in range(30)]
    trees = language_id.learn_from(spark.createDataFrame([*rows, (None, "aa"), ("text", None)], "text string, lang string"))
    docs = documents(spark, [(1, "dolor ipsum", "a"), (2, "Über Wort", "a"), (3, None, "a"), (4, "12 !?", "a"), (5, "", "a")])
    got = {x.doc_id: x.lang_pred for x in language_id.identify(docs, trees).collect()}
    assert got == {1: "aa", 2: "bb", 3: "und", 4: "und", 5: "und"}


def test_context_costs_are_probabilities():
    trees = language_id.learn({"aa": ["abab abba baab " * 9], "bb": ["xyz zyx " * 9]})
    assert abs((2.0 ** -trees.bits).sum(2) - 1).max() < 1e-3


def test_licences_are_found_in_any_spelling(spark):
    mit = licenses.KNOWN[0][1].upper().replace("\n\n", "\nCopyright (c) 2020 Some One\n\n").replace("LICENSE", "LICENCE")
    rows = [(1, mit, "a"), (2, "Text.\nreleased under the mit licence\n", "a"), (3, "Released under the MIT License, they say", "a"), (4, None, "a"), (5, "", "a")]
    got = {(r.doc_id, r.license, r.whole_text, r.n_lines) for r in licenses.find_licenses(documents(spark, rows)).collect()}
    assert (2, "MIT", False, 1) in got and {g[0] for g in got} == {1, 2} and any(g[:3] == (1, "MIT", True) for g in got)


BSD = """Redistribution and use in source and binary forms, with or without modification, are permitted provided that
the following conditions are met: * Redistributions of source code must retain the above copyright notice,
this list of conditions and the following disclaimer. * Redistributions in binary form must reproduce the
above copyright notice, this list of conditions and the following disclaimer in the documentation and/or other
materials provided with the distribution. THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS
"AS IS" AND ANY EXPRESS OR IMPLIED WARRANTIES, INCLUDING, BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF
MERCHANTABILITY AND FITNESS FOR A PARTICULAR PURPOSE ARE DISCLAIMED. IN NO EVENT SHALL THE COPYRIGHT OWNER OR
CONTRIBUTORS BE LIABLE FOR ANY DIRECT, INDIRECT, INCIDENTAL, SPECIAL, EXEMPLARY, OR CONSEQUENTIAL DAMAGES
(INCLUDING, BUT NOT LIMITED TO, PROCUREMENT OF SUBSTITUTE GOODS OR SERVICES; LOSS OF USE, DATA, OR PROFITS; OR
BUSINESS INTERRUPTION) HOWEVER CAUSED AND ON ANY THEORY OF LIABILITY, WHETHER IN CONTRACT, STRICT LIABILITY,
OR TORT (INCLUDING NEGLIGENCE OR OTHERWISE) ARISING IN ANY WAY OUT OF THE USE OF THIS SOFTWARE, EVEN IF
ADVISED OF THE POSSIBILITY OF SUCH DAMAGE."""


def test_full_licence_texts_are_found_however_wrapped(spark):
    texts = {"BSD-2-Clause": BSD, "ISC": licenses._ISC, "MIT": licenses._MIT}
    head = "Copyright (c) 2020, Some One\nCopyright Other Person\n\n"
    rows = [(1_000 * n + width, head + textwrap.fill(" ".join(text.split()), width), "a")
            for n, text in enumerate(texts.values()) for width in range(30, 120)]
    got = {r.doc_id: r.license for r in licenses.find_licenses(documents(spark, rows)).where("whole_text").collect()}
    assert got == {1_000 * n + width: name for n, name in enumerate(texts) for width in range(30, 120)}


def test_longest_url_rule_wins(spark):
    rules = [url_filter.Rule("allow", "org", "/"), url_filter.Rule("block", "example.org", "/es/")]
    urls = ["http://A.Example.ORG/es/1", "https://example.org/en?x#y", "http://badexample.org", None, "no scheme", "ftp://x.net/A?b"]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    got = {r.page_id: (r.host, r.path, r.rule, r.verdict) for r in url_filter.filter_urls(pages, rules).collect()}
    assert got[0] == ("a.example.org", "/es/1", "example.org/es/", "block")
    assert got[1] == ("example.org", "/en", "org/", "allow")
    assert got[2][:3] == ("badexample.org", "", None) and got[3] == ("", "", None, "allow") and got[5][:2] == ("x.net", "/A")


def test_urls_like_rejected_ones_are_blocked(spark):
    r = random.Random(8)
    rules = [url_filter.Rule("allow", "good.org", "/"), url_filter.Rule("block", "bad.org", "/")]
    path = {"good": "library/history/article", "bad": "casino/bonus/jackpot"}
    urls = [f"http://{side}.org/{path[side]}-{r.choice('abcdefgh')}{n}" for side in path for n in range(200)]
    urls += [f"http://new.net/{path[side]}-{r.choice('abcdefgh')}{n}" for side in path for n in range(100)]
    got = url_filter.filter_urls(spark.createDataFrame(list(enumerate(urls)), "page_id long, url string"), rules).where("rule is null")
    blocked = Counter("casino" in x.path for x in got.where("verdict = 'block'").collect())
    assert blocked[True] >= 95 and blocked[False] <= 5


@pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="needs tokenizer files")
def test_token_counts_are_exact_for_any_chunk_size(spark):
    from tokenizers import Tokenizer

    for name in ("word_bpe_49k.json", "byte_bpe_50k.json"):
        path = f"{os.environ['TOKENIZER_DIR']}/{name}"
        whole = Tokenizer.from_file(path)
        rows = some_texts(6, 25) + [(90, "It's <|endoftext|>  a1b2 " * 30, "a"), (91, "longwordwithoutspace" * 40, "a")]
        for huge in (64, 65_536):
            got = token_counts.count_tokens(documents(spark, rows), path, huge=huge, overlap=16).collect()
            assert {r.doc_id: r.n_tokens for r in got} == {k: len(whole.encode(t or "", add_special_tokens=False)) for k, t, _ in rows}


def test_main_text_of_unseen_layouts(spark):
    model = html_text.fit(spark, pages=300, trees=8)
    right = 0
    for n in range(200):
        page = sample_page(10_000 + n)
        want = [t.replace(MARK, "") for _, t in sorted(t for x in html_text.parse(page) for t in x.text if MARK in t[1])]
        right += model.main_text(page.replace(MARK, "")) == "\n".join(want)
    assert right >= 190
    pages = spark.createDataFrame([(1, None, None), (2, "u", ""), (3, "u", "<nav><a>x</a></nav><article><p>A &amp;\n b<p>C")], "page_id long, url string, html string")
    assert [r.text for r in html_text.extract_text(pages, model).orderBy("page_id").collect()] == ["", "", "A & b\nC"]


def test_empty_tables_give_empty_results(spark):
    docs = documents(spark, [])
    items = spark.createDataFrame([], "item_id long, text string")
    pages = spark.createDataFrame([], "page_id long, url string")
    trees = language_id.learn_from(docs.withColumn("lang", F.lit("aa")))
    for result in (line_quality.keep_good_documents(docs), simhash.keep_representatives(docs), repeats.remove_repeats(docs),
                   decontaminate.drop_leaks(docs, items), mixing.mix_sources(docs), licenses.find_licenses(docs),
                   language_id.identify(docs, trees), url_filter.filter_urls(pages, [url_filter.Rule("allow", "org", "/")])):
        assert result.count() == 0
