"""Each corpus operator against a plain Python version, on small rows that
include nulls, empty and long texts, repeated rows, clashing column names and
empty tables. All texts are made up for the tests."""

from __future__ import annotations

import hashlib
import math
import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from eligo.llm import (
    decontaminate, language, language_model, mixing, near_duplicates, neighbours, personal_data, repeated_lines, repeated_passages, toxicity,
)
from eligo.llm.components import components
from eligo.llm.fm_index import FMIndex

DOCS = "doc_id long, text string, lang string, source string"


def _words(rng: random.Random, n: int, of: int = 400) -> list[str]:
    return [f"w{rng.randrange(of)}" for _ in range(n)]


@pytest.fixture(scope="module")
def texts() -> list[tuple]:
    rng = random.Random(4)
    passage = " ".join(_words(rng, 60))
    rows: list[tuple] = [(0, None, "en", "a"), (1, "", None, None), (2, " \n\t ", "en", "a"), (3, "One", "en", "b"), (4, "one", "de", "b")]
    for i in range(5, 60):
        own = " ".join(_words(rng, rng.randrange(1, 90)))
        rows.append((i, own + ("\n" + passage + " " + own[:9] if i % 4 == 0 else ""), "en", "a" if i % 3 else "c"))
    rows.append((60, " ".join(_words(rng, 20_000)), "en", "a"))
    rows += [(61, rows[20][1], "en", "a"), (62, rows[21][1] + " more", "en", None), (62, rows[21][1] + " more", "en", None)]
    return rows


@pytest.fixture(scope="module")
def docs(spark, texts):
    return spark.createDataFrame(texts, DOCS).repartition(3)


def test_components_of_a_long_chain_and_a_star(spark):
    links = [(i, i + 1) for i in range(100, 160)] + [(7, k) for k in range(8, 20)] + [(3, 3)]
    found = {r.id: r.component for r in components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert found == {i: 100 for i in range(100, 161)} | {k: 7 for k in range(7, 20)} | {3: 3}


def test_repeated_passages_equal_brute_force(docs, texts, monkeypatch):
    first: dict[tuple, int] = {}
    for i, text, *_ in texts:
        words = (text or "").split()
        for k in range(len(words) - 49):
            first.setdefault(tuple(words[k : k + 50]), i)
    expected = []
    for i, text, *_ in texts:
        words = (text or "").split()
        gone = {k + j for k in range(len(words) - 49) if first[tuple(words[k : k + 50])] < i for j in range(50)}
        expected.append((i, len(words), len(gone), hashlib.sha256(" ".join(w for k, w in enumerate(words) if k not in gone).encode()).hexdigest()))
    for hot in (2000, 1):
        monkeypatch.setattr(repeated_passages, "HOT_SEGMENTS", hot)
        found = repeated_passages.remove_repeated_passages(docs, ["doc_id"]).drop("kept").collect()
        assert sorted(map(tuple, found)) == sorted(expected)
    assert any(e[2] for e in expected)


def test_index_reports_the_smallest_owner_of_every_window():
    rng = np.random.default_rng(0)
    for depth in (2, 5, 8, 17):
        parts = [rng.integers(1, 4, rng.integers(0, 60)) for _ in range(12)]
        owner, first = rng.integers(0, 99, 12), np.cumsum([0, *map(len, parts)])
        least: dict[tuple, int] = {}
        for part, own in zip(parts, owner, strict=True):
            for k in range(len(part) - depth + 1):
                least[tuple(part[k : k + depth])] = min(own, least.get(tuple(part[k : k + depth]), 99))
        symbols = np.concatenate(parts)
        found = zip(*FMIndex(symbols, first, owner, depth).owners(symbols, first), strict=True)
        assert {(int(i), int(k)): int(o) for i, k, o in found} == {
            (i, k): least[tuple(p[k : k + depth])] for i, p in enumerate(parts) for k in range(len(p) - depth + 1)
        }


def test_near_duplicates_equal_brute_force(docs, texts):
    sets = {}
    for i, text, *_ in texts:
        words = (text or "").lower().split()
        sets[i] = set(zip(words, words[1:], strict=False)) if len(words) > 1 else {tuple(words)} if words else set()
    parent = {i: i for i in sets}

    def root(i: int) -> int:
        return i if parent[i] == i else root(parent[i])

    for i in sets:
        for j in sets:
            both = len(sets[i] & sets[j])
            if i < j and both and 100 * both >= 80 * len(sets[i] | sets[j]):
                low, high = sorted((root(i), root(j)))
                parent[high] = low
    found = near_duplicates.near_duplicates(docs, words=2).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in found} == {i: (len(s), root(i), root(i) == i) for i, s in sets.items()}
    assert len(found) == len(texts)


def test_near_copies_in_a_large_family_of_look_alikes_are_linked(spark, monkeypatch):
    monkeypatch.setattr(near_duplicates, "PART_DOCS", 100)
    rng = random.Random(11)
    base = _words(rng, 300, 10**6)

    def changed(words: list[str], places: int) -> list[str]:
        new = list(words)
        for k in rng.sample(range(len(words)), places):
            new[k] = f"x{rng.randrange(10**9)}"
        return new

    family = [changed(base, 23) for _ in range(600)]  # two of them are about 0.74 alike
    copied = rng.sample(range(600), 40)
    family += [changed(family[i], 24) for i in copied]  # about 0.85 alike
    docs = spark.createDataFrame([(i, " ".join(words)) for i, words in enumerate(family)], "doc_id long, text string")
    found = {r.doc_id: r.component_id for r in near_duplicates.near_duplicates(docs, words=1).collect()}
    assert found == {i: i for i in range(600)} | {600 + k: i for k, i in enumerate(copied)}


def test_repeated_lines_keep_first_copies_and_all_columns(spark):
    rows = [(1, "a\nb\nc", 5), (2, "x\na\nb\ny", 5), (3, "a\nb\nc", 5), (4, "b\na", 5), (5, None, 5), (6, "", 5), (7, "z\nz\nz\nz", 5), (8, "a", 5), (8, "a", 5)]
    found = repeated_lines.remove_repeated_lines(spark.createDataFrame(rows, "doc_id long, text string, rank int"))
    assert found.columns == ["doc_id", "text", "rank", "lines_removed"]
    assert sorted(map(tuple, found.collect()), key=str) == sorted(
        [(1, "a\nb\nc", 5, 0), (2, "x\ny", 5, 2), (3, "", 5, 3), (4, "b\na", 5, 0), (5, None, 5, 0), (6, "", 5, 0), (7, "z", 5, 3), (8, "a", 5, 0), (8, "a", 5, 0)],
        key=str,
    )


def test_repeated_paragraphs_with_blank_lines_between_them_go(spark):
    rows = [(1, "a\n\nb\n\nc"), (2, "x\n\na\n \n\nb\ny"), (3, "\nb\nc\n\nz"), (4, "a\n\nz"), (5, "q\r\n\r\nr"), (6, "q\r\n\r\ns")]
    found = repeated_lines.remove_repeated_lines(spark.createDataFrame(rows, "doc_id long, text string"))
    assert sorted(map(tuple, found.collect())) == [
        (1, rows[0][1], 0), (2, "x\n\n \n\ny", 2), (3, "\n\nz", 2), (4, rows[3][1], 0), (5, rows[4][1], 0), (6, rows[5][1], 0)
    ]


def test_contamination_equals_brute_force(spark, docs, texts):
    rng = random.Random(9)
    passage = texts[8][1].split("\n")[1].split()
    items = [(1, " ".join(passage[5:30]).upper()), (2, "ONE"), (3, None), (4, ""), (5, " ".join(_words(rng, 30))), (1, "repeated id"), (6, "-, .")]
    windows: dict[tuple, set[int]] = {}
    for item, text in items:
        words = [w for w in (text or "").lower().replace(",", " ").replace("-", " ").replace(".", " ").split()]
        for k in range(max(len(words) - 9, 1) if words else 0):
            windows.setdefault(tuple(words[k : k + 10]), set()).add(item)
    expected = []
    for i, text, *_ in texts:
        words, hit, found = (text or "").lower().split(), set(), set()
        for window, ids in windows.items():
            for k in range(len(words) - len(window) + 1):
                if tuple(words[k : k + len(window)]) == window:
                    hit |= set(range(k, k + len(window)))
                    found |= ids
        expected.append((i, len(words), len(hit), sorted(map(str, found)), bool(hit)))
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    got = decontaminate.contamination(docs, benchmark).select("doc_id", "n_words", "n_hit", "items", "contaminated").collect()
    assert sorted(map(tuple, got)) == sorted(expected)
    assert sum(e[4] for e in expected) > 5


def test_proximity_matches_in_any_order(spark):
    docs = spark.createDataFrame([(1, "the red quick small fox"), (2, "fox and then a lot of other words red")], "doc_id long, text string")
    benchmark = spark.createDataFrame([(1, "fox red")], "item_id long, text string")
    found = decontaminate.contamination(docs, benchmark, within=3).collect()
    assert {r.doc_id: r.contaminated for r in found} == {1: True, 2: False}


def test_mixing_meets_budget_and_repeat_limit(spark):
    rows = [(i, "w " * 20, "big" if i < 900 else "small" if i < 990 else None) for i in range(1000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    found = mixing.mix_sources(docs, max_repeats=2.0, block_tokens=2000)
    tokens = {r.source: r["count"] * 20 for r in found.groupBy("source").count().collect()}
    assert abs(sum(tokens.values()) - 20_000) <= 600
    assert tokens[None] == pytest.approx(400, abs=60)  # ten texts, each at most twice
    blocks = [r["count"] for r in found.groupBy("mix_block").count().collect()]
    assert len(blocks) == 10 and max(blocks) < 1.5 * min(blocks)


def test_mixing_finds_the_exponent_of_a_target_entropy(spark):
    sources = spark.createDataFrame([("a", 800), ("b", 150), ("c", 50)], "source string, tokens long")
    exponent = mixing.find_exponent(sources, 1000, entropy=0.9)
    weights = np.array([0.8, 0.15, 0.05]) ** exponent
    weights /= weights.sum()
    assert -(weights * np.log(weights)).sum() == pytest.approx(0.9, abs=1e-4)


def test_language_model_base_score_is_the_add_one_unigram(docs, texts):
    found = language_model.score(docs, F.col("doc_id") % 3 != 0, ["doc_id"]).collect()
    tokens = {i: [*(t or "").lower().split(), None] for i, t, *_ in texts}
    counts = Counter(w for i, t, *_ in texts if i % 3 for w in tokens[i])
    total = sum(counts.values())
    assert len(found) == len(texts)
    for r in found:
        base = sum(math.log10((counts[w] + 1) / (total + len(counts) + 1)) for w in tokens[r.doc_id])
        assert r.base_score == pytest.approx(base, rel=1e-9) and r.train_tokens == total and r.score < 0
        assert (r.n_tokens, r.n_known) == (len(tokens[r.doc_id]), sum(counts[w] > 0 for w in tokens[r.doc_id]))


def test_language_is_learnt_and_texts_without_letters_are_undetermined(spark):
    rng = random.Random(2)
    kinds = {"xx": ["lorem", "ipsum", "dolor", "amet"], "yy": ["krz", "wsch", "prz", "szcz"]}
    rows = [(i, " ".join(rng.choices(kinds[k], k=30)), k) for i in range(120) for k in kinds]
    docs = spark.createDataFrame([*rows, (900, None, "xx"), (901, "12 !", None), (902, "", None)], "doc_id long, text string, lang string")
    found = language.identify(docs, language.fit(docs), ["doc_id", "lang"]).collect()
    assert all(r.lang_pred == r.lang for r in found if r.doc_id < 900)
    assert [r.lang_pred for r in found if r.doc_id >= 900] == ["und"] * 3
    assert {r.lang_pred for r in language.identify(docs, None, ["doc_id"]).collect()} == {"und"}


def test_maximal_segments_equal_their_definition():
    def split(scores: list[float], start: int) -> list[tuple[int, int, float]]:
        """The best stretch (the shortest of equals), then the same on both sides of it."""
        best = max(((sum(scores[a:b]), a - b, -a, a, b) for a in range(len(scores)) for b in range(a + 1, len(scores) + 1)), default=(0,))
        if best[0] <= 0:
            return []
        total, _, _, a, b = best
        return [*split(scores[:a], start), (start + a, start + b - 1, total), *split(scores[b:], start + b)]

    rng = random.Random(1)
    for _ in range(300):
        places = sorted(rng.sample(range(20), rng.randrange(0, 9)))
        gains = [rng.choice([0.37, 1.13, 2.71, 4.59]) + rng.random() / 100 for _ in places]
        scores = [-1.0] * 20
        for k, gain in zip(places, gains, strict=True):
            scores[k] = gain
        found = toxicity.best_segments(places, gains, 1.0)
        assert [(a, b, pytest.approx(s)) for a, b, s in split(scores, 0)] == found


def test_toxic_words_and_unseen_forms_of_them_are_found(spark):
    rng = random.Random(3)
    rows = []
    for i in range(900):
        words = _words(rng, 40)
        if i % 3 == 0:
            words[5:5] = [f"grumbl{rng.choice('abcdefgh')}x", f"grumbl{rng.choice('abcdefgh')}y"]  # a made-up insult
        rows.append((" ".join(words), int(i % 3 == 0)))
    model = toxicity.fit(spark.createDataFrame(rows, "text string, toxic int"))
    tried = [("w1 w2 grumblzz grumblzq w3", 1), ("w1 w2 w3", 0), (None, 0), ("", 0), ("w5 " * 9000, 0)]
    found = toxicity.score(spark.createDataFrame(tried, "text string, toxic int"), model, ["toxic"]).collect()
    assert all((r.score >= 0.5) == bool(r.toxic) and 0 <= r.score <= 1 for r in found)
    assert [len(r.passages) for r in found] == [1, 0, 0, 0, 0]
    assert toxicity.fit(spark.createDataFrame(rows, "text string, toxic int").where("toxic = 0")) is None


def test_personal_data_in_odd_texts(spark):
    # Made-up addresses and numbers.
    text = "é a@b.c%d@e.f 1.2.3.4.5.6.7.8 300.1.1.1 card 4111 1111 1111 1111, +1 (017) 555-7713 x@y"
    rows = [(1, text), (2, None), (3, ""), (4, "a" * 200_000), (5, "1" * 50_000)]
    found = {r.doc_id: r for r in personal_data.find_personal_data(spark.createDataFrame(rows, "doc_id long, text string"), ["doc_id"]).collect()}
    assert (found[1].n_email, found[1].n_ip, found[1].n_card, found[1].n_phone) == (2, 2, 1, 1)
    assert found[1].spans.startswith("email:2:7,email:7:13,ip:14:21,ip:22:29")
    assert all(found[k].spans == "" and found[k].base_sha256 == hashlib.sha256(b"").hexdigest() for k in (2, 3, 4, 5))


def test_labels_reach_repeated_tokens():
    field = personal_data.fit(["call +1 (017) 555-7713 or 555-7713 12 7", "mail x1@a.io and x1@a.io 99"] * 200)
    text = "call +1 (017) 555-7713 today 3 12 99"
    found = personal_data.pattern_spans(text)
    assert personal_data.added_spans(field, [text, "3 12"], [found, []]) == [[], []]


def test_field_adds_partial_repeats_and_numbers_in_texts_without_a_match():
    # Made-up numbers.
    rng = random.Random(3)
    phones = [f"+1 (0{rng.randrange(10, 99)}) 555-{rng.randrange(1000, 9999)}" for _ in range(300)]
    cards = [c for c in (str(rng.randrange(10**15, 10**16)) for _ in range(3000)) if personal_data._luhn(c)]
    field = personal_data.fit([f"call {p} or pay {c} and {rng.randrange(10**8)} came" for p, c in zip(phones, cards, strict=False)])
    texts = ["call +1 (017) 555-7713 today, later 555-7713 it is", f"pay {cards[0]} {cards[1]} now", "and 99887766 came"]
    found = [personal_data.pattern_spans(t) for t in texts]
    assert [len(f) for f in found] == [1, 0, 0]
    added = [[t[a:b] for _, a, b in spans] for t, spans in zip(texts, personal_data.added_spans(field, texts, found), strict=True)]
    assert added == [["555-7713"], cards[:2], []]


def test_neighbours_equal_brute_force_on_a_small_table(spark):
    rng = np.random.default_rng(3)
    vectors = rng.normal(size=(300, 8)).astype(np.float32)
    vectors[50:90] = vectors[7]  # ties
    rows = [(i, [float(x) for x in v]) for i, v in enumerate(vectors)]
    rows += [(400, None), (420, [0.0] * 8), (440, [float("nan")] * 8), (460, [1.0, None] * 4), (480, [1.0])]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<float>")
    found = neighbours.nearest(table, table.where("vec_id % 20 = 0"), k=5)
    got: dict[int, list[int]] = {}
    for r in found.orderBy("query_id", "rank").collect():
        got.setdefault(r.query_id, []).append(r.vec_id)
    scores = vectors.astype(float) @ vectors.astype(float).T
    assert got == {q: [int(i) for i in np.lexsort((np.arange(300), -scores[q])) if i != q][:5] for q in range(0, 300, 20)}


def test_neighbours_move_each_vector_once(spark):
    rng = np.random.default_rng(4)
    rows = [(i, [float(x) for x in v]) for i, v in enumerate(rng.normal(size=(200, 8)))]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<float>")
    plan = neighbours.nearest(table, table.where("vec_id % 20 = 0"), k=5)._jdf.queryExecution().executedPlan().toString()
    # Joined blocks would copy every vector for each block of queries.
    assert "Join" not in plan and "collect_list" not in plan


def test_empty_tables_give_empty_results(spark):
    docs = spark.createDataFrame([], DOCS)
    benchmark = spark.createDataFrame([], "item_id long, text string")
    assert near_duplicates.near_duplicates(docs).isEmpty()
    assert repeated_lines.remove_repeated_lines(docs).isEmpty()
    assert repeated_passages.remove_repeated_passages(docs, ["doc_id"]).isEmpty()
    assert decontaminate.contamination(docs, benchmark).isEmpty()
    assert mixing.mix_sources(docs).isEmpty()
    assert personal_data.find_personal_data(docs, ["doc_id"]).isEmpty()
    assert language.identify(docs, language.fit(docs), ["doc_id"]).isEmpty()
    assert language_model.score(docs, F.lit(True), ["doc_id"]).isEmpty()
    assert toxicity.score(docs, None, ["doc_id"]).isEmpty()
    vectors = spark.createDataFrame([], "vec_id long, embedding array<float>")
    assert neighbours.nearest(vectors, vectors).isEmpty()
