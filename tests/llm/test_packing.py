"""Packing into token sequences: exact ids, no gaps, and few sequences. All texts are made up for the tests."""

import os
import random

import numpy as np
import pytest
from tokenizers import Tokenizer

from eligo.llm import packing

WORDS = ["Running", "it's", "été", "ΣΊΣΥΦΟΣ", "3,141", "áb", "<|endoftext|>", "漢字かな", "x" * 300, " ", "don't!"]


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(5)
    made = [" ".join(rng.choices(WORDS, k=rng.randrange(40))) for _ in range(60)]
    return [None, "", " \n\t", *made, made[3], "long " * 3000, "́ mark   first\r\nrow end"]


def test_pieces_hold_the_tokenizers_ids(spark, texts):
    rows = [(i % 50, t, "x") for i, t in enumerate(texts)]  # some ids repeat, and a column is named like a result
    docs = spark.createDataFrame(rows, "doc_id long, text string, start string").repartition(3)
    found = packing.token_pieces(docs, ["doc_id", "text"], length=100).collect()
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    expected = []
    for i, text, _ in rows:
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, packing.END_ID]
        expected += [(i, text, k // 100, k, len(ids[k : k + 100]), ids[k : k + 100]) for k in range(0, len(ids), 100)]
    order = {text: n for n, text in enumerate(texts)}
    got = [(*r[:5], np.frombuffer(r.ids, "<u4").tolist()) for r in found]
    assert sorted(got, key=lambda r: (r[0], order[r[1]], r[2])) == sorted(expected, key=lambda r: (r[0], order[r[1]], r[2]))


def _used(bins, sizes, capacity):
    fill = np.bincount(bins, sizes)
    assert len(bins) == len(sizes) and fill.max() <= capacity
    return int((fill > 0).sum())


def test_exchanges_empty_bins_that_best_fit_leaves():
    rng = random.Random(2)
    for _ in range(10):
        sizes = []
        for _ in range(40):  # forty full bins of three pieces exist
            a, b = sorted(rng.choices(range(250), k=2))
            sizes += [250 + a, 250 + b - a, 500 - b]
        sizes = np.array(sizes)
        bins = packing.best_fit(sizes, 1000)
        before, after = _used(bins, sizes, 1000), _used(packing.improve(bins, sizes, 1000), sizes, 1000)
        assert 40 <= after <= 43 < before


@pytest.mark.parametrize(("sizes", "used"), [([7], 1), ([1] * 500, 5), ([60] * 90, 90), ([51, 49] * 40, 40)])
def test_ties_and_pieces_that_cannot_share(sizes, used):
    sizes = np.array(sizes)
    assert _used(packing.improve(packing.best_fit(sizes, 100), sizes, 100), sizes, 100) == used
    alone = np.arange(len(sizes))
    assert _used(packing.improve(alone, sizes, 100), sizes, 100) == used


def test_groups_share_their_last_sequences(spark, monkeypatch):
    monkeypatch.setattr(packing, "GROUP", 100)
    rng = random.Random(8)
    rows = [(i // 2, rng.randrange(1, 300), None) for i in range(1500)]
    pieces = spark.createDataFrame(rows, "doc_id long, length int, offset string")
    found = packing.pack(pieces, 1000).collect()
    assert sorted((r.doc_id, r.length) for r in found) == sorted(r[:2] for r in rows)
    sequences: dict[int, list] = {}
    for r in found:
        sequences.setdefault(r.sequence_id, []).append((r.offset, r.length))
    for places in sequences.values():
        places.sort()
        assert [o for o, _ in places] == [sum(n for _, n in places[:k]) for k in range(len(places))]
        assert sum(n for _, n in places) <= 1000
    total = sum(r[1] for r in rows)
    assert len(sequences) <= -(-total // 1000) + 2


def test_no_documents_give_no_sequences(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert packing.pack(packing.token_pieces(docs, ["doc_id"]).drop("ids")).isEmpty()
