"""Periodic runs against a plain search over all periods. All texts are made up for the tests."""

import random

import numpy as np
import pytest

from eligo.llm.periodic_runs import collapse_runs, find_runs


def plain_runs(words, min_exponent=4, min_length=6):
    found = {}
    for q in range(1, len(words) // min_exponent + 1):
        i = 0
        while i + q < len(words):
            j = i
            while j + q < len(words) and words[j] == words[j + q]:
                j += 1
            if j + q - i >= max(min_length, min_exponent * q) and j > i:
                found.setdefault((i, j + q - i), q)
            i = j + 1
    return sorted((start, length, q) for (start, length), q in found.items())


def _texts(rng):
    for _ in range(150):
        words = [rng.randrange(rng.choice([2, 3, 30])) for _ in range(rng.randrange(60))]
        for _ in range(rng.randrange(3)):
            unit = [rng.randrange(5) for _ in range(rng.randrange(1, 12))]
            at = rng.randrange(len(words) + 1)
            words[at:at] = (unit * 9)[: rng.randrange(1, 8 * len(unit))]
        yield words


@pytest.mark.parametrize(("min_exponent", "min_length"), [(4, 6), (2, 2), (3, 10)])
def test_runs_equal_a_plain_search(min_exponent, min_length):
    texts = list(_texts(random.Random(min_exponent)))
    first = np.cumsum([0, *map(len, texts)])
    words = np.array([w for t in texts for w in t], np.uint64)
    start, length, period = find_runs(words, first, min_exponent, min_length)
    row = np.searchsorted(first, start, "right") - 1
    expected = [(i, *run) for i, t in enumerate(texts) for run in plain_runs(t, min_exponent, min_length)]
    found = list(zip(row.tolist(), (start - first[row]).tolist(), length.tolist(), period.tolist(), strict=True))
    assert found == sorted(expected, key=lambda r: (r[0], r[1], r[3]))


def test_collapsed_texts_of_odd_rows(spark):
    rows = [
        (1, None), (2, ""), (3, " \t\n"), (4, "no  run here"), (5, "a " * 5), (6, "a " * 6), (6, "a " * 6),
        (7, "see x y z x y z x y z x y z x end"), (8, "A a " * 3), (9, "w " * 50_000 + "end"), (10, "é é\n" * 8),
    ]
    docs = spark.createDataFrame(rows, "runs long, text string")
    found = sorted((r[0], [tuple(x) for x in r[1]], r[2]) for r in collapse_runs(docs, ["runs"]).collect())
    assert found == [
        (1, [], ""), (2, [], ""), (3, [], ""), (4, [], "no run here"), (5, [], "a a a a a"), (6, [(0, 6, 1)], "a"), (6, [(0, 6, 1)], "a"),
        (7, [(1, 13, 3)], "see x y z end"), (8, [], "A a A a A a"), (9, [(0, 50_000, 1)], "w end"), (10, [(0, 8, 1)], "é é"),
    ]
    assert collapse_runs(docs.limit(0), ["runs"]).isEmpty()
