"""Periodic runs of words: passages that repeat themselves back to back.

Squares (a passage directly followed by itself) are caught while words are
appended. Whenever a block of 2^k words is complete, a catcher is set up for
it: the block recurs at distance q in every square of period q whose first
half covers it, and a first half of 2^(k+1) - 1 words or more always covers
one. The words that follow advance the catcher's comparison; where it holds,
the agreement is followed to both sides, and squares that overlap merge into
their run. Catchers of one size are independent of each other, so one array
operation advances all of them, over all documents of a slice.

A text of n words costs n log n comparisons, whatever it repeats.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eligo.llm.words import chunks, mix, words_of

_RUN = pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())])


def _blocks(words: np.ndarray, room: np.ndarray) -> list[np.ndarray]:
    """Names of the blocks of 1, 2, 4, ... words that begin at each word. Equal
    names are equal blocks; one that its document ends too early for (``room``:
    words left in the document) has a name of its own."""
    own = mix(np.arange(len(words), dtype=np.uint64) + np.uint64(1 << 40))
    named, size = [words], 1
    while 2 * size <= (room.max() if len(room) else 0):
        last = named[-1]
        joined = mix(last[:-size] * np.uint64(0x9E3779B97F4A7C13) + last[size:])
        both = own.copy()
        both[: len(joined)] = joined
        size *= 2
        named.append(np.where(room >= size, both, own))
    return named


def _agreement(named: list[np.ndarray], a: np.ndarray, b: np.ndarray, limit: np.ndarray, back: bool = False) -> np.ndarray:
    """How many words from a and b on agree, or in front of them (``back``), up to ``limit``."""
    total = np.zeros(len(a), np.int64)
    for k in range(len(named) - 1, -1, -1):
        name, size = named[k], 1 << k
        inside = total + size <= limit
        shift = np.where(inside, -total - size if back else total, 0)
        same = inside & (name[np.where(inside, a + shift, 0)] == name[np.where(inside, b + shift, 0)])
        total += np.where(same, size, 0)
    return total


def find_runs(words: np.ndarray, first: np.ndarray, min_exponent: int = 4, min_length: int = 6) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(start, length, period) of all runs, by start and period.

    words: hashes of the words of some documents one after the other, document
    i being ``first[i]:first[i + 1]``. A run is a stretch with smallest period
    q and at least max(min_length, min_exponent * q) words that no neighbouring
    word extends. ``min_exponent`` is 2 or more.
    """
    sizes = np.diff(first)
    total = np.repeat(sizes, sizes)
    place = np.arange(len(words)) - np.repeat(first[:-1], sizes)
    named = _blocks(words, total - place)
    found = [np.zeros((3, 0), np.int64)]
    for k, name in enumerate(named):
        size = 1 << k
        nearest = 2 * size - 1  # a catcher of this size watches periods from here to twice as far
        block = np.flatnonzero((place % size == 0) & (total >= max(min_length, min_exponent * nearest)))
        if not len(block):
            break
        beyond = mix(np.arange(nearest + 2 * size, dtype=np.uint64) + np.uint64(1 << 50))
        watched = np.lib.stride_tricks.sliding_window_view(np.concatenate([name, beyond]), 2 * size)
        caught = watched[block + nearest] == name[block][:, None]
        caught &= (total - place)[block][:, None] >= np.arange(nearest, nearest + 2 * size) + size  # in the same document
        # Blocks in a row that recur at the same distance lie in one run; its first one reports it.
        new = caught.copy()
        new[1:] &= ~(caught[:-1] & (place[block[1:]] > 0)[:, None])
        at, period = np.nonzero(new)
        at, period = block[at], period + nearest
        start = at - _agreement(named, at, at + period, place[at], back=True)
        length = at + period + _agreement(named, at, at + period, (total - place)[at] - period) - start
        long = length >= np.maximum(min_length, min_exponent * period)
        found.append(np.stack([start[long], length[long], period[long]]))
    start, length, period = np.concatenate(found, 1)
    order = np.lexsort((period, length, start))
    start, length, period = start[order], length[order], period[order]
    # A multiple of a run's period gives the same stretch again; the smallest one stays.
    smallest = np.ones(len(start), bool)
    smallest[1:] = (start[1:] != start[:-1]) | (length[1:] != length[:-1])
    start, length, period = start[smallest], length[smallest], period[smallest]
    order = np.lexsort((period, start))
    return start[order], length[order], period[order]


def _collapse(min_exponent: int, min_length: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at, texts in chunks(batch.column("text")):
                words = words_of(texts)
                start, length, period = find_runs(words.hash, words.first, min_exponent, min_length)
                edge = np.zeros(len(words.hash) + 1, np.int64)
                np.add.at(edge, start + period, 1)
                np.add.at(edge, start + length, -1)
                stays = np.cumsum(edge)[:-1] == 0
                cut = np.searchsorted(start, words.first)
                kept = []
                for i, text in enumerate(texts.cast(pa.large_binary()).to_pylist()):
                    own = (text or b"").split()  # at the same six white-space bytes
                    if cut[i] < cut[i + 1]:
                        own = compress(own, stays[words.first[i] : words.first[i + 1]])
                    kept.append(b" ".join(own))
                row = np.repeat(np.arange(len(texts)), np.diff(cut))
                runs = pa.StructArray.from_arrays(
                    [pa.array(start - words.first[row]), pa.array(length), pa.array(period)], fields=list(_RUN)
                )
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column("row").slice(at, len(texts)),
                        pa.ListArray.from_arrays(cut.astype(np.int32), runs),
                        pa.array(kept, pa.binary()).cast(pa.string()),
                    ],
                    ["row", "runs", "collapsed"],
                )

    return run


def collapse_runs(docs: DataFrame, keep: list[str | Column], min_exponent: int = 4, min_length: int = 6) -> DataFrame:
    """``keep`` columns of each row with its periodic runs and its text without
    their repeats.

    docs: text. ``runs`` lists start (word number, from 0), length and period in
    words, by start and period; see ``find_runs``. ``collapsed`` holds the words
    that no run contains behind its first period, joined by one space. Words are
    split at ASCII white space and compared exactly. Null and empty texts have no
    runs and collapse to an empty text. Every row stands for itself, so repeated
    rows and ids change nothing.
    """
    packed = docs.select(F.struct(*keep).alias("row"), F.col("text"))
    kind = packed.schema["row"].dataType.simpleString()
    out = packed.mapInArrow(
        _collapse(min_exponent, min_length),
        f"row {kind}, runs array<struct<start: long, length: long, period: long>>, collapsed string",
    )
    return out.select("row.*", "runs", "collapsed")
