"""FM-index over word sequences: a wavelet matrix over the Burrows-Wheeler transform."""

from __future__ import annotations

import numpy as np


class WaveletMatrix:
    """Rank queries over small integers, one packed bit vector for each bit."""

    def __init__(self, values: np.ndarray):
        self.bits = max(1, int(values.max(initial=0)).bit_length())
        self.words, self.before, self.zeros = [], [], []
        for b in reversed(range(self.bits)):
            ones = (values >> b) & 1 == 1
            padded = np.zeros(-(-(len(ones) + 1) // 64) * 64, bool)
            padded[: len(ones)] = ones
            words = np.packbits(padded, bitorder="little").view(np.uint64)
            counts = np.bitwise_count(words).astype(np.int32)
            self.words.append(words)
            self.before.append((np.cumsum(counts) - counts).astype(np.int32))
            self.zeros.append(len(ones) - int(ones.sum()))
            values = np.concatenate([values[~ones], values[ones]])

    def rank(self, symbol: np.ndarray, at: np.ndarray) -> np.ndarray:
        """How often each symbol occurs before each place."""
        low, at = np.zeros_like(at), at.copy()
        for k, b in enumerate(reversed(range(self.bits))):
            one = (symbol >> b) & 1 == 1
            for place in (low, at):
                inside = np.uint64(1) << (place & 63).astype(np.uint64)
                ones = self.before[k][place >> 6] + np.bitwise_count(self.words[k][place >> 6] & (inside - np.uint64(1)))
                place[:] = np.where(one, self.zeros[k] + ones, place - ones)
        return at - low


def _ranks(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    order = np.argsort(keys, kind="stable")
    new = np.ones(len(keys), bool)
    new[1:] = keys[order[1:]] != keys[order[:-1]]
    ranks = np.empty(len(keys), np.int64)
    ranks[order] = np.cumsum(new)
    return ranks, order


class FMIndex:
    """Index of several sequences of symbols from 1 on, searched up to ``depth`` (2 or more) symbols deep.

    owner: a number for each sequence; searches report the smallest owner of
    all places where a pattern occurs.
    """

    def __init__(self, sequences: np.ndarray, first: np.ndarray, owner: np.ndarray, depth: int):
        sizes = np.diff(first)
        text = np.zeros(len(sequences) + len(sizes), np.int64)  # a 0 ends each sequence
        inside = np.ones(len(text), bool)
        inside[first[1:] + np.arange(len(sizes))] = False
        text[inside] = sequences
        self.depth = depth
        ranks, order = _ranks(text)
        half, reach = None, 1
        while reach < depth:  # suffixes sorted by at least depth symbols are enough for such searches
            if reach < depth <= 2 * reach:
                half = (ranks, reach)
            later = np.zeros(len(text), np.int64)
            later[:-reach] = ranks[reach:]
            ranks, order = _ranks(ranks * (len(text) + 1) + later)
            reach *= 2
        self.tree = WaveletMatrix(text[order - 1])
        self.starts = np.searchsorted(np.sort(text), np.arange(text.max(initial=0) + 2))
        # Neighbouring suffixes that share depth - 1 symbols form one interval, as do those that share depth.
        self.short = self._intervals(half, order, depth - 1)
        deep = self._intervals(half, order, depth)[0]
        heads = np.flatnonzero(deep == np.arange(len(deep)))
        owners = np.repeat(owner, sizes + 1)[order]
        self.least = np.repeat(np.minimum.reduceat(owners, heads), np.diff(heads, append=len(deep)))

    @staticmethod
    def _intervals(known: tuple[np.ndarray, int], order: np.ndarray, depth: int) -> tuple[np.ndarray, np.ndarray]:
        ranks, reach = known
        padded = np.concatenate([ranks, np.zeros(depth + 1, np.int64)])
        new = np.ones(len(order), bool)
        tail = padded[order + depth - reach]  # two overlapping blocks cover the first depth symbols
        new[1:] = (ranks[order[1:]] != ranks[order[:-1]]) | (tail[1:] != tail[:-1])
        heads = np.flatnonzero(new)
        sizes = np.diff(heads, append=len(order))
        return np.repeat(heads, sizes), np.repeat(heads + sizes, sizes)

    def owners(self, sequences: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Matching statistics of streamed sequences, cut off at ``depth``.

        All sequences are read backwards side by side, one symbol a step. For
        every place where ``depth`` symbols match: sequence, place in it, and
        the smallest owner of the match.
        """
        sizes = np.diff(first)
        live = np.argsort(-sizes, kind="stable")
        low, high = np.zeros(len(sizes), np.int64), np.full(len(sizes), len(self.least), np.int64)
        matched = np.zeros(len(sizes), np.int64)
        out = []
        for step in range(int(sizes.max(initial=0))):
            live = live[: np.searchsorted(-sizes[live], -step, "left")]
            symbol = sequences[first[live] + sizes[live] - 1 - step]
            full = live[matched[live] == self.depth]
            low[full], high[full] = self.short[0][low[full]], self.short[1][low[full]]
            matched[full] -= 1
            known = (symbol > 0) & (symbol < len(self.starts) - 1)
            base = self.starts[np.where(known, symbol, 0)]
            low_to, high_to = base + self.tree.rank(symbol, low[live]), base + self.tree.rank(symbol, high[live])
            found = known & (low_to < high_to)
            # A place that continues no match starts anew with its own symbol; shorter matches are of no interest.
            alone = known & ~found
            low[live] = np.where(found, low_to, np.where(alone, base, 0))
            high[live] = np.where(found, high_to, np.where(alone, self.starts[np.where(known, symbol, 0) + 1], len(self.least)))
            matched[live] = np.where(found, matched[live] + 1, alone)
            hit = live[matched[live] == self.depth]
            out.append((hit, sizes[hit] - 1 - step, self.least[low[hit]]))
        return tuple(np.concatenate(x) for x in zip(*out)) if out else (np.zeros(0, np.int64),) * 3
