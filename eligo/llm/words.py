"""Words of whole text columns as numpy arrays.

Texts stay in Arrow's UTF-8 buffer: words are byte spans, each with a 64-bit
hash, found for all rows of a batch at once. A word is a longest run of bytes
other than space, tab, line feed, vertical tab, form feed and carriage return,
so multi-byte characters are never cut.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

CHUNK_BYTES = 2 << 20
_SPACES = np.frombuffer(b"\x20\t\n\x0b\x0c\r", np.uint8)
_BASE = np.uint64(0x9E3779B97F4A7C13)


def _byte_values(fold_case: bool, letters: bool) -> np.ndarray:
    values = np.random.default_rng(20240229).integers(1, 2**63, 256, np.uint64) * np.uint64(2) + np.uint64(1)
    if fold_case:
        values[ord("A") : ord("Z") + 1] = values[ord("a") : ord("z") + 1]
    values[_SPACES] = 0
    if letters:
        values[[b for b in range(128) if not chr(b).isalpha()]] = 0
    return values


_VALUES = {(fold, letters): _byte_values(fold, letters) for fold in (False, True) for letters in (False, True)}
_powers = np.ones(1, np.uint64)


def _power_table(n: int) -> np.ndarray:
    global _powers
    if len(_powers) < n:
        steps = np.full(max(n, 4096), _BASE)
        steps[0] = 1
        _powers = np.cumprod(steps, dtype=np.uint64)
    return _powers


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values (a bijection), so that sums and orders of them behave as random."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


class Words(NamedTuple):
    """Words of some rows: ``first[i]:first[i + 1]`` are the words of row i."""

    data: np.ndarray  # UTF-8 bytes of all rows
    first: np.ndarray
    start: np.ndarray
    end: np.ndarray
    hash: np.ndarray

    def row(self) -> np.ndarray:
        """The row of each word."""
        return np.repeat(np.arange(len(self.first) - 1), np.diff(self.first))


def chunks(column: pa.Array | pa.ChunkedArray, size: int = CHUNK_BYTES) -> Iterator[tuple[int, pa.Array]]:
    """Slices of a text column with about ``size`` bytes each (a longer text
    stands alone), with the index of their first row. Memory stays bounded by
    the slice, whatever the batch holds."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = column.cast(pa.large_string())
    if not len(column):
        return
    offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset : column.offset + len(column) + 1]
    at = 0
    while at < len(column):
        to = max(at + 1, int(np.searchsorted(offsets, offsets[at] + size, "right")) - 1)
        yield at, column.slice(at, to - at)
        at = to


def words_of(column: pa.Array, fold_case: bool = False, letters: bool = False) -> Words:
    """Words of each row of a large_string column; null has none. With
    ``fold_case`` the hashes take A-Z as a-z. With ``letters`` only ASCII
    letters and non-ASCII characters make words; all else separates them."""
    offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset : column.offset + len(column) + 1]
    buffer = column.buffers()[2]
    data = np.frombuffer(buffer, np.uint8)[offsets[0] : offsets[-1]] if buffer else np.zeros(0, np.uint8)
    offsets = offsets - offsets[0]
    values = _VALUES[fold_case, letters][data]
    inside = np.zeros(len(data) + 2, bool)
    inside[1:-1] = values != 0
    starts, ends = inside[1:] & ~inside[:-1], inside[:-1] & ~inside[1:]
    cuts = offsets[1:-1]
    cuts = cuts[inside[cuts] & inside[cuts + 1]]  # a row ends and the next begins without a space
    starts[cuts] = ends[cuts] = True
    start, end = np.flatnonzero(starts), np.flatnonzero(ends)
    first = np.searchsorted(start, offsets)
    if not len(start):
        return Words(data, first, start, end, np.zeros(0, np.uint64))
    reach = np.diff(start, append=len(data))
    place = np.arange(start[0], len(data)) - np.repeat(start, reach)
    sums = np.add.reduceat(values[start[0] :] * _power_table(int(reach.max()))[place], start - start[0])
    return Words(data, first, start, end, mix(sums))


def prefix_hash(words: Words, n: int) -> np.ndarray:
    """Hash of the first n bytes of each word, A-Z taken as a-z; words of n bytes or fewer get 0."""
    values, powers = _VALUES[True, False], _power_table(n)
    longer = words.end - words.start > n
    at = words.start[longer]
    total = np.zeros(len(at), np.uint64)
    for i in range(n):
        total += values[words.data[at + i]] * powers[i]
    out = np.zeros(len(words.start), np.uint64)
    out[longer] = mix(total + np.uint64(n))
    return out


def runs(hashes: np.ndarray, n: int) -> np.ndarray:
    """Hash of each run of n consecutive values (len - n + 1 of them), by doubling."""
    if len(hashes) < n:
        return np.zeros(0, np.uint64)
    out, done, power, width = None, 0, mix(hashes + np.uint64(1)), 1
    while True:
        if n & width:
            if out is None:
                out, done = power, width
            else:
                size = len(hashes) - done - width + 1
                out, done = mix(out[:size] * _BASE + power[done : done + size]), done + width
        if done == n:
            return out
        power = mix(power[:-width] * _BASE + power[width:])
        width *= 2
