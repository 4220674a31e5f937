"""Documents packed into token sequences of fixed length.

Documents become token ids; those longer than a sequence are cut. Groups of
pieces are packed by best fit, then improved by local search: the emptiest
sequence gives pieces to others with room, by moving one, exchanging one for
one, or two for one, as long as the sum of squared fills grows, until it is
empty. Sequences that keep room meet those of other groups in the next round.
"""

from __future__ import annotations

import math
import os
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eligo.llm.stored import stored
from eligo.llm.words import Words, chunks, words_of

END_ID = 1
SIGNS = ".,;:!?#$%&*|"
_SIGNS_BEHIND = r"([A-Za-z])([.,;:!?#$%&*|]+)([\x20\x09-\x0D]|$)"
KNOWN_WORDS = 1 << 20  # a worker forgets its words' ids beyond that number
GROUP = 1 << 14  # pieces packed together
PATIENCE = 8  # sequences that can't give anything before a search ends


class _WordIds:
    """Token ids of distinct words. The tokenizer never joins characters across
    white space, so a text's ids are those of its words."""

    def __init__(self, tokenizer: str):
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(tokenizer)
        self.mark_id, mark = min(self.tokenizer.get_added_tokens_decoder().items())
        self.mark = mark.content
        vocabulary = self.tokenizer.get_vocab()
        self.closes = np.zeros(max(vocabulary.values()) + 1, bool)  # tokens at the end of a run of letters or signs
        self.closes[[i for token, i in vocabulary.items() if token.endswith("</w>")]] = True
        self.forget()

    def forget(self) -> None:
        self.number: dict[int, int] = {}
        self.ids, self.first = np.array([END_ID], "<u4"), np.array([0, 1])  # word 0 is the end of a document

    def _ids(self, text: str) -> np.ndarray:
        return np.array(self.tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids, "<u4")

    def _encode(self, texts: list[str]) -> list[np.ndarray]:
        """Ids of each word. Words go through the tokenizer many at a time: those
        of letters, or of letters and signs behind them, with a space between them,
        as their closing tokens tell them apart; others with a special token."""
        closing = np.array([1 if t.isalpha() else 2 if t.rstrip(SIGNS).isalpha() else 0 for t in texts])
        plain = np.flatnonzero(closing)
        ids = self._ids(" ".join([texts[k] for k in plain]))
        ends = np.flatnonzero(self.closes[ids]) + 1
        if len(ends) != closing.sum():  # a letter that turns into several characters in lower case
            plain, ends = plain[:0], ends[:0]
        found: list[np.ndarray] = [ids] * len(texts)
        cuts = [0, *ends[np.cumsum(closing[plain]) - 1].tolist()]
        for k, a, b in zip(plain.tolist(), cuts, cuts[1:]):
            found[k] = ids[a:b]
        rest = sorted(set(range(len(texts))) - set(plain.tolist()))
        marked = [k for k in rest if self.mark not in texts[k]]
        for k in set(rest) - set(marked):
            found[k] = self._ids(texts[k])
        if marked:
            ids = self._ids(self.mark.join([texts[k] for k in marked]))
            cuts = np.flatnonzero(ids == self.mark_id)
            for k, a, b in zip(marked, [0, *(cuts + 1)], [*cuts, len(ids)], strict=True):
                found[k] = ids[a:b]
        return found

    def numbers(self, words: Words) -> np.ndarray:
        """The number of each word; ``ids[first[n]:first[n + 1]]`` are the ids of word n."""
        if len(self.number) > KNOWN_WORDS:
            self.forget()
        hashes, at, of = np.unique(words.hash, return_index=True, return_inverse=True)
        keys = hashes.tolist()
        numbers = np.array([self.number.get(key, -1) for key in keys], np.int64)
        new = np.flatnonzero(numbers < 0)
        if len(new):
            data = words.data.tobytes()
            spans = zip(words.start[at[new]].tolist(), words.end[at[new]].tolist(), strict=True)
            texts = [data[a:b].decode() for a, b in spans]
            found = [ids for k in range(0, len(texts), 1000) for ids in self._encode(texts[k : k + 1000])]
            numbers[new] = np.arange(len(new)) + len(self.first) - 1
            self.number.update(zip(hashes[new].tolist(), numbers[new].tolist(), strict=True))
            self.ids = np.concatenate([self.ids, *found])
            self.first = np.concatenate([self.first, self.first[-1] + np.cumsum([len(ids) for ids in found])])
        return numbers[of]


# A worker's tasks share one tokenizer and the words it knows.
_word_ids = lru_cache(maxsize=1)(_WordIds)


def _pieces(tokenizer: str, length: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = _word_ids(tokenizer)
        for batch in batches:
            for at, texts in chunks(batch.column("text")):
                # Signs behind a word are tokens of their own; apart from it, the word is one that may be known.
                words = words_of(pc.replace_substring_regex(texts, _SIGNS_BEHIND, r"\1 \2\3"))
                numbers = np.insert(known.numbers(words), words.first[1:], 0)
                sizes = np.diff(known.first)[numbers]
                ends = np.cumsum(sizes)
                ids = known.ids[np.repeat(known.first[numbers] - ends + sizes, sizes) + np.arange(ends[-1])]
                document = np.append(0, ends[numbers == 0])
                count = -(-np.diff(document) // length)
                row = np.repeat(np.arange(len(texts)), count)
                piece = np.arange(len(row)) - np.repeat(np.cumsum(count) - count, count)
                start = piece * length
                first = document[row] + start
                edges = np.append(first, document[-1]) * 4
                stream = pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(row), [None, pa.py_buffer(edges.astype(np.int64)), pa.py_buffer(ids)])
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column("row").slice(at, len(texts)).take(pa.array(row)), pa.array(piece.astype(np.int32)),
                        pa.array(start), pa.array(np.diff(edges) // 4), stream.cast(pa.binary()),
                    ],
                    ["row", "piece", "start", "length", "ids"],
                )

    return run


def token_pieces(docs: DataFrame, keep: list[str | Column], tokenizer: str | None = None, length: int = 4096) -> DataFrame:
    """Token ids of each text, in pieces of at most ``length``.

    docs: text. tokenizer: path of a tokenizer file that splits at white space and has
    a special token, read once where the job starts (word_bpe_49k.json in the folder that
    TOKENIZER_DIR names, if not given). Returns ``keep`` columns with piece (from
    0), start (ids of the document before it), length and ids (little-endian
    unsigned 32-bit). Id 1 ends every document, so a null or empty text is one
    piece of one id. Only longer documents are cut, and only the last piece is
    shorter than ``length``.
    """
    with open(tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as file:
        text = docs.sparkSession.sparkContext.broadcast(file.read())
    packed = docs.select(F.struct(*keep).alias("row"), F.col("text"))
    kind = packed.schema["row"].dataType.simpleString()
    pieces = packed.mapInArrow(lambda batches: _pieces(text.value, length)(batches), f"row {kind}, piece int, start long, length long, ids binary")
    return pieces.select("row.*", "piece", "start", "length", "ids")


def best_fit(sizes: np.ndarray, capacity: int) -> np.ndarray:
    """The bin of each item: the largest first, each into the fullest bin that
    still has room for it."""
    bins = np.zeros(len(sizes), np.int64)
    with_room: list[list[int]] = [[] for _ in range(capacity + 1)]
    some = used = 0  # bit r of some: a bin has room r
    order = np.argsort(-sizes, kind="stable")
    for item, size in zip(order.tolist(), sizes[order].tolist(), strict=True):
        fits = some >> size
        if fits:
            room = size + (fits & -fits).bit_length() - 1
            into = with_room[room].pop()
            if not with_room[room]:
                some ^= 1 << room
        else:
            room, into, used = capacity, used, used + 1
        bins[item] = into
        with_room[room - size].append(into)
        some |= 1 << (room - size)
    return bins


def _exchange(sizes: np.ndarray, bins: np.ndarray, fill: np.ndarray, giver: int, capacity: int) -> tuple[np.ndarray, np.ndarray, int] | None:
    """The exchange that raises the sum of squared fills most: items that the
    giver gives, items that it gets back, and the other bin."""
    own = np.flatnonzero(bins == giver)
    own = own[np.argsort(sizes[own], kind="stable")]
    own = own[np.append([True, True], sizes[own[2:]] != sizes[own[:-2]])[: len(own)]]  # of one size, two are enough
    i, j = np.triu_indices(len(own), 1)
    pairs = np.stack([own[i], own[j]], 1)
    room = capacity - fill
    takers = np.flatnonzero((room > 0) & (fill > 0) & (np.arange(len(fill)) != giver))
    items = np.flatnonzero(np.isin(bins, takers))
    items = items[np.argsort(bins[items], kind="stable")]
    best, answer = 0, None

    def consider(given: np.ndarray, back: np.ndarray, into: np.ndarray) -> None:
        """One row of items for each way to give or to give back (into which bin)."""
        nonlocal best, answer
        if not len(given) or not len(into):
            return
        amount, returned = sizes[given].sum(1), sizes[back].sum(1)
        order = np.argsort(amount, kind="stable")
        at = np.searchsorted(amount[order], returned + room[into], "right") - 1
        moved = np.where(at >= 0, amount[order][at] - returned, 0)
        gain = moved * (fill[into] - fill[giver] + moved)
        k = int(np.where(moved > 0, gain, 0).argmax())
        if moved[k] > 0 and gain[k] > best:
            best, answer = gain[k], (given[order[at[k]]], back[k], int(into[k]))

    consider(own[:, None], np.zeros((len(takers), 0), np.int64), takers)
    consider(own[:, None], items[:, None], bins[items])
    consider(pairs, items[:, None], bins[items])
    apart = 1
    while answer is None and apart < len(items):
        together = bins[items[apart:]] == bins[items[:-apart]]
        if not together.any():
            break
        two = np.stack([items[apart:], items[:-apart]], 1)[together]
        consider(own[:, None], two, bins[two[:, 0]])
        apart += 1
    return answer


def improve(bins: np.ndarray, sizes: np.ndarray, capacity: int) -> np.ndarray:
    """Empty bins by exchanges until no fewer can hold the total size, or
    ``PATIENCE`` bins have nothing to give. The emptiest bin gives, and each
    exchange raises the sum of squared fills, so the search ends. It may end a
    little above the fewest bins possible."""
    bins, fill = bins.copy(), np.bincount(bins, sizes).astype(np.int64)
    least, stuck = -(-int(sizes.sum()) // capacity), np.zeros(len(fill), bool)
    while (fill > 0).sum() > least and stuck.sum() < PATIENCE and ((fill > 0) & ~stuck).any():
        giver = int(np.where((fill > 0) & ~stuck, fill, capacity + 1).argmin())
        found = _exchange(sizes, bins, fill, giver, capacity)
        if found is None:
            stuck[giver] = True
            continue
        given, back, taker = found
        bins[given], bins[back] = taker, giver
        moved = sizes[given].sum() - sizes[back].sum()
        fill[giver] -= moved
        fill[taker] += moved
        if not fill[giver]:
            stuck[:] = False
    return bins


def _search(capacity: int, turn: int):
    def run(table: pa.Table) -> pa.Table:
        table = table.combine_chunks()
        sizes = table.column("length").to_numpy()
        bins = np.unique(table.column("sequence_id").to_numpy(), return_inverse=True)[1] if turn else best_fit(sizes, capacity)
        bins = improve(bins, sizes, capacity)
        order = np.argsort(bins, kind="stable")
        ends = np.cumsum(sizes[order])
        opens = np.append(True, bins[order][1:] != bins[order][:-1])
        offset = np.zeros(len(sizes), np.int64)
        offset[order] = ends - sizes[order] - np.repeat((ends - sizes[order])[opens], np.diff(np.append(np.flatnonzero(opens), len(sizes))))
        number = (turn << 56) + (table.column("group")[0].as_py() << 20) + bins
        room = capacity - np.bincount(bins, sizes).astype(np.int64)[bins]
        return pa.table({"row": table.column("row"), "length": table.column("length"), "sequence_id": number, "offset": offset, "room": room})

    return run


def pack(pieces: DataFrame, capacity: int = 4096) -> DataFrame:
    """Pieces with the sequence they go into and their place there.

    pieces: length (1 to ``capacity``) and any other columns, which stay; carry
    no token ids, and join them back by the piece's key. Adds sequence_id and
    offset; a sequence has no gaps. Groups of ``GROUP`` pieces are packed on their
    own. Sequences with over a hundredth of their length free go on to the next
    round, where they meet those of other groups, until one group holds all of
    them or a round frees less than a hundredth. Equal rows are packed one by one.
    """
    if {"sequence_id", "offset"} & {c.lower() for c in pieces.columns}:
        pieces = pieces.drop(*[c for c in pieces.columns if c.lower() in ("sequence_id", "offset")])
    rows = pieces.select(F.struct(*[F.col(f"`{c}`") for c in pieces.columns]).alias("row"), F.col("length").cast("long").alias("length"))
    kind = rows.schema["row"].dataType.simpleString()
    # Rows are dealt by their place in a stored table, which stays when a task runs again.
    left = stored(rows.withColumn("sequence_id", F.lit(0).cast("long")), "pieces")
    done, turn, before = None, 0, None
    while True:
        size = left.agg(F.count("*").alias("pieces"), F.count_distinct("sequence_id").alias("sequences")).first()
        groups = max(1, math.ceil(size.pieces / GROUP))
        last = groups == 1 or (turn > 1 and size.sequences > 0.99 * before)
        by = F.xxhash64("sequence_id", F.lit(turn)) if turn else F.monotonically_increasing_id()
        dealt = left.select("row", "length", "sequence_id", F.pmod(by, F.lit(groups)).alias("group"))
        packed = dealt.groupBy("group").applyInArrow(_search(capacity, turn), f"row {kind}, length long, sequence_id long, offset long, room long")
        packed = stored(packed, "packed")
        full = packed if last else packed.where(F.col("room") * 100 <= capacity)
        done = full if done is None else done.union(full)
        if last:
            return done.select("row.*", "sequence_id", "offset")
        left, turn, before = packed.where(F.col("room") * 100 > capacity).select("row", "length", "sequence_id"), turn + 1, size.sequences
