"""Log-probabilities of texts under a hashed maximum-entropy model.

The next token's class is predicted by a softmax over hashed features of the
tokens before it: the last one, the one before (a skip feature) and the pair.
Within its class a token has its add-one share of the corpus counts. Classes
come from a word's last two bytes, so every word has one, seen or not.

Counts cover the whole training corpus and never leave the cluster: texts meet
only the counts of their own words. Feature weights are trained on all
training texts by updates that tasks compute side by side and average.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, LongType, StructField, StructType

from eligo.llm.stored import stored
from eligo.llm.words import chunks, mix, words_of

CLASSES = 32  # class 0 is the end of a text
SLOTS = 1 << 12  # hashed features of each kind
KINDS = 3
STEP = 2048  # tokens in one update
RATE = 0.5
ROUNDS = 3
PART_BYTES = 6 << 20  # of text scored together
MERGE = 1 << 20
END = np.uint64(0x5EED0FE4D)  # the end token's hash
_ENDING = np.random.default_rng(5).permutation(1 << 16) % (CLASSES - 1) + 1


class Tokens(NamedTuple):
    first: np.ndarray  # tokens of row i: first[i]:first[i + 1]
    hash: np.ndarray
    kind: np.ndarray  # class
    features: np.ndarray  # KINDS slots for each token


def tokens_of(texts: pa.Array) -> Tokens:
    """Words and one end token of each text; null has the end token alone."""
    words = words_of(texts, fold_case=True)
    rows = np.arange(len(texts) + 1)
    first = words.first + rows
    place = np.arange(len(words.hash)) + words.row()
    hashes, kind = np.full(first[-1], END), np.zeros(first[-1], np.int32)
    hashes[place] = words.hash
    if len(place):
        last = words.data[words.end - 1].astype(np.int64)
        prior = words.data[np.maximum(words.end - 2, words.start)].astype(np.int64)
        last, prior = (np.where((b >= 65) & (b <= 90), b + 32, b) for b in (last, prior))
        kind[place] = _ENDING[last * 256 + prior]
    back = np.zeros((2, len(hashes)), np.uint64)  # the tokens one and two before, 0 outside the text
    back[0, 1:], back[1, 2:] = hashes[:-1], hashes[:-2]
    back[0, first[:-1]] = 0
    back[1, first[:-1]] = 0
    second = first[:-1] + 1
    back[1, second[second < first[1:]]] = 0
    mask = np.uint64(SLOTS - 1)
    features = np.stack([back[0] & mask, (back[1] & mask) + np.uint64(SLOTS), (mix(back[0] * np.uint64(3) + back[1]) & mask) + np.uint64(2 * SLOTS)], 1)
    return Tokens(first, hashes, kind, features.astype(np.int32))


def class_probabilities(weights: np.ndarray, features: np.ndarray) -> np.ndarray:
    logits = weights[features[:, 0]] + weights[features[:, 1]] + weights[features[:, 2]] + weights[-1]
    logits -= logits.max(1, keepdims=True)
    np.exp(logits, out=logits)
    return logits / logits.sum(1, keepdims=True)


def update(weights: np.ndarray, scale: np.ndarray, tokens: Tokens) -> None:
    """Adaptive gradient steps over the tokens, in place."""
    for at in range(0, len(tokens.hash), STEP):
        features, kind = tokens.features[at : at + STEP], tokens.kind[at : at + STEP]
        error = class_probabilities(weights, features)
        error[np.arange(len(kind)), kind] -= 1
        for column in features.T:
            order = np.argsort(column, kind="stable")
            slots, start = np.unique(column[order], return_index=True)
            gradient = np.add.reduceat(error[order], start, axis=0)
            scale[slots] += gradient**2
            weights[slots] -= RATE * gradient / np.sqrt(scale[slots])
        total = error.sum(0)
        scale[-1] += total**2
        weights[-1] -= RATE * total / np.sqrt(scale[-1])


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Tokens with class and count, merged over as much of the task as fits in memory."""
    parts: list[tuple[np.ndarray, ...]] = []

    def merged() -> tuple[np.ndarray, ...]:
        hashes, kinds, counts = (np.concatenate(x) for x in zip(*parts))
        unique, first, of = np.unique(hashes, return_index=True, return_inverse=True)
        return unique, kinds[first], np.bincount(of, counts).astype(np.int64)

    def batch() -> pa.RecordBatch:
        unique, kinds, counts = merged()
        return pa.RecordBatch.from_arrays([pa.array(unique.view(np.int64)), pa.array(kinds), pa.array(counts)], ["token", "kind", "count"])

    for rows in batches:
        for _, texts in chunks(rows.column("text")):
            tokens = tokens_of(texts)
            parts.append((tokens.hash, tokens.kind, np.ones(len(tokens.hash), np.int64)))
            parts[:] = [merged()]
            if len(parts[0][0]) > MERGE:
                yield batch()
                parts.clear()
    if parts:
        yield batch()


def _learn(weights: np.ndarray):
    """One task's weights after its texts, in blocks of rows."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own, scale, seen = weights.copy(), np.ones_like(weights), 0
        for batch in batches:
            for _, texts in chunks(batch.column("text")):
                tokens = tokens_of(texts)
                update(own, scale, tokens)
                seen += len(tokens.hash)
        if seen:
            yield pa.RecordBatch.from_arrays(
                [pa.array([int(np.random.default_rng(seen).integers(0, 64))]), pa.array([float(seen)]), pa.array([(own * np.float32(seen)).tobytes()], pa.binary())],
                ["salt", "seen", "weights"],
            )

    return run


def _add(table: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Sum of weight tables, one at a time."""
    total, seen = None, 0.0
    for batch in table:
        for k in range(batch.num_rows):
            own = np.frombuffer(batch.column("weights")[k].as_py(), np.float32)
            total, seen = own.astype(np.float64) if total is None else total + own, seen + batch.column("seen")[k].as_py()
    if total is not None:
        yield pa.RecordBatch.from_arrays([pa.array([0]), pa.array([seen]), pa.array([total.astype(np.float32).tobytes()], pa.binary())], ["salt", "seen", "weights"])


def train(texts: DataFrame) -> np.ndarray:
    """Class weights from all texts. In each round every task starts from the
    shared weights, learns from its share of the texts, and the results are
    averaged by the tokens behind them, first in 64 groups."""
    weights = np.zeros((KINDS * SLOTS + 1, CLASSES), np.float32)
    kind = "salt long, seen double, weights binary"
    for turn in range(ROUNDS):
        shared = texts.sparkSession.sparkContext.broadcast(weights)
        part = texts.where(F.pmod(F.xxhash64("text"), F.lit(ROUNDS)) == turn).select("text")
        learned = part.mapInArrow(lambda it, shared=shared: _learn(shared.value)(it), kind)
        sums = learned.repartition(64, "salt").mapInArrow(_add, kind).collect()  # 64 tables of 1.5 MB at most
        if seen := sum(r.seen for r in sums):
            weights = (sum(np.frombuffer(r.weights, np.float32).astype(float) for r in sums) / seen).astype(np.float32).reshape(weights.shape)
    return weights


def _words_wanted(part: pa.Table) -> pa.Table:
    found = [np.unique(tokens_of(texts).hash) for _, texts in chunks(part.column("text"))]
    unique = np.unique(np.concatenate(found))
    return pa.table({"part": pa.array(np.full(len(unique), part.column("part")[0].as_py(), np.int32)), "token": pa.array(unique.view(np.int64))})


def _score(weights: np.ndarray, totals: np.ndarray):
    """totals: tokens and distinct tokens of each class in training."""
    size, distinct = totals.sum(0)

    def run(docs: pa.Table, counts: pa.Table) -> pa.Table:
        known = counts.column("token").to_numpy().view(np.uint64)
        order = np.argsort(known)
        known, count = known[order], counts.column("count").to_numpy()[order]
        out = []
        rows = docs.column("row").combine_chunks()
        for at, texts in chunks(docs.column("text")):
            tokens = tokens_of(texts)
            place = np.minimum(np.searchsorted(known, tokens.hash), max(len(known) - 1, 0))
            seen = np.where(known[place] == tokens.hash, count[place], 0) if len(known) else np.zeros(len(tokens.hash))
            chance = np.concatenate([
                class_probabilities(weights, tokens.features[k : k + STEP])[np.arange(len(tokens.kind[k : k + STEP])), tokens.kind[k : k + STEP]]
                for k in range(0, len(tokens.kind), STEP)
            ])
            inside = (seen + 1) / (totals[tokens.kind, 0] + totals[tokens.kind, 1] + 1)
            begin = tokens.first[:-1]
            out.append(pa.table({
                "row": rows.slice(at, len(texts)),
                "n_tokens": pa.array(np.diff(tokens.first)),
                "n_known": pa.array(np.add.reduceat((seen > 0).astype(np.int64), begin)),
                "train_tokens": pa.array(np.full(len(texts), int(size))),
                "base_score": pa.array(np.add.reduceat(np.log10((seen + 1) / (size + distinct + 1)), begin)),
                "score": pa.array(np.add.reduceat(np.log10(np.maximum(chance.astype(float), 1e-12)) + np.log10(inside), begin)),
            }))
        return pa.concat_tables(out)

    return run


def score(docs: DataFrame, training: Column, keep: list[str | Column]) -> DataFrame:
    """``keep`` columns of each row with n_tokens, n_known (tokens seen in
    training), train_tokens, base_score (add-one unigram) and score (this
    model), both as log10 probability of the whole text.

    ``training`` marks the rows to learn from. Words are parted by ASCII
    whitespace, with A-Z as a-z. Null and empty texts are an end token alone.
    """
    taught = docs.where(training).select("text")
    counts = taught.mapInArrow(_count, "token long, kind int, count long").groupBy("token").agg(F.first("kind").alias("kind"), F.sum("count").alias("count"))
    counts = stored(counts, "token-counts")
    totals = np.zeros((CLASSES, 2))
    for r in counts.groupBy("kind").agg(F.sum("count").alias("tokens"), F.count("*").alias("distinct")).collect():
        totals[r.kind] = r.tokens, r.distinct
    weights = docs.sparkSession.sparkContext.broadcast(train(taught))

    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    # Copies of one text would share a part, so the place in it also depends on the kept columns.
    packed = docs.select(F.struct(*keep).alias("row"), "text").withColumn("part", F.pmod(F.xxhash64("text", "row"), F.lit(max(1, size // PART_BYTES))).cast("int"))
    # The same columns as in the cogroup below, so that texts are shuffled once for both.
    wanted = packed.groupBy("part").applyInArrow(_words_wanted, "part int, token long")
    met = wanted.join(counts.select("token", "count"), "token")
    numbers = {"n_tokens": LongType(), "n_known": LongType(), "train_tokens": LongType(), "base_score": DoubleType(), "score": DoubleType()}
    schema = StructType([packed.schema["row"], *(StructField(name, kind) for name, kind in numbers.items())])
    # An unseen vocabulary would leave a part without counts; the cogroup still scores it.
    out = packed.groupBy("part").cogroup(met.groupBy("part")).applyInArrow(
        lambda left, right: _score(weights.value, totals)(left, right),
        schema,
    )
    return out.select("row.*", *numbers)
