"""Toxic passages by maximum-scoring segments.

Every word has a log-odds score of toxic against other text, smoothed by
Dirichlet priors: a word's prior is what its own beginning says, so unseen
forms of a known stem still count. Words without evidence cost a little. A
linear-time scan finds all maximal segments with a positive sum, and the
extreme-value distribution of such sums in clean text tells which of them are
significant for a document of its length.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eligo.llm.words import Words, chunks, prefix_hash, words_of

STEMS = (4, 5, 6, 8)  # bytes of a word's beginning, shortest first
PRIOR = 3.0  # documents that a prior weighs
COST = 1.0  # of a word without evidence
TABLE_BITS = 20


class Model(NamedTuple):
    keys: np.ndarray  # hash table: unit hash and its score by the hash's low bits
    scores: np.ndarray
    rate: float  # of the extreme-value distribution: P(best sum > x) = 1 - exp(-level * words * exp(-rate * x))
    level: float
    slope: float  # evidence to log-odds of "toxic"
    offset: float


def _units(words: Words) -> list[np.ndarray]:
    """Hashes of each word's stems and of the word itself; 0 where it has no such stem."""
    return [*(prefix_hash(words, n) for n in STEMS), words.hash]


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Toxic and other documents that hold each unit, with the unit's parent."""
    for batch in batches:
        toxic = np.asarray(batch.column("toxic")).astype(np.int64)
        for at, texts in chunks(batch.column("text")):
            words = words_of(texts, fold_case=True, letters=True)
            row, parent = words.row(), np.zeros(len(words.hash), np.uint64)
            for level, unit in enumerate(_units(words)):
                has = unit != 0
                once = np.unique(np.rec.fromarrays([unit[has], row[has], parent[has]]))
                if len(once):
                    unique, first, of = np.unique(once.f0, return_index=True, return_inverse=True)
                    bad = np.bincount(of, toxic[at + once.f1]).astype(np.int64)
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(unique.view(np.int64)), pa.array(once.f2[first].view(np.int64)), pa.array(np.full(len(unique), level, np.int32)),
                         pa.array(bad), pa.array(np.bincount(of) - bad)],
                        ["unit", "parent", "level", "toxic", "other"],
                    )
                parent = np.where(has, unit, parent)


def best_segments(places: list[int], scores: list[float], cost: float) -> list[tuple[int, int, float]]:
    """All maximal scoring segments (first, last, sum) of a sequence in which
    every place not listed scores -cost. Linear in the listed places."""
    kept: list[tuple[int, int, float, float]] = []  # first, last, running total before and after
    gained = 0.0
    for k, (place, score) in enumerate(zip(places, scores, strict=True)):
        before = gained - cost * (place - k)
        gained += score
        first, low, high = place, before, before + score
        while kept:
            j = len(kept) - 1
            while j >= 0 and kept[j][2] >= low:
                j -= 1
            if j < 0 or kept[j][3] >= high:
                break
            first, low = kept[j][0], kept[j][2]
            del kept[j:]
        kept.append((first, place, low, high))
    return [(a, b, high - low) for a, b, low, high in kept]


def _segments(keys: np.ndarray, scores: np.ndarray, texts: pa.Array) -> tuple[Words, list[list[tuple[int, int, float]]]]:
    words = words_of(texts, fold_case=True, letters=True)
    value = np.zeros(len(words.hash), np.float32)
    for unit in _units(words):  # the longest known unit decides
        slot = (unit & np.uint64(len(keys) - 1)).astype(np.int64)
        known = (keys[slot] == unit) & (unit != 0)
        value[known] = scores[slot[known]]
    hits = np.flatnonzero(value > COST)
    gains = (value[hits] - COST).tolist()
    cut = np.searchsorted(hits, words.first)
    local = (hits - np.repeat(words.first[:-1], np.diff(cut))).tolist()
    return words, [best_segments(local[a:b], gains[a:b], COST) if a < b else [] for a, b in zip(cut, cut[1:])]


def _evidence(found: list[tuple[int, int, float]], words: int, rate: float, level: float) -> float:
    """Sum of the significant segments' surprise (nats) in a text of this length."""
    floor = np.log(level * words + 1)
    return sum(max(0.0, rate * s - floor) for _, _, s in found)


def sample(docs: DataFrame, labels: DataFrame, max_documents: int = 24_000) -> DataFrame:
    """(text, toxic) of about ``max_documents`` documents to learn from, half of
    each label if there are enough.

    docs: doc_id, text. labels: doc_id, toxic. The ids are chosen by hash before
    they meet the texts, so no other text moves.
    """
    usable = labels.where("toxic in (0, 1)").select("doc_id", F.col("toxic").cast("int").alias("toxic"))
    rows = {r.toxic: r["count"] for r in usable.groupBy("toxic").count().collect()}
    share = F.coalesce(*[F.when(F.col("toxic") == label, max_documents / 2 / n) for label, n in rows.items()], F.lit(0.0))
    chosen = usable.where(F.pmod(F.xxhash64("doc_id", F.lit(11)), F.lit(1 << 30)) < share * (1 << 30))
    return docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("text", "toxic")


def fit(labelled: DataFrame, max_documents: int = 24_000) -> Model | None:
    """Learn from (text, toxic 0/1).

    At most ``max_documents`` different texts, chosen by hash, are used, half
    of each label if there are enough. Two thirds give the word scores, the
    rest the calibration. None if a label is missing altogether.
    """
    usable = labelled.where("toxic in (0, 1) and text is not null").select("text", F.col("toxic").cast("int").alias("toxic"))
    usable = usable.withColumn("order", F.xxhash64("text")).dropDuplicates(["order"])
    halves = [usable.where(F.col("toxic") == label).orderBy("order").limit(max_documents // 2) for label in (0, 1)]
    sample = halves[0].union(halves[1]).withColumn("part", F.pmod(F.xxhash64("order"), F.lit(3))).persist()
    try:
        size = {r.toxic: r["count"] for r in sample.where("part > 0").groupBy("toxic").count().collect()}
        if len(size) < 2:
            return None
        counted = sample.where("part > 0").select("text", "toxic").mapInArrow(_count, "unit long, parent long, level int, toxic long, other long")
        counted = counted.groupBy("unit", "level").agg(F.min("parent").alias("parent"), F.sum("toxic").alias("toxic"), F.sum("other").alias("other"))
        units = counted.where("toxic > 1").orderBy(F.desc(F.col("toxic") / (F.col("other") + 1)), "unit").limit(1 << (TABLE_BITS - 3)).collect()
        keys, scores = _word_scores(units, size)
        measured = sample.where("part = 0").select("text", "toxic").mapInArrow(_measure(keys, scores), "toxic int, words long, sums array<double>").collect()
    finally:
        sample.unpersist()
    return _calibrated(keys, scores, measured)


def _word_scores(units: list, size: dict[int, int]) -> tuple[np.ndarray, np.ndarray]:
    # Shares are of documents with either label equally common.
    base, balance = 0.5, size[1] / size[0]
    share: dict[int, float] = {}
    for r in sorted(units, key=lambda r: r.level):
        prior = share.get(r.parent, base)
        share[r.unit] = (r.toxic + PRIOR * prior) / (r.toxic + balance * r.other + PRIOR)
    keys, scores = np.zeros(1 << TABLE_BITS, np.uint64), np.zeros(1 << TABLE_BITS, np.float32)
    for unit, p in sorted(share.items(), key=lambda x: abs(x[1] - base)):  # the strongest stays where two meet
        unit %= 1 << 64
        keys[unit % len(keys)], scores[unit % len(keys)] = unit, np.log(p / (1 - p))
    return keys, scores


def _measure(keys: np.ndarray, scores: np.ndarray):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at, texts in chunks(batch.column("text")):
                words, found = _segments(keys, scores, texts)
                yield pa.RecordBatch.from_arrays(
                    [batch.column("toxic").slice(at, len(texts)), pa.array(np.diff(words.first)),
                     pa.array([[s for _, _, s in f] for f in found], pa.list_(pa.float64()))],
                    ["toxic", "words", "sums"],
                )

    return run


def _calibrated(keys: np.ndarray, scores: np.ndarray, measured: list) -> Model:
    """Fit the extreme-value distribution on clean texts, then a logistic curve on the evidence."""
    clean = [(max(r.sums, default=0.0), r.words) for r in measured if not r.toxic and r.words]
    # A few texts labelled clean are toxic all the same; they would flatten the tail.
    clean = sorted(clean)[: max(1, int(len(clean) * 0.99))]
    top, size = np.array(clean or [(0.0, 1)]).T
    low, high = 0.01, 20.0
    for _ in range(60):  # maximum likelihood: the left side falls as the rate grows
        rate = (low + high) / 2
        weight = size * np.exp(-rate * top)
        if 1 / rate - top.mean() + (top * weight).sum() / weight.sum() > 0:
            low = rate
        else:
            high = rate
    level = len(top) / (size * np.exp(-rate * top)).sum()
    x = np.array([_evidence([(0, 0, s) for s in r.sums], r.words, rate, level) for r in measured] or [0.0])
    y = np.array([r.toxic for r in measured] or [0])
    x, slope, offset = np.log1p(x), 1.0, -1.0
    for _ in range(50):  # Newton steps with a weak pull to the start
        p = 1 / (1 + np.exp(-(slope * x + offset)))
        w = p * (1 - p) + 1e-9
        grad = np.array([((y - p) * x).sum() - 0.1 * (slope - 1), (y - p).sum() - 0.1 * (offset + 1)])
        step = np.linalg.solve(np.array([[(w * x * x).sum() + 0.1, (w * x).sum()], [(w * x).sum(), w.sum() + 0.1]]), grad)
        slope, offset = slope + np.clip(step[0], -1, 1), offset + np.clip(step[1], -1, 1)
    return Model(keys, scores, float(rate), float(level), float(slope), float(offset))


def _score(model: Model | None):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at, texts in chunks(batch.column("text")):
                out, passages = np.zeros(len(texts)), [[] for _ in range(len(texts))]
                if model:
                    words, found = _segments(model.keys, model.scores, texts)
                    sizes = np.diff(words.first)
                    x = np.array([_evidence(f, n, model.rate, model.level) if f else 0.0 for f, n in zip(found, sizes, strict=True)])
                    out = 1 / (1 + np.exp(-(model.slope * np.log1p(x) + model.offset)))
                    for k in np.flatnonzero(x):
                        floor = np.log(model.level * sizes[k] + 1)
                        passages[k] = [{"first": a, "last": b, "sum": s} for a, b, s in found[k] if model.rate * s > floor]
                kind = pa.list_(pa.struct([("first", pa.int64()), ("last", pa.int64()), ("sum", pa.float64())]))
                yield pa.RecordBatch.from_arrays(
                    [batch.column("row").slice(at, len(texts)), pa.array(out), pa.array(passages, kind)], ["row", "score", "passages"]
                )

    return run


def score(docs: DataFrame, model: Model | None, keep: list[str | Column]) -> DataFrame:
    """``keep`` columns of each row with score (0 to 1, from 0.5 on toxic) and
    passages: first and last word (0-based, words of letters) and sum of every
    significant toxic segment. Null and empty texts have no passage and the
    score of a text without evidence; without a model every score is 0."""
    packed = docs.select(F.struct(*keep).alias("row"), F.col("text"))
    model = docs.sparkSession.sparkContext.broadcast(model)
    kind = packed.schema["row"].dataType.simpleString()
    out = packed.mapInArrow(
        lambda batches: _score(model.value)(batches),
        f"row {kind}, score double, passages array<struct<first: long, last: long, sum: double>>",
    )
    return out.select("row.*", "score", "passages")
