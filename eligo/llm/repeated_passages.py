"""Passages that documents share, found with compressed indexes of parts of the corpus.

A window of consecutive words is filed under the smallest hash of the short
word runs in it. Equal windows have equal keys, so they meet in one shard, and
neighbouring windows mostly share their key, so they travel as one segment.
Each shard builds an FM-index of its distinct segments and streams them
through it by backward search, which tells for every window the first document
that has it. Segments whose key only one document has are never sent.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eligo.llm.fm_index import FMIndex
from eligo.llm.stored import stored
from eligo.llm.words import chunks, runs, words_of

RUN = 12  # words in the runs that give a window its key
LONGEST = 64  # windows in a segment
SHARD_WORDS = 400_000
# Keys with more distinct segments than this are split by window.
HOT_SEGMENTS = 2_000


def _sliding_min(values: np.ndarray, n: int) -> np.ndarray:
    out, width = values, 1
    while width * 2 <= n:
        out, width = np.minimum(out[:-width], out[width:]), width * 2
    rest = n - width
    return np.minimum(out[: len(out) - rest], out[rest:]) if rest else out


def _keys(window: int):
    """Segments of each document: key, first window, number of windows."""
    run_words = min(RUN, window)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at, texts in chunks(batch.column("text")):
                words = words_of(texts)
                least = _sliding_min(runs(words.hash, run_words), window - run_words + 1) if len(words.hash) >= window else np.zeros(0, np.uint64)
                row = words.row()
                inside = row[: len(least)] == row[window - 1 :][: len(least)]
                place = np.flatnonzero(inside)
                local = place - words.first[row[place]]
                new = np.ones(len(place), bool)
                new[1:] = (least[place][1:] != least[place][:-1]) | (np.diff(place) != 1) | (np.diff(row[place]) != 0) | (local[1:] % LONGEST == 0)
                start = np.flatnonzero(new)
                docs = pa.array(row[place[start]] + at)
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id").take(docs), batch.column("hash").take(docs), pa.array(least[place[start]].view(np.int64)),
                     pa.array(local[start].astype(np.int32)), pa.array(np.diff(start, append=len(place)).astype(np.int32))],
                    ["doc_id", "hash", "key", "first", "windows"],
                )

    return run


def _cut(window: int):
    """The words of each listed segment, as text."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for k in range(batch.num_rows):
                words = batch.column("text")[k].as_py().encode().split()
                segments = batch.column("segments")[k].as_py()
                yield pa.RecordBatch.from_arrays(
                    [pa.array([batch.column("doc_id")[k].as_py()] * len(segments), batch.schema.field("doc_id").type),
                     pa.array([batch.column("hash")[k].as_py()] * len(segments), pa.int64()),
                     pa.array([s["key"] for s in segments], pa.int64()), pa.array([s["first"] for s in segments], pa.int32()),
                     pa.array([b" ".join(words[s["first"] : s["first"] + s["windows"] + window - 1]).decode() for s in segments], pa.string())],
                    ["doc_id", "hash", "key", "first", "words"],
                )

    return run


def _search(window: int):
    """First owner of every window of a shard's segments, as stretches of windows."""

    def run(shard: pa.Table) -> pa.Table:
        words = words_of(shard.column("words").combine_chunks().cast(pa.large_string()))
        symbols = np.unique(words.hash, return_inverse=True)[1] + 1
        index = FMIndex(symbols, words.first, shard.column("owner").to_numpy(), window)
        segment, place, least = index.owners(symbols, words.first)
        order = np.lexsort((place, segment))
        segment, place, least = segment[order], place[order], least[order]
        new = np.ones(len(segment), bool)
        new[1:] = (np.diff(segment) != 0) | (np.diff(least) != 0) | (np.diff(place) != 1)
        start = np.flatnonzero(new)
        return pa.table({
            "segment": shard.column("segment").take(pa.array(segment[start])),
            "from": pa.array(place[start].astype(np.int32)),
            "windows": pa.array(np.diff(start, append=len(segment)).astype(np.int32)),
            "least": pa.array(least[start]),
        })

    return run


def repeated_words(docs: DataFrame, window: int = 50) -> DataFrame:
    """Words that lie in a window which a document with a smaller id has too.

    docs: doc_id (long), hash (tells texts with equal ids apart), text.
    Returns doc_id, hash, and spans: first word and number of words of every
    such stretch. Rows without an id or text take no part.
    """
    docs = docs.where("doc_id is not null and text is not null").select("doc_id", "hash", "text")
    segments = stored(docs.mapInArrow(_keys(window), "doc_id long, hash long, key long, first int, windows int"), "segments")
    shared = segments.groupBy("key").agg(F.min("doc_id").alias("low"), F.max("doc_id").alias("high")).where("low < high").select("key")
    wanted = segments.join(shared, "key").groupBy("doc_id", "hash").agg(F.collect_list(F.struct("key", "first", "windows")).alias("segments"))
    texts = docs.dropDuplicates(["doc_id", "hash"]).join(wanted, ["doc_id", "hash"])
    cut = stored(texts.mapInArrow(_cut(window), "doc_id long, hash long, key long, first int, words string"), "segment-texts")

    identity = F.xxhash64("key", "words")
    distinct = cut.groupBy("key", "words").agg(F.min("doc_id").alias("owner"))
    hot = stored(distinct.groupBy("key").count().where(F.col("count") > HOT_SEGMENTS).select("key"), "hot-keys")
    if not hot.isEmpty():
        # Each window of a hot key becomes a segment of its own, with its own key.
        hot = hot.withColumn("hot", F.lit(True))
        marked = cut.join(hot, "key", "left").withColumn("all", F.split("words", " "))
        places = F.when(F.col("hot"), F.sequence(F.lit(0), F.size("all") - window)).otherwise(F.array(F.lit(0)))
        marked = marked.withColumn("at", F.explode(places))
        own = F.when(F.col("hot"), F.array_join(F.slice("all", F.col("at") + 1, window), " ")).otherwise(F.col("words"))
        cut = marked.select(
            "doc_id", "hash", F.when(F.col("hot"), F.xxhash64(own)).otherwise(F.col("key")).alias("key"),
            (F.col("first") + F.col("at")).alias("first"), own.alias("words"),
        )
        cut = stored(cut, "segment-texts")
        distinct = cut.groupBy("key", "words").agg(F.min("doc_id").alias("owner"))
    distinct = stored(distinct.withColumn("segment", identity), "distinct-segments")
    total = distinct.agg(F.sum(F.length("words"))).first()[0] or 0
    shard = F.pmod(F.xxhash64("key"), F.lit(max(1, total // (6 * SHARD_WORDS)))).alias("shard")
    searched = distinct.select("segment", "owner", "words", shard).groupBy("shard").applyInArrow(
        _search(window), "segment long, from int, windows int, least long"
    )
    found = cut.select("doc_id", "hash", "first", identity.alias("segment")).join(searched, "segment").where("least < doc_id")
    span = F.struct((F.col("first") + F.col("from")).alias("first"), (F.col("windows") + window - 1).alias("words"))
    return found.groupBy("doc_id", "hash").agg(F.collect_set(span).alias("spans"))


def _without(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        spans = batch.column("spans").to_pylist()
        for at, texts in chunks(batch.column("text")):
            sizes, removed, kept = [], [], []
            for k, text in enumerate(texts.to_pylist()):
                words = (text or "").encode().split()
                sizes.append(len(words))
                if spans[at + k]:
                    stay = np.ones(len(words), bool)
                    for s in spans[at + k]:
                        stay[s["first"] : s["first"] + s["words"]] = False
                    words = [words[i] for i in np.flatnonzero(stay)]
                removed.append(sizes[-1] - len(words))
                kept.append(b" ".join(words).decode())
            yield pa.RecordBatch.from_arrays(
                [batch.column("row").slice(at, len(texts)), pa.array(sizes, pa.int64()), pa.array(removed, pa.int64()), pa.array(kept, pa.string()),
                 pa.array([hashlib.sha256(t.encode()).hexdigest() for t in kept])],
                ["row", "n_words", "n_removed", "kept", "kept_sha256"],
            )


def remove_repeated_passages(docs: DataFrame, keep: list[str | Column], window: int = 50) -> DataFrame:
    """``keep`` columns of each row with n_words, n_removed, kept (the words
    that stay, joined by one space) and kept_sha256.

    docs: doc_id (long), text, and what ``keep`` names. A word goes if some
    window of ``window`` consecutive words around it also stands in a document
    with a smaller doc_id. Words are parted by ASCII whitespace and compared
    as they are. Null texts have no words; rows with no doc_id stay whole.
    """
    packed = docs.select(F.struct(*keep).alias("row"), F.col("doc_id").cast("long").alias("doc_id"), F.xxhash64("text").alias("hash"), F.col("text"))
    spans = repeated_words(packed.select("doc_id", "hash", "text"), window)
    kind = packed.schema["row"].dataType.simpleString()
    joined = packed.join(spans, ["doc_id", "hash"], "left").select("row", "text", "spans")
    out = joined.mapInArrow(_without, f"row {kind}, n_words long, n_removed long, kept string, kept_sha256 string")
    return out.select("row.*", "n_words", "n_removed", "kept", "kept_sha256")
