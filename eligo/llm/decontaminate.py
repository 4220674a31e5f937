"""Benchmark passages in a training corpus, by a distributed positional index.

Every benchmark item is cut into windows of consecutive words. The
index stores, for every word that the benchmark uses, its postings in the
corpus: document and position. A window can only occur where its rarest word
does, so its search starts from that list, shifted by the word's place in the
window, and intersects the lists of the other words there. That gives exact
phrase matches, or proximity matches where the words only have to stand near
each other.

Words are longest runs of ASCII letters, digits and non-ASCII characters, with
A-Z taken as a-z. Everything runs as DataFrame expressions.
"""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eligo.llm.stored import stored

NOT_WORD = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
# A broadcast word list stays under about 100 MB; longer ones are joined by shuffling.
MAX_BROADCAST_WORDS = 1_000_000


def _fold(word: Column) -> Column:
    return F.translate(word, ascii_uppercase, ascii_lowercase)


def _count_words(parts: Column) -> Column:
    """Words of a split text, which may begin and end with an empty part."""
    edges = (F.element_at(parts, 1) == "").cast("long") + (F.element_at(parts, -1) == "").cast("long")
    return F.coalesce(F.greatest(F.size(parts) - edges, F.lit(0)), F.lit(0)).cast("long")


def benchmark_windows(benchmark: DataFrame, window: int) -> DataFrame:
    """(item_id, words): every run of ``window`` words of each item; an item
    with fewer words, but not none, is one window."""
    words = F.filter(F.split(_fold(F.col("text")), NOT_WORD), lambda w: w != "")
    items = benchmark.select("item_id", words.alias("all")).where(F.size("all") > 0)
    starts = F.sequence(F.lit(1), F.greatest(F.size("all") - window + 1, F.lit(1)))
    return items.select("item_id", F.explode(F.transform(starts, lambda i: F.slice("all", i, window))).alias("words")).distinct()


def _mark(word: Column) -> Column:
    return F.xxhash64(F.lower(word)).bitwiseAND(0x7FFF).cast("short")


def build_index(docs: DataFrame, terms: DataFrame) -> DataFrame:
    """Positional postings of the terms (term_id, term) in the documents.

    One row per occurrence: doc_id, text_hash, position, term_id, and short
    hashes of the words before and after, which rule out most places of a
    phrase before any other list is read. The first
    row of each document also carries n_words, so one pass over the texts
    serves the index and the word counts; such a row has no term_id unless the
    document begins with a term.
    """
    cut = docs.select("doc_id", F.xxhash64("text").alias("text_hash"), F.split("text", NOT_WORD).alias("all"))
    # The outer form keeps the optimizer from adding a filter that splits each text again.
    words = cut.select("doc_id", "text_hash", "all", F.posexplode_outer("all").alias("position", "word"))
    keyed = terms.select("term_id", "term", F.xxhash64(F.lower("term")).alias("key"))
    small = terms.count() <= MAX_BROADCAST_WORDS
    # lower() also folds letters beyond A-Z, so equal keys are compared exactly.
    same = (F.xxhash64(F.lower("word")) == F.col("key")) & ((F.col("word") == F.col("term")) | (_fold(F.col("word")) == F.col("term")))
    first = F.coalesce(F.col("position"), F.lit(0)) == 0
    return words.join(F.broadcast(keyed) if small else keyed, same, "left").where(F.col("term_id").isNotNull() | first).select(
        "doc_id", "text_hash", "position", "term_id",
        _mark(F.get("all", F.col("position") - 1)).alias("before"), _mark(F.get("all", F.col("position") + 1)).alias("after"),
        F.when(first, _count_words(F.col("all"))).alias("n_words")
    )


def find_passages(index: DataFrame, windows: DataFrame, within: int | None = None) -> DataFrame:
    """Occurrences of benchmark windows, from the index of their terms.

    windows: words_id, terms (term ids in order), marks (short hashes of the
    words). Returns doc_id, text_hash,
    words_id, start (0-based word position) and length. The posting list of
    each window's rarest term gives the places where it could begin; the lists
    of its other terms, shifted by their offsets, are intersected there. With
    ``within`` set, a window also matches where all its terms lie, in any
    order, at most that many words from an occurrence of its rarest one; start
    and length then span the terms found.
    """
    postings = index.where("term_id is not null")
    counts = stored(postings.groupBy("term_id").count(), "term-counts")
    placed = windows.select("words_id", F.size("terms").alias("size"), F.posexplode("terms").alias("place", "term_id"))
    marks = windows.select("words_id", "marks")
    ranked = placed.join(counts, "term_id").groupBy("words_id", "size").agg(
        F.min(F.struct("count", "place", "term_id")).alias("rarest"), F.count("*").alias("found")
    )
    # A window with a term that the corpus lacks cannot occur.
    anchors = ranked.where("found = size").select("words_id", "size", "rarest.place", "rarest.term_id")
    anchors = anchors.join(marks, "words_id").select(
        "*", F.get("marks", F.col("place") - 1).alias("mark_before"), F.get("marks", F.col("place") + 1).alias("mark_after")
    ).drop("marks")
    beside = F.coalesce(F.col("before") == F.col("mark_before"), F.col("place") == 0) & F.coalesce(
        F.col("after") == F.col("mark_after"), F.col("place") == F.col("size") - 1
    )
    anchors = stored(anchors, "anchors")
    if anchors.count() <= MAX_BROADCAST_WORDS:
        anchors = F.broadcast(anchors)
    near = stored(
        postings.join(anchors, "term_id").where(beside if within is None else F.lit(True))
        .select("doc_id", "text_hash", "words_id", "size", F.col("position").alias("anchor"), (F.col("position") - F.col("place")).alias("start"))
        .where("start >= 0" if within is None else "true").distinct(),
        "candidates",
    )
    wanted = near.select("doc_id", "text_hash").distinct()
    here = F.col("doc_id").eqNullSafe(F.col("d")) & (F.col("text_hash") == F.col("h"))
    wanted = wanted.select(F.col("doc_id").alias("d"), F.col("text_hash").alias("h"))
    small = wanted.count() <= MAX_BROADCAST_WORDS
    lists = postings.join(F.broadcast(wanted) if small else wanted, here, "left_semi")
    lists = lists.select(F.col("doc_id").alias("d"), F.col("text_hash").alias("h"), F.col("position").alias("at"), "term_id")
    key = ["doc_id", "text_hash", "words_id", "start", "anchor", "size"]
    sought = near.join(placed.drop("size"), "words_id")
    if within is None:
        at = F.col("at") == F.col("start") + F.col("place")
    else:
        at = F.abs(F.col("at") - F.col("anchor")) <= within
    met = sought.join(lists, here & (sought.term_id == lists.term_id) & at)
    full = met.groupBy(*key).agg(F.count_distinct("place").alias("met"), F.min("at").alias("low"), F.max("at").alias("high"))
    return full.where("met = size").select(
        "doc_id", "text_hash", "words_id", F.col("low").cast("long").alias("start"), (F.col("high") - F.col("low") + 1).cast("long").alias("length")
    ).distinct()


def contamination(docs: DataFrame, benchmark: DataFrame, window: int = 10, within: int | None = None) -> DataFrame:
    """Per document: its words, how many lie inside a benchmark window, and
    the items found (count, ids, and a digest of the sorted ids).

    docs: doc_id, text. benchmark: item_id, text. One row per input row:
    doc_id, text_hash, n_words, n_hit, n_items, items, items_sha256,
    contaminated. Null and empty texts have no words and are clean, as is
    everything against an empty benchmark. Documents that share a doc_id are
    told apart by their texts.
    """
    items = stored(benchmark_windows(benchmark, window), "benchmark-windows")
    terms = items.select(F.explode("words").alias("term")).distinct()
    terms = stored(terms.select(F.xxhash64("term").alias("term_id"), "term"), "benchmark-terms")
    index = stored(build_index(docs, terms), "index")
    items = items.select(
        "item_id", F.transform("words", lambda w: F.xxhash64(w)).alias("terms"), F.transform("words", _mark).alias("marks")
    ).withColumn("words_id", F.xxhash64("terms"))
    found = stored(find_passages(index, items.select("words_id", "terms", "marks").distinct(), within), "passages")

    key = ["doc_id", "text_hash"]
    covered = found.select(*key, "start", "length").distinct().select(
        *key, F.explode(F.expr("sequence(start, start + length - 1)")).alias("position")
    ).distinct().groupBy(*key).agg(F.count("*").alias("n_hit"))
    listed = found.join(items, "words_id").groupBy(*key).agg(
        F.sort_array(F.collect_set(F.col("item_id").cast("string"))).alias("items")
    )
    hits = covered.withColumnsRenamed({"doc_id": "d", "text_hash": "h"}).join(
        listed, F.col("d").eqNullSafe(F.col("doc_id")) & (F.col("h") == F.col("text_hash"))
    ).select("d", "h", "n_hit", "items")
    counted = index.where("n_words is not null").select(*key, "n_words")
    joined = counted.join(hits, F.col("doc_id").eqNullSafe(F.col("d")) & (F.col("text_hash") == F.col("h")), "left")
    ids = F.coalesce("items", F.array().cast("array<string>"))
    return joined.select(
        *key, "n_words",
        F.coalesce("n_hit", F.lit(0)).cast("long").alias("n_hit"),
        F.size(ids).cast("long").alias("n_items"),
        ids.alias("items"),
        F.sha2(F.array_join(ids, ","), 256).alias("items_sha256"),
        F.col("n_hit").isNotNull().alias("contaminated"),
    )
