"""Groups of near-duplicate documents: MinHash with tensored banding.

A document is its set of word shingles. Bucket keys come from two small
collections of MinHash tuples: every tuple of the first is paired with every
tuple of the second, so 2 x 8 tuples fill 64 tables where plain banding would
compute 64 tuples. Two documents meet in a table when both tuples agree;
candidates are confirmed on their full shingle sets. Families of look-alikes
too large to list their pairs are compared as blocks of a matrix product.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eligo.llm.components import components
from eligo.llm.stored import stored
from eligo.llm.words import chunks, mix, runs, words_of

TUPLES = 8  # in each of the two collections; TUPLES ** 2 tables
WIDTH = 2  # MinHash values in a tuple
HASHES = 2 * TUPLES * WIDTH
# Pairs at a similarity of 0.8 agree in 26 of 32 MinHash values on average, and in fewer than 13 once in ten million.
LEAST_EQUAL = 13
SMALL_BUCKET = 32
# Another turn follows while one test in so many finds a link.
WORTH_A_TURN = 10
# So many ids at most are broadcast (about 64 MB); more are joined by a shuffle.
SMALL_IDS = 1 << 22
# A part of a family holds about so many documents and shingles at most.
PART_DOCS = 1024
PART_SHINGLES = 1 << 19
_FACTORS = np.random.default_rng(7).integers(1, 2**63, HASHES, np.uint64) * np.uint64(2) + np.uint64(1)


def _shingles(texts: pa.Array, words: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct shingle hashes of each row, sorted, and where each row's begin."""
    found = words_of(texts, fold_case=True)
    counts = np.diff(found.first)
    row = found.row()
    hashes = runs(found.hash, words)
    whole = row[: len(hashes)] == row[words - 1 :][: len(hashes)] if len(hashes) else np.zeros(0, bool)
    hashes, row = hashes[whole], row[: len(hashes)][whole]
    short = np.flatnonzero((counts > 0) & (counts < words))
    own = [runs(found.hash[found.first[i] : found.first[i + 1]], counts[i])[0] for i in short]
    hashes = np.concatenate([hashes, np.array(own, np.uint64) ^ np.uint64(1)])
    row = np.concatenate([row, short])
    order = np.lexsort((hashes, row))
    hashes, row = hashes[order], row[order]
    new = np.ones(len(hashes), bool)
    new[1:] = (hashes[1:] != hashes[:-1]) | (row[1:] != row[:-1])
    hashes, row = hashes[new], row[new]
    return hashes, np.searchsorted(row, np.arange(len(texts) + 1))


def _sketch(words: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at, texts in chunks(batch.column("text")):
                hashes, first = _shingles(texts, words)
                size = np.diff(first)
                full = np.flatnonzero(size)
                least = np.zeros((len(texts), HASHES), np.int32)
                digest = np.zeros((2, len(texts)), np.uint64)
                if len(full):
                    for k, factor in enumerate(_FACTORS):
                        values = ((hashes * factor) >> np.uint64(32)).astype(np.uint32)
                        least[full, k] = np.minimum.reduceat(values, first[full]).view(np.int32)
                    for k in range(2):
                        digest[k, full] = np.add.reduceat(mix(hashes + np.uint64(k + 1)), first[full])
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column("doc_id").slice(at, len(texts)),
                        pa.array(size, pa.int64()),
                        pa.array(digest[0].view(np.int64)),
                        pa.array(digest[1].view(np.int64)),
                        pa.ListArray.from_arrays(np.arange(len(texts) + 1, dtype=np.int32) * HASHES, least.ravel()),
                    ],
                    ["doc_id", "n_shingles", "set_a", "set_b", "least"],
                )

    return run


def _sets(words: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at, texts in chunks(batch.column("text")):
                hashes, first = _shingles(texts, words)
                yield pa.RecordBatch.from_arrays(
                    [batch.column("id").slice(at, len(texts)), pa.ListArray.from_arrays(first.astype(np.int32), hashes.view(np.int64))],
                    ["id", "shingles"],
                )

    return run


def _table_keys() -> Column:
    """One key for each pair of a tuple of the first and a tuple of the second collection."""
    def tuple_at(k: int) -> list[Column]:
        return [F.col("least")[k * WIDTH + i] for i in range(WIDTH)]

    return F.array(*[
        F.xxhash64(F.lit(a * TUPLES + b), *tuple_at(a), *tuple_at(TUPLES + b)) for a in range(TUPLES) for b in range(TUPLES)
    ])


def near_duplicates(docs: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """Component of each document under "Jaccard similarity of the shingle
    sets is at least ``percent`` / 100".

    docs: doc_id (a number), text. Returns one row per input row: doc_id,
    n_shingles, component_id (smallest doc_id reachable over links) and kept
    (the document is its component's smallest). A text with fewer words than a
    shingle is one shingle; a text without words has none and links with
    nothing. Rows with equal sets are one node, so exact copies cost nothing.
    Different texts under one doc_id are one document that links with what any of
    them resembles.

    Each bucket tests its members against one of them, a different one in each
    turn, until few tests find a link. This joins most documents at little cost.
    Buckets that still hold different components then compare all their members:
    small ones list the pairs, large ones go through ``_links_in_families``.
    """
    texts = docs.select("doc_id", "text")
    schema = f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, n_shingles long, set_a long, set_b long, least array<int>"
    sketches = stored(texts.mapInArrow(_sketch(words), schema), "sketches")
    same = ["n_shingles", "set_a", "set_b"]
    nodes = sketches.where("n_shingles > 0").groupBy(*same).agg(F.min("doc_id").alias("id"), F.first("least").alias("least"))
    nodes = stored(nodes.where("id is not null"), "nodes")

    tables = nodes.select("id", F.explode(_table_keys()).alias("key"))
    filled = tables.groupBy("key").agg(F.min("id").alias("low"), F.max("id").alias("high")).where("low < high").select("key")
    buckets = stored(tables.join(filled, "key"), "buckets")
    # Only documents that share a bucket are compared, so only their sets are kept.
    candidates = stored(buckets.select("id").distinct(), "candidate-ids")
    chosen = _chosen(texts.withColumnRenamed("doc_id", "id"), candidates)
    kind = nodes.schema["id"].dataType.simpleString()
    sets = stored(chosen.mapInArrow(_sets(words), f"id {kind}, shingles array<long>"), "shingle-sets")

    labels = nodes.select("id", F.col("id").alias("component")).distinct()
    links, turn, joining = None, 0, True
    while joining:
        weights = labels.groupBy("component").agg(F.count("*").alias("weight"))
        members = buckets.join(labels.join(weights, "component"), "id")
        order = F.xxhash64("id", F.lit(turn), "key") if turn else F.col("id")
        # Every other turn asks a member of the largest component, so that only those outside it are tested.
        leader = F.struct((-F.col("weight") * (turn % 2)).alias("weight"), order.alias("order"), "id", "component")
        apart = members.groupBy("key").agg(
            F.min("component").alias("low"), F.max("component").alias("high"), F.count("*").alias("size"),
            F.min(leader).alias("one"),
        ).where("low < high").select("key", F.col("one.id").alias("a"), F.col("one.component").alias("its"), "size")
        members = stored(members.join(apart, "key"), "members")
        tested = stored(_nearest_leaders(members), "tested")
        new = stored(_confirmed(tested, nodes, sets, percent), "confirmed")
        turn += 1
        links = new if links is None else links.union(new)
        found = new.count()
        joining = found > 0 and found * WORTH_A_TURN >= tested.count()
        if joining:
            labels = _labels(nodes, links)

    large = members.where(F.col("size") > SMALL_BUCKET).select("key", "id", "component")
    families = large.select("id", F.col("id").alias("family")) if large.isEmpty() else _families(large)
    # Two documents of one family are compared there, whatever small buckets they share.
    rest = members.where(F.col("size") <= SMALL_BUCKET).select("key", "id", "component").join(families, "id", "left")
    other = rest.select("key", F.col("id").alias("b"), F.col("component").alias("other"), F.col("family").alias("its"))
    apart = (F.col("id") < F.col("b")) & (F.col("component") != F.col("other")) & F.coalesce(F.col("family") != F.col("its"), F.lit(True))
    new = _confirmed(_pairs(rest.join(other, "key").where(apart), "id", "b"), nodes, sets, percent)
    if not families.isEmpty():
        new = new.union(_links_in_families(large, families, nodes, sets, percent))
    labels = _labels(nodes, links.union(stored(new, "confirmed")))

    joined = nodes.join(labels, "id").select(*same, F.col("component").alias("component_id"))
    return sketches.drop("least").join(joined, same, "left").select(
        "doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id")
    ).withColumn("kept", F.col("doc_id").eqNullSafe(F.col("component_id")))


def _families(members: DataFrame) -> DataFrame:
    """(id, family): buckets (key, id) with common members form a family."""
    firsts = members.groupBy("key").agg(F.min("id").alias("a"))
    return components(members.join(firsts, "key").select("a", F.col("id").alias("b")).distinct()).withColumnRenamed("component", "family")


def _links_in_families(members: DataFrame, families: DataFrame, nodes: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Links (a, b) between components among all documents of each family.

    members: key, id, component. Each pair is compared once, however many
    buckets it shares. A family is dealt into parts, and every two parts meet in
    one group: a family of n documents sends each of them to n / PART_DOCS
    groups and never lists its pairs.
    """
    family = families.join(nodes.select("id", "n_shingles"), "id")
    parts = F.ceil(F.greatest(F.count("*") / PART_DOCS, F.sum("n_shingles") / PART_SHINGLES))
    dealt = family.join(family.groupBy("family").agg(parts.alias("parts")), "family").select(
        "id", "family", "parts", F.pmod(F.xxhash64("id"), "parts").alias("part")
    )
    dealt = dealt.join(members.select("id", "component").distinct(), "id")
    kind = nodes.schema["id"].dataType.simpleString()
    other = F.explode(F.sequence(F.lit(0).cast("long"), F.col("parts") - 1))
    met = _chosen(sets, families.select("id")).join(dealt.withColumn("other", other), "id").select(
        "family", F.least("part", "other").alias("low"), F.greatest("part", "other").alias("high"), "part", "id", "component", "shingles"
    )
    return met.groupBy("family", "low", "high").applyInArrow(_links_across(percent), f"a {kind}, b {kind}").distinct()


def _links_across(percent: int):
    """Compare two parts of a family; one link for each two components that are linked."""
    def run(table: pa.Table) -> pa.Table:
        table = table.combine_chunks()
        ids, part = table.column("id"), table.column("part").to_numpy()
        component = np.unique(table.column("component").to_numpy(), return_inverse=True)[1]
        size = pc.list_value_length(table.column("shingles")).to_numpy().astype(np.int64)
        values = pc.list_flatten(table.column("shingles")).to_numpy()
        left = np.flatnonzero(part == table.column("low")[0].as_py())
        right = np.flatnonzero(part == table.column("high")[0].as_py())
        shared = _shared(values, size, left, right)
        near = shared * 100 >= (size[left][:, None] + size[right] - shared) * percent
        i, j = np.nonzero(near & (component[left][:, None] != component[right]))
        i, j = left[i], right[j]
        _, one = np.unique(component[i] * len(size) + component[j], return_index=True)
        return pa.table({"a": ids.take(pa.array(i[one])), "b": ids.take(pa.array(j[one]))})

    return run


def _shared(values: np.ndarray, size: np.ndarray, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """How many values each row of ``left`` has in common with each of ``right``.

    values: the distinct values of all rows one after the other, ``size`` of each row.
    """
    row = np.repeat(np.arange(len(size)), size)
    order = np.argsort(values, kind="stable")
    values, row = values[order], row[order]
    same = values[1:] == values[:-1]
    repeated = np.append(same, False) | np.insert(same, 0, False) if len(values) else np.zeros(0, bool)
    values, row = values[repeated], row[repeated]
    column = np.cumsum(np.append(0, values[1:] != values[:-1])) if len(values) else np.zeros(0, np.int64)
    shared = np.zeros((len(left), len(right)), np.int64)
    width = 4096
    for start in range(0, int(column[-1]) + 1 if len(column) else 0, width):
        of = slice(*np.searchsorted(column, [start, start + width]))
        has = np.zeros((len(size), width), np.float32)
        has[row[of], column[of] - start] = 1
        shared += (has[left] @ has[right].T).astype(np.int64)
    return shared


def _chosen(rows: DataFrame, ids: DataFrame) -> DataFrame:
    """The rows with one of the ids, which may repeat and come from a stored table."""
    return rows.join(F.broadcast(ids) if ids.count() <= SMALL_IDS else ids, "id", "left_semi")


def _pairs(df: DataFrame, a: str, b: str) -> DataFrame:
    return df.select(F.least(a, b).alias("a"), F.greatest(a, b).alias("b")).distinct()


def _labels(nodes: DataFrame, links: DataFrame) -> DataFrame:
    found = components(links)
    return stored(nodes.join(found, "id", "left").select("id", F.coalesce("component", "id").alias("component")).distinct(), "components")


def _nearest_leaders(members: DataFrame) -> DataFrame:
    """Each member with the one leader it shares most buckets with, so a turn
    tests no more pairs than there are documents."""
    shared = members.where("component != its").groupBy("id", "a").agg(F.count("*").alias("shared"))
    one = shared.groupBy("id").agg(F.max(F.struct("shared", "a")).alias("one"))
    return _pairs(one.select("id", F.col("one.a").alias("a")), "a", "id")


def _confirmed(pairs: DataFrame, nodes: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs (a, b) whose full shingle sets are similar enough."""
    left = nodes.select(F.col("id").alias("a"), F.col("n_shingles").alias("n_a"), F.col("least").alias("least_a"))
    right = nodes.select(F.col("id").alias("b"), F.col("n_shingles").alias("n_b"), F.col("least").alias("least_b"))
    equal = sum((F.col("least_a")[k] == F.col("least_b")[k]).cast("int") for k in range(HASHES))
    near = pairs.join(left, "a").join(right, "b").where(
        (F.least("n_a", "n_b") * 100 >= F.greatest("n_a", "n_b") * percent) & (equal >= LEAST_EQUAL)
    )
    near = stored(near.select("a", "b", "n_a", "n_b"), "pairs")
    wanted = near.select(F.col("a").alias("id")).union(near.select(F.col("b").alias("id")))
    sets = _chosen(sets, wanted)
    both = near.join(sets.withColumnsRenamed({"id": "a", "shingles": "in_a"}), "a").join(
        sets.withColumnsRenamed({"id": "b", "shingles": "in_b"}), "b"
    )
    shared = F.size(F.array_intersect("in_a", "in_b"))
    return both.where(shared * 100 >= (F.col("n_a") + F.col("n_b") - shared) * percent).select("a", "b").distinct()
