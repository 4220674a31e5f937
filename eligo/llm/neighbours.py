"""Approximate nearest neighbours by inner product, with an adaptive dimension scan.

Vectors are filed in lists around k-means centres. A query reads its nearest
lists. Within them vectors are compared in a randomly rotated space, a block
of columns at a time: after each block a hypothesis test on the partial
distance abandons candidates that are almost surely too far. What is left is
scored exactly.

One more coordinate gives all vectors the same length, so that the nearest by
distance are those with the largest inner product.

Vectors are dealt evenly over a bounded number of parts, whatever their lists,
and every query visits every part. So each vector moves once and each query a
fixed number of times, however large the table is.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import isqrt

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

SAMPLE = 32_000  # rows that centres, reach and each query's first bound come from
BLOCK = 4096  # queries compared at once
PARTS = 24  # parts that vectors are dealt over, each one task
SMALLEST, LARGEST = 2_000, 400_000  # vectors in a part: fewer or more parts outside these
COLUMNS = 16
DOUBT = 2.1  # larger: fewer wrong rejections, more work
FEW = 0.02  # share of candidates left from which single pairs are compared, not whole blocks
RECALL = 0.98  # on the sample; sets how many lists a query reads


def _matrix(column: pa.ChunkedArray | pa.Array) -> np.ndarray:
    """Vectors of one length as the rows of a matrix, in their own precision."""
    flat = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return flat.flatten().to_numpy(zero_copy_only=False).reshape(len(flat), -1)


class Lists:
    """Rotation, centres and number of lists to read, fitted on sample vectors."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray, longest: float, k: int, lists: int):
        rng = np.random.default_rng(11)
        self.ids, self.vectors, self.longest, self.k = ids, vectors, longest, k
        self.rotation = np.linalg.qr(rng.normal(size=(vectors.shape[1] + 1,) * 2))[0].astype(np.float32)
        placed = self.rotated(vectors)
        self.centres = placed[rng.choice(len(placed), min(lists, len(placed)), replace=False)]
        for _ in range(8):
            near = self.distances(placed).argmin(1)
            for c in range(len(self.centres)):
                if (near == c).any():
                    self.centres[c] = placed[near == c].mean(0)
        some = rng.choice(len(ids), min(300, len(ids)), replace=False)
        self.probes = self._probes(some, placed)
        self.first = self._first(some, placed[:BLOCK])

    def rotated(self, vectors: np.ndarray, query: bool = False) -> np.ndarray:
        rest = np.maximum(self.longest - (vectors.astype(float) ** 2).sum(1), 0) ** 0.5 * (not query)
        return np.hstack([vectors, rest[:, None]]).astype(np.float32) @ self.rotation

    def distances(self, placed: np.ndarray) -> np.ndarray:
        """Squared distance to each centre, less the vector's own square."""
        return (self.centres**2).sum(1) - 2 * placed @ self.centres.T

    def reach(self, placed: np.ndarray) -> np.ndarray:
        """The distance within which a query's lists lie."""
        far = np.partition(self.distances(placed), self.probes - 1, axis=1)[:, self.probes - 1]
        return far + 1e-5 * (1 + np.abs(far))

    def witnesses(self, ids: np.ndarray, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Each query's k best of the sample (their places, -1 for none), and the
        k-th score: nothing below it can be in the answer."""
        bound, best = np.full(len(ids), -np.inf), np.full((len(ids), self.k), -1)
        sample = self.vectors.astype(np.float32, copy=False)
        for at in range(0, len(ids), 256):
            part = slice(at, at + 256)
            scores = vectors[part].astype(np.float32) @ sample.T
            scores[ids[part, None] == self.ids[None]] = -np.inf
            top = np.argpartition(-scores, min(self.k, len(sample)) - 1, axis=1)[:, : self.k]
            worth = np.take_along_axis(scores, top, 1)
            best[part, : top.shape[1]] = np.where(np.isfinite(worth), top, -1)
            if top.shape[1] == self.k:
                least = worth.min(1)
                bound[part] = least - 1e-4 * (1 + np.abs(least))
        return best, np.where(np.isfinite(bound), bound, -np.inf)

    def limit(self, queries: np.ndarray, bound: np.ndarray) -> np.ndarray:
        """Squared distance at a query's bound."""
        return (queries.astype(float) ** 2).sum(1) + self.longest - 2 * bound

    def slack(self, seen: int) -> float:
        """Share of the limit that a near vector keeps to in its first columns."""
        width = len(self.rotation)
        return (1 + DOUBT / seen**0.5) ** 2 * seen / width if seen < width else 1 + 1e-4

    def _probes(self, some: np.ndarray, placed: np.ndarray) -> int:
        """Lists to read so that sample queries find RECALL of their neighbours."""
        best = self.witnesses(self.ids[some], self.vectors[some])[0]
        home = self.distances(placed).argmin(1)
        place = np.argsort(np.argsort(self.distances(self.rotated(self.vectors[some], query=True)), axis=1), axis=1)
        places = np.take_along_axis(place, home[best], 1)[best >= 0]
        return int(np.quantile(places, RECALL)) + 1 if len(places) else len(self.centres)

    def _first(self, some: np.ndarray, placed: np.ndarray) -> int:
        """Columns after which the test leaves FEW of the sample's pairs."""
        queries = self.vectors[some]
        left, limit = self.rotated(queries, query=True), self.limit(queries, self.witnesses(self.ids[some], queries)[1])
        for seen in range(COLUMNS, placed.shape[1], COLUMNS):
            if within(left[:, :seen], placed[:, :seen], limit * self.slack(seen)).mean() < FEW:
                return seen
        return placed.shape[1]


def within(left: np.ndarray, right: np.ndarray, limit: np.ndarray) -> np.ndarray:
    """Whether each pair's squared distance is at most the left row's limit.

    Two more columns carry the squares and the limit, so that one product
    gives half of what is left of the limit."""
    spare = ((limit + 1e-4 - (left.astype(float) ** 2).sum(1)) / 2).astype(np.float32)
    a = np.hstack([left, np.full((len(left), 1), -1, np.float32), spare[:, None]])
    b = np.hstack([right, (right**2).sum(1)[:, None] / 2, np.ones((len(right), 1), np.float32)])
    return a @ b.T >= 0


def scan(lists: Lists, left: np.ndarray, right: np.ndarray, limit: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Pairs (query, vector) of rotated rows that survive the adaptive scan."""
    first, width = lists.first, right.shape[1]
    row, column = np.nonzero(within(left[:, :first], right[:, :first], limit * lists.slack(first)))
    distance = np.zeros(len(row))
    for at in range(0, width if first < width else 0, COLUMNS):
        seen = min(at + COLUMNS, width)
        distance = distance + ((left[row, at:seen] - right[column, at:seen]) ** 2).sum(1)
        if seen > first:
            keep = distance <= limit[row] * lists.slack(seen) + 1e-4
            row, column, distance = row[keep], column[keep], distance[keep]
    return row, column


def _ask(lists: Lists):
    """Add to each query how far its lists reach, and its first bound."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                ids, vectors = batch.column("id").to_numpy(), _matrix(batch.column("vector"))
                reach = lists.reach(lists.rotated(vectors, query=True)).astype(float)
                bound = lists.witnesses(ids, vectors)[1]
                yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(reach), pa.array(bound)], ["id", "vector", "reach", "bound"])

    return run


def _witnessed(lists: Lists):
    """The sample's best for each query, so that none is left with fewer than k."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            ids, vectors = batch.column("id").to_numpy(), _matrix(batch.column("vector"))
            best = lists.witnesses(ids, vectors)[0]
            row, place = np.nonzero(best >= 0)
            found = best[row, place]
            score = np.einsum("ij,ij->i", vectors[row].astype(float), lists.vectors[found].astype(float))
            yield pa.RecordBatch.from_arrays([pa.array(ids[row]), pa.array(lists.ids[found]), pa.array(score)], ["query_id", "vec_id", "score"])

    return run


def search(lists: Lists, asked: pa.Table, searched: pa.Table) -> pa.Table:
    """Each query's k best of one part's vectors, among the lists that it reads."""
    names, parts = ["query_id", "vec_id", "score"], []
    if asked.num_rows and searched.num_rows:
        v_ids, vectors = searched["id"].to_numpy(), _matrix(searched["vector"])
        right = lists.rotated(vectors)
        home = np.concatenate([lists.distances(right[at : at + BLOCK]).argmin(1) for at in range(0, len(right), BLOCK)])
        order = np.argsort(home, kind="stable")
        v_ids, vectors, right = v_ids[order], vectors[order], right[order]
        filled, starts = np.unique(home[order], return_index=True)
        ends = [*starts[1:], len(order)]
        for at in range(0, asked.num_rows, BLOCK):
            block = asked.slice(at, BLOCK)
            q_ids, queries = block["id"].to_numpy(), _matrix(block["vector"])
            left, limit = lists.rotated(queries, query=True), lists.limit(queries, block["bound"].to_numpy())
            reads = lists.distances(left) <= block["reach"].to_numpy()[:, None]
            rows, columns, scores = [], [], []
            for c, start, end in zip(filled, starts, ends, strict=True):
                readers = np.nonzero(reads[:, c])[0]
                row, column = scan(lists, left[readers], right[start:end], limit[readers])
                row, column = readers[row], column + start
                other = q_ids[row] != v_ids[column]
                rows.append(row[other])
                columns.append(column[other])
                scores.append(np.einsum("ij,ij->i", queries[rows[-1]].astype(float), vectors[columns[-1]].astype(float)))
            row, column, score = (np.concatenate(x) for x in (rows, columns, scores))
            ranked = np.lexsort((v_ids[column], -score, row))
            row, column, score = row[ranked], column[ranked], score[ranked]
            best = np.arange(len(row)) - np.searchsorted(row, row) < lists.k
            parts.append(pa.table([pa.array(q_ids[row[best]]), pa.array(v_ids[column[best]]), pa.array(score[best])], names))
    empty = pa.table([pa.array([], pa.int64()), pa.array([], pa.int64()), pa.array([], pa.float64())], names)
    return pa.concat_tables(parts) if parts else empty


def nearest(vectors: DataFrame, queries: DataFrame, k: int = 20, lists: int | None = None) -> DataFrame:
    """The k nearest vectors of each query: query_id, rank, vec_id, score.

    Both sides: vec_id (long), embedding (array). Nearest is the largest inner
    product, ties go to the smaller vec_id, and a query never finds its own
    vec_id. Every vector is indexed. Vectors that are null, zero, or hold null
    or non-finite values take no part, nor do those whose length differs from
    the commonest. Of equal vectors only the k + 1 smallest ids are searched:
    others cannot be in any answer. Only the fit uses a sample (SAMPLE rows).
    The number of lists grows with the square root of the table by default.
    """
    exact = "array<float>" if {df.schema["embedding"].dataType.simpleString() for df in (vectors, queries)} == {"array<float>"} else "array<double>"
    sound = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))) & F.exists("vector", lambda x: x != 0)

    def clean(df: DataFrame) -> DataFrame:
        rows = df.select(F.col("vec_id").alias("id"), F.col("embedding").cast(exact).alias("vector"))
        return rows.where(F.col("id").isNotNull() & F.col("vector").isNotNull() & sound)

    spark, all_vectors = vectors.sparkSession, clean(vectors)
    square = F.aggregate("vector", F.lit(0.0), lambda s, x: s + x.cast("double") * x.cast("double"))
    sizes = all_vectors.select("id", F.xxhash64("vector").alias("hash"), F.size("vector").alias("size"), square.alias("square"))
    sizes = sizes.groupBy("id", "hash", "size").agg(F.max("square").alias("square"))
    common = sizes.groupBy("size").agg(F.count("*").alias("count"), F.max("square").alias("longest")).orderBy(F.desc("count"), "size").first()
    if common is None:
        return spark.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    count = common["count"]
    all_vectors = all_vectors.where(F.size("vector") == common["size"])

    # A tenth more than the sample by hash, so that no task sends more than its share.
    drawn = F.pmod(F.xxhash64("id"), F.lit(1_000_000)) < int(1_100_000 * SAMPLE / count) + 1
    sample = all_vectors.where(drawn).groupBy("id").agg(F.min("vector").alias("vector")).orderBy(F.xxhash64("id"), "id").limit(SAMPLE).toArrow()
    index = Lists(sample["id"].to_numpy(), _matrix(sample["vector"]), common["longest"], k, lists or max(16, isqrt(count) // 2))
    index = spark.sparkContext.broadcast(index)

    copies = F.row_number().over(Window.partitionBy("vector").orderBy("id"))
    searched = all_vectors.distinct().withColumn("copy", copies).where(F.col("copy") <= k + 1)
    asked = clean(queries).where(F.size("vector") == common["size"]).distinct()
    parts = max(1, min(PARTS, count // SMALLEST), count // LARGEST)
    ready = asked.mapInArrow(lambda it: _ask(index.value)(it), f"id long, vector {exact}, reach double, bound double")
    left = ready.withColumn("part", F.explode(F.sequence(F.lit(0), F.lit(parts - 1)))).groupBy("part")
    right = searched.select("id", "vector", F.pmod(F.xxhash64("id"), F.lit(parts)).cast("int").alias("part")).groupBy("part")

    result = "query_id long, vec_id long, score double"
    found = left.cogroup(right).applyInArrow(lambda a, b: search(index.value, a, b), result)
    found = found.union(asked.mapInArrow(lambda it: _witnessed(index.value)(it), result))
    found = found.groupBy("query_id", "vec_id").agg(F.max("score").alias("score"))
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
