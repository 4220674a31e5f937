"""Corpus jobs over a table folder, each a function of (spark, tables_dir).

They apply the operators of this package to whole tables with production
settings and return digests of the results. Training rows are chosen by a
checksum of the document id, so accuracy can be measured on the others.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eligo.llm import (
    decontaminate, filter_audit, language, language_model, mixing, near_duplicates, neighbours, packing, repeated_lines, repeated_passages, toxicity,
)
from eligo.llm import personal_data as personal_data_spans


def _table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def _fold(parts: int) -> Column:
    """A document's fold, from the CRC-32 of its id as text."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % parts, F.lit(0))


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predicted language of every document; fold 1 of 3 is held out of training."""
    docs = _table(spark, tables_dir, "documents")
    held_out = _fold(3) == 1
    network = language.fit(docs.where(~held_out).select("text", "lang"))
    return language.identify(docs, network, ["doc_id", held_out.alias("held_out")])


def documents_without_repeated_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document without later copies of repeated runs of lines."""
    return repeated_lines.remove_repeated_lines(_table(spark, tables_dir, "documents"))


def mixed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents in tempered source proportions, placed in shuffled blocks."""
    return mixing.mix_sources(_table(spark, tables_dir, "documents"), max_repeats=1.25)


def near_duplicate_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Near-duplicate group of every document: two-word shingles, Jaccard 0.8."""
    return near_duplicates.near_duplicates(_table(spark, tables_dir, "documents"), words=2, percent=80)


def nearest_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 nearest vectors of every twentieth vector, by inner product."""
    vectors = _table(spark, tables_dir, "embeddings")
    return neighbours.nearest(vectors, vectors.where("vec_id % 20 = 0"), k=20)


def benchmark_contamination(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words of every document that lie in a 10-word passage of a benchmark item."""
    found = decontaminate.contamination(_table(spark, tables_dir, "documents"), _table(spark, tables_dir, "benchmark"))
    return found.select("doc_id", "n_words", "n_hit", "n_items", "items_sha256", "contaminated")


def toxic_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity of every document; fold 0 of 5 is held out of training."""
    docs = _table(spark, tables_dir, "documents")
    held_out = _fold(5) == 0
    labels = _table(spark, tables_dir, "labels").select("doc_id", "toxic")
    model = toxicity.fit(toxicity.sample(docs, labels.where(~held_out)))
    scored = toxicity.score(docs, model, ["doc_id", held_out.alias("held_out")])
    return scored.select("doc_id", "held_out", "score", (F.col("score") >= 0.5).cast("int").alias("predicted"), "passages")


def documents_without_repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Digest of every document without the 50-word passages that an earlier one has."""
    docs = _table(spark, tables_dir, "documents")
    return repeated_passages.remove_repeated_passages(docs, ["doc_id"]).drop("kept")


def document_log_probabilities(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Log-probability of every document; fold 2 of 7 is held out of training."""
    held_out = _fold(7) == 2
    return language_model.score(_table(spark, tables_dir, "documents"), ~held_out, ["doc_id", held_out.alias("held_out")])


def personal_data(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Personal data in every document."""
    return personal_data_spans.find_personal_data(_table(spark, tables_dir, "documents"), ["doc_id"])


def packed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Place of every document in token sequences of 4,096, with a checksum of its ids."""
    pieces = packing.token_pieces(_table(spark, tables_dir, "documents"), ["doc_id"])
    return packing.pack(pieces.select("doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32")))


def filter_interactions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What each of five quality filters removes from every source, at every
    place of every order, and how many good and toxic documents go with it."""
    docs, labels = _table(spark, tables_dir, "documents"), _table(spark, tables_dir, "labels")
    return filter_audit.audit(
        docs.select("doc_id", F.coalesce("source", F.lit("")).alias("part")),
        filter_audit.failing_ids(docs),
        {"good": labels.where("quality = 1").select("doc_id"), "toxic": labels.where("toxic = 1").select("doc_id")},
    )
