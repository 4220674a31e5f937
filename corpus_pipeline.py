"""From raw documents to a training mix.

STAGES run in order. Each takes (spark, docs, tables_dir) and returns what it
keeps; ``run`` writes every stage's result to the shared folder and reads it
back as the next one's input.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eligo.llm import decontaminate, language, mixing, near_duplicates, repeated_lines
from eligo.llm.stored import stored

# A document stays if one language holds at least half of it on average.
LEAST_LANGUAGE_SCORE = 0.5


def keep_known_languages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents without letters and those in no single known language.

    A table without any labelled language passes whole.
    """
    network = language.fit(docs.select("text", "lang"))
    if network is None:
        return docs
    judged = language.identify(docs, network, [F.struct("*").alias("document")])
    sure = (F.col("lang_pred") != language.UNKNOWN) & (F.col("score") >= LEAST_LANGUAGE_SCORE)
    return judged.where(sure).select("document.*")


def cut_repeated_lines(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Cut later copies of repeated runs of lines; documents left without text
    go. ``n_chars``, if there, follows the text; all other columns stay."""
    count = "lines_removed"
    while count in {c.lower() for c in docs.columns}:
        count += "_"
    cut = repeated_lines.remove_repeated_lines(docs, count=count)
    if "n_chars" in docs.columns:
        length = F.length("text").cast(docs.schema["n_chars"].dataType)
        cut = cut.withColumn("n_chars", F.when(F.col(count) > 0, length).otherwise(F.col("n_chars")))
    return cut.where((F.col(count) == 0) | (F.trim("text") != "")).select([F.col(f"`{c}`") for c in docs.columns])


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates (five-word shingles,
    Jaccard 0.8). Rows that repeat a doc_id and text stay one row."""
    groups = near_duplicates.near_duplicates(docs)
    gone = groups.where("not kept and doc_id is not null").select("doc_id").distinct()
    return docs.join(gone, "doc_id", "left_anti").select(docs.columns)


def drop_benchmark_passages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that hold ten consecutive words of a benchmark item."""
    found = decontaminate.contamination(docs, spark.read.parquet(f"{tables_dir}/benchmark.parquet"))
    leaks = found.where("contaminated").select(F.col("doc_id").alias("id"), F.col("text_hash").alias("hash")).distinct()
    same = docs["doc_id"].eqNullSafe(leaks["id"]) & (F.xxhash64(docs["text"]) == leaks["hash"])
    return docs.join(leaks, same, "left_anti")


def mix_by_source(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Bring the sources to their target weights, none repeated more than 1.25 times."""
    return mixing.mix_sources(docs, max_repeats=1.25)


STAGES = [
    ("language", keep_known_languages),
    ("repeated_lines", cut_repeated_lines),
    ("near_duplicates", keep_one_of_each_group),
    ("benchmark_passages", drop_benchmark_passages),
    ("source_mix", mix_by_source),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the documents table."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, tables_dir), name)
    return docs
