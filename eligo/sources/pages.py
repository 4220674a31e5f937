"""Saved registry search pages, and NDJSON batch files.

A page body is JSON {"studies": [...], "nextPageToken": ..., "totalCount": ...}.
Studies are unnested with posexplode, so every page expands on the executor
that reads it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eligo.spec import KEY, STUDY_KEY_PATH


def page_studies(pages: DataFrame) -> DataFrame:
    """One row per study in a page: fetch_run, page_no, position (0-based),
    key (text, NULL when absent or JSON null) and the study as a variant."""
    body = F.parse_json(F.col("body"))
    studies = F.try_variant_get(body, "$.studies", "array<variant>")
    exploded = pages.select("fetch_run", "page_no", F.posexplode(studies).alias("position", "study"))
    return exploded.select(
        "fetch_run", "page_no", F.col("position").cast("int").alias("position"),
        F.try_variant_get(F.col("study"), STUDY_KEY_PATH, "string").alias("key"), "study",
    )


def write_ndjson_batches(records: DataFrame, path: str, batch_col: str = "source_batch") -> list[str]:
    """Write records as gzipped NDJSON, one folder per batch named
    studies_<batch>.ndjson, so the batch-file name rule accepts it. Each
    line holds nct_id, payload and source_batch, the payload unchanged.
    Returns the folders written.

    Batches are few (one per fetch run), so their stamps come to the driver
    and each batch is written by its own job from the stored records.
    """
    line = F.to_json(F.struct(F.col(KEY), F.col("payload"), F.col(batch_col).alias("source_batch")))
    stamps = sorted(r[0] for r in records.select(batch_col).distinct().collect())
    written = []
    for stamp in stamps:
        folder = f"{path.rstrip('/')}/studies_{stamp}.ndjson"
        (
            records.filter(F.col(batch_col) == stamp)
            .select(line.alias("value"))
            .write.mode("errorifexists")
            .option("compression", "gzip")
            .text(folder)
        )
        written.append(folder)
    return written


_BATCH_FILE = r"/(studies_[^/]*\.ndjson)(/|$)"


def batch_file_names(spark: SparkSession, path: str) -> DataFrame:
    """file_name of the batch files under path. They are listed, not read."""
    found = spark.read.format("binaryFile").load(f"{path.rstrip('/')}/studies_*.ndjson").select("path")
    return found.select(F.regexp_extract("path", _BATCH_FILE, 1).alias("file_name")).distinct()


def read_batch_files(spark: SparkSession, path: str, names: list[str] | None = None) -> DataFrame:
    """Lines of the batch files under path as (file_name, line_no, line),
    the shape of the batch_lines table. A batch file is a file or a folder
    named studies_*.ndjson; gzipped parts are read transparently. Line
    numbers are unknown without reading files serially and are NULL. names
    limits the reading to some of the files."""
    raw = spark.read.text([f"{path.rstrip('/')}/{name}" for name in names or ["studies_*.ndjson"]])
    file_path = F.col("_metadata.file_path")
    # The batch file is the first path element named studies_*.ndjson: the
    # file itself, or the folder holding a written batch's parts.
    name = F.regexp_extract(file_path, _BATCH_FILE, 1)
    return raw.select(name.alias("file_name"), F.lit(None).cast("int").alias("line_no"), F.col("value").alias("line"))


def read_ndjson_lines(spark: SparkSession, path: str) -> DataFrame:
    """Lines of NDJSON files (gzipped or not) under a folder, as
    (file_name, line), with the name of each part file."""
    return spark.read.text(path).select(
        F.col("_metadata.file_name").alias("file_name"), F.col("value").alias("line")
    )
