"""Ingestion jobs: saved pages to batch files, batch files to the raw study
table, and the modelled trials and criteria tables.

Jobs that write take an optional root folder for their tables; by default
each run gets a fresh folder under the session's shared checkpoint folder.
"""

from __future__ import annotations

import logging
from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from eligo.functions.columns import at_time
from eligo.operators import ingest, sections
from eligo.plans import corpus
from eligo.session import new_workspace, run_time
from eligo.sources import batches, pages, tables
from eligo.sources.store import SnapshotTable, write_once
from eligo.spec import KEY

log = logging.getLogger(__name__)

RAW_SCHEMA = T.StructType([
    T.StructField(KEY, T.StringType()),
    T.StructField("payload", T.VariantType()),
    T.StructField("source_batch", T.StringType()),
    T.StructField("ingested_at", T.TimestampNTZType()),
])


class LoadError(RuntimeError):
    pass


def check_keys(raw: DataFrame) -> None:
    audit = ingest.key_audit(raw).first()
    if not audit["keys_ok"]:
        raise LoadError(f"raw table has {audit['total_rows']} rows for {audit['distinct_keys']} keys")


def load_into(spark: SparkSession, raw: SnapshotTable, lines: DataFrame, now: datetime,
              only_newer: bool = False) -> dict:
    """Upsert the records of batch lines into a raw table snapshot.

    The new snapshot becomes current only when its write has succeeded and
    its keys are unique: a malformed line or a repeated key raises and leaves
    the table as it was. The lines are parsed and shuffled once, by that
    write; the key check and the inserted and updated counts read the stored
    rows (those this run stamped are the incoming ones).
    """
    had_target = raw.current_path() is not None
    target = raw.read(RAW_SCHEMA)
    if had_target:
        last = target.agg(F.max("ingested_at")).first()[0]
        if last is not None and last >= now:
            raise LoadError(f"run time {now} is not later than the table's last load {last}")
    incoming = ingest.latest_per_key(batches.records(lines)).select(KEY, "payload", "source_batch")
    raw.replace(ingest.upsert(target, incoming, now, only_newer=only_newer), label="raw", check=check_keys)
    snapshot = raw.read()
    stamped = snapshot.filter(F.col("ingested_at") == at_time(now)).select(KEY)
    if had_target:
        counts = ingest.upsert_counts(target, stamped).first().asDict()
    else:
        counts = {"inserted": stamped.count(), "updated": 0}
    counts.update(rows=snapshot.count())
    log.info("loaded batches: %s", counts)
    return counts


def load_batches(spark: SparkSession, tables_dir: str, root: str | None = None,
                 now: datetime | None = None) -> DataFrame:
    """Load every batch file into the keyed raw study table, keeping each
    study's latest record; running it again gives the same rows."""
    root = root or new_workspace(spark, "load_batches")
    raw = SnapshotTable(spark, f"{root}/raw")
    load_into(spark, raw, tables.batch_lines(spark, tables_dir), now or run_time())
    return raw.read()


def load_batch_files(spark: SparkSession, folder: str, root: str | None = None,
                     now: datetime | None = None, only_newer: bool = False) -> DataFrame:
    """Load batch files (studies_*.ndjson, gzipped or not) from a landing
    folder into the raw study table under root; with only_newer, a late
    older batch cannot overwrite newer rows. Returns the raw table."""
    root = root or new_workspace(spark, "load_batch_files")
    raw = SnapshotTable(spark, f"{root}/raw")
    load_into(spark, raw, pages.read_batch_files(spark, folder), now or run_time(), only_newer=only_newer)
    return raw.read()


def load_audit(spark: SparkSession, tables_dir: str, now: datetime | None = None) -> DataFrame:
    """Rows, keys, batches and load times of the loaded raw table, with the
    rows-equal-keys check."""
    raw = ingest.raw_rows(
        batches.record_fields(tables.batch_lines(spark, tables_dir), {}).withColumn("payload", F.lit(None)),
        now or run_time(),
    )
    return ingest.key_audit(raw)


def incremental_load_report(spark: SparkSession, tables_dir: str, cut: str = "20240630T235959Z",
                            root: str | None = None, now: datetime | None = None) -> DataFrame:
    """Load the batches in two runs split at a batch stamp, as after a stop,
    and report what the second run did and whether the result equals one
    load of everything."""
    root = root or new_workspace(spark, "incremental_load")
    now = now or run_time()
    lines = tables.batch_lines(spark, tables_dir)
    recs = batches.records(lines)
    # File names are few beside their lines: sent to every task, they leave
    # the lines where they are, also when one file holds most of them.
    first_files = F.broadcast(write_once(recs.filter(F.col("source_batch") <= cut).select("file_name").distinct(), f"{root}/first_files"))
    part1 = lines.join(first_files, "file_name", "left_semi")
    part2 = lines.join(first_files, "file_name", "left_anti")
    staged = SnapshotTable(spark, f"{root}/raw")
    load_into(spark, staged, part1, now)
    second = load_into(spark, staged, part2, max(run_time(), now + timedelta(microseconds=1)))
    # One load of everything, compared without storing it: the latest
    # record per key of all lines, joined to the staged table on the key.
    # Digests stand for the payloads, so that no document is shuffled.
    digest = F.sha2(F.to_json("payload"), 256)
    once = ingest.latest_per_key(recs.select(KEY, "source_batch", "line_hash", digest.alias("q")))
    a = staged.read().select(KEY, digest.alias("p"), "source_batch")
    b = once.select(KEY, "q", F.col("source_batch").alias("sb"))
    diff = a.join(b, KEY, "full_outer").filter(
        ~F.col("p").eqNullSafe(F.col("q")) | ~F.col("source_batch").eqNullSafe(F.col("sb"))
    )
    same = diff.limit(1).count() == 0
    return spark.createDataFrame(
        [(int(second["inserted"]), int(second["updated"]), int(second["rows"]), same)],
        "inserted bigint, updated bigint, total_after bigint, same_as_one_load boolean",
    )


def build_trials(spark: SparkSession, tables_dir: str, root: str | None = None,
                 now: datetime | None = None) -> DataFrame:
    """Replace the trials table: typed columns of each study's current record."""
    root = root or new_workspace(spark, "build_trials")
    table = SnapshotTable(spark, f"{root}/trials")
    table.replace(corpus.trials(spark, tables_dir, now or run_time()), label="trials")
    return table.read()


class SplitError(RuntimeError):
    pass


def check_split(criteria: DataFrame) -> None:
    inv = sections.split_invariants(criteria).first()
    if inv["split_but_flagged"] or inv["unsplit_but_unflagged"]:
        raise SplitError(f"split invariant violated: {inv.asDict()}")


def build_criteria(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """Replace the criteria table, after checking the split invariant on it."""
    root = root or new_workspace(spark, "build_criteria")
    table = SnapshotTable(spark, f"{root}/criteria")
    table.replace(corpus.criteria(spark, tables_dir), label="criteria", check=check_split)
    return table.read()


# DuckDB SQL over api_pages giving the studies pages_to_batch keeps and their
# order within each run (keys and order only; payloads are compared as JSON
# elsewhere). Used as an independent check of the job.
PAGE_RECORD_ORDER_SQL = """
WITH page_studies AS (
    SELECT fetch_run, page_no, generate_subscripts(studies, 1) - 1 AS position, unnest(studies) AS study
    FROM (SELECT fetch_run, page_no, json_extract(body, '$.studies[*]') AS studies FROM api_pages)
),
keyed AS (
    SELECT fetch_run, page_no, position,
           json_extract_string(study, '$.protocolSection.identificationModule.nctId') AS nct_id
    FROM page_studies
),
firsts AS (
    SELECT * FROM keyed WHERE nct_id IS NOT NULL AND nct_id <> ''
    QUALIFY row_number() OVER (PARTITION BY fetch_run, nct_id ORDER BY page_no, position) = 1
),
numbered AS (
    SELECT fetch_run AS source_batch, nct_id,
           row_number() OVER (PARTITION BY fetch_run ORDER BY page_no, position)::INTEGER AS seq
    FROM firsts
)
SELECT source_batch, nct_id, seq FROM numbered WHERE seq <= 2000
"""


def write_fetched(api_pages: DataFrame, limit: int | None, root: str) -> DataFrame:
    """Store the keyed records of saved pages under root, also as one batch file
    per fetch run, and log how many studies each run wrote and skipped."""
    studies = pages.page_studies(api_pages)
    kept = write_once(ingest.records_from_pages(studies, limit), f"{root}/kept")
    for folder in pages.write_ndjson_batches(kept, f"{root}/batches"):
        log.info("wrote %s", folder)
    for r in ingest.page_counts(studies, limit).collect():
        log.info("batch %s: %d written, %d skipped", r["fetch_run"], r["written"], r["skipped"])
    return kept


def pages_to_batch(spark: SparkSession, tables_dir: str, limit: int = 2000, root: str | None = None) -> DataFrame:
    """Turn each fetch run's saved pages into a batch of keyed records and
    write it as gzipped NDJSON. Returns the kept records with their order."""
    kept = write_fetched(tables.api_pages(spark, tables_dir), limit, root or new_workspace(spark, "pages_to_batch"))
    return kept.select("source_batch", KEY, "seq", "payload")


def page_skips(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Studies in saved pages that a batch cannot take, with the reason."""
    return ingest.page_skips(pages.page_studies(tables.api_pages(spark, tables_dir)))
