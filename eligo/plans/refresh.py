"""Refreshing tables from what is new: batch files that no run has loaded yet,
and criteria texts that no stored answer was read from."""

from __future__ import annotations

import logging
import uuid
from collections.abc import Callable
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from eligo.functions.columns import at_time, is_batch_file
from eligo.functions.rules import RuleBackend
from eligo.operators import extract, history, ingest, model, sections
from eligo.operators.complete import Backend
from eligo.plans import corpus
from eligo.plans.extraction import DEFAULT_CHUNK_ROWS, extract_in_chunks, facts_table
from eligo.plans.ingest import RAW_SCHEMA, check_split, write_fetched
from eligo.session import new_workspace, run_time
from eligo.sources import batches, pages, tables
from eligo.sources.store import AppendTable, SnapshotTable, write_once
from eligo.spec import KEY

log = logging.getLogger(__name__)

INSERTED, UPDATED, OUTDATED, KEPT = "INSERTED", "UPDATED", "OUTDATED", "KEPT"
OUTCOMES = "nct_id string, outcome string, previous_batch string, current_batch string"
FEW_FILES = 1000

INPUTS_SCHEMA = T.StructType([
    T.StructField(KEY, T.StringType()),
    T.StructField("extracted_at", T.TimestampNTZType()),
    T.StructField("criteria_sha256", T.StringType()),
])

TRACKED = {
    "overall_status": ("$.protocolSection.statusModule.overallStatus", "string"),
    "criteria_text": ("$.protocolSection.eligibilityModule.eligibilityCriteria", "string"),
}

HISTORY_SCHEMA = T.StructType([
    T.StructField(KEY, T.StringType()),
    T.StructField("load", T.LongType()),
    T.StructField("valid_from", T.StringType()),
    T.StructField("valid_to", T.StringType()),
    *[T.StructField(c, T.StringType()) for c in TRACKED],
    T.StructField("stamps", T.ArrayType(T.StringType())),
])


def studies_table(spark: SparkSession, root: str) -> AppendTable:
    """The raw study table of repeated loads: each load appends the records it accepts."""
    return AppendTable(spark, f"{root}/studies", RAW_SCHEMA)


def current_studies(studies: AppendTable) -> DataFrame:
    """Each study's record with the greatest batch."""
    return ingest.latest_per_key(studies.read(), tie="ingested_at")


def loaded_files(table: AppendTable) -> DataFrame:
    """Names of the batch files that committed loads of a table have read."""
    loads = [f"{table.root}/files/load={id_.rsplit('-', 1)[1]}" for id_ in table.committed()]
    if not loads:
        return table.spark.createDataFrame([], "file_name string")
    return table.spark.read.schema("file_name string").parquet(*loads)


def new_files(table: AppendTable, names: DataFrame, load: str) -> DataFrame:
    """The file names that no committed load of a table has read. They are
    written beside the table and count once a commit labelled ``load`` follows."""
    new = names.select("file_name").distinct().join(loaded_files(table), "file_name", "left_anti")
    return write_once(new, f"{table.root}/files/load={load}")


def only_files(lines: DataFrame, names: DataFrame) -> DataFrame:
    """The lines of the named files."""
    few = [r["file_name"] for r in names.limit(FEW_FILES + 1).collect()]
    if len(few) <= FEW_FILES:  # as a filter, the names reach the scan
        return lines.where(F.col("file_name").isin(few))
    return lines.join(names, "file_name", "left_semi")


def load_new_files(studies: AppendTable, names: DataFrame, read: Callable[[DataFrame], DataFrame], now: datetime) -> DataFrame:
    """Load the batch files that no earlier load has read; say what became of
    each study in them.

    names: file_name of every file there is. read: gives the lines of the files
    it is handed. A record replaces the stored one only if its batch is greater.
    The names lie beside the records, and the one commit of the records makes
    both count: a malformed line or a stop leaves the table and the list of files
    as they were. The work follows the new lines; of the stored table only keys
    and batches are read. Returns one row per study in the new files: outcome
    (INSERTED, UPDATED or OUTDATED), previous_batch and current_batch.
    """
    spark, load = studies.spark, uuid.uuid4().hex
    new = new_files(studies, names, load)
    if new.isEmpty():
        return spark.createDataFrame([], OUTCOMES)
    log.info("loading %d files", new.count())
    return accept_records(studies, ingest.latest_per_key(batches.records(read(new))), now, load)


def accept_records(studies: AppendTable, records: DataFrame, now: datetime, load: str) -> DataFrame:
    """Append those records (one per study) whose study is new or has an older
    batch stored, in a commit labelled ``load``. Returns the outcomes as load_new_files does."""
    incoming = records.select(KEY, "payload", "source_batch")
    stored = studies.read().groupBy(KEY).agg(F.max("source_batch").alias("previous_batch"))
    newer = F.col("source_batch") > F.col("previous_batch")
    outcome = F.when(F.col("previous_batch").isNull(), INSERTED).when(newer, UPDATED).otherwise(OUTDATED)
    judged = incoming.join(stored, KEY, "left").withColumn("outcome", outcome)
    judged = write_once(judged, f"{studies.root}/incoming/load={load}")
    accepted = judged.where(F.col("outcome") != OUTDATED).withColumn("ingested_at", at_time(now))
    studies.append(accepted, label=load)
    log.info("studies: %s", {r["outcome"]: r["count"] for r in judged.groupBy("outcome").count().collect()})
    return judged.select(
        KEY, "outcome", "previous_batch",
        F.when(F.col("outcome") == OUTDATED, F.col("previous_batch")).otherwise(F.col("source_batch")).alias("current_batch"),
    )


def load_new_lines(studies: AppendTable, lines: DataFrame, now: datetime) -> DataFrame:
    """load_new_files over a table of lines (file_name, line_no, line)."""
    return load_new_files(studies, batch_file_names(lines), lambda new: only_files(lines, new), now)


def batch_file_names(lines: DataFrame) -> DataFrame:
    return lines.where(is_batch_file(F.col("file_name"))).select("file_name")


def rebuild_models(studies: AppendTable, root: str, now: datetime) -> tuple[DataFrame, DataFrame]:
    """The trials and criteria tables under root, replaced if studies were
    loaded since they were built: their snapshots are named after that load."""
    loaded = (studies.committed() or ["-empty"])[-1].rsplit("-", 1)[1]
    trials, criteria = SnapshotTable(studies.spark, f"{root}/trials"), SnapshotTable(studies.spark, f"{root}/criteria")
    if not (trials.committed() or [""])[-1].endswith(loaded):
        trials.replace(model.flatten_payload(current_studies(studies)).withColumn("ingested_at", at_time(now)), label=loaded)
    if not (criteria.committed() or [""])[-1].endswith(loaded):
        criteria.replace(sections.split_sections(trials.read()), label=loaded, check=check_split)
    return trials.read(), criteria.read()


def load_new_batch_files(spark: SparkSession, folder: str, root: str, now: datetime | None = None) -> DataFrame:
    """load_new_files over a landing folder of batch files (studies_*.ndjson,
    gzipped or not); files loaded before are listed, not read."""
    return load_new_files(
        studies_table(spark, root), pages.batch_file_names(spark, folder),
        lambda new: pages.read_batch_files(spark, folder, [r["file_name"] for r in new.collect()]), now or run_time(),
    )


def refresh_new_files(spark: SparkSession, tables_dir: str, late: str = "20240701T000000Z", root: str | None = None,
                      now: datetime | None = None) -> DataFrame:
    """Load only the batch files that no earlier run has loaded, and list what that changed.

    The first run finds all files but those of the late batch; the second one
    finds them all, reads the late ones and gives the result."""
    studies = studies_table(spark, root or new_workspace(spark, "refresh_new_files"))
    lines, now = tables.batch_lines(spark, tables_dir), now or run_time()
    load_new_lines(studies, lines.where(~F.contains("file_name", F.lit(late))), now)
    return load_new_lines(studies, lines, now)


def inputs_table(spark: SparkSession, tables_dir: str, root: str) -> AppendTable:
    """The log of texts that extraction read: the given one plus rows appended under root."""
    return AppendTable(spark, f"{root}/extraction_inputs", INPUTS_SCHEMA, base=[tables.table_path(tables_dir, "extraction_inputs")])


def refresh_changed_facts(spark: SparkSession, tables_dir: str, backend: Backend | None = None, root: str | None = None,
                          now: datetime | None = None, chunk_rows: int = DEFAULT_CHUNK_ROWS) -> DataFrame:
    """Extract studies that have no answer yet, or whose criteria text changed since the model read it.

    Returns the rows this run appended to the facts, with the reason for each.
    The hash of every text goes to the log before its answer is stored, so an
    answer never lacks one; a run after a stop finds only what is still due."""
    root = root or new_workspace(spark, "refresh_changed_facts")
    facts, inputs = facts_table(spark, tables_dir, root), inputs_table(spark, tables_dir, root)
    work = f"{root}/refresh-{uuid.uuid4().hex}"
    due = write_once(extract.due_rows(corpus.criteria(spark, tables_dir), facts.read(), inputs.read()), f"{work}/due")
    log.info("due: %s", {r["reason"]: r["count"] for r in due.groupBy("reason").count().collect()})
    ids, _ = extract_in_chunks(spark, due, facts, backend or RuleBackend(), now or run_time(), work, chunk_rows, inputs=inputs)
    rows = facts.read_ids(ids)
    return rows.join(due.select(KEY, "reason"), KEY).select(KEY, "reason", *[c for c in rows.columns if c != KEY])


def refresh_from_search(spark: SparkSession, tables_dir: str, backend: Backend | None = None, root: str | None = None,
                        now: datetime | None = None, chunk_rows: int = DEFAULT_CHUNK_ROWS) -> DataFrame:
    """Take fetched search pages through to facts: load the studies that they
    return, then extract those whose criteria are new, failed before or changed.

    Each fetch run is written as a batch file. One row per returned study: what
    the load did with it (INSERTED, UPDATED, or KEPT if the stored record is as
    new), the batch stored before and after, and why it went to the model, if it
    did. A second run over the same pages keeps every study and repeats only failed calls."""
    root, now, load = root or new_workspace(spark, "refresh_from_search"), now or run_time(), uuid.uuid4().hex
    work, studies = f"{root}/search-{load}", studies_table(spark, root)
    load_new_lines(studies, tables.batch_lines(spark, tables_dir), now)
    fetched = write_fetched(tables.api_pages(spark, tables_dir), None, work)
    files = F.concat(F.lit("studies_"), "source_batch", F.lit(".ndjson")).alias("file_name")
    write_once(fetched.select(files).distinct(), f"{studies.root}/files/load={load}")
    outcomes = accept_records(studies, ingest.latest_per_key(fetched, tie="seq"), now, load)

    _, criteria = rebuild_models(studies, root, now)
    facts, inputs = facts_table(spark, tables_dir, root), inputs_table(spark, tables_dir, root)
    returned = criteria.join(outcomes.select(KEY), KEY, "left_semi")
    due = write_once(extract.due_rows(returned, facts.read(), inputs.read()), f"{work}/due")
    extract_in_chunks(spark, due, facts, backend or RuleBackend(), now, work, chunk_rows, inputs=inputs)
    kept = F.when(F.col("outcome") == OUTDATED, KEPT).otherwise(F.col("outcome"))
    return outcomes.withColumn("outcome", kept).join(due.select(KEY, F.col("reason").alias("due")), KEY, "left")


def history_table(spark: SparkSession, root: str) -> AppendTable:
    """Periods of every study; each load appends all periods of the studies it touches."""
    return AppendTable(spark, f"{root}/trial_history", HISTORY_SCHEMA)


def current_history(table: AppendTable) -> DataFrame:
    """The periods that each study's last load left."""
    rows = table.read()
    return rows.join(rows.groupBy(KEY).agg(F.max("load").alias("load")), [KEY, "load"], "left_semi")


def add_to_history(table: AppendTable, lines: DataFrame) -> None:
    """Add the batch files that the history lacks. Only studies named in them get
    new periods, so a late older batch splits or extends the ones it falls into."""
    load = uuid.uuid4().hex
    new = new_files(table, batch_file_names(lines), load)
    if new.isEmpty():
        return
    tracked = list(TRACKED)
    records = batches.record_fields(only_files(lines, new), TRACKED).where("source_batch is not null")
    versions = write_once(ingest.one_row_per_version(records, tracked), f"{table.root}/incoming/load={load}")
    known = current_history(table).join(versions.select(KEY), KEY, "left_semi")
    merged = history.periods(versions.unionByName(history.versions_of(known, tracked)), tracked)
    table.append(merged.withColumn("load", F.lit(len(table.committed())).cast("long")), label=load)


def build_trial_history(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """Which recruitment status and criteria text every study had, from which batch to which.

    For any batch stamp b, the rows with valid_from <= b and valid_to NULL or
    greater than b show the studies as they stood after that batch. Run again with
    the same root, it reads only batch files that are not in the history yet."""
    table = history_table(spark, root or new_workspace(spark, "build_trial_history"))
    add_to_history(table, tables.batch_lines(spark, tables_dir))
    return current_history(table).select(KEY, "valid_from", "valid_to", F.size("stamps").cast("long").alias("batches"), *TRACKED)
