"""Extraction jobs: prompts, cost estimates, model calls, the append-only
facts table and its upkeep.

The facts table is an AppendTable whose base is the given trial_facts
table (read, never modified) and whose new rows are committed chunks under
the job's root folder.
"""

from __future__ import annotations

import logging
import math
import uuid
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from eligo.functions.columns import at_time
from eligo.functions.rules import RuleBackend
from eligo.operators import extract, ingest, sections
from eligo.operators.complete import Backend, complete_structured
from eligo.plans import corpus
from eligo.session import new_workspace, run_time
from eligo.sources import batches, tables
from eligo.sources.store import AppendTable, write_once
from eligo.spec import CLINICAL_FACTS, FACTS_SCHEMA, KEY, FactSpec

log = logging.getLogger(__name__)

DEFAULT_CHUNK_ROWS = 100_000


def facts_table(spark: SparkSession, tables_dir: str, root: str) -> AppendTable:
    """The facts table of a run: the given trial_facts plus chunks appended
    under root."""
    return AppendTable(spark, f"{root}/facts", FACTS_SCHEMA, base=[tables.table_path(tables_dir, "trial_facts")])


DEFAULT_CALLS_PER_TASK = 1000


def in_small_tasks(prompts: DataFrame, path: str, calls_per_task: int = DEFAULT_CALLS_PER_TASK) -> DataFrame:
    """The prompts, stored under path and dealt to tasks of at most about
    calls_per_task calls, which is what a lost task repeats."""
    stored = write_once(prompts, path)
    least = stored.sparkSession.sparkContext.defaultParallelism
    return stored.repartition(max(least, math.ceil(stored.count() / calls_per_task)))


def extract_in_chunks(spark: SparkSession, todo: DataFrame, table: AppendTable, backend: Backend,
                      now: datetime, work: str, chunk_rows: int = DEFAULT_CHUNK_ROWS,
                      spec: FactSpec = CLINICAL_FACTS,
                      calls_per_task: int = DEFAULT_CALLS_PER_TASK,
                      inputs: AppendTable | None = None) -> tuple[list[str], int]:
    """Extract criteria rows and append the facts in committed chunks.

    The rows to do are stored once (the only pass over the batch lines);
    their count and token estimate are read from the stored rows. Prompts
    are then stored partitioned by a hash bucket of the key, so each chunk
    job reads only its own folder and the model never sees a row twice
    within a run. A stop loses at most the chunk in flight; a restart
    recomputes what is still to do from the table. Each chunk is spread
    over tasks of at most about calls_per_task prompts, so a lost or retried
    task repeats at most that many model calls. With inputs, the hash of each
    text is appended there before its chunk. Returns the committed chunk ids
    and the number of rows extracted.
    """
    tag = uuid.uuid4().hex[:8]
    stored = write_once(todo.select(KEY, "criteria_text", "inclusion_text", "exclusion_text", "needs_llm_split"),
                        f"{work}/todo-{tag}")
    n = stored.count()
    if n == 0:
        return [], 0
    log.info("to extract: %s", extract.estimate_remaining(stored).first().asDict())
    n_chunks = max(1, math.ceil(n / max(1, chunk_rows)))
    prompts = extract.build_prompts(stored, spec).drop("criteria_block")
    chunk = F.pmod(F.xxhash64(KEY), F.lit(n_chunks)).cast("int")
    prompts = prompts.withColumn("_chunk", chunk)
    path = f"{work}/prompts-{tag}"
    prompts.write.partitionBy("_chunk").parquet(path)
    tasks = max(1, math.ceil(math.ceil(n / n_chunks) / max(1, calls_per_task)))
    ids = []
    for c in range(n_chunks):
        part = spark.read.parquet(path).filter(F.col("_chunk") == c).repartition(tasks)
        if inputs is not None:
            read = stored.filter(chunk == c).select(KEY, at_time(now).alias("extracted_at"), F.sha2("criteria_text", 256).alias("criteria_sha256"))
            inputs.append(read, label=f"chunk{c:05d}")
        ids.append(table.append(extract.extract_rows(part, backend, now, spec, spread=False), label=f"chunk{c:05d}"))
        log.info("committed chunk %d of %d", c + 1, n_chunks)
    return ids, n


def _appended(spark: SparkSession, table: AppendTable, ids: list[str]) -> DataFrame:
    return table.read_ids(ids)


def pending_studies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Criteria rows without any facts row, with their split flag."""
    crit = corpus.criteria_sizes(spark, tables_dir)
    return extract.pending_rows(crit, tables.trial_facts(spark, tables_dir)).select(KEY, "needs_llm_split")


def build_prompts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The criteria block each study's model call receives."""
    return extract.build_prompts(corpus.criteria(spark, tables_dir)).select(KEY, "extraction_path", "criteria_block")


def estimate_extraction_cost(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Model input and output tokens for extracting every criteria row, before any call."""
    return extract.estimate_cost(corpus.criteria_sizes(spark, tables_dir))


def estimate_remaining_cost(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The same token estimate over the pending studies only."""
    crit = corpus.criteria_sizes(spark, tables_dir)
    return extract.estimate_remaining(extract.pending_rows(crit, tables.trial_facts(spark, tables_dir)))


def complete_structured_job(spark: SparkSession, tables_dir: str, backend: Backend | None = None,
                            root: str | None = None) -> DataFrame:
    """One model call per criteria row; stores and returns (nct_id,
    response), the response NULL where the call failed."""
    root = root or new_workspace(spark, "complete_structured")
    prompts = extract.build_prompts(corpus.criteria(spark, tables_dir)).select(KEY, "prompt")
    prompts = in_small_tasks(prompts, f"{root}/prompts")
    answered = complete_structured(prompts, "prompt", backend or RuleBackend(), spread=False)
    return write_once(answered.select(KEY, "response"), f"{root}/responses")


def extract_dry_run(spark: SparkSession, tables_dir: str, n: int = 20, seed: str = "",
                    backend: Backend | None = None) -> DataFrame:
    """Extraction on a small reproducible sample of clean rows, sections
    beside raw responses. Nothing is stored; the sample is cut before the
    model step, so only n calls are made per action."""
    crit = corpus.criteria(spark, tables_dir).filter(F.col("split_method") == sections.BOTH_HEADERS)
    from eligo.functions.columns import seeded_md5

    sample = crit.orderBy(seeded_md5(seed, F.col(KEY)), F.col(KEY)).limit(n)
    # The prompt is a column of the sampled rows themselves, so the sample
    # is taken once (no join back to it).
    prompt = F.concat(F.lit(CLINICAL_FACTS.instruction), extract.criteria_block(sample))
    prompts = sample.select(KEY, "inclusion_text", "exclusion_text", prompt.alias("prompt"))
    answered = complete_structured(prompts, "prompt", backend or RuleBackend())
    return answered.select(KEY, "inclusion_text", "exclusion_text", "response")


def extraction_health(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per extraction path, facts rows and failed (all-NULL) rows."""
    return extract.extraction_health(tables.trial_facts(spark, tables_dir))


def reconcile_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Criteria rows against facts rows after extraction, and how many are pending."""
    return extract.reconcile_counts(corpus.criteria_sizes(spark, tables_dir), tables.trial_facts(spark, tables_dir))


def failed_extractions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Studies whose extraction only ever failed, the targets of a retry."""
    return extract.failed_extractions(corpus.criteria_sizes(spark, tables_dir), tables.trial_facts(spark, tables_dir))


def compact_trial_facts(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """Write one current row per study as a new snapshot; the append-only
    table stays as it is."""
    from eligo.sources.store import SnapshotTable

    root = root or new_workspace(spark, "compact_trial_facts")
    table = SnapshotTable(spark, f"{root}/facts_current")
    table.replace(extract.compact(tables.trial_facts(spark, tables_dir)), label="compact")
    return table.read()


def criteria_versions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per (study, batch) with the SHA-256 of that batch's criteria
    text, enough to see a change without moving the text."""
    recs = batches.record_fields(tables.batch_lines(spark, tables_dir), corpus.CRITERIA_FIELD)
    hashed = recs.withColumn("criteria_sha256", F.sha2("criteria_text", 256)).drop("criteria_text")
    return ingest.one_row_per_version(hashed, ["criteria_sha256"])


def stale_facts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Studies whose criteria text changed after their facts were extracted."""
    return extract.stale_facts(criteria_versions(spark, tables_dir), tables.trial_facts(spark, tables_dir))


def extract_facts(spark: SparkSession, tables_dir: str, backend: Backend | None = None,
                  root: str | None = None, now: datetime | None = None,
                  chunk_rows: int = DEFAULT_CHUNK_ROWS) -> DataFrame:
    """Extract the seven facts for every pending study and append them with
    their path and the run time. Returns the rows this run appended."""
    root = root or new_workspace(spark, "extract_facts")
    now = now or run_time()
    table = facts_table(spark, tables_dir, root)
    crit = corpus.criteria(spark, tables_dir)
    pending = extract.pending_rows(crit, table.read())
    ids, _ = extract_in_chunks(spark, pending, table, backend or RuleBackend(), now, f"{root}/work", chunk_rows)
    return _appended(spark, table, ids)


def reextract_stale_facts(spark: SparkSession, tables_dir: str, backend: Backend | None = None,
                          root: str | None = None, now: datetime | None = None,
                          chunk_rows: int = DEFAULT_CHUNK_ROWS) -> DataFrame:
    """Re-extract studies whose criteria changed after their extraction,
    from the current criteria; returns the rows appended by this run."""
    root = root or new_workspace(spark, "reextract_stale_facts")
    now = now or run_time()
    table = facts_table(spark, tables_dir, root)
    stale = extract.stale_facts(criteria_versions(spark, tables_dir), table.read()).select(KEY)
    todo = corpus.criteria(spark, tables_dir).join(stale, KEY, "left_semi")
    ids, _ = extract_in_chunks(spark, todo, table, backend or RuleBackend(), now, f"{root}/work", chunk_rows)
    return _appended(spark, table, ids)


ATTEMPT_SCHEMA = "nct_id string, round int, succeeded boolean"


def retry_failed_extractions(spark: SparkSession, tables_dir: str, rounds: int = 3,
                             backend: Backend | None = None, root: str | None = None,
                             now: datetime | None = None) -> DataFrame:
    """Re-extract studies whose extraction only ever failed, in up to
    `rounds` rounds; each success is appended. One row per target with the
    calls made and whether one succeeded."""
    root = root or new_workspace(spark, "retry_failed_extractions")
    now = now or run_time()
    backend = backend or RuleBackend()
    table = facts_table(spark, tables_dir, root)
    work = f"{root}/retry-{uuid.uuid4().hex}"  # a rerun on the same root starts from the facts appended so far
    crit = corpus.criteria(spark, tables_dir)
    targets = extract.failed_extractions(crit, table.read()).select(KEY)
    crit = write_once(crit.join(targets, KEY, "left_semi"), f"{work}/targets")
    attempts_paths: list[str] = []
    for r in range(1, rounds + 1):
        done = (
            spark.read.schema(ATTEMPT_SCHEMA).parquet(*attempts_paths).filter(F.col("succeeded")).select(KEY)
            if attempts_paths else spark.createDataFrame([], "nct_id string")
        )
        remaining = crit.join(done, KEY, "left_anti")
        if remaining.limit(1).count() == 0:
            break
        prompts = in_small_tasks(extract.build_prompts(remaining), f"{work}/prompts-{r}")
        rows = extract.extract_rows(prompts, backend, now, spread=False)
        ok = ~extract.all_facts_null()
        # Store the round's results once; both the attempt log and the
        # appended successes read the stored rows, so each call runs once.
        stored = write_once(rows.withColumn("succeeded", ok), f"{work}/round-{r}")
        table.append(stored.filter(F.col("succeeded")).drop("succeeded"), label=f"retry{r}")
        attempt_path = f"{work}/attempts-{r}"
        stored.select(KEY, F.lit(r).alias("round"), "succeeded").write.parquet(attempt_path)
        attempts_paths.append(attempt_path)
    if not attempts_paths:
        return spark.createDataFrame([], "nct_id string, attempts int, succeeded boolean")
    log_df = spark.read.schema(ATTEMPT_SCHEMA).parquet(*attempts_paths)
    return log_df.groupBy(KEY).agg(
        F.count(F.lit(1)).cast("int").alias("attempts"), F.max("succeeded").alias("succeeded")
    )


REFRESH_SCHEMA = T.StructType([
    T.StructField(n, T.LongType()) for n in (
        "raw_rows", "trials_rows", "criteria_rows", "clean_rows", "fallback_rows", "pending_before",
        "facts_rows_after",
    )
])


def daily_refresh(spark: SparkSession, tables_dir: str, backend: Backend | None = None,
                  root: str | None = None, now: datetime | None = None,
                  chunk_rows: int = DEFAULT_CHUNK_ROWS) -> DataFrame:
    """Load new batches, rebuild trials and criteria from the loaded raw
    table, extract pending studies and report the stage counts.

    Each stage reads the table the previous stage stored. A rerun with the
    same root goes on where the last run ended: it reads only batch files that
    no run has loaded, rebuilds trials and criteria only if studies were loaded
    since, and extracts what is still pending.
    """
    from eligo.plans.refresh import current_studies, load_new_lines, rebuild_models, studies_table

    root = root or new_workspace(spark, "daily_refresh")
    now = now or run_time()
    studies = studies_table(spark, root)
    load_new_lines(studies, tables.batch_lines(spark, tables_dir), now)
    trials, crit = rebuild_models(studies, root, now)
    table = facts_table(spark, tables_dir, root)
    facts_before = table.read().count()
    pending = extract.pending_rows(crit, table.read())
    _, pending_before = extract_in_chunks(spark, pending, table, backend or RuleBackend(), now, f"{root}/work", chunk_rows)
    facts_after = table.read().count()
    if facts_after != facts_before + pending_before:
        raise RuntimeError(f"facts rows {facts_after} != {facts_before} + {pending_before}")
    c = crit.agg(
        F.count(F.lit(1)).alias("criteria_rows"),
        F.count_if(F.col("split_method") == sections.BOTH_HEADERS).alias("clean_rows"),
        F.count_if(F.col("needs_llm_split")).alias("fallback_rows"),
    ).first()
    row = (
        current_studies(studies).count(), trials.count(), c["criteria_rows"], c["clean_rows"], c["fallback_rows"],
        pending_before, facts_after,
    )
    return spark.createDataFrame([tuple(int(x) for x in row)], REFRESH_SCHEMA)


def backend_agreement(spark: SparkSession, tables_dir: str, backend: Backend | None = None,
                      root: str | None = None) -> DataFrame:
    """How often a backend agrees with the stored facts, per fact field.

    Runs the backend on the current criteria of every study whose latest
    stored facts are not a failed call, stores the answers once, and
    compares them field by field: a check to run before switching models.
    """
    from eligo.operators import evaluate

    root = root or new_workspace(spark, "backend_agreement")
    stored = extract.current_facts(tables.trial_facts(spark, tables_dir)).filter(~extract.all_facts_null())
    crit = corpus.criteria(spark, tables_dir).join(stored.select(KEY).distinct(), KEY, "left_semi")
    prompts = in_small_tasks(extract.build_prompts(crit), f"{root}/prompts")
    answers = write_once(extract.extract_rows(prompts, backend or RuleBackend(), run_time(), spread=False), f"{root}/answers")
    return evaluate.agreement(stored, answers)
