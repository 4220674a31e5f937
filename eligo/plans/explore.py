"""Jobs that describe the batch lines rather than build tables: study
history, previews, profiles, validation and split reports. Each takes a
session and the folder holding the tables; only invalid_batch_lines writes
(its quarantine)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eligo.operators import ingest, model, profile, sections
from eligo.plans import corpus
from eligo.session import new_workspace
from eligo.sources import batches, tables
from eligo.sources.store import write_once
from eligo.spec import KEY, PROTOCOL_PATH

STATUS_PATH = "$.protocolSection.statusModule.overallStatus"
ENROLLMENT_PATH = "$.protocolSection.designModule.enrollmentInfo.count"


def study_batch_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per study: distinct batches, lines, first and latest batch."""
    recs = batches.record_fields(tables.batch_lines(spark, tables_dir), {})
    return ingest.batch_history(recs)


def batch_upsert_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per batch: lines, distinct keys, repeats, and what a batch-by-batch
    load would insert and update."""
    recs = batches.record_fields(tables.batch_lines(spark, tables_dir), {})
    return ingest.batch_upsert_counts(recs)


def study_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per study and consecutive pair of batches: did status, enrolment or
    criteria text change? Texts are compared by their SHA-256."""
    fields = {
        "status": (STATUS_PATH, "string"),
        "enrollment": (ENROLLMENT_PATH, "bigint"),
        "criteria": corpus.CRITERIA_FIELD["criteria_text"],
    }
    recs = batches.record_fields(tables.batch_lines(spark, tables_dir), fields)
    recs = recs.withColumn("criteria", F.sha2("criteria", 256))
    versions = ingest.one_row_per_version(recs, list(fields))
    ch = ingest.consecutive_changes(versions, list(fields))
    return ch.select(
        KEY, "from_batch", "to_batch",
        F.col("status_old").alias("old_status"), F.col("status_new").alias("new_status"),
        (~F.col("status_old").eqNullSafe(F.col("status_new"))).alias("status_changed"),
        (~F.col("enrollment_old").eqNullSafe(F.col("enrollment_new"))).alias("enrollment_changed"),
        (~F.col("criteria_old").eqNullSafe(F.col("criteria_new"))).alias("criteria_changed"),
    )


def select_studies(spark: SparkSession, tables_dir: str, condition: str | None = "obesity",
                   study_type: str | None = "INTERVENTIONAL", phases: list[str] | None = ("PHASE2", "PHASE3"),
                   limit: int = 2000, statuses: list[str] | None = None) -> DataFrame:
    """Studies by condition, study type, phase and status, most recently updated first, up to a cap."""
    cur = corpus.current_fields(spark, tables_dir, model.SELECT_FIELDS)
    return model.select_studies(cur, condition, study_type, list(phases) if phases else phases, limit, statuses)


def select_by_status(spark: SparkSession, tables_dir: str, condition: str = "obesity",
                     statuses: list[str] | None = ("RECRUITING", "COMPLETED")) -> DataFrame:
    """All studies on a condition whose current record has one of the statuses (any, with None)."""
    from eligo.functions.columns import ascii_lower

    cur = corpus.current_fields(spark, tables_dir, model.SELECT_FIELDS)
    named = F.exists("conditions", lambda c: F.instr(ascii_lower(c), condition.lower()) > 0)
    found = cur.filter(F.coalesce(named, F.lit(False)))
    if statuses is not None:
        found = found.filter(F.col("overall_status").isin(list(statuses)))
    return found.select(KEY, "title", "overall_status", "last_update")


def study_document(spark: SparkSession, tables_dir: str, nct_id: str | None = None) -> DataFrame:
    """One study's whole current document, for reading; the first study by key if none is named."""
    records = batches.records(tables.batch_lines(spark, tables_dir))
    if nct_id is None:
        nct_id = records.agg(F.min(KEY)).first()[0]
    return ingest.latest_per_key(records.filter(F.col(KEY) == F.lit(nct_id))).select(KEY, "source_batch", "payload")


def preview_studies(spark: SparkSession, tables_dir: str, n: int = 20) -> DataFrame:
    """Key and nine readable payload fields of the first current records by key."""
    cur = corpus.current_fields(spark, tables_dir, model.PREVIEW_FIELDS)
    return model.preview(cur, n)


def invalid_batch_lines(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """Validate the batch lines before a load: write the lines a load would
    refuse or ignore to a quarantine folder and the rest to a loadable
    folder, in one pass, and list the quarantined lines with the reason."""
    from eligo.session import new_workspace

    root = root or new_workspace(spark, "invalid_batch_lines")
    marked = batches.line_reason(tables.batch_lines(spark, tables_dir))
    kind = F.when(F.col("reason").isNull(), F.lit("loadable")).otherwise(F.lit("quarantine"))
    marked.withColumn("kind", kind).write.partitionBy("kind").parquet(f"{root}/lines")
    quarantined = spark.read.parquet(f"{root}/lines").filter(F.col("kind") == "quarantine")
    return quarantined.select("file_name", "line_no", "reason")


def key_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which protocol modules the current records carry, and how often."""
    lines = tables.batch_lines(spark, tables_dir)
    recs = batches.records(lines)
    modules = F.map_keys(F.try_variant_get(F.col("payload"), PROTOCOL_PATH, "map<string,variant>"))
    slim = recs.select(KEY, "source_batch", "line_hash", modules.alias("module_keys"))
    cur = ingest.latest_per_key(slim)
    return profile.key_coverage(cur.select(F.coalesce(F.col("module_keys"), F.array().cast("array<string>")).alias("module_keys")))


def payload_path_profile(spark: SparkSession, tables_dir: str, depth: int = 12, root: str | None = None) -> DataFrame:
    """Which fields the study documents hold at every depth, in how many studies, and with which JSON types.

    depth is a first guess: it doubles until no document goes deeper."""
    root = root or new_workspace(spark, "payload_path_profile")
    records = ingest.latest_per_key(batches.records(tables.batch_lines(spark, tables_dir)))
    while True:
        found = write_once(profile.path_types(records, "payload", depth), f"{root}/depth-{depth}")
        if found.where(F.col("json_type") == profile.TOO_DEEP).isEmpty():
            return found
        depth *= 2


def phase_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Studies per trial phase; a multi-phase study counts once per phase."""
    cur = corpus.current_fields(spark, tables_dir, {"phases": (profile.PHASES_PATH, "array<string>")})
    return profile.element_counts(cur, "phases", "phase")


def study_type_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Studies per study type, NULL type included."""
    cur = corpus.current_fields(
        spark, tables_dir, {"study_type": ("$.protocolSection.designModule.studyType", "string")}
    )
    return profile.value_counts(cur, "study_type", "study_type")


def _present(spark: SparkSession, tables_dir: str, path: str) -> DataFrame:
    """Current records with a flag telling whether a path is present (JSON
    null counts as present: uncast, it is a non-NULL variant)."""
    return corpus.current_fields(spark, tables_dir, {"node": (path, "variant")}, {"present": F.col("node").isNotNull()})


def missing_phases(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Studies whose payload has no phases key at all."""
    return profile.missing_count(_present(spark, tables_dir, profile.PHASES_PATH), "present", "no_phase_key")


def criteria_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many studies carry the eligibility criteria text (JSON null and empty included)."""
    return profile.coverage(_present(spark, tables_dir, profile.CRITERIA_PATH), "present")


def criteria_length_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Length profile of the criteria texts and a characters/4 token estimate."""
    return profile.length_profile(corpus.measured_criteria(spark, tables_dir))


def criteria_marker_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How structured the criteria texts are: header phrases, bullet marks, texts with neither word."""
    fields = {"node": (profile.CRITERIA_PATH, "variant"), **corpus.CRITERIA_FIELD}
    flags = {"present": F.col("node").isNotNull(), **profile.text_markers(F.col("criteria_text"))}
    return profile.marker_counts(corpus.current_fields(spark, tables_dir, fields, flags).filter("present"))


def criteria_length_extremes(spark: SparkSession, tables_dir: str, k: int = 3) -> DataFrame:
    """The k longest and k shortest criteria texts, for reading by hand.

    Studies are ranked by length alone; only the chosen ones' texts are then
    taken from the batch lines."""
    chosen = profile.length_extremes(corpus.measured_criteria(spark, tables_dir), k)
    texts = batches.record_fields(tables.batch_lines(spark, tables_dir), corpus.CRITERIA_FIELD)
    found = texts.select(KEY, "line_hash", "criteria_text").join(chosen, [KEY, "line_hash"])
    return found.groupBy("side", "rank", KEY, "chars").agg(F.max("criteria_text").alias("criteria"))


def condition_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Studies listing each condition name, names compared exactly."""
    cur = corpus.current_fields(spark, tables_dir, {"conditions": model.SELECT_FIELDS["conditions"]})
    return profile.element_counts(cur, "conditions", "condition")


def approx_criteria_length_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate criteria length quantiles (sketch-based) for capacity and cost planning."""
    return profile.approx_quantiles(corpus.criteria_sizes(spark, tables_dir), "criteria_chars")


def approx_distinct_studies_per_batch(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate distinct studies per batch (HyperLogLog++), cheap at any scale."""
    recs = batches.record_fields(tables.batch_lines(spark, tables_dir), {})
    return profile.approx_distinct_per_group(recs, "source_batch", KEY, "approx_keys")


def approx_top_conditions(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """The ten most common condition names among current studies."""
    cur = corpus.current_fields(spark, tables_dir, {"conditions": model.SELECT_FIELDS["conditions"]})
    return profile.top_values(cur, "conditions", "condition", "approx_n", k)


# Splitting reports.

def split_sections_lenient(spark: SparkSession, tables_dir: str) -> DataFrame:
    """First-version splitter: best-effort sections and a five-way method for every text."""
    return corpus.criteria_lenient(spark, tables_dir)


def split_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows and share per final split method and flag."""
    return sections.split_report(corpus.criteria_sizes(spark, tables_dir))


def split_report_lenient(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows, share and mean section lengths per lenient split method."""
    return sections.split_report_lenient(sections.split_sizes_lenient(corpus.measured_criteria(spark, tables_dir)))


def unsplit_rows(spark: SparkSession, tables_dir: str, n: int = 20) -> DataFrame:
    """The texts the lenient splitter could not split cleanly, first rows by key."""
    return sections.unsplit_rows(corpus.criteria_lenient(spark, tables_dir), n)


def split_text_loss(spark: SparkSession, tables_dir: str, keep: float = 0.8) -> DataFrame:
    """Clean splits that keep less than `keep` of their text (a check that splitting loses nothing)."""
    return sections.split_text_loss(corpus.criteria_sizes(spark, tables_dir), keep)


def split_invariants(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows split yet flagged, and unsplit yet unflagged; both must be zero."""
    return sections.split_invariants(corpus.criteria_sizes(spark, tables_dir))


def spot_check(spark: SparkSession, tables_dir: str, n: int = 8, width: int = 90, seed: str = "") -> DataFrame:
    """A reproducible pseudo-random look at a few clean splits, with the start of each section."""
    return sections.spot_check(corpus.criteria(spark, tables_dir), n, width, seed)


def fallback_queue(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Studies routed to full-text extraction, with the lenient method that explains why."""
    return sections.fallback_reasons(corpus.measured_criteria(spark, tables_dir))


def batch_change_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per batch: studies that reappeared and how many changed status,
    enrolment or criteria text; the criteria count sizes the re-extraction
    a batch makes necessary."""
    return ingest.change_summary(study_changes(spark, tables_dir))
