"""Incremental fact extraction and the checks around it.

Pending work is decided by an anti join against the facts table, prompts are
plain string expressions, and the model call is the only Python step
(complete_structured). Results are appended in bounded, separately
committed chunks, so a stopped run loses at most one chunk and a restart
extracts only the keys still pending.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from eligo.functions.columns import at_time, batch_time, int_half_up, ratio_half_up
from eligo.operators.complete import Backend, complete_structured
from eligo.operators.sections import chars_of
from eligo.spec import (
    CHARS_PER_TOKEN,
    CLINICAL_FACTS,
    FULL_TEXT_FALLBACK,
    KEY,
    OUTPUT_TOKENS_PER_STUDY,
    SPLIT_SECTIONS,
    FactSpec,
)

# Prompt pieces: the labels around the two sections, and the notice placed
# before irregular full text.
INCLUSION_LABEL = "INCLUSION SECTION:\n"
EXCLUSION_LABEL = "\n\nEXCLUSION SECTION:\n"
IRREGULAR_NOTICE = (
    "FULL ELIGIBILITY CRITERIA (structure is irregular; identify inclusion vs exclusion yourself):\n"
)


def pending_rows(criteria: DataFrame, facts: DataFrame) -> DataFrame:
    """Criteria rows whose key has no facts row yet (any row, failed ones
    included). Pending is decided by key alone: a changed text does not make
    a key pending again (see stale_facts)."""
    return criteria.join(facts.select(KEY), KEY, "left_anti")


def due_rows(criteria: DataFrame, facts: DataFrame, inputs: DataFrame, spec: FactSpec = CLINICAL_FACTS) -> DataFrame:
    """Criteria rows to extract, with the reason: NEW (no facts row), FAILED
    (only failed calls) or CHANGED (the latest answer was read from another
    text). inputs has the criteria_sha256 of the text behind each answer; an
    answer that it lacks is taken as current."""
    per_key = facts.groupBy(KEY).agg(F.max(F.when(~all_facts_null(spec), F.col("extracted_at"))).alias("extracted_at"), F.lit(True).alias("_tried"))
    read = inputs.groupBy(KEY, "extracted_at").agg(F.max("criteria_sha256").alias("_read"))
    known = per_key.join(read, [KEY, "extracted_at"], "left")
    reason = (
        F.when(F.col("_tried").isNull(), "NEW").when(F.col("extracted_at").isNull(), "FAILED")
        .when(F.col("_read") != F.sha2("criteria_text", 256), "CHANGED")
    )
    due = criteria.join(known, KEY, "left").withColumn("reason", reason)
    return due.where("reason is not null").select(*criteria.columns, "reason")


def extraction_path(flag: Column) -> Column:
    return F.when(flag, F.lit(FULL_TEXT_FALLBACK)).otherwise(F.lit(SPLIT_SECTIONS))


def criteria_block(criteria: DataFrame) -> Column:
    flagged = F.col("needs_llm_split")
    split = F.concat(
        F.lit(INCLUSION_LABEL), F.coalesce(F.col("inclusion_text"), F.lit("")),
        F.lit(EXCLUSION_LABEL), F.coalesce(F.col("exclusion_text"), F.lit("")),
    )
    full = F.concat(F.lit(IRREGULAR_NOTICE), F.coalesce(F.col("criteria_text"), F.lit("")))
    return F.when(flagged, full).otherwise(split)


def build_prompts(criteria: DataFrame, spec: FactSpec = CLINICAL_FACTS) -> DataFrame:
    """nct_id, extraction_path, criteria_block and the full prompt (the
    instruction, then the block)."""
    return criteria.select(
        KEY,
        extraction_path(F.col("needs_llm_split")).alias("extraction_path"),
        criteria_block(criteria).alias("criteria_block"),
    ).withColumn("prompt", F.concat(F.lit(spec.instruction), F.col("criteria_block")))


def _input_chars(criteria: DataFrame, with_fallback: bool) -> Column:
    split = F.coalesce(chars_of(criteria, "inclusion"), F.lit(0)) + F.coalesce(chars_of(criteria, "exclusion"), F.lit(0))
    if not with_fallback:
        return split
    full = F.when(F.col("needs_llm_split"), F.coalesce(chars_of(criteria, "criteria"), F.lit(0))).otherwise(0)
    return split + full


def estimate_cost(criteria: DataFrame) -> DataFrame:
    """Token estimate over all criteria rows, before any model call."""
    agg = criteria.agg(
        F.count(F.lit(1)).alias("trials_to_extract"),
        F.sum(_input_chars(criteria, True)).alias("_all"),
        F.sum(_input_chars(criteria, False)).alias("_sections"),
    )
    millions = ratio_half_up(F.coalesce(F.col("_sections"), F.lit(0)), F.lit(CHARS_PER_TOKEN * 1_000_000), 3)
    return agg.select(
        "trials_to_extract",
        int_half_up(F.coalesce(F.col("_all"), F.lit(0)), CHARS_PER_TOKEN).alias("est_input_tokens"),
        (F.col("trials_to_extract") * OUTPUT_TOKENS_PER_STUDY).cast("long").alias("est_output_tokens"),
        millions.alias("est_input_millions"),
    )


def estimate_remaining(pending_criteria: DataFrame) -> DataFrame:
    """Token estimate over the pending rows only."""
    agg = pending_criteria.agg(
        F.count(F.lit(1)).alias("trials_to_extract"),
        F.sum(_input_chars(pending_criteria, True)).alias("_all"),
    )
    return agg.select(
        "trials_to_extract",
        int_half_up(F.coalesce(F.col("_all"), F.lit(0)), CHARS_PER_TOKEN).alias("est_input_tokens"),
        (F.col("trials_to_extract") * OUTPUT_TOKENS_PER_STUDY).cast("long").alias("est_output_tokens"),
    )


_NUMBER_TEXT = r"^\s*[+-]?(\d+(\.\d*)?|\.\d+)\s*$"
_NUMERIC_TYPES = r"^(TINYINT|SMALLINT|INT|BIGINT|FLOAT|DOUBLE|DECIMAL)"


def typed_facts(response: Column, spec: FactSpec = CLINICAL_FACTS,
                path: str = "$.structured_output[0].raw_message", parsed: bool = False) -> list[Column]:
    """The facts of a response JSON text as typed columns.

    Numbers: a JSON number, or text that reads as a decimal number; anything
    else gives NULL. Booleans: JSON true or false only. A NULL or
    unparsable response gives NULL for every fact. With parsed, response is
    already a variant (see with_typed_facts).
    """
    v = response if parsed else F.try_parse_json(response)
    cols = []
    for f in spec.facts:
        x = F.try_variant_get(v, f"{path}.{f.name}", "variant")
        kind = F.schema_of_variant(x)
        if f.kind == "number":
            as_text = F.try_variant_get(x, "$", "string")
            value = (
                F.when(kind.rlike(_NUMERIC_TYPES), F.try_variant_get(x, "$", "double"))
                .when((kind == "STRING") & as_text.rlike(_NUMBER_TEXT), F.trim(as_text).cast("double"))
            )
        else:
            value = F.when(kind == "BOOLEAN", F.try_variant_get(x, "$", "boolean"))
        cols.append(value.alias(f.name))
    return cols


def with_typed_facts(df: DataFrame, response_col: str, keep: list[str],
                     spec: FactSpec = CLINICAL_FACTS) -> DataFrame:
    """keep columns plus the typed facts of response_col, parsing each
    response once (as a generator output, which Catalyst never copies back
    into the seven fact expressions)."""
    parsed = df.select(*keep, F.inline(F.array(F.struct(F.try_parse_json(F.col(response_col)).alias("_r")))))
    return parsed.select(*keep, *typed_facts(F.col("_r"), spec, parsed=True))


def all_facts_null(spec: FactSpec = CLINICAL_FACTS) -> Column:
    cond = F.lit(True)
    for n in spec.names:
        cond = cond & F.col(n).isNull()
    return cond


def extract_rows(prompts: DataFrame, backend: Backend, now: datetime, spec: FactSpec = CLINICAL_FACTS,
                 spread: bool = True) -> DataFrame:
    """Facts rows for prompt rows: one model call per row, then typed."""
    answered = complete_structured(prompts.select(KEY, "extraction_path", "prompt"), "prompt", backend, spec, spread=spread)
    typed = with_typed_facts(answered, "response", [KEY, "extraction_path"], spec)
    return typed.select(
        KEY, *spec.names, "extraction_path", at_time(now).alias("extracted_at"),
    )


def extraction_health(facts: DataFrame) -> DataFrame:
    """Per extraction path: rows and rows whose facts are all NULL (failed
    calls; five facts suffice, as a valid answer never has a NULL boolean)."""
    failed = (
        F.col("min_bmi").isNull() & F.col("max_bmi").isNull() & F.col("hba1c_threshold").isNull()
        & F.col("requires_diabetes").isNull() & F.col("excludes_diabetes").isNull()
    )
    return facts.groupBy("extraction_path").agg(
        F.count(F.lit(1)).alias("n"), F.count_if(failed).alias("all_null_rows")
    )


def reconcile_counts(criteria: DataFrame, facts: DataFrame) -> DataFrame:
    """Criteria rows, facts rows, pending rows and whether the counts match.

    The three counts come from one pass: criteria keys carry a marker, facts
    rows are pre-aggregated per key, and a full outer join on the key gives
    every number without a cross join."""
    c = criteria.groupBy(KEY).agg(F.count(F.lit(1)).alias("_c"))
    f = facts.groupBy(KEY).agg(F.count(F.lit(1)).alias("_f"))
    j = c.join(f, KEY, "full_outer")
    return j.agg(
        F.coalesce(F.sum("_c"), F.lit(0)).cast("long").alias("criteria_rows"),
        F.coalesce(F.sum("_f"), F.lit(0)).cast("long").alias("facts_rows"),
        F.coalesce(F.sum(F.when(F.col("_f").isNull(), F.col("_c"))), F.lit(0)).cast("long").alias("pending"),
    ).withColumn("counts_match", F.col("criteria_rows") == F.col("facts_rows"))


def failed_extractions(criteria: DataFrame, facts: DataFrame, spec: FactSpec = CLINICAL_FACTS) -> DataFrame:
    """Keys with criteria whose facts rows are all failed calls."""
    per_key = facts.groupBy(KEY).agg(
        F.count(F.lit(1)).alias("failed_rows"),
        F.count_if(~all_facts_null(spec)).alias("_ok"),
        F.max("extracted_at").alias("last_failed_at"),
    ).filter(F.col("_ok") == 0)
    keys = criteria.select(KEY).distinct()
    return per_key.join(keys, KEY, "left_semi").select(KEY, "failed_rows", "last_failed_at")


def current_facts(facts: DataFrame) -> DataFrame:
    """Per key, the distinct rows carrying its greatest extracted_at.

    A partial aggregate finds each key's latest time; a semi join on (key,
    time) keeps those rows and dropDuplicates removes exact copies."""
    latest = facts.groupBy(KEY).agg(F.max("extracted_at").alias("extracted_at"))
    return facts.join(latest, [KEY, "extracted_at"], "left_semi").select(*facts.columns).dropDuplicates()


def compact(facts: DataFrame) -> DataFrame:
    """One row per key: its row with the greatest extracted_at (ties between
    differing rows resolved by the remaining columns, deterministically)."""
    order = [F.col("extracted_at").desc()] + [F.col(c).asc_nulls_first() for c in facts.columns if c not in (KEY, "extracted_at")]
    w = Window.partitionBy(KEY).orderBy(*order)
    return facts.withColumn("_rn", F.row_number().over(w)).filter(F.col("_rn") == 1).drop("_rn")


def stale_facts(versions: DataFrame, facts: DataFrame) -> DataFrame:
    """Keys whose criteria text changed after their facts were extracted.

    versions has one row per (nct_id, source_batch) with criteria_sha256. For
    each key with facts: seen_batch is the latest batch stamped at or before
    its latest extraction, current_batch its latest batch; the key is stale
    when the two texts' digests differ (NULL-safe)."""
    ext = facts.groupBy(KEY).agg(F.max("extracted_at").alias("extracted_at"))
    v = versions.join(ext, KEY, "inner")
    seen_ok = batch_time(F.col("source_batch")) <= F.col("extracted_at")
    ver = F.struct(F.col("source_batch").alias("b"), F.col("criteria_sha256").alias("t"))
    per_key = v.groupBy(KEY, "extracted_at").agg(
        F.max(F.when(seen_ok, ver)).alias("_seen"),
        F.max(ver).alias("_cur"),
    )
    return per_key.filter(
        F.col("_seen").isNotNull() & ~F.col("_seen.t").eqNullSafe(F.col("_cur.t"))
    ).select(
        KEY, "extracted_at", F.col("_seen.b").alias("seen_batch"), F.col("_cur.b").alias("current_batch")
    )
