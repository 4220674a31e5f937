"""Modelling: typed columns out of the registry documents."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from eligo.functions.columns import ascii_lower
from eligo.spec import KEY, LAST_UPDATE_PATH, TRIAL_FIELDS, PayloadField

TRIAL_COLUMNS = [KEY] + [f.column for f in TRIAL_FIELDS] + ["source_batch", "ingested_at"]


def field_map(fields: tuple[PayloadField, ...] | list[PayloadField] = TRIAL_FIELDS) -> dict[str, tuple[str, str]]:
    return {f.column: (f.path, f.type) for f in fields}


def flatten_payload(raw: DataFrame, fields: tuple[PayloadField, ...] = TRIAL_FIELDS) -> DataFrame:
    """One typed column per payload path, plus key and lineage.

    Absent paths and JSON null give NULL, arrays stay arrays (an empty one
    stays empty) and no row is dropped. Values that do not fit their type
    give NULL instead of failing the job.
    """
    cols = [F.col(KEY)]
    for f in fields:
        cols.append(F.try_variant_get(F.col("payload"), f.path, f.type).alias(f.column))
    extra = [c for c in ("source_batch", "ingested_at") if c in raw.columns]
    return raw.select(*cols, *extra)


def preview(current: DataFrame, n: int = 20) -> DataFrame:
    """The n current records with the smallest keys, as a readable row."""
    return current.orderBy(KEY).limit(n).select(
        KEY, "title", "study_type", "phases", "status", "conditions", "min_age", "max_age",
        "sex", "healthy_volunteers",
    )


PREVIEW_FIELDS = {
    "title": ("$.protocolSection.identificationModule.briefTitle", "string"),
    "study_type": ("$.protocolSection.designModule.studyType", "string"),
    "phases": ("$.protocolSection.designModule.phases", "array<string>"),
    "status": ("$.protocolSection.statusModule.overallStatus", "string"),
    "conditions": ("$.protocolSection.conditionsModule.conditions", "array<string>"),
    "min_age": ("$.protocolSection.eligibilityModule.minimumAge", "string"),
    "max_age": ("$.protocolSection.eligibilityModule.maximumAge", "string"),
    "sex": ("$.protocolSection.eligibilityModule.sex", "string"),
    "healthy_volunteers": ("$.protocolSection.eligibilityModule.healthyVolunteers", "boolean"),
}

SELECT_FIELDS = {
    "title": ("$.protocolSection.identificationModule.briefTitle", "string"),
    "conditions": ("$.protocolSection.conditionsModule.conditions", "array<string>"),
    "study_type": ("$.protocolSection.designModule.studyType", "string"),
    "phases": ("$.protocolSection.designModule.phases", "array<string>"),
    "last_update": (LAST_UPDATE_PATH, "string"),
    "overall_status": ("$.protocolSection.statusModule.overallStatus", "string"),
}


def select_studies(current: DataFrame, condition: str | None = "obesity",
                   study_type: str | None = "INTERVENTIONAL",
                   phases: list[str] | None = ("PHASE2", "PHASE3"),
                   limit: int = 2000, statuses: list[str] | None = None) -> DataFrame:
    """Studies matching optional filters, most recently updated first.

    condition matches as an ASCII-case-insensitive substring of any
    condition name; study_type exactly; phases when any element is shared;
    statuses when the overall status is one of them.
    A missing path fails its filter. Ties on the update date go by key.
    """
    df = current
    if condition is not None:
        needle = condition.lower()
        df = df.filter(
            F.coalesce(F.exists("conditions", lambda c: F.instr(ascii_lower(c), needle) > 0), F.lit(False))
        )
    if study_type is not None:
        df = df.filter(F.col("study_type") == F.lit(study_type))
    if phases is not None:
        wanted = F.array(*[F.lit(p) for p in phases])
        df = df.filter(F.coalesce(F.arrays_overlap("phases", wanted), F.lit(False)))
    if statuses is not None:
        df = df.filter(F.col("overall_status").isin(list(statuses)))
    top = df.orderBy(F.col("last_update").desc_nulls_last(), F.col(KEY).asc()).limit(limit)
    # Numbering happens after the cap, over at most `limit` rows.
    w = Window.orderBy(F.col("last_update").desc_nulls_last(), F.col(KEY).asc())
    return top.select(
        KEY, "title", "last_update", "overall_status", F.row_number().over(w).cast("int").alias("rank")
    )
