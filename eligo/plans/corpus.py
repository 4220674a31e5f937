"""Shared building blocks of the jobs: the current record of each study,
the trials table and the criteria table, computed from the batch lines.

Each helper projects only the payload paths its caller needs before the
per-key shuffle, so a job that needs one field never shuffles whole
documents.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eligo.functions.columns import at_time
from eligo.operators import ingest, model, sections
from eligo.sources import batches, tables
from eligo.spec import KEY, TRIAL_FIELDS

CRITERIA_FIELD = {"criteria_text": ("$.protocolSection.eligibilityModule.eligibilityCriteria", "string")}


def current_fields(spark: SparkSession, tables_dir: str, fields: dict[str, tuple[str, str]],
                   derived: dict[str, Column] | None = None) -> DataFrame:
    """The current record (greatest source_batch) of each study, reduced to
    the given payload paths plus nct_id and source_batch.

    derived replaces the paths by columns computed from them before the
    per-study shuffle, so a flag or a length travels instead of a text.
    """
    recs = batches.record_fields(tables.batch_lines(spark, tables_dir), fields)
    if derived is not None:
        recs = recs.select(KEY, "source_batch", "line_hash", *[c.alias(name) for name, c in derived.items()])
    return ingest.latest_per_key(recs).drop("line_hash", "file_name")


def trials(spark: SparkSession, tables_dir: str, now: datetime | None = None,
           columns: list[str] | None = None) -> DataFrame:
    """The trials table: typed columns of each study's current record.

    columns limits the payload paths read (all by default); ingested_at is
    the run time when now is given, else NULL.
    """
    wanted = [f for f in TRIAL_FIELDS if columns is None or f.column in columns]
    cur = current_fields(spark, tables_dir, model.field_map(wanted))
    out = cur.select(KEY, *[f.column for f in wanted], "source_batch")
    stamp = at_time(now) if now is not None else F.lit(None).cast("timestamp_ntz")
    return out.withColumn("ingested_at", stamp)


def criteria(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The criteria table: each current criteria text split into sections."""
    cur = current_fields(spark, tables_dir, CRITERIA_FIELD)
    return sections.split_sections(cur)


def criteria_lenient(spark: SparkSession, tables_dir: str) -> DataFrame:
    cur = current_fields(spark, tables_dir, CRITERIA_FIELD)
    return sections.split_sections_lenient(cur)


def measured_criteria(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Length, header positions and section lengths of each study's current
    criteria text (see sections.measure); NULL where it has none."""
    recs = batches.record_fields(tables.batch_lines(spark, tables_dir), CRITERIA_FIELD)
    return ingest.latest_per_key(sections.measure(recs.drop("file_name", "line_no")))


def criteria_sizes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The criteria table with lengths in place of its texts."""
    return sections.split_sizes(measured_criteria(spark, tables_dir))
