"""Ingestion: keep the latest record per study, upsert into the raw table,
and describe what each batch brings.

Every per-key step pre-aggregates before its shuffle (a partial aggregate, or
Spark's per-partition limit ahead of a rank filter), so a study that appears
in many batches or lines never lands whole in one task.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from eligo.functions.columns import at_time
from eligo.spec import KEY


def latest_per_key(records: DataFrame, key: str = KEY, version: str = "source_batch",
                   tie: str = "line_hash") -> DataFrame:
    """The row with the greatest version per key.

    Lines sharing a key and version are copies, so the tie-break only makes
    the choice deterministic. The rank filter plans as a per-partition
    group limit before the shuffle, so each map task sends at most one row
    per key.
    """
    w = Window.partitionBy(key).orderBy(F.col(version).desc(), F.col(tie).desc())
    return records.withColumn("_rn", F.row_number().over(w)).filter(F.col("_rn") == 1).drop("_rn")


def raw_rows(records: DataFrame, now: datetime) -> DataFrame:
    """The raw study table built from records into an empty target."""
    latest = latest_per_key(records)
    return latest.select(
        KEY, "payload", "source_batch", at_time(now).alias("ingested_at")
    )


def upsert(target: DataFrame, incoming: DataFrame, now: datetime, only_newer: bool = False) -> DataFrame:
    """Upsert incoming records into a raw table.

    incoming holds one row per key (see latest_per_key). Matched keys take the
    incoming payload, batch and run time; new keys are inserted; other
    target rows stay. With only_newer, an incoming record replaces a target
    row only when its batch is greater, so loading an old batch late cannot
    overwrite newer data.
    """
    stamped = incoming.select(
        KEY, "payload", "source_batch", at_time(now).alias("ingested_at")
    )
    if only_newer:
        older = target.alias("t").join(stamped.alias("s"), KEY, "inner").filter(
            F.col("s.source_batch") <= F.col("t.source_batch")
        ).select(KEY)
        stamped = stamped.join(older, KEY, "left_anti")
    kept = target.join(stamped.select(KEY), KEY, "left_anti")
    return kept.unionByName(stamped)


def upsert_counts(target: DataFrame, incoming: DataFrame) -> DataFrame:
    """One row: inserted (incoming keys new to the target), updated (the rest)."""
    t = target.select(KEY).withColumn("_in_target", F.lit(True))
    j = incoming.select(KEY).join(t, KEY, "left")
    return j.agg(
        F.count_if(F.col("_in_target").isNull()).alias("inserted"),
        F.count_if(F.col("_in_target")).alias("updated"),
    )


def key_audit(raw: DataFrame) -> DataFrame:
    """rows, distinct keys, distinct batches, first and last load time, and
    whether rows equal distinct keys."""
    return raw.agg(
        F.count(F.lit(1)).alias("total_rows"),
        F.count_distinct(KEY).alias("distinct_keys"),
        F.count_distinct("source_batch").alias("distinct_batches"),
        F.min("ingested_at").alias("first_loaded"),
        F.max("ingested_at").alias("last_loaded"),
    ).withColumn("keys_ok", F.col("total_rows") == F.col("distinct_keys"))


def batch_history(records: DataFrame) -> DataFrame:
    """Per study: distinct batches, lines, first and latest batch.

    Two plain aggregates instead of one with a distinct count: lines are
    first counted per (study, batch), which also drops repeated lines
    before the second shuffle."""
    per_batch = records.groupBy(KEY, "source_batch").agg(F.count(F.lit(1)).alias("_n"))
    return per_batch.groupBy(KEY).agg(
        F.count(F.lit(1)).alias("batches"),
        F.sum("_n").cast("long").alias("lines"),
        F.min("source_batch").alias("first_batch"),
        F.max("source_batch").alias("last_batch"),
    )


def batch_upsert_counts(records: DataFrame) -> DataFrame:
    """Per batch, what loading the batches in batch order would do: lines,
    distinct keys, repeated lines, inserted (keys in no smaller batch) and
    updated keys. All steps are partial aggregates; no step groups a whole
    batch's rows in one task before reducing them."""
    per_key_batch = records.groupBy(KEY, "source_batch").agg(F.count(F.lit(1)).alias("n"))
    first_seen = per_key_batch.groupBy(KEY).agg(F.min("source_batch").alias("source_batch"))
    inserted = first_seen.groupBy("source_batch").agg(F.count(F.lit(1)).alias("inserted"))
    per_batch = per_key_batch.groupBy("source_batch").agg(
        F.sum("n").alias("lines"), F.count(F.lit(1)).alias("distinct_keys")
    )
    return (
        per_batch.join(inserted, "source_batch", "left")
        .select(
            "source_batch",
            F.col("lines").cast("long").alias("lines"),
            "distinct_keys",
            (F.col("lines") - F.col("distinct_keys")).cast("long").alias("repeated_lines"),
            F.coalesce(F.col("inserted"), F.lit(0)).cast("long").alias("inserted"),
        )
        .withColumn("updated", F.col("distinct_keys") - F.col("inserted"))
    )


def consecutive_changes(versions: DataFrame, compared: list[str]) -> DataFrame:
    """Per key, one row per consecutive pair of distinct batches, with
    <col>_old/<col>_new for each compared column.

    versions holds one row per (key, source_batch) already; a study has at
    most one row per batch, so each window partition is bounded by the
    number of batches, not by the number of lines.
    """
    w = Window.partitionBy(KEY).orderBy("source_batch")
    cols = [F.col(KEY), F.lag("source_batch").over(w).alias("from_batch"), F.col("source_batch").alias("to_batch")]
    for c in compared:
        cols += [F.lag(c).over(w).alias(f"{c}_old"), F.col(c).alias(f"{c}_new")]
    return versions.select(*cols).filter(F.col("from_batch").isNotNull())


def one_row_per_version(records: DataFrame, columns: list[str]) -> DataFrame:
    """One row per (key, batch); lines sharing both are copies, so any one
    stands for them (the line with the greatest hash, to be deterministic).
    A partial aggregate drops copies before the shuffle."""
    return records.groupBy(KEY, "source_batch").agg(
        *[F.max_by(c, "line_hash").alias(c) for c in columns]
    )


# Saved search pages.

MISSING_KEY = "MISSING_KEY"
EMPTY_KEY = "EMPTY_KEY"
REPEAT = "REPEAT"


def _classified(studies: DataFrame) -> DataFrame:
    """studies (page_studies rows) with reason: MISSING_KEY, EMPTY_KEY,
    REPEAT (a key seen earlier in the same run) or NULL when kept.

    The first occurrence of each (run, key) is a partial aggregate, so a key
    repeated many times never sorts as one group; the join back is an
    equi-join that adaptive execution can split if a key is hot."""
    keyed = studies.filter(F.col("key").isNotNull() & (F.col("key") != ""))
    first = keyed.groupBy("fetch_run", "key").agg(
        F.min(F.struct("page_no", "position")).alias("_first")
    )
    marked = keyed.join(first, ["fetch_run", "key"], "inner").select(
        *studies.columns,
        F.when(
            F.struct("page_no", "position") != F.col("_first"), F.lit(REPEAT)
        ).alias("reason"),
    )
    missing = studies.filter(F.col("key").isNull() | (F.col("key") == "")).select(
        *studies.columns,
        F.when(F.col("key").isNull(), F.lit(MISSING_KEY)).otherwise(F.lit(EMPTY_KEY)).alias("reason"),
    )
    return marked.unionByName(missing)


def page_skips(studies: DataFrame) -> DataFrame:
    """Studies a batch cannot take, with the reason; no limit applies."""
    c = _classified(studies)
    return c.filter(F.col("reason").isNotNull()).select(
        "fetch_run", "page_no", "position", F.col("key").alias(KEY), "reason"
    )


PAGE_BLOCK = 1024


def _numbered(kept: DataFrame, run: str, page: str, pos: str) -> DataFrame:
    """Add seq, the 1-based order of each row within its run by (page, pos).

    A run can be a large share of all rows, so it is never sorted as one
    window group. Rows are counted per page (a page holds at most a page
    size of studies); pages fall into blocks of PAGE_BLOCK page numbers;
    block totals get a running offset within the run (one row per block),
    pages a running offset within their block, and each row adds its rank
    inside its page.
    """
    per_page = kept.groupBy(run, page).agg(F.count(F.lit(1)).alias("_n")).withColumn(
        "_blk", F.floor(F.col(page) / PAGE_BLOCK).cast("long")
    )
    before = Window.unboundedPreceding
    blocks = per_page.groupBy(run, "_blk").agg(F.sum("_n").alias("_bn"))
    block_offsets = blocks.select(
        run, "_blk", F.coalesce(F.sum("_bn").over(Window.partitionBy(run).orderBy("_blk").rowsBetween(before, -1)), F.lit(0)).alias("_bo")
    )
    page_offsets = per_page.select(
        run, page, "_blk",
        F.coalesce(F.sum("_n").over(Window.partitionBy(run, "_blk").orderBy(page).rowsBetween(before, -1)), F.lit(0)).alias("_po"),
    ).join(block_offsets, [run, "_blk"], "inner").select(run, page, (F.col("_bo") + F.col("_po")).alias("_offset"))
    w_in_page = Window.partitionBy(run, page).orderBy(pos)
    ranked = kept.withColumn("_r", F.row_number().over(w_in_page))
    return ranked.join(page_offsets, [run, page], "inner").withColumn(
        "seq", (F.col("_offset") + F.col("_r")).cast("int")
    ).drop("_offset", "_r")


def records_from_pages(studies: DataFrame, limit: int | None = 2000) -> DataFrame:
    """Per fetch run: studies with a key, first occurrence only, the first
    `limit` (None: all) in (page, position) order. Columns source_batch, nct_id, seq,
    payload."""
    kept = _classified(studies).filter(F.col("reason").isNull()).drop("reason")
    numbered = _numbered(kept, "fetch_run", "page_no", "position")
    return (numbered if limit is None else numbered.filter(F.col("seq") <= limit)).select(
        F.col("fetch_run").alias("source_batch"), F.col("key").alias(KEY), "seq", F.col("study").alias("payload")
    )


def page_counts(studies: DataFrame, limit: int | None = 2000) -> DataFrame:
    """Per fetch run: studies written (at most limit) and skipped."""
    c = _classified(studies)
    return c.groupBy("fetch_run").agg(
        F.least(F.count_if(F.col("reason").isNull()), F.lit(limit).cast("long")).alias("written"),
        F.count_if(F.col("reason").isNotNull()).alias("skipped"),
    )


def change_summary(changes: DataFrame) -> DataFrame:
    """Per batch: studies that reappeared in it (a consecutive pair ends
    there) and how many of them changed status, enrolment or criteria."""
    return changes.groupBy(F.col("to_batch").alias("source_batch")).agg(
        F.count(F.lit(1)).alias("reappeared"),
        F.count_if("status_changed").alias("status_changed"),
        F.count_if("enrollment_changed").alias("enrollment_changed"),
        F.count_if("criteria_changed").alias("criteria_changed"),
    )
