"""Deterministic section splitting of criteria text.

Headers are found with instr on ASCII-folded text, so positions count code
points of the original text and sections are cut from it unchanged. The
splitters are narrow per-row work with no shuffle; the reports aggregate
their output.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from eligo.functions.columns import code_points, cut, first_position, int_half_up, ratio_half_up, seeded_md5
from eligo.spec import EXCLUSION_HEADER, INCLUSION_HEADER, KEY

BOTH_HEADERS = "BOTH_HEADERS"
INCLUSION_ONLY = "INCLUSION_ONLY"
EXCLUSION_ONLY = "EXCLUSION_ONLY"
EXCLUSION_FIRST = "EXCLUSION_FIRST"
NO_HEADERS = "NO_HEADERS"
IRREGULAR = "IRREGULAR"


def _best_effort_method(i: Column, e: Column) -> Column:
    """Which headers a text has, from their positions (0 when absent)."""
    return (
        F.when((i > 0) & (i < e), F.lit(BOTH_HEADERS))
        .when((i > 0) & (e == 0), F.lit(INCLUSION_ONLY))
        .when((i == 0) & (e > 0), F.lit(EXCLUSION_ONLY))
        .when((e > 0) & (e < i), F.lit(EXCLUSION_FIRST))
        .otherwise(F.lit(NO_HEADERS))
    )


def _best_effort_sections(t: Column, i: Column, e: Column) -> tuple[Column, Column]:
    inclusion = F.when((i > 0) & (i < e), cut(t, i, e)).when(i > 0, cut(t, i))
    return inclusion, F.when(e > 0, cut(t, e))


def _positions(trials: DataFrame, text: str, first: str, second: str) -> DataFrame:
    return trials.filter(F.col(text).isNotNull()).select(
        F.col(KEY),
        F.col(text).alias("criteria_text"),
        code_points(F.col(text)).cast("int").alias("criteria_chars"),
        first_position(F.col(text), first).alias("_i"),
        first_position(F.col(text), second).alias("_e"),
    )


def split_sections(trials: DataFrame, text: str = "criteria_text",
                   first: str = INCLUSION_HEADER, second: str = EXCLUSION_HEADER) -> DataFrame:
    """Final splitter: sections only when both headers occur in order.

    Otherwise both sections are NULL, the method is IRREGULAR and
    needs_llm_split is true, so the text goes to the full-text path. Rows
    with NULL text are left out; empty text is kept (and flagged).
    """
    p = _positions(trials, text, first, second)
    i, e, t = F.col("_i"), F.col("_e"), F.col("criteria_text")
    clean = (i > 0) & (i < e)
    return p.select(
        KEY,
        "criteria_text",
        "criteria_chars",
        F.when(clean, cut(t, i, e)).alias("inclusion_text"),
        F.when(clean, cut(t, e)).alias("exclusion_text"),
        F.when(clean, F.lit(BOTH_HEADERS)).otherwise(F.lit(IRREGULAR)).alias("split_method"),
        (~clean).alias("needs_llm_split"),
    )


def split_sections_lenient(trials: DataFrame, text: str = "criteria_text",
                           first: str = INCLUSION_HEADER, second: str = EXCLUSION_HEADER) -> DataFrame:
    """First-version splitter: best-effort sections and a five-way method."""
    p = _positions(trials, text, first, second)
    i, e, t = F.col("_i"), F.col("_e"), F.col("criteria_text")
    incl, excl = _best_effort_sections(t, i, e)
    return p.select(
        KEY, "criteria_text", "criteria_chars", incl.alias("inclusion_text"),
        excl.alias("exclusion_text"), _best_effort_method(i, e).alias("split_method"),
    )


def measure(records: DataFrame, text: str = "criteria_text",
            first: str = INCLUSION_HEADER, second: str = EXCLUSION_HEADER) -> DataFrame:
    """The records with numbers in place of their text: its length, where the
    two headers begin (0 when absent) and the best-effort section lengths.

    Reports that need no text measure every record before the per-study
    shuffle, which then carries five integers instead of a document part.
    """
    others = [c for c in records.columns if c != text]
    at = records.select(
        *others, text,
        first_position(F.col(text), first).alias("inclusion_at"),
        first_position(F.col(text), second).alias("exclusion_at"),
    )
    incl, excl = _best_effort_sections(F.col(text), F.col("inclusion_at"), F.col("exclusion_at"))
    return at.select(
        *others, code_points(F.col(text)).cast("int").alias("criteria_chars"), "inclusion_at", "exclusion_at",
        code_points(incl).alias("inclusion_chars"), code_points(excl).alias("exclusion_chars"),
    )


def split_sizes(measured: DataFrame) -> DataFrame:
    """What split_sections gives, with lengths in place of the texts."""
    i, e = F.col("inclusion_at"), F.col("exclusion_at")
    clean = (i > 0) & (i < e)
    return measured.filter(F.col("criteria_chars").isNotNull()).select(
        KEY,
        "criteria_chars",
        F.when(clean, F.col("inclusion_chars")).alias("inclusion_chars"),
        F.when(clean, F.col("exclusion_chars")).alias("exclusion_chars"),
        F.when(clean, F.lit(BOTH_HEADERS)).otherwise(F.lit(IRREGULAR)).alias("split_method"),
        (~clean).alias("needs_llm_split"),
    )


def split_sizes_lenient(measured: DataFrame) -> DataFrame:
    """What split_sections_lenient gives, with lengths in place of the texts."""
    method = _best_effort_method(F.col("inclusion_at"), F.col("exclusion_at"))
    return measured.filter(F.col("criteria_chars").isNotNull()).select(
        KEY, "criteria_chars", "inclusion_chars", "exclusion_chars", method.alias("split_method")
    )


def chars_of(criteria: DataFrame, part: str) -> Column:
    """Length of a part (criteria, inclusion or exclusion) of split criteria:
    its stored length where the table has it, else that of its text."""
    stored = f"{part}_chars"
    return F.col(stored) if stored in criteria.columns else code_points(F.col(f"{part}_text"))


def _grand_total(col: str):
    """Sum of a column over all rows of an already grouped result (a few
    rows, one per method), as a window over the whole result."""
    return F.sum(col).over(Window.partitionBy())


def split_report(criteria: DataFrame) -> DataFrame:
    """Rows and share of all rows per (method, flag)."""
    g = criteria.groupBy("split_method", "needs_llm_split").agg(F.count(F.lit(1)).alias("n"))
    return g.select(
        "split_method", "needs_llm_split", "n",
        ratio_half_up(F.col("n") * 100, _grand_total("n"), 2).alias("pct"),
    )


def split_report_lenient(criteria: DataFrame) -> DataFrame:
    """Rows, share and mean section lengths per lenient method."""
    il, el = chars_of(criteria, "inclusion"), chars_of(criteria, "exclusion")
    g = criteria.groupBy("split_method").agg(
        F.count(F.lit(1)).alias("n"),
        F.sum(il).alias("_isum"), F.count(il).alias("_icnt"),
        F.sum(el).alias("_esum"), F.count(el).alias("_ecnt"),
    )
    return g.select(
        "split_method",
        "n",
        ratio_half_up(F.col("n") * 100, _grand_total("n"), 2).alias("pct"),
        F.when(F.col("_icnt") > 0, int_half_up(F.col("_isum"), F.col("_icnt"))).alias("avg_incl_chars"),
        F.when(F.col("_ecnt") > 0, int_half_up(F.col("_esum"), F.col("_ecnt"))).alias("avg_excl_chars"),
    )


def unsplit_rows(lenient: DataFrame, n: int = 20) -> DataFrame:
    return (
        lenient.filter(F.col("split_method") != BOTH_HEADERS)
        .orderBy(KEY)
        .limit(n)
        .select(KEY, "split_method", "criteria_text")
    )


def split_text_loss(criteria: DataFrame, keep: float = 0.8) -> DataFrame:
    clean = criteria.filter(F.col("split_method") == BOTH_HEADERS)
    kept = chars_of(criteria, "inclusion") + chars_of(criteria, "exclusion")
    return clean.agg(
        F.count(F.lit(1)).alias("n"),
        F.count_if(kept < F.lit(keep) * F.col("criteria_chars")).alias("lossy_rows"),
    )


def split_invariants(criteria: DataFrame) -> DataFrame:
    split = chars_of(criteria, "inclusion").isNotNull()
    return criteria.agg(
        F.count_if(split & F.col("needs_llm_split")).alias("split_but_flagged"),
        F.count_if(~split & ~F.col("needs_llm_split")).alias("unsplit_but_unflagged"),
    )


def spot_check(criteria: DataFrame, n: int = 8, width: int = 90, seed: str = "") -> DataFrame:
    """n clean rows in seeded MD5 order, with the start of each section."""
    clean = criteria.filter(F.col("split_method") == BOTH_HEADERS)
    return (
        clean.orderBy(seeded_md5(seed, F.col(KEY)), F.col(KEY))
        .limit(n)
        .select(
            KEY,
            F.substring("inclusion_text", 1, width).alias("incl_preview"),
            F.substring("exclusion_text", 1, width).alias("excl_preview"),
        )
    )


def fallback_reasons(measured: DataFrame) -> DataFrame:
    """Measured texts the final splitter flags, with the lenient method as
    the reason: both follow from the same two header positions."""
    i, e = F.col("inclusion_at"), F.col("exclusion_at")
    flagged = measured.filter(F.col("criteria_chars").isNotNull() & ~((i > 0) & (i < e)))
    return flagged.select(KEY, "criteria_chars", _best_effort_method(i, e).alias("reason"))
