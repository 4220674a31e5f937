"""Profiling of the study documents and their criteria text.

Counts are aggregates with partial (map-side) aggregation, so only
per-group partial results cross the network; extremes are per-task top-k
merged once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from eligo.functions.columns import contains_ci, int_half_up, ratio_half_up
from eligo.spec import KEY

PHASES_PATH = "$.protocolSection.designModule.phases"
CRITERIA_PATH = "$.protocolSection.eligibilityModule.eligibilityCriteria"


def key_coverage(current: DataFrame, keys_col: str = "module_keys") -> DataFrame:
    """Per key name of an object: rows carrying it and percent of all rows
    (1 decimal). current has one array of key names per row.

    Each row also emits one NULL name, so the same aggregate counts all
    rows; the total then reaches every name through a window over the
    grouped result, which has one row per distinct name.
    """
    names = F.concat(F.array_distinct(F.col(keys_col)), F.array(F.lit(None).cast("string")))
    counts = (
        current.select(F.explode(names).alias("module_name"))
        .groupBy("module_name")
        .agg(F.count(F.lit(1)).alias("studies"))
    )
    total = F.max(F.when(F.col("module_name").isNull(), F.col("studies"))).over(Window.partitionBy())
    return counts.select(
        "module_name", "studies", ratio_half_up(F.col("studies") * 100, total, 1).alias("pct")
    ).filter(F.col("module_name").isNotNull())


def _children(entry: Column) -> Column:
    """The values right inside an object or array, with their paths."""
    fields = F.map_entries(F.try_variant_get(entry.node, "$", "map<string,variant>"))
    named = F.transform(fields, lambda e: F.struct(F.concat_ws(".", entry.path, e.key).alias("path"), e.value.alias("node")))
    elements = F.try_variant_get(entry.node, "$", "array<variant>")
    listed = F.transform(elements, lambda e: F.struct(F.concat(entry.path, F.lit("[]")).alias("path"), e.alias("node")))
    return F.coalesce(named, listed, F.filter(F.array(entry), lambda _: F.lit(False)))


def _json_type(node: Column) -> Column:
    kind = F.regexp_extract(F.schema_of_variant(node), "^[A-Z]+", 0)
    return F.when(kind == "VOID", "NULL").when(kind.isin("OBJECT", "ARRAY", "STRING", "BOOLEAN"), kind).otherwise("NUMBER")


TOO_DEEP = "TOO_DEEP"


def path_types(documents: DataFrame, payload: str, depth: int) -> DataFrame:
    """Which paths occur in the documents, with their JSON types: path,
    json_type, studies (documents that have it), n (values) and pct (of all
    documents, 1 decimal). Names are joined by ".", array elements end in "[]".

    Objects and arrays open inside their row, one level at a time, ``depth``
    times; only counts are shuffled. If a document goes deeper, the result has a
    row with json_type TOO_DEEP and no path.
    """
    def note(kind: str) -> Column:
        return F.array(F.struct(F.lit(None).cast("string").alias("path"), F.lit(kind).alias("json_type")))

    root = F.struct(F.lit(None).cast("string").alias("path"), F.col(payload).alias("node"))
    opened = documents.select(F.array(root).alias("inner"), note("DOCUMENT").alias("seen"))
    for _ in range(depth):
        # A generator's output is never copied into later expressions, so each level opens once.
        inside = F.flatten(F.transform("inner", _children))
        opened = opened.select("seen", F.inline(F.array(F.struct(inside.alias("inner")))))
        types = F.transform("inner", lambda e: F.struct(e.path.alias("path"), _json_type(e.node).alias("json_type")))
        opened = opened.select("inner", F.concat("seen", types).alias("seen"))
    left = F.exists("inner", lambda e: F.size(_children(e)) > 0)
    seen = opened.select(F.when(left, F.concat("seen", note(TOO_DEEP))).otherwise(F.col("seen")).alias("seen"))
    each, distinct = [F.struct(F.lit(once).alias("once"), c.alias("seen")) for once, c in ((False, F.col("seen")), (True, F.array_distinct("seen")))]
    values = seen.select(F.inline(F.array(each, distinct)))
    counts = values.select("once", F.inline("seen")).groupBy("path", "json_type").agg(
        F.count_if("once").alias("studies"), F.count_if(~F.col("once")).alias("n")
    )
    total = F.max(F.when(F.col("json_type") == "DOCUMENT", F.col("n"))).over(Window.partitionBy())
    return counts.withColumn("pct", ratio_half_up(F.col("studies") * 100, total, 1)).where("json_type != 'DOCUMENT'")


def value_counts(df: DataFrame, col: str, out: str, count_name: str = "n") -> DataFrame:
    """Count per value of a scalar column; NULL is a group of its own."""
    return df.groupBy(F.col(col).alias(out)).agg(F.count(F.lit(1)).alias(count_name))


def element_counts(df: DataFrame, col: str, out: str, count_name: str = "n") -> DataFrame:
    """Count per array element; a row with two elements counts in both, a
    row with no array (or an empty one) nowhere."""
    return (
        df.select(F.explode(F.col(col)).alias(out))
        .groupBy(out)
        .agg(F.count(F.lit(1)).alias(count_name))
    )


def missing_count(df: DataFrame, present_col: str, out: str) -> DataFrame:
    return df.agg(F.count_if(~F.col(present_col)).alias(out))


def coverage(df: DataFrame, present_col: str) -> DataFrame:
    return df.agg(
        F.count(F.lit(1)).alias("total"),
        F.count_if(F.col(present_col)).alias("has_criteria"),
    ).withColumn("missing", F.col("total") - F.col("has_criteria"))


def length_profile(df: DataFrame, chars: str = "criteria_chars") -> DataFrame:
    """min, rounded mean, exact interpolated median and p95, max, and a
    characters/4 token estimate, over the non-NULL lengths.

    The exact percentile keeps one count per distinct length, so its buffer
    is bounded by the number of distinct lengths, not by the row count.
    """
    n = F.col(chars)
    agg = df.filter(n.isNotNull()).agg(
        F.min(n).alias("min_chars"),
        F.sum(n).alias("_sum"),
        F.count(n).alias("_cnt"),
        F.percentile(n, F.array(F.lit(0.5), F.lit(0.95))).alias("_pct"),
        F.max(n).alias("max_chars"),
    )
    return agg.select(
        F.col("min_chars").cast("long"),
        F.when(F.col("_cnt") > 0, int_half_up(F.col("_sum"), F.col("_cnt"))).alias("avg_chars"),
        F.col("_pct")[0].cast("double").alias("median_chars"),
        F.col("_pct")[1].cast("double").alias("p95_chars"),
        F.col("max_chars").cast("long"),
        F.when(F.col("_cnt") > 0, int_half_up(F.col("_sum"), 4)).alias("est_total_input_tokens"),
    )


def text_markers(text: Column) -> dict[str, Column]:
    """Flags that tell how structured a text is."""
    inc = contains_ci(text, "inclusion criteria")
    exc = contains_ci(text, "exclusion criteria")
    return {
        "has_inclusion_header": inc,
        "has_exclusion_header": exc,
        "has_both": inc & exc,
        "has_neither": ~contains_ci(text, "inclusion") & ~contains_ci(text, "exclusion"),
        "uses_asterisk": F.instr(text, "*") > 0,
        "uses_dash": F.instr(text, "-") > 0,
    }


def marker_counts(flags: DataFrame) -> DataFrame:
    """Rows, and rows per flag of text_markers."""
    names = text_markers(F.lit(""))
    return flags.agg(F.count(F.lit(1)).alias("n"), *[F.count_if(F.col(m)).alias(m) for m in names])


def marker_profile(df: DataFrame, present_col: str = "has_criteria", text: str = "criteria_text") -> DataFrame:
    """How structured the texts are, over rows whose text path is present."""
    flags = [c.alias(name) for name, c in text_markers(F.col(text)).items()]
    return marker_counts(df.filter(F.col(present_col)).select(*flags))


def length_extremes(df: DataFrame, k: int = 3, chars: str = "criteria_chars") -> DataFrame:
    """side, rank, nct_id, line_hash and chars of the k longest and k
    shortest texts, each a top-k (every task keeps only its own k candidates
    before the final merge)."""
    base = df.filter(F.col(chars).isNotNull()).select(KEY, "line_hash", F.col(chars).cast("long").alias("chars"))
    sides = []
    for side, length in (("LONGEST", F.col("chars").desc()), ("SHORTEST", F.col("chars").asc())):
        order = [length, F.col(KEY).asc()]
        rank = F.row_number().over(Window.orderBy(*order)).cast("int")
        sides.append(base.orderBy(*order).limit(k).select(F.lit(side).alias("side"), rank.alias("rank"), "*"))
    return sides[0].unionByName(sides[1])


def approx_quantiles(df: DataFrame, col: str, qs: tuple[float, ...] = (0.5, 0.9, 0.95, 0.99),
                     accuracy: int = 10000) -> DataFrame:
    """Approximate quantiles (rank error about 1/accuracy of the rows), one
    row per q. The sketch is merged across tasks; no row is collected."""
    agg = df.agg(F.percentile_approx(F.col(col), list(qs), accuracy).alias("_v"))
    pairs = F.arrays_zip(F.array(*[F.lit(float(q)) for q in qs]).alias("q"), F.col("_v").alias("chars"))
    return agg.select(F.inline(pairs)).select(F.col("q").cast("double"), F.col("chars").cast("long"))


def approx_distinct_per_group(df: DataFrame, group: str, col: str, out: str, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ distinct counts per group (relative standard error rsd)."""
    return df.groupBy(group).agg(F.approx_count_distinct(col, rsd).alias(out))


def top_values(df: DataFrame, col: str, out: str, count_name: str, k: int = 10) -> DataFrame:
    """The k most frequent array elements. Counting is a partial aggregate
    (one running count per distinct value and task), so the result is
    exact and meets any approximate bound."""
    counts = element_counts(df, col, out, count_name)
    return counts.orderBy(F.col(count_name).desc(), F.col(out).asc()).limit(k)
