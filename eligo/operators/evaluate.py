"""Blind evaluation of extracted facts against hand labels.

Labels and predictions are joined once on the key; every per-field number
comes from that one join, unpivoted with inline() instead of seven joins.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from eligo.functions.columns import ratio_half_up, seeded_md5, tolerant_equal
from eligo.operators.extract import with_typed_facts
from eligo.spec import CLINICAL_FACTS, KEY, FactSpec

# Leading or trailing Unicode white space (spaces, tabs, newlines, no-break spaces).
_WS = r"(?U)^\s+|\s+$"
_DECIMAL = r"^[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?$"


def strip(c: Column) -> Column:
    """Remove leading and trailing white space (spaces, tabs, newlines)."""
    return F.regexp_replace(c, _WS, "")


def label_number(cell: Column) -> Column:
    """A number cell: blank or NULL is NULL, a decimal is its value, any
    other text is NULL here and reported by bad_number_cells."""
    s = strip(cell)
    return F.when(s.rlike(_DECIMAL), s.cast("double"))


def label_boolean(cell: Column) -> Column:
    """A boolean cell: TRUE or FALSE after stripping and upper-casing,
    anything else (blank, NULL, yes, 1, N/A) is NULL."""
    s = F.upper(strip(cell))
    return F.when(s == "TRUE", F.lit(True)).when(s == "FALSE", F.lit(False))


def bad_number_cells(sheet: DataFrame, spec: FactSpec = CLINICAL_FACTS) -> DataFrame:
    """Rows with a number cell that is neither blank nor a decimal."""
    cond = F.lit(False)
    for n in spec.numbers:
        s = strip(F.col(n))
        cond = cond | ((F.coalesce(s, F.lit("")) != "") & ~s.rlike(_DECIMAL))
    return sheet.filter(cond)


def parse_labels(sheet: DataFrame, spec: FactSpec = CLINICAL_FACTS, keys: list[str] = ("sheet", "row_no")) -> DataFrame:
    """Typed labels: the key columns, nct_id and the facts."""
    cols = [F.col(k) for k in keys] + [F.col(KEY)]
    cols += [label_number(F.col(n)).alias(n) for n in spec.numbers]
    cols += [label_boolean(F.col(n)).alias(n) for n in spec.booleans]
    return sheet.select(*cols).select(*([*keys, KEY] + spec.names))


def invalid_labels(sheet: DataFrame, spec: FactSpec = CLINICAL_FACTS) -> DataFrame:
    """Distinct keys with a boolean cell that is not TRUE or FALSE."""
    cond = F.lit(False)
    for n in spec.booleans:
        cond = cond | label_boolean(F.col(n)).isNull()
    return sheet.filter(cond).select(KEY).distinct()


def flatten_responses(responses: DataFrame, spec: FactSpec = CLINICAL_FACTS) -> DataFrame:
    """Seven typed columns out of stored raw responses, one row per row."""
    return with_typed_facts(responses, "response", ["run_id", KEY, "responded_at"], spec)


def latest_predictions(flat: DataFrame, run_id: str) -> DataFrame:
    """One prediction per key for a run: the row with the greatest
    responded_at (rows tied there are copies)."""
    run = flat.filter(F.col("run_id") == run_id)
    w = Window.partitionBy(KEY).orderBy(F.col("responded_at").desc())
    return run.withColumn("_rn", F.row_number().over(w)).filter(F.col("_rn") == 1).drop("_rn", "run_id")


def _pairs(labels: DataFrame, preds: DataFrame, spec: FactSpec) -> DataFrame:
    l = labels.select("sheet", "row_no", KEY, *[F.col(n).alias(f"l_{n}") for n in spec.names])
    p = preds.select(KEY, *[F.col(n).alias(f"p_{n}") for n in spec.names])
    return l.join(p, KEY, "inner")


def _match(n: str, spec: FactSpec, tol: float | None) -> Column:
    use_tol = tol if n in spec.numbers else None
    return tolerant_equal(F.col(f"l_{n}"), F.col(f"p_{n}"), use_tol)


def compare(labels: DataFrame, preds: DataFrame, spec: FactSpec = CLINICAL_FACTS, tol: float | None = 0.01) -> DataFrame:
    """Per label row with a prediction, one match flag per fact."""
    pairs = _pairs(labels, preds, spec)
    return pairs.select("sheet", "row_no", KEY, *[_match(n, spec, tol).alias(f"{n}_ok") for n in spec.names])


def _per_field(pairs: DataFrame, spec: FactSpec, measures: dict[str, callable]) -> DataFrame:
    """One aggregate over the pairs, then one row per fact via inline()."""
    aggs = []
    for n in spec.names:
        for m, fn in measures.items():
            aggs.append(fn(n).alias(f"{m}__{n}"))
    one = pairs.agg(*aggs)
    rows = F.array(*[
        F.struct(F.lit(n).alias("field"), *[F.col(f"{m}__{n}").alias(m) for m in measures]) for n in spec.names
    ])
    return one.select(F.inline(rows))


def field_accuracy(labels: DataFrame, preds: DataFrame, spec: FactSpec = CLINICAL_FACTS, tol: float | None = 0.01) -> DataFrame:
    pairs = _pairs(labels, preds, spec)
    out = _per_field(pairs, spec, {
        "scored": lambda n: F.count(F.lit(1)),
        "correct": lambda n: F.count_if(_match(n, spec, tol)),
    })
    return out.select("field", "scored", "correct", ratio_half_up(F.col("correct") * 100, F.col("scored"), 1).alias("accuracy_pct"))


def overall_accuracy(labels: DataFrame, preds: DataFrame, spec: FactSpec = CLINICAL_FACTS, tol: float | None = None) -> DataFrame:
    pairs = _pairs(labels, preds, spec)
    correct = sum((_match(n, spec, tol).cast("long") for n in spec.names), F.lit(0).cast("long"))
    k = len(spec.names)
    agg = pairs.agg(F.count(F.lit(1)).alias("studies"), F.sum(correct).alias("_c"))
    return agg.select(
        "studies",
        (F.col("studies") * k).cast("long").alias("labels"),
        F.coalesce(F.col("_c"), F.lit(0)).cast("long").alias("correct"),
        ratio_half_up(F.coalesce(F.col("_c"), F.lit(0)) * 100, F.col("studies") * k, 1).alias("accuracy_pct"),
    )


def _as_text(c: Column, kind: str) -> Column:
    if kind == "number":
        return c.cast("double").cast("string")
    return F.when(c, F.lit("true")).when(~c, F.lit("false"))


def disagreements(labels: DataFrame, preds: DataFrame, spec: FactSpec = CLINICAL_FACTS, tol: float | None = None) -> DataFrame:
    """One row per pair and fact that do not match, values as text."""
    pairs = _pairs(labels, preds, spec)
    kinds = {f.name: f.kind for f in spec.facts}
    rows = F.array(*[
        F.struct(
            F.lit(n).alias("field"),
            _as_text(F.col(f"l_{n}"), kinds[n]).alias("labeled"),
            _as_text(F.col(f"p_{n}"), kinds[n]).alias("predicted"),
            _match(n, spec, tol).alias("_ok"),
        )
        for n in spec.names
    ])
    return (
        pairs.select(KEY, F.inline(rows))
        .filter(~F.col("_ok"))
        .select(KEY, "field", "labeled", "predicted")
    )


def run_report(labels: DataFrame, preds: DataFrame, spec: FactSpec = CLINICAL_FACTS, tol: float = 0.01) -> DataFrame:
    pairs = _pairs(labels, preds, spec)
    out = _per_field(pairs, spec, {
        "scored": lambda n: F.count(F.lit(1)),
        "correct_tolerant": lambda n: F.count_if(_match(n, spec, tol)),
        "correct_exact": lambda n: F.count_if(_match(n, spec, None)),
    })
    return out.select(
        "field", "scored", "correct_tolerant", "correct_exact",
        ratio_half_up(F.col("correct_tolerant") * 100, F.col("scored"), 1).alias("accuracy_pct"),
    )


def run_delta(labels: DataFrame, before: DataFrame, after: DataFrame, spec: FactSpec = CLINICAL_FACTS,
              tol: float = 0.01) -> DataFrame:
    """Per fact: label rows predicted in both runs, improved, regressed and
    unchanged matches."""
    l = labels.select(KEY, *[F.col(n).alias(f"l_{n}") for n in spec.names])
    b = before.select(KEY, *[F.col(n).alias(f"b_{n}") for n in spec.names])
    a = after.select(KEY, *[F.col(n).alias(f"a_{n}") for n in spec.names])
    pairs = l.join(b, KEY, "inner").join(a, KEY, "inner")

    def ok(prefix: str, n: str) -> Column:
        use_tol = tol if n in spec.numbers else None
        return tolerant_equal(F.col(f"l_{n}"), F.col(f"{prefix}_{n}"), use_tol)

    out = _per_field(pairs, spec, {
        "pairs": lambda n: F.count(F.lit(1)),
        "improved": lambda n: F.count_if(~ok("b", n) & ok("a", n)),
        "regressed": lambda n: F.count_if(ok("b", n) & ~ok("a", n)),
    })
    return out.select(
        "field", "pairs", "improved", "regressed",
        (F.col("pairs") - F.col("improved") - F.col("regressed")).alias("unchanged"),
    )


def eval_sample(criteria: DataFrame, trials: DataFrame, n: int = 30, seed: str = "") -> DataFrame:
    """n cleanly split rows with their titles, smallest MD5 of the key first:
    reproducible and independent of partitioning. The top-n is taken per
    task before the final merge, and only the n winners are joined to the
    trials for their titles."""
    clean = criteria.filter(F.col("split_method") == "BOTH_HEADERS")
    top = clean.orderBy(seeded_md5(seed, F.col(KEY)), F.col(KEY)).limit(n)
    return top.join(trials.select(KEY, "title"), KEY, "inner").select(
        KEY, "title", "inclusion_text", "exclusion_text"
    )


def label_template(sample: DataFrame, spec: FactSpec = CLINICAL_FACTS) -> DataFrame:
    """The blank labelling sheet: sample texts (NULL as empty) and one empty
    column per fact, ordered by key. Predictions never appear."""
    text = [F.coalesce(F.col(c), F.lit("")).alias(c) for c in ("title", "inclusion_text", "exclusion_text")]
    blanks = [F.lit("").alias(n) for n in spec.names]
    return sample.select(F.col(KEY), *text, *blanks).orderBy(KEY)


def agreement(reference: DataFrame, candidate: DataFrame, spec: FactSpec = CLINICAL_FACTS,
              tol: float = 0.01) -> DataFrame:
    """Per fact: studies answered by both, and how often the two answers
    match (both NULL, equal, or numbers within tol), with the share."""
    l = reference.select(KEY, *[F.col(n).alias(f"l_{n}") for n in spec.names])
    p = candidate.select(KEY, *[F.col(n).alias(f"p_{n}") for n in spec.names])
    pairs = l.join(p, KEY, "inner")
    out = _per_field(pairs, spec, {
        "compared": lambda n: F.count(F.lit(1)),
        "agreeing": lambda n: F.count_if(_match(n, spec, tol)),
    })
    return out.select("field", "compared", "agreeing",
                      ratio_half_up(F.col("agreeing") * 100, F.col("compared"), 1).alias("agreement_pct"))
