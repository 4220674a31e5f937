"""What the scores of an evaluation run leave open: why facts are wrong, and
how much of an accuracy may be chance."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from eligo.functions.columns import ascii_lower, ratio_half_up, tolerant_equal
from eligo.spec import CLINICAL_FACTS, KEY, Fact, FactSpec

OVERALL = "overall"
# Names of diabetes that a model may not count as diabetes.
SUBTYPES = ("type 1", "type 2", "insulin-dependent")
# Draws behind a margin; their chance error is about a fiftieth of the accuracy's own spread.
DRAWS = 20_000


def _label(name: str) -> Column:
    return F.col(f"label.{name}")


def _predicted(name: str) -> Column:
    return F.col(f"predicted.{name}")


def _pairs(labels: DataFrame, preds: DataFrame, spec: FactSpec, also: list[str]) -> DataFrame:
    """Each label row with each prediction for its study, as two structs."""
    left = labels.select(KEY, *[c for c in also if c in labels.columns], F.struct(*spec.names).alias("label"))
    right = preds.select(KEY, *[c for c in also if c in preds.columns], F.struct(*spec.names).alias("predicted"))
    return left.join(right, KEY)


def _matches(fact: Fact, tol: float | None) -> Column:
    return tolerant_equal(_label(fact.name), _predicted(fact.name), tol if fact.kind == "number" else None)


def _mode(fact: Fact, spec: FactSpec) -> Column:
    """Why a fact that does not match is wrong: the first mode that applies."""
    label, predicted = _label(fact.name), _predicted(fact.name)
    failed = F.lit(True)
    for n in spec.names:
        failed &= _predicted(n).isNull()
    mode = F.when(failed, "CALL_FAILED")
    if fact.kind == "boolean":
        mode = mode.when(label.isNull(), "BAD_LABEL")
    if fact.name == "hba1c_threshold":
        def converts(mmol: Column, percent: Column) -> Column:
            return F.abs(mmol * 0.09148 + 2.152 - percent) < 0.05

        mode = mode.when(converts(label, predicted) | converts(predicted, label), "UNITS")
    if fact.name in ("min_bmi", "max_bmi"):
        numbers = F.regexp_extract_all("inclusion_text", F.lit(r"([0-9]+(?:\.[0-9]+)?)"), F.lit(1)).cast("array<double>")
        mode = mode.when(F.array_contains(numbers, label) & F.array_contains(numbers, predicted), "BMI_BANDS")
    if fact.name == "excludes_diabetes":
        named = F.lit(False)
        for name in SUBTYPES:
            named |= F.contains(ascii_lower(F.col("exclusion_text")), F.lit(name))
        mode = mode.when(label & ~predicted & named, "SUBTYPE")
    absent = [c.isNull() if fact.kind == "number" else ~F.coalesce(c, F.lit(False)) for c in (predicted, label)]
    return mode.when(absent[0], "MISSED").when(absent[1], "INVENTED").otherwise("OTHER_VALUE")


def failure_modes(labels: DataFrame, preds: DataFrame, spec: FactSpec = CLINICAL_FACTS, tol: float = 0.01) -> DataFrame:
    """How many mismatches each field has of each failure mode, and in how many studies.

    labels: the typed facts with the inclusion_text and exclusion_text that
    were labelled; preds: one prediction per study. Modes, the first that applies:
    CALL_FAILED (no fact was predicted), BAD_LABEL (a boolean without a label),
    UNITS (one HbA1c value is the other in mmol/mol), BMI_BANDS (both BMI
    values stand in the text), SUBTYPE (a named kind of diabetes was not taken as
    diabetes), MISSED, INVENTED, and OTHER_VALUE.
    """
    pairs = _pairs(labels, preds, spec, ["inclusion_text", "exclusion_text"])
    wrong = F.array(*[
        F.struct(F.lit(f.name).alias("field"), F.when(~_matches(f, tol), _mode(f, spec)).alias("mode")) for f in spec.facts
    ])
    return pairs.select(KEY, F.inline(wrong)).where("mode is not null").groupBy("field", "mode").agg(
        F.count("*").alias("mismatches"), F.count_distinct(KEY).alias("studies")
    )


def latest_per_run(flat: DataFrame) -> DataFrame:
    """One prediction per run and study: the one with the greatest responded_at."""
    order = Window.partitionBy("run_id", KEY).orderBy(F.col("responded_at").desc())
    return flat.withColumn("_n", F.row_number().over(order)).where("_n = 1").drop("_n")


def accuracy_margins(labels: DataFrame, preds: DataFrame, spec: FactSpec = CLINICAL_FACTS, tol: float = 0.01) -> DataFrame:
    """The accuracy of each run and field with its 95 % margin (low_pct, high_pct).

    The margin comes from drawing as many studies as were labelled, with
    replacement, again and again: a study brings all its label rows along, as
    they are not independent. Studies with equal numbers of matches are
    interchangeable, so a draw only needs to know how many studies have which
    numbers; that small table is all one task sees, however many studies there
    are. Draws are seeded, so equal input gives equal margins. The field
    ``overall`` pools all facts by exact equality. A run without a labelled study
    has 0 studies and no accuracy.
    """
    exact = sum((_matches(f, None).cast("long") for f in spec.facts), F.lit(0))
    fields = [F.struct(F.lit(f.name).alias("field"), _matches(f, tol).cast("long").alias("ok"), F.lit(1).alias("of")) for f in spec.facts]
    fields.append(F.struct(F.lit(OVERALL).alias("field"), exact.alias("ok"), F.lit(len(spec.facts)).alias("of")))
    pairs = _pairs(labels, preds, spec, ["run_id"]).select("run_id", KEY, F.inline(F.array(*fields)))
    studies = pairs.groupBy("run_id", "field", KEY).agg(F.sum("ok").alias("matches"), F.sum("of").alias("compared"))
    alike = studies.groupBy("run_id", "field", "matches", "compared").agg(F.count("*").alias("studies"))
    columns = "run_id string, field string, studies long, matches long, compared long, low_pct double, high_pct double"
    found = alike.groupBy("run_id", "field").applyInPandas(_margin, columns)
    names = F.explode(F.array(*[F.lit(n) for n in [*spec.names, OVERALL]])).alias("field")
    return preds.select("run_id").distinct().select("run_id", names).join(found, ["run_id", "field"], "left").select(
        "run_id", "field", F.coalesce("studies", F.lit(0)).alias("studies"),
        ratio_half_up(F.col("matches") * 100, F.col("compared"), 1).alias("accuracy_pct"), "low_pct", "high_pct",
    )


def _margin(alike: pd.DataFrame) -> pd.DataFrame:
    alike = alike.sort_values(["compared", "matches"])
    studies, matches, compared = (alike[c].to_numpy(np.int64) for c in ("studies", "matches", "compared"))
    draws = np.random.default_rng(1).multinomial(studies.sum(), studies / studies.sum(), DRAWS)
    low, high = np.quantile(100 * (draws @ matches) / (draws @ compared), [0.025, 0.975], method="inverted_cdf")
    return pd.DataFrame({
        "run_id": alike["run_id"].iloc[:1], "field": alike["field"].iloc[:1], "studies": studies.sum(),
        "matches": studies @ matches, "compared": studies @ compared, "low_pct": low, "high_pct": high,
    })
