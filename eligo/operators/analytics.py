"""Questions answered from the extracted facts."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from eligo.spec import KEY


def _not_true(c: str) -> Column:
    """The flag is not true; NULL counts as false."""
    return ~F.coalesce(F.col(c), F.lit(False))


def accepts_bmi(bmi: Column) -> Column:
    """The study's BMI bounds admit bmi; a NULL floor admits nobody."""
    return (F.col("min_bmi") <= bmi) & (F.col("max_bmi").isNull() | (F.col("max_bmi") >= bmi))


def match_patient(facts: DataFrame, trials: DataFrame, bmi: float = 32.0,
                  has_diabetes: bool = False, open_floor: bool = False) -> DataFrame:
    """Studies a patient with this BMI and diabetes status could join, with
    title and BMI bounds. Without diabetes, studies that require or exclude
    diabetes both drop out (NULL flags count as false). By default a study
    with no stated floor does not match; open_floor lets it match."""
    diabetes_ok = _not_true("excludes_diabetes")
    if not has_diabetes:
        diabetes_ok = diabetes_ok & _not_true("requires_diabetes")
    bmi_ok = accepts_bmi(F.lit(float(bmi)))
    if open_floor:
        bmi_ok = bmi_ok | (F.col("min_bmi").isNull() & (F.col("max_bmi").isNull() | (F.col("max_bmi") >= F.lit(float(bmi)))))
    q = facts.filter(bmi_ok & diabetes_ok)
    return q.join(trials.select(KEY, "title"), KEY, "inner").select(KEY, "title", "min_bmi", "max_bmi")


def match_patient_hba1c(facts: DataFrame, gates: DataFrame, trials: DataFrame, bmi: float = 32.0, hba1c: float = 6.5) -> DataFrame:
    """Studies a patient without diabetes could join with this BMI and HbA1c
    (percent). A threshold lets the patient in only where its reviewed bound
    (MIN or MAX) does; without a reviewed bound it is taken as unmet."""
    level = F.lit(float(hba1c))
    bounds = gates.select(F.col(KEY).alias("_key"), "bound")
    joined = facts.join(bounds, F.col(KEY) == F.col("_key"), "left").drop("_key")
    gate_ok = (
        F.col("hba1c_threshold").isNull()
        | ((F.col("bound") == "MIN") & (level >= F.col("hba1c_threshold")))
        | ((F.col("bound") == "MAX") & (level <= F.col("hba1c_threshold")))
    )
    q = joined.filter(accepts_bmi(F.lit(float(bmi))) & _not_true("excludes_diabetes") & _not_true("requires_diabetes") & gate_ok)
    applied = F.when(F.col("hba1c_threshold").isNotNull(), F.col("bound"))
    return q.join(trials.select(KEY, "title"), KEY, "inner").select(
        KEY, "title", "min_bmi", "max_bmi", "hba1c_threshold", applied.alias("bound")
    )


def _merged_intervals(rows: DataFrame) -> DataFrame:
    """Union of each (cat, key)'s [lo, hi] intervals as disjoint intervals.

    A key normally has one row; rows tied at its latest extraction time can
    give more. Sorting within a (cat, key) group and starting a new interval
    where lo passes the running maximum of hi merges overlaps.
    """
    inf = F.lit(float("inf"))
    r = rows.withColumn("hi", F.coalesce(F.col("hi"), inf)).groupBy("cat", KEY, "lo").agg(F.max("hi").alias("hi"))
    w = Window.partitionBy("cat", KEY).orderBy("lo", "hi")
    prev = F.max("hi").over(w.rowsBetween(Window.unboundedPreceding, -1))
    r = r.withColumn("_new", (prev.isNull() | (F.col("lo") > prev)).cast("int"))
    r = r.withColumn("_grp", F.sum("_new").over(w.rowsBetween(Window.unboundedPreceding, 0)))
    return r.groupBy("cat", KEY, "_grp").agg(F.min("lo").alias("lo"), F.max("hi").alias("hi"))


def patient_trial_counts(patients: DataFrame, facts: DataFrame, trials: DataFrame) -> DataFrame:
    """For every patient, how many distinct studies would accept them.

    No patient-study pair is ever formed. For each patient class (with or
    without diabetes) the accepting studies are intervals [min_bmi, max_bmi];
    the count at a BMI x is #(floors <= x) - #(ceilings < x). Studies and
    patients are first reduced to distinct (class, value) rows, a two-level
    running sum over those values gives the count at every distinct patient
    BMI, and patients take it back by an equi-join on (class, bmi).
    """
    f = facts.join(trials.select(KEY), KEY, "left_semi")
    ok_d = _not_true("excludes_diabetes")
    ok_n = _not_true("excludes_diabetes") & _not_true("requires_diabetes")
    valid = F.col("min_bmi").isNotNull() & (F.col("max_bmi").isNull() | (F.col("max_bmi") >= F.col("min_bmi")))
    base = f.filter(valid)
    rows = base.filter(ok_d).select(F.lit("D").alias("cat"), KEY, F.col("min_bmi").alias("lo"), F.col("max_bmi").alias("hi")).unionByName(
        base.filter(ok_n).select(F.lit("N").alias("cat"), KEY, F.col("min_bmi").alias("lo"), F.col("max_bmi").alias("hi"))
    )
    merged = _merged_intervals(rows)
    starts = merged.groupBy("cat", F.col("lo").alias("v")).agg(F.count(F.lit(1)).alias("w")).withColumn("kind", F.lit(0))
    ends = (
        merged.filter(F.col("hi") < F.lit(float("inf")))
        .groupBy("cat", F.col("hi").alias("v"))
        .agg((-F.count(F.lit(1))).alias("w"))
        .withColumn("kind", F.lit(2))
    )
    pcat = F.when(F.coalesce(F.col("has_diabetes"), F.lit(False)), F.lit("D")).otherwise(F.lit("N"))
    pts = patients.select("patient_id", pcat.alias("cat"), F.col("bmi").cast("double").alias("v"))
    points = pts.filter(F.col("v").isNotNull()).select("cat", "v").distinct().select(
        "cat", "v", F.lit(0).cast("long").alias("w"), F.lit(1).alias("kind")
    )
    events = starts.unionByName(ends).unionByName(points)
    at_points = _running_sum_at_points(events)
    return pts.join(at_points, ["cat", "v"], "left").select(
        "patient_id", F.coalesce(F.col("eligible_trials"), F.lit(0)).cast("long").alias("eligible_trials")
    )


def _running_sum_at_points(events: DataFrame) -> DataFrame:
    """For each point row (kind 1), the sum of w over its class's events
    ordered by (v, kind) up to and including it.

    A two-level prefix sum: events fall into integer buckets of v; bucket
    totals get a running offset per class (one row per bucket), and rows add
    their running sum inside their bucket. Every window group is one bucket's
    distinct values or one class's buckets, never all values at once.
    """
    b = events.withColumn("_b", F.floor("v").cast("long"))
    totals = b.groupBy("cat", "_b").agg(F.sum("w").alias("_t"))
    w_buckets = Window.partitionBy("cat").orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select("cat", "_b", F.coalesce(F.sum("_t").over(w_buckets), F.lit(0)).alias("_offset"))
    w_in = Window.partitionBy("cat", "_b").orderBy("v", "kind").rowsBetween(Window.unboundedPreceding, 0)
    within = b.withColumn("_run", F.sum("w").over(w_in)).filter(F.col("kind") == 1)
    return within.join(offsets, ["cat", "_b"], "inner").select(
        "cat", "v", (F.col("_offset") + F.col("_run")).alias("eligible_trials")
    )


def value_histogram(facts: DataFrame, col: str, count_name: str = "trials") -> DataFrame:
    """Count per non-NULL value of a fact."""
    return facts.filter(F.col(col).isNotNull()).groupBy(col).agg(F.count(F.lit(1)).alias(count_name))


def _prevalence_aggs() -> list[Column]:
    return [
        F.count(F.lit(1)).alias("trials"),
        F.count_if(F.col("excludes_pregnancy")).alias("excl_pregnancy"),
        F.count_if(F.col("excludes_prior_bariatric_surgery")).alias("excl_bariatric"),
        F.count_if(F.col("excludes_diabetes")).alias("excl_diabetes"),
        F.count_if(F.col("requires_diabetes")).alias("req_diabetes"),
        F.count_if(F.col("hba1c_threshold").isNotNull()).alias("has_hba1c_gate"),
    ]


def fact_prevalence(facts: DataFrame) -> DataFrame:
    return facts.agg(*_prevalence_aggs())


def fact_prevalence_by_phase(facts: DataFrame, trials: DataFrame) -> DataFrame:
    """Prevalence per (study type, phase); a multi-phase study counts under
    each phase, one without phases under NULL."""
    j = facts.join(trials.select(KEY, "study_type", "phases"), KEY, "inner")
    exploded = j.select("*", F.explode_outer("phases").alias("phase"))
    return exploded.groupBy("study_type", "phase").agg(*_prevalence_aggs())


def bmi_floor_by_sponsor_class(facts: DataFrame, trials: DataFrame) -> DataFrame:
    j = facts.filter(F.col("min_bmi").isNotNull()).join(trials.select(KEY, "sponsor_class"), KEY, "inner")
    return j.groupBy("sponsor_class", "min_bmi").agg(F.count(F.lit(1)).alias("trials"))


# Plausibility limits for extracted facts: an HbA1c threshold above this is
# almost surely still in mmol/mol, and BMI bounds outside this range are not
# adult BMI values.
HBA1C_PERCENT_MAX = 20.0
BMI_MIN, BMI_MAX = 10.0, 80.0


def facts_audit(facts: DataFrame) -> DataFrame:
    """Facts rows with implausible values, one row per issue: HBA1C_UNIT
    (threshold above 20, with its value converted from mmol/mol to percent
    as the suggestion), BMI_INVERTED (floor above ceiling) and BMI_RANGE
    (a bound outside 10..80)."""
    from eligo.functions.columns import mmol_to_percent

    h, lo, hi = F.col("hba1c_threshold"), F.col("min_bmi"), F.col("max_bmi")
    issues = F.array(
        F.when(h > HBA1C_PERCENT_MAX, F.struct(F.lit("HBA1C_UNIT").alias("issue"), h.alias("value"), mmol_to_percent(h).alias("suggested"))),
        F.when(lo > hi, F.struct(F.lit("BMI_INVERTED").alias("issue"), lo.alias("value"), F.lit(None).cast("double").alias("suggested"))),
        F.when((lo < BMI_MIN) | (lo > BMI_MAX), F.struct(F.lit("BMI_RANGE").alias("issue"), lo.alias("value"), F.lit(None).cast("double").alias("suggested"))),
        F.when((hi < BMI_MIN) | (hi > BMI_MAX), F.struct(F.lit("BMI_RANGE").alias("issue"), hi.alias("value"), F.lit(None).cast("double").alias("suggested"))),
    )
    return (
        facts.select(KEY, "extracted_at", F.explode(F.filter(issues, lambda x: x.isNotNull())).alias("i"))
        .select(KEY, "extracted_at", "i.issue", "i.value", "i.suggested")
    )
