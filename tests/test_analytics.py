"""Matching patients to studies, checked against a brute-force count."""

import random

from builders import facts, ts
from eligo.operators import analytics, extract

PATIENTS = "patient_id bigint, bmi double, has_diabetes boolean"


def brute_force(patients, fact_rows, trial_keys):
    out = {}
    for pid, bmi, diabetic in patients:
        keys = set()
        for r in fact_rows:
            key, lo, hi, req, exc = r[0], r[1], r[2], r[4], r[5]
            if key not in trial_keys or bmi is None or lo is None:
                continue
            if not (lo <= bmi and (hi is None or hi >= bmi)):
                continue
            if exc:
                continue
            if not diabetic and req:
                continue
            keys.add(key)
        out[pid] = len(keys)
    return out


def test_patient_counts_equal_brute_force(spark):
    rng = random.Random(7)
    t0 = ts("2025-01-01T00:00:00")
    rows = []
    for i in range(60):
        lo = rng.choice([None, 25.0, 27.0, 30.0, 30.0, 35.0])
        hi = rng.choice([None, None, 40.0, 45.0, 29.0])  # 29 can fall below the floor
        rows.append((f"N{i % 45}", lo, hi, None, rng.choice([True, False, None]), rng.choice([True, False, None]),
                     False, False, "SPLIT_SECTIONS", t0))
    fdf = extract.current_facts(facts(spark, rows))
    current = [tuple(r) for r in fdf.collect()]
    trial_keys = {f"N{i}" for i in range(40)}
    trials = spark.createDataFrame([(k, "t") for k in sorted(trial_keys)], "nct_id string, title string")
    patients = [(p, rng.choice([None, 24.0, 25.0, 27.5, 29.0, 30.0, 32.0, 40.0, 45.0, 50.0]), rng.choice([True, False, None]))
                for p in range(80)]
    pdf = spark.createDataFrame(patients, PATIENTS)
    got = {r["patient_id"]: r["eligible_trials"] for r in analytics.patient_trial_counts(pdf, fdf, trials).collect()}
    assert got == brute_force(patients, current, trial_keys)


def test_match_patient_drops_diabetes_either_way(spark):
    t0 = ts("2025-01-01T00:00:00")
    fdf = facts(spark, [
        ("A", 30.0, None, None, False, False, False, False, "SPLIT_SECTIONS", t0),
        ("B", 30.0, None, None, True, False, False, False, "SPLIT_SECTIONS", t0),
        ("C", 30.0, None, None, False, True, False, False, "SPLIT_SECTIONS", t0),
        ("D", None, None, None, False, False, False, False, "SPLIT_SECTIONS", t0),
        ("E", 30.0, 31.0, None, None, None, None, None, "SPLIT_SECTIONS", t0),
    ])
    trials = spark.createDataFrame([(k, k.lower()) for k in "ABCDE"], "nct_id string, title string")
    assert [r["nct_id"] for r in analytics.match_patient(fdf, trials, 32).collect()] == ["A"]
    assert sorted(r["nct_id"] for r in analytics.match_patient(fdf, trials, 32, has_diabetes=True).collect()) == ["A", "B"]
    assert sorted(r["nct_id"] for r in analytics.match_patient(fdf, trials, 32, open_floor=True).collect()) == ["A", "D"]


def test_current_facts_keep_latest_distinct_rows(spark):
    old, new = ts("2025-01-01T00:00:00"), ts("2025-02-01T00:00:00")
    fdf = facts(spark, [
        ("A", 25.0, None, None, False, False, False, False, "SPLIT_SECTIONS", old),
        ("A", 30.0, None, None, False, False, False, False, "SPLIT_SECTIONS", new),
        ("A", 30.0, None, None, False, False, False, False, "SPLIT_SECTIONS", new),
    ])
    assert [r["min_bmi"] for r in extract.current_facts(fdf).collect()] == [30.0]
    assert extract.compact(fdf).count() == 1


def test_facts_audit_flags_units_and_bounds(spark):
    t0 = ts("2025-01-01T00:00:00")
    fdf = facts(spark, [
        ("A", 30.0, 25.0, 53.0, False, False, False, False, "SPLIT_SECTIONS", t0),
        ("B", 30.0, 40.0, 7.0, False, False, False, False, "SPLIT_SECTIONS", t0),
        ("C", 5.0, None, None, None, None, None, None, "SPLIT_SECTIONS", t0),
    ])
    got = sorted((r["nct_id"], r["issue"], r["value"], r["suggested"]) for r in analytics.facts_audit(fdf).collect())
    assert got == [("A", "BMI_INVERTED", 30.0, None), ("A", "HBA1C_UNIT", 53.0, 7.0), ("C", "BMI_RANGE", 5.0, None)]
