"""Failure modes, accuracy margins and suspect facts. All labels, answers and criteria are made up for the tests."""

import itertools

import pytest
from pyspark.sql import functions as F

from builders import facts, ts
from eligo.functions.columns import age_in_years, partial_date
from eligo.operators import diagnose, sections, suspects
from eligo.spec import CLINICAL_FACTS

FACTS = "min_bmi double, max_bmi double, hba1c_threshold double, requires_diabetes boolean, excludes_diabetes boolean, excludes_prior_bariatric_surgery boolean, excludes_pregnancy boolean"
NO = (None, None, None, False, False, False, False)


def _with(**values):
    return tuple(values.get(n, v) for n, v in zip(CLINICAL_FACTS.names, NO))


def test_each_mismatch_has_its_first_failure_mode(spark):
    rows = [  # study, texts, labels, predictions
        ("A", None, None, _with(min_bmi=30.0, excludes_pregnancy=True), (None,) * 7),
        ("B", None, None, _with(requires_diabetes=None, min_bmi=30.0), _with(min_bmi=30.009)),
        ("C", None, None, _with(hba1c_threshold=7.0), _with(hba1c_threshold=53.0)),
        ("D", "BMI 27.5 with diabetes, else 30", None, _with(min_bmi=30.0, max_bmi=45.0), _with(min_bmi=27.5, max_bmi=30.0)),
        ("E", None, "TYPE 1 diabetes", _with(excludes_diabetes=True), NO),
        ("F", None, "diabetes", _with(excludes_diabetes=True, max_bmi=40.0), _with(excludes_pregnancy=True, min_bmi=20.0)),
    ]
    labels = spark.createDataFrame([(k, a, b, *l) for k, a, b, l, _ in rows + rows[4:5]], f"nct_id string, inclusion_text string, exclusion_text string, {FACTS}")
    preds = spark.createDataFrame([(k, *p) for k, _, _, _, p in rows], f"nct_id string, {FACTS}")
    got = {tuple(r) for r in diagnose.failure_modes(labels, preds).collect()}
    assert got == {
        ("min_bmi", "CALL_FAILED", 1, 1), ("excludes_pregnancy", "CALL_FAILED", 1, 1), ("requires_diabetes", "CALL_FAILED", 1, 1),
        ("excludes_diabetes", "CALL_FAILED", 1, 1), ("excludes_prior_bariatric_surgery", "CALL_FAILED", 1, 1),
        ("requires_diabetes", "BAD_LABEL", 1, 1), ("hba1c_threshold", "UNITS", 1, 1), ("min_bmi", "BMI_BANDS", 1, 1),
        ("max_bmi", "OTHER_VALUE", 1, 1), ("excludes_diabetes", "SUBTYPE", 2, 1), ("excludes_diabetes", "MISSED", 1, 1),
        ("max_bmi", "MISSED", 1, 1), ("min_bmi", "INVENTED", 1, 1), ("excludes_pregnancy", "INVENTED", 1, 1),
    }


def test_margins_equal_those_of_all_possible_draws(spark):
    right, wrong = _with(min_bmi=30.0), _with(min_bmi=25.0)
    labelled = {"A": [right], "B": [right, wrong, wrong], "C": [right], "D": [wrong]}  # B was labelled three times
    labels = spark.createDataFrame([(k, *row) for k, rows in labelled.items() for row in rows], f"nct_id string, {FACTS}")
    preds = spark.createDataFrame([("one", k, *right) for k in labelled] + [("two", "Z", *right)], f"run_id string, nct_id string, {FACTS}")
    got = {(r.run_id, r.field): tuple(r)[2:] for r in diagnose.accuracy_margins(labels, preds).collect()}
    assert len(got) == 16 and got["two", "overall"] == (0, None, None, None)
    assert got["one", "max_bmi"] == (4, 100.0, 100.0, 100.0)
    assert got["one", "overall"][:2] == (4, 92.9)
    of = [(sum(r == right for r in rows), len(rows)) for rows in labelled.values()]
    every = sorted(100 * sum(m for m, _ in draw) / sum(n for _, n in draw) for draw in itertools.product(of, repeat=4))
    want = every[int(0.025 * len(every))], every[int(0.975 * len(every))]
    assert got["one", "min_bmi"] == (4, 50.0, pytest.approx(want[0], abs=5), pytest.approx(want[1], abs=5))


def _judged(spark, workdir, stored):
    texts = [(k, f"Inclusion Criteria:\nAdults {k}\nExclusion Criteria:\n{'Pregnant or nursing' if int(k) % 2 else 'Current smokers'}") for k, *_ in stored]
    criteria = sections.split_sections(spark.createDataFrame(texts, "nct_id string, criteria_text string"))
    rows = facts(spark, [(k, *_with(excludes_pregnancy=v), "SPLIT_SECTIONS", ts("2025-01-01")) for k, *values in stored for v in values])
    found = suspects.suspect_facts(criteria, suspects.settled_facts(rows, CLINICAL_FACTS.booleans), workdir)
    return {r.nct_id: r for r in found.where("field = 'excludes_pregnancy'").collect()}


def test_a_fact_is_judged_by_other_studies_only(spark, workdir):
    stored = [(str(k), bool(k % 2)) for k in range(60)]
    before = _judged(spark, f"{workdir}/a", stored)
    assert len(before) == 60 and not any(r.suspect for r in before.values())
    stored[7] = ("7", False)
    stored[8] = ("8", True, False)  # its rows disagree
    after = _judged(spark, f"{workdir}/b", stored)
    assert [k for k, r in after.items() if r.suspect] == ["7"] and "8" not in after
    assert _judged(spark, f"{workdir}/c", [*stored[:7], ("7", True), *stored[8:]])["7"].p_true == pytest.approx(after["7"].p_true, abs=1e-5)


def test_nothing_to_learn_from(spark, workdir):
    assert _judged(spark, f"{workdir}/one", [("1", True)])["1"].p_true == 0.5
    assert _judged(spark, f"{workdir}/none", [("1", None)]) == {}


def test_ages_and_dates_of_any_text(spark):
    ages = {"18 Years": 18.0, "6 months": 0.5, "1 YEAR": 1.0, "0 Days": 0.0, "18": None, "18  Years": None, "18 Years\n": None, "N/A": None, "": None, None: None}
    df = spark.createDataFrame([(k,) for k in ages], "t string").select("t", age_in_years(F.col("t")))
    assert {k: v for k, v in df.collect()} == ages
    dates = {"2024-02-29": "2024-02-29", "2023-02-29": None, "2024-05": "2024-05-01", "2024-13": None, "2024": None, "May 2024": None, " 2024-05": None, None: None}
    df = spark.createDataFrame([(k,) for k in dates], "t string").select("t", partial_date(F.col("t")).cast("string"))
    assert {k: v for k, v in df.collect()} == dates
