"""Patients against studies, and paths in documents, compared with plain Python. All content is made up for the tests."""

import json
import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from builders import facts, ts
from eligo.operators import analytics, matching, profile
from eligo.spec import KEY

PATIENTS = "patient_id long, bmi double, has_diabetes boolean, pregnant boolean, prior_bariatric_surgery boolean, hba1c double"
MAYBE = (True, False, None)


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(12)
    patients = [(i, rng.choice([None, *(x / 4 for x in range(90, 170))]), *(rng.choice(MAYBE) for _ in range(3)), rng.choice([None, 5.5, 6.5, 7.0, 8.2])) for i in range(90)]
    studies = [
        (f"NCT{rng.randrange(70):03}", rng.choice([None, 25.0, 27.0, 30.0, 30.1, 35.0, 99.0]), rng.choice([None, None, 29.9, 35.0, 40.0, 1.0]), rng.choice([None, 6.5, 7.1]),
         *(rng.choice(MAYBE) for _ in range(4)), "SPLIT_SECTIONS", ts("2025-01-01")) for _ in range(110)
    ]
    return patients, studies


def test_shortlists_equal_brute_force_and_agree_with_the_counts(spark, rows):
    patients, studies = rows
    titles = {f"NCT{k:03}": f"Study {k}" for k in range(60)}
    expected = set()
    for patient, bmi, diabetes, *_ in patients:
        best = {}
        for key, low, high, _, requires, excludes, *_ in studies:
            fits = bmi is not None and low is not None and low <= bmi and (high is None or high >= bmi)
            if key in titles and fits and not excludes and (diabetes or not requires):
                best[key] = max(low, best.get(key, low))
        for rank, (key, low) in enumerate(sorted(best.items(), key=lambda x: (-x[1], x[0]))[:7], 1):
            expected.add((patient, rank, key, titles[key], low))
    table, trials = spark.createDataFrame(patients, PATIENTS), spark.createDataFrame(list(titles.items()), "nct_id string, title string")
    found = [tuple(r) for r in matching.top_matches(table, facts(spark, studies), trials, k=7).collect()]
    assert len(found) == len(expected) and set(found) == expected
    counts = {r.patient_id: min(7, r.eligible_trials) for r in analytics.patient_trial_counts(table, facts(spark, studies), trials).collect()}
    assert {k: n for k, n in counts.items() if n} == Counter(r[0] for r in found)
    assert matching.top_matches(table.limit(0), facts(spark, studies), trials).isEmpty()


def test_patient_pools_equal_brute_force(spark, rows):
    patients, studies = rows
    gates = {f"NCT{k:03}": ("MIN", "MAX", None)[k % 3] for k in range(50)}
    expected = []
    for key, low, high, level, requires, excludes, surgery, pregnancy, *_ in studies:
        counts = [0] * 8
        for _, bmi, diabetes, pregnant, operated, hba1c in patients:
            bound = gates.get(key)
            rules = [
                (0, low is not None, None if bmi is None or low is None else bmi >= low), (0, high is not None, None if bmi is None or high is None else bmi <= high),
                (1, level is not None, None if None in (hba1c, level, bound) else hba1c >= level if bound == "MIN" else hba1c <= level),
                (2, requires, diabetes), (2, excludes, None if diabetes is None else not diabetes),
                (3, surgery, None if operated is None else not operated), (4, pregnancy, None if pregnant is None else not pregnant),
            ]
            answers = [(kind, met) for kind, is_set, met in rules if is_set]
            failed = {kind for kind, met in answers if met is False}
            counts[2 if failed else 1 if any(met is None for _, met in answers) else 0] += 1
            for kind in failed:
                counts[3 + kind] += 1
        expected.append((key, *counts))
    table = spark.createDataFrame(patients, PATIENTS)
    bounds = spark.createDataFrame(list(gates.items()), "nct_id string, bound string")
    found = [tuple(r) for r in matching.patient_pool(facts(spark, studies), bounds, table).collect()]
    assert sorted(found) == sorted(expected)
    nobody = matching.patient_pool(facts(spark, studies), bounds, table.limit(0)).collect()
    assert len(nobody) == len(studies) and not any(sum(r[1:]) for r in nobody)


def test_paths_of_nested_documents(spark):
    documents = [
        {"a": {"b": [1, 2.5, "x", None, [True, {"c": {}}]], "A": ""}, "d": []}, {"a": None, "d": [{}, {"e.f": 1}]}, {}, {"a": {"b": "y"}},
    ]
    df = spark.createDataFrame([(str(i), json.dumps(d)) for i, d in enumerate(documents)], f"{KEY} string, text string").select(KEY, F.parse_json("text").alias("payload"))
    found = {(r.path, r.json_type): (r.studies, r.n, r.pct) for r in profile.path_types(df, "payload", 6).collect()}
    assert found == {
        ("a", "OBJECT"): (2, 2, 50.0), ("a", "NULL"): (1, 1, 25.0), ("a.b", "ARRAY"): (1, 1, 25.0), ("a.b", "STRING"): (1, 1, 25.0),
        ("a.b[]", "NUMBER"): (1, 2, 25.0), ("a.b[]", "STRING"): (1, 1, 25.0), ("a.b[]", "NULL"): (1, 1, 25.0), ("a.b[]", "ARRAY"): (1, 1, 25.0),
        ("a.b[][]", "BOOLEAN"): (1, 1, 25.0), ("a.b[][]", "OBJECT"): (1, 1, 25.0), ("a.b[][].c", "OBJECT"): (1, 1, 25.0), ("a.A", "STRING"): (1, 1, 25.0),
        ("d", "ARRAY"): (2, 2, 50.0), ("d[]", "OBJECT"): (1, 2, 25.0), ("d[].e.f", "NUMBER"): (1, 1, 25.0),
    }
    assert profile.path_types(df, "payload", 3).where("json_type = 'TOO_DEEP'").count() == 1
