"""HbA1c gates and the model-to-scores loop, with answers written by hand."""

from __future__ import annotations

from eligo.operators import analytics
from eligo.plans import evaluation, explore


def test_a_threshold_lets_in_only_by_its_reviewed_bound(spark):
    facts = spark.createDataFrame(
        [(k, 30.0, None, t, False, None) for k, t in [("a", None), ("b", 6.0), ("c", 6.0), ("d", 6.0), ("e", 7.0), ("f", 7.0)]],
        "nct_id string, min_bmi double, max_bmi double, hba1c_threshold double, requires_diabetes boolean, excludes_diabetes boolean",
    )
    gates = spark.createDataFrame([("a", "MIN"), ("b", "MIN"), ("c", "MAX"), ("e", "MAX"), ("f", None)], "nct_id string, bound string")
    trials = spark.createDataFrame([(k, k.upper()) for k in "abcdef"], "nct_id string, title string")
    found = analytics.match_patient_hba1c(facts, gates, trials).collect()
    assert len(found) == 3 and {(r.nct_id, r.bound) for r in found} == {("a", None), ("b", "MIN"), ("e", "MAX")}


def test_a_stored_run_scores_the_same_again(spark, small, workdir):
    first = {r.field: (r.scored, r.correct) for r in evaluation.predict_and_score(spark, small, root=workdir, run_id="mine").collect()}
    evaluation.predict_and_score(spark, small, root=workdir, run_id="other")
    again = evaluation.evaluate_run(spark, small, run_id="mine", responses_dir=workdir).collect()
    labels = spark.read.parquet(f"{small}/label_sheet.parquet").count()
    assert {r.field: (r.scored, r.correct_tolerant) for r in again} == first
    assert len(first) == 7 and all(scored == labels and 0 <= correct <= scored for scored, correct in first.values())


def test_status_filter_and_whole_document(spark, small):
    every = {r.nct_id: r.overall_status for r in explore.select_by_status(spark, small, statuses=None).collect()}
    some = {r.nct_id for r in explore.select_by_status(spark, small).collect()}
    assert some == {k for k, s in every.items() if s in ("RECRUITING", "COMPLETED")}
    assert explore.study_document(spark, small).count() == 1
    assert explore.study_document(spark, small, nct_id="none").isEmpty()
