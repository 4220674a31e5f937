"""The physical plans have the shape the jobs are designed for."""

import contextlib
import io
import re

import pytest

from eligo.plans import analysis, evaluation, explore, extraction

READ_ONLY = {
    **{n: getattr(explore, n) for n in (
        "study_batch_history", "batch_upsert_counts", "study_changes", "select_studies", "preview_studies",
        "invalid_batch_lines", "key_coverage", "phase_counts", "study_type_counts", "missing_phases",
        "criteria_coverage", "criteria_length_profile", "criteria_marker_profile", "criteria_length_extremes",
        "condition_counts", "approx_criteria_length_quantiles", "approx_distinct_studies_per_batch",
        "approx_top_conditions", "split_sections_lenient", "split_report", "split_report_lenient",
        "unsplit_rows", "split_text_loss", "split_invariants", "spot_check", "fallback_queue",
        "batch_change_summary")},
    **{n: getattr(analysis, n) for n in (
        "match_patient", "patient_trial_counts", "bmi_floor_histogram", "hba1c_gate_histogram",
        "fact_prevalence", "fact_prevalence_by_phase", "bmi_floor_by_sponsor_class", "facts_audit")},
    **{n: getattr(evaluation, n) for n in (
        "invalid_labels", "flatten_facts", "compare_to_labels", "field_accuracy", "overall_accuracy",
        "disagreements", "eval_run_delta")},
    **{n: getattr(extraction, n) for n in (
        "pending_studies", "build_prompts", "estimate_extraction_cost", "estimate_remaining_cost",
        "extraction_health", "reconcile_counts", "failed_extractions", "stale_facts")},
}


def plan(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode="formatted")
    return out.getvalue()


@pytest.mark.parametrize("name", sorted(READ_ONLY))
def test_no_python_and_no_pairwise_joins(spark, small, name):
    text = plan(READ_ONLY[name](spark, small))
    for bad in ("MapInPandas", "ArrowEvalPython", "BatchEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert bad not in text, f"{name} plans {bad}"


def test_latest_record_is_a_partial_top1_before_the_shuffle(spark, small):
    text = plan(explore.criteria_length_profile(spark, small))
    assert "WindowGroupLimit" in text and "Partial" in text
    assert text.count("parseJson(") == 1, "each line is parsed once"
    assert "ReadSchema: struct<file_name:string,line:string>" in text


def test_fact_filters_reach_the_scan(spark, small):
    text = plan(analysis.match_patient(spark, small, 32))
    assert "PushedFilters: [IsNotNull(min_bmi), LessThanOrEqual(min_bmi,32.0)" in text


NO_TEXT_SHUFFLED = [
    (explore, ("split_report", "split_report_lenient", "split_text_loss", "split_invariants", "fallback_queue",
               "criteria_coverage", "criteria_length_profile", "criteria_marker_profile",
               "approx_criteria_length_quantiles", "study_changes", "batch_change_summary", "missing_phases")),
    (extraction, ("estimate_extraction_cost", "estimate_remaining_cost", "pending_studies", "reconcile_counts",
                  "failed_extractions", "stale_facts")),
]


@pytest.mark.parametrize("module,name", [(m, n) for m, names in NO_TEXT_SHUFFLED for n in names])
def test_reports_shuffle_numbers_and_no_text(spark, small, module, name):
    df = getattr(module, name)(spark, small)
    text = plan(df)
    moved = re.findall(r"\) Exchange\nInput(?: \[\d+\])?: \[(.*)\]", text)
    assert moved
    columns = {c.strip().partition("#")[0] for line in moved for c in line.split(",")}
    assert not columns & {"criteria_text", "inclusion_text", "exclusion_text", "node", "_v", "payload", "line"}
    if "criteria" in columns:
        assert "sha2(" in text
