"""Label parsing, the CSV round trip and scoring."""

import json

import pytest
from pyspark.sql import functions as F

from eligo.operators import evaluate
from eligo.plans import evaluation
from eligo.sources import sheets
from builders import write_tables

SHEET = ("sheet string, row_no int, nct_id string, title string, inclusion_text string, exclusion_text string, "
         "min_bmi string, max_bmi string, hba1c_threshold string, requires_diabetes string, excludes_diabetes string, "
         "excludes_prior_bariatric_surgery string, excludes_pregnancy string, notes string")


def sheet(spark, rows):
    return spark.createDataFrame(rows, SHEET)


def row(n, key, min_bmi="", req="TRUE", notes=None):
    return ("s.csv", n, key, "t", "inc", "exc", min_bmi, " ", None, req, "FALSE", "FALSE", "FALSE", notes)


def test_cells_parse_as_the_sheet_rules_say(spark):
    df = sheet(spark, [row(1, "A", " 27.5 ", " true "), row(2, "B", "", "yes"), row(3, "C", "\t30\n", "\tFALSE "),
                       row(4, "D", None, None), row(5, "E", "31", "N/A")])
    got = {r["nct_id"]: (r["min_bmi"], r["max_bmi"], r["requires_diabetes"]) for r in evaluate.parse_labels(df).collect()}
    assert got == {"A": (27.5, None, True), "B": (None, None, None), "C": (30.0, None, False),
                   "D": (None, None, None), "E": (31.0, None, None)}
    assert {r["nct_id"] for r in evaluate.invalid_labels(df).collect()} == {"B", "D", "E"}


def test_junk_number_fails_before_anything_is_written(spark, workdir):
    folder = write_tables(spark, f"{workdir}/t", label_sheet=sheet(spark, [row(1, "A", "27"), row(2, "B", "n/a")]))
    with pytest.raises(evaluation.LabelError):
        evaluation.load_labels(spark, folder, root=f"{workdir}/out")
    from eligo.sources.store import SnapshotTable

    assert SnapshotTable(spark, f"{workdir}/out/eval_labels").current_path() is None


def test_sheet_round_trip_keeps_text(spark, workdir):
    texts = ["Inclusion Criteria:\n* BMI ≥ 30, \"any\" age\n\n", "  leading and trailing  ", "", "a,b;\"c\"\r\nd"]
    df = spark.createDataFrame([(str(i), t, t, t) for i, t in enumerate(texts)],
                               "nct_id string, title string, inclusion_text string, exclusion_text string")
    template = evaluate.label_template(df)
    sheets.write_sheet(template, f"{workdir}/sheet")
    back = {r["nct_id"]: r for r in sheets.read_sheet(spark, f"{workdir}/sheet").collect()}
    for i, t in enumerate(texts):
        assert back[str(i)]["inclusion_text"] == t
        assert back[str(i)]["min_bmi"] == ""
    assert sheets.read_sheet(spark, f"{workdir}/sheet").columns == template.columns


LABELS = "sheet string, row_no int, nct_id string, min_bmi double, max_bmi double, hba1c_threshold double, requires_diabetes boolean, excludes_diabetes boolean, excludes_prior_bariatric_surgery boolean, excludes_pregnancy boolean"
PREDS = "nct_id string, min_bmi double, max_bmi double, hba1c_threshold double, requires_diabetes boolean, excludes_diabetes boolean, excludes_prior_bariatric_surgery boolean, excludes_pregnancy boolean"


def test_scoring_tolerant_exact_and_disagreements(spark):
    labels = spark.createDataFrame([
        ("s", 1, "A", 30.0, None, 7.0, False, False, False, False),   # exact everywhere
        ("s", 2, "B", 30.0, 40.0, None, False, True, False, True),    # 30 vs NULL, 40 vs 40.005
        ("s", 3, "C", 30.0, None, None, False, False, False, False),  # 30.02 misses; failed call
        ("s", 4, "D", 25.0, None, None, False, False, False, False),  # no prediction: not scored
    ], LABELS)
    preds = spark.createDataFrame([
        ("A", 30.0, None, 7.0, False, False, False, False),
        ("B", None, 40.005, None, False, True, False, True),
        ("C", 30.02, None, None, None, None, None, None),
    ], PREDS)
    tol = {r["field"]: r["correct"] for r in evaluate.field_accuracy(labels, preds).collect()}
    assert tol["min_bmi"] == 1 and tol["max_bmi"] == 3 and tol["requires_diabetes"] == 2
    overall = evaluate.overall_accuracy(labels, preds).first()
    assert overall["studies"] == 3 and overall["labels"] == 21
    dis = evaluate.disagreements(labels, preds).collect()
    assert overall["correct"] + len(dis) == overall["labels"]
    assert ("B", "max_bmi", "40.0", "40.005") in {tuple(r) for r in dis}
    assert ("C", "requires_diabetes", "false", None) in {tuple(r) for r in dis}
    report = {r["field"]: r for r in evaluate.run_report(labels, preds).collect()}
    assert report["max_bmi"]["correct_tolerant"] == 3 and report["max_bmi"]["correct_exact"] == 2


def test_latest_prediction_per_key(spark):
    flat = spark.createDataFrame([
        ("r", "A", "2025-01-01 00:00:00", 30.0), ("r", "A", "2025-01-02 00:00:00", 31.0), ("q", "A", "2025-01-03 00:00:00", 32.0),
    ], "run_id string, nct_id string, responded_at string, min_bmi double").withColumn("responded_at", F.col("responded_at").cast("timestamp_ntz"))
    got = evaluate.latest_predictions(flat, "r").collect()
    assert [(r["nct_id"], r["min_bmi"]) for r in got] == [("A", 31.0)]


def test_agreement_counts_matching_answers(spark):
    a = spark.createDataFrame([("A", 30.0, None, None, False, True, False, False),
                               ("B", 27.0, 40.0, 7.0, True, False, False, True)], PREDS)
    b = spark.createDataFrame([("A", 30.004, None, None, False, False, False, False),
                               ("C", 27.0, 40.0, 7.0, True, False, False, True)], PREDS)
    got = {r["field"]: (r["compared"], r["agreeing"], r["agreement_pct"]) for r in evaluate.agreement(a, b).collect()}
    assert got["min_bmi"] == (1, 1, 100.0) and got["excludes_diabetes"] == (1, 0, 0.0)


def test_samples_do_not_depend_on_partitioning(spark):
    from eligo.operators import sections

    rows = [(f"NCT{i:08d}", "Inclusion Criteria: a Exclusion Criteria: b", f"t{i}") for i in range(300)]
    base = spark.createDataFrame(rows, "nct_id string, criteria_text string, title string")
    results = set()
    for parts in (1, 3, 17):
        df = base.repartition(parts)
        crit = sections.split_sections(df)
        sample = tuple(sorted(r["nct_id"] for r in evaluate.eval_sample(crit, df, 30).collect()))
        spot = tuple(sorted(r["nct_id"] for r in sections.spot_check(crit, 8).collect()))
        results.add((sample, spot))
    assert len(results) == 1


def test_from_sample_to_scores_of_a_filled_sheet(spark, small, workdir):
    """The labels are made up for the test: every study gets the same cells."""
    template = evaluation.export_label_template(spark, small, n=5, root=f"{workdir}/sample")
    cells = {"min_bmi": " 30 ", "max_bmi": "", "hba1c_threshold": "", "requires_diabetes": "false",
             "excludes_diabetes": "yes", "excludes_prior_bariatric_surgery": "TRUE", "excludes_pregnancy": "TRUE"}
    filled = template.withColumns({name: F.lit(cell) for name, cell in cells.items()})
    sheets.write_sheet(filled, f"{workdir}/filled")

    labels = evaluation.load_labels(spark, small, root=f"{workdir}/labels", filled=f"{workdir}/filled").collect()
    assert sorted(r["row_no"] for r in labels) == [1, 2, 3, 4, 5]
    assert {r["nct_id"] for r in labels} == {r["nct_id"] for r in template.collect()}
    assert {(r["min_bmi"], r["max_bmi"], r["requires_diabetes"], r["excludes_diabetes"]) for r in labels} == {(30.0, None, False, None)}

    from eligo.sources.store import SnapshotTable

    assert SnapshotTable(spark, f"{workdir}/labels/invalid_labels").read().count() == 5

    facts = {"min_bmi": 30, "max_bmi": None, "hba1c_threshold": 7, "requires_diabetes": False,
             "excludes_diabetes": False, "excludes_prior_bariatric_surgery": True, "excludes_pregnancy": False}
    answer = json.dumps({"structured_output": [{"raw_message": facts}]})

    def backend():
        return lambda prompts, schema, temperature, max_tokens: [answer] * len(prompts)

    report = evaluation.predict_and_score(spark, small, backend, root=f"{workdir}/run", filled=f"{workdir}/filled")
    correct = {r["field"]: r["correct"] for r in report.collect()}
    assert correct["min_bmi"] == correct["max_bmi"] == correct["excludes_prior_bariatric_surgery"] == 5
    assert correct["hba1c_threshold"] == correct["excludes_pregnancy"] == 0
