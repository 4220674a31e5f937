"""Evaluation jobs: freeze a sample, export a blank label sheet, load hand
labels, store model predictions and score them."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eligo.functions.columns import at_time
from eligo.functions.rules import RuleBackend
from eligo.operators import diagnose, evaluate, extract
from eligo.operators.complete import Backend, complete_structured
from eligo.plans import corpus
from eligo.session import new_workspace, run_time
from eligo.sources import sheets, tables
from eligo.sources.store import SnapshotTable
from eligo.spec import CLINICAL_FACTS, KEY

log = logging.getLogger(__name__)


class LabelError(ValueError):
    pass


def _sample(spark: SparkSession, tables_dir: str, n: int) -> DataFrame:
    crit = corpus.criteria(spark, tables_dir)
    trials = corpus.trials(spark, tables_dir, columns=["title"])
    return evaluate.eval_sample(crit, trials, n)


def freeze_eval_sample(spark: SparkSession, tables_dir: str, n: int = 30, root: str | None = None) -> DataFrame:
    """Replace the eval_sample table with a reproducible sample of cleanly
    split studies and their titles."""
    root = root or new_workspace(spark, "freeze_eval_sample")
    table = SnapshotTable(spark, f"{root}/eval_sample")
    table.replace(_sample(spark, tables_dir, n), label="sample")
    return table.read()


def export_label_template(spark: SparkSession, tables_dir: str, n: int = 30, root: str | None = None) -> DataFrame:
    """Write the frozen sample as a blank labelling sheet (one UTF-8 CSV)
    and return the sheet as read back."""
    root = root or new_workspace(spark, "export_label_template")
    sample = freeze_eval_sample(spark, tables_dir, n, root)
    path = f"{root}/label_template"
    sheets.write_sheet(evaluate.label_template(sample), path)
    return sheets.read_sheet(spark, path).orderBy(KEY)


def _sheet(spark: SparkSession, tables_dir: str, filled: str | None = None) -> DataFrame:
    """The hand-label rows: those of a filled-in CSV sheet if one is named."""
    return sheets.read_filled_sheet(spark, filled, [KEY, *CLINICAL_FACTS.names]) if filled else tables.label_sheet(spark, tables_dir)


def _labels(spark: SparkSession, tables_dir: str, filled: str | None = None) -> DataFrame:
    return evaluate.parse_labels(_sheet(spark, tables_dir, filled))


def validate_labels(sheet: DataFrame) -> None:
    """Fail when a number cell is neither blank nor a decimal; the message
    counts all such rows and names the first ones."""
    bad = evaluate.bad_number_cells(sheet).select("sheet", "row_no")
    first = bad.orderBy("sheet", "row_no").limit(20).collect()
    if first:
        raise LabelError(f"{bad.count()} rows have a non-numeric number cell, first {[tuple(r) for r in first]}")


def load_labels(spark: SparkSession, tables_dir: str, root: str | None = None, filled: str | None = None) -> DataFrame:
    """Parse the hand-label sheets, validating every cell before anything is
    written, and replace the eval_labels table.

    filled names a filled-in CSV sheet to load instead of the label_sheet
    table. Studies with a boolean cell that is not TRUE or FALSE are listed in
    the invalid_labels table beside eval_labels."""
    root = root or new_workspace(spark, "load_labels")
    sheet = _sheet(spark, tables_dir, filled)
    validate_labels(sheet)
    invalid = SnapshotTable(spark, f"{root}/invalid_labels")
    invalid.replace(evaluate.invalid_labels(sheet), label="invalid")
    warn = invalid.read().count()
    if warn:
        log.warning("%d labelled studies have a boolean cell that is not TRUE or FALSE, see %s/invalid_labels", warn, root)
    table = SnapshotTable(spark, f"{root}/eval_labels")
    table.replace(evaluate.parse_labels(sheet), label="labels")
    out = table.read()
    counts = out.agg(F.count(F.lit(1)).alias("rows"), F.count_distinct(KEY).alias("keys")).first()
    log.info("loaded %d label rows for %d studies", counts["rows"], counts["keys"])
    return out


def load_label_files(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """Load all filled-in CSV sheets of a folder into the typed labels table, one row per sheet row.

    Every file is read by its own header. A number cell that is neither blank nor
    a decimal fails the whole load and leaves the old labels."""
    return load_labels(spark, folder, root, filled=folder).drop("sheet", "row_no")


def invalid_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Labelled studies with a boolean cell that is not TRUE or FALSE, to fix before scoring."""
    return evaluate.invalid_labels(tables.label_sheet(spark, tables_dir))


def predict_eval(spark: SparkSession, tables_dir: str, n: int = 30, backend: Backend | None = None,
                 root: str | None = None) -> DataFrame:
    """Run the model once on the frozen sample and store the raw responses
    (element 0 of structured_output as JSON, NULL for a failed call)."""
    root = root or new_workspace(spark, "predict_eval")
    sample = freeze_eval_sample(spark, tables_dir, n, root)
    crit = sample.withColumn("needs_llm_split", F.lit(False)).withColumn("criteria_text", F.lit(None).cast("string"))
    prompts = extract.build_prompts(crit).select(KEY, "prompt")
    answered = complete_structured(prompts, "prompt", backend or RuleBackend())
    first = F.try_variant_get(F.try_parse_json(F.col("response")), "$.structured_output[0]", "variant")
    table = SnapshotTable(spark, f"{root}/eval_predictions")
    table.replace(answered.select(KEY, F.to_json(first).alias("response")), label="predictions")
    return table.read()


def predict_and_score(spark: SparkSession, tables_dir: str, backend: Backend | None = None, root: str | None = None,
                      run_id: str | None = None, tol: float = 0.01, filled: str | None = None) -> DataFrame:
    """Run the model once on every hand-labelled study, store its raw
    responses as a new run, and score that run per field.

    Responses are appended to model_responses.parquet under root, beside those
    of earlier runs; evaluate_run(..., responses_dir=root) scores them again
    without a model call. A failed call counts as seven missing facts. filled
    names a filled-in CSV sheet to use instead of the label_sheet table.
    """
    root = root or new_workspace(spark, "predict_and_score")
    now = run_time()
    run_id = run_id or f"run-{now:%Y%m%dT%H%M%S%f}"
    sheet = _sheet(spark, tables_dir, filled).select(KEY, "inclusion_text", "exclusion_text").dropDuplicates([KEY])
    crit = sheet.withColumn("needs_llm_split", F.lit(False)).withColumn("criteria_text", F.lit(None).cast("string"))
    answered = complete_structured(extract.build_prompts(crit).select(KEY, "prompt"), "prompt", backend or RuleBackend())
    answered.select(F.lit(run_id).alias("run_id"), KEY, at_time(now).alias("responded_at"), "response").write.mode("append").parquet(
        f"{root}/model_responses.parquet"
    )
    preds = evaluate.latest_predictions(evaluate.flatten_responses(tables.model_responses(spark, root)), run_id)
    report = evaluate.run_report(_labels(spark, tables_dir, filled), preds, CLINICAL_FACTS, tol)
    return report.select("field", "scored", F.col("correct_tolerant").alias("correct"), "accuracy_pct")


def flatten_facts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored raw model responses as seven typed fact columns, one row per response."""
    return evaluate.flatten_responses(tables.model_responses(spark, tables_dir))


def _predictions(spark: SparkSession, tables_dir: str, run_id: str) -> DataFrame:
    return evaluate.latest_predictions(evaluate.flatten_responses(tables.model_responses(spark, tables_dir)), run_id)


def compare_to_labels(spark: SparkSession, tables_dir: str, run_id: str = "eval_run_2", tol: float = 0.01) -> DataFrame:
    """Per label row with a prediction of the run, whether each fact matches (numbers within tol)."""
    return evaluate.compare(_labels(spark, tables_dir), _predictions(spark, tables_dir, run_id), CLINICAL_FACTS, tol)


def field_accuracy(spark: SparkSession, tables_dir: str, run_id: str = "eval_run_2", tol: float = 0.01) -> DataFrame:
    """Accuracy of each fact against the hand labels, numbers within tol."""
    return evaluate.field_accuracy(_labels(spark, tables_dir), _predictions(spark, tables_dir, run_id), CLINICAL_FACTS, tol)


def overall_accuracy(spark: SparkSession, tables_dir: str, run_id: str = "eval_run_2") -> DataFrame:
    """Share of correct labels over all seven facts, by exact equality."""
    return evaluate.overall_accuracy(_labels(spark, tables_dir), _predictions(spark, tables_dir, run_id))


def disagreements(spark: SparkSession, tables_dir: str, run_id: str = "eval_run_2") -> DataFrame:
    """Every label and prediction that differ exactly, as text, for failure analysis."""
    return evaluate.disagreements(_labels(spark, tables_dir), _predictions(spark, tables_dir, run_id))


def evaluate_run(spark: SparkSession, tables_dir: str, run_id: str = "eval_run_2", tol: float = 0.01,
                 root: str | None = None, responses_dir: str | None = None) -> DataFrame:
    """Score one run end to end: validate and load the sheets, store the
    flattened predictions (raw responses stay untouched), report per field.
    responses_dir holds the responses if they lie apart from the labels."""
    root = root or new_workspace(spark, "evaluate_run")
    labels = load_labels(spark, tables_dir, root)
    flat = SnapshotTable(spark, f"{root}/eval_pred_flat")
    flat.replace(evaluate.flatten_responses(tables.model_responses(spark, responses_dir or tables_dir)), label="flat")
    preds = evaluate.latest_predictions(flat.read(), run_id)
    return evaluate.run_report(labels, preds, CLINICAL_FACTS, tol)


def eval_run_delta(spark: SparkSession, tables_dir: str, before: str = "eval_run_1", after: str = "eval_run_2",
                   tol: float = 0.01) -> DataFrame:
    """Per fact, which labelled studies improved, regressed or stayed between two runs."""
    flat = evaluate.flatten_responses(tables.model_responses(spark, tables_dir))
    return evaluate.run_delta(
        _labels(spark, tables_dir),
        evaluate.latest_predictions(flat, before),
        evaluate.latest_predictions(flat, after),
        CLINICAL_FACTS, tol,
    )


def failure_modes(spark: SparkSession, tables_dir: str, run_id: str = "eval_run_2") -> DataFrame:
    """Why a run's facts differ from the hand labels: mismatches per field and failure mode."""
    texts = ["inclusion_text", "exclusion_text"]
    labels = evaluate.parse_labels(tables.label_sheet(spark, tables_dir), keys=texts)
    return diagnose.failure_modes(labels, _predictions(spark, tables_dir, run_id))


def accuracy_margins(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How far the accuracy of every run and field may be chance, given how few studies are labelled."""
    flat = evaluate.flatten_responses(tables.model_responses(spark, tables_dir))
    return diagnose.accuracy_margins(_labels(spark, tables_dir), diagnose.latest_per_run(flat))
