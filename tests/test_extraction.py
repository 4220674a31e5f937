"""Model calls, response typing and incremental, chunked extraction."""

import json
import sys

from pyspark import cloudpickle
from pyspark.sql import functions as F

from builders import batch_lines, facts, line, study, ts, write_tables
from eligo.operators import extract
from eligo.plans import extraction

CLEAN = "Inclusion Criteria:\n* BMI >= 27 kg/m2\n* HbA1c >= 53 mmol/mol\n\nExclusion Criteria:\n* Pregnant or breastfeeding\n* Prior bariatric surgery"


# Workers cannot import this test module, so its classes travel by value.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def test_typed_facts_reads_numbers_and_booleans_strictly(spark):
    responses = [
        '{"structured_output": [{"raw_message": {"min_bmi": "30", "max_bmi": 40, "hba1c_threshold": "high", "requires_diabetes": "true", "excludes_diabetes": false}}]}',
        "not json", None, '{"structured_output": []}',
    ]
    df = spark.createDataFrame([(r,) for r in responses], "response string")
    rows = df.select(*extract.typed_facts(F.col("response"))).collect()
    assert (rows[0]["min_bmi"], rows[0]["max_bmi"], rows[0]["hba1c_threshold"]) == (30.0, 40.0, None)
    assert rows[0]["requires_diabetes"] is None and rows[0]["excludes_diabetes"] is False
    for r in rows[1:]:
        assert all(v is None for v in r)


def _tables(spark, folder):
    lines = batch_lines(spark, [
        ("studies_20240101T000000Z_p0.ndjson", i + 1, line(f"NCT{i}", "20240101T000000Z", study(f"NCT{i}", criteria=CLEAN if i % 3 else "no headers here")))
        for i in range(12)
    ])
    tf = facts(spark, [("NCT1", 27.0, None, 7.0, False, False, True, True, "SPLIT_SECTIONS", ts("2025-01-01T00:00:00")),
                       ("NCT2", None, None, None, None, None, None, None, "SPLIT_SECTIONS", ts("2025-01-01T00:00:00"))])
    return write_tables(spark, folder, batch_lines=lines, trial_facts=tf)


def test_extraction_appends_pending_only_and_second_run_appends_nothing(spark, workdir):
    folder = _tables(spark, f"{workdir}/t")
    root = f"{workdir}/run"
    first = extraction.extract_facts(spark, folder, root=root, chunk_rows=4)
    assert sorted(r["nct_id"] for r in first.collect()) == sorted(f"NCT{i}" for i in range(12) if i not in (1, 2))
    paths = {r["nct_id"]: r["extraction_path"] for r in first.collect()}
    assert paths["NCT0"] == "FULL_TEXT_FALLBACK" and paths["NCT4"] == "SPLIT_SECTIONS"
    table = extraction.facts_table(spark, folder, root)
    assert len(table.committed()) == 3  # ten rows in chunks of about four
    again = extraction.extract_facts(spark, folder, root=root, chunk_rows=4)
    assert again.count() == 0
    assert table.read().count() == 12


def test_retry_targets_only_failed_keys(spark, workdir):
    folder = _tables(spark, f"{workdir}/t")
    out = extraction.retry_failed_extractions(spark, folder, root=f"{workdir}/run").collect()
    assert [(r["nct_id"], r["attempts"], r["succeeded"]) for r in out] == [("NCT2", 1, True)]


class NoCallsBackend:
    """A backend that fails the test if the model is called at all."""

    def __call__(self):
        def client(prompts, schema, temperature, max_tokens):
            raise AssertionError("the model was called")
        return client


def test_second_run_makes_no_model_calls(spark, workdir):
    folder = _tables(spark, f"{workdir}/t")
    root = f"{workdir}/run"
    extraction.extract_facts(spark, folder, root=root)
    again = extraction.extract_facts(spark, folder, root=root, backend=NoCallsBackend())
    assert again.count() == 0
