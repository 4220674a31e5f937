"""Jobs without reference SQL, checked against brute force, exact answers
or their own laws."""

import json
import os

import pyarrow.parquet as pq

from builders import batch_lines, facts, line, study, ts, write_tables
from eligo.plans import explore, extraction, ingest
from eligo.spec import TRIAL_FIELDS

CRIT = "Inclusion Criteria:\n* BMI >= 30\n\nExclusion Criteria:\n* Pregnant"


def _walk(doc, path):
    node = doc
    for part in path[2:].split("."):
        if not isinstance(node, dict) or part not in node:
            return None
        node = node[part]
    return node


def _latest_docs(tables_dir):
    """Brute force: the current payload of every study, in Python."""
    best = {}
    for row in pq.read_table(os.path.join(tables_dir, "batch_lines.parquet")).to_pylist():
        name = row["file_name"]
        if not (name.startswith("studies_") and name.endswith(".ndjson") and "/" not in name):
            continue
        rec = json.loads(row["line"])
        key = rec.get("nct_id")
        if not isinstance(key, str) or key == "":
            continue
        if key not in best or rec["source_batch"] > best[key]["source_batch"]:
            best[key] = rec
    return best


def test_build_trials_equals_python_flattening(spark, medium, workdir):
    docs = _latest_docs(medium)
    rows = {r["nct_id"]: r for r in ingest.build_trials(spark, medium, root=workdir).collect()}
    assert set(rows) == set(docs)
    for key, rec in docs.items():
        for f in TRIAL_FIELDS:
            want = _walk(rec["payload"], f.path)
            got = rows[key][f.column]
            if f.type == "array<variant>":
                got = None if got is None else [json.loads(v.toJson()) for v in got]
            elif f.type == "bigint" and want is not None:
                want = int(want)
            assert got == want, (key, f.column)
        assert rows[key]["source_batch"] == rec["source_batch"]


def test_load_audit_and_history_equal_brute_force(spark, medium):
    docs = _latest_docs(medium)
    audit = ingest.load_audit(spark, medium).first()
    assert audit["total_rows"] == audit["distinct_keys"] == len(docs) and audit["keys_ok"]
    assert audit["distinct_batches"] == len({r["source_batch"] for r in docs.values()})
    assert audit["first_loaded"] == audit["last_loaded"]


def test_approximate_jobs_meet_their_bounds(spark, medium):
    chars = sorted(r[0] for r in ingest.build_criteria(spark, medium).select("criteria_chars").collect())
    n = len(chars)
    for r in explore.approx_criteria_length_quantiles(spark, medium).collect():
        ranks = [i + 1 for i, c in enumerate(chars) if c == r["chars"]]
        assert ranks and min(abs(k - r["q"] * n) for k in ranks) <= 0.01 * n + 1
    exact = {r["source_batch"]: r["distinct_keys"] for r in explore.batch_upsert_counts(spark, medium).collect()}
    for r in explore.approx_distinct_studies_per_batch(spark, medium).collect():
        assert abs(r["approx_keys"] - exact[r["source_batch"]]) <= 0.05 * exact[r["source_batch"]]
    counts = {r["condition"]: r["n"] for r in explore.condition_counts(spark, medium).collect()}
    top = explore.approx_top_conditions(spark, medium).collect()
    assert len(top) == min(10, len(counts))
    tenth = sorted(counts.values(), reverse=True)[min(10, len(counts)) - 1]
    for r in top:
        assert r["approx_n"] == counts[r["condition"]] and counts[r["condition"]] >= tenth


def _tables(spark, folder):
    lines = batch_lines(spark, [
        ("studies_20240101T000000Z_p0.ndjson", 1, line("NCT1", "20240101T000000Z", study("NCT1", criteria=CRIT))),
        ("studies_20240101T000000Z_p0.ndjson", 2, line("NCT2", "20240101T000000Z", study("NCT2", criteria="no headers"))),
        ("studies_20240101T000000Z_p0.ndjson", 3, line("NCT3", "20240101T000000Z", study("NCT3"))),
        ("studies_20240601T000000Z_p0.ndjson", 1, line("NCT1", "20240601T000000Z", study("NCT1", criteria=CRIT + "\n* Prior bariatric surgery"))),
    ])
    tf = facts(spark, [("NCT1", 30.0, None, None, False, False, False, True, "SPLIT_SECTIONS", ts("2024-03-01T00:00:00"))])
    return write_tables(spark, folder, batch_lines=lines, trial_facts=tf)


def test_daily_refresh_counts_and_second_run(spark, workdir):
    folder = _tables(spark, f"{workdir}/t")
    first = extraction.daily_refresh(spark, folder, root=f"{workdir}/r").first().asDict()
    assert first == dict(raw_rows=3, trials_rows=3, criteria_rows=2, clean_rows=1, fallback_rows=1,
                         pending_before=1, facts_rows_after=2)
    second = extraction.daily_refresh(spark, folder, root=f"{workdir}/r").first()
    assert second["pending_before"] == 0 and second["facts_rows_after"] == 2


def test_reextraction_clears_staleness(spark, workdir):
    folder = _tables(spark, f"{workdir}/t")
    stale = [r["nct_id"] for r in extraction.stale_facts(spark, folder).collect()]
    assert stale == ["NCT1"]
    root = f"{workdir}/r"
    out = extraction.reextract_stale_facts(spark, folder, root=root).collect()
    assert [(r["nct_id"], r["excludes_prior_bariatric_surgery"]) for r in out] == [("NCT1", True)]
    table = extraction.facts_table(spark, folder, root)
    from eligo.operators import extract

    again = extract.stale_facts(extraction.criteria_versions(spark, folder), table.read()).count()
    assert again == 0
    assert extraction.reextract_stale_facts(spark, folder, root=root).count() == 0


def test_load_batches_payloads_equal_brute_force(spark, data_root, workdir):
    from pyspark.sql import functions as F

    for scale in ("sf0.01", "odd"):
        tables_dir = os.path.join(data_root, scale)
        if not os.path.isdir(tables_dir):
            tables_dir = os.path.join(os.path.dirname(data_root.rstrip("/")), scale)
        if not os.path.isdir(tables_dir):
            continue
        docs = _latest_docs(tables_dir)
        raw = ingest.load_batches(spark, tables_dir, root=f"{workdir}/{scale}")
        got = {r[0]: (json.loads(r[1]), r[2]) for r in raw.select("nct_id", F.to_json("payload"), "source_batch").collect()}
        assert got == {k: (v["payload"], v["source_batch"]) for k, v in docs.items()}


def test_dry_run_samples_clean_rows_and_stores_nothing(spark, medium):
    import hashlib

    crit = {r["nct_id"]: r for r in ingest.build_criteria(spark, medium).collect()}
    clean = sorted((k for k, r in crit.items() if r["split_method"] == "BOTH_HEADERS"),
                   key=lambda k: (hashlib.md5(k.encode()).hexdigest(), k))[:20]
    rows = extraction.extract_dry_run(spark, medium).collect()
    assert sorted(r["nct_id"] for r in rows) == sorted(clean)
    for r in rows:
        assert (r["inclusion_text"], r["exclusion_text"]) == (crit[r["nct_id"]]["inclusion_text"], crit[r["nct_id"]]["exclusion_text"])
        facts = json.loads(r["response"])["structured_output"][0]["raw_message"]
        assert set(facts) == {"min_bmi", "max_bmi", "hba1c_threshold", "requires_diabetes", "excludes_diabetes",
                              "excludes_prior_bariatric_surgery", "excludes_pregnancy"}


def test_predict_eval_stores_one_conforming_response_per_sampled_study(spark, medium, workdir):
    from eligo.plans import evaluation

    sample = {r["nct_id"] for r in evaluation.freeze_eval_sample(spark, medium, root=f"{workdir}/s").collect()}
    preds = evaluation.predict_eval(spark, medium, root=f"{workdir}/p").collect()
    assert {r["nct_id"] for r in preds} == sample and len(preds) == len(sample)
    for r in preds:
        msg = json.loads(r["response"])["raw_message"]
        assert all(isinstance(msg[k], bool) for k in ("requires_diabetes", "excludes_diabetes",
                                                      "excludes_prior_bariatric_surgery", "excludes_pregnancy"))


def test_compact_trial_facts_equals_brute_force(spark, medium, workdir):
    rows = pq.read_table(os.path.join(medium, "trial_facts.parquet")).to_pylist()
    latest = {}
    for r in rows:
        k = r["nct_id"]
        if k not in latest or r["extracted_at"] > latest[k]:
            latest[k] = r["extracted_at"]
    got = {r["nct_id"]: r["extracted_at"] for r in extraction.compact_trial_facts(spark, medium, root=workdir).collect()}
    assert got == latest
