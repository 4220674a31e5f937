"""Loading batch lines into the raw table, and pages into batches."""

import json

import pytest
from pyspark.sql import functions as F

from builders import batch_lines, line, study, write_tables
from eligo.operators import ingest
from eligo.plans import ingest as ingest_jobs
from eligo.sources import batches, pages
from eligo.sources.store import SnapshotTable
from eligo.session import run_time


def _lines(spark):
    return batch_lines(spark, [
        ("studies_20240101T000000Z_p0.ndjson", 1, line("NCT1", "20240101T000000Z", study("NCT1", status="A"))),
        ("studies_20240101T000000Z_p0.ndjson", 2, line("NCT1", "20240101T000000Z", study("NCT1", status="A"))),
        ("studies_20240101T000000Z_p0.ndjson", 3, line("NCT2", "20240101T000000Z", study("NCT2"))),
        ("studies_20240301T000000Z_p0.ndjson", 1, line("NCT1", "20240301T000000Z", study("NCT1", status="C"))),
        # An older batch delivered last.
        ("studies_20240201T000000Z_p0.ndjson", 1, line("NCT1", "20240201T000000Z", study("NCT1", status="B"))),
        ("studies_20240201T000000Z_p0.ndjson", 2, json.dumps({"nct_id": "", "payload": {}, "source_batch": "x"})),
        ("studies_20240201T000000Z_p0.ndjson", 3, json.dumps({"nct_id": 7, "payload": {}, "source_batch": "x"})),
        # Made-up truncated line of an interrupted upload.
        ("studies_20240401T000000Z_p0.ndjson.tmp", 1, '{"nct_id": "NCT9", "payl'),
    ])


def test_latest_record_wins_and_bad_keys_are_ignored(spark, workdir):
    raw = SnapshotTable(spark, f"{workdir}/raw")
    counts = ingest_jobs.load_into(spark, raw, _lines(spark), run_time())
    rows = {r["nct_id"]: r for r in raw.read().collect()}
    assert set(rows) == {"NCT1", "NCT2"}
    assert rows["NCT1"]["source_batch"] == "20240301T000000Z"
    payload = json.loads(raw.read().filter("nct_id = 'NCT1'").select(F.to_json("payload")).first()[0])
    assert payload["protocolSection"]["statusModule"]["overallStatus"] == "C"
    assert counts["inserted"] == 2 and counts["updated"] == 0


def test_reload_is_idempotent_and_only_time_changes(spark, workdir):
    raw = SnapshotTable(spark, f"{workdir}/raw")
    first = ingest_jobs.load_into(spark, raw, _lines(spark), run_time())
    before = sorted((r[0], r[1], r[2]) for r in raw.read().select("nct_id", F.to_json("payload"), "source_batch").collect())
    second = ingest_jobs.load_into(spark, raw, _lines(spark), run_time())
    after = sorted((r[0], r[1], r[2]) for r in raw.read().select("nct_id", F.to_json("payload"), "source_batch").collect())
    assert before == after
    assert second["inserted"] == 0 and second["updated"] == first["inserted"]


def test_malformed_line_aborts_and_leaves_target_unchanged(spark, workdir):
    raw = SnapshotTable(spark, f"{workdir}/raw")
    ingest_jobs.load_into(spark, raw, _lines(spark), run_time())
    before = raw.current_path()
    bad = _lines(spark).union(batch_lines(spark, [("studies_20240501T000000Z_p0.ndjson", 1, '{"nct_id": "NCT3", ')]))
    with pytest.raises(Exception):
        ingest_jobs.load_into(spark, raw, bad, run_time())
    assert raw.current_path() == before
    assert raw.read().count() == 2


def test_only_newer_keeps_newer_target_rows(spark):
    now = run_time()
    target = ingest.raw_rows(batches.records(_lines(spark)), now)
    older = ingest.latest_per_key(batches.records(_lines(spark).filter("file_name like '%20240201%'")))
    merged = ingest.upsert(target, older.select("nct_id", "payload", "source_batch"), now, only_newer=True)
    assert {r["nct_id"]: r["source_batch"] for r in merged.collect()}["NCT1"] == "20240301T000000Z"
    plain = ingest.upsert(target, older.select("nct_id", "payload", "source_batch"), now)
    assert {r["nct_id"]: r["source_batch"] for r in plain.collect()}["NCT1"] == "20240201T000000Z"


def test_invalid_lines_reasons(spark):
    rows = {(r["file_name"], r["line_no"]): r["reason"] for r in batches.invalid_lines(_lines(spark)).collect()}
    assert rows == {
        ("studies_20240201T000000Z_p0.ndjson", 2): "NO_KEY",
        ("studies_20240201T000000Z_p0.ndjson", 3): "NO_KEY",
        ("studies_20240401T000000Z_p0.ndjson.tmp", 1): "NAME",
    }
    parse = batch_lines(spark, [("studies_x.ndjson", 1, "[1, 2]"), ("studies_x.ndjson", 2, "{oops")])
    assert {r["reason"] for r in batches.invalid_lines(parse).collect()} == {"PARSE"}


def test_batch_upsert_counts(spark):
    recs = batches.records(_lines(spark))
    rows = {r["source_batch"]: r.asDict() for r in ingest.batch_upsert_counts(recs).collect()}
    assert rows["20240101T000000Z"] == dict(source_batch="20240101T000000Z", lines=3, distinct_keys=2,
                                            repeated_lines=1, inserted=2, updated=0)
    assert rows["20240201T000000Z"]["updated"] == 1 and rows["20240201T000000Z"]["inserted"] == 0


def _pages(spark):
    def s(key):
        ident = {} if key is ... else {"nctId": key}
        return {"protocolSection": {"identificationModule": ident}}
    p1 = {"studies": [s("NCT1"), s(...), s(""), s("NCT2"), s(None)], "nextPageToken": "t", "totalCount": 9}
    p2 = {"studies": [s("NCT1"), s("NCT3"), s("NCT4")]}
    other = {"studies": [s("NCT1")]}
    return spark.createDataFrame(
        [(1, "RUN_A", 1, None, json.dumps(p1)), (2, "RUN_A", 2, "t", json.dumps(p2)), (3, "RUN_B", 1, None, json.dumps(other))],
        "page_id bigint, fetch_run string, page_no int, page_token string, body string",
    )


def test_page_skips_and_limit(spark):
    studies = pages.page_studies(_pages(spark))
    skips = {(r["fetch_run"], r["page_no"], r["position"]): (r["nct_id"], r["reason"]) for r in ingest.page_skips(studies).collect()}
    assert skips == {
        ("RUN_A", 1, 1): (None, "MISSING_KEY"),
        ("RUN_A", 1, 2): ("", "EMPTY_KEY"),
        ("RUN_A", 1, 4): (None, "MISSING_KEY"),
        ("RUN_A", 2, 0): ("NCT1", "REPEAT"),
    }
    kept = ingest.records_from_pages(studies, limit=3).collect()
    got = sorted((r["source_batch"], r["seq"], r["nct_id"]) for r in kept)
    # The repeat of NCT1 does not use up the cap, and runs never mix.
    assert got == [("RUN_A", 1, "NCT1"), ("RUN_A", 2, "NCT2"), ("RUN_A", 3, "NCT3"), ("RUN_B", 1, "NCT1")]


def test_pages_to_batch_writes_gzipped_ndjson(spark, workdir):
    folder = write_tables(spark, f"{workdir}/tables", api_pages=_pages(spark))
    kept = ingest_jobs.pages_to_batch(spark, folder, limit=3, root=f"{workdir}/out")
    assert kept.count() == 4
    parts = pages.read_ndjson_lines(spark, f"{workdir}/out/batches")
    assert all(f.endswith(".gz") for f in {r["file_name"] for r in parts.collect()})
    # The written batches load back as batch files, with their batch names.
    written = pages.read_batch_files(spark, f"{workdir}/out/batches")
    assert {r["file_name"] for r in written.collect()} == {"studies_RUN_A.ndjson", "studies_RUN_B.ndjson"}
    recs = batches.records(written)
    assert sorted((r["source_batch"], r["nct_id"]) for r in recs.collect()) == [
        ("RUN_A", "NCT1"), ("RUN_A", "NCT2"), ("RUN_A", "NCT3"), ("RUN_B", "NCT1")]


def test_written_batches_load_into_the_raw_table(spark, workdir):
    folder = write_tables(spark, f"{workdir}/tables", api_pages=_pages(spark))
    ingest_jobs.pages_to_batch(spark, folder, limit=3, root=f"{workdir}/out")
    raw = ingest_jobs.load_batch_files(spark, f"{workdir}/out/batches", root=f"{workdir}/load")
    got = sorted((r["nct_id"], r["source_batch"]) for r in raw.collect())
    # NCT1 is in both runs; the greater batch stamp wins.
    assert got == [("NCT1", "RUN_B"), ("NCT2", "RUN_A"), ("NCT3", "RUN_A")]


def test_validation_quarantines_bad_lines_apart(spark, workdir):
    from eligo.plans import explore

    folder = write_tables(spark, f"{workdir}/t", batch_lines=_lines(spark))
    listed = explore.invalid_batch_lines(spark, folder, root=f"{workdir}/v")
    assert listed.count() == 3
    loadable = spark.read.parquet(f"{workdir}/v/lines").filter("kind = 'loadable'")
    assert loadable.count() == 5 and loadable.filter("reason is not null").count() == 0


def test_page_numbering_across_page_blocks(spark):
    from eligo.operators.ingest import PAGE_BLOCK

    def s(key):
        return {"protocolSection": {"identificationModule": {"nctId": key}}}
    rows, expected, n = [], [], 0
    for page in (1, 2, PAGE_BLOCK - 1, PAGE_BLOCK, PAGE_BLOCK + 5, 3 * PAGE_BLOCK):
        keys = [f"N{page}-{i}" for i in range(3)]
        rows.append((page, "RUN", page, None, json.dumps({"studies": [s(k) for k in keys]})))
        for k in keys:
            n += 1
            expected.append((n, k))
    pages_df = spark.createDataFrame(rows, "page_id bigint, fetch_run string, page_no int, page_token string, body string")
    kept = ingest.records_from_pages(pages.page_studies(pages_df), limit=10_000).collect()
    assert sorted((r["seq"], r["nct_id"]) for r in kept) == expected


def test_incremental_load_leaves_the_lines_where_they_are(spark, workdir, monkeypatch):
    tables = write_tables(spark, f"{workdir}/t", batch_lines=_lines(spark))
    plans, load = [], ingest_jobs.load_into

    def loading(spark, raw, lines, *args, **kwargs):
        plans.append(lines._jdf.queryExecution().executedPlan().toString())
        return load(spark, raw, lines, *args, **kwargs)

    monkeypatch.setattr(ingest_jobs, "load_into", loading)
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        row = ingest_jobs.incremental_load_report(spark, tables, cut="20240131T000000Z", root=f"{workdir}/r").first()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    assert tuple(row) == (0, 1, 2, True)
    assert len(plans) == 2 and not any("SortMergeJoin" in p or "ShuffledHashJoin" in p for p in plans)
