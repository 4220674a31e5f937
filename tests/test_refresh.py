"""Refreshing from new batch files and changed criteria. All study content and labels are made up for the tests."""

import os
import uuid

import pytest
from pyspark.sql import functions as F

from builders import batch_lines, facts, line, study, write_tables
from eligo.plans import evaluation, extraction, refresh
from eligo.session import run_time
from eligo.sources.sheets import SheetError
from eligo.sources.store import SnapshotTable

A, B, C = "20240101T000000Z", "20240201T000000Z", "20240301T000000Z"


def _rows(batch, shard, keys, title=""):
    return [(f"studies_{batch}_{shard}.ndjson", i, line(k, batch, study(k, criteria=f"Inclusion Criteria:\n* BMI >= 30 {title}", title=title))) for i, k in enumerate(keys, 1)]


def _current(studies):
    return {r.nct_id: (r.p, r.source_batch) for r in refresh.current_studies(studies).select("nct_id", F.to_json("payload").alias("p"), "source_batch").collect()}


def _outcomes(df):
    return {tuple(r) for r in df.collect()}


def test_only_new_files_are_read_and_a_late_batch_replaces_nothing(spark, workdir):
    studies = refresh.studies_table(spark, workdir)
    first = _rows(B, 0, ["NCT1", "NCT2"]) + [(f"studies_{B}_1.ndjson.tmp", 1, "{broken")]
    assert _outcomes(refresh.load_new_lines(studies, batch_lines(spark, first), run_time())) == {("NCT1", "INSERTED", None, B), ("NCT2", "INSERTED", None, B)}
    # The lines of a loaded file can't be read any more; only its name counts.
    gone = [(name, i, "{broken") for name, i, _ in first]
    more = gone + _rows(A, 0, ["NCT1", "NCT3"], "old") + _rows(C, 0, ["NCT2"], "new")
    assert _outcomes(refresh.load_new_lines(studies, batch_lines(spark, more), run_time())) == {
        ("NCT1", "OUTDATED", B, B), ("NCT3", "INSERTED", None, A), ("NCT2", "UPDATED", B, C)
    }
    loads = studies.committed()
    assert refresh.load_new_lines(studies, batch_lines(spark, more), run_time()).isEmpty()
    assert studies.committed() == loads
    once = refresh.studies_table(spark, f"{workdir}/once")
    refresh.load_new_lines(once, batch_lines(spark, first + more[len(gone):]), run_time())
    assert _current(once) == _current(studies)


def test_a_malformed_line_leaves_table_and_file_list(spark, workdir):
    studies = refresh.studies_table(spark, workdir)
    refresh.load_new_lines(studies, batch_lines(spark, _rows(A, 0, ["NCT1"])), run_time())
    before = _current(studies)
    new = _rows(B, 0, ["NCT1", "NCT2"])
    with pytest.raises(Exception, match="MALFORMED|malformed"):
        refresh.load_new_lines(studies, batch_lines(spark, [*new, (new[0][0], 9, "{broken")]), run_time())
    again = refresh.studies_table(spark, workdir)
    assert _current(again) == before and refresh.loaded_files(again).count() == 1
    assert len(_outcomes(refresh.load_new_lines(again, batch_lines(spark, new), run_time()))) == 2


def test_landing_folder_is_listed_and_only_new_files_read(spark, workdir, tmp_path):
    def put(rows):
        for name, _, text in rows:
            with open(tmp_path / name, "a", encoding="utf-8") as file:
                file.write(text + "\n")

    put(_rows(A, 0, ["NCT1", "NCT2"]))
    assert refresh.load_new_batch_files(spark, str(tmp_path), workdir).count() == 2
    (tmp_path / f"studies_{A}_0.ndjson").write_text("{broken")
    put(_rows(B, 0, ["NCT2"]))
    assert _outcomes(refresh.load_new_batch_files(spark, str(tmp_path), workdir)) == {("NCT2", "UPDATED", A, B)}


def test_daily_refresh_goes_on_after_a_stop_behind_the_load(spark, workdir):
    rows = _rows(A, 0, ["NCT1", "NCT2"])
    folder = write_tables(spark, f"{workdir}/in", batch_lines=batch_lines(spark, rows), trial_facts=facts(spark, []))
    root = f"{workdir}/r"
    refresh.load_new_lines(refresh.studies_table(spark, root), batch_lines(spark, rows), run_time())
    report = extraction.daily_refresh(spark, folder, root=root).first()
    assert (report.raw_rows, report.trials_rows, report.pending_before, report.facts_rows_after) == (2, 2, 2, 2)

    def built():
        return [SnapshotTable(spark, f"{root}/{name}").committed() for name in ("studies", "trials", "criteria")]

    before = built()
    assert extraction.daily_refresh(spark, folder, root=root).first().pending_before == 0
    assert built() == before and all(len(ids) == 1 for ids in before)


HEADER = ["nct_id", "inclusion_text", "min_bmi", "max_bmi", "hba1c_threshold", "requires_diabetes", "excludes_diabetes",
          "excludes_prior_bariatric_surgery", "excludes_pregnancy"]


def test_label_files_are_read_by_their_own_headers(spark, workdir, tmp_path):
    import csv

    def sheet(name, header, *rows):
        with open(tmp_path / name, "w", encoding="utf-8-sig" if name.startswith("bom") else "utf-8", newline="") as file:
            csv.writer(file).writerows([header, *[[row.get(c, "") for c in header] for row in rows]])

    one = {"nct_id": "NCT1", "inclusion_text": 'a "quoted",\nsecond line\n\nlast', "min_bmi": " 30 ", "max_bmi": "40", "excludes_pregnancy": "true\t"}
    two = {"nct_id": "NCT2", "min_bmi": "25", "max_bmi": "", "excludes_diabetes": "FALSE", "requires_diabetes": "yes", "notes": "x"}
    sheet("first sheet.csv", HEADER, one, one)
    sheet("bom.csv", [*reversed(HEADER), "notes"], two)
    got = sorted(map(tuple, evaluation.load_label_files(spark, str(tmp_path), workdir).collect()), key=str)
    assert got == [("NCT1", 30.0, 40.0, None, None, None, None, True)] * 2 + [("NCT2", 25.0, None, None, None, False, None, None)]
    sheet("third.csv", HEADER, {"nct_id": "NCT3", "min_bmi": "thirty"})
    with pytest.raises(evaluation.LabelError):
        evaluation.load_label_files(spark, str(tmp_path), workdir)
    assert SnapshotTable(spark, f"{workdir}/eval_labels").read().count() == 3
    sheet("third.csv", HEADER[:-1], {"nct_id": "NCT3"})
    with pytest.raises(SheetError, match="excludes_pregnancy"):
        evaluation.load_label_files(spark, str(tmp_path), workdir)


def _history(table):
    return {(r.nct_id, r.valid_from, r.valid_to, len(r.stamps), r.overall_status) for r in refresh.current_history(table).collect()}


def test_late_batches_split_and_extend_periods(spark, workdir):
    def rows(batch, **status):
        return [(f"studies_{batch}_0.ndjson", i, line(k, batch, study(k, criteria="x", status=s))) for i, (k, s) in enumerate(status.items())]

    first = rows(A, NCT1="OPEN", NCT2="OPEN") + rows(C, NCT1="OPEN", NCT2="DONE")
    late = rows(B, NCT1="PAUSED", NCT2="DONE", NCT3=None)
    table = refresh.history_table(spark, f"{workdir}/steps")
    refresh.add_to_history(table, batch_lines(spark, first))
    assert _history(table) == {("NCT1", A, None, 2, "OPEN"), ("NCT2", A, C, 1, "OPEN"), ("NCT2", C, None, 1, "DONE")}
    # The lines of files in the history can't be read any more.
    refresh.add_to_history(table, batch_lines(spark, [(name, i, "{broken") for name, i, _ in first] + late))
    want = {("NCT1", A, B, 1, "OPEN"), ("NCT1", B, C, 1, "PAUSED"), ("NCT1", C, None, 1, "OPEN"),
            ("NCT2", A, B, 1, "OPEN"), ("NCT2", B, None, 2, "DONE"), ("NCT3", B, None, 1, None)}
    assert _history(table) == want
    refresh.add_to_history(table, batch_lines(spark, late))
    assert len(table.committed()) == 2
    once = refresh.history_table(spark, f"{workdir}/once")
    refresh.add_to_history(once, batch_lines(spark, late + first + first))
    assert _history(once) == want
