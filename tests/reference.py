"""Helpers that compare a job's output with its reference SQL run by DuckDB
over the same Parquet tables."""

from __future__ import annotations

import math
from datetime import datetime
from pathlib import Path

import duckdb

SQL_DIR = Path(__file__).resolve().parent.parent / "eligo" / "plans" / "sql"

TABLES = ("batch_lines", "api_pages", "trial_facts", "model_responses", "label_sheet", "patient_profiles", "hba1c_gates")


def reference_sql(name: str) -> str:
    return (SQL_DIR / f"{name}.sql").read_text()


def run_reference(name: str, tables_dir: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    for t in TABLES:
        con.sql(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{tables_dir}/{t}.parquet')")
    rel = con.sql(reference_sql(name))
    cols = list(rel.columns)
    return cols, rel.fetchall()


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return ("nan",)
        return round(v, 6)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, datetime):
        return v.replace(tzinfo=None).isoformat()
    if hasattr(v, "item"):
        return _norm(v.item())
    return v


def _key(row):
    return tuple((x is None, str(x)) for x in row)


def normalised(rows) -> list[tuple]:
    return sorted((tuple(_norm(v) for v in r) for r in rows), key=_key)


def compare(spark_df, name: str, tables_dir: str) -> list[str]:
    """Differences between the job's rows and the reference rows (empty
    when they agree as multisets of rows, floats to 6 decimals)."""
    cols, ref_rows = run_reference(name, tables_dir)
    problems = []
    if list(spark_df.columns) != cols:
        problems.append(f"columns {spark_df.columns} != {cols}")
    got = normalised([tuple(r) for r in spark_df.collect()])
    want = normalised(ref_rows)
    if got != want:
        gs, ws = set(got), set(want)
        problems.append(
            f"{len(got)} rows vs {len(want)} expected; only in job: {sorted(gs - ws, key=_key)[:3]}; "
            f"only in reference: {sorted(ws - gs, key=_key)[:3]}"
        )
    return problems
