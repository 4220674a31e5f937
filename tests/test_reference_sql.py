"""Every job with a fixed answer agrees with its reference SQL, run by
DuckDB over the same tables, on two scales and on the table copy with
nulls, repeated rows and repeated keys."""

import os

import pytest

import reference
from eligo.plans import analysis, evaluation, explore, extraction, ingest, refresh

MODULES = (explore, ingest, extraction, evaluation, analysis, refresh)
NAMES = sorted(p.stem for p in reference.SQL_DIR.glob("*.sql"))


def job(name):
    for m in MODULES:
        if hasattr(m, name):
            return getattr(m, name)
    raise LookupError(name)


@pytest.mark.parametrize("name", NAMES)
@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01", "odd"])
def test_job_matches_reference(spark, data_root, name, scale):
    tables_dir = os.path.join(data_root, scale)
    if not os.path.isdir(tables_dir):
        tables_dir = os.path.join(os.path.dirname(data_root.rstrip("/")), scale)
    if not os.path.isdir(tables_dir):
        pytest.skip(f"no {scale} tables")
    assert reference.compare(job(name)(spark, tables_dir), name, tables_dir) == []


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01", "sf0.1", "odd"])
def test_pages_to_batch_keys_and_order(spark, data_root, scale, workdir):
    import duckdb

    tables_dir = os.path.join(data_root, scale)
    if not os.path.isdir(tables_dir):
        tables_dir = os.path.join(os.path.dirname(data_root.rstrip("/")), scale)
    if not os.path.isdir(tables_dir):
        pytest.skip(f"no {scale} tables")
    con = duckdb.connect()
    con.sql(f"CREATE VIEW api_pages AS SELECT * FROM read_parquet('{tables_dir}/api_pages.parquet')")
    want = sorted(con.sql(ingest.PAGE_RECORD_ORDER_SQL).fetchall())
    got = sorted(tuple(r) for r in ingest.pages_to_batch(spark, tables_dir, root=workdir).select("source_batch", "nct_id", "seq").collect())
    assert got == want
