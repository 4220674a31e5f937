"""Table store: compaction, checks before a commit, and run times outside UTC."""

from __future__ import annotations

import os
import sys
import time
from datetime import datetime

import pytest
from pyspark import cloudpickle
from pyspark.sql import types as T

from eligo.functions.columns import at_time
from eligo.sources.store import AppendTable, SnapshotTable

SCHEMA = T.StructType([T.StructField("x", T.LongType())])
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def test_rows_appended_after_a_compaction_are_read_whatever_their_id(spark, workdir):
    table = AppendTable(spark, f"{workdir}/t", SCHEMA)
    table.append_once(spark.createDataFrame([(1,)], SCHEMA), "epoch-0000000001")
    table.compact()
    table.append(spark.createDataFrame([(2,)], SCHEMA))  # sorts before the compacted id
    for reader in (table, AppendTable(spark, f"{workdir}/t", SCHEMA)):
        assert sorted(r.x for r in reader.read().collect()) == [1, 2]
    table.compact()
    table.append_once(spark.createDataFrame([(3,)], SCHEMA), "epoch-0000000002")
    assert sorted(r.x for r in AppendTable(spark, f"{workdir}/t", SCHEMA).read().collect()) == [1, 2, 3]


def test_compaction_seldom_writes_old_rows_again(spark, workdir):
    table = AppendTable(spark, f"{workdir}/t", SCHEMA)
    for i in range(7):
        table.append_once(spark.createDataFrame([(i,)], SCHEMA), f"epoch-{i}")
        table.compact()
        assert sorted(r.x for r in AppendTable(spark, f"{workdir}/t", SCHEMA).read().collect()) == list(range(i + 1))
    written = [len(ids) for ids in table._covers.values()]
    # Seven whole copies would be 28 rows.
    assert sum(written) < 20 and [len(ids) for _, ids in table._snapshots()] == [4, 2, 1]


def test_a_failed_check_leaves_the_old_snapshot_current(spark, workdir):
    table = SnapshotTable(spark, f"{workdir}/s")
    table.replace(spark.createDataFrame([(1,)], SCHEMA))

    def refuse(written):
        raise ValueError(written.count())

    with pytest.raises(ValueError, match="2"):
        table.replace(spark.createDataFrame([(5,), (6,)], SCHEMA), check=refuse)
    assert [r.x for r in SnapshotTable(spark, f"{workdir}/s").read().collect()] == [1]


def test_run_times_do_not_depend_on_the_machine_zone(spark, monkeypatch):
    monkeypatch.setenv("TZ", "America/New_York")
    time.tzset()
    try:
        now = datetime(2025, 7, 1, 12, 30, 15, 250_000)
        assert spark.range(1).select(at_time(now).cast("string").alias("t")).first().t == "2025-07-01 12:30:15.25"
    finally:
        monkeypatch.undo()
        time.tzset()


class CountingBackend:
    """Writes one file for each call, and fails on some prompts."""

    def __init__(self, folder: str):
        self.folder = folder

    def __call__(self):
        import uuid

        def client(prompts, schema, temperature, max_tokens):
            for p in prompts:
                open(os.path.join(self.folder, f"{p}-{uuid.uuid4().hex}"), "w").close()
            if any(int(p) % 5 == 0 for p in prompts):
                raise RuntimeError("model unavailable")
            return ["{}"] * len(prompts)

        return client
