"""Session helpers: building a session and finding the shared work folder."""

from __future__ import annotations

import tempfile
import uuid
from datetime import datetime, timezone

from pyspark.sql import SparkSession


def build_session(master: str | None = None, app_name: str = "eligo", **conf: str) -> SparkSession:
    """A session with the settings the jobs rely on: UTC session time,
    adaptive execution with partition coalescing and skew-join splitting."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    defaults = {
        "spark.sql.session.timeZone": "UTC",
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.execution.arrow.pyspark.enabled": "true",
        # Prompts can be tens of kilobytes; smaller Arrow batches keep the
        # model step's memory per batch in the tens of megabytes.
        "spark.sql.execution.arrow.maxRecordsPerBatch": "1000",
        "spark.ui.enabled": "false",
    }
    defaults.update(conf)
    for k, v in defaults.items():
        builder = builder.config(k, v)
    return builder.getOrCreate()


def shared_dir(spark: SparkSession) -> str:
    """The shared folder the cluster names for checkpoints.

    Jobs that write tables, checkpoints or streaming state put them under
    this folder, so every executor sees them and they survive a lost
    executor. A machine-local folder would not, so on a cluster an unset
    folder is an error. Only a local-mode session, whose executors share
    the machine, gets a fresh temporary folder when none is set.
    """
    sc = spark.sparkContext
    path = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if not path:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "Set spark.checkpoint.dir (a folder every executor can reach) before running "
                "jobs that write tables."
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="eligo-"))
        path = sc.getCheckpointDir()
    return path.rstrip("/")


def new_workspace(spark: SparkSession, name: str) -> str:
    """A fresh folder under the shared folder for one run of a job."""
    stamp = datetime.now(timezone.utc).strftime("%Y%m%dT%H%M%S")
    return f"{shared_dir(spark)}/eligo/{name}-{stamp}-{uuid.uuid4().hex[:8]}"


def run_time() -> datetime:
    """The run's time: one UTC wall-clock value, without time zone, stamped
    on every row a run writes."""
    return datetime.now(timezone.utc).replace(tzinfo=None)


def ship_package(spark: SparkSession) -> None:
    """Send this package to the executors' Python workers (needed on a
    cluster whose nodes do not have it installed): zip it once and add it
    with addPyFile."""
    import os
    import zipfile

    pkg = os.path.dirname(os.path.abspath(__file__))
    target = os.path.join(tempfile.mkdtemp(prefix="eligo-pkg-"), "eligo.zip")
    with zipfile.ZipFile(target, "w") as zf:
        for folder, _, files in os.walk(pkg):
            for name in files:
                if name.endswith(".py") or name.endswith(".sql"):
                    full = os.path.join(folder, name)
                    zf.write(full, os.path.relpath(full, os.path.dirname(pkg)))
    spark.sparkContext.addPyFile(target)
