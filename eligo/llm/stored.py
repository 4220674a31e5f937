"""Intermediate tables in the cluster's shared folder."""

from __future__ import annotations

from pyspark.sql import DataFrame

from eligo.session import new_workspace


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write a table to a fresh shared folder and read it back. This cuts the
    lineage: a lost executor costs a re-read, never the work behind it."""
    path = new_workspace(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
