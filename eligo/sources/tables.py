"""Readers for the input tables, one Parquet dataset per table in a folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(tables_dir, name))


def batch_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines of fetched NDJSON batch files: file_name, line_no, line."""
    return read_table(spark, tables_dir, "batch_lines")


def api_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "api_pages")


def trial_facts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "trial_facts")


def model_responses(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "model_responses")


def label_sheet(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "label_sheet")


def patient_profiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "patient_profiles")


def hba1c_gates(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "hba1c_gates")
