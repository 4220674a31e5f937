"""Small hand-made tables for tests. All study content here is made up for
the tests."""

from __future__ import annotations

import json
from datetime import datetime

from pyspark.sql import types as T

LINES = T.StructType([
    T.StructField("file_name", T.StringType()),
    T.StructField("line_no", T.IntegerType()),
    T.StructField("line", T.StringType()),
])


def study(nct_id, criteria=..., status="RECRUITING", phases=..., study_type="INTERVENTIONAL",
          title=None, conditions=("Obesity",), enrollment=100, updated="2024-01-01", sponsor_class="OTHER"):
    """A registry document; pass ... to leave a path out."""
    design = {"studyType": study_type, "enrollmentInfo": {"count": enrollment}}
    if phases is not ...:
        design["phases"] = phases
    elig = {"sex": "ALL", "minimumAge": "18 Years"}
    if criteria is not ...:
        elig["eligibilityCriteria"] = criteria
    return {"protocolSection": {
        "identificationModule": {"nctId": nct_id, "briefTitle": title or f"Study {nct_id}"},
        "statusModule": {"overallStatus": status, "lastUpdatePostDateStruct": {"date": updated}},
        "sponsorCollaboratorsModule": {"leadSponsor": {"name": "Made-up Sponsor", "class": sponsor_class}},
        "conditionsModule": {"conditions": list(conditions)},
        "designModule": design,
        "eligibilityModule": elig,
    }}


def line(nct_id, batch, payload) -> str:
    return json.dumps({"nct_id": nct_id, "payload": payload, "source_batch": batch})


def batch_lines(spark, rows):
    """rows: (file_name, line_no, line) tuples."""
    return spark.createDataFrame(rows, LINES)


def write_tables(spark, folder: str, **tables) -> str:
    """Write DataFrames as <folder>/<name>.parquet and return folder."""
    for name, df in tables.items():
        df.write.parquet(f"{folder}/{name}.parquet")
    return folder


FACTS = T.StructType([
    T.StructField("nct_id", T.StringType()),
    T.StructField("min_bmi", T.DoubleType()),
    T.StructField("max_bmi", T.DoubleType()),
    T.StructField("hba1c_threshold", T.DoubleType()),
    T.StructField("requires_diabetes", T.BooleanType()),
    T.StructField("excludes_diabetes", T.BooleanType()),
    T.StructField("excludes_prior_bariatric_surgery", T.BooleanType()),
    T.StructField("excludes_pregnancy", T.BooleanType()),
    T.StructField("extraction_path", T.StringType()),
    T.StructField("extracted_at", T.TimestampNTZType()),
])


def facts(spark, rows):
    return spark.createDataFrame(rows, FACTS)


def ts(s: str) -> datetime:
    return datetime.fromisoformat(s)
