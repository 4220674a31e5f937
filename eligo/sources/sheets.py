"""Label sheets as CSV files: one UTF-8 file with a header row, quoted cells
that may span lines, and no white space trimmed on either side."""

from __future__ import annotations

import csv
import io

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "encoding": "UTF-8",
    "multiLine": "true",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


def write_sheet(df: DataFrame, path: str) -> None:
    """Write df as one CSV file under path. A sheet is a sample for people
    to label (tens of rows), so one task writes it."""
    df.coalesce(1).write.mode("errorifexists").options(**_OPTIONS).option("quoteAll", "true").csv(path)


def read_sheet(spark: SparkSession, path: str) -> DataFrame:
    """Read a sheet by header names; every cell as text, and an empty cell
    as empty text (a sheet has no NULL, only blanks)."""
    return (
        spark.read.options(**_OPTIONS)
        .option("inferSchema", "false")
        # No cell holds this text, so no cell is read as NULL.
        .option("nullValue", "\u0000")
        .csv(path)
    )


class SheetError(ValueError):
    pass


def _headers(spark: SparkSession, path: str) -> dict[tuple[str, ...], list[str]]:
    """The header rows of the sheets under path, with the files that have each."""
    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(path)
    found: dict[tuple[str, ...], list[str]] = {}
    for r in files.select("path", F.substring("content", 1, 1 << 16).alias("top")).collect():
        cells = next(csv.reader(io.StringIO(bytes(r["top"]).decode("utf-8-sig", "ignore"))), [])
        found.setdefault(tuple(c.strip() for c in cells), []).append(r["path"])
    return found


def read_filled_sheet(spark: SparkSession, path: str, required: list[str]) -> DataFrame:
    """Filled-in sheets (a file, or all files in a folder) with the file name
    (sheet) and 1-based row number (row_no) that the label_sheet table has for
    each row. Every file is read by its own header, so columns may stand in any
    order; a file without one of the required columns raises."""
    cells = None
    for header, files in sorted(_headers(spark, path).items()):
        missing = [name for name in required if name not in header]
        if missing:
            raise SheetError(f"{files[0]} has no column {missing}")
        names = [c if c and c not in header[:i] else f"_c{i}" for i, c in enumerate(header)]
        schema = T.StructType([T.StructField(c, T.StringType()) for c in names])
        part = spark.read.options(**_OPTIONS).option("nullValue", "\u0000").schema(schema).csv(files)
        part = part.select("*", "_metadata")
        cells = part if cells is None else cells.unionByName(part, allowMissingColumns=True)
    if cells is None:
        raise SheetError(f"no sheet under {path}")
    numbered = cells.select(
        F.element_at(F.split(F.col("_metadata.file_path"), "/"), -1).alias("sheet"),
        F.monotonically_increasing_id().alias("_at"), *[c for c in cells.columns if c not in ("_metadata", "sheet", "row_no")],
    )
    row_no = F.row_number().over(Window.partitionBy("sheet").orderBy("_at")).cast("int")
    return numbered.select("sheet", row_no.alias("row_no"), *[c for c in cells.columns if c not in ("_metadata", "sheet", "row_no")])
