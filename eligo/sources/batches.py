"""Study records inside fetched NDJSON batch lines.

A batch line is a JSON object {nct_id, payload, source_batch}. Lines are
parsed once into Spark's variant type; later steps read payload paths with
variant_get, so the dynamic registry documents never need a fixed schema.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eligo.functions.columns import is_batch_file
from eligo.spec import KEY

# Reasons a batch line is not a loadable record.
NAME = "NAME"
PARSE = "PARSE"
NO_KEY = "NO_KEY"


def _key_is_text(v: Column) -> Column:
    key = F.try_variant_get(v, "$.nct_id", "variant")
    return F.coalesce(F.schema_of_variant(key) == F.lit("STRING"), F.lit(False))


def _parsed(lines: DataFrame, strict: bool) -> DataFrame:
    """Batch-file lines with the line parsed once into the variant _v.

    The parse is the costliest step of every job. It is produced as the
    output of a one-row generator: Catalyst pushes later key filters below a
    plain projection by copying the projected expression into the filter,
    which would parse each line again per predicate, but it never copies a
    generator's output.
    """
    picked = lines.filter(is_batch_file(F.col("file_name")))
    parse = F.parse_json if strict else F.try_parse_json
    return picked.select(
        "file_name", "line_no", F.xxhash64("line").alias("line_hash"),
        F.inline(F.array(F.struct(parse(F.col("line")).alias("_v")))),
    )


def records(lines: DataFrame, strict: bool = True) -> DataFrame:
    """Records of the lines of batch files (file names studies_*.ndjson).

    Columns: nct_id, source_batch, payload (variant), line_hash, file_name,
    line_no. With strict, a line of a batch file that is not valid JSON
    raises and stops the job, as a load must; otherwise such lines are
    dropped. Lines without a non-empty text key are ignored.
    """
    return record_fields(lines, {}, strict=strict, keep_payload=True)


def record_fields(lines: DataFrame, fields: dict[str, tuple[str, str]], strict: bool = True,
                  keep_payload: bool = False) -> DataFrame:
    """Records reduced to nct_id, source_batch, line_hash, file_name and the
    given payload paths ({column: (path, type)}), read with try_variant_get
    so an odd value gives NULL instead of failing the job.

    Projecting the needed paths before any shuffle keeps the shuffled rows
    small: a registry document is mostly text no later step reads.
    """
    v = F.col("_v")
    key = F.when(_key_is_text(v), F.variant_get(v, "$.nct_id", "string"))
    cols = [key.alias(KEY), F.try_variant_get(v, "$.source_batch", "string").alias("source_batch")]
    if keep_payload:
        cols.append(F.try_variant_get(v, "$.payload", "variant").alias("payload"))
    cols += [F.col("line_hash"), F.col("file_name"), F.col("line_no")]
    for name, (path, typ) in fields.items():
        cols.append(F.try_variant_get(v, "$.payload" + path[1:], typ).alias(name))
    out = _parsed(lines, strict).select(*cols)
    return out.filter(F.col(KEY).isNotNull() & (F.col(KEY) != ""))


def line_reason(lines: DataFrame) -> DataFrame:
    """The lines with reason: NAME (not a batch file), PARSE (not a JSON
    object), NO_KEY (no non-empty text nct_id), or NULL for a loadable line.
    Each line is parsed once, as a generator output."""
    cols = lines.columns
    lines = lines.select(*cols, F.inline(F.array(F.struct(F.try_parse_json(F.col("line")).alias("_v")))))
    v = F.col("_v")
    # A JSON object is the only valid text that starts with "{" after white space.
    is_object = F.col("line").rlike(r"^[ \t\r\n]*\{")
    key_ok = _key_is_text(v) & (F.coalesce(F.try_variant_get(v, "$.nct_id", "string"), F.lit("")) != "")
    reason = (
        F.when(~is_batch_file(F.col("file_name")), F.lit(NAME))
        .when(v.isNull() | ~is_object, F.lit(PARSE))
        .when(~key_ok, F.lit(NO_KEY))
    )
    return lines.select(*cols, reason.alias("reason"))


def invalid_lines(lines: DataFrame) -> DataFrame:
    """One row per line a load would refuse or ignore: file_name, line_no
    and reason."""
    return line_reason(lines).filter(F.col("reason").isNotNull()).select("file_name", "line_no", "reason")
