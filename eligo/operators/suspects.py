"""Stored yes/no facts that the study's own text speaks against."""

from __future__ import annotations

from functools import reduce

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eligo.functions.columns import ascii_lower
from eligo.sources.store import write_once
from eligo.spec import CLINICAL_FACTS, KEY

FOLDS = 3
TERMS = 1 << 16
# Weight of the squared coefficients in the loss: keeps rare terms from deciding a fact.
PENALTY = 0.002


def settled_facts(current: DataFrame, fields: list[str]) -> DataFrame:
    """Per study, each field's value if all its current facts rows agree on one, else NULL."""
    agreed = [F.when((F.count(f) == F.count("*")) & (F.min(f) == F.max(f)), F.min(f)).alias(f) for f in fields]
    return current.groupBy(KEY).agg(*agreed)


def _terms(words: Column, section: str) -> Column:
    """The words and word pairs of a section; the same word in another section is another term."""
    pairs = F.zip_with(words, F.slice(words, 2, F.greatest(F.size(words), F.lit(1))), lambda a, b: F.concat_ws(" ", a, b))
    return F.transform(F.concat(words, pairs), lambda t: F.concat(F.lit(f"{section}:"), t))


def suspect_facts(criteria: DataFrame, settled: DataFrame, work: str, fields: list[str] = CLINICAL_FACTS.booleans) -> DataFrame:
    """Judge each settled fact by a model that never saw the study.

    criteria: split criteria texts; settled: nct_id and the fields. Studies are
    dealt into folds by key, and a fold is judged by logistic regressions (one a
    field, over hashed words and word pairs of each section) trained on all
    other folds, so a study's own values have no say in its p_true. Where there is
    no other fold to learn from, p_true is 0.5. Returns nct_id, field, stored,
    p_true, and suspect: the likelier value is not the stored one.
    """
    sections = {"in": "inclusion_text", "out": "exclusion_text", "all": "criteria_text"}
    words = [F.regexp_extract_all(ascii_lower(F.coalesce(F.col(c), F.lit(""))), F.lit("([a-z0-9]+)"), F.lit(1)).alias(s) for s, c in sections.items()]
    fold = F.pmod(F.xxhash64(KEY), F.lit(FOLDS)).alias("fold")
    texts = criteria.join(settled, KEY).select(KEY, fold, *fields, *words)
    terms = texts.select(KEY, "fold", *fields, F.concat(*[_terms(F.col(s), s) for s in sections]).alias("terms"))
    hashed = HashingTF(numFeatures=TERMS, binary=True, inputCol="terms", outputCol="features").transform(terms)
    studies = write_once(hashed.drop("terms"), f"{work}/terms")
    return reduce(DataFrame.unionByName, [_judged(studies, k, fields) for k in range(FOLDS)])


def _judged(studies: DataFrame, fold: int, fields: list[str]) -> DataFrame:
    """One row per study of a fold and settled field, judged by the other folds."""
    judged, others, likely = studies.where(F.col("fold") == fold), studies.where(F.col("fold") != fold), {}
    seen = others.agg(*[F.collect_set(f).alias(f) for f in fields]).first()
    for f in fields:
        if len(seen[f]) < 2:  # one value only, or no study at all
            likely[f] = F.lit(float(seen[f][0]) if seen[f] else 0.5)
            continue
        known = others.where(F.col(f).isNotNull()).select("features", F.col(f).cast("double").alias("label"))
        model = LogisticRegression(
            regParam=PENALTY, standardization=False, maxIter=50,
            probabilityCol=f"p_{f}", rawPredictionCol=f"raw_{f}", predictionCol=f"is_{f}",
        ).fit(known)
        judged = model.transform(judged)
        likely[f] = F.round(vector_to_array(f"p_{f}")[1], 6)
    rows = F.array(*[F.struct(F.lit(f).alias("field"), F.col(f).alias("stored"), likely[f].alias("p_true")) for f in fields])
    return judged.select(KEY, F.inline(rows)).where("stored is not null").withColumn("suspect", (F.col("p_true") >= 0.5) != F.col("stored"))
