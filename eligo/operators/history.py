"""Which values a study had when: periods over the batches that named it."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from eligo.spec import KEY


def periods(versions: DataFrame, tracked: list[str]) -> DataFrame:
    """Longest runs of consecutive batches of a study with equal tracked values.

    versions: nct_id, source_batch and the tracked columns; repeated rows count
    once. NULL equals NULL, and values that return later start a new period.
    Returns one row per period: nct_id, valid_from (its first batch), valid_to
    (the first batch of the next one, or NULL), the tracked values, and stamps,
    all its batches in order. A window sees one study, which has at most one
    version a batch.
    """
    one = versions.groupBy(KEY, "source_batch").agg(F.max(F.struct(*tracked)).alias("now"))
    order = Window.partitionBy(KEY).orderBy("source_batch")
    starts = F.row_number().over(order) == 1
    for c in tracked:
        starts |= ~F.col(f"now.{c}").eqNullSafe(F.lag(f"now.{c}").over(order))
    numbered = one.withColumn("starts", starts).withColumn("period", F.count_if("starts").over(order))
    merged = numbered.groupBy(KEY, "period").agg(
        F.array_sort(F.collect_list("source_batch")).alias("stamps"),
        F.max(F.when(F.col("starts"), F.col("now"))).alias("now"),
    ).withColumn("valid_from", F.col("stamps")[0])
    following = F.lead("valid_from").over(Window.partitionBy(KEY).orderBy("valid_from"))
    return merged.select(KEY, "valid_from", following.alias("valid_to"), "now.*", "stamps")


def versions_of(periods: DataFrame, tracked: list[str]) -> DataFrame:
    """The versions behind periods, as ``periods`` takes them."""
    return periods.select(KEY, F.explode("stamps").alias("source_batch"), *tracked)
