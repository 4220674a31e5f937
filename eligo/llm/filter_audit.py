"""How quality filters interact, whatever order they run in.

Each filter stores the ids of the documents that fail it. Left-semi and
left-anti joins with these tables split the documents into those that fail a
filter and those that pass, so after the last one every document stands in the
class of the filters it fails. What survives a filter's predecessors, what it
removes and what they had removed already are sums over classes: the texts are
read once and the ids joined once for each filter, not for each order.
"""

from __future__ import annotations

from itertools import permutations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from eligo.llm.stored import stored
from eligo.session import new_workspace

_SPACE = r"[\x20\x09-\x0D]+"


def failing_ids(docs: DataFrame) -> dict[str, DataFrame]:
    """The documents that fail each of five quality filters: tables of doc_id.

    docs: doc_id, text (null is empty). A: fewer than 200 words. B: fewer than
    half of the words are distinct. C: over 2% of the characters are in A-Z.
    D: holds one of # $ % & * |. E: another document with a smaller doc_id has
    the same text. Rows that share a doc_id fail together.
    """
    text = F.coalesce("text", F.lit(""))
    words = F.array_remove(F.split("text", _SPACE), "")
    measured = docs.select("doc_id", text.alias("text")).select(
        "doc_id", F.sha2("text", 256).alias("digest"), words.alias("words"),
        (F.length(F.regexp_replace("text", "[^A-Z]+", "")) * 100 > F.length("text") * 2).alias("C"),
        F.col("text").rlike("[#$%&*|]").alias("D"),
    )
    size = F.size("words")
    own = measured.select(
        "doc_id", "digest", (size < 200).alias("A"), (F.size(F.array_distinct("words")) * 100 < size * 50).alias("B"), "C", "D"
    )
    own = stored(own, "filter-checks")
    firsts = own.groupBy("digest").agg(F.min("doc_id").alias("first"), F.max("doc_id").alias("last")).where("first < last")
    copies = own.join(firsts, "digest").where("doc_id > first").select(F.lit("E").alias("filter"), "doc_id")
    failed = F.filter(F.array(*[F.when(F.col(name), F.lit(name)) for name in "ABCD"]), F.isnotnull)
    failing = own.select(F.explode(failed).alias("filter"), "doc_id").union(copies)
    path = new_workspace(docs.sparkSession, "failing-ids")
    failing.write.partitionBy("filter").parquet(path)
    ids = docs.sparkSession.read.schema(failing.schema).parquet(path)
    return {name: ids.where(F.col("filter") == name).select("doc_id") for name in "ABCDE"}


def _split(rows: DataFrame, ids: DataFrame, mark) -> DataFrame:
    """Mark the rows whose doc_id is among the ids; the others stay as they are."""
    ids = ids.select(F.col("doc_id").alias("id"))
    same = rows["doc_id"].eqNullSafe(ids["id"])
    return stored(mark(rows.join(ids, same, "left_semi")).union(rows.join(ids, same, "left_anti")), "failed-filters")


def audit(docs: DataFrame, failing: dict[str, DataFrame], labelled: dict[str, DataFrame]) -> DataFrame:
    """Effect of every filter at every place of every order, for each part.

    docs: doc_id, part. failing: the doc_ids that fail each filter, named by one
    letter. labelled: the doc_ids that carry a label. One row per part,
    filter_order (all permutations) and step (from 1; the filter at that place):
    kept (documents left after it), removed, redundant (fail it but went
    earlier), unique_fails (fail no other filter), <label>_lost (removed ones
    with the label) and shapley (removed by this filter, summed over all orders).
    Rows count as they come, repeated ones too; a part without failures has zeros.
    """
    rows = docs.select("doc_id", "part", F.lit("").alias("failed"), *[F.lit(False).alias(name) for name in labelled])
    columns = rows.columns
    for name, ids in failing.items():
        rows = _split(rows, ids, lambda found, n=name: found.withColumn("failed", F.concat("failed", F.lit(n))))
    for name, ids in labelled.items():
        rows = _split(rows, ids, lambda found, n=name: found.withColumn(n, F.lit(True)).select(columns))
    classes = rows.groupBy("part", "failed").agg(F.count("*").alias("documents"), *[F.count_if(name).alias(name) for name in labelled])

    orders = F.array(*[F.lit("".join(p)) for p in permutations(failing)])
    placed = classes.select("*", F.explode(orders).alias("filter_order")).select("*", F.explode(F.sequence(F.lit(1), F.lit(len(failing)))).alias("step"))
    placed = placed.withColumn("filter", F.substring("filter_order", F.col("step"), F.lit(1)))
    fails = F.contains("failed", "filter")
    gone = F.expr("translate(failed, left(filter_order, step - 1), '') != failed")

    def total(which, count: str = "documents"):
        return F.sum(F.when(which, F.col(count)).otherwise(0))

    report = placed.groupBy("part", "filter_order", "step", "filter").agg(
        total(~gone & ~fails).alias("kept"), total(~gone & fails).alias("removed"), total(gone & fails).alias("redundant"),
        total(F.col("failed") == F.col("filter")).alias("unique_fails"),
        *[total(~gone & fails, name).alias(f"{name}_lost") for name in labelled],
    )
    return report.withColumn("shapley", F.sum("removed").over(Window.partitionBy("part", "filter"))).drop("filter")
