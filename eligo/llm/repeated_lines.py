"""Repeated runs of lines, by a suffix array over line ids.

Every line of the corpus gets an id, so a document is a sequence of ids and
the corpus a set of suffixes. Prefix doubling ranks the suffixes by their
first 1, 2, 4, ... lines: a rank over twice the length is the rank of a pair
of ranks. Suffixes of equal rank form an interval of the suffix array with
that common prefix. Ranks are only needed up to the shortest run worth
deleting, as every maximal repeated run is the union of such blocks, and
suffixes that are alone in their interval drop out of further work.

Everything runs as DataFrame expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from eligo.llm.stored import stored


def _filled(line: Column) -> Column:
    return F.trim(line, F.lit(" \t\r\f\v")) != ""


def _ranked(suffixes: DataFrame, first: str, second: str) -> DataFrame:
    """Rank suffixes by two columns; suffixes that share their pair with no
    other are left out. The two columns give way to ``rank`` and ``copies``.

    The rank is the pair's place among all pairs in order: pairs are dealt out
    by range, numbered within their range, and shifted by the pairs before it,
    so no task ever sees all of them.
    """
    pairs = suffixes.groupBy(first, second).agg(F.count("*").alias("copies")).where("copies > 1")
    pairs = stored(pairs.repartitionByRange(first, second).withColumn("part", F.spark_partition_id()), "line-blocks")
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)  # one row for each part
    shifts = pairs.groupBy("part").count().select("part", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("shift"))
    place = F.row_number().over(Window.partitionBy("part").orderBy(first, second))
    ranks = pairs.join(shifts, "part").select(first, second, "copies", (F.col("shift") + place).alias("new"))
    return suffixes.join(ranks, [first, second]).drop(first, second).withColumnRenamed("new", "rank")


def repeated_blocks(docs: DataFrame, min_lines: int = 2, min_words: int = 50) -> DataFrame:
    """Later copies of repeated blocks of lines: row_id and places, the numbers
    (from 0) of the block's lines in the text.

    docs: row_id (sorts in reading order, unique), text. A block counts from
    ``min_lines`` lines on, or from one line of ``min_words`` words. Blank
    lines belong to no block and end none: paragraphs with blank lines between
    them follow each other.
    """
    numbered = F.transform(F.split("text", "\n"), lambda line, i: F.struct(line.alias("words"), i.alias("place")))
    lines = docs.select("row_id", F.posexplode(F.filter(numbered, lambda x: _filled(x.words))).alias("line", "at"))
    lines = lines.select(
        "row_id", "line", F.array("at.place").alias("places"), F.xxhash64("at.words").alias("a"), F.xxhash64(F.lit(1), "at.words").alias("b"),
        (F.size(F.split(F.trim("at.words"), " +")) >= min_words).alias("long"),
    )
    ranked = stored(_ranked(lines, "a", "b"), "line-ranks")
    single = ranked.where("long")
    length = 1
    while length < min_lines:
        # The last step overlaps the two halves when min_lines is no power of two.
        step = min(length, min_lines - length)
        other = ranked.select("row_id", (F.col("line") - step).alias("line"), F.col("rank").alias("next"), F.col("places").alias("further"))
        joined = ranked.drop("copies").join(other, ["row_id", "line"])
        joined = joined.withColumn("places", F.array_union("places", "further")).drop("further")
        ranked = stored(_ranked(joined, "rank", "next"), "line-ranks")
        length += step
    later = None
    for suffixes in [ranked] if min_lines == 1 else [ranked, single]:
        firsts = suffixes.groupBy("rank").agg(F.min(F.struct("row_id", "line")).alias("first"))
        copies = suffixes.join(firsts, "rank").where(F.struct("row_id", "line") > F.col("first")).select("row_id", "places")
        later = copies if later is None else later.union(copies)
    return later


def _without(text: str, gone: str) -> Column:
    """The text without the lines whose numbers are listed, in one pass over its lines."""
    lines = F.split(text, "\n")
    stay = F.array_except(F.sequence(F.lit(0), F.size(lines) - 1), F.col(gone))
    marks = F.concat(
        F.transform(stay, lambda i: F.struct(i.alias("place"), F.lit(True).alias("stays"))),
        F.transform(gone, lambda i: F.struct(i.alias("place"), F.lit(False).alias("stays"))),
    )
    kept = F.zip_with(lines, F.sort_array(marks), lambda line, mark: F.when(mark.stays, line))
    return F.array_join(kept, "\n")  # leaves out nulls


def remove_repeated_lines(docs: DataFrame, order: str = "doc_id", text: str = "text", min_lines: int = 2, min_words: int = 50,
                          count: str = "lines_removed") -> DataFrame:
    """The documents without later copies of repeated runs of lines.

    All columns stay, whatever their names; only the text changes, where lines
    go. Adds the number of lines removed as ``count``, in place of a column of
    that name. A run is repeated if the same lines, exactly and in the same
    order, begin at another place of the corpus, whatever blank lines stand
    between them; the copy that comes first by ``order`` stays, and so do the
    first place of every line and all blank lines. Null and empty texts stay as
    they are. Rows that share their ``order`` value are ordered by their text;
    equal rows are one document.
    """
    columns = [c for c in docs.columns if c.lower() != count.lower()]
    row_id = F.struct(F.col(order).alias("order"), F.xxhash64(text).alias("hash"))
    keyed = docs.select(F.struct(*[F.col(f"`{c}`") for c in columns]).alias("row"), row_id.alias("row_id"), F.col(text).alias("text"))
    blocks = repeated_blocks(keyed.select("row_id", "text").where("text is not null").dropDuplicates(["row_id"]), min_lines, min_words)
    gone = blocks.select("row_id", F.explode("places").alias("place")).groupBy("row_id").agg(F.collect_set("place").alias("gone"))
    gone = gone.select(F.col("row_id.hash").alias("h"), F.col("row_id.order").alias("o"), "gone")
    joined = keyed.join(gone, (F.col("row_id.hash") == F.col("h")) & F.col("row_id.order").eqNullSafe(F.col("o")), "left")
    changed = F.when(F.col("gone").isNull(), F.col("text")).otherwise(_without("text", "gone"))
    removed = F.when(F.col("gone").isNull(), 0).otherwise(F.size("gone"))
    return joined.select("row", changed.alias("new"), removed.alias("removed")).select(
        *[F.col("new").alias(c) if c == text else F.col(f"row.`{c}`") for c in columns], F.col("removed").alias(count)
    )
