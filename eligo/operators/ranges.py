"""Ranges of numbers against points, by equi-joins only.

Distinct points get their place in order, 1 to n. Any range of places is the
union of at most two blocks of each power-of-two size, and a point lies in one
block of each size. Joined on the block, every range meets exactly its points,
and what is known of a block (a count, the best k entries) is worked out once
for all ranges and points that share it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Blocks that hold every point, with or without a value, and the points without one.
EVERYTHING, NO_VALUE = -1, -2


def places(points: DataFrame, values: DataFrame, inclusive: bool) -> DataFrame:
    """(v, place): how many points lie below each value, or up to it.

    points, values: distinct numbers v, not NULL. A running sum in two steps,
    over the integers that occur and inside each of them, so no task sees all
    values unless all round down to the same integer.
    """
    events = points.select("v", F.lit(1).alias("w"), F.lit(0 if inclusive else 2).alias("kind"))
    events = events.unionByName(values.select("v", F.lit(0).alias("w"), F.lit(1).alias("kind"))).withColumn("block", F.floor("v"))
    before = Window.partitionBy().orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    offsets = events.groupBy("block").agg(F.sum("w").alias("n")).select("block", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("offset"))
    inside = F.sum("w").over(Window.partitionBy("block").orderBy("v", "kind").rowsBetween(Window.unboundedPreceding, 0))
    return events.withColumn("run", inside).where("kind = 1").join(offsets, "block").select("v", (F.col("offset") + F.col("run")).alias("place"))


def _block(level: int, number: Column) -> Column:
    return F.lit(level << 40) + number


def blocks_of_range(first: Column, last: Column, levels: int) -> Column:
    """The blocks that make up the places first to last; none if last is smaller."""
    found = []
    for level in range(levels):
        low, high = F.shiftright(first + ((1 << level) - 1), level), F.shiftright(last + 1, level)
        found.append(F.when((low < high) & (low % 2 == 1), _block(level, low)))
        found.append(F.when((low < high) & (high % 2 == 1), _block(level, high - 1)))
    return F.filter(F.array(*found), F.isnotnull)


def blocks_of_point(place: Column, levels: int) -> Column:
    """The blocks that hold a place."""
    return F.array(*[_block(level, F.shiftright(place, level)) for level in range(levels)])
