"""Connected components of a link table, by hooking and contraction."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eligo.llm.stored import stored


def components(links: DataFrame) -> DataFrame:
    """(id, component): for every id of an undirected link table (a, b), the
    smallest id reachable.

    Each round hooks every id onto its smallest neighbour, follows those hooks
    twice, and contracts the links to what is left between trees, so long
    chains shrink by a factor each round. Nothing is collected; rounds are
    stored in the shared folder. Self-links keep an id as its own component.
    """
    edges, labels = stored(links.select(F.col("a").alias("u"), F.col("b").alias("v")), "links"), None
    while labels is None or not edges.isEmpty():
        both = edges.union(edges.select("v", "u"))
        hooks = stored(both.groupBy("u").agg(F.least("u", F.min("v")).alias("to")), "hooks")
        for _ in range(2):
            onward = hooks.select(F.col("u").alias("to"), F.col("to").alias("next"))
            hooks = hooks.join(onward, "to").select("u", F.col("next").alias("to"))
        hooks = stored(hooks, "hooks")
        left = hooks.select("u", F.col("to").alias("x"))
        right = hooks.select(F.col("u").alias("v"), F.col("to").alias("y"))
        edges = stored(
            edges.join(left, "u").join(right, "v").where("x != y")
            .select(F.least("x", "y").alias("u"), F.greatest("x", "y").alias("v")).distinct(),
            "links",
        )
        if labels is None:  # the first links name every id
            labels = hooks.select(F.col("u").alias("id"), F.col("to").alias("component"))
        else:
            moved = hooks.select(F.col("u").alias("component"), "to")
            labels = stored(labels.join(moved, "component", "left").select("id", F.coalesce("to", "component").alias("component")), "labels")
    return labels
