"""Mixing sources to target weights: temperature mixing over a token budget.

Source shares p become weights p ** a / sum(p ** a). The exponent a lies
between 0 (all sources alike) and 1 (as they are) and is found by bisection on
a target entropy or on a limit to how often a source may repeat. The weights
are then realised as blocks: each block of the output holds every source in
proportion, in shuffled order.
"""

from __future__ import annotations

from math import exp, log

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from eligo.llm.stored import stored

PROBES = 31  # exponents tried in one pass, which does five steps of bisection
PASSES = 6
SLICES = 1024  # per source; the budget is met to within a fraction of one slice
MAX_BROADCAST_ROWS = 2_000_000


def find_exponent(sources: DataFrame, budget: float, entropy: float | None = None, max_repeats: float | None = None) -> float:
    """The exponent for sources (tokens per source).

    With ``entropy`` (nats), the exponent whose weights have that entropy;
    with ``max_repeats``, the smallest one that repeats no source more often.
    Targets out of reach give the nearest end, 0 or 1.
    """
    total = sources.agg(F.sum("tokens")).first()[0]
    share = F.col("tokens") / F.lit(float(total or 1))
    low, high = 0.0, 1.0
    for _ in range(PASSES):
        tried = [low + (high - low) * (k + 1) / (PROBES + 1) for k in range(PROBES)]
        sums = [F.sum(F.pow(share, a)) for a in tried] + [F.sum(F.pow(share, a) * F.log(share)) for a in tried]
        row = sources.where("tokens > 0").agg(F.min(F.log(share)), *sums).first()
        if row[0] is None:
            return 1.0
        for k, a in enumerate(tried):
            norm = row[1 + k]
            if entropy is not None:
                ok = _entropy(a, norm, row[1 + PROBES + k]) <= entropy
            else:
                ok = _repeats(a, norm, row[0], budget / total) <= max_repeats
            if ok:
                high = a
                break
            low = a
    return high


def _entropy(a: float, norm: float, weighted: float) -> float:
    return log(norm) - a * weighted / norm


def _repeats(a: float, norm: float, least: float, passes: float) -> float:
    """How often the smallest source is read: its weight over its share."""
    return passes * exp((a - 1) * least) / norm


def count_tokens(text: Column) -> Column:
    """Whitespace-separated words."""
    return F.coalesce(F.when(F.trim(text) != "", F.size(F.split(F.trim(text), r"[ \t-\r]+"))), F.lit(0)).cast("long")


def mix_sources(
    docs: DataFrame, source: str = "source", text: str = "text", order: str = "doc_id", budget: int | None = None,
    entropy: float | None = None, max_repeats: float = 4.0, block_tokens: int = 1_000_000, seed: int = 0,
) -> DataFrame:
    """Documents in the proportions of the tempered weights, ``budget`` tokens
    in all (as many as the input by default).

    All columns stay, and each row comes once for each copy taken, with
    mix_epoch (0 for the first copy), mix_block and mix_place: reading by
    (mix_block, mix_place) gives the training order. A source is taken whole
    as often as its weight allows, and a shuffled part of it once more. A null
    source is a source of its own; texts without words follow their source at
    no cost. An empty table gives an empty one.
    """
    added = ["mix_epoch", "mix_block", "mix_place"]
    columns = [c for c in docs.columns if c.lower() not in added]
    shuffled = F.pmod(F.xxhash64(F.lit(seed), F.col(order), F.col(text)), F.lit(1 << 40)) / float(1 << 40)
    keyed = docs.select(
        F.struct(*[F.col(f"`{c}`") for c in columns]).alias("row"), F.struct(F.col(source).alias("name")).alias("source"),
        count_tokens(F.col(text)).alias("tokens"), shuffled.alias("at"),
    ).withColumn("slice", F.floor(F.col("at") * SLICES).cast("int"))
    slices = stored(keyed.groupBy("source", "slice").agg(F.sum("tokens").alias("in_slice")), "source-slices")
    sources = slices.groupBy("source").agg(F.sum("in_slice").alias("tokens"))
    total = sources.agg(F.sum("tokens")).first()[0] or 0
    budget = float(budget or total)
    exponent = find_exponent(sources, budget, entropy, None if entropy is not None else max_repeats)
    norm = sources.where("tokens > 0").agg(F.sum(F.pow(F.col("tokens") / float(total or 1), exponent))).first()[0] or 1.0

    weight = F.pow(F.col("tokens") / float(total or 1), exponent) / norm
    wanted = sources.select("source", F.col("tokens").alias("whole"), (weight * budget).alias("wanted"))
    before = Window.partitionBy("source").orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)
    placed = slices.withColumn("before", F.coalesce(F.sum("in_slice").over(before), F.lit(0)))
    plan = stored(placed.join(wanted, "source"), "mixing-plan")
    if plan.count() <= MAX_BROADCAST_ROWS:
        plan = F.broadcast(plan)

    passed = F.col("before") + (F.col("at") * SLICES - F.col("slice")) * F.col("in_slice")  # tokens of the source up to here
    copies = F.when(F.col("whole") > 0, F.ceil((F.col("wanted") - passed) / F.col("whole"))).otherwise(1)
    blocks = max(1, round(budget / block_tokens))
    taken = keyed.join(plan, ["source", "slice"]).select("row", "whole", "wanted", "at", passed.alias("passed"), copies.alias("copies"))
    taken = taken.where("copies > 0").select("*", F.explode(F.expr("sequence(0L, cast(copies as long) - 1)")).alias("epoch"))
    along = F.when(F.col("whole") > 0, (F.col("epoch") * F.col("whole") + F.col("passed")) / F.col("wanted")).otherwise(F.col("at"))
    return taken.select(
        *[F.col(f"row.`{c}`") for c in columns],
        F.col("epoch").cast("int").alias("mix_epoch"),
        F.least(F.floor(along * blocks), F.lit(blocks - 1)).cast("long").alias("mix_block"),
        F.xxhash64("epoch", "at", F.lit(seed)).alias("mix_place"),
    )
