"""Patients against the eligibility facts of all studies, without pairs of
patients and studies: both sides are reduced to distinct values and meet on
blocks of the values' order (see ranges)."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from eligo.operators.ranges import EVERYTHING, NO_VALUE, blocks_of_point, blocks_of_range, places
from eligo.spec import KEY


def _true(name: str) -> Column:
    return F.coalesce(F.col(name), F.lit(False))


def _distinct(df: DataFrame, name: str) -> DataFrame:
    return df.select(F.col(name).cast("double").alias("v")).where("v is not null").distinct()


def top_matches(patients: DataFrame, facts: DataFrame, trials: DataFrame, k: int = 25) -> DataFrame:
    """Each patient's shortlist: of the studies that accept them by BMI and
    diabetes status, the k with the highest BMI floor, then by key.

    A study with several current facts rows counts once, with the highest floor
    that accepts the patient. The best k studies are found once for every block
    of BMI values, then for every distinct patient BMI from the blocks around it.
    """
    points = _distinct(patients, "bmi")
    levels = points.count().bit_length()
    floors, ceilings = places(points, _distinct(facts, "min_bmi"), False), places(points, _distinct(facts, "max_bmi"), True)
    open_to = F.filter(
        F.array(F.when(~_true("excludes_diabetes"), F.lit(True)), F.when(~_true("excludes_diabetes") & ~_true("requires_diabetes"), F.lit(False))),
        F.isnotnull,
    )
    ranges = facts.where("min_bmi is not null").select(KEY, "min_bmi", "max_bmi", F.explode(open_to).alias("diabetes"))
    ranges = ranges.join(floors.select(F.col("v").alias("min_bmi"), (F.col("place") + 1).alias("first")), "min_bmi")
    ranges = ranges.join(ceilings.select(F.col("v").alias("max_bmi"), F.col("place").alias("last")), "max_bmi", "left")
    last = F.when(F.col("max_bmi").isNull(), F.lit((1 << levels) - 1)).otherwise(F.col("last"))
    blocks = ranges.select(KEY, "min_bmi", "diabetes", F.explode(blocks_of_range(F.col("first"), last, levels + 1)).alias("block"))

    def best(df: DataFrame, of: list[str]) -> DataFrame:
        once = df.groupBy(*of, KEY).agg(F.max("min_bmi").alias("min_bmi"))
        order = Window.partitionBy(*of).orderBy(F.desc("min_bmi"), KEY)
        return once.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)

    current = blocks.join(trials.select(KEY), KEY, "left_semi")
    listed = best(current, ["diabetes", "block"]).drop("rank")
    asked = patients.select("patient_id", F.col("bmi").cast("double").alias("bmi"), _true("has_diabetes").alias("diabetes"))
    placed = places(points, points, True).select(F.col("v").alias("bmi"), F.explode(blocks_of_point(F.col("place"), levels + 1)).alias("block"))
    shortlists = asked.select("bmi", "diabetes").distinct().join(placed, "bmi").join(listed, ["diabetes", "block"])
    shortlists = best(shortlists, ["bmi", "diabetes"]).join(trials.select(KEY, "title"), KEY)
    return asked.join(shortlists, ["bmi", "diabetes"]).select("patient_id", "rank", KEY, "title", "min_bmi")


RULES = ["min_bmi", "max_bmi", "hba1c_threshold", "bound", "requires_diabetes", "excludes_diabetes",
         "excludes_prior_bariatric_surgery", "excludes_pregnancy"]
_STATES = {"has_diabetes": 9, "prior_bariatric_surgery": 3, "pregnant": 1}  # weight of each answer in a profile's class
_YES, _NO, _UNKNOWN = 0, 1, 2


def _classes(allowed: dict[str, Column]) -> Column:
    """The classes of yes/no/unknown answers in which every named answer is
    allowed (a function of the answer's code for each rule)."""
    def fits(c: Column) -> Column:
        out = F.lit(True)
        for name, condition in allowed.items():
            out = out & condition(F.floor(c / _STATES[name]) % 3)
        return out

    return F.filter(F.array(*[F.lit(c) for c in range(27)]), fits)


def patient_pool(facts: DataFrame, gates: DataFrame, patients: DataFrame) -> DataFrame:
    """For each facts row, how many patients pass all of its rules (eligible),
    fail one (turned_away) or neither (open), and how many fail each rule.

    Patients are counted once for every pair of a BMI block and an HbA1c block,
    by their yes/no answers; each distinct set of rules adds up its blocks.
    """
    answer = sum(
        weight * F.when(F.col(name), _YES).when(~F.col(name), _NO).otherwise(_UNKNOWN) for name, weight in _STATES.items()
    )
    profiles = patients.groupBy(F.col("bmi").cast("double").alias("bmi"), F.col("hba1c").cast("double").alias("hba1c"), answer.alias("answers"))
    profiles = profiles.agg(F.count("*").alias("n"))
    bounds = gates.select(F.col(KEY).alias("gate"), "bound")
    facts = facts.join(bounds, facts[KEY] == bounds["gate"], "left").select(KEY, F.struct(*RULES).alias("rules"))
    rules = facts.select("rules").distinct().select("rules", "rules.*")

    everything, unknown = F.lit(EVERYTHING), F.lit(NO_VALUE)
    levels = {}
    for name, limits in {"bmi": [("min_bmi", False), ("max_bmi", True)], "hba1c": [("hba1c_threshold", False), ("hba1c_threshold", True)]}.items():
        points = _distinct(patients, name)
        levels[name] = points.count().bit_length() + 1
        own = places(points, points, True).select(F.col("v").alias(name), F.col("place").alias(f"{name}_place"))
        held = F.concat(F.array(everything), blocks_of_point(F.col(f"{name}_place"), levels[name]))
        profiles = profiles.join(own, name, "left")
        profiles = profiles.withColumn(f"{name}_block", F.when(F.col(name).isNull(), F.array(everything, unknown)).otherwise(held)).drop(f"{name}_place")
        for limit, inclusive in limits:
            at = places(points, _distinct(rules, limit), inclusive).select(F.col("v").alias(limit), F.col("place").alias(f"{limit}_{inclusive}"))
            rules = rules.join(at, limit, "left")
    counted = profiles.select("answers", "n", F.explode("bmi_block").alias("bmi"), "hba1c_block").select("answers", "n", "bmi", F.explode("hba1c_block").alias("hba1c"))
    counted = counted.groupBy("bmi", "hba1c").agg(F.array(*[F.sum(F.when(F.col("answers") == c, F.col("n")).otherwise(0)) for c in range(27)]).alias("counts"))

    def ranged(name: str, first: Column, last: Column) -> Column:
        top = F.lit((1 << (levels[name] - 1)) - 1)
        return blocks_of_range(F.coalesce(first + 1, F.lit(1)), F.coalesce(last, top), levels[name])

    no_bmi = F.col("min_bmi").isNull() & F.col("max_bmi").isNull()
    bmi = ranged("bmi", F.col("min_bmi_False"), F.col("max_bmi_True"))
    least, most = F.col("hba1c_threshold_False"), F.col("hba1c_threshold_True")
    none = F.lit(None).cast("long")
    hba1c = F.when(F.col("bound") == "MIN", ranged("hba1c", least, none)).when(F.col("bound") == "MAX", ranged("hba1c", none, most))
    no_hba1c, all_of_it, nothing = F.col("hba1c_threshold").isNull(), F.array(everything), F.array().cast("array<int>")
    passing = {
        "bmi": F.when(no_bmi, all_of_it).otherwise(bmi),
        "hba1c": F.when(no_hba1c, all_of_it).otherwise(F.coalesce(hba1c, nothing)),
    }
    lasting = {  # blocks of patients who don't fail
        "bmi": F.when(no_bmi, all_of_it).otherwise(F.concat(bmi, F.array(unknown))),
        "hba1c": F.when(no_hba1c, all_of_it).otherwise(F.coalesce(F.concat(hba1c, F.array(unknown)), all_of_it)),
    }

    def fits(rule: dict[str, int], open_too: bool):
        """Whether an answer meets the rules that are set (fact: the answer it needs)."""
        def condition(state: Column) -> Column:
            out = F.lit(True)
            for fact, needed in rule.items():
                out = out & (~_true(fact) | (state == needed) | (F.lit(open_too) & (state == _UNKNOWN)))
            return out

        return condition

    needs = {
        "has_diabetes": {"requires_diabetes": _YES, "excludes_diabetes": _NO},
        "prior_bariatric_surgery": {"excludes_prior_bariatric_surgery": _NO}, "pregnant": {"excludes_pregnancy": _NO},
    }
    questions = {
        "all": (all_of_it, all_of_it, _classes({})),
        "eligible": (passing["bmi"], passing["hba1c"], _classes({name: fits(rule, False) for name, rule in needs.items()})),
        "lasting": (lasting["bmi"], lasting["hba1c"], _classes({name: fits(rule, True) for name, rule in needs.items()})),
        "bmi": (lasting["bmi"], all_of_it, _classes({})),
        "hba1c": (all_of_it, lasting["hba1c"], _classes({})),
        "diabetes": (all_of_it, all_of_it, _classes({"has_diabetes": fits(needs["has_diabetes"], True)})),
        "surgery": (all_of_it, all_of_it, _classes({"prior_bariatric_surgery": fits(needs["prior_bariatric_surgery"], True)})),
        "pregnancy": (all_of_it, all_of_it, _classes({"pregnant": fits(needs["pregnant"], True)})),
    }
    asked = F.array(*[
        F.struct(F.lit(name).alias("question"), b.cast("array<long>").alias("bmi"), h.cast("array<long>").alias("hba1c"), c.alias("classes"))
        for name, (b, h, c) in questions.items()
    ])
    asked = rules.select("rules", F.inline(asked)).select("rules", "question", "classes", F.explode("bmi").alias("bmi"), "hba1c")
    asked = asked.select("rules", "question", "classes", "bmi", F.explode("hba1c").alias("hba1c"))
    inside = F.aggregate(F.transform("classes", lambda c: F.get("counts", c)), F.lit(0).cast("long"), lambda a, b: a + b)
    found = asked.join(counted, ["bmi", "hba1c"]).select("rules", "question", inside.alias("n")).groupBy("rules").agg(
        *[F.sum(F.when(F.col("question") == name, F.col("n")).otherwise(0)).alias(name) for name in questions]
    )
    n = {name: F.coalesce(name, F.lit(0)).cast("long") for name in questions}
    return facts.join(found, "rules", "left").select(
        KEY, n["eligible"].alias("eligible"), (n["lasting"] - n["eligible"]).alias("open"), (n["all"] - n["lasting"]).alias("turned_away"),
        *[(n["all"] - n[name]).alias(f"fail_{name}") for name in ("bmi", "hba1c", "diabetes", "surgery", "pregnancy")],
    )
