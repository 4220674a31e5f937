"""Questions over the extracted facts and the current trials."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eligo.functions.columns import age_in_years, partial_date
from eligo.operators import analytics, extract, matching, suspects
from eligo.plans import corpus
from eligo.session import new_workspace
from eligo.sources import tables
from eligo.sources.store import SnapshotTable
from eligo.spec import CLINICAL_FACTS, FACTS_SCHEMA, KEY


def _facts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per study, the distinct facts rows of its latest extraction."""
    return extract.current_facts(tables.trial_facts(spark, tables_dir))


def match_patient(spark: SparkSession, tables_dir: str, bmi: float = 32.0) -> DataFrame:
    """Studies that would accept a patient with this BMI and no diabetes, with title and BMI bounds."""
    trials = corpus.trials(spark, tables_dir, columns=["title"])
    return analytics.match_patient(_facts(spark, tables_dir), trials, bmi)


def match_patient_hba1c(spark: SparkSession, tables_dir: str, bmi: float = 32.0, hba1c: float = 6.5) -> DataFrame:
    """Studies that would accept a patient with this BMI, this HbA1c and no diabetes, with the HbA1c bound applied."""
    trials = corpus.trials(spark, tables_dir, columns=["title"])
    return analytics.match_patient_hba1c(_facts(spark, tables_dir), tables.hba1c_gates(spark, tables_dir), trials, bmi, hba1c)


def patient_trial_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For every patient profile, how many current studies would accept them by BMI and diabetes status."""
    trials = corpus.trials(spark, tables_dir, columns=["title"])
    return analytics.patient_trial_counts(tables.patient_profiles(spark, tables_dir), _facts(spark, tables_dir), trials)


def patient_matches_top(spark: SparkSession, tables_dir: str, k: int = 25) -> DataFrame:
    """Each patient's shortlist: the k accepting studies with the highest BMI floor that the patient clears."""
    trials = corpus.trials(spark, tables_dir, columns=["title"])
    return matching.top_matches(tables.patient_profiles(spark, tables_dir), _facts(spark, tables_dir), trials, k)


def study_patient_pool(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For each study, how many of the known patients it could enrol, and how many each of its rules turns away."""
    facts = _facts(spark, tables_dir).where(~extract.all_facts_null())
    return matching.patient_pool(facts, tables.hba1c_gates(spark, tables_dir), tables.patient_profiles(spark, tables_dir))


def bmi_floor_histogram(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many studies set each BMI floor, from the latest facts per study."""
    return analytics.value_histogram(_facts(spark, tables_dir), "min_bmi")


def hba1c_gate_histogram(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many studies set each HbA1c threshold, values as stored."""
    return analytics.value_histogram(_facts(spark, tables_dir), "hba1c_threshold")


def fact_prevalence(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How restrictive the corpus is: studies excluding pregnancy, bariatric surgery or diabetes, requiring diabetes, or gating HbA1c."""
    return analytics.fact_prevalence(_facts(spark, tables_dir))


def fact_prevalence_by_phase(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The same restriction counts per study type and trial phase."""
    trials = corpus.trials(spark, tables_dir, columns=["study_type", "phases"])
    return analytics.fact_prevalence_by_phase(_facts(spark, tables_dir), trials)


def bmi_floor_by_sponsor_class(spark: SparkSession, tables_dir: str) -> DataFrame:
    """BMI floor distribution per lead sponsor class."""
    trials = corpus.trials(spark, tables_dir, columns=["sponsor_class"])
    return analytics.bmi_floor_by_sponsor_class(_facts(spark, tables_dir), trials)


def facts_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Implausible current facts (HbA1c left in mmol/mol, inverted or
    out-of-range BMI bounds), for review before analytics use them."""
    return analytics.facts_audit(_facts(spark, tables_dir))


SEARCHED = ["title", "lead_sponsor", "sponsor_class", "study_type", "phases", "conditions", "overall_status", "enrollment",
            "start_date_raw", "min_age_raw", "max_age_raw", "sex", "healthy_volunteers"]


def build_search_table(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """Replace the table that people filter: every study with its latest
    answered facts, its ages in years and its start as a date.

    A study without an answer stays, with has_facts false; one with several
    differing answers of the same time has a row for each."""
    answered = extract.current_facts(tables.trial_facts(spark, tables_dir).where(~extract.all_facts_null()))
    facts = answered.select([f.name for f in FACTS_SCHEMA]).withColumn("has_facts", F.lit(True))
    studies = corpus.trials(spark, tables_dir, columns=SEARCHED).withColumns({
        "start_date_raw": partial_date(F.col("start_date_raw")),
        "min_age_raw": age_in_years(F.col("min_age_raw")), "max_age_raw": age_in_years(F.col("max_age_raw")),
    }).withColumnsRenamed({"start_date_raw": "start_date", "min_age_raw": "min_age", "max_age_raw": "max_age"})
    joined = studies.join(facts, KEY, "left").join(tables.hba1c_gates(spark, tables_dir).select(KEY, "bound"), KEY, "left")
    searchable = joined.select(
        KEY, *[c.removesuffix("_raw") for c in SEARCHED], F.coalesce("has_facts", F.lit(False)).alias("has_facts"),
        "min_bmi", "max_bmi", "hba1c_threshold", F.when(F.col("hba1c_threshold").isNotNull(), F.col("bound")).alias("hba1c_bound"),
        "requires_diabetes", "excludes_diabetes", "excludes_prior_bariatric_surgery", "excludes_pregnancy", "extraction_path", "extracted_at",
    )
    table = SnapshotTable(spark, f"{root or new_workspace(spark, 'build_search_table')}/search")
    table.replace(searchable, label="search")
    return table.read()


def suspect_facts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How likely each stored yes/no fact is, judged from the study's criteria by
    a model trained on other studies; people reread the suspect ones first."""
    settled = suspects.settled_facts(_facts(spark, tables_dir), CLINICAL_FACTS.booleans)
    return suspects.suspect_facts(corpus.criteria(spark, tables_dir), settled, new_workspace(spark, "suspect_facts"))
