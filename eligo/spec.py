"""Shared definitions: the seven eligibility facts, payload paths and table schemas.

Everything that more than one job needs to agree on lives here, so the
extraction schema, the typed facts table and the label sheet never drift
apart.
"""

from __future__ import annotations

import json
from dataclasses import dataclass

from pyspark.sql import types as T

# Key column of every study table.
KEY = "nct_id"

# Batch files are named studies_<batch>_<shard>.ndjson; anything else (for
# example a .ndjson.tmp left by an interrupted upload) is not a batch file.
BATCH_FILE_REGEX = r"^studies_[^/]*\.ndjson$"

# Batch stamps are UTC text in this form, so text order is time order.
BATCH_STAMP_FORMAT = "yyyyMMdd'T'HHmmss'Z'"

# The two section headers the splitter looks for (matched ignoring ASCII case).
INCLUSION_HEADER = "inclusion criteria"
EXCLUSION_HEADER = "exclusion criteria"

# Extraction paths recorded with every facts row.
SPLIT_SECTIONS = "SPLIT_SECTIONS"
FULL_TEXT_FALLBACK = "FULL_TEXT_FALLBACK"

# Planning constants for token estimates: characters per token, output
# tokens per study.
CHARS_PER_TOKEN = 4
OUTPUT_TOKENS_PER_STUDY = 120

# Model call settings.
TEMPERATURE = 0
MAX_OUTPUT_TOKENS = 500


@dataclass(frozen=True)
class Fact:
    name: str
    kind: str  # "number" or "boolean"
    description: str


@dataclass(frozen=True)
class FactSpec:
    """The facts a model must return for one study, in table order.

    One spec yields the JSON Schema sent with each model call, the Spark
    struct used to type responses and the columns of the facts table.
    """

    facts: tuple[Fact, ...]
    instruction: str = (
        "Fill in the response schema from the eligibility criteria that follow. "
        "Every field is required: a number that the criteria leave open is null, "
        "a condition that they do not mention is false. "
    )

    @property
    def names(self) -> list[str]:
        return [f.name for f in self.facts]

    @property
    def numbers(self) -> list[str]:
        return [f.name for f in self.facts if f.kind == "number"]

    @property
    def booleans(self) -> list[str]:
        return [f.name for f in self.facts if f.kind == "boolean"]

    def spark_type(self, name: str) -> T.DataType:
        kind = next(f.kind for f in self.facts if f.name == name)
        return T.DoubleType() if kind == "number" else T.BooleanType()

    def struct(self) -> T.StructType:
        return T.StructType([T.StructField(n, self.spark_type(n)) for n in self.names])

    def json_schema(self) -> dict:
        props = {}
        for f in self.facts:
            typ = ["number", "null"] if f.kind == "number" else "boolean"
            props[f.name] = {"type": typ, "description": f.description}
        return {"type": "object", "properties": props, "required": self.names}

    def json_schema_text(self) -> str:
        return json.dumps(self.json_schema(), sort_keys=True)


# The seven facts, with their production meanings.
CLINICAL_FACTS = FactSpec(
    facts=(
        Fact("min_bmi", "number",
             "Lowest body-mass index a participant may have, as an absolute value; "
             "null when the floor is a percentile or is not stated."),
        Fact("max_bmi", "number", "Highest body-mass index a participant may have."),
        Fact("hba1c_threshold", "number",
             "HbA1c limit in percent; a value given in mmol/mol is converted to percent."),
        Fact("requires_diabetes", "boolean", "True when enrolment needs a diabetes diagnosis."),
        Fact("excludes_diabetes", "boolean",
             "True when an exclusion criterion is met by having diabetes, whichever kind it names."),
        Fact("excludes_prior_bariatric_surgery", "boolean",
             "True when earlier bariatric or other weight-loss surgery rules a participant out."),
        Fact("excludes_pregnancy", "boolean",
             "True when pregnancy, breastfeeding or planned pregnancy rules a participant out."),
    )
)

FACT_NAMES = CLINICAL_FACTS.names

# Columns of the append-only facts table.
FACTS_SCHEMA = T.StructType(
    [T.StructField(KEY, T.StringType())]
    + list(CLINICAL_FACTS.struct().fields)
    + [
        T.StructField("extraction_path", T.StringType()),
        T.StructField("extracted_at", T.TimestampNTZType()),
    ]
)


@dataclass(frozen=True)
class PayloadField:
    column: str
    path: str  # JSON path inside the study document
    type: str  # Spark type name understood by variant_get


# Typed columns of the trials table, all under $.protocolSection.
TRIAL_FIELDS: tuple[PayloadField, ...] = (
    PayloadField("title", "$.protocolSection.identificationModule.briefTitle", "string"),
    PayloadField("official_title", "$.protocolSection.identificationModule.officialTitle", "string"),
    PayloadField("lead_sponsor", "$.protocolSection.sponsorCollaboratorsModule.leadSponsor.name", "string"),
    PayloadField("sponsor_class", "$.protocolSection.sponsorCollaboratorsModule.leadSponsor.class", "string"),
    PayloadField("study_type", "$.protocolSection.designModule.studyType", "string"),
    PayloadField("phases", "$.protocolSection.designModule.phases", "array<string>"),
    PayloadField("enrollment", "$.protocolSection.designModule.enrollmentInfo.count", "bigint"),
    PayloadField("overall_status", "$.protocolSection.statusModule.overallStatus", "string"),
    PayloadField("start_date_raw", "$.protocolSection.statusModule.startDateStruct.date", "string"),
    PayloadField("conditions", "$.protocolSection.conditionsModule.conditions", "array<string>"),
    PayloadField("interventions", "$.protocolSection.armsInterventionsModule.interventions", "array<variant>"),
    PayloadField("min_age_raw", "$.protocolSection.eligibilityModule.minimumAge", "string"),
    PayloadField("max_age_raw", "$.protocolSection.eligibilityModule.maximumAge", "string"),
    PayloadField("sex", "$.protocolSection.eligibilityModule.sex", "string"),
    PayloadField("healthy_volunteers", "$.protocolSection.eligibilityModule.healthyVolunteers", "boolean"),
    PayloadField("criteria_text", "$.protocolSection.eligibilityModule.eligibilityCriteria", "string"),
)

TRIAL_PATHS = {f.column: f for f in TRIAL_FIELDS}

# Paths used outside the trials table.
STUDY_KEY_PATH = "$.protocolSection.identificationModule.nctId"
LAST_UPDATE_PATH = "$.protocolSection.statusModule.lastUpdatePostDateStruct.date"
PROTOCOL_PATH = "$.protocolSection"
