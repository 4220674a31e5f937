"""Section splitting: edge cases and properties."""

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import types as T

from eligo.operators import sections

SCHEMA = T.StructType([T.StructField("nct_id", T.StringType()), T.StructField("criteria_text", T.StringType())])

CASES = [
    ("a", "Inclusion Criteria: a Exclusion Criteria: b", "BOTH_HEADERS", "BOTH_HEADERS"),
    ("b", "INCLUSION CRITERIA\na\n\nEXCLUSION CRITERIA\nb", "BOTH_HEADERS", "BOTH_HEADERS"),
    ("c", "İİ😀 Inclusion Criteria: a Exclusion Criteria: b", "BOTH_HEADERS", "BOTH_HEADERS"),
    ("d", "Inclusion Criteria: no exclusion criteria met. Exclusion Criteria: b", "BOTH_HEADERS", "BOTH_HEADERS"),
    ("e", "Inclusion Criteria: a", "INCLUSION_ONLY", "IRREGULAR"),
    ("f", "Exclusion Criteria: b", "EXCLUSION_ONLY", "IRREGULAR"),
    ("g", "Exclusion Criteria: b Inclusion Criteria: a", "EXCLUSION_FIRST", "IRREGULAR"),
    ("h", "Inclusion: a Exclusion: b", "NO_HEADERS", "IRREGULAR"),
    ("i", "", "NO_HEADERS", "IRREGULAR"),
    ("j", None, None, None),
]


def _rows(spark, fn):
    df = spark.createDataFrame([(k, t) for k, t, _, _ in CASES], SCHEMA)
    return {r["nct_id"]: r for r in fn(df).collect()}


def test_methods_and_sections(spark):
    strict = _rows(spark, sections.split_sections)
    lenient = _rows(spark, sections.split_sections_lenient)
    for key, _, lenient_method, strict_method in CASES:
        if strict_method is None:
            assert key not in strict and key not in lenient
            continue
        assert strict[key]["split_method"] == strict_method
        assert lenient[key]["split_method"] == lenient_method
        assert strict[key]["needs_llm_split"] == (strict_method == "IRREGULAR")
        if strict_method == "IRREGULAR":
            assert strict[key]["inclusion_text"] is None and strict[key]["exclusion_text"] is None
    assert strict["a"]["inclusion_text"] == "Inclusion Criteria: a"
    assert strict["a"]["exclusion_text"] == "Exclusion Criteria: b"
    assert strict["b"]["inclusion_text"].endswith("\n\n")
    assert (strict["c"]["inclusion_text"], strict["c"]["exclusion_text"]) == (
        strict["a"]["inclusion_text"], strict["a"]["exclusion_text"])
    assert strict["d"]["inclusion_text"] == "Inclusion Criteria: no"
    assert lenient["f"]["inclusion_text"] is None
    assert lenient["g"]["exclusion_text"] == "Exclusion Criteria: b Inclusion Criteria: a"
    assert lenient["g"]["inclusion_text"] == "Inclusion Criteria: a"
    assert strict["i"]["criteria_chars"] == 0
    assert strict["c"]["criteria_chars"] == len("İİ😀 Inclusion Criteria: a Exclusion Criteria: b")


def test_marker_profile_does_not_count_bare_headers_as_neither(spark):
    from eligo.operators import profile
    from pyspark.sql import functions as F

    df = spark.createDataFrame([("h", "Inclusion: a Exclusion: b")], SCHEMA).withColumn("has_criteria", F.lit(True))
    row = profile.marker_profile(df).first()
    assert row["has_neither"] == 0 and row["has_both"] == 0


pieces = st.sampled_from(list("abc xyz:\n\r*-İ😀") + ["Inclusion Criteria", "EXCLUSION criteria", "inclusion", " "])
texts = st.lists(pieces, max_size=20).map("".join) | st.text(max_size=40)


@settings(max_examples=40, deadline=None)
@given(st.lists(texts, min_size=1, max_size=12))
def test_split_invariant_holds_for_any_text(spark, batch):
    df = spark.createDataFrame([(str(i), t) for i, t in enumerate(batch)], SCHEMA)
    inv = sections.split_invariants(sections.split_sections(df)).first()
    assert inv["split_but_flagged"] == 0 and inv["unsplit_but_unflagged"] == 0


@settings(max_examples=25, deadline=None)
@given(st.lists(st.sampled_from(list("ab xyz:\n") + ["note"]), max_size=12).map("".join))
def test_prefix_does_not_change_clean_sections(spark, prefix):
    clean = "Inclusion Criteria:\n* a\n\nExclusion Criteria:\n* b"
    df = spark.createDataFrame([("1", clean), ("2", prefix + clean)], SCHEMA)
    rows = {r["nct_id"]: r for r in sections.split_sections(df).collect()}
    assert rows["1"]["inclusion_text"] == rows["2"]["inclusion_text"]
    assert rows["1"]["exclusion_text"] == rows["2"]["exclusion_text"]
