"""Pipeline stages on odd rows: nulls, long texts, repeated rows and clashing column names. All texts are made up for the tests."""

import random
import time

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from eligo.llm import near_duplicates

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, h int, d int, lines_removed int"


def _lines(rng, n):
    return [" ".join(f"w{rng.randrange(10**6)}" for _ in range(6)) for _ in range(n)]


@pytest.fixture(scope="module")
def docs(spark):
    rng = random.Random(3)
    shared, rows = "\n".join(_lines(rng, 5)), []
    for i in range(40):
        text = "\n".join(_lines(rng, 8)) + ("\n" + shared if i % 5 == 0 else "")
        rows.append((i, text, "en", rng.choice("ab"), len(text), 7, 8, 9))
    rows += [rows[3], (50, None, None, None, None, 7, 8, 9), (51, "", "en", "a", 0, 7, 8, 9), (52, shared, "en", "a", len(shared), 7, 8, 9)]
    return spark.createDataFrame(rows, SCHEMA)


def test_stages_keep_other_columns_whatever_their_names(spark, docs, tmp_path):
    spark.createDataFrame([(1, docs.where("doc_id = 4").first().text[:200])], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    for name, stage in corpus_pipeline.STAGES[1:4]:
        for table in (docs, docs.limit(0)):
            kept = stage(spark, table, str(tmp_path))
            assert kept.columns == docs.columns
            found = kept.collect()
            assert {(r.h, r.d, r.lines_removed) for r in found} <= {(7, 8, 9)}, name
            assert table is not docs or 0 < len(found) <= docs.count()


def test_cut_lines_leave_first_copies_and_matching_lengths(spark, docs):
    cut = {r.doc_id: r for r in corpus_pipeline.cut_repeated_lines(spark, docs, "").collect()}
    assert 52 not in cut and {0, 50, 51} <= set(cut)
    assert all(r.n_chars == len(r.text) for r in cut.values() if r.text is not None)
    assert [i for i in range(0, 40, 5) if len(cut[i].text.split("\n")) == 13] == [0]


def test_time_of_the_lines_stage_grows_with_the_lines(spark):
    def seconds(lines):
        text = "\n".join(_lines(random.Random(1), lines))
        docs = spark.range(40).select(F.col("id").alias("doc_id"), F.lit(text).alias("text"))
        start = time.monotonic()
        assert corpus_pipeline.cut_repeated_lines(spark, docs, "").count() == 1
        return time.monotonic() - start

    seconds(10)
    assert seconds(1000) < 20 * max(seconds(50), 1)


def test_two_texts_under_one_id_stay_two_rows(spark):
    rows = [(1, "a b c d e f"), (1, "q r s t u v"), (2, "a b c d e f"), (3, "q r s t u v w x y z")]
    found = near_duplicates.near_duplicates(spark.createDataFrame(rows, "doc_id long, text string"))
    assert sorted((r.doc_id, r.component_id) for r in found.collect()) == [(1, 1), (1, 1), (2, 1), (3, 3)]
