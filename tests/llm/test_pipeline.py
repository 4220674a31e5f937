"""The corpus pipeline on the smallest tables."""

import corpus_pipeline


def test_every_stage_keeps_the_columns_and_takes_effect(spark, small):
    docs = spark.read.parquet(f"{small}/documents.parquet")
    columns, sizes = docs.columns, [docs.count()]
    for name, stage in corpus_pipeline.STAGES:
        docs = corpus_pipeline.stored(stage(spark, docs, small), name)
        sizes.append(docs.count())
        assert docs.columns[: len(columns)] == columns
        if name != corpus_pipeline.STAGES[-1][0]:
            assert docs.columns == columns and sizes[-1] <= sizes[-2]
    assert 0 < sizes[-2] < sizes[0]
