from __future__ import annotations

import corpus_pipeline


def test_stages_keep_the_columns_and_drop_what_they_should(spark, sf001):
    docs = spark.read.parquet(f"{sf001}/documents.parquet")
    counts = [docs.count()]
    for name, stage in corpus_pipeline.STAGES:
        before, docs = docs, corpus_pipeline.stored(stage(spark, docs, sf001), "pipeline_test")
        counts.append(docs.count())
        if name != corpus_pipeline.STAGES[-1][0]:
            assert docs.columns == before.columns
    assert counts[0] > counts[1] == counts[2] > counts[3] > counts[4] == counts[5] > 0
    assert docs.select("doc_id").distinct().count() == counts[5]


def test_odd_and_empty_tables_pass_through(spark, odd):
    assert corpus_pipeline.run(spark, odd).count() > 0
    docs = spark.read.parquet(f"{odd}/documents.parquet").limit(0)
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, docs, odd).count() == 0
