"""The whole pipeline on the sample tables."""

import corpus_pipeline


def test_stages_keep_columns_and_clean_documents(spark, sf001):
    docs = spark.read.parquet(f"{sf001}/documents.parquet")
    before, columns = docs.count(), docs.columns
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = corpus_pipeline.materialize(stage(spark, docs, sf001), "test")
        now = docs.count()
        assert docs.columns == columns, name
        assert 0.6 * before < now < before, name
        before = now
    assert corpus_pipeline.run(spark, sf001).count() == before


def test_empty_corpus(spark, sf001):
    docs = spark.read.parquet(f"{sf001}/documents.parquet").limit(0)
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, docs, sf001).count() == 0
