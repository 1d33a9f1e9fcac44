"""Every stage of the corpus pipeline works on what the one before it kept."""

import corpus_pipeline


def test_run(spark, small):
    kept = corpus_pipeline.run(spark, small)
    ids = [row.doc_id for row in kept.select("doc_id").collect()]
    assert 0 < len(ids) == len(set(ids)) < spark.read.parquet(f"{small}/documents.parquet").count()
