"""The stages of the corpus pipeline chained over a small corpus."""

import corpus_pipeline


def test_pipeline_runs_and_stages_keep_columns(spark, sf01):
    docs = spark.read.parquet(f"{sf01}/documents.parquet")
    for _, stage in corpus_pipeline.STAGES[:-1]:
        assert stage(spark, docs.limit(0), sf01).columns == docs.columns
    rows = corpus_pipeline.run(spark, sf01)
    assert rows.columns == ["doc_id", "source", "n_tokens", "ids", "offsets"]
    assert 0 < rows.select("doc_id").distinct().count() < docs.count()
