from __future__ import annotations

import corpus_pipeline


def test_stages_keep_the_columns_and_clean_documents(spark, data_root):
    folder = f"{data_root}/sf0.001"
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    columns, before = docs.columns, docs.count()
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = corpus_pipeline.stored(stage(spark, docs, folder), "pipeline-test")
        assert docs.columns == columns, name
        assert docs.count() > 0.5 * before, name
    last = corpus_pipeline.STAGES[-1][1](spark, docs, folder)
    assert last.columns == [*columns, "shard", "slot"]
    assert last.count() == docs.count()
