import pytest

import corpus_pipeline


@pytest.mark.parametrize("dataset", ["sf0.001", "odd"])
def test_stages_hand_documents_on(spark, roots, dataset):
    docs = spark.read.parquet(f"{roots[dataset]}/documents.parquet")
    labels = spark.read.parquet(f"{roots[dataset]}/labels.parquet")
    identified = corpus_pipeline.identify(spark, docs, roots[dataset])
    assert identified.columns == docs.columns
    good = docs.join(labels.where("quality = 1"), "doc_id", "left_semi").where("text <> '' and lang is not null")
    assert good.join(identified, "doc_id", "left_anti").count() == 0
    out = corpus_pipeline.run(spark, roots[dataset])
    assert out.count() > 0 and out.where("n_tokens = 0").count() == 0
