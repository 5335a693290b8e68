"""The pipeline from raw documents to packed sequences."""

import os

import pytest

import corpus_pipeline


@pytest.mark.parametrize("tables", ["sf0.001", "odd"])
def test_every_stage_acts_and_keeps_columns(spark, scratch, tables):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], tables)
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    columns, counts = docs.columns, [docs.count()]
    for number, (name, stage) in enumerate(corpus_pipeline.STAGES):
        stage(spark, docs, folder).write.parquet(f"{scratch}/{number}")
        docs = spark.read.parquet(f"{scratch}/{number}")
        counts.append(docs.count())
        if name != "packing":
            assert docs.columns == columns
    assert counts[0] >= counts[1] >= counts[2] >= counts[3] > 0
    assert counts[1] > 0.8 * counts[0]
    assert docs.filter("offset + length > 1024").count() == 0


def test_no_documents(spark, scratch):
    spark.createDataFrame([], "doc_id long, text string, lang string, source string, n_chars long").write.parquet(
        f"{scratch}/documents.parquet")
    assert corpus_pipeline.run(spark, scratch).count() == 0
