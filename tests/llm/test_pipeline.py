"""The corpus pipeline on whole tables, one with odd rows."""

import pytest

import corpus_pipeline


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_stages_keep_the_columns_and_pack_everything(spark, data_root, folder):
    root = f"{data_root}/{folder}"
    docs = spark.read.parquet(f"{root}/documents.parquet")
    columns, before = docs.columns, docs.count()
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, root).checkpoint()
        assert docs.columns == columns and 0.5 * before < docs.count() <= before
    packed = corpus_pipeline.pack_sequences(spark, docs, root)
    assert packed.select("doc_id").distinct().count() == docs.select("doc_id").distinct().count()
