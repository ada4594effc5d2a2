import os

import corpus_pipeline


def test_stages_in_order(spark, data_root):
    folder = os.path.join(data_root, "odd")
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    before = docs.count()
    mixed = corpus_pipeline.run(spark, folder)
    assert mixed.columns == [*docs.columns, "taken_words"]
    assert 0.5 * before < mixed.count() < before
    assert mixed.count() == mixed.select("doc_id").distinct().count()
