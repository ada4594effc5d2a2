import os

from pyspark.sql import functions as F

from viewtide.llm.toxicity import drop_toxic, run_toxicity, score_toxicity


def test_held_out_accuracy(spark, data_root):
    folder = os.path.join(data_root, "sf0.01")
    labels = spark.read.parquet(f"{folder}/labels.parquet")
    scored = run_toxicity(spark, folder)
    assert scored.count() == spark.read.parquet(f"{folder}/documents.parquet").count()
    held = scored.filter("held_out").join(labels, "doc_id")
    right = held.agg(F.avg((F.col("predicted") == F.col("toxic")).cast("double")), F.min("score"), F.max("score")).first()
    assert right[0] >= 0.95 and right[1] >= 0 and right[2] <= 1


def test_odd_rows(spark, tmp_path):
    docs = spark.createDataFrame([(1, None, "x"), (None, "you idiot", "y"), (3, "", "z"), (3, "", "z")], "doc_id long, text string, score string")
    labels = spark.createDataFrame([(1, 0), (3, None), (None, 1)], "doc_id long, toxic int")
    found = score_toxicity(spark, docs, labels)
    assert [(r.score, r.predicted) for r in found.collect()] == [(0.0, 0)] * 4
    assert score_toxicity(spark, docs.limit(0), labels).count() == 0
    labels.write.parquet(str(tmp_path / "labels.parquet"))
    assert drop_toxic(spark, docs, str(tmp_path)).columns == docs.columns
