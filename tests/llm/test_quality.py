import os

from pyspark.sql import functions as F

from viewtide.llm.quality import run_quality, score_quality


def test_held_out_accuracy(spark, data_root):
    folder = os.path.join(data_root, "sf0.01")
    labels = spark.read.parquet(f"{folder}/labels.parquet")
    scored = run_quality(spark, folder)
    assert scored.count() == spark.read.parquet(f"{folder}/documents.parquet").count()
    held = scored.filter("held_out").join(labels, "doc_id")
    right = held.groupBy("quality").agg(F.avg((F.col("predicted") == F.col("quality")).cast("double")), F.min("score"), F.max("score")).collect()
    assert len(right) == 2
    assert all(r[1] >= 0.9 and r[2] >= 0 and r[3] <= 1 for r in right)


def test_odd_rows(spark):
    docs = spark.createDataFrame([(1, None, "x"), (None, "fine words", "y"), (3, "", "z"), (3, "", "z"), (4, "a " * 100_000, "z")], "doc_id long, text string, score string")
    one_kind = spark.createDataFrame([(1, 1), (3, None), (None, 0)], "doc_id long, quality int")
    assert [(r.score, r.predicted) for r in score_quality(spark, docs, one_kind).collect()] == [(1.0, 1)] * 5
    both = spark.createDataFrame([(i, i % 2) for i in range(1, 5)], "doc_id long, quality int")
    found = score_quality(spark, docs, both, folds=1000, held_fold=999)
    assert found.count() == 5 and found.filter("score is null or score < 0 or score > 1").count() == 0
    assert score_quality(spark, docs.limit(0), both).count() == 0
