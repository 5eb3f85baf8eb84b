"""The quality model: held-out accuracy, rules as expressions, odd rows."""

import os

from pyspark.sql import functions as F

from hogarlens.llm import quality


def test_held_out_accuracy(spark, data_root):
    folder = os.path.join(data_root, "sf0.1")
    got = quality.document_quality(spark, folder)
    labels = spark.read.parquet(os.path.join(folder, "labels.parquet")).where("quality is not null")
    r = got.where("held_out").join(labels, "doc_id").agg(
        F.avg((F.col("predicted") == F.col("quality")).cast("int")).alias("accuracy"),
        F.avg(F.when(F.col("quality") == 1, F.col("predicted"))).alias("kept"), F.count("*").alias("n")).first()
    assert r.n > 500 and r.accuracy > 0.97 and r.kept > 0.98, r


def test_rules_come_from_every_path():
    rules = quality.tree_rules("""Forest
  Tree 0 (weight 1.0):
    If (feature 0 <= 1.5)
     If (feature 2 <= 0.25)
      Predict: 0.0
     Else (feature 2 > 0.25)
      Predict: 1.0
    Else (feature 0 > 1.5)
     Predict: 1.0
  Tree 1 (weight 1.0):
    If (feature 0 <= 1.5)
     Predict: 1.0
    Else (feature 0 > 1.5)
     Predict: 0.0""")
    low, high = ("log_words", False, 1.5), ("log_words", True, 1.5)
    assert [r.conditions for r in rules] == [
        (low,), (low, ("upper", False, .25)), (low, ("upper", True, .25)), (high,)]


def test_odd_rows_and_labels(documents, spark):
    rows = [(1, None), (2, ""), (3, "\n"), (None, "a b"), (4, "x" * 50_000), (4, "x" * 50_000), (5, "Some words | here!")]
    docs = documents(rows).withColumn("score", F.lit("-"))
    for labels in ([], [(1, 1)], [(1, None), (2, 1), (3, 0), (None, 1), (5, 1), (5, 1)]):
        got = quality.score_documents(docs, spark.createDataFrame(labels, "doc_id long, quality int")).collect()
        assert len(got) == len(rows) and all(0 <= r.score <= 1 and r.predicted == (r.score >= .5) for r in got)
    none = docs.where("false")
    assert quality.score_documents(none, spark.createDataFrame([], "doc_id long, quality int")).count() == 0
