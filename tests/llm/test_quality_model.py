"""The learned quality score: accuracy on held-out rows, and odd tables."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from labelflow.llm import quality_model


def corpus(n):
    rng = random.Random(2)
    words = ["the", "of", "river", "house", "and", "walked", "slowly", "green", "to", "evening"]
    junk = ["###", "BUY!!", "$$$", "|", "A1"]
    return [(i, " ".join(rng.choice(words if i % 4 else junk) for _ in range(rng.randrange(20, 90))), int(i % 4 > 0)) for i in range(n)]


def test_held_out_accuracy(spark):
    rows = spark.createDataFrame(corpus(800), "doc_id long, text string, quality int")
    scored = quality_model.score_documents(rows.drop("quality"), rows.where("doc_id % 3 != 1"))
    right = [int(r.predicted == r.quality) for r in scored.join(rows, "doc_id").where("doc_id % 3 = 1").collect()]
    assert sum(right) >= 0.95 * len(right)


def test_odd_tables(spark):
    docs = spark.createDataFrame([(1, None), (2, ""), (None, "x"), (2, "")], "doc_id long, text string")
    labels = spark.createDataFrame([(1, None), (2, 1)], "doc_id long, quality int")
    assert {r.score for r in quality_model.score_documents(docs, labels).collect()} == {0.5}
    assert quality_model.score_documents(docs.limit(0), labels).count() == 0


def test_all_labelled_rows_decide_the_cut(spark):
    # measures made up for the test: x grows with the id, and half of the lowest 3,000 of 30,000 rows are bad
    bad = (F.col("id") < 3_000) & (F.col("id") % 2 == 0)
    rows = spark.range(30_000).select(F.col("id").alias("doc_id"), F.array(F.col("id") / 30_000).alias("x"), F.when(bad, 0).otherwise(1).alias("quality"))
    (weight,), cut = quality_model.fit_preferences(rows)
    assert weight > 0 and abs(cut / weight * 30_000 - 1_499.5) < 1
