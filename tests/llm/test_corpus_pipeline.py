"""Stages of the corpus pipeline on made-up documents."""

from __future__ import annotations

import corpus_pipeline


def test_one_row_of_each_group_stays(spark):
    a, b, c, d = ("".join(f"{x}{i} " for i in range(40)) for x in "abcd")
    rows = [(1, a), (2, a), (2, b), (2, b), (None, c), (None, c), (None, d), (3, d + "more"), (4, "only here")]
    docs = spark.createDataFrame([(*r, "s") for r in rows], "doc_id long, text string, source string")
    out = corpus_pipeline.distinct_documents(spark, docs, "")
    assert out.columns == docs.columns
    assert sorted(r.text[:2] for r in out.collect()) == ["a0", "b0", "c0", "d0", "on"]
