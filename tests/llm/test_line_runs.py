"""Frequent lines against a plain count, whatever the batches, and on odd texts. All texts are made up for the test."""

from __future__ import annotations

from collections import Counter

import pytest

from labelflow.llm import line_runs

BLANKS = " \t\n\x0b\x0c\r"


def key(line: str) -> str:
    return "".join(c.lower() if "A" <= c <= "Z" else c for c in line.strip(BLANKS))


def plainly(rows, min_documents, min_length):
    held = Counter(k for _, text in rows for k in {key(line) for line in (text or "").split("\n")} if len(k) >= min_length)
    out = []
    for doc, text in rows:
        lines = (text or "").split("\n")
        kept = [line for line in lines if held[key(line)] < min_documents]
        out.append((doc, "\n".join(kept), len(lines), len(lines) - len(kept)))
    return out


def ordered(rows):
    return sorted(rows, key=str)


ODD = [
    (1, "Home | About\nfirst text\n\n"), (2, "  home | about\t\nsecond text"), (3, "HOME | ABOUT"), (4, None), (5, ""),
    (6, "\n"), (7, "É\né\nunique"), (8, "é\n\xa0é"), (9, "é"), (3, "HOME | ABOUT"), (3, "another text"), (None, "é\nfirst text"),
    (None, None), (10, "first text\nfirst text\r\n" * 500), (11, "x"), (12, "X "), (13, "x\nx"),
]


@pytest.mark.parametrize("min_documents,min_length,batches,fan_out", [(3, 1, 1, 4), (3, 1, 7, 2), (2, 2, 4, 3), (1, 1, 3, 2), (3, 0, 3, 2)])
def test_equals_a_plain_count(spark, min_documents, min_length, batches, fan_out):
    docs = spark.createDataFrame(ODD, "doc_id bigint, text string").selectExpr("*", "'a' keys", "1 row", "2 dropped", "3 n")
    got = line_runs.drop_frequent_lines(docs, min_documents, min_length, batches, fan_out)
    assert got.columns == ["doc_id", "text", "n_lines", "n_dropped"]
    assert ordered(tuple(r) for r in got.collect()) == ordered(plainly(ODD, min_documents, min_length))


def test_full_levels_are_merged_and_settled_lines_not_stored_again(spark):
    runs = line_runs.LineRuns(spark, min_documents=4, fan_out=2)
    for batch in range(5):
        docs = spark.createDataFrame([(f"menu\nbatch {batch}\nmenu",), ("menu",)], "text string")
        runs.add(docs.select(line_runs.line_keys(docs.text).alias("keys")))
    assert [len(level) for level in runs.levels] == [1, 0, 1]
    menu = spark.range(1).select(line_runs.line_keys(line_runs.F.lit("menu"))[0]).first()[0]
    assert [r.key for r in runs.frequent().collect()] == [menu]
    assert menu not in {r.key for r in runs._read(runs.levels[0]).collect()}


def test_no_documents(spark):
    assert line_runs.drop_frequent_lines(spark.createDataFrame([], "doc_id bigint, text string")).count() == 0


def test_whole_table(spark, medium_dir):
    docs = spark.read.parquet(f"{medium_dir}/documents.parquet").select("doc_id", "text")
    got = line_runs.drop_frequent_lines(docs)
    want = plainly([tuple(r) for r in docs.collect()], 10, 1)
    assert ordered(tuple(r) for r in got.collect()) == ordered(want)
    assert any(row[3] for row in want)
