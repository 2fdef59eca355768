"""Quality rules against a plain Python count of the same measures."""

from __future__ import annotations

import random
import re

from labelflow.llm import quality_rules

COLS = ["word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]


def counts(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    grams = [tuple(words[i:i + 3]) for i in range(len(words) - 2)]
    covered = {i + k for i, g in enumerate(grams) if grams.count(g) > 1 for k in range(3)}
    lines = [x for x in (text or "").split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")),
            len(lines) - len(set(lines)), len(covered))


def test_measures_match_a_plain_count(spark):
    rng = random.Random(5)
    texts = [None, "", " \n\t ", "a", "a b", "a b c a b c a b c", "x\nx\n\nx\r\n y", "é𝄞 # é𝄞 # é𝄞 #", "a b c d"]
    texts += ["".join(rng.choice(["the ", "of ", "ab ", "\n", "* ", "é "]) for _ in range(rng.randrange(300)))
              for _ in range(60)]
    texts.append("word " * 30_000)
    docs = spark.createDataFrame([(i, t, "clash") for i, t in enumerate(texts)], "doc_id long, text string, n_words string")
    got = {r.doc_id: (r.n_words, *(r[c] for c in COLS)) for r in quality_rules.judge(docs).collect()}
    assert got[len(texts) - 1] == (30_000, 120_000, 0, 0, 30_000)
    for i, t in enumerate(texts[:-1]):
        assert got[i] == counts(t), repr(t)


def test_verdicts(spark):
    clean = " ".join(f"the word{i} of thing{i}" for i in range(20))
    rows = [(1, clean), (1, clean), (2, None), (3, clean.replace("the", "###")), (4, "the same again " * 40), (None, clean)]
    got = quality_rules.judge(spark.createDataFrame(rows, "doc_id long, text string"))
    assert sorted((r.doc_id or 0, r.base_failed, r.kept) for r in got.collect()) == [
        (0, False, True), (1, False, True), (1, False, True), (2, True, False), (3, False, False), (4, True, False)]
    assert got.where("kept").select("doc_id", "text").count() == 3
    assert quality_rules.judge(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_rule_table(spark):
    df = spark.createDataFrame([(1.0,), (3.0,), (None,)], "m double")
    kept = df.select(quality_rules.compile_rules([quality_rules.Rule("m", 1, 2)]).alias("k")).collect()
    assert [r.k for r in kept] == [True, False, False]
