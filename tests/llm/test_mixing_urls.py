"""Source mixing and URL rules against plain Python versions."""

from __future__ import annotations

import random
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from labelflow.llm import mixing, url_filter


def fill(sizes, ratio=1.5, cap=2.0):
    """Shares by weight, resharing what capped sources leave until none is above its cap."""
    names = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: (3, 1, 2)[i % 3] for i, s in enumerate(names)}
    left, out, open_ = ratio * sum(sizes.values()), {}, set(names)
    while open_:
        unit = left / sum(weight[s] for s in open_)
        full = {s for s in open_ if unit * weight[s] >= cap * sizes[s]}
        if not full:
            return out | {s: unit * weight[s] for s in open_}
        out |= {s: cap * sizes[s] for s in full}
        left -= sum(out[s] for s in full)
        open_ -= full
    return out


def documents(spark):
    rng = random.Random(4)
    sources = ["b", "a", None, "B", "", "é"]
    rows = [(i, rng.choice(sources[:1 + i % 6]), " w" * rng.randrange(60)) for i in range(600)]
    rows += [(None, "a", "x y"), (3, "a", None), (5, "b", "x y z"), (5, "b", "x y z")]
    return spark.createDataFrame(rows, "doc_id long, source string, text string")


def test_mix_meets_its_targets(spark):
    docs = mixing.with_sizes(documents(spark))
    rows = mixing.mix(docs).collect()
    size, taken, target = defaultdict(int), defaultdict(int), {}
    for r in rows:
        assert 0 <= r.taken <= 2 * r.size
        assert (r.slot is not None) == (r.taken > 0)
        size[r.source] += r.size
        taken[r.source] += r.taken
        target[r.source] = r.target
    want = fill(size)
    assert len(rows) == 604 and target == pytest.approx(want)
    assert all(abs(taken[s] - want[s]) <= 0.5 + 1e-6 for s in want)
    again = mixing.mix(docs.repartition(5)).collect()
    assert sorted(map(str, again)) == sorted(map(str, rows))


def test_small_sources_stay_in_a_mix_of_long_slots(spark, monkeypatch):
    monkeypatch.setattr(mixing, "SMALL_MIX_SLOTS", 8)
    rows = [(i, "big", " w" * 50) for i in range(400)] + [(1000 + i, f"small {i}", " w" * (20 + i)) for i in range(9)]
    docs = mixing.with_sizes(spark.createDataFrame(rows, "doc_id long, source string, text string"))
    got = [r for r in mixing.mix(docs).collect() if r.source != "big"]
    assert [r.taken for r in got] == [2 * r.size for r in got]
    assert all(r.slot is not None for r in got)


def test_documents_give_only_what_the_schedule_takes(spark, monkeypatch):
    docs = mixing.with_sizes(documents(spark))
    whole = {r.source: r.n for r in mixing.mix(docs).groupBy("source").agg(F.sum("taken").alias("n")).collect()}
    every_slot = mixing.slots
    monkeypatch.setattr(mixing, "slots", lambda shares, count: every_slot(shares, count).where("rank % 3 != 1"))
    part = {r.source: r.n for r in mixing.mix(docs).groupBy("source").agg(F.sum("taken").alias("n")).collect()}
    assert all(abs(part[s] - whole[s] * 2 / 3) <= 3 for s in whole)


def test_mixed_documents_are_whole(spark):
    docs = documents(spark)
    mixed = mixing.mixed_documents(docs)
    assert mixed.columns == docs.columns
    rows, texts = mixed.collect(), {(r.doc_id, r.source, r.text) for r in docs.collect()}
    assert all((r.doc_id, r.source, r.text) in texts for r in rows)
    words, target = defaultdict(int), {}
    for r in rows:
        words[r.source] += len(r.text.split())
    for r in mixing.mix(mixing.with_sizes(docs)).collect():
        target[r.source] = r.target
    assert all(abs(words[s] - target[s]) <= 30 for s in target)


def test_mixed_documents_keep_columns_with_names_of_their_own(spark):
    docs = documents(spark).withColumns({"size": F.lit("big"), "taken": F.lit(-1), "k": F.lit(None).cast("int")})
    mixed = mixing.mixed_documents(docs)
    assert mixed.columns == docs.columns
    assert {(r.size, r.taken, r.k) for r in mixed.collect()} == {("big", -1, None)}


def test_corpora_without_words(spark):
    docs = spark.createDataFrame([(1, "a", None), (2, None, " ")], "doc_id long, source string, text string")
    assert [r.taken for r in mixing.mix(mixing.with_sizes(docs)).collect()] == [0, 0]
    assert mixing.mix(mixing.with_sizes(docs.limit(0))).count() == 0
    assert mixing.mixed_documents(docs).count() == 0


RULES = [("org", "/", "allow"), ("example.org", "/es/", "block"), ("example.org", "/en/1", "block"), ("org", "", "block"),
         ("com", "/de/", "block"), ("com", "/de/", "block")]


def plain(url):
    if url is None or "://" not in url:
        return "", "", None, "allow"
    rest = url.split("://", 1)[1]
    end = min([rest.find(c) for c in "/?#" if c in rest], default=len(rest))
    host = "".join(c.lower() if c.isascii() else c for c in rest[:end])
    path = rest[end:].split("?")[0].split("#")[0]
    fits = [(len(h) + len(p), len(h), v, h + p) for h, p, v in RULES if (host == h or host.endswith("." + h)) and path.startswith(p)]
    return (host, path, max(fits)[3], max(fits)[2]) if fits else (host, path, None, "allow")


def test_url_rules(spark):
    urls = [None, "", "no scheme", "http://", "http://ORG", "https://a.example.org/en/17?x=://y", "http://example.org/en/2#/es/",
            "http://notexample.org/es/", "x://É.com/de/", "http://com?/de/", "http://a..org/", "a://b://c.org/", "http://example.org/es/\nx",
            "http://org./"]
    urls += urls[4:6]
    pages = spark.createDataFrame([(i, u, "clash") for i, u in enumerate(urls)], "page_id long, url string, host string")
    rules = spark.createDataFrame(RULES, "host string, path string, verdict string")
    got = {r.page_id: (r.host, r.path, r.rule, r.verdict) for r in url_filter.judge_urls(pages, rules).collect()}
    assert got == {i: plain(u) for i, u in enumerate(urls)}
    assert {r.verdict for r in url_filter.judge_urls(pages, rules.limit(0)).collect()} == {"allow"}
    assert url_filter.judge_urls(pages.limit(0), rules).count() == 0
