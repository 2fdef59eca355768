"""Near duplicates against brute force: documents by exact Jaccard, vectors by exact cosine."""

from __future__ import annotations

import random
import re

import numpy as np
import pytest

from labelflow.llm import minhash, vectors
from labelflow.llm.graph import components


def groups(n, linked):
    root = list(range(n))

    def find(x):
        while root[x] != x:
            x = root[x]
        return x

    for i, j in linked:
        a, b = sorted((find(i), find(j)))
        root[b] = a
    return [find(i) for i in range(n)]


def test_components(spark):
    rng = random.Random(3)
    edges = [(i, i + 1) for i in range(40)] + [(100, 100 + i) for i in range(30)] + [(rng.randrange(200, 400), rng.randrange(200, 400)) for _ in range(120)]
    edges += [(5, 5), (None, 3)]
    want = groups(400, [e for e in edges if None not in e])
    got = {r.node: r.component for r in components(spark.createDataFrame(edges, "a long, b long")).collect()}
    assert got == {n: want[n] for e in edges if None not in e and e[0] != e[1] for n in e}


def test_sketch_agreement_follows_similarity():
    rng = np.random.default_rng(1)
    for size in (3, 40, 3000):
        items = np.unique(rng.integers(0, 2**63, 2 * size, dtype=np.uint64))
        a, b = items[:int(size * 1.5)], items[size // 2:]
        alike = np.intersect1d(a, b).size / np.union1d(a, b).size
        same = np.mean([minhash.sketch(a, 4000) == minhash.sketch(b, 4000)])
        assert abs(same - alike) < (0.1 if size > 3 else 0.4)


def test_documents_match_brute_force(spark):
    rng = random.Random(9)
    texts = [None, "", " \n", "One", "one", "ONE two", "É é", "é é"]
    base = [" ".join(f"w{rng.randrange(400)}" for _ in range(rng.randrange(5, 120))) for _ in range(25)]
    for text in base:
        words = text.split()
        for _ in range(12):
            copy = list(words)
            for _ in range(rng.randrange(len(words) // 8 + 1)):
                copy[rng.randrange(len(copy))] = rng.choice(["new", "other", "word"])
            texts.append(rng.choice([" ", "\n"]).join(copy))
    sets = []
    for t in texts:
        w = re.findall(r"[^\x20\x09-\x0D]+", (t or "").replace("ONE", "one").replace("One", "one"))
        sets.append({*zip(w, w[1:])} or {*w})
    linked = [(i, j) for i, a in enumerate(sets) for j, b in enumerate(sets[:i]) if a and 100 * len(a & b) >= 80 * len(a | b)]
    want = groups(len(texts), linked)
    docs = spark.createDataFrame([(i, t, 0) for i, t in enumerate(texts)], "doc_id long, text string, cls int")
    got = {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in minhash.near_duplicates(docs, shingle=2).collect()}
    assert got == {i: (len(sets[i]), want[i], want[i] == i) for i in range(len(texts))}


def test_blocks_join_what_hubs_leave(spark, monkeypatch):
    monkeypatch.setattr(minhash, "_by_hubs", lambda members, labels, sets, percent: labels)
    monkeypatch.setattr(minhash, "BLOCK_ITEMS", 50)
    test_documents_match_brute_force(spark)


def test_document_rows_without_ids(spark):
    docs = spark.createDataFrame([(None, "a b c"), (None, "x"), (4, "a b c"), (4, "a b c"), (4, "z")], "doc_id long, text string")
    got = sorted((r.doc_id or 0, r.component_id or 0, r.kept) for r in minhash.near_duplicates(docs).collect())
    assert got == [(0, 0, True), (0, 4, False), (4, 4, True), (4, 4, True), (4, 4, True)]
    assert minhash.near_duplicates(docs.limit(0)).count() == 0


@pytest.mark.parametrize("block", [2000, 30])
def test_vectors_match_brute_force(spark, monkeypatch, block):
    monkeypatch.setattr(vectors, "BLOCK_ROWS", block)
    monkeypatch.setattr(vectors, "LEAF_ROWS", 100)
    rng = np.random.default_rng(2)
    centres = rng.standard_normal((60, 16))
    rows = np.concatenate([centres[rng.integers(0, 60, 500)] + rng.standard_normal((500, 16)) * 0.25, centres[:5], centres[:5]])
    unit = rows / np.linalg.norm(rows, axis=1, keepdims=True)
    near = unit @ unit.T >= 0.9
    np.fill_diagonal(near, False)
    want = groups(len(rows), np.argwhere(near))
    table = [(i, r.tolist()) for i, r in enumerate(rows)] + [(1000, None), (1001, [0.0] * 16), (1002, [float("nan")] * 16), (1003, [None] * 16), (1004, [])]
    got = {r.vec_id: r for r in vectors.similar_vectors(spark.createDataFrame(table, "vec_id long, embedding array<double>")).collect()}
    assert len(got) == len(table)
    assert all(got[i].n_links == 0 and got[i].kept for i in range(1000, 1005))
    assert all(got[i].n_links <= near[i].sum() for i in range(len(rows)))
    assert sum(got[i].n_links for i in range(len(rows))) >= 0.97 * near.sum()
    assert np.mean([got[i].component_id == want[i] for i in range(len(rows))]) > 0.97


@pytest.mark.parametrize("count", [5_000, 20_000, 60_000])
def test_links_inside_a_hot_group_share_a_leaf(count):
    rng = np.random.default_rng(5)
    rows = rng.standard_normal((count, 64))
    rows /= np.linalg.norm(rows, axis=1, keepdims=True)
    hot = count // 3
    rows[:hot] = np.sqrt(0.92) * rows[0] + np.sqrt(0.08) * rows[:hot]
    rows /= np.linalg.norm(rows, axis=1, keepdims=True)
    a, b = rng.integers(0, hot, (2, 3000))
    near = (rows[a] * rows[b]).sum(axis=1) >= 0.9
    forest = vectors.Forest(rng.permutation(rows)[:20_000], count, 0.9)
    met = [not set(x).isdisjoint(y) for x, y in zip(forest.leaves(rows[a[near]]), forest.leaves(rows[b[near]]), strict=True)]
    assert np.mean(met) > 0.99


def test_vectors_of_each_length_link_among_themselves(spark, monkeypatch):
    monkeypatch.setattr(vectors, "LEAF_ROWS", 4)
    rows = [[1.0, 0.0], [1.0, 0.1], [0.0, 1.0], [0.1, 1.0], [-1.0, 0.0], [1.0, 0.0, 0.0], [5.0, 0.1, 0.0], [0.0, 0.0, 0.0, 1.0]]
    table = spark.createDataFrame(list(enumerate(rows)), "vec_id long, embedding array<double>")
    got = {r.vec_id: (r.n_links, r.component_id) for r in vectors.similar_vectors(table).collect()}
    assert got == {0: (1, 0), 1: (1, 0), 2: (1, 2), 3: (1, 2), 4: (0, 4), 5: (1, 5), 6: (1, 5), 7: (0, 7)}


def test_block_roots_keep_chains_whole():
    from labelflow.llm.graph import block_roots

    rng = np.random.default_rng(1)
    chain = np.zeros((4, 4), bool)
    for a, b in [(0, 1), (1, 2), (2, 3)]:
        chain[a, b] = chain[b, a] = True
    ids = np.array([1, 5, 6, 2])
    assert block_roots(chain, ids, ids)[0].tolist() == [1, 1, 1, 1]
    for _ in range(50):
        linked = rng.random((12, 9)) < 0.12
        left, right = np.split(rng.permutation(21), [12])
        groups = {int(n): {int(n)} for n in (*left, *right)}
        for i, j in zip(*np.nonzero(linked)):
            joined = groups[int(left[i])] | groups[int(right[j])]
            groups.update(dict.fromkeys(joined, joined))
        rows, columns = block_roots(linked, left, right)
        assert rows.tolist() == [min(groups[int(n)]) for n in left] and columns.tolist() == [min(groups[int(n)]) for n in right]


def test_many_rows_without_ids_and_short_texts(spark):
    # 3,000 short made-up texts without ids, in pairs of equal word sets
    docs = spark.range(3000).selectExpr("cast(null as bigint) doc_id", "concat('w', id div 2, ' x') text")
    out = minhash.near_duplicates(docs, shingle=2, percent=80)
    assert out.count() == 3000 and out.where("component_id is not null").count() == 0
