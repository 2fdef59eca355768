"""Vector codes against a comparison with every entry, and on odd vectors."""

from __future__ import annotations

import numpy as np
import pytest

from labelflow.llm import vector_codes


def plainly(rows, parts, entries, rounds, scale):
    """Codes, errors and codebooks of (vec_id, vector) rows, by comparing each part with every entry."""
    whole = np.array([np.floor(np.array(v, dtype=float) * scale) for _, v in sorted(rows)]).astype("int64")
    cut = whole.reshape(len(whole), parts, -1)
    books = cut[:entries].transpose(1, 0, 2).copy()

    def nearest():
        apart = ((cut[:, :, None, :] - books[None]) ** 2).sum(axis=3)
        return apart.argmin(axis=2), apart.min(axis=2).sum(axis=1)

    for _ in range(rounds):
        codes, _ = nearest()
        for p in range(parts):
            for e in range(books.shape[1]):
                ball = cut[codes[:, p] == e, p]
                if len(ball):
                    books[p, e] = ball.sum(axis=0) // len(ball)
    codes, errors = nearest()
    return {key: (tuple(c), e) for (key, _), c, e in zip(sorted(rows), codes.tolist(), errors.tolist(), strict=True)}, books


def test_rings_find_what_a_full_comparison_finds():
    rng = np.random.default_rng(5)
    for entries, width, spread in [(1, 3, 9), (40, 2, 4), (200, 4, 30), (64, 16, 1000)]:
        book = rng.integers(-spread, spread, (entries, width)).astype(float)  # small spreads give many ties
        points = rng.integers(-spread, spread, (500, width)).astype(float)
        apart = ((points[:, None] - book[None]) ** 2).sum(axis=2)
        for balls in (np.zeros(500, int), rng.integers(0, entries, 500), apart.argmin(axis=1)):
            best, distance = vector_codes.nearest_entries(points, balls, book)
            assert (best == apart.argmin(axis=1)).all() and (distance == apart.min(axis=1)).all()


def test_whole_table(spark, medium_dir):
    vectors = spark.read.parquet(f"{medium_dir}/embeddings.parquet")
    want, books = plainly([(r.vec_id, r.embedding) for r in vectors.collect()], 4, 256, 4, 1024)
    coded, found = vector_codes.code_vectors(vectors)
    assert {r.vec_id: (tuple(r.codes), r.error) for r in coded.collect()} == want
    assert (found == books).all()


def test_odd_vectors(spark):
    nan, inf = float("nan"), float("inf")
    good = [(n, [n / 7, -n / 3, 0.5, 1.0, n % 3 - 1.0]) for n in range(9)]  # five components: filled up to six
    odd = [(20, None), (21, []), (22, [1.0] * 4 + [None]), (23, [nan] + [1.0] * 4), (24, [inf] + [1.0] * 4), (25, [1.0] * 6)]
    rows = [(key, v, None if key % 2 else 1, "x") for key, v in good + odd + good[:1]]
    frame = spark.createDataFrame(rows, "vec_id bigint, embedding array<double>, label int, codes string")
    coded, books = vector_codes.code_vectors(frame, parts=2, entries=4, rounds=2)
    want, plain = plainly([(key, [*v, 0.0]) for key, v in good + good[:1]], 2, 4, 2, 1024)
    assert len(rows) - len(odd) == coded.count()
    assert {r.vec_id: (tuple(r.codes), r.error) for r in coded.collect()} == want
    assert (books == plain).all()


@pytest.mark.parametrize("rows", [[], [(1, None, 1)]])
def test_nothing_to_code(spark, rows):
    coded, books = vector_codes.code_vectors(spark.createDataFrame(rows, "vec_id bigint, embedding array<float>, label int"))
    assert coded.count() == 0 and books.size == 0
