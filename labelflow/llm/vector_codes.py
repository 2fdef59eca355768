"""Short codes for vectors: one byte for each part, by exact ball k-means.

Vectors are cut into equal parts, and each part's position has a codebook of entries. An entry and the parts
nearest to it form a ball. Between two rounds few parts change balls, so a part is compared with few entries:

- Its distance to its ball's entry bounds the search. An entry can only be as near if it lies within twice that
  distance of the ball's entry; so a ball's radius gives its neighbours.
- Parts in a ball's core, nearer than half the way to the closest neighbour, stay without any comparison.
- The others lie in rings around the core; the n-th ring is compared with the nearest 2^n neighbours only.

The result equals a comparison with every entry. Tasks hold only the codebooks (entries x vector length
numbers) and a batch of vectors. The driver gets one sum for each number of the codebooks, whatever the data's size.

Components are scaled to integers and every distance is exact. Components beyond 2^22 after scaling are held at
that value; parts may have up to 128 components. A vector is left out if it is null, holds a null, NaN or
infinity, or isn't as long as most vectors are (of equally common lengths, the shortest counts). Vectors whose
length isn't a multiple of the number of parts are filled up with zeros. Repeated rows are coded each.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from labelflow.llm.staging import staged

LIMIT = 1 << 22


def nearest_entries(points: np.ndarray, balls: np.ndarray, book: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The nearest entry of each point (of equally near ones the first) and its squared distance.

    ``balls`` says which entry each point was nearest to in the round before; any guess gives the same result.
    """
    gaps = ((book[:, None, :] - book[None, :, :]) ** 2).sum(axis=2)
    neighbours = np.argsort(gaps, axis=1, kind="stable")
    gaps = np.take_along_axis(gaps, neighbours, axis=1)
    lengths = (book**2).sum(axis=1)
    best, distance = balls.copy(), ((points - book[balls]) ** 2).sum(axis=1)
    by_ball = np.argsort(balls, kind="stable")
    for members in np.split(by_ball, np.flatnonzero(np.diff(balls[by_ball])) + 1):
        ball = balls[members[0]]
        # twice the distance, squared: how many entries lie that close to the ball's own
        within = np.searchsorted(gaps[ball], 4 * distance[members], side="right")
        inner = 1
        while inner < within.max():
            outer = min(2 * inner, len(book))
            ring = members[(within > inner) & (within <= outer)]
            if len(ring):
                near = np.sort(neighbours[ball, :outer])
                part = points[ring]
                apart = (part**2).sum(axis=1)[:, None] - 2 * part @ book[near].T + lengths[near]
                pick = apart.argmin(axis=1)
                best[ring], distance[ring] = near[pick], apart[np.arange(len(ring)), pick]
            inner = outer
    return best, distance


def _matrix(rows: pd.Series) -> np.ndarray:
    return np.stack(rows.to_numpy())


def _assigned(vectors: DataFrame, books: np.ndarray) -> DataFrame:
    parts, _, width = books.shape

    @F.pandas_udf("codes array<int>, error bigint")
    def assign(components: pd.Series, codes: pd.Series) -> pd.DataFrame:
        points = _matrix(components).astype(float).reshape(len(components), parts, width)
        before = _matrix(codes)
        found = [nearest_entries(points[:, p], before[:, p], books[p]) for p in range(parts)]
        return pd.DataFrame({
            "codes": list(np.stack([best for best, _ in found], axis=1).astype("int32")),
            "error": sum(distance for _, distance in found).astype("int64"),
        })

    return vectors.withColumn("coded", assign("components", "codes")).withColumns(
        {"codes": F.col("coded.codes"), "error": F.col("coded.error")}).drop("coded")


def _moved(vectors: DataFrame, books: np.ndarray) -> np.ndarray:
    """Each entry moved to the mean of its ball, rounded down; an entry without a ball stays."""
    parts, entries, width = books.shape

    def sums(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total, count = np.zeros(books.shape, "int64"), np.zeros((parts, entries), "int64")
        for batch in batches:
            points, codes = _matrix(batch.components).reshape(len(batch), parts, width), _matrix(batch.codes)
            for p in range(parts):
                np.add.at(total[p], codes[:, p], points[:, p])
                count[p] += np.bincount(codes[:, p], minlength=entries)
        yield pd.DataFrame({"place": np.arange(total.size), "total": total.ravel(), "n": np.repeat(count.ravel(), width)})

    found = vectors.select("components", "codes").mapInPandas(sums, "place int, total bigint, n bigint")
    found = found.where("n > 0").groupBy("place").agg(F.sum("total").alias("total"), F.sum("n").alias("n")).toPandas()
    flat = books.ravel().copy()
    flat[found.place] = found.total // found.n
    return flat.reshape(books.shape)


def code_vectors(vectors: DataFrame, parts: int = 4, entries: int = 256, rounds: int = 4,
                 scale: int = 1024) -> tuple[DataFrame, np.ndarray]:
    """Codes for vectors (vec_id, embedding, label), and the codebooks (part, entry, component).

    Codebooks start as the parts of the ``entries`` vectors with the smallest vec_id. Returns vec_id, label,
    ``codes`` (one entry index for each part) and ``error`` (squared distances, summed over the parts).
    An empty table gives no rows and empty codebooks.
    """
    number = F.transform("embedding", lambda x: x.cast("double"))
    sound = F.forall("number", lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)) & ~F.isnan(x))
    kept = vectors.select("vec_id", "label", number.alias("number")).where(F.coalesce(sound, F.lit(False)))
    common = kept.where("size(number) > 0").groupBy(F.size("number").alias("length")).count().orderBy(F.desc("count"), "length").first()
    length = common.length if common else 0
    padding = F.array_repeat(F.lit(0), -length % parts)
    integers = F.transform("number", lambda x: F.greatest(F.lit(-LIMIT), F.least(F.lit(LIMIT), F.floor(x * scale))).cast("int"))
    kept = staged(kept.where(F.size("number") == length).where(F.size("number") > 0).select(
        "vec_id", "label", F.concat(integers, padding).alias("components"),
        F.array_repeat(F.lit(0), parts).alias("codes"), F.lit(0).cast("bigint").alias("error")), "vectors")

    first = kept.orderBy("vec_id", "components").limit(entries).select("components").collect()
    if not first:
        return kept.drop("components"), np.zeros((parts, 0, 0))
    books = np.array([row.components for row in first], "float").reshape(len(first), parts, -1).transpose(1, 0, 2)
    for _ in range(rounds):
        kept = staged(_assigned(kept, books), "vector-codes")
        books = _moved(kept, books)
    return staged(_assigned(kept, books).drop("components"), "vector-codes"), books
