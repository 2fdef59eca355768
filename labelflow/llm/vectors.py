"""Near-duplicate vectors by a forest of random-projection trees.

A tree splits the vectors again and again by their projections on random directions. Vectors in a band
around a split go to both sides. The band is as wide as two vectors at the threshold are apart, so it parts few
linked vectors however dense they lie. Each node takes the direction and place that leave the smallest sides, and
a group too dense to be split with profit stays whole. Trees are added until nearly all pairs at the threshold,
made by turning vectors of the sample, share a leaf. Vectors that share a leaf of any tree are compared in double
precision, and links at the threshold or above are united to groups.

The splits come from a sample of at most ``SAMPLE_ROWS`` vectors of a length; every vector is then sent down every tree. A leaf
with more than ``BLOCK_ROWS`` vectors is compared in blocks, pair by pair of blocks, so no task holds more than two
of them. Equal vectors are one row from the start. A pair that meets in several leaves counts in the first one
only, so a vector's links are sums over its leaves, and no table of pairs is ever written.

Vectors that are null, zero, hold null or non-finite components, link with nothing.
Vectors of different lengths never link; each length has trees of its own. Rows that repeat a vector count as other vectors.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from labelflow.llm.graph import block_roots, components
from labelflow.llm.staging import staged

SAMPLE_ROWS, LEAF_ROWS, BLOCK_ROWS = 50_000, 2_000, 2_000
#: Share of the pairs at the threshold that must meet in a leaf; closer pairs meet more often.
RECALL = 0.995
#: Directions that the nodes of a tree choose from, and sampled vectors that a choice looks at.
DIRECTIONS, LOOK = 16, 2_000
#: A split must bring the pairs left to compare below this share.
WORTH = 0.9


class Forest:
    """Trees over unit vectors: for each node a direction (-1 in a leaf), the band of its split and its first child."""

    def __init__(self, sample: np.ndarray, rows: int, threshold: float, seed: int = 11):
        self.rng = np.random.default_rng(seed)
        self.band = float(np.sqrt(max(0.0, 2 - 2 * threshold)))
        self.trees: list[tuple[np.ndarray, ...]] = []
        near = sample[:LOOK]
        aside = self.rng.standard_normal(near.shape)
        aside -= (aside * near).sum(axis=1, keepdims=True) * near
        aside /= np.maximum(np.linalg.norm(aside, axis=1, keepdims=True), 1e-12)
        turned = threshold * near + np.sqrt(max(0.0, 1 - threshold**2)) * aside
        met = np.zeros(len(near), bool)
        while not self.trees or met.sum() < RECALL * len(met):
            self.trees.append(self._tree(sample, rows / max(1, len(sample))))
            pairs = zip(self._leaves(near, len(self.trees) - 1), self._leaves(turned, len(self.trees) - 1), strict=True)
            met |= [not set(a).isdisjoint(b) for a, b in pairs]

    def _tree(self, sample: np.ndarray, weight: float) -> tuple[np.ndarray, ...]:
        directions = self.rng.standard_normal((DIRECTIONS, sample.shape[1]))
        values = sample @ directions.T
        nodes, members = [], [np.arange(len(sample))]
        for at in members:  # grows by the two sides of each split
            node = (-1, 0.0, 0.0, 0)
            if len(at) * weight > LEAF_ROWS and len(at) >= 128:
                share, direction, low, high = self._split(values[at[:LOOK]])
                if share < WORTH:
                    node = (direction, low, high, len(members))
                    value = values[at, direction]
                    members += [at[value <= high], at[value >= low]]
            nodes.append(node)
        direction, low, high, child = zip(*nodes, strict=True)
        return directions, np.array(direction), np.array(low), np.array(high), np.array(child)

    def _split(self, values: np.ndarray) -> tuple[float, int, float, float]:
        """The split that leaves the fewest pairs: their share, the direction and the band."""
        places = np.quantile(values, np.linspace(0.1, 0.9, 17), axis=0)
        low, high = places - self.band / 2, places + self.band / 2
        left, right = (values <= high[:, None]).mean(axis=1), (values >= low[:, None]).mean(axis=1)
        pairs = left**2 + right**2
        best = np.unravel_index(pairs.argmin(), pairs.shape)
        return float(pairs[best]), int(best[1]), float(low[best]), float(high[best])

    def _leaves(self, vectors: np.ndarray, tree: int) -> list[list[int]]:
        directions, direction, low, high, child = self.trees[tree]
        values = vectors @ directions.T
        out: list[list[int]] = [[] for _ in vectors]
        row, node = np.arange(len(vectors)), np.zeros(len(vectors), np.int64)
        while len(row):
            done = direction[node] < 0
            for r, n in zip(row[done].tolist(), node[done].tolist(), strict=True):
                out[r].append(n)
            row, node = row[~done], node[~done]
            value = values[row, direction[node]]
            left, right = value <= high[node], value >= low[node]
            row, node = np.concatenate([row[left], row[right]]), np.concatenate([child[node[left]], child[node[right]] + 1])
        return out

    def leaves(self, vectors: np.ndarray) -> list[list[int]]:
        """All leaves of each vector, numbered through the trees in ascending order."""
        out: list[list[int]] = [[] for _ in vectors]
        first = 0
        for t, tree in enumerate(self.trees):
            for known, new in zip(out, self._leaves(vectors, t), strict=True):
                known += sorted(first + n for n in new)
            first += len(tree[1])
        return out


def _unit(vectors: pd.Series) -> np.ndarray:
    rows = np.stack(vectors.to_list()).astype(np.float64)
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def _forest(vectors: DataFrame, rows: int, threshold: float) -> Forest:
    sample = vectors.orderBy(F.xxhash64("vector")).limit(SAMPLE_ROWS).select("vector").toPandas().vector
    return Forest(_unit(sample), rows, threshold)


def _links(threshold: float):
    def run(key: tuple, block: pd.DataFrame) -> pd.DataFrame:
        leaf, i, j = key
        left, right = block[block.part == i], block[block.part == j]
        if left.empty or right.empty:
            return pd.DataFrame({"cls": [], "links": [], "root": []}, dtype=np.int64)
        linked = _unit(left.vector) @ _unit(right.vector).T >= threshold
        ids, other = left.cls.to_numpy(), right.cls.to_numpy()
        linked &= ids[:, None] != other[None, :]
        # most vectors have no link in a leaf: the rest of the work is for those that have
        rows, columns = linked.any(axis=1), linked.any(axis=0)
        left, right, linked = left[rows], right[columns], linked[rows][:, columns]
        if left.empty:
            return pd.DataFrame({"cls": [], "links": [], "root": []}, dtype=np.int64)
        ids, other = ids[rows], other[columns]
        earlier = sorted({k for side in (left, right) for ks in side.leaves for k in ks if k < leaf})
        place = {k: n for n, k in enumerate(earlier)}

        def held(rows):
            out = np.zeros((len(rows), len(earlier)), np.float32)
            for r, ks in enumerate(rows.leaves):
                out[r, [place[k] for k in ks if k < leaf]] = 1
            return out

        new = linked & (held(left) @ held(right).T == 0)
        roots, other_roots = block_roots(linked, ids, other)
        out = [pd.DataFrame({"cls": ids, "links": new @ right["size"].to_numpy(), "root": roots})]
        if i != j:
            out.append(pd.DataFrame({"cls": other, "links": left["size"].to_numpy() @ new, "root": other_roots}))
        found = pd.concat(out)
        return found[(found.links > 0) | (found.root != found.cls)]

    return run


def similar_vectors(vectors: DataFrame, *, threshold: float = 0.9) -> DataFrame:
    """One row per vector (vec_id, embedding): vec_id, n_links, component_id and kept.

    ``n_links`` counts the other vectors linked directly; ``component_id`` is the smallest vec_id of the group, and
    ``kept`` marks the vector that names it.
    """
    rows = vectors.select("vec_id", F.col("embedding").cast("array<double>").alias("vector"))
    sound = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf"))) & F.exists("vector", lambda x: x != 0)
    classes = staged(
        rows.where(sound).groupBy("vector").agg(F.min("vec_id").alias("first_id"), F.count("*").alias("size"))
        .withColumn("cls", F.monotonically_increasing_id()), "vectors")
    counts = classes.groupBy(F.size("vector").alias("length")).agg(F.count("*").alias("n")).where(F.col("n") > LEAF_ROWS).collect()
    forests = {r.length: _forest(classes.where(F.size("vector") == r.length), r.n, threshold) for r in counts}

    def send(batches):
        for batch in batches:
            for length, rows in batch.groupby(batch.vector.map(len)):
                # a length with few vectors is a single leaf
                leaves = forests[length].leaves(_unit(rows.vector)) if length in forests else [[0]] * len(rows)
                yield rows.assign(leaves=[[(length << 32) + n for n in x] for x in leaves])

    sent = staged(classes.select("cls", "size", "vector").mapInPandas(
        send, "cls bigint, size bigint, vector array<double>, leaves array<bigint>"), "sent")
    entries = sent.withColumn("leaf", F.explode("leaves"))
    blocks = staged(entries.groupBy("leaf").agg(F.ceil(F.count("*") / BLOCK_ROWS).alias("parts")), "leaves")
    part = F.pmod(F.xxhash64("cls"), F.col("parts"))
    other = F.explode(F.sequence(F.lit(0).cast("bigint"), F.col("parts") - 1))
    found = staged(
        entries.join(blocks, "leaf").withColumn("part", part).withColumn("other", other)
        .groupBy("leaf", F.least("part", "other").alias("i"), F.greatest("part", "other").alias("j"))
        .applyInPandas(_links(threshold), "cls bigint, links bigint, root bigint"), "links")
    groups = components(found.select(F.col("cls").alias("a"), F.col("root").alias("b")))
    named = (
        classes.join(found.groupBy("cls").agg(F.sum("links").alias("links")), "cls", "left")
        .join(groups, F.col("cls") == F.col("node"), "left").withColumn("component", F.coalesce("component", "cls")))
    least = staged(named.groupBy("component").agg(F.min("first_id").alias("component_id")), "groups")
    named = staged(named.join(least, "component").select(
        F.col("vector").alias("v"), "component_id", (F.coalesce("links", F.lit(0)) + F.col("size") - 1).alias("n_links")), "named")
    return (
        rows.join(named, F.col("vector") == F.col("v"), "left")
        .withColumn("component_id", F.when(F.col("v").isNull(), F.col("vec_id")).otherwise(F.col("component_id")))
        .select("vec_id", F.coalesce("n_links", F.lit(0)).cast("bigint").alias("n_links"), "component_id",
                F.col("vec_id").eqNullSafe(F.col("component_id")).alias("kept"))
    )
