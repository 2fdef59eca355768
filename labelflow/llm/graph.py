"""Connected components of a large graph, as joins and aggregates."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from labelflow.llm.staging import staged


def _star(edges: DataFrame, larger: bool) -> DataFrame:
    """Hangs each node's larger (or its smaller) neighbours on its smallest one."""
    both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b"))) if larger else edges
    least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("least"))
    moved = both.join(least, "a")
    moved = moved.where("b > a").select("b", "least") if larger else moved.select("b", "least").union(least.select("a", "least"))
    return moved.toDF("a", "b").where("a != b").distinct()


def components(edges: DataFrame) -> DataFrame:
    """``node`` and ``component`` (the smallest node that it reaches) for every node of the edges (a, b).

    Alternating large-star and small-star steps: the number of rounds grows with the logarithm of the
    size, and edges never outnumber those given. Nulls and loops are dropped.
    """
    edges = staged(
        edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"), (F.col("a") == F.col("b")).alias("loop"))
        .where("not loop").drop("loop").distinct(), "edges")
    while True:
        # finished when every node hangs on one other node, which hangs on none
        loose = edges.groupBy("a").agg(F.count("*").alias("n"), F.min("b").alias("b"))
        loose = loose.join(edges.select(F.col("a").alias("b")), "b", "left_semi").union(loose.where("n > 1").select("b", "a", "n"))
        if not loose.limit(1).count():
            break
        edges = staged(_star(_star(edges, True), False), "edges")
    roots = edges.select(F.col("b").alias("node")).distinct()
    return edges.toDF("node", "component").union(roots.select("node", F.col("node").alias("component")))


def block_roots(linked: np.ndarray, left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The smallest node that each node of a block reaches within it, for rows (``left``) and columns (``right``).

    An edge from each node to it keeps the block's groups whole, with one edge for a node instead of all links.
    """
    top = np.iinfo(np.int64).max
    rows, columns = left.copy(), right.copy()
    while True:
        columns = np.minimum(columns, np.where(linked, rows[:, None], top).min(axis=0, initial=top))
        reached = np.minimum(rows, np.where(linked, columns[None, :], top).min(axis=1, initial=top))
        if (reached == rows).all():
            return rows, columns
        rows = reached
