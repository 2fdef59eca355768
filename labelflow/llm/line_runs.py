"""Removes lines that many documents share: headers, menus, notices.

Lines are counted in levelled sorted runs, so a corpus can grow by batches without counting its old documents
again. A run is a Parquet folder of (key, n): the hash of a line and how many documents hold it, sorted by key.
Each new batch counts its own lines, leaves out those that a run already shows to be frequent (an anti-join
of two sorted sides) and adds the rest as a run of level 0. As soon as a level holds ``fan_out`` runs, they
are merged into one of the next level, so a line's count is spread over few runs.

Lines are compared without white space at their ends and with A-Z lower-cased, by a 64-bit hash. Lines shorter than
``min_length`` after that are never counted or dropped. Each row is a document: a repeated row counts again.
A null or empty text is one empty line. An empty table gives no rows and an empty run.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from labelflow.config import new_work_dir
from labelflow.llm.staging import staged
from labelflow.llm.text import BLANKS, lower_ascii


def line_keys(text: Column, min_length: int = 1) -> Column:
    """A hash for each line of a text, in order; null for a line with fewer than ``min_length`` characters."""
    lines = F.split(lower_ascii(F.coalesce(text, F.lit(""))), "\n")
    stripped = F.transform(lines, lambda line: F.btrim(line, F.lit(BLANKS)))
    return F.transform(stripped, lambda line: F.when(F.length(line) >= min_length, F.xxhash64(line)))


class LineRuns:
    """Sorted runs of line counts in a fresh folder, by level."""

    def __init__(self, spark: SparkSession, min_documents: int = 10, fan_out: int = 4):
        self.spark, self.min_documents, self.fan_out = spark, min_documents, fan_out
        self.folder = new_work_dir(spark, "line-runs")
        self.levels: list[list[str]] = [[]]
        self._written = 0

    def _read(self, paths: list[str]) -> DataFrame:
        return self.spark.read.schema("key bigint, n bigint").parquet(*paths)

    def _write(self, counts: DataFrame, level: int) -> None:
        path = f"{self.folder}/level-{level}/run-{self._written}"
        counts.select("key", "n").sortWithinPartitions("key").write.parquet(path)
        self._written += 1
        if level == len(self.levels):
            self.levels.append([])
        self.levels[level].append(path)

    def add(self, keys: DataFrame) -> None:
        """Counts the lines of a batch, given as one array ``keys`` per document, and adds them as a run."""
        counts = keys.select(F.explode(F.array_distinct("keys")).alias("key")).where("key is not null")
        counts = counts.groupBy("key").agg(F.count("*").alias("n"))
        known = [path for level in self.levels for path in level]
        if known:
            settled = self._read(known).where(F.col("n") >= self.min_documents)
            counts = counts.join(settled, "key", "left_anti")
        self._write(counts, 0)
        for level, runs in enumerate(self.levels):  # a merge may fill the level that comes next
            if len(runs) >= self.fan_out:
                self._write(self._read(runs).groupBy("key").agg(F.sum("n").alias("n")), level + 1)
                runs.clear()

    def frequent(self) -> DataFrame:
        """Keys of the lines that at least ``min_documents`` documents hold."""
        runs = self._read([path for level in self.levels for path in level])
        return runs.groupBy("key").agg(F.sum("n").alias("n")).where(F.col("n") >= self.min_documents).select("key")


@F.pandas_udf(StringType())
def _without_lines(texts: pd.Series, dropped: pd.Series) -> pd.Series:
    def rest(text, places):
        if text is None:
            return None
        gone = set(places)
        return "\n".join(line for place, line in enumerate(text.split("\n")) if place not in gone)

    return pd.Series([rest(*pair) for pair in zip(texts, dropped, strict=True)], dtype=object)


def drop_frequent_lines(documents: DataFrame, min_documents: int = 10, min_length: int = 1, batches: int = 4,
                        fan_out: int = 3) -> DataFrame:
    """Documents (doc_id, text) without the lines that ``min_documents`` of them share.

    Returns doc_id, text (what is left; empty if nothing is), ``n_lines`` before dropping and ``n_dropped``.
    The table is counted in ``batches``; then every document is judged by the counts of all.
    """
    docs = documents.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    docs = docs.withColumn("row", F.xxhash64("text"))  # equal rows lose equal lines, so they may share a key
    lines = staged(docs.select("doc_id", "row", line_keys(F.col("text"), min_length).alias("keys")), "line-keys")
    runs = LineRuns(docs.sparkSession, min_documents, fan_out)
    for batch in range(batches):
        runs.add(lines.where(F.pmod("row", F.lit(batches)) == batch))
    frequent = staged(runs.frequent(), "frequent-lines")

    hits = lines.select("doc_id", "row", F.posexplode("keys").alias("place", "key")).join(frequent, "key", "left_semi")
    hits = hits.groupBy("doc_id", "row").agg(F.collect_set("place").alias("dropped"))
    same = docs.doc_id.eqNullSafe(hits.doc_id) & (docs.row == hits.row)
    judged = docs.join(hits, same, "left").select(docs.doc_id, "text", "dropped")
    return judged.select(
        "doc_id", F.coalesce(_without_lines(F.when(F.isnotnull("dropped"), F.col("text")), "dropped"), "text").alias("text"),
        (F.regexp_count("text", F.lit("\n")) + 1).cast("bigint").alias("n_lines"),
        F.when(F.isnotnull("dropped"), F.size("dropped")).otherwise(0).cast("bigint").alias("n_dropped"))
