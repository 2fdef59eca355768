"""Turns raw documents into a tokenised, mixed training corpus.

Each stage takes (spark, docs, data_dir) and returns the documents that it keeps, with their columns; the
last adds the token ids. ``run`` writes every stage as Parquet and reads it back for the next one.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from labelflow.llm import bpe, minhash, mixing, pii, quality_rules
from labelflow.llm.staging import staged


def good_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drops what the quality rules reject."""
    return quality_rules.judge(docs).where("kept").select(docs.columns)


def distinct_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keeps one row of each group of near copies, whether or not its doc_id is null or repeated."""
    rows = docs.withColumn("_row", F.xxhash64("doc_id", "text"))
    kept = minhash.near_duplicates(rows.select(F.col("_row").alias("doc_id"), "text")).where("kept")
    kept = staged(kept.select(F.col("doc_id").alias("_row")).distinct(), "kept")
    return rows.join(kept, "_row").dropDuplicates(["_row", "doc_id"]).select(docs.columns)


def private_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Masks personal data."""
    return pii.mask_pii(docs)


def mixed_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Repeats or drops documents until the sources have their target weights."""
    return mixing.mixed_documents(docs)


def tokenised_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Adds the token ids of each text, by the byte-level tokenizer in the folder that TOKENIZER_DIR names."""
    codec = bpe.build_codec(spark, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    return bpe.encode(docs, codec)


STAGES = [
    ("quality rules", good_documents),
    ("near duplicates", distinct_documents),
    ("personal data", private_documents),
    ("source mixing", mixed_documents),
    ("tokens", tokenised_documents),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the documents of ``data_dir``."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = staged(stage(spark, docs, data_dir), f"corpus-{name.replace(' ', '-')}")
    return docs
