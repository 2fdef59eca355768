"""Each corpus operator applied to its whole table: one function ``(spark, data_dir) -> DataFrame`` each."""

from __future__ import annotations

import hashlib
import os
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from labelflow.llm import bpe, chat, chat_repair, license_scan, license_texts, line_runs, minhash, mixing, pii, quality_model, quality_rules, url_filter, vector_codes, vectors
from labelflow.llm.staging import staged


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which documents pass the quality rules, with the counts that the rules use."""
    return quality_rules.judge(_table(spark, data_dir, "documents").select("doc_id", "text")).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept",
        "mean_word", "symbol_ratio", "dup_line_ratio", "stop_ratio")


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words each document gives to a mix that holds its sources in the proportions 3, 1, 2."""
    docs = mixing.with_sizes(_table(spark, data_dir, "documents").select("doc_id", "source", "text"))
    return mixing.mix(staged(docs.drop("text"), "mix-sizes")).select(
        "doc_id", "size", "source_size", "target", "taken", "source", "slot")


#: Host, start of the path, verdict.
URL_RULES = [
    ("org", "/", "allow"), ("example.org", "/es/", "block"), ("example.org", "/en/1", "block"),
    ("com", "/fr/", "allow"), ("com", "/de/", "block"),
]


def page_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which pages the URL rules allow or block."""
    rules = spark.createDataFrame(URL_RULES, "host string, path string, verdict string")
    return url_filter.judge_urls(_table(spark, data_dir, "pages").select("page_id", "url"), rules).select(
        "page_id", "host", "path", "rule", "verdict")


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where each document holds personal data: counts and a digest of plain finds, and every span."""
    def plain(kind):
        return F.size(F.filter("plain", lambda s: s.kind == kind))

    found = pii.find_pii(_table(spark, data_dir, "documents").select("doc_id", "text")).drop("text")
    found = found.withColumn("plain", F.filter("pii", lambda s: ~s.disguised))
    return found.select(
        "doc_id",
        *[plain(kind).cast("bigint").alias(f"n_{kind}") for kind in pii.KINDS],
        F.sha2(pii.span_list(F.col("plain")), 256).alias("base_sha256"),
        pii.span_list(F.col("pii")).alias("spans"),
    )


def learned_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """A learned quality score for every document; a third of the ids is held out of the training."""
    def held_out(key):
        return F.crc32(key.cast("string")) % 3 == 1

    labels = _table(spark, data_dir, "labels").where(~held_out(F.col("doc_id")))
    scored = quality_model.score_documents(_table(spark, data_dir, "documents"), labels)
    return scored.select("doc_id", F.coalesce(held_out(F.col("doc_id")), F.lit(False)).alias("held_out"), "score", "predicted")


CHAT_DIGESTS = ("conv_id bigint, n_turns bigint, turns_sha256 string, loss_chars bigint, loss_sha256 string, "
                "formatted_chars bigint, n_examples bigint")


def _read_back(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    # the last example of a conversation holds all its turns
    def digest():
        turns = chat.read_turns(last)
        told = "".join(f"{role}\n{text}\n" for role, text in turns)
        return (key[0], len(turns), hashlib.sha256(told.encode()).hexdigest(), loss_chars, loss.hexdigest(), chars, count)

    key, last, loss, loss_chars, chars, count = None, "", None, 0, 0, 0
    for batch in batches:
        done = []
        for conv, text, start, end in zip(batch.conv_id, batch.text, batch.loss_start, batch.loss_end, strict=True):
            conv = (None if pd.isna(conv) else int(conv),)
            if conv != key:
                if key:
                    done.append(digest())
                key, loss, loss_chars, chars, count = conv, hashlib.sha256(), 0, 0, 0
            trained = chat.unescape(text[int(start):int(end)])
            loss.update(trained.encode())
            last, loss_chars, chars, count = text, loss_chars + len(trained), chars + len(text), count + (end > start)
        yield _digests(done)
    if key:
        yield _digests([digest()])


def _digests(rows: list[tuple]) -> pd.DataFrame:
    return pd.DataFrame(rows, columns=[c.split()[0] for c in CHAT_DIGESTS.split(", ")]).astype({"conv_id": "Int64"})


def chat_digests(turns: DataFrame) -> DataFrame:
    """Every conversation as reply examples, read back: its turns, what is trained on, and the size."""
    # the examples of a conversation stay together and in order, so reading them back needs no shuffle
    return chat.reply_examples(turns).mapInPandas(_read_back, CHAT_DIGESTS)


def _told(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    # one digest for the turns of each conversation, which arrive together and in order
    current, digest = None, hashlib.sha256()
    for batch in batches:
        done = []
        for conv, place, role, text in zip(batch.conv_id.astype("Int64"), batch.place, batch.role, batch.text, strict=True):
            if place == 1:
                if current:
                    done.append((*current, digest.hexdigest()))
                current, digest = (conv,), hashlib.sha256()
            digest.update(f"{'' if place == 1 else chr(10)}{role}:{text}".encode())
        yield pd.DataFrame(done, columns=["conv_id", "repaired_sha256"]).astype({"conv_id": "Int64"})
    if current:
        yield pd.DataFrame([(*current, digest.hexdigest())], columns=["conv_id", "repaired_sha256"]).astype({"conv_id": "Int64"})


def chat_repairs(turns: DataFrame) -> DataFrame:
    """Each conversation's faults, its cheapest repair, and a digest of the repaired turns."""
    found, repaired = chat_repair.repair(turns)
    told = repaired.mapInPandas(_told, "conv_id bigint, repaired_sha256 string").withColumnRenamed("conv_id", "conv")
    missing = F.max("turn") - F.min("turn") + 1 - F.count_distinct("turn")
    gaps = turns.groupBy(F.col("conv_id").alias("id")).agg(F.coalesce(missing, F.lit(0)).cast("bigint").alias("gaps"))
    joined = found.join(gaps, found.conv_id.eqNullSafe(gaps.id)).join(told, found.conv_id.eqNullSafe(told.conv), "left")
    return joined.select("conv_id", "gaps", *[c.split()[0] for c in chat_repair.AUDITS.split(", ")[2:]],
                         F.coalesce("repaired_sha256", F.sha2(F.lit(""), 256)).alias("repaired_sha256"))


def document_tokens(spark: SparkSession, data_dir: str, tokenizer_file: str | None = None) -> DataFrame:
    """Every document encoded and decoded again: the number of tokens and digests of ids and text.

    ``tokenizer_file`` defaults to the byte-level tokenizer in the folder that TOKENIZER_DIR names.
    """
    docs = _table(spark, data_dir, "documents").select("doc_id", "text")
    codec = bpe.build_codec(spark, tokenizer_file or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))

    def round_trips(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        # ids live for one text at a time: only digests leave the worker
        tokens = bpe.shared_codec(codec)
        for batch in batches:
            rows = []
            for text in batch.text:
                ids = tokens.encode(text).tolist()
                rows.append((len(ids), hashlib.sha256(",".join(map(str, ids)).encode()).hexdigest(),
                             hashlib.sha256(tokens.decode(ids).encode()).hexdigest()))
            out = pd.DataFrame(rows, columns=["n_tokens", "ids_sha256", "decoded_sha256"])
            out.insert(0, "doc_id", batch.doc_id.astype("Int64").to_numpy())
            yield out

    return docs.mapInPandas(round_trips, "doc_id bigint, n_tokens bigint, ids_sha256 string, decoded_sha256 string")


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents that share at least 80% of their two-word shingles, with one kept of each group."""
    return minhash.near_duplicates(_table(spark, data_dir, "documents"), shingle=2, percent=80)


def similar_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of embeddings with a cosine of 0.9 or more, with one kept of each group."""
    return vectors.similar_vectors(_table(spark, data_dir, "embeddings"), threshold=0.9)


def license_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which documents hold which license, by a statement or its full text."""
    templates = spark.createDataFrame(license_texts.license_templates(), "license string, text string")
    return license_scan.find_licenses(_table(spark, data_dir, "documents"), templates)


def repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of each document without the lines that ten or more documents share."""
    rest = line_runs.drop_frequent_lines(_table(spark, data_dir, "documents"), min_documents=10, min_length=1)
    return rest.select("doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))


def compressed_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every embedding as four bytes, with the error that this makes for it and for all vectors of its label."""
    coded, books = vector_codes.code_vectors(_table(spark, data_dir, "embeddings"))
    digest = hashlib.sha256(",".join(str(int(x)) for x in books.ravel()).encode()).hexdigest()
    by_label = staged(coded.groupBy("label").agg(F.sum("error").alias("label_error")), "label-errors")
    code = F.array_join(F.transform("codes", lambda c: F.lower(F.lpad(F.hex(c), 2, "0"))), "")
    return coded.join(by_label, coded.label.eqNullSafe(by_label.label)).select(
        "vec_id", code.alias("code"), "error", "label_error", F.lit(digest).alias("codebooks_sha256"))
