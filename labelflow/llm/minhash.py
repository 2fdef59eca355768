"""Near-duplicate documents by fast similarity sketching, banding and exact verification.

A document is the set of its distinct shingles (runs of ``SHINGLE`` words, A-Z lower-cased); with fewer
words the whole text is one shingle. Two documents are linked when their sets' Jaccard similarity reaches
the threshold, and groups are the connected components of the links.

1. Sketch: each round throws all shingles of a set into bins; an empty bin keeps its smallest shingle. Long
   texts fill nearly all bins in the first round. Late rounds serve one bin each, so every coordinate is
   filled, and two sketches agree in a share of coordinates that is concentrated around the similarity.
2. Equal sets are one class from here on, so exact copies never form pairs.
3. Bands of the sketch are buckets. With 30 bands of 5, a pair at 0.8 misses every common bucket
   with a probability below 0.00001.
4. Each class is first compared with one hub, a member of most of its buckets. That joins nearly all of a
   large group of near copies at one comparison for each. What is then outside a bucket's main component
   is compared with all members of the bucket, in blocks of bounded size, so no pair that could join two
   components goes untested.
5. A link counts only if the full sets confirm it.

Texts that are null or have no words have no shingles and link with nothing. Rows without a doc_id take
part, but can't name a component. Rows that repeat a doc_id are judged row by row.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from labelflow.llm.graph import block_roots, components
from labelflow.llm.staging import staged

SHINGLE, PERCENT = 5, 80
BANDS, BAND_ROWS = 30, 5
#: Shingles, and sets, in a block that is compared at once.
BLOCK_ITEMS, BLOCK_SETS = 300_000, 3_000
_ONE = np.uint64(1)
_BASE = 0x9E3779B97F4A7C15


def _mix(x: np.ndarray) -> np.ndarray:
    """A bijective scrambling of 64-bit numbers."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


class _Powers:
    """Powers of an odd number and of its inverse modulo 2**64, as far as a text needs them."""

    def __init__(self):
        self.up = self.down = np.ones(1, np.uint64)

    def upto(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        if len(self.up) < n:
            size = max(n, 2 * len(self.up))
            steps = np.array([[_BASE], [pow(_BASE, -1, 1 << 64)]], np.uint64).repeat(size, axis=1)
            steps[:, 0] = 1
            self.up, self.down = np.cumprod(steps, axis=1, dtype=np.uint64)
        return self.up[:n], self.down[:n]


_POWERS = _Powers()


def shingles(text: str | None, size: int = SHINGLE) -> np.ndarray:
    """The sorted 64-bit hashes of a text's distinct shingles."""
    data = np.frombuffer((text or "").encode("utf-8", "replace").lower(), np.uint8)
    inside = np.zeros(len(data) + 2, np.int8)
    inside[1:-1] = (data != 32) & ((data < 9) | (data > 13))
    edges = np.flatnonzero(np.diff(inside))
    starts, ends = edges[::2], edges[1::2]
    if not len(starts):
        return np.empty(0, np.uint64)
    up, down = _POWERS.upto(len(data) + 1)
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum((data.astype(np.uint64) + _ONE) * up[:-1], out=sums[1:])
    words = _mix((sums[ends] - sums[starts]) * down[starts])
    size = min(size, len(words))
    out = np.full(len(words) - size + 1, size, np.uint64)
    for i in range(size):
        out = _mix(out * np.uint64(_BASE) + words[i:len(words) - size + 1 + i])
    return np.unique(out)


def sketch(items: np.ndarray, bins: int) -> np.ndarray:
    """A coordinate for each bin: one of the items, equal in two sets with the probability of their similarity."""
    out, empty = np.zeros(bins, np.uint64), np.ones(bins, bool)
    at, step = 0, 1
    while at < bins and empty.any():
        rounds = np.arange(at, min(bins, at + step), dtype=np.uint64)
        thrown = items[None, :] if not at else _mix(items[None, :] + rounds[:, None] * np.uint64(_BASE))
        place = (((thrown >> np.uint64(32)) * np.uint64(bins)) >> np.uint64(32)).ravel()
        # within a round the order of the thrown values is that of their bins, so the first in a bin is the smallest
        order = np.arange(len(items)) if not at else np.argsort(thrown, axis=1)
        order = (order + (np.arange(len(rounds)) * len(items))[:, None]).ravel()
        found, first = np.unique(place[order], return_index=True)
        new = empty[found]
        out[found[new]] = items[order[first[new]] % len(items)]
        empty[found] = False
        at, step = at + step, max(1, 2048 // len(items))
    for i in np.flatnonzero(empty).astype(np.uint64)[:, None]:
        out[i] = items[np.argmin(_mix(items + (i + np.uint64(bins)) * np.uint64(_BASE)))]
    return out


def _sketches(size: int):
    salts = _mix(np.arange(1, BANDS + 1, dtype=np.uint64))

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for text in batch.text:
                items = shingles(text, size)
                if not len(items):
                    rows.append((0, None, None))
                    continue
                keys = salts
                for column in sketch(items, BANDS * BAND_ROWS).reshape(BANDS, BAND_ROWS).T:
                    keys = _mix(keys * np.uint64(_BASE) + column)
                rows.append((len(items), hashlib.blake2b(items.tobytes(), digest_size=16).digest(), keys.view(np.int64)))
            out = pd.DataFrame(rows, columns=["n_shingles", "digest", "bands"])
            out.insert(0, "doc_id", batch.doc_id.astype("Int64"))
            out.insert(1, "content", batch.content)
            yield out

    return run


def _sets(size: int):
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for cls, digest, text in zip(batch.cls, batch.digest, batch.text, strict=True):
                items = shingles(text, size)
                if hashlib.blake2b(items.tobytes(), digest_size=16).digest() == digest:
                    rows.append((cls, items.view(np.int64)))
            yield pd.DataFrame(rows, columns=["cls", "items"])

    return run


def _likely(docs: DataFrame, wanted: DataFrame) -> DataFrame:
    """``docs`` without most of the rows that no wanted class names, so that few texts are shuffled to find the others.

    Each wanted row sets one of 2**24 bits, kept as at most 2**18 numbers whatever the corpus' size. Rows that meet a
    bit by chance stay; the exact join drops them.
    """
    def place(doc_id, content):
        key = F.xxhash64(F.col(doc_id).cast("bigint"), content)
        return F.shiftrightunsigned(key, 46), F.element_at(F.lit([1 << i if i < 63 else -1 << 63 for i in range(64)]), (F.pmod(key, F.lit(64)) + 1).cast("int"))

    number, bit = place("first_id", "first_content")
    marks = staged(wanted.groupBy(number.alias("_number")).agg(F.bit_or(bit).alias("_bits")), "marks")
    number, bit = place("doc_id", "content")
    return docs.join(F.broadcast(marks), number == F.col("_number")).where(F.col("_bits").bitwiseAND(bit) != 0).select(docs.columns)


def _confirmed(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs (a, b) whose full sets are similar enough."""
    a, b = (sets.select(F.col("cls").alias(c), F.col("items").alias(f"{c}_items")) for c in "ab")
    both = F.size(F.array_intersect("a_items", "b_items")).cast("bigint")
    met = pairs.join(a, "a").join(b, "b").withColumn("both", both)
    return met.where(100 * F.col("both") >= percent * (F.size("a_items") + F.size("b_items") - F.col("both"))).select("a", "b")


def _relabel(labels: DataFrame, links: DataFrame) -> DataFrame:
    """Labels after links between them; a label is the smallest class of its component."""
    a, b = (labels.select(F.col("cls").alias(c), F.col("label").alias(f"l{c}")) for c in "ab")
    joined = components(links.join(a, "a").join(b, "b").select(F.col("la").alias("a"), F.col("lb").alias("b")))
    return staged(labels.join(joined, F.col("label") == F.col("node"), "left").select(
        "cls", F.coalesce("component", "label").alias("label")), "labels")


def _by_hubs(members: DataFrame, labels: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Compares each class with the hub that it shares most buckets with; returns new labels."""
    hubs = members.groupBy("key").agg(F.min(F.struct(F.xxhash64("cls"), "cls")).alias("hub"))
    shared = members.join(staged(hubs.select("key", F.col("hub.cls").alias("hub")), "hubs"), "key").where("cls != hub")
    pairs = shared.groupBy("cls", "hub").agg(F.count("*").alias("n"))
    best = pairs.groupBy(F.col("cls").alias("a")).agg(F.max_by("hub", F.struct("n", "hub")).alias("b"))
    return _relabel(labels, _confirmed(staged(best, "pairs"), sets, percent))


def _common(left: list[np.ndarray], right: list[np.ndarray]) -> np.ndarray:
    """The sizes of all intersections between two lists of sets."""
    sizes = [len(x) for x in (*left, *right)]
    rows = np.repeat(np.arange(len(sizes)), sizes)
    _, column, count = np.unique(np.concatenate([*left, *right]), return_inverse=True, return_counts=True)
    shared = count[column] > 1
    rows, column = rows[shared], (np.cumsum(count > 1) - 1)[column[shared]]
    order = np.argsort(column, kind="stable")
    rows, column = rows[order], column[order]
    out = np.zeros((len(left), len(right)), np.float32)
    for start in range(0, int(column[-1]) + 1 if len(column) else 0, 4096):
        a, b = np.searchsorted(column, [start, start + 4096])
        part = np.zeros((len(sizes), 4096), np.float32)
        part[rows[a:b], column[a:b] - start] = 1
        out += part[:len(left)] @ part[len(left):].T
    return out


def _block_links(percent: int):
    def run(block: pd.DataFrame) -> pd.DataFrame:
        few, all_ = block[block.few], block[~block.few]
        if few.empty or all_.empty:
            return pd.DataFrame({"a": [], "b": []}, dtype=np.int64)
        common = _common(list(few["items"]), list(all_["items"]))
        either = few["items"].str.len().to_numpy()[:, None] + all_["items"].str.len().to_numpy()[None, :] - common
        ends = few.label.to_numpy(), all_.label.to_numpy()
        roots = block_roots(100 * common >= percent * either, *ends)
        return pd.DataFrame({"a": np.concatenate(ends), "b": np.concatenate(roots)}).query("a != b").drop_duplicates()

    return run


def _by_blocks(members: DataFrame, labels: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Compares, in every open bucket, all that is outside its main component with all members; returns new labels.

    A bucket is cut into blocks of at most about ``BLOCK_ITEMS`` shingles and ``BLOCK_SETS`` sets, and each task
    holds two of them.
    """
    known = members.join(labels, "cls").join(sets.select("cls", F.size("items").cast("bigint").alias("n")), "cls")
    # a set's part of a block, by its shingles or by its row
    load = F.greatest(F.col("n") / BLOCK_ITEMS, F.lit(1 / BLOCK_SETS))
    parts = known.groupBy("key", "label").agg(F.sum(load).alias("n"))
    buckets = parts.groupBy("key").agg(F.max_by("label", F.struct("n", "label")).alias("main"), F.max("n").alias("most"),
                                       F.sum("n").alias("all"), F.count("*").alias("labels")).where("labels > 1")
    buckets = staged(buckets.select("key", "main", F.greatest(F.ceil(F.col("all") - F.col("most")), F.lit(1)).alias("few_blocks"),
                                    F.ceil("all").alias("all_blocks")), "open")
    rows = members.join(labels, "cls").join(buckets, "key")

    def block(count):
        return F.pmod(F.xxhash64("cls"), F.col(count))

    few = rows.where("label != main").select(
        "key", "cls", "label", F.lit(True).alias("few"), block("few_blocks").alias("i"),
        F.explode(F.sequence(F.lit(0).cast("bigint"), F.col("all_blocks") - 1)).alias("j"))
    every = rows.select(
        "key", "cls", "label", F.lit(False).alias("few"),
        F.explode(F.sequence(F.lit(0).cast("bigint"), F.col("few_blocks") - 1)).alias("i"), block("all_blocks").alias("j"))
    links = few.union(every).join(sets, "cls").groupBy("key", "i", "j").applyInPandas(_block_links(percent), "a bigint, b bigint")
    joined = components(links)
    return labels.join(joined, F.col("label") == F.col("node"), "left").select("cls", F.coalesce("component", "label").alias("label"))


def _resolve(members: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Components of the classes in buckets (key, cls): cls and label."""
    labels = staged(members.select("cls").distinct().withColumn("label", F.col("cls")), "labels")
    labels = _by_hubs(members, labels, sets, percent)
    return staged(_by_blocks(members, labels, sets, percent), "labels")


def near_duplicates(docs: DataFrame, text: str = "text", *, shingle: int = SHINGLE, percent: int = PERCENT) -> DataFrame:
    """One row per document: doc_id, n_shingles, component_id (the group's smallest doc_id) and kept.

    ``kept`` marks the document that names its group; rows without a doc_id are kept when their group has no doc_id.
    """
    docs = docs.select("doc_id", F.col(text).alias("text"), F.xxhash64(text).alias("content"))
    rows = staged(docs.mapInPandas(_sketches(shingle), "doc_id bigint, content bigint, n_shingles bigint, digest binary, bands array<bigint>"), "sketches")
    classes = staged(
        rows.where("digest is not null").groupBy("digest").agg(F.min("doc_id").alias("first_id"), F.any_value("bands").alias("bands"),
                                                              F.coalesce(F.min_by("content", "doc_id"), F.min("content")).alias("first_content"))
        .withColumn("cls", F.monotonically_increasing_id()), "classes")
    entries = classes.select("cls", F.explode("bands").alias("key"))
    # near copies meet in many bands: of the buckets with equal members one is enough
    filled = entries.groupBy("key").agg(F.count("*").alias("n"), F.bit_xor(F.xxhash64("cls")).alias("who")).where("n > 1")
    shared = staged(filled.groupBy("n", "who").agg(F.min("key").alias("key")).select("key"), "buckets")
    members = staged(entries.join(shared, "key", "left_semi"), "members")
    wanted = staged(classes.join(members.select("cls").distinct(), "cls", "left_semi").select("cls", "digest", "first_id", "first_content"), "wanted")
    # the text of one row of each class; by its content too, as doc_id may be missing or repeated
    likely = _likely(docs, wanted)
    first = likely["doc_id"].eqNullSafe(wanted["first_id"]) & (likely["content"] == wanted["first_content"])
    texts = likely.join(wanted, first).select("cls", "digest", "text")
    sets = staged(texts.mapInPandas(_sets(shingle), "cls bigint, items array<bigint>").dropDuplicates(["cls"]), "sets")
    labels = _resolve(members, sets, percent)
    named = classes.select("cls", "digest", "first_id").join(labels, "cls", "left").withColumn("label", F.coalesce("label", "cls"))
    least = named.groupBy("label").agg(F.min("first_id").alias("component_id"))
    groups = staged(named.join(staged(least, "groups"), "label").select(F.col("digest").alias("d"), "component_id"), "groups")
    return (
        rows.join(groups, F.col("digest") == F.col("d"), "left")
        .withColumn("component_id", F.when(F.col("digest").isNull(), F.col("doc_id")).otherwise(F.col("component_id")))
        .select("doc_id", "n_shingles", "component_id", F.col("doc_id").eqNullSafe(F.col("component_id")).alias("kept"))
    )
