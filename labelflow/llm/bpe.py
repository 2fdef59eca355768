"""Byte-level BPE over a corpus, with a compiled lexicon of frequent words.

A tokenizer's vocabulary lists the words that were frequent enough to get ids of their own.
``codec_bytes`` encodes these, and any words that the caller adds, once and compiles them into a minimal
acyclic transducer: words share their beginnings and endings as states of an automaton, each word has its
number by the words that branch off before it, and the number leads to its ids. The automaton, the merge
table and the bytes of every id are one flat file. Spark hands it to each executor, whose Python workers
map it into memory and share its pages.

``encode`` splits a text into words as the tokenizer does and looks them up. Words that the lexicon lacks
are merged exactly by the tokenizer's merge table and remembered by the worker for a while, so the lexicon
changes the speed and never the ids. ``decode`` gives the text back. For a corpus that is encoded again and
again, ``frequent_words`` counts the words to add.

A null text encodes as an empty one, and null ids decode to an empty text. Added tokens, such as an end
of text marker, are recognised inside texts, as the tokenizer does by default. Rows are encoded one by
one. Words of any length take time in proportion to n log n.
"""

from __future__ import annotations

import heapq
import json
import mmap
import os
import re
import struct
import tempfile
from collections import Counter
from collections.abc import Iterable, Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pandas as pd
import pyarrow as pa
import regex
from pyspark import SparkFiles
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, StructField, StructType

#: Counted words to add to the lexicon, and words that a worker remembers besides.
LEXICON_WORDS, MEMO_WORDS = 100_000, 400_000
#: Texts whose ids are passed on at once, and words that a worker remembers meanwhile.
PIECE_TEXTS, PIECE_WORDS = 256, 100_000
#: Bytes of a word up to which a plain search for the next merge is faster than a queue.
SHORT_WORD = 32

_WORD = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")
# The same split for Latin texts, in the faster module; its classes differ on the characters in _NOT_LATIN.
_LATIN_WORD = re.compile(r"'(?:[stmd]|re|ve|ll)| ?[^\W\d_]+| ?\d+| ?(?:[^\s\w]|_)+|\s+(?!\S)|\s+")
_NOT_LATIN = re.compile("[\x1c-\x1f²³¹¼-¾ɐ-\U0010ffff]")


def split_words(text: str) -> list[str]:
    """The pieces of a text that are merged on their own."""
    return (_WORD if _NOT_LATIN.search(text) else _LATIN_WORD).findall(text)


def byte_letters() -> dict[str, int]:
    """The printable character that stands for each byte in the tokenizer's file, by character."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    rest = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(rest)}


class Merger:
    """Exact merges: ``byte_ids`` by byte, ``merges`` as rows (left, right, merged) from first to last."""

    def __init__(self, byte_ids: list[int], merges: Iterable[tuple[int, int, int]]):
        self.byte_ids = byte_ids
        self.ranks, self.merged = {}, []
        for rank, (left, right, new) in enumerate(merges):
            self.ranks[left, right] = rank
            self.merged.append(new)

    def merge(self, word: bytes) -> list[int]:
        """Merges the pair of lowest rank, the leftmost of equal ones, until no pair is left."""
        ids = [self.byte_ids[b] for b in word]
        return self._merge_short(ids) if len(ids) <= SHORT_WORD else self._merge_long(ids)

    def _merge_short(self, ids: list[int]) -> list[int]:
        rank, none = self.ranks.get, len(self.merged)
        ranks = [rank(pair, none) for pair in zip(ids, ids[1:])]
        while ranks and (best := min(ranks)) < none:
            i = ranks.index(best)
            ids[i:i + 2] = [self.merged[best]]
            del ranks[i]
            if i:
                ranks[i - 1] = rank((ids[i - 1], ids[i]), none)
            if i < len(ranks):
                ranks[i] = rank((ids[i], ids[i + 1]), none)
        return ids

    def _merge_long(self, ids: list[int]) -> list[int]:
        after = [*range(1, len(ids)), -1]
        before = [*range(-1, len(ids) - 1)]
        queue = [(rank, i) for i, pair in enumerate(zip(ids, ids[1:])) if (rank := self.ranks.get(pair)) is not None]
        heapq.heapify(queue)
        while queue:
            rank, i = heapq.heappop(queue)
            j = after[i] if ids[i] is not None else -1
            if j < 0 or self.ranks.get((ids[i], ids[j])) != rank:
                continue
            ids[i], ids[j] = self.merged[rank], None
            after[i] = after[j]
            if after[j] >= 0:
                before[after[j]] = i
            for a, b in ((before[i], i), (i, after[i])):
                if a >= 0 and b >= 0 and (new := self.ranks.get((ids[a], ids[b]))) is not None:
                    heapq.heappush(queue, (new, a))
        return [i for i in ids if i is not None]


def compile_words(words: list[bytes]) -> tuple[bytes, list[int], list[int], list[int], bytes]:
    """A minimal acyclic automaton of sorted, distinct words.

    Returns the label of each edge, each state's first edge, each edge's target, the number of words
    that come before those behind each edge in its state, and whether each state ends a word. State 0 is the start.
    """
    known: dict[tuple, int] = {}
    states: list[tuple] = []
    sizes: list[int] = []
    path: list[list] = [[False, []]]  # from the start to the last word's end: ends a word, finished edges

    def close(depth: int) -> None:
        while len(path) > depth + 1:
            final, edges = path.pop()
            state = (final, tuple(edges))
            if state not in known:
                known[state] = len(states)
                states.append(state)
                sizes.append(final + sum(sizes[t] for _, t in edges))
            path[-1][1].append((last[len(path) - 1], known[state]))

    last = b""
    for word in words:
        same = len(os.path.commonprefix([last, word]))
        close(same)
        path.extend([False, []] for _ in range(len(word) - same))
        path[-1][0] = True
        last = word
    close(0)
    states.append((path[0][0], tuple(path[0][1])))
    labels, first, target, skipped, finals = bytearray(), [], [], [], bytearray()
    number = {old: new for new, old in enumerate(reversed(range(len(states))))}
    for final, edges in reversed(states):
        first.append(len(labels))
        finals.append(final)
        count = int(final)
        for label, to in edges:
            labels.append(label)
            target.append(number[to])
            skipped.append(count)
            count += sizes[to]
    return bytes(labels), [*first, len(labels)], target, skipped, bytes(finals)


def _pack(parts: list[bytes | list[int]]) -> bytes:
    """Parts one after another, each on a multiple of 4 bytes, behind a table of their places."""
    raw = [p if isinstance(p, bytes) else np.asarray(p, np.int32).tobytes() for p in parts]
    at, places = 4 + 8 * len(raw), []
    for p in raw:
        places += [at, len(p)]
        at += len(p) + -len(p) % 4
    return b"".join([struct.pack(f"<{1 + len(places)}i", len(raw), *places), *(p + bytes(-len(p) % 4) for p in raw)])


class Codec:
    """Encodes and decodes single texts from a codec file that is mapped into memory."""

    def __init__(self, path: str):
        with open(path, "rb") as f:
            self.map = mmap.mmap(f.fileno(), 0, access=mmap.ACCESS_READ)
        view = memoryview(self.map)
        n = struct.unpack_from("<i", self.map)[0]
        places = struct.unpack_from(f"<{2 * n}i", self.map, 4)
        parts = [view[a:a + size] for a, size in zip(places[::2], places[1::2])]
        self.labels = bytes(parts[0])
        self.first, self.target, self.skipped = (p.cast("i") for p in parts[1:4])
        self.finals = parts[4]
        self.outputs_at, self.outputs = (p.cast("i") for p in parts[5:7])
        byte_ids, merges, bytes_at = (p.cast("i") for p in parts[7:10])
        self.merger = Merger(list(byte_ids), zip(merges[::3], merges[1::3], merges[2::3]))
        self.pieces = [bytes(parts[10][a:b]) for a, b in zip(bytes_at, bytes_at[1:])]
        added = json.loads(bytes(parts[11]))
        self.added = {text: (i,) for text, i in added.items()}
        self.added_pattern = re.compile("(" + "|".join(map(re.escape, sorted(added, key=len, reverse=True))) + ")") if added else None
        self.memo: dict[str, tuple[int, ...]] = {}

    def look_up(self, word: bytes) -> tuple[int, ...] | None:
        """The ids of a word of the lexicon; None for any other word."""
        state = number = 0
        find, first, skipped, target = self.labels.find, self.first, self.skipped, self.target
        for label in word:
            edge = find(label, first[state], first[state + 1])
            if edge < 0:
                return None
            number += skipped[edge]
            state = target[edge]
        if not self.finals[state]:
            return None
        return tuple(self.outputs[self.outputs_at[number]:self.outputs_at[number + 1]])

    def _learn(self, words: list[str]) -> None:
        if len(self.memo) > MEMO_WORDS:
            self.memo.clear()
        for word in set(words).difference(self.memo):
            raw = word.encode()
            self.memo[word] = self.look_up(raw) or tuple(self.merger.merge(raw))

    def _plain(self, text: str) -> Iterator[int]:
        words = split_words(text)
        try:
            return chain.from_iterable([self.memo[w] for w in words])
        except KeyError:
            self._learn(words)
            return chain.from_iterable([self.memo[w] for w in words])

    def encode(self, text: str | None) -> np.ndarray:
        """The ids of a text."""
        if not text:
            return np.empty(0, np.int32)
        if self.added_pattern is None or not self.added_pattern.search(text):
            return np.fromiter(self._plain(text), np.int32)
        parts = self.added_pattern.split(text)
        return np.fromiter(chain.from_iterable(
            self.added[p] if i % 2 else self._plain(p) for i, p in enumerate(parts)), np.int32)

    def decode(self, ids: Iterable[int] | None) -> str:
        """The text of ids; bytes that are no UTF-8 become replacement characters."""
        if ids is None:
            return ""
        ids = ids.tolist() if isinstance(ids, np.ndarray) else ids
        return b"".join(map(self.pieces.__getitem__, ids)).decode("utf-8", "replace")


@lru_cache(maxsize=1)
def shared_codec(name: str) -> Codec:
    """The codec that ``share_codec`` handed out, opened once in each Python worker."""
    return Codec(SparkFiles.get(name))


def _count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    counts: Counter[str] = Counter()
    for batch in batches:
        for text in batch.iloc[:, 0]:
            if text:
                counts.update(split_words(text))
        if len(counts) > LEXICON_WORDS:
            yield pd.DataFrame(counts.items(), columns=["word", "n"])
            counts.clear()
    yield pd.DataFrame(counts.items(), columns=["word", "n"])


def frequent_words(docs: DataFrame, text: str = "text", *, limit: int = LEXICON_WORDS) -> list[str]:
    """The ``limit`` most frequent words of all texts; ties go to the first in code point order."""
    counts = docs.select(text).mapInPandas(_count, "word string, n bigint").groupBy("word").agg(F.sum("n").alias("n"))
    return [r.word for r in counts.where("n > 1").orderBy(F.desc("n"), "word").limit(limit).select("word").collect()]


def codec_bytes(tokenizer: dict, words: Iterable[str]) -> bytes:
    """The codec file of a tokenizer (its parsed JSON) with the vocabulary's words and ``words``."""
    letters, vocab = byte_letters(), tokenizer["model"]["vocab"]
    pieces = [b""] * (1 + max([*vocab.values(), *(t["id"] for t in tokenizer["added_tokens"])]))
    for token, i in vocab.items():
        pieces[i] = bytes(letters[c] for c in token)
    added = {t["content"]: t["id"] for t in tokenizer["added_tokens"]}
    for token, i in added.items():
        pieces[i] = token.encode()
    byte_ids = [vocab[c] for c, _ in sorted(letters.items(), key=lambda x: x[1])]
    pairs = [m.split(" ") if isinstance(m, str) else m for m in tokenizer["model"]["merges"]]
    merges = [(vocab[a], vocab[b], vocab[a + b]) for a, b in pairs]
    merger = Merger(byte_ids, merges)
    known = (p.decode("utf-8", "ignore") for p in pieces)
    lexicon = sorted({w.encode() for w in [*known, *words] if w and split_words(w) == [w]})
    outputs = [merger.merge(w) for w in lexicon]
    return _pack([
        *compile_words(lexicon), list(np.cumsum([0, *map(len, outputs)])), list(chain.from_iterable(outputs)),
        byte_ids, list(chain.from_iterable(merges)), list(np.cumsum([0, *map(len, pieces)])), b"".join(pieces),
        json.dumps(added).encode(),
    ])


def build_codec(spark: SparkSession, tokenizer_file: str, words: Iterable[str] = ()) -> str:
    """Compiles a codec and hands it to all executors; returns its name for the other functions."""
    with open(tokenizer_file, encoding="utf-8") as f:
        return share_codec(spark, codec_bytes(json.load(f), words))


def share_codec(spark: SparkSession, data: bytes) -> str:
    """Hands a codec file to all executors, present and future; Spark serves it while the session lasts."""
    with tempfile.NamedTemporaryFile(prefix="codec-", suffix=".bin", delete=False) as f:
        f.write(data)
    spark.sparkContext.addFile(f.name)
    return os.path.basename(f.name)


def encode(docs: DataFrame, codec: str, text: str = "text", ids: str = "ids") -> DataFrame:
    """Adds the ids of each text.

    Ids are passed on for a few texts at a time, and the worker soon forgets the words that it merged: workers live on
    after this step, beside those of others.
    """
    docs = docs.drop(ids)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens = shared_codec(codec)
        for batch in batches:
            for start in range(0, batch.num_rows, PIECE_TEXTS):
                piece = batch.slice(start, PIECE_TEXTS)
                found = [tokens.encode(t.as_py()) for t in piece.column(text)]
                ends = pa.array(np.cumsum([0, *map(len, found)]), pa.int32())
                column = pa.ListArray.from_arrays(ends, pa.array(np.concatenate(found), pa.int32()))
                yield pa.RecordBatch.from_arrays([*piece.columns, column], names=[*piece.schema.names, ids])
                if len(tokens.memo) > PIECE_WORDS:
                    tokens.memo.clear()

    return docs.mapInArrow(run, StructType([*docs.schema.fields, StructField(ids, ArrayType(IntegerType()))]))


def decode(docs: DataFrame, codec: str, ids: str = "ids", text: str = "decoded") -> DataFrame:
    """Adds the text of each row's ids."""
    def run(rows: pd.Series) -> pd.Series:
        return pd.Series([shared_codec(codec).decode(r) for r in rows], dtype=object)

    return docs.withColumn(text, F.pandas_udf(run, "string")(F.col(ids)))
