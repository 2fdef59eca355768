"""BPE against the tokenizers library, and exact round trips."""

from __future__ import annotations

import json
import os
import random

import pytest

from labelflow.llm import bpe

tokenizers = pytest.importorskip("tokenizers")


@pytest.fixture(scope="module")
def tokenizer_file():
    if not os.environ.get("TOKENIZER_DIR"):
        pytest.skip("TOKENIZER_DIR is not set")
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def texts():
    rng = random.Random(8)
    odd = ["'s", "'ll", "'", " ", "  ", "\n", "\t", "\x1c", "\x85", "\xa0", " ", "᠎", "​", "é", "é", "²", "½", "٣", "Ⅷ", "ß",
           "日本", "🙂", "👩‍👩", "_", "#", "12", "the", " of", "Hello", "<|endoftext|>", "<|", "ª", "×", "\0", "﻿", "ʰ", "ǆ", "ͅ"]
    rows = ["".join(rng.choice(odd) for _ in range(rng.randrange(25))) for _ in range(4000)]
    return [*rows, "", "a" * 20_000, "ab" * 5_000 + "!", "The quick brown fox", " " * 3000, "the the the"]


def test_same_ids_as_the_library(tmp_path, tokenizer_file):
    library = tokenizers.Tokenizer.from_file(tokenizer_file)
    with open(tokenizer_file, encoding="utf-8") as f:
        data = bpe.codec_bytes(json.load(f), [" of", "Hello", "Hell", "é", "the", " the"])
    (tmp_path / "codec").write_bytes(data)
    codec = bpe.Codec(str(tmp_path / "codec"))
    for text in texts():
        ids = library.encode(text, add_special_tokens=False).ids
        assert codec.encode(text).tolist() == ids, repr(text[:80])
        assert codec.decode(ids) == library.decode(ids, skip_special_tokens=False) == text


def test_automaton_holds_exactly_its_words(tmp_path, tokenizer_file):
    rng = random.Random(1)
    words = {"".join(rng.choice("abc") for _ in range(rng.randrange(1, 7))) for _ in range(300)}
    with open(tokenizer_file, encoding="utf-8") as f:
        tokenizer = json.load(f)
    vocabulary = tokenizer["model"]["vocab"]
    (tmp_path / "codec").write_bytes(bpe.codec_bytes(tokenizer, words))
    codec = bpe.Codec(str(tmp_path / "codec"))
    for word in {"".join(rng.choice("abcd") for _ in range(rng.randrange(1, 7))) for _ in range(3000)} | words:
        held = word in words or word in vocabulary
        want = tuple(codec.merger.merge(word.encode())) if held else None
        assert codec.look_up(word.encode()) == want
    assert len(codec.finals) < len({w[:i] for w in vocabulary for i in range(len(w) + 1)}) / 2


def test_round_trip(spark, tokenizer_file):
    rows = [(i, t) for i, t in enumerate(texts()[:300])] + [(None, None), (1, "x"), (1, "x")]
    docs = spark.createDataFrame([(*r, "clash") for r in rows], "doc_id long, text string, word string")
    assert bpe.frequent_words(docs.where("text = 'x'"), limit=5) == ["x"]
    codec = bpe.build_codec(spark, tokenizer_file, bpe.frequent_words(docs, limit=20))
    out = bpe.decode(bpe.encode(docs, codec), codec).collect()
    assert [r.decoded for r in out] == [r[1] or "" for r in rows]
    empty = docs.limit(0)
    assert bpe.encode(empty, codec).count() == 0
