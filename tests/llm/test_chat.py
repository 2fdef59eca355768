"""Chat examples: exact round trips and the prefix rule, on made-up turns."""

from __future__ import annotations

import random

from labelflow.llm import chat


def test_escape_is_reversible():
    rng = random.Random(1)
    parts = [*chat.CONTROL, "\\", "<", "[", "s>", "a", "\n", "|>", "</"]
    for _ in range(5000):
        text = "".join(rng.choice(parts) for _ in range(rng.randrange(12)))
        safe = chat.escape(text)
        assert chat.unescape(safe) == text
        assert not any(c in safe for c in chat.CONTROL), text


def test_every_reply_is_an_example(spark):
    rows = [(1, 0, "user", "a<|end|>"), (1, 1, "assistant", "b\\"), (1, 2, "user", None), (1, 3, "assistant", ""), (1, 4, "user", "z"),
            (2, 0, "user", "alone"), (None, 1, "assistant", "n"), (None, 0, None, "m"), (3, 0, "assistant", "r"), (3, 0, "assistant", "r")]
    out = chat.reply_examples(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")).collect()
    got = {}
    for r in out:
        got.setdefault(r.conv_id, []).append((chat.read_turns(r.text), chat.unescape(r.text[r.loss_start:r.loss_end])))
    one = [("user", "a<|end|>"), ("assistant", "b\\"), ("user", ""), ("assistant", ""), ("user", "z")]
    assert got[1] == [(one[:2], "b\\"), (one[:4], ""), (one, "")]
    assert got[2] == [([("user", "alone")], "")]
    assert got[None] == [([("", "m"), ("assistant", "n")], "n")]
    assert [x[1] for x in got[3]] == ["r", "r"]


def test_long_conversation_and_empty_table(spark):
    schema = "conv_id long, turn long, role string, text string"
    rows = [(7, i, "assistant" if i % 2 else "user", "x" * 2000) for i in range(200)]
    out = chat.reply_examples(spark.createDataFrame(rows, schema))
    assert [len(chat.read_turns(r.text)) for r in out.collect()] == list(range(2, 201, 2))
    assert chat.reply_examples(spark.createDataFrame([], schema)).count() == 0
