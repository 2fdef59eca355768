"""Chat transcripts as training examples, one per reply.

Every assistant turn becomes an example of its own: all turns before it as context, then the reply, which
alone is trained on. Turns that follow the last reply end in a row without anything to train, so the
output holds every conversation in full.

Template: ``<|turn|>role<|text|>text<|end|>`` per turn. Control strings of this and other common templates
are broken up inside texts by a backslash, and backslashes are doubled, so ``read_turns`` gives back
exactly what went in.

A conversation's turns are ordered by ``turn`` (null first), then role and text. They pass through one
task as a sorted stream that Spark may spill; only the running conversation is held, which its last
example contains anyway. Null texts and roles read back as empty. Rows without a conv_id form one
conversation. Repeated rows are repeated turns. An empty table gives no examples.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

TURN, TEXT, END = "<|turn|>", "<|text|>", "<|end|>"
#: Control strings of this template and of other common ones.
CONTROL = [TURN, TEXT, END, "<s>", "</s>", "[INST]", "[/INST]", "<<SYS>>", "<</SYS>>",
           "<|im_start|>", "<|im_end|>", "<|endoftext|>", "<|user|>", "<|assistant|>", "<|system|>"]

_RISKY = re.compile("|".join(map(re.escape, ["\\", *CONTROL])))
_TURNS = re.compile(f"{re.escape(TURN)}(.*?){re.escape(TEXT)}(.*?){re.escape(END)}", re.S)
#: Characters of examples that are passed on at a time.
BATCH_CHARS = 4_000_000

EXAMPLES = "conv_id bigint, example int, text string, loss_start int, loss_end int"


def escape(text: str) -> str:
    """Breaks up control strings and doubles backslashes."""
    return _RISKY.sub(lambda m: "\\\\" if m[0] == "\\" else f"{m[0][0]}\\{m[0][1:]}", text)


def unescape(text: str) -> str:
    """Undoes ``escape``."""
    return re.sub(r"\\(\\?)", r"\1", text)


def read_turns(formatted: str) -> list[tuple[str, str]]:
    """Role and text of each turn of a formatted example."""
    return [(unescape(r), unescape(t)) for r, t in _TURNS.findall(formatted)]


def _expand(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    rows, chars = [], 0
    current, parts, length, count, open_end = None, [], 0, 0, False

    def row(start, end):
        return (current[0], count, "".join(parts), start, end)

    for batch in batches:
        for conv, missing, role, text in zip(batch.conv_id, batch.missing, batch.role, batch.text, strict=True):
            key = (None if missing else conv,)
            if key != current:
                if open_end:
                    rows.append(row(length, length))
                    chars += length
                current, parts, length, count = key, [], 0, 0
            head, body = f"{TURN}{escape(role)}{TEXT}", escape(text)
            parts.append(f"{head}{body}{END}")
            start = length + len(head)
            length += len(parts[-1])
            open_end = role != "assistant"
            if not open_end:
                parts = ["".join(parts)]
                rows.append(row(start, start + len(body)))
                count += 1
                chars += length
            if chars > BATCH_CHARS:
                yield _frame(rows)
                rows, chars = [], 0
    if open_end:
        rows.append(row(length, length))
    if rows:
        yield _frame(rows)


def _frame(rows: list[tuple]) -> pd.DataFrame:
    frame = pd.DataFrame(rows, columns=["conv_id", "example", "text", "loss_start", "loss_end"])
    return frame.astype({"conv_id": "Int64"})


def reply_examples(turns: DataFrame) -> DataFrame:
    """Examples of conversations (conv_id, turn, role, text), a conversation's rows together and in order.

    ``loss_start`` and ``loss_end`` are the code points of ``text`` to train on; they are equal in a row
    that only holds the turns after the last reply.
    """
    ordered = (
        turns.select("conv_id", "turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
        .repartition("conv_id").sortWithinPartitions("conv_id", "turn", "role", "text")
    )
    return ordered.select(F.coalesce("conv_id", F.lit(0)).alias("conv_id"), F.isnull("conv_id").alias("missing"),
                          "role", "text").mapInPandas(_expand, EXAMPLES)
