"""Repairs the structure of conversations with the cheapest edits.

A sound conversation has an optional system turn, then user and assistant turns in alternation, ending with an
assistant's. A turn has at most one fault: ``blank`` (no visible character), ``duplicate`` (role and text occurred
before) or ``truncated`` (no `.`, `!` or `?` at the end). The edits and their costs:

- K, keep a turn: 0
- R, give it the role user or assistant: 2
- D, delete it: 3. Blank and duplicate turns must be deleted.
- I, insert a turn without text: 2

A truncated turn that stays costs 1 more. ``audit`` holds the letters of the edits in order; of equally cheap
audits, the first in ASCII order is chosen. A role counts by its first letter.

The search goes depth first over (turn, last role), see ``cheapest_edits``. It needs two letters for a turn, not
its text. Texts pass through tasks as sorted streams, so no task holds a conversation's texts. Turns are ordered by ``turn`` (null first), then role and the hash of the text. Null roles and texts
count as one space. Rows without a conv_id form one conversation. An empty table gives no rows.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from labelflow.llm.staging import staged
from labelflow.llm.text import BLANKS

REROLE, DELETE, INSERT, TRUNCATED = 2, 3, 2, 1
FAULTS = {"blank": "b", "duplicate": "d", "truncated": "t"}
#: What may follow each last role; "" is the start.
NEXT = {"": {"s": "s", "u": "u"}, "s": {"u": "u"}, "u": {"a": "a"}, "a": {"u": "u"}}
#: The role that an inserted or changed turn must take after each last role.
WANTED = {"": "u", "s": "u", "u": "a", "a": "u"}
ROLES = {"u": "user", "a": "assistant"}


def _edits(turn: str, last: str) -> list[tuple[str, int, str]]:
    """Edits that use up a turn (role and fault letter): letter, cost, last role afterwards."""
    role, fault = turn
    edits = [("D", DELETE, last)]
    if fault not in "bd":
        stays = TRUNCATED if fault == "t" else 0
        if role in NEXT[last]:
            edits.append(("K", stays, role))
        edits.append(("R", REROLE + stays, WANTED[last]))
    return edits


def _least_costs(turns: list[str]) -> list[dict[str, int]]:
    """For each turn and last role, the least that the rest of the conversation can cost."""
    after = {"": 0, "s": 2 * INSERT, "u": INSERT, "a": 0}
    bounds = [after]
    for turn in reversed(turns):
        used = {last: min(cost + after[role] for _, cost, role in _edits(turn, last)) for last in NEXT}
        once = {last: min(used[last], INSERT + used[WANTED[last]]) for last in NEXT}
        after = {last: min(used[last], INSERT + once[WANTED[last]]) for last in NEXT}  # a third insert never pays
        bounds.append(after)
    return bounds[::-1]


def cheapest_edits(turns: list[str]) -> tuple[int, str]:
    """Cost and audit of the cheapest repair of turns, each given by its role letter and fault letter.

    Depth-first branch and bound with an explicit stack. A branch is left as soon as its cost and the bound for
    its rest reach the best repair found so far, or if its place was reached as cheaply before. Of the branches at
    one place, the one with the least bound comes first, then the one with the first letter. So the first
    repair found among equally cheap ones is the first in ASCII order.
    """
    bounds = _least_costs(turns)
    best_cost, best_audit = None, ""
    reached: dict[tuple[int, str], int] = {}
    path: list[str] = []
    stack = [(bounds[0][""], 0, "", 0, 0, "")]
    while stack:
        bound, place, last, cost, depth, letter = stack.pop()
        if (best_cost is not None and bound >= best_cost) or cost >= reached.get((place, last), cost + 1):
            continue
        reached[place, last] = cost
        path[depth:] = [letter]
        if place == len(turns) and last in ("", "a"):
            best_cost, best_audit = cost, "".join(path)
            continue
        branches = [("I", INSERT, WANTED[last], place)]
        if place < len(turns):
            branches += [(*edit, place + 1) for edit in _edits(turns[place], last)]
        found = [(cost + more + bounds[to][role], to, role, cost + more, depth + 1, name) for name, more, role, to in branches]
        stack += sorted(found, key=lambda branch: (branch[0], branch[-1]), reverse=True)
    return best_cost, best_audit


def _prepared(turns: DataFrame) -> DataFrame:
    role, text = (F.coalesce(name, F.lit(" ")) for name in ("role", "text"))
    return turns.select("conv_id", "turn", role.alias("role"), text.alias("text"), F.xxhash64(text).alias("content"))


def with_faults(turns: DataFrame) -> DataFrame:
    """Each turn's first fault (or null) in ``fault``, without its text."""
    seen = F.row_number().over(Window.partitionBy("conv_id", "role", "content").orderBy(F.asc_nulls_first("turn")))
    end = F.substring(F.rtrim("text", F.lit(BLANKS)), -1, 1)
    light = _prepared(turns).select("conv_id", "turn", "role", "content", end.alias("end"))
    return light.withColumn("nth", seen).select("conv_id", "turn", "role", "content", "nth", F.when(F.col("end") == "", "blank").when(
        F.col("nth") > 1, "duplicate").when(~F.col("end").isin(".", "!", "?"), "truncated").alias("fault"))


AUDITS = "conv_id bigint, missing boolean, blank bigint, duplicate bigint, truncated bigint, illegal bigint, cost bigint, audit string"
LEGAL = {"su", "ua", "au"}


def _audit(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    def row():
        count = {fault: sum(turn[1] == letter for turn in turns) for fault, letter in FAULTS.items()}
        illegal = sum(one[0] + two[0] not in LEGAL for one, two in zip(turns, turns[1:]))
        return (*current, *count.values(), illegal, *cheapest_edits(turns))

    current, turns = None, []
    for batch in batches:
        rows = []
        for conv, missing, letters in zip(batch.conv_id, batch.missing, batch.letters, strict=True):
            if (conv, missing) != current:
                if current:
                    rows.append(row())
                current, turns = (conv, missing), []
            turns.append(letters)
        yield pd.DataFrame(rows, columns=[c.split()[0] for c in AUDITS.split(", ")])
    if current:
        yield pd.DataFrame([row()], columns=[c.split()[0] for c in AUDITS.split(", ")])


def audits(turns: DataFrame) -> DataFrame:
    """One row per conversation: turns by first fault, adjacent roles that don't fit, and the cheapest repair."""
    letter = F.coalesce(F.create_map(*[F.lit(x) for pair in FAULTS.items() for x in pair])[F.col("fault")], F.lit("-"))
    initial = F.rpad(F.substring("role", 1, 1), 1, " ")
    ordered = with_faults(turns).repartition("conv_id").sortWithinPartitions("conv_id", "turn", "role", "content", "nth")
    found = ordered.select(F.coalesce("conv_id", F.lit(0)).alias("conv_id"), F.isnull("conv_id").alias("missing"),
                           F.concat(initial, letter).alias("letters")).mapInPandas(_audit, AUDITS)
    return found.withColumn("conv_id", F.when(~F.col("missing"), F.col("conv_id"))).drop("missing")


REPAIRED = "conv_id bigint, missing boolean, place bigint, role string, text string"


def _repair(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    def inserted():
        nonlocal at, last, place
        while at < len(audit) and audit[at] == "I":
            at, last, place = at + 1, WANTED[last], place + 1
            rows.append((*current, place, ROLES[last], ""))

    current, audit, at, last, place = None, "", 0, "", 0
    for batch in batches:
        rows: list[tuple] = []
        for conv, missing, first, role, text in zip(batch.conv_id, batch.missing, batch.is_audit, batch.role, batch.text, strict=True):
            if first:  # the audit comes before the turns
                current, audit, at, last, place = (conv, missing), text, 0, "", 0
                inserted()
                continue
            edit, at = audit[at], at + 1
            if edit != "D":
                last = role[:1] if edit == "K" else WANTED[last]
                place += 1
                rows.append((*current, place, role if edit == "K" else ROLES[last], text))
            inserted()
        yield pd.DataFrame(rows, columns=[c.split()[0] for c in REPAIRED.split(", ")])


def repaired_turns(turns: DataFrame, found: DataFrame) -> DataFrame:
    """The turns after the edits of ``found`` (see ``audits``), a conversation's together and in order.

    Returns conv_id, ``place`` (1, 2, ... within the conversation), role and text.
    """
    heads = found.select("conv_id", F.col("audit").alias("text"), F.lit(True).alias("is_audit"))
    rows = _prepared(turns).withColumn("is_audit", F.lit(False)).unionByName(heads, allowMissingColumns=True)
    ordered = rows.repartition("conv_id").sortWithinPartitions("conv_id", F.desc("is_audit"), "turn", "role", "content")
    fixed = ordered.select(F.coalesce("conv_id", F.lit(0)).alias("conv_id"), F.isnull("conv_id").alias("missing"),
                           "is_audit", "role", "text").mapInPandas(_repair, REPAIRED)
    return fixed.withColumn("conv_id", F.when(~F.col("missing"), F.col("conv_id"))).drop("missing")


def repair(turns: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Audits and repaired turns of conversations (conv_id, turn, role, text)."""
    found = staged(audits(turns), "chat-audits")
    return found, repaired_turns(turns, found)
