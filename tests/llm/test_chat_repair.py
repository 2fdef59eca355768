"""Cheapest repairs against all possible ones, and repaired turns. All turns are made up for the test."""

from __future__ import annotations

import itertools
import re

from labelflow.llm import chat_repair, queries


def every_repair(turns, most_inserts=3):
    """Cost and audit of each sequence of edits that gives a sound conversation, without any search order."""
    def extend(at, roles, cost, audit, inserts):
        if at == len(turns):
            if re.fullmatch("(s?(ua)+)?", roles):
                yield cost, audit
        else:
            role, fault = turns[at]
            yield from extend(at + 1, roles, cost + 3, audit + "D", inserts)
            if fault not in "bd":
                yield from extend(at + 1, roles + role, cost + (fault == "t"), audit + "K", inserts)
                for other in "ua":
                    yield from extend(at + 1, roles + other, cost + 2 + (fault == "t"), audit + "R", inserts)
        if inserts < most_inserts:
            for other in "ua":
                yield from extend(at, roles + other, cost + 2, audit + "I", inserts + 1)

    return extend(0, "", 0, "", 0)


def test_cheapest_edits_equal_the_least_of_all():
    kinds = ["s-", "u-", "a-", "x-", "ut", "ad"]
    for n in range(4):
        for turns in itertools.product(kinds, repeat=n):
            assert chat_repair.cheapest_edits(list(turns)) == min(every_repair(turns)), turns


def test_a_long_conversation_is_repaired_in_one_dive():
    cost, audit = chat_repair.cheapest_edits(["u-", "a-", "a-", "ut"] * 50_000)
    assert (cost, audit) == (5 * 50_000, "KKIKD" * 50_000)


CHATS = [
    (1, 0, "user", "Hello there."), (1, 1, "assistant", "Hi!"),
    (2, None, "system", "Be brief."), (2, 4, "user", "Why?"), (2, 4, "user", "Why?"), (2, 6, "assistant", "It rains\n"), (2, 7, "user", " \t"),
    (3, 1, None, None), (3, 2, "assistant", "Yes."),
    (None, 1, "user", "One?"), (None, 3, "assistant", "Two."), (4, 1, "user", "\n"), (5, 1, "assistant", "A."), (5, 2, "", "B."),
]


def test_faults_repairs_and_turns(spark):
    turns = spark.createDataFrame(CHATS, "conv_id bigint, turn bigint, role string, text string").selectExpr("*", "'x' audit", "1 place")
    found, repaired = chat_repair.repair(turns)
    assert {r.conv_id: tuple(r)[1:] for r in found.collect()} == {
        1: (0, 0, 0, 0, 0, "KK"), 2: (1, 1, 1, 1, 7, "KKDKD"), 3: (1, 0, 0, 1, 5, "DIK"), None: (0, 0, 0, 0, 0, "KK"),
        4: (1, 0, 0, 0, 3, "D"), 5: (0, 0, 0, 1, 4, "RR")}
    told = {}
    for r in sorted(repaired.collect(), key=lambda r: r.place):
        told.setdefault(r.conv_id, []).append((r.role, r.text))
    assert told[2] == [("system", "Be brief."), ("user", "Why?"), ("assistant", "It rains\n")]
    assert told[3] == [("user", ""), ("assistant", "Yes.")]
    assert told[None] == [("user", "One?"), ("assistant", "Two.")]
    assert 4 not in told and [role for role, _ in told[5]] == ["user", "assistant"]
    report = {r.conv_id: r for r in queries.chat_repairs(turns).collect()}
    assert {conv: r.gaps for conv, r in report.items()} == {1: 0, 2: 1, 3: 0, None: 1, 4: 0, 5: 0}
    assert report[4].repaired_sha256 == queries.hashlib.sha256(b"").hexdigest()
    assert report[2].repaired_sha256 == queries.hashlib.sha256(b"system:Be brief.\nuser:Why?\nassistant:It rains\n").hexdigest()


def test_no_conversations(spark):
    empty = spark.createDataFrame([], "conv_id bigint, turn bigint, role string, text string")
    assert queries.chat_repairs(empty).count() == 0
