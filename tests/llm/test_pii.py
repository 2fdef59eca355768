"""Personal data: the plain patterns against their literal regular expressions, and disguises by hand.

All names, numbers and addresses here are made up for the tests.
"""

from __future__ import annotations

import random
import re

import pytest

from labelflow.llm import pii


def luhn(digits):
    total = 0
    for i, d in enumerate(reversed(digits)):
        n = int(d) * (1 + i % 2)
        total += n - 9 if n > 9 else n
    return total % 10 == 0


def literal(text):
    """The patterns as they are defined, tried one after another."""
    found = [("email", *m.span()) for m in re.finditer(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", text)]
    found += [("ip", *m.span()) for m in re.finditer(r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", text)
              if all(int(p) <= 255 for p in m[0].split("."))]
    for m in re.finditer(r"[0-9]([\x20-]?[0-9])+", text):
        digits = re.sub("[^0-9]", "", m[0])
        if 13 <= len(digits) <= 19 and luhn(digits):
            found.append(("card", *m.span()))
    found += [("phone", *m.span()) for m in re.finditer(r"\+[0-9][\x20().0-9-]+[0-9]", text)
              if 9 <= len(re.sub("[^0-9]", "", m[0])) <= 15]
    return found


def test_plain_finds_equal_the_patterns():
    rng = random.Random(3)
    for alphabet in ("a@.-1 ", "12.5 -+(", "1@a.+ é", "0123456789 -"):
        for _ in range(4000):
            text = "".join(rng.choice(alphabet) for _ in range(rng.randrange(45)))
            assert pii.find_plain(text) == literal(text), repr(text)
    assert literal("4111 1111 1111 1111") == pii.find_plain("4111 1111 1111 1111") == [("card", 0, 19)]


@pytest.mark.parametrize("text, kind, cut", [
    ("write to jo.ann (at) mail [dot] example {dot} org today", "email", "jo.ann (at) mail [dot] example {dot} org"),
    ("write to ann at example dot org today", "email", "ann at example dot org"),
    ("write to ann at example.org today", "email", "ann at example.org"),
    ("write to ann at example.org today (or later)", "email", "ann at example.org"),
    ("write to ann\nat\texample.org today", "email", "ann\nat\texample.org"),
    ("é аnn＠example.org!", "email", "аnn＠example.org"),
    ("call plus one five five five two one two three four five six now", "phone",
     "plus one five five five two one two three four five six"),
    ("host １０.0.0.1 is up", "ip", "１０.0.0.1"),
    ("an\u200bn@exam\u200bple.org", "email", "an\u200bn@exam\u200bple.org"),
])
def test_disguises_map_back_to_the_source(text, kind, cut):
    start = text.index(cut)
    assert (kind, start, start + len(cut), True) in pii._all_spans(text)


def test_plain_finds_stay_and_clean_texts_have_none():
    text = "ann@example.org and bob at example dot org"
    assert [s[3] for s in pii._all_spans(text)] == [False, True]
    for clean in ("we met at noon (at the door) and dot the i", "one two, one two three", "", None, "Été à 10.5 at 3.4"):
        assert pii._all_spans(clean) == []


def test_long_runs_take_linear_time():
    for text in ("a" * 300_000, "1" * 300_000, "1." * 100_000, "@" * 100_000, "+1" * 100_000, "a@" * 100_000):
        pii._all_spans(text)


def test_columns(spark):
    rows = [(1, "mail ann@example.org now", "x"), (None, None, None), (2, "", "y"), (1, "mail ann@example.org now", "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, start string")
    found = pii.find_pii(docs).select("doc_id", pii.span_list(pii.F.col("pii")).alias("s")).collect()
    assert [(r.doc_id, r.s) for r in found] == [(1, "email:5:20"), (None, ""), (2, ""), (1, "email:5:20")]
    assert [r.text for r in pii.mask_pii(docs).collect()] == ["mail [EMAIL] now", None, "", "mail [EMAIL] now"]
    assert pii.find_pii(docs.limit(0)).count() == 0


CLEAN = """The code is available at github.com today
Look at docs.python.org for more
We arrived at noon.Then we left
Contact us at example.org or call
You can reach us at example.com any time
Write to them at example.net if it fails
The address is at example.org now
Read more at en.example.org/wiki
He works at example.com since May
Our shop at example.co.uk is open
The talk starts at ten.Please come
Sold at auction.The buyer is unknown
Meet at gate 4.It opens late
See the map at maps.example.com
Sign up at example.io today
The files are hosted at files.example.net
Prices start at 9.99 today
Find recipes at cooking.example.org
It was published at example.press
The server at build.example.dev is down
She looked at him.He smiled
Good at maths.Bad at sports
Listen at radio.example.fm
Register at school.example.edu
The menu is at cafe.example.fr
Slides are at slides.example.org
Not at all.But why
Order at shop.example.de
The team met at home.It was late
Watch it at video.example.tv
Questions are answered at forum.example.org
At last.fm there is music""".split("\n")


@pytest.mark.parametrize("text", CLEAN)
def test_ordinary_sentences_hold_no_address(text):
    assert pii.find_disguised(text, []) == []


@pytest.mark.parametrize("text", ["ann.lee at example.org", "ann_7 at mail.example.org", "mail ann at example.org", "contact: ann at example.org"])
def test_names_and_cues_tell_an_address(text):
    assert [kind for kind, *_ in pii.find_disguised(text, [])] == ["email"]
