"""Personal data in texts, plain or disguised, with exact places in the source.

Four kinds are found: ``email``, ``ip``, ``card`` (13 to 19 digits that pass the Luhn check) and
``phone`` (``+`` and 9 to 15 digits). Plain finds come first. Then small transducers rewrite disguises:

- look-alike letters, full-width forms and other digits become ASCII;
- invisible characters disappear;
- ``(at)``, ``[dot]``, ``name at host dot org`` become ``@`` and ``.``;
- runs of three or more spelled digits become digits.

Each rewritten piece remembers its source characters, so what the same detectors find in the rewritten
text is mapped back to the source. Only finds that touch a disguise and no plain find are added.

Places are code points, the end exclusive. A null or empty text has no finds. Every row is judged alone.
All scans take time in proportion to the text, however long its words or digit runs are.
"""

from __future__ import annotations

import re
import unicodedata
from bisect import bisect_right

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

KINDS = ("email", "ip", "card", "phone")
SPANS = "array<struct<kind:string,start:int,end:int,disguised:boolean>>"

_DIGIT = re.compile("[0-9]")
_DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_IP = re.compile(r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++")
_CARD = re.compile(r"(?<![0-9])[0-9](?:[ -]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_LOCAL = frozenset("abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ0123456789._%+-")


def _luhn(digits: str) -> bool:
    doubled = (sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return (sum(map(int, digits[::-2])) + sum(doubled)) % 10 == 0


def _emails(text: str):
    last, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > last and text[start - 1] in _LOCAL:
            start -= 1
        host = _DOMAIN.match(text, at + 1) if start < at else None
        if host:
            yield start, host.end()
        last = host.end() if host else at + 1
        at = text.find("@", last)


def find_plain(text: str) -> list[tuple[str, int, int]]:
    """Undisguised finds as (kind, start, end): by kind, then by start."""
    found = [("email", a, b) for a, b in _emails(text)]
    if not _DIGIT.search(text):
        return found
    for m in _IP.finditer(text):
        if all(len(p.lstrip("0")) <= 3 and int(p.lstrip("0") or 0) <= 255 for p in m[0].split(".")):
            found.append(("ip", *m.span()))
    for m in _CARD.finditer(text):
        digits = m[0].replace(" ", "").replace("-", "")
        if 13 <= len(digits) <= 19 and _luhn(digits):
            found.append(("card", *m.span()))
    if "+" in text:
        for m in _PHONE.finditer(text):
            if 9 <= sum(c in "0123456789" for c in m[0]) <= 15:
                found.append(("phone", *m.span()))
    return found


#: Cyrillic and Greek letters that look like Latin ones, and the Latin ones.
LOOK_ALIKES = str.maketrans("аеорсухіјѕԁһкмтвАЕОРСУХІЈЅКМТВНοανιρυτκΑΒΕΗΙΚΜΝΟΡΤΧΥΖ",
                            "aeopcyxijsdhkmtbAEOPCYXIJSKMTBHoavipytkABEHIKMNOPTXYZ")
DIGIT_WORDS = "zero one two three four five six seven eight nine".split()

_ODD = re.compile("[­Ͱ-ԯ٠-٩۰-۹​-‍⁠﻿！-～]")
_NUMBER = rf"(?:{'|'.join(DIGIT_WORDS)}|oh)"
_SPELLED = re.compile(rf"\b(?:plus[ -]+)?{_NUMBER}(?:(?:[ ,-]+| dot ){_NUMBER}){{2,}}\b", re.I)
_SIGN = re.compile(r"\s*[(\[{<]\s*(at|dot)\s*[)\]}>]\s*", re.I)
_WORDED = re.compile(r"(?<=[A-Za-z0-9])\s+at\s+(?=[A-Za-z0-9-]+(?:\s+dot\s+|\.)[A-Za-z])|(?<=[A-Za-z0-9])\s+dot\s+(?=[A-Za-z0-9])", re.I)
#: A domain as written in running text; a sentence that starts right after a full stop has a capital letter.
_WRITTEN_DOMAIN = re.compile(r"(?:[A-Za-z0-9-]+\.)+[a-z]{2,}(?![A-Za-z0-9])")
_NAME = re.compile(r"[A-Za-z0-9._%+-]+$")
#: What announces an address, and words that stand there without being one: "contact us at example.org".
_CUE = re.compile(r"\b(?:e-?mail|mail|write|contact|reach|address|message)\b[^.!?]*$", re.I)
_NO_NAME = set("us me him her them you it we they is are was be now here online today directly anytime".split())
_AT = re.compile(r"\sat\s")
_TOKEN = re.compile(rf"{_NUMBER}|plus|dot", re.I)
#: What a run of spelled digits can't do without, in lower case; most texts have none of it.
_SPELLED_HINT = re.compile(rf"[ ,-]{_NUMBER}[ ,-]")


def _char(c: str) -> str:
    if unicodedata.category(c) == "Cf":
        return ""
    if c.isdecimal():
        return str(unicodedata.decimal(c))
    return unicodedata.normalize("NFKC", c).translate(LOOK_ALIKES)


def _digits(m: re.Match) -> str:
    value = {"plus": "+", "dot": ".", "oh": "0"} | {w: str(i) for i, w in enumerate(DIGIT_WORDS)}
    return "".join(value[t.lower()] for t in _TOKEN.findall(m[0]))


def _joined(m: re.Match) -> str | None:
    """The sign that a worded "at" or "dot" stands for; None for an ordinary "at", as in "available at example.org"."""
    if m[0].strip().lower() == "dot":
        return "."
    if not _WRITTEN_DOMAIN.match(m.string, m.end()):
        return "@" if re.match(r"[A-Za-z0-9-]+\s", m.string[m.end():m.end() + 80]) else None
    before = m.string[max(0, m.start() - 80):m.start()]
    name = _NAME.search(before)[0]
    told = _CUE.search(before[:-len(name)]) and name.lower() not in _NO_NAME
    return "@" if told or re.search("[0-9._]", name) else None


class Rewritten:
    """A text after rewrites, with the source place of each of its characters."""

    def __init__(self, text: str):
        self.text = text
        self.steps: list[tuple[list[int], list[int], list[int], list[int]]] = []

    def apply(self, pattern: re.Pattern, to) -> None:
        """Replaces every match by ``to(match)``, unless that is None, and notes where each piece came from."""
        out, at, length = [], 0, 0
        new_start, new_end, old_start, old_end = [], [], [], []
        for m in pattern.finditer(self.text):
            piece = to(m)
            if piece is None:
                continue
            length += m.start() - at
            out += [self.text[at:m.start()], piece]
            new_start.append(length)
            length += len(piece)
            new_end.append(length)
            old_start.append(m.start())
            old_end.append(m.end())
            at = m.end()
        if new_start:
            self.text = "".join([*out, self.text[at:]])
            self.steps.append((new_start, new_end, old_start, old_end))

    def source(self, start: int, end: int) -> tuple[int, int, bool]:
        """The source span of a span of the rewritten text, and whether it holds a rewritten piece."""
        touched = False
        for new_start, new_end, old_start, old_end in reversed(self.steps):
            i, j = bisect_right(new_start, start) - 1, bisect_right(new_start, end - 1) - 1
            touched |= j > i or (i >= 0 and start < new_end[i])
            a = start if i < 0 else old_start[i] if start < new_end[i] else old_end[i] + start - new_end[i]
            b = end if j < 0 else old_end[j] if end <= new_end[j] else old_end[j] + end - new_end[j]
            start, end = a, b
        return start, end, touched


def find_disguised(text: str, plain: list[tuple[str, int, int]]) -> list[tuple[str, int, int]]:
    """Finds that only show once disguises are rewritten, in places of the source text."""
    new = Rewritten(text)
    if not text.isascii():
        new.apply(_ODD, lambda m: _char(m[0]))
    lower = new.text.lower()
    if _SPELLED_HINT.search(lower):
        new.apply(_SPELLED, _digits)
    if "dot" in lower or any(c in lower for c in "([{<") or _AT.search(lower):
        new.apply(_SIGN, lambda m: "@" if m[1].lower() == "at" else ".")
        new.apply(_WORDED, _joined)
    if not new.steps:
        return []
    found = []
    taken = sorted((a, b) for _, a, b in plain)
    starts = [a for a, _ in taken]
    for kind, start, end in find_plain(new.text):
        a, b, touched = new.source(start, end)
        i = bisect_right(starts, b - 1) - 1
        if touched and not any(y > a for _, y in taken[max(0, i - len(KINDS)):i + 1]):
            found.append((kind, a, b))
    return found


def _all_spans(text: str | None) -> list[tuple[str, int, int, bool]]:
    if not text:
        return []
    plain = find_plain(text)
    spans = [(*x, False) for x in plain] + [(*x, True) for x in find_disguised(text, plain)]
    return sorted(spans, key=lambda s: (KINDS.index(s[0]), s[1], s[2]))


def _spans(texts: pd.Series) -> pd.Series:
    return texts.map(_all_spans)


def find_pii(docs: DataFrame, text: str = "text") -> DataFrame:
    """Adds ``pii``: every find with its kind, start, end and whether it was disguised."""
    return docs.withColumn("pii", F.pandas_udf(_spans, SPANS)(F.col(text)))


def span_list(spans: Column) -> Column:
    """Finds as text: ``kind:start:end``, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s.kind, s.start, s.end)), ",")


def _mask(texts: pd.Series, spans: pd.Series) -> pd.Series:
    def masked(text, found):
        out, at = [], 0
        for s in sorted(found, key=lambda s: (s["start"], -s["end"])):
            if s["end"] > at:
                out += [text[at:max(at, s["start"])], f"[{s['kind'].upper()}]" if s["start"] >= at else ""]
                at = s["end"]
        return "".join([*out, text[at:]])

    return pd.Series([masked(t, s) if t and len(s) else t for t, s in zip(texts, spans, strict=True)], dtype=object)


def mask_pii(docs: DataFrame, text: str = "text") -> DataFrame:
    """The documents with every find replaced by its kind, such as ``[EMAIL]``; other columns stay."""
    spans = F.pandas_udf(_spans, SPANS)(F.col(text))
    return docs.withColumn(text, F.pandas_udf(_mask, "string")(F.col(text), spans))
