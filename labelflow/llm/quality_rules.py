"""Heuristic quality rules: one table of thresholds compiled into one projection.

Every rule is a row ``(measure, least, most)``. ``compile_rules`` turns the table into a single
boolean expression over per-document measures, so adding or tuning a rule is a change of data, and
the whole check runs as built-in expressions in one pass over the texts, without a shuffle.

Measures per document:

- ``n_words``, ``word_chars`` (characters in words), ``n_symbols``, ``n_lines`` (lines with a word);
- ``n_dup_lines``: lines with a word that equal an earlier line;
- ``n_repeat_words``: words covered by three-word windows that occur twice or more in the text;
- ``n_stop_words``: words of the stop list;
- the ratios ``mean_word``, ``symbol_ratio``, ``dup_line_ratio`` and ``stop_ratio``.

A null or blank text has no words and fails the rule on length. Rows are judged one by one, so
repeated rows and ties get equal verdicts; an empty table gives an empty result. Columns of the input
that share a name with a measure are replaced by the measure.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from labelflow.llm.text import words

SYMBOLS = r"[#*$%&|<>]"

#: Frequent function words of English, French, German and Spanish.
STOP_WORDS = (
    "the of and to in is that it for was on as with by be are this at or from "
    "de la le et les des en un une du que est pour qui dans par au sur pas avec "
    "der die und den von zu das mit sich des auf ist im dem nicht ein eine als auch es "
    "el los se del las por con no para su al lo como"
).split()


class Rule(NamedTuple):
    """A document passes when ``least <= measure <= most``; None leaves a side open."""

    measure: str
    least: float | None
    most: float | None


RULES = (
    Rule("n_words", 50, None),
    Rule("mean_word", 2, 20),
    Rule("symbol_ratio", None, 0.2),
    Rule("dup_line_ratio", None, 0.5),
    Rule("stop_ratio", 0.02, None),
)


def compile_rules(rules: Sequence[Rule]) -> Column:
    """One boolean expression that holds when a row of measures passes every rule."""
    bounds = [F.col(r.measure) >= r.least for r in rules if r.least is not None]
    bounds += [F.col(r.measure) <= r.most for r in rules if r.most is not None]
    return F.coalesce(reduce(lambda a, b: a & b, bounds, F.lit(True)), F.lit(False))


#: Bits of a sort key that hold a window's place in its text; the rest hold bits of its hash.
_PLACE_BITS = 24


def _repeat_words(grams: Column, keys: Column, places: Column) -> tuple[Column, Column, Column]:
    """The three steps from hashed windows to the number of words that repeated windows cover."""
    # 1. keys of part of the hash and the place, sorted, so that equal windows are neighbours;
    #    null for the many texts without any repeat
    ordered = F.when(
        F.size(F.array_distinct(grams)) < F.size(grams),
        F.sort_array(F.transform(grams, lambda g, i: F.shiftleft(g, _PLACE_BITS).bitwiseOR(i.cast("bigint")))),
    )

    # 2. the places whose neighbour agrees in the key and then in the whole hash, in text order
    def place(key: Column) -> Column:
        return key.bitwiseAND((1 << _PLACE_BITS) - 1).cast("int")

    def same(key: Column, other: Column) -> Column:
        near = F.shiftright(key.bitwiseXOR(other), _PLACE_BITS) == 0
        return near & (F.get(grams, place(key)) == F.get(grams, place(other)))

    found = F.sort_array(F.transform(
        F.filter(keys, lambda k, j: same(k, F.get(keys, j - 1)) | same(k, F.get(keys, j + 1))), place))
    # 3. each place adds the words up to the next one, three at most
    covered = F.aggregate(
        F.transform(places, lambda p, j: F.least(F.lit(3), F.coalesce(F.get(places, j + 1) - p, F.lit(3)))),
        F.lit(0), lambda total, n: total + n,
    )
    return ordered, found, F.coalesce(covered, F.lit(0))


def measure(docs: DataFrame, text: str = "text", *, stop_words: Sequence[str] = STOP_WORDS) -> DataFrame:
    """Adds the measures to every row; the words themselves are not kept."""
    body = F.coalesce(F.col(text), F.lit(""))
    lines = F.filter(F.split(body, "\n", -1), lambda x: x.rlike(r"[^\x20\x09-\x0D]"))
    ordered, found, covered = _repeat_words(F.col("_grams"), F.col("_keys"), F.col("_places"))
    n = F.greatest(F.col("n_words"), F.lit(1))
    out = (
        docs.withColumns({"_words": words(F.col(text)), "_lines": lines})
        .withColumns({
            "n_words": F.size("_words").cast("bigint"),
            "word_chars": F.char_length(F.array_join("_words", "")).cast("bigint"),
            "n_symbols": F.regexp_count(body, F.lit(SYMBOLS)).cast("bigint"),
            "n_lines": F.size("_lines").cast("bigint"),
            "n_dup_lines": (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("bigint"),
            "_hashes": F.transform("_words", lambda w: F.xxhash64(w)),
            "n_stop_words": F.size(F.filter("_words", lambda w: w.isin(*stop_words))).cast("bigint"),
        })
        .withColumn("_grams", F.transform(
            F.slice("_hashes", F.lit(1), F.greatest(F.size("_hashes") - 2, F.lit(0))),
            lambda h, i: F.xxhash64(h, F.get("_hashes", i + 1), F.get("_hashes", i + 2)),
        ))
        .withColumn("_keys", ordered)
        .withColumn("_places", found)
        .withColumns({
            "n_repeat_words": covered.cast("bigint"),
            "mean_word": F.col("word_chars") / n,
            "symbol_ratio": F.col("n_symbols") / n,
            "dup_line_ratio": F.col("n_dup_lines") / F.greatest(F.col("n_lines"), F.lit(1)),
            "stop_ratio": F.col("n_stop_words") / n,
        })
    )
    return out.drop("_words", "_lines", "_hashes", "_grams", "_keys", "_places")


def judge(docs: DataFrame, text: str = "text", *, rules: Sequence[Rule] = RULES,
          most_repeated: float = 0.5) -> DataFrame:
    """Adds the measures, ``base_failed`` (under 50 words, or too many repeated ones) and ``kept``.

    ``kept`` is false where ``base_failed`` is true; otherwise it is the verdict of ``rules``.
    """
    # Spark would move a filter on the verdict below the measures and repeat their work at every mention
    # of one; it leaves a column that depends on a row's place where it is.
    here = F.monotonically_increasing_id() >= 0
    failed = (F.col("n_words") < 50) | (F.col("n_repeat_words") > most_repeated * F.col("n_words"))
    return measure(docs, text).withColumn("base_failed", failed).withColumn(
        "kept", ~F.col("base_failed") & compile_rules(rules) & here)
