"""License texts in documents, found by MinHash bands over overlapping windows.

Texts are runs of five-word shingles (lower-cased, without the punctuation around words). A window is three neighbouring shingles, and one starts
at every shingle. Each of ``ORDERS`` random orders gives two bands of a window: its smallest and its largest
shingle. Where a window lies inside a template all bands agree. A statement of a single shingle lies in three
windows and is missed by one order with a probability of 1/15, so three orders find it with more than 0.999.
Templates that are met this way are then confirmed on whole texts: the document must contain at least
``percent`` of the template's shingles. Where two licenses share wording, as versions do, a match whose
shingles all belong to a better match of another license is dropped.

Everything runs as built-in expressions in one pass over the documents. The bands of the templates
are one small array that every task compares with; a long template gives the ``PICKS`` smallest of its own.

Null and empty texts, and texts of fewer than five words, match nothing; neither do such templates.
Repeated rows match one by one. A document may match several templates.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SHINGLE, ORDERS, PICKS = 5, 3, 24
#: A word without punctuation at its ends.
BARE_WORD = r"[^\x20\x09-\x0D\p{Punct}‘’“”«»][^\x20\x09-\x0D]*(?<![\p{Punct}‘’“”«»])"


def _with_next(items: str, other: str, by: int, combine: Callable[[Column, Column], Column]) -> Column:
    """Combines each element with the one ``by`` places further on in ``other``, or with null behind its end."""
    ahead = F.slice(other, F.lit(by + 1), F.greatest(F.size(other), F.lit(1)))
    return F.zip_with(items, ahead, combine)


def _with_bands(texts: DataFrame, text: str) -> DataFrame:
    """Adds ``_items`` (shingles in order) and ``_bands`` (of all windows)."""
    def both(x, y):
        return F.xxhash64(x, y)

    def order(k):
        return F.transform("_edged", lambda x: x.bitwiseXOR(F.xxhash64(F.lit(f"order {k}"))))

    # least() and greatest() pass over nulls, so the windows at both ends of a text are shorter ones
    picks = {"low": lambda x, y: F.least(x, y), "high": lambda x, y: F.greatest(x, y)}
    pairs = {f"_{end}{k}": _with_next(f"_order{k}", f"_order{k}", 1, pick) for k in range(ORDERS) for end, pick in picks.items()}
    bands = [_with_next(f"_{end}{k}", f"_{end}{k}", 1, pick) for k in range(ORDERS) for end, pick in picks.items()]
    bare = F.regexp_extract_all(F.coalesce(F.lower(text), F.lit("")), F.lit(BARE_WORD), F.lit(0))
    edge = F.array(F.lit(None).cast("bigint"), F.lit(None).cast("bigint"))
    return (
        texts.withColumn("_words", F.transform(bare, lambda w: F.xxhash64(w)))
        .withColumn("_twos", _with_next("_words", "_words", 1, both))
        .withColumn("_fours", _with_next("_twos", "_twos", 2, both))
        .withColumn("_items", F.slice(_with_next("_fours", "_words", 4, both), F.lit(1),
                                      F.greatest(F.size("_words") - (SHINGLE - 1), F.lit(0))))
        .withColumn("_edged", F.concat(edge, "_items"))
        .withColumns({f"_order{k}": order(k) for k in range(ORDERS)})
        .withColumns(pairs)
        .withColumn("_bands", F.concat(*bands))
        .select(*texts.columns, "_items", "_bands")
    )


def find_licenses(docs: DataFrame, templates: DataFrame, text: str = "text", *, percent: int = 80) -> DataFrame:
    """One row per document and template found: doc_id, license and contained (percent of its shingles).

    ``templates`` has the columns license and text.
    """
    known = _with_bands(templates.select("license", F.col("text").alias("_text")), "_text").select(
        "license", F.array_distinct("_items").alias("wanted"),
        F.slice(F.array_sort(F.array_compact(F.array_distinct("_bands"))), 1, PICKS).alias("bands")).where(F.size("wanted") > 0)
    bands = known.agg(F.array_distinct(F.flatten(F.collect_list("bands")))).scalar()
    seen = _with_bands(docs.select("doc_id", text), text).select("doc_id", "_items", F.array_intersect("_bands", bands).alias("_met"))

    def beaten(x):
        def better(y):
            more = (F.size(y.found) > F.size(x.found)) | (y.contained > x.contained)
            return (y.license != x.license) & more & (F.size(F.array_except(x.found, y.found)) == 0)
        return F.exists("_matches", better)

    matches = (
        seen.withColumn("_row", F.monotonically_increasing_id()).join(F.broadcast(known), F.arrays_overlap("_met", "bands"))
        .withColumn("found", F.array_intersect("wanted", "_items"))
        .withColumn("contained", 100 * F.size("found") / F.size("wanted"))
        .withColumn("_match", F.when(F.col("contained") >= percent, F.struct("license", "found", "contained")))
        .groupBy("_row", "doc_id").agg(F.collect_list("_match").alias("_matches"))
    )
    best = matches.select("_row", "doc_id", F.explode(F.filter("_matches", lambda x: ~beaten(x))).alias("_match"))
    return best.groupBy("_row", "doc_id", F.col("_match.license").alias("license")).agg(
        F.max("_match.contained").alias("contained")).drop("_row")
