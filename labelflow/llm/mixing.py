"""Mixing sources to target weights with a low-discrepancy schedule.

1. ``targets``: each source gets its weight's share of the mix, at most ``most_repeats`` times its own
   size; what a small source can't give is shared again by weight.
2. ``slots``: the mix is a row of slots of equal length. Slot i has the point ``frac(i * golden ratio)``,
   and the cumulative shares map the point to a source, so every stretch of the mix, not only the whole,
   is close to the weights. A slot's rank among its source's slots numbers the blocks it takes.
3. ``mix``: a source's documents in hashed order form one circular stream of words, cut into blocks of a
   slot's length. The k-th block is joined to the source's k-th slot, and a document gives the words that it
   has in joined blocks. The last block ends at the source's target, so it is longer or shorter than the others; a
   source too small for a slot of its own shares one.

Places and ranks are running totals. They are taken inside small hashed buckets, with one total per
bucket before them, so a source with most of the rows is spread over all tasks.

A null source is a source of its own. Documents without words have size 0 and give nothing, and so does
a corpus without any words. Repeated rows are mixed one by one. An empty table gives an empty mix.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from labelflow.llm.staging import staged
from labelflow.llm.text import word_count

GOLDEN = (math.sqrt(5) - 1) / 2
#: Words in a slot of a large mix; a small one has shorter slots, about a million of them.
SLOT_WORDS, SMALL_MIX_SLOTS = 4096, 1 << 20
SLOTS_PER_BUCKET = 1 << 13


def targets(sizes: DataFrame, weights: Sequence[float] = (3, 1, 2), *, mix_ratio: float = 1.5,
            most_repeats: float = 2.0) -> DataFrame:
    """One row per source of ``sizes`` (source, source_size): its rank ``k`` and ``target`` in words.

    Sources in code point order, null last, take the weights in turn. The windows here run over one row
    per source.
    """
    every = Window.partitionBy()
    ranked = sizes.withColumn("k", F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1)
    ranked = ranked.withColumns({
        "weight": F.element_at(F.array(*[F.lit(float(w)) for w in weights]), F.col("k") % len(weights) + 1),
        "cap": F.col("source_size") * most_repeats,
        "total": F.sum("source_size").over(every) * mix_ratio,
    })
    # the words per unit of weight rise while sources are capped, and fall after the last capped one
    order = Window.orderBy(F.col("cap") / F.col("weight"), "k")
    before = F.coalesce(F.sum("cap").over(order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    rest = F.sum("weight").over(order.rowsBetween(0, Window.unboundedFollowing))
    return (
        ranked.withColumn("level", (F.col("total") - before) / rest)
        .withColumn("target", F.least("cap", F.max("level").over(every) * F.col("weight")))
        .select("source", "source_size", "k", "target")
    )


def _offsets(totals: DataFrame, group: str, bucket: str, total: str) -> DataFrame:
    """The sum of the earlier buckets' totals in each group."""
    w = Window.partitionBy(group).orderBy(bucket).rowsBetween(Window.unboundedPreceding, -1)
    return totals.withColumn("before", F.coalesce(F.sum(total).over(w), F.lit(0)))


def slots(shares: DataFrame, count: int) -> DataFrame:
    """The schedule: for each slot, the source's rank ``k`` and the slot's rank among its source's slots."""
    spark = shares.sparkSession
    whole = Window.partitionBy()
    upto = F.try_divide(F.sum("target").over(Window.orderBy("k")), F.sum("target").over(whole))
    bounds = shares.select("k", upto.alias("b")).agg(F.sort_array(F.collect_list("b")).alias("bounds")).scalar()
    point = F.col("slot") * GOLDEN % 1
    drawn = spark.range(count).withColumnRenamed("id", "slot").withColumn("bounds", bounds).select(
        "slot", F.least(F.size(F.filter("bounds", lambda b: b <= point)), F.size("bounds") - 1).alias("k"),
        F.floor(F.col("slot") / SLOTS_PER_BUCKET).alias("part"))
    before = _offsets(drawn.groupBy("k", "part").agg(F.count("*").alias("n")), "k", "part", "n")
    rank = F.row_number().over(Window.partitionBy("k", "part").orderBy("slot")) - 1 + F.col("before")
    return drawn.join(before.drop("n"), ["k", "part"]).select("slot", "k", rank.alias("rank"))


def with_sizes(docs: DataFrame, text: str = "text") -> DataFrame:
    """Adds ``size``, the number of words, and ``_place``, a repeatable random place in the source's stream."""
    return docs.withColumns({"size": word_count(F.col(text)), "_place": F.xxhash64("doc_id", text)})


def _part_bits(docs: DataFrame) -> int:
    """Bits of the bucket number: about as many buckets as rows in each, 1,024 at least."""
    return max(10, math.ceil(math.log2(docs.count() + 1) / 2))


def _streams(docs: DataFrame, weights: Sequence[float], mix_ratio: float, most_repeats: float) -> tuple[DataFrame, DataFrame]:
    """The rows with their places ``_start`` in the streams, and each source's share of the mix."""
    docs = docs.withColumn("_part", F.shiftrightunsigned("_place", 64 - _part_bits(docs)))
    parts = staged(docs.groupBy("source", "_part").agg(F.sum("size").alias("n")), "mix-parts")
    shares = targets(parts.groupBy("source").agg(F.sum("n").alias("source_size")), weights,
                     mix_ratio=mix_ratio, most_repeats=most_repeats)
    given = F.least(F.floor(F.col("source_size") * most_repeats), F.round("target").cast("bigint"))
    shares = staged(shares.withColumnRenamed("source", "_source").withColumn("_given", given), "mix-shares")
    before = _offsets(parts.withColumnRenamed("source", "_source"), "_source", "_part", "n").drop("n")
    known = before.join(shares, before["_source"].eqNullSafe(shares["_source"])).select(
        before["_source"], F.col("_part").alias("_p"), "before", "k", "source_size", "target")
    known = staged(known, "mix-places")
    inside = Window.partitionBy("source", "_part").orderBy("_place", "doc_id", "size")
    inside = inside.rowsBetween(Window.unboundedPreceding, 0)
    start = F.sum("size").over(inside) - F.col("size") + F.col("before")
    placed = docs.join(known, docs["source"].eqNullSafe(known["_source"]) & (F.col("_part") == F.col("_p")))
    placed = placed.withColumns({"_start": start, "_row": F.monotonically_increasing_id()})
    return staged(placed.drop("_source", "_p", "_part", "before"), "mix-streams"), shares


def _blocks(shares: DataFrame) -> tuple[DataFrame, DataFrame, int]:
    """The blocks that the schedule takes (_k, _rank, slot, _begin, _end), each source's last one, and a block's length."""
    total = shares.agg(F.sum("target")).first()[0] or 0.0
    length = min(SLOT_WORDS, max(1, int(total) // SMALL_MIX_SLOTS))
    count = math.ceil(total / length)
    schedule = staged(slots(shares, count), "mix-slots")
    ranks = schedule.groupBy("k").agg(F.max("rank").alias("most"))
    last = F.least(F.coalesce("most", F.lit(0)), F.ceil(F.col("_given") / length) - 1)
    ends = staged(shares.where("_given > 0").join(ranks, "k", "left").select(
        F.col("k").alias("_k"), "_given", last.alias("_last"), F.isnull("most").alias("_shares")), "mix-ends")
    shared = ends.where("_shares").select(
        F.floor((F.col("_k") + 1) * GOLDEN % 1 * count).alias("slot"), F.col("_k").alias("k"), F.lit(0).cast("bigint").alias("rank"))
    taken = schedule.select("slot", "k", "rank").union(shared).join(ends, F.col("k") == F.col("_k")).where("rank <= _last")
    end = F.when(F.col("rank") == F.col("_last"), F.col("_given")).otherwise((F.col("rank") + 1) * length)
    return taken.select("_k", F.col("rank").alias("_rank"), "slot", (F.col("rank") * length).alias("_begin"), end.alias("_end")), ends, length


def _taken(docs: DataFrame, weights: Sequence[float] = (3, 1, 2), *, mix_ratio: float = 1.5, most_repeats: float = 2.0) -> DataFrame:
    placed, shares = _streams(docs, weights, mix_ratio, most_repeats)
    blocks, ends, length = _blocks(shares)
    # where a document stands in each round of its source's stream, as far as the mix takes it
    rounds = F.explode(F.sequence(F.lit(0), F.lit(math.ceil(most_repeats) - 1)))
    stands = placed.where("size > 0").select("_row", "k", "source_size", "_start", "size", rounds.alias("_round"))
    stands = stands.select("_row", "k", (F.col("_start") + F.col("_round") * F.col("source_size")).alias("_from"), "size")
    stands = stands.join(ends, F.col("k") == F.col("_k")).where("_from < _given").withColumn("_to", F.least(F.col("_from") + F.col("size"), "_given"))

    def block(word):
        return F.least(F.floor(word / length), F.col("_last"))

    pieces = stands.select("_row", "k", "_from", "_to", F.explode(F.sequence(block(F.col("_from")), block(F.col("_to") - 1))).alias("_block"))
    joined = pieces.join(blocks, (F.col("k") == F.col("_k")) & (F.col("_block") == F.col("_rank")))
    words = F.least("_to", "_end") - F.greatest("_from", "_begin")
    sums = joined.groupBy("_row").agg(F.sum(words).alias("taken"), F.min_by("slot", "_from").alias("slot"))
    return placed.join(sums, "_row", "left").withColumn("taken", F.coalesce("taken", F.lit(0)).cast("bigint"))


def mix(docs: DataFrame, weights: Sequence[float] = (3, 1, 2), **options) -> DataFrame:
    """Adds ``source_size``, ``target``, ``taken`` (words in the mix, repeats counted) and ``slot`` to sized rows.

    ``docs`` comes from ``with_sizes``; the options are those of ``targets``. ``slot`` is where the document first stands in
    the mix, null if it gives nothing; sorting by it gives the mix its order.
    """
    return _taken(docs, weights, **options).drop("_row", "_place", "_start", "k")


def mixed_documents(docs: DataFrame, text: str = "text", **options) -> DataFrame:
    """The mix as rows of ``docs``: each document as often as the mix takes it, always whole.

    The last document of a source is taken whole or left, whichever is nearer to the target, but no source with a target is
    left empty. Rows with equal doc_id, text and source are taken equally often.
    """
    sized = staged(with_sizes(docs.select("doc_id", "source", F.col(text).alias("_text")), "_text").drop("_text"), "mix-sizes")
    taken = _taken(sized, **options).where("taken > 0")
    copies = F.greatest(F.round(F.col("taken") / F.col("size")), (F.col("_start") == 0).cast("int"))
    often = taken.groupBy(F.col("source").alias("_source"), F.col("_place").alias("_at")).agg(F.round(F.avg(copies)).cast("int").alias("_copies"))
    often = staged(often.where("_copies > 0"), "mix-copies")
    rows = docs.join(often, docs["source"].eqNullSafe(often["_source"]) & (F.xxhash64(docs["doc_id"], docs[text]) == often["_at"]))
    return rows.withColumn("_copy", F.explode(F.sequence(F.lit(1), F.col("_copies")))).select(*docs.columns)
