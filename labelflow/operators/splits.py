"""Reproducible splits, folds and shuffles from seeded hashes.

None of these depend on partitioning or input order: a row's side, fold or position is a function
of its key and the seed. Exact-size splits rank rows inside each class with the distributed
running totals of ``functions.prefix`` (the hash is uniform, so its value buckets are balanced),
never with a window over a whole class.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from labelflow.functions.columns import CLASSES
from labelflow.functions.hashing import seeded_hash
from labelflow.functions.prefix import running_totals
from labelflow.functions.summaries import small_rows


def random_split(df: DataFrame, keys=("Id", "hour"), seed=123, share: int = 7000, modulus: int = 10000) -> DataFrame:
    """Add h = seeded hash of the key and split = 'train' when h % modulus < share, else 'test'."""
    h = seeded_hash(seed, *keys)
    return df.withColumn("h", h).withColumn(
        "split", F.when(F.pmod(F.col("h"), F.lit(modulus)) < share, F.lit("train")).otherwise(F.lit("test"))
    )


def rank_within(df: DataFrame, group: str, id_col: str, seed, name: str = "_rank") -> DataFrame:
    """1-based rank of each row within its group by (seeded hash of id, id)."""
    keyed = df.withColumn("_g", seeded_hash(seed, id_col)).withColumn("_one", F.lit(1))
    ranked = running_totals(keyed, [group], ["_g", id_col], ["_one"])
    return ranked.withColumnRenamed("cum__one", name).drop("_one", "_g")


def largest_remainder_quotas(counts: dict, num: int = 7, den: int = 10) -> dict:
    """Seats per class: floor(n*num/den) in total, floors first, leftovers to the largest remainders.

    Integer arithmetic only; ties go to the lower label.
    """
    total = sum(counts.values()) * num // den
    quota = {c: n * num // den for c, n in counts.items()}
    left = total - sum(quota.values())
    order = sorted(counts, key=lambda c: (-(counts[c] * num % den), c))
    for c in order[:left]:
        quota[c] += 1
    return quota


def class_sizes(df: DataFrame, label: str, max_classes: int = 100_000) -> dict:
    rows = small_rows(df.groupBy(label).count(), max_classes, "class counts")
    return {r[0]: r[1] for r in rows}


def stratified_split(df: DataFrame, label: str = "label", id_col: str = "specimen_id", seed="123",
                     num: int = 7, den: int = 10, first: str = "train", second: str = "test",
                     name: str = "split") -> DataFrame:
    """Exact-size split keeping class shares: floor(n*num/den) rows to ``first``, by largest remainder.

    Within a class the lowest-ranked rows by (seeded hash of id, id) take the class's seats.
    """
    sizes = class_sizes(df, label)
    quota = largest_remainder_quotas(sizes, num, den)
    pairs = []
    for c, q in quota.items():
        pairs += [F.lit(c), F.lit(q)]
    seats = F.element_at(F.create_map(*pairs), F.col(label)) if pairs else F.lit(0)
    ranked = rank_within(df, label, id_col, seed)
    return ranked.withColumn(
        name, F.when(F.col("_rank") <= seats, F.lit(first)).otherwise(F.lit(second))
    ).drop("_rank")


def train_val_test_split(df: DataFrame, label: str = "label", id_col: str = "specimen_id",
                         seeds=("123", "124")) -> DataFrame:
    """Two stratified cuts: train_val/test, then train/val inside train_val (about 49/21/30)."""
    cut1 = stratified_split(df, label, id_col, seeds[0], first="train_val", second="test")
    train_val = cut1.where(F.col("split") == "train_val").drop("split")
    cut2 = stratified_split(train_val, label, id_col, seeds[1], first="train", second="val")
    return cut2.unionByName(cut1.where(F.col("split") == "test"))


def kfold_assign(df: DataFrame, label: str = "label", id_col: str = "specimen_id", k: int = 5,
                 seed="fold") -> DataFrame:
    """Fold 0..k-1 per row, dealt round-robin by hash rank inside each class (sizes differ by <= 1)."""
    ranked = rank_within(df, label, id_col, seed)
    return ranked.withColumn("fold", F.pmod(F.col("_rank") - 1, F.lit(k)).cast("int")).drop("_rank")


def shuffle_rows(df: DataFrame, id_col: str = "specimen_id", seed="123") -> DataFrame:
    """Position 0..n-1 in a seeded random order that does not depend on partitioning."""
    keyed = df.withColumn("_g", seeded_hash(seed, id_col)).withColumn("_one", F.lit(1))
    ranked = running_totals(keyed, [], ["_g", id_col], ["_one"])
    return ranked.withColumn("position", (F.col("cum__one") - 1).cast("bigint")).drop("_one", "_g", "cum__one")


def keep_classes(df: DataFrame, label: str = "label", classes=CLASSES) -> DataFrame:
    """Rows whose label is exactly one of the classes."""
    return df.where(F.col(label).isin([float(c) for c in classes]))
