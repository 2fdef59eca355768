"""Evaluation metrics from (label, prediction) rows.

Every metric starts from one conditional aggregate over the rows (k*k cell counts in a single
pass with partial aggregation), so no shuffle or join is needed however many rows there are; the
zero-filled class grid is then laid out from that one row.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from labelflow.functions.columns import CLASSES, SPECIES
from labelflow.functions.summaries import bounded_broadcast


def _cell(i: int, j: int) -> str:
    return f"c_{i}_{j}"


def confusion_cells(df: DataFrame, label: str = "target", prediction: str = "prediction",
                    classes: Sequence[int] = CLASSES, weight: str | None = None) -> DataFrame:
    """One row of k*k counts c_i_j: rows with label i predicted as j (zero when none).

    With ``weight``, each input row counts as that many rows (pre-aggregated input).
    """
    t, p = F.col(label), F.col(prediction)
    w = F.col(weight).cast("long") if weight else F.lit(1).cast("long")
    return df.agg(*[
        F.coalesce(F.sum(F.when((t == i) & (p == j), w).otherwise(0)), F.lit(0)).cast("bigint").alias(_cell(i, j))
        for i in classes for j in classes
    ])


def confusion_matrix(cells: DataFrame, classes: Sequence[int] = CLASSES) -> DataFrame:
    """Long form: one row per (true_class, predicted_class), zeros included."""
    items = ", ".join(f"{i}, {j}, {_cell(i, j)}" for i in classes for j in classes)
    return cells.selectExpr(f"stack({len(classes) ** 2}, {items}) as (true_class, predicted_class, n)").select(
        F.col("true_class").cast("int"), F.col("predicted_class").cast("int"), F.col("n").cast("bigint")
    )


def confusion_normalized(cells: DataFrame, classes: Sequence[int] = CLASSES) -> DataFrame:
    """Each cell divided by the grand total (not its row total); null when there are no rows."""
    total = sum((F.col(_cell(i, j)) for i in classes for j in classes), F.lit(0))
    return _normalized(cells, classes, total)


def _normalized(cells: DataFrame, classes: Sequence[int], total) -> DataFrame:
    items = ", ".join(f"{i}, {j}, try_divide(CAST({_cell(i, j)} AS DOUBLE), CAST(_total AS DOUBLE))" for i in classes for j in classes)
    return cells.withColumn("_total", total).selectExpr(
        f"stack({len(classes) ** 2}, {items}) as (true_class, predicted_class, share)"
    ).select(F.col("true_class").cast("int"), F.col("predicted_class").cast("int"), F.col("share").cast("double"))


def confusion_pivot(cells: DataFrame, classes: Sequence[int] = CLASSES, names: dict | None = None) -> DataFrame:
    """Wide matrix with class names: one row per true class, one column per predicted class."""
    names = names or SPECIES
    cols = ", ".join(f"`{names[j]}`" for j in classes)
    items = ", ".join(
        f"{i}, '{names[i]}', " + ", ".join(_cell(i, j) for j in classes) for i in classes
    )
    out = cells.selectExpr(f"stack({len(classes)}, {items}) as (true_class, species, {cols})")
    return out.select(
        F.col("true_class").cast("int"), "species", *[F.col(names[j]).cast("bigint") for j in classes]
    )


def accuracy(df: DataFrame, label: str = "target", prediction: str = "prediction", weight: str | None = None) -> DataFrame:
    """n, correct and accuracy = correct / n (null when n = 0); ``weight`` counts pre-aggregated rows."""
    w = F.col(weight).cast("long") if weight else F.lit(1).cast("long")
    agg = df.agg(
        F.coalesce(F.sum(w), F.lit(0)).alias("n"),
        F.coalesce(F.sum(F.when(F.col(label) == F.col(prediction), w).otherwise(0)), F.lit(0)).alias("correct"),
    )
    return agg.select(
        F.col("n").cast("bigint"), F.col("correct").cast("bigint"),
        F.try_divide(F.col("correct").cast("double"), F.col("n").cast("double")).alias("accuracy"),
    )


def weighted_metrics(cells: DataFrame, classes: Sequence[int] = CLASSES) -> DataFrame:
    """Accuracy with support-weighted precision, recall and F1; 0 where a denominator is 0."""
    n = sum((F.col(_cell(i, j)) for i in classes for j in classes), F.lit(0)).cast("double")
    acc, wp, wr, wf = F.lit(0.0), F.lit(0.0), F.lit(0.0), F.lit(0.0)
    for c in classes:
        tp = F.col(_cell(c, c)).cast("double")
        predicted = sum((F.col(_cell(i, c)) for i in classes), F.lit(0)).cast("double")
        actual = sum((F.col(_cell(c, j)) for j in classes), F.lit(0)).cast("double")
        prec = F.coalesce(F.try_divide(tp, predicted), F.lit(0.0))
        rec = F.coalesce(F.try_divide(tp, actual), F.lit(0.0))
        f1 = F.coalesce(F.try_divide(F.lit(2.0) * prec * rec, prec + rec), F.lit(0.0))
        weight = F.try_divide(actual, n)
        acc = acc + tp
        wp, wr, wf = wp + weight * prec, wr + weight * rec, wf + weight * f1
    return cells.select(
        F.try_divide(acc, n).alias("accuracy"),
        wp.alias("weighted_precision"), wr.alias("weighted_recall"), wf.alias("weighted_f1"),
    )


def class_counts(df: DataFrame, label: str = "label") -> DataFrame:
    """Rows per distinct label value; nulls form one row."""
    return df.groupBy(label).agg(F.count(F.lit(1)).cast("bigint").alias("n"))


def balanced_class_weights(df: DataFrame, label: str = "target", weight: str | None = None) -> DataFrame:
    """Per class present: n_c and weight = n / (k * n_c), so each class carries equal total weight."""
    w = F.col(weight).cast("long") if weight else F.lit(1).cast("long")
    counts = df.groupBy(label).agg(F.sum(w).alias("n_c")).where(F.col("n_c") > 0)
    # a window over the k per-class rows only
    w = Window.partitionBy()
    n = F.sum("n_c").over(w)
    k = F.count(F.lit(1)).over(w)
    return counts.select(
        F.col(label).cast("int").alias(label), F.col("n_c").cast("bigint"),
        (n.cast("double") / (k * F.col("n_c")).cast("double")).alias("weight"),
    )


def with_class_weights(df: DataFrame, label: str = "target", weight: str = "weight") -> DataFrame:
    """Attach the balanced weight of each row's class (the per-class table is k rows)."""
    w = balanced_class_weights(df, label).select(label, F.col("weight").alias(weight))
    return df.join(bounded_broadcast(w, 100_000, "class weights"), label, "left")
