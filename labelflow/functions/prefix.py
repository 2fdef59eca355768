"""Running totals over an ordered column without putting a whole group into one task.

A window partitioned by a class or a feature sends that whole group to one task, and one group can hold a third of
all rows. Here the rows are first dealt to ranges of (group, order). Each range's total is a partial aggregate, the few
totals are summed up in order, and the window only runs inside a range. The result is exact. Spark sizes
the ranges by the data, so the number of tasks grows with the rows, whatever the groups' sizes.

Rows must already be aggregated so that the order columns are unique within a group (the callers count per value
first), otherwise ties would be summed in an arbitrary order.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from labelflow.config import materialize


def running_totals(
    df: DataFrame,
    group_cols: Sequence[str],
    order_cols: Sequence[str],
    value_cols: Sequence[str],
    *,
    how: str = "sum",
    inclusive: bool = True,
    next_value: bool = False,
) -> DataFrame:
    """Add ``cum_<v>`` for each value column: the running sum (or max) over ``order_cols``.

    ``inclusive`` counts the row itself; otherwise only rows before it. With ``next_value`` a column ``next_<order>``
    holds the next value of the first order column in the group (null on the last row). Rows with a null in a group
    column are left out.
    """
    group, order = list(group_cols), list(order_cols)
    agg = {"sum": F.sum, "max": F.max}[how]
    for column in group:
        df = df.where(F.col(column).isNotNull())
    # stored once: a range's number holds only as long as the ranges aren't drawn anew
    ranges = materialize(df.repartitionByRange(*group, *order).withColumn("_range", F.spark_partition_id()))

    totals = ranges.groupBy(*group, "_range").agg(*[agg(v).alias(f"_t_{v}") for v in value_cols], F.min(order[0]).alias("_first"))
    along = Window.partitionBy(*group).orderBy("_range")
    before, after = along.rowsBetween(Window.unboundedPreceding, -1), along.rowsBetween(1, Window.unboundedFollowing)
    offsets = totals.select(*group, "_range", *[agg(f"_t_{v}").over(before).alias(f"_o_{v}") for v in value_cols],
                            F.min("_first").over(after).alias("_next"))

    inside = Window.partitionBy(*group, "_range").orderBy(*order)
    frame = inside.rowsBetween(Window.unboundedPreceding, 0 if inclusive else -1)
    zero = F.lit(0)
    cumulated = {
        f"cum_{v}": F.coalesce(f"_o_{v}", zero) + F.coalesce(agg(v).over(frame), zero) if how == "sum"
        else F.greatest(F.col(f"_o_{v}"), agg(v).over(frame))
        for v in value_cols
    }
    following = {f"next_{order[0]}": F.coalesce(F.lead(order[0]).over(inside), F.col("_next"))} if next_value else {}
    return ranges.join(offsets, [*group, "_range"]).withColumns(cumulated | following).drop(
        "_range", "_next", *[f"_o_{v}" for v in value_cols])


def dense_rank_values(df: DataFrame, col: str) -> DataFrame:
    """Distinct values of a column with their 0-based rank in ascending order."""
    distinct = df.select(col).where(F.col(col).isNotNull()).distinct().withColumn("_one", F.lit(1))
    ranked = running_totals(distinct, [], [col], ["_one"])
    return ranked.select(col, (F.col("cum__one") - 1).cast("bigint").alias("rank"))
