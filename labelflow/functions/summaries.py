"""Small summaries that are safe to broadcast or bring to the driver.

Only frames whose size is bounded by something other than the data (classes, features, quantile
cuts, dates) are broadcast, and the bound is checked: the summary is checkpointed to the shared
folder, counted, and broadcast only when within the bound; above it the join stays a shuffle join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from labelflow.config import materialize


def bounded_broadcast(df: DataFrame, max_rows: int, what: str = "summary") -> DataFrame:
    """Checkpoint a small summary, check its row count, and mark it for broadcast if within bound."""
    small = materialize(df)
    n = small.count()
    if n <= max_rows:
        return F.broadcast(small)
    return small


def small_rows(df: DataFrame, max_rows: int, what: str = "summary") -> list:
    """Collect a summary that must be small (classes, dates, features); raise if it is not."""
    rows = df.limit(max_rows + 1).collect()
    if len(rows) > max_rows:
        raise ValueError(f"{what} has more than {max_rows} rows; it is not a bounded summary")
    return rows
