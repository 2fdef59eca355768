"""Scalar column expressions: cleaning predicates, label names, scaling, time parts, ids."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Measurement columns of a raw row and the model features made from them, in the same order.
MEASURES = ["sepal_length", "sepal_width", "petal_length", "petal_width"]
FEATURES = ["sl_norm", "sw_norm", "pl_norm", "pw_norm"]

# Class number to species name, as the labelled catalogue names them.
SPECIES = {0: "setosa", 1: "versicolor", 2: "virginica"}
CLASSES = [0, 1, 2]

# A specimen key as the ingest job writes it: lower-case hex in 8-4-4-4-12 groups.
UUID_PATTERN = "^[0-9a-f]{8}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{12}$"


def col_(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_number(c) -> Column:
    """True when the value is neither null nor NaN."""
    c = col_(c)
    return c.isNotNull() & ~F.isnan(c)


def clean_number(c) -> Column:
    """The value, or null when it is NaN (aggregates then skip it)."""
    c = col_(c)
    return F.when(~F.isnan(c), c)


def decode_label(c, names: dict | None = None) -> Column:
    """Class number to name; any other value, or null, gives null."""
    names = names or SPECIES
    pairs = []
    for k, v in names.items():
        pairs += [F.lit(k), F.lit(v)]
    return F.try_element_at(F.create_map(*pairs), col_(c).cast("int"))


def class_in(c, classes=CLASSES) -> Column:
    """True for a label that is exactly one of the classes (3.0 or 0.5 are not)."""
    c = col_(c)
    return c.isin([float(k) for k in classes])


def scaled(c, factor: float = 2.0) -> Column:
    """The model's feature transform: the measurement times a factor; null and NaN pass through."""
    return col_(c) * F.lit(factor)


def valid_uuid(c) -> Column:
    """True when the key is exactly 36 characters of lower-case hex in 8-4-4-4-12 groups."""
    c = col_(c)
    return F.coalesce((F.length(c) == 36) & c.rlike(UUID_PATTERN), F.lit(False))


def threshold_rule(c, cuts=(2.5, 4.8)) -> Column:
    """Fixed stand-in for a model: class 0 below the first cut, 1 below the second, else 2.

    Null or NaN input gives null.
    """
    c = col_(c)
    out = F.lit(len(cuts))
    for k in reversed(range(len(cuts))):
        out = F.when(c < F.lit(cuts[k]), F.lit(k)).otherwise(out)
    return F.when(is_number(c), out)


def utc_parts(ts) -> dict[str, Column]:
    """Date, hour, 'yyyy-MM' month and floor epoch seconds of a timestamp, all in UTC.

    Computed from epoch microseconds, so the session time zone plays no part.
    """
    micros = F.unix_micros(col_(ts))
    secs = F.floor(micros / F.lit(1_000_000)).cast("bigint")
    days = F.floor(micros / F.lit(86_400_000_000)).cast("int")
    date = F.date_from_unix_date(days)
    hour = F.pmod(F.floor(micros / F.lit(3_600_000_000)), F.lit(24)).cast("int")
    month = F.concat(
        F.year(date).cast("string"), F.lit("-"), F.lpad(F.month(date).cast("string"), 2, "0")
    )
    return {"date": date, "hour": hour, "month": month, "epoch_seconds": secs}
