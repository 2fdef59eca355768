"""Repeatable randomness from keys.

``rand``, ``randomSplit`` and ``sampleBy`` depend on how rows are partitioned. A seeded hash of a
row's key does not, so splits, folds, bags and shuffles made from it are the same on every run,
cluster size and input order. The hash is the first 8 hex digits of
``md5(seed || ':' || key1 || ':' || key2 ...)`` read as a BIGINT in [0, 2**32); DuckDB computes the
same value as ``('0x' || substr(md5(...), 1, 8))::BIGINT``.
"""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

HASH_RANGE = 1 << 32


def seeded_hash(seed, *cols) -> Column:
    """BIGINT in [0, 2**32) from md5 of ``seed:col1:col2...``; null when any part is null."""
    parts = [F.lit(str(seed))]
    for c in cols:
        parts += [F.lit(":"), (F.col(c) if isinstance(c, str) else c).cast("string")]
    return F.conv(F.substring(F.md5(F.concat(*parts)), 1, 8), 16, 10).cast("bigint")


def hash_uniform(seed, *cols) -> Column:
    """A uniform draw in (0, 1) from the seeded hash, never exactly 0 or 1."""
    return (seeded_hash(seed, *cols).cast("double") + F.lit(0.5)) / F.lit(float(HASH_RANGE))


def hash_normal(seed, *cols) -> Column:
    """A standard normal draw by Box-Muller over two independent hash uniforms."""
    u1 = hash_uniform(f"{seed}:u1", *cols)
    u2 = hash_uniform(f"{seed}:u2", *cols)
    return F.sqrt(F.lit(-2.0) * F.log(u1)) * F.cos(F.lit(2.0 * math.pi) * u2)


def fast_uniform(seed, *cols) -> Column:
    """A uniform draw in (0, 1) from xxhash64 of the seed and columns: cheap, repeatable, not SQL-portable."""
    h = F.xxhash64(F.lit(str(seed)), *[F.col(c) if isinstance(c, str) else c for c in cols])
    return (F.pmod(h, F.lit(HASH_RANGE)).cast("double") + F.lit(0.5)) / F.lit(float(HASH_RANGE))


def hash_poisson1(seed, *cols, steps: int = 4096) -> Column:
    """A Poisson(1) count from the seed and columns (bootstrap bag weights), by a table of ``steps`` equally likely draws.

    The table is one constant, so a row with many draws stays a short expression.
    """
    draws, k, below, term = [], 0, 0.0, math.exp(-1.0)
    for step in range(steps):
        while (step + 0.5) / steps > below + term:
            k, below, term = k + 1, below + term, term / (k + 1)
        draws.append(str(k))
    table = F.split(F.lit(",".join(draws)), ",").cast("array<int>")
    return F.get(table, F.pmod(F.xxhash64(F.lit(str(seed)), *cols), F.lit(steps)).cast("int"))
