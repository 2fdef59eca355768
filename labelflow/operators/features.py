"""The keyed feature table: scaled features, merge by key, versioned commits, lookups.

The table is log-structured: every commit appends its rows, partitioned by ``date``, tagged with
the commit version, and adds a line to the commit log. A version is read by keeping, per key, the
row with the largest (order column, version) among commits up to it. So an upsert costs only the
size of its batch, every batch can be its own version in a single write, old versions never
change, replaying a batch is harmless, and a late batch never overrides a newer one. The merge is
one hash aggregate on the key (partial aggregation first), so a hot key never lands whole in one
task.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from labelflow.functions.columns import FEATURES, MEASURES, clean_number, scaled
from labelflow.functions.prefix import dense_rank_values, running_totals
from labelflow.functions.summaries import bounded_broadcast
from labelflow.sources.schemas import COMMIT_LOG
from labelflow.sources.versioned import COMMIT_COLUMN, logged_rows, now_utc, read_if_exists

KEYS = ["Id", "hour"]


def scaled_features(
    raw: DataFrame,
    measures: Sequence[str] = MEASURES,
    features: Sequence[str] = FEATURES,
    factor: float = 2.0,
    carry: Sequence[str] = ("Id", "hour", "date"),
) -> DataFrame:
    """Each measurement times a factor, renamed to its feature name, with keys and date carried."""
    return raw.select(*carry, *[scaled(m, factor).alias(f) for m, f in zip(measures, features)])


def feature_ranges(df: DataFrame, columns: Sequence[str] = MEASURES) -> DataFrame:
    """Min, max and count of non-null, non-NaN values per column, in one pass (min-max fit)."""
    aggs = []
    for c in columns:
        v = clean_number(c)
        aggs += [F.min(v).alias(f"{c}__min"), F.max(v).alias(f"{c}__max"), F.count(v).alias(f"{c}__n")]
    wide = df.agg(*aggs)
    stack = ", ".join(f"'{c}', `{c}__min`, `{c}__max`, `{c}__n`" for c in columns)
    return wide.selectExpr(
        f"stack({len(columns)}, {stack}) as (feature, min_value, max_value, n)"
    ).select("feature", "min_value", "max_value", F.col("n").cast("bigint").alias("n"))


def minmax_features(
    df: DataFrame,
    measures: Sequence[str] = MEASURES,
    features: Sequence[str] = FEATURES,
    carry: Sequence[str] = ("Id", "hour", "date"),
) -> DataFrame:
    """(x - min) / (max - min) with min and max fitted over the frame; a constant column gives 0.

    The fit is a one-row aggregate joined back as a scalar subquery; nulls and NaN pass through.
    """
    fit = df.agg(F.struct(
        *[F.min(clean_number(m)).alias(f"{m}__min") for m in measures],
        *[F.max(clean_number(m)).alias(f"{m}__max") for m in measures],
    ).alias("fit"))
    params = fit.select("fit").scalar()  # one subquery, reused for every bound
    cols = []
    for m, f in zip(measures, features):
        lo = params.getField(f"{m}__min")
        hi = params.getField(f"{m}__max")
        x = F.col(m)
        span = hi - lo
        val = F.when(F.isnan(x), x).when(span == 0, F.lit(0.0)).otherwise(F.try_divide(x - lo, span))
        cols.append(F.when(x.isNotNull(), val).alias(f))
    return df.select(*carry, *cols)


def keys_present(keys: Sequence[str]):
    """True when no part of the key is null."""
    cond = F.lit(True)
    for k in keys:
        cond = cond & F.col(k).isNotNull()
    return cond


def merge_latest(rows: DataFrame, keys: Sequence[str] = KEYS, order: str = "batch_id") -> DataFrame:
    """Per key, the row with the largest order value; rows with a null key part are left out.

    One ``max_by`` per column over a single numeric order keeps every aggregation buffer
    fixed-width, so the merge runs as a hash aggregate with map-side partial aggregation rather
    than sorting all rows. Rows of a key with equal order values must be equal (a batch id names
    one content), which the upsert enforces inside each batch.
    """
    keys = list(keys)
    rest = [c for c in rows.columns if c not in keys]
    valid = rows.where(keys_present(keys))
    return valid.groupBy(*keys).agg(*[F.max_by(F.col(c), F.col(order)).alias(c) for c in rest])


def feature_rows(raw: DataFrame) -> DataFrame:
    """The feature table's columns from raw rows: key, date, batch and the scaled features."""
    return raw.select(
        "Id", "hour", "date", "batch_id", *[scaled(m).alias(f) for m, f in zip(MEASURES, FEATURES)]
    )


def merged_features(raw: DataFrame) -> DataFrame:
    """The feature table after every raw batch was upserted in batch order: later batches win."""
    return merge_latest(feature_rows(raw), KEYS, "batch_id")


def merge_changes(rows: DataFrame, before: int, after: int, keys: Sequence[str] = KEYS, order: str = "batch_id",
                  moved: Sequence[str] = ("date",), values: Sequence[str] = FEATURES) -> DataFrame:
    """What the merge of all batches up to ``after`` changes in the merge of those up to ``before``.

    One row per key that is new or whose columns differ (null equals null, NaN equals NaN). Both states of a key
    come from one aggregate over the rows, so no table is built or read twice.
    """
    columns = [*moved, *values]

    def state(last: int, name: str) -> list:
        chosen = F.when(F.col(order) <= last, F.col(order))
        return [F.max_by(F.col(c), chosen).alias(f"{name}_{c}") for c in columns] + [F.max(chosen).alias(f"batch_{name}")]

    both = rows.where(keys_present(keys)).groupBy(*keys).agg(*state(before, "before"), *state(after, "after"))
    differing = F.array_compact(F.array(*[F.when(~F.col(f"before_{c}").eqNullSafe(F.col(f"after_{c}")), F.lit(c)) for c in columns]))
    known = F.isnotnull("batch_before")
    named = both.where(F.isnotnull("batch_after")).withColumn("changed_columns", F.when(known, differing).otherwise(F.array().cast("array<string>")))
    change = F.when(~known, "added").when(F.arrays_overlap("changed_columns", F.array(*map(F.lit, values))), "changed").otherwise("moved")
    return named.where(~known | (F.size("changed_columns") > 0)).select(*keys, change.alias("change"), "changed_columns", "batch_before", "batch_after")


def key_violations(batch: DataFrame, keys: Sequence[str] = KEYS, values: Sequence[str] | None = None) -> DataFrame:
    """Keys that cannot be a primary key: a null part, or rows that differ in any value column.

    Exact repeated rows are not a violation. One row per violating key with the row count.
    """
    keys = list(keys)
    values = list(values) if values is not None else [c for c in batch.columns if c not in keys]
    per_key = batch.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("rows"),
        F.min(F.to_json(F.struct(*values))).alias("_lo"),
        F.max(F.to_json(F.struct(*values))).alias("_hi"),
    )
    nulls = ~keys_present(keys)
    return per_key.where(nulls | (F.col("_lo") != F.col("_hi"))).select(
        *keys, nulls.alias("nulls_in_key"), F.col("rows").cast("bigint").alias("rows")
    )


def feature_lookup(
    rows: DataFrame,
    features: DataFrame,
    names: Sequence[str] = FEATURES,
    keys: Sequence[str] = KEYS,
    hit_column: str | None = None,
) -> DataFrame:
    """Attach named features by exact key, keeping rows that miss (their features are null).

    The feature side must have unique keys (the merged table has); with ``hit_column`` a boolean
    tells whether the key was found.
    """
    keys = list(keys)
    side = features.select(*keys, *names)
    if hit_column:
        side = side.withColumn(hit_column, F.lit(True))
    out = rows.join(side, keys, "left")
    if hit_column:
        out = out.withColumn(hit_column, F.coalesce(F.col(hit_column), F.lit(False)))
    return out


def training_set(
    base: DataFrame,
    lookups: Sequence[tuple[DataFrame, Sequence[str]]],
    label: str,
    exclude: Sequence[str] = (),
    keys: Sequence[str] = KEYS,
) -> DataFrame:
    """Fold the feature lookups over the base rows, drop excluded columns, keep the label."""
    out = base
    for table, names in lookups:
        out = feature_lookup(out, table, names, keys)
    return out.drop(*[c for c in exclude if c != label])


class FeatureTable:
    """A keyed, date-partitioned, versioned feature table in a shared folder."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        keys: Sequence[str] = KEYS,
        partition_col: str = "date",
        order_col: str = "batch_id",
        description: str = "",
    ):
        self.spark = spark
        self.path = path.rstrip("/")
        self.keys = list(keys)
        self.partition_col = partition_col
        self.order_col = order_col
        self.description = description
        self.changes_path = f"{self.path}/changes"
        self.commits_path = f"{self.path}/_commits"
        self.meta_path = f"{self.path}/_meta"
        self.snapshots_path = f"{self.path}/snapshots"
        self.snapshot_log_path = f"{self.path}/_snapshots"

    # -- metadata -------------------------------------------------------------------------------
    def exists(self) -> bool:
        return read_if_exists(self.spark, self.commits_path, COMMIT_LOG) is not None

    def _write_meta(self) -> None:
        meta = {
            "primary_keys": self.keys,
            "partition_columns": [self.partition_col],
            "order_column": self.order_col,
            "description": self.description,
        }
        self.spark.createDataFrame([(json.dumps(meta),)], "meta string").coalesce(1).write.mode(
            "ignore"
        ).text(self.meta_path)

    def history(self) -> DataFrame:
        """Commits, newest first."""
        log = read_if_exists(self.spark, self.commits_path, COMMIT_LOG)
        if log is None:
            log = self.spark.createDataFrame([], COMMIT_LOG)
        return log.orderBy(F.desc("version"))

    def latest_version(self) -> int | None:
        log = read_if_exists(self.spark, self.commits_path, COMMIT_LOG)
        return None if log is None else log.agg(F.max("version")).first()[0]

    # -- reads ----------------------------------------------------------------------------------
    def _changes(self, schema=None) -> DataFrame:
        """All committed change rows; an empty frame when no commit stored a row yet."""
        changes = read_if_exists(self.spark, self.changes_path)
        if changes is not None:
            return changes
        if schema is None:
            from labelflow.sources.schemas import FEATURE_TABLE
            from pyspark.sql import types as T
            schema = T.StructType([*FEATURE_TABLE.fields, T.StructField("_version", T.LongType()),
                                   T.StructField(COMMIT_COLUMN, T.StringType())])
        return self.spark.createDataFrame([], schema)

    def _snapshot_at_or_below(self, v: int) -> tuple[int, str] | None:
        log = read_if_exists(self.spark, self.snapshot_log_path, "version bigint, path string")
        if log is None:
            return None
        row = log.where(F.col("version") <= v).orderBy(F.desc("version")).first()
        return None if row is None else (row["version"], row["path"])

    def read(self, version: int | None = None) -> DataFrame:
        """The table as of a version (default latest): per key, the newest row among commits <= v.

        Reading starts from the newest compacted snapshot at or below v, so only commits after it
        are merged.
        """
        latest = self.latest_version()
        if latest is None:
            raise ValueError(f"feature table at {self.path} does not exist")
        v = latest if version is None else int(version)
        if v < 0 or v > latest:
            raise ValueError(f"version {v} does not exist (latest is {latest})")
        snap = self._snapshot_at_or_below(v)
        start = -1 if snap is None else snap[0]
        log = self.history().where((F.col("version") > start) & (F.col("version") <= v))
        recent = (F.col("_version") > start) & (F.col("_version") <= v)
        changes = logged_rows(self._changes().where(recent), log)
        if snap is not None:
            base = self.spark.read.parquet(snap[1]).withColumn("_version", F.lit(start).cast("bigint"))
            changes = base.unionByName(changes)
        merged = merge_latest(changes, self.keys, self.order_col or "_version")
        return merged.drop("_version")

    def compact(self, version: int | None = None) -> int:
        """Write the merged table at a version (default latest) as a snapshot; returns that version.

        Later reads at or above it merge only the commits after it; older versions stay readable
        from the change log. Nothing is deleted.
        """
        v = self.latest_version() if version is None else int(version)
        path = f"{self.snapshots_path}/v{v}-{uuid.uuid4().hex[:8]}"
        self.read(v).hint("rebalance", self.partition_col).write.mode("errorifexists").partitionBy(
            self.partition_col).parquet(path)
        self.spark.createDataFrame([(v, path)], "version bigint, path string").write.mode("append").parquet(
            self.snapshot_log_path)
        return v

    # -- writes ---------------------------------------------------------------------------------
    def create(self, batch: DataFrame) -> DataFrame:
        """Create the table from one batch after the key check; returns the violations (empty if clean).

        A batch with any violating key creates nothing. Exact repeats count in the check and are stored once.
        """
        if self.exists():
            raise ValueError(f"feature table at {self.path} already exists")
        violations = key_violations(batch, self.keys)
        if violations.limit(1).count() > 0:
            return violations
        self.apply_batches(batch.dropDuplicates())
        return violations

    def upsert(self, batch: DataFrame, check_keys: bool = True) -> int:
        """Merge one batch by key as a new version; creates the table if absent."""
        if check_keys:
            bad = key_violations(batch.where(keys_present(self.keys)), self.keys)
            if bad.limit(1).count() > 0:
                raise ValueError("batch holds repeated keys with differing values")
        return self.apply_batches(batch, one_version=True)

    def apply_batches(self, rows: DataFrame, one_version: bool = False) -> int:
        """Upsert every batch of ``rows`` in ascending order column, each as its own version.

        All batches are written in one job; the commit log gets one line per batch with the rows it
        brought and the number of keys after it. Returns the last version written.
        """
        spark = self.spark
        keys, oc = self.keys, self.order_col
        latest = self.latest_version()
        base = 0 if latest is None else latest + 1
        commit = uuid.uuid4().hex
        valid = rows.where(keys_present(keys))
        if one_version:
            tagged = valid.withColumn("_version", F.lit(base).cast("bigint"))
            versions = rows.agg(F.max(oc).alias(oc)).select(F.lit(base).cast("bigint").alias("_version"), oc)
        else:
            # one version per distinct batch (even one whose rows all lack a key), ascending; the
            # rank table has one row per batch and is broadcast only when its checked size allows
            ranks = bounded_broadcast(dense_rank_values(rows, oc), 2_000_000, "batch ranks")
            tagged = valid.join(ranks, oc).withColumn(
                "_version", (F.col("rank") + F.lit(base)).cast("bigint")
            ).drop("rank")
            versions = ranks.select((F.col("rank") + F.lit(base)).cast("bigint").alias("_version"), oc)
        cols = [*keys, self.partition_col, oc, *[c for c in tagged.columns if c not in (*keys, self.partition_col, oc, "_version")], "_version"]
        # rebalance: adaptive execution splits a hot date across tasks and packs small ones together,
        # so a commit writes few files per date partition without sending a whole date to one task
        out = tagged.select(*cols).withColumn(COMMIT_COLUMN, F.lit(commit))
        out.hint("rebalance", self.partition_col).write.mode("append").partitionBy(
            self.partition_col
        ).parquet(self.changes_path)

        # commit log: rows brought and keys after each new version
        changes = self._changes(out.schema)
        written = changes.where((F.col("_version") >= base) & (F.col(COMMIT_COLUMN) == commit))
        per_version = versions.withColumnRenamed(oc, "batch_id").join(
            written.groupBy("_version").agg(F.count(F.lit(1)).alias("rows_in")), "_version", "left"
        ).fillna(0, ["rows_in"])
        first_seen = written.groupBy(*keys).agg(F.min("_version").alias("_first"))
        if latest is not None:
            old_keys = self.read(latest).select(*keys)
            first_seen = first_seen.join(old_keys, keys, "left_anti")
            keys_before = self.history().where(F.col("version") == latest).first()["keys_after"]
        else:
            keys_before = 0
        new_keys = first_seen.groupBy(F.col("_first").alias("_version")).agg(F.count(F.lit(1)).alias("new_keys"))
        commits = per_version.join(new_keys, "_version", "left").fillna(0, ["new_keys"])
        if one_version:
            commits = commits.withColumn("cum_new_keys", F.col("new_keys"))
        else:
            commits = running_totals(commits, [], ["_version"], ["new_keys"])
        ts = now_utc()
        log = commits.select(
            F.col("_version").cast("bigint").alias("version"),
            F.col("batch_id").cast("bigint").alias("batch_id"),
            F.when(F.col("_version") == 0, F.lit("create")).otherwise(F.lit("merge")).alias("operation"),
            F.col("rows_in").cast("bigint").alias("rows_in"),
            (F.col("cum_new_keys") + F.lit(keys_before)).cast("bigint").alias("keys_after"),
            F.lit(ts).cast("timestamp").alias("committed_at"),
            F.lit(commit).alias("commit_id"),
        )
        log.write.mode("append").parquet(self.commits_path)
        if latest is None:
            self._write_meta()
        return self.latest_version()
