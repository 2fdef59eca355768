"""Run and model-version tables: DataFrame-in, DataFrame-out, every model handled in one pass.

A run log is an append-only table of (run_id, experiment, seq, kind, key, metric, tag) events; a
key logged again later in a run replaces the earlier value (the largest ``seq`` counts, even when
its value is null). A version table lists (name, version, stage, run_id, source, ...) with the
version kept as text; it is compared as an integer so 10 beats 9. Stage names are matched after
trimming and case folding.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from labelflow.functions.columns import is_number
from labelflow.functions.prefix import running_totals

INTEGER_TEXT = r"^[+-]?[0-9]+$"


def as_integer(c) -> Column:
    """Text to BIGINT when it is an integer after trimming, else null."""
    t = F.trim(F.col(c) if isinstance(c, str) else c)
    return F.when(t.rlike(INTEGER_TEXT), t.try_cast("bigint"))


def stage_is(col: str, stage: str) -> Column:
    return F.lower(F.trim(F.col(col))) == F.lit(stage.strip().lower())


# -- run log -------------------------------------------------------------------------------------
def latest_items(events: DataFrame) -> DataFrame:
    """Per (run_id, kind, key): metric and tag of the row with the largest seq."""
    # one max_by per column keeps the buffers fixed-width (hash aggregation); seq is unique per run
    return events.groupBy("run_id", "kind", "key").agg(
        F.max_by("metric", "seq").alias("metric"), F.max_by("tag", "seq").alias("tag")
    )


def run_value(events: DataFrame, key: str, kind: str | None = None, field: str = "metric") -> DataFrame:
    """(run_id, value): the value of one exact key at the run's largest seq for that key."""
    rows = events.where(F.col("key") == key)
    if kind is not None:
        rows = rows.where(F.col("kind") == kind)
    return rows.groupBy("run_id").agg(F.max_by(F.col(field), F.col("seq")).alias("value"))


def run_table(events: DataFrame) -> DataFrame:
    """One row per run: experiment, metrics, params and tags maps of the latest values, event count."""
    items = latest_items(events)
    per_run = items.groupBy("run_id").agg(
        F.map_from_entries(F.collect_list(F.when(F.col("kind") == "metric", F.struct("key", "metric")))).alias("metrics"),
        F.map_from_entries(F.collect_list(F.when(F.col("kind") == "param", F.struct("key", "tag")))).alias("params"),
        F.map_from_entries(F.collect_list(F.when(F.col("kind") == "tag", F.struct("key", "tag")))).alias("tags"),
    )
    counts = events.groupBy("run_id").agg(F.min("experiment").alias("experiment"), F.count(F.lit(1)).alias("n_events"))
    return counts.join(per_run, "run_id").select(
        "run_id", "experiment", "metrics", "params", "tags", F.col("n_events").cast("bigint")
    )


def new_run_events(run_id: str, experiment: str, items: list[tuple[str, str, object]], start_seq: int, spark, logged_at=None) -> DataFrame:
    """Rows to append to a run log: (kind, key, value) items with consecutive seq numbers."""
    from labelflow.sources.schemas import RUN_EVENTS
    from labelflow.sources.versioned import now_utc

    ts = logged_at or now_utc()
    rows = []
    for i, (kind, key, value) in enumerate(items):
        metric = float(value) if kind == "metric" and value is not None else None
        tag = None if kind == "metric" else (None if value is None else str(value))
        rows.append((run_id, experiment, start_seq + i, kind, key, metric, tag, ts))
    return spark.createDataFrame(rows, RUN_EVENTS)


def search_items(results: DataFrame) -> list[tuple[str, str, float]]:
    """Items to log for a grid search: one metric per setting, of which there are few."""
    return [("metric", f"cv_accuracy/{r.max_depth}/{r.num_trees}/{r.impurity}", r.cv_accuracy) for r in results.collect()]


# -- version table -------------------------------------------------------------------------------
def registered_versions(versions: DataFrame) -> DataFrame:
    """Version rows once per (name, version) (listed-twice rows are copies), version as BIGINT."""
    return versions.dropDuplicates(["name", "version"]).withColumn("version_text", F.col("version")).withColumn(
        "version", as_integer("version_text")
    )


def list_models(versions: DataFrame) -> DataFrame:
    return registered_versions(versions).select("name", "version", "current_stage", "source", "status")


def latest_version(versions: DataFrame, stage: str | None = None) -> DataFrame:
    """Per name, the row with the largest integer version (optionally within one stage)."""
    v = registered_versions(versions).where(F.col("version").isNotNull())
    if stage is not None:
        v = v.where(stage_is("current_stage", stage))
    cols = ["current_stage", "run_id", "source", "status"]
    top = v.groupBy("name").agg(F.max("version").alias("version"), *[F.max_by(c, "version").alias(c) for c in cols])
    return top.select("name", "version", *cols)


def validation_gate(versions: DataFrame, events: DataFrame, key: str = "accuracy_TEST",
                    threshold: float = 0.8) -> DataFrame:
    """Per name, the newest version in stage None gated on its run's logged metric (inclusive)."""
    cand = latest_version(versions, "None").select("name", "version", "run_id")
    acc = run_value(events, key, kind="metric").withColumnRenamed("value", "accuracy")
    passed = F.coalesce(is_number("accuracy") & (F.col("accuracy") >= threshold), F.lit(False))
    return cand.join(acc, "run_id", "left").select(
        "name", "version", "run_id", "accuracy",
        F.when(passed, F.lit("passed")).otherwise(F.lit("failed")).alias("validation"),
        F.when(passed, F.lit("Staging")).otherwise(F.lit("None")).alias("new_stage"),
    )


def promote(versions: DataFrame, from_stage: str = "Staging", to_stage: str = "Production") -> DataFrame:
    """Per name, the newest version in ``from_stage`` moves to ``to_stage``; every other row keeps its stage."""
    v = registered_versions(versions)
    newest = v.where(stage_is("current_stage", from_stage) & F.col("version").isNotNull()).groupBy("name").agg(
        F.max("version").alias("_promote")
    )
    out = v.join(newest, "name", "left")
    return out.select(
        "name", "version", F.col("current_stage").alias("stage_before"),
        F.when(F.col("version") == F.col("_promote"), F.lit(to_stage)).otherwise(F.col("current_stage")).alias("stage_after"),
    )


def model_name_of(experiment: Column) -> Column:
    """Last '/'-segment of an experiment path without a trailing '_experiment'."""
    return F.regexp_replace(F.regexp_extract(experiment, r"([^/]*)$", 1), r"_experiment$", "")


def register_new_runs(events: DataFrame, versions: DataFrame) -> DataFrame:
    """Every run not yet in the version table becomes the next version of its model, stage None.

    Per model, new runs are numbered after the largest existing version in order of their first
    logged time (ties by run_id); runs without any logged time come last.
    """
    runs = events.groupBy("run_id").agg(
        F.min("experiment").alias("experiment"), F.coalesce(F.unix_micros(F.min("logged_at")), F.lit(1 << 62)).alias("_first")
    )
    known = versions.select("run_id").distinct()
    new = runs.join(known, "run_id", "left_anti").withColumn("name", model_name_of(F.col("experiment")))
    top = registered_versions(versions).groupBy("name").agg(F.max("version").alias("_m"))
    ranked = running_totals(new.withColumn("_one", F.lit(1)), ["name"], ["_first", "run_id"], ["_one"])
    return ranked.join(top, "name", "left").select(
        "name",
        (F.coalesce(F.col("_m"), F.lit(0)) + F.col("cum__one")).cast("bigint").alias("version"),
        "run_id",
        F.lit("None").alias("current_stage"),
    )


LINEAGE_TAGS = ["train_dataset_version", "test_dataset_version", "train_dataset_path", "test_dataset_path"]


def run_lineage(versions: DataFrame, events: DataFrame) -> DataFrame:
    """Each version with its run's recorded data set versions and paths (latest tag values)."""
    tags = latest_items(events.where((F.col("kind") == "tag") & F.col("key").isin(LINEAGE_TAGS)))
    wide = tags.groupBy("run_id").pivot("key", LINEAGE_TAGS).agg(F.first("tag"))
    seen = events.select("run_id").distinct().withColumn("run_found", F.lit(True))
    v = registered_versions(versions).select("name", "version", "run_id")
    out = v.join(seen, "run_id", "left").join(wide, "run_id", "left")
    return out.select(
        "name", "version", "run_id",
        F.coalesce(F.col("run_found"), F.lit(False)).alias("run_found"),
        as_integer("train_dataset_version").alias("train_dataset_version"),
        as_integer("test_dataset_version").alias("test_dataset_version"),
        F.col("train_dataset_path"), F.col("test_dataset_path"),
    )


HISTORY_TAGS = ["train_dataset_version", "test_dataset_version", "fs_table_version"]


def train_history(events: DataFrame, versions: DataFrame) -> DataFrame:
    """Every run with its number within the experiment, its score, the data versions it used, and what it became."""
    runs = events.groupBy("run_id").agg(F.min_by("experiment", "seq").alias("experiment"), F.min("logged_at").alias("started_at"))
    numbered = running_totals(runs.withColumn("_one", F.lit(1)), ["experiment"], ["started_at", "run_id"], ["_one"])
    items = events.groupBy("run_id").agg(
        F.max_by("metric", F.when((F.col("kind") == "metric") & (F.col("key") == "best_cv_score"), F.col("seq"))).alias("cv_score"),
        *[as_integer(F.max_by("tag", F.when((F.col("kind") == "tag") & (F.col("key") == key), F.col("seq")))).alias(key) for key in HISTORY_TAGS])
    models = registered_versions(versions).groupBy("run_id").agg(F.sort_array(F.collect_set(F.struct("name", "version"))).alias("registered"))
    return numbered.join(items, "run_id").join(models, "run_id", "left").select(
        "run_id", "experiment", "started_at", F.col("cum__one").cast("bigint").alias("run_no"), "cv_score", *HISTORY_TAGS,
        F.coalesce("registered", F.array().cast("array<struct<name:string,version:bigint>>")).alias("registered"))


#: Forest settings that training runs log, and what counts where a run logged none.
FOREST_SETTINGS = {"max_depth": 10, "n_estimators": 30, "criterion": "gini", "max_features": "sqrt"}


def forest_settings(versions: DataFrame, events: DataFrame) -> DataFrame:
    """Versions with the forest settings that their runs logged last, or the defaults."""
    params = latest_items(events.where((F.col("kind") == "param") & F.col("key").isin(*FOREST_SETTINGS)))
    wide = params.groupBy("run_id").pivot("key", list(FOREST_SETTINGS)).agg(F.first("tag"))
    return versions.join(wide, "run_id", "left").withColumns({
        key: F.coalesce(as_integer(key).cast("int") if isinstance(usual, int) else F.lower(F.trim(F.col(key))), F.lit(usual))
        for key, usual in FOREST_SETTINGS.items()})


def best_run(events: DataFrame, key: str = "accuracy_TEST") -> DataFrame:
    """Per experiment, the run with the largest latest value of a metric (ties to the smallest run_id)."""
    runs = events.groupBy("run_id").agg(F.min("experiment").alias("experiment"))
    vals = run_value(events, key).where(is_number("value"))
    scored = runs.join(vals, "run_id")
    pick = F.min_by(F.struct("run_id", "value"), F.struct((-F.col("value")).alias("neg"), F.col("run_id")))
    return scored.groupBy("experiment").agg(pick.alias("_r")).select(
        "experiment", F.col("_r.run_id").alias("run_id"), F.col("_r.value").alias("metric")
    )


def compare_runs(events: DataFrame, tolerance: float = 0.02, score_key: str = "best_cv_score",
                 branch_key: str = "branch") -> DataFrame:
    """Flag runs whose score falls more than ``tolerance`` below the best earlier run of their branch."""
    runs = events.groupBy("run_id").agg(
        F.min("experiment").alias("experiment"), F.unix_micros(F.min("logged_at")).alias("_first")
    )
    branch = run_value(events, branch_key, field="tag").withColumnRenamed("value", "branch")
    score = run_value(events, score_key).withColumnRenamed("value", "score")
    kept = runs.join(branch.where(F.col("branch").isNotNull()), "run_id").join(
        score.where(is_number("score")), "run_id"
    )
    ranked = running_totals(
        kept, ["experiment", "branch"], ["_first", "run_id"], ["score"], how="max", inclusive=False
    )
    best = F.col("cum_score")
    return ranked.select(
        "run_id", "experiment", "branch", "score", best.alias("best_earlier"),
        F.coalesce(F.col("score") < best - F.lit(tolerance), F.lit(False)).alias("regressed"),
    )
