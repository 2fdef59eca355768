"""Scoring with registered models: validation, the latest day, single batches, a stream, and shadow runs.

Every job finds its model by name and version in the store's registry and predicts with that version's own forest.
"""

from __future__ import annotations

import uuid
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from functools import cached_property

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from labelflow.config import materialize, new_work_dir
from labelflow.functions.columns import CLASSES, FEATURES, decode_label
from labelflow.operators import drift, models, registry
from labelflow.operators import observations as obs
from labelflow.operators.features import feature_lookup
from labelflow.plans import jobs, specimen
from labelflow.sources.schemas import RAW_OBSERVATIONS
from labelflow.sources.tables import table_path
from labelflow.sources.versioned import VersionedTable
from labelflow.streaming.incremental import read_scored, score_stream

#: Artifact locations of an exported registry: the files themselves were not exported.
EXPORTED = "store://"


@dataclass
class LoadedModel:
    """A version's forest, its features, and the rows that it was trained and is tested on."""

    model: PipelineModel
    features: list[str]
    train: DataFrame
    test: DataFrame


class RegisteredModels:
    """Loads the model of any registered version.

    A version that a training job registered has a package, and its run names its data sets. A version of an exported
    registry has neither. Its forest is then fitted again with the settings that its run logged, on the training
    rows that the tables give. Versions with equal settings share one fit, so the number of fits depends on the
    settings in use, not on the number of models.
    """

    def __init__(self, store: jobs.Store, data_dir: str, seed: int = 21):
        self.store, self.data_dir, self.seed = store, data_dir, seed
        self._forests: dict[tuple, PipelineModel] = {}

    @cached_property
    def snapshot(self) -> DataFrame:
        """Training and test rows of a model without data sets of its own."""
        return materialize(specimen.train_test(self.store.spark, self.data_dir))

    @cached_property
    def learning_table(self) -> tuple[list, DataFrame]:
        """What those models learn from; one table for the forests of all settings."""
        return models.learning_table(self.snapshot.where(F.col("split") == "train"), FEATURES, "target")

    def find(self, name: str, stage: str | None = None, version: int | None = None, other_than: int | None = None) -> Row | None:
        """The newest version of a name, in a stage if one is given; or a certain version; or any but one."""
        rows = self.store.versions().where(F.col("name") == name)
        number = registry.as_integer("version")
        if version is not None:
            rows = rows.where(number == version)
        if other_than is not None:
            rows = rows.where(number != other_than)
        return registry.latest_version(rows, stage).first()

    def described(self, versions: DataFrame) -> DataFrame:
        """Versions with ``package`` (null if they have none), the settings that rebuild them, and ``forest``, which
        names the model: versions with the same one predict alike."""
        packaged = F.col("source").isNotNull() & ~F.col("source").startswith(EXPORTED)
        out = registry.forest_settings(versions, self.store.events()).withColumn("package", F.when(packaged, F.col("source")))
        return out.withColumn("forest", F.coalesce("package", F.concat_ws("/", *registry.FOREST_SETTINGS)))

    def load(self, version: Row) -> LoadedModel:
        """The model of a row of ``find`` or ``described``."""
        spark = self.store.spark
        if "forest" not in version:
            found = spark.createDataFrame([(version.name, version.run_id, version.source)], "name string, run_id string, source string")
            version = self.described(found).first()
        if version.package is not None:
            model, spec = models.load_package(spark, version.package)
            tags = registry.run_lineage(self.store.versions().where(F.col("run_id") == version.run_id), self.store.events()).first()
            train, test = (VersionedTable(spark, tags[f"{side}_dataset_path"]).read(tags[f"{side}_dataset_version"])
                           for side in ("train", "test"))
            return LoadedModel(model, spec["features"], train, test)
        train, test = (self.snapshot.where(F.col("split") == side) for side in ("train", "test"))
        if version.forest not in self._forests:
            stages, rows = self.learning_table
            grown = models.forest(version.max_depth, version.n_estimators, version.criterion, self.seed, version.max_features).fit(rows)
            self._forests[version.forest] = PipelineModel([*stages, grown])
        return LoadedModel(self._forests[version.forest], FEATURES, train, test)


def _new_store(spark: SparkSession, data_dir: str, job: str) -> jobs.Store:
    return jobs.Store(spark, new_work_dir(spark, job)).seed_from(data_dir)


def feature_table(store: jobs.Store, data_dir: str) -> DataFrame:
    """The store's feature table, or what it would hold after all raw batches if the store has none yet."""
    table = store.features()
    return table.read() if table.exists() else specimen.features(store.spark, data_dir)


def day_to_score(store: jobs.Store, data_dir: str) -> DataFrame:
    """Labelled rows of the latest date with their looked-up features."""
    spark = store.spark
    day = obs.latest_slice(specimen.labelled(spark, data_dir), latest=specimen.latest_date(spark, data_dir))
    return feature_lookup(day.select("Id", "hour", "date", "batch_id", "target"), feature_table(store, data_dir), FEATURES)


# -- validation and promotion ----------------------------------------------------------------------
def _class_counts(loaded: LoadedModel) -> dict[tuple, int]:
    """Test rows by class and prediction."""
    scored = models.predict(loaded.model, loaded.test, loaded.features)
    return {(r.target, r.prediction): r["count"] for r in scored.groupBy("target", "prediction").count().collect()}


def validate_and_promote(store: jobs.Store, data_dir: str, names: list[str] | None = None, threshold: float = 0.8) -> DataFrame:
    """Gates each name's newest unstaged version on its accuracy, then promotes the newest staged version.

    Each candidate is scored by its own model on its own test rows. The accuracy and the verdict are logged to its
    run, and its confusion matrix is stored. Failed versions stay in None, and the job still succeeds.
    """
    spark, known = store.spark, RegisteredModels(store, data_dir)

    def chosen() -> DataFrame:
        return store.versions().where(F.col("name").isin(names)) if names else store.versions()

    candidates = materialize(known.described(registry.latest_version(chosen(), "None")))
    forests = candidates.dropDuplicates(["forest"]).collect()  # one row per model to fit or load
    if any(row.package is None for row in forests):
        known.learning_table  # made once, before several fits share it
    with ThreadPoolExecutor(4) as pool:
        counts = dict(zip([row.forest for row in forests], pool.map(lambda row: _class_counts(known.load(row)), forests)))

    accuracy, shares = [], []
    for forest, cells in counts.items():
        total, known_cells = sum(cells.values()), sum(n for (_, predicted), n in cells.items() if predicted is not None)
        accuracy.append((forest, sum(n for (true, predicted), n in cells.items() if true == predicted) / total if total else None))
        shares += [(forest, i, j, cells.get((i, j), 0) / known_cells if known_cells else None) for i in CLASSES for j in CLASSES]
    matrix = spark.createDataFrame(shares, "forest string, true_class int, predicted_class int, share double")
    candidates.join(matrix, "forest").select(
        "name", "version", "true_class", decode_label("true_class").alias("true_species"),
        "predicted_class", decode_label("predicted_class").alias("predicted_species"), "share",
    ).write.parquet(f"{store.root}/validation/{uuid.uuid4().hex[:8]}/confusion_normalized")

    verdict = F.when(F.col("accuracy_test") >= threshold, "passed").otherwise("failed")
    gated = materialize(candidates.join(spark.createDataFrame(accuracy, "forest string, accuracy_test double"), "forest").select(
        "name", "version", "run_id", "accuracy_test", verdict.alias("validation")))
    none = F.lit(None)
    store.log_items(gated.select("run_id", "name", F.inline(F.array(
        F.struct(F.lit("metric").alias("kind"), F.lit("accuracy_TEST").alias("key"), F.col("accuracy_test").alias("metric"),
                 none.cast("string").alias("tag")),
        F.struct(F.lit("tag").alias("kind"), F.lit("validation").alias("key"), none.cast("double").alias("metric"),
                 F.col("validation").alias("tag"))))))
    store.set_stages(gated.where("validation = 'passed'").select("name", "version", F.lit("Staging").alias("stage_after")))
    moved = materialize(registry.promote(chosen()).where("not stage_before <=> stage_after").select("name", "version", "stage_after"))
    store.set_stages(moved)
    promoted = F.col("promoted_version") == F.col("version")
    return gated.join(moved.select("name", F.col("version").alias("promoted_version")), "name", "left").select(
        "name", F.col("version").alias("candidate_version"), "accuracy_test", "validation",
        F.when(F.col("validation") == "failed", "None").when(promoted, "Production").otherwise("Staging").alias("stage_after"),
        "promoted_version")


def job_validate_promote(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validates every model's newest unstaged version and promotes the newest staged one."""
    return validate_and_promote(_new_store(spark, data_dir, "job_validate_promote"), data_dir)


# -- scoring ---------------------------------------------------------------------------------------
def score_and_monitor(store: jobs.Store, data_dir: str, name: str = jobs.DEFAULT_MODEL, stage: str | None = None,
                      version: int | None = None) -> DataFrame:
    """Scores the latest labelled day and stores its drift against the rows that the model was trained on.

    Both replace the store's previous result. The registry stays as it is.
    """
    known = RegisteredModels(store, data_dir)
    found = known.find(name, stage, version)
    if found is None:
        raise ValueError(f"no registered version of {name!r}" + (f" in stage {stage!r}" if stage else ""))
    loaded = known.load(found)
    scored = models.predict(loaded.model, day_to_score(store, data_dir), loaded.features)
    table = store.dataset("scored")
    result = table.read(table.overwrite(scored.select("Id", "hour", "date", "batch_id", "target", *FEATURES, "prediction")))
    summary = drift.summarize(drift.drift_statistics(loaded.train, result, FEATURES))
    store.dataset("data_monitoring").overwrite(drift.report_row(summary).withColumn("model_version", F.lit(found.version)))
    return result


def job_score_monitor(spark: SparkSession, data_dir: str, name: str = jobs.DEFAULT_MODEL, stage: str | None = None) -> DataFrame:
    """Scores the latest day with the newest version and stores a drift report."""
    return score_and_monitor(_new_store(spark, data_dir, "job_score_monitor"), data_dir, name, stage)


def score_batch(spark: SparkSession, data_dir: str, batch_id: int | None = None, name: str = jobs.DEFAULT_MODEL) -> DataFrame:
    """Scores one raw batch (default the newest) with the newest version; rows without features get no prediction."""
    store = _new_store(spark, data_dir, "score_batch")
    known = RegisteredModels(store, data_dir)
    loaded = known.load(known.find(name))
    raw = specimen.raw(spark, data_dir)
    chosen = F.lit(batch_id) if batch_id is not None else raw.select(F.max("batch_id")).scalar()
    rows = feature_lookup(raw.where(F.col("batch_id") == chosen), feature_table(store, data_dir), loaded.features)
    return models.predict(loaded.model, rows, loaded.features).select(*RAW_OBSERVATIONS.fieldNames(), *FEATURES, "prediction")


def incremental_scoring(spark: SparkSession, data_dir: str, name: str = jobs.DEFAULT_MODEL) -> DataFrame:
    """Scores the raw log as a stream, each row once, with the version that is newest at each trigger."""
    store = _new_store(spark, data_dir, "incremental_scoring")
    known = RegisteredModels(store, data_dir)

    def current_model():
        loaded = known.load(known.find(name))
        return loaded.model, loaded.features

    output = f"{store.root}/scored_stream"
    score_stream(spark, table_path(data_dir, "raw_observations"), RAW_OBSERVATIONS, output,
                 f"{store.root}/_checkpoints/scoring", current_model, once=True).awaitTermination()
    return read_scored(spark, output)


def shadow_score(store: jobs.Store, data_dir: str, name: str = jobs.DEFAULT_MODEL, live: int | None = None,
                 shadow: int | None = None) -> DataFrame:
    """Scores the latest day with two versions in one pass and stores the rows in a table of their own.

    By default, the newest version in Production is live, and the newest other one is its shadow. A version that
    doesn't exist gives null as its number and prediction. Live scores and stages stay as they are.
    """
    known = RegisteredModels(store, data_dir)
    first = known.find(name, "Production" if live is None else None, live)
    second = known.find(name, None, shadow, None if shadow is not None or first is None else first.version)
    rows = day_to_score(store, data_dir)
    for role, found in (("live", first), ("shadow", second)):
        rows = rows.withColumn(f"{role}_version", F.lit(found and found.version).cast("bigint"))
        if found is None:
            rows = rows.withColumn(f"{role}_prediction", F.lit(None).cast("double"))
        else:
            loaded = known.load(found)
            rows = models.predict(loaded.model, rows, loaded.features, f"{role}_prediction")
    table = store.dataset("shadow_scored")
    return table.read(table.overwrite(rows.select(
        "Id", "hour", "date", "batch_id", "target", "live_version", "shadow_version", "live_prediction", "shadow_prediction")))


def job_shadow_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scores the latest day with the live version and with the newest other one, to compare them before a promotion."""
    return shadow_score(_new_store(spark, data_dir, "job_shadow_score"), data_dir)


def release(store: jobs.Store, data_dir: str, name: str = jobs.DEFAULT_MODEL, grid: dict | None = None) -> DataFrame:
    """Trains, validates, promotes and uses one new version; each step takes what the one before stored."""
    trained = jobs.train(store.spark, data_dir, store, name, grid)
    gate = validate_and_promote(store, data_dir, [name]).first()
    scored = score_and_monitor(store, data_dir, name, version=trained.version)
    day = scored.agg(F.max("date").alias("date"), F.count("*").alias("rows")).first()
    report = store.dataset("data_monitoring").read()
    return report.select(
        F.lit(name).alias("name"), F.lit(trained.version).cast("bigint").alias("version"),
        F.lit(gate.accuracy_test).cast("double").alias("accuracy_test"), F.lit(gate.validation).alias("validation"),
        F.lit(gate.promoted_version).cast("bigint").alias("promoted_version"), F.lit(day.date).cast("date").alias("scored_date"),
        F.lit(day.rows).cast("bigint").alias("scored_rows"), "share_drifted", "dataset_drift")


def job_release_cycle(spark: SparkSession, data_dir: str) -> DataFrame:
    """One whole release of the default model: its version, verdict, promotion and the drift of the day it scored."""
    return release(_new_store(spark, data_dir, "job_release_cycle"), data_dir)
