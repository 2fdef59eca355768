"""End-to-end jobs of the lifecycle: ingest, data preparation, training, registration and gates.

Each job writes into a store folder: versioned data sets, the feature table, a registry (version
table), a run log and model packages. The registry and run log start as copies of the exported
``model_versions`` and ``run_events`` tables, and jobs append to them, so every decision a job makes
can be replayed from tables.
"""

from __future__ import annotations

import datetime as dt
import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from labelflow.config import materialize, new_work_dir
from labelflow.functions.columns import FEATURES, MEASURES, decode_label
from labelflow.operators import metrics, mixtures, models, registry, splits
from labelflow.operators.features import FeatureTable, feature_rows, key_violations, keys_present
from labelflow.operators.observations import joined_periods
from labelflow.plans import specimen
from labelflow.plans.features import DESCRIPTION
from labelflow.sources.schemas import MODEL_VERSIONS, RAW_OBSERVATIONS
from labelflow.sources.tables import read_table
from labelflow.sources.versioned import VersionedTable, now_utc

DEFAULT_MODEL = "specimen_rf_00000"


class Store:
    """Folders of one deployment: data sets, feature table, registry, run log and model packages.

    The registry (version table) and the run log are versioned tables too: registering, logging
    and changing stages add versions, so every past state stays readable.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self.registry = VersionedTable(spark, f"{self.root}/registry")
        self.runs = VersionedTable(spark, f"{self.root}/runs")

    def dataset(self, name: str) -> VersionedTable:
        return VersionedTable(self.spark, f"{self.root}/datasets/{name}")

    def features(self) -> FeatureTable:
        return FeatureTable(self.spark, f"{self.root}/features", description=DESCRIPTION)

    def versions(self) -> DataFrame:
        return self.registry.read()

    def events(self) -> DataFrame:
        return self.runs.read()

    def seed_from(self, data_dir: str) -> "Store":
        """Start the registry and run log from the exported tables (once)."""
        if self.registry.latest_version() is None:
            self.registry.overwrite(read_table(self.spark, data_dir, "model_versions"))
        if self.runs.latest_version() is None:
            self.runs.overwrite(read_table(self.spark, data_dir, "run_events"))
        return self

    def log_run(self, run_id: str, experiment: str, items: list) -> None:
        """Append (kind, key, value) items to one run, after its last logged seq."""
        last = self.events().where(F.col("run_id") == run_id).agg(F.max("seq")).first()[0] or 0
        self.runs.append(registry.new_run_events(run_id, experiment, items, last + 1, self.spark))

    def log_items(self, items: DataFrame) -> None:
        """Append items (run_id, name, kind, key, metric, tag) to their runs, after each run's last logged seq.

        ``name`` is the run's model; it names the experiment of a run without any logged row.
        """
        last = self.events().groupBy("run_id").agg(F.max("seq").alias("_last"), F.min("experiment").alias("_known"))
        place = F.row_number().over(Window.partitionBy("run_id").orderBy("kind", "key"))
        rows = items.where("run_id is not null").dropDuplicates(["run_id", "kind", "key"]).join(last, "run_id", "left").select(
            "run_id", F.coalesce("_known", F.concat(F.lit("/models/"), "name", F.lit("_experiment"))).alias("experiment"),
            (F.coalesce("_last", F.lit(0)) + place).alias("seq"), "kind", "key", "metric", "tag",
            F.lit(now_utc()).cast("timestamp").alias("logged_at"))
        self.runs.append(materialize(rows))

    def set_stages(self, changes: DataFrame) -> None:
        """Write new stages (name, version, stage_after) to the version table as a new version."""
        v = registry.registered_versions(self.versions())
        upd = v.join(changes.select("name", "version", F.col("stage_after").alias("_new")), ["name", "version"], "left")
        changed = F.col("_new").isNotNull() & (F.col("_new") != F.col("current_stage"))
        out = upd.select(
            "name", F.col("version_text").alias("version"),
            F.coalesce("_new", "current_stage").alias("current_stage"), "run_id", "source", "status",
            "creation_timestamp",
            F.when(changed, F.lit(now_utc()).cast("timestamp")).otherwise(F.col("last_updated_timestamp")).alias("last_updated_timestamp"),
            "description",
        )
        self.registry.overwrite(materialize(out))


# -- ingest ----------------------------------------------------------------------------------------
def ingest_batch(store: Store, raw_batch: DataFrame, label_batch: DataFrame) -> int:
    """Append a batch to the raw and label logs and upsert its scaled features by key.

    A batch with repeated (Id, hour) keys of differing values is rejected before anything is
    written. Returns the feature table's new version.
    """
    rows = feature_rows(raw_batch)
    bad = key_violations(rows.where(keys_present(["Id", "hour"])), ["Id", "hour"])
    if bad.limit(1).count() > 0:
        raise ValueError("batch rejected: repeated (Id, hour) keys with differing values")
    store.dataset("raw_log").append(raw_batch)
    store.dataset("label_log").append(label_batch)
    return store.features().upsert(rows, check_keys=False)


def job_ingest(spark: SparkSession, data_dir: str, batch_id: int | None = None) -> DataFrame:
    """Ingest one batch (default the newest) on top of a feature table holding every earlier batch."""
    raw = specimen.raw(spark, data_dir)
    b = batch_id if batch_id is not None else raw.agg(F.max("batch_id")).first()[0]
    store = Store(spark, new_work_dir(spark, "job_ingest"))
    table = store.features()
    earlier = raw.where(F.col("batch_id") < F.lit(b))
    if earlier.limit(1).count() > 0:
        table.apply_batches(feature_rows(earlier))
    batch = raw.where(F.col("batch_id") == F.lit(b))
    labels = specimen.labels(spark, data_dir).where(F.col("batch_id") == F.lit(b)).select("Id", "hour", "target")
    ingest_batch(store, batch, labels)
    return table.read().select("Id", "hour", "date", *FEATURES)


def generate_batch(store: Store, data_dir: str, n: int = 50, at: dt.datetime | None = None) -> DataFrame:
    """Makes a labelled batch that resembles the catalogue, n rows per class, and ingests it.

    The clock is read once, so a specimen has the same date and hour in both logs. The rows are stored before they are
    used: their random ids and measurements are then the same in the logs, in the feature table and in the result.
    The store's logs continue those of ``data_dir``, which stay as they are.
    """
    spark, at = store.spark, (at or now_utc()).astimezone(dt.timezone.utc)
    logs = [specimen.raw(spark, data_dir)]
    if store.dataset("raw_log").latest_version() is not None:
        logs.append(store.dataset("raw_log").read())
    newest = max(log.agg(F.coalesce(F.max("batch_id"), F.lit(0))).first()[0] for log in logs)
    drawn = mixtures.synthesize(spark, specimen.catalog(spark, data_dir), n=n, seed=int(at.timestamp() * 1e6))
    batches = store.dataset("generated")
    version = batches.append(drawn.select(
        F.uuid().alias("Id"), F.lit(at.date()).alias("date"), F.lit(at.hour).alias("hour"), F.lit(newest + 1).cast("bigint").alias("batch_id"),
        *MEASURES, "target"))
    batch = batches.read(version).where(F.col("batch_id") == newest + 1)
    raw = batch.select(*[F.lit(at).cast("timestamp").alias(c) if c == "measured_at" else c for c in RAW_OBSERVATIONS.fieldNames()])
    ingest_batch(store, raw, batch.select("Id", "hour", "target"))
    table = store.features().read().select("Id", "hour", *FEATURES)
    return batch.join(table, ["Id", "hour"]).select("Id", "date", "hour", "batch_id", *MEASURES, "target", *FEATURES)


def job_generate_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """A new batch like the catalogue, appended to both logs and upserted into the feature table."""
    return generate_batch(Store(spark, new_work_dir(spark, "job_generate_batch")), data_dir)


# -- data preparation ------------------------------------------------------------------------------
def job_data_prep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Named train, val and test data sets from the catalogue, stratified, with species names."""
    cat = specimen.catalog(spark, data_dir)
    kept = splits.keep_classes(cat, "label")
    dropped = cat.count() - kept.count()
    split = materialize(splits.train_val_test_split(kept.drop("species")))
    out = split.select(
        "specimen_id", *MEASURES, "label", decode_label("label").alias("species"), "split"
    )
    store = Store(spark, new_work_dir(spark, "job_data_prep"))
    for name, parts in [("train_val", ["train", "val"]), ("train", ["train"]), ("val", ["val"]), ("test", ["test"])]:
        store.dataset(name).overwrite(out.where(F.col("split").isin(parts)).drop("split"))
    spark.createDataFrame([(int(dropped),)], "dropped_rows bigint").write.mode("errorifexists").parquet(f"{store.root}/dropped")
    return out


# -- training --------------------------------------------------------------------------------------
@dataclass
class TrainResult:
    store: Store
    name: str
    version: int
    run_id: str
    model_path: str
    train_version: int
    test_version: int
    summary: DataFrame


def train(spark: SparkSession, data_dir: str, store: Store, name: str = DEFAULT_MODEL, grid: dict | None = None,
          seed: int = 21) -> TrainResult:
    """Build the training set, search the grid, register the best model and log its run."""
    feats = store.features()
    if not feats.exists():
        feats.apply_batches(feature_rows(specimen.raw(spark, data_dir)))
    fs_version = feats.latest_version()
    table = feats.read()
    dates = joined_periods(specimen.raw(spark, data_dir), specimen.labels(spark, data_dir)).first()
    if dates.earliest == dates.latest:
        raise ValueError("a single labelled date leaves no history to train on")
    rows = materialize(specimen.model_rows(specimen.labelled(spark, data_dir), table, latest=F.lit(dates.latest)))
    counts = rows.agg(
        F.sum(F.when(F.col("usable") & (F.col("split") == "train"), 1).otherwise(0)).alias("train"),
        F.sum(F.when(F.col("usable") & (F.col("split") == "test"), 1).otherwise(0)).alias("test"),
        F.sum(F.when(~F.col("usable"), 1).otherwise(0)).alias("dropped"),
    ).first()
    snap = rows.where("usable").select(*specimen.SNAPSHOT_COLUMNS)
    train_set = store.dataset("train")
    test_set = store.dataset("test")
    train_v = train_set.overwrite(snap.where(F.col("split") == "train").drop("split"))
    test_v = test_set.overwrite(snap.where(F.col("split") == "test").drop("split"))
    train_rows = train_set.read(train_v).withColumn("_rid", specimen.row_id())

    results, model, best = models.grid_search(train_rows, FEATURES, "target", F.col("_rid"), grid, seed=seed)
    run_id = uuid.uuid4().hex
    run_dir = f"{store.root}/artifacts/{run_id}"
    results.write.mode("errorifexists").parquet(f"{run_dir}/cv_results")
    spec = {
        "feature_lookups": [{"table": feats.path, "feature_names": FEATURES, "lookup_key": ["Id", "hour"]}],
        "label": "target",
        "features": FEATURES,
    }
    example = train_rows.select(*FEATURES)
    model_path = f"{run_dir}/model"
    models.save_package(model, model_path, spec, example.schema, example)

    scored = models.predict(model, train_rows, FEATURES)
    fit = metrics.weighted_metrics(metrics.confusion_cells(scored, "target", "prediction")).first()
    best_cv = results.where("is_best").first()["cv_accuracy"]
    experiment = f"/models/{name}_experiment"
    store.log_run(run_id, experiment, [
        ("param", "max_depth", best[0]), ("param", "n_estimators", best[1]), ("param", "criterion", best[2]),
        ("param", "max_features", "sqrt"),
        ("metric", "training_accuracy_score", fit["accuracy"]),
        ("metric", "training_precision_score", fit["weighted_precision"]),
        ("metric", "training_recall_score", fit["weighted_recall"]),
        ("metric", "training_f1_score", fit["weighted_f1"]),
        ("metric", "best_cv_score", best_cv), *registry.search_items(results),
        ("tag", "type", "random_forest"),
        ("tag", "train_dataset_version", train_v), ("tag", "test_dataset_version", test_v),
        ("tag", "fs_table_version", fs_version),
        ("tag", "train_dataset_path", train_set.path), ("tag", "test_dataset_path", test_set.path),
        ("tag", "raw_data_path", f"{data_dir}/raw_observations.parquet"),
        ("tag", "raw_labels_path", f"{data_dir}/observation_labels.parquet"),
        ("tag", "cv_results_path", f"{run_dir}/cv_results"),
    ])
    top = registry.registered_versions(store.versions()).where(F.col("name") == name).agg(F.max("version")).first()[0]
    version = (top or 0) + 1
    ts = now_utc()
    store.registry.append(spark.createDataFrame(
        [(name, str(version), "None", run_id, model_path, "READY", ts, ts, None)], MODEL_VERSIONS
    ))
    summary = spark.createDataFrame(
        [(name, version, run_id, int(best[0]), int(best[1]), str(best[2]), float(best_cv),
          int(counts["train"]), int(counts["test"]), int(counts["dropped"]))],
        "name string, version bigint, run_id string, max_depth int, num_trees int, impurity string, "
        "cv_accuracy double, train_rows bigint, test_rows bigint, dropped_rows bigint",
    )
    return TrainResult(store, name, version, run_id, model_path, train_v, test_v, summary)


def job_train(spark: SparkSession, data_dir: str, name: str = DEFAULT_MODEL) -> DataFrame:
    """Train and register a model from the labelled history; one summary row."""
    store = Store(spark, new_work_dir(spark, "job_train")).seed_from(data_dir)
    return train(spark, data_dir, store, name).summary


# -- registration, validation and promotion --------------------------------------------------------
def register_runs(store: Store) -> DataFrame:
    """Register every run that has no version yet, and append the new versions to the version table."""
    new = materialize(registry.register_new_runs(store.events(), store.versions()))
    ts, nothing = F.lit(now_utc()).cast("timestamp"), F.lit(None).cast("string")
    store.registry.append(new.select(
        "name", F.col("version").cast("string").alias("version"), "current_stage", "run_id", nothing.alias("source"),
        F.lit("READY").alias("status"), ts.alias("creation_timestamp"), ts.alias("last_updated_timestamp"),
        nothing.alias("description")))
    return new


def gate_versions(store: Store, key: str = "accuracy_TEST", threshold: float = 0.8) -> DataFrame:
    """Gate each name's newest unstaged version on its logged metric; tag its run and stage what passed."""
    gated = materialize(registry.validation_gate(store.versions(), store.events(), key, threshold))
    store.log_items(gated.select(
        "run_id", "name", F.lit("tag").alias("kind"), F.lit("validation").alias("key"),
        F.lit(None).cast("double").alias("metric"), F.col("validation").alias("tag")))
    store.set_stages(gated.where("validation = 'passed'").select("name", "version", F.col("new_stage").alias("stage_after")))
    return gated


def promote_versions(store: Store) -> DataFrame:
    """Move each name's newest staged version to production in the version table; every version with both stages."""
    stages = materialize(registry.promote(store.versions()))
    store.set_stages(stages.where("not stage_before <=> stage_after"))
    return stages


# -- streaming -------------------------------------------------------------------------------------
def incremental_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keep the feature table current from the raw log read as a stream."""
    from labelflow.sources.schemas import RAW_OBSERVATIONS
    from labelflow.sources.tables import table_path
    from labelflow.streaming.incremental import ingest_stream

    store = Store(spark, new_work_dir(spark, "incremental_ingest"))
    table = store.features()
    query = ingest_stream(spark, table_path(data_dir, "raw_observations"), RAW_OBSERVATIONS, table,
                          f"{store.root}/_checkpoints/ingest", once=True)
    query.awaitTermination()
    return table.read().select("Id", "hour", "date", "batch_id", *FEATURES)
