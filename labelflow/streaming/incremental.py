"""Incremental jobs over an appended Parquet log read as a stream.

The log is read with its declared schema; each micro-batch goes through ``foreachBatch``.
Scoring writes each attempt at a micro-batch into a folder of its own and then logs that folder. Readers
take logged folders only, and a batch that is in the log is not scored again, so an interrupted write or
a restart from the checkpoint neither loses nor repeats a row. Feature ingest upserts each micro-batch into the feature table, whose merge keeps the row of the largest batch id per key,
so a late or replayed file never overrides newer data. Triggers run on a schedule (every 30
minutes by default) or once on demand (``availableNow``).
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from labelflow.functions.columns import FEATURES, MEASURES, scaled
from labelflow.operators import models
from labelflow.operators.features import FeatureTable, feature_rows

#: The log of a scoring stream: one row per finished batch.
WRITTEN = "batch bigint, attempt string"


def scored_schema(features: Sequence[str] = FEATURES) -> str:
    """Columns of the scored rows."""
    return ", ".join(["Id string, hour int, date date, batch_id bigint", *[f"{name} double" for name in [*features, "prediction"]]])


def _trigger(writer, once: bool, every: str):
    return writer.trigger(availableNow=True) if once else writer.trigger(processingTime=every)


def _as_directory(spark: SparkSession, path: str) -> tuple[str, str | None]:
    """A stream source must be a folder: a single file is watched through its folder and name."""
    files = spark.read.parquet(path).inputFiles()
    stripped = path.rstrip("/")
    if len(files) == 1 and files[0].rstrip("/").endswith(stripped.split("://")[-1]):
        folder, name = stripped.rsplit("/", 1)
        return folder, name
    return path, None


def read_log_stream(spark: SparkSession, path: str, schema: StructType, max_files: int | None = None) -> DataFrame:
    """The appended log as a stream with a declared schema (new files are picked up per trigger)."""
    folder, name = _as_directory(spark, path)
    reader = spark.readStream.schema(schema).format("parquet")
    if name is not None:
        reader = reader.option("pathGlobFilter", name)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return reader.load(folder)


def score_stream(
    spark: SparkSession,
    source: str,
    schema: StructType,
    output: str,
    checkpoint: str,
    resolve_model: Callable[[], tuple],
    once: bool = True,
    every: str = "30 minutes",
    measures: Sequence[str] = MEASURES,
    features: Sequence[str] = FEATURES,
):
    """Score each arriving raw row once with the model current at that trigger.

    ``resolve_model`` returns (model, feature names); it is called per micro-batch, so a newly
    promoted version takes over at the next trigger.
    """
    stream = read_log_stream(spark, source, schema)
    log = f"{output}/log"
    # an empty first attempt, so that readers find both folders before the first batch
    spark.createDataFrame([], WRITTEN).coalesce(1).write.mode("append").parquet(log)
    spark.createDataFrame([], scored_schema(features)).coalesce(1).write.mode("append").parquet(f"{output}/rows/attempt=none")

    def per_batch(batch: DataFrame, batch_id: int) -> None:
        if spark.read.schema(WRITTEN).parquet(log).where(F.col("batch") == batch_id).count():
            return  # a retried batch that was already written: keep the first result
        model, names = resolve_model()
        rows = batch.select(
            "Id", "hour", "date", "batch_id", *[scaled(m).alias(f) for m, f in zip(measures, features)]
        )
        attempt = f"{batch_id}-{uuid.uuid4().hex[:12]}"
        models.predict(model, rows, names).write.parquet(f"{output}/rows/attempt={attempt}")
        spark.createDataFrame([(batch_id, attempt)], WRITTEN).coalesce(1).write.mode("append").parquet(log)

    query = _trigger(
        stream.writeStream.foreachBatch(per_batch).option("checkpointLocation", checkpoint), once, every
    ).start()
    return query


def ingest_stream(
    spark: SparkSession,
    source: str,
    schema: StructType,
    table: FeatureTable,
    checkpoint: str,
    once: bool = True,
    every: str = "30 minutes",
    max_files: int | None = None,
    compact_every: int = 48,
):
    """Upsert each arriving micro-batch of raw rows into the feature table by key.

    Every ``compact_every`` commits the table is compacted, so reads merge a bounded tail.
    """
    stream = read_log_stream(spark, source, schema, max_files)

    def per_batch(batch: DataFrame, batch_id: int) -> None:
        version = table.upsert(feature_rows(batch), check_keys=False)
        if compact_every and version and version % compact_every == 0:
            table.compact(version)

    return _trigger(
        stream.writeStream.foreachBatch(per_batch).option("checkpointLocation", checkpoint), once, every
    ).start()


def read_scored(spark: SparkSession, output: str, features: Sequence[str] = FEATURES) -> DataFrame:
    """Everything that the scoring stream has written in full; no rows before its first batch."""
    written = spark.read.schema(WRITTEN).parquet(f"{output}/log").groupBy("batch").agg(F.min("attempt").alias("attempt"))
    rows = spark.read.schema(f"{scored_schema(features)}, attempt string").parquet(f"{output}/rows")
    return rows.join(written, "attempt", "left_semi").drop("attempt")
