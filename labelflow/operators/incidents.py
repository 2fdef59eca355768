"""Incidents: unbroken series of drift reports that all say the table has drifted."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from labelflow.config import materialize
from labelflow.functions.prefix import running_totals
from labelflow.sources import documents


def drift_incidents(reports: DataFrame) -> DataFrame:
    """One row per incident of a model: when it began and ended, its reports and the features that drifted in it.

    Reports without a readable verdict neither count nor end an incident; ``ended_at`` is null while it is open. All reports
    between two calm ones share the number of calm reports before them, so the incidents and their ends come from
    one aggregate, and a model with most of the reports is still spread over many tasks.
    """
    verdict = documents.get(documents.parse("body"), f"{documents.DRIFT_METRICS}.dataset_drift", "boolean")
    judged = reports.select("report_id", "model_name", "created_at", verdict.alias("drifted")).where("drifted is not null")
    judged = judged.withColumn("calm", (~F.col("drifted")).cast("int"))
    series = ["model_name", "cum_calm"]
    numbered = materialize(running_totals(judged, ["model_name"], ["created_at", "report_id"], ["calm"], inclusive=False))

    bad = F.col("drifted")
    at = F.when(bad, F.col("created_at"))
    incidents = numbered.groupBy(*series).agg(
        F.min(F.when(bad, F.struct("created_at", "report_id"))).alias("first"), F.max(at).alias("last_at"),
        F.max(F.when(~bad, F.col("created_at"))).alias("ended_at"), F.count(at).alias("n_reports"),
    ).where("n_reports > 0")
    drifting = documents.report_feature_rows(reports).where("drift_detected").select("report_id", "feature")
    named = numbered.where(bad).join(drifting, "report_id").groupBy(*series).agg(F.array_sort(F.collect_set("feature")).alias("features"))
    return incidents.join(named, series, "left").select(
        F.col("first.report_id").alias("first_report_id"), "model_name", F.col("first.created_at").alias("started_at"), "last_at",
        "ended_at", "n_reports", F.coalesce("features", F.array().cast("array<string>")).alias("features"))
