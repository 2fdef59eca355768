"""How accurate would the model have been? Replays the past as weekly training and daily scoring."""

from __future__ import annotations

import datetime as dt
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from labelflow.config import new_work_dir
from labelflow.functions.columns import CLASSES, FEATURES, MEASURES, is_number
from labelflow.operators import models
from labelflow.plans import specimen


def walk_forward(rows: DataFrame, features: list[str] = FEATURES, parallelism: int = 4, **forest) -> DataFrame:
    """One row per date: rows trained on, rows scored and the share predicted correctly.

    ``rows`` has a date, ``labelled_at``, a target and complete features. Each week, Monday to Sunday, is scored by a
    forest that knows only what was known when the week began: rows of earlier dates whose label was written before
    that Monday (UTC). A label that came late is thus missing from the first weeks, as it was at the time. Weeks with
    nothing to train on are left out. The rows are written once by week, so each fit reads only the weeks before it.
    """
    spark = rows.sparkSession
    path = new_work_dir(spark, "backtest")
    monday = F.to_date(F.date_trunc("week", "date"))
    known_from = F.floor(F.unix_micros("labelled_at") / F.lit(86_400_000_000))  # days since 1970, in UTC
    rows.select("date", "target", *features, known_from.cast("int").alias("known_from"), monday.alias("week")).hint(
        "rebalance", "week").write.partitionBy("week").parquet(path)
    columns = ", ".join(["date date, target int, known_from int, week date", *[f"{f} double" for f in features]])
    stored = spark.read.schema(columns).parquet(path)
    weeks = [row.week for row in stored.select("week").distinct().orderBy("week").collect()]

    def replay(week: dt.date) -> list[tuple]:
        before = (week - dt.date(1970, 1, 1)).days
        train = stored.where((F.col("week") < F.lit(week)) & (F.col("known_from") < before))
        size, top = train.agg(F.count("*"), F.max("target")).first()
        if not size:
            return []
        now = stored.where(F.col("week") == F.lit(week))
        if top == 0:  # a forest needs two classes; with one, that class is the only answer
            scored = now.withColumn("prediction", F.lit(0.0))
        else:
            scored = models.predict(models.fit_forest(train, features, "target", **forest), now, features)
        right = F.avg((F.col("prediction") == F.col("target")).cast("double"))
        return [(r.date, size, r.n, r.accuracy) for r in scored.groupBy("date").agg(F.count("*").alias("n"), right.alias("accuracy")).collect()]

    with ThreadPoolExecutor(parallelism) as pool:
        days = [day for week in pool.map(replay, weeks) for day in week]
    return spark.createDataFrame(days, "date date, train_rows bigint, scored_rows bigint, accuracy double")


def job_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accuracy of the default forest on each past day, had it been trained anew every Monday."""
    complete = F.col("date").isNotNull() & F.col("target").isin(CLASSES)
    for measure in MEASURES:
        complete = complete & is_number(measure)
    rows = specimen.labelled(spark, data_dir).where(complete)
    return walk_forward(rows.select("date", "target", "labelled_at", *[(F.col(m) * 2.0).alias(f) for m, f in zip(MEASURES, FEATURES)]))
