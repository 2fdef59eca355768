"""Jobs that follow batches through time: backtests, generated batches, and drift of many groups at once."""

from __future__ import annotations

import datetime as dt

import numpy as np
import pytest
from pyspark.ml.classification import RandomForestClassifier
from pyspark.sql import functions as F

from labelflow.functions.columns import FEATURES, MEASURES
from labelflow.operators import models
from labelflow.operators.features import FeatureTable, feature_rows
from labelflow.operators.group_drift import drift_by_group
from labelflow.plans import backtest, features, jobs
from labelflow.plans.sql import J, with_
from tests.compare import duck


def test_backtest_trains_on_what_was_known_each_monday(spark, medium_dir):
    got = {r.date: r for r in backtest.job_backtest(spark, medium_dir).collect()}
    sound = " AND ".join(["date IS NOT NULL AND target IN (0, 1, 2)", *[f"{m} IS NOT NULL AND NOT isnan({m})" for m in MEASURES]])
    want = duck(medium_dir).execute(with_(J, f"k AS (SELECT * FROM j WHERE {sound})") + """
        SELECT date, (SELECT count(*) FROM k t WHERE t.date < date_trunc('week', k.date)
                      AND t.labelled_at < date_trunc('week', k.date)::TIMESTAMP AT TIME ZONE 'UTC') AS trained, count(*)
        FROM k GROUP BY date HAVING trained > 0""").fetchall()
    assert {day: (trained, scored) for day, trained, scored in want} == {day: (r.train_rows, r.scored_rows) for day, r in got.items()}
    total = sum(r.scored_rows for r in got.values())
    assert sum(r.accuracy * r.scored_rows for r in got.values()) / total > 0.6


def test_backtest_of_one_class_and_of_nothing(spark):
    rows = [(dt.date(2026, 1, day), dt.datetime(2026, 1, day, 12), 0 if day < 12 else 1, float(day)) for day in (5, 6, 12, 13)]
    frame = spark.createDataFrame(rows, "date date, labelled_at timestamp, target int, x double")
    assert [tuple(r)[1:] for r in backtest.walk_forward(frame, ["x"]).orderBy("date").collect()] == [(2, 1, 0.0), (2, 1, 0.0)]
    assert backtest.walk_forward(frame.limit(0), ["x"]).count() == 0


def test_weekly_fits_read_small_partitions_of_any_number_of_rows(spark, monkeypatch):
    monkeypatch.setattr(models, "EXAMPLES", 400)
    monkeypatch.setattr(models, "PARTITION", 200)
    largest, fit = [], RandomForestClassifier.fit

    def watched(self, rows):
        largest.append(rows.groupBy(F.spark_partition_id()).count().agg(F.max("count")).first()[0])
        return fit(self, rows)

    monkeypatch.setattr(RandomForestClassifier, "fit", watched)
    for n in (4_000, 40_000):
        # made up for the test: two weeks of rows, labelled on their day
        day = F.date_add(F.lit(dt.date(2026, 1, 5)), (F.col("id") % 14).cast("int"))
        x = F.pmod(F.xxhash64("id"), F.lit(1_000)) / 100.0
        rows = spark.range(n).select(day.alias("date"), day.cast("timestamp").alias("labelled_at"), (x > 5).cast("int").alias("target"), x.alias("x"))
        got = backtest.walk_forward(rows, ["x"], num_trees=3, max_depth=3).collect()
        assert len(got) == 7 and sum(r.scored_rows for r in got) + got[0].train_rows == n and all(r.accuracy > 0.9 for r in got)
    assert len(largest) == 2 and max(largest) < 300


def test_generated_batches_reach_both_logs_and_the_feature_table(spark, medium_dir, tmp_path):
    store = jobs.Store(spark, str(tmp_path))
    at = dt.datetime(2026, 4, 1, 1, 30, tzinfo=dt.timezone(dt.timedelta(hours=2)))  # still March in UTC
    first = jobs.generate_batch(store, medium_dir, n=40, at=at).toPandas()
    second = jobs.generate_batch(store, medium_dir, n=5).toPandas()
    top = spark.read.parquet(f"{medium_dir}/raw_observations.parquet").agg(F.max("batch_id")).first()[0]
    assert set(first.batch_id) == {top + 1} and set(second.batch_id) == {top + 2}
    assert set(zip(first.date, first.hour)) == {(dt.date(2026, 3, 31), 23)}
    assert len(first) == 120 and len(second) == 15 and len({*first.Id, *second.Id}) == 135
    raw, labels = store.dataset("raw_log").read(), store.dataset("label_log").read()
    assert raw.count() == labels.count() == raw.join(labels, ["Id", "hour"]).join(store.features().read(), ["Id", "hour"]).count() == 135
    catalogue = spark.read.parquet(f"{medium_dir}/specimen_catalog.parquet").toPandas()
    for label, rows in first.groupby("target"):
        like = catalogue[catalogue.label == label]
        for measure, feature in zip(MEASURES, FEATURES):
            assert np.allclose(rows[feature], 2 * rows[measure])
            assert abs(rows[measure].mean() - like[measure].mean()) <= 5 * like[measure].std() / len(rows) ** 0.5


def test_group_drift_is_the_same_in_any_pieces(spark):
    rng = np.random.default_rng(3)
    known = spark.createDataFrame([(float(x), float(y)) for x, y in zip(rng.normal(size=400), rng.integers(0, 4, 400))], "x double, y double")
    rows = [(g, float(x), float(y) if g else None) for g in range(5) for x, y in zip(rng.normal(g / 5, 1 + g, 30), rng.integers(0, 3, 30))]
    rows += [(7, None, float("nan")), (8, 99.0, 2.0), (9, -99.0, 2.0)]
    groups = spark.createDataFrame(rows, "g bigint, x double, y double")
    whole = drift_by_group(known, groups, ["x", "y"], "g").orderBy("g", "feature").toPandas()
    cut = drift_by_group(known, groups, ["x", "y"], "g", values_per_task=37).orderBy("g", "feature").toPandas()
    assert len(whole) == 16 and whole.drop(columns=["statistic", "normed", "p_value"]).equals(cut.drop(columns=["statistic", "normed", "p_value"]))
    for column in ("statistic", "normed", "p_value"):
        assert np.allclose(whole[column], cut[column], equal_nan=True)
    assert whole[whole.n_cur == 0].statistic.isna().all() and (whole.n_cur == 0).sum() == 3
    nothing = drift_by_group(known.limit(0), groups, ["x", "y"], "g").collect()
    assert len(nothing) == 16 and all(r.statistic is None and not r.drifted for r in nothing)


def test_feature_table_diff_of_stored_versions(spark, medium_dir, tmp_path):
    assert features.feature_table_diff(spark, medium_dir, 9, 9).count() == 0
    table = FeatureTable(spark, str(tmp_path))
    table.apply_batches(feature_rows(spark.read.parquet(f"{medium_dir}/raw_observations.parquet")))
    changed = features.feature_table_diff(spark, medium_dir, 20, 90)
    old, new = table.read(20), table.read(90)
    columns = ["Id", "hour", "date", *FEATURES]
    assert changed.select("Id", "hour").exceptAll(new.select(*columns).exceptAll(old.select(*columns)).select("Id", "hour")).count() == 0
    assert changed.count() == new.select(*columns).exceptAll(old.select(*columns)).count()
    assert changed.where("change = 'added'").count() == new.count() - old.count()
    with pytest.raises(ValueError):
        features.feature_table_diff(spark, medium_dir, 5, 4)
