"""Queries whose values are learned or open: checked by their laws on the medium data."""

from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from labelflow.plans import catalog, features, jobs, monitoring, observations
from labelflow.plans.sql import FEATURE_TABLE, J, LAST, with_
from tests.compare import duck


def test_mixture_laws(spark, medium_dir):
    mix = catalog.class_mixture_fit(spark, medium_dir).collect()
    cat = spark.read.parquet(f"{medium_dir}/specimen_catalog.parquet")
    cols = ["sepal_length", "sepal_width", "petal_length", "petal_width"]
    kept = cat.where(F.col("label").isin(0.0, 1.0, 2.0))
    for c in cols:
        kept = kept.where(F.col(c).isNotNull() & ~F.isnan(c))
    means = {int(r.label): [r[c] for c in cols] for r in kept.groupBy("label").agg(*[F.avg(c).alias(c) for c in cols]).collect()}
    for label in means:
        comps = [r for r in mix if r.label == label]
        w = np.array([r.weight for r in comps])
        assert np.all(w >= 0) and abs(w.sum() - 1) < 1e-9
        avg = sum(r.weight * np.array(r.mean) for r in comps)
        assert np.allclose(avg, means[label], rtol=1e-6)
        for r in comps:
            cov = np.array(r.cov)
            assert np.allclose(cov, cov.T) and np.linalg.eigvalsh(cov).min() > -1e-9


def test_synthesized_batch(spark, medium_dir):
    out = catalog.synthesize_labeled(spark, medium_dir, n=50).collect()
    assert len(out) == 150
    with pytest.raises(ValueError):
        catalog.synthesize_labeled(spark, medium_dir, target_class=7)


def test_assign_ids_unique_and_stable(spark, medium_dir, tmp_path):
    out = observations.assign_ids(spark, medium_dir)
    n = out.count()
    assert out.select("row_key").distinct().count() == n
    out.write.parquet(str(tmp_path / "k"))
    again = observations.assign_ids(spark, medium_dir)
    assert again.join(spark.read.parquet(str(tmp_path / "k")).select("row_key"), "row_key").count() == n


def test_commit_history_matches_sql(spark, medium_dir):
    got = {(r.version, r.batch_id, r.operation, r.rows_in, r.keys_after) for r in features.feature_commit_history(spark, medium_dir).collect()}
    sql = """WITH v AS (SELECT batch_id, dense_rank() OVER (ORDER BY batch_id) - 1 AS version FROM (SELECT DISTINCT batch_id FROM raw_observations)),
    first AS (SELECT Id, hour, min(batch_id) AS b FROM raw_observations WHERE Id IS NOT NULL AND hour IS NOT NULL GROUP BY ALL),
    k AS (SELECT b AS batch_id, count(*) AS n FROM first GROUP BY b),
    r AS (SELECT batch_id, count(*) FILTER (WHERE Id IS NOT NULL AND hour IS NOT NULL) AS rows_in FROM raw_observations GROUP BY batch_id)
    SELECT v.version, v.batch_id, CASE WHEN v.version = 0 THEN 'create' ELSE 'merge' END, r.rows_in,
           sum(coalesce(k.n, 0)) OVER (ORDER BY v.version) FROM v JOIN r USING (batch_id) LEFT JOIN k USING (batch_id)"""
    want = {(int(a), int(b), c, int(d), int(e)) for a, b, c, d, e in duck(medium_dir).execute(sql).fetchall()}
    assert got == want


def test_drift_report_equals_summary(spark, medium_dir):
    rep = monitoring.drift_report(spark, medium_dir).first()
    summ = monitoring.drift_summary(spark, medium_dir).collect()
    assert rep.n_features == 4 and rep.n_drifted == sum(r.drifted for r in summ)
    assert [f.feature for f in rep.features] == sorted(r.feature for r in summ)


def test_sketch_ks_within_bound(spark, medium_dir):
    exact = {r.feature: r.ks_statistic for r in monitoring.latest_day_drift(spark, medium_dir).collect()}
    for r in monitoring.drift_ks_approx(spark, medium_dir).collect():
        assert abs(r.statistic - exact[r.feature]) <= 0.01


def test_job_train_counts(spark, medium_dir):
    out = jobs.job_train(spark, medium_dir).first()
    sql = with_(J, LAST, FEATURE_TABLE) + """, h AS (
      SELECT j.*, f.Id IS NOT NULL AS hit, ('0x' || substr(md5('123:' || j.Id || ':' || CAST(j.hour AS VARCHAR)), 1, 8))::BIGINT AS hh
      FROM j LEFT JOIN feat f ON j.Id = f.Id AND j.hour = f.hour WHERE j.date < (SELECT d FROM lim) OR j.date IS NULL)
    SELECT count(*) FILTER (WHERE hit AND target IN (0,1,2) AND hh % 10000 < 7000),
           count(*) FILTER (WHERE hit AND target IN (0,1,2) AND hh % 10000 >= 7000),
           count(*) FILTER (WHERE NOT (hit AND coalesce(target IN (0,1,2), false))) FROM h"""
    tr, te, dr = duck(medium_dir).execute(sql).fetchall()[0]
    assert (out.train_rows, out.test_rows, out.dropped_rows) == (tr, te, dr)
    mv = spark.read.parquet(f"{medium_dir}/model_versions.parquet").where(F.col("name") == out.name)
    assert out.version == 1 + max(int(r.version) for r in mv.collect())
    assert not math.isnan(out.cv_accuracy)


def test_run_log_against_brute_force(spark, odd_dir):
    from labelflow.plans import registry as plans_registry

    events = spark.read.parquet(f"{odd_dir}/run_events.parquet").toPandas()
    want = {}
    for run_id, g in events.sort_values("seq").groupby("run_id"):
        m, p, t = {}, {}, {}
        for r in g.itertuples():
            if r.kind == "metric":
                m[r.key] = r.metric
            elif r.kind == "param":
                p[r.key] = r.tag
            elif r.kind == "tag":
                t[r.key] = r.tag
        want[run_id] = (g.experiment.iloc[0], m, p, t, len(g))
    got = plans_registry.run_log(spark, odd_dir).collect()
    assert len(got) == len(want)
    for r in got:
        exp, m, p, t, n = want[r.run_id]
        assert (r.experiment, r.params, r.tags, r.n_events) == (exp, p, t, n)
        assert set(r.metrics) == set(m)
        for k, v in m.items():
            a = r.metrics[k]
            assert (a is None and (v is None or math.isnan(v))) or (a is not None and (math.isnan(a) and math.isnan(v) or a == v))


def test_mixture_sample_laws(spark, medium_dir):
    mix = catalog.class_mixture_fit(spark, medium_dir)
    from labelflow.operators.mixtures import sample_mixtures

    n = 400
    drawn = sample_mixtures(spark, mix, n, seed=11)
    again = sample_mixtures(spark, mix.repartition(5), n, seed=11)
    assert drawn.count() == 3 * n
    assert sorted(map(str, drawn.collect())) == sorted(map(str, again.collect()))
    params = mix.collect()
    for label in (0, 1, 2):
        comps = [r for r in params if r.label == label]
        w = np.array([r.weight for r in comps])
        mu = np.array([r.mean for r in comps])
        mean = (w[:, None] * mu).sum(0)
        second = sum(wk * (np.array(r.cov) + np.outer(m, m)) for wk, r, m in zip(w, comps, mu))
        var = np.diag(second) - mean ** 2
        rows = np.array([r.sample for r in drawn.where(F.col("label") == label).collect()])
        assert len(rows) == n
        assert np.all(np.abs(rows.mean(0) - mean) <= 5 * np.sqrt(var / n))
        used = {r.component for r in drawn.where(F.col("label") == label).select("component").distinct().collect()}
        assert all(comps[c].weight > 0 for c in used)


def test_synthesized_means_near_catalogue(spark, medium_dir):
    n = 200
    out = catalog.synthesize_labeled(spark, medium_dir, n=n).toPandas()
    cat = spark.read.parquet(f"{medium_dir}/specimen_catalog.parquet").toPandas()
    cols = ["sepal_length", "sepal_width", "petal_length", "petal_width"]
    cat = cat[cat.label.isin([0.0, 1.0, 2.0])].dropna(subset=cols)
    for c in (0, 1, 2):
        ref = cat[cat.label == c][cols]
        got = out[out.target == c][cols]
        assert len(got) == n
        assert np.all(np.abs(got.mean() - ref.mean()) <= 5 * ref.std(ddof=0) / math.sqrt(n))


def test_drift_section_round_trip(spark, medium_dir):
    import json

    got = {r.report_id: r for r in monitoring.drift_section_extract(spark, medium_dir).collect()}
    bodies = spark.read.parquet(f"{medium_dir}/profile_reports.parquet").collect()
    for b in bodies:
        try:
            doc = json.loads(b.body) if b.body is not None else None
        except ValueError:
            doc = None
        member = doc.get("data_drift") if isinstance(doc, dict) else None
        r = got[b.report_id]
        if member is None:
            assert r.section is None
        else:
            assert json.loads(r.section) == member
            assert r.dataset_drift == member["data"]["metrics"].get("dataset_drift")
