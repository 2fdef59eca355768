"""Operators on small hand-built frames: edge cases and laws, checked against brute force."""

from __future__ import annotations

import datetime as dt
import random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from labelflow.functions.prefix import running_totals
from labelflow.operators import drift, metrics, registry, splits
from labelflow.operators import observations as obs
from labelflow.operators.features import FeatureTable, feature_rows, key_violations
from labelflow.sources.schemas import MODEL_VERSIONS, OBSERVATION_LABELS, RAW_OBSERVATIONS, RUN_EVENTS

D1, D2, D3 = dt.date(2026, 1, 1), dt.date(2026, 1, 2), dt.date(2026, 1, 3)


def raw_row(i, hour, date, batch, v=1.0):
    return (i, v, v, v, v, date, hour, batch, None)


# -- running totals ------------------------------------------------------------------------------
def test_running_totals_match_a_window(spark):
    rnd = random.Random(5)
    # one hot group holding most rows, several small ones, ties broken by a unique id
    rows = [("hot" if rnd.random() < 0.7 else f"g{rnd.randint(0, 4)}", i, rnd.randint(0, 50), rnd.random()) for i in range(3000)]
    df = spark.createDataFrame(rows, "g string, id int, k int, v double")
    got = running_totals(df, ["g"], ["k", "id"], ["v"])
    w = Window.partitionBy("g").orderBy("k", "id").rowsBetween(Window.unboundedPreceding, 0)
    want = df.withColumn("want", F.sum("v").over(w))
    joined = got.join(want, ["g", "id"]).select(F.max(F.abs(F.col("cum_v") - F.col("want"))).alias("err")).first()
    assert joined["err"] < 1e-9
    assert got.count() == 3000


def test_running_max_exclusive(spark):
    df = spark.createDataFrame([("a", 1, 5.0), ("a", 2, 3.0), ("a", 3, 9.0), ("b", 1, 1.0)], "g string, t int, s double")
    got = {(r.g, r.t): r.cum_s for r in running_totals(df, ["g"], ["t"], ["s"], how="max", inclusive=False).collect()}
    assert got == {("a", 1): None, ("a", 2): 5.0, ("a", 3): 5.0, ("b", 1): None}


# -- label join and period cut -------------------------------------------------------------------
def _logs(spark, raw_rows, label_rows):
    raw = spark.createDataFrame(raw_rows, RAW_OBSERVATIONS)
    labels = spark.createDataFrame(label_rows, OBSERVATION_LABELS)
    return raw, labels


def test_latest_date_ignores_unlabelled_and_null_dates(spark):
    raw, labels = _logs(spark, [
        raw_row("a", 1, D1, 1), raw_row("b", 2, D2, 1), raw_row("c", 3, D3, 1), raw_row("d", 4, None, 1),
        raw_row(None, 5, D3, 1),
    ], [("a", 1, 0, None, 1), ("b", 2, 1, None, 1), ("d", 4, 2, None, 1), (None, 5, 0, None, 1)])
    j = obs.join_labels(raw, labels)
    latest = obs.latest_joined_period(raw, labels)
    assert spark.range(1).select(latest).first()[0] == D2  # c has no label; null keys never match
    hist = obs.history_slice(j, latest=latest)
    assert sorted(r.Id for r in hist.collect()) == ["a", "d"]  # null date belongs to the history
    assert [r.Id for r in obs.latest_slice(j, latest=latest).collect()] == ["b"]


def test_repeated_rows_and_labels_multiply(spark):
    raw, labels = _logs(spark, [raw_row("a", 1, D1, 1)] * 2, [("a", 1, 0, None, 1)] * 3)
    assert obs.join_labels(raw, labels).count() == 6


def test_last_hour_of_last_day(spark):
    raw, labels = _logs(spark, [raw_row("a", 23, D1, 1), raw_row("b", 5, D2, 1), raw_row("c", 3, D2, 1)],
                        [("a", 23, 0, None, 1), ("b", 5, 0, None, 1), ("c", 3, 0, None, 1)])
    out = obs.latest_hour_slice(obs.join_labels(raw, labels)).collect()
    assert [r.Id for r in out] == ["b"]  # a late hour on an earlier day does not count


# -- feature table -------------------------------------------------------------------------------
def test_upsert_later_batch_wins_and_is_idempotent(spark, tmp_path):
    table = FeatureTable(spark, str(tmp_path / "ft"))
    b1 = spark.createDataFrame([raw_row("a", 1, D1, 10, 1.0), raw_row("b", 1, D1, 10, 2.0)], RAW_OBSERVATIONS)
    b2 = spark.createDataFrame([raw_row("a", 1, D2, 20, 3.0), raw_row(None, 1, D2, 20, 9.0)], RAW_OBSERVATIONS)
    table.upsert(feature_rows(b1))
    v1 = table.latest_version()
    table.upsert(feature_rows(b2))
    table.upsert(feature_rows(b2))  # the same batch again changes nothing
    rows = {r.Id: (r.date, r.sl_norm) for r in table.read().collect()}
    assert rows == {"a": (D2, 6.0), "b": (D1, 4.0)}  # the upsert moved a to another date
    assert {r.Id: r.sl_norm for r in table.read(v1).collect()} == {"a": 2.0, "b": 4.0}


def test_late_batch_never_overrides_newer(spark, tmp_path):
    table = FeatureTable(spark, str(tmp_path / "ft"))
    table.upsert(feature_rows(spark.createDataFrame([raw_row("a", 1, D2, 20, 3.0)], RAW_OBSERVATIONS)))
    table.upsert(feature_rows(spark.createDataFrame([raw_row("a", 1, D1, 10, 1.0)], RAW_OBSERVATIONS)))
    assert table.read().first().sl_norm == 6.0


def test_bulk_batches_log_keys_after(spark, tmp_path):
    table = FeatureTable(spark, str(tmp_path / "ft"))
    rows = spark.createDataFrame([
        raw_row("a", 1, D1, 10), raw_row("b", 1, D1, 10), raw_row(None, 1, D1, 15),
        raw_row("a", 1, D2, 20), raw_row("c", 2, D2, 20),
    ], RAW_OBSERVATIONS)
    table.apply_batches(feature_rows(rows))
    hist = [(r.version, r.batch_id, r.operation, r.rows_in, r.keys_after) for r in table.history().collect()]
    assert hist == [(2, 20, "merge", 2, 3), (1, 15, "merge", 0, 2), (0, 10, "create", 2, 2)]


def test_key_violations(spark):
    rows = feature_rows(spark.createDataFrame([
        raw_row("a", 1, D1, 1, 1.0), raw_row("a", 1, D1, 1, 1.0),  # exact repeat: fine
        raw_row("b", 1, D1, 1, 1.0), raw_row("b", 1, D1, 1, 2.0),  # differing values
        raw_row(None, 1, D1, 1, 1.0),
    ], RAW_OBSERVATIONS))
    got = {(r.Id, r.nulls_in_key, r.rows) for r in key_violations(rows).collect()}
    assert got == {("b", False, 2), (None, True, 1)}


# -- splits --------------------------------------------------------------------------------------
def _catalogue(spark, sizes):
    rows, i = [], 0
    for label, n in sizes.items():
        for _ in range(n):
            rows.append((i, float(label)))
            i += 1
    return spark.createDataFrame(rows, "specimen_id bigint, label double")


def test_stratified_sizes_and_partition_independence(spark):
    df = _catalogue(spark, {0: 30, 1: 30, 2: 30})
    a = splits.stratified_split(df)
    assert a.where("split = 'train'").count() == 63
    b = splits.stratified_split(df.repartition(7, "label"))
    assert {tuple(r) for r in a.collect()} == {tuple(r) for r in b.collect()}


def test_largest_remainder_quotas():
    assert splits.largest_remainder_quotas({0: 1, 1: 4, 2: 5}) == {0: 1, 1: 3, 2: 3}
    # floors 23, 23, 16 leave one seat; remainders 1, 1, 8 give it to class 2
    assert splits.largest_remainder_quotas({0: 33, 1: 33, 2: 24}) == {0: 23, 1: 23, 2: 17}
    # equal remainders: the lower label first
    assert splits.largest_remainder_quotas({0: 5, 1: 5}) == {0: 4, 1: 3}


def test_kfold_balance_and_shuffle_positions(spark):
    df = _catalogue(spark, {0: 23, 1: 7, 2: 1})
    folds = splits.kfold_assign(df).groupBy("label", "fold").count().collect()
    per = {}
    for r in folds:
        per.setdefault(r.label, []).append(r["count"])
    assert all(max(v) - min(v) <= 1 for v in per.values())
    pos = sorted(r.position for r in splits.shuffle_rows(df).collect())
    assert pos == list(range(31))


# -- metrics -------------------------------------------------------------------------------------
def test_metrics_with_a_class_never_predicted(spark):
    df = spark.createDataFrame([(0, 0), (0, 0), (1, 0), (2, 2), (2, 2)], "target int, prediction int")
    cells = metrics.confusion_cells(df)
    m = metrics.weighted_metrics(cells).first()
    assert m.accuracy == pytest.approx(0.8)
    assert m.weighted_recall == pytest.approx(0.8)
    # precision of class 0 is 2/3, class 1 is never predicted (0), class 2 is 1
    assert m.weighted_precision == pytest.approx((2 * 2 / 3 + 0 + 2 * 1) / 5)
    piv = {r.true_class: (r.setosa, r.versicolor, r.virginica) for r in metrics.confusion_pivot(cells).collect()}
    assert piv == {0: (2, 0, 0), 1: (1, 0, 0), 2: (0, 0, 2)}


def test_confusion_of_nothing(spark):
    df = spark.createDataFrame([], "target int, prediction int")
    shares = metrics.confusion_normalized(metrics.confusion_cells(df)).collect()
    assert len(shares) == 9 and all(r.share is None for r in shares)


# -- drift ---------------------------------------------------------------------------------------
def test_identical_sides_and_shift(spark):
    rnd = random.Random(1)
    vals = [(rnd.gauss(5, 1), rnd.choice([1.0, 2.0])) for _ in range(400)]
    ref = spark.createDataFrame(vals, "x double, c double")
    s = {r.feature: r for r in drift.drift_statistics(ref, ref, ["x", "c"]).collect()}
    assert s["x"].ks_statistic == 0 and s["x"].ks_p_value == 1.0 and s["x"].wasserstein == 0
    shifted = ref.select((F.col("x") + 50).alias("x"), "c")
    s2 = {r.feature: r for r in drift.drift_statistics(ref, shifted, ["x"]).collect()}
    assert s2["x"].ks_statistic == 1.0 and s2["x"].ks_p_value < 1e-6
    assert s2["x"].wasserstein == pytest.approx(50.0)
    both = drift.drift_statistics(ref.select((F.col("x") + 3).alias("x")), shifted.select((F.col("x") + 3).alias("x")), ["x"]).first()
    assert both.wasserstein == pytest.approx(s2["x"].wasserstein)
    summary = drift.summarize(drift.drift_statistics(ref, shifted, ["x", "c"])).collect()
    by = {r.feature: r for r in summary}
    assert by["x"].test == "ks" and by["x"].drifted
    assert by["c"].test == "chi_square" and not by["c"].drifted


def test_constant_null_and_empty_sides(spark):
    ref = spark.createDataFrame([(1.0, None), (1.0, None)], "k double, z double")
    cur = spark.createDataFrame([(1.0, None)], "k double, z double")
    s = {r.feature: r for r in drift.drift_statistics(ref, cur, ["k", "z"]).collect()}
    assert s["k"].ks_statistic == 0 and s["k"].wasserstein_normed == 0
    assert s["z"].n_ref == 0 and s["z"].ks_statistic is None and s["z"].ks_p_value is None
    h = drift.histograms(ref, cur, ["k"]).collect()
    assert len(h) == 20 and [r.n for r in h if r.bin == 0] == [2, 1]


def test_sketch_ks_close_to_exact(spark):
    rnd = random.Random(3)
    ref = spark.createDataFrame([(round(rnd.gauss(0, 1), 2),) for _ in range(5000)], "x double")
    cur = spark.createDataFrame([(round(rnd.gauss(0.2, 1), 2),) for _ in range(700)], "x double")
    exact = drift.drift_statistics(ref, cur, ["x"]).first().ks_statistic
    approx = drift.ks_from_sketches(ref, cur, ["x"]).first().statistic
    assert abs(exact - approx) <= 0.01


def test_daily_ks_against_brute_force(spark):
    rnd = random.Random(9)
    days = [D1, D2, D3]
    rows = [(rnd.choice(days + [None]), float(rnd.randint(0, 30))) for _ in range(600)]
    df = spark.createDataFrame(rows, "date date, x double")
    got = {(r.date, r.feature): r.statistic for r in drift.daily_ks(df, ["x"]).collect()}
    for d in days[1:]:
        ref = [v for dd, v in rows if dd is not None and dd < d]
        cur = [v for dd, v in rows if dd == d]
        pts = sorted(set(ref + cur))
        want = max(abs(sum(x <= p for x in ref) / len(ref) - sum(x <= p for x in cur) / len(cur)) for p in pts)
        assert got[(d, "x")] == pytest.approx(want)


# -- registry ------------------------------------------------------------------------------------
def _versions(spark, rows):
    full = [(n, v, s, r, f"src/{n}/{v}", st, dt.datetime(2026, 1, 1), dt.datetime(2026, 1, 1), None) for n, v, s, r, st in rows]
    return spark.createDataFrame(full, MODEL_VERSIONS)


def test_versions_compare_as_integers_and_promotion(spark):
    mv = _versions(spark, [
        ("m", "9", "Staging", "r9", "READY"), ("m", "10", "Staging", "r10", "READY"),
        ("m", "11", "None", "r11", "FAILED_REGISTRATION"), ("m", "3", "Production", "r3", "READY"),
        ("m", "10", "Staging", "r10", "READY"), ("n", "1", "None", "x1", "READY"),
    ])
    latest = {r.name: r.version for r in registry.latest_version(mv).collect()}
    assert latest == {"m": 11, "n": 1}
    promoted = {(r.name, r.version): r.stage_after for r in registry.promote(mv).collect()}
    assert promoted[("m", 10)] == "Production" and promoted[("m", 9)] == "Staging"
    assert promoted[("m", 3)] == "Production" and promoted[("n", 1)] == "None"
    assert len(promoted) == 5


def test_gate_is_inclusive_and_uses_the_latest_value(spark):
    mv = _versions(spark, [("m", "1", " none ", "r1", "READY"), ("k", "1", "None", "r2", "READY")])
    ts = dt.datetime(2026, 1, 1)
    ev = spark.createDataFrame([
        ("r1", "/x/m_experiment", 1, "metric", "accuracy_TEST", 0.5, None, ts),
        ("r1", "/x/m_experiment", 2, "metric", "accuracy_TEST", 0.8, None, ts),
        ("r2", "/x/k_experiment", 1, "metric", "Accuracy_TEST", 0.99, None, ts),
    ], RUN_EVENTS)
    got = {r.name: (r.accuracy, r.validation, r.new_stage) for r in registry.validation_gate(mv, ev).collect()}
    assert got == {"m": (0.8, "passed", "Staging"), "k": (None, "failed", "None")}


def test_register_new_runs_numbers_after_existing(spark):
    mv = _versions(spark, [("m", "9", "None", "old", "READY"), ("m", "10", "None", "old2", "READY")])
    t1, t2 = dt.datetime(2026, 1, 1), dt.datetime(2026, 1, 2)
    ev = spark.createDataFrame([
        ("b", "/teams/m_experiment", 1, "tag", "x", None, "1", t1),
        ("a", "/teams/m_experiment", 1, "tag", "x", None, "1", t1),
        ("c", "/teams/m_experiment", 1, "tag", "x", None, "1", t2),
        ("old", "/teams/m_experiment", 1, "tag", "x", None, "1", t1),
        ("z", "/teams/new_experiment", 1, "tag", "x", None, "1", t2),
    ], RUN_EVENTS)
    got = {(r.name, r.version, r.run_id) for r in registry.register_new_runs(ev, mv).collect()}
    assert got == {("m", 11, "a"), ("m", 12, "b"), ("m", 13, "c"), ("new", 1, "z")}


def test_rows_of_an_unlogged_write_are_never_read(spark, tmp_path):
    import uuid

    from labelflow.sources.versioned import VersionedTable

    table = FeatureTable(spark, str(tmp_path / "ft"))
    table.upsert(feature_rows(spark.createDataFrame([raw_row("a", 1, D1, 10, 1.0)], RAW_OBSERVATIONS)))
    # a write that stored rows as version 1 and failed before its log line
    orphan = feature_rows(spark.createDataFrame([raw_row("z", 1, D1, 99, 5.0)], RAW_OBSERVATIONS))
    orphan.withColumn("_version", F.lit(1).cast("bigint")).withColumn("_commit", F.lit(uuid.uuid4().hex)).write.mode(
        "append").partitionBy("date").parquet(table.changes_path)
    table.upsert(feature_rows(spark.createDataFrame([raw_row("b", 1, D1, 20, 2.0)], RAW_OBSERVATIONS)))
    assert sorted(r.Id for r in table.read().collect()) == ["a", "b"]
    assert [r.keys_after for r in table.history().collect()] == [2, 1]

    vt = VersionedTable(spark, str(tmp_path / "vt"))
    vt.overwrite(spark.createDataFrame([(1,)], "x int"))
    spark.createDataFrame([(7, "lost")], "x int, _commit string").write.mode("append").parquet(f"{vt.data_path}/_table_version=1")
    vt.append(spark.createDataFrame([(2,)], "x int"))
    assert sorted(r.x for r in vt.read().collect()) == [1, 2]
    assert sorted(r.x for r in vt.read(0).collect()) == [1]


def test_unit_anomalies_flag_a_millimetre_batch(spark):
    from labelflow.plans.quality import unit_anomalies

    rnd = random.Random(4)
    rows = []
    for b in (1, 2, 3):
        scale = 10.0 if b == 2 else 1.0
        for i in range(200):
            v = round(rnd.uniform(1.0, 7.0) * scale, 2)
            rows.append((f"k{b}-{i}", v, v / 2, v, v / 3, D1, 1, b, None))
    rows.append(("k-bad", -1.0, float("nan"), None, 0.0, D1, 1, 1, None))  # sentinel, NaN, null, zero
    out = {r.batch_id: r for r in unit_anomalies(spark.createDataFrame(rows, RAW_OBSERVATIONS)).collect()}
    assert out[2].millimetres and not out[1].millimetres and not out[3].millimetres
    assert out[1].n_rows == 201
    # the millimetre batch is a third of these rows, which lifts the log-wide median a little
    assert 5 < out[2].ratio_sepal_length < 12


@pytest.mark.parametrize("values", [([1, 2, 3], [1, 2, 3, 3]), (list(range(40)), list(range(10, 60)))])
def test_small_sample_verdicts_match_sql(spark, values):
    import duckdb

    from labelflow.plans.sql import SUMMARY, _drift_stats

    rnd = random.Random(2)
    ref = [(float(rnd.choice(values[0])), float(rnd.choice([1, 2]))) for _ in range(300)]
    cur = [(float(rnd.choice(values[1])), float(rnd.choice([1, 2, 2, 2, 2]))) for _ in range(200)]
    r = spark.createDataFrame(ref, "a double, b double")
    c = spark.createDataFrame(cur, "a double, b double")
    got = {x.feature: (x.test, round(x.statistic, 9), x.p_value and round(x.p_value, 7), x.drifted)
           for x in drift.summarize(drift.drift_statistics(r, c, ["a", "b"])).collect()}
    con = duckdb.connect()
    con.execute("CREATE TABLE ref AS SELECT * FROM (VALUES " + ",".join(f"({a},{b})" for a, b in ref) + ") t(a, b)")
    con.execute("CREATE TABLE cur AS SELECT * FROM (VALUES " + ",".join(f"({a},{b})" for a, b in cur) + ") t(a, b)")
    sql = "WITH " + _drift_stats(["a", "b"]) + SUMMARY + " SELECT feature, test, statistic, p_ks, drifted FROM verdict"
    want = {x[0]: (x[1], round(x[2], 9), x[3] and round(x[3], 7), x[4]) for x in con.execute(sql).fetchall()}
    assert got == want


def test_compaction_keeps_every_version(spark, tmp_path):
    table = FeatureTable(spark, str(tmp_path / "ft"))
    rows = spark.createDataFrame([
        raw_row("a", 1, D1, 10, 1.0), raw_row("b", 1, D1, 10, 2.0), raw_row("a", 1, D2, 20, 3.0),
        raw_row("c", 2, D2, 30, 4.0), raw_row("b", 1, D3, 40, 5.0),
    ], RAW_OBSERVATIONS)
    table.apply_batches(feature_rows(rows))
    before = {v: sorted(map(tuple, table.read(v).collect())) for v in range(4)}
    table.compact(2)
    table.upsert(feature_rows(spark.createDataFrame([raw_row("d", 3, D3, 50, 6.0)], RAW_OBSERVATIONS)))
    for v in range(4):
        assert sorted(map(tuple, table.read(v).collect())) == before[v]
    assert sorted(r.Id for r in table.read().collect()) == ["a", "b", "c", "d"]
    assert table.history().first().keys_after == 4


def test_ingest_rejects_conflicting_keys_and_writes_nothing(spark, tmp_path):
    from labelflow.plans.jobs import Store, ingest_batch

    store = Store(spark, str(tmp_path / "store"))
    bad = spark.createDataFrame([raw_row("a", 1, D1, 5, 1.0), raw_row("a", 1, D1, 5, 2.0)], RAW_OBSERVATIONS)
    labels = spark.createDataFrame([("a", 1, 0)], "Id string, hour int, target int")
    with pytest.raises(ValueError):
        ingest_batch(store, bad, labels)
    assert store.features().latest_version() is None and store.dataset("raw_log").latest_version() is None
    good = spark.createDataFrame([raw_row("a", 1, D1, 5, 1.0), raw_row("a", 1, D1, 5, 1.0)], RAW_OBSERVATIONS)
    assert ingest_batch(store, good, labels) == 0
    assert ingest_batch(store, good, labels) == 1  # the same batch again: a new version, same table
    assert [r.sl_norm for r in store.features().read().collect()] == [2.0]
    assert store.dataset("raw_log").read().count() == 4


def test_drift_statistics_of_an_empty_side_are_null(spark):
    full = spark.createDataFrame([(1.0, 2.0), (2.0, None)], "a double, b double")
    part = spark.createDataFrame([(None, 1.0)], "a double, b double")
    for reference, current in ((full, part), (part, full), (full, full.limit(0)), (full.limit(0), full), (full.limit(0), full.limit(0))):
        rows = {r.feature: r for r in drift.drift_statistics(reference, current, ["a", "b"]).collect()}
        assert set(rows) == {"a", "b"}
        assert rows["a"].ks_statistic is rows["a"].ks_p_value is rows["a"].wasserstein is rows["a"].chi_square is None


def test_create_counts_exact_repeats_in_its_key_check(spark, tmp_path):
    rows = spark.createDataFrame([("k", 1, 1.0), ("k", 1, 1.0), ("k", 1, 2.0)], "Id string, hour int, sl_norm double")
    assert [r["rows"] for r in key_violations(rows, ["Id", "hour"]).collect()] == [3]
