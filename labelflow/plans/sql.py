"""Reference SQL (DuckDB dialect) for the queries whose result SQL can state exactly.

Each statement computes, over views named after the tables, the rows of the query of the same
name; the tests run both and compare. The statements are written independently of the Spark plans
(windows over whole groups, plain joins): they are a second, simpler derivation of each definition.
"""

from __future__ import annotations

MEASURES = ["sepal_length", "sepal_width", "petal_length", "petal_width"]
FEATURES = ["sl_norm", "sw_norm", "pl_norm", "pw_norm"]
PAIRS = list(zip(MEASURES, FEATURES))

J = """j AS (
    SELECT r.Id, r.hour, r.date, r.batch_id, r.sepal_length, r.sepal_width, r.petal_length, r.petal_width,
           l.target, l.labelled_at
    FROM raw_observations r JOIN observation_labels l ON r.Id = l.Id AND r.hour = l.hour)"""
LAST = "lim AS (SELECT max(date) AS d FROM j)"
FEATURE_TABLE = """feat AS (
    SELECT Id, hour, date, batch_id, """ + ", ".join(f"{m} * 2 AS {f}" for m, f in PAIRS) + """
    FROM (SELECT *, row_number() OVER (PARTITION BY Id, hour ORDER BY batch_id DESC) AS rn
          FROM raw_observations WHERE Id IS NOT NULL AND hour IS NOT NULL) WHERE rn = 1)"""


def hash_of(seed: str, *parts: str) -> str:
    text = " || ':' || ".join([f"'{seed}'", *[f"CAST({p} AS VARCHAR)" for p in parts]])
    return f"('0x' || substr(md5({text}), 1, 8))::BIGINT"


HISTORY = "(j.date < (SELECT d FROM lim) OR j.date IS NULL)"
MODEL_ROWS = f"""mrows AS (
    SELECT j.Id, j.hour, j.batch_id, j.target, {", ".join(f"f.{x}" for x in FEATURES)},
           {hash_of('123', 'j.Id', 'j.hour')} AS h, f.Id IS NOT NULL AS hit
    FROM j LEFT JOIN feat f ON j.Id = f.Id AND j.hour = f.hour
    WHERE {HISTORY})"""
TRAIN_SIDE = "ref AS (SELECT * FROM mrows WHERE hit AND target IN (0, 1, 2) AND h % 10000 < 7000)"
SCORED_DAY = f"""cur AS (
    SELECT j.*, {", ".join(f"f.{x}" for x in FEATURES)}
    FROM j LEFT JOIN feat f ON j.Id = f.Id AND j.hour = f.hour WHERE j.date = (SELECT d FROM lim))"""
OWN_SIDES = ("ref AS (SELECT " + ", ".join(f"{m} * 2 AS {f}" for m, f in PAIRS) + f", target, hour FROM j WHERE {HISTORY})",
             "cur AS (SELECT " + ", ".join(f"{m} * 2 AS {f}" for m, f in PAIRS) + ", target, hour FROM j WHERE j.date = (SELECT d FROM lim))")


def with_(*ctes: str) -> str:
    return "WITH " + ",\n".join(ctes) + "\n"


RULE = "CASE WHEN petal_length < 2.5 THEN 0 WHEN petal_length < 4.8 THEN 1 ELSE 2 END"
SCORED = f"s AS (SELECT target, {RULE} AS p FROM j WHERE target IN (0, 1, 2) AND petal_length IS NOT NULL AND NOT isnan(petal_length))"
GRID = "g AS (SELECT t.c AS true_class, q.c AS predicted_class FROM (VALUES (0), (1), (2)) t(c), (VALUES (0), (1), (2)) q(c))"
CELLS = "cells AS (SELECT g.true_class, g.predicted_class, count(s.target)::BIGINT AS n FROM g LEFT JOIN s ON s.target = g.true_class AND s.p = g.predicted_class GROUP BY ALL)"

LATEST_DATE_SQL = with_(J) + "SELECT max(date) AS latest_date FROM j"

ROW_COUNT_SQL = """
SELECT 'raw_observations' AS table_name, count(*)::BIGINT AS rows FROM raw_observations
UNION ALL SELECT 'observation_labels', count(*)::BIGINT FROM observation_labels"""

CLASS_COUNTS_SQL = "SELECT label, count(*)::BIGINT AS n FROM specimen_catalog GROUP BY label"

FEATURE_RANGES_SQL = "\nUNION ALL ".join(
    f"SELECT '{m}' AS feature, min({m}) FILTER (WHERE NOT isnan({m})) AS min_value, "
    f"max({m}) FILTER (WHERE NOT isnan({m})) AS max_value, count({m}) FILTER (WHERE NOT isnan({m}))::BIGINT AS n "
    f"FROM raw_observations" for m in MEASURES
)

ACCURACY_SQL = with_(J, SCORED) + """
SELECT count(*)::BIGINT AS n, count(*) FILTER (WHERE p = target)::BIGINT AS correct,
       CASE WHEN count(*) = 0 THEN NULL ELSE (count(*) FILTER (WHERE p = target))::DOUBLE / count(*) END AS accuracy FROM s"""

CONFUSION_MATRIX_SQL = with_(J, SCORED, GRID, CELLS) + "SELECT true_class::INT AS true_class, predicted_class::INT AS predicted_class, n FROM cells"

CONFUSION_NORMALIZED_SQL = with_(J, SCORED, GRID, CELLS) + """
SELECT true_class::INT AS true_class, predicted_class::INT AS predicted_class,
       CASE WHEN sum(n) OVER () = 0 THEN NULL ELSE n::DOUBLE / sum(n) OVER () END AS share FROM cells"""

CONFUSION_PIVOT_SQL = with_(J, SCORED, GRID, CELLS) + """
SELECT true_class::INT AS true_class,
       CASE true_class WHEN 0 THEN 'setosa' WHEN 1 THEN 'versicolor' ELSE 'virginica' END AS species,
       sum(n) FILTER (WHERE predicted_class = 0)::BIGINT AS setosa,
       sum(n) FILTER (WHERE predicted_class = 1)::BIGINT AS versicolor,
       sum(n) FILTER (WHERE predicted_class = 2)::BIGINT AS virginica
FROM cells GROUP BY true_class"""

TRAINING_METRICS_SQL = with_(J, SCORED, GRID, CELLS) + """,
per AS (SELECT c AS cls,
       (SELECT n FROM cells WHERE true_class = c AND predicted_class = c) AS tp,
       (SELECT sum(n) FROM cells WHERE predicted_class = c) AS pred,
       (SELECT sum(n) FROM cells WHERE true_class = c) AS act
       FROM (VALUES (0), (1), (2)) v(c)),
m AS (SELECT cls, act, CASE WHEN pred = 0 THEN 0.0 ELSE tp::DOUBLE / pred END AS pr,
             CASE WHEN act = 0 THEN 0.0 ELSE tp::DOUBLE / act END AS rc, tp FROM per),
m2 AS (SELECT *, CASE WHEN pr + rc = 0 THEN 0.0 ELSE 2 * pr * rc / (pr + rc) END AS f1 FROM m),
tot AS (SELECT sum(act) AS n FROM m2)
SELECT CASE WHEN n = 0 THEN NULL ELSE sum(tp)::DOUBLE / n END AS accuracy,
       CASE WHEN n = 0 THEN NULL ELSE sum(act * pr) / n END AS weighted_precision,
       CASE WHEN n = 0 THEN NULL ELSE sum(act * rc) / n END AS weighted_recall,
       CASE WHEN n = 0 THEN NULL ELSE sum(act * f1) / n END AS weighted_f1
FROM m2, tot GROUP BY n"""

BALANCED_CLASS_WEIGHTS_SQL = with_(J, LAST) + f"""
, t AS (SELECT target, count(*) AS n_c FROM j WHERE {HISTORY} AND target IN (0, 1, 2) GROUP BY target)
SELECT target::INT AS target, n_c::BIGINT AS n_c, (sum(n_c) OVER ())::DOUBLE / (count(*) OVER () * n_c) AS weight FROM t"""

J_COLUMNS = "Id, hour, date, batch_id, sepal_length, sepal_width, petal_length, petal_width, target, labelled_at"
JOIN_LABELS_SQL = with_(J) + f"SELECT {J_COLUMNS} FROM j"
FLAG_LATEST_SQL = with_(J, LAST) + f"SELECT {J_COLUMNS}, coalesce(date = (SELECT d FROM lim), false) AS is_latest FROM j"
HISTORY_SLICE_SQL = with_(J, LAST) + f"SELECT {J_COLUMNS} FROM j WHERE {HISTORY}"
LATEST_SLICE_SQL = with_(J, LAST) + f"SELECT {J_COLUMNS} FROM j WHERE date = (SELECT d FROM lim)"
LATEST_HOUR_SLICE_SQL = with_(J) + f""", top AS (SELECT date, hour FROM j WHERE date IS NOT NULL ORDER BY date DESC, hour DESC NULLS LAST LIMIT 1)
SELECT {J_COLUMNS} FROM j WHERE date = (SELECT date FROM top) AND hour = (SELECT hour FROM top)"""

SPLIT_RAW_LABELS_SQL = with_(J) + """, b AS (SELECT * FROM j WHERE batch_id = (SELECT min(batch_id) FROM raw_observations))
SELECT 'raw' AS part, Id, hour, date, sepal_length, sepal_width, petal_length, petal_width, NULL::INT AS target FROM b
UNION ALL
SELECT 'label', Id, hour, NULL::DATE, NULL::DOUBLE, NULL::DOUBLE, NULL::DOUBLE, NULL::DOUBLE, target FROM b"""

PREVIEW_SQL = "SELECT * FROM raw_observations ORDER BY batch_id NULLS FIRST, Id NULLS FIRST, hour NULLS FIRST LIMIT 20"

STAMP_PERIOD_SQL = """
SELECT Id, batch_id, measured_at,
       CAST(to_timestamp(floor(epoch_us(measured_at) / 86400000000) * 86400) AT TIME ZONE 'UTC' AS DATE) AS measured_date,
       CAST(((epoch_us(measured_at) // 3600000000) % 24 + 24) % 24 AS INT) AS measured_hour,
       strftime(CAST(to_timestamp(floor(epoch_us(measured_at) / 86400000000) * 86400) AT TIME ZONE 'UTC' AS DATE), '%Y-%m') AS month,
       CAST(floor(epoch_us(measured_at) / 1000000) AS BIGINT) AS epoch_seconds
FROM raw_observations"""

DECODE_LABELS_SQL = """
SELECT Id, hour, target, CASE target WHEN 0 THEN 'setosa' WHEN 1 THEN 'versicolor' WHEN 2 THEN 'virginica' END AS species
FROM observation_labels"""

UNION_BATCHES_SQL = """
SELECT Id, sepal_length, sepal_width, petal_length, petal_width, date, hour, batch_id, measured_at,
       NULL::BIGINT AS specimen_id, NULL::DOUBLE AS label, NULL::VARCHAR AS species FROM raw_observations
UNION ALL
SELECT NULL, sepal_length, sepal_width, petal_length, petal_width, NULL, NULL, NULL, NULL, specimen_id, label, species
FROM specimen_catalog"""

SCALED_FEATURES_SQL = "SELECT Id, hour, date, " + ", ".join(f"{m} * 2 AS {f}" for m, f in PAIRS) + " FROM raw_observations"

MINMAX_FEATURES_SQL = "WITH fit AS (SELECT " + ", ".join(
    f"min({m}) FILTER (WHERE NOT isnan({m})) AS lo_{i}, max({m}) FILTER (WHERE NOT isnan({m})) AS hi_{i}"
    for i, m in enumerate(MEASURES)) + " FROM raw_observations)\nSELECT Id, hour, date, " + ", ".join(
    f"CASE WHEN {m} IS NULL THEN NULL WHEN isnan({m}) THEN {m} WHEN hi_{i} = lo_{i} THEN 0.0 "
    f"ELSE ({m} - lo_{i}) / (hi_{i} - lo_{i}) END AS {f}" for i, (m, f) in enumerate(PAIRS)) + " FROM raw_observations, fit"

SELECT_FEATURES_LABEL_SQL = "SELECT specimen_id, sepal_length, sepal_width, petal_length, petal_width, label FROM specimen_catalog"
FILTER_CLASS_SQL = "SELECT * FROM specimen_catalog WHERE label = 1.0"

RANDOM_SPLIT_SQL = with_(J) + f"""
SELECT Id, hour, batch_id, target, {hash_of('123', 'Id', 'hour')} AS h,
       CASE WHEN {hash_of('123', 'Id', 'hour')} % 10000 < 7000 THEN 'train' ELSE 'test' END AS split FROM j"""

FEATURE_TABLE_SQL = with_(FEATURE_TABLE) + "SELECT Id, hour, date, batch_id, " + ", ".join(FEATURES) + " FROM feat"
JOB_INGEST_SQL = with_(FEATURE_TABLE) + "SELECT Id, hour, date, " + ", ".join(FEATURES) + " FROM feat"

FEATURE_AS_OF_SQL = """WITH v AS (SELECT batch_id, dense_rank() OVER (ORDER BY batch_id) - 1 AS version FROM (SELECT DISTINCT batch_id FROM raw_observations WHERE batch_id IS NOT NULL)),
cut AS (SELECT (max(version) // 2) AS v FROM v),
rows_ AS (SELECT r.* FROM raw_observations r JOIN v USING (batch_id) WHERE v.version <= (SELECT v FROM cut) AND r.Id IS NOT NULL AND r.hour IS NOT NULL),
feat AS (SELECT *, row_number() OVER (PARTITION BY Id, hour ORDER BY batch_id DESC) AS rn FROM rows_)
SELECT Id, hour, date, batch_id, """ + ", ".join(f"{m} * 2 AS {f}" for m, f in PAIRS) + " FROM feat WHERE rn = 1"

FEATURE_DIFF_SQL = """WITH v AS (SELECT batch_id, dense_rank() OVER (ORDER BY batch_id) - 1 AS version FROM (SELECT DISTINCT batch_id FROM raw_observations)),
r AS (SELECT r.*, v.version FROM raw_observations r JOIN v USING (batch_id) WHERE Id IS NOT NULL AND hour IS NOT NULL),
b AS (SELECT * FROM r QUALIFY row_number() OVER (PARTITION BY Id, hour ORDER BY batch_id DESC) = 1),
a AS (SELECT * FROM r WHERE version <= (SELECT max(version) // 2 FROM v) QUALIFY row_number() OVER (PARTITION BY Id, hour ORDER BY batch_id DESC) = 1),
d AS (SELECT b.Id, b.hour, a.batch_id AS batch_before, b.batch_id AS batch_after, list_filter([""" + ", ".join(
    f"CASE WHEN a.{c} IS DISTINCT FROM b.{c} THEN '{name}' END" for c, name in [("date", "date"), *PAIRS]) + """], lambda x: x IS NOT NULL) AS c
      FROM b LEFT JOIN a ON a.Id = b.Id AND a.hour = b.hour)
SELECT Id, hour, CASE WHEN batch_before IS NULL THEN 'added' WHEN c = ['date'] THEN 'moved' ELSE 'changed' END AS change,
       CASE WHEN batch_before IS NULL THEN []::VARCHAR[] ELSE c END AS changed_columns, batch_before, batch_after
FROM d WHERE batch_before IS NULL OR len(c) > 0"""

LABEL_MISMATCHES_SQL = """SELECT l.*, CASE
    WHEN EXISTS (SELECT 1 FROM raw_observations r WHERE lower(trim(r.Id)) = lower(trim(l.Id)) AND r.hour = l.hour) THEN 'id_form'
    WHEN EXISTS (SELECT 1 FROM raw_observations r WHERE lower(trim(r.Id)) = lower(trim(l.Id))) THEN 'other_hour'
    ELSE 'no_raw_row' END AS reason
FROM observation_labels l WHERE NOT EXISTS (SELECT 1 FROM raw_observations r WHERE r.Id = l.Id AND r.hour = l.hour)"""

FEATURE_LATEST_VERSION_SQL = "SELECT (count(DISTINCT batch_id) - 1)::BIGINT AS version, max(batch_id) AS batch_id FROM raw_observations"

FEATURE_TABLE_CREATE_SQL = """WITH b AS (SELECT * FROM raw_observations WHERE batch_id = (SELECT min(batch_id) FROM raw_observations)),
k AS (SELECT Id, hour, count(*)::BIGINT AS rows, count(DISTINCT (date, sepal_length, sepal_width, petal_length, petal_width)) AS variants
      FROM b GROUP BY Id, hour)
SELECT Id, hour, (Id IS NULL OR hour IS NULL) AS nulls_in_key, rows FROM k
WHERE Id IS NULL OR hour IS NULL OR variants > 1"""

FEATURE_LOOKUP_SQL = with_(J, FEATURE_TABLE) + "SELECT j.Id, j.hour, j.date, j.target, " + ", ".join(
    f"f.{x}" for x in FEATURES) + " FROM j LEFT JOIN feat f ON j.Id = f.Id AND j.hour = f.hour"

TRAINING_SET_SQL = with_(J, LAST, FEATURE_TABLE) + "SELECT j.Id, j.hour, " + ", ".join(
    f"f.{x}" for x in FEATURES) + f", j.target FROM j LEFT JOIN feat f ON j.Id = f.Id AND j.hour = f.hour WHERE {HISTORY}"

UUID_RE = "^[0-9a-f]{8}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{12}$"
BAD_ID = f"NOT coalesce(length(Id) = 36 AND regexp_full_match(Id, '{UUID_RE}'), false)"
RAW_LOAD_SQL = f"""
SELECT *, CASE WHEN {BAD_ID} THEN 'bad_id'
               WHEN date IS NULL OR hour IS NULL THEN 'null_period'
               WHEN hour < 0 OR hour > 23 THEN 'bad_hour'
               WHEN """ + " OR ".join(f"coalesce(isnan({m}) OR {m} <= 0, false)" for m in MEASURES) + """ THEN 'bad_measure'
          END AS reason
FROM raw_observations"""
LABEL_LOAD_SQL = f"""
SELECT Id, hour, target, labelled_at, batch_id,
       CASE WHEN {BAD_ID} THEN 'bad_id'
            WHEN hour IS NULL OR hour < 0 OR hour > 23 THEN 'bad_hour'
            WHEN target IS NULL OR target NOT IN (0, 1, 2) THEN 'bad_target' END AS reason
FROM observation_labels"""

JOB_CONFIG_PARSE_SQL = """
WITH v AS (SELECT conf_id, env, job, CASE WHEN json_valid(body) THEN body END AS b FROM job_configs),
c AS (SELECT *, coalesce(json_type(b) = 'OBJECT', false) AS parsed FROM v),
d AS (SELECT *, CASE WHEN parsed THEN b END AS doc FROM c)
SELECT conf_id, env, job, parsed,
       json_extract_string(doc, '$.storage.format') AS format,
       json_extract_string(doc, '$.storage.root') AS root,
       json_extract_string(doc, '$.model.name') AS model_name,
       TRY_CAST(json_extract(doc, '$.model.threshold') AS DOUBLE) AS threshold,
       TRY_CAST(json_extract(doc, '$.schedule.every_minutes') AS INT) AS every_minutes,
       TRY_CAST(json_extract(doc, '$.model.grid.max_depth') AS INT[]) AS max_depth_grid
FROM d"""

REPORT_OK = "coalesce(json_type(body, '$.data_drift.data.metrics') = 'OBJECT', false)"
VALID_REPORTS = "pr AS (SELECT * EXCLUDE (body), CASE WHEN json_valid(body) THEN body END AS body FROM profile_reports)"
PROFILE_ROWS_SQL = f"""
WITH {VALID_REPORTS}, p AS (SELECT *, {REPORT_OK} AS ok FROM pr),
n AS (SELECT report_id, model_name, created_at, body,
             unnest(list_distinct(TRY_CAST(json_extract(body, '$.data_drift.data.num_feature_names') AS VARCHAR[]))) AS feature
      FROM p WHERE ok)
SELECT report_id, model_name, created_at, feature,
       json_extract_string(body, '$.data_drift.data.metrics.' || feature || '.stattest_name') AS stattest_name,
       TRY_CAST(json_extract(body, '$.data_drift.data.metrics.' || feature || '.drift_score') AS DOUBLE) AS drift_score,
       TRY_CAST(json_extract(body, '$.data_drift.data.metrics.' || feature || '.drift_detected') AS BOOLEAN) AS drift_detected
FROM n WHERE feature IS NOT NULL AND json_type(body, '$.data_drift.data.metrics.' || feature) = 'OBJECT'"""

MONITORING_HISTORY_SQL = f"""
WITH {VALID_REPORTS}, p AS (SELECT *, {REPORT_OK} AS ok FROM pr)
SELECT model_name, CAST(to_timestamp(floor(epoch_us(created_at) / 86400000000) * 86400) AT TIME ZONE 'UTC' AS DATE) AS day,
       count(*)::BIGINT AS n_reports, count(*) FILTER (WHERE ok)::BIGINT AS n_parsed,
       count(*) FILTER (WHERE ok AND coalesce(TRY_CAST(json_extract(body, '$.data_drift.data.metrics.dataset_drift') AS BOOLEAN), false))::BIGINT AS n_dataset_drift,
       avg(TRY_CAST(json_extract(body, '$.data_drift.data.metrics.share_drifted_features') AS DOUBLE)) FILTER (WHERE ok) AS mean_share_drifted
FROM p GROUP BY ALL"""

# -- registry ------------------------------------------------------------------------------------
VERSIONS = """mv AS (SELECT * EXCLUDE (version), version AS version_text,
    CASE WHEN regexp_full_match(trim(version), '[+-]?[0-9]+') THEN TRY_CAST(trim(version) AS BIGINT) END AS version
    FROM (SELECT *, row_number() OVER (PARTITION BY name, version) AS rn FROM model_versions) WHERE rn = 1)"""
LATEST_ITEMS = """items AS (SELECT run_id, kind, key, metric, tag FROM (
    SELECT *, row_number() OVER (PARTITION BY run_id, kind, key ORDER BY seq DESC) AS rn FROM run_events) WHERE rn = 1)"""


def _latest_value(key: str, field: str = "metric", kind: str | None = None, name: str = "value") -> str:
    kind_cond = f" AND kind = '{kind}'" if kind else ""
    return f"""(SELECT run_id, {field} AS {name} FROM (
        SELECT *, row_number() OVER (PARTITION BY run_id ORDER BY seq DESC) AS rn FROM run_events
        WHERE key = '{key}'{kind_cond}) WHERE rn = 1)"""


LIST_MODELS_SQL = with_(VERSIONS) + "SELECT name, version, current_stage, source, status FROM mv"

LATEST_MODEL_VERSION_SQL = with_(VERSIONS) + """
SELECT name, version, current_stage, run_id, source, status FROM (
  SELECT *, row_number() OVER (PARTITION BY name ORDER BY version DESC) AS rk FROM mv WHERE version IS NOT NULL) WHERE rk = 1"""

LATEST_VERSION_IN_STAGE_SQL = with_(VERSIONS) + """
SELECT name, version, current_stage, run_id, source FROM (
  SELECT *, row_number() OVER (PARTITION BY name ORDER BY version DESC) AS rk FROM mv
  WHERE version IS NOT NULL AND lower(trim(current_stage)) = 'staging') WHERE rk = 1"""

VALIDATION_GATE_SQL = with_(VERSIONS) + f""", cand AS (
  SELECT name, version, run_id FROM (
    SELECT *, row_number() OVER (PARTITION BY name ORDER BY version DESC) AS rk FROM mv
    WHERE version IS NOT NULL AND lower(trim(current_stage)) = 'none') WHERE rk = 1),
acc AS {_latest_value('accuracy_TEST', 'metric', 'metric', 'accuracy')}
SELECT c.name, c.version, c.run_id, a.accuracy,
       CASE WHEN coalesce(NOT isnan(a.accuracy) AND a.accuracy >= 0.8, false) THEN 'passed' ELSE 'failed' END AS validation,
       CASE WHEN coalesce(NOT isnan(a.accuracy) AND a.accuracy >= 0.8, false) THEN 'Staging' ELSE 'None' END AS new_stage
FROM cand c LEFT JOIN acc a USING (run_id)"""

PROMOTE_VERSION_SQL = with_(VERSIONS) + """, top AS (
  SELECT name, max(version) AS pv FROM mv WHERE version IS NOT NULL AND lower(trim(current_stage)) = 'staging' GROUP BY name)
SELECT mv.name, mv.version, mv.current_stage AS stage_before,
       CASE WHEN mv.version = top.pv THEN 'Production' ELSE mv.current_stage END AS stage_after
FROM mv LEFT JOIN top USING (name)"""

REGISTER_VERSION_SQL = with_(VERSIONS) + """, runs AS (
  SELECT run_id, min(experiment) AS experiment, min(logged_at) AS first_at FROM run_events GROUP BY run_id),
new AS (SELECT r.*, regexp_replace(regexp_extract(experiment, '([^/]*)$', 1), '_experiment$', '') AS name
        FROM runs r WHERE run_id NOT IN (SELECT run_id FROM model_versions WHERE run_id IS NOT NULL)),
top AS (SELECT name, max(version) AS m FROM mv GROUP BY name)
SELECT new.name, (coalesce(top.m, 0) + row_number() OVER (PARTITION BY new.name ORDER BY first_at, run_id))::BIGINT AS version,
       run_id, 'None' AS current_stage
FROM new LEFT JOIN top USING (name)"""

RUN_LINEAGE_SQL = with_(VERSIONS, LATEST_ITEMS) + """, tags AS (
  SELECT run_id,
         max(tag) FILTER (WHERE key = 'train_dataset_version') AS tv, max(tag) FILTER (WHERE key = 'test_dataset_version') AS sv,
         max(tag) FILTER (WHERE key = 'train_dataset_path') AS tp, max(tag) FILTER (WHERE key = 'test_dataset_path') AS sp
  FROM items WHERE kind = 'tag' GROUP BY run_id),
seen AS (SELECT DISTINCT run_id FROM run_events)
SELECT mv.name, mv.version, mv.run_id, seen.run_id IS NOT NULL AS run_found,
       CASE WHEN regexp_full_match(trim(tv), '[+-]?[0-9]+') THEN TRY_CAST(trim(tv) AS BIGINT) END AS train_dataset_version,
       CASE WHEN regexp_full_match(trim(sv), '[+-]?[0-9]+') THEN TRY_CAST(trim(sv) AS BIGINT) END AS test_dataset_version,
       tp AS train_dataset_path, sp AS test_dataset_path
FROM mv LEFT JOIN seen USING (run_id) LEFT JOIN tags USING (run_id)"""

BEST_RUN_SQL = f"""WITH runs AS (SELECT run_id, min(experiment) AS experiment FROM run_events GROUP BY run_id),
v AS {_latest_value('accuracy_TEST')}
SELECT experiment, run_id, value AS metric FROM (
  SELECT r.experiment, r.run_id, v.value, row_number() OVER (PARTITION BY r.experiment ORDER BY v.value DESC, r.run_id) AS rk
  FROM runs r JOIN v USING (run_id) WHERE v.value IS NOT NULL AND NOT isnan(v.value)) WHERE rk = 1"""

COMPARE_RUNS_SQL = f"""WITH runs AS (SELECT run_id, min(experiment) AS experiment, min(logged_at) AS first_at FROM run_events GROUP BY run_id),
b AS {_latest_value('branch', 'tag', None, 'branch')},
s AS {_latest_value('best_cv_score', 'metric', None, 'score')},
k AS (SELECT r.*, b.branch, s.score FROM runs r JOIN b USING (run_id) JOIN s USING (run_id)
      WHERE b.branch IS NOT NULL AND s.score IS NOT NULL AND NOT isnan(s.score)),
w AS (SELECT *, max(score) OVER (PARTITION BY experiment, branch ORDER BY first_at, run_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS best_earlier FROM k)
SELECT run_id, experiment, branch, score, best_earlier, coalesce(score < best_earlier - 0.02, false) AS regressed FROM w"""

# -- catalogue splits ----------------------------------------------------------------------------
KEPT = "kept AS (SELECT * FROM specimen_catalog WHERE label IN (0.0, 1.0, 2.0))"


def _stratified(src: str, seed: str, first: str, second: str, out: str) -> str:
    return f"""{out}_c AS (SELECT label, count(*) AS n_c, (count(*) * 7) // 10 AS base, (count(*) * 7) % 10 AS rem FROM {src} GROUP BY label),
{out}_t AS (SELECT (sum(n_c) * 7) // 10 - sum(base) AS extra FROM {out}_c),
{out}_q AS (SELECT label, base + CASE WHEN row_number() OVER (ORDER BY rem DESC, label) <= (SELECT extra FROM {out}_t) THEN 1 ELSE 0 END AS quota FROM {out}_c),
{out}_r AS (SELECT *, row_number() OVER (PARTITION BY label ORDER BY {hash_of(seed, 'specimen_id')}, specimen_id) AS rk FROM {src}),
{out} AS (SELECT r.* EXCLUDE (rk), CASE WHEN rk <= quota THEN '{first}' ELSE '{second}' END AS split FROM {out}_r r JOIN {out}_q USING (label))"""


STRATIFIED_SPLIT_SQL = with_(KEPT, _stratified("kept", "123", "train", "test", "cut")) + "SELECT specimen_id, label, split FROM cut"

TRAIN_VAL_TEST_SQL = with_(
    KEPT, _stratified("kept", "123", "train_val", "test", "cut1"),
    "tv AS (SELECT * EXCLUDE (split) FROM cut1 WHERE split = 'train_val')",
    _stratified("tv", "124", "train", "val", "cut2"),
) + "SELECT specimen_id, label, split FROM cut2 UNION ALL SELECT specimen_id, label, split FROM cut1 WHERE split = 'test'"

KFOLD_SQL = with_(KEPT) + f"""SELECT specimen_id, label,
  ((row_number() OVER (PARTITION BY label ORDER BY {hash_of('fold', 'specimen_id')}, specimen_id) - 1) % 5)::INT AS fold FROM kept"""

SHUFFLE_ROWS_SQL = f"""SELECT *, (row_number() OVER (ORDER BY {hash_of('123', 'specimen_id')}, specimen_id) - 1)::BIGINT AS position
FROM specimen_catalog"""

JOB_DATA_PREP_SQL = with_(
    KEPT, _stratified("kept", "123", "train_val", "test", "cut1"),
    "tv AS (SELECT * EXCLUDE (split) FROM cut1 WHERE split = 'train_val')",
    _stratified("tv", "124", "train", "val", "cut2"),
    "allr AS (SELECT * FROM cut2 UNION ALL SELECT * FROM cut1 WHERE split = 'test')",
) + """SELECT specimen_id, sepal_length, sepal_width, petal_length, petal_width, label,
  CASE label WHEN 0 THEN 'setosa' WHEN 1 THEN 'versicolor' WHEN 2 THEN 'virginica' END AS species, split FROM allr"""

SAMPLE_RANGE_SQL = "SELECT range::BIGINT AS id FROM range(1000)"
MODEL_UDF_SQL = f"""SELECT Id, batch_id, petal_length,
  CASE WHEN petal_length IS NULL OR isnan(petal_length) THEN NULL ELSE ({RULE})::DOUBLE END AS prediction FROM raw_observations"""

# -- drift ---------------------------------------------------------------------------------------


def _drift_stats(columns: list[str]) -> str:
    """CTEs over ref and cur: per column counts, CDFs and statistics (stats)."""
    unions = []
    for c in columns:
        unions.append(f"SELECT '{c}' AS feature, 'r' AS side, CAST({c} AS DOUBLE) AS value FROM ref")
        unions.append(f"SELECT '{c}', 'c', CAST({c} AS DOUBLE) FROM cur")
    order = " ".join(f"WHEN '{c}' THEN {i}" for i, c in enumerate(columns))
    names = ", ".join(f"('{c}', {i})" for i, c in enumerate(columns))
    return f"""long AS (SELECT * FROM ({' UNION ALL '.join(unions)}) WHERE value IS NOT NULL AND NOT isnan(value)),
cnt AS (SELECT feature, value, count(*) FILTER (WHERE side = 'r') AS n_r, count(*) FILTER (WHERE side = 'c') AS n_c FROM long GROUP BY ALL),
tot AS (SELECT feature, count(*) FILTER (WHERE side = 'r') AS n_ref, count(*) FILTER (WHERE side = 'c') AS n_cur,
               stddev_pop(value) FILTER (WHERE side = 'r') AS sd, count(DISTINCT value) FILTER (WHERE side = 'r') AS nd FROM long GROUP BY feature),
cdf AS (SELECT cnt.*, n_ref, n_cur,
               sum(n_r) OVER (PARTITION BY cnt.feature ORDER BY value ROWS UNBOUNDED PRECEDING)::DOUBLE / n_ref AS fr,
               sum(n_c) OVER (PARTITION BY cnt.feature ORDER BY value ROWS UNBOUNDED PRECEDING)::DOUBLE / n_cur AS fc,
               lead(value) OVER (PARTITION BY cnt.feature ORDER BY value) AS nxt
        FROM cnt JOIN tot USING (feature)),
agg AS (SELECT feature, max(abs(fr - fc)) AS ks, sum(abs(fr - fc) * coalesce(nxt - value, 0)) AS w,
               sum(CASE WHEN n_r > 0 THEN n_cur * pow(n_c::DOUBLE / n_cur - n_r::DOUBLE / n_ref, 2) / (n_r::DOUBLE / n_ref) END) AS chi,
               (count(*) FILTER (WHERE n_r > 0) - 1)::INT AS chi_df,
               sqrt(greatest(0, 0.5 * sum(CASE WHEN n_r > 0 THEN (n_r::DOUBLE / n_ref) * ln((n_r::DOUBLE / n_ref) / ((n_r::DOUBLE / n_ref + n_c::DOUBLE / n_cur) / 2)) ELSE 0 END)
                           + 0.5 * sum(CASE WHEN n_c > 0 THEN (n_c::DOUBLE / n_cur) * ln((n_c::DOUBLE / n_cur) / ((n_r::DOUBLE / n_ref + n_c::DOUBLE / n_cur) / 2)) ELSE 0 END))) AS js
        FROM cdf GROUP BY feature),
names AS (SELECT * FROM (VALUES {names}) v(feature, pos)),
stats0 AS (SELECT names.feature, names.pos, coalesce(tot.n_ref, 0)::BIGINT AS n_ref, coalesce(tot.n_cur, 0)::BIGINT AS n_cur,
                  coalesce(tot.nd, 0) AS nd, tot.sd,
                  CASE WHEN tot.n_ref > 0 AND tot.n_cur > 0 THEN agg.ks END AS ks,
                  CASE WHEN tot.n_ref > 0 AND tot.n_cur > 0 THEN agg.w END AS w,
                  CASE WHEN tot.n_ref > 0 AND tot.n_cur > 0 THEN agg.chi END AS chi,
                  CASE WHEN tot.n_ref > 0 AND tot.n_cur > 0 THEN agg.chi_df END AS chi_df,
                  CASE WHEN tot.n_ref > 0 AND tot.n_cur > 0 THEN agg.js END AS js
           FROM names LEFT JOIN tot USING (feature) LEFT JOIN agg USING (feature)),
stats AS (SELECT s.*, s.w / greatest(coalesce(s.sd, 0), 0.001) AS wn,
                 CASE WHEN s.ks IS NULL THEN NULL
                      WHEN s.ks * sqrt(s.n_ref * s.n_cur::DOUBLE / (s.n_ref + s.n_cur)) < 0.2 THEN 1.0
                      ELSE least(1.0, greatest(0.0, 2 * (SELECT sum(pow(-1, j - 1) * exp(-2 * j * j * pow(s.ks * sqrt(s.n_ref * s.n_cur::DOUBLE / (s.n_ref + s.n_cur)), 2)))
                                                          FROM range(1, 101) t(j)))) END AS p
          FROM stats0 s)"""


# Abramowitz-Stegun erfc and the closed-form chi-square upper tail for 1..4 degrees of freedom


def erfc_sql(z: str) -> str:
    t = f"(1.0 / (1.0 + 0.3275911 * ({z})))"
    return (f"({t} * (0.254829592 + {t} * (-0.284496736 + {t} * (1.421413741 + {t} * (-1.453152027 + {t} * 1.061405429))))"
            f" * exp(-({z}) * ({z})))")


CHI_P = f"""CASE chi_df
    WHEN 1 THEN {erfc_sql('sqrt(chi / 2)')}
    WHEN 2 THEN exp(-chi / 2)
    WHEN 3 THEN {erfc_sql('sqrt(chi / 2)')} + sqrt(2 * chi / pi()) * exp(-chi / 2)
    WHEN 4 THEN exp(-chi / 2) * (1 + chi / 2) END"""
CHI_CRIT = "CASE chi_df WHEN 1 THEN 3.841 WHEN 2 THEN 5.991 WHEN 3 THEN 7.815 WHEN 4 THEN 9.488 WHEN 5 THEN 11.070 END"
SUMMARY = f""", verdict AS (SELECT feature, pos,
   CASE WHEN n_ref <= 1000 AND nd <= 5 THEN 'chi_square' WHEN n_ref <= 1000 THEN 'ks' WHEN nd <= 5 THEN 'jensen_shannon' ELSE 'wasserstein' END AS test,
   CASE WHEN n_ref <= 1000 AND nd <= 5 THEN chi WHEN n_ref <= 1000 THEN ks WHEN nd <= 5 THEN js ELSE wn END AS statistic,
   CASE WHEN n_ref <= 1000 AND nd <= 5 THEN {CHI_P} WHEN n_ref <= 1000 THEN p END AS p_ks,
   coalesce(CASE WHEN n_ref <= 1000 AND nd <= 5 THEN chi > {CHI_CRIT} WHEN n_ref <= 1000 THEN p < 0.05 WHEN nd <= 5 THEN js >= 0.1 ELSE wn >= 0.1 END, false) AS drifted
   FROM stats)"""


def _sides(model: bool) -> list[str]:
    if model:
        return [J, LAST, FEATURE_TABLE, MODEL_ROWS, TRAIN_SIDE, SCORED_DAY]
    return [J, LAST, *OWN_SIDES]


DRIFT_KS_SQL = with_(*_sides(True), _drift_stats(FEATURES)) + "SELECT feature, n_ref, n_cur, ks AS statistic, p AS p_value FROM stats"
DRIFT_WASSERSTEIN_SQL = with_(*_sides(True), _drift_stats(FEATURES)) + "SELECT feature, w AS distance, wn AS normed FROM stats"
DRIFT_DISCRETE_SQL = with_(*_sides(True), _drift_stats(["target", "hour"])) + "SELECT feature, chi AS chi_square, chi_df AS df, js AS js_distance FROM stats"
LATEST_DAY_DRIFT_SQL = with_(*_sides(False), _drift_stats(FEATURES)) + SUMMARY + """
SELECT s.feature, s.n_ref, s.n_cur, s.ks AS ks_statistic, s.p AS ks_p_value, s.wn AS wasserstein_normed, v.drifted
FROM stats s JOIN verdict v USING (feature)"""
DRIFT_SUMMARY_SQL = with_(*_sides(True), _drift_stats(FEATURES)) + SUMMARY + """
SELECT feature, test, statistic, p_ks AS p_value, drifted, avg(drifted::INT) OVER () AS share_drifted,
       avg(drifted::INT) OVER () >= 0.5 AS dataset_drift FROM verdict"""

DRIFT_HISTOGRAMS_SQL = with_(*_sides(True)) + """, long AS (
""" + " UNION ALL ".join(
    f"SELECT '{f}' AS feature, 'reference' AS side, {f} AS value FROM ref UNION ALL SELECT '{f}', 'current', {f} FROM cur"
    for f in FEATURES) + """),
clean AS (SELECT * FROM long WHERE value IS NOT NULL AND NOT isnan(value)),
rng AS (SELECT feature, min(value) AS lo, max(value) AS hi FROM clean GROUP BY feature),
binned AS (SELECT c.feature, c.side,
   CASE WHEN hi = lo THEN 0 ELSE least(9, greatest(0,
     CASE WHEN value < lo + floor((value - lo) / ((hi - lo) / 10)) * ((hi - lo) / 10) THEN floor((value - lo) / ((hi - lo) / 10)) - 1
          WHEN value >= lo + (floor((value - lo) / ((hi - lo) / 10)) + 1) * ((hi - lo) / 10) THEN floor((value - lo) / ((hi - lo) / 10)) + 1
          ELSE floor((value - lo) / ((hi - lo) / 10)) END)) END AS bin
   FROM clean c JOIN rng USING (feature)),
counts AS (SELECT feature, side, bin, count(*) AS n FROM binned GROUP BY ALL),
grid AS (SELECT f.feature, s.side, b.bin FROM (VALUES """ + ", ".join(f"('{f}')" for f in FEATURES) + """) f(feature),
         (VALUES ('reference'), ('current')) s(side), range(10) b(bin))
SELECT g.feature, g.side, g.bin::INT AS bin, r.lo + g.bin * (r.hi - r.lo) / 10 AS lower, r.lo + (g.bin + 1) * (r.hi - r.lo) / 10 AS upper,
       coalesce(c.n, 0)::BIGINT AS n
FROM grid g LEFT JOIN rng r USING (feature) LEFT JOIN counts c ON c.feature = g.feature AND c.side = g.side AND c.bin = g.bin"""

DAILY_DRIFT_SCAN_SQL = with_(J) + """, long AS (
""" + " UNION ALL ".join(f"SELECT date, '{f}' AS feature, {m} * 2 AS value FROM j" for m, f in PAIRS) + """),
clean AS (SELECT * FROM long WHERE date IS NOT NULL AND value IS NOT NULL AND NOT isnan(value)),
days AS (SELECT DISTINCT date FROM j WHERE date IS NOT NULL),
pts AS (SELECT d.date AS day, c.feature, c.value FROM days d JOIN (SELECT DISTINCT date, feature, value FROM clean) c ON c.date <= d.date),
pts1 AS (SELECT DISTINCT day, feature, value FROM pts),
sz AS (SELECT d.date AS day, f.feature,
              (SELECT count(*) FROM clean c WHERE c.feature = f.feature AND c.date < d.date) AS n_ref,
              (SELECT count(*) FROM clean c WHERE c.feature = f.feature AND c.date = d.date) AS n_cur
       FROM days d, (VALUES """ + ", ".join(f"('{f}')" for f in FEATURES) + """) f(feature)
       WHERE d.date > (SELECT min(date) FROM days)),
cum AS (SELECT p.day, p.feature, p.value,
              count(*) FILTER (WHERE c.date < p.day) AS ref_le, count(*) FILTER (WHERE c.date = p.day) AS cur_le
        FROM pts1 p JOIN clean c ON c.feature = p.feature AND c.value <= p.value AND c.date <= p.day GROUP BY ALL),
ks AS (SELECT c.day, c.feature, max(abs(c.ref_le::DOUBLE / s.n_ref - c.cur_le::DOUBLE / s.n_cur)) AS d
       FROM cum c JOIN sz s USING (day, feature) WHERE s.n_ref > 0 AND s.n_cur > 0 GROUP BY ALL),
x AS (SELECT s.day, s.feature, s.n_ref::BIGINT AS n_ref, s.n_cur::BIGINT AS n_cur, k.d AS statistic,
             k.d * sqrt(s.n_ref * s.n_cur::DOUBLE / nullif(s.n_ref + s.n_cur, 0)) AS xx FROM sz s LEFT JOIN ks k USING (day, feature))
SELECT day AS date, feature, n_ref, n_cur, statistic,
       CASE WHEN statistic IS NULL THEN NULL WHEN xx < 0.2 THEN 1.0
            ELSE least(1.0, greatest(0.0, 2 * (SELECT sum(pow(-1, j - 1) * exp(-2 * j * j * xx * xx)) FROM range(1, 101) t(j)))) END AS p_value
FROM x"""


UNIT_SCALES_SQL = f"""WITH r AS (SELECT DISTINCT ON (Id, batch_id) * FROM raw_observations),
v AS (SELECT batch_id, {", ".join(f"CASE WHEN {m} > 0 AND NOT isnan({m}) THEN {m} END AS {m}" for m in MEASURES)} FROM r),
u AS (SELECT {", ".join(f"median({m}) AS {m}" for m in MEASURES)} FROM v),
b AS (SELECT batch_id, count(*) AS n_rows, {", ".join(f"median({m}) / (SELECT {m} FROM u) AS {m}_ratio" for m in MEASURES)} FROM v GROUP BY batch_id),
s AS (SELECT *, exp(list_avg(list_filter([{", ".join(f"ln({m}_ratio)" for m in MEASURES)}], lambda x: x IS NOT NULL))) AS scale FROM b)
SELECT *, coalesce(scale >= sqrt(10) AND scale < 10 * sqrt(10), false) AS suspect FROM s"""

#: Reports with a verdict, numbered by the calm reports before them; each number holds one incident at most.
DRIFT_INCIDENTS_SQL = f"""
WITH {VALID_REPORTS}, v AS (
    SELECT report_id, model_name, created_at, TRY_CAST(json_extract(body, '$.data_drift.data.metrics.dataset_drift') AS BOOLEAN) AS bad FROM pr),
s AS (SELECT *, count(*) FILTER (WHERE NOT bad) OVER (PARTITION BY model_name ORDER BY created_at, report_id) AS calm,
             lead(created_at) OVER (PARTITION BY model_name ORDER BY created_at, report_id) AS following FROM v WHERE bad IS NOT NULL),
f AS ({PROFILE_ROWS_SQL}),
n AS (SELECT model_name, calm, list_sort(list(DISTINCT feature)) AS features
      FROM s JOIN (SELECT report_id, feature FROM f WHERE drift_detected) USING (report_id) WHERE bad GROUP BY ALL)
SELECT i.*, coalesce(features, []) AS features
FROM (SELECT arg_min(report_id, (created_at, report_id)) AS first_report_id, model_name, min(created_at) AS started_at, max(created_at) AS last_at,
             last(following ORDER BY created_at, report_id) AS ended_at, count(*) AS n_reports, calm FROM s WHERE bad GROUP BY model_name, calm) i
LEFT JOIN n USING (model_name, calm)"""
DRIFT_INCIDENTS_SQL = f"SELECT * EXCLUDE (calm) FROM ({DRIFT_INCIDENTS_SQL})"

POINT_IN_TIME_SQL = with_(FEATURE_TABLE) + f""", l AS (SELECT DISTINCT ON (Id, hour, labelled_at) * FROM observation_labels),
k AS (SELECT l.Id, l.hour, l.labelled_at, l.target, r.batch_id, {", ".join(f"r.{m} * 2 AS {f}" for m, f in PAIRS)}
      FROM l LEFT JOIN raw_observations r ON r.Id = l.Id AND r.hour = l.hour
           AND epoch_us(r.date::TIMESTAMP) + r.hour * 3600000000 <= epoch_us(l.labelled_at)
      QUALIFY row_number() OVER (PARTITION BY l.Id, l.hour, l.labelled_at ORDER BY r.batch_id DESC NULLS LAST) = 1)
SELECT k.*, feat.batch_id IS NOT NULL AND feat.batch_id IS DISTINCT FROM k.batch_id AS superseded
FROM k LEFT JOIN feat ON k.Id = feat.Id AND k.hour = feat.hour"""

SOUND = {m: f"CASE WHEN {m} > 0 AND NOT isnan({m}) THEN {m} END" for m in MEASURES}
REPAIR_LOG_SQL = f"""WITH a AS ({UNIT_SCALES_SQL}),
b AS (SELECT batch_id, min(date) AS d1, max(date) AS d2, min(hour) AS h1, max(hour) AS h2 FROM raw_observations GROUP BY batch_id),
r AS (SELECT lower(trim(Id)) AS new_id, coalesce(hour, CASE WHEN h1 = h2 THEN h1 END) AS new_hour,
             coalesce(date, CASE WHEN d1 = d2 THEN d1 END) AS new_date, suspect, r.*
      FROM raw_observations r JOIN b USING (batch_id) JOIN a USING (batch_id)),
n AS (SELECT * FROM r WHERE new_hour IS NOT NULL QUALIFY row_number() OVER (PARTITION BY new_id, new_hour ORDER BY batch_id DESC, Id DESC) = 1)
SELECT new_id, new_hour, new_date, batch_id, {", ".join(f"{c} / CASE WHEN suspect THEN 10 ELSE 1 END AS {m}" for m, c in SOUND.items())}, measured_at,
       list_filter([CASE WHEN new_id <> Id THEN 'id' END, CASE WHEN new_hour IS DISTINCT FROM hour OR new_date IS DISTINCT FROM date THEN 'period' END,
                    CASE WHEN {" OR ".join(f"({m} IS NOT NULL AND ({c}) IS NULL)" for m, c in SOUND.items())} THEN 'measure' END,
                    CASE WHEN suspect AND coalesce({", ".join(SOUND.values())}) IS NOT NULL THEN 'unit' END], lambda x: x IS NOT NULL) AS repairs
FROM n"""

TRAIN_HISTORY_SQL = """WITH l AS (SELECT * FROM run_events QUALIFY row_number() OVER (PARTITION BY run_id, kind, key ORDER BY seq DESC) = 1),
r AS (SELECT run_id, arg_min(experiment, seq) AS experiment, min(logged_at) AS started_at FROM run_events GROUP BY run_id),
m AS (SELECT run_id, list(DISTINCT {'name': name, 'version': TRY_CAST(version AS BIGINT)}) AS registered FROM model_versions GROUP BY run_id)
SELECT r.*, row_number() OVER (PARTITION BY experiment ORDER BY started_at, r.run_id) AS run_no,
       (SELECT metric FROM l WHERE l.run_id = r.run_id AND kind = 'metric' AND key = 'best_cv_score') AS cv_score, """ + ", ".join(
    f"(SELECT TRY_CAST(trim(tag) AS BIGINT) FROM l WHERE l.run_id = r.run_id AND kind = 'tag' AND key = '{k}') AS {k}"
    for k in ["train_dataset_version", "test_dataset_version", "fs_table_version"]) + """,
       coalesce(list_sort(registered), []) AS registered FROM r LEFT JOIN m USING (run_id)"""

#: Shares of both sides up to each value that occurs anywhere, for every pair of a batch and a value.
DRIFT_BY_BATCH_SQL = with_(J, LAST, FEATURE_TABLE, MODEL_ROWS, TRAIN_SIDE) + f""", own AS (
    SELECT DISTINCT ON (Id, batch_id) batch_id, {", ".join(f"{m} * 2 AS {f}" for m, f in PAIRS)} FROM raw_observations),
r AS (SELECT feature, value, count(*) AS n FROM (UNPIVOT (SELECT {", ".join(FEATURES)} FROM ref) ON {", ".join(FEATURES)} INTO NAME feature VALUE value)
      WHERE NOT isnan(value) GROUP BY ALL),
c AS (SELECT batch_id, feature, value, count(*) AS n FROM (UNPIVOT own ON {", ".join(FEATURES)} INTO NAME feature VALUE value)
      WHERE NOT isnan(value) GROUP BY ALL),
v AS (SELECT DISTINCT feature, value FROM (SELECT feature, value FROM r UNION ALL SELECT feature, value FROM c)),
nr AS (SELECT feature, sum(n) AS n_ref, sqrt(sum(n * pow(value - m, 2)) / sum(n)) AS s
       FROM r JOIN (SELECT feature, sum(n * value) / sum(n) AS m FROM r GROUP BY feature) USING (feature) GROUP BY feature),
nc AS (SELECT batch_id, feature, sum(n) AS n_cur FROM c GROUP BY ALL),
g AS (SELECT nc.batch_id, v.feature, v.value, sum(coalesce(r.n, 0)) OVER w / n_ref AS fr, sum(coalesce(c.n, 0)) OVER w / n_cur AS fc,
             lead(v.value) OVER w - v.value AS step
      FROM nc JOIN v USING (feature) JOIN nr USING (feature) LEFT JOIN r ON r.feature = v.feature AND r.value = v.value
      LEFT JOIN c ON c.batch_id = nc.batch_id AND c.feature = v.feature AND c.value = v.value
      WINDOW w AS (PARTITION BY nc.batch_id, v.feature ORDER BY v.value)),
d AS (SELECT batch_id, feature, max(abs(fr - fc)) AS statistic, sum(abs(fr - fc) * coalesce(step, 0)) AS area FROM g GROUP BY ALL),
t AS (SELECT b.batch_id, f.feature, coalesce(n_ref, 0)::BIGINT AS n_ref, coalesce(n_cur, 0)::BIGINT AS n_cur, statistic,
             area / greatest(s, 0.001) AS normed, statistic * sqrt(n_ref * n_cur::DOUBLE / (n_ref + n_cur)) AS x
      FROM (SELECT DISTINCT batch_id FROM raw_observations) b CROSS JOIN (SELECT unnest({FEATURES}) AS feature) f
      LEFT JOIN nr USING (feature) LEFT JOIN nc USING (batch_id, feature) LEFT JOIN d USING (batch_id, feature)),
p AS (SELECT *, CASE WHEN x IS NULL THEN NULL WHEN x < 0.2 THEN 1.0 ELSE least(1.0, greatest(0.0, 2 * list_sum(
             list_transform(range(1, 101), lambda j: pow(-1, j - 1) * exp(-2 * j * j * x * x))))) END AS p_value FROM t),
e AS (SELECT *, coalesce(p_value < 0.05 AND normed >= 0.1, false) AS drifted FROM p)
SELECT batch_id, feature, n_ref, n_cur, statistic, p_value, normed, drifted, sum(drifted::INT) OVER (PARTITION BY batch_id) >= 2 AS batch_drifted FROM e"""


def oracle_statements() -> dict[str, str]:
    """Query name to reference SQL."""
    return {
        "max_period": LATEST_DATE_SQL,
        "row_count": ROW_COUNT_SQL,
        "class_counts": CLASS_COUNTS_SQL,
        "feature_ranges": FEATURE_RANGES_SQL,
        "accuracy": ACCURACY_SQL,
        "confusion_matrix": CONFUSION_MATRIX_SQL,
        "confusion_normalized": CONFUSION_NORMALIZED_SQL,
        "confusion_pivot": CONFUSION_PIVOT_SQL,
        "training_metrics": TRAINING_METRICS_SQL,
        "balanced_class_weights": BALANCED_CLASS_WEIGHTS_SQL,
        "join_labels": JOIN_LABELS_SQL,
        "flag_latest_period": FLAG_LATEST_SQL,
        "history_slice": HISTORY_SLICE_SQL,
        "latest_slice": LATEST_SLICE_SQL,
        "latest_hour_slice": LATEST_HOUR_SLICE_SQL,
        "split_raw_labels": SPLIT_RAW_LABELS_SQL,
        "preview": PREVIEW_SQL,
        "stamp_period": STAMP_PERIOD_SQL,
        "decode_labels": DECODE_LABELS_SQL,
        "union_batches": UNION_BATCHES_SQL,
        "scaled_features": SCALED_FEATURES_SQL,
        "minmax_features": MINMAX_FEATURES_SQL,
        "select_features_label": SELECT_FEATURES_LABEL_SQL,
        "filter_class": FILTER_CLASS_SQL,
        "random_split": RANDOM_SPLIT_SQL,
        "feature_table_upsert": FEATURE_TABLE_SQL,
        "incremental_ingest": FEATURE_TABLE_SQL,
        "job_ingest": JOB_INGEST_SQL,
        "feature_table_as_of": FEATURE_AS_OF_SQL,
        "unit_anomalies": UNIT_SCALES_SQL,
        "job_train_history": TRAIN_HISTORY_SQL,
        "feature_table_diff": FEATURE_DIFF_SQL,
        "label_mismatches": LABEL_MISMATCHES_SQL,
        "drift_by_batch": DRIFT_BY_BATCH_SQL,
        "drift_incidents": DRIFT_INCIDENTS_SQL,
        "point_in_time_features": POINT_IN_TIME_SQL,
        "job_repair_log": REPAIR_LOG_SQL,
        "feature_latest_version": FEATURE_LATEST_VERSION_SQL,
        "feature_table_create": FEATURE_TABLE_CREATE_SQL,
        "feature_lookup": FEATURE_LOOKUP_SQL,
        "training_set": TRAINING_SET_SQL,
        "raw_observation_load": RAW_LOAD_SQL,
        "label_load": LABEL_LOAD_SQL,
        "profile_reports_to_rows": PROFILE_ROWS_SQL,
        "monitoring_history": MONITORING_HISTORY_SQL,
        "list_models": LIST_MODELS_SQL,
        "latest_model_version": LATEST_MODEL_VERSION_SQL,
        "latest_version_in_stage": LATEST_VERSION_IN_STAGE_SQL,
        "validation_gate": VALIDATION_GATE_SQL,
        "promote_version": PROMOTE_VERSION_SQL,
        "register_version": REGISTER_VERSION_SQL,
        "run_lineage": RUN_LINEAGE_SQL,
        "best_run": BEST_RUN_SQL,
        "compare_runs": COMPARE_RUNS_SQL,
        "stratified_split": STRATIFIED_SPLIT_SQL,
        "train_val_test_split": TRAIN_VAL_TEST_SQL,
        "kfold_assign": KFOLD_SQL,
        "shuffle_rows": SHUFFLE_ROWS_SQL,
        "job_data_prep": JOB_DATA_PREP_SQL,
        "model_udf": MODEL_UDF_SQL,
        "drift_ks": DRIFT_KS_SQL,
        "drift_wasserstein": DRIFT_WASSERSTEIN_SQL,
        "drift_discrete": DRIFT_DISCRETE_SQL,
        "drift_summary": DRIFT_SUMMARY_SQL,
        "drift_histograms": DRIFT_HISTOGRAMS_SQL,
        "latest_day_drift": LATEST_DAY_DRIFT_SQL,
        "daily_drift_scan": DAILY_DRIFT_SCAN_SQL,
    }
