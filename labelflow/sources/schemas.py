"""Declared schemas of the tables the jobs read and write."""

from __future__ import annotations

from pyspark.sql import types as T

_D, _S, _L, _I = T.DoubleType(), T.StringType(), T.LongType(), T.IntegerType()
_TS, _DT, _B = T.TimestampType(), T.DateType(), T.BooleanType()


def _struct(*fields) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


MEASURE_FIELDS = [("sepal_length", _D), ("sepal_width", _D), ("petal_length", _D), ("petal_width", _D)]
FEATURE_FIELDS = [("sl_norm", _D), ("sw_norm", _D), ("pl_norm", _D), ("pw_norm", _D)]

RAW_OBSERVATIONS = _struct(
    ("Id", _S), *MEASURE_FIELDS, ("date", _DT), ("hour", _I), ("batch_id", _L), ("measured_at", _TS)
)
OBSERVATION_LABELS = _struct(
    ("Id", _S), ("hour", _I), ("target", _I), ("labelled_at", _TS), ("batch_id", _L)
)
SPECIMEN_CATALOG = _struct(("specimen_id", _L), *MEASURE_FIELDS, ("label", _D), ("species", _S))
RUN_EVENTS = _struct(
    ("run_id", _S), ("experiment", _S), ("seq", _L), ("kind", _S), ("key", _S),
    ("metric", _D), ("tag", _S), ("logged_at", _TS),
)
MODEL_VERSIONS = _struct(
    ("name", _S), ("version", _S), ("current_stage", _S), ("run_id", _S), ("source", _S),
    ("status", _S), ("creation_timestamp", _TS), ("last_updated_timestamp", _TS), ("description", _S),
)
PROFILE_REPORTS = _struct(
    ("report_id", _L), ("model_name", _S), ("model_version", _S), ("created_at", _TS), ("body", _S)
)
JOB_CONFIGS = _struct(("conf_id", _L), ("env", _S), ("job", _S), ("body", _S))

FEATURE_TABLE = _struct(("Id", _S), ("hour", _I), ("date", _DT), ("batch_id", _L), *FEATURE_FIELDS)
VERSION_LOG = _struct(
    ("version", _L), ("operation", _S), ("row_count", _L), ("committed_at", _TS), ("schema", _S),
    ("commit_id", _S),
)
COMMIT_LOG = _struct(
    ("version", _L), ("batch_id", _L), ("operation", _S), ("rows_in", _L), ("keys_after", _L),
    ("committed_at", _TS), ("commit_id", _S),
)

TABLES = {
    "raw_observations": RAW_OBSERVATIONS,
    "observation_labels": OBSERVATION_LABELS,
    "specimen_catalog": SPECIMEN_CATALOG,
    "run_events": RUN_EVENTS,
    "model_versions": MODEL_VERSIONS,
    "profile_reports": PROFILE_REPORTS,
    "job_configs": JOB_CONFIGS,
}
