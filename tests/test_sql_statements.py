"""Each batch job against the SQL statement of the same result, run in DuckDB.

The tables are the small copy with NULLs, repeated rows and repeated keys.
Rows are compared as multisets; doubles to a relative 1e-6.
"""

import math
import os

import duckdb
import numpy as np
import pandas as pd
import pytest

from flowlens.plans import cleaning, detectors, exploration, ingest, modelling, models, profiling, triage

TABLES = ["flow_records", "capture_lines", "detector_scores", "capture_files", "forest_nodes"]

JOBS = [
    (cleaning.clean_flows, cleaning.CLEAN_FLOWS_SQL),
    (cleaning.cleaned_head, cleaning.CLEANED_HEAD_SQL),
    (cleaning.binary_labels, cleaning.BINARY_LABELS_SQL),
    (cleaning.distinct_labels, cleaning.DISTINCT_LABELS_SQL),
    (cleaning.missing_counts, cleaning.MISSING_COUNTS_SQL),
    (cleaning.schema_profile, cleaning.SCHEMA_PROFILE_SQL),
    (cleaning.inf_cell_counts, cleaning.INF_CELL_COUNTS_SQL),
    (cleaning.constant_columns, cleaning.CONSTANT_COLUMNS_SQL),
    (cleaning.rows_with_missing, cleaning.ROWS_WITH_MISSING_SQL),
    (cleaning.negative_value_counts, cleaning.NEGATIVE_VALUE_COUNTS_SQL),
    (cleaning.numeric_columns_report, cleaning.NUMERIC_COLUMNS_SQL),
    (profiling.describe_features, profiling.DESCRIBE_FEATURES_SQL),
    (profiling.outlier_scan, profiling.OUTLIER_SCAN_SQL),
    (profiling.pair_grid, profiling.PAIR_GRID_SQL),
    (profiling.correlation_matrix, profiling.CORRELATION_MATRIX_SQL),
    (profiling.label_counts, profiling.LABEL_COUNTS_SQL),
    (profiling.label_frequency, profiling.LABEL_FREQUENCY_SQL),
    (profiling.label_codes, profiling.LABEL_CODES_SQL),
    (profiling.zscore_outliers, profiling.ZSCORE_OUTLIERS_SQL),
    (profiling.box_stats, profiling.BOX_STATS_SQL),
    (profiling.box_fliers, profiling.BOX_FLIERS_SQL),
    (profiling.capture_label_matrix, profiling.CAPTURE_LABEL_MATRIX_SQL),
    (profiling.capture_day_summary, profiling.CAPTURE_DAY_SUMMARY_SQL),
    (ingest.source_tag, ingest.SOURCE_TAG_SQL),
    (ingest.header_normalize, ingest.HEADER_NORMALIZE_SQL),
    (ingest.capture_ingest, ingest.CAPTURE_INGEST_SQL),
    (ingest.raw_to_cleaned, ingest.RAW_TO_CLEANED_SQL),
    (modelling.class_weights, modelling.CLASS_WEIGHTS_SQL),
    (modelling.stage_shapes, modelling.STAGE_SHAPES_SQL),
    (modelling.distinct_model_rows, modelling.DISTINCT_MODEL_ROWS_SQL),
    (models.iforest_score, models.IFOREST_SCORE_SQL),
    (detectors.confusion_matrix, detectors.CONFUSION_MATRIX_SQL),
    (detectors.detector_prf, detectors.DETECTOR_PRF_SQL),
    (detectors.classification_report, detectors.CLASSIFICATION_REPORT_SQL),
    (detectors.pr_curve, detectors.PR_CURVE_SQL),
    (detectors.average_precision, detectors.AVERAGE_PRECISION_SQL),
    (detectors.detector_comparison, detectors.DETECTOR_COMPARISON_SQL),
    (detectors.detector_metrics_by_attack, detectors.DETECTOR_METRICS_BY_ATTACK_SQL),
    (profiling.day_label_frequency, profiling.DAY_LABEL_FREQUENCY_SQL),
    (profiling.day_describe_features, profiling.DAY_DESCRIBE_FEATURES_SQL),
    (exploration.attack_feature_separation, exploration.ATTACK_FEATURE_SEPARATION_SQL),
    (exploration.capture_feature_behaviour, exploration.CAPTURE_FEATURE_BEHAVIOUR_SQL),
    (exploration.correlated_features, exploration.CORRELATED_FEATURES_SQL),
    (exploration.canonical_labels, exploration.CANONICAL_LABELS_SQL),
    (exploration.late_arrivals, exploration.LATE_ARRIVALS_SQL),
    (exploration.exploration_report, exploration.EXPLORATION_REPORT_SQL),
    (triage.alert_incidents, triage.ALERT_INCIDENTS_SQL),
    (triage.technique_coverage, triage.TECHNIQUE_COVERAGE_SQL),
    (triage.host_context_features, triage.HOST_CONTEXT_FEATURES_SQL),
    (ingest.capture_file_audit, ingest.CAPTURE_FILE_AUDIT_SQL),
]


@pytest.fixture(scope="module")
def odd(data_dir):
    return os.path.join(data_dir, "odd")


@pytest.fixture(scope="module")
def duck(odd):
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{odd}/{t}.parquet')")
    return con


def _norm(v):
    if v is None or v is pd.NA or v is pd.NaT:
        return None
    if isinstance(v, pd.Timestamp):
        return v.to_pydatetime().replace(tzinfo=None)
    if isinstance(v, np.ndarray | list):
        return tuple(_norm(x) for x in v)
    if hasattr(v, "item"):
        v = v.item()
    if isinstance(v, float):
        return None if math.isnan(v) else v + 0.0
    return v


def _same(x, y) -> bool:
    if x is None or y is None:
        return x is None and y is None
    if isinstance(x, float) or isinstance(y, float):
        try:
            return math.isclose(float(x), float(y), rel_tol=1e-6, abs_tol=1e-9)
        except (TypeError, ValueError):
            return False
    return x == y


def _rows(frame: pd.DataFrame) -> list[tuple]:
    def key(r):
        return tuple(
            (0, round(v, 5)) if isinstance(v, float) else (1 if v is None else 2, repr(v)) for v in r
        )

    rows = [tuple(_norm(v) for v in r) for r in frame.itertuples(index=False)]
    return sorted(rows, key=lambda r: repr(key(r)))


@pytest.mark.parametrize("job,sql", JOBS, ids=[j.__name__ for j, _ in JOBS])
def test_job_matches_sql(spark, duck, odd, job, sql):
    got = job(spark, odd).toPandas()
    want = duck.execute(sql).df()
    assert list(got.columns) == list(want.columns)
    assert len(got) == len(want)
    bad = [
        (a, b)
        for a, b in zip(_rows(got), _rows(want))
        if not all(_same(p, q) for p, q in zip(a, b))
    ]
    assert not bad, f"{len(bad)} rows differ, first {bad[0]}"
