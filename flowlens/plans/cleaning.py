"""Jobs over the raw flow table: cleaning, saving, reloading and data-quality
reports.  Each job takes the Spark session and the folder holding the tables.

The ``*_SQL`` constants state the same results in plain SQL over tables of
the same names; the tests run them in an embedded database and compare.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from flowlens.functions.columns import FLOW_ID, col, numeric_columns
from flowlens.operators import clean as C
from flowlens.operators import profile as P
from flowlens.plans.common import cleaned_flows, raw_flows
from flowlens.session import run_dir
from flowlens.sources.sinks import csv_scan, csv_sink, parquet_sink
from flowlens.sources.tables import parquet_scan

log = logging.getLogger(__name__)

# The cleaning recipe over flow_records: fill the byte rate, drop nine columns,
# make non-finite doubles NULL, drop rows without a rate, keep rows whose
# checked features are all present and non-negative.
PREPARED_FLOWS_SQL = """
WITH filled AS (
  SELECT * EXCLUDE (bwd_psh_flags, bwd_urg_flags, fwd_avg_bytes_bulk, fwd_avg_packets_bulk,
                    fwd_avg_bulk_rate, bwd_avg_bytes_bulk, bwd_avg_packets_bulk,
                    bwd_avg_bulk_rate, fwd_header_length_1)
    REPLACE (CASE WHEN flow_bytes_s IS NULL OR isnan(flow_bytes_s) THEN 0.0
                  ELSE flow_bytes_s END AS flow_bytes_s)
  FROM flow_records
), finite AS (
  SELECT * REPLACE (
    CASE WHEN isfinite(flow_bytes_s) THEN flow_bytes_s END AS flow_bytes_s,
    CASE WHEN isfinite(flow_packets_s) THEN flow_packets_s END AS flow_packets_s,
    CASE WHEN isfinite(packet_length_mean) THEN packet_length_mean END AS packet_length_mean,
    CASE WHEN isfinite(flow_iat_mean) THEN flow_iat_mean END AS flow_iat_mean,
    CASE WHEN isfinite(fwd_iat_max) THEN fwd_iat_max END AS fwd_iat_max,
    CASE WHEN isfinite(bwd_iat_std) THEN bwd_iat_std END AS bwd_iat_std,
    CASE WHEN isfinite(avg_fwd_segment_size) THEN avg_fwd_segment_size END AS avg_fwd_segment_size,
    CASE WHEN isfinite(avg_bwd_segment_size) THEN avg_bwd_segment_size END AS avg_bwd_segment_size,
    CASE WHEN isfinite(active_mean) THEN active_mean END AS active_mean,
    CASE WHEN isfinite(active_std) THEN active_std END AS active_std,
    CASE WHEN isfinite(active_max) THEN active_max END AS active_max,
    CASE WHEN isfinite(active_min) THEN active_min END AS active_min,
    CASE WHEN isfinite(idle_mean) THEN idle_mean END AS idle_mean,
    CASE WHEN isfinite(idle_std) THEN idle_std END AS idle_std,
    CASE WHEN isfinite(idle_max) THEN idle_max END AS idle_max,
    CASE WHEN isfinite(idle_min) THEN idle_min END AS idle_min)
  FROM filled
)
SELECT * FROM finite WHERE flow_bytes_s IS NOT NULL
"""

CLEANED_FLOWS_SQL = f"""
WITH prepared AS ({PREPARED_FLOWS_SQL})
SELECT * FROM prepared
WHERE coalesce(src_port >= 0 AND destination_port >= 0 AND protocol >= 0
  AND flow_duration >= 0 AND total_fwd_packets >= 0 AND total_backward_packets >= 0
  AND total_length_fwd_packets >= 0 AND total_length_bwd_packets >= 0
  AND flow_bytes_s >= 0 AND flow_packets_s >= 0 AND packet_length_mean >= 0
  AND fwd_psh_flags >= 0 AND fwd_urg_flags >= 0 AND fin_flag_count >= 0
  AND syn_flag_count >= 0 AND rst_flag_count >= 0 AND psh_flag_count >= 0
  AND ack_flag_count >= 0 AND urg_flag_count >= 0 AND cwe_flag_count >= 0
  AND ece_flag_count >= 0 AND fwd_header_length >= 0 AND bwd_header_length >= 0
  AND act_data_pkt_fwd >= 0 AND min_seg_size_forward >= 0
  AND avg_fwd_segment_size >= 0 AND avg_bwd_segment_size >= 0
  AND subflow_fwd_bytes >= 0 AND subflow_bwd_bytes >= 0
  AND init_win_bytes_forward >= 0 AND init_win_bytes_backward >= 0
  AND active_mean >= 0 AND active_std >= 0 AND active_max >= 0 AND active_min >= 0
  AND idle_mean >= 0 AND idle_std >= 0 AND idle_max >= 0 AND idle_min >= 0, false)
"""

CLEAN_FLOWS_SQL = CLEANED_FLOWS_SQL

# The five cleaned rows with the smallest flow_id.
CLEANED_HEAD_SQL = f"""
WITH cleaned AS ({CLEANED_FLOWS_SQL})
SELECT * FROM cleaned ORDER BY flow_id LIMIT 5
"""

# Labelled cleaned rows with the binary attack target.
BINARY_LABELS_SQL = f"""
WITH cleaned AS ({CLEANED_FLOWS_SQL})
SELECT flow_id, label, CAST(label <> 'BENIGN' AS INTEGER) AS y
FROM cleaned WHERE label IS NOT NULL
"""

# The raw flow table's columns and their SQL types, in table order.
RAW_COLUMNS = (
    ("flow_id", "bigint"), ("meta_source", "string"), ("src_ip", "string"),
    ("src_port", "bigint"), ("dst_ip", "string"), ("destination_port", "bigint"),
    ("protocol", "bigint"), ("flow_start", "timestamp"), ("flow_duration", "bigint"),
    ("total_fwd_packets", "bigint"), ("total_backward_packets", "bigint"),
    ("total_length_fwd_packets", "bigint"), ("total_length_bwd_packets", "bigint"),
    ("flow_bytes_s", "double"), ("flow_packets_s", "double"), ("packet_length_mean", "double"),
    ("flow_iat_mean", "double"), ("fwd_iat_max", "double"), ("bwd_iat_std", "double"),
    ("fwd_psh_flags", "bigint"), ("bwd_psh_flags", "bigint"), ("fwd_urg_flags", "bigint"),
    ("bwd_urg_flags", "bigint"), ("fin_flag_count", "bigint"), ("syn_flag_count", "bigint"),
    ("rst_flag_count", "bigint"), ("psh_flag_count", "bigint"), ("ack_flag_count", "bigint"),
    ("urg_flag_count", "bigint"), ("cwe_flag_count", "bigint"), ("ece_flag_count", "bigint"),
    ("fwd_header_length", "bigint"), ("bwd_header_length", "bigint"),
    ("fwd_header_length_1", "bigint"), ("act_data_pkt_fwd", "bigint"),
    ("min_seg_size_forward", "bigint"), ("avg_fwd_segment_size", "double"),
    ("avg_bwd_segment_size", "double"), ("fwd_avg_bytes_bulk", "bigint"),
    ("fwd_avg_packets_bulk", "bigint"), ("fwd_avg_bulk_rate", "bigint"),
    ("bwd_avg_bytes_bulk", "bigint"), ("bwd_avg_packets_bulk", "bigint"),
    ("bwd_avg_bulk_rate", "bigint"), ("subflow_fwd_bytes", "bigint"),
    ("subflow_bwd_bytes", "bigint"), ("init_win_bytes_forward", "bigint"),
    ("init_win_bytes_backward", "bigint"), ("active_mean", "double"), ("active_std", "double"),
    ("active_max", "double"), ("active_min", "double"), ("idle_mean", "double"),
    ("idle_std", "double"), ("idle_max", "double"), ("idle_min", "double"),
    ("label", "string"), ("ingested_at", "timestamp"),
)


def _missing(name: str, typ: str) -> str:
    return f"{name} IS NULL" + (f" OR isnan({name})" if typ == "double" else "")


# Missing (NULL or NaN) cells per raw column, columns with some only.
MISSING_COUNTS_SQL = "SELECT * FROM (" + " UNION ALL ".join(
    f"SELECT '{c}' AS \"column\", count(*) FILTER (WHERE {_missing(c, t)}) AS missing FROM flow_records"
    for c, t in RAW_COLUMNS
) + ") WHERE missing > 0"

# Position, name, type and non-missing cells of every raw column.
SCHEMA_PROFILE_SQL = " UNION ALL ".join(
    f"SELECT CAST({i + 1} AS INTEGER) AS position, '{c}' AS name, '{t}' AS type, "
    f"count(*) FILTER (WHERE NOT ({_missing(c, t)})) AS non_missing FROM flow_records"
    for i, (c, t) in enumerate(RAW_COLUMNS)
)

# +Infinity, -Infinity, NaN and NULL cells per double column with a non-finite cell.
INF_CELL_COUNTS_SQL = "SELECT * FROM (" + " UNION ALL ".join(
    f"SELECT '{c}' AS \"column\", count(*) FILTER (WHERE {c} = 'inf'::DOUBLE) AS pos_inf, "
    f"count(*) FILTER (WHERE {c} = '-inf'::DOUBLE) AS neg_inf, "
    f"count(*) FILTER (WHERE isnan({c})) AS nan, count(*) FILTER (WHERE {c} IS NULL) AS nulls "
    f"FROM flow_records"
    for c, t in RAW_COLUMNS
    if t == "double"
) + ") WHERE pos_inf + neg_inf + nan > 0"


def _constant(name: str, typ: str) -> str:
    present = f"NOT isnan({name})" if typ == "double" else "TRUE"
    return (
        f"SELECT '{name}' AS \"column\", CAST(min({name}) FILTER (WHERE {present}) AS VARCHAR) AS value, "
        f"min({name}) FILTER (WHERE {present}) = max({name}) FILTER (WHERE {present}) AS same "
        f"FROM flow_records"
    )


# Raw columns whose non-missing values are all equal, with the value as text.
CONSTANT_COLUMNS_SQL = (
    'SELECT "column", value FROM ('
    + " UNION ALL ".join(_constant(c, t) for c, t in RAW_COLUMNS if t != "timestamp")
    + ") WHERE same"
)

# Rows with any missing cell, NaN cells shown as NULL.
ROWS_WITH_MISSING_SQL = (
    "SELECT "
    + ", ".join(
        f"CASE WHEN isnan({c}) THEN NULL ELSE {c} END AS {c}" if t == "double" else c
        for c, t in RAW_COLUMNS
    )
    + " FROM flow_records WHERE "
    + " OR ".join(f"({_missing(c, t)})" for c, t in RAW_COLUMNS)
)

# The 42 features of the cleaned table, in table order.
CLEANED_FEATURES = [
    c for c, t in RAW_COLUMNS
    if t in ("bigint", "double") and c != "flow_id"
    and c not in ("bwd_psh_flags", "bwd_urg_flags", "fwd_avg_bytes_bulk", "fwd_avg_packets_bulk",
                  "fwd_avg_bulk_rate", "bwd_avg_bytes_bulk", "bwd_avg_packets_bulk",
                  "bwd_avg_bulk_rate", "fwd_header_length_1")
]

_CHECKED = [
    c for c, t in RAW_COLUMNS
    if t in ("bigint", "double") and c != "flow_id"
    and c not in ("flow_iat_mean", "fwd_iat_max", "bwd_iat_std")
    and c not in ("bwd_psh_flags", "bwd_urg_flags", "fwd_avg_bytes_bulk", "fwd_avg_packets_bulk",
                  "fwd_avg_bulk_rate", "bwd_avg_bytes_bulk", "bwd_avg_packets_bulk",
                  "bwd_avg_bulk_rate", "fwd_header_length_1")
]

# Per checked feature, rows below 0 and rows missing after steps 1-4 of cleaning.
NEGATIVE_VALUE_COUNTS_SQL = f"""
WITH prepared AS ({PREPARED_FLOWS_SQL})
SELECT * FROM (""" + " UNION ALL ".join(
    f"SELECT '{c}' AS \"column\", count(*) FILTER (WHERE {c} < 0) AS negative, "
    f"count(*) FILTER (WHERE {c} IS NULL) AS missing FROM prepared"
    for c in _CHECKED
) + ") WHERE negative + missing > 0"

# The cleaned table's numeric features in order, with their name family.
NUMERIC_COLUMNS_SQL = " UNION ALL ".join(
    f"SELECT CAST({i + 1} AS INTEGER) AS position, '{c}' AS \"column\", "
    + ("'iat'" if "iat" in c else "'packet'" if "packet" in c else "CAST(NULL AS VARCHAR)")
    + " AS family"
    for i, c in enumerate(CLEANED_FEATURES)
)

# Distinct raw labels with row counts.
DISTINCT_LABELS_SQL = """
SELECT label, count(*) AS rows FROM flow_records GROUP BY label
"""


def clean_flows(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Clean ``flow_records``, save it as Parquet and as CSV, return the saved table.

    The row count is observed while the Parquet copy is written, so reporting
    the shape costs no extra pass.  The returned DataFrame reads the saved
    Parquet folder: later work starts from the written table, not from the
    lineage of the cleaning.
    """
    target = out_dir or run_dir(spark, "clean_flows")
    cleaned = cleaned_flows(spark, root)
    shape = Observation("cleaned_shape")
    parquet_sink(cleaned.observe(shape, F.count(F.lit(1)).alias("rows")), f"{target}/parquet")
    saved = parquet_scan(spark, f"{target}/parquet")
    csv_sink(saved, f"{target}/csv")
    log.info("cleaned flows: %s rows, %s columns", shape.get["rows"], len(saved.columns))
    return saved


def cleaned_head(spark: SparkSession, root: str, n: int = 5, out_dir: str | None = None) -> DataFrame:
    """Save the cleaned table, read it back and show the rows with the smallest flow_id."""
    saved = clean_flows(spark, root, out_dir)
    return saved.orderBy(col(FLOW_ID)).limit(n)


def reload_cleaned_csv(spark: SparkSession, saved_dir: str) -> DataFrame:
    """The CSV copy written by :func:`clean_flows`, typed like the Parquet copy."""
    schema = parquet_scan(spark, f"{saved_dir}/parquet").schema
    return csv_scan(spark, f"{saved_dir}/csv", schema)


def rows_with_missing(spark: SparkSession, root: str) -> DataFrame:
    return C.rows_with_missing(raw_flows(spark, root))


def inf_cell_counts(spark: SparkSession, root: str) -> DataFrame:
    return P.inf_cell_counts(raw_flows(spark, root))


def negative_value_counts(spark: SparkSession, root: str) -> DataFrame:
    """Per checked feature, rows that the non-negative rule of cleaning removes."""
    prepared = C.prepare_for_checks(raw_flows(spark, root))
    return P.negative_value_counts(prepared, C.checked_features(prepared))


def binary_labels(spark: SparkSession, root: str) -> DataFrame:
    return C.binary_label(cleaned_flows(spark, root)).select(FLOW_ID, "label", "y")


def schema_profile(spark: SparkSession, root: str) -> DataFrame:
    return P.schema_info(raw_flows(spark, root))


def missing_counts(spark: SparkSession, root: str) -> DataFrame:
    return P.missing_counts(raw_flows(spark, root))


def constant_columns(spark: SparkSession, root: str) -> DataFrame:
    return P.constant_columns(raw_flows(spark, root))


def distinct_labels(spark: SparkSession, root: str) -> DataFrame:
    return P.distinct_labels(raw_flows(spark, root))


def numeric_columns_report(spark: SparkSession, root: str) -> DataFrame:
    """The cleaned table's numeric features in schema order, with their name family."""
    names = numeric_columns(cleaned_flows(spark, root))
    rows = []
    for i, name in enumerate(names):
        low = name.lower()
        family = "iat" if "iat" in low else ("packet" if "packet" in low else None)
        rows.append((i + 1, name, family))
    return spark.createDataFrame(rows, "position int, column string, family string")
