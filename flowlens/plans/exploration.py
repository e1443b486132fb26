"""Reports for a first look at new traffic: how features differ between attacks and
captures, which features repeat each other, label spellings, late flows, and the
whole exploration from one saved table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flowlens.functions.columns import BENIGN, LABEL
from flowlens.operators import correlation as R
from flowlens.operators import profile as P
from flowlens.operators import separation as D
from flowlens.plans import profiling
from flowlens.plans.cleaning import CLEANED_FEATURES, CLEANED_FLOWS_SQL, clean_flows
from flowlens.plans.common import cleaned_flows, raw_flows
from flowlens.session import run_dir
from flowlens.sources.sinks import parquet_sink
from flowlens.sources.tables import parquet_scan

_LONG_SQL = f"""
SELECT label, meta_source, "column", v FROM (
  SELECT label, meta_source, {", ".join(f"CAST({c} AS DOUBLE) AS {c}" for c in CLEANED_FEATURES)}
  FROM ({CLEANED_FLOWS_SQL})) UNPIVOT INCLUDE NULLS (v FOR "column" IN ({", ".join(CLEANED_FEATURES)}))
"""

# Share of (attack, benign) value pairs in which the attack's value is larger, ties one half.
ATTACK_FEATURE_SEPARATION_SQL = f"""
WITH long AS ({_LONG_SQL}),
per AS (SELECT "column", v, count(*) FILTER (WHERE label = '{BENIGN}') AS b
        FROM long WHERE v IS NOT NULL AND label IS NOT NULL GROUP BY ALL),
below AS (SELECT "column", v, sum(b) OVER (PARTITION BY "column" ORDER BY v) - b / 2.0 AS below,
                 sum(b) OVER (PARTITION BY "column") AS n FROM per)
SELECT label, long."column", count(long.v) AS attack_values, avg(below) / nullif(any_value(n), 0) AS auc
FROM long LEFT JOIN below ON long."column" = below."column" AND long.v = below.v
WHERE label <> '{BENIGN}' GROUP BY ALL
"""

# Each feature's summary per capture and its largest cumulative gap to the other captures.
CAPTURE_FEATURE_BEHAVIOUR_SQL = f"""
WITH long AS ({_LONG_SQL}),
captures AS (SELECT DISTINCT meta_source AS capture FROM long),
per AS (SELECT capture, "column", v, count(*) FILTER (WHERE meta_source = capture) AS own,
               count(*) FILTER (WHERE meta_source <> capture) AS other
        FROM long, captures WHERE v IS NOT NULL GROUP BY ALL),
shares AS (SELECT capture, "column",
                  sum(own) OVER upto / nullif(sum(own) OVER whole, 0) AS own,
                  sum(other) OVER upto / nullif(sum(other) OVER whole, 0) AS other
           FROM per WINDOW upto AS (PARTITION BY capture, "column" ORDER BY v), whole AS (PARTITION BY capture, "column")),
drifts AS (SELECT capture, "column", max(abs(own - other)) AS drift FROM shares GROUP BY ALL)
SELECT meta_source, long."column", count(v) AS count, avg(v) AS mean, stddev_samp(v) AS std, min(v) AS min,
       quantile_cont(v, 0.25) AS q25, quantile_cont(v, 0.5) AS q50, quantile_cont(v, 0.75) AS q75,
       max(v) AS max, any_value(drift) AS drift
FROM long LEFT JOIN drifts ON capture = meta_source AND drifts."column" = long."column" GROUP BY ALL
"""

_PLACES = "{" + ", ".join(f"'{c}': {k}" for k, c in enumerate(CLEANED_FEATURES)) + "}"

# Strongly correlated pairs with the first feature that chains of such pairs reach.
CORRELATED_FEATURES_SQL = f"""
WITH RECURSIVE place AS (SELECT unnest(map_entries(MAP {_PLACES})) AS p),
strong AS (SELECT a.p.value AS a, b.p.value AS b, col_a, col_b, r FROM ({profiling.CORRELATION_MATRIX_SQL})
           JOIN place a ON a.p.key = col_a JOIN place b ON b.p.key = col_b WHERE abs(r) >= 0.9 AND col_a <> col_b),
reach(a, b) AS (SELECT a, b FROM strong UNION SELECT reach.a, strong.b FROM reach JOIN strong ON reach.b = strong.a),
clusters AS (SELECT a, least(a, min(b)) AS first FROM reach GROUP BY a)
SELECT col_a, col_b, r, p.key AS cluster
FROM strong JOIN clusters USING (a) JOIN place ON p.value = first WHERE strong.a < strong.b
"""

# Every label with the most frequent intact spelling of its class.
CANONICAL_LABELS_SQL = r"""
WITH counts AS (SELECT label, count(*) AS rows, lower(regexp_replace(label, '[^\p{L}\p{N}]', '', 'g')) AS letters
                FROM flow_records WHERE label IS NOT NULL GROUP BY label)
SELECT label, first_value(label) OVER (PARTITION BY letters, CASE WHEN letters = '' THEN label END
                                       ORDER BY contains(label, chr(65533)), rows DESC, label) AS canonical, rows
FROM counts
"""

# Flows per capture that landed more than an hour after they started.
LATE_ARRIVALS_SQL = """
SELECT meta_source, count(*) AS flows, count(*) FILTER (WHERE lag > 3600000000) AS late_flows,
       count(*) FILTER (WHERE lag > 3600000000) / count(*) AS late_share, max(lag) / 1000000 AS max_lag_seconds
FROM (SELECT meta_source, epoch_us(ingested_at) - epoch_us(flow_start) AS lag FROM flow_records) GROUP BY meta_source
"""


def attack_feature_separation(spark: SparkSession, root: str) -> DataFrame:
    """How well each single feature tells each attack label from benign traffic."""
    return D.attack_separation(cleaned_flows(spark, root))


def capture_feature_behaviour(spark: SparkSession, root: str) -> DataFrame:
    """Each feature's summary per capture and how far it drifts from the other captures."""
    return D.group_behaviour(cleaned_flows(spark, root), "meta_source")


def correlated_features(spark: SparkSession, root: str, threshold: float = 0.9) -> DataFrame:
    """Strongly correlated feature pairs, and the cluster that each pair belongs to."""
    return R.correlated_pairs(cleaned_flows(spark, root), threshold)


def canonical_labels(spark: SparkSession, root: str) -> DataFrame:
    """The class name of every label spelling in the raw flows."""
    return P.canonical_labels(raw_flows(spark, root))


def late_arrivals(spark: SparkSession, root: str, threshold_seconds: int = 3600, out_dir: str | None = None) -> DataFrame:
    """How many flows of each capture landed late; the late flows are saved as a table of their own."""
    flows = raw_flows(spark, root)
    target = out_dir or run_dir(spark, "late_arrivals")
    parquet_sink(flows.where(P.arrival_lag() > threshold_seconds), f"{target}/late_flows")
    return P.late_arrivals(flows, threshold_seconds=threshold_seconds)


# The keys of each report; all its other columns are figures.
REPORT_KEYS = {
    "describe_features": ("column",),
    "label_frequency": (LABEL,),
    "box_stats": (LABEL, "column"),
    "correlation_matrix": ("col_a", "col_b"),
    "outlier_scan": ("column",),
}


def _figures(table: DataFrame, report: str) -> DataFrame:
    """One row for each figure of a report; a NULL figure stays a row."""
    keys = [F.col(k).alias(item) for k, item in zip(REPORT_KEYS[report], ("item", "item2"))]
    names = [c for c in table.columns if c not in REPORT_KEYS[report]]
    rows = table.select(*keys, *[F.col(c).cast("double").alias(c) for c in names])
    rows = rows.unpivot(["item", "item2"][: len(keys)], names, "metric", "value")
    item2 = F.col("item2") if len(keys) > 1 else F.lit(None).cast("string")
    return rows.select(F.lit(report).alias("report"), "item", item2.alias("item2"), "metric", "value")


def exploration_report(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Clean and save the flows once, then draw and save five reports from the saved table.

    Each report is a Parquet table of its own below ``out_dir``; the result lists all their
    figures as ``report, item, item2, metric, value``.
    """
    target = out_dir or run_dir(spark, "exploration_report")
    saved = clean_flows(spark, root, f"{target}/cleaned")
    reports = {
        "describe_features": P.describe(saved),
        "label_frequency": P.label_frequency(P.label_counts(saved)),
        "box_stats": P.box_stats(saved),
        "correlation_matrix": R.correlation_matrix(saved),
        "outlier_scan": P.outlier_scan(saved),
    }
    figures = None
    for name, table in reports.items():
        parquet_sink(table, f"{target}/{name}")
        part = _figures(parquet_scan(spark, f"{target}/{name}"), name)
        figures = part if figures is None else figures.union(part)
    return figures


_REPORT_SQL = {
    "describe_features": profiling.DESCRIBE_FEATURES_SQL,
    "label_frequency": profiling.LABEL_FREQUENCY_SQL,
    "box_stats": profiling.BOX_STATS_SQL,
    "correlation_matrix": profiling.CORRELATION_MATRIX_SQL,
    "outlier_scan": profiling.OUTLIER_SCAN_SQL,
}

# The figures of the five single reports in one long table.
EXPLORATION_REPORT_SQL = " UNION ALL ".join(
    f"""SELECT '{name}' AS report, "{keys[0]}" AS item, {f'"{keys[1]}"' if len(keys) > 1 else "CAST(NULL AS VARCHAR)"} AS item2, metric, value
    FROM (SELECT {", ".join(f'"{k}"' for k in keys)}, CAST(COLUMNS(lambda c: c NOT IN {(*keys, "")}) AS DOUBLE) FROM ({_REPORT_SQL[name]}))
    UNPIVOT INCLUDE NULLS (value FOR metric IN (COLUMNS(lambda c: c NOT IN {(*keys, "")})))"""
    for name, keys in REPORT_KEYS.items()
)
