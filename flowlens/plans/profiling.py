"""Profiling jobs over the cleaned flows: class balance, summaries,
distributions, correlations, outliers and per-capture breakdowns."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from flowlens.functions.columns import BENIGN, LABEL, PLOT_FEATURES, col, numeric_columns
from flowlens.operators import correlation as R
from flowlens.operators import profile as P
from flowlens.plans.cleaning import CLEANED_FEATURES, CLEANED_FLOWS_SQL
from flowlens.plans.common import capture_days, cleaned_flows

# Per non-NULL label of the cleaned flows, rows with a destination port.
LABEL_COUNTS_SQL = f"""
WITH cleaned AS ({CLEANED_FLOWS_SQL})
SELECT label, count(destination_port) AS count
FROM cleaned WHERE label IS NOT NULL GROUP BY label
"""

# Share of each label's count, ranked by count then label.
LABEL_FREQUENCY_SQL = f"""
WITH cleaned AS ({CLEANED_FLOWS_SQL}),
counts AS (
  SELECT label, count(destination_port) AS count
  FROM cleaned WHERE label IS NOT NULL GROUP BY label)
SELECT label, count, count * 1.0 / sum(count) OVER () AS relative_frequency,
       CAST(row_number() OVER (ORDER BY count DESC, label ASC) AS INTEGER) AS rank
FROM counts
"""

# Integer code per distinct label in sorted order; -1 for missing labels.
LABEL_CODES_SQL = f"""
WITH cleaned AS ({CLEANED_FLOWS_SQL}),
labels AS (SELECT DISTINCT label FROM cleaned)
SELECT label, CAST(row_number() OVER (ORDER BY label) - 1 AS INTEGER) AS code
FROM labels WHERE label IS NOT NULL
UNION ALL
SELECT NULL AS label, -1 AS code FROM labels WHERE label IS NULL
"""

# Forward-packet z-score outliers of the cleaned flows.
ZSCORE_OUTLIERS_SQL = f"""
WITH cleaned AS ({CLEANED_FLOWS_SQL}),
stats AS (SELECT avg(total_fwd_packets) AS m, stddev_samp(total_fwd_packets) AS s FROM cleaned)
SELECT flow_id, CAST(total_fwd_packets AS DOUBLE) AS value, (total_fwd_packets - m) / s AS z
FROM cleaned, stats
WHERE s > 0 AND total_fwd_packets IS NOT NULL AND abs((total_fwd_packets - m) / s) > 3
"""

# Box-plot numbers of both packet counts per label.
BOX_STATS_SQL = f"""
WITH cleaned AS ({CLEANED_FLOWS_SQL}),
long AS (
  SELECT label, 'total_fwd_packets' AS "column", CAST(total_fwd_packets AS DOUBLE) AS v
  FROM cleaned WHERE label IS NOT NULL AND total_fwd_packets IS NOT NULL
  UNION ALL
  SELECT label, 'total_backward_packets', CAST(total_backward_packets AS DOUBLE)
  FROM cleaned WHERE label IS NOT NULL AND total_backward_packets IS NOT NULL),
q AS (
  SELECT label, "column", count(*) AS n, quantile_cont(v, 0.25) AS q1,
         quantile_cont(v, 0.5) AS median, quantile_cont(v, 0.75) AS q3
  FROM long GROUP BY label, "column")
SELECT q.label, q."column", q.n, q.q1, q.median, q.q3, q.q3 - q.q1 AS iqr,
       min(v) FILTER (WHERE v >= q.q1 - 1.5 * (q.q3 - q.q1)) AS lower_whisker,
       max(v) FILTER (WHERE v <= q.q3 + 1.5 * (q.q3 - q.q1)) AS upper_whisker
FROM q JOIN long USING (label, "column")
GROUP BY q.label, q."column", q.n, q.q1, q.median, q.q3
"""

# Values beyond the whiskers' fences per label and packet-count column.
BOX_FLIERS_SQL = f"""
WITH cleaned AS ({CLEANED_FLOWS_SQL}),
long AS (
  SELECT label, 'total_fwd_packets' AS "column", CAST(total_fwd_packets AS DOUBLE) AS v
  FROM cleaned WHERE label IS NOT NULL AND total_fwd_packets IS NOT NULL
  UNION ALL
  SELECT label, 'total_backward_packets', CAST(total_backward_packets AS DOUBLE)
  FROM cleaned WHERE label IS NOT NULL AND total_backward_packets IS NOT NULL),
q AS (
  SELECT label, "column", quantile_cont(v, 0.25) AS q1, quantile_cont(v, 0.75) AS q3
  FROM long GROUP BY label, "column")
SELECT label, "column", v AS value, count(*) AS count
FROM long JOIN q USING (label, "column")
WHERE v < q1 - 1.5 * (q3 - q1) OR v > q3 + 1.5 * (q3 - q1)
GROUP BY label, "column", v
"""

# Flow counts per capture and label with the capture's weekday and share.
CAPTURE_LABEL_MATRIX_SQL = f"""
WITH cleaned AS ({CLEANED_FLOWS_SQL}),
days AS (SELECT meta_source, min(day_name) AS day_name FROM capture_files GROUP BY meta_source),
counts AS (SELECT meta_source, label, count(*) AS rows FROM cleaned GROUP BY meta_source, label)
SELECT c.meta_source, c.label, d.day_name, c.rows,
       c.rows * 1.0 / sum(c.rows) OVER (PARTITION BY c.meta_source) AS share
FROM counts c LEFT JOIN days d USING (meta_source)
"""

# Per weekday: labelled flows, attack share and distinct attack labels.
CAPTURE_DAY_SUMMARY_SQL = f"""
WITH cleaned AS ({CLEANED_FLOWS_SQL}),
days AS (SELECT meta_source, min(day_name) AS day_name FROM capture_files GROUP BY meta_source)
SELECT d.day_name, count(*) AS flows, avg(CASE WHEN label <> 'BENIGN' THEN 1.0 ELSE 0.0 END)
       AS attack_rate,
       count(DISTINCT CASE WHEN label <> 'BENIGN' THEN label END) AS attack_labels
FROM cleaned c JOIN days d USING (meta_source)
WHERE c.label IS NOT NULL
GROUP BY d.day_name
"""

# Per weekday, each label's flows with a destination port, its share of the
# day and its rank by count.
DAY_LABEL_FREQUENCY_SQL = f"""
WITH cleaned AS ({CLEANED_FLOWS_SQL}),
days AS (SELECT meta_source, min(day_name) AS day_name FROM capture_files GROUP BY meta_source),
counts AS (
  SELECT d.day_name, c.label, count(c.destination_port) AS count
  FROM cleaned c JOIN days d USING (meta_source)
  WHERE c.label IS NOT NULL GROUP BY d.day_name, c.label)
SELECT day_name, label, count,
       count * 1.0 / nullif(sum(count) OVER (PARTITION BY day_name), 0) AS relative_frequency,
       CAST(row_number() OVER (PARTITION BY day_name ORDER BY count DESC, label ASC) AS INTEGER)
         AS rank
FROM counts
"""

_LONG_FEATURES_SQL = f"""
WITH cleaned AS ({CLEANED_FLOWS_SQL})
""" + " UNION ALL ".join(
    f"SELECT '{c}' AS \"column\", CAST({c} AS DOUBLE) AS v FROM cleaned WHERE {c} IS NOT NULL"
    for c in CLEANED_FEATURES
)

# count, mean, sample std, min, interpolated quartiles and max per feature.
DESCRIBE_FEATURES_SQL = f"""
WITH long AS ({_LONG_FEATURES_SQL})
SELECT "column", count(v) AS count, avg(v) AS mean, stddev_samp(v) AS std, min(v) AS min,
       quantile_cont(v, 0.25) AS q25, quantile_cont(v, 0.5) AS q50,
       quantile_cont(v, 0.75) AS q75, max(v) AS max
FROM long GROUP BY "column"
"""

# The same summary per capture weekday and feature.
DAY_DESCRIBE_FEATURES_SQL = f"""
WITH cleaned AS ({CLEANED_FLOWS_SQL}),
days AS (SELECT meta_source, min(day_name) AS day_name FROM capture_files GROUP BY meta_source),
dc AS (SELECT d.day_name, c.* FROM cleaned c JOIN days d USING (meta_source)),
long AS (""" + " UNION ALL ".join(
    f"SELECT day_name, '{c}' AS \"column\", CAST({c} AS DOUBLE) AS v FROM dc"
    for c in CLEANED_FEATURES
) + """)
SELECT day_name, "column", count(v) AS count, avg(v) AS mean, stddev_samp(v) AS std,
       min(v) AS min, quantile_cont(v, 0.25) AS q25, quantile_cont(v, 0.5) AS q50,
       quantile_cont(v, 0.75) AS q75, max(v) AS max
FROM long GROUP BY day_name, "column"
"""

# Features whose |z| > 3 outliers exceed 5% of the cleaned rows.
OUTLIER_SCAN_SQL = f"""
WITH cleaned AS ({CLEANED_FLOWS_SQL}),
long AS ({_LONG_FEATURES_SQL}),
stats AS (SELECT "column", avg(v) AS m, stddev_samp(v) AS s FROM long GROUP BY "column"),
total AS (SELECT count(*) AS n FROM cleaned)
SELECT l."column", count(*) AS outliers, count(*) * 1.0 / any_value(total.n) AS share
FROM long l JOIN stats USING ("column"), total
WHERE stats.s > 0 AND abs((l.v - stats.m) / stats.s) > 3
GROUP BY l."column" HAVING count(*) > 0.05 * any_value(total.n)
"""

_PAIR_BINS = [
    f"CASE WHEN hi{i} = lo{i} THEN 1 ELSE CAST(least(floor(32.0 * (CAST({c} AS DOUBLE) - lo{i}) "
    f"/ (hi{i} - lo{i})) + 1, 32) AS INTEGER) END AS b{i}"
    for i, c in enumerate(PLOT_FEATURES)
]

# Binned joint counts per label for the 15 pairs of the six plot features.
PAIR_GRID_SQL = f"""
WITH cleaned AS ({CLEANED_FLOWS_SQL}),
base AS (SELECT * FROM cleaned WHERE label IS NOT NULL AND {" AND ".join(f"{c} IS NOT NULL" for c in PLOT_FEATURES)}),
r AS (SELECT {", ".join(f"min(CAST({c} AS DOUBLE)) AS lo{i}, max(CAST({c} AS DOUBLE)) AS hi{i}" for i, c in enumerate(PLOT_FEATURES))} FROM base),
b AS (SELECT label, {", ".join(_PAIR_BINS)} FROM base, r)
""" + " UNION ALL ".join(
    f"SELECT label, '{x}' AS feature_x, '{y}' AS feature_y, b{i} AS bin_x, b{j} AS bin_y, "
    f"count(*) AS rows FROM b GROUP BY label, b{i}, b{j}"
    for i, x in enumerate(PLOT_FEATURES)
    for j, y in enumerate(PLOT_FEATURES)
    if i < j
)

_PAIRS_SQL = " UNION ALL ".join(
    f"SELECT '{a}' AS col_a, '{b}' AS col_b, "
    f"CASE WHEN count({a} * 0 + {b} * 0) >= 2 "
    f"AND min(CAST({a} AS DOUBLE)) FILTER (WHERE {b} IS NOT NULL) "
    f"< max(CAST({a} AS DOUBLE)) FILTER (WHERE {b} IS NOT NULL) "
    f"AND min(CAST({b} AS DOUBLE)) FILTER (WHERE {a} IS NOT NULL) "
    f"< max(CAST({b} AS DOUBLE)) FILTER (WHERE {a} IS NOT NULL) "
    f"THEN corr(CAST({a} AS DOUBLE), CAST({b} AS DOUBLE)) END AS r FROM cleaned"
    for a in CLEANED_FEATURES
    for b in CLEANED_FEATURES
)

# Pairwise-complete Pearson r of every ordered pair of features.
CORRELATION_MATRIX_SQL = f"""
WITH cleaned AS ({CLEANED_FLOWS_SQL})
SELECT col_a, col_b, CASE WHEN col_a = col_b AND r IS NOT NULL THEN 1.0 ELSE r END AS r
FROM ({_PAIRS_SQL})
"""


def label_counts(spark: SparkSession, root: str) -> DataFrame:
    return P.label_counts(cleaned_flows(spark, root))


def label_frequency(spark: SparkSession, root: str) -> DataFrame:
    """Relative frequency of each label among cleaned flows, ranked by count."""
    return P.label_frequency(P.label_counts(cleaned_flows(spark, root)))


def label_codes(spark: SparkSession, root: str) -> DataFrame:
    return P.category_codes(cleaned_flows(spark, root))


def describe_features(spark: SparkSession, root: str) -> DataFrame:
    return P.describe(cleaned_flows(spark, root), exact=True)


def approx_describe_features(spark: SparkSession, root: str) -> DataFrame:
    return P.describe(cleaned_flows(spark, root), exact=False)


def box_stats(spark: SparkSession, root: str) -> DataFrame:
    return P.box_stats(cleaned_flows(spark, root), exact=True)


def approx_box_stats(spark: SparkSession, root: str) -> DataFrame:
    return P.box_stats(cleaned_flows(spark, root), exact=False)


def box_fliers(spark: SparkSession, root: str) -> DataFrame:
    return P.box_fliers(cleaned_flows(spark, root))


def correlation_matrix(spark: SparkSession, root: str) -> DataFrame:
    return R.correlation_matrix(cleaned_flows(spark, root))


def zscore_outliers(spark: SparkSession, root: str) -> DataFrame:
    return P.zscore_outliers(cleaned_flows(spark, root))


def outlier_scan(spark: SparkSession, root: str) -> DataFrame:
    return P.outlier_scan(cleaned_flows(spark, root))


def pair_grid(spark: SparkSession, root: str) -> DataFrame:
    return P.pair_grid(cleaned_flows(spark, root))


def class_density(spark: SparkSession, root: str) -> DataFrame:
    return P.class_density(cleaned_flows(spark, root))


def _capture_days(spark: SparkSession, root: str) -> DataFrame:
    return capture_days(spark, root)


def capture_label_matrix(spark: SparkSession, root: str) -> DataFrame:
    """Flow counts per capture and label, with the capture's weekday and share.

    Flows are counted first (partial aggregation before the shuffle), so the
    join and the per-capture window run over one row per (capture, label).
    """
    counts = cleaned_flows(spark, root).groupBy("meta_source", LABEL).agg(
        F.count(F.lit(1)).alias("rows")
    )
    per_capture = Window.partitionBy("meta_source")
    return counts.join(_capture_days(spark, root), "meta_source", "left").select(
        "meta_source",
        "label",
        "day_name",
        "rows",
        (F.col("rows") / F.sum("rows").over(per_capture)).alias("share"),
    )


def capture_day_summary(spark: SparkSession, root: str) -> DataFrame:
    """Per weekday: labelled flows, attack share and number of attack labels."""
    counts = (
        cleaned_flows(spark, root)
        .filter(col(LABEL).isNotNull())
        .groupBy("meta_source", LABEL)
        .agg(F.count(F.lit(1)).alias("rows"))
    )
    joined = counts.join(_capture_days(spark, root), "meta_source", "inner")
    attack = F.col(LABEL) != F.lit(BENIGN)
    return joined.groupBy("day_name").agg(
        F.sum("rows").cast("long").alias("flows"),
        (F.sum(F.when(attack, F.col("rows")).otherwise(0)) / F.sum("rows")).alias("attack_rate"),
        F.count_distinct(F.when(attack, F.col(LABEL))).alias("attack_labels"),
    )


def day_label_frequency(spark: SparkSession, root: str) -> DataFrame:
    """Per capture weekday: each label's count, share of the day and rank.

    The class-balance table of the whole week, split by the day a flow was
    captured, so days with a different attack mix stand out.  Flows are
    counted per (capture, label) before the join to the weekdays, so the
    join, the day totals and the ranking run on a table of a few hundred
    rows whatever the traffic volume.
    """
    counts = (
        cleaned_flows(spark, root)
        .filter(col(LABEL).isNotNull())
        .groupBy("meta_source", LABEL)
        .agg(F.count(col("destination_port")).alias("count"))
    )
    per_day = (
        counts.join(_capture_days(spark, root), "meta_source", "inner")
        .groupBy("day_name", LABEL)
        .agg(F.sum("count").cast("long").alias("count"))
    )
    day = Window.partitionBy("day_name")
    ranked = Window.partitionBy("day_name").orderBy(F.col("count").desc(), F.col(LABEL))
    return per_day.select(
        "day_name",
        LABEL,
        "count",
        F.try_divide(F.col("count").cast("double"), F.sum("count").over(day)).alias(
            "relative_frequency"
        ),
        F.row_number().over(ranked).cast("int").alias("rank"),
    )


def day_describe_features(spark: SparkSession, root: str) -> DataFrame:
    """The summary of describe_features per capture weekday and feature.

    Shows how traffic shape changes from day to day (attack days shift
    packet counts, durations and rates).  Flows take their capture's
    weekday by a join to the one-row-per-capture table; exact quartiles
    are counted per (day, feature, value), so no day lands in one task.
    """
    cleaned = cleaned_flows(spark, root)
    names = numeric_columns(cleaned)
    dated = cleaned.join(F.broadcast(capture_days(spark, root)), "meta_source", "inner")
    return P.describe(dated, names, exact=True, by="day_name")
