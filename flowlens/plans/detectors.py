"""Evaluation of the external detectors' scores against the flows' labels."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from flowlens.operators import detectors as D
from flowlens.operators import metrics as M
from flowlens.sources.tables import DETECTOR_SCORES, FLOW_RECORDS, read_table

# Current non-NULL score per flow and detector, with truth and prediction.
SCORED_PAIRS_SQL = """
WITH ranked AS (
  SELECT *, row_number() OVER (PARTITION BY flow_id, detector
                               ORDER BY scored_at DESC, score_id DESC) AS rn
  FROM detector_scores),
latest AS (SELECT flow_id, detector, score FROM ranked WHERE rn = 1 AND score IS NOT NULL),
truth AS (
  SELECT flow_id, CAST(max(label) <> 'BENIGN' AS INTEGER) AS y
  FROM flow_records WHERE label IS NOT NULL GROUP BY flow_id)
SELECT l.flow_id, l.detector, t.y, l.score,
       CAST(l.score > CASE WHEN l.detector = 'iso-net-2' THEN 0.0 ELSE 0.5 END AS INTEGER) AS pred
FROM latest l JOIN truth t USING (flow_id)
"""

# Scored pairs per detector, true class and predicted class, zero cells included.
CONFUSION_MATRIX_SQL = f"""
WITH pairs AS ({SCORED_PAIRS_SQL}),
grid AS (
  SELECT detector, y, pred FROM (SELECT DISTINCT detector FROM pairs)
  CROSS JOIN (VALUES (0), (1)) a(y) CROSS JOIN (VALUES (0), (1)) b(pred)),
counts AS (SELECT detector, y, pred, count(*) AS rows FROM pairs GROUP BY ALL)
SELECT g.detector, CAST(g.y AS INTEGER) AS y, CAST(g.pred AS INTEGER) AS pred,
       CAST(coalesce(c.rows, 0) AS BIGINT) AS rows
FROM grid g LEFT JOIN counts c USING (detector, y, pred)
"""

_COUNTS_SQL = f"""
WITH pairs AS ({SCORED_PAIRS_SQL})
SELECT detector,
       count(*) FILTER (WHERE y = 1 AND pred = 1) AS tp,
       count(*) FILTER (WHERE y = 0 AND pred = 1) AS fp,
       count(*) FILTER (WHERE y = 1 AND pred = 0) AS fn,
       count(*) FILTER (WHERE y = 0 AND pred = 0) AS tn
FROM pairs GROUP BY detector
"""

# Attack precision, recall and F1 per detector; undefined ratios are 0.
DETECTOR_PRF_SQL = f"""
WITH c AS ({_COUNTS_SQL}),
r AS (
  SELECT detector, tp, fp, fn,
         coalesce(tp * 1.0 / nullif(tp + fp, 0), 0.0) AS precision,
         coalesce(tp * 1.0 / nullif(tp + fn, 0), 0.0) AS recall
  FROM c)
SELECT detector, tp, fp, fn, precision, recall,
       coalesce(2 * precision * recall / nullif(precision + recall, 0), 0.0) AS f1
FROM r
"""

# Per-class, accuracy, macro and weighted rows per detector.
CLASSIFICATION_REPORT_SQL = f"""
WITH c AS ({_COUNTS_SQL}),
k AS (
  SELECT detector, tp + fp + fn + tn AS n,
         coalesce(tn * 1.0 / nullif(tn + fn, 0), 0.0) AS bp,
         coalesce(tn * 1.0 / nullif(tn + fp, 0), 0.0) AS br, tn + fp AS bs,
         coalesce(tp * 1.0 / nullif(tp + fp, 0), 0.0) AS ap,
         coalesce(tp * 1.0 / nullif(tp + fn, 0), 0.0) AS ar, tp + fn AS as_,
         coalesce((tp + tn) * 1.0 / nullif(tp + fp + fn + tn, 0), 0.0) AS acc
  FROM c),
f AS (
  SELECT *, coalesce(2 * bp * br / nullif(bp + br, 0), 0.0) AS bf,
            coalesce(2 * ap * ar / nullif(ap + ar, 0), 0.0) AS af
  FROM k)
SELECT detector, 'benign' AS "row", bp AS precision, br AS recall, bf AS f1,
       CAST(bs AS BIGINT) AS support FROM f
UNION ALL SELECT detector, 'attack', ap, ar, af, CAST(as_ AS BIGINT) FROM f
UNION ALL SELECT detector, 'accuracy', NULL, NULL, acc, CAST(n AS BIGINT) FROM f
UNION ALL SELECT detector, 'macro avg', (bp + ap) / 2, (br + ar) / 2, (bf + af) / 2,
                 CAST(n AS BIGINT) FROM f
UNION ALL SELECT detector, 'weighted avg',
                 coalesce((bp * bs + ap * as_) / nullif(n, 0), 0.0),
                 coalesce((br * bs + ar * as_) / nullif(n, 0), 0.0),
                 coalesce((bf * bs + af * as_) / nullif(n, 0), 0.0),
                 CAST(n AS BIGINT) FROM f
"""

_PR_POINTS_SQL = f"""
WITH pairs AS ({SCORED_PAIRS_SQL}),
s AS (
  SELECT detector, score, count(*) FILTER (WHERE y = 1) AS pos,
         count(*) FILTER (WHERE y = 0) AS neg
  FROM pairs GROUP BY detector, score)
SELECT detector, score, pos, neg,
       sum(pos) OVER (PARTITION BY detector ORDER BY score DESC) AS tp,
       sum(neg) OVER (PARTITION BY detector ORDER BY score DESC) AS fp,
       sum(pos) OVER (PARTITION BY detector) AS attacks
FROM s
"""

# Precision and recall at every distinct score threshold, plus (1, 0).
PR_CURVE_SQL = f"""
WITH p AS ({_PR_POINTS_SQL})
SELECT detector, score AS threshold, coalesce(tp * 1.0 / nullif(tp + fp, 0), 0.0) AS precision,
       coalesce(tp * 1.0 / nullif(attacks, 0), 0.0) AS recall
FROM p
UNION ALL
SELECT DISTINCT detector, CAST(NULL AS DOUBLE), 1.0, 0.0 FROM p
"""

# Step-sum average precision per detector, with pair and attack counts.
AVERAGE_PRECISION_SQL = f"""
WITH p AS ({_PR_POINTS_SQL})
SELECT detector,
       coalesce(sum(coalesce(pos * 1.0 / nullif(attacks, 0), 0.0)
                    * coalesce(tp * 1.0 / nullif(tp + fp, 0), 0.0)), 0.0) AS average_precision,
       CAST(sum(pos + neg) AS BIGINT) AS pairs, CAST(sum(pos) AS BIGINT) AS attacks
FROM p GROUP BY detector
"""

# One summary row per detector rounded half-to-even at three decimals.
DETECTOR_COMPARISON_SQL = f"""
WITH prf AS ({DETECTOR_PRF_SQL}), ap AS ({AVERAGE_PRECISION_SQL})
SELECT detector, round_even(precision * 1000, 0) / 1000 AS precision,
       round_even(recall * 1000, 0) / 1000 AS recall, round_even(f1 * 1000, 0) / 1000 AS f1,
       round_even(average_precision * 1000, 0) / 1000 AS pr_auc
FROM prf JOIN ap USING (detector)
"""

# Each attack label against the benign rows, per detector, ranked by recall.
DETECTOR_METRICS_BY_ATTACK_SQL = """
WITH ranked AS (
  SELECT *, row_number() OVER (PARTITION BY flow_id, detector
                               ORDER BY scored_at DESC, score_id DESC) AS rn
  FROM detector_scores),
latest AS (SELECT flow_id, detector, score FROM ranked WHERE rn = 1 AND score IS NOT NULL),
truth AS (SELECT flow_id, max(label) AS label FROM flow_records WHERE label IS NOT NULL GROUP BY flow_id),
pairs AS (
  SELECT l.detector, t.label,
         l.score > CASE WHEN l.detector = 'iso-net-2' THEN 0.0 ELSE 0.5 END AS hit
  FROM latest l JOIN truth t USING (flow_id)),
c AS (SELECT detector, label, count(*) AS support, count(*) FILTER (WHERE hit) AS tp
      FROM pairs GROUP BY detector, label),
alarms AS (SELECT detector, sum(tp) AS fp FROM c WHERE label = 'BENIGN' GROUP BY detector),
m AS (
  SELECT c.detector, c.label, CAST(c.support AS BIGINT) AS support, CAST(c.tp AS BIGINT) AS tp,
         CAST(c.support - c.tp AS BIGINT) AS fn, CAST(coalesce(a.fp, 0) AS BIGINT) AS fp,
         coalesce(c.tp * 1.0 / nullif(c.tp + coalesce(a.fp, 0), 0), 0.0) AS precision,
         coalesce(c.tp * 1.0 / nullif(c.support, 0), 0.0) AS recall
  FROM c LEFT JOIN alarms a USING (detector) WHERE c.label <> 'BENIGN')
SELECT *, coalesce(2 * precision * recall / nullif(precision + recall, 0), 0.0) AS f1,
       CAST(row_number() OVER (PARTITION BY detector ORDER BY recall DESC, label) AS INTEGER)
         AS recall_rank
FROM m
"""


def scored_pairs(spark: SparkSession, root: str) -> DataFrame:
    scores = read_table(spark, root, DETECTOR_SCORES)
    flows = read_table(spark, root, FLOW_RECORDS)
    return D.scored_pairs(scores, flows)


def confusion_matrix(spark: SparkSession, root: str) -> DataFrame:
    return M.confusion_matrix(scored_pairs(spark, root), "detector")


def detector_prf(spark: SparkSession, root: str) -> DataFrame:
    return M.binary_prf(scored_pairs(spark, root), "detector")


def classification_report(spark: SparkSession, root: str) -> DataFrame:
    return M.classification_report(scored_pairs(spark, root), "detector")


def pr_curve(spark: SparkSession, root: str) -> DataFrame:
    return M.pr_curve(scored_pairs(spark, root), "detector")


def average_precision(spark: SparkSession, root: str) -> DataFrame:
    return M.average_precision(scored_pairs(spark, root), "detector")


def detector_comparison(spark: SparkSession, root: str) -> DataFrame:
    return M.comparison(scored_pairs(spark, root), "detector")


def detector_metrics_by_attack(spark: SparkSession, root: str) -> DataFrame:
    """Which attacks each external detector finds best and worst.

    Every attack label is evaluated against the benign flows: its recall,
    its precision given the detector's false alarms on benign flows, and F1;
    ``recall_rank`` 1 is the easiest attack for that detector.  Labels are
    matched exactly, as the binary target is, so dirty spellings of the
    benign label show up as rows of their own and can be spotted here.
    """
    scores = read_table(spark, root, DETECTOR_SCORES)
    flows = read_table(spark, root, FLOW_RECORDS)
    return M.per_attack_metrics(D.labelled_pairs(scores, flows), "detector")
