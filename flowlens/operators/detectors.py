"""External detector scores: the current score per flow and detector, and
scored pairs joined to the flows' ground truth."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flowlens.functions.columns import BENIGN, FLOW_ID, LABEL

# Decision thresholds: a detector predicts an attack when its score is above
# its threshold.  The anomaly detector scores around 0; the others are
# probabilities.
DETECTOR_THRESHOLDS = {"sigrule-3": 0.5, "iso-net-2": 0.0, "flowclf-1": 0.5}
DEFAULT_THRESHOLD = 0.5


def latest_scores(scores: DataFrame) -> DataFrame:
    """One row per (flow_id, detector): the latest ``scored_at``, ties to the
    larger ``score_id``.  Its score is kept even if NULL.

    ``max_by`` over a struct is an ordinary aggregate, so rescored pairs are
    collapsed map-side before the shuffle; no sort per key is needed.
    """
    order = F.struct("scored_at", "score_id")
    latest = F.max_by(F.struct("score_id", "score", "scored_at"), order)
    return (
        scores.groupBy(FLOW_ID, "detector")
        .agg(latest.alias("s"))
        .select(FLOW_ID, "detector", "s.score_id", "s.score", "s.scored_at")
    )


def flow_truth(flows: DataFrame, label: str = LABEL, negative: str = BENIGN) -> DataFrame:
    """One row per labelled flow_id with its label and ``y`` (copies of a flow agree)."""
    return (
        flows.filter(F.col(label).isNotNull())
        .groupBy(FLOW_ID)
        .agg(F.max(label).alias(label))
        .select(FLOW_ID, label, (F.col(label) != F.lit(negative)).cast("int").alias("y"))
    )


def threshold_expr(thresholds: dict[str, float], default: float) -> F.Column:
    expr = F.lit(default)
    for name, value in thresholds.items():
        expr = F.when(F.col("detector") == F.lit(name), F.lit(value)).otherwise(expr)
    return expr


def flagged_flows(
    scores: DataFrame, thresholds: dict[str, float] | None = None, default: float = DEFAULT_THRESHOLD
) -> DataFrame:
    """``flow_id, detectors``: flows that any detector's current score flags, with the detectors that do.

    A NULL or NaN score flags nothing.
    """
    th = threshold_expr(thresholds if thresholds is not None else DETECTOR_THRESHOLDS, default)
    # Both groupings use the same partitions, so scores are shuffled once.
    current = latest_scores(scores.repartition(FLOW_ID)).where((F.col("score") > th) & ~F.isnan("score"))
    return current.groupBy(FLOW_ID).agg(F.sort_array(F.collect_set("detector")).alias("detectors"))


def labelled_pairs(
    scores: DataFrame,
    flows: DataFrame,
    thresholds: dict[str, float] | None = None,
    default: float = DEFAULT_THRESHOLD,
) -> DataFrame:
    """(flow_id, detector, label, y, score, pred) for current, non-NULL scores of labelled flows."""
    th = threshold_expr(thresholds if thresholds is not None else DETECTOR_THRESHOLDS, default)
    # Hash-partitioning the scores on flow_id serves both the per-(flow,
    # detector) de-duplication and the join with the truth table, which is
    # itself grouped by flow_id: the scores are shuffled once, not twice.
    # Rescored pairs are few, so little map-side combining is given up.
    current = latest_scores(scores.repartition(FLOW_ID)).filter(F.col("score").isNotNull())
    return current.join(flow_truth(flows), FLOW_ID).select(
        FLOW_ID,
        "detector",
        LABEL,
        "y",
        "score",
        (F.col("score") > th).cast("int").alias("pred"),
    )


def scored_pairs(
    scores: DataFrame,
    flows: DataFrame,
    thresholds: dict[str, float] | None = None,
    default: float = DEFAULT_THRESHOLD,
) -> DataFrame:
    """(flow_id, detector, y, score, pred) for current, non-NULL scores of labelled flows."""
    return labelled_pairs(scores, flows, thresholds, default).drop(LABEL)
