"""Training, validating and comparing the two detectors: the class-weighted
logistic regression and the isolation forest."""

from __future__ import annotations

import json
import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flowlens.functions.columns import FLOW_ID, LABEL, numeric_columns
from flowlens.operators import features as X
from flowlens.operators import isolation as I
from flowlens.operators import logistic as L
from flowlens.operators import metrics as M
from flowlens.operators import sampling as S
from flowlens.plans.cleaning import CLEANED_FLOWS_SQL
from flowlens.plans.common import capture_days, cleaned_flows, last_capture_day
from flowlens.plans.modelling import (
    BENIGN_CAP,
    feature_names,
    materialize,
    scaled_splits,
    split_rows,
    train_folds,
)
from flowlens.session import run_dir
from flowlens.sources.tables import FOREST_NODES, read_table

log = logging.getLogger(__name__)

# The features the stored forest splits on, in the order the scorer packs them.
STORED_FOREST_FEATURES = (
    "flow_duration",
    "total_fwd_packets",
    "total_backward_packets",
    "packet_length_mean",
    "flow_bytes_s",
    "syn_flag_count",
    "init_win_bytes_forward",
    "flow_iat_mean",
)
STORED_FOREST_SAMPLES = 256


def _sql_c(m: str) -> str:
    return (
        f"(CASE WHEN {m} <= 1 THEN 0.0 WHEN {m} = 2 THEN 1.0 "
        f"ELSE 2 * (ln({m} - 1) + 0.5772156649) - 2.0 * ({m} - 1) / {m} END)"
    )


_FEATURE_VALUE = "CASE fn.feature " + " ".join(
    f"WHEN '{f}' THEN CAST(r.{f} AS DOUBLE)" for f in STORED_FOREST_FEATURES
) + " END"

# Cleaned flows walked down every stored tree (a recursive walk from the root).
IFOREST_SCORE_SQL = f"""
WITH RECURSIVE cleaned AS ({CLEANED_FLOWS_SQL}),
r AS (SELECT row_number() OVER () AS rid, * FROM cleaned
      WHERE {" AND ".join(f"{f} IS NOT NULL" for f in STORED_FOREST_FEATURES)}),
walk(rid, tree, node, depth) AS (
  SELECT r.rid, t.tree, CAST(1 AS BIGINT), 0 FROM r, (SELECT DISTINCT tree FROM forest_nodes) t
  UNION ALL
  SELECT w.rid, w.tree,
         CASE WHEN {_FEATURE_VALUE} <= fn.threshold THEN 2 * w.node ELSE 2 * w.node + 1 END,
         w.depth + 1
  FROM walk w JOIN forest_nodes fn ON fn.tree = w.tree AND fn.node = w.node
  JOIN r ON r.rid = w.rid
  WHERE fn.feature IS NOT NULL),
leaf AS (
  SELECT w.rid, w.tree, w.depth + {_sql_c("fn.size")} AS path
  FROM walk w JOIN forest_nodes fn ON fn.tree = w.tree AND fn.node = w.node
  WHERE fn.feature IS NULL),
e AS (SELECT rid, avg(path) AS mean_path FROM leaf GROUP BY rid)
SELECT r.flow_id, pow(2.0, -e.mean_path / {I.average_path(STORED_FOREST_SAMPLES)!r}) - 0.5 AS anomaly,
       CAST(pow(2.0, -e.mean_path / {I.average_path(STORED_FOREST_SAMPLES)!r}) > 0.5 AS INTEGER) AS pred
FROM r JOIN e USING (rid)
"""


def _fit_on_train(spark: SparkSession, root: str):
    splits = scaled_splits(spark, root)
    model = L.fit_logistic(splits.filter(F.col("split") == "train"))
    return splits, model


def logreg_fit(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Coefficients (position 0 is the intercept) of the weighted model.

    They are saved together with the feature names and the scaler, so that
    :meth:`flowlens.operators.logistic.Detector.load` can score new flows.
    """
    target = f"{out_dir or run_dir(spark, 'logreg_model')}/detector"
    train = split_rows(spark, root).where("split = 'train'")
    L.fit_detector(train, feature_names(spark, root)).save(spark, target)
    return spark.read.parquet(target).select("position", "coefficient")


def logreg_test_scores(spark: SparkSession, root: str) -> DataFrame:
    splits, model = _fit_on_train(spark, root)
    test = splits.filter(F.col("split") == "test")
    return L.score_logistic(test, model).select(FLOW_ID, "y", "score", "pred")


def cross_validation(spark: SparkSession, root: str, k: int = 5) -> DataFrame:
    """Average precision of each fold scored by a model fitted on the other folds."""
    folds = materialize(train_folds(spark, root, k), "cv_folds")
    scored = []
    for f in range(1, k + 1):
        model = L.fit_logistic(folds.filter(F.col("fold") != f))
        held = folds.filter(F.col("fold") == f)
        scored.append(L.score_logistic(held, model).select("fold", "y", "score", "pred"))
    union = scored[0]
    for part in scored[1:]:
        union = union.unionByName(part)
    union = materialize(union, "cv_scores")
    ap = M.average_precision(union, "fold")
    return ap.select(
        F.col("fold").cast("int"), F.col("pairs").alias("rows"), "average_precision"
    )


def cv_summary(spark: SparkSession, root: str) -> DataFrame:
    folds = cross_validation(spark, root)
    return folds.agg(
        F.count(F.lit(1)).cast("int").alias("folds"),
        F.avg("average_precision").alias("mean"),
        F.stddev_pop("average_precision").alias("std"),
    )


def _fit_forest(spark: SparkSession, root: str, splits: DataFrame | None = None):
    splits = splits if splits is not None else scaled_splits(spark, root)
    names = feature_names(spark, root)
    benign = splits.filter((F.col("split") == "train") & (F.col("y") == 0))
    nodes, psi = I.fit_forest(benign, names)
    nodes = materialize(nodes, "iforest_model")
    return splits, names, nodes, psi


def iforest_fit(spark: SparkSession, root: str) -> DataFrame:
    """The node table of a 200-tree forest grown on benign training rows."""
    _, _, nodes, _ = _fit_forest(spark, root)
    return nodes


def iforest_train_and_score(spark: SparkSession, root: str) -> DataFrame:
    splits, names, nodes, psi = _fit_forest(spark, root)
    test = splits.filter(F.col("split") == "test")
    scored = I.score_forest(test, I.load_forest(nodes), names, F.col("scaled"), psi)
    return scored.select(FLOW_ID, "y", "anomaly", "pred")


def stored_forest_scores(flows: DataFrame, nodes: DataFrame) -> DataFrame:
    """Score flows with a stored forest; rows missing a forest feature are left out."""
    keep = F.lit(True)
    for name in STORED_FOREST_FEATURES:
        keep = keep & F.col(name).isNotNull()
    rows = flows.filter(keep)
    scored = I.score_forest(
        rows,
        I.load_forest(nodes),
        STORED_FOREST_FEATURES,
        I.features_vector(STORED_FOREST_FEATURES),
        STORED_FOREST_SAMPLES,
    )
    return scored.select(FLOW_ID, "anomaly", "pred")


def iforest_score(spark: SparkSession, root: str) -> DataFrame:
    """Cleaned flows scored by the stored forest, with anomaly flags."""
    return stored_forest_scores(cleaned_flows(spark, root), read_table(spark, root, FOREST_NODES))


def test_scores(spark: SparkSession, root: str) -> DataFrame:
    """Train both detectors and score the held-out test rows, saved.

    One row per (model, test flow) with the flow's label, the truth ``y``,
    the model's attack ``score`` and its prediction.
    """
    splits, model = _fit_on_train(spark, root)
    test = splits.filter(F.col("split") == "test")
    lr = L.score_logistic(test, model).select(
        F.lit("Logistic Regression").alias("model"), FLOW_ID, LABEL, "y", "score", "pred"
    )
    _, names, nodes, psi = _fit_forest(spark, root, splits)
    forest = I.score_forest(test, I.load_forest(nodes), names, F.col("scaled"), psi).select(
        F.lit("Isolation Forest").alias("model"),
        FLOW_ID,
        LABEL,
        "y",
        F.col("anomaly").alias("score"),
        "pred",
    )
    return materialize(lr.unionByName(forest), "model_scores")


def model_comparison(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Train both detectors, score the test rows, write and return the comparison.

    The comparison table, each model's confusion matrix and PR curve are
    written beside each other under ``out_dir``.
    """
    scored = test_scores(spark, root).drop(LABEL)
    target = out_dir or run_dir(spark, "model_comparison")
    table = M.comparison(scored, "model")
    table.write.mode("overwrite").parquet(f"{target}/comparison")
    M.confusion_matrix(scored, "model").write.mode("overwrite").parquet(f"{target}/confusion")
    M.pr_curve(scored, "model").write.mode("overwrite").parquet(f"{target}/pr_curve")
    saved = spark.read.parquet(f"{target}/comparison")
    log.info("model comparison: %s", json.dumps([r.asDict() for r in saved.collect()]))
    return saved


def model_metrics_by_attack(spark: SparkSession, root: str) -> DataFrame:
    """Which attacks the two trained detectors find best and worst on the test rows.

    Each attack label of the test split against its benign rows: recall,
    precision given the model's false alarms on benign rows, and F1, with
    ``recall_rank`` 1 for the easiest attack of each model.
    """
    return M.per_attack_metrics(test_scores(spark, root), "model")


def _day_rows(spark: SparkSession, root: str) -> tuple[DataFrame, list[str]]:
    """All feature rows with their capture, saved, and the feature names."""
    cleaned = cleaned_flows(spark, root)
    names = numeric_columns(cleaned)
    vectors = materialize(
        X.assemble_features(cleaned, names, keep_cols=["meta_source"]), "day_vectors"
    )
    return vectors, names


def _split_by_day(spark: SparkSession, root: str, rows: DataFrame, width: int, day: str | None, cap: int = BENIGN_CAP) -> DataFrame:
    # One row per capture: a fixed-size table.
    days = F.broadcast(capture_days(spark, root))
    tagged = rows.join(days, "meta_source", "left").withColumn(
        "split",
        F.when(F.coalesce(F.col("day_name") == F.lit(day), F.lit(False)), "test").otherwise(
            "train"
        ),
    )
    # Only training rows are capped: the held-out day is judged whole.
    train = S.cap_groups(tagged.filter("split = 'train'"), "y", cap, 42, "downsample", only=[0])
    tagged = train.unionByName(tagged.filter("split = 'test'"))
    means, scales = X.fit_scaler(tagged.filter(F.col("split") == "train"), width)
    scaled = X.apply_scaler(tagged, means, scales)
    return materialize(
        scaled.select(FLOW_ID, LABEL, "y", "day_name", "split", "scaled"), "day_holdout_splits"
    )


def day_holdout_splits(spark: SparkSession, root: str, held_out: str | None = None) -> DataFrame:
    """Model rows split by capture day instead of at random, saved.

    The rows of ``held_out`` (by default the day whose captures end last)
    are the test set and every other row trains, so the models are judged
    on a day - and possibly on attack types - they never saw.  Benign rows
    are capped in the training days only; features are
    scaled with statistics of the training days only.  Rows whose capture
    has no known day train.
    """
    rows, names = _day_rows(spark, root)
    day = held_out if held_out is not None else last_capture_day(spark, root)
    return _split_by_day(spark, root, rows, len(names), day)


def day_holdout_split(spark: SparkSession, root: str) -> DataFrame:
    """Flow id, target, capture day and split of the day-wise split."""
    return day_holdout_splits(spark, root).select(FLOW_ID, "y", "day_name", "split")


DAY_COMPARISON_SCHEMA = (
    "held_out_day string, model string, test_rows bigint, test_attacks bigint, "
    "precision double, recall double, f1 double, pr_auc double"
)


def _compare_on_day(splits: DataFrame, names: list[str], day: str | None) -> DataFrame:
    train = splits.filter(F.col("split") == "train")
    test = splits.filter(F.col("split") == "test")
    model = L.fit_logistic(train)
    lr = L.score_logistic(test, model).select(
        F.lit("Logistic Regression").alias("model"), "day_name", "y", "score", "pred"
    )
    nodes, psi = I.fit_forest(train.filter(F.col("y") == 0), names)
    nodes = materialize(nodes, "day_holdout_forest")
    forest = I.score_forest(test, I.load_forest(nodes), names, F.col("scaled"), psi).select(
        F.lit("Isolation Forest").alias("model"),
        "day_name",
        "y",
        F.col("anomaly").alias("score"),
        "pred",
    )
    scored = materialize(lr.unionByName(forest), "day_holdout_scores")
    sizes = scored.groupBy("model").agg(
        F.lit(day).alias("held_out_day"),
        F.count(F.lit(1)).cast("long").alias("test_rows"),
        F.count_if(F.col("y") == 1).cast("long").alias("test_attacks"),
    )
    return sizes.join(M.comparison(scored, "model"), "model").select(
        "held_out_day", "model", "test_rows", "test_attacks", "precision", "recall", "f1", "pr_auc"
    )


def day_holdout_comparison(spark: SparkSession, root: str, held_out: str | None = None) -> DataFrame:
    """Both detectors trained on the other days and tested on one held-out day.

    One row per model: the held-out day, its test rows and attacks, and
    attack precision, recall, F1 and PR-AUC to three decimals - the same
    measures as the random-split comparison, for a time-aware split.
    """
    day = held_out if held_out is not None else last_capture_day(spark, root)
    rows, names = _day_rows(spark, root)
    return _compare_on_day(_split_by_day(spark, root, rows, len(names), day), names, day)


def day_holdout_all_days(spark: SparkSession, root: str) -> DataFrame:
    """The day-wise comparison with each capture day held out in turn.

    Two rows per day that has model rows: how well each detector trained on
    the other days carries over to that day.  The feature rows are built
    once and split per day; the days come from the capture table (a handful
    of rows).  Each day trains its own pair of models, so the cost is the
    random-split comparison times the number of days.
    """
    rows, names = _day_rows(spark, root)
    days = [
        r.day_name
        for r in capture_days(spark, root).select("day_name").distinct().orderBy("day_name").collect()
        if r.day_name is not None
    ]
    tables = []
    for day in days:
        splits = _split_by_day(spark, root, rows, len(names), day)
        if splits.filter(F.col("split") == "test").limit(1).count() == 0:
            continue
        tables.append(_compare_on_day(splits, names, day))
    if not tables:
        return spark.createDataFrame([], DAY_COMPARISON_SCHEMA)
    out = tables[0]
    for t in tables[1:]:
        out = out.unionByName(t)
    return out
