"""The model-preparation jobs: feature vectors, rebalancing, the stratified
split and folds, scaling, class weights, the per-label sample and the
principal-component projection.

Rows carry their features through every step (a flow may be repeated, so
joining back on flow_id would multiply copies).  The rows that rebalancing keeps
are written to the shared folder once and read back, which cuts the lineage and
lets a lost executor recompute only the steps after it.
"""

from __future__ import annotations

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from flowlens.functions.columns import FLOW_ID, LABEL, col, numeric_columns
from flowlens.operators import features as X
from flowlens.operators import sampling as S
from flowlens.plans.cleaning import CLEANED_FEATURES, CLEANED_FLOWS_SQL
from flowlens.plans.common import cleaned_flows, raw_flows
from flowlens.session import run_dir
from flowlens.sources.captures import bounded_broadcast
from flowlens.sources.sinks import materialize, parquet_sink
from flowlens.sources.tables import parquet_scan

log = logging.getLogger(__name__)

_COMPLETE = " AND ".join(f"{c} IS NOT NULL" for c in CLEANED_FEATURES)

# Class sizes through rebalancing and the stratified split (benign capped at 200,000;
# test size ceil(0.2 n); train rows by floor share plus largest remainder).
_SPLIT_SIZES_SQL = f"""
WITH cleaned AS ({CLEANED_FLOWS_SQL}),
fv AS (SELECT CAST(label <> 'BENIGN' AS INTEGER) AS y FROM cleaned
       WHERE label IS NOT NULL AND {_COMPLETE}),
modelled AS (SELECT y, count(*) AS m FROM fv GROUP BY y),
reb AS (SELECT y, m, CASE WHEN y = 0 THEN least(m, 200000) ELSE m END AS n_c FROM modelled),
tot AS (SELECT sum(n_c) AS n, sum(n_c) - CAST(ceil(sum(n_c) * 2 / 10.0) AS BIGINT) AS t FROM reb),
base AS (SELECT y, m, n_c, n, t, (t * n_c) // n AS fl, (t * n_c) % n AS rem FROM reb, tot),
ranked AS (SELECT *, row_number() OVER (ORDER BY rem DESC, y) AS rk,
                  t - sum(fl) OVER () AS spare FROM base)
SELECT y, m, n_c, fl + CASE WHEN rk <= spare THEN 1 ELSE 0 END AS train FROM ranked
"""

# Balanced weights of the training rows per class.
CLASS_WEIGHTS_SQL = f"""
WITH s AS ({_SPLIT_SIZES_SQL})
SELECT CAST(y AS INTEGER) AS y, CAST(train AS BIGINT) AS rows,
       sum(train) OVER () * 1.0 / (count(*) OVER () * train) AS weight
FROM s WHERE train > 0
"""

# Rows, columns and attack rate per stage, from the same class sizes.
STAGE_SHAPES_SQL = f"""
WITH s AS ({_SPLIT_SIZES_SQL}),
c AS ({CLEANED_FLOWS_SQL})
SELECT 'loaded' AS stage, CAST(count(*) AS BIGINT) AS rows, 58 AS columns,
       CAST(NULL AS DOUBLE) AS attack_rate FROM flow_records
UNION ALL SELECT 'cleaned', CAST(count(*) AS BIGINT), 49, CAST(NULL AS DOUBLE) FROM c
UNION ALL SELECT 'modelled', CAST(sum(m) AS BIGINT), 42, sum(m * y) * 1.0 / sum(m) FROM s
UNION ALL SELECT 'rebalanced', CAST(sum(n_c) AS BIGINT), 42, sum(n_c * y) * 1.0 / sum(n_c) FROM s
UNION ALL SELECT 'train', CAST(sum(train) AS BIGINT), 42, sum(train * y) * 1.0 / sum(train) FROM s
UNION ALL SELECT 'test', CAST(sum(n_c - train) AS BIGINT), 42,
                 sum((n_c - train) * y) * 1.0 / sum(n_c - train) FROM s
"""

# Model rows merged by equal features, without those that contradict each other.
DISTINCT_MODEL_ROWS_SQL = f"""
SELECT min(flow_id) AS flow_id, CAST(max(label <> 'BENIGN') AS INTEGER) AS y, count(*) AS rows
FROM ({CLEANED_FLOWS_SQL}) WHERE label IS NOT NULL AND {_COMPLETE}
GROUP BY {", ".join(f"{c} + 0" for c in CLEANED_FEATURES)}
HAVING min(label <> 'BENIGN') = max(label <> 'BENIGN')
"""

BENIGN_CAP = 200_000
SAMPLE_CAP = 2_000
# Feature rows of this number, about 40 MB, may be sent to every executor.
MAX_BROADCAST_GROUPS = 100_000


def feature_names(spark: SparkSession, root: str) -> list[str]:
    return numeric_columns(cleaned_flows(spark, root))


def feature_vectors(spark: SparkSession, root: str, names: Sequence[str] | None = None) -> DataFrame:
    """Labelled cleaned flows with all features (or ``names``) present, packed with the target y."""
    cleaned = cleaned_flows(spark, root)
    return X.assemble_features(cleaned, names or numeric_columns(cleaned))


def distinct_model_rows(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Model rows merged by equal features, so that no flow can sit in both train and test rows.

    Rows with equal features but both targets are left out and saved as ``contradictory``
    below ``out_dir``.
    """
    target = out_dir or run_dir(spark, "distinct_model_rows")
    vectors = feature_vectors(spark, root)
    parquet_sink(X.merge_equal_rows(vectors), f"{target}/groups")
    groups = parquet_scan(spark, f"{target}/groups")
    mixed = groups.where("mixed is not null").select(F.col("mixed").alias("features"))
    parquet_sink(vectors.join(bounded_broadcast(mixed, MAX_BROADCAST_GROUPS), "features", "left_semi"), f"{target}/contradictory")
    return groups.where("mixed is null").drop("mixed")


def rebalanced(
    spark: SparkSession, root: str, cap: int = BENIGN_CAP, seed: int = 42, names: Sequence[str] | None = None
) -> DataFrame:
    """Feature vectors with benign rows capped at ``cap`` by seeded choice; attacks kept."""
    return S.cap_groups(feature_vectors(spark, root, names), "y", cap, seed, "downsample", only=[0])


def downsample_benign(spark: SparkSession, root: str) -> DataFrame:
    """Flow id and target of the rebalanced rows; logs rows kept and attack rate."""
    kept = materialize(rebalanced(spark, root).select(FLOW_ID, "y"), "downsample_benign")
    shape = kept.agg(F.count(F.lit(1)).alias("rows"), F.avg("y").alias("rate")).first()
    log.info("rebalanced rows kept: %s, attack rate %s", shape["rows"], shape["rate"])
    return kept


def split_rows(
    spark: SparkSession, root: str, cap: int = BENIGN_CAP, seed: int = 42, names: Sequence[str] | None = None
) -> DataFrame:
    """Rebalanced rows with ``split`` 80/20 stratified by class.

    Only the kept rows are written, once; the split is worked out from their ids and classes
    whenever it is read, and copies of a row that may change places are equal.
    """
    rows = materialize(rebalanced(spark, root, cap, seed, names), "rebalanced")
    return S.stratified_split(rows, "y", 0.2, seed)


def stratified_split(spark: SparkSession, root: str) -> DataFrame:
    return split_rows(spark, root).select(FLOW_ID, "y", "split")


def train_folds(spark: SparkSession, root: str, k: int = 5, seed: int = 42) -> DataFrame:
    """Scaled training rows with their fold (folds depend only on flow_id and class)."""
    train = scaled_splits(spark, root).filter(F.col("split") == "train")
    return S.stratified_folds(train, "y", k, seed)


def stratified_folds(spark: SparkSession, root: str) -> DataFrame:
    """Folds depend only on ids and classes, so no feature is read or scaled."""
    train = split_rows(spark, root).where("split = 'train'").select(FLOW_ID, "y")
    return S.stratified_folds(train).select(FLOW_ID, "y", "fold")


def standardize_features(spark: SparkSession, root: str) -> DataFrame:
    """Every feature vector centred and scaled by the population std over all rows."""
    vectors = feature_vectors(spark, root)
    width = len(feature_names(spark, root))
    means, scales = X.fit_scaler(vectors, width)
    return X.apply_scaler(vectors, means, scales).select(FLOW_ID, "y", "scaled")


def scaled_splits(spark: SparkSession, root: str) -> DataFrame:
    """Split rows scaled with statistics of the training rows only, saved."""
    rows = split_rows(spark, root)
    width = len(feature_names(spark, root))
    means, scales = X.fit_scaler(rows.filter(F.col("split") == "train"), width)
    scaled = X.apply_scaler(rows, means, scales)
    return materialize(scaled.select(FLOW_ID, "label", "y", "split", "scaled"), "scaled_splits")


def standardize_by_train(spark: SparkSession, root: str) -> DataFrame:
    return scaled_splits(spark, root).select(FLOW_ID, "y", "split", "scaled")


def class_weights_of(train: DataFrame, y: str = "y") -> DataFrame:
    """Balanced weights: total rows / (classes present x class rows)."""
    sizes = train.groupBy(col(y)).agg(F.count(F.lit(1)).alias("rows"))
    # One row per class, so the global window covers two rows.
    total = F.sum("rows").over(Window.partitionBy())
    classes = F.count(F.lit(1)).over(Window.partitionBy())
    return sizes.select(
        col(y).cast("int").alias("y"),
        F.col("rows").cast("long"),
        (total / (classes * F.col("rows"))).alias("weight"),
    )


def class_weights(spark: SparkSession, root: str) -> DataFrame:
    return class_weights_of(split_rows(spark, root).filter(F.col("split") == "train"))


def sample_rows(spark: SparkSession, root: str, cap: int = SAMPLE_CAP, seed: int = 1) -> DataFrame:
    """Up to ``cap`` seeded-random cleaned rows per label (all columns kept)."""
    labelled = cleaned_flows(spark, root).filter(col(LABEL).isNotNull())
    return S.cap_groups(labelled, LABEL, cap, seed, "per-label")


def sample_per_label(spark: SparkSession, root: str) -> DataFrame:
    return sample_rows(spark, root).select(FLOW_ID, LABEL)


def sample_projection_features(spark: SparkSession, root: str) -> DataFrame:
    """The per-label sample's complete rows, scaled on the sample itself."""
    sample = sample_rows(spark, root)
    names = numeric_columns(sample)
    vectors = materialize(X.assemble_features(sample, names), "projection_sample")
    means, scales = X.fit_scaler(vectors, len(names))
    return X.apply_scaler(vectors, means, scales).select(FLOW_ID, "label", "scaled")


def stage_shapes(spark: SparkSession, root: str) -> DataFrame:
    """Rows, columns and attack rate from raw flows to the train and test sets."""
    raw = raw_flows(spark, root)
    cleaned = cleaned_flows(spark, root)
    width = len(numeric_columns(cleaned))
    vectors = materialize(feature_vectors(spark, root), "stage_vectors")
    rebal = S.cap_groups(vectors, "y", BENIGN_CAP, 42, "downsample", only=[0])
    rebal = materialize(rebal, "stage_rebalanced")
    split = materialize(S.stratified_split(rebal, "y", 0.2, 42), "stage_split")
    rows = []
    rows.append(("loaded", raw.count(), len(raw.columns), None))
    rows.append(("cleaned", cleaned.count(), len(cleaned.columns), None))
    for stage, df in (("modelled", vectors), ("rebalanced", rebal)):
        r = df.agg(F.count(F.lit(1)), F.avg("y")).first()
        rows.append((stage, r[0], width, r[1]))
    per_split = {r["split"]: r for r in split.groupBy("split").agg(
        F.count(F.lit(1)).alias("n"), F.avg("y").alias("rate")).collect()}
    for stage in ("train", "test"):
        r = per_split.get(stage)
        rows.append((stage, r["n"] if r else 0, width, r["rate"] if r else None))
    return spark.createDataFrame(rows, "stage string, rows bigint, columns int, attack_rate double")


def pca_fit(scaled: DataFrame, width: int, k: int = 2):
    cov = X.covariance(scaled, width)
    comps, values = X.principal_components(cov, k)
    return comps, values, float(cov.trace())


def pca_components(spark: SparkSession, root: str) -> DataFrame:
    """The top two principal directions of the standardized features."""
    scaled = standardize_features(spark, root)
    width = len(feature_names(spark, root))
    comps, values, trace = pca_fit(scaled, width)
    rows = [
        (c + 1, j + 1, float(comps[c, j]), float(values[c]), float(values[c] / trace) if trace else None)
        for c in range(len(values))
        for j in range(width)
    ]
    return spark.createDataFrame(
        rows, "component int, position int, loading double, variance double, explained double"
    )


def pca_projection(spark: SparkSession, root: str) -> DataFrame:
    """Every model row's scores on the top two principal components."""
    scaled = standardize_features(spark, root)
    width = len(feature_names(spark, root))
    comps, _, _ = pca_fit(scaled, width)
    return scaled.select(
        FLOW_ID,
        "y",
        X.dot(F.col("scaled"), comps[0]).alias("pc1"),
        X.dot(F.col("scaled"), comps[1]).alias("pc2"),
    )
