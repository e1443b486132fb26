"""Further detectors on the project's training rows, and a saved detector for new captures."""

from __future__ import annotations

import json
import logging

from pyspark.ml.classification import RandomForestClassificationModel, RandomForestClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flowlens.functions.columns import FLOW_ID, LABEL
from flowlens.operators import autoencoder as A
from flowlens.operators import logistic as L
from flowlens.operators import metrics as M
from flowlens.operators.profile import canonical_labels
from flowlens.plans.common import raw_flows
from flowlens.plans.ingest import raw_to_cleaned
from flowlens.plans.modelling import feature_names, scaled_splits, split_rows
from flowlens.session import run_dir
from flowlens.sources.captures import bounded_broadcast
from flowlens.sources.sinks import parquet_sink
from flowlens.sources.tables import parquet_scan

log = logging.getLogger(__name__)

# Label spellings up to this number are sent to every task.
MAX_LABELS = 100_000

# Features that capture files lack, all of them or some.
NOT_IN_FILES = ("src_port", "protocol", "bwd_iat_std")
# Capture files name two features differently.
FILE_NAMES = {
    "total_length_of_fwd_packets": "total_length_fwd_packets",
    "total_length_of_bwd_packets": "total_length_bwd_packets",
}


def train_detector(spark: SparkSession, root: str, path: str) -> None:
    """Fit the attack detector on the features that capture files have, and save it at ``path``."""
    names = [name for name in feature_names(spark, root) if name not in NOT_IN_FILES]
    train = split_rows(spark, root, names=names).where("split = 'train'")
    L.fit_detector(train, names).save(spark, path)


def score_new_captures(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Train and save the detector, load it again and score the flows of new capture files."""
    target = out_dir or run_dir(spark, "score_new_captures")
    train_detector(spark, root, f"{target}/detector")
    flows = raw_to_cleaned(spark, root, f"{target}/flows").withColumnsRenamed(FILE_NAMES)
    scored = L.Detector.load(spark, f"{target}/detector").score(flows)
    parquet_sink(scored.select("line_id", "meta_source", "score", "pred"), f"{target}/scores")
    return parquet_scan(spark, f"{target}/scores")


def random_forest_baseline(
    spark: SparkSession, root: str, trees: int = 50, depth: int = 10, seed: int = 42, out_dir: str | None = None
) -> DataFrame:
    """A random forest fitted on the training rows, saved, loaded again and run on the test rows.

    Classes are weighted to equal sums.  The forest, the test scores and the table of
    precision, recall, F1 and PR-AUC are saved below ``out_dir``.
    """
    target = out_dir or run_dir(spark, "random_forest_baseline")
    rows = split_rows(spark, root).select(FLOW_ID, "y", "split", array_to_vector("features").alias("packed"))
    train = L.with_balanced_weights(rows.where("split = 'train'"))
    forest = RandomForestClassifier(
        featuresCol="packed", labelCol="y", weightCol="w", numTrees=trees, maxDepth=depth, seed=seed, maxMemoryInMB=512
    )
    forest.fit(train).write().overwrite().save(f"{target}/forest")
    scored = RandomForestClassificationModel.load(f"{target}/forest").transform(rows.where("split = 'test'"))
    scored = scored.withColumn("score", vector_to_array("probability")[1])
    parquet_sink(scored.select(FLOW_ID, "y", "score", (F.col("score") > 0.5).cast("int").alias("pred")), f"{target}/scores")
    scores = parquet_scan(spark, f"{target}/scores")
    parquet_sink(M.comparison(scores.withColumn("model", F.lit("Random Forest")), "model"), f"{target}/metrics")
    log.info("random forest: %s", json.dumps([r.asDict() for r in parquet_scan(spark, f"{target}/metrics").collect()]))
    return scores


def autoencoder_baseline(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """An autoencoder fitted on the benign training rows, saved, loaded again and run on the test rows.

    The network, the errors and their PR-AUC are saved below ``out_dir``.
    """
    target = out_dir or run_dir(spark, "autoencoder_baseline")
    rows = scaled_splits(spark, root)
    benign = rows.where("split = 'train' and y = 0")
    A.save_network(spark, A.fit_autoencoder(benign, len(feature_names(spark, root))), f"{target}/network")
    net = A.load_network(spark, f"{target}/network")
    errors = rows.where("split = 'test'").select(FLOW_ID, "y", A.reproduction_error(net, F.col("scaled")).alias("error"))
    parquet_sink(errors, f"{target}/errors")
    saved = parquet_scan(spark, f"{target}/errors")
    scored = saved.select(F.lit("Autoencoder").alias("model"), "y", F.col("error").alias("score"))
    parquet_sink(M.average_precision(scored, "model"), f"{target}/metrics")
    log.info("autoencoder: %s", json.dumps([r.asDict() for r in parquet_scan(spark, f"{target}/metrics").collect()]))
    return saved


def attack_type_classifier(
    spark: SparkSession, root: str, trees: int = 50, depth: int = 10, seed: int = 42, out_dir: str | None = None
) -> DataFrame:
    """A random forest that names the attack type (or benign) of every test row.

    All spellings of a label are one class, and classes are weighted to equal sums, so rare
    attacks count as much as benign traffic.  The forest with its class names, the named test
    rows and the table of precision, recall, F1 and rows per class are saved below ``out_dir``.
    """
    target = out_dir or run_dir(spark, "attack_type_classifier")
    # One row per label spelling.
    names = bounded_broadcast(canonical_labels(raw_flows(spark, root)).select(LABEL, F.col("canonical").alias("class")), MAX_LABELS)
    rows = split_rows(spark, root).join(names, LABEL).select(FLOW_ID, "class", "split", array_to_vector("features").alias("packed"))
    train = rows.where("split = 'train'")
    parquet_sink(train.select("class").distinct().agg(F.sort_array(F.collect_list("class")).alias("classes")), f"{target}/classes")
    classes = parquet_scan(spark, f"{target}/classes").first()["classes"]
    place = F.array_position(F.array(*[F.lit(c) for c in classes]), F.col("class")) - 1
    forest = RandomForestClassifier(
        featuresCol="packed", labelCol="place", weightCol="w", numTrees=trees, maxDepth=depth, seed=seed, maxMemoryInMB=512
    )
    fitted = forest.fit(L.with_balanced_weights(train, "class").withColumn("place", place.cast("double")))
    fitted.write().overwrite().save(f"{target}/forest")
    named = RandomForestClassificationModel.load(f"{target}/forest").transform(rows.where("split = 'test'"))
    predicted = F.array(*[F.lit(c) for c in classes])[F.col("prediction").cast("int")]
    parquet_sink(named.select(FLOW_ID, "class", predicted.alias("predicted")), f"{target}/named")
    saved = parquet_scan(spark, f"{target}/named")
    parquet_sink(M.per_class_report(saved), f"{target}/metrics")
    log.info("attack types: %s", json.dumps([r.asDict() for r in parquet_scan(spark, f"{target}/metrics").collect()]))
    return saved
