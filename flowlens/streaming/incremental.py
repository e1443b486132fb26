"""Incremental batch jobs: ingest capture files as they arrive, and keep the
current detector score per flow as batches of scores come in.

Both keep their progress in tables next to their output so any run can stop
at any point and the next run continues without loss or duplicates.
"""

from __future__ import annotations

import logging
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flowlens.operators.detectors import latest_scores
from flowlens.session import run_dir
from flowlens.sources import captures as K
from flowlens.sources.sinks import read_saved
from flowlens.sources.tables import CAPTURE_LINES, DETECTOR_SCORES, read_table
from flowlens.streaming.jobs import latest_version

log = logging.getLogger(__name__)

# The latest row per flow and detector, ties to the larger score_id.
LATEST_DETECTOR_SCORES_SQL = """
SELECT flow_id, detector, score_id, score, scored_at FROM (
  SELECT *, row_number() OVER (PARTITION BY flow_id, detector
                               ORDER BY scored_at DESC, score_id DESC) AS rn
  FROM detector_scores) WHERE rn = 1
"""

# New files whose names exceed this many in one run are left for the next run.
FILES_PER_RUN = 1_000


def committed_runs(spark: SparkSession, table_dir: str) -> DataFrame | None:
    """The registry: one row per ingested file with the run that committed it."""
    return read_saved(spark, f"{table_dir}/registry")


def ingest_new_files(
    lines: DataFrame, table_dir: str, max_files: int = FILES_PER_RUN
) -> int:
    """One run: parse up to ``max_files`` files not yet in the registry.

    The run's rows are written to ``flows/run=<id>`` (and bad lines to
    ``rejects/run=<id>``) before its files are added to the registry.  Every
    attempt has an id of its own, so what a stopped run leaves behind is never
    committed.  Returns the number of files ingested.
    """
    spark = lines.sparkSession
    registry = committed_runs(spark, table_dir)
    files = lines.select("file_path").where("file_path is not null").distinct()
    if registry is not None:
        files = files.join(registry.select("file_path"), "file_path", "left_anti")
    # File names only: the list of arriving files is metadata, not data.
    new = [r.file_path for r in files.orderBy("file_path").limit(max_files).collect()]
    if not new:
        return 0
    # A letter first: partition values that look like numbers are read as numbers.
    run = f"r{uuid.uuid4().hex}"
    # Literal names reach the scan, which skips row groups of other files.
    flows, rejects = K.parse_capture_lines(lines.where(F.col("file_path").isin(new)))
    flows.write.parquet(f"{table_dir}/flows/run={run}")
    rejects.write.parquet(f"{table_dir}/rejects/run={run}")
    # One file, so the registry has all names of the run or none.
    chosen = spark.createDataFrame([(p, run) for p in new], "file_path string, run string")
    chosen.coalesce(1).write.mode("append").parquet(f"{table_dir}/registry")
    log.info("run %s ingested %s files", run, len(new))
    return len(new)


def ingested_flows(spark: SparkSession, table_dir: str) -> DataFrame:
    """The flow table: rows of committed runs only, none before the first."""
    registry = committed_runs(spark, table_dir)
    if registry is None:
        columns = [("line_id", "bigint"), ("meta_source", "string"), *K.FLOW_COLUMNS]
        return spark.createDataFrame([], ", ".join(f"{name} {kind}" for name, kind in columns))
    flows = spark.read.parquet(f"{table_dir}/flows")
    return flows.join(registry.select("run").distinct(), "run", "left_semi").drop("run")


def capture_ingest_incremental(
    spark: SparkSession, root: str, out_dir: str | None = None, files_per_run: int = FILES_PER_RUN
) -> DataFrame:
    """Ingest capture files run after run until no new file remains."""
    target = out_dir or run_dir(spark, "capture_ingest_incremental")
    lines = read_table(spark, root, CAPTURE_LINES)
    while ingest_new_files(lines, target, files_per_run):
        pass
    return ingested_flows(spark, target)


def merge_latest(current: DataFrame | None, batch: DataFrame) -> DataFrame:
    """Merge a batch of scores into the current table by (flow_id, detector).

    The latest ``scored_at`` wins, ties to the larger ``score_id``; a NULL
    score is kept.  Taking a maximum is idempotent and order-free, so a batch
    applied twice, or batches applied in any order, give the same table.
    """
    cols = ["flow_id", "detector", "score_id", "score", "scored_at"]
    rows = batch.select(*cols)
    if current is not None:
        rows = current.select(*cols).unionByName(rows)
    return latest_scores(rows)


def apply_score_batch(batch: DataFrame, table_dir: str, version: int) -> None:
    """Write version ``version`` of the current-score table: the previous one merged with ``batch``."""
    spark = batch.sparkSession
    current = latest_version(spark, table_dir, before=version)
    merged = merge_latest(current, batch)
    (
        merged.withColumn("version", F.lit(version).cast("long"))
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("version")
        .parquet(table_dir)
    )


def latest_detector_scores(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Apply the scores day by day of ``scored_at`` and return the current table."""
    target = out_dir or run_dir(spark, "latest_detector_scores")
    scores = read_table(spark, root, DETECTOR_SCORES)
    days = [r[0] for r in scores.select(F.to_date("scored_at").alias("d")).distinct().orderBy("d").collect()]
    for version, day in enumerate(days):
        apply_score_batch(scores.filter(F.to_date("scored_at") == F.lit(day)), f"{target}/table", version)
    table = latest_version(spark, f"{target}/table")
    return (scores if table is None else table).select("flow_id", "detector", "score_id", "score", "scored_at")
