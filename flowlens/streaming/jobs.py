"""Streaming versions of the ingest, cleaning, counting and scoring jobs.

Every job reads a table folder as a file stream, keeps its progress in a
checkpoint below the shared folder and writes to a sink that is exactly once
across stops and restarts:

* stateless jobs (cleaning, scoring) append to a Parquet file sink, whose
  commit log makes a replayed micro-batch invisible twice;
* the running counts keep one state row per (capture, label) in the state
  store and merge each micro-batch's updated rows into a versioned table, so
  replaying a batch rewrites the same version;
* capture-line parsing keeps each file's header in a small table and writes each
  micro-batch to a partition of its own, which a replay replaces.

``trigger(availableNow=True)`` processes what has landed and stops, which is
how a scheduled job drains a landing folder; the same queries run
continuously with a processing-time trigger.
"""

from __future__ import annotations

import os
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flowlens.functions.columns import LABEL
from flowlens.operators.clean import clean_flows
from flowlens.plans.cleaning import CLEANED_FLOWS_SQL
from flowlens.session import run_dir
from flowlens.sources import captures as K
from flowlens.sources.sinks import read_saved
from flowlens.sources.tables import CAPTURE_LINES, FLOW_RECORDS, FOREST_NODES, read_table, table_path


# Cleaned flows counted per capture and label (NULL label is its own group).
STREAM_LABEL_COUNTS_SQL = f"""
WITH cleaned AS ({CLEANED_FLOWS_SQL})
SELECT meta_source, label, count(*) AS rows FROM cleaned GROUP BY meta_source, label
"""


def stream_table(spark: SparkSession, root: str, name: str, max_files: int | None = None) -> DataFrame:
    """Read table ``name`` under ``root`` as a file stream with the table's schema.

    A table stored as a folder is streamed as the folder; a table stored as a
    single file is picked out of ``root`` by name.
    """
    schema = read_table(spark, root, name).schema
    reader = spark.readStream.schema(schema)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    path = table_path(root, name)
    if "://" not in path and os.path.isfile(path):
        return reader.option("pathGlobFilter", os.path.basename(path)).parquet(os.path.dirname(path))
    return reader.parquet(path)


def drain(query) -> None:
    """Wait for an available-now query and surface its failure."""
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def append_stream(df: DataFrame, sink: str, checkpoint: str) -> None:
    """Append a stateless stream to a Parquet folder, exactly once."""
    query = (
        df.writeStream.format("parquet")
        .outputMode("append")
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start(sink)
    )
    drain(query)


def stream_clean_flows(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Clean flow rows as they land and append them to the cleaned table.

    Cleaning is row-local (no lateness, no state), so every row is kept
    whatever its arrival time.
    """
    target = out_dir or run_dir(spark, "stream_clean_flows")
    cleaned = clean_flows(stream_table(spark, root, FLOW_RECORDS))
    append_stream(cleaned, f"{target}/cleaned", f"{target}/checkpoint")
    return spark.read.parquet(f"{target}/cleaned")


def stream_iforest_scores(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Clean arriving flows and score them with the stored forest."""
    from flowlens.plans.models import stored_forest_scores

    target = out_dir or run_dir(spark, "stream_iforest_scores")
    nodes = read_table(spark, root, FOREST_NODES)
    scored = stored_forest_scores(clean_flows(stream_table(spark, root, FLOW_RECORDS)), nodes)
    append_stream(scored, f"{target}/scores", f"{target}/checkpoint")
    return spark.read.parquet(f"{target}/scores")


def merge_into_versions(table_dir: str, keys: Sequence[str]):
    """A foreachBatch function replacing rows by key in a versioned table.

    Version ``b`` is version ``b-1`` with the batch's keys replaced by the
    batch's rows.  Replaying batch ``b`` after a failure rewrites the same
    version, so the result is exactly once.  NULL keys match NULL keys.
    """

    def merge(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        current = latest_version(spark, table_dir, before=batch_id)
        updated = batch.select(*batch.columns)
        if current is not None:
            cond = None
            for k in keys:
                c = current[k].eqNullSafe(updated[k])
                cond = c if cond is None else cond & c
            kept = current.join(updated, cond, "left_anti")
            updated = kept.unionByName(updated)
        (
            updated.withColumn("version", F.lit(batch_id).cast("long"))
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy("version")
            .parquet(table_dir)
        )

    return merge


def latest_version(spark: SparkSession, table_dir: str, before: int | None = None) -> DataFrame | None:
    """The newest version of a versioned table (optionally older than ``before``)."""
    table = read_saved(spark, table_dir)
    if table is None:
        return None
    if before is not None:
        table = table.filter(F.col("version") < before)
    newest = table.agg(F.max("version")).first()[0]
    if newest is None:
        return None
    return table.filter(F.col("version") == newest).drop("version")


def stream_label_counts(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Running flow counts per capture and label, updated as cleaned rows arrive."""
    target = out_dir or run_dir(spark, "stream_label_counts")
    counts = (
        clean_flows(stream_table(spark, root, FLOW_RECORDS))
        .groupBy("meta_source", LABEL)
        .agg(F.count(F.lit(1)).alias("rows"))
    )
    query = (
        counts.writeStream.outputMode("update")
        .option("checkpointLocation", f"{target}/checkpoint")
        .foreachBatch(merge_into_versions(f"{target}/counts", ["meta_source", LABEL]))
        .trigger(availableNow=True)
        .start()
    )
    drain(query)
    table = latest_version(spark, f"{target}/counts")
    if table is None:  # no cleaned row has arrived yet
        return spark.createDataFrame([], f"meta_source string, {LABEL} string, rows long")
    return table.select("meta_source", LABEL, "rows")


def _parse_into(target: str):
    """A foreachBatch function that parses capture lines into tables below ``target``.

    The header of each new file is kept in a small table, which later batches join their lines
    with, so the lines of one file stay spread over tasks.  Each batch has a partition of its
    own in every table; a batch that runs again replaces it.
    """

    def save(table: DataFrame, name: str, batch_id: int) -> None:
        writer = table.withColumn("batch", F.lit(batch_id).cast("long")).write.mode("overwrite")
        writer.option("partitionOverwriteMode", "dynamic").partitionBy("batch").parquet(f"{target}/{name}")

    def parse(lines: DataFrame, batch_id: int) -> None:
        saved = read_saved(lines.sparkSession, f"{target}/headers")
        new = lines
        if saved is not None:
            known = saved.where(F.col("batch") < batch_id).select("file_path")
            new = lines.join(K.bounded_broadcast(known, K.MAX_BROADCAST_HEADERS), "file_path", "left_anti")
        layout = K.column_index(K.file_headers(new), [c for c, _ in K.FLOW_COLUMNS])
        save(layout, "headers", batch_id)
        headers = read_saved(lines.sparkSession, f"{target}/headers")
        if headers is None:  # an empty batch before any file
            return
        headers = K.bounded_broadcast(headers.where(F.col("batch") <= batch_id).drop("batch"), K.MAX_BROADCAST_HEADERS)
        flows, rejects = K.parse_with_headers(lines.join(headers, "file_path"))
        save(flows, "flows", batch_id)
        save(rejects, "rejects", batch_id)

    return parse


def stream_capture_ingest(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Parse capture lines arriving as a stream into the typed flow table.

    A file's header arrives before its data and is kept, so lines of later micro-batches are
    parsed with it, also after a restart with the same ``out_dir``.  Lines with a wrong field
    count go to the table ``rejects`` beside the flows.
    """
    target = out_dir or run_dir(spark, "stream_capture_ingest")
    query = (
        stream_table(spark, root, CAPTURE_LINES)
        .writeStream.option("checkpointLocation", f"{target}/checkpoint")
        .foreachBatch(_parse_into(target))
        .trigger(availableNow=True)
        .start()
    )
    drain(query)
    flows = read_saved(spark, f"{target}/flows")
    if flows is None:  # no data line has arrived yet
        columns = ", ".join(f"{name} {kind}" for name, kind in K.FLOW_COLUMNS)
        return spark.createDataFrame([], f"line_id long, meta_source string, {columns}")
    return flows.drop("batch")
