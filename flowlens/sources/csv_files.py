"""Reading a folder of raw capture CSV files.

The files are read as text lines (Spark splits large files across tasks),
each line tagged with its file; the first line of every file is found as the
first row of the split that starts at byte 0.  The lines then go through the
same header-aware parser as stored capture lines, so padded or repeated
header names, reordered or missing columns, repeated header lines and
missing-value tokens are handled identically.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flowlens.sources import captures as K


def file_lines(spark: SparkSession, folder: str, pattern: str = "*.csv") -> DataFrame:
    """``(line_id, file_path, line_no, line)`` for every line of the matching files.

    ``line_no`` is 1 for a file's first line and 2 for every other line (their
    order is not needed: repeated headers are recognized by content).
    ``line_id`` identifies a line within this read; save the parsed table
    once if a stable id is needed.
    """
    raw = spark.read.text(f"{folder.rstrip('/')}/{pattern}").select(
        F.monotonically_increasing_id().alias("line_id"),
        F.url_decode(F.replace(F.col("_metadata.file_path"), F.lit("+"), F.lit("%2B"))).alias(
            "file_path"
        ),
        F.col("_metadata.file_block_start").alias("_block"),
        F.col("value").alias("line"),
    )
    firsts = raw.filter(F.col("_block") == 0).groupBy("file_path").agg(
        F.min("line_id").alias("_first")
    )
    # One row per file.
    side = K.bounded_broadcast(firsts, K.MAX_BROADCAST_HEADERS)
    return raw.join(side, "file_path").select(
        "line_id",
        "file_path",
        F.when(F.col("line_id") == F.col("_first"), F.lit(1)).otherwise(F.lit(2)).cast("long").alias(
            "line_no"
        ),
        "line",
    )


def csv_glob_scan(
    spark: SparkSession, folder: str, pattern: str = "*.csv", suffix: str = K.CAPTURE_SUFFIX
) -> tuple[DataFrame, DataFrame]:
    """Parse every matching capture file of ``folder`` into (flows, rejects),
    each flow tagged with its capture name (``meta_source``)."""
    return K.parse_capture_lines(file_lines(spark, folder, pattern), suffix=suffix)
