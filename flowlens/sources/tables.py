"""Readers for the flow tables kept as one Parquet dataset per table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

FLOW_RECORDS = "flow_records"
CAPTURE_LINES = "capture_lines"
DETECTOR_SCORES = "detector_scores"
CAPTURE_FILES = "capture_files"
FOREST_NODES = "forest_nodes"


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read table ``name`` from folder ``root`` (``<root>/<name>.parquet``)."""
    return spark.read.parquet(table_path(root, name))


def parquet_scan(spark: SparkSession, path: str) -> DataFrame:
    """Reload a saved table (a Parquet folder or file)."""
    return spark.read.parquet(path)
