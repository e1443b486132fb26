"""Inputs shared by the jobs: the raw and the cleaned flow table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flowlens.operators.clean import clean_flows
from flowlens.sources.tables import CAPTURE_FILES, FLOW_RECORDS, read_table


def raw_flows(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, FLOW_RECORDS)


def cleaned_flows(spark: SparkSession, root: str) -> DataFrame:
    """The cleaning recipe applied lazily to ``flow_records``.

    Reports that start from cleaned flows fuse this projection and filter
    into their own scan, so only the columns they use are read.
    """
    return clean_flows(raw_flows(spark, root))


def capture_files(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, CAPTURE_FILES)


def capture_days(spark: SparkSession, root: str) -> DataFrame:
    """One weekday per capture name (capture_files is one row per capture)."""
    return capture_files(spark, root).groupBy("meta_source").agg(F.min("day_name").alias("day_name"))


def last_capture_day(spark: SparkSession, root: str) -> str | None:
    """The weekday whose captures end last (ties to the smaller day name)."""
    last = (
        capture_files(spark, root)
        .groupBy("day_name")
        .agg(F.max("window_end").alias("_end"))
        .orderBy(F.col("_end").desc(), F.col("day_name"))
        .first()
    )
    return last["day_name"] if last is not None else None
