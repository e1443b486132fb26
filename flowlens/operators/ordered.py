"""Exact running totals in a global order, without one task per group.

A window ``partitionBy(group).orderBy(key)`` sends every row of a group to one
task.  When one group holds most of the rows (benign traffic does) that task
holds most of the table.  Here the rows are range-partitioned on
``(group, key)`` instead, so a hot group is spread over many partitions; each
partition computes its local running total, a small table of per-partition
totals gives each partition its offset, and a broadcast join adds the offset.
The result equals the single-window running total exactly.

The range partitioner's bounds come from a sample, and a plan that reads the
range-partitioned rows in two branches (local sums and per-partition totals)
may build two exchanges with two different samples.  The rows are therefore
written once with their partition number to the shared checkpoint folder and
both branches read that copy; this also scans the input only once and keeps
the numbers stable when an executor is lost.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from flowlens.functions.columns import col
from flowlens.session import shared_dir

PART = "_range_part"


def range_partitions(df: DataFrame, requested: int | None = None) -> int:
    if requested:
        return requested
    conf = df.sparkSession.conf.get("spark.sql.shuffle.partitions", "200")
    return max(int(conf), 1)


def running_totals(
    df: DataFrame,
    group_cols: Sequence[str],
    order_cols: Sequence[Column],
    weights: dict[str, Column],
    partitions: int | None = None,
) -> DataFrame:
    """Add, for every weight ``w``, ``<w>_before`` and ``<w>_upto``.

    ``<w>_before`` sums the weight of the rows that come strictly earlier in
    ``order_cols`` within the row's group; ``<w>_upto`` includes the row.
    Rows that tie on ``order_cols`` are still counted one after the other, so
    with a weight of 1 ``_upto`` is the row number.  Also adds ``<w>_group``,
    the group's total.
    """
    n_parts = range_partitions(df, partitions)
    group = [col(g) for g in group_cols]
    shared_dir(df.sparkSession)
    ranged = (
        df.repartitionByRange(n_parts, *group, *order_cols)
        .withColumn(PART, F.spark_partition_id())
        .checkpoint(eager=True)
    )
    local_w = (
        Window.partitionBy(F.col(PART), *group)
        .orderBy(*order_cols)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    local = ranged.select(
        "*", *[F.sum(w).over(local_w).alias(f"_{name}_local") for name, w in weights.items()]
    )
    # One row per (range partition, group): at most partitions x groups rows.
    totals = ranged.groupBy(F.col(PART), *group).agg(
        *[F.sum(w).alias(f"_{name}_part") for name, w in weights.items()]
    )
    before_w = Window.partitionBy(*group).orderBy(F.col(PART)).rowsBetween(
        Window.unboundedPreceding, -1
    )
    whole_w = Window.partitionBy(*group)
    offsets = totals.select(
        F.col(PART),
        *group,
        *[
            F.coalesce(F.sum(f"_{name}_part").over(before_w), F.lit(0)).alias(f"_{name}_offset")
            for name in weights
        ],
        *[F.sum(f"_{name}_part").over(whole_w).alias(f"{name}_group") for name in weights],
    )
    joined = local.join(F.broadcast(offsets), on=[PART, *group_cols], how="inner")
    out = []
    for name, w in weights.items():
        upto = F.col(f"_{name}_offset") + F.col(f"_{name}_local")
        out.append(upto.alias(f"{name}_upto"))
        out.append((upto - w).alias(f"{name}_before"))
    drop = [PART] + [f"_{n}_local" for n in weights] + [f"_{n}_offset" for n in weights]
    return joined.select("*", *out).drop(*drop)
