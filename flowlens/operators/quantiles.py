"""Exact and approximate quantiles by group.

Exact quartiles use linear interpolation between order statistics, the
definition of the usual data-frame ``describe`` (for [1, 2, 3, 10] the
quartiles are 1.75, 2.5 and 4.75).  Spark's ``percentile`` aggregate keeps
every distinct value of a group in one buffer; here values are first counted
per (group, value) - a map-side combined shuffle - and the order statistics
are found with the range-partitioned running total of
:mod:`flowlens.operators.ordered`, so no task ever holds a whole group.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flowlens.functions.columns import col
from flowlens.operators.ordered import running_totals

DEFAULT_PROBS = (0.25, 0.5, 0.75)


def exact_quantiles(
    long_df: DataFrame,
    group_cols: Sequence[str],
    value_col: str,
    probs: Sequence[float] = DEFAULT_PROBS,
    partitions: int | None = None,
) -> DataFrame:
    """Linear-interpolation quantiles of ``value_col`` per group.

    ``long_df`` has one row per observation; NULL values are ignored.
    Returns one row per group with ``n`` and ``q0, q1, ...`` for ``probs``.
    """
    counts = (
        long_df.filter(col(value_col).isNotNull())
        .groupBy(*[col(g) for g in group_cols], col(value_col).alias("_v"))
        .agg(F.count(F.lit(1)).alias("_cnt"))
    )
    ranked = running_totals(counts, group_cols, [F.col("_v")], {"c": F.col("_cnt")}, partitions)
    return pick_quantiles(ranked, group_cols, probs)


def pick_quantiles(ranked: DataFrame, group_cols: Sequence[str], probs: Sequence[float]) -> DataFrame:
    """The quantiles of counted values ``_v`` that already have running totals ``c_*`` per group."""
    # Target order statistics (0-based) per group and probability.
    groups = ranked.select(*[col(g) for g in group_cols], F.col("c_group").alias("n")).distinct()
    pos = F.col("p") * (F.col("n") - 1)
    tgt = (
        groups.select(
            "*", F.posexplode(F.array(*[F.lit(float(p)) for p in probs])).alias("q", "p")
        )
        .withColumn("_lo", F.floor(pos).cast("long"))
        .withColumn("_hi", F.least(F.floor(pos).cast("long") + 1, F.col("n") - 1))
        .withColumn("_frac", pos - F.floor(pos))
    )
    # Targets: groups x probabilities rows; groups are labels x columns.
    hit = ranked.join(F.broadcast(tgt), on=list(group_cols), how="inner").filter(
        ((F.col("c_before") <= F.col("_lo")) & (F.col("_lo") < F.col("c_upto")))
        | ((F.col("c_before") <= F.col("_hi")) & (F.col("_hi") < F.col("c_upto")))
    )
    lo_v = F.max(
        F.when((F.col("c_before") <= F.col("_lo")) & (F.col("_lo") < F.col("c_upto")), F.col("_v"))
    )
    hi_v = F.max(
        F.when((F.col("c_before") <= F.col("_hi")) & (F.col("_hi") < F.col("c_upto")), F.col("_v"))
    )
    per_q = hit.groupBy(*[col(g) for g in group_cols], "q", "n").agg(
        lo_v.alias("_vlo"), hi_v.alias("_vhi"), F.first("_frac").alias("_frac")
    )
    value = (F.col("_vlo") + F.col("_frac") * (F.col("_vhi") - F.col("_vlo"))).cast("double")
    return (
        per_q.groupBy(*[col(g) for g in group_cols], "n")
        .pivot("q", list(range(len(probs))))
        .agg(F.first(value))
        .select(
            *[col(g) for g in group_cols],
            "n",
            *[F.col(str(i)).alias(f"q{i}") for i in range(len(probs))],
        )
    )


def approx_quantiles(
    long_df: DataFrame,
    group_cols: Sequence[str],
    value_col: str,
    probs: Sequence[float] = DEFAULT_PROBS,
    accuracy: int = 10000,
) -> DataFrame:
    """Quantiles from Spark's mergeable sketch: rank error at most n / accuracy.

    Memory per group is bounded by ``accuracy``, whatever the group size.
    Each quantile is a value of the group.
    """
    qs = F.percentile_approx(
        col(value_col).cast("double"), [float(p) for p in probs], accuracy
    )
    return (
        long_df.filter(col(value_col).isNotNull())
        .groupBy(*[col(g) for g in group_cols])
        .agg(F.count(F.lit(1)).alias("n"), qs.alias("_qs"))
        .select(
            *[col(g) for g in group_cols],
            "n",
            *[F.col("_qs")[i].alias(f"q{i}") for i in range(len(probs))],
        )
    )
