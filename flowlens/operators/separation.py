"""How the values of features differ between groups of rows, from exact ranks.

Both measures compare whole distributions: the chance that a value of one group
is larger than one of another, and the largest gap between two cumulative
shares.  Values are first counted per (feature, value, group); the shares come from
range-partitioned running totals, so neither a feature nor a group is ever
sorted in one task.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flowlens.functions.columns import BENIGN, LABEL, col, numeric_columns
from flowlens.operators.ordered import running_totals
from flowlens.operators.profile import long_values, moments
from flowlens.operators.quantiles import DEFAULT_PROBS, pick_quantiles


def _counted(df: DataFrame, names: Sequence[str], by: str) -> DataFrame:
    """``column, value, groups``: each distinct value once, with its rows per group.

    The list has one entry per group, so its length is the number of labels or captures.
    """
    present = long_values(df, names, [by]).where("value is not null")
    counts = present.groupBy("column", "value", col(by)).agg(F.count("*").alias("n"))
    return counts.groupBy("column", "value").agg(F.collect_list(F.struct(col(by), "n")).alias("groups"))


def _rows_of(groups: str, keep: Callable[[Column], Column]) -> Column:
    return F.aggregate(F.filter(groups, keep), F.lit(0).cast("long"), lambda total, g: total + g.n)


def attack_separation(df: DataFrame, names: Sequence[str] | None = None, label: str = LABEL, negative: str = BENIGN) -> DataFrame:
    """``label, column, attack_values, auc`` for each label but ``negative`` and each feature.

    ``auc`` is the share of pairs, one value of the label and one of ``negative``, in which
    the label's is larger; equal values count one half.  It is NULL where a side has no
    values.  NULL and NaN values and rows without a label are left out.
    """
    names = list(names) if names is not None else numeric_columns(df)
    labelled = df.where(col(label).isNotNull()).withColumnRenamed(label, "label")
    counted = _counted(labelled, names, "label")
    benign = _rows_of("groups", lambda g: g.label == negative)
    ranked = running_totals(counted.withColumn("benign", benign), ["column"], [F.col("value")], {"b": F.col("benign")})
    attacks = ranked.select("column", "benign", "b_before", "b_group", F.explode("groups").alias("g")).where(F.col("g.label") != negative)
    below = F.col("g.n") * (F.col("b_before") + F.col("benign") / 2)
    found = attacks.groupBy(F.col("g.label").alias("label"), "column").agg(
        F.sum("g.n").alias("attack_values"), F.sum(below).alias("below"), F.max("b_group").alias("benign_values")
    )
    every = labelled.where(F.col("label") != negative).select("label").distinct()
    every = every.select("label", F.explode(F.array(*map(F.lit, names))).alias("column"))
    pairs = F.col("attack_values").cast("double") * F.col("benign_values")
    return every.join(found, ["label", "column"], "left").select(
        "label", "column", F.coalesce("attack_values", F.lit(0)).cast("long").alias("attack_values"), F.try_divide("below", pairs).alias("auc")
    )


def group_behaviour(df: DataFrame, by: str, names: Sequence[str] | None = None) -> DataFrame:
    """Each feature's summary per group of ``by``, and its ``drift`` from all other groups.

    ``drift`` is the largest difference, over all numbers v, between the share of the group's
    values that are v or less and that share of all other groups' values; NULL where a side
    has none.  Between two values of a group only the others' share grows, so the difference
    is largest at a value of the group or right before one.
    """
    names = list(names) if names is not None else numeric_columns(df)
    whole = _counted(df, names, by).withColumn("all", _rows_of("groups", lambda g: F.lit(True)))
    ranked = running_totals(whole, ["column"], [F.col("value")], {"a": F.col("all")})
    own = ranked.select("column", "value", "a_before", "a_upto", "a_group", F.explode("groups").alias("g"))
    own = own.withColumns({by: F.col("g")[by], "held": F.col("g.n")}).drop("g")
    ranked = running_totals(own, ["column", by], [F.col("value")], {"c": F.col("held")})

    def gap(place: str) -> Column:
        others = F.try_divide(F.col(f"a_{place}") - F.col(f"c_{place}"), F.col("a_group") - F.col("c_group"))
        return F.abs(F.col(f"c_{place}") / F.col("c_group") - others)

    drift = ranked.groupBy("column", by).agg(F.max(F.greatest(gap("before"), gap("upto"))).alias("drift"))
    quartiles = pick_quantiles(ranked.withColumnRenamed("value", "_v"), ["column", by], DEFAULT_PROBS)
    keys = ["column", by]
    found = moments(df, names, [by]).join(quartiles, keys, "left").join(drift, keys, "left")
    return found.select(by, "column", "count", "mean", "std", "min", F.col("q0").alias("q25"), F.col("q1").alias("q50"), F.col("q2").alias("q75"), "max", "drift")
