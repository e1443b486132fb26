"""Profiling operators: shapes, missing cells, summaries, class balance,
distributions, correlations and outliers.

Each operator is one wide aggregate (a single scan with map-side partial
aggregation) or a short chain of them.  Scalars that a second pass needs
(means, standard deviations, ranges) are a single aggregated row brought to
the driver and used as literals, never the data itself.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from flowlens.functions.columns import (
    BENIGN,
    BOX_COLUMNS,
    FLOATING_TYPES,
    LABEL,
    PLOT_FEATURES,
    col,
    double_columns,
    is_floating,
    missing,
    nan_to_null,
    numeric_columns,
)
from flowlens.operators.quantiles import approx_quantiles, exact_quantiles

INF = float("inf")

# Kernel contributions further than this many bandwidths are below 1e-14.
KERNEL_REACH = 8.0


def long_values(df: DataFrame, names: Sequence[str], ids: Sequence[str] = ()) -> DataFrame:
    """Unpivot ``names`` into (ids..., column, value double); NaN becomes NULL."""
    typed = df.select(
        *[col(i) for i in ids],
        *[nan_to_null(col(n).cast("double")).alias(n) for n in names],
    )
    return typed.unpivot(list(ids), list(names), "column", "value")


def table_shape(df: DataFrame) -> tuple[int, int]:
    return df.count(), len(df.columns)


def type_name(data_type) -> str:
    """Spark's lower-case type name; both timestamp flavours read as 'timestamp'."""
    name = data_type.simpleString()
    return "timestamp" if name.startswith("timestamp") else name


def schema_info(df: DataFrame) -> DataFrame:
    """Position, name, Spark type and non-missing count of every column."""
    floating = set(double_columns(df))
    counts = df.agg(
        *[
            F.count_if(~missing(col(c), c in floating)).alias(f"c{i}")
            for i, c in enumerate(df.columns)
        ]
    )
    meta = [
        (i + 1, f.name, type_name(f.dataType), f"c{i}") for i, f in enumerate(df.schema.fields)
    ]
    stacked = F.explode(
        F.array(
            *[
                F.struct(
                    F.lit(pos).alias("position"),
                    F.lit(name).alias("name"),
                    F.lit(typ).alias("type"),
                    F.col(key).cast("long").alias("non_missing"),
                )
                for pos, name, typ, key in meta
            ]
        )
    )
    return counts.select(stacked.alias("s")).select("s.*")


def missing_counts(df: DataFrame) -> DataFrame:
    """Missing (NULL or NaN) cells per column, only columns with some."""
    floating = set(double_columns(df))
    agg = df.agg(
        *[F.count_if(missing(col(c), c in floating)).alias(f"c{i}") for i, c in enumerate(df.columns)]
    )
    stacked = F.explode(
        F.array(
            *[
                F.struct(F.lit(c).alias("column"), F.col(f"c{i}").cast("long").alias("missing"))
                for i, c in enumerate(df.columns)
            ]
        )
    )
    return agg.select(stacked.alias("s")).select("s.*").filter(F.col("missing") > 0)


def inf_cell_counts(df: DataFrame) -> DataFrame:
    """+Infinity, -Infinity, NaN and NULL cells per floating column with any non-finite cell."""
    names = double_columns(df)
    aggs = []
    for i, c in enumerate(names):
        v = col(c)
        aggs += [
            F.count_if(v == F.lit(INF)).alias(f"p{i}"),
            F.count_if(v == F.lit(-INF)).alias(f"m{i}"),
            F.count_if(F.isnan(v)).alias(f"n{i}"),
            F.count_if(v.isNull()).alias(f"z{i}"),
        ]
    agg = df.agg(*aggs)
    stacked = F.explode(
        F.array(
            *[
                F.struct(
                    F.lit(c).alias("column"),
                    F.col(f"p{i}").cast("long").alias("pos_inf"),
                    F.col(f"m{i}").cast("long").alias("neg_inf"),
                    F.col(f"n{i}").cast("long").alias("nan"),
                    F.col(f"z{i}").cast("long").alias("nulls"),
                )
                for i, c in enumerate(names)
            ]
        )
    )
    out = agg.select(stacked.alias("s")).select("s.*")
    return out.filter(F.col("pos_inf") + F.col("neg_inf") + F.col("nan") > 0)


def constant_columns(df: DataFrame) -> DataFrame:
    """Columns whose non-missing values are all equal (and exist), with the value as text.

    ``min == max`` over the non-missing cells is the same test as one distinct
    value, but needs no per-column distinct aggregation (which would expand
    every row once per column).
    """
    aggs = []
    for i, f in enumerate(df.schema.fields):
        v = nan_to_null(col(f.name)) if isinstance(f.dataType, FLOATING_TYPES) else col(f.name)
        aggs += [F.min(v).alias(f"lo{i}"), F.max(v).alias(f"hi{i}")]
    agg = df.agg(*aggs)
    stacked = F.explode(
        F.array(
            *[
                F.struct(
                    F.lit(f.name).alias("column"),
                    (F.col(f"lo{i}").isNotNull() & (F.col(f"lo{i}") == F.col(f"hi{i}"))).alias(
                        "is_constant"
                    ),
                    F.col(f"lo{i}").cast("string").alias("value"),
                )
                for i, f in enumerate(df.schema.fields)
            ]
        )
    )
    return (
        agg.select(stacked.alias("s"))
        .select("s.*")
        .filter(F.col("is_constant"))
        .select("column", "value")
    )


def distinct_labels(df: DataFrame, label: str = LABEL) -> DataFrame:
    """Distinct label values (NULL is one of them) with their row counts."""
    return df.groupBy(col(label).alias("label")).agg(F.count(F.lit(1)).alias("rows"))


def label_counts(df: DataFrame, label: str = LABEL, counted: str = "destination_port") -> DataFrame:
    """Per non-NULL label, the rows whose ``counted`` cell is present."""
    return (
        df.filter(col(label).isNotNull())
        .groupBy(col(label).alias("label"))
        .agg(F.count(col(counted)).alias("count"))
    )


def label_frequency(counts: DataFrame) -> DataFrame:
    """Share of each label's count, ranked by count then label.

    Runs on the per-label table, one row per label, so the global window is
    over a handful of rows.
    """
    total = Window.partitionBy()
    order = Window.orderBy(F.col("count").desc(), F.col("label").asc())
    return counts.select(
        "label",
        "count",
        F.try_divide(F.col("count").cast("double"), F.sum("count").over(total)).alias(
            "relative_frequency"
        ),
        F.row_number().over(order).cast("int").alias("rank"),
    )


def moments(df: DataFrame, names: Sequence[str], ids: Sequence[str] = ()) -> DataFrame:
    """count, mean, sample std, min and max of each column, one row per column and group of ``ids``."""
    aggs = []
    for i, c in enumerate(names):
        v = nan_to_null(col(c).cast("double"))
        aggs += [
            F.count(v).alias(f"n{i}"),
            F.avg(v).alias(f"a{i}"),
            F.stddev_samp(v).alias(f"s{i}"),
            F.min(v).alias(f"lo{i}"),
            F.max(v).alias(f"hi{i}"),
        ]
    wide = df.groupBy(*[col(b) for b in ids]).agg(*aggs)
    return wide.select(
        *[col(b) for b in ids],
        F.explode(
            F.array(
                *[
                    F.struct(
                        F.lit(c).alias("column"),
                        F.col(f"n{i}").cast("long").alias("count"),
                        F.col(f"a{i}").alias("mean"),
                        F.col(f"s{i}").alias("std"),
                        F.col(f"lo{i}").alias("min"),
                        F.col(f"hi{i}").alias("max"),
                    )
                    for i, c in enumerate(names)
                ]
            )
        ).alias("s"),
    ).select(*[col(b) for b in ids], "s.*")


def describe(
    df: DataFrame, cols: Sequence[str] | None = None, exact: bool = True, by: str | None = None
) -> DataFrame:
    """count, mean, sample std, min, quartiles and max of each column.

    NaN counts as missing.  Moments come from one wide aggregate (per value
    of ``by`` when given, which then leads the output); quartiles from
    :func:`exact_quantiles` (or the sketch when ``exact`` is False).
    """
    names = list(cols) if cols is not None else numeric_columns(df)
    ids = [by] if by is not None else []
    long = long_values(df, names, ids=ids)
    quant = (exact_quantiles if exact else approx_quantiles)(long, [*ids, "column"], "value")
    return moments(df, names, ids).join(quant.drop("n"), on=[*ids, "column"], how="left").select(
        *[col(b) for b in ids],
        "column",
        "count",
        "mean",
        "std",
        "min",
        F.col("q0").alias("q25"),
        F.col("q1").alias("q50"),
        F.col("q2").alias("q75"),
        "max",
    )


def _box_fences(df: DataFrame, by: str, cols: Sequence[str], whis: float, exact: bool):
    long = long_values(df.filter(col(by).isNotNull()), cols, ids=[by]).withColumnRenamed(by, "label")
    quant = (exact_quantiles if exact else approx_quantiles)(long, ["label", "column"], "value")
    iqr = F.col("q2") - F.col("q0")
    fences = quant.select(
        "label",
        "column",
        "n",
        F.col("q0").alias("q1"),
        F.col("q1").alias("median"),
        F.col("q2").alias("q3"),
        iqr.alias("iqr"),
        (F.col("q0") - whis * iqr).alias("_low_fence"),
        (F.col("q2") + whis * iqr).alias("_high_fence"),
    )
    return long.filter(F.col("value").isNotNull()), fences


def box_stats(
    df: DataFrame,
    by: str = LABEL,
    cols: Sequence[str] = BOX_COLUMNS,
    whis: float = 1.5,
    exact: bool = True,
) -> DataFrame:
    """Quartiles, IQR and whiskers per group and column.

    Whiskers are the most extreme observed values inside the fences
    ``q1 - whis * iqr`` and ``q3 + whis * iqr``.  The fences table has one row
    per (group, column), so it is broadcast to the rows.
    """
    long, fences = _box_fences(df, by, cols, whis, exact)
    inside = long.join(F.broadcast(fences), on=["label", "column"], how="inner")
    whiskers = inside.groupBy("label", "column").agg(
        F.min(F.when(F.col("value") >= F.col("_low_fence"), F.col("value"))).alias("lower_whisker"),
        F.max(F.when(F.col("value") <= F.col("_high_fence"), F.col("value"))).alias(
            "upper_whisker"
        ),
    )
    return fences.join(whiskers, on=["label", "column"], how="left").select(
        "label", "column", "n", "q1", "median", "q3", "iqr", "lower_whisker", "upper_whisker"
    )


def box_fliers(
    df: DataFrame,
    by: str = LABEL,
    cols: Sequence[str] = BOX_COLUMNS,
    whis: float = 1.5,
) -> DataFrame:
    """Values outside the box-plot fences per group and column, with multiplicity."""
    long, fences = _box_fences(df, by, cols, whis, True)
    outside = long.join(F.broadcast(fences), on=["label", "column"], how="inner").filter(
        (F.col("value") < F.col("_low_fence")) | (F.col("value") > F.col("_high_fence"))
    )
    return outside.groupBy("label", "column", "value").agg(F.count(F.lit(1)).alias("count"))


def _moments(df: DataFrame, names: Sequence[str]) -> dict[str, tuple[float | None, float | None]]:
    """Mean and sample std of each column (NaN as missing), as Python scalars."""
    aggs = []
    for i, c in enumerate(names):
        v = nan_to_null(col(c).cast("double"))
        aggs += [F.avg(v).alias(f"a{i}"), F.stddev_samp(v).alias(f"s{i}")]
    row = df.agg(*aggs).first()
    return {c: (row[f"a{i}"], row[f"s{i}"]) for i, c in enumerate(names)}


def zscore_outliers(
    df: DataFrame, column: str = "total_fwd_packets", z: float = 3.0, id_col: str = "flow_id"
) -> DataFrame:
    """Rows whose value is strictly more than ``z`` sample stds from the mean."""
    mean, std = _moments(df, [column])[column]
    value = nan_to_null(col(column).cast("double"))
    if mean is None or std is None or std == 0:
        return df.sparkSession.createDataFrame([], f"{id_col} bigint, value double, z double")
    score = (value - F.lit(mean)) / F.lit(std)
    return df.select(col(id_col), value.alias("value"), score.alias("z")).filter(
        F.abs(F.col("z")) > z
    )


def outlier_scan(
    df: DataFrame, cols: Sequence[str] | None = None, z: float = 3.0, min_share: float = 0.05
) -> DataFrame:
    """Columns whose z-score outliers exceed ``min_share`` of all rows."""
    names = list(cols) if cols is not None else numeric_columns(df)
    stats = _moments(df, names)
    aggs = [F.count(F.lit(1)).alias("total")]
    for i, c in enumerate(names):
        mean, std = stats[c]
        if mean is None or std is None or std == 0:
            aggs.append(F.lit(0).cast("long").alias(f"o{i}"))
            continue
        v = nan_to_null(col(c).cast("double"))
        aggs.append(F.count_if(F.abs((v - F.lit(mean)) / F.lit(std)) > z).alias(f"o{i}"))
    agg = df.agg(*aggs)
    stacked = F.explode(
        F.array(
            *[
                F.struct(F.lit(c).alias("column"), F.col(f"o{i}").cast("long").alias("outliers"))
                for i, c in enumerate(names)
            ]
        )
    )
    return (
        agg.select("total", stacked.alias("s"))
        .select("s.*", "total")
        .filter(F.col("outliers") > F.lit(min_share) * F.col("total"))
        .select(
            "column",
            "outliers",
            F.try_divide(F.col("outliers").cast("double"), F.col("total")).alias("share"),
        )
    )


def class_rate(df: DataFrame, y: str = "y", by: str | None = None) -> DataFrame:
    """Rows and mean target overall or per ``by``."""
    grouped = df.groupBy(col(by)) if by else df.groupBy()
    return grouped.agg(
        F.count(F.lit(1)).alias("rows"), F.avg(col(y).cast("double")).alias("attack_rate")
    )


def pair_grid(
    df: DataFrame, cols: Sequence[str] = PLOT_FEATURES, by: str = LABEL, bins: int = 32
) -> DataFrame:
    """Binned joint counts per label for every pair of ``cols`` (earlier, later).

    The rows are first counted per full bin combination (a compact histogram
    with map-side combine), and only that histogram is expanded into pairs.
    """
    names = list(cols)
    base = df.filter(col(by).isNotNull())
    for n in names:
        base = base.filter(col(n).isNotNull() & ~F.isnan(col(n).cast("double")))
    rng = base.agg(
        *[F.min(col(n).cast("double")).alias(f"lo{i}") for i, n in enumerate(names)],
        *[F.max(col(n).cast("double")).alias(f"hi{i}") for i, n in enumerate(names)],
    ).first()
    binned = []
    for i, n in enumerate(names):
        lo, hi = rng[f"lo{i}"], rng[f"hi{i}"]
        if lo is None or hi == lo:
            binned.append(F.lit(1).alias(f"b{i}"))
            continue
        raw = F.floor(F.lit(float(bins)) * (col(n).cast("double") - F.lit(lo)) / F.lit(hi - lo)) + 1
        binned.append(F.least(raw, F.lit(bins)).cast("int").alias(f"b{i}"))
    cube = base.groupBy(col(by).alias("label"), *binned).agg(F.count(F.lit(1)).alias("_rows"))
    pairs = [
        F.struct(
            F.lit(names[i]).alias("feature_x"),
            F.lit(names[j]).alias("feature_y"),
            F.col(f"b{i}").alias("bin_x"),
            F.col(f"b{j}").alias("bin_y"),
        )
        for i in range(len(names))
        for j in range(i + 1, len(names))
    ]
    return (
        cube.select("label", "_rows", F.explode(F.array(*pairs)).alias("p"))
        .groupBy("label", "p.feature_x", "p.feature_y", "p.bin_x", "p.bin_y")
        .agg(F.sum("_rows").cast("long").alias("rows"))
    )


def class_density(
    df: DataFrame, cols: Sequence[str] = PLOT_FEATURES, by: str = LABEL, grid: int = 200
) -> DataFrame:
    """Gaussian kernel density per label and feature on a 200-point grid.

    Bandwidth is Scott's rule ``s * n^(-1/5)`` with the sample std; the grid
    spans three bandwidths past the data; each curve is scaled by the label's
    share of the feature's values.  Values are first counted per distinct
    value, then each distinct value adds its kernel to every grid point.
    """
    names = list(cols)
    labelled = df.filter(col(by).isNotNull())
    long = long_values(labelled, names, ids=[by]).withColumnRenamed(by, "label").withColumnRenamed(
        "column", "feature"
    ).filter(F.col("value").isNotNull())
    totals = long.groupBy("feature").agg(F.count(F.lit(1)).alias("n_feature"))
    params = (
        long.groupBy("label", "feature")
        .agg(
            F.count(F.lit(1)).alias("n"),
            F.stddev_samp("value").alias("s"),
            F.min("value").alias("vmin"),
            F.max("value").alias("vmax"),
        )
        .filter((F.col("n") >= 2) & (F.col("s") > 0))
        .join(totals, "feature")
    )
    h = F.col("s") * F.pow(F.col("n").cast("double"), F.lit(-0.2))
    params = (
        params.withColumn("h", h)
        .withColumn("lo", F.col("vmin") - 3 * F.col("h"))
        .withColumn("hi", F.col("vmax") + 3 * F.col("h"))
        .withColumn("step", (F.col("hi") - F.col("lo")) / F.lit(grid - 1))
        .withColumn(
            "scale",
            (F.col("n") / F.col("n_feature"))
            / (F.col("n") * F.col("h") * F.lit(math.sqrt(2 * math.pi))),
        )
    )
    distinct = long.groupBy("label", "feature", "value").agg(F.count(F.lit(1)).alias("cnt"))
    # params: one row per (label, feature) - labels x six features.
    contrib = distinct.join(
        F.broadcast(params.select("label", "feature", "h", "lo", "step")), ["label", "feature"]
    )
    # A value adds to the grid points within KERNEL_REACH bandwidths; beyond
    # that its kernel is below exp(-KERNEL_REACH^2 / 2) and is left out.
    reach = F.lit(KERNEL_REACH) * F.col("h")
    first = F.greatest(F.lit(0), F.ceil((F.col("value") - reach - F.col("lo")) / F.col("step")))
    last = F.least(F.lit(grid - 1), F.floor((F.col("value") + reach - F.col("lo")) / F.col("step")))
    near = contrib.filter(first <= last).select(
        "label",
        "feature",
        "value",
        "cnt",
        "h",
        "lo",
        "step",
        F.explode(F.sequence(first.cast("int"), last.cast("int"))).alias("point"),
    )
    gap = F.col("lo") + F.col("point") * F.col("step") - F.col("value")
    kernel = F.col("cnt") * F.exp(-(gap * gap) / (2 * F.col("h") * F.col("h")))
    sums = near.groupBy("label", "feature", "point").agg(F.sum(kernel).alias("ksum"))
    points = params.select(
        "label", "feature", "lo", "step", "scale",
        F.explode(F.sequence(F.lit(0), F.lit(grid - 1))).alias("point"),
    )
    return points.join(sums, ["label", "feature", "point"], "left").select(
        "label",
        "feature",
        F.col("point").cast("int").alias("point"),
        (F.col("lo") + F.col("point") * F.col("step")).alias("x"),
        (F.col("scale") * F.coalesce(F.col("ksum"), F.lit(0.0))).alias("density"),
    )


def category_codes(df: DataFrame, label: str = LABEL) -> DataFrame:
    """Code from 0 per distinct non-NULL label in code-point order; NULL gets -1."""
    distinct = df.select(col(label).alias("label")).distinct()
    order = Window.orderBy(F.col("label").asc())
    named = distinct.filter(F.col("label").isNotNull()).select(
        "label", (F.row_number().over(order) - 1).cast("int").alias("code")
    )
    nulls = distinct.filter(F.col("label").isNull()).select(
        "label", F.lit(-1).cast("int").alias("code")
    )
    return named.unionByName(nulls)


def negative_value_counts(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Per column, rows below 0 and rows missing, listing columns failing somewhere."""
    aggs = []
    for i, c in enumerate(cols):
        v = col(c)
        floating = is_floating(df, c)
        aggs += [
            F.count_if(v < 0).alias(f"neg{i}"),
            F.count_if(missing(v, floating)).alias(f"mis{i}"),
        ]
    agg = df.agg(*aggs)
    stacked = F.explode(
        F.array(
            *[
                F.struct(
                    F.lit(c).alias("column"),
                    F.col(f"neg{i}").cast("long").alias("negative"),
                    F.col(f"mis{i}").cast("long").alias("missing"),
                )
                for i, c in enumerate(cols)
            ]
        )
    )
    out = agg.select(stacked.alias("s")).select("s.*")
    return out.filter(F.col("negative") + F.col("missing") > 0)


def attack_share_by(
    df: DataFrame, keys: Sequence[str], label: str = LABEL, negative: str = BENIGN
) -> DataFrame:
    """Per-key counts of benign and attack rows (a helper for per-capture reports)."""
    return df.groupBy(*[col(k) for k in keys]).agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(col(label) != F.lit(negative)).alias("attacks"),
    )


def label_letters(label: str = LABEL) -> Column:
    """Letters and digits of a label in lower case: equal for all spellings of one class."""
    return F.lower(F.regexp_replace(col(label), r"[^\p{L}\p{N}]", ""))


def canonical_labels(df: DataFrame, label: str = LABEL) -> DataFrame:
    """``label, canonical, rows``: one class name for all spellings of each label.

    Two labels are one class if their letters and digits are equal once case is ignored.
    The class is named by its most frequent spelling, one without the replacement character
    U+FFFD if there is any; ties go to the first in code-point order.  A label without
    letters or digits stays alone.  NULL labels are left out.  Rows are counted per label
    first, so the window covers one row per label.
    """
    counts = distinct_labels(df.where(col(label).isNotNull()), label)
    letters = label_letters()
    spelling = F.struct(letters, F.when(letters == "", F.col("label")))
    best = F.struct(F.contains("label", F.lit("\ufffd")).alias("broken"), (-F.col("rows")).alias("fewer"), "label")
    named = counts.withColumn("spelling", spelling).withColumn("best", F.min(best).over(Window.partitionBy("spelling")))
    return named.select("label", F.col("best.label").alias("canonical"), "rows")


def arrival_lag(started: str = "flow_start", landed: str = "ingested_at") -> Column:
    """How long after its start a flow landed, in seconds, exact to the microsecond."""
    return (col(landed) - col(started)).cast("interval second").cast("decimal(18,6)")


def late_arrivals(df: DataFrame, by: str = "meta_source", threshold_seconds: int = 3600) -> DataFrame:
    """Rows per group, how many of them landed more than the threshold after their start, and the longest lag."""
    lag = arrival_lag()
    counts = df.groupBy(col(by)).agg(
        F.count("*").alias("flows"), F.count_if(lag > threshold_seconds).alias("late_flows"), F.max(lag).cast("double").alias("max_lag_seconds")
    )
    return counts.select(by, "flows", "late_flows", (F.col("late_flows") / F.col("flows")).alias("late_share"), "max_lag_seconds")
