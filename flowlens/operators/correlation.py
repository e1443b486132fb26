"""Pairwise Pearson correlation of many columns in two passes.

A SQL aggregate per pair would need four aggregates for each of the
``F * F`` pairs (thousands for a 42-column table).  Instead each task folds
its rows into a few ``F x F`` co-moment matrices with NumPy (pairwise-complete:
a pair only uses rows where both cells are present), emits them as ``F * F``
rows, and one small aggregation sums the partitions.  Values are shifted by
the column means of a first pass, which keeps the sums well conditioned.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flowlens.functions.columns import col, nan_to_null, numeric_columns

_SCHEMA = (
    "a int, b int, n double, sa double, saa double, sab double, lo double, hi double"
)


def _comoments(means: np.ndarray):
    width = len(means)

    def fold(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        n = np.zeros((width, width))
        sa = np.zeros((width, width))
        saa = np.zeros((width, width))
        sab = np.zeros((width, width))
        lo = np.full((width, width), np.inf)
        hi = np.full((width, width), -np.inf)
        seen = False
        for pdf in batches:
            if pdf.empty:
                continue
            seen = True
            x = pdf.to_numpy(dtype=np.float64, na_value=np.nan)
            present = ~np.isnan(x)
            m = present.astype(np.float64)
            xc = np.where(present, x - means, 0.0)
            n += m.T @ m
            sa += xc.T @ m
            saa += (xc * xc).T @ m
            sab += xc.T @ xc
            low_src = np.where(present, x, np.inf)
            high_src = np.where(present, x, -np.inf)
            for j in range(width):
                rows = present[:, j]
                if rows.any():
                    lo[:, j] = np.minimum(lo[:, j], low_src[rows].min(axis=0))
                    hi[:, j] = np.maximum(hi[:, j], high_src[rows].max(axis=0))
        if not seen:
            return
        a, b = np.meshgrid(np.arange(width), np.arange(width), indexing="ij")
        yield pd.DataFrame(
            {
                "a": a.ravel().astype(np.int32),
                "b": b.ravel().astype(np.int32),
                "n": n.ravel(),
                "sa": sa.ravel(),
                "saa": saa.ravel(),
                "sab": sab.ravel(),
                "lo": lo.ravel(),
                "hi": hi.ravel(),
            }
        )

    return fold


def correlation_matrix(df: DataFrame, cols: Sequence[str] | None = None) -> DataFrame:
    """Pearson r for every ordered pair (both orders and the diagonal).

    r uses the rows where both cells are present (NaN counts as missing) and
    is NULL with fewer than two such rows or when either column is constant
    over them.
    """
    names = list(cols) if cols is not None else numeric_columns(df)
    values = df.select(*[nan_to_null(col(c).cast("double")).alias(f"v{i}") for i, c in enumerate(names)])
    row = values.agg(*[F.avg(f"v{i}").alias(f"m{i}") for i in range(len(names))]).first()
    means = np.array([row[f"m{i}"] if row[f"m{i}"] is not None else 0.0 for i in range(len(names))])
    partial = values.mapInPandas(_comoments(means), _SCHEMA)
    total = partial.groupBy("a", "b").agg(
        F.sum("n").alias("n"),
        F.sum("sa").alias("sa"),
        F.sum("saa").alias("saa"),
        F.sum("sab").alias("sab"),
        F.min("lo").alias("lo"),
        F.max("hi").alias("hi"),
    )
    other = total.select(
        F.col("a").alias("b"),
        F.col("b").alias("a"),
        F.col("sa").alias("sb"),
        F.col("saa").alias("sbb"),
        F.col("lo").alias("lo_b"),
        F.col("hi").alias("hi_b"),
    )
    pairs = total.join(other, ["a", "b"])
    cov = F.col("sab") - F.col("sa") * F.col("sb") / F.col("n")
    var_a = F.col("saa") - F.col("sa") * F.col("sa") / F.col("n")
    var_b = F.col("sbb") - F.col("sb") * F.col("sb") / F.col("n")
    defined = (F.col("n") >= 2) & (F.col("lo") < F.col("hi")) & (F.col("lo_b") < F.col("hi_b"))
    raw = F.try_divide(cov, F.sqrt(F.greatest(var_a, F.lit(0.0)) * F.greatest(var_b, F.lit(0.0))))
    r = F.when(~defined, F.lit(None)).when(F.col("a") == F.col("b"), F.lit(1.0)).otherwise(
        F.least(F.lit(1.0), F.greatest(F.lit(-1.0), raw))
    )
    name_of = F.element_at(F.array(*[F.lit(n) for n in names]), F.col("a") + 1)
    name_of_b = F.element_at(F.array(*[F.lit(n) for n in names]), F.col("b") + 1)
    return pairs.select(name_of.alias("col_a"), name_of_b.alias("col_b"), r.cast("double").alias("r"))


def correlated_pairs(df: DataFrame, threshold: float = 0.9, cols: Sequence[str] | None = None) -> DataFrame:
    """``col_a, col_b, r, cluster`` of each pair of columns with ``|r| >= threshold``.

    ``col_a`` comes first in the column order.  Columns that pairs link, directly or over
    others, are a cluster named by its first column, so keeping one column of each
    cluster loses little.  The correlations are one number per pair of columns, so the
    clusters are found on the driver whatever the number of rows.
    """
    names = list(cols) if cols is not None else numeric_columns(df)
    place = {name: k for k, name in enumerate(names)}
    strong = correlation_matrix(df, names).where(F.abs("r") >= threshold).collect()
    pairs = sorted((place[p.col_a], place[p.col_b], p.r) for p in strong if place[p.col_a] < place[p.col_b])
    first = list(range(len(names)))
    for a, b, _ in pairs:
        low, high = sorted((first[a], first[b]))
        first = [low if f == high else f for f in first]
    rows = [(names[a], names[b], r, names[first[a]]) for a, b, r in pairs]
    return df.sparkSession.createDataFrame(rows, "col_a string, col_b string, r double, cluster string")
