"""Feature vectors, scaling and principal components.

Vectors are ``array<double>`` columns.  Fitting a scaler or a covariance is
one aggregate over the rows; the fitted numbers (a few per feature) come back
to the driver and are applied as literal arrays in a projection, so applying
them never shuffles.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flowlens.functions.columns import BENIGN, FLOW_ID, LABEL, col, features_array


def assemble_features(
    df: DataFrame,
    cols: Sequence[str],
    label: str = LABEL,
    negative: str = BENIGN,
    keep_cols: Sequence[str] = (),
) -> DataFrame:
    """Labelled rows whose listed features are all present, packed into ``features``.

    ``keep_cols`` are carried through unchanged after the packed features.
    """
    keep = col(label).isNotNull()
    for c in cols:
        keep = keep & col(c).isNotNull() & ~F.isnan(col(c).cast("double"))
    return df.filter(keep).select(
        col(FLOW_ID),
        col(label).alias("label"),
        (col(label) != F.lit(negative)).cast("int").alias("y"),
        features_array(cols).alias("features"),
        *[col(c) for c in keep_cols],
    )


def merge_equal_rows(df: DataFrame, id_col: str = FLOW_ID, y: str = "y", vec: str = "features") -> DataFrame:
    """One row for all rows with equal features: smallest id, ``y``, ``rows`` and ``mixed``.

    ``mixed`` holds the features of a group whose rows disagree on ``y``, and is NULL for all
    others, so a saved result stays small.  0.0 and -0.0 are equal.
    """
    groups = df.groupBy(vec).agg(
        F.min(id_col).alias(id_col), F.max(y).alias(y), F.count("*").alias("rows"), (F.min(y) != F.max(y)).alias("_differ")
    )
    return groups.select(id_col, y, "rows", F.when(F.col("_differ"), F.col(vec)).alias("mixed"))


def fit_scaler(df: DataFrame, width: int, vec: str = "features") -> tuple[list[float], list[float]]:
    """Mean and population std of each vector position (std 0 becomes scale 1)."""
    aggs = []
    for i in range(width):
        x = F.col(vec)[i]
        aggs += [F.avg(x).alias(f"m{i}"), F.stddev_pop(x).alias(f"s{i}")]
    row = df.agg(*aggs).first()
    means = [row[f"m{i}"] if row[f"m{i}"] is not None else 0.0 for i in range(width)]
    scales = []
    for i in range(width):
        s = row[f"s{i}"]
        scales.append(s if s is not None and s > 0 else 1.0)
    return means, scales


def apply_scaler(
    df: DataFrame, means: Sequence[float], scales: Sequence[float], vec: str = "features", out: str = "scaled"
) -> DataFrame:
    """``(x - mean) / scale`` per position, as a JVM-side array expression."""
    m = F.array(*[F.lit(float(v)) for v in means])
    s = F.array(*[F.lit(float(v)) for v in scales])
    scaled = F.transform(F.col(vec), lambda x, i: (x - m[i]) / s[i])
    return df.withColumn(out, scaled)


def dot(vec: Column, weights: Sequence[float]) -> Column:
    """Dot product of an array column with literal weights."""
    w = F.array(*[F.lit(float(v)) for v in weights])
    return F.aggregate(
        F.zip_with(vec, w, lambda a, b: a * b), F.lit(0.0), lambda acc, x: acc + x
    )


def _gram(width: int):
    def fold(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros((width, width))
        sums = np.zeros(width)
        n = 0
        for pdf in batches:
            if pdf.empty:
                continue
            x = np.stack(pdf["v"].to_numpy()).astype(np.float64)
            total += x.T @ x
            sums += x.sum(axis=0)
            n += len(x)
        if n == 0:
            return
        a, b = np.meshgrid(np.arange(width), np.arange(width), indexing="ij")
        yield pd.DataFrame(
            {
                "a": a.ravel().astype(np.int32),
                "b": b.ravel().astype(np.int32),
                "xx": total.ravel(),
                "sa": np.repeat(sums, width),
                "n": np.full(width * width, float(n)),
            }
        )

    return fold


def covariance(df: DataFrame, width: int, vec: str = "scaled") -> np.ndarray:
    """Population covariance matrix of an array column.

    Each task folds its rows into ``X^T X`` and column sums with NumPy; one
    aggregation adds the ``width x width`` partial matrices.
    """
    partial = df.select(F.col(vec).alias("v")).mapInPandas(
        _gram(width), "a int, b int, xx double, sa double, n double"
    )
    summed = partial.groupBy("a", "b").agg(
        F.sum("xx").alias("xx"), F.sum("sa").alias("sa"), F.sum("n").alias("n")
    )
    cells = summed.collect()
    xx = np.zeros((width, width))
    sums = np.zeros(width)
    n = 0.0
    for r in cells:
        xx[r["a"], r["b"]] = r["xx"]
        if r["b"] == 0:
            sums[r["a"]] = r["sa"]
        n = r["n"]
    if n == 0:
        return np.full((width, width), np.nan)
    mean = sums / n
    return xx / n - np.outer(mean, mean)


def principal_components(cov: np.ndarray, k: int = 2) -> tuple[np.ndarray, np.ndarray]:
    """Top-k unit eigenvectors (rows) and eigenvalues, each vector signed so its
    largest-magnitude entry (the first on ties) is positive."""
    values, vectors = np.linalg.eigh(cov)
    order = np.argsort(values)[::-1][:k]
    comps = vectors[:, order].T.copy()
    for i in range(k):
        j = int(np.argmax(np.abs(comps[i])))
        if comps[i, j] < 0:
            comps[i] = -comps[i]
    return comps, values[order]
