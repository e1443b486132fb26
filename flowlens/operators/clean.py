"""Cleaning operators for flow tables.

All of them are projections and filters: they fuse into the scan stage and
never shuffle, whatever the size of the table.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flowlens.functions.columns import (
    BENIGN,
    CLEAN_DROP,
    FLOW_ID,
    IAT_FEATURES,
    LABEL,
    RATE_COLUMN,
    col,
    double_columns,
    finite_or_null,
    is_floating,
    missing,
    numeric_columns,
    require_columns,
)


def strip_column_names(df: DataFrame) -> DataFrame:
    """Trim white space from column names (values are untouched)."""
    return df.toDF(*[c.strip() for c in df.columns])


def select_columns(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    require_columns(df, cols)
    return df.select(*[col(c) for c in cols])


def rename_columns(df: DataFrame, mapping: dict[str, str]) -> DataFrame:
    require_columns(df, list(mapping))
    return df.withColumnsRenamed(mapping)


def drop_columns(df: DataFrame, cols: Iterable[str]) -> DataFrame:
    """Drop named columns; unknown names are an error, unlike ``df.drop``."""
    cols = list(cols)
    require_columns(df, cols)
    keep = [c for c in df.columns if c not in set(cols)]
    return df.select(*[col(c) for c in keep])


def select_by_name(df: DataFrame, contains: str, invert: bool = False) -> DataFrame:
    """Keep (or with ``invert`` drop) columns whose name contains ``contains``."""
    keep = [c for c in df.columns if (contains in c) != invert]
    return df.select(*[col(c) for c in keep])


def fill_missing(df: DataFrame, cols: Sequence[str], value: float = 0) -> DataFrame:
    """Replace NULL (and NaN in floating columns) by ``value``; infinities stay."""
    require_columns(df, cols)
    fills = {}
    for name in cols:
        c = col(name)
        fills[name] = F.when(missing(c, is_floating(df, name)), F.lit(value)).otherwise(c)
    return df.withColumns(fills)


def inf_to_null(df: DataFrame, cols: Sequence[str] | None = None) -> DataFrame:
    """Make +Infinity, -Infinity and NaN NULL in floating columns."""
    targets = set(double_columns(df) if cols is None else cols)
    return df.select(
        *[finite_or_null(col(c)).alias(c) if c in targets else col(c) for c in df.columns]
    )


def rows_with_missing(df: DataFrame) -> DataFrame:
    """Rows with a NULL or NaN in any column; NaN cells come out as NULL."""
    floating = set(double_columns(df))
    any_missing = F.lit(False)
    for name in df.columns:
        any_missing = any_missing | missing(col(name), name in floating)
    return df.filter(any_missing).select(
        *[
            F.when(F.isnan(col(c)), F.lit(None)).otherwise(col(c)).alias(c)
            if c in floating
            else col(c)
            for c in df.columns
        ]
    )


def drop_missing(df: DataFrame, subset: Sequence[str]) -> DataFrame:
    """Drop rows where any listed column is NULL or NaN."""
    require_columns(df, subset)
    keep = F.lit(True)
    for name in subset:
        keep = keep & ~missing(col(name), is_floating(df, name))
    return df.filter(keep)


def nonnegative_condition(names: Sequence[str]) -> Column:
    """True when every listed value is present and >= 0 (a NULL fails)."""
    cond = F.lit(True)
    for name in names:
        cond = cond & F.coalesce(col(name) >= 0, F.lit(False))
    return cond


def filter_nonnegative(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    return df.filter(nonnegative_condition(cols))


def binary_label(
    df: DataFrame, label: str = LABEL, negative: str = BENIGN, out: str = "y"
) -> DataFrame:
    """Drop rows without a label and add ``y``: 0 for exactly ``negative``, else 1."""
    return df.filter(col(label).isNotNull()).withColumn(
        out, (col(label) != F.lit(negative)).cast("int")
    )


def filter_class(df: DataFrame, value: int, y: str = "y") -> DataFrame:
    return df.filter(col(y) == F.lit(value))


def default_exempt(name: str) -> bool:
    return name in IAT_FEATURES


def prepare_for_checks(
    df: DataFrame,
    rate_col: str = RATE_COLUMN,
    drop: Sequence[str] = CLEAN_DROP,
) -> DataFrame:
    """Steps 1-4 of the cleaning recipe.

    1. A missing ``rate_col`` becomes 0 (an infinite one stays).
    2. The ``drop`` columns go.
    3. Non-finite cells of every floating column become NULL.
    4. Rows whose ``rate_col`` is now NULL (it was infinite) go.
    """
    filled = fill_missing(df, [rate_col], 0.0)
    trimmed = drop_columns(filled, drop)
    finite = inf_to_null(trimmed)
    return finite.filter(col(rate_col).isNotNull())


def checked_features(
    df: DataFrame,
    id_cols: Sequence[str] = (FLOW_ID,),
    exempt: Callable[[str], bool] = default_exempt,
) -> list[str]:
    """The numeric columns that the non-negative rule of cleaning checks."""
    return [c for c in numeric_columns(df, exclude=id_cols) if not exempt(c)]


def clean_flows(
    df: DataFrame,
    rate_col: str = RATE_COLUMN,
    drop: Sequence[str] = CLEAN_DROP,
    id_cols: Sequence[str] = (FLOW_ID,),
    exempt: Callable[[str], bool] = default_exempt,
) -> DataFrame:
    """The whole cleaning recipe, in order.

    Steps 1-4 are :func:`prepare_for_checks`.  Step 5 keeps a row only if
    every numeric feature except ``id_cols`` and the ``exempt`` ones is
    present and non-negative; exempt features may be negative or NULL.  The
    label is not inspected.  The result is one fused projection and filter.
    """
    prepared = prepare_for_checks(df, rate_col, drop)
    return prepared.filter(nonnegative_condition(checked_features(prepared, id_cols, exempt)))
