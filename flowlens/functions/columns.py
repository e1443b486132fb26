"""Column-level helpers shared by the operators.

Column names in flow tables may contain spaces, slashes and dots, so every
reference goes through :func:`col`, which quotes the name.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

FLOW_ID = "flow_id"
LABEL = "label"
BENIGN = "BENIGN"

# Columns that cleaning removes: two always-zero flag columns, the six bulk
# transfer columns and the repeated header column.
CLEAN_DROP = (
    "bwd_psh_flags",
    "bwd_urg_flags",
    "fwd_avg_bytes_bulk",
    "fwd_avg_packets_bulk",
    "fwd_avg_bulk_rate",
    "bwd_avg_bytes_bulk",
    "bwd_avg_packets_bulk",
    "bwd_avg_bulk_rate",
    "fwd_header_length_1",
)

# Inter-arrival-time features: allowed to be negative or missing after cleaning.
IAT_FEATURES = ("flow_iat_mean", "fwd_iat_max", "bwd_iat_std")

# The rate column whose missing cells are filled with 0 before anything else.
RATE_COLUMN = "flow_bytes_s"

# The six features of the pair grid and the class-density curves, in order.
PLOT_FEATURES = (
    "total_fwd_packets",
    "total_backward_packets",
    "packet_length_mean",
    "flow_bytes_s",
    "flow_duration",
    "flow_iat_mean",
)

# The packet-count columns of the box plots.
BOX_COLUMNS = ("total_fwd_packets", "total_backward_packets")

NUMERIC_TYPES = (T.LongType, T.IntegerType, T.ShortType, T.ByteType, T.DoubleType, T.FloatType)
FLOATING_TYPES = (T.DoubleType, T.FloatType)


def col(name: str) -> Column:
    """A column reference that tolerates any character in ``name``."""
    return F.col("`" + name.replace("`", "``") + "`")


def numeric_columns(df: DataFrame, exclude: Iterable[str] = (FLOW_ID,)) -> list[str]:
    """Integer and floating columns in schema order, minus ``exclude``."""
    skip = set(exclude)
    return [
        f.name
        for f in df.schema.fields
        if isinstance(f.dataType, NUMERIC_TYPES) and f.name not in skip
    ]


def double_columns(df: DataFrame) -> list[str]:
    return [f.name for f in df.schema.fields if isinstance(f.dataType, FLOATING_TYPES)]


def is_floating(df: DataFrame, name: str) -> bool:
    return isinstance(df.schema[name].dataType, FLOATING_TYPES)


def missing(c: Column, floating: bool) -> Column:
    """NULL, or NaN for floating columns; infinities are present values."""
    return (c.isNull() | F.isnan(c)) if floating else c.isNull()


def finite_or_null(c: Column) -> Column:
    """``c`` if it is a finite number, else NULL (NaN and +-Infinity become NULL)."""
    return F.when(F.isnan(c) | (F.abs(c) == F.lit(float("inf"))), F.lit(None)).otherwise(c)


def nan_to_null(c: Column) -> Column:
    return F.when(F.isnan(c), F.lit(None)).otherwise(c)


def clean_value(df: DataFrame, name: str) -> Column:
    """The column with NaN mapped to NULL when it is floating, for aggregates."""
    c = col(name)
    return nan_to_null(c) if is_floating(df, name) else c


def require_columns(df: DataFrame, names: Sequence[str]) -> None:
    absent = [n for n in names if n not in df.columns]
    if absent:
        raise ValueError(f"unknown columns: {absent}")


def features_array(names: Sequence[str]) -> Column:
    """Pack ``names`` into one ``array<double>`` in the given order."""
    return F.array(*[col(n).cast("double") for n in names])


def micros(name: str) -> Column:
    """A timestamp column as microseconds since 1970, the same in every time zone setting."""
    since = col(name).cast("timestamp_ntz") - F.lit("1970-01-01").cast("timestamp_ntz")
    return (since.cast("interval second").cast("decimal(18,6)") * 1_000_000).cast("long")
