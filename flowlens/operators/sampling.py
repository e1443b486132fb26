"""Exact, repeatable sampling and splitting.

Every row gets a pseudo-random order key ``xxhash64(seed, purpose, id)``;
"choose k rows at random" becomes "take the first k rows in key order".
Different operators use different ``purpose`` strings so that the same seed
does not give them the same order.  Sizes are exact and the choice does not
depend on how the table is partitioned.

Ranking in key order within a class would normally be a window over the
whole class, which puts a dominant class (benign traffic) into one task.
Instead the key's top bits cut each class into ``2^bits`` buckets: a small
table of per-bucket counts tells which buckets lie wholly inside the first k
rows, and only the single boundary bucket is looked at key by key.  Ranks of
all rows, where needed, are the bucket's offset plus the rank inside the
bucket, so each window covers one bucket.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from flowlens.functions.columns import FLOW_ID, col
from flowlens.sources.sinks import materialize

DEFAULT_BITS = 16
KEY = "_order_key"
BUCKET = "_order_bucket"
# Per-class tables (classes x buckets rows) larger than this are not broadcast.
MAX_BROADCAST_ROWS = 2_000_000


def order_key(seed: int, purpose: str, ids: Sequence[str] = (FLOW_ID,)) -> Column:
    return F.xxhash64(F.lit(int(seed)), F.lit(purpose), *[col(i) for i in ids])


def with_order(
    df: DataFrame, seed: int, purpose: str, ids: Sequence[str] = (FLOW_ID,), bits: int = DEFAULT_BITS
) -> DataFrame:
    key = order_key(seed, purpose, ids)
    return df.withColumn(KEY, key).withColumn(BUCKET, F.shiftrightunsigned(F.col(KEY), 64 - bits))


def _maybe_broadcast(small: DataFrame, rows: int) -> DataFrame:
    return F.broadcast(small) if rows <= MAX_BROADCAST_ROWS else small


def bucket_offsets(ordered: DataFrame, group: str) -> DataFrame:
    """Per (group, bucket): rows in earlier buckets of the group and the bucket size."""
    counts = ordered.groupBy(col(group), F.col(BUCKET)).agg(F.count(F.lit(1)).alias("_n"))
    before = Window.partitionBy(col(group)).orderBy(BUCKET).rowsBetween(
        Window.unboundedPreceding, -1
    )
    return counts.select(
        col(group), BUCKET, "_n", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_before")
    )


def _by_group(group: str, values: dict, default: object = None) -> Column:
    """The value of each row's group; groups are few (classes or labels)."""
    found = F.lit(default)
    for g, value in values.items():
        if g is not None:
            found = F.when(col(group) == F.lit(g), F.lit(value)).otherwise(found)
    return found


def first_k(ordered: DataFrame, group: str, quotas: dict, out: str = "_selected", keys: DataFrame | None = None) -> DataFrame:
    """Mark the first ``quotas[g]`` rows of each group ``g`` in key order.

    Groups missing from ``quotas`` select nothing.  The key of each group's last
    row is looked up first, in the boundary bucket; then every row is marked by its
    own key.  Only copies of that last row are ranked, where not all of them fit.
    ``keys`` holds the same groups and keys as ``ordered``, where reading that is dear.
    """
    keys = ordered if keys is None else keys
    quota = _by_group(group, {g: int(q) for g, q in quotas.items()}, 0)
    # The boundary bucket: the one holding the quota's last row.
    reaches = (F.col("_before") < quota) & (F.col("_before") + F.col("_n") >= quota)
    cuts = {r[0]: (r[BUCKET], r["_before"]) for r in bucket_offsets(keys, group).filter(reaches).collect()}
    edge = keys.filter(F.col(BUCKET) == _by_group(group, {g: c[0] for g, c in cuts.items()}))
    edge = edge.groupBy(col(group), F.col(KEY)).agg(F.count(F.lit(1)).alias("_n"))
    up_to = F.sum("_n").over(Window.partitionBy(col(group)).orderBy(KEY))
    edge = edge.withColumn("_before", up_to - F.col("_n") + _by_group(group, {g: c[1] for g, c in cuts.items()}))
    last = {r[0]: (r[KEY], int(quotas[r[0]]) - r["_before"], r["_n"]) for r in edge.filter(reaches).collect()} if cuts else {}

    cut, end = (_by_group(group, values) for values in ({g: c[0] for g, c in cuts.items()}, {g: x[0] for g, x in last.items()}))
    inside = (F.col(BUCKET) < cut) | ((F.col(BUCKET) == cut) & (F.col(KEY) <= end))
    # Without a boundary bucket a group is either taken whole or not at all.
    marked = ordered.withColumn(out, F.coalesce(inside, quota > 0))
    split = {g: x for g, x in last.items() if x[1] < x[2]}
    if not split:
        return marked
    copy = F.coalesce(F.col(KEY) == _by_group(group, {g: x[0] for g, x in split.items()}), F.lit(False))
    ranked = F.row_number().over(Window.partitionBy(col(group)).orderBy(KEY))
    some = marked.filter(copy).withColumn(out, ranked <= _by_group(group, {g: x[1] for g, x in split.items()}))
    return marked.filter(~copy).unionByName(some)


def first_k_of_many(ordered: DataFrame, group: str, quotas: dict, out: str = "_selected") -> DataFrame:
    """Like :func:`first_k`, for more groups than one expression should list.

    Quotas and boundary buckets are joined to the rows, and the boundary bucket
    of each group is ranked row by row.
    """
    spark = ordered.sparkSession
    quota_df = spark.createDataFrame(
        [(g, int(q)) for g, q in quotas.items()],
        f"`{group}` {ordered.schema[group].dataType.simpleString()}, _quota long",
    )
    offsets = bucket_offsets(ordered, group).join(F.broadcast(quota_df), group)
    # The boundary bucket: the one holding the quota's last row.
    boundary = (
        offsets.filter(
            (F.col("_before") < F.col("_quota")) & (F.col("_before") + F.col("_n") >= F.col("_quota"))
        )
        .select(col(group), F.col(BUCKET).alias("_cut"), (F.col("_quota") - F.col("_before")).alias("_rem"))
    )
    bounds = quota_df.join(boundary, group, "left")
    joined = ordered.join(F.broadcast(bounds), group, "left")
    # Without a boundary bucket a group is either taken whole or not at all.
    whole = F.coalesce(F.col("_quota"), F.lit(0)) > 0
    inside = F.when(F.col("_cut").isNull(), whole).otherwise(F.col(BUCKET) < F.col("_cut"))
    plain = joined.filter(F.col("_cut").isNull() | (F.col(BUCKET) != F.col("_cut"))).withColumn(
        out, F.coalesce(inside, F.lit(False))
    )
    in_bucket = Window.partitionBy(col(group), F.col(BUCKET)).orderBy(KEY)
    edge = joined.filter(F.col(BUCKET) == F.col("_cut")).withColumn(
        out, F.row_number().over(in_bucket) <= F.col("_rem")
    )
    return plain.unionByName(edge).drop("_quota", "_cut", "_rem")


def exact_rank(ordered: DataFrame, group: str, out: str = "_rank") -> DataFrame:
    """The 1-based rank of every row within its group in key order."""
    offsets = bucket_offsets(ordered, group).select(col(group), BUCKET, "_before")
    rows = offsets.count()
    joined = ordered.join(_maybe_broadcast(offsets, rows), [group, BUCKET])
    in_bucket = Window.partitionBy(col(group), F.col(BUCKET)).orderBy(KEY)
    return joined.withColumn(out, F.col("_before") + F.row_number().over(in_bucket)).drop(
        "_before"
    )


def class_sizes(df: DataFrame, group: str) -> dict:
    """Rows per group; the group column has few values (classes or labels)."""
    return {r[0]: r[1] for r in df.groupBy(col(group)).count().collect()}


def cap_groups(
    df: DataFrame, group: str, cap: int, seed: int, purpose: str, only: Sequence | None = None
) -> DataFrame:
    """Keep min(size, cap) random rows of each group (of ``only`` groups; others whole)."""
    ordered = with_order(df, seed, purpose)
    # The rows may be dear to work out: their keys are written once, and the rows read only to choose from them.
    keys = materialize(ordered.select(col(group), KEY, BUCKET), "order_keys")
    sizes = class_sizes(keys, group)
    capped = {g: min(n, cap) for g, n in sizes.items() if only is None or g in set(only)}
    if all(n <= cap for g, n in sizes.items() if g in capped):
        return df
    quotas = {g: (capped[g] if g in capped else n) for g, n in sizes.items()}
    marked = first_k(ordered, group, quotas, keys=keys)
    return marked.filter("_selected").drop("_selected", KEY, BUCKET)


def split_quotas(sizes: dict, test_share: float) -> dict:
    """Train rows per class: floor shares of the train size, leftovers by largest
    remainder (ties to the smaller class value)."""
    n = sum(sizes.values())
    for g, c in sizes.items():
        if c < 2:
            raise ValueError(f"class {g!r} has {c} rows; each class needs at least 2")
    # Exact rational arithmetic: 0.2 * n must not round up past a whole number.
    test = math.ceil(Fraction(str(test_share)) * n)
    train = n - test
    base = {g: (train * c) // n for g, c in sizes.items()}
    left = train - sum(base.values())
    order = sorted(sizes, key=lambda g: (-((train * sizes[g]) % n), g))
    for g in order[:left]:
        base[g] += 1
    return base


def stratified_split(
    df: DataFrame, y: str = "y", test_share: float = 0.2, seed: int = 42, purpose: str = "split"
) -> DataFrame:
    """Add ``split`` ('train' or 'test') keeping class shares; sizes exact."""
    quotas = split_quotas(class_sizes(df, y), test_share)
    marked = first_k(with_order(df, seed, purpose), y, quotas)
    return marked.withColumn(
        "split", F.when(F.col("_selected"), F.lit("train")).otherwise(F.lit("test"))
    ).drop("_selected", KEY, BUCKET)


def stratified_folds(
    df: DataFrame, y: str = "y", k: int = 5, seed: int = 42, purpose: str = "fold"
) -> DataFrame:
    """Add ``fold`` in 1..k: rank within class in key order, dealt round-robin after
    the rows of earlier classes, so fold sizes differ by at most one both per
    class and overall."""
    sizes = class_sizes(df, y)
    offset, offsets = 0, {}
    for g in sorted(sizes):
        offsets[g] = offset
        offset += sizes[g]
    start = F.lit(0)
    for g, o in offsets.items():
        start = F.when(col(y) == F.lit(g), F.lit(o)).otherwise(start)
    ranked = exact_rank(with_order(df, seed, purpose), y)
    fold = F.pmod(start + F.col("_rank") - 1, F.lit(k)) + 1
    return ranked.withColumn("fold", fold.cast("int")).drop("_rank", KEY, BUCKET)
