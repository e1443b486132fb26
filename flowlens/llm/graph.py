"""Groups of linked rows: candidates from hash buckets, and connected components."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flowlens.sources.sinks import Workspace


#: Rows of a table with two or three numbers that may be sent to every executor, about 30 MB.
SMALL_ROWS = 1_000_000


def small_side(table: DataFrame) -> DataFrame:
    """A written table of numbers, marked for broadcast where its row count allows that."""
    return F.broadcast(table) if table.count() <= SMALL_ROWS else table


def _state(edges: DataFrame) -> tuple:
    return tuple(edges.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first())


def components(links: DataFrame, work: Workspace, name: str) -> DataFrame:
    """``node, component`` of every node that ``links`` (two id columns) mentions.

    ``component`` is the smallest id reachable.  Each pass hangs the larger
    neighbours of a node, then the smaller ones, below the smallest; the number
    of passes grows with the logarithm of the longest chain, not its length.
    """
    a, b = links.columns[:2]
    table = f"{name}_0"
    edges = work.save(
        links.select(F.greatest(a, b).alias("u"), F.least(a, b).alias("v")).where("u <> v").distinct(), table
    )
    state = _state(edges)
    for step in range(1, 100):
        both = edges.union(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
        lowest = both.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
        large = both.join(lowest, "u").where("v > u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()
        lowest = large.groupBy("u").agg(F.min("v").alias("m"))
        small = large.join(lowest, "u").select(F.col("v").alias("u"), F.col("m").alias("v")).where("u <> v")
        after = f"{name}_{step}"
        edges = work.save(small.union(lowest.select("u", F.col("m").alias("v"))).distinct(), after)
        work.drop(table)
        table, before, state = after, state, _state(edges)
        if state == before:
            break
    roots = edges.select("v").distinct().select(F.col("v").alias("node"), F.col("v").alias("component"))
    return edges.select(F.col("u").alias("node"), F.col("v").alias("component")).union(roots)


def star_pairs(members: DataFrame, work: Workspace, name: str) -> DataFrame:
    """Pairs ``a, b`` of each bucket member with the bucket's centre.

    ``members`` has ``key, id, weight``.  The centre is the member of greatest
    weight: the row that shares most buckets with most others, so the one that
    lies closest to all of them.  The centres are saved as table ``name``.
    """
    top = F.max(F.struct("weight", (-F.col("id")).alias("low"))).alias("top")
    centres = work.save(members.groupBy("key").agg(top).select("key", (-F.col("top.low")).alias("b")), name)
    return members.join(centres, "key").where("id <> b").select(F.col("id").alias("a"), "b").distinct()


def _whole_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[np.ndarray, ...]]:
    """The columns of each block of rows; its rows follow each other, also over several batches."""
    left: list[np.ndarray] = []
    for batch in batches:
        own = [c.to_numpy(zero_copy_only=False) for c in batch.columns]
        rows = [np.concatenate(x) for x in zip(left, own)] if left else own
        cuts = np.flatnonzero(rows[0][1:] != rows[0][:-1]) + 1
        start = 0
        for end in cuts.tolist():
            yield tuple(c[start:end] for c in rows)
            start = end
        left = [c[start:] for c in rows]
    if left and len(left[0]):
        yield tuple(left)


def reached(near: np.ndarray, left: np.ndarray, right: np.ndarray, n: int) -> np.ndarray:
    """For each of ``n`` rows the first one it reaches; ``near`` links rows ``left`` with rows ``right``."""
    first = np.arange(n)
    while True:
        before = first.copy()
        first[left] = np.minimum(first[left], np.where(near, first[right], n).min(axis=1))
        first[right] = np.minimum(first[right], np.where(near, first[left][:, None], n).min(axis=0))
        if (first == before).all():
            return first


def links_apart(
    placed: DataFrame, items: DataFrame, near: Callable[[np.ndarray, np.ndarray], np.ndarray], block: int
) -> DataFrame:
    """Links ``a, b`` that join the components which still share a bucket.

    ``placed`` has ``key, id, component, reached``, where ``reached`` is the component of
    the bucket's centre.  Two members in different components are not both in that one,
    so every member outside it is compared with all members.  Both sides are cut into
    blocks of about ``block`` rows; each pair of blocks is one matrix of ``near``, and
    gives a link for each row at most.  In a bucket of two the centre has met the other.
    """
    placed = placed.withColumn("apart", F.col("component") != F.col("reached"))
    sizes = placed.groupBy("key").agg(F.count("*").alias("n"), F.count_if("apart").alias("m")).where("m > 0 and n > 2")
    parts = placed.join(sizes, "key").selectExpr(
        "key", "id", "component", "apart", "n", f"int(ceil(m / {block})) as ps", f"int(ceil(n / {block})) as qs"
    )
    places = f"""explode(if(n <= {block}, array(struct(0 as p, 0 as q, apart as x, true as y)), concat(
        transform(sequence(0, ps - 1), k -> struct(k as p, int(pmod(xxhash64(id), qs)) as q, false as x, true as y)),
        if(apart, transform(sequence(0, qs - 1), k -> struct(int(pmod(xxhash64(id), ps)) as p, k as q, true as x, false as y)),
            array()))))"""
    rows = parts.selectExpr("key", "id", "component", f"{places} as at").selectExpr(
        "xxhash64(key, at.p, at.q) as block", "id", "component", "at.x", "at.y"
    )

    def compared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, ids, component, x, y, item in _whole_blocks(batches):
            left, right = np.flatnonzero(x), np.flatnonzero(y)
            if not len(left) or not len(right):
                continue
            linked = near(item[left], item[right])
            if not (linked & (component[left][:, None] != component[right])).any():
                continue
            first = reached(linked, left, right, len(ids))
            new = component != component[first]
            yield pa.RecordBatch.from_arrays([pa.array(ids[new]), pa.array(ids[first[new]])], ["a", "b"])

    rows = rows.join(items, "id").select("block", "id", "component", "x", "y", "item")
    return rows.repartition("block").sortWithinPartitions("block").mapInArrow(compared, "a long, b long").distinct()


def bucket_groups(
    buckets: DataFrame,
    confirm: Callable[[DataFrame], DataFrame],
    items: Callable[[DataFrame], DataFrame],
    near: Callable[[np.ndarray, np.ndarray], np.ndarray],
    block: int,
    work: Workspace,
) -> DataFrame:
    """``node, component`` of the rows that are linked, directly or over others, by links inside buckets.

    ``buckets`` has ``id, key``, one row per bucket that a row is in.  ``confirm``
    keeps the true links of a pair table ``a, b``.  ``items`` gives ``id, item`` (binary)
    for a table of ids, and ``near`` the matrix of links between two arrays of items.
    Two stars a bucket find most groups with few comparisons.  Then all members
    that are still in different components are compared, ``block`` rows at a time.
    """
    buckets = buckets.distinct()
    shared = work.save(buckets.groupBy("key").agg(F.count("*").alias("n")).where("n > 1"), "shared")
    members = work.save(buckets.join(shared, "key"), "members")
    weights = members.groupBy("id").agg(F.sum((1024 * F.log2("n")).cast("long")).alias("weight"))
    members = work.save(members.select("key", "id").join(weights, "id"), "weighted")
    pairs = work.save(star_pairs(members, work, "centres"), "pairs")
    links = work.save(confirm(pairs), "links")
    groups = work.save(components(links, work, "stars"), "groups")

    def placed(groups: DataFrame) -> DataFrame:
        centres = work.read("centres").join(groups.withColumnRenamed("node", "b"), "b", "left")
        centres = centres.select("key", F.coalesce("component", "b").alias("reached"))
        own = members.join(groups.withColumnRenamed("node", "id"), "id", "left")
        return own.withColumn("component", F.coalesce("component", "id")).join(centres, "key")

    apart = work.save(placed(groups).where("component <> reached").select("key", "id", "weight"), "apart")
    again = work.save(star_pairs(apart, work, "second_centres").join(pairs, ["a", "b"], "left_anti"), "second_pairs")
    more = work.save(confirm(again), "second_links")
    groups = work.save(components(links.union(more), work, "both"), "both_groups")
    rest = work.save(placed(groups).select("key", "id", "component", "reached"), "placed")
    open_keys = rest.where("component <> reached").select("key").distinct()
    wanted = work.save(rest.join(open_keys, "key", "left_semi").select("id").distinct(), "wanted")
    last = work.save(links_apart(rest, items(wanted), near, block), "last_links")
    groups = work.save(components(links.union(more).union(last), work, "all"), "components")
    work.drop("shared", "members", "weighted", "centres", "pairs", "links", "groups", "apart")
    work.drop("second_centres", "second_pairs", "second_links", "both_groups", "placed", "wanted", "last_links")
    return groups
