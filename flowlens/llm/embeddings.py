"""Near-duplicate embeddings by cross-polytope hashing.

Three fast Hadamard rotations with random signs turn a vector; its largest
coordinate and that coordinate's sign are one hash.  Three such hashes are a
bucket, and every vector also enters the next-best buckets of each table, so two
close vectors miss each other in all tables with a chance below one in ten
thousand.  All vectors of a bucket are compared by their exact cosine, unless other
links have joined them already.  Links are counted
inside the resulting groups, block by block, where every pair is compared.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import product

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flowlens.llm.graph import bucket_groups, small_side
from flowlens.llm.text import mix
from flowlens.sources.sinks import Workspace

TABLES = 8
HASHES = 3
PROBES = 8
NEAR_COORDINATES = 4
BLOCK = 512
#: Vectors on each side of one comparison inside a bucket.
BUCKET_BLOCK = 2_048
_CHOICES = np.array(list(product(range(NEAR_COORDINATES), repeat=HASHES)))


def hadamard(x: np.ndarray) -> np.ndarray:
    """The Walsh-Hadamard transform of each row; the row length is a power of two."""
    n, d = x.shape
    step = 1
    while step < d:
        pair = x.reshape(n, d // (2 * step), 2, step)
        x = np.stack((pair[:, :, 0] + pair[:, :, 1], pair[:, :, 0] - pair[:, :, 1]), axis=2).reshape(n, d)
        step *= 2
    return x / np.sqrt(d)


def probe_keys(unit: np.ndarray) -> np.ndarray:
    """``TABLES * PROBES`` bucket keys for each row of unit vectors."""
    n, d = unit.shape
    width = max(NEAR_COORDINATES, 1 << (d - 1).bit_length())
    padded = np.zeros((n, width))
    padded[:, :d] = unit
    random = np.random.default_rng(d)
    out = []
    for table in range(TABLES):
        loss = np.zeros((n, len(_CHOICES)))
        keys = np.full((n, len(_CHOICES)), table * 1_000_003 + d, np.uint64)
        for k in range(HASHES):
            x = padded
            for _ in range(3):
                x = hadamard(x * random.choice([-1.0, 1.0], width))
            size = np.abs(x)
            top = np.argsort(-size, axis=1, kind="stable")[:, :NEAR_COORDINATES]
            near = np.take_along_axis(size, top, 1)
            code = (2 * top + (np.take_along_axis(x, top, 1) < 0)).astype(np.uint64)
            loss += ((near[:, :1] - near) ** 2)[:, _CHOICES[:, k]]
            keys = mix(keys + code[:, _CHOICES[:, k]])
        best = np.argsort(loss, axis=1, kind="stable")[:, :PROBES]
        out.append(np.take_along_axis(keys, best, 1))
    return np.concatenate(out, axis=1).view(np.int64)


def unit_vectors(vectors: DataFrame) -> DataFrame:
    """``id, unit, same, keys`` of ``vectors`` (``id, vector``); unusable vectors have NULL there.

    ``unit`` holds the normalized doubles and ``same`` their digest.
    """

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            column = batch.column(1)
            units: list[bytes | None] = [None] * len(batch)
            keys: list[np.ndarray | None] = [None] * len(batch)
            lengths = np.array([len(v) if v.is_valid else 0 for v in column])
            for d in np.unique(lengths[lengths > 0]):
                at = np.flatnonzero(lengths == d)
                x = column.take(pa.array(at)).flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(-1, d)
                largest = np.abs(x).max(axis=1, keepdims=True)
                usable = (np.isfinite(x).all(axis=1, keepdims=True) & (largest > 0))[:, 0]
                at, x = at[usable], x[usable] / largest[usable]
                x /= np.linalg.norm(x, axis=1, keepdims=True)
                for k, unit, own in zip(at, x, probe_keys(x)):
                    units[k], keys[k] = unit.tobytes(), own
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column(0),
                    pa.array(units, pa.binary()),
                    pa.array([None if u is None else xxhash.xxh128_digest(u) for u in units], pa.binary()),
                    pa.array(keys, pa.list_(pa.int64())),
                ],
                ["id", "unit", "same", "keys"],
            )

    return vectors.mapInArrow(rows, "id long, unit binary, same binary, keys array<long>")


def close_pairs(units: DataFrame, pairs: DataFrame, cosine: float) -> DataFrame:
    """The ``pairs`` whose cosine is ``cosine`` or more."""

    def confirmed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keep = []
            for x, y in zip(batch.column(2), batch.column(3)):
                x, y = (np.frombuffer(v.as_buffer(), np.float64) for v in (x, y))
                keep.append(len(x) == len(y) and float(x @ y) >= cosine)
            yield batch.select([0, 1]).filter(pa.array(keep, pa.bool_()))

    left = units.select(F.col("id").alias("a"), F.col("unit").alias("x"))
    right = units.select(F.col("id").alias("b"), F.col("unit").alias("y"))
    return pairs.join(left, "a").join(right, "b").select("a", "b", "x", "y").mapInArrow(confirmed, "a long, b long")


def close_matrix(x: np.ndarray, y: np.ndarray, cosine: float) -> np.ndarray:
    """Which unit vectors of ``x`` and ``y``, given as bytes, have a cosine of ``cosine`` or more."""
    sizes = [np.array([len(v) for v in side]) for side in (x, y)]
    width = int(max(s.max() for s in sizes))
    left, right = (np.frombuffer(b"".join(v.ljust(width, b"\0") for v in side)).reshape(len(side), -1) for side in (x, y))
    return (left @ right.T >= cosine) & (sizes[0][:, None] == sizes[1])


def links_in_groups(grouped: DataFrame, cosine: float) -> DataFrame:
    """``id, others``: how many rows each member of a group is linked with, copies counted.

    ``grouped`` has ``component, id, unit, copies``.  Groups are cut into blocks of
    about ``BLOCK`` rows and pairs of blocks are compared as matrices, so no task
    holds a whole large group and no pair is written.
    """
    sizes = grouped.groupBy("component").agg(F.ceil(F.count("*") / BLOCK).cast("int").alias("parts"))
    placed = grouped.join(sizes, "component").withColumn("part", F.expr("cast(pmod(xxhash64(id), parts) as int)"))
    blocks = placed.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("parts") - 1))).select(
        "component", "id", "unit", "copies", "part", F.least("part", "other").alias("i"), F.greatest("part", "other").alias("j")
    )

    def counted(table: pa.Table) -> pa.Table:
        x = np.frombuffer(b"".join(table["unit"].to_pylist()), np.float64).reshape(len(table), -1)
        copies, part = table["copies"].to_numpy(), table["part"].to_numpy()
        low = part == table["i"][0].as_py()
        found = np.zeros(len(table), np.int64)
        if low.all():
            near = x @ x.T >= cosine
            np.fill_diagonal(near, False)
            found = near @ copies
        else:
            near = x[low] @ x[~low].T >= cosine
            found[low], found[~low] = near @ copies[~low], near.T @ copies[low]
        return pa.table({"id": table["id"], "others": found})

    return blocks.groupBy("component", "i", "j").applyInArrow(counted, "id long, others long").groupBy("id").agg(
        F.sum("others").alias("others")
    )


def near_vectors(
    vectors: DataFrame, id_column: str = "vec_id", vector_column: str = "embedding", cosine: float = 0.9
) -> DataFrame:
    """``id, n_links, component, kept`` for every row of ``vectors``.

    Two vectors are linked when their cosine in double precision is ``cosine`` or
    more.  ``n_links`` counts the rows linked directly, ``component`` is the
    smallest id reachable over links and ``kept`` marks the row that has it.
    Vectors that are NULL, empty or zero, or hold a NULL or non-finite component,
    link with nothing and are kept, and so are rows without an id.  Vectors of
    different length never link.  Other columns are ignored.
    """
    work = Workspace(vectors.sparkSession, "near_vectors")
    rows = work.save(
        unit_vectors(vectors.select(F.col(id_column).cast("long").alias("id"), F.col(vector_column).alias("vector"))), "units"
    )
    usable = rows.where("same is not null and id is not null")
    classes = work.save(usable.groupBy("same").agg(F.min("id").alias("first"), F.count("*").alias("copies")), "classes")
    units = work.save(usable.join(classes.select(F.col("first").alias("id"), "copies"), "id"), "distinct")
    groups = bucket_groups(
        units.select("id", F.explode("keys").alias("key")),
        lambda pairs: close_pairs(units, pairs, cosine),
        lambda wanted: units.join(small_side(wanted), "id", "left_semi").select("id", F.col("unit").alias("item")),
        lambda x, y: close_matrix(x, y, cosine),
        BUCKET_BLOCK,
        work,
    )
    grouped = groups.withColumnRenamed("node", "id").join(units.select("id", "unit", "copies"), "id")
    counts = work.save(links_in_groups(work.save(grouped, "grouped"), cosine), "counts")
    component = F.coalesce("component", "first", "id")
    return (
        rows.select("id", "same")
        .join(classes, "same", "left")
        .join(groups.withColumnRenamed("node", "first"), "first", "left")
        .join(counts.withColumnRenamed("id", "first"), "first", "left")
        .select(
            "id",
            (F.coalesce("others", F.lit(0)) + F.coalesce("copies", F.lit(1)) - 1).alias("n_links"),
            component.alias("component"),
            F.coalesce(F.col("id") == component, F.lit(True)).alias("kept"),
        )
    )
