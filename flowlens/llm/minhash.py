"""Near-duplicate documents by one-permutation MinHash.

Every document's set of word shingles is hashed once; the hash range is cut into
bins and the smallest hash of each bin is kept.  An empty bin borrows the value
of the first filled bin in a fixed random order of its own, which keeps the
chance of agreement equal to the similarity.  Bins are banded into bucket keys.
Each bucket contributes a star: every member is paired with one centre.  Members
that no link has joined by then are compared with all others of their bucket.
Pairs become links only after a comparison of the full sets.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flowlens.llm.graph import bucket_groups, small_side
from flowlens.llm.text import bound_batches, mix, shingles, texts, word_spans
from flowlens.sources.sinks import Workspace

BINS = 128
BAND_ROWS = 5
BANDS = BINS // BAND_ROWS
#: Documents on each side of one comparison inside a bucket, and shingles compared at a time.
BUCKET_BLOCK = 256
COLUMNS = 8_192
_ORDER = np.argsort(mix(np.arange(1, BINS * BINS + 1, dtype=np.uint64)).reshape(BINS, BINS), axis=1)
_LOW = np.arange(BINS, dtype=np.uint64) << np.uint64(64 - BINS.bit_length() + 1)


def shingle_set(raw: np.ndarray, size: int) -> np.ndarray:
    """The sorted distinct shingle hashes of one text."""
    found = np.sort(shingles(word_spans(raw)[0], size))
    return found[np.append(True, found[1:] != found[:-1])] if len(found) else found


def bucket_keys(found: np.ndarray) -> np.ndarray:
    """One key per band from a non-empty :func:`shingle_set`."""
    first = np.append(np.searchsorted(found, _LOW), len(found))
    filled = first[1:] > first[:-1]
    values = found[np.minimum(first[:-1], len(found) - 1)]
    if not filled.all():
        borrowed = values[_ORDER[np.arange(BINS), filled[_ORDER].argmax(axis=1)]]
        values = np.where(filled, values, borrowed)
    rows = values[: BANDS * BAND_ROWS].reshape(BANDS, BAND_ROWS)
    keys = np.arange(1, BANDS + 1, dtype=np.uint64)
    for k in range(BAND_ROWS):
        keys = mix(keys + rows[:, k])
    return keys.view(np.int64)


def signatures(docs: DataFrame, size: int) -> DataFrame:
    """``id, n_shingles, set_hash, keys`` per row of ``docs`` (``id, text``)."""

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts, hashes, keys, ends = [], [], [], [0]
            for raw in texts(batch, "text"):
                found = shingle_set(raw, size)
                counts.append(len(found))
                hashes.append(xxhash.xxh128_digest(found.tobytes()) if len(found) else None)
                if len(found):
                    keys.append(bucket_keys(found))
                ends.append(ends[-1] + (BANDS if len(found) else 0))
            flat = np.concatenate(keys) if keys else np.empty(0, np.int64)
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column(0),
                    pa.array(counts, pa.int64()),
                    pa.array(hashes, pa.binary()),
                    pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(flat)),
                ],
                ["id", "n_shingles", "set_hash", "keys"],
            )

    return docs.mapInArrow(rows, "id long, n_shingles long, set_hash binary, keys array<long>")


def shingle_sets(docs: DataFrame, wanted: DataFrame, size: int) -> DataFrame:
    """``id, item``: the shingle sets, as bytes, of the documents whose ``id`` is in ``wanted``."""

    def sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [shingle_set(raw, size).tobytes() for raw in texts(batch, "text")]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(found, pa.binary())], ["id", "item"])

    return docs.join(small_side(wanted), "id", "left_semi").mapInArrow(sets, "id long, item binary")


def similar_matrix(x: np.ndarray, y: np.ndarray, percent: int) -> np.ndarray:
    """Which shingle sets of ``x`` and ``y``, given as bytes, reach the similarity ``percent`` / 100."""
    sizes = [np.array([len(v) // 8 for v in side]) for side in (x, y)]
    flat = [np.frombuffer(b"".join(side), np.uint64) for side in (x, y)]
    owner = [np.repeat(np.arange(len(s)), s) for s in sizes]
    known = np.intersect1d(*flat)
    place = [np.searchsorted(known, f) for f in flat]
    held = [known[np.minimum(p, len(known) - 1)] == f if len(known) else np.zeros(len(f), bool) for p, f in zip(place, flat)]
    owner, place = [o[h] for o, h in zip(owner, held)], [p[h] for p, h in zip(place, held)]
    both = np.zeros((len(x), len(y)), np.int64)
    order = [np.argsort(p, kind="stable") for p in place]
    owner, place = [o[k] for o, k in zip(owner, order)], [p[k] for p, k in zip(place, order)]
    for at in range(0, len(known), COLUMNS):
        sides = []
        for n, o, p in zip(map(len, sizes), owner, place):
            low, high = np.searchsorted(p, (at, at + COLUMNS))
            has = np.zeros((n, min(COLUMNS, len(known) - at)), np.float32)
            has[o[low:high], p[low:high] - at] = 1
            sides.append(has)
        both += (sides[0] @ sides[1].T).astype(np.int64)
    return 100 * both >= percent * (sizes[0][:, None] + sizes[1] - both)


def linked_pairs(docs: DataFrame, pairs: DataFrame, size: int, percent: int) -> DataFrame:
    """The ``pairs`` whose full shingle sets reach the similarity ``percent`` / 100."""

    def confirmed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keep = []
            for x, y in zip(batch.column(2), batch.column(3)):
                x, y = (np.frombuffer(v.as_buffer(), np.uint64) for v in (x, y))
                both = len(np.intersect1d(x, y, assume_unique=True))
                keep.append(100 * both >= percent * (len(x) + len(y) - both))
            yield batch.select([0, 1]).filter(pa.array(keep, pa.bool_()))

    wanted = pairs.select(F.explode(F.array("a", "b")).alias("id")).distinct()
    found = shingle_sets(docs, wanted, size)
    left = found.select(F.col("id").alias("a"), F.col("item").alias("x"))
    right = found.select(F.col("id").alias("b"), F.col("item").alias("y"))
    return pairs.join(left, "a").join(right, "b").select("a", "b", "x", "y").mapInArrow(confirmed, "a long, b long")


def near_duplicates(
    docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", size: int = 5, percent: int = 80
) -> DataFrame:
    """``id, n_shingles, component, kept`` for every row of ``docs``.

    Two documents are linked when their sets of ``size``-word shingles have a
    Jaccard similarity of ``percent`` / 100 or more.  ``component`` is the
    smallest id reachable over links and ``kept`` marks the row that has it.  A
    text shorter than a shingle is one shingle.  NULL, empty and blank texts have
    none, link with nothing and are kept.  Rows with equal text are one node, so
    copies never meet pairwise.  A row without an id is kept and links nothing;
    other columns are ignored.
    """
    work = Workspace(docs.sparkSession, "near_duplicates")
    bound_batches(docs.sparkSession)
    docs = docs.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).alias("text"))
    rows = work.save(signatures(docs, size), "signatures")
    classes = work.save(
        rows.where("set_hash is not null and id is not null").groupBy("set_hash").agg(F.min("id").alias("first")),
        "classes",
    )
    distinct = rows.join(classes.select(F.col("first").alias("id")), "id", "left_semi")
    groups = bucket_groups(
        distinct.select("id", F.explode("keys").alias("key")),
        lambda pairs: linked_pairs(docs, pairs, size, percent),
        lambda wanted: shingle_sets(docs, wanted, size),
        lambda x, y: similar_matrix(x, y, percent),
        BUCKET_BLOCK,
        work,
    )
    component = F.coalesce("component", "first", "id")
    return (
        rows.select("id", "n_shingles", "set_hash")
        .join(classes, "set_hash", "left")
        .join(groups.withColumnRenamed("node", "first"), "first", "left")
        .select("id", "n_shingles", component.alias("component"), F.coalesce(F.col("id") == component, F.lit(True)).alias("kept"))
    )
