"""Benchmark items in training texts, also where they were edited.

All three-word runs of an item are its seeds: an edit breaks some of them, and no one
knows which.  Where a seed stands in a document and the words around it hold enough of the
item's words, a local (Smith-Waterman) alignment tells how much of the item is there.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flowlens.llm.text import shingles, texts, word_spans

SIZE = 3
#: Shorter items say nothing about where a text comes from, unless the caller wants them.
LEAST_WORDS = 8
#: Share of the best possible alignment score from which a passage counts as a copy.
LEAST_SCORE = 0.5
#: Items that one pass over the documents looks for; more items take more passes.
ITEMS_A_PASS = 10_000
MATCH, MISMATCH, GAP = 2, -1, -1
_ALIGNED_AT_ONCE = 2_048


def align(items: np.ndarray, windows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The best local alignment score of each item with its window, and where it ends in the window.

    Rows are word hashes, padded with 0 in ``items`` and 1 in ``windows``.
    """
    n, width = windows.shape
    above = np.zeros((n, width + 1), np.int32)
    best, end = np.zeros(n, np.int32), np.zeros(n, np.int64)
    slope = -GAP * np.arange(width + 1, dtype=np.int32)
    for k in range(items.shape[1]):
        row = np.zeros_like(above)
        step = np.where(windows == items[:, k : k + 1], np.int32(MATCH), np.int32(MISMATCH))
        np.maximum(above[:, :-1] + step, above[:, 1:] + GAP, out=row[:, 1:])
        np.maximum(row, 0, out=row)
        # Gaps along the window: each cell may continue the best cell to its left.
        row = np.maximum.accumulate(row + slope, axis=1) - slope
        at = row.argmax(axis=1)
        top = row[np.arange(n), at]
        better = top > best
        best[better], end[better] = top[better], at[better]
        above = row
    return best, end


class Items(NamedTuple):
    """Benchmark items as padded word hashes, and their seeds sorted by hash."""

    ids: np.ndarray
    words: np.ndarray
    lengths: np.ndarray
    seeds: np.ndarray
    seed_item: np.ndarray
    seed_at: np.ndarray
    sizes: list[int]


def prepare(rows: list[tuple[int, str]]) -> Items:
    """The items with all their runs as seeds; an item of one or two words is a seed itself."""
    found = [word_spans(np.frombuffer(text.encode(), np.uint8))[0] for _, text in rows]
    lengths = np.array([len(w) for w in found], np.int64)
    words = np.zeros((len(rows), int(lengths.max(initial=1))), np.uint64)
    for k, own in enumerate(found):
        words[k, : len(own)] = own
    runs = [shingles(own, SIZE) for own in found]
    flat = np.concatenate(runs) if runs else np.empty(0, np.uint64)
    item = np.repeat(np.arange(len(rows)), [len(r) for r in runs])
    at = np.concatenate([np.arange(len(r)) for r in runs]) if runs else np.empty(0, np.int64)
    order = np.argsort(flat, kind="stable")
    sizes = sorted({min(SIZE, len(own)) for own in found if len(own)})
    return Items(np.array([k for k, _ in rows], np.int64), words, lengths, flat[order], item[order], at[order], sizes)


def held_words(items: np.ndarray, windows: np.ndarray) -> np.ndarray:
    """How many words of each item stand anywhere in its window: no alignment matches more."""
    found = np.zeros(len(items), np.int64)
    for k in range(items.shape[1]):
        found += (windows == items[:, k : k + 1]).any(axis=1)
    return found


def find_items(words: np.ndarray, items: Items) -> list[tuple[int, int, int, float]]:
    """``item, first word, words, score`` of each passage that copies an item."""
    runs = [shingles(words, size) for size in items.sizes if len(words) >= size]
    place = np.concatenate([np.arange(len(own)) for own in runs]) if runs else np.empty(0, np.int64)
    low, high = (np.searchsorted(items.seeds, np.concatenate(runs or [words[:0]]), side=side) for side in ("left", "right"))
    hit = np.flatnonzero(high > low)
    if not len(hit):
        return []
    times = high[hit] - low[hit]
    seed = np.repeat(low[hit], times) + np.arange(times.sum()) - np.repeat(np.cumsum(times) - times, times)
    item = items.seed_item[seed]
    length = items.lengths[item]
    # Hits of one copy fall into the same or the next stretch of an item's length.
    stretch = (np.repeat(place[hit], times) - items.seed_at[seed]) // length
    found = np.unique(np.stack((item, stretch)), axis=1)
    out: dict[tuple[int, int], tuple[int, int, int, float]] = {}
    for at in range(0, found.shape[1], _ALIGNED_AT_ONCE):
        item, stretch = found[:, at : at + _ALIGNED_AT_ONCE]
        length = items.lengths[item]
        width = int(length.max())
        start = stretch * length - length // 2
        place = start[:, None] + np.arange(3 * width)
        inside = (place >= 0) & (place < len(words)) & (np.arange(3 * width) < 3 * length[:, None])
        windows = np.where(inside, words[np.clip(place, 0, len(words) - 1)], np.uint64(1))
        own = items.words[item, :width]
        enough = held_words(own, windows) >= LEAST_SCORE * length
        if not enough.any():
            continue
        item, length, start, own, windows = (x[enough] for x in (item, length, start, own, windows))
        score, end = align(own, windows)
        good = np.flatnonzero(score >= LEAST_SCORE * MATCH * length)
        if len(good):
            before = np.where(np.arange(3 * width) < end[good, None], windows[good], np.uint64(1))
            _, back = align(own[good][:, ::-1], before[:, ::-1])
            for k, begin in zip(good, start[good] + 3 * width - back):
                stop = start[k] + end[k]
                one = (int(item[k]), int(begin), int(stop - begin), float(score[k] / (MATCH * length[k])))
                out[one[0], int(stop)] = one
    return list(out.values())


def contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    item_column: str = "item_id",
    item_text_column: str = "text",
    least_words: int = LEAST_WORDS,
) -> DataFrame:
    """``id, item_id, first_word, words, score`` of every passage of ``docs`` that copies an item.

    ``score`` is the alignment score as a share of that of an exact copy; passages
    from ``LEAST_SCORE`` on are listed.  Items with fewer than ``least_words`` words (1 or more), NULL texts
    and items or rows without an id are not searched for or in.  Repeated items and rows are each reported.  Without items or documents the
    result is empty.
    """
    spark = docs.sparkSession
    docs = docs.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).alias("text")).where("id is not null")
    queries = benchmark.select(F.col(item_column).cast("long").alias("id"), F.col(item_text_column).alias("text"))
    queries = queries.where(f"id is not null and size(split(trim(text), '[ \\\\t-\\\\r]+')) >= {least_words}")
    passes = -(-queries.count() // ITEMS_A_PASS)
    shape = "id long, item_id long, first_word long, words long, score double"
    found = spark.createDataFrame([], shape)
    for k in range(passes):
        part = queries.where(F.pmod(F.xxhash64("id"), F.lit(passes)) == k).orderBy("id", "text").collect()
        found = found.union(_search(docs, prepare([(r.id, r.text) for r in part]), shape))
    return found


def _search(docs: DataFrame, items: Items, shape: str) -> DataFrame:
    chosen = docs.sparkSession.sparkContext.broadcast(items)

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        items = chosen.value
        for batch in batches:
            rows = []
            for doc, raw in zip(batch.column(0).to_pylist(), texts(batch, "text")):
                rows += [(doc, int(items.ids[k]), *rest) for k, *rest in find_items(word_spans(raw)[0], items)]
            kinds = [pa.int64()] * 4 + [pa.float64()]
            columns = zip(*rows) if rows else [[]] * 5
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, k) for c, k in zip(columns, kinds)], ["id", "item_id", "first_word", "words", "score"]
            )

    return docs.mapInArrow(search, shape)
