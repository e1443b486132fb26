"""Words and shingles of whole texts as 64-bit hashes, computed batch by batch.

A word is a run of bytes other than space and ``\\t \\n \\v \\f \\r``; the letters
A-Z are lower-cased first.  Hashes depend only on the bytes, so they agree
between tasks, runs and machines.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import SparkSession

#: Bytes that Spark hands to a Python task at a time, unless the session sets another bound.
BATCH_BYTES = "16m"
BLOCK_BYTES = 1 << 20
_ODD = 0x9E3779B97F4A7C15
_MASK = (1 << 64) - 1


def bound_batches(spark: SparkSession) -> None:
    """Keep batches of whole texts small, so that long ones do not fill an executor."""
    key = "spark.sql.execution.arrow.maxBytesPerBatch"
    if key not in spark.conf.getAll:
        spark.conf.set(key, BATCH_BYTES)


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values one to one, so that every input bit moves every output bit."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x = x ^ (x >> np.uint64(27))
    x = x * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, base, np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


_BYTE = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(_ODD))
_BYTE[65:91] = _BYTE[97:123]
_SPACE = np.zeros(256, bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True
_UP = _powers(_ODD, BLOCK_BYTES + 1)
_DOWN = _powers(pow(_ODD, -1, 1 << 64), BLOCK_BYTES + 1)


def _block_hashes(raw: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    gap = np.ones(len(raw) + 2, bool)
    np.take(_SPACE, raw, out=gap[1:-1])
    edges = np.flatnonzero(gap[1:] != gap[:-1])
    starts, ends = edges[::2], edges[1::2]
    up, down = (_UP, _DOWN) if len(raw) < len(_UP) else (_powers(_ODD, len(raw) + 1), _powers(pow(_ODD, -1, 1 << 64), len(raw) + 1))
    total = np.zeros(len(raw) + 1, np.uint64)
    np.cumsum(_BYTE[raw] * up[: len(raw)], out=total[1:])
    return mix((total[ends] - total[starts]) * down[starts] + (ends - starts).astype(np.uint64)), starts, ends


def word_spans(raw: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hash, first byte and end byte of every word in a UTF-8 text given as uint8.

    The text is hashed in blocks cut at white space, so memory follows the number
    of words and the longest word, not eight-byte copies of the text.
    """
    found, at = [], 0
    while at < len(raw):
        end = min(len(raw), at + BLOCK_BYTES)
        while end < len(raw):
            gaps = np.flatnonzero(_SPACE[raw[max(at, end - 4096) : end]])
            if len(gaps):
                end = max(at, end - 4096) + int(gaps[-1]) + 1
                break
            end = min(len(raw), end + 4096)
        hashes, starts, ends = _block_hashes(raw[at:end])
        found.append((hashes, starts + at, ends + at))
        at = end
    if not found:
        return np.empty(0, np.uint64), np.empty(0, np.int64), np.empty(0, np.int64)
    return tuple(np.concatenate(x) for x in zip(*found))


def shingles(words: np.ndarray, size: int) -> np.ndarray:
    """One hash for each run of ``size`` words, in order; a shorter text is one run of all its words."""
    if not len(words):
        return words
    size = min(size, len(words))
    n = len(words) - size + 1
    total = np.full(n, size, np.uint64)
    for k in range(size):
        total = total * np.uint64(_ODD) + words[k : k + n]
    return mix(total)


def texts(batch: pa.RecordBatch, column: str) -> Iterator[np.ndarray]:
    """The UTF-8 bytes of each row's text as uint8, without copying; NULL is empty."""
    values = batch.column(batch.schema.get_field_index(column))
    if not pa.types.is_large_string(values.type):
        values = values.cast(pa.large_string())
    if not len(values):
        return
    _, offsets, data = values.buffers()
    bounds = np.frombuffer(offsets, np.int64, len(values) + 1, values.offset * 8)
    raw = np.frombuffer(data, np.uint8) if data is not None and data.size else np.empty(0, np.uint8)
    valid = values.is_valid().to_numpy(zero_copy_only=False)
    for k in range(len(values)):
        yield raw[bounds[k] : bounds[k + 1]] if valid[k] else raw[:0]
