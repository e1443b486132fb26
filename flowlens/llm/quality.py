"""Document quality by a generalised additive model with pairwise interactions.

Every feature of a text is binned.  Boosting visits the features in turn and adds
one shallow tree over a single feature's bins each time, then does the same over
the grids of the feature pairs that explain most of what is left.  The sum of
trees is one lookup table per feature and pair, so a score is a few table reads
added up, and each table shows what its feature contributes.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flowlens.llm.text import bound_batches, shingles, texts, word_spans

FEATURES = [
    "log_bytes", "upper", "digits", "stops", "other_marks", "not_ascii", "log_words", "mean_word", "spread_word",
    "longest_word", "distinct_words", "top_word", "repeats_last", "distinct_runs", "words_a_line", "marked_ends",
    "lone_marks",
]
BINS = 24
PAIRS = 6
ROUNDS = 60
RATE = 0.15
LEAF = 5.0
#: Labelled rows that training reads; the model has a few thousand numbers, so more rows change little.
SAMPLE_ROWS = 20_000

_KIND = np.full(256, 4)
_KIND[97:123], _KIND[65:91], _KIND[48:58], _KIND[128:] = 0, 1, 2, 5
_KIND[[33, 39, 44, 46, 58, 59, 63]] = 3
_KIND[[9, 10, 11, 12, 13, 32]] = 6


def describe(raw: np.ndarray) -> np.ndarray:
    """The features of one text; all zero for a text without words."""
    words, starts, ends = word_spans(raw)
    n = len(words)
    if not n:
        return np.zeros(len(FEATURES))
    kinds = np.bincount(_KIND[raw], minlength=7)
    seen = kinds[:6] / max(1, kinds[:6].sum())
    length = ends - starts
    _, counts = np.unique(words, return_counts=True)
    runs = shingles(words, 5)
    last = _KIND[raw[ends - 1]]
    return np.array([
        np.log1p(len(raw)), *seen[1:], np.log1p(n), length.mean(), length.std(), np.log1p(length.max()),
        len(counts) / n, counts.max() / n, (words[1:] == words[:-1]).mean() if n > 1 else 0.0,
        len(np.unique(runs)) / len(runs), n / (1 + np.count_nonzero(raw == 10)), (last == 4).mean(),
        ((length == 1) & (last == 4)).mean(),
    ])


@dataclass
class AdditiveModel:
    """Bin edges and lookup tables; ``tables`` maps one or two feature numbers to a grid."""

    edges: list[np.ndarray]
    base: float
    tables: dict[tuple[int, ...], np.ndarray]

    def bins(self, x: np.ndarray) -> np.ndarray:
        return np.stack([np.searchsorted(e, x[:, k], side="right") for k, e in enumerate(self.edges)], axis=1)

    def score(self, x: np.ndarray) -> np.ndarray:
        """The probability of label 1 for each row of features."""
        b = self.bins(x)
        total = np.full(len(x), self.base)
        for at, table in self.tables.items():
            total += table[tuple(b[:, k] for k in at)]
        return 1 / (1 + np.exp(-total))


def tree(slope: np.ndarray, weight: np.ndarray, depth: int = 2) -> tuple[np.ndarray, float]:
    """The steps of a shallow tree over a grid of summed gradients, and its gain."""
    g, h = slope.sum(), weight.sum()
    own = g * g / (h + 1)
    best = (0.0, None)
    if depth:
        for axis in range(slope.ndim):
            rest = tuple(k for k in range(slope.ndim) if k != axis)
            left, heavy = np.cumsum(slope.sum(axis=rest))[:-1], np.cumsum(weight.sum(axis=rest))[:-1]
            gain = left**2 / (heavy + 1) + (g - left) ** 2 / (h - heavy + 1) - own
            gain[(heavy < LEAF / 4) | (h - heavy < LEAF / 4)] = 0
            if len(gain) and gain.max() > best[0] + 1e-9:
                best = (float(gain.max()), (axis, int(gain.argmax()) + 1))
    if best[1] is None:
        return np.full(slope.shape, g / (h + 1)), 0.0
    axis, cut = best[1]
    low, high = (tuple(slice(*s) if k == axis else slice(None) for k in range(slope.ndim)) for s in ((0, cut), (cut, None)))
    (a, more), (b, most) = tree(slope[low], weight[low], depth - 1), tree(slope[high], weight[high], depth - 1)
    return np.concatenate((a, b), axis=axis), best[0] + more + most


def fit(x: np.ndarray, y: np.ndarray) -> AdditiveModel:
    """Boost single features, then the best pairs, on rows of features and 0/1 labels."""
    edges = [np.unique(np.quantile(v, np.linspace(0, 1, BINS + 1)[1:-1])) if len(v) else np.empty(0) for v in x.T]
    share = (y.sum() + 1) / (len(y) + 2)
    model = AdditiveModel(edges, float(np.log(share / (1 - share))), {})
    if len(np.unique(y)) < 2:
        return model
    b, total = model.bins(x), np.full(len(x), model.base)

    def sums(at: tuple[int, ...]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        shape = tuple(len(edges[k]) + 1 for k in at)
        cell = np.ravel_multi_index(tuple(b[:, k] for k in at), shape)
        p = 1 / (1 + np.exp(-total))
        count = int(np.prod(shape))
        slope, weight = (np.bincount(cell, v, count).reshape(shape) for v in (y - p, p * (1 - p)))
        return slope, weight, cell

    def boost(parts: list[tuple[int, ...]], rounds: int) -> None:
        for _ in range(rounds):
            for at in parts:
                slope, weight, cell = sums(at)
                step = RATE * tree(slope, weight)[0]
                model.tables[at] = model.tables.get(at, 0) + step
                total[:] += step.ravel()[cell]

    boost([(k,) for k in range(x.shape[1])], ROUNDS)
    gains = {at: tree(*sums(at)[:2])[1] for at in combinations(range(x.shape[1]), 2)}
    boost(sorted(gains, key=lambda at: (-gains[at], at))[:PAIRS], ROUNDS // 2)
    return model


def train(docs: DataFrame, labels: DataFrame, id_column: str, text_column: str, sample_rows: int = SAMPLE_ROWS) -> AdditiveModel:
    """Fit on at most ``sample_rows`` labelled rows, chosen by a hash of their id.

    ``labels`` has ``id, y``; rows with a NULL in either are left out.
    """
    chosen = labels.where("id is not null and y is not null").orderBy(F.xxhash64("id"), "id", "y").limit(sample_rows)

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = pa.array([describe(raw) for raw in texts(batch, "text")], pa.list_(pa.float64()))
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), found], ["id", "y", "x"])

    own = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    found = own.join(F.broadcast(chosen), "id").select("id", F.col("y").cast("double"), "text")
    seen = found.mapInArrow(rows, "id long, y double, x array<double>").toPandas().sort_values("id", kind="stable")
    x = np.array(seen["x"].tolist(), float).reshape(len(seen), len(FEATURES))
    return fit(x, seen["y"].to_numpy())


def quality_scores(
    docs: DataFrame, labels: DataFrame, id_column: str = "doc_id", text_column: str = "text", label_column: str = "quality"
) -> DataFrame:
    """``docs`` with ``held_out`` and ``score``: how likely a text has label 1.

    Only whole texts are inputs of the model.  It learns from the labels of ids
    whose CRC-32 (of the id as text) is no multiple of 5; the others are marked
    ``held_out``, for measuring.  Every row gets a score: NULL, empty and blank
    texts that of a text without words.  Without labels of both classes the score is
    the smoothed share of label 1, and 0.5 without any.  Repeated rows get equal scores.
    Columns of ``docs`` named ``held_out`` or ``score`` are replaced.
    """
    bound_batches(docs.sparkSession)
    fold = F.crc32(F.coalesce(F.col(id_column).cast("string"), F.lit("")).cast("binary")) % 5 == 0
    known = labels.where(~fold).select(F.col(id_column).alias("id"), F.col(label_column).alias("y"))
    model = train(docs, known, id_column, text_column)

    @F.arrow_udf("double")
    def score(column: pa.Array) -> pa.Array:
        batch = pa.RecordBatch.from_arrays([column], ["text"])
        return pa.array(model.score(np.array([describe(raw) for raw in texts(batch, "text")])))

    return docs.withColumn("held_out", fold).withColumn("score", score(F.col(text_column)))
