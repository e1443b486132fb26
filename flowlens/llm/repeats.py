"""Periodic runs of words inside one document, found with suffix trees.

A run is a longest stretch of words that repeats with some period, such as a line
pasted twenty times.  Every run holds a Lyndon word as long as its period in the
order of the words or in the reverse order (the runs theorem), so the longest Lyndon
word at each place is the only candidate there.  How far a candidate's repetition
reaches is asked of two suffix trees, one of the text and one of its reversal.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flowlens.llm.bpe import small_batches
from flowlens.llm.text import shingles, texts

#: A run has at least this many words, and two periods.
LEAST_WORDS = 12
RUNS = "array<struct<start: bigint, length: bigint, period: bigint>>"


def suffix_tree(letters: list[int]) -> tuple[list[dict[int, int] | None], list[int], list[int]]:
    """Ukkonen's suffix tree: for each node its children by first letter, and the ends of its edge.

    The last letter must occur once.  Leaves have no children, and are numbered with the
    inner nodes in the order in which they were made.
    """
    n = len(letters)
    children: list[dict[int, int] | None] = [{}]
    first, end, link = [0], [0], [0]
    node = edge = length = waiting = 0
    for at, letter in enumerate(letters):
        waiting += 1
        made = 0
        while waiting:
            if not length:
                edge = at
            below = children[node]
            child = below.get(letters[edge])
            if child is None:
                below[letters[edge]] = len(first)
                children.append(None)
                first.append(at)
                end.append(n)
                link.append(0)
                if made:
                    link[made] = node
                    made = 0
            else:
                start = first[child]
                size = min(end[child], at + 1) - start
                if length >= size:
                    edge += size
                    length -= size
                    node = child
                    continue
                if letters[start + length] == letter:
                    length += 1
                    if made:
                        link[made] = node
                    break
                inner = len(first)
                below[letters[edge]] = inner
                children += [{letters[start + length]: child, letter: inner + 1}, None]
                first += [start, at]
                end += [start + length, n]
                link += [0, 0]
                first[child] = start + length
                if made:
                    link[made] = inner
                made = inner
            waiting -= 1
            if node:
                node = link[node]
            elif length:
                length -= 1
                edge = at - waiting + 1
    return children, first, end


def leaves(tree: tuple, n: int, reverse: bool = False) -> tuple[np.ndarray, np.ndarray]:
    """The suffixes in the order of the Euler tour, and how deep the tour stays between two of them.

    The end mark (letter 0) comes first among a node's children, the others in their
    order or, with ``reverse``, in the opposite one.
    """
    children, first, end = tree
    order, shared = [], []
    lowest, stack = 0, [(0, 0, 0)]
    while stack:
        node, depth, branched = stack.pop()
        if branched >= 0:
            lowest = branched
        below = children[node]
        if below is None:
            order.append(n - depth - (end[node] - first[node]))
            shared.append(lowest)
            continue
        depth += end[node] - first[node]
        letters = sorted(below, reverse=not reverse)
        if reverse and letters[0] == 0:
            letters = [*letters[1:], 0]
        # The last one pushed is visited first; only the others turn back at this node.
        stack += [(below[letter], depth, depth) for letter in letters[:-1]]
        stack.append((below[letters[-1]], depth, -1))
    return np.array(order), np.array(shared)


class CommonPrefixes:
    """The length of the common prefix of any two suffixes, in constant time each.

    The lowest common ancestor of two leaves is the lowest node that the Euler tour
    meets between them; a table of minima over powers of two finds its depth.
    """

    def __init__(self, order: np.ndarray, shared: np.ndarray) -> None:
        self.place = np.empty(len(order), np.int64)
        self.place[order] = np.arange(len(order))
        self.minima = [shared.astype(np.int32)]
        while 2 << len(self.minima) - 1 <= len(order):
            last, step = self.minima[-1], 1 << len(self.minima) - 1
            self.minima.append(np.minimum(last[:-step], last[step:]))

    def lengths(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Common prefix lengths of the suffixes at ``a`` and at ``b``, which must differ."""
        x, y = self.place[a], self.place[b]
        low, high = np.minimum(x, y) + 1, np.maximum(x, y) + 1
        level = np.frexp(high - low)[1] - 1
        out = np.empty(len(a), np.int64)
        for k in np.unique(level):
            at = level == k
            out[at] = np.minimum(self.minima[k][low[at]], self.minima[k][high[at] - (1 << k)])
        return out


def _lyndon_ends(place: list[int]) -> list[int]:
    """Where the longest Lyndon word at each position ends: at the next smaller suffix."""
    n = len(place) - 1
    ends = [n] * (n + 1)
    for at in range(n - 1, -1, -1):
        after = at + 1
        while place[after] > place[at]:
            after = ends[after]
        ends[at] = after
    return ends[:n]


def maximal_runs(words: np.ndarray, least: int = LEAST_WORDS) -> np.ndarray:
    """``start, length, period`` of every run of at least ``least`` words, by start and period."""
    n = len(words)
    letters = (np.unique(words, return_inverse=True)[1] + 1).tolist()
    tree = suffix_tree([*letters, 0])
    order, shared = leaves(tree, n + 1)
    onward = CommonPrefixes(order, shared)
    back = CommonPrefixes(*leaves(suffix_tree([*letters[::-1], 0]), n + 1))
    opposite = np.empty(n + 1, np.int64)
    opposite[leaves(tree, n + 1, reverse=True)[0]] = np.arange(n + 1)
    found = []
    for place in (onward.place, opposite):
        start = np.arange(n)
        root_end = np.array(_lyndon_ends(place.tolist()), np.int64)
        period = root_end - start
        left = back.lengths(n - start, n - root_end)
        right = onward.lengths(start, root_end)
        whole = left + period + right
        keep = whole >= np.maximum(2 * period, least)
        found.append(np.stack([start - left, whole, period], 1)[keep])
    runs = np.unique(np.concatenate(found), axis=0)
    return runs[np.lexsort((runs[:, 2], runs[:, 0]))]


def runs_of(words: np.ndarray, least: int = LEAST_WORDS) -> np.ndarray:
    """The runs of a whole text, given one hash for each word.

    Half of a run's words at least, and as many as ``least`` / 2, stand there twice.  So
    runs lie in stretches covered by repeated sequences of that length, and only those
    stretches need trees; most texts have none.
    """
    size = (least + 1) // 2
    found = [np.empty((0, 3), np.int64)]
    if len(words) >= least:
        seen = shingles(words, size)
        order = np.argsort(seen, kind="stable")
        same = seen[order[1:]] == seen[order[:-1]]
        edges = np.zeros(len(words) + 1, np.int64)
        again = np.union1d(order[1:][same], order[:-1][same])
        np.add.at(edges, again, 1)
        np.add.at(edges, again + size, -1)
        covered = np.concatenate([[False], np.cumsum(edges)[:-1] > 0, [False]])
        cuts = np.flatnonzero(covered[1:] != covered[:-1])
        for start, end in zip(cuts[::2].tolist(), cuts[1::2].tolist()):
            if end - start >= least:
                found.append(maximal_runs(words[start:end], least) + [start, 0, 0])
    return np.concatenate(found)


def periodic_runs(docs: DataFrame, text_column: str = "text", least: int = LEAST_WORDS) -> DataFrame:
    """``docs`` with ``runs`` and ``collapsed`` for every whole text.

    A word is a run of characters other than space and ``\\t \\n \\v \\f \\r``; words are told
    apart exactly, by their bytes.  ``runs`` lists ``start, length, period`` (in words, from 0)
    of every stretch of at least ``least`` words and two periods that cannot grow, by start and
    period.  ``collapsed`` is the text with the first period of each run alone, its words
    joined by a space.  A NULL or empty text has no runs and collapses to an empty text.
    Columns of ``docs`` named ``runs`` or ``collapsed`` are replaced.  Memory follows the
    longest repetitive stretch of one text, about 1 KB a word.
    """
    rest = docs.drop("runs", "collapsed")

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches):
            found, collapsed = [], []
            for raw in texts(batch, text_column):
                words = raw.tobytes().split()
                numbers: dict[bytes, int] = {}
                runs = runs_of(np.array([numbers.setdefault(w, len(numbers)) for w in words], np.uint64), least)
                found.append(runs)
                if len(runs):
                    edges = np.zeros(len(words) + 1, np.int64)
                    np.add.at(edges, runs[:, 0] + runs[:, 2], 1)
                    np.add.at(edges, runs[:, 0] + runs[:, 1], -1)
                    words = [words[k] for k in np.flatnonzero(np.cumsum(edges)[:-1] == 0)]
                collapsed.append(b" ".join(words))
            values = np.concatenate([np.empty((0, 3), np.int64), *found])
            parts = pa.StructArray.from_arrays([pa.array(c) for c in values.T], ["start", "length", "period"])
            offsets = np.cumsum([0, *map(len, found)]).astype(np.int32)
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.ListArray.from_arrays(offsets, parts), pa.array(collapsed, pa.binary()).cast(pa.string())],
                [*batch.schema.names, "runs", "collapsed"],
            )

    schema = rest.withColumns({"runs": F.lit(None).cast(RUNS), "collapsed": F.lit("")}).schema
    return rest.mapInArrow(rows, schema)
