"""How well a byte model predicts a text: prediction by partial matching.

The model reads lower-cased words, one space between them, byte by byte.  It knows
what followed each context of up to six bytes in the training documents.  The longest
known context predicts; a byte it has not seen costs an escape, and the next shorter
context predicts among the bytes that are left.  Shorter contexts count each longer one
once, since they are asked only where those fail, and how often an escape is right is
measured by leaving out one training byte at a time.

All contexts are kept, in a table.  Tasks hold the most common ones; the other bytes of
the texts are joined with the table.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from flowlens.llm.bpe import small_batches
from flowlens.llm.text import bound_batches, texts
from flowlens.sources.sinks import Workspace

ORDER = 6
END = b"\n"
#: Context-and-byte codes that every task holds, whatever the corpus; the others are joined.
COMMON_CODES = 1 << 21
#: Words from this share of all training tokens on are sent to every task, at most 524,288.
LEAST_WORD_SHARE = 2.0**-19
CHUNK_BYTES = 1 << 22
SLOT_BITS = 22


def byte_codes(rows: list[bytes]) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """The bytes of ``rows`` and their ends, each with the ``ORDER`` bytes before it as one code.

    Yields codes in chunks, with the places in the chunk where the rows begin and
    stop; the codes between rows belong to none.
    """
    gap = END * ORDER
    raw = np.frombuffer(b"".join([part for row in rows for part in (gap, row, END)]), np.uint8)
    stops = np.cumsum(np.array([len(row) + 1 + ORDER for row in rows], np.int64))
    begins = np.append(0, stops[:-1]) + ORDER
    for low in range(ORDER, len(raw), CHUNK_BYTES):
        high = min(len(raw), low + CHUNK_BYTES)
        codes = np.zeros(high - low, np.int64)
        for back in range(ORDER, -1, -1):
            codes <<= 8
            codes |= raw[low - back : high - back]
        yield codes, np.clip(begins - low, 0, len(codes)), np.clip(stops - low, 0, len(codes))


class CommonCodes:
    """Chances of the most common codes: looked up by hash, where two share a place by search."""

    def __init__(self, codes: np.ndarray, chances: np.ndarray, times: np.ndarray) -> None:
        order = np.argsort(codes)
        self.codes, self.chances = codes[order], chances[order]
        self.places = np.zeros(1 << SLOT_BITS, np.int32)
        # Of codes in one place the last stays, which is the most common.
        often = np.argsort(times[order], kind="stable")
        self.places[self._slots(self.codes[often])] = often

    @staticmethod
    def _slots(codes: np.ndarray) -> np.ndarray:
        return (codes * np.int64(0x1E3779B97F4A7C15)) >> (64 - SLOT_BITS) & ((1 << SLOT_BITS) - 1)

    def find(self, codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The chance of each code, 0 for those not held, and where these stand."""
        if not len(self.codes):
            return np.zeros(len(codes)), np.arange(len(codes))
        at = self.places[self._slots(codes)]
        left = np.flatnonzero(self.codes[at] != codes)
        at[left] = np.minimum(np.searchsorted(self.codes, codes[left]), len(self.codes) - 1)
        found = self.chances[at]
        left = left[self.codes[at[left]] != codes[left]]
        found[left] = 0
        return found, left

    def scores(self, rows: list[bytes]) -> tuple[np.ndarray, list[np.ndarray]]:
        """The summed chances of each row and its end, and the row's codes that are not held."""
        out, rest = np.zeros(len(rows)), [[] for _ in rows]
        for codes, begins, stops in byte_codes(rows):
            begins = np.minimum(begins, stops)
            found, left = self.find(codes)
            total = np.append(0.0, np.cumsum(found))
            out += total[stops] - total[begins]
            low, high = np.searchsorted(left, begins), np.searchsorted(left, stops)
            for k in np.flatnonzero(high > low):
                rest[k].append(codes[left[low[k] : high[k]]])
        return out, [np.concatenate(parts) if parts else np.empty(0, np.int64) for parts in rest]


def count_words(docs: DataFrame) -> DataFrame:
    """``word, n`` of every distinct token of ``docs`` (``text, learn``), counted where ``learn`` holds."""

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            seen, other = Counter(), set()
            for raw, learn in zip(texts(batch, "text"), batch.column(1).to_pylist()):
                words = raw.tobytes().lower().split()
                if learn:
                    seen.update(words)
                    seen[END] += 1
                else:
                    other.update(words)
            other.add(END)
            words = [*seen, *(other - seen.keys())]
            counts = np.zeros(len(words), np.int64)
            counts[: len(seen)] = list(seen.values())
            found = pa.RecordBatch.from_arrays([pa.array(words, pa.binary()), pa.array(counts)], ["word", "n"])
            yield from small_batches(iter([found]), 100_000)

    return docs.mapInArrow(rows, "word binary, n long").groupBy("word").agg(F.sum("n").alias("n"))


def chunk_counts(rows: list[bytes]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Distinct codes of ``rows`` and how often each stands there, chunk by chunk."""
    for codes, begins, stops in byte_codes(rows):
        edges = np.zeros(len(codes) + 1, np.int8)
        np.add.at(edges, begins, 1)
        np.add.at(edges, np.maximum(begins, stops), -1)
        yield np.unique(codes[np.cumsum(edges[:-1]) > 0], return_counts=True)


def count_codes(docs: DataFrame) -> DataFrame:
    """``code, n, times`` of every code in ``docs`` (``text, learn``): how often where ``learn`` holds, and in all."""

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            learn = batch.column(1).to_pylist()
            plain = [b" ".join(raw.tobytes().lower().split()) for raw in texts(batch, "text")]
            for own in (True, False):
                # Each chunk leaves at once, so memory does not follow the size of the texts.
                for seen, times in chunk_counts([row for row, known in zip(plain, learn) if known == own]):
                    found = pa.RecordBatch.from_arrays([*map(pa.array, (seen, times * own, times))], ["code", "n", "times"])
                    yield from small_batches(iter([found]), 100_000)

    counted = docs.mapInArrow(rows, "code long, n long, times long")
    return counted.groupBy("code").agg(F.sum("n").alias("n"), F.sum("times").alias("times"))


def code_chances(counts: DataFrame, work: Workspace) -> DataFrame:
    """``code, chance``: log10 probability of the last byte of every code of ``counts`` (``code, n``) after those before it.

    A code holds ``ORDER`` bytes of context and one more byte; codes with ``n`` 0 were
    not learned and get what the escapes to shorter contexts leave them.
    """

    def ending(size: int) -> Column:
        return F.col("code").bitwiseAND(F.lit((1 << 8 * size) - 1))

    levels = [counts.select("code", "n")]
    for size in range(ORDER, 0, -1):
        shorter = levels[0].groupBy(ending(size).alias("code")).agg(F.count_if(F.col("n") > 0).alias("n"))
        levels.insert(0, work.save(shorter, f"codes_{size}"))

    context = F.shiftright("code", 8)
    scale = F.floor(2 * F.log2("total")).alias("scale")
    chances = None
    for size, level in enumerate(levels):
        total, kinds, once = F.sum("n"), F.count_if(F.col("n") > 0), F.count_if(F.col("n") == 1)
        # Each byte seen once would be new to its context if it were left out.  There are at
        # most 256 kinds and 128 scales, so the table of escapes stays small.
        known = level.groupBy(context.alias("context"))
        known = known.agg(total.alias("total"), kinds.alias("kinds"), once.alias("once")).where("total > 1")
        left_out = known.selectExpr(
            "total - 1 as total",
            "stack(2, kinds - 1, once, 0L, kinds, 0L, total - once) as (kinds, new, old)",
        )
        escapes = left_out.groupBy("kinds", scale).agg(((F.sum("new") + 0.5) / (F.sum("new") + F.sum("old") + 1)).alias("escape"))
        if chances is None:
            level = level.withColumn("lower", F.lit(1 / 256))
        else:
            level = level.withColumn("ending", ending(size)).join(chances.toDF("ending", "lower"), "ending")
        own = Window.partitionBy(context)
        taken = F.sum(F.when(F.col("n") > 0, F.col("lower")).otherwise(0.0))
        level = level.withColumns({"taken": taken.over(own), "total": total.over(own), "kinds": kinds.over(own)})
        level = level.withColumn("scale", scale).join(F.broadcast(escapes), ["kinds", "scale"], "left")
        escape = F.coalesce("escape", F.lit(0.5))
        chance = (
            F.when(F.col("n") > 0, (1 - escape) * F.col("n") / F.col("total"))
            .when(F.col("total") > 0, escape * F.col("lower") / F.greatest(1 - F.col("taken"), F.lit(1e-12)))
            .otherwise(F.col("lower"))
        )
        chances = level.select("code", chance.alias("chance"))
    return chances.select("code", F.log10("chance").alias("chance"))


def most_common(chances: DataFrame) -> DataFrame:
    """The rows of ``chances`` with the highest ``times``, at most ``COMMON_CODES``."""
    scale = F.floor(8 * F.log2("times"))
    taken, least = 0, float("inf")
    for row in sorted(chances.groupBy(scale.alias("scale")).count().collect(), reverse=True):
        taken += row["count"]
        if taken > COMMON_CODES:
            break
        least = row["scale"]
    return chances.where(scale >= F.lit(least))


def text_scores(docs: DataFrame, learn: Column, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """``id, learned, n_tokens, n_known, train_tokens, base_score, score`` for every row of ``docs``.

    Tokens are the lower-cased words of the whole text and one end.  Both scores are
    log10 probabilities of these tokens: ``base_score`` by the words' smoothed
    frequencies in the rows where ``learn`` holds, ``score`` by the byte model
    learned from the same rows, long texts as a whole.  ``n_known`` counts tokens that those rows
    have too and ``train_tokens`` their tokens.  NULL, empty and blank texts are one end.
    Where ``learn`` is NULL the row is not learned from.  Without rows to learn from every
    byte is equally likely.  Repeated rows and rows without an id are scored like any other.
    """
    spark = docs.sparkSession
    work = Workspace(spark, "text_scores")
    bound_batches(docs.sparkSession)
    docs = docs.select(
        F.col(id_column).alias("id"), F.coalesce(learn, F.lit(False)).alias("learned"), F.col(text_column).alias("text")
    )
    words = work.save(count_words(docs.select("text", "learned")), "words")
    total, kinds = words.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count_if(F.col("n") > 0)).first()
    codes = work.save(count_codes(docs.select("text", "learned")), "codes")
    chances = work.save(code_chances(codes, work).join(codes.select("code", "times"), "code"), "chances")
    work.drop("codes", *[f"codes_{size}" for size in range(1, ORDER + 1)])
    held = most_common(chances).toArrow()
    held = spark.sparkContext.broadcast([held[c].to_numpy() for c in ("code", "chance", "times")])
    base = F.log10((F.col("n") + 0.1) / F.lit(total + 0.1 * (kinds + 1))).alias("base")
    words = words.select("word", (F.col("n") > 0).cast("long").alias("known"), base, "n")
    often = F.col("n") >= total * LEAST_WORD_SHARE
    common = words.where(often & (F.col("n") > 0) | (F.col("word") == F.lit(END))).toArrow()
    values = np.stack([common[c].to_numpy().astype(np.float64) for c in ("known", "base")], axis=1)
    table = spark.sparkContext.broadcast((common["word"].to_pylist(), values))

    def summed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names, values = table.value
        number = {w: k for k, w in enumerate(names)}
        values = np.concatenate((values, np.zeros((1, 2))))
        common = CommonCodes(*held.value)
        for batch in small_batches(batches):
            counts, sums, rest, plain = [], [], [], []
            for raw in texts(batch, "text"):
                found = raw.tobytes().lower().split()
                plain.append(b" ".join(found))
                found.append(END)
                at = [number.get(w, -1) for w in found]
                counts.append(len(found))
                sums.append(values[at].sum(axis=0))
                rest.append([w for w, k in zip(found, at) if k < 0])
            scores, codes = common.scores(plain)
            sums = [*np.array(sums).reshape(-1, 2).T.copy(), scores]
            columns = [batch.column(k) for k in range(3)] + [pa.array(counts, pa.int64()), *map(pa.array, sums)]
            columns += [pa.array(rest, pa.list_(pa.binary())), pa.array(codes, pa.list_(pa.int64()))]
            names = ["row", "id", "learned", "n_tokens", "known", "base", "score", "words", "codes"]
            yield pa.RecordBatch.from_arrays(columns, names)

    kind = dict(docs.dtypes)["id"]
    shape = f"row long, id {kind}, learned boolean, n_tokens long, known double, base double, score double, words array<binary>, codes array<long>"
    rows = docs.select(F.monotonically_increasing_id().alias("row"), "id", "learned", "text").mapInArrow(summed, shape)
    rows = work.save(rows, "rows")
    parts = ["known", "base", "score"]
    rare = rows.select("row", F.explode("words").alias("word")).join(words.where(~often | (F.col("n") == 0)), "word")
    seldom = rows.select("row", F.explode("codes").alias("code")).join(chances, "code")
    whole = rows.select("row", *parts).union(rare.select("row", "known", "base", F.lit(0.0)))
    whole = whole.union(seldom.select("row", F.lit(0.0), F.lit(0.0), "chance"))
    whole = whole.groupBy("row").agg(*[F.sum(p).alias(p) for p in parts])
    return rows.drop(*parts, "words", "codes").join(whole, "row").select(
        "id",
        "learned",
        "n_tokens",
        F.col("known").cast("long").alias("n_known"),
        F.lit(total).cast("long").alias("train_tokens"),
        F.col("base").alias("base_score"),
        "score",
    )
