"""Token-id files compressed with a grammar, written and read by Spark.

The documents of a table are encoded in the order of their ids and cut into
blocks.  Each block is a grammar: frequent pairs of neighbouring ids are replaced
by a new symbol, again and again, and the pairs are kept as rules.  The length
that every symbol expands to tells where a token stands, so a single document is
read without expanding the rest.  A file is a Parquet folder with one row per block.
"""

from __future__ import annotations

import os
from array import array
from collections.abc import Iterator
from itertools import islice

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from flowlens.llm.bpe import REMEMBERED_WORDS, Numbers, WordEncoder, small_batches
from flowlens.llm.text import bound_batches

END_ID = 1
BLOCK_TOKENS = 1 << 20
PASSES = 8
PAIRS_A_PASS = 512
LEAST_COUNT = 4

BLOCKS = (
    "part int, block int, tokens long, doc_ids array<long>, lengths array<long>, first_symbol long, rules binary, body binary"
)


def _place(pairs: np.ndarray) -> np.ndarray:
    if pairs.dtype == np.uint32:
        return ((pairs * np.uint32(0x9E3779B1)) >> np.uint32(16)).astype(np.intp)
    return (pairs * np.int64(0x1E3779B97F4A7C15)) >> 48 & 0xFFFF


def frequent_pairs(pairs: np.ndarray, places: np.ndarray) -> np.ndarray:
    """The ``PAIRS_A_PASS`` most frequent of ``pairs``, counted at every position, most frequent first.

    A pair is no more frequent than its place in the table, so only pairs in frequent
    places are told apart.
    """
    often = np.bincount(places, minlength=1 << 16)
    least = max(LEAST_COUNT, int(np.partition(often, -PAIRS_A_PASS)[-PAIRS_A_PASS]))
    seen, counts = np.unique(pairs[(often >= least)[places]], return_counts=True)
    reached = int(np.partition(counts, -PAIRS_A_PASS)[-PAIRS_A_PASS]) if len(counts) >= PAIRS_A_PASS else 0
    reached = max(LEAST_COUNT, reached)
    if reached < least:
        # Less frequent places may hold pairs that are as frequent.
        more, times = np.unique(pairs[((often >= reached) & (often < least))[places]], return_counts=True)
        enough = counts >= reached, times >= reached
        seen, counts = np.append(seen[enough[0]], more[enough[1]]), np.append(counts[enough[0]], times[enough[1]])
    best = np.lexsort((seen, -counts))[:PAIRS_A_PASS]
    return seen[best[counts[best] >= LEAST_COUNT]]


def compress(ids: np.ndarray) -> tuple[int, np.ndarray, np.ndarray]:
    """The first new symbol, the rules as rows of two symbols, and the shortened sequence.

    Pairs are chosen by their counts over the whole sequence; :func:`expand` gives
    back the same ids.
    """
    first = symbol = int(ids.max()) + 1 if len(ids) else 0
    # Half the memory is moved where two symbols fit into 32 bits; no symbol has all bits set.
    kind, half = (np.uint32, 16) if first + PASSES * PAIRS_A_PASS < 1 << 16 else (np.int64, 32)
    body, none = ids.astype(kind), np.array(-1).astype(kind)
    rules = []
    for _ in range(PASSES):
        pairs = (body[:-1] << kind(half)) | body[1:]
        places = _place(pairs)
        best = frequent_pairs(pairs, places)
        # Chosen pairs go into a table by hash; of two in one place the last stays.
        table = np.full(1 << 16, none)
        table[_place(best)] = best
        chosen = table[table != none].astype(np.int64)
        if not len(chosen):
            break
        at = np.flatnonzero(table[places] == pairs)
        # Neighbouring matches overlap; every other one of a run is replaced.
        order = np.arange(len(at))
        run = np.maximum.accumulate(np.where(np.append(True, np.diff(at) != 1), order, 0))
        at = at[(order - run) % 2 == 0]
        number = np.cumsum(table != none) - 1
        body[at] = symbol + number[places[at]]
        keep = np.ones(len(body), bool)
        keep[at + 1] = False
        body = body[keep]
        rules.append(np.stack((chosen >> half, chosen & ((1 << half) - 1)), axis=1))
        symbol += len(chosen)
    return first, np.concatenate(rules) if rules else np.empty((0, 2), np.int64), body.astype(np.int64)


def expand(first: int, rules: np.ndarray, body: np.ndarray, start: int = 0, stop: int | None = None) -> np.ndarray:
    """The ids at positions ``start`` to ``stop`` of a compressed sequence."""
    whole: list[np.ndarray] = []
    one = np.arange(first, dtype=np.int64)
    for pair in rules:
        whole.append(np.concatenate([whole[s - first] if s >= first else one[s : s + 1] for s in pair]))
    flat = np.concatenate([one, *whole])
    length = np.concatenate((np.ones(first, np.int64), np.array([len(w) for w in whole], np.int64)))
    begins = np.cumsum(length) - length
    ends = np.cumsum(length[body])
    stop = int(ends[-1]) if stop is None and len(ends) else stop or 0
    low, high = np.searchsorted(ends, start, side="right"), np.searchsorted(ends, stop) + 1
    part = body[low:high]
    sizes = length[part]
    places = np.arange(sizes.sum()) + np.repeat(begins[part] - (np.cumsum(sizes) - sizes), sizes)
    skipped = int(ends[low - 1]) if low else 0
    return flat[places[start - skipped : stop - skipped]]


class LibraryEncoder(WordEncoder):
    """Learns each distinct word from the tokenizers library."""

    def __init__(self, spec: str) -> None:
        super().__init__(spec)
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self.tokenizer = Tokenizer.from_str(spec)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.again: set[int] = set()

    def learn(self, words: list[bytes]) -> list[bytes]:
        out = []
        for at in range(0, len(words), 10_000):
            part = [w.decode("utf-8", "replace") for w in words[at : at + 10_000]]
            found = self.tokenizer.encode_batch_fast(part, add_special_tokens=False)
            out += [array("I", x.ids).tobytes() for x in found]
        return out

    def forget(self) -> None:
        """Keep only words that more than one batch had, if these are few enough."""
        kept = [(word, self.packed_words[k]) for word, k in self.numbers.items() if k in self.again]
        kept = kept if len(kept) <= REMEMBERED_WORDS * 3 // 4 else []
        self.numbers, self.packed_words, self.again = Numbers(), [ids for _, ids in kept], set()
        self.numbers.update((word, k) for k, (word, _) in enumerate(kept))

    def encode_column(self, column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts of ``column`` in one array, and where each text ends in it; NULL is empty."""
        # Arrow's text functions misread slices; joining with an empty column makes a whole one.
        column = column.cast(pa.large_string()).fill_null("")
        column = pa.concat_arrays([column, pa.array([], pa.large_string())])
        if self.one_case:
            low = pc.ascii_lower(column)
            for mark in self.marks:
                low = pc.if_else(pc.match_substring(low, mark.decode()), column, low)
            column = low
        split = pc.ascii_split_whitespace(column)
        words = split.flatten().dictionary_encode()
        distinct = words.dictionary.cast(pa.large_binary()).to_numpy(zero_copy_only=False).tolist()
        if len(self.numbers) > REMEMBERED_WORDS:
            self.forget()
        known = len(self.packed_words)
        numbers = list(map(self.numbers.__getitem__, distinct))
        self.again.update(k for k in numbers if k < known)
        if len(self.numbers) > known:
            self.packed_words += self.learn(list(islice(self.numbers, known, None)))
        packed = pa.array(map(self.packed_words.__getitem__, numbers), pa.large_binary()).take(words.indices)
        _, offsets, data = packed.buffers()
        ends = np.frombuffer(offsets, np.int64, len(packed) + 1)[split.offsets.to_numpy()[1:]] // 4
        return np.frombuffer(data, "<u4", int(ends[-1]) if len(ends) else 0), ends


_encoders: dict[int, LibraryEncoder] = {}


def library_encoder(spec: str) -> LibraryEncoder:
    """The encoder of a tokenizer file's text, which later tasks of a Python process find with all its words."""
    key = hash(spec)
    if key not in _encoders:
        _encoders[key] = LibraryEncoder(spec)
    return _encoders[key]


def write_tokens(docs: DataFrame, tokenizer_path: str, path: str, id_column: str = "doc_id", text_column: str = "text") -> None:
    """Write the ids of all whole texts, each followed by ``END_ID``, to a new folder ``path``.

    Documents are in ascending order of their ids, rows without an id first; rows
    with the same id stand next to each other.  A NULL or empty text is the end id
    alone.  The tokenizer must drop white space, so that words are encoded alone.
    """
    bound_batches(docs.sparkSession)
    with open(tokenizer_path, encoding="utf-8") as file:
        spec = docs.sparkSession.sparkContext.broadcast(file.read())

    def block(number: int, ids: list[int | None], rows: list[np.ndarray]) -> pa.RecordBatch:
        flat = np.concatenate(rows)
        first, rules, body = compress(flat)
        values = [TaskContext.get().partitionId(), number, len(flat), ids, [len(r) for r in rows], first]
        values += [rules.astype("<i4").tobytes(), body.astype("<i4").tobytes()]
        kinds = [pa.int32(), pa.int32(), pa.int64(), pa.list_(pa.int64()), pa.list_(pa.int64()), pa.int64(), pa.binary(), pa.binary()]
        names = [part.split()[0] for part in BLOCKS.split(", ")]
        return pa.RecordBatch.from_arrays([pa.array([v], k) for v, k in zip(values, kinds)], names)

    def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = library_encoder(spec.value)
        number, size, ids, rows = 0, 0, [], []
        for batch in batches:
            flat, ends = encoder.encode_column(batch.column(1))
            flat = np.insert(flat, ends, END_ID)
            for doc, found in zip(batch.column(0).to_pylist(), np.split(flat, ends[:-1] + np.arange(1, len(ends)))):
                ids.append(doc)
                rows.append(found)
                size += len(rows[-1])
                if size >= BLOCK_TOKENS:
                    yield block(number, ids, rows)
                    number, size, ids, rows = number + 1, 0, [], []
        if rows:
            yield block(number, ids, rows)

    own = docs.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).alias("text"))
    own.repartitionByRange("id").sortWithinPartitions("id").mapInArrow(blocks, BLOCKS).write.parquet(path)


def read_tokens(spark: SparkSession, path: str) -> DataFrame:
    """``id, start, n_tokens, ids`` of every document in a folder of :func:`write_tokens`.

    ``start`` counts the tokens of all documents before it, ``ids`` holds the
    document's own as little-endian unsigned 32-bit integers.
    """
    stored = spark.read.schema(BLOCKS).parquet(path)
    parts = stored.groupBy("part").agg(F.sum("tokens").alias("n"))
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = parts.select("part", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("earlier"))
    within = Window.partitionBy("part").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    starts = stored.select("part", "block", F.coalesce(F.sum("tokens").over(within), F.lit(0)).alias("own"))
    starts = starts.join(parts, "part").select("part", "block", (F.col("earlier") + F.col("own")).alias("start"))

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches, 1):
            ids, lengths, first, rules, body, start = (batch.column(k)[0] for k in range(6))
            rules, body = (np.frombuffer(x.as_buffer(), "<i4").astype(np.int64) for x in (rules, body))
            flat = expand(first.as_py(), rules.reshape(-1, 2), body).astype("<u4").tobytes()
            length = lengths.values.to_numpy()
            ends = np.cumsum(length)
            offsets = pa.array(np.append(0, ends) * 4, pa.int64())
            own = pa.Array.from_buffers(pa.large_binary(), len(length), [None, offsets.buffers()[1], pa.py_buffer(flat)])
            found = pa.RecordBatch.from_arrays(
                [ids.values, pa.array(start.as_py() + ends - length), lengths.values, own.cast(pa.binary())],
                ["id", "start", "n_tokens", "ids"],
            )
            yield from small_batches(iter([found]))

    columns = ["doc_ids", "lengths", "first_symbol", "rules", "body", "start"]
    return stored.join(starts, ["part", "block"]).select(columns).mapInArrow(
        rows, "id long, start long, n_tokens long, ids binary"
    )
