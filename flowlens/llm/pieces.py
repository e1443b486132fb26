"""SentencePiece encoding and decoding of whole texts by backtracking over longest matches.

Pieces that stand next to each other in an encoding are exactly those whose joined
text would be split into the same two pieces again.  So a text is encoded from left to
right: take the longest piece that fits its left neighbour, try shorter ones where none
does, and step back where those are used up.  Places from which no encoding goes on are
marked, which keeps the work linear in the text.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import lru_cache
from itertools import islice

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from flowlens.llm.bpe import Numbers, small_batches
from flowlens.llm.text import texts

SPACE = "▁"
#: Encoded chunks that one Python worker remembers before it starts anew.
REMEMBERED_CHUNKS = 600_000
REMEMBERED_PAIRS = 1 << 20


class Pieces:
    """What a byte-fallback BPE model says about its pieces, small enough to send to every task."""

    def __init__(self, model_path: str) -> None:
        model = SentencePieceProcessor(model_file=model_path)
        ids = range(model.get_piece_size())
        plain = [k for k in ids if not (model.is_byte(k) or model.is_control(k) or model.is_unknown(k) or model.is_unused(k))]
        self.scores = {model.id_to_piece(k): (-model.get_score(k), k) for k in plain}
        self.byte_ids = [k for k in ids if model.is_byte(k)]
        self.shown = [b""] * len(ids)
        for k in plain:
            self.shown[k] = model.id_to_piece(k).replace(SPACE, " ").encode()
        for byte, k in enumerate(self.byte_ids):
            self.shown[k] = bytes([byte])
        letters = {c for piece in self.scores for c in piece}
        probe = " a ﬁ  b\t"
        if len(self.byte_ids) != 256 or not letters <= self.scores.keys() or model.decode(model.encode(probe)) != probe:
            raise ValueError(f"{model_path} is not a BPE model with byte fallback that keeps texts as they are")


class PieceEncoder:
    """Encodes texts in chunks that no piece crosses, and remembers the chunks."""

    def __init__(self, pieces: Pieces) -> None:
        self.scores = pieces.scores
        self.shown = pieces.shown
        self.packed = [k.to_bytes(4, "little") for k in range(len(pieces.shown))]
        self.bytes = [self.packed[k] for k in pieces.byte_ids]
        whole = {p for p in self.scores if self.merged(p) == [p]}
        self.matches = ahocorasick.Automaton(ahocorasick.STORE_LENGTH)
        for piece in whole:
            self.matches.add_word(piece)
        self.matches.make_automaton()
        self.reach = max(map(len, whole))
        #: The longest piece that starts each start of a piece.
        self.longest: dict[str, str] = {}
        for piece in sorted(whole):
            for k in range(1, len(piece) + 1):
                start = piece[:k]
                self.longest[start] = start if start in whole else self.longest[start[:-1]]
        #: The next shorter piece that starts a piece.
        self.shorter = {p: self.longest.get(p[:-1]) for p in whole}
        letters = "".join(map(re.escape, sorted({c for p in whole for c in p} - {SPACE})))
        crossed = any(re.search(f"[^{SPACE}]{SPACE}", p) for p in whole)
        known = f"[{SPACE}{letters}]+" if crossed else f"{SPACE}*[{letters}]+|{SPACE}+"
        self.chunks = re.compile(f"{known}|.", re.DOTALL)
        self.fits = lru_cache(REMEMBERED_PAIRS)(lambda a, b: self.merged(a + b) == [a, b])
        self.numbers, self.found = Numbers(), []

    def merged(self, text: str) -> list[str]:
        """The pieces of a short text, by joining the best pair of neighbours again and again."""
        parts = list(text)
        while len(parts) > 1:
            joined = [self.scores.get(a + b) for a, b in zip(parts, parts[1:])]
            best = min((score[0], k) for k, score in enumerate(joined) if score) if any(joined) else None
            if best is None:
                break
            at = best[1]
            parts[at : at + 2] = [parts[at] + parts[at + 1]]
        return parts

    def match(self, chunk: str, at: int) -> str:
        """The longest piece that starts at place ``at`` of ``chunk``."""
        ahead = chunk[at : at + self.reach]
        return self.longest[ahead[: self.matches.longest_prefix(ahead)]]

    def split(self, chunk: str) -> list[str]:
        """The pieces of ``chunk``."""
        out: list[str] = []
        failed = bytearray(len(chunk) + 1)
        at, last, piece = 0, None, self.match(chunk, 0)
        while True:
            end = at + len(piece)
            if not failed[end] and (last is None or self.fits(last, piece)):
                out.append(piece)
                if end == len(chunk):
                    return out
                at, last, piece = end, piece, self.match(chunk, end)
                continue
            piece = self.shorter[piece]
            while piece is None:
                failed[at] = 1
                at -= len(last)
                piece = self.shorter[out.pop()]
                last = out[-1] if out else None

    def learn(self, chunk: str) -> bytes:
        """The packed ids of ``chunk``."""
        if chunk in self.shorter:
            return self.packed[self.scores[chunk][1]]
        if chunk[0] not in self.shorter:
            return b"".join([self.bytes[byte] for byte in chunk.encode()])
        return b"".join([self.packed[self.scores[p][1]] for p in self.split(chunk)])

    def encode(self, rows: list[str]) -> list[bytes]:
        """The ids of each text as little-endian unsigned 32-bit integers."""
        if len(self.numbers) > REMEMBERED_CHUNKS:
            self.numbers, self.found = Numbers(), []
        split = []
        for row in rows:
            text = SPACE + row.replace(" ", SPACE) if row else ""
            split.append(list(map(self.numbers.__getitem__, self.chunks.findall(text))))
        known = len(self.found)
        if len(self.numbers) > known:
            self.found += map(self.learn, islice(self.numbers, known, None))
        return [b"".join(map(self.found.__getitem__, chunks)) for chunks in split]

    def decode(self, ids: list[int]) -> str:
        """The text of the pieces, without the space that encoding puts first."""
        return b"".join(map(self.shown.__getitem__, ids)).removeprefix(b" ").decode("utf-8", "replace")


_encoders: dict[str, PieceEncoder] = {}


def encode_and_decode(docs: DataFrame, model_path: str, text_column: str = "text") -> DataFrame:
    """``docs`` with ``ids`` (an array of piece ids) and ``decoded`` of every whole text.

    The ids are those of the sentencepiece library without begin and end ids.  A NULL or
    empty text has no ids and decodes to an empty text.  Columns of ``docs`` named ``ids``
    or ``decoded`` are replaced.  The model must be a BPE model with byte fallback that does
    not normalize; it is read once, where the job is started.  Work is linear in the text,
    also for one very long word.
    """
    pieces = docs.sparkSession.sparkContext.broadcast(Pieces(model_path))
    rest = docs.drop("ids", "decoded")

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if model_path not in _encoders:
            _encoders[model_path] = PieceEncoder(pieces.value)
        encoder = _encoders[model_path]
        for batch in small_batches(batches):
            packed = encoder.encode([raw.tobytes().decode("utf-8", "replace") for raw in texts(batch, text_column)])
            ids = np.frombuffer(b"".join(packed), "<i4")
            offsets = np.cumsum([0, *map(len, packed)]) // 4
            decoded = [encoder.decode(ids[a:b].tolist()) for a, b in zip(offsets, offsets[1:])]
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.ListArray.from_arrays(offsets.astype(np.int32), pa.array(ids)), pa.array(decoded, pa.string())],
                [*batch.schema.names, "ids", "decoded"],
            )

    schema = rest.withColumns({"ids": F.lit(None).cast("array<int>"), "decoded": F.lit("")}).schema
    return rest.mapInArrow(rows, schema)
