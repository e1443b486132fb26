"""Byte-pair encoding and decoding of whole texts by a prefix-sharing traversal.

The encoding of a word is known from two things: its last token, and the encoding
of what stands before that token.  So it is enough to know the last token of
every prefix.  Distinct words in sorted order are a trie in depth-first order;
what one word shares with the word before it keeps its last tokens, and only the
new characters are worked out.
"""

from __future__ import annotations

import json
import re
from collections.abc import Iterator
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from flowlens.llm.text import texts

#: Encoded words that one Python worker remembers before it starts anew.
REMEMBERED_WORDS = 600_000
ROWS_OUT = 1_000


class Numbers(dict):
    """Gives each new key the next number."""

    def __missing__(self, key: bytes) -> int:
        self[key] = len(self)
        return len(self) - 1


class WordEncoder:
    """Encodes whole texts word by word and remembers the words; subclasses learn new ones.

    Case is dropped before words are told apart if the tokenizer drops it anyway,
    unless a text may hold a special token.
    """

    def __init__(self, spec: str) -> None:
        parts = json.loads(spec)
        self.special = {t["content"]: t["id"] for t in parts["added_tokens"]}
        self.marks = [t.lower().encode() for t in self.special]
        self.one_case = '"Lowercase"' in json.dumps(parts["normalizer"])
        self.numbers, self.packed_words = Numbers(), []

    def learn(self, words: list[bytes]) -> list[bytes]:
        """The packed ids of each of ``words``."""
        raise NotImplementedError

    def encode(self, rows: list[bytes]) -> list[bytes]:
        """The ids of each text as little-endian unsigned 32-bit integers."""
        if len(self.numbers) > REMEMBERED_WORDS:
            self.numbers, self.packed_words = Numbers(), []
        split = []
        for row in rows:
            low = row.lower()
            row = low if self.one_case and not any(mark in low for mark in self.marks) else row
            split.append(list(map(self.numbers.__getitem__, row.split())))
        known = len(self.packed_words)
        if len(self.numbers) > known:
            self.packed_words += self.learn(list(islice(self.numbers, known, None)))
        return [b"".join(map(self.packed_words.__getitem__, words)) for words in split]


class TrieEncoder(WordEncoder):
    """Encodes white-space separated words with the merges of a tokenizer file.

    ``spec`` is the text of a ``tokenizers`` JSON file whose model is BPE with an
    end-of-word mark and whose pre-tokenizer drops white space.
    """

    def __init__(self, spec: str) -> None:
        super().__init__(spec)
        parts = json.loads(spec)
        library = Tokenizer.from_str(spec)
        self.normalizer, self.pre_tokenizer = library.normalizer, library.pre_tokenizer
        model = parts["model"]
        self.end = model["end_of_word_suffix"] or ""
        self.ids: dict[str, int] = model["vocab"]
        self.tokens = [""] * (1 + max([*self.ids.values(), *self.special.values()]))
        for token, k in [*self.ids.items(), *self.special.items()]:
            self.tokens[k] = token
        self.rank: dict[tuple[int, int], int] = {}
        halves: dict[int, tuple[int, int, int]] = {}
        for at, pair in enumerate(model["merges"]):
            a, b = pair if isinstance(pair, list) else pair.split(" ")
            pair = self.ids[a], self.ids[b]
            self.rank[pair] = at
            halves[self.ids[a + b]] = (*pair, at)
        never = len(self.rank)
        # The tokens that stand at a token's right and left edge while it is built,
        # each with the rank of the merge that takes it up.
        self.right: list[list[tuple[int, int]]] = [[(k, never)] for k in range(len(self.tokens))]
        self.left: list[list[tuple[int, int]]] = [[(k, never)] for k in range(len(self.tokens))]
        self.reached = set(self.ids.values()) - set(halves)
        for token, (a, b, at) in sorted(halves.items(), key=lambda x: x[1][2]):
            if a in self.reached and b in self.reached and not self._merges_across(a, b, at):
                self.reached.add(token)
            self.right[token] += [(b, at), *self.right[b][1:]]
            self.left[token] += [(a, at), *self.left[a][1:]]
        # Tokens inside a word and tokens that end one, by the text they stand for.
        self.inner = {t: k for t, k in self.ids.items() if k in self.reached}
        self.final = {t.removesuffix(self.end): k for t, k in self.inner.items() if t.endswith(self.end)}
        self.longest = max(map(len, self.ids))
        self.packed = [k.to_bytes(4, "little") for k in range(len(self.tokens))]
        self.known: dict[tuple[int, int], bool] = {}
        names = "|".join(map(re.escape, sorted(self.special, key=len, reverse=True)))
        self.special_text = re.compile(f"({names})" if names else "(?!)")

    def _merges_across(self, a: int, b: int, before: int) -> bool:
        """Whether a merge joins the edges of neighbours ``a`` and ``b`` before rank ``before``."""
        for x, x_taken in self.right[a]:
            for y, y_taken in self.left[b]:
                at = self.rank.get((x, y), before)
                # Of two equal pairs the left one is merged first.
                if at < min(x_taken, before) and at <= y_taken:
                    return True
        return False

    def _splits(self, a: int, b: int) -> bool:
        found = self.known.get((a, b))
        if found is None:
            found = self.known[a, b] = not self._merges_across(a, b, len(self.rank))
        return found

    def _last(self, piece: str, end: int, tokens: dict[str, int], last: list[tuple[int, int]]) -> tuple[int, int]:
        """The last of ``tokens`` that ends ``piece[:end]``, and where it starts."""
        # Only one token fits; mostly the one before it grows by the new character.
        for starts in ((last[end - 1][1],), range(max(0, end - self.longest), end)):
            for start in starts:
                token = tokens.get(piece[start:end])
                if token is not None and (not start or self._splits(last[start][0], token)):
                    return token, start
        raise ValueError(f"no token ends {piece[:end]!r}")

    def pieces(self, pieces: set[str]) -> dict[str, bytes]:
        """The packed token ids of each distinct pre-token."""
        out = {}
        before, last = "", [(0, 0)]
        for piece in sorted(pieces):
            shared, most = 0, min(len(before), len(piece) - 1)
            while shared < most and before[shared] == piece[shared]:
                shared += 1
            del last[shared + 1 :]
            for end in range(shared + 1, len(piece)):
                last.append(self._last(piece, end, self.inner, last))
            token, start = self._last(piece, len(piece), self.final, last)
            ids = [self.packed[token]]
            while start:
                token, start = last[start]
                ids.append(self.packed[token])
            out[piece] = b"".join(reversed(ids))
            before = piece[:-1]
        return out

    def _cut(self, text: str) -> list[str]:
        return [piece for piece, _ in self.pre_tokenizer.pre_tokenize_str(self.normalizer.normalize_str(text))]

    def learn(self, words: list[bytes]) -> list[bytes]:
        cut: dict[bytes, list[str]] = {}
        plain, shown = [], []
        for word in words:
            text = word.decode("utf-8", "replace")
            if self.special_text.search(text) or len(text.split()) != 1:
                parts = self.special_text.split(text)
                cut[word] = [p for part in parts for p in ([part] if part in self.special else self._cut(part))]
            else:
                plain.append(word)
                shown.append(text)
        # Plain words are prepared together: white space separates them before and after.
        text = self.normalizer.normalize_str(" ".join(shown))
        found = iter(self.pre_tokenizer.pre_tokenize_str(text))
        piece, (start, _) = next(found, ("", (len(text), 0)))
        end = -1
        for word, own in zip(plain, text.split(" ")):
            end += len(own) + 1
            parts = cut[word] = []
            while start < end:
                parts.append(piece)
                piece, (start, _) = next(found, ("", (len(text) + 1, 0)))
        ids = self.pieces({p for parts in cut.values() for p in parts if p not in self.special})
        ids |= {text: self.packed[k] for text, k in self.special.items()}
        return [b"".join([ids[p] for p in cut[word]]) for word in words]

    def decode(self, ids: bytes) -> str:
        """The tokens of packed ids, joined as the library does for a file without a decoder."""
        return " ".join(map(self.tokens.__getitem__, np.frombuffer(ids, "<u4").tolist()))


_encoders: dict[int, TrieEncoder] = {}


def encoder(spec: str) -> TrieEncoder:
    """The encoder of a tokenizer file's text, built once in each Python process."""
    key = hash(spec)
    if key not in _encoders:
        _encoders[key] = TrieEncoder(spec)
    return _encoders[key]


def small_batches(batches: Iterator[pa.RecordBatch], rows: int = ROWS_OUT) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for at in range(0, len(batch), rows):
            yield batch.slice(at, rows)


def encode_and_decode(docs: DataFrame, tokenizer_path: str, text_column: str = "text") -> DataFrame:
    """``docs`` with ``ids`` (packed little-endian 32-bit) and ``decoded`` of every whole text.

    A NULL, empty or blank text has no ids and decodes to an empty text.  Special
    tokens are not added; where their strings stand in a text they are encoded as
    special tokens.  Columns of ``docs`` named ``ids`` or ``decoded`` are replaced.
    The tokenizer file is read once, where the job is started.
    """
    with open(tokenizer_path, encoding="utf-8") as file:
        spec = docs.sparkSession.sparkContext.broadcast(file.read())
    rest = docs.drop("ids", "decoded")

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = encoder(spec.value)
        for batch in small_batches(batches):
            ids = bpe.encode([raw.tobytes() for raw in texts(batch, text_column)])
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array(ids, pa.binary()), pa.array(map(bpe.decode, ids), pa.string())],
                [*batch.schema.names, "ids", "decoded"],
            )

    schema = rest.withColumns({"ids": F.lit(b""), "decoded": F.lit("")}).schema
    return rest.mapInArrow(rows, schema)
