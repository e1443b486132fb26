"""Licence notices in documents, found by a trained paragraph classifier.

Word and word-pair features of a paragraph feed a logistic regression over
licence families and one class for everything else.  It is trained on varied
copies of the families' usual notices and on paragraphs of the documents
themselves.  A prediction stands only if the paragraph also holds most of the
word pairs of one of the family's notices.  Lines that hold too little alone are judged
together with the lines next to them, as notices are often wrapped.  What reads like a licence
but like none of the families is reported as unknown; how sure the classifier must be
of that is measured on paragraphs it was not trained on.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flowlens.llm.text import shingles, texts, word_spans

#: The usual notices of each licence family, as their publishers word them or as they are often cited.
NOTICES = {
    "agpl": ["This program is licensed under the GNU Affero General Public License, version 3."],
    "apache": [
        "Licensed under the Apache License, Version 2.0.",
        "This project is released under the Apache License 2.0.",
        "You may not use this file except in compliance with the License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0",
    ],
    "bsd": [
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met",
        "Released under the BSD 3-Clause License.",
    ],
    "cc-by": ["Licensed under CC BY 4.0.", "This work is licensed under a Creative Commons Attribution 4.0 International License."],
    "cc-by-nc": [
        "Licensed under CC BY-NC 4.0.",
        "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License.",
    ],
    "cc-by-sa": [
        "Licensed under CC BY-SA 4.0.",
        "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License.",
    ],
    "gpl": [
        "This work is licensed under the GNU General Public License, version 3.",
        "You can redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free Software Foundation",
    ],
    "lgpl": ["This library is licensed under the GNU Lesser General Public License, version 2.1."],
    "mit": [
        "Released under the MIT License.",
        "This software is distributed under the terms of the MIT license.",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files",
    ],
    "mpl": ["This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."],
    "reserved": ["All rights reserved."],
}
FAMILIES = [*NOTICES, "none"]
UNKNOWN = "unknown"
WIDTH = 1 << 12
VARIANTS = 60
#: Paragraphs of the documents that training reads as examples of no licence.
OTHER_PARAGRAPHS = 3_000
#: Characters that training reads of each of them.
OTHER_LENGTH = 1_000
LEAST_PROBABILITY = 0.5
LEAST_SHARED = 0.6
#: Share of ordinary paragraphs that may pass for an unknown licence.
MISTAKEN = 0.001
#: Different word pairs of known notices that an unknown licence must hold.
LEAST_KNOWN_PAIRS = 4


def _hashes(raw: bytes) -> np.ndarray:
    return word_spans(np.frombuffer(raw, np.uint8))[0]


def _pairs(words: np.ndarray) -> np.ndarray:
    return shingles(words, 2)


_KNOWN = {name: [np.unique(_pairs(_hashes(t.encode()))) for t in notices] for name, notices in NOTICES.items()}


_ALL_KNOWN = np.unique(np.concatenate([pairs for notices in _KNOWN.values() for pairs in notices]))


def shared_pairs(words: np.ndarray, family: str) -> float:
    """The largest share of a notice's word pairs that stand in a paragraph."""
    own = _pairs(words)
    return max(float(np.isin(notice, own).mean()) for notice in _KNOWN[family])


def _columns(words: np.ndarray) -> np.ndarray:
    return np.unique(np.append(words, _pairs(words) if len(words) > 1 else words[:0]) % np.uint64(WIDTH)).astype(np.int64)


def train(paragraphs: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Weights per feature and family, and their offsets, from notices and other ``paragraphs``."""
    random = np.random.default_rng(5)
    others = [w for w in (_hashes(p.encode()) for p in paragraphs) if len(w)]
    others = [w for w in others if max(shared_pairs(w, name) for name in NOTICES) < LEAST_SHARED]
    rows, classes = [*others], [len(NOTICES)] * len(others)
    for k, notices in enumerate(NOTICES.values()):
        for notice in notices:
            words = _hashes(notice.encode())
            for _ in range(VARIANTS):
                # A notice may lose words and stand between other text.
                own = words[random.random(len(words)) > 0.1 * random.integers(2)]
                if others and random.random() < 0.5:
                    around = others[random.integers(len(others))][:20]
                    own = np.concatenate((around[:10], own, around[10:]))
                rows.append(own)
                classes.append(k)
    x = np.zeros((len(rows), WIDTH), np.float32)
    for k, words in enumerate(rows):
        x[k, _columns(words)] = 1
    y = np.eye(len(FAMILIES), dtype=np.float32)[classes]
    balance = (1 / y.sum(axis=0).clip(1))[classes][:, None].astype(np.float32)
    balance /= balance.sum()
    weights, offsets = np.zeros((WIDTH, len(FAMILIES)), np.float32), np.zeros(len(FAMILIES), np.float32)
    for _ in range(150):
        z = x @ weights + offsets
        p = np.exp(z - z.max(axis=1, keepdims=True))
        step = (y - p / p.sum(axis=1, keepdims=True)) * balance
        weights += 5 * (x.T @ step) - 1e-4 * weights
        offsets += 5 * step.sum(axis=0)
    return weights.astype(np.float64), offsets.astype(np.float64)


def probabilities(words: np.ndarray, weights: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """The probability of each of ``FAMILIES`` for a paragraph."""
    z = weights[_columns(words)].sum(axis=0) + offsets
    p = np.exp(z - z.max())
    return p / p.sum()


def train_and_calibrate(paragraphs: list[str]) -> tuple[np.ndarray, np.ndarray, float]:
    """Weights and offsets of :func:`train`, and the probability from which a text is a licence.

    Every fifth paragraph is kept from training; at most ``MISTAKEN`` of these reach the limit.
    """
    weights, offsets = train([p for k, p in enumerate(paragraphs) if k % 5])
    held_out = [w for w in (_hashes(p.encode()) for p in paragraphs[::5]) if len(w)]
    held_out = [w for w in held_out if max(shared_pairs(w, name) for name in NOTICES) < LEAST_SHARED]
    reached = [1 - probabilities(w, weights, offsets)[-1] for w in held_out]
    return weights, offsets, max(LEAST_PROBABILITY, float(np.quantile(reached, 1 - MISTAKEN)) if reached else 0.0)


def judge(words: np.ndarray, weights: np.ndarray, offsets: np.ndarray, limit: float) -> tuple[str, float, float] | None:
    """``family, probability, shared`` of a paragraph, or None if it is no licence notice."""
    p = probabilities(words, weights, offsets)
    best = int(p[:-1].argmax())
    shared = shared_pairs(words, FAMILIES[best])
    if p[best] >= LEAST_PROBABILITY and shared >= LEAST_SHARED:
        return FAMILIES[best], float(p[best]), shared
    if 1 - p[-1] > limit and np.isin(_ALL_KNOWN, _pairs(words)).sum() >= LEAST_KNOWN_PAIRS:
        return UNKNOWN, float(1 - p[-1]), shared
    return None


def license_notices(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """``id, paragraph, start, end, family, probability, shared`` of every licence notice in ``docs``.

    ``paragraph`` is the line of the whole text, from 0, where the notice starts; a notice is one line
    or several that follow each other.  ``start`` and ``end`` are byte positions of its
    words.  ``family`` is one of ``NOTICES`` or ``UNKNOWN``; other text is not listed.
    ``probability`` is the classifier's, for unknown ones that of any licence, and ``shared``
    the share of the likeliest family's notice that stands there, in word pairs.  NULL, empty and blank texts
    hold no notice.  Repeated rows are each reported, rows without an id with a NULL one.
    """
    own = docs.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).alias("text"))
    line = F.expr(f"left(get(filter(split(text, '\\n'), x -> trim(x) <> ''), 0), {OTHER_LENGTH})")
    lines = own.select("id", line.alias("line")).where("line is not null")
    sample = [r.line for r in lines.orderBy(F.xxhash64("id"), "id", "line").limit(OTHER_PARAGRAPHS).collect()]
    model = docs.sparkSession.sparkContext.broadcast(train_and_calibrate(sample))

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        weights = model.value[0]
        for batch in batches:
            out = []
            for doc, raw in zip(batch.column(0).to_pylist(), texts(batch, "text")):
                words, starts, ends = word_spans(raw)
                if not len(words):
                    continue
                line = np.searchsorted(np.flatnonzero(raw == 10), starts)
                first = np.flatnonzero(np.append(True, line[1:] != line[:-1]))
                last = np.append(first[1:], len(words))
                # A quick sum over all words finds lines worth a closer look: only those can be notices.
                total = weights[(words % np.uint64(WIDTH)).astype(np.int64)]
                if len(words) > 1:
                    pairs = weights[(_pairs(words) % np.uint64(WIDTH)).astype(np.int64)]
                    pairs[line[1:] != line[:-1]] = 0
                    total[:-1] += pairs
                peak = np.maximum.reduceat((total[:, :-1] - total[:, -1:]).max(axis=1), first)
                alone = {}
                for k in np.flatnonzero(peak > 0).tolist():
                    own = words[first[k] : last[k]]
                    if 1 - probabilities(own, *model.value[:2])[-1] >= LEAST_PROBABILITY:
                        alone[k] = judge(own, *model.value)
                found = [(k, k, x) for k, x in alone.items() if x and x[0] != UNKNOWN]
                # The other lines that look like licences are judged with their neighbours; any other line parts them.
                others = np.array([k for k, x in alone.items() if not x or x[0] == UNKNOWN], np.int64)
                for run in np.split(others, np.flatnonzero(np.diff(line[first[others]]) > 1) + 1):
                    if len(run):
                        low, high = int(run[0]), int(run[-1])
                        whole = judge(words[first[low] : last[high]], *model.value) if high > low else alone[low]
                        found += [(low, high, whole)] if whole else [(k, k, alone[k]) for k in run.tolist() if alone[k]]
                for low, high, notice in sorted(found):
                    out.append((doc, int(line[first[low]]), int(starts[first[low]]), int(ends[last[high] - 1]), *notice))
            kinds = [pa.int64()] * 4 + [pa.string(), pa.float64(), pa.float64()]
            columns = zip(*out) if out else [[]] * 7
            names = ["id", "paragraph", "start", "end", "family", "probability", "shared"]
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], names)

    return own.mapInArrow(
        rows, "id long, paragraph long, start long, end long, family string, probability double, shared double"
    )
