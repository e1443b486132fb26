"""The prefix trie, piece encoding and periodic runs against brute force and the library.

All texts and conversations here are made up for the tests.
"""

import hashlib
import os
import random

import pytest
from sentencepiece import SentencePieceProcessor

from flowlens.llm import pieces, prefixes, repeats


def trie_by_hand(conversations: dict[int, list[tuple[str, str]]]) -> list[tuple]:
    nodes: dict[tuple, list[int]] = {}
    for c, turns in sorted(conversations.items()):
        for d in range(len(turns) + 1):
            nodes.setdefault(tuple(turns[:d]), []).append(c)
    out: dict[tuple, tuple] = {}
    for node, members in sorted(nodes.items(), key=lambda x: -len(x[0])):
        below = [out[n] for n in nodes if n and n[:-1] == node]
        saved = (len(members) - 1) * len(node[-1][1].split()) if node else 0
        ends = ",".join(str(c) for c in members if len(conversations[c]) == len(node))
        out[node] = (
            members[0],
            len(node),
            nodes[node[:-1]][0] if node else None,
            len(members),
            len(below),
            sum(b[5] for b in below) or 1,
            saved + sum(b[6] for b in below),
            hashlib.sha256(ends.encode()).hexdigest(),
        )
    return sorted(out.values(), key=lambda r: r[:2])


TURNS = "conv_id long, turn int, role string, text string, depth string, leaf int, id int"


@pytest.mark.parametrize("walked", [100, 1_000])
def test_prefix_trie_equals_brute_force(spark, walked):
    """Shared openings, one very long conversation, repeated and NULL cells, and conversations without turns."""
    draw = random.Random(4)
    conversations = {c: [("user", draw.choice(["hi", "good day", "a b c"])) for _ in range(draw.randrange(1, 5))] for c in range(40)}
    conversations |= {c: [("user", "hi")] * 2 for c in range(50, 700, 7)}
    conversations[900] = [("user", f"word {k}") for k in range(120)]
    rows = [(c, k, *turn, "x", 1, 2) for c, turns in conversations.items() for k, turn in enumerate(turns)]
    rows += [(901, None, None, None, None, None, None), (901, 3, "user", "hi", "x", 1, 2), (901, 3, "user", "hi", "x", 1, 2)]
    conversations |= {901: [("", ""), ("user", "hi"), ("user", "hi")], 902: []}
    ids = spark.createDataFrame([(900,), (902,)], "conv_id long")
    found = prefixes.prefix_trie(spark.createDataFrame(rows, TURNS), ids, walked).collect()
    assert sorted(map(tuple, found), key=lambda r: r[:2]) == trie_by_hand(conversations)


def test_prefix_trie_without_conversations(spark):
    assert not prefixes.prefix_trie(spark.createDataFrame([], TURNS)).count()


def test_pieces_equal_the_library(spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    library = SentencePieceProcessor(model_file=path)
    draw = random.Random(6)
    texts = [None, "", " ", " " * 70, "\n", "a\r\n\tb ", "  two  spaces", "<s> </s> <0x0A> ▁", "naïve 日本語 ﬁ 😀\x00", "ab" * 9_000]
    texts += ["".join(draw.choices("aeinorst.,'  \n1É", k=draw.randrange(90))) for _ in range(300)]
    docs = spark.createDataFrame([(k, t, "x", 1) for k, t in enumerate(texts)], "doc_id long, text string, ids string, decoded int")
    for row in pieces.encode_and_decode(docs, path).collect():
        expected = library.encode(texts[row.doc_id] or "")
        assert row.ids == expected
        assert row.decoded == library.decode(expected)
    assert not pieces.encode_and_decode(docs.limit(0), path).count()


def runs_by_hand(words: list[str], least: int) -> list[tuple[int, int, int]]:
    found = []
    for period in range(1, len(words) // 2 + 1):
        same = [a == b for a, b in zip(words, words[period:])] + [False]
        start = 0
        for at, equal in enumerate(same):
            if not equal:
                length = at - start + period
                smaller = any(s <= start and at + period <= s + n for s, n, _ in found)
                if at > start and length >= max(least, 2 * period) and not smaller:
                    found.append((start, length, period))
                start = at + 1
    return sorted(found, key=lambda r: (r[0], r[2]))


@pytest.mark.parametrize("least", [4, 12])
def test_runs_equal_brute_force(spark, least):
    draw = random.Random(5)
    texts = []
    for k in range(300):
        words = draw.choices("abcde"[: 2 + k % 4], k=draw.randrange(60))
        texts.append(" ".join([*words, *(draw.choices("abc", k=4) * draw.randrange(5)), *words[:9]]))
    texts += ["again " * 3_000, " ".join(f"w{k % 1_500}" for k in range(9_000)), "x\ty\n" * 8, "x X " * 9]
    docs = spark.createDataFrame([*((k, t, "x") for k, t in enumerate(texts)), (999, None, "x")], "doc_id long, text string, runs string")
    rows = {r.doc_id: r for r in repeats.periodic_runs(docs, least=least).collect()}
    assert (rows[999].runs, rows[999].collapsed) == ([], "")
    for k, text in enumerate(texts):
        words = text.split()
        runs = runs_by_hand(words, least) if len(words) < 2_000 else [(0, len(words), 1 if k == 300 else 1_500)]
        assert [tuple(r) for r in rows[k].runs] == runs
        dropped = {w for start, length, period in runs for w in range(start + period, start + length)}
        assert rows[k].collapsed == " ".join(w for at, w in enumerate(words) if at not in dropped)
    assert not repeats.periodic_runs(docs.limit(0)).count()
