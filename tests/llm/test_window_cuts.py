"""Order-preserving packing: least cost, and every token in one place."""

from __future__ import annotations

import random
import zlib

import numpy as np
from tokenizers import Tokenizer

from screentick.llm.token_ids import default_tokenizer
from screentick.llm.window_cuts import LEAST_POWER, best_windows, pack_in_order


def padding(length, size):
    return 0 if length >= 1 << LEAST_POWER and length & (length - 1) == 0 else size - length


def test_windows_have_the_least_cost():
    rng = random.Random(2)
    for _ in range(200):
        size = rng.choice([64, 128])
        steps = [rng.randint(1, size // rng.choice([1, 3])) for _ in range(rng.randint(1, 50))]
        places = np.cumsum([0, *steps])
        penalties = np.array([0, *(rng.choice([0, 8, 24]) for _ in steps)])
        least = [0]
        for j in range(1, len(places)):
            reach = [i for i in range(j) if places[j] - places[i] <= size]
            least.append(min(least[i] + padding(int(places[j] - places[i]), size) for i in reach) + penalties[j])
        cuts = best_windows(places, penalties, size).tolist()
        assert cuts[0] == 0 and cuts[-1] == places[-1]
        cost = sum(padding(b - a, size) for a, b in zip(cuts, cuts[1:]))
        assert cost + penalties[np.isin(places, cuts)].sum() == least[-1]


def checked(spark, texts, size):
    """Pack texts and prove that each of their tokens has one place; returns the windows' lengths."""
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").selectExpr("*", "1 AS start", "'x' AS length")
    rows = pack_in_order(docs.coalesce(1), default_tokenizer(), size).collect()
    tokenizer = Tokenizer.from_file(default_tokenizer())
    pieces = {}
    for r in rows:
        pieces.setdefault(r.doc_id, []).append(r)
    for i, text in enumerate(texts):
        ids = np.array([*tokenizer.encode(text or "", add_special_tokens=False).ids, 0], "<u4")
        at = 0
        for r in sorted(pieces.pop(i), key=lambda r: r.start):
            assert (r.start, r.doc_tokens) == (at, len(ids)) and r.length > 0
            at += r.length
            assert r.ids_crc32 == zlib.crc32(ids[r.start : at].tobytes())
        assert at == len(ids)
    assert not pieces
    ends = {}
    for r in sorted(rows, key=lambda r: (r.sequence_id, r.offset)):
        assert r.offset == ends.get(r.sequence_id, 0)
        ends[r.sequence_id] = r.offset + r.length
    order = [(r.doc_id, r.start) for r in sorted(rows, key=lambda r: (r.sequence_id, r.offset))]
    assert order == sorted(order)
    assert max(ends.values()) <= size
    return list(ends.values())


def test_every_token_has_one_place(spark):
    rng = random.Random(4)
    sentence = lambda: " ".join(rng.choice(["film", "market", "the", "rises"]) for _ in range(rng.randint(3, 20))) + "."
    texts = [" ".join(sentence() for _ in range(rng.randint(1, 40))) for _ in range(60)]
    texts += [None, "", " ", "word " * 3000, "x" * 5000, "a\n" * 700, texts[0]]
    lengths = checked(spark, texts, 1024)
    assert sum(padding(n, 1024) for n in lengths) < 0.02 * sum(lengths)
    checked(spark, texts[:20], 64)


def test_empty_table_and_null_ids(spark):
    docs = spark.createDataFrame([(None, "a b c"), (None, None)], "doc_id long, text string")
    assert pack_in_order(docs.limit(0), default_tokenizer()).count() == 0
    rows = pack_in_order(docs, default_tokenizer()).collect()
    assert [r.doc_id for r in rows] == [None, None] and sum(r.length for r in rows) == 5
