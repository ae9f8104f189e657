"""Token alignment against a plain version that walks through both token lists."""

from __future__ import annotations

import hashlib
import os
import random
from collections import Counter

import sentencepiece
from tokenizers import Tokenizer

from screentick.llm import text_arrays, token_alignment
from screentick.llm.token_alignment import align_tokenizers, byte_level_alphabet, default_piece_model
from screentick.llm.token_ids import default_tokenizer

BYTE_OF = byte_level_alphabet()


class Plain:
    """Whole texts, tokenised and aligned one by one."""

    def __init__(self):
        self.a = Tokenizer.from_file(default_tokenizer())
        self.a.encode_special_tokens = True
        self.b = sentencepiece.SentencePieceProcessor(model_file=default_piece_model())

    def spans(self, text):
        """(id, start, end) of all tokens A and B, or none if they don't spell the text."""
        if not text:
            return [], []
        raw = (" " + text).encode()
        a = [(i, bytes(BYTE_OF[c] for c in self.a.id_to_token(i))) for i in self.a.encode(" " + text, add_special_tokens=False).ids]
        b = [
            (i, bytes([i - 3]) if self.b.is_byte(i) else self.b.id_to_piece(i).replace("▁", " ").encode())
            for i in self.b.encode(text)
        ]
        out = []
        for tokens in (a, b):
            if b"".join(t for _, t in tokens) != raw:
                return [], []
            at, spans = 0, []
            for i, token in tokens:
                spans.append((i, at, at + len(token)))
                at += len(token)
            out.append(spans)
        return tuple(out)

    def align(self, text):
        a, b = self.spans(text)
        cuts = sorted({end for *_, end in a} & {end for *_, end in b})
        groups = [
            "|".join(",".join(str(i) for i, s, e in tokens if first <= s and e <= last) for tokens in (a, b))
            for first, last in zip([0, *cuts], cuts)
        ]
        links = Counter((i, k) for i, s, e in a for k, t, f in b if s < f and t < e)
        sha = hashlib.sha256(";".join(groups).encode()).hexdigest() if a else ""
        return len(a), len(b), len(groups), links, sha


def expected(texts):
    plain = Plain()
    aligned = [plain.align(t) for t in texts]
    held = Counter(pair for *_, links, _ in aligned for pair in links)
    most = {}
    for (a, _), n in held.items():
        most[a] = max(n, most.get(a, 0))
    return [
        (
            i, n_a, n_b, groups, sum(links.values()),
            sum(n for pair, n in links.items() if held[pair] == most[pair[0]]),
            sum(n * held[pair] for pair, n in links.items()),
            sha,
        )
        for i, (n_a, n_b, groups, links, sha) in enumerate(aligned)
    ]


# Made up for the test: white space of all kinds, special tokens as text, and scripts that need byte tokens.
PARTS = [
    "the", "ing", "a", "Z", " ", " ", "  ", "\n", "\n\n", "\t", ".", ",", "'s", "é", " ", "　", "日本", "🎉", "\x00",
    "<|endoftext|>", "<s>", "<0x41>", "12", "\u0085", "(", "▁",
]


def odd_texts(count):
    rng = random.Random(5)
    made = ["".join(rng.choice(PARTS[: -1 if rng.random() < 0.95 else None]) for _ in range(rng.randint(1, 25))) for _ in range(count)]
    return [None, "", " ", "  ", "the", "the", *made]


def aligned_rows(spark, texts):
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(3)
    found = align_tokenizers(docs, default_tokenizer(), default_piece_model())
    return sorted(tuple(r) for r in found.collect())


def test_counts_groups_and_links(spark):
    texts = odd_texts(400)
    assert aligned_rows(spark, texts) == expected(texts)


def test_rare_pairs_are_looked_up_like_common_ones(spark, monkeypatch):
    monkeypatch.setattr(token_alignment, "MOST_COMMON_PAIRS", 20)
    texts = odd_texts(100)
    assert aligned_rows(spark, texts) == expected(texts)


def test_long_text_in_parts(monkeypatch):
    import pyarrow as pa

    monkeypatch.setattr(text_arrays, "SLICE_BYTES", 200)
    texts = ["short one", " ".join(t for t in odd_texts(60) if t and "▁" not in t), "the end"]
    counts, shas, pairs, times, begins = token_alignment.aligner(default_tokenizer(), default_piece_model()).align(pa.array(texts))
    size = sentencepiece.SentencePieceProcessor(model_file=default_piece_model()).get_piece_size()
    for i, (n_a, n_b, groups, links, sha) in enumerate(map(Plain().align, texts)):
        assert (*counts[i], shas[i]) == (n_a, n_b, groups, sum(links.values()), sha)
        own = slice(begins[i], begins[i + 1])
        assert dict(zip(pairs[own].tolist(), times[own].tolist())) == {a * size + b: n for (a, b), n in links.items()}


def test_repeated_rows_null_ids_and_clashing_columns(spark):
    rows = [(None, "two words", 1, "x"), (7, "two words", 1, "x"), (7, "two words", 1, "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, row int, pairs string")
    found = align_tokenizers(docs, default_tokenizer(), default_piece_model()).collect()
    assert sorted((r.doc_id is None, r.n_links, r.count_sum) for r in found) == [(False, 2, 6), (False, 2, 6), (True, 2, 6)]
    assert align_tokenizers(docs.limit(0), default_tokenizer(), default_piece_model()).count() == 0


def test_vocabulary_folder_is_a_parameter():
    assert os.path.dirname(default_piece_model()) == os.environ["TOKENIZER_DIR"]
