"""Toxicity by compression distance.

Two zstandard dictionaries are trained, one on ordinary and one on toxic text.
A window of text that compresses better with the toxic dictionary than with the
ordinary one holds toxic wording; the bytes gained are turned into a score by
how often labelled texts reach that gain.

Toxic texts are mostly ordinary prose, so a dictionary of all of it would tell
little. The toxic dictionary holds the words of toxic texts whose beginnings are far
commoner there. Ordinary text stands behind them, the same as in the ordinary
dictionary, so that both compress ordinary wording equally. It includes the
ordinary windows that looked most toxic in a first round.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from screentick.llm.tables import corpus_table, id_and_text

# Labelled texts to learn from, and the longest one, in characters.
MOST_TEXTS = 8_000
LONGEST_TEXT = 20_000
WINDOW_BYTES = 96
THRESHOLD = 0.7

_DICTIONARY_BYTES = 24_000
_STEM_CHARS = 5
_LEAST_SHARE = 0.02
_LEAST_RATIO = 100
_HARD_WINDOWS = 200
_MOST_GAIN = 12


@dataclass(frozen=True)
class ToxicityModel:
    """Two dictionaries, and the score of each number of bytes gained (from 0)."""

    ordinary: bytes
    toxic: bytes
    scores: tuple[float, ...]


def _windows(text: str) -> list[bytes]:
    """Overlapping windows of whole words that cover the text."""
    data = " ".join(text.lower().split()).encode("utf-8", "replace")
    found, start = [], 0
    while start < len(data):
        end = data.find(b" ", start + WINDOW_BYTES)
        if end < 0:
            found.append(data[start:])
            break
        found.append(data[start:end])
        start = data.find(b" ", start + WINDOW_BYTES // 2)
    return found


def _stem(word: str) -> str:
    """A word's beginning; a space ends shorter words."""
    return f"{word} "[:_STEM_CHARS]


def _compressor(content: bytes) -> zstandard.ZstdCompressor:
    settings = zstandard.ZstdCompressionParameters(
        window_log=17,
        hash_log=15,
        chain_log=15,
        search_log=4,
        min_match=5,
        target_length=8,
        strategy=zstandard.STRATEGY_GREEDY,
        write_content_size=False,
        write_dict_id=False,
        format=zstandard.FORMAT_ZSTD1_MAGICLESS,
    )
    dictionary = zstandard.ZstdCompressionDict(content, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
    dictionary.precompute_compress(compression_params=settings)
    return zstandard.ZstdCompressor(dict_data=dictionary, compression_params=settings)


class _Gains:
    def __init__(self, ordinary: bytes, toxic: bytes):
        self._ordinary, self._toxic = _compressor(ordinary), _compressor(toxic)

    def of(self, window: bytes) -> int:
        return len(self._ordinary.compress(window)) - len(self._toxic.compress(window))

    def most(self, text: str) -> int:
        return min(_MOST_GAIN, max((self.of(window) for window in _windows(text)), default=0))


def _trained(samples: list[bytes]) -> bytes:
    try:
        return zstandard.train_dictionary(_DICTIONARY_BYTES, samples, k=32, d=8).as_bytes()
    except zstandard.ZstdError:  # too few samples to train on: they are the dictionary
        return b"".join(samples)[-_DICTIONARY_BYTES:]


def fit_toxicity(labelled: list[tuple[str, int]], totals: tuple[int, int] | None = None) -> ToxicityModel | None:
    """Learn from distinct texts and their labels (1 is toxic).

    ``totals`` are the numbers of ordinary and toxic texts that the given ones
    stand for, so that scores don't depend on how many were sampled; by default
    they stand for themselves. Without both kinds of text, or without wording
    that sets them apart, there is no model.
    """
    texts = [[text for text, label in labelled if bool(label) == toxic] for toxic in (False, True)]
    if not all(texts):
        return None
    stems = [Counter(), Counter()]
    for kind in (0, 1):
        for text in texts[kind]:
            stems[kind].update({_stem(word) for word in text.lower().split()})
    shares = [1 / len(texts[0]), 1 / len(texts[1])]
    least = max(2, _LEAST_SHARE * len(texts[1]))
    ratio = min(_LEAST_RATIO, len(texts[0]))
    marked = {
        stem
        for stem, n in stems[1].items()
        if n >= least and n * shares[1] > ratio * (stems[0][stem] + 0.5) * shares[0]
    }
    if not marked:
        return None
    words = Counter(word for text in texts[1] for word in set(text.lower().split()) if _stem(word) in marked)
    # Matches cost least near a dictionary's end, so the commonest words come last.
    toxic_words = sorted(words, key=lambda word: (words[word], word))
    toxic = f" {' '.join(toxic_words)} ".encode("utf-8", "replace")[-_DICTIONARY_BYTES // 2 :]

    # One half of the ordinary texts trains the dictionary, the other shows what it lacks.
    ordinary = _trained([window for text in texts[0][::2] for window in _windows(text)])
    gains = _Gains(ordinary, toxic + ordinary)
    hard: Counter = Counter()
    for text in texts[0][1::2]:
        for window in _windows(text):
            if (gain := gains.of(window)) > 0:
                hard[window] = gain
    ordinary += b"".join(window for window, _ in sorted(hard.items(), key=lambda x: (-x[1], x[0]))[:_HARD_WINDOWS])
    gains = _Gains(ordinary, toxic + ordinary)

    reached = [Counter(gains.most(text) for text in texts[kind]) for kind in (0, 1)]
    weights = [total / len(texts[kind]) for kind, total in enumerate(totals or map(len, texts))]
    scores, best = [], 0.0
    for gain in range(_MOST_GAIN + 1):
        # Among all labelled texts with this gain, the share of toxic ones; a higher gain never scores lower.
        mine = [weights[kind] * sum(n for g, n in reached[kind].items() if max(0, g) == gain) for kind in (0, 1)]
        best = max(best, (mine[1] + 0.1) / (mine[0] + mine[1] + 0.2))
        scores.append(best + (1 - best) * 0.01 * gain)
    return ToxicityModel(ordinary, toxic + ordinary, tuple(scores))


def labelled_texts(
    docs: DataFrame, labels: DataFrame, most: int = MOST_TEXTS, longest: int = LONGEST_TEXT
) -> tuple[list[tuple[str, int]], tuple[int, int]]:
    """A bounded sample of distinct labelled texts, and how many rows are labelled ordinary and toxic.

    ``most`` rows are chosen by a hash of their id, half of them toxic if there
    are so many; of these, texts of more than ``longest`` characters are left
    out. The same rows always give the same sample.
    """
    labels = labels.select("doc_id", F.col("toxic").cast("int").alias("toxic")).filter("doc_id is not null")
    chosen = [
        labels.filter(F.col("toxic") == kind).orderBy(F.xxhash64("doc_id"), "doc_id").limit(most // 2) for kind in (0, 1)
    ]
    totals = labels.agg(*(F.count_if(F.col("toxic") == kind) for kind in (0, 1))).first()
    texts = id_and_text(docs).filter(F.length("text").between(1, longest))
    # At most ``most`` ids, so their size is bounded.
    rows = texts.join(F.broadcast(chosen[0].union(chosen[1])), "doc_id").select("doc_id", "text", "toxic").collect()
    distinct = {row.text: int(row.toxic) for row in sorted(rows, key=lambda row: (row.doc_id, row.text))}
    return list(distinct.items()), tuple(totals)


def score_toxicity(
    docs: DataFrame, model: ToxicityModel | None, threshold: float = THRESHOLD, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Score of each whole text: ``doc_id``, ``score`` from 0 to 1, ``predicted`` 0 or 1.

    Null and empty texts score as texts without toxic wording. Without a model
    every score is 0.
    """

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        gains = model and _Gains(model.ordinary, model.toxic)
        for batch in batches:
            found = [
                model.scores[max(0, gains.most(text.as_py() or ""))] if model else 0.0 for text in batch.column("text")
            ]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(found, pa.float64())], names=["doc_id", "score"])

    scored = id_and_text(docs, id_col, text_col).mapInArrow(score, "doc_id long, score double")
    return scored.withColumn("predicted", (F.col("score") >= threshold).cast("int"))


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every document, learned from the labelled ones that are not held out."""
    docs, labels = corpus_table(spark, data_dir, "documents"), corpus_table(spark, data_dir, "labels")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 3 == 1
    model = fit_toxicity(*labelled_texts(docs, labels.filter(~held_out)))
    return score_toxicity(docs, model).select("doc_id", held_out.alias("held_out"), "score", "predicted")
