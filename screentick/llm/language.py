"""Language identification with multinomial naive Bayes over hashed character n-grams.

Counts of character 1- to 3-grams are gathered per language in Spark. The
resulting table of log-probabilities (languages x buckets) is small, so it goes
to every task, where whole batches of texts are scored at once.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from screentick.llm.tables import corpus_table, id_and_text, stored

UNKNOWN = "und"
BUCKET_BITS = 16
ORDERS = (1, 2, 3)
# Texts to learn each language from.
MOST_TRAINING_ROWS = 10_000
SMOOTHING = 0.5
# Neighbouring n-grams repeat each other, so a text counts as this many at most.
EVIDENCE_NGRAMS = 100

_LETTER = regex.compile(r"\p{L}")
_FACTORS = np.array([0x9E3779B1, 0x85EBCA6B, 0xC2B2AE35], np.uint32)
_SLICE_CHARS = 1 << 20


def _slices(texts: list[str]) -> Iterator[tuple[int, int]]:
    first = size = 0
    for i, text in enumerate(texts):
        size += len(text)
        if size >= _SLICE_CHARS:
            yield first, i + 1
            first, size = i + 1, 0
    if first < len(texts):
        yield first, len(texts)


def ngram_buckets(texts: list[str]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each order, the bucket of the n-gram at every character, and where texts start.

    Two line breaks follow each text, so no n-gram reaches into the next one.
    """
    codes = np.frombuffer("".join(f"{text}\n\n" for text in texts).lower().encode("utf-32-le", "surrogatepass"), np.uint32)
    # Lower-casing may change a text's length.
    lengths = np.fromiter((len(text if text.isascii() else text.lower()) + 2 for text in texts), np.int64, len(texts))
    starts = np.cumsum(lengths) - lengths
    padded = np.append(codes, np.array([10, 10], np.uint32))
    hashed = np.full(len(codes), 0x27D4EB2F, np.uint32)
    for order in range(max(ORDERS)):
        hashed = (hashed ^ padded[order : order + len(codes)]) * _FACTORS[order]
        hashed ^= hashed >> np.uint32(15)
        if order + 1 in ORDERS:
            yield hashed >> np.uint32(32 - BUCKET_BITS), starts


def train_language_model(rows: DataFrame, most_rows: int = MOST_TRAINING_ROWS) -> tuple[list[str], np.ndarray]:
    """Languages, and the log-probability of each bucket in each language.

    ``rows`` has ``doc_id``, ``text`` and ``lang``. About ``most_rows`` of each
    language are used, or all if it has fewer, chosen by a hash of their id and
    text. Rows without text or language never are.
    """
    rows = rows.filter("text is not null and lang is not null").select("doc_id", "text", "lang")
    # Hashes lie evenly between -2**63 and 2**63.
    share = F.least(F.lit(1.0), most_rows / F.count("*"))
    limits = rows.groupBy("lang").agg(((share * 2 - 1) * 2.0**63).alias("limit"))
    # Written first, so that Spark knows how few there are and sends them to the texts.
    rows = rows.join(stored(limits, "language-limits"), "lang").filter(F.xxhash64("doc_id", "text").cast("double") <= F.col("limit"))

    def counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: dict[str, np.ndarray] = {}
        for batch in batches:
            texts, langs = batch.column("text").to_pylist(), np.array(batch.column("lang").to_pylist())
            for lang in np.unique(langs):
                mine = [texts[i] for i in np.flatnonzero(langs == lang)]
                sums = found.setdefault(str(lang), np.zeros(1 << BUCKET_BITS, np.int64))
                for first, last in _slices(mine):
                    for buckets, _ in ngram_buckets(mine[first:last]):
                        sums += np.bincount(buckets, minlength=1 << BUCKET_BITS)
        for lang, sums in found.items():
            used = np.flatnonzero(sums)
            yield pa.RecordBatch.from_arrays(
                [pa.array([lang] * len(used)), pa.array(used), pa.array(sums[used])], names=["lang", "bucket", "n"]
            )

    table = (
        rows.select("text", "lang")
        .mapInArrow(counts, "lang string, bucket long, n long")
        .groupBy("lang", "bucket")
        .agg(F.sum("n").alias("n"))
        .toArrow()
        .to_pandas()
    )
    langs = sorted(table["lang"].unique())
    sums = np.full((len(langs), 1 << BUCKET_BITS), SMOOTHING)
    sums[np.searchsorted(langs, table["lang"].to_numpy(dtype=str)) if langs else [], table["bucket"]] += table["n"]
    return langs, np.log(sums / sums.sum(axis=1, keepdims=True)).astype(np.float32)


def identify_language(
    docs: DataFrame, model: tuple[list[str], np.ndarray], id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Predicted language of each whole text: ``doc_id``, ``lang_pred``, ``score``.

    The score is the prediction's probability. Texts that are null or have no
    letter are ``und`` with score 0, as are all texts when nothing was learned.
    Of equally likely languages the first in alphabetical order is taken.
    """
    langs, table = model
    shared = docs.sparkSession.sparkContext.broadcast(table)

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = shared.value
        for batch in batches:
            texts = [text or "" for text in batch.column("text").to_pylist()]
            names, scores = [], []
            for first, last in _slices(texts) if langs else ():
                part = texts[first:last]
                likely = np.zeros((len(part), len(langs)))
                for buckets, starts in ngram_buckets(part):
                    for i in range(len(langs)):
                        likely[:, i] += np.add.reduceat(table[i][buckets], starts, dtype=np.float64)
                ngrams = np.array([len(ORDERS) * (len(text) + 2) for text in part])
                likely *= np.minimum(1, EVIDENCE_NGRAMS / ngrams)[:, None]
                likely = np.exp(likely - likely.max(axis=1, keepdims=True))
                likely /= likely.sum(axis=1, keepdims=True)
                names += [langs[i] for i in likely.argmax(axis=1)]
                scores += likely.max(axis=1).tolist()
            known = [bool(langs) and _LETTER.search(text) is not None for text in texts]
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("doc_id"),
                    pa.array([names[i] if ok else UNKNOWN for i, ok in enumerate(known)], pa.string()),
                    pa.array([scores[i] if ok else 0.0 for i, ok in enumerate(known)], pa.float64()),
                ],
                names=["doc_id", "lang_pred", "score"],
            )

    return id_and_text(docs, id_col, text_col).mapInArrow(predict, "doc_id long, lang_pred string, score double")


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language of every document, learned from the four fifths that are not held out."""
    docs = corpus_table(spark, data_dir, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    model = train_language_model(docs.filter(~held_out))
    return identify_language(docs, model).select("doc_id", held_out.alias("held_out"), "lang_pred", "score")
