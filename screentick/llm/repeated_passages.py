"""Removing passages that an earlier document already holds.

Two equal passages may stand anywhere in their documents. Hashing every window
of words would be costly, so short windows (anchors) are hashed only where their
position, modulo a period, lies in a difference cover. Such a cover has, for any
shift between two documents, a pair of positions that far apart. So any two
equal passages of full length share an anchor that both documents hash.

Anchors found in two documents are then extended: windows of full length that
hold one are hashed and grouped, and each is compared with its first document.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from screentick.llm import text_arrays as ta
from screentick.llm.key_filter import free_names, key_filter, may_hold, split_by_keys
from screentick.llm.quality import text_words
from screentick.llm.tables import corpus_table, id_and_text, stored

WINDOW_WORDS = 50

# Perfect difference covers: the differences of members give every number modulo the period.
_COVERS = {1: (0,), 3: (0, 1), 7: (0, 1, 3), 13: (0, 1, 3, 9), 21: (0, 1, 6, 8, 18), 31: (1, 5, 11, 24, 25, 27)}


def _anchor_shape(window: int) -> tuple[int, np.ndarray, int]:
    """Period, whether each position modulo it is hashed, and the words in an anchor."""
    period = max(x for x in _COVERS if x <= max(1, window * 2 // 3))
    return period, np.isin(np.arange(period), _COVERS[period]), window - period + 1


class _Words:
    """The words of a slice of texts: hashes, places in their text and room after them."""

    def __init__(self, data: np.ndarray, borders: np.ndarray):
        self.starts, self.ends, self.firsts = ta.find_words(data, borders)
        self.hashes = ta.hash_runs(data, self.starts, self.ends)
        counts = np.diff(self.firsts)
        self.text = np.repeat(np.arange(len(counts)), counts)
        self.place = np.arange(len(self.text)) - self.firsts[self.text]
        self.room = counts[self.text] - self.place

    def anchors(self, window: int) -> tuple[np.ndarray, np.ndarray]:
        """First word and hash of each anchor of the texts that hold a full window."""
        period, cover, size = _anchor_shape(window)
        at = np.flatnonzero((self.room >= size) & (self.place + self.room >= window) & cover[self.place % period])
        return at, ta.window_hashes(self.hashes, size)[at]

    def text_keys(self) -> np.ndarray:
        """A 31-bit hash of each text's words."""
        sums = np.append(np.uint64(0), np.cumsum(ta.mix(self.hashes + self.place.astype(np.uint64)), dtype=np.uint64))
        return (ta.mix(sums[self.firsts[1:]] - sums[self.firsts[:-1]]) >> np.uint64(33)).astype(np.int64)


def _slices(batch: pa.RecordBatch) -> Iterator[tuple[int, int, _Words]]:
    data, borders = ta.text_bytes(batch.column("text"))
    for first, last in ta.slices(borders):
        yield first, last, _Words(data[borders[first] : borders[last]], borders[first : last + 1] - borders[first])


def _anchor_hashes(docs: DataFrame, window: int) -> DataFrame:
    def anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column("doc_id").to_numpy()
            for first, _, words in _slices(batch):
                at, hashes = words.anchors(window)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(hashes.view(np.int64)), pa.array(ids[first + words.text[at]])], names=["hash", "doc_id"]
                )

    return docs.mapInArrow(anchors, "hash long, doc_id long")


def _candidate_windows(docs: DataFrame, window: int, shared: np.ndarray) -> DataFrame:
    """Full windows around anchors that may be shared: hash, document, text key and place.

    The text key (upper half) and the place of the first word (lower half) are one number.
    """
    table = docs.sparkSession.sparkContext.broadcast(shared)

    def windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        size = _anchor_shape(window)[2]
        for batch in batches:
            ids = batch.column("doc_id").to_numpy()
            for first, _, words in _slices(batch):
                at, hashes = words.anchors(window)
                at = at[may_hold(table.value, hashes)]
                # Windows that hold the anchor begin up to ``window - size`` words before it.
                edges = np.zeros(len(words.place) + 1, np.int32)
                np.add.at(edges, at - np.minimum(words.place[at], window - size), 1)
                np.add.at(edges, at + 1, -1)
                begin = np.flatnonzero((np.cumsum(edges[:-1]) > 0) & (words.room >= window))
                full = ta.window_hashes(words.hashes, window)[begin]
                where = (words.text_keys()[words.text[begin]] << 32) | words.place[begin]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(full.view(np.int64)), pa.array(ids[first + words.text[begin]]), pa.array(where)],
                    names=["hash", "doc_id", "place"],
                )

    return docs.mapInArrow(windows, "hash long, doc_id long, place long")


def repeated_windows(docs: DataFrame, window: int = WINDOW_WORDS) -> DataFrame:
    """Windows whose words also stand in a document with a smaller id.

    One row per document that has any: ``doc_id`` and ``found``, the places of
    their first words for each text with that id. Rows without an id are left
    alone and count for no other.
    """
    docs = id_and_text(docs).filter("doc_id is not null")

    def in_two(rows: DataFrame) -> DataFrame:
        """Hashes in more than one document, and the first of these."""
        ends = rows.groupBy("hash").agg(F.min("doc_id").alias("first_id"), F.max("doc_id").alias("last_id"))
        return ends.filter("first_id < last_id").select("hash", "first_id")

    shared = key_filter(in_two(_anchor_hashes(docs, window)), "hash")
    windows = _candidate_windows(docs, window, shared)
    # Written first: Spark then knows its size, and can split a very common window when it joins.
    firsts = stored(in_two(windows), "first-documents")
    repeated = windows.join(firsts, "hash").filter("doc_id > first_id")
    by_text = repeated.groupBy("doc_id", F.shiftright("place", 32).alias("text_key")).agg(
        F.collect_set(F.col("place").bitwiseAND(0xFFFFFFFF).cast("int")).alias("places")
    )
    return by_text.groupBy("doc_id").agg(F.collect_list(F.struct("text_key", "places")).alias("found"))


def remove_repeated_passages(docs: DataFrame, window: int = WINDOW_WORDS) -> DataFrame:
    """Take words out of ``text`` that stand in windows an earlier document holds.

    All rows and columns stay; ``n_removed`` is added (and replaces a column of
    that name). What is left keeps its white space. Null and short texts stay as
    they are. Rows with equal ids don't count as earlier than each other.
    """
    docs = docs.drop("n_removed")
    found = stored(repeated_windows(docs, window), "repeated-windows")

    @F.pandas_udf("text string, n_removed long")
    def cut(texts: pd.Series, found: pd.Series) -> pd.DataFrame:
        rows = [_cut(text, at, window) for text, at in zip(texts, found)]
        return pd.DataFrame(rows, columns=["text", "n_removed"])

    same, doubtful = split_by_keys(docs, found.select(F.xxhash64("doc_id")), F.xxhash64(F.col("doc_id").cast("long")))
    same = same.withColumn("n_removed", F.lit(0).cast("long"))
    id_, places, rest = free_names(docs, "id_with_repeats", "places_of_repeats", "text_without_repeats")
    changed = (
        doubtful.join(found.toDF(id_, places), F.col("doc_id") == F.col(id_), "left")
        .withColumn(rest, cut("text", places))
        .withColumn("text", F.col(f"{rest}.text"))
        .withColumn("n_removed", F.col(f"{rest}.n_removed"))
    )
    return same.unionByName(changed.select(same.columns))


def _cut(text: str | None, found, window: int) -> tuple[str | None, int]:
    if text is None or found is None:
        return text, 0
    data = np.frombuffer(text.encode(), np.uint8)
    words = _Words(data, np.array([0, len(data)]))
    key = words.text_keys()[0]
    places = next((x["places"] for x in found if x["text_key"] == key), None)
    if places is None:
        return text, 0
    starts = words.starts
    edges = np.zeros(len(starts) + 1, np.int64)
    np.add.at(edges, np.asarray(places), 1)
    np.add.at(edges, np.asarray(places) + window, -1)
    gone = np.cumsum(edges[:-1]) > 0
    # A removed word goes with the white space that follows it.
    until = np.append(starts[1:], len(data))
    bytes_gone = np.zeros(len(data) + 1, np.int64)
    np.add.at(bytes_gone, starts[gone], 1)
    np.add.at(bytes_gone, until[gone], -1)
    return data[np.cumsum(bytes_gone[:-1]) == 0].tobytes().decode(), int(gone.sum())


def document_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words of every document, how many repeat earlier passages, and a digest of the rest."""
    docs = corpus_table(spark, data_dir, "documents").select("doc_id", "text")
    words = text_words(F.col("text"))
    kept = remove_repeated_passages(docs)
    return kept.select(
        "doc_id",
        (F.size(words) + F.col("n_removed")).cast("long").alias("n_words"),
        "n_removed",
        F.sha2(F.array_join(words, " "), 256).alias("kept_sha256"),
    )
