"""Near-duplicate documents: a Jaccard join of word 5-gram sets by MinHash banding.

Documents with equal words are one text. Each text has a MinHash signature, cut
into bands; texts that agree in a band meet in a bucket. Bands and rows are
chosen so that a pair at the threshold meets with at least the target recall.
In the buckets, pairs are verified on their full n-gram sets.

No pair leaves the task that verifies it: a bucket returns how many links each
text has and one edge per text to its group, which Spark joins into classes.
Large buckets are split into blocks, and each two blocks are compared in a task
of their own, so a task's memory does not grow with a bucket.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from screentick.llm import text_arrays as ta
from screentick.llm.key_filter import key_filter, may_hold
from screentick.llm.tables import corpus_table, id_and_text, stored
from screentick.operators.components import connected

NGRAM_WORDS = 5
SIMILARITY = 0.8
RECALL = 0.999
BLOCK_TEXTS = 400


def bands_for(similarity: float, recall: float, rows: int = 5) -> int:
    """Bands of ``rows`` hashes that let a pair at ``similarity`` meet with probability ``recall``."""
    return int(np.ceil(np.log(1 - recall) / np.log(1 - similarity**rows)))


class _Ngrams:
    """Word n-gram hashes of a slice of texts; a shorter text has one of all its words."""

    def __init__(self, data: np.ndarray, borders: np.ndarray, size: int):
        starts, ends, firsts = ta.find_words(data, borders)
        words = ta.hash_runs(data, starts, ends)
        counts = np.diff(firsts)
        text = np.repeat(np.arange(len(counts)), counts)
        place = np.arange(len(words)) - firsts[text]
        sums = np.append(np.uint64(0), np.cumsum(ta.mix(words + place.astype(np.uint64)), dtype=np.uint64))
        self.keys = ta.mix(sums[firsts[1:]] - sums[firsts[:-1]] + counts.astype(np.uint64)).view(np.int64)
        whole = place + size <= counts[text]
        hashes = np.zeros(len(words), np.uint64)
        hashes[: max(0, len(words) - size + 1)] = ta.window_hashes(words, size)
        short = np.flatnonzero((counts > 0) & (counts < size))
        hashes[firsts[short]] = self.keys[short].view(np.uint64)
        whole[firsts[short]] = True
        self.hashes = hashes[whole]
        self.counts = np.bincount(text[whole], minlength=len(counts))


def _slices(batch: pa.RecordBatch, size: int) -> Iterator[tuple[int, int, _Ngrams]]:
    data, borders = ta.text_bytes(batch.column("text"))
    for first, last in ta.slices(borders):
        yield first, last, _Ngrams(data[borders[first] : borders[last]], borders[first : last + 1] - borders[first], size)


def band_hashes(docs: DataFrame, bands: int, rows: int = 5, size: int = NGRAM_WORDS) -> DataFrame:
    """``doc_id``, ``text_key`` (a hash of the words; null without any) and the hash of each band."""

    def signatures(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        factors = ta.mix(np.arange(1, bands * rows + 1, dtype=np.uint64)) | np.uint64(1)
        for batch in batches:
            for first, last, ngrams in _slices(batch, size):
                used = np.flatnonzero(ngrams.counts)
                starts = (np.cumsum(ngrams.counts) - ngrams.counts)[used]
                table = np.zeros((len(used), bands), np.uint64)
                for band in range(bands if len(used) else 0):
                    for factor in factors[band * rows : (band + 1) * rows]:
                        table[:, band] = ta.mix(table[:, band] + np.minimum.reduceat(ngrams.hashes * factor, starts))
                    table[:, band] += np.uint64(band)
                whole = np.zeros((last - first, bands), np.int64)
                whole[used] = table.view(np.int64)
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column("doc_id").slice(first, last - first),
                        pa.array(ngrams.keys, mask=ngrams.counts == 0),
                        pa.ListArray.from_arrays(np.arange(0, whole.size + 1, bands, dtype=np.int32), whole.reshape(-1)),
                    ],
                    names=["doc_id", "text_key", "bands"],
                )

    return docs.mapInArrow(signatures, "doc_id long, text_key long, bands array<long>")


def _ngram_sets(docs: DataFrame, texts: DataFrame, size: int) -> DataFrame:
    """The n-gram set of each text in ``texts``, from its first document: sorted 32-bit hashes."""
    table = docs.sparkSession.sparkContext.broadcast(key_filter(texts, "text_key"))

    def sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, last, ngrams in _slices(batch, size):
                ends = np.cumsum(ngrams.counts)
                chosen = np.flatnonzero(may_hold(table.value, ngrams.keys) & (ngrams.counts > 0))
                found = [
                    np.unique((ngrams.hashes[ends[i] - ngrams.counts[i] : ends[i]] >> np.uint64(32)).astype("<u4")).tobytes()
                    for i in chosen
                ]
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id").take(pa.array(first + chosen)), pa.array(ngrams.keys[chosen]), pa.array(found, pa.binary())],
                    names=["doc_id", "text_key", "ngrams"],
                )

    found = docs.mapInArrow(sets, "doc_id long, text_key long, ngrams binary")
    first = texts.select("text_key", F.col("first_id").alias("doc_id"))
    return found.join(first, ["text_key", "doc_id"], "left_semi").dropDuplicates(["text_key"]).drop("doc_id")


def _verify(group: dict[str, list], band: int, low: int, high: int, similarity: float) -> list[tuple[int, int, int]]:
    """Links of each text in two blocks of a bucket: text, documents linked to, smallest text of its group.

    A pair that shares several buckets counts in that of its first common band.
    """
    keys, copies, block = (np.array(group[x]) for x in ("text_key", "copies", "block"))
    bands = np.array(group["bands"])
    sets = [np.frombuffer(x, "<u4") for x in group["ngrams"]]
    sizes = np.array([len(x) for x in sets])
    starts = np.cumsum(sizes) - sizes
    vocabulary, ngrams = np.unique(np.concatenate(sets), return_inverse=True)
    present = np.zeros(len(vocabulary), np.int32)
    groups, links = np.arange(len(keys)), np.zeros(len(keys), np.int64)
    for i in range(len(keys)):
        mine = ngrams[starts[i] : starts[i] + sizes[i]]
        present[mine] = 1
        common = np.add.reduceat(present[ngrams], starts)
        present[mine] = 0
        others = common >= similarity * (sizes[i] + sizes - common)
        others &= (np.arange(len(keys)) > i) if low == high else (block == high) & (block[i] == low)
        others = np.flatnonzero(others)
        if len(others):
            joined = np.unique(groups[np.append(others, i)])
            groups[np.isin(groups, joined)] = joined[0]
            owned = others[(bands[others] == bands[i]).argmax(axis=1) == band]
            links[i] += copies[owned].sum()
            links[owned] += copies[i]
    order = np.argsort(keys)
    smallest = {group: key for group, key in zip(groups[order][::-1].tolist(), keys[order][::-1].tolist())}
    return [(k, n, smallest[g]) for k, n, g in zip(keys.tolist(), links.tolist(), groups.tolist()) if n or smallest[g] != k]


_MEMBER = ["bucket", "band", "low", "high", "block", "text_key", "copies", "bands", "ngrams"]


def _compare_buckets(members: DataFrame, similarity: float) -> DataFrame:
    """Verify the rows of each (bucket, low, high) against each other."""

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: dict[str, list] = {name: [] for name in _MEMBER}
        current = None

        def finish() -> list[tuple[int, int, int]]:
            return _verify(held, held["band"][0], *current[1:], similarity) if len(held["band"]) > 1 else []

        def result(rows: list[tuple[int, int, int]]) -> pa.RecordBatch:
            columns = zip(*rows) if rows else ([], [], [])
            return pa.RecordBatch.from_arrays([pa.array(x, pa.int64()) for x in columns], names=["text_key", "links", "group_key"])

        for batch in batches:
            rows = []
            columns = {name: batch.column(name).to_pylist() for name in _MEMBER}
            keys = list(zip(columns["bucket"], columns["low"], columns["high"]))
            first = 0
            for at in [i for i in range(1, len(keys)) if keys[i] != keys[i - 1]] + [len(keys)]:
                if keys and keys[first] != current:
                    if current is not None:
                        rows += finish()
                    held, current = {name: [] for name in _MEMBER}, keys[first]
                for name in _MEMBER:
                    held[name] += columns[name][first:at]
                first = at
            yield result(rows)
        if current is not None:
            yield result(finish())

    key = ["bucket", "low", "high"]
    return members.select(_MEMBER).repartition(*key).sortWithinPartitions(*key).mapInArrow(
        compare, "text_key long, links long, group_key long"
    )


def near_duplicate_classes(
    docs: DataFrame,
    similarity: float = SIMILARITY,
    recall: float = RECALL,
    ngram_words: int = NGRAM_WORDS,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Class and number of links of every document: ``doc_id``, ``class_id``, ``n_links``.

    Two documents are linked if the Jaccard similarity of their n-gram sets is
    at least ``similarity``; equal ones always are. Linked documents share a
    class, named by its smallest id. ``n_links`` counts all documents a document
    is linked to. Null texts and those without a word are linked to none.
    Repeated rows are copies of each other.
    """
    docs = id_and_text(docs, id_col, text_col)
    bands = bands_for(similarity, recall)
    signed = stored(band_hashes(docs, bands, size=ngram_words), "band-hashes")
    texts = stored(
        signed.filter("text_key is not null")
        .groupBy("text_key")
        .agg(F.min("doc_id").alias("first_id"), F.count("*").alias("copies"), F.first("bands").alias("bands")),
        "texts",
    )
    banded = texts.select("text_key", F.posexplode("bands").alias("band", "bucket"))
    buckets = banded.groupBy("bucket", "band").agg(F.count("*").alias("size"), F.bit_xor(F.xxhash64("text_key")).alias("members"))
    # Buckets with the same members are compared once, in the first band.
    buckets = buckets.filter("size > 1").groupBy("size", "members").agg(F.min(F.struct("band", "bucket")).alias("first"))
    buckets = buckets.select("first.*", F.ceil(F.col("size") / BLOCK_TEXTS).cast("int").alias("blocks"))
    block = F.pmod(F.hash("text_key"), F.col("blocks"))
    members = stored(banded.join(buckets, ["bucket", "band"]).withColumn("block", block), "bucket-members")
    sets = _ngram_sets(docs, texts.join(members.select("text_key").distinct(), "text_key"), ngram_words)
    full = members.join(texts.select("text_key", "copies", "bands").join(sets, "text_key"), "text_key")
    paired = full.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    paired = paired.withColumn("low", F.least("block", "other")).withColumn("high", F.greatest("block", "other"))
    linked = stored(_compare_buckets(paired, similarity), "links")

    roots = connected(linked.select(F.col("text_key").alias("a"), F.col("group_key").alias("b")))
    links = linked.groupBy("text_key").agg(F.sum("links").alias("links"))
    found = (
        texts.select("text_key", "first_id", "copies")
        .join(roots.withColumnRenamed("node", "text_key"), "text_key", "left")
        .join(links, "text_key", "left")
        .withColumn("root", F.coalesce("root", "text_key"))
    )
    classes = found.groupBy("root").agg(F.min("first_id").alias("class_id"))
    found = found.join(classes, "root").select(
        "text_key", "class_id", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links")
    )
    return signed.join(found, "text_key", "left").select(
        "doc_id", F.coalesce("class_id", "doc_id").alias("class_id"), F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links")
    )


def document_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate class of every document: 5-grams of words, similarity 0.8."""
    return near_duplicate_classes(corpus_table(spark, data_dir, "documents"))
