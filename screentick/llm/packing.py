"""Packing documents into as few fixed-size training sequences as possible.

Bulk-synchronous best-fit. Documents are sorted by their token count; round by
round, all documents of the longest count not yet placed look up their
successor, the smallest gap that holds them. Documents that want the same gaps
are told apart by their rank within the count, the gaps shrink, and the next
round begins.

Documents of one count are interchangeable, and so are sequences with the same
gap. A round therefore works on runs (a count, a range of ranks, a range of
sequences) instead of rows. There are at most as many counts and gaps as a
sequence has tokens, so the rounds cost the same for any corpus. Spark does
what grows with it: cutting and tokenising, ranking within each count, and
finding each document's run.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zlib
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from screentick.llm.tables import corpus_table, id_and_text, stored
from screentick.llm.token_ids import default_tokenizer, encoder

SEQUENCE_TOKENS = 2048
END_ID = 0

_PIECES = "doc_id long, piece int, start long, length long, ids_crc32 long, part int, part_rank long"
_RUNS = "length long, first_rank long, end_rank long, first_sequence long, per_sequence long, first_offset long"


def document_pieces(
    docs: DataFrame, tokenizer: str, sequence_tokens: int = SEQUENCE_TOKENS, end_id: int = END_ID
) -> DataFrame:
    """Tokenise documents and cut those longer than a sequence into pieces.

    All pieces of a document but the first are full. ``part_rank`` numbers the
    pieces of equal length within the task ``part`` that made them.
    """

    def pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = np.zeros(sequence_tokens + 1, np.int64)
        part = TaskContext.get().partitionId()
        for batch in batches:
            ids, borders = encoder(tokenizer).encode(batch.column("text"), end_id)
            raw = memoryview(ids.astype("<u4").tobytes())
            counts = np.diff(borders)
            per_doc = -(-counts // sequence_tokens)
            doc = np.repeat(np.arange(len(counts)), per_doc)
            piece = np.arange(len(doc)) - np.repeat(np.cumsum(per_doc) - per_doc, per_doc)
            first = counts - (per_doc - 1) * sequence_tokens
            start = np.where(piece == 0, 0, first[doc] + (piece - 1) * sequence_tokens)
            length = np.where(piece == 0, first[doc], sequence_tokens)
            at = borders[doc] + start
            checks = [zlib.crc32(raw[4 * a : 4 * b]) for a, b in zip(at.tolist(), (at + length).tolist())]
            # Rank among equal lengths: place in sorted order less that of the first equal one.
            order = np.argsort(length, kind="stable")
            rank = np.empty(len(length), np.int64)
            rank[order] = np.arange(len(length)) - np.searchsorted(length[order], length[order])
            rank += seen[length]
            seen += np.bincount(length, minlength=sequence_tokens + 1)
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("doc_id").take(pa.array(doc)),
                    *(pa.array(x) for x in (piece.astype(np.int32), start, length, np.array(checks, np.int64))),
                    pa.array(np.full(len(doc), part, np.int32)),
                    pa.array(rank),
                ],
                names=["doc_id", "piece", "start", "length", "ids_crc32", "part", "part_rank"],
            )

    return docs.mapInArrow(pieces, _PIECES)


def best_fit_runs(counts: dict[int, int], sequence_tokens: int) -> list[tuple[int, int, int, int, int, int]]:
    """Place ``counts[length]`` pieces of every length; returns runs of placed pieces.

    A run holds the pieces of one length from one rank up to another. They fill
    sequences from ``first_sequence`` on, ``per_sequence`` to each, starting at
    ``first_offset`` there.
    """
    runs = []
    gaps: dict[int, list[tuple[int, int]]] = {}  # free tokens: runs of sequences (first, how many)
    sizes: list[int] = []  # the keys of gaps, in order
    opened = 0

    def leave(free: int, first: int, many: int) -> None:
        if free and many:
            if free not in gaps:
                gaps[free] = []
                insort(sizes, free)
            gaps[free].append((first, many))

    for length in sorted(counts, reverse=True):
        rank, total = 0, counts[length]
        while rank < total:
            at = bisect_left(sizes, length)
            if at < len(sizes):
                free = sizes[at]
                first, many = gaps[free].pop()
                if not gaps[free]:
                    del gaps[free], sizes[at]
            else:
                free, first = sequence_tokens, opened
                many = -(-(total - rank) // (free // length))
                opened += many
            each = free // length
            placed = min(total - rank, many * each)
            full, rest = divmod(placed, each)
            runs.append((length, rank, rank + placed, first, each, sequence_tokens - free))
            rank += placed
            leave(free - each * length, first, full)
            leave(free - rest * length, first + full, min(1, rest))
            leave(free, first + full + min(1, rest), many - full - min(1, rest))
    return runs


def pack_documents(
    docs: DataFrame,
    tokenizer: str,
    sequence_tokens: int = SEQUENCE_TOKENS,
    end_id: int = END_ID,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """One row per document piece with the sequence and the offset it is packed at.

    Null and empty texts are a lone end token. Repeated rows are packed as
    often as they occur; a null id stays null. Sequences are filled from offset
    0 without holes, and an empty table gives an empty result.
    """
    spark = docs.sparkSession
    pieces = stored(document_pieces(id_and_text(docs, id_col, text_col), tokenizer, sequence_tokens, end_id), "pieces")
    in_parts = pieces.groupBy("length", "part").count()
    before = Window.partitionBy("length").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    firsts = in_parts.select("length", "part", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("before"))
    counts = {row.length: row.total for row in in_parts.groupBy("length").agg(F.sum("count").alias("total")).collect()}
    runs = spark.createDataFrame(best_fit_runs(counts, sequence_tokens), _RUNS)
    ranked = pieces.join(firsts, ["length", "part"]).withColumn("rank", F.col("before") + F.col("part_rank"))
    place = F.col("rank") - F.col("first_rank")
    # The runs are few for any corpus: their number is bounded by the sequence length.
    return ranked.join(
        F.broadcast(runs.withColumnRenamed("length", "run_length")),
        (F.col("length") == F.col("run_length")) & F.col("rank").between(F.col("first_rank"), F.col("end_rank") - 1),
    ).select(
        "doc_id",
        "piece",
        "start",
        "length",
        "ids_crc32",
        (F.col("first_sequence") + F.floor(place / F.col("per_sequence"))).cast("long").alias("sequence_id"),
        (F.col("first_offset") + place % F.col("per_sequence") * F.col("length")).cast("long").alias("offset"),
    )


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents packed into sequences of 2048 tokens."""
    return pack_documents(corpus_table(spark, data_dir, "documents"), default_tokenizer())
