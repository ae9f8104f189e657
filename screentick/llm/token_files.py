"""Binary token files in patched frame-of-reference blocks.

Each file holds the ids of consecutive documents. All numbers are little-endian::

    magic      8 bytes, ``TOKBLK01``
    header     shard, n_docs, n_tokens, n_exceptions       4 x uint64
    documents  doc_id (int64), present (uint8), n_tokens (uint64)   n_docs each
    blocks     minimum (uint32), width (uint8), first exception (uint64),
               first byte of the packed ids (uint64)        one each per block
    exceptions place in the block (uint16), value less minimum (uint32)
    packed     ids less the block's minimum, ``width`` bits each
    end        one line feed

A block has 1024 ids. Its width holds all but the largest 2 % of its values;
those go to the exceptions. The block index gives the start of any block, so a
reader can seek to a token without unpacking what lies before.

Files are written through Spark's own writer, a row a file, and read as binary
files. So they can lie wherever Spark can write, and failed tasks leave no
half-written file.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from screentick.llm.tables import corpus_table, id_and_text, stored
from screentick.llm.token_ids import default_tokenizer, encoder
from screentick.session import scratch_path

MAGIC = b"TOKBLK01"
BLOCK = 1024
PACKED_SHARE = 0.98
FILE_TOKENS = 1 << 22
END_ID = 0


def _bits(values: np.ndarray) -> np.ndarray:
    """Bits that each value needs."""
    return np.frexp(values.astype(np.float64))[1]


def pack_blocks(ids: np.ndarray) -> tuple[list[np.ndarray], int]:
    """The blocks, exceptions and packed sections of a file, and the number of exceptions."""
    n_blocks = -(-len(ids) // BLOCK)
    if not n_blocks:
        empty = [np.zeros(0, t) for t in ("<u4", "u1", "<u8", "<u8", "<u2", "<u4", "u1")]
        return empty, 0
    filled = np.concatenate([ids, np.full(n_blocks * BLOCK - len(ids), ids[-1])]).astype(np.uint32)
    blocks = filled.reshape(n_blocks, BLOCK)
    minimum = blocks.min(axis=1)
    rest = blocks - minimum[:, None]
    at = int(PACKED_SHARE * (BLOCK - 1))
    width = _bits(np.partition(rest, at, axis=1)[:, at]).astype(np.uint8)
    over = rest >> width[:, None].astype(np.uint32) > 0
    over[width == 32] = False
    block, place = np.nonzero(over)
    values = rest[over]
    rest[over] = 0
    sizes = width.astype(np.int64) * (BLOCK // 8)
    starts = np.cumsum(sizes) - sizes
    packed = np.empty(sizes.sum(), np.uint8)
    for bits in np.unique(width[width > 0]):
        chosen = np.flatnonzero(width == bits)
        planes = np.packbits(
            ((rest[chosen][:, :, None] >> np.arange(bits, dtype=np.uint32)) & 1).astype(np.uint8).reshape(len(chosen), -1),
            axis=1,
            bitorder="little",
        )
        packed[starts[chosen][:, None] + np.arange(planes.shape[1])] = planes
    return [
        minimum.astype("<u4"),
        width,
        np.searchsorted(block, np.arange(n_blocks)).astype("<u8"),
        starts.astype("<u8"),
        place.astype("<u2"),
        values.astype("<u4"),
        packed,
    ], len(values)


def unpack_blocks(sections: list[np.ndarray], n_tokens: int) -> np.ndarray:
    minimum, width, first, starts, place, values, packed = sections
    blocks = np.zeros((len(minimum), BLOCK), np.uint32)
    for bits in np.unique(width[width > 0]):
        chosen = np.flatnonzero(width == bits)
        for part in np.array_split(chosen, -(-len(chosen) // 256)):
            raw = packed[starts[part].astype(np.int64)[:, None] + np.arange(int(bits) * BLOCK // 8)]
            planes = np.unpackbits(raw, axis=1, bitorder="little").reshape(len(part), BLOCK, bits)
            padded = np.zeros((len(part), BLOCK, 32), np.uint8)
            padded[:, :, :bits] = planes
            blocks[part] = np.packbits(padded, axis=2, bitorder="little").view("<u4")[:, :, 0]
    owner = np.repeat(np.arange(len(minimum)), np.diff(np.append(first.astype(np.int64), len(values))))
    blocks[owner, place] = values
    return (blocks + minimum[:, None]).reshape(-1)[:n_tokens]


def encode_file(shard: int, doc_ids: np.ndarray, present: np.ndarray, counts: np.ndarray, ids: np.ndarray) -> bytes:
    """The content of a file but for its closing line feed, which Spark writes."""
    sections, exceptions = pack_blocks(ids)
    header = np.array([shard, len(counts), len(ids), exceptions], "<u8")
    documents = [doc_ids.astype("<i8"), present.astype(np.uint8), counts.astype("<u8")]
    return b"".join([MAGIC, *(x.tobytes() for x in [header, *documents, *sections])])


def decode_file(content: bytes) -> tuple[int, np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Shard number, document ids, whether each id is present, token counts, and all token ids."""
    if content[:8] != MAGIC:
        raise ValueError("not a token file")
    at = 8

    def take(kind: str, many: int) -> np.ndarray:
        nonlocal at
        found = np.frombuffer(content, kind, many, at)
        at += found.nbytes
        return found

    shard, n_docs, n_tokens, exceptions = take("<u8", 4).tolist()
    doc_ids, present, counts = take("<i8", n_docs), take("u1", n_docs), take("<u8", n_docs)
    n_blocks = -(-n_tokens // BLOCK)
    sections = [take("<u4", n_blocks), take("u1", n_blocks), take("<u8", n_blocks), take("<u8", n_blocks)]
    sections += [take("<u2", exceptions), take("<u4", exceptions)]
    sections.append(take("u1", int(sections[1].astype(np.int64).sum()) * BLOCK // 8))
    return shard, doc_ids, present.astype(bool), counts.astype(np.int64), unpack_blocks(sections, n_tokens)


def write_token_files(
    docs: DataFrame,
    path: str,
    tokenizer: str,
    end_id: int = END_ID,
    file_tokens: int = FILE_TOKENS,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> None:
    """Tokenise whole texts and write them in ascending id order to a new folder.

    A file is closed once it holds ``file_tokens`` ids; a longer document has
    one to itself. Null and empty texts are a lone end token; null ids come first.
    """

    def files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard = TaskContext.get().partitionId() << 32
        held: list[tuple[np.ndarray, ...]] = []
        tokens = 0

        def close() -> pa.RecordBatch:
            content = encode_file(shard, *(np.concatenate(x) for x in zip(*held)))
            return pa.RecordBatch.from_arrays([pa.array([content], pa.binary())], names=["content"])

        for batch in batches:
            for first in range(0, batch.num_rows, 500):
                part = batch.slice(first, 500)
                ids, borders = encoder(tokenizer).encode(part.column("text"), end_id)
                doc_ids = part.column("doc_id")
                present = doc_ids.is_valid().to_numpy(zero_copy_only=False)
                held.append((doc_ids.fill_null(0).to_numpy(), present, np.diff(borders), ids))
                tokens += len(ids)
                if tokens >= file_tokens:
                    yield close()
                    held, tokens, shard = [], 0, shard + 1
        if held:
            yield close()

    ordered = id_and_text(docs, id_col, text_col).repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    content = ordered.mapInArrow(files, "content binary")
    # A binary value cast to text keeps its bytes, and the text writer writes them as they are.
    content.select(F.col("content").cast("string")).write.option("maxRecordsPerFile", 1).text(path)


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """One row per stored document: its place, its number of ids and their checksum.

    ``start`` counts the ids of all documents before it, over all files.
    """

    def documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for content in batch.column("content"):
                shard, doc_ids, present, counts, ids = decode_file(content.as_buffer())
                raw = memoryview(ids.astype("<u4").tobytes())
                ends = np.cumsum(counts)
                starts = ends - counts
                checks = [zlib.crc32(raw[4 * a : 4 * b]) for a, b in zip(starts.tolist(), ends.tolist())]
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array(doc_ids, mask=~present),
                        *(pa.array(x) for x in (np.full(len(counts), shard), starts, counts, np.array(checks, np.int64))),
                    ],
                    names=["doc_id", "shard", "shard_start", "n_tokens", "ids_crc32"],
                )

    files = spark.read.format("binaryFile").load(path).select("content")
    found = stored(
        files.mapInArrow(documents, "doc_id long, shard long, shard_start long, n_tokens long, ids_crc32 long"),
        "token-documents",
    )
    # One row per file of millions of tokens: few enough for a single ordered sum.
    before = Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)
    shards = found.groupBy("shard").agg(F.sum("n_tokens").alias("total"))
    shards = shards.select("shard", F.coalesce(F.sum("total").over(before), F.lit(0)).alias("before"))
    return found.join(shards, "shard").select(
        "doc_id", (F.col("before") + F.col("shard_start")).alias("start"), "n_tokens", "ids_crc32"
    )


def token_file_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents as token files and report what reading them back gives."""
    path = scratch_path(spark, "token-files")
    write_token_files(corpus_table(spark, data_dir, "documents"), path, default_tokenizer())
    return read_token_files(spark, path)
