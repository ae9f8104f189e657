"""Web pages in WARC archives, as a table of record chunks.

A payload is written in segments of bounded size: the first as a ``response``,
the others as ``continuation`` records. Each row of the chunk table is one of
them, known by the record's id and the segment's number. A reader meets the
segments of a record one after another and carries a running digest from one to
the next, so no record has to be in memory as a whole.

Archives are written and read with Spark's text source: a record ends with two
line breaks, and a reader splits where they are followed by the next record's
first line. Payloads are cut so that this line never stands within a segment.
Archives are compressed as whole files, which also keeps each file's records
in one task and in order.
"""

from __future__ import annotations

import base64
import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from screentick.llm.tables import corpus_table, stored
from screentick.session import scratch_path

SEGMENT_BYTES = 1 << 20
DATE = "1970-01-01T00:00:00Z"

_VERSION = b"WARC/1.1\r\n"
_END = "\r\n\r\n"


def _digest(hasher) -> str:
    return base64.b32encode(hasher.digest()).decode()


def segments(payload: memoryview, size: int = SEGMENT_BYTES) -> Iterator[memoryview]:
    """Cut a payload into segments that don't hold a record's first line; at least one."""
    start = 0
    while True:
        end = min(start + size, len(payload))
        # The line may begin in this segment and end beyond it.
        found = bytes(payload[start : end + len(_VERSION)]).find(_VERSION)
        if found >= 0:
            end = min(end, start + found + 4)
        yield payload[start:end]
        start = end
        if start >= len(payload):
            return


def page_digests(pages: DataFrame) -> DataFrame:
    """Payload digest of every page: ``page_id``, ``payload_digest``."""

    def digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [_digest(hashlib.sha1(x.as_buffer() or b"")) for x in batch.column("html")]
            yield pa.RecordBatch.from_arrays([batch.column("page_id"), pa.array(found)], names=["page_id", "digest"])

    return pages.select("page_id", "html").mapInArrow(digests, "page_id long, digest string")


def write_archives(
    pages: DataFrame, path: str, revisit_from_bytes: int = 0, segment_bytes: int = SEGMENT_BYTES, date: str = DATE
) -> None:
    """Write a record per page to a new folder of archives.

    Of pages with equal payloads of at least ``revisit_from_bytes``, the one
    with the largest id is stored; the others are ``revisit`` records that refer
    to it. A null payload is empty. Pages without an id are always stored.
    """
    pages = pages.select(
        F.col("page_id").cast("long").alias("page_id"), F.col("url").cast("string").alias("url"), F.col("html").cast("string").alias("html")
    )
    long_enough = F.octet_length(F.coalesce("html", F.lit(""))) >= revisit_from_bytes
    digests = stored(page_digests(pages.filter(long_enough & F.col("page_id").isNotNull())), "page-digests")
    ends = digests.groupBy("digest").agg(F.min("page_id").alias("first"), F.max("page_id").alias("original"))
    # Both tables are written first: Spark then knows their sizes, and can split a very common payload when it joins.
    latest = stored(ends.filter("first < original").select("digest", "original"), "repeated-payloads")
    # An id may have several payloads, so each revisit is known by its digest too.
    repeats = digests.join(latest, "digest").filter("page_id < original").select("page_id", "digest", "original").distinct()
    originals = F.map_from_entries(F.collect_list(F.struct("digest", "original"))).alias("originals")
    revisits = stored(repeats.groupBy("page_id").agg(originals), "revisits")

    def records(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            held, size = [], 0
            for row in range(batch.num_rows):
                page_id, url, html, originals = (batch.column(i)[row] for i in range(4))
                payload = memoryview(html.as_buffer() or b"")
                known = dict(originals.as_py() or ())
                original = known.get(_digest(hashlib.sha1(payload))) if known and len(payload) >= revisit_from_bytes else None
                for record in _page_records(page_id.as_py(), url.as_py(), payload, original, segment_bytes, date):
                    held.append(record)
                    size += len(record)
                    if size >= 4 * segment_bytes:
                        yield pa.RecordBatch.from_arrays([pa.array(held, pa.binary())], names=["record"])
                        held, size = [], 0
            if held:
                yield pa.RecordBatch.from_arrays([pa.array(held, pa.binary())], names=["record"])

    rows = pages.join(revisits, "page_id", "left").select("page_id", "url", "html", "originals")
    rows.mapInArrow(records, "record binary").select(F.col("record").cast("string")).write.option("lineSep", _END).option(
        "compression", "gzip"
    ).text(path)


def _record_id(page_id: int | None) -> str:
    return f"<urn:page:{'' if page_id is None else page_id}>"


def _page_records(page_id, url, payload, original, segment_bytes, date) -> Iterator[bytes]:
    hasher = hashlib.sha1()
    common = {"WARC-Date": date, "WARC-Target-URI": "".join((url or "").split())}
    if original is not None:
        hasher.update(payload)
        yield _record(
            b"",
            {
                "WARC-Type": "revisit",
                "WARC-Record-ID": _record_id(page_id),
                **common,
                "WARC-Refers-To": _record_id(original),
                "WARC-Profile": "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest",
                "WARC-Payload-Digest": f"sha1:{_digest(hasher)}",
                "WARC-Payload-Length": len(payload),
            },
        )
        return
    done = 0
    for number, segment in enumerate(segments(payload, segment_bytes), 1):
        hasher.update(segment)
        done += len(segment)
        fields = {"WARC-Type": "response" if number == 1 else "continuation"}
        fields["WARC-Record-ID"] = _record_id(page_id) if number == 1 else f"{_record_id(page_id)[:-1]}:{number}>"
        fields |= common
        if number > 1 or done < len(payload):
            fields["WARC-Segment-Number"] = number
        if number > 1:
            fields["WARC-Segment-Origin-ID"] = _record_id(page_id)
        if done == len(payload):
            fields["WARC-Payload-Digest"] = f"sha1:{_digest(hasher)}"
            if number > 1:
                fields["WARC-Segment-Total-Length"] = done
        yield _record(segment, fields)


def _record(block, fields: dict) -> bytes:
    lines = "".join(f"{name}: {value}\r\n" for name, value in {**fields, "Content-Length": len(block)}.items())
    return b"".join([_VERSION, lines.encode(), b"\r\n", block])


_CHUNKS = (
    "page_id long, chunk int, record_type string, refers_to long, data binary, "
    "payload_bytes long, payload_digest string, last boolean"
)


def read_chunks(spark: SparkSession, path: str, with_data: bool = True) -> DataFrame:
    """The chunk table of a folder of archives that ``write_archives`` wrote.

    Each row is a segment with its number from 0, and the bytes and digest of
    the payload up to its end; on the row where ``last`` is true, these are the
    whole payload's. A payload that does not match its stored digest raises.
    """

    def chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher, done = hashlib.sha1(), 0
        for batch in batches:
            rows = []
            for value in batch.column("value"):
                head, _, body = value.as_py().partition(b"\r\n\r\n")
                fields = dict(line.split(": ", 1) for line in head.decode().removeprefix("WARC/1.1\r\n").split("\r\n"))
                body = body[: int(fields["Content-Length"])]
                number = int(fields.get("WARC-Segment-Number", 1))
                if number == 1:
                    hasher, done = hashlib.sha1(), 0
                hasher.update(body)
                done += len(body)
                stated = fields.get("WARC-Payload-Digest", "").removeprefix("sha1:")
                revisit = fields["WARC-Type"] == "revisit"
                if stated and not revisit and stated != _digest(hasher):
                    raise ValueError(f"payload of {fields['WARC-Record-ID']} does not match its digest")
                rows.append(
                    (
                        _page_of(fields.get("WARC-Segment-Origin-ID", fields["WARC-Record-ID"])),
                        number - 1,
                        "revisit" if revisit else "response",
                        _page_of(fields["WARC-Refers-To"]) if revisit else None,
                        body if with_data else None,
                        int(fields["WARC-Payload-Length"]) if revisit else done,
                        stated if revisit else _digest(hasher),
                        bool(stated),
                    )
                )
            if rows:
                yield pa.RecordBatch.from_arrays(
                    [pa.array(x, kind) for x, kind in zip(zip(*rows), _ARROW_CHUNKS.types)], schema=_ARROW_CHUNKS
                )

    lines = spark.read.option("lineSep", _END + _VERSION.decode()).text(path)
    return lines.select(F.col("value").cast("binary")).mapInArrow(chunks, _CHUNKS)


_ARROW_CHUNKS = pa.schema(
    [
        ("page_id", pa.int64()),
        ("chunk", pa.int32()),
        ("record_type", pa.string()),
        ("refers_to", pa.int64()),
        ("data", pa.binary()),
        ("payload_bytes", pa.int64()),
        ("payload_digest", pa.string()),
        ("last", pa.bool_()),
    ]
)


def _page_of(record_id: str) -> int | None:
    number = record_id.removeprefix("<urn:page:").rstrip(">")
    return int(number) if number else None


def page_archive_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive all pages and report each record as it is read back."""
    path = scratch_path(spark, "web-archives")
    write_archives(corpus_table(spark, data_dir, "pages"), path)
    columns = ["page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"]
    return read_chunks(spark, path, with_data=False).filter("last").select(columns)
