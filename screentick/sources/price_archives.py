"""Price lines from downloaded zip archives of per-ticker CSV files.

Spark spreads the archives over tasks. A task checks an archive as a whole,
so that a download that broke off gives nothing rather than a part, and then
passes on one member at a time. Typing runs as Spark expressions.
"""

from __future__ import annotations

import io
import re
import zipfile
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from screentick.sources.catalogue_csv import finite_number, split_records

PRICE_MEMBER = re.compile(r"(stocks|etfs)/[^/]+\.csv")

# Names in a price file's header, and those of the price lines.
HEADER_NAMES = {
    "Date": "Date", "Open": "Open", "High": "High", "Low": "Low", "Close": "Close", "Adj Close": "Adj_Close",
    "Volume": "Volume",
}

_UNREADABLE = (zipfile.BadZipFile, zlib.error, EOFError, OSError, RuntimeError, ValueError)


def open_intact(content: bytes) -> zipfile.ZipFile | None:
    """The archive, or None if it or any of its members can't be read."""
    try:
        archive = zipfile.ZipFile(io.BytesIO(content))
        return archive if archive.testzip() is None else None
    except _UNREADABLE:
        return None


def member_records(text: str) -> dict[str, list]:
    """Records of one price file as columns; over-long ones are marked."""
    out = {"line_no": [], "overlong": [], **{name: [] for name in HEADER_NAMES.values()}}
    places, width = {}, 0
    for number, count, fields in split_records(text, skip_header=True):
        if number == 0:
            places = {HEADER_NAMES[f]: i for i, f in reversed(list(enumerate(fields))) if f in HEADER_NAMES}
            width = count
            continue
        out["line_no"].append(number)
        out["overlong"].append(count > width)
        for name in HEADER_NAMES.values():
            place = places.get(name, count)
            out[name].append(fields[place] if place < count else None)
    return out


# Scanned records: where each came from, and its values as text.
SCANNED = "archive_path string, fetched_at timestamp, file_path string, line_no long, overlong boolean, "
SCANNED += ", ".join(f"{name} string" for name in HEADER_NAMES.values())

_RECORD_TYPES = {"line_no": pa.int64(), "overlong": pa.bool_(), **dict.fromkeys(HEADER_NAMES.values(), pa.string())}


def member_batch(archive: pa.Scalar, fetched: pa.Scalar, member: str | None, records: dict[str, list]) -> pa.RecordBatch:
    """The records of one price file as rows of ``SCANNED``."""
    n = len(records["line_no"])
    own = [pa.repeat(archive, n), pa.repeat(fetched, n), pa.array([member] * n, pa.string())]
    return pa.RecordBatch.from_arrays(
        own + [pa.array(records[name], kind) for name, kind in _RECORD_TYPES.items()],
        names=["archive_path", "fetched_at", "file_path", *_RECORD_TYPES],
    )


def scan_archives(archives: DataFrame) -> DataFrame:
    """Every record of the archives' price files as text, over-long ones included.

    An archive that can't be read gives one row without a ``file_path``.
    """

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                path, fetched, content = (batch.column(i)[row] for i in range(3))
                archive = open_intact(content.as_py() or b"")
                if archive is None:
                    yield member_batch(path, fetched, None, {name: [None] for name in _RECORD_TYPES})
                    continue
                # Of members with the same name the last counts.
                members = {m.filename: m for m in archive.infolist() if PRICE_MEMBER.fullmatch(m.filename)}
                for name, member in members.items():
                    yield member_batch(path, fetched, name, member_records(archive.read(member).decode("utf-8", "replace")))

    return archives.select("archive_path", "modified_at", "content").mapInArrow(scan, SCANNED)


def price_lines(scanned: DataFrame) -> DataFrame:
    """Typed price lines of scanned archives; over-long records are dropped."""
    numbers = [finite_number(F.trim(F.col(n))).alias(n) for n in HEADER_NAMES.values() if n != "Date"]
    return scanned.where("file_path IS NOT NULL AND NOT overlong").select(
        "archive_path", "file_path", "fetched_at", "line_no", F.when(F.col("Date") != "", F.col("Date")).alias("Date"), *numbers
    )


def archive_report(archives: DataFrame, scanned: DataFrame) -> DataFrame:
    """Per archive: whether it could be read, and how many records were kept and dropped."""
    found = scanned.groupBy("archive_path").agg(
        F.max(F.col("file_path").isNull()).alias("unreadable"),
        F.count_if(~F.col("overlong")).alias("kept"),
        F.count_if("overlong").alias("dropped"),
    )
    return archives.select("archive_path", "modified_at").join(found, "archive_path", "left").select(
        "archive_path", "modified_at",
        (~F.coalesce("unreadable", F.lit(False))).alias("Readable"),
        F.coalesce("kept", F.lit(0)).alias("Kept_Records"),
        F.coalesce("dropped", F.lit(0)).alias("Dropped_Records"),
    )
