"""Per-ticker price files in a folder, of which only the wanted ones are opened.

The ticker is in the file's name alone. A filter on ``_metadata`` acts on the
list of files before anything is read, so files of other tickers cost no more
than their entry in that list.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from urllib.parse import urlsplit

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from screentick.sources.price_archives import SCANNED, member_batch, member_records


def price_files(spark: SparkSession, folder: str, tickers: Sequence[str]) -> DataFrame:
    """The files ``stocks/<ticker>.csv`` of the given tickers, at any depth of ``folder``.

    ``archive_path`` is the sub-folder that holds ``stocks``, empty for ``folder`` itself.
    """
    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(folder)
    parent = F.regexp_extract("_metadata.file_path", r"([^/]*)/[^/]*\z", 1)
    wanted = files.where(F.col("_metadata.file_name").isin([f"{t}.csv" for t in tickers]) & (parent == "stocks"))
    root = urlsplit(folder).path.rstrip("/")
    within = F.substring_index("path", f"{root}/", -1)
    return wanted.select(
        F.regexp_extract(within, r"\A(?:(.*)/)?stocks/[^/]*\z", 1).alias("archive_path"),
        F.regexp_extract(within, r"(stocks/[^/]*)\z", 1).alias("file_path"),
        F.col("modificationTime").alias("fetched_at"),
        "content",
    )


def scan_price_files(files: DataFrame) -> DataFrame:
    """Every record of the files as text, over-long ones included, as archives are scanned."""

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                archive, member, fetched, content = (batch.column(i)[row] for i in range(4))
                records = member_records((content.as_py() or b"").decode("utf-8", "replace"))
                yield member_batch(archive, fetched, member.as_py(), records)

    return files.select("archive_path", "file_path", "fetched_at", "content").mapInArrow(scan, SCANNED)
