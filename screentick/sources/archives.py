"""Unpacking downloaded zip archives into member files.

Archives are read with Spark's ``binaryFile`` source, one row per archive,
so many archives unpack in parallel; each task opens its archives with
``zipfile`` and emits one row per member. A zip cannot be split, and
``binaryFile`` caps a single file at 2 GB, so one archive is one task.
"""

from __future__ import annotations

import io
import zipfile
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

MEMBER_SCHEMA = "archive_path string, member string, size bigint, content binary"


def _unzip(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for pdf in batches:
        out = {"archive_path": [], "member": [], "size": [], "content": []}
        for path, blob in zip(pdf["path"], pdf["content"]):
            with zipfile.ZipFile(io.BytesIO(blob)) as zf:
                for info in zf.infolist():
                    if info.is_dir():
                        continue
                    out["archive_path"].append(path)
                    out["member"].append(info.filename)
                    out["size"].append(info.file_size)
                    out["content"].append(zf.read(info))
        yield pd.DataFrame(out)


def read_archive_members(spark: SparkSession, folder: str, glob: str = "*.zip") -> DataFrame:
    """One row per member file of every zip archive under ``folder``."""
    archives = spark.read.format("binaryFile").option("pathGlobFilter", glob).option("recursiveFileLookup", "true")
    return archives.load(folder).select("path", "content").mapInPandas(_unzip, MEMBER_SCHEMA)


def members_as_text(members: DataFrame) -> DataFrame:
    """Members decoded as UTF-8 text, as (file_path, content) rows."""
    return members.select(F.col("member").alias("file_path"), F.decode("content", "UTF-8").alias("content"))


def write_members(members: DataFrame, folder: str) -> DataFrame:
    """Store the unpacked members as text rows (Parquet) under ``folder``."""
    members_as_text(members).write.parquet(folder)
    return members.sparkSession.read.parquet(folder)
