"""Unpacking zip archives into a shared folder, one sub-folder per archive.

Tasks write through Arrow's file systems, so the folder can lie on a mounted
disk, HDFS or an object store. A member is written under another name first and
then renamed: a task that is lost half-way, or runs twice, leaves whole files.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame

from screentick.sources.price_archives import open_intact


def file_system(folder: str) -> tuple[fs.FileSystem, str]:
    """The file system that a folder lies on, and the folder's path there."""
    return fs.FileSystem.from_uri(re.sub(r"\Afile:/+", "file:///", folder))


def unpack_archives(archives: DataFrame, folder: str) -> DataFrame:
    """Write each archive's files to ``<folder>/<archive_path>/<member>`` when the result is read.

    One row per archive: ``archive_path``, ``modified_at`` and ``Files``, how
    many were written. An archive that can't be read as a whole has none. Of
    members with one name the last is written; names that lead out of the
    archive's folder are left out.
    """

    def unpack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        target, root = file_system(folder)
        attempt = TaskContext.get().taskAttemptId()
        for batch in batches:
            written = []
            for path, content in zip(batch.column("archive_path").to_pylist(), batch.column("content")):
                archive = open_intact(content.as_py() or b"")
                members = {m.filename: m for m in archive.infolist() if not m.is_dir()} if archive else {}
                inside = [name for name in members if not name.startswith("/") and ".." not in name.split("/")]
                for name in inside:
                    file = f"{root}/{path}/{name}"
                    target.create_dir(file.rpartition("/")[0], recursive=True)
                    with target.open_output_stream(f"{file}.{attempt}") as out:
                        out.write(archive.read(members[name]))
                    target.move(f"{file}.{attempt}", file)
                written.append(len(inside))
            yield pa.RecordBatch.from_arrays(
                [batch.column("archive_path"), batch.column("modified_at"), pa.array(written, pa.int64())],
                names=["archive_path", "modified_at", "Files"],
            )

    given = archives.select("archive_path", "modified_at", "content")
    return given.mapInArrow(unpack, "archive_path string, modified_at timestamp, Files long")
