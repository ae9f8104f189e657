"""Headed CSV files of unknown columns as one table.

Columns are matched by header name across files. Types are inferred over all
values of a column, unless the caller gives a schema.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from screentick.sources.catalogue_csv import finite_number, split_files

MISSING_TOKENS = ("NA", "N/A", "NaN", "nan", "NULL", "null")


def read_texts(spark: SparkSession, folder: str, glob: str = "*.csv") -> DataFrame:
    """The files of a folder, whole: ``file_path`` and ``content``."""
    files = spark.read.format("binaryFile").option("pathGlobFilter", glob).option("recursiveFileLookup", "true").load(folder)
    return files.select(F.col("path").alias("file_path"), F.decode("content", "UTF-8").alias("content"))


def split_texts(files: DataFrame) -> DataFrame:
    """Records of ``files`` with their headers, without over-long ones. Store it: the functions below read it often."""
    return split_files(files, skip_header=True).where("field_count <= size(header)")


def column_names(records: DataFrame) -> list[str]:
    """All header names, sorted."""
    names = records.where("record_no = 0").select(F.explode("header").alias("name")).where("name IS NOT NULL").distinct()
    return sorted(r.name for r in names.collect())


def _value(name: str, missing: Sequence[str]) -> Column:
    """The text that a record has under a header name; NULL if it is missing."""
    place = F.array_position("header", F.lit(name)).cast("int")
    text = F.when(place > 0, F.try_element_at("fields", place))
    return F.when(~text.isin("", *missing), text)


def _whole_number(text: Column) -> Column:
    return F.when(text.rlike(r"\A[+-]?[0-9]+\z"), text.try_cast("long"))


def profile(records: DataFrame, names: Sequence[str], missing: Sequence[str] = MISSING_TOKENS) -> DataFrame:
    """One row per column: ``Column_Name``, ``Inferred_Type``, ``Present`` and ``Missing``."""
    spark = records.sparkSession
    if not names:
        return spark.createDataFrame([], "Column_Name string, Inferred_Type string, Present long, Missing long")
    counts = []
    for name in names:
        text = _value(name, missing)
        counts.append(
            F.struct(
                F.lit(name).alias("Column_Name"),
                F.count(text).alias("present"),
                F.count(_whole_number(text)).alias("whole"),
                F.count(finite_number(text)).alias("finite"),
                F.count("*").alias("records"),
            )
        )
    rows = records.where("record_no > 0").agg(F.array(*counts).alias("columns")).select(F.inline("columns"))
    kind = F.when(F.col("present") == 0, "string").when(F.col("whole") == F.col("present"), "bigint")
    return rows.select(
        "Column_Name",
        kind.when(F.col("finite") == F.col("present"), "double").otherwise("string").alias("Inferred_Type"),
        F.col("present").alias("Present"),
        (F.col("records") - F.col("present")).alias("Missing"),
    )


def typed_rows(records: DataFrame, schema: T.StructType, missing: Sequence[str] = MISSING_TOKENS) -> DataFrame:
    """The records as a table of ``schema``; a value that doesn't fit its type is NULL."""
    columns = []
    for field in schema:
        text = _value(field.name, missing)
        if field.dataType == T.LongType():
            text = _whole_number(text)
        elif field.dataType == T.DoubleType():
            text = finite_number(text)
        columns.append(text.try_cast(field.dataType).alias(field.name))
    return records.where("record_no > 0").select("file_path", "record_no", *columns)
