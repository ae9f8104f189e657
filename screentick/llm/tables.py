"""Reading the corpus tables and keeping intermediate ones in the shared folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from screentick.session import stored

__all__ = ["bound_batches", "corpus_table", "id_and_text", "stored"]

# Rows that go to a Python task at once. Texts are long, and Spark's own default suits numbers.
BATCH_ROWS = 1000


def bound_batches(spark: SparkSession) -> None:
    """Let the session send at most ``BATCH_ROWS`` rows at once to Python tasks."""
    name = "spark.sql.execution.arrow.maxRecordsPerBatch"
    if not 0 < int(spark.conf.get(name)) <= BATCH_ROWS:
        spark.conf.set(name, BATCH_ROWS)


def corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    bound_batches(spark)
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def id_and_text(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Only the id (as a long) and the text, so that other columns can't clash."""
    bound_batches(docs.sparkSession)
    return docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).cast("string").alias("text"))
