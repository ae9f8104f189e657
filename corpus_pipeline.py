"""From raw documents to packed training sequences, stage by stage.

Each stage takes what its predecessor kept and returns the columns of
``documents``; the last returns where each piece of a document is packed.
Documents are told apart by id and text, as ids may be missing or shared.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from screentick.llm.benchmark_leaks import remove_leaks
from screentick.llm.key_filter import distinct_rows, free_names, row_key, without_rows
from screentick.llm.near_duplicates import near_duplicate_classes
from screentick.llm.packing import pack_documents
from screentick.llm.repeated_passages import remove_repeated_passages
from screentick.llm.tables import corpus_table, stored
from screentick.llm.token_ids import default_tokenizer
from screentick.llm.toxicity import fit_toxicity, labelled_texts, score_toxicity


def drop_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that aren't toxic; learned from the labelled ones."""
    model = fit_toxicity(*labelled_texts(docs, corpus_table(spark, data_dir, "labels")))
    scored = score_toxicity(docs.select(row_key().alias("key"), "text"), model, id_col="key")
    return without_rows(docs, scored.filter("predicted = 1").select("doc_id"))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each class of near-duplicates: the one with the smallest id.

    Documents without an id come last. Of repeated rows one stays.
    """
    keyed = docs.select(row_key().alias("key"), F.col("doc_id").cast("long").alias("doc_id"), "text")
    classes = near_duplicate_classes(keyed, id_col="key").filter("n_links > 0").select(F.col("doc_id").alias("key"), "class_id")
    members = stored(classes.distinct().join(keyed.select("key", "doc_id").distinct(), "key"), "class-members")
    first = members.groupBy("class_id").agg(F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "key")).alias("first"))
    others = members.join(first.select("first.key"), "key", "left_anti")
    return without_rows(distinct_rows(docs), others.select("key"))


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents without the passages that an earlier one holds; ``n_chars`` follows the text.

    Documents of which nothing is left go. Those without an id come after all
    others, in an order of their own.
    """
    late = F.shiftrightunsigned(row_key(), 2).bitwiseOR(F.lit(1 << 62))
    (given,) = free_names(docs, "given_id")
    numbered = docs.withColumn(given, F.col("doc_id")).withColumn("doc_id", F.coalesce(F.col("doc_id").cast("long"), late))
    cut = remove_repeated_passages(numbered).withColumn("doc_id", F.col(given))
    changed = F.col("n_removed") > 0
    cut = cut.filter(~changed | (F.trim("text") != ""))
    if "n_chars" in docs.columns:
        cut = cut.withColumn("n_chars", F.when(changed, F.length("text")).otherwise(F.col("n_chars")))
    return cut.select(docs.columns)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that hold no benchmark item."""
    return remove_leaks(docs, corpus_table(spark, data_dir, "benchmark"))


def pack_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The remaining documents, tokenised and packed into training sequences."""
    return pack_documents(docs, default_tokenizer())


STAGES = [
    ("toxicity", drop_toxic),
    ("near duplicates", drop_near_duplicates),
    ("repeated passages", cut_repeated_passages),
    ("benchmark leaks", drop_benchmark_leaks),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to ``documents``; each stage's result is written and read again."""
    docs = corpus_table(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return docs
