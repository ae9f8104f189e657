"""Text that is easy to misread: line ends in dates, odd numbers, empty and very long fields."""

from __future__ import annotations

from pyspark.sql import functions as F
from pyspark.sql import types as T

from screentick.functions import columns
from screentick.operators.tags import split_tags, tag_flags, tag_vocabulary, vocabulary_in_order


def test_a_date_followed_by_a_line_break_is_not_iso(spark):
    df = spark.createDataFrame([("2020-01-02",), ("2020-01-02\n",)], "d string")
    assert [r[0] for r in df.select(columns.has_iso_shape("d")).collect()] == [True, False]


def test_title_key_joins_every_kind_of_white_space(spark):
    df = spark.createDataFrame([(" The　 End ",)], "t string")
    assert df.select(columns.title_key("t")).first()[0] == "the end"


def test_wide_view_of_two_thousand_tags(spark):
    # Made-up genre tokens, far more than a catalogue has.
    df = spark.range(1, 2001).select(F.col("id").alias("Movie_ID"), F.concat(F.lit("g"), "id").alias("Genre"))
    df = df.withColumn("Genres", split_tags("Genre")).drop("Genre")
    tags = vocabulary_in_order(tag_vocabulary(df, "Movie_ID", "Genres"))
    assert tags == [f"g{i}" for i in range(1, 2001)]
    assert len(tag_flags(df, "Genres", tags).columns) == 2001
