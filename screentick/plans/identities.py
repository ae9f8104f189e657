"""Which catalogue records are the same film."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from screentick.functions.columns import title_key
from screentick.operators.components import connected
from screentick.plans.staging import Staged
from screentick.session import stored


def film_identities(films: DataFrame) -> DataFrame:
    """For each record the smallest ``Movie_ID`` of its film, and how many records that film has.

    Records share a film if they have the same title and release date, or the
    same poster, directly or through others. Each is linked to the first record
    with its key instead of to all of them, so common keys cost no more than rare ones.
    """
    by_title = F.when(
        (title_key("Title") != "") & F.col("Release_Date").isNotNull(),
        F.struct(F.lit("title").alias("kind"), title_key("Title").alias("text"), F.col("Release_Date").alias("day")),
    )
    by_poster = F.when(
        title_key("Poster_Url") != "",
        F.struct(F.lit("poster").alias("kind"), F.col("Poster_Url").alias("text"), F.lit(None).cast("date").alias("day")),
    )
    keyed = stored(
        films.select("Movie_ID", F.explode(F.array(by_title, by_poster)).alias("key")).where(F.col("key").isNotNull()), "film-keys"
    )
    firsts = keyed.groupBy("key").agg(F.min("Movie_ID").alias("b"), F.count(F.lit(1)).alias("n")).where("n > 1")
    links = keyed.join(stored(firsts.select("key", "b"), "first-records"), "key").select(F.col("Movie_ID").alias("a"), "b")
    merged = connected(links).select(F.col("node").alias("Movie_ID"), F.col("root").alias("Film_ID"))
    sizes = stored(merged.groupBy("Film_ID").agg((F.count(F.lit(1)) + 1).alias("Records")), "film-sizes")
    merged = merged.join(sizes, "Film_ID").unionByName(sizes.withColumn("Movie_ID", F.col("Film_ID")))
    return films.select("Movie_ID").join(merged, "Movie_ID", "left").select(
        "Movie_ID", F.coalesce("Film_ID", "Movie_ID").alias("Film_ID"), F.coalesce("Records", F.lit(1)).cast("bigint").alias("Records")
    )


def movie_identities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records of the cleaned catalogue with the film each belongs to."""
    return film_identities(Staged(spark, data_dir).films)
