"""Genre views of the cleaned catalogue: long, wide, vocabulary and statistics."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from screentick.operators.tags import tag_flags, tag_vocabulary, tags_long, vocabulary_in_order
from screentick.plans.ingest import CLEANED_FILMS_SQL
from screentick.plans.sql import with_views
from screentick.plans.staging import Staged

_FILM_VIEWS = dict(films=CLEANED_FILMS_SQL)


def movie_genres_long(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per film and genre token, with its position in the film's list."""
    return tags_long(Staged(spark, data_dir).films, "Movie_ID", "Genres")


MOVIE_GENRES_LONG_SQL = with_views(
    """
    SELECT Movie_ID, CAST(p AS BIGINT) AS Position, Genres[p] AS Genre
    FROM (SELECT Movie_ID, Genres, unnest(range(1, len(Genres) + 1)) AS p FROM films)
    """,
    **_FILM_VIEWS,
)


def genre_vocabulary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct genre tokens in order of first appearance, with film counts."""
    return tag_vocabulary(Staged(spark, data_dir).films, "Movie_ID", "Genres")


GENRE_VOCABULARY_SQL = with_views(
    f"""
    WITH l AS ({MOVIE_GENRES_LONG_SQL}),
    g AS (SELECT Genre, arg_min(Movie_ID, Movie_ID * 1000000 + Position) AS First_Movie_ID,
                 min(Movie_ID * 1000000 + Position) AS k, count(DISTINCT Movie_ID) AS Films FROM l GROUP BY Genre)
    SELECT Genre, row_number() OVER (ORDER BY k) AS Order_No, First_Movie_ID,
           CAST(k - First_Movie_ID * 1000000 AS BIGINT) AS First_Position, Films
    FROM g
    """,
    **_FILM_VIEWS,
)


def genre_flags_wide(spark: SparkSession, data_dir: str) -> DataFrame:
    """Films with one 0/1 column per genre token, in order of first appearance."""
    films = Staged(spark, data_dir).films
    vocab = vocabulary_in_order(tag_vocabulary(films, "Movie_ID", "Genres"))
    return tag_flags(films, "Genres", vocab)


def distinct_film_genres(films: DataFrame) -> DataFrame:
    """(film, token) pairs, each token once per film."""
    return films.select("Movie_ID", F.explode(F.array_distinct("Genres")).alias("Genre"))


def popularity_by_year(films: DataFrame) -> DataFrame:
    dated = films.where(F.col("Release_Date").isNotNull())
    pairs = dated.select(
        "Movie_ID", F.year("Release_Date").cast("bigint").alias("Year"), "Popularity", "Vote_Average",
        F.explode(F.array_distinct("Genres")).alias("Genre"),
    )
    return pairs.groupBy("Genre", "Year").agg(
        F.count(F.lit(1)).cast("bigint").alias("Films"),
        F.avg("Popularity").alias("Mean_Popularity"),
        F.avg("Vote_Average").alias("Mean_Vote_Average"),
    )


GENRE_POPULARITY_BY_YEAR_SQL = with_views(
    """
    SELECT Genre, year(Release_Date) AS Year, count(*) AS Films, avg(Popularity) AS Mean_Popularity,
           avg(Vote_Average) AS Mean_Vote_Average
    FROM (SELECT DISTINCT Movie_ID, Release_Date, Popularity, Vote_Average, unnest(Genres) AS Genre FROM films
          WHERE Release_Date IS NOT NULL)
    GROUP BY Genre, year(Release_Date)
    """,
    **_FILM_VIEWS,
)


def genre_popularity_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per genre token and release year: films, mean popularity and mean vote."""
    return popularity_by_year(Staged(spark, data_dir).films)


# Relative rank error of the approximate quantiles (Spark's accuracy = 1 / error).
QUANTILE_ACCURACY = 10_000


def popularity_quantiles(films: DataFrame, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    pairs = films.where(F.col("Popularity").isNotNull()).select(
        "Movie_ID", "Popularity", F.explode(F.array_distinct("Genres")).alias("Genre")
    )
    q = F.percentile_approx("Popularity", [0.5, 0.9], accuracy)
    grouped = pairs.groupBy("Genre").agg(F.count(F.lit(1)).cast("bigint").alias("Films"), q.alias("__q"))
    return grouped.select("Genre", "Films", F.col("__q")[0].alias("P50"), F.col("__q")[1].alias("P90"))


def approx_popularity_quantiles_by_genre(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate median and 90th percentile of popularity per genre token."""
    return popularity_quantiles(Staged(spark, data_dir).films)
