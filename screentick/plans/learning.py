"""Models over release-day behaviour, trained with Spark MLlib.

* ``release_direction_classifier``: logistic regression predicting whether a
  sector's mean close rises on a film's aligned release day, from the film's
  genre flags, language, scores and the sector. Films are split into train
  and test sets by a hash of Movie_ID, so the split is stable across runs
  and partitionings and a film's sectors all fall on one side.
* ``sector_return_clusters``: k-means over standardised per-sector features
  of return behaviour before, on and after release days.

Feature assembly and training run distributed in MLlib; the samples are
films x sectors, which is the grain the question is asked at.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import OneHotEncoder, StandardScaler, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from screentick.plans.ingest import warehouse_store
from screentick.plans.releases import aligned_films, window_returns
from screentick.plans.staging import Staged

CLASSIFIER_GENRES = ("Action", "Adventure", "Comedy", "Drama", "Thriller", "Horror", "Romance", "Science Fiction")
TEST_BUCKETS = 5  # one film in five is held out
MAX_CLUSTERS = 4


def direction_samples(films: DataFrame, stocks: DataFrame, returns: DataFrame) -> DataFrame:
    """One row per aligned film and sector with a non-NULL return that day, labelled up/not up."""
    aligned = aligned_films(films, stocks)
    day_returns = returns.where(F.col("Price_Change_Percent").isNotNull()).select(
        F.col("Date").alias("Trading_Date"), "Sector_ID", "Price_Change_Percent"
    )
    joined = aligned.join(day_returns, "Trading_Date")
    flags = [F.array_contains("Genres", g).cast("double").alias(f"g{i}") for i, g in enumerate(CLASSIFIER_GENRES)]
    return joined.select(
        "Movie_ID", "Sector_ID", *flags,
        F.coalesce(F.lower("Original_Language"), F.lit("unknown")).alias("Language"),
        F.coalesce("Popularity", F.lit(0.0)).alias("Popularity"),
        F.coalesce("Vote_Average", F.lit(0.0)).alias("Vote_Average"),
        F.log1p(F.coalesce(F.col("Vote_Count").cast("double"), F.lit(0.0))).alias("Log_Votes"),
        (F.col("Price_Change_Percent") > 0).cast("double").alias("label"),
        F.when(F.pmod(F.xxhash64("Movie_ID"), F.lit(TEST_BUCKETS)) == 0, "test").otherwise("train").alias("Split"),
    )


def direction_pipeline() -> Pipeline:
    lang = StringIndexer(inputCol="Language", outputCol="lang_idx", handleInvalid="keep")
    sector = StringIndexer(inputCol="sector_key", outputCol="sector_idx", handleInvalid="keep")
    onehot = OneHotEncoder(inputCols=["lang_idx", "sector_idx"], outputCols=["lang_vec", "sector_vec"], handleInvalid="keep")
    inputs = [f"g{i}" for i in range(len(CLASSIFIER_GENRES))] + ["Popularity", "Vote_Average", "Log_Votes",
                                                                "lang_vec", "sector_vec"]
    assemble = VectorAssembler(inputCols=inputs, outputCol="raw_features")
    scale = StandardScaler(inputCol="raw_features", outputCol="features", withMean=False, withStd=True)
    model = LogisticRegression(featuresCol="features", labelCol="label", maxIter=50, regParam=0.01)
    return Pipeline(stages=[lang, sector, onehot, assemble, scale, model])


def train_and_predict(samples: DataFrame) -> DataFrame:
    """Fit on the train split; return every sample with its prediction."""
    samples = samples.withColumn("sector_key", F.col("Sector_ID").cast("string"))
    model = direction_pipeline().fit(samples.where(F.col("Split") == "train"))
    scored = model.transform(samples)
    return scored.select(
        "Movie_ID", "Sector_ID", "Split", F.col("label").cast("int").alias("Rose"),
        F.col("prediction").cast("int").alias("Predicted"),
        vector_to_array("probability")[1].alias("Probability_Up"),
    )


def release_direction_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Held-out and training predictions of whether each sector rises on release days."""
    s = Staged(spark, data_dir)
    samples = direction_samples(s.films, s.stocks, s.fact_sector_returns)
    # Fitting goes over the samples many times.
    return train_and_predict(warehouse_store(spark).replace(samples, "release_samples"))


def accuracy(predictions: DataFrame, split: str = "test") -> float | None:
    row = predictions.where(F.col("Split") == split).agg(F.avg((F.col("Rose") == F.col("Predicted")).cast("double"))).first()
    return row[0]


# -- sector clusters ------------------------------------------------------------------

CLUSTER_FEATURES = ["Mean_Before", "Mean_After", "Mean_Difference", "Mean_Return", "Return_StdDev"]


def sector_features(films: DataFrame, stocks: DataFrame, returns: DataFrame) -> DataFrame:
    around = window_returns(films, stocks, returns).groupBy("Sector_ID").agg(
        F.avg("Before_Return").alias("Mean_Before"), F.avg("After_Return").alias("Mean_After"),
        F.avg("Difference").alias("Mean_Difference"),
    )
    overall = returns.groupBy("Sector_ID").agg(
        F.avg("Price_Change_Percent").alias("Mean_Return"), F.stddev_samp("Price_Change_Percent").alias("Return_StdDev")
    )
    return overall.join(around, "Sector_ID", "left").fillna(0.0, subset=CLUSTER_FEATURES)


def cluster_sectors(features: DataFrame, k: int = MAX_CLUSTERS, seed: int = 7) -> DataFrame:
    n = features.count()
    k = max(1, min(k, n))
    assemble = VectorAssembler(inputCols=CLUSTER_FEATURES, outputCol="raw")
    scale = StandardScaler(inputCol="raw", outputCol="features", withMean=True, withStd=True)
    kmeans = KMeans(k=k, seed=seed, featuresCol="features", predictionCol="Cluster")
    model = Pipeline(stages=[assemble, scale, kmeans]).fit(features)
    return model.transform(features).select(
        "Sector_ID", F.col("Cluster").cast("bigint"), *CLUSTER_FEATURES
    )


def sector_return_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sectors grouped by similar return behaviour around film releases."""
    s = Staged(spark, data_dir)
    features = sector_features(s.films, s.stocks, s.fact_sector_returns)
    return cluster_sectors(warehouse_store(spark).replace(features, "sector_features"))
