"""Release-day models: held-out accuracy on separable made-up data, and real-data runs."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from screentick.plans import learning


def test_classifier_learns_a_separable_rule(spark):
    # Made-up samples for this test: the sector rises exactly when the film is an Action film.
    rnd = random.Random(3)
    rows = []
    for movie in range(1, 801):
        action = float(rnd.random() < 0.5)
        for sector in (1, 2):
            flags = [action] + [float(rnd.random() < 0.3) for _ in learning.CLASSIFIER_GENRES[1:]]
            rows.append((movie, sector, *flags, rnd.choice(["en", "fr"]), rnd.random() * 50,
                         rnd.random() * 10, rnd.random() * 5, action, "test" if movie % 5 == 0 else "train"))
    cols = ["Movie_ID", "Sector_ID"] + [f"g{i}" for i in range(len(learning.CLASSIFIER_GENRES))] + [
        "Language", "Popularity", "Vote_Average", "Log_Votes", "label", "Split"]
    samples = spark.createDataFrame(rows, cols)
    predictions = learning.train_and_predict(samples)
    assert learning.accuracy(predictions, "test") >= 0.97
    assert predictions.count() == len(rows)


def test_classifier_on_real_data(spark, odd):
    predictions = learning.release_direction_classifier(spark, odd)
    assert set(r.Split for r in predictions.select("Split").distinct().collect()) == {"train", "test"}
    assert predictions.where(~F.col("Predicted").isin(0, 1)).count() == 0
    acc = learning.accuracy(predictions)
    assert acc is not None and 0.0 <= acc <= 1.0


def test_clusters_recover_made_up_groups(spark):
    # Made-up sector features for this test: two tight, far-apart groups.
    rows = [(i, 0.1 * i, 0.1 * i, 0.0, 0.01 * i, 1.0) for i in range(1, 6)]
    rows += [(i, 50 + 0.1 * i, 50.0, 0.0, 5 + 0.01 * i, 9.0) for i in range(6, 11)]
    feats = spark.createDataFrame(rows, ["Sector_ID"] + learning.CLUSTER_FEATURES)
    got = {r.Sector_ID: r.Cluster for r in learning.cluster_sectors(feats, k=2).collect()}
    assert len({got[i] for i in range(1, 6)}) == 1 and len({got[i] for i in range(6, 11)}) == 1
    assert got[1] != got[6]


def test_clusters_on_real_data(spark, odd):
    out = learning.sector_return_clusters(spark, odd)
    assert out.count() == out.select("Sector_ID").distinct().count() > 0
