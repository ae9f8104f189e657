"""Facts continued from stored month ends equal those over the whole history."""

from __future__ import annotations

import datetime
import random

from pyspark.sql import functions as F

from screentick.plans import deliveries
from screentick.plans.ingest import warehouse_store
from screentick.plans.models import with_previous_and_volatility
from tests.oracle import sorted_rows


def rounded(df):
    rows = sorted_rows(df.select(deliveries.FACT_COLUMNS).toPandas())
    return [tuple(round(v, 6) if isinstance(v, float) else v for v in r) for r in rows]


def history(spark, seed):
    """Made-up daily prices: a sector that starts late, one that pauses, and days without a price."""
    rng = random.Random(seed)
    day = datetime.date(2019, 11, 20)
    rows = []
    for i in range(150):
        for sector in (1, 2, 3):
            if (sector == 2 and i < 80) or (sector == 3 and 20 < i < 100):
                continue
            price = None if rng.random() < 0.1 else 100 + rng.random() * 10
            rows.append((day + datetime.timedelta(days=i), sector, price, rng.randint(1, 9)))
    return spark.createDataFrame(rows, "Date date, Sector_ID long, Average_Close_Price double, Volume long")


def test_renewed_facts_equal_a_rebuild(spark):
    store = warehouse_store(spark)
    old, new = history(spark, 1), history(spark, 2)
    deliveries.renew_facts(store, old.where("Date < '2020-03-25'"), None)
    changed = datetime.date(2020, 2, 10)
    daily = old.where(F.col("Date") < changed).unionByName(new.where(F.col("Date") >= changed))
    deliveries.renew_facts(store, daily, changed)
    assert rounded(store.read(deliveries.FACTS)) == rounded(with_previous_and_volatility(daily))
    assert store.rows(deliveries.FACTS) == daily.count()
    # Nothing before the changed month was computed again, and its files are still in use.
    assert str(store.read("renewed_facts").agg(F.min("Date")).first()[0]) == "2020-02-01"
    versions = {r[0].split("/data/")[0] for r in store.read(deliveries.FACTS).select(F.input_file_name()).distinct().collect()}
    assert len(versions) == 2


def test_new_months_only_add_files(spark):
    store = warehouse_store(spark)
    daily = history(spark, 3)
    deliveries.renew_facts(store, daily.where("Date < '2020-03-01'"), None)
    deliveries.renew_facts(store, daily, datetime.date(2020, 3, 1))
    assert rounded(store.read(deliveries.FACTS)) == rounded(with_previous_and_volatility(daily))
    path = store.current_path(deliveries.FACTS)
    deliveries.renew_facts(store, daily, None)
    assert store.current_path(deliveries.FACTS) == path
