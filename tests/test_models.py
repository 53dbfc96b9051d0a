"""Learned models meet their quality bars on held-out listings."""

from __future__ import annotations

import pytest
from pyspark.ml.regression import RandomForestRegressor
from pyspark.sql import functions as F

from parcelframe.plans import models
from tests.conftest import data_dir


def test_price_model_relative_error(spark):
    raw = spark.read.parquet(f"{data_dir('sf0.01')}/raw_ads.parquet")
    pred = models.price_predictions(raw).cache()
    assert pred.where("predicted <= 0").count() == 0
    assert pred.where(F.col("ad_id") % 10 != 0).count() == 0
    assert models.median_relative_error(pred) <= 0.30


def test_rooms_imputation_accuracy(spark):
    raw = spark.read.parquet(f"{data_dir('sf0.01')}/raw_ads.parquet")
    pred = models.rooms_imputation(raw).cache()
    assert pred.where("predicted_rooms < 1").count() == 0
    assert pred.where("actual_rooms IS NULL").count() > 0
    assert models.within_one_room_share(pred) >= 0.80


def test_location_clusters(spark):
    base = data_dir("sf0.01")
    out = models.location_clusters(spark, base).cache()
    assert out.count() == out.select("ad_id").distinct().count()
    assert out.select("cluster").distinct().count() == 12
    centres = out.select("cluster", "center_latitude", "center_longitude").distinct()
    assert centres.count() == 12


@pytest.mark.parametrize("predict", [models.price_predictions, models.rooms_imputation], ids=lambda f: f.__name__)
def test_training_rows_keep_their_place_in_the_trees(spark, monkeypatch, predict):
    raw = spark.range(200).selectExpr(
        "id AS ad_id", "13000L AS region_v2", "13100 + id % 3 AS area_v2", "31000 + id % 7 AS ward",
        "date_add(DATE'2026-01-01', CAST(id % 30 AS int)) AS list_time", "1020L AS category",
        "1000000000 * (1 + id % 5) AS price", "20D + id % 11 AS price_million_per_m2", "40D + id % 13 AS size",
        "10.7D + id / 10000 AS latitude", "106.6D + id / 10000 AS longitude", "1D + id % 4 AS rooms")
    forests, fit = [], RandomForestRegressor.fit
    monkeypatch.setattr(RandomForestRegressor, "fit", lambda self, *args: forests.append(self) or fit(self, *args))
    kept = predict(raw).orderBy("ad_id").collect()
    assert len(kept) == 20 and [f.getCacheNodeIds() for f in forests] == [True]
    monkeypatch.setattr(RandomForestRegressor, "fit", lambda self, *args: fit(self.setCacheNodeIds(False), *args))
    assert predict(raw).orderBy("ad_id").collect() == kept
