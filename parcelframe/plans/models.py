"""Learned models on listings with Spark ML: location clusters, price per m2, room counts.

Training and scoring are distributed Spark ML stages (k-means|| and
random forests) over the cleaned distinct rows; nothing is
collected to the driver besides the fitted model.  Without rows to learn from,
a model has no results.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import RandomForestRegressor
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from parcelframe.operators.clean import HOME_CATEGORIES, analysis_rows
from parcelframe.sources.tables import ListingTables

# Rows whose ad id is divisible by this are held out of training and scored.
HOLDOUT_MODULUS = 10

PLACE_FEATURES = ["area_v2", "ward", "category", "latitude", "longitude"]


def _latest_points(served: DataFrame) -> DataFrame:
    pts = served.where("ad_id IS NOT NULL AND latitude IS NOT NULL AND longitude IS NOT NULL "
                       "AND NOT isnan(latitude) AND NOT isnan(longitude)")
    w = Window.partitionBy("ad_id").orderBy(F.col("list_time").desc(), "latitude", "longitude")
    return pts.withColumn("_r", F.row_number().over(w)).where("_r = 1").drop("_r")


def cluster_locations(served: DataFrame, k: int = 12, seed: int = 7) -> DataFrame:
    """Assign each served ad (its latest row) to one of ``k`` geographic clusters.

    Coordinates are projected to a local plane (longitude scaled by the
    cosine of the city's latitude) so distances are isotropic.  Returns
    ``ad_id, cluster, latitude, longitude, center_latitude, center_longitude``.
    """
    pts = _latest_points(served).select("ad_id", "latitude", "longitude")
    if pts.isEmpty():
        return served.sparkSession.createDataFrame([], "ad_id long, cluster int, latitude double, longitude double, "
                                                       "center_latitude double, center_longitude double")
    lat0 = pts.select(F.avg("latitude")).scalar()
    plane = pts.withColumn("x", F.col("longitude") * F.cos(F.radians(lat0))).withColumn("y", F.col("latitude"))
    model = Pipeline(stages=[
        VectorAssembler(inputCols=["x", "y"], outputCol="features"),
        KMeans(k=k, seed=seed, featuresCol="features", predictionCol="cluster"),
    ]).fit(plane)
    assigned = model.transform(plane)
    centres = assigned.groupBy("cluster").agg(F.avg("latitude").alias("center_latitude"),
                                              F.avg("longitude").alias("center_longitude"))
    return (assigned.join(centres, "cluster")
            .select("ad_id", F.col("cluster").cast("int"), "latitude", "longitude",
                    "center_latitude", "center_longitude"))


def location_clusters(spark: SparkSession, base: str) -> DataFrame:
    """Assign each served ad (its latest row) to one of ``k`` geographic clusters.

    Reads the tables stored under ``base``.
    """
    return cluster_locations(ListingTables(spark, base).house_served())


def _features(df: DataFrame) -> DataFrame:
    return (df.withColumn("day", F.unix_date("list_time").cast("double"))
            .withColumn("rooms_f", F.coalesce(F.col("rooms"), F.lit(-1.0)))
            .withColumn("log_size", F.log1p(F.col("size"))))


def _forest(**params) -> RandomForestRegressor:
    """A forest of 40 trees that remembers the node each training row has reached.

    Otherwise every row walks down all trees again for each further level,
    which takes most of the time on large tables.  The fitted trees are the same.
    """
    return RandomForestRegressor(featuresCol="features", numTrees=40, cacheNodeIds=True, checkpointInterval=-1, **params)


def price_predictions(raw: DataFrame, seed: int = 11) -> DataFrame:
    """Predict price per m2 of held-out listings from place, category, size, rooms and day.

    A random forest is fitted on the log of the label of the training rows
    and scored on every held-out labelled row.
    """
    rows = _features(analysis_rows(raw, with_rooms=True)
                     .where("price_million_per_m2 IS NOT NULL AND size IS NOT NULL"))
    held = (F.col("ad_id") % HOLDOUT_MODULUS) == 0
    train = rows.where((F.col("ad_id").isNull() | ~held) & (F.col("price_million_per_m2") > 0)).withColumn("label", F.log(F.col("price_million_per_m2")))
    if train.isEmpty():
        return raw.sparkSession.createDataFrame([], "ad_id long, list_time date, actual double, predicted double")
    test = rows.where(held)
    cols = PLACE_FEATURES + ["size", "log_size", "rooms_f", "day"]
    model = Pipeline(stages=[
        VectorAssembler(inputCols=cols, outputCol="features", handleInvalid="keep"),
        _forest(labelCol="label", maxDepth=12, seed=seed, maxBins=64, subsamplingRate=0.8),
    ]).fit(train)
    return (model.transform(test)
            .select("ad_id", "list_time", F.col("price_million_per_m2").alias("actual"),
                    F.greatest(F.exp("prediction"), F.lit(1e-6)).alias("predicted")))


def price_model(spark: SparkSession, base: str) -> DataFrame:
    """Predict price per m2 of held-out listings from place, category, size, rooms and day.

    Reads the tables stored under ``base``.
    """
    return price_predictions(ListingTables(spark, base).raw_ads())


def rooms_imputation(raw: DataFrame, seed: int = 13) -> DataFrame:
    """Predict room counts of homes; score missing ones and held-out known ones.

    A random forest is fitted on homes with known rooms outside the held-out
    ids; predictions are rounded to whole rooms, at least 1.
    """
    homes = _features(analysis_rows(raw, with_rooms=True)
                      .where(F.col("category").isin(*HOME_CATEGORIES) & F.col("size").isNotNull()))
    held = (F.col("ad_id") % HOLDOUT_MODULUS) == 0
    train = homes.where(F.col("rooms").isNotNull() & (F.col("ad_id").isNull() | ~held))
    if train.isEmpty():
        return raw.sparkSession.createDataFrame([], "ad_id long, list_time date, actual_rooms double, predicted_rooms int")
    score = homes.where(F.col("rooms").isNull() | (held & F.col("rooms").isNotNull()))
    cols = PLACE_FEATURES + ["size", "log_size", "day"]
    model = Pipeline(stages=[
        VectorAssembler(inputCols=cols, outputCol="features", handleInvalid="keep"),
        _forest(labelCol="rooms", maxDepth=10, seed=seed),
    ]).fit(train)
    return (model.transform(score)
            .select("ad_id", "list_time", F.col("rooms").alias("actual_rooms"),
                    F.greatest(F.round("prediction"), F.lit(1.0)).cast("int").alias("predicted_rooms")))


def rooms_imputation_model(spark: SparkSession, base: str) -> DataFrame:
    """Predict room counts of homes; score missing ones and held-out known ones.

    Reads the tables stored under ``base``.
    """
    return rooms_imputation(ListingTables(spark, base).raw_ads())


def median_relative_error(pred: DataFrame) -> float:
    """Median of |predicted - actual| / actual over scored rows (a quality check)."""
    return pred.select(F.median(F.abs(F.col("predicted") - F.col("actual")) / F.col("actual"))).first()[0]


def within_one_room_share(pred: DataFrame) -> float:
    """Share of scored rows with a known room count predicted within one room."""
    k = pred.where("actual_rooms IS NOT NULL")
    return k.select(F.avg((F.abs(F.col("predicted_rooms") - F.col("actual_rooms")) <= 1).cast("double"))).first()[0]
