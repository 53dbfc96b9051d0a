"""Where ads lie: coordinates that do not fit their ward, and storage ordered by place and day."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from parcelframe.functions.numeric import nan_to_null
from parcelframe.operators.layout import write_along_curve
from parcelframe.operators.outline import beyond_outline
from parcelframe.plans.history import all_ads
from parcelframe.session import scratch_path
from parcelframe.sources.tables import ListingTables


def misplaced_ads(ads: DataFrame, margin_m: float = 1000.0) -> DataFrame:
    """Positions of ads more than ``margin_m`` metres beyond the outline of their ward, with the days they were listed there.

    Each position of an ad counts once, however often it was stored.  Rows
    without coordinates or ad id are left out.
    """
    positions = (ads.withColumns({c: nan_to_null(c) for c in ("latitude", "longitude")}).dropna(subset=["ad_id", "latitude", "longitude"])
                 .groupBy("ad_id", "area_v2", "ward", "latitude", "longitude")
                 .agg(F.min("list_time").alias("first_day"), F.max("list_time").alias("last_day")))
    return beyond_outline(positions, ["area_v2", "ward"]).where(F.col("beyond_m") > margin_m)


def ads_far_from_ward(spark: SparkSession, base: str) -> DataFrame:
    """Ads of all history whose coordinates lie over a kilometre outside the ward they name."""
    return misplaced_ads(all_ads(ListingTables(spark, base), "ad_id", "area_v2", "ward", "list_time", "latitude", "longitude"))


def file_ranges(stored: DataFrame) -> DataFrame:
    """Per file of a stored table of ads: its rows and the districts and days between which they lie."""
    return stored.groupBy(F.col("_metadata.file_name").alias("file")).agg(
        F.count("*").alias("rows"), F.min("area_v2").alias("first_district"), F.max("area_v2").alias("last_district"),
        F.min("list_time").alias("first_day"), F.max("list_time").alias("last_day"))


def raw_layout_by_place(spark: SparkSession, base: str, rows_per_file: int = 100_000) -> DataFrame:
    """Store a copy of the raw ads ordered by district and day together, and list what each file holds.

    A query for some districts and days then opens only the files whose ranges
    meet both, while a table ordered by day opens every district's rows.
    """
    path = scratch_path(spark, "raw_by_place")
    raw = ListingTables(spark, base).raw_ads()
    write_along_curve(raw, path, ["area_v2", "list_time"], rows_per_file)
    return file_ranges(spark.read.schema(raw.schema).parquet(path))
