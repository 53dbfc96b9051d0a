"""Approximate and sampled reports: quantiles, distinct counts, heavy hitters, samples.

Quantiles use Spark's mergeable quantile summaries (``percentile_approx``),
distinct counts use HyperLogLog sketches, which are exact while small; both
aggregate partially before the shuffle, so no group is ever collected whole.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from parcelframe.functions.text import normalized_account
from parcelframe.operators.clean import analysis_rows
from parcelframe.operators.sampling import sample_per_stratum
from parcelframe.sources.tables import ListingTables

# Relative rank accuracy of the quantile summaries: rank error at most n / 10000.
QUANTILE_ACCURACY = 10_000

# HyperLogLog sketch size (2**14 registers): about 0.8% standard error, and the
# sketch stays in its exact list/set mode for the first ~1,500 distinct values.
HLL_LG_K = 14


def price_quartiles(raw: DataFrame) -> DataFrame:
    """Approximate quartiles of price per m2 per ward and category, with the exact count."""
    c = analysis_rows(raw).where(F.col("price_million_per_m2").isNotNull())
    q = F.percentile_approx("price_million_per_m2", [0.25, 0.5, 0.75], QUANTILE_ACCURACY)
    return (c.groupBy("area_v2", "ward", "category")
            .agg(F.count(F.lit(1)).alias("n"), q.alias("q"))
            .select("area_v2", "ward", "category", "n",
                    F.col("q")[0].alias("p25"), F.col("q")[1].alias("p50"), F.col("q")[2].alias("p75")))


def ward_price_percentiles_approx(spark: SparkSession, base: str) -> DataFrame:
    """Approximate quartiles of price per m2 per ward and category, with the exact count.

    Reads the tables stored under ``base``.
    """
    return price_quartiles(ListingTables(spark, base).raw_ads())


def price_index(raw: DataFrame) -> DataFrame:
    """Daily approximate median price per m2 per category."""
    c = analysis_rows(raw).where(F.col("price_million_per_m2").isNotNull())
    return c.groupBy("list_time", "category").agg(
        F.count(F.lit(1)).alias("n"),
        F.percentile_approx("price_million_per_m2", 0.5, QUANTILE_ACCURACY).alias("median_price_per_m2"))


def approx_price_index(spark: SparkSession, base: str) -> DataFrame:
    """Daily approximate median price per m2 per category, from the tables stored under ``base``."""
    return price_index(ListingTables(spark, base).raw_ads())


def distinct_accounts(raw: DataFrame) -> DataFrame:
    """Estimated distinct posting accounts per district and day, from HyperLogLog sketches."""
    a = raw.select("area_v2", "list_time", normalized_account("account_id").alias("acct")).where("acct IS NOT NULL")
    return (a.groupBy("area_v2", "list_time").agg(F.hll_sketch_agg("acct", HLL_LG_K).alias("s"))
            .select("area_v2", "list_time", F.hll_sketch_estimate("s").alias("accounts")))


def distinct_accounts_approx(spark: SparkSession, base: str) -> DataFrame:
    """Estimated distinct posting accounts per district and day, from HyperLogLog sketches.

    Reads the tables stored under ``base``.
    """
    return distinct_accounts(ListingTables(spark, base).raw_ads())


def heavy_hitters(raw: DataFrame, share: float = 0.05) -> DataFrame:
    """Wards holding at least ``share`` of all raw rows, with their row counts.

    Wards are a bounded dimension, so the per-ward count is an exact
    partial-then-final aggregate of a few hundred groups (well inside the
    required tolerance); the total is a scalar subquery over the same counts.
    """
    counts = raw.groupBy("area_v2", "ward").agg(F.count(F.lit(1)).alias("rows"))
    total = counts.select(F.sum("rows")).scalar()
    return counts.where(F.col("rows") >= F.lit(share) * total)


def heavy_hitter_wards(spark: SparkSession, base: str) -> DataFrame:
    """Wards holding at least ``share`` of all raw rows, with their row counts.

    Reads the tables stored under ``base``.
    """
    return heavy_hitters(ListingTables(spark, base).raw_ads())


def district_sample(raw: DataFrame, fraction: float = 0.01, seed: int = 42) -> DataFrame:
    """A uniform sample of ``ceil(fraction * n)`` distinct ads from each district of ``n`` ads."""
    members = raw.where(F.col("ad_id").isNotNull()).select("area_v2", "ad_id").distinct()
    return sample_per_stratum(members, "area_v2", "ad_id", F.ceil(F.lit(fraction) * F.col("_n")), seed)


def stratified_sample_ads(spark: SparkSession, base: str) -> DataFrame:
    """A uniform sample of ``ceil(fraction * n)`` distinct ads from each district of ``n`` ads.

    Reads the tables stored under ``base``.
    """
    return district_sample(ListingTables(spark, base).raw_ads())
