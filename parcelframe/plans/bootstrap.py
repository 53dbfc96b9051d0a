"""The first run in an empty store: raw, house and house_analysis from landed pages alone."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from parcelframe.plans.ingest import run_ingest
from parcelframe.plans.refresh import house_analysis_rows, house_rows
from parcelframe.schema import RAW_SCHEMA, SUMMARY_COLUMNS
from parcelframe.session import scratch_path
from parcelframe.sources.sinks import append_table, overwrite_table
from parcelframe.sources.tables import ListingTables
from parcelframe.streaming.common import exists


def run_bootstrap(spark: SparkSession, pages: DataFrame, runs: DataFrame, districts: DataFrame, raw_path: str,
                  house_path: str, analysis_path: str, fmt: str = "parquet") -> int:
    """Build the three tables from landed pages; return the raw rows added.

    A second run on the same pages adds none.  Pages without a single ad
    still leave an empty raw table, so that later jobs find one.
    """
    def stored() -> DataFrame:
        return spark.read.format(fmt).schema(RAW_SCHEMA).load(raw_path)

    _, added = run_ingest(spark, pages, runs, districts, raw_path, raw=stored() if exists(spark, raw_path) else None, fmt=fmt)
    if not exists(spark, raw_path):
        append_table(spark.createDataFrame([], RAW_SCHEMA), raw_path, fmt, partition_by=["list_time"])
    raw = stored()
    overwrite_table(house_rows(raw, None), house_path, fmt, partition_by=["list_time"])
    overwrite_table(house_analysis_rows(raw, None), analysis_path, fmt)
    return added


def bootstrap_from_pages(spark: SparkSession, base: str) -> DataFrame:
    """The house_analysis table of a store built anew from the landed pages under ``base``."""
    t = ListingTables(spark, base)
    root = scratch_path(spark, "bootstrap")
    run_bootstrap(spark, t.ad_pages(), t.crawl_runs(), t.districts(), f"{root}/raw_ads", f"{root}/house",
                  f"{root}/house_analysis")
    return spark.read.parquet(f"{root}/house_analysis").select(*SUMMARY_COLUMNS)
