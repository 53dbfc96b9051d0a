"""One scheduled run of both jobs: landed pages to raw ads, then raw ads to the serving tables and the summary log.

The summary log's newest day is the serving mark, so the log is written last:
a run that stops halfway leaves the mark where it was, and the next run does
the rest.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from parcelframe.operators.clean import since_mark
from parcelframe.operators.marks import mark_value
from parcelframe.plans.ingest import run_ingest
from parcelframe.plans.quality import clean_ward_dimension
from parcelframe.plans.refresh import summary_for_export, write_serving_tables
from parcelframe.schema import RAW_SCHEMA, SUMMARY_LOG_SCHEMA
from parcelframe.session import scratch_path
from parcelframe.sources.sinks import append_table, overwrite_partitions
from parcelframe.sources.tables import ListingTables


@dataclass(frozen=True)
class Store:
    """Folders of the tables that a nightly run changes; raw ads and summary log are partitioned by ``list_time``."""

    raw_ads: str
    house: str
    house_analysis: str
    summary_log: str


@dataclass(frozen=True)
class NightlyResult:
    appended: int
    refreshed: bool


def run_nightly(spark: SparkSession, pages: DataFrame, runs: DataFrame, districts: DataFrame, wards: DataFrame,
                store: Store) -> NightlyResult:
    """Append the new ads of ``pages``; if the raw table is then ahead of the summary log, refresh and log the summary.

    The log's days that were computed anew are replaced, its other days stay.
    A second run on the same pages changes nothing.
    """
    raw = lambda: spark.read.schema(RAW_SCHEMA).parquet(store.raw_ads)
    _, appended = run_ingest(spark, pages, runs, districts, store.raw_ads, raw=raw())
    newest, mark = mark_value(raw()), mark_value(spark.read.schema(SUMMARY_LOG_SCHEMA).parquet(store.summary_log))
    ahead = not raw().isEmpty() if mark is None else newest is not None and newest > mark
    if not ahead:
        return NightlyResult(appended, False)
    write_serving_tables(raw(), mark, store.house, store.house_analysis)
    summary = summary_for_export(spark.read.parquet(store.house_analysis), clean_ward_dimension(wards))
    overwrite_partitions(summary, store.summary_log, ["list_time"])
    return NightlyResult(appended, True)


def nightly_run(spark: SparkSession, base: str) -> DataFrame:
    """The summary log after a nightly run on the tables under ``base``, which stay as they are.

    The run works on a copy of the log and of the raw days that it reads: those
    from the older of the two marks on.
    """
    t = ListingTables(spark, base)
    root = scratch_path(spark, "nightly")
    store = Store(*[f"{root}/{name}" for name in ("raw_ads", "house", "house_analysis", "summary_log")])
    raw_mark, log_mark = mark_value(t.raw_ads()), mark_value(t.summary_log())
    oldest = min(raw_mark, log_mark) if raw_mark and log_mark else log_mark
    append_table(since_mark(t.raw_ads(), oldest), store.raw_ads, partition_by=["list_time"])
    append_table(t.summary_log(), store.summary_log, partition_by=["list_time"])
    run_nightly(spark, t.ad_pages(), t.crawl_runs(), t.districts(), t.ward_info(), store)
    return spark.read.schema(SUMMARY_LOG_SCHEMA).parquet(store.summary_log).select(*SUMMARY_LOG_SCHEMA.names)
