"""The ingest job: landed API pages to typed ads appended to the raw table.

Usable pages (status 200, a JSON object with an ``ads`` array, each page
once by its latest fetch) are cut to the per-district quota, every ad is
decoded with the declared schema and typed leniently, ads missing a required
key or outside the configured districts are dropped, and only ads dated after
the raw table's mark are appended, partitioned by ``list_time``.
"""

from __future__ import annotations

import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from parcelframe.functions.dates import epoch_ms_to_local_date
from parcelframe.functions.numeric import typed_ad_columns
from parcelframe.operators.marks import mark_column, mark_value
from parcelframe.operators.quota import quota_walk
from parcelframe.schema import AD_COLUMNS, DEFAULT_FALSE_FLAGS, RAW_PREVIEW_COLUMNS, REQUIRED_KEYS
from parcelframe.plans.landing import write_quarantine
from parcelframe.session import ensure_checkpoint_dir
from parcelframe.sources.pages import decode_ad_text, explode_ads, is_usable, usable_pages, with_envelope
from parcelframe.sources.sinks import append_table
from parcelframe.sources.tables import ListingTables

PAGE_ORIGIN = ["crawl_id", "page_area_v2", "page", "fetched_at", "position"]


def typed_ads(pages: DataFrame, runs: DataFrame, districts: DataFrame, zone: str = "UTC",
              keep_origin: bool = False) -> DataFrame:
    """Ads of the pages within quota as typed raw rows (all 64 columns, in order).

    ``keep_origin`` also returns the page each ad came from (crawl_id, the
    requested district ``page_area_v2``, page, fetched_at, position), for
    de-duplication downstream; an ad's own district can differ from the page's.
    """
    typed = ads_of_pages(quota_walk(usable_pages(pages), runs).where("kept"), districts, zone)
    return typed if keep_origin else typed.select(*AD_COLUMNS)


def ads_of_pages(pages: DataFrame, districts: DataFrame, zone: str = "UTC") -> DataFrame:
    """All complete ads of decoded ``pages`` in the configured districts, typed, with the page they came from."""
    ads = explode_ads(pages.withColumnRenamed("area_v2", "page_area_v2"),
                      ["crawl_id", "page_area_v2", "page", "fetched_at"], decode_ad_text)
    typed = ads.select(*PAGE_ORIGIN, *typed_ad_columns(F.col("ad")))
    typed = typed.withColumn("list_time", epoch_ms_to_local_date("list_time_ms", zone))
    for flag in DEFAULT_FALSE_FLAGS:
        typed = typed.withColumn(flag, F.coalesce(F.col(flag), F.lit(False)))
    typed = typed.na.drop(how="any", subset=REQUIRED_KEYS)
    typed = typed.join(districts.select("region_v2", "area_v2"), ["region_v2", "area_v2"], "left_semi")
    return typed.select(*AD_COLUMNS, *PAGE_ORIGIN)


def after_mark(ads: DataFrame, mark) -> DataFrame:
    """Ads dated strictly after the mark; all of them when the mark is NULL."""
    if mark is None:
        return ads
    m = mark if hasattr(mark, "isNull") else F.lit(mark)
    return ads.where(F.coalesce(F.col("list_time") > m, F.lit(True)))


def on_or_after_mark_not_stored(ads: DataFrame, raw: DataFrame, mark) -> DataFrame:
    """Ads dated on or after the mark, less those whose (ad_id, list_time) the raw table holds.

    Only the mark's own day can hold such pairs, so the anti-join reads one
    partition of the raw table.
    """
    if mark is None:
        return ads
    m = mark if hasattr(mark, "isNull") else F.lit(mark)
    stored = raw.where(F.col("list_time") == m).select("ad_id", "list_time").distinct()
    return (ads.where(F.coalesce(F.col("list_time") >= m, F.lit(True)))
            .join(stored, ["ad_id", "list_time"], "left_anti"))


def ingest_pages_to_raw(spark: SparkSession, base: str) -> DataFrame:
    """Typed ads the ingest would append: dated after the raw table's mark."""
    t = ListingTables(spark, base)
    ads = typed_ads(t.ad_pages(), t.crawl_runs(), t.districts())
    return after_mark(ads, mark_column(t.raw_ads())).select(*RAW_PREVIEW_COLUMNS)


def ingest_inclusive_boundary(spark: SparkSession, base: str) -> DataFrame:
    """As ``ingest_pages_to_raw`` but also loading the mark's day where raw lacks the ad."""
    t = ListingTables(spark, base)
    ads = typed_ads(t.ad_pages(), t.crawl_runs(), t.districts())
    raw = t.raw_ads()
    return on_or_after_mark_not_stored(ads, raw, mark_column(raw)).select(*RAW_PREVIEW_COLUMNS)


def late_ads(pages: DataFrame, districts: DataFrame, raw: DataFrame) -> DataFrame:
    """Landed ads dated on or before the raw table's mark that it does not hold, as raw rows.

    An ad that appears on a page only after its day was ingested never passes
    the ingest's date test; these are the rows that test lost.  Pages beyond
    the quota count too.  Each (ad_id, list_time) comes once, from its latest
    fetch; the choice is a grouped ``max_by``, so an ad on very many pages is
    settled within the scan's tasks.  An empty raw table has lost nothing.
    """
    landed = (with_envelope(pages).where(is_usable())
              .select("crawl_id", "area_v2", "page", "fetched_at", F.col("body.ads").alias("ads")))
    late = ads_of_pages(landed, districts).where(F.col("ad_id").isNotNull() & (F.col("list_time") <= mark_column(raw)))
    rest = [c for c in AD_COLUMNS if c not in ("ad_id", "list_time")]
    latest = late.groupBy("ad_id", "list_time").agg(
        F.max_by(F.struct(*rest), F.struct("fetched_at", "crawl_id", "page_area_v2", "page", "position")).alias("ad"))
    return (latest.join(raw.select("ad_id", "list_time").distinct(), ["ad_id", "list_time"], "left_anti")
            .select("ad_id", "list_time", "ad.*").select(*AD_COLUMNS))


def late_ad_backfill(spark: SparkSession, base: str) -> DataFrame:
    """Landed ads that the ingest's date test shut out of the raw table, from the tables stored under ``base``."""
    t = ListingTables(spark, base)
    return late_ads(t.ad_pages(), t.districts(), t.raw_ads()).select(*RAW_PREVIEW_COLUMNS)


def run_late_backfill(spark: SparkSession, pages: DataFrame, districts: DataFrame, raw_path: str,
                      fmt: str = "parquet") -> int:
    """Append the late ads to the raw table at ``raw_path``; a rerun appends nothing.  Returns the rows appended."""
    ensure_checkpoint_dir(spark)
    new = late_ads(pages, districts, spark.read.format(fmt).load(raw_path)).checkpoint()
    n = new.count()
    if n:
        append_table(new, raw_path, fmt, partition_by=["list_time"])
    return n


def funnel(pages: DataFrame, runs: DataFrame, districts: DataFrame, raw: DataFrame) -> DataFrame:
    """Per crawl: how many pages and ads survive each ingest step.

    Columns: landed_pages, usable_pages, quota_pages, ads (in quota pages),
    missing_keys, outside_districts, not_after_mark, to_append.  One pass over
    the crawl's pages; the raw mark is a scalar subquery.
    """
    landed = pages.groupBy("crawl_id").agg(F.count(F.lit(1)).alias("landed_pages"))
    walk = quota_walk(usable_pages(pages), runs)
    page_counts = walk.groupBy("crawl_id").agg(
        F.count(F.lit(1)).alias("usable_pages"), F.sum(F.col("kept").cast("bigint")).alias("quota_pages"))
    ads = explode_ads(walk.where("kept"), ["crawl_id"], decode_ad_text)
    typed = ads.select("crawl_id", *typed_ad_columns(F.col("ad")))
    typed = typed.withColumn("list_time", epoch_ms_to_local_date("list_time_ms", "UTC"))
    complete = F.lit(True)
    for k in REQUIRED_KEYS:
        complete = complete & F.col(k).isNotNull()
    listed = districts.select("region_v2", "area_v2", F.lit(True).alias("_listed")).distinct()
    mark = mark_column(raw)
    t = typed.join(listed, ["region_v2", "area_v2"], "left").select(
        "crawl_id", complete.alias("complete"), F.coalesce("_listed", F.lit(False)).alias("listed"),
        F.coalesce(F.col("list_time") > mark, F.lit(True)).alias("after"))
    ad_counts = t.groupBy("crawl_id").agg(
        F.count(F.lit(1)).alias("ads"),
        F.sum((~F.col("complete")).cast("bigint")).alias("missing_keys"),
        F.sum((F.col("complete") & ~F.col("listed")).cast("bigint")).alias("outside_districts"),
        F.sum((F.col("complete") & F.col("listed") & ~F.col("after")).cast("bigint")).alias("not_after_mark"),
        F.sum((F.col("complete") & F.col("listed") & F.col("after")).cast("bigint")).alias("to_append"))
    cols = ["usable_pages", "quota_pages", "ads", "missing_keys", "outside_districts", "not_after_mark", "to_append"]
    out = landed.join(page_counts, "crawl_id", "left").join(ad_counts, "crawl_id", "left")
    return out.select("crawl_id", "landed_pages", *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c) for c in cols])


def ingest_funnel(spark: SparkSession, base: str) -> DataFrame:
    """How many landed pages and ads each crawl loses at each ingest step."""
    t = ListingTables(spark, base)
    return funnel(t.ad_pages(), t.crawl_runs(), t.districts(), t.raw_ads())


def run_ingest(spark: SparkSession, pages: DataFrame, runs: DataFrame, districts: DataFrame,
               raw_path: str, raw: DataFrame | None = None, inclusive: bool = False,
               zone: str = "UTC", fmt: str = "parquet",
               quarantine_path: str | None = None) -> tuple[datetime.date | None, int]:
    """Append new typed ads to the raw table at ``raw_path``; return the mark used and rows appended.

    The mark is read once, before writing, and fixed as a literal, so the
    append never races with its own filter.  Rerunning over the same pages
    appends nothing (strict mode) or nothing new for the mark's day.  With
    ``quarantine_path``, pages that are not status 200 or not a JSON object
    with an ``ads`` array are appended there, payload included.
    """
    if quarantine_path:
        write_quarantine(pages, quarantine_path, fmt)
    mark = mark_value(raw) if raw is not None else None
    ads = typed_ads(pages, runs, districts, zone)
    new = on_or_after_mark_not_stored(ads, raw, mark) if (inclusive and raw is not None) else after_mark(ads, mark)
    if inclusive and raw is not None and mark is not None:
        # ads without an id never match a stored (ad_id, day) pair; on a rerun, skip those whose
        # whole row the mark's day already holds, so the rerun appends nothing new
        stored = raw.where((F.col("list_time") == F.lit(mark)) & F.col("ad_id").isNull()).select(*AD_COLUMNS).distinct()
        same = None
        for c in AD_COLUMNS:
            cond = new[c].eqNullSafe(stored[c])
            same = cond if same is None else same & cond
        new = new.join(stored, same, "left_anti")
    new = new.persist()
    try:
        n = new.count()
        if n:
            append_table(new.select(*AD_COLUMNS), raw_path, fmt, partition_by=["list_time"])
    finally:
        new.unpersist()
    return mark, n
