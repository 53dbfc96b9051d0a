"""The crawl job: land the listing API's pages for every configured district."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.datasource import DataSource

from parcelframe.operators.marks import mark_column
from parcelframe.operators.quota import quota_walk
from parcelframe.plans.ingest import after_mark, run_ingest, typed_ads
from parcelframe.plans.landing import resume_requests
from parcelframe.schema import RAW_PREVIEW_COLUMNS
from parcelframe.sources.listing_api import ListingApiSource
from parcelframe.sources.pages import is_usable, usable_pages, with_envelope
from parcelframe.sources.sinks import append_table
from parcelframe.sources.tables import ListingTables
from parcelframe.streaming.common import exists


def crawl_pages(spark: SparkSession, districts: DataFrame, crawl_id: int, region: int, page_size: int, quota: int,
                options: dict[str, str], source: type[DataSource] = ListingApiSource) -> DataFrame:
    """Landed pages of one crawl; districts are fetched in parallel, one partition each.

    ``districts`` is the configured district list (a small dimension); its
    codes become the partitions of ``source``.
    """
    spark.dataSource.register(source)
    codes = [str(r["area_v2"]) for r in districts.where(F.col("region_v2") == region).select("area_v2").collect()]
    return (spark.read.format(source.name())
            .option("districts", ",".join(sorted(codes))).option("region", str(region))
            .option("crawl_id", str(crawl_id)).option("page_size", str(page_size)).option("quota", str(quota))
            .options(**options).load())


def run_crawl(spark: SparkSession, districts: DataFrame, landed_path: str, crawl_id: int, region: int = 13000,
              page_size: int = 20, quota: int = 200, base_url: str = "", pause_s: float = 5.0) -> None:
    """Crawl the live API over HTTP and append the bodies to the landed-pages table."""
    pages = crawl_pages(spark, districts, crawl_id, region, page_size, quota,
                        {"base_url": base_url, "pause_s": str(pause_s)})
    append_table(pages, landed_path)


def run_crawl_and_ingest(spark: SparkSession, tables: ListingTables, landed_path: str, raw_path: str,
                         quarantine_path: str, crawl_id: int, region: int = 13000, page_size: int = 20,
                         quota: int = 200, options: dict[str, str] | None = None,
                         source: type[DataSource] = ListingApiSource) -> int:
    """The ingest job: land one crawl's pages, then append its new ads to the raw table.

    Pages are landed first (so a failed ingest never loses fetched bodies),
    then read back and ingested with the raw mark read once before writing;
    unusable pages go to the quarantine table.  Returns the rows appended.
    """
    opts = {"pause_s": "5", **(options or {})}
    append_table(crawl_pages(spark, tables.districts(), crawl_id, region, page_size, quota, opts, source), landed_path)
    pages = spark.read.parquet(landed_path).where(F.col("crawl_id") == crawl_id)
    runs = spark.createDataFrame([(crawl_id, region, page_size, quota)],
                                 "crawl_id bigint, region_v2 bigint, page_size int, quota int")
    raw = spark.read.parquet(raw_path) if exists(spark, raw_path) else None  # without a raw table everything loads
    return run_ingest(spark, pages, runs, tables.districts(), raw_path, raw=raw, quarantine_path=quarantine_path)[1]


def run_resume(spark: SparkSession, tables: ListingTables, landed_path: str, crawl_id: int,
               options: dict[str, str] | None = None, source: type[DataSource] = ListingApiSource) -> int:
    """Resume a stopped crawl: fetch only the pages it still needs and land them under its crawl id.

    Pages already landed usable are not fetched again.  Returns the number of
    pages fetched.  The request list is bounded by districts times quota pages.
    """
    run = tables.crawl_runs().where(F.col("crawl_id") == crawl_id).first()
    todo = (resume_requests(spark.read.parquet(landed_path), tables.crawl_runs(), tables.districts())
            .where(F.col("crawl_id") == crawl_id).select("area_v2", "page").collect())
    if not todo:
        return 0
    spec = ",".join(f"{r['area_v2']}:{r['page']}" for r in todo)
    opts = {"pause_s": "5", **(options or {})}
    spark.dataSource.register(source)
    pages = (spark.read.format(source.name()).option("pages", spec).option("region", str(run["region_v2"]))
             .option("crawl_id", str(crawl_id)).option("page_size", str(run["page_size"])).options(**opts).load())
    append_table(pages, landed_path)
    return len(todo)


def latest_answers(pages: DataFrame, districts: DataFrame, crawl_id: int) -> DataFrame:
    """What the API last answered for each page of the configured districts, as pages of one new crawl.

    Only usable answers count.  A district's pages end before the first page
    number that was never answered, as paging would.
    """
    usable = (with_envelope(pages).where(is_usable() & (F.col("page") >= 1))
              .join(districts.select("area_v2"), "area_v2", "left_semi"))
    latest = usable.groupBy("area_v2", "page").agg(
        F.max_by(F.struct("fetched_at", "http_status", "payload"), F.struct("fetched_at", "crawl_id")).alias("answer"))
    in_order = Window.partitionBy("area_v2").orderBy("page")
    return (latest.withColumn("place", F.row_number().over(in_order)).where("place = page")
            .select(F.lit(crawl_id).cast("bigint").alias("crawl_id"), "area_v2", "page", "answer.*"))


def crawl_and_ingest(spark: SparkSession, base: str, quota: int = 200, page_size: int = 20) -> DataFrame:
    """Rows that a crawl of every configured district appends to the raw table, given the API's last answers.

    Replays the landed pages under ``base``; :func:`run_crawl_and_ingest` does
    the same against the live API.
    """
    t = ListingTables(spark, base)
    run = spark.createDataFrame([(0, page_size, quota)], "crawl_id bigint, page_size int, quota int")
    ads = typed_ads(latest_answers(t.ad_pages(), t.districts(), 0), run, t.districts())
    mark = mark_column(t.raw_ads()) if exists(spark, t.path("raw_ads")) else None
    return after_mark(ads, mark).select(*RAW_PREVIEW_COLUMNS)


def crawl_listing_api(spark: SparkSession, base: str) -> DataFrame:
    """The page bodies that the most recent crawl lands when the API answers as it did then."""
    t = ListingTables(spark, base)
    runs = t.crawl_runs()
    latest = runs.select(F.max(F.struct("started_at", "crawl_id"))["crawl_id"]).scalar()
    run = runs.where(F.col("crawl_id") == latest)
    districts = t.districts().join(run.select("region_v2"), "region_v2", "left_semi")
    answers = latest_answers(t.ad_pages().where(F.col("crawl_id") == latest), districts, 0).withColumn("crawl_id", latest)
    kept = quota_walk(usable_pages(answers), run).where("kept").select("area_v2", "page")
    return answers.join(kept, ["area_v2", "page"], "left_semi").select(
        "crawl_id", "area_v2", "page", "fetched_at", "http_status", "payload")
