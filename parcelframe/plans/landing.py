"""Reports on landed API pages: decoding, quarantine, quota, coverage and health.

Every query reads the landed-pages table (and the crawl log or district list
where needed) and works per page or per (crawl, district).  Only the pages'
small numeric fields are carried through shuffles; ad texts are decoded
after pages are de-duplicated.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from parcelframe.functions.dates import epoch_ms_to_local_date, epoch_ms_to_utc_date, timestamp_utc_date
from parcelframe.functions.numeric import lenient_long
from parcelframe.operators.quota import page_plan, quota_walk
from parcelframe.schema import REQUIRED_KEYS
from parcelframe.sources.pages import (
    decode_ad_text,
    explode_ads,
    json_integers,
    number_decoder,
    payload_number,
    quarantine_reason,
    usable_pages,
    with_envelope,
)
from parcelframe.sources.sinks import append_table
from parcelframe.sources.tables import ListingTables


def decode_pages(pages: DataFrame) -> DataFrame:
    """One row per ad of every page whose body is a JSON object with an ``ads`` array.

    Any status counts and pages landed twice decode twice.  ``total``,
    ``ad_id`` and ``list_time_ms`` are taken only when they are JSON numbers
    (ids and times must be integer-valued).
    """
    env = (with_envelope(pages).where("usable_body")
           .select("crawl_id", "area_v2", "page", "fetched_at", payload_number("payload", "total").alias("total"),
                   F.col("body.ads").alias("ads")))
    ads = explode_ads(env, ["crawl_id", "area_v2", "page", "fetched_at", "total"],
                      number_decoder(["ad_id", "list_time"]))
    ad_id, list_time = json_integers(F.col("ad"), ["ad_id", "list_time"])
    return ads.select("crawl_id", "area_v2", "page", "fetched_at", F.col("position").cast("int"),
                      "total", ad_id.alias("ad_id"), list_time.alias("list_time_ms"))


def page_decode(spark: SparkSession, base: str) -> DataFrame:
    """One row per ad of every page whose body is a JSON object with an ``ads`` array.

    Reads the tables stored under ``base``.
    """
    return decode_pages(ListingTables(spark, base).ad_pages())


def quarantined_pages(pages: DataFrame, with_payload: bool = False) -> DataFrame:
    """Landed pages that cannot be ingested, with reason ``status`` or ``corrupt``."""
    cols = ["crawl_id", "area_v2", "page", "fetched_at", "http_status", "reason"]
    out = with_envelope(pages).withColumn("reason", quarantine_reason()).where(F.col("reason").isNotNull())
    return out.select(*cols, *(["payload"] if with_payload else []))


def landed_page_quarantine(spark: SparkSession, base: str) -> DataFrame:
    """Landed pages that cannot be ingested, with reason ``status`` or ``corrupt``.

    Reads the tables stored under ``base``.
    """
    return quarantined_pages(ListingTables(spark, base).ad_pages())


def write_quarantine(pages: DataFrame, side_table: str, fmt: str = "parquet") -> None:
    """Append quarantined pages, payload included, to a side table."""
    append_table(quarantined_pages(pages, with_payload=True), side_table, fmt)


def district_quota(spark: SparkSession, base: str) -> DataFrame:
    """Usable pages of each crawl and district that fall within the quota."""
    t = ListingTables(spark, base)
    walk = quota_walk(usable_pages(t.ad_pages()), t.crawl_runs())
    return walk.where("kept").select("crawl_id", "area_v2", "page", F.col("n_ads").cast("int").alias("ads"),
                                     "running_ads")


def _first_pages(pages: DataFrame, runs: DataFrame, districts: DataFrame) -> DataFrame:
    """Usable page 1 of each crawl and configured district, with the crawl's quota and page size."""
    return (usable_pages(pages).where("page = 1")
            .join(runs.select("crawl_id", "region_v2", "quota", "page_size"), "crawl_id")
            .join(districts.select("region_v2", "area_v2"), ["region_v2", "area_v2"], "left_semi"))


def page_requests(spark: SparkSession, base: str) -> DataFrame:
    """Page requests each crawl and district needs, planned from the total on page 1."""
    t = ListingTables(spark, base)
    first = _first_pages(t.ad_pages(), t.crawl_runs(), t.districts()).where("n_ads > 0")
    return page_plan(first)


def resume_requests(pages: DataFrame, runs: DataFrame, districts: DataFrame) -> DataFrame:
    """Page requests still needed to finish stopped crawls.

    For each stopped crawl and each district of its region: page 1 when no
    usable page 1 landed; nothing when the landed pages already reached the
    quota, hold an empty page, or the total is 0; otherwise every planned page
    that has no usable landed copy.
    """
    stopped = runs.where(F.col("status") == "stopped").select("crawl_id", "region_v2", "quota", "page_size")
    targets = stopped.join(districts.select("region_v2", "area_v2"), "region_v2")
    landed = usable_pages(pages).join(stopped.select("crawl_id"), "crawl_id", "left_semi")
    state = landed.groupBy("crawl_id", "area_v2").agg(
        F.max(F.when(F.col("page") == 1, F.col("total"))).alias("total"),
        F.max((F.col("page") == 1).cast("int")).alias("has_first"),
        F.sum(F.col("n_ads").cast("bigint")).alias("ads"),
        F.max((F.col("n_ads") == 0).cast("int")).alias("has_empty"),
    )
    t = targets.join(state, ["crawl_id", "area_v2"], "left")
    missing_first = (t.where(F.coalesce(F.col("has_first"), F.lit(0)) == 0)
                     .select("crawl_id", "area_v2", F.lit(1).alias("page"), F.lit(0).alias("page_offset"),
                             F.col("page_size").cast("int").alias("page_limit")))
    target = F.least(F.col("total"), F.col("quota").cast("bigint"))
    open_ = t.where((F.col("has_first") == 1) & (F.col("has_empty") == 0)
                    & ~F.coalesce(F.col("ads") >= target, F.lit(False))
                    & F.coalesce(F.col("total") != 0, F.lit(True)))
    planned = page_plan(open_.select("crawl_id", "area_v2", "total", "quota", "page_size"))
    rest = planned.join(landed.select("crawl_id", "area_v2", "page"), ["crawl_id", "area_v2", "page"], "left_anti")
    return missing_first.select(*rest.columns).unionByName(rest)


def crawl_resume_requests(spark: SparkSession, base: str) -> DataFrame:
    """Page requests still needed to finish stopped crawls, from the tables stored under ``base``."""
    t = ListingTables(spark, base)
    return resume_requests(t.ad_pages(), t.crawl_runs(), t.districts())


def rejected_ads(pages: DataFrame) -> DataFrame:
    """Ads of usable pages that lack a required key, with the missing keys in order."""
    both = lambda x: F.struct(decode_ad_text(x).alias("t"), number_decoder(["ad_id"])(x).alias("n"))
    ads = explode_ads(usable_pages(pages), ["crawl_id", "area_v2", "page"], both)
    ad = F.col("ad.t")
    miss = [F.when(lenient_long(ad[k]).isNull(), F.lit(k)) for k in REQUIRED_KEYS]
    (ad_id,) = json_integers(F.col("ad.n"), ["ad_id"])
    out = ads.select("crawl_id", "area_v2", "page", F.col("position").cast("int"),
                     ad_id.alias("ad_id"), F.concat_ws(",", *miss).alias("missing"))
    return out.where(F.col("missing") != "")


def require_keys_rejects(spark: SparkSession, base: str) -> DataFrame:
    """Ads of usable pages that lack a required key, with the missing keys in order.

    Reads the tables stored under ``base``.
    """
    return rejected_ads(ListingTables(spark, base).ad_pages())


def listing_days(pages: DataFrame, zone: str = "Asia/Ho_Chi_Minh") -> DataFrame:
    """Each page ad's epoch-ms list_time as its UTC day and its day in ``zone``."""
    ads = explode_ads(usable_pages(pages), ["crawl_id"], number_decoder(["ad_id", "list_time"]))
    ad_id, ms = json_integers(F.col("ad"), ["ad_id", "list_time"])
    typed = ads.select(ad_id.alias("ad_id"), ms.alias("list_time_ms")).where("list_time_ms IS NOT NULL")
    return typed.select("ad_id", "list_time_ms",
                        epoch_ms_to_utc_date("list_time_ms").alias("utc_day"),
                        epoch_ms_to_local_date("list_time_ms", zone).alias("local_day"))


def listing_day_in_zone(spark: SparkSession, base: str) -> DataFrame:
    """Each page ad's epoch-ms list_time as its UTC day and its day in ``zone``.

    Reads the tables stored under ``base``.
    """
    return listing_days(ListingTables(spark, base).ad_pages())


def lateness_report(pages: DataFrame) -> DataFrame:
    """Ads per requested district and lateness bucket (fetch day minus listing day)."""
    ads = explode_ads(usable_pages(pages), ["area_v2", "fetched_at"], number_decoder(["list_time"]))
    (ms,) = json_integers(F.col("ad"), ["list_time"])
    late = (ads.select("area_v2", (F.datediff(timestamp_utc_date("fetched_at"), epoch_ms_to_utc_date(ms))).alias("d"))
            .where(F.col("d").isNotNull()))
    bucket = (F.when(F.col("d") < 0, "future").when(F.col("d") == 0, "0").when(F.col("d") == 1, "1")
              .when(F.col("d") <= 6, "2-6").when(F.col("d") <= 29, "7-29").otherwise("30+"))
    return late.groupBy("area_v2", bucket.alias("bucket")).agg(F.count(F.lit(1)).alias("ads"))


def late_ad_report(spark: SparkSession, base: str) -> DataFrame:
    """Ads per requested district and lateness bucket (fetch day minus listing day).

    Reads the tables stored under ``base``.
    """
    return lateness_report(ListingTables(spark, base).ad_pages())


def presence(pages: DataFrame) -> DataFrame:
    """Per ad id seen in usable pages: crawls, first and last fetch, districts, versions."""
    ads = explode_ads(usable_pages(pages), ["crawl_id", "area_v2", "fetched_at"], number_decoder(["ad_id", "list_time"]))
    ad_id, ms = json_integers(F.col("ad"), ["ad_id", "list_time"])
    seen = ads.select(ad_id.alias("ad_id"), ms.alias("list_time_ms"), "crawl_id", "area_v2", "fetched_at") \
              .where("ad_id IS NOT NULL")
    return seen.groupBy("ad_id").agg(
        F.countDistinct("crawl_id").alias("crawls"),
        F.min("fetched_at").alias("first_fetched"),
        F.max("fetched_at").alias("last_fetched"),
        F.countDistinct("area_v2").alias("districts"),
        F.countDistinct("list_time_ms").alias("versions"),
    )


def ad_crawl_presence(spark: SparkSession, base: str) -> DataFrame:
    """Per ad id seen in usable pages: crawls, first and last fetch, districts, versions.

    Reads the tables stored under ``base``.
    """
    return presence(ListingTables(spark, base).ad_pages())


def coverage(pages: DataFrame, runs: DataFrame) -> DataFrame:
    """Per crawl and district: usable pages and ads landed against the claimed total and quota."""
    landed = pages.select("crawl_id", "area_v2").distinct()
    up = usable_pages(pages)
    agg = up.groupBy("crawl_id", "area_v2").agg(
        F.count(F.lit(1)).alias("pages_landed"),
        F.sum(F.col("n_ads").cast("bigint")).alias("ads_landed"),
        F.max(F.when(F.col("page") == 1, F.col("total"))).alias("claimed_total"),
    )
    out = (landed.join(agg, ["crawl_id", "area_v2"], "left")
           .join(runs.select("crawl_id", "quota"), "crawl_id", "left"))
    return out.select(
        "crawl_id", "area_v2",
        F.coalesce("pages_landed", F.lit(0)).cast("bigint").alias("pages_landed"),
        F.coalesce("ads_landed", F.lit(0)).cast("bigint").alias("ads_landed"),
        "claimed_total",
        F.when(F.col("claimed_total").isNotNull(),
               F.coalesce("ads_landed", F.lit(0)) >= F.least(F.col("claimed_total"), F.col("quota").cast("bigint")))
        .alias("quota_reached"),
    )


def crawl_coverage(spark: SparkSession, base: str) -> DataFrame:
    """Per crawl and district: usable pages and ads landed against the claimed total and quota.

    Reads the tables stored under ``base``.
    """
    t = ListingTables(spark, base)
    return coverage(t.ad_pages(), t.crawl_runs())


def run_health(pages: DataFrame, runs: DataFrame) -> DataFrame:
    """One row per crawl run: pages, failed pages, districts reached and duration."""
    env = with_envelope(pages.select("crawl_id", "area_v2", "http_status", "payload"))
    per = env.groupBy("crawl_id").agg(
        F.count(F.lit(1)).alias("pages"),
        F.sum(quarantine_reason().isNotNull().cast("bigint")).alias("error_pages"),
        F.countDistinct("area_v2").alias("districts"),
    )
    dur = (F.unix_micros("finished_at") - F.unix_micros("started_at")) / 1e6
    return (runs.join(per, "crawl_id", "left")
            .select("crawl_id", "status",
                    F.coalesce("pages", F.lit(0)).cast("bigint").alias("pages"),
                    F.coalesce("error_pages", F.lit(0)).cast("bigint").alias("error_pages"),
                    F.coalesce("districts", F.lit(0)).cast("bigint").alias("districts"),
                    dur.cast("double").alias("duration_s")))


def crawl_run_health(spark: SparkSession, base: str) -> DataFrame:
    """One row per crawl run: pages, failed pages, districts reached and duration.

    Reads the tables stored under ``base``.
    """
    t = ListingTables(spark, base)
    return run_health(t.ad_pages(), t.crawl_runs())


def error_rates(pages: DataFrame) -> DataFrame:
    """Landed pages per UTC fetch day, status and body usability."""
    env = with_envelope(pages.select("fetched_at", "http_status", "payload"))
    return env.groupBy(timestamp_utc_date("fetched_at").alias("fetch_day"), "http_status",
                       F.col("usable_body").alias("usable")).agg(F.count(F.lit(1)).alias("pages"))


def page_error_rates(spark: SparkSession, base: str) -> DataFrame:
    """Landed pages per UTC fetch day, status and body usability, from the tables stored under ``base``."""
    return error_rates(ListingTables(spark, base).ad_pages())


def listing_totals(pages: DataFrame) -> DataFrame:
    """The API's reported ad total per district and UTC day, from the day's latest page 1."""
    firsts = usable_pages(pages).where("page = 1").withColumn("fetch_day", timestamp_utc_date("fetched_at"))
    return firsts.groupBy("area_v2", "fetch_day").agg(
        F.max(F.struct("fetched_at", "total"))["total"].alias("reported_total"),
        F.count(F.lit(1)).alias("fetches"),
    )


def district_listing_totals(spark: SparkSession, base: str) -> DataFrame:
    """The API's reported ad total per district and UTC day, from the day's latest page 1.

    Reads the tables stored under ``base``.
    """
    return listing_totals(ListingTables(spark, base).ad_pages())


def duplicate_fetches(pages: DataFrame) -> DataFrame:
    """Pages that one crawl fetched more than once: how often, how many failed and whether the body changed."""
    env = with_envelope(pages.select("crawl_id", "area_v2", "page", "fetched_at", "http_status", "payload"))
    # equal bodies are counted in the scan's task already, so few of them are shuffled
    bodies = env.groupBy("crawl_id", "area_v2", "page", "payload").agg(
        F.count(F.lit(1)).alias("n"), F.sum(quarantine_reason().isNotNull().cast("bigint")).alias("bad"),
        F.min("fetched_at").alias("first"), F.max("fetched_at").alias("last"))
    return (bodies.groupBy("crawl_id", "area_v2", "page")
            .agg(F.sum("n").alias("fetches"), F.sum("bad").alias("unusable_fetches"), F.count("payload").alias("bodies"),
                 (F.count("payload") > 1).alias("body_changed"),
                 F.min("first").alias("first_fetched"), F.max("last").alias("last_fetched"))
            .where("fetches > 1"))


def crawl_duplicate_fetches(spark: SparkSession, base: str) -> DataFrame:
    """Pages that one crawl fetched more than once, from the tables stored under ``base``."""
    return duplicate_fetches(ListingTables(spark, base).ad_pages())
