"""Per-district paging rules: the quota walk and page-request planning."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def quota_walk(pages: DataFrame, runs: DataFrame) -> DataFrame:
    """Mark which usable pages of each crawl and district fall within the quota.

    ``pages`` holds one usable page per (crawl_id, area_v2, page) with
    ``n_ads`` and ``total``.  Walking pages in ascending order, a page is kept
    while no earlier page brought the running ad count to ``min(total, quota)``
    (total read from each page) and no page so far was empty.  The page that
    reaches the quota is kept whole.  Adds ``running_ads``, ``target``,
    ``reached`` and ``kept``; the window is per district, a handful of pages.
    """
    w = Window.partitionBy("crawl_id", "area_v2").orderBy("page")
    upto = w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    before = w.rowsBetween(Window.unboundedPreceding, -1)
    q = pages.join(runs.select("crawl_id", "quota", "page_size"), "crawl_id", "left")
    q = (q.withColumn("target", F.least(F.col("total"), F.col("quota").cast("bigint")))
         .withColumn("running_ads", F.sum(F.col("n_ads").cast("bigint")).over(upto))
         .withColumn("empty_seen", F.max((F.col("n_ads") == 0).cast("int")).over(upto))
         .withColumn("reached", F.coalesce(F.col("running_ads") >= F.col("target"), F.lit(False))))
    return (q.withColumn("reached_before", F.coalesce(F.max(F.col("reached").cast("int")).over(before), F.lit(0)))
            .withColumn("kept", (F.col("empty_seen") == 0) & (F.col("reached_before") == 0)))


def page_plan(first_pages: DataFrame) -> DataFrame:
    """Expand (crawl_id, area_v2, total, quota, page_size) into one row per page to request.

    Pages run from 1 to ``ceil(min(total, quota) / page_size)``.
    """
    n = F.ceil(F.least(F.col("total"), F.col("quota").cast("bigint")) / F.col("page_size"))
    return (first_pages.withColumn("n_pages", n.cast("int"))
            .where(F.col("n_pages") >= 1)
            .select("crawl_id", "area_v2", "page_size",
                    F.explode(F.sequence(F.lit(1), F.col("n_pages"))).alias("page"))
            .select("crawl_id", "area_v2", F.col("page").cast("int").alias("page"),
                    (F.col("page_size") * (F.col("page") - 1)).cast("int").alias("page_offset"),
                    F.col("page_size").cast("int").alias("page_limit")))
