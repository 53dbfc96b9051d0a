"""Live crawl health: pages and failed pages per district in hourly fetch-time windows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from parcelframe.schema import AD_PAGES_SCHEMA
from parcelframe.session import scratch_path
from parcelframe.sources.pages import quarantine_reason, with_envelope
from parcelframe.sources.tables import ListingTables
from parcelframe.streaming.common import file_stream, run_available, upsert_by_partition, written_rows


def hourly_health(pages: DataFrame) -> DataFrame:
    """Streaming aggregate of pages and error pages per (district, hour of fetch).

    No watermark: late pages still update their window, so state keeps every
    window (hours x districts, bounded by the calendar, not by page volume).
    """
    env = with_envelope(pages.select("area_v2", "fetched_at", "http_status", "payload"))
    return (env.groupBy("area_v2", F.window("fetched_at", "1 hour").alias("w"))
            .agg(F.count(F.lit(1)).alias("pages"),
                 F.sum(quarantine_reason().isNotNull().cast("bigint")).alias("error_pages"))
            .select("area_v2", F.col("w.start").alias("window_start"), "pages", "error_pages"))


def start_page_health(spark: SparkSession, pages_path: str, target: str, checkpoint: str,
                      available_now: bool = True, fmt: str = "parquet"):
    """Run the health stream; each micro-batch upserts its updated windows into ``target``."""
    stream = hourly_health(file_stream(spark, pages_path, AD_PAGES_SCHEMA, fmt))

    def sink(batch: DataFrame, epoch_id: int) -> None:
        upsert_by_partition(batch.withColumn("fetch_day", F.to_date("window_start")), target,
                            ["area_v2", "window_start"], "fetch_day", fmt)

    writer = stream.writeStream.outputMode("update").foreachBatch(sink)
    if available_now:
        return run_available(writer, checkpoint)
    return writer.option("checkpointLocation", checkpoint).start()


def stream_page_health(spark: SparkSession, base: str) -> DataFrame:
    """Consume the landed pages as a stream and return the final health table."""
    root = scratch_path(spark, "page_health")
    pages_path = ListingTables(spark, base).path("ad_pages")
    start_page_health(spark, pages_path, f"{root}/table", f"{root}/checkpoint")
    schema = hourly_health(spark.createDataFrame([], AD_PAGES_SCHEMA)).schema
    return written_rows(spark, f"{root}/table", schema).select("area_v2", "window_start", "pages", "error_pages")
