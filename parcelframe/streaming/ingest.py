"""Continuous ingest of landed pages into the raw table, exactly once.

Each micro-batch:

1. stages its pages (partitioned by crawl and ``_batch=<epoch>``, overwritten
   on replay) and appends its unusable pages to a quarantine table by batch;
2. recomputes the typed, in-quota ads of the (crawl, district) groups it
   touched from all staged pages of those groups, replacing those groups'
   rows in the candidates, which are partitioned by day and crawl;
3. rewrites the raw table's days that those candidates touch, after the
   mark fixed when the stream first started: per non-null (ad_id, list_time)
   the ad from the latest fetch (then crawl, page, position) wins, and ads
   without an id all stay.  Rows of those days that other jobs wrote stay too,
   unless the stream has the same ad and day.  A day left without ads (a re-fetched page can
   shorten a district's walk) has its partition overwritten with no rows.

Every step is a deterministic function of the staged pages, so replaying a
batch after a failure, or stopping and restarting, gives the same table.
Only days after the start mark are ever rewritten.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from parcelframe.operators.marks import mark_value
from parcelframe.plans.ingest import typed_ads
from parcelframe.plans.landing import quarantined_pages
from parcelframe.schema import AD_COLUMNS, AD_PAGES_SCHEMA, RAW_PREVIEW_COLUMNS, RAW_SCHEMA
from parcelframe.session import ensure_checkpoint_dir, scratch_path
from parcelframe.sources.sinks import overwrite_partitions
from parcelframe.sources.tables import ListingTables
from parcelframe.streaming.common import exists, file_stream, run_available, written_rows

GROUP = ["crawl_id", "area_v2"]


def _start_mark(spark: SparkSession, raw: DataFrame, state_dir: str):
    """The raw mark at the stream's first start, remembered in the stream's state folder."""
    path = f"{state_dir}/start_mark"
    if exists(spark, path):
        return spark.read.parquet(path).first()["mark"]
    mark = mark_value(raw)
    spark.createDataFrame([(mark,)], "mark date").coalesce(1).write.mode("overwrite").parquet(path)
    return mark


def winners(candidates: DataFrame) -> DataFrame:
    """One row per non-null (ad_id, list_time): the latest fetch, then crawl, page, position."""
    w = Window.partitionBy("ad_id", "list_time").orderBy(
        F.col("fetched_at").desc(), F.col("crawl_id").desc(), F.col("page").desc(), F.col("position").desc())
    keyed = candidates.where(F.col("ad_id").isNotNull()).withColumn("_r", F.row_number().over(w)).where("_r = 1")
    return keyed.drop("_r").unionByName(candidates.where(F.col("ad_id").isNull()))


def not_among(stored: DataFrame, ours: DataFrame) -> DataFrame:
    """Rows of ``stored`` whose ad and day ``ours`` lacks; ads without an id are told apart by all their columns."""
    name = F.coalesce(F.col("ad_id").cast("string"), F.sha2(F.to_json(F.struct(*AD_COLUMNS)), 256)).alias("_ad")
    known = ours.select("list_time", name).distinct()
    return stored.select(*AD_COLUMNS, name).join(known, ["list_time", "_ad"], "left_anti").select(*AD_COLUMNS)


def of_days(spark: SparkSession, path: str, days: list, schema: StructType, fmt: str = "parquet") -> DataFrame:
    """Rows of a table partitioned by ``list_time`` on the given days; other days' files are not opened."""
    return spark.read.format(fmt).schema(schema).load(path).where(F.col("list_time").isin(days))


def start_ingest(spark: SparkSession, pages_path: str, runs: DataFrame, districts: DataFrame, raw: DataFrame,
                 raw_target: str, state_dir: str, available_now: bool = True, fmt: str = "parquet",
                 max_files_per_trigger: int | None = None):
    """Run the continuous ingest; ``raw_target`` receives the new days partitioned by ``list_time``."""
    ensure_checkpoint_dir(spark)
    mark = _start_mark(spark, raw, state_dir)
    staged, cand, quarantine = f"{state_dir}/staged", f"{state_dir}/candidates", f"{state_dir}/quarantine"
    runs = runs.select("crawl_id", "quota", "page_size", "region_v2")
    districts = districts.select("region_v2", "area_v2")

    def sink(batch: DataFrame, epoch_id: int) -> None:
        s = batch.sparkSession
        b = batch.withColumn("_batch", F.lit(epoch_id)).checkpoint()
        if b.isEmpty():
            return
        overwrite_partitions(b, staged, ["crawl_id", "_batch"], fmt)
        overwrite_partitions(quarantined_pages(b, with_payload=True).withColumn("_batch", F.lit(epoch_id)),
                             quarantine, ["_batch"], fmt)
        groups = b.select(*GROUP).distinct()
        crawls = [r["crawl_id"] for r in groups.select("crawl_id").distinct().collect()]
        pages = (s.read.format(fmt).load(staged).where(F.col("crawl_id").isin(crawls)).drop("_batch")
                 .withColumn("crawl_id", F.col("crawl_id").cast("bigint")).join(groups, GROUP, "left_semi"))
        fresh = typed_ads(pages, runs, districts, keep_origin=True)
        if mark is not None:
            fresh = fresh.where(F.col("list_time") > F.lit(mark))
        fresh = (fresh.where(F.col("list_time").isNotNull())
                 .withColumns({"g_crawl": F.col("crawl_id"), "g_area": F.col("page_area_v2")}).checkpoint())
        part, before, kept = ["list_time", "g_crawl"], fresh.limit(0), fresh.limit(0)
        if exists(s, cand):  # what the touched crawls held so far, in the touched groups and beside them
            held = s.read.format(fmt).schema(fresh.schema).load(cand).where(F.col("g_crawl").isin(crawls))
            keys = groups.toDF("g_crawl", "g_area")
            before = held.join(keys, ["g_crawl", "g_area"], "left_semi").select(*fresh.columns).checkpoint()
            kept = held.join(keys, ["g_crawl", "g_area"], "left_anti").select(*fresh.columns)
        touched = fresh.select(*part).unionByName(before.select(*part)).distinct().checkpoint()
        days = [r["list_time"] for r in touched.select("list_time").distinct().collect()]
        if not days:
            return
        now = fresh.unionByName(kept.join(touched, part, "left_semi").select(*fresh.columns)).checkpoint()
        overwrite_partitions(now, cand, part, fmt)
        # a partition whose pages no longer yield ads is emptied
        for g in touched.join(now.select(*part).distinct(), part, "left_anti").collect():
            (now.limit(0).drop(*part).write.format(fmt).mode("overwrite")
             .save(f"{cand}/list_time={g['list_time'].isoformat()}/g_crawl={g['g_crawl']}"))
        all_cand = of_days(s, cand, days, fresh.schema, fmt)
        rows = winners(all_cand).select(*AD_COLUMNS)
        if exists(s, raw_target):
            ours = all_cand.select(*AD_COLUMNS).unionByName(before.select(*AD_COLUMNS))
            rows = rows.unionByName(not_among(of_days(s, raw_target, days, RAW_SCHEMA, fmt), ours))
        rows = rows.checkpoint()
        overwrite_partitions(rows, raw_target, ["list_time"], fmt)
        # a day whose ads were all retracted (a re-fetched page shortened its district's walk)
        # gets its partition overwritten with no rows
        filled = {r["list_time"] for r in rows.select("list_time").distinct().collect()}
        empty = rows.limit(0).drop("list_time")
        for day in set(days) - filled:
            empty.write.format(fmt).mode("overwrite").save(f"{raw_target}/list_time={day.isoformat()}")

    stream = file_stream(spark, pages_path, AD_PAGES_SCHEMA, fmt, max_files_per_trigger)
    writer = stream.writeStream.foreachBatch(sink)
    if available_now:
        return run_available(writer, f"{state_dir}/checkpoint")
    return writer.option("checkpointLocation", f"{state_dir}/checkpoint").start()


def stream_ingest_pages(spark: SparkSession, base: str) -> DataFrame:
    """Ingest the landed pages as a stream into a fresh raw folder and return the appended rows."""
    t = ListingTables(spark, base)
    root = scratch_path(spark, "stream_ingest")
    start_ingest(spark, t.path("ad_pages"), t.crawl_runs(), t.districts(), t.raw_ads(), f"{root}/raw", root)
    return written_rows(spark, f"{root}/raw", RAW_SCHEMA).select(*RAW_PREVIEW_COLUMNS)
