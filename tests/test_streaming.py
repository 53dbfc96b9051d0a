"""Streaming jobs: results equal the batch plans, and restarts neither lose nor repeat rows."""

from __future__ import annotations

import datetime
import os

import pyarrow.parquet as pq
from pyspark.sql import functions as F

from parcelframe.plans import ingest, refresh
from parcelframe.schema import AD_COLUMNS, RAW_PREVIEW_COLUMNS, RAW_SCHEMA
from parcelframe.sources.sinks import append_table
from parcelframe.sources.tables import ListingTables
from parcelframe.streaming import daily_summary, page_health
from parcelframe.streaming import ingest as stream_ingest
from tests.conftest import data_dir
from tests.pages_fixture import ad, districts_df, page_body, pages_df, runs_df


def split_copy(src: str, folder: str, parts: int) -> None:
    """Copy a parquet table into ``parts`` files so a stream sees several arrivals."""
    t = pq.read_table(src)
    step = -(-t.num_rows // parts)
    for i in range(parts):
        pq.write_table(t.slice(i * step, step), f"{folder}/part-{i:03d}.parquet")


def test_stream_summary_equals_batch_after_restart(spark, scratch):
    base = data_dir("odd")
    src = f"{scratch}/raw_in"
    os.makedirs(src)
    split_copy(f"{base}/raw_ads.parquet", src, 4)
    target, ckpt = f"{scratch}/summary", f"{scratch}/ckpt"
    daily_summary.start_daily_summary(spark, src, target, ckpt)
    first = spark.read.parquet(target).count()
    # new rows arrive after a restart: the same table again, so every count doubles
    for name in sorted(os.listdir(src)):
        if name.endswith(".parquet"):
            pq.write_table(pq.read_table(f"{src}/{name}"), f"{src}/again-{name}")
    daily_summary.start_daily_summary(spark, src, target, ckpt)  # restart from the checkpoint
    out = spark.read.parquet(target)
    full = refresh.daily_summary_full_history(spark, base)
    assert out.count() == first == full.count()
    doubled = full.withColumn("number_list", F.col("number_list") * 2)
    assert out.select(*doubled.columns).exceptAll(doubled).count() == 0


def test_stream_page_health_counts_every_page(spark):
    base = data_dir("sf0.01")
    out = page_health.stream_page_health(spark, base)
    pages = spark.read.parquet(f"{base}/ad_pages.parquet")
    assert out.agg(F.sum("pages")).first()[0] == pages.count()
    assert out.select("area_v2", "window_start").distinct().count() == out.count()


def test_stream_ingest_matches_batch_and_survives_restart(spark, scratch):
    base = data_dir("odd")
    t = ListingTables(spark, base)
    pages_dir = f"{scratch}/pages"
    os.makedirs(pages_dir)
    split_copy(t.path("ad_pages"), pages_dir, 3)
    state, raw_out = f"{scratch}/state", f"{scratch}/raw"
    # another job has rows on the days that the stream will write, one of them without an id
    ads = ingest.typed_ads(t.ad_pages(), t.crawl_runs(), t.districts(), keep_origin=True)
    day = ads.agg(F.max("list_time")).first()[0]
    foreign = t.raw_ads().limit(2).withColumn("list_time", F.lit(day)).withColumn(
        "ad_id", F.when(F.monotonically_increasing_id() == 0, F.lit(-1)).cast("long"))
    append_table(foreign.select(*AD_COLUMNS), raw_out, partition_by=["list_time"])
    foreign = spark.read.parquet(raw_out).select(*RAW_PREVIEW_COLUMNS).collect()
    files = sorted(os.listdir(pages_dir))
    hidden = f"{scratch}/later"
    os.makedirs(hidden)
    os.replace(f"{pages_dir}/{files[-1]}", f"{hidden}/{files[-1]}")
    stream_ingest.start_ingest(spark, pages_dir, t.crawl_runs(), t.districts(), t.raw_ads(), raw_out, state,
                               max_files_per_trigger=1)
    os.replace(f"{hidden}/{files[-1]}", f"{pages_dir}/{files[-1]}")
    stream_ingest.start_ingest(spark, pages_dir, t.crawl_runs(), t.districts(), t.raw_ads(), raw_out, state,
                               max_files_per_trigger=1)
    got = spark.read.parquet(raw_out).select(*RAW_PREVIEW_COLUMNS)
    expected = stream_ingest.winners(ingest.after_mark(ads, ingest.mark_value(t.raw_ads()))).select(*RAW_PREVIEW_COLUMNS)
    assert len(foreign) == 2
    expected = expected.unionByName(spark.createDataFrame(foreign, expected.schema))
    assert got.count() == expected.count()
    assert got.exceptAll(expected).count() == 0 and expected.exceptAll(got).count() == 0


def test_a_batch_opens_only_the_days_it_touches(spark, scratch):
    days = [datetime.date(2026, 1, d) for d in range(1, 11)]
    df = spark.createDataFrame([(i, d) for i, d in enumerate(days)], "ad_id long, list_time date")
    append_table(df, f"{scratch}/t", partition_by=["list_time"])
    for day in days[2:]:  # reading one of these files would fail
        for name in os.listdir(f"{scratch}/t/list_time={day}"):
            if name.endswith(".parquet"):
                with open(f"{scratch}/t/list_time={day}/{name}", "wb") as f:
                    f.write(b"made up for the test: not a table")
    assert sorted(map(tuple, stream_ingest.of_days(spark, f"{scratch}/t", days[:2], df.schema).collect())) == [(0, days[0]), (1, days[1])]


def test_a_refetched_page_takes_back_only_its_own_ads(spark, scratch):
    day = 86_400_000
    first = [(1, 13096, 1, 0, 200, page_body([ad(1), ad(2, ms=1704153600000 + day)], 2)),
             (1, 13098, 1, 0, 200, page_body([ad(9, 13098)], 1))]
    again = [(1, 13096, 1, 5, 200, page_body([ad(1, price=7)], 1))]
    for rows in (first, again):
        pages_df(spark, rows).coalesce(1).write.mode("append").parquet(f"{scratch}/pages")
        stream_ingest.start_ingest(spark, f"{scratch}/pages", runs_df(spark), districts_df(spark),
                                   spark.createDataFrame([], RAW_SCHEMA), f"{scratch}/raw", f"{scratch}/state")
    raw = spark.read.schema(RAW_SCHEMA).parquet(f"{scratch}/raw")
    assert sorted((r.ad_id, r.price) for r in raw.collect()) == [(1, 7), (9, 2500000000)]
