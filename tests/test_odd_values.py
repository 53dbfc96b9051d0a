"""Hand-worked cases: zero prices, impossible instants, malformed bodies, folder tables and file counts."""

from __future__ import annotations

import datetime
import os

from pyspark.sql import functions as F

from parcelframe.functions.dates import epoch_ms_to_local_date, epoch_ms_to_utc_date
from parcelframe.__main__ import main
from parcelframe.plans.landing import duplicate_fetches
from parcelframe.plans.market import monthly_trend, price_history
from parcelframe.sources.pages import with_envelope
from parcelframe.sources.sinks import append_table
from parcelframe.streaming.ingest import stream_ingest_pages
from parcelframe.streaming.page_health import stream_page_health
from tests.conftest import data_dir, rows_of

DAY = datetime.date(2026, 1, 2)


def test_change_from_a_price_of_zero_is_null(spark):
    raw = spark.createDataFrame([(1, DAY, 0), (1, DAY + datetime.timedelta(1), 50)], "ad_id long, list_time date, price long")
    assert [r["change_pct"] for r in price_history(raw).orderBy("list_time").collect()] == [None, None]


def test_instant_in_nanoseconds_has_no_day(spark):
    df = spark.createDataFrame([(1767312000000,), (1767312000000000000,), (None,)], "ms long")
    got = df.select(epoch_ms_to_utc_date("ms"), epoch_ms_to_local_date("ms", "Asia/Ho_Chi_Minh")).collect()
    assert [tuple(r) for r in got] == [(DAY, DAY), (None, None), (None, None)]


def test_only_a_single_json_object_is_a_usable_body(spark):
    bodies = ['{"total": 1, "ads": []}', ' {"ads": [{"a": 1}]} ', "{'ads': []}", '{"ads": []} x', '{"ads": []}, {"ads": []}',
              '{"ads": []', '[]', '{"ads": null}', "<html>", "", None]
    df = spark.createDataFrame([(i, b) for i, b in enumerate(bodies)], "i int, payload string")
    assert [r["i"] for r in with_envelope(df).where("usable_body").collect()] == [0, 1]


def test_one_file_for_a_small_day(spark, scratch):
    df = spark.range(2000, numPartitions=8).withColumn("list_time", F.date_add(F.lit(DAY), (F.col("id") % 10).cast("int")))
    append_table(df, f"{scratch}/t", partition_by=["list_time"])
    files = [f for _, _, names in os.walk(f"{scratch}/t") for f in names if f.endswith(".parquet")]
    assert len(files) == 10


def test_streams_read_folder_tables_as_well_as_single_files(spark, scratch):
    base = data_dir("sf0.001")
    for name in os.listdir(base):
        if name.startswith(("ad_pages", "raw_ads")):
            spark.read.parquet(f"{base}/{name}").repartition(3).write.parquet(f"{scratch}/{name}")
        elif name.startswith(("crawl_runs", "districts")):
            os.symlink(f"{base}/{name}", f"{scratch}/{name}")
    for query in (stream_ingest_pages, stream_page_health):
        assert rows_of(query(spark, scratch)) == rows_of(query(spark, base)) != []


def test_repeated_fetches_of_a_page(spark):
    at = [datetime.datetime(2026, 1, 1, h) for h in range(6)]
    good, other = '{"ads": []}', '{"ads": [] }'
    rows = [(1, 5, 1, at[0], 200, good), (1, 5, 1, at[0], 200, good), (1, 5, 2, at[1], 503, good), (1, 5, 2, at[2], 200, other),
            (1, 5, 3, at[3], 200, good), (2, 5, 3, at[4], 200, good)]
    df = spark.createDataFrame(rows, "crawl_id long, area_v2 long, page int, fetched_at timestamp, http_status int, payload string")
    assert sorted(map(tuple, duplicate_fetches(df).collect())) == [
        (1, 5, 1, 2, 0, 1, False, at[0], at[0]), (1, 5, 2, 2, 1, 2, True, at[1], at[2])]


def test_change_from_the_same_month_a_year_earlier(spark):
    day = datetime.date
    rows = [(1, day(2025, 1, 3), 40.0), (2, day(2025, 1, 9), 60.0), (2, day(2025, 1, 9), 60.0), (3, day(2026, 1, 1), 75.0),
            (4, day(2026, 2, 1), float("nan"))]
    ads = spark.createDataFrame([(i, 7, 8, d, 1020, 10**9, p, 20.0, 10.0, 106.0) for i, d, p in rows],
                                "ad_id long, area_v2 long, ward long, list_time date, category long, price long, "
                                "price_million_per_m2 double, size double, latitude double, longitude double")
    got = [tuple(r)[2:] for r in monthly_trend(ads).orderBy("month").collect()]
    assert got == [(day(2025, 1, 1), 2, 50.0, None, None), (day(2026, 1, 1), 1, 75.0, 50.0, 50.0), (day(2026, 2, 1), 1, None, None, None)]


def test_first_ingest_from_the_command_line_creates_the_raw_table(spark, scratch):
    base = data_dir("sf0.001")
    main(["ingest", "--base", base, "--pages", f"{base}/ad_pages.parquet", "--raw", f"{scratch}/raw"])
    assert spark.read.parquet(f"{scratch}/raw").count() > 0
