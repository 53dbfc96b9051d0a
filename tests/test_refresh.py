"""The refresh job: cleaning, the daily summary, marks and the serving writes."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from parcelframe.operators.clean import serving_rows
from parcelframe.operators.summary import daily_summary
from parcelframe.plans import refresh
from parcelframe.schema import RAW_SCHEMA
from parcelframe.sources.tables import ListingTables
from tests.conftest import assert_same_rows, data_dir, oracle_rows, rows_of

NAN = float("nan")


def golden_raw(spark):
    """Hand-worked ads: a repeat, a rounding tie, NaN measures, a missing coordinate, an old day."""
    base = dict.fromkeys(RAW_SCHEMA.fieldNames())
    rows = []
    for ad, day, cat, price, pm2, size, lat, rooms in [
        (1, "2024-01-02", 1020, 2500000000, 50.004, 50.005, 10.7, 3.0),
        (1, "2024-01-02", 1020, 2500000000, 50.004, 50.005, 10.7, 3.0),
        (2, "2024-01-02", 1020, 3456500000, 57.605, 60.0, 10.7, NAN),
        (3, "2024-01-03", 1040, 1005000000, 10.05, 100.0, 10.7, NAN),
        (4, "2024-01-03", 1030, 8000000000, NAN, NAN, 10.7, NAN),
        (5, "2024-01-03", 1030, 6000000000, 75.0, 80.0, 10.7, 2.0),
        (6, "2024-01-03", 1020, 1000000000, 20.0, 50.0, NAN, 1.0),
        (7, "2024-01-01", 1020, 1000000000, 20.0, 50.0, 10.7, 1.0),
    ]:
        r = dict(base, ad_id=ad, list_time=dt.date.fromisoformat(day), category=cat, price=price,
                 price_million_per_m2=pm2, size=size, latitude=lat, longitude=106.6, rooms=rooms,
                 region_v2=13000, area_v2=13096, ward=9001, area=96, region=13, has_video=False, special_display=False)
        rows.append(tuple(r[n] for n in RAW_SCHEMA.fieldNames()))
    return spark.createDataFrame(rows, RAW_SCHEMA)


def test_golden_house_rows(spark):
    house = refresh.house_rows(golden_raw(spark), dt.date(2024, 1, 2))
    got = sorted((r.ad_id, r.price, r.price_million_per_m2, r.size, r.rooms) for r in house.collect())
    assert got == [(1, 2.5, 50.0, 50.01, 3.0), (2, 3.457, 57.61, 60.0, None), (3, 1.005, 10.05, 100.0, 0.0),
                   (4, 8.0, None, None, 0.0), (5, 6.0, 75.0, 80.0, 2.0)]


def test_golden_summary(spark):
    s = refresh.house_analysis_rows(golden_raw(spark), dt.date(2024, 1, 2))
    got = [(r.list_time.isoformat(), r.category, r.average_price, r.average_price_per_m2, r.average_size, r.number_list)
           for r in s.collect()]
    assert sorted(got) == sorted([("2024-01-03", 1030, 7.0, None, None, 2), ("2024-01-03", 1040, 1.01, 10.05, 100.0, 1),
                                  ("2024-01-02", 1020, 2.82, 52.54, 53.34, 3)])
    assert [g[0] for g in got] == sorted([g[0] for g in got], reverse=True)
    skip = daily_summary(serving_rows(golden_raw(spark).where("list_time >= '2024-01-02'")), missing="skip")
    land = skip.where("category = 1030").first()
    assert (land.average_price_per_m2, land.average_size) == (75.0, 80.0)


def test_no_mark_loads_everything(spark):
    assert refresh.house_rows(golden_raw(spark), None).count() == 6


@pytest.mark.parametrize("name,sql", [
    ("daily_summary_full_history", "daily_summary_all_days.sql"),
])
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_refresh_queries_match_sql(spark, name, sql, folder):
    base = data_dir(folder)
    assert_same_rows(rows_of(getattr(refresh, name)(spark, base)), oracle_rows(base, sql))


def test_summary_counts_match_house_rows_with_ids(spark):
    base = data_dir("sf0.01")
    t = ListingTables(spark, base)
    s = refresh.refresh_house_analysis(spark, base).agg(F.sum("number_list")).first()[0]
    mark = t.summary_log().agg(F.max("list_time")).first()[0]
    cleaned = serving_rows(t.raw_ads().where(F.col("list_time") >= mark)).where("ad_id IS NOT NULL").count()
    assert s == cleaned


def test_freshness_and_marks(spark):
    base = data_dir("sf0.01")
    row = refresh.refresh_if_new_data(spark, base).first()
    assert row.has_new_data and row.source_mark > row.target_mark
    assert row.source_text == row.source_mark.isoformat()
    marks = {r.table_name: r for r in refresh.high_water_mark(spark, base).collect()}
    assert set(marks) == {"raw_ads", "house_served", "summary_log"}
    assert marks["summary_log"].mark_text == row.target_text


def test_run_refresh_writes_once_and_skips_without_new_data(spark, scratch):
    base = data_dir("sf0.001")
    t = ListingTables(spark, base)
    res = refresh.run_refresh(spark, t, f"{scratch}/house", f"{scratch}/analysis")
    assert res.ran
    house = spark.read.parquet(f"{scratch}/house")
    assert house.count() == refresh.refresh_house(spark, base).count()
    assert spark.read.parquet(f"{scratch}/analysis").count() == refresh.refresh_house_analysis(spark, base).count()
    # a serving log already at the raw mark means nothing new: no write
    spark.read.parquet(f"{base}/raw_ads.parquet").select("list_time").write.parquet(f"{scratch}/log")
    fresh = ListingTables(spark, base)
    fresh.summary_log = lambda: spark.read.parquet(f"{scratch}/log")
    again = refresh.run_refresh(spark, fresh, f"{scratch}/house2", f"{scratch}/analysis2")
    assert not again.ran


def test_keep_history_and_merge(spark, scratch):
    base = data_dir("sf0.01")
    t = ListingTables(spark, base)
    mark = t.summary_log().agg(F.max("list_time")).first()[0]
    kept = refresh.refresh_house_keep_history(spark, base)
    assert kept.where(F.col("list_time") < mark).exceptAll(t.house_served().where(F.col("list_time") < mark)).count() == 0
    assert kept.where(F.col("list_time") >= mark).exceptAll(refresh.refresh_house(spark, base)).count() == 0
    merged = refresh.house_merge_latest(spark, base)
    assert merged.count() == merged.select("ad_id").distinct().count()
    # merging the merged table again with the same raw rows changes nothing
    again = refresh.merge_latest(merged, t.raw_ads())
    assert again.exceptAll(merged).count() == 0 and merged.exceptAll(again).count() == 0


def test_summary_export_keeps_every_ward_row(spark):
    base = data_dir("odd")
    out = refresh.summary_export_append(spark, base)
    analysis = refresh.refresh_house_analysis(spark, base)
    assert out.count() >= analysis.count()
    assert out.select("sources").distinct().collect()[0][0] == "NhaTot"


def test_house_merge_job_is_idempotent(spark, scratch):
    base = data_dir("sf0.001")
    t = ListingTables(spark, base)
    path = f"{scratch}/house"
    t.house_served().write.partitionBy("list_time").parquet(path)
    refresh.run_house_merge(spark, path, t.raw_ads())
    once = spark.read.parquet(path)
    cols = sorted(once.columns)
    first = sorted(tuple(r) for r in once.select(*cols).collect())
    assert len(first) == once.select("ad_id").distinct().count()
    refresh.run_house_merge(spark, path, t.raw_ads())
    second = sorted(tuple(r) for r in spark.read.parquet(path).select(*cols).collect())
    assert second == first
