"""Landed pages: decoding, quarantine, the quota walk, request planning and ingest."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from parcelframe.plans import ingest, landing
from parcelframe.schema import RAW_SCHEMA
from parcelframe.sources.pages import usable_pages
from parcelframe.operators.quota import quota_walk
from tests.conftest import data_dir
from tests.pages_fixture import ad, district_pages, districts_df, page_body, pages_df, runs_df


def kept(spark, rows, quota=200):
    walk = quota_walk(usable_pages(pages_df(spark, rows)), runs_df(spark, quota))
    return sorted((r.page, r.running_ads) for r in walk.where("kept").collect())


def test_quota_small_district_stops_at_total(spark):
    assert kept(spark, district_pages(13096, [20, 20, 5, 20], 45)) == [(1, 20), (2, 40), (3, 45)]


def test_quota_large_district_stops_at_quota(spark):
    got = kept(spark, district_pages(13096, [20] * 12, 500))
    assert len(got) == 10 and got[-1] == (10, 200)


def test_quota_uneven_pages_keep_the_reaching_page_whole(spark):
    assert kept(spark, district_pages(13096, [190, 20, 20], 500)) == [(1, 190), (2, 210)]


def test_quota_stops_before_an_empty_page(spark):
    assert kept(spark, district_pages(13096, [20, 0, 20], 45)) == [(1, 20)]


def test_repeated_page_counts_once_by_latest_fetch(spark):
    rows = district_pages(13096, [20, 20], 40)
    late = (1, 13096, 2, 30, 200, page_body([ad(1), ad(2)], 40))
    got = kept(spark, rows + [late])
    assert got == [(1, 20), (2, 22)]


def test_quarantine_and_decode(spark):
    good = page_body([ad(1), 3, {"ad_id": "x", "list_time": 1.0e12}], 3)
    rows = [(1, 13096, 1, 0, 200, good), (1, 13096, 2, 1, 503, "<html>busy</html>"),
            (1, 13096, 3, 2, 200, "<html>"), (1, 13096, 4, 3, 200, '{"total": 5, "ads": [{"ad_id": 1'),
            (1, 13096, 5, 4, 200, '{"total": 5, "ads": {"a": 1}}')]
    pages = pages_df(spark, rows)
    q = {r.page: r.reason for r in landing.quarantined_pages(pages).collect()}
    assert q == {2: "status", 3: "corrupt", 4: "corrupt", 5: "corrupt"}
    dec = sorted((r.position, r.total, r.ad_id, r.list_time_ms) for r in landing.decode_pages(pages).collect())
    assert dec == [(0, 3, 1, 1704153600000), (1, 3, None, None), (2, 3, None, 1000000000000)]


def test_typing_drift_and_required_keys(spark):
    ads = [ad(1, ward="12.0", image="skip", unknown={"x": 1}), ad(2, ward="x"), ad(3, rooms=None),
           {k: v for k, v in ad(4).items() if k != "category"}, ad(5, area=13104)]
    pages = pages_df(spark, [(1, 13096, 1, 0, 200, page_body(ads, 5))])
    typed = ingest.typed_ads(pages, runs_df(spark), districts_df(spark))
    got = {r.ad_id: r for r in typed.collect()}
    assert set(got) == {1, 3}
    assert got[1].ward == 12 and got[3].rooms is None and got[1].has_video is False
    assert typed.columns == RAW_SCHEMA.fieldNames()
    rej = {r.ad_id: r.missing for r in landing.rejected_ads(pages).collect()}
    assert rej == {2: "ward", 4: "category"}


def test_ingest_after_mark_and_rerun_appends_nothing(spark, scratch):
    raw_path = f"{scratch}/raw"
    day1, day2 = 1704153600000, 1704240000000  # 2024-01-02 and 2024-01-03 (UTC)
    first = pages_df(spark, [(1, 13096, 1, 0, 200, page_body([ad(1, ms=day1), ad(2, ms=day1)], 2))])
    mark, n = ingest.run_ingest(spark, first, runs_df(spark), districts_df(spark), raw_path)
    assert (mark, n) == (None, 2)
    raw = spark.read.parquet(raw_path)
    second = pages_df(spark, [(2, 13096, 1, 60, 200, page_body([ad(1, ms=day1), ad(3, ms=day1), ad(4, ms=day2)], 3))])
    mark, n = ingest.run_ingest(spark, second, runs_df(spark, crawls=(2,)), districts_df(spark), raw_path, raw=raw)
    assert mark == dt.date(2024, 1, 2) and n == 1  # only the ad after the mark's day
    raw = spark.read.parquet(raw_path)
    assert ingest.run_ingest(spark, second, runs_df(spark, crawls=(2,)), districts_df(spark), raw_path, raw=raw)[1] == 0


def test_inclusive_boundary_loads_unstored_ads_of_the_mark_day(spark, scratch):
    raw_path = f"{scratch}/raw"
    day1 = 1704153600000
    first = pages_df(spark, [(1, 13096, 1, 0, 200, page_body([ad(1, ms=day1)], 1))])
    ingest.run_ingest(spark, first, runs_df(spark), districts_df(spark), raw_path)
    second = pages_df(spark, [(2, 13096, 1, 60, 200, page_body([ad(1, ms=day1), ad(3, ms=day1), ad(None, ms=day1)], 3))])
    runs2 = runs_df(spark, crawls=(2,))
    raw = spark.read.parquet(raw_path)
    mark, n = ingest.run_ingest(spark, second, runs2, districts_df(spark), raw_path, raw=raw, inclusive=True)
    assert n == 2  # ad 3 and the ad without an id
    raw = spark.read.parquet(raw_path)
    assert sorted(r.ad_id or 0 for r in raw.collect()) == [0, 1, 3]


def test_page_plans(spark):
    rows = district_pages(13096, [20, 20], 45) + district_pages(13098, [0], 0)
    pages = pages_df(spark, rows)
    runs = runs_df(spark, status="stopped")
    t_first = landing._first_pages(pages, runs, districts_df(spark)).where("n_ads > 0")
    from parcelframe.operators.quota import page_plan
    req = sorted((r.area_v2, r.page, r.page_offset, r.page_limit) for r in page_plan(t_first).collect())
    assert req == [(13096, 1, 0, 20), (13096, 2, 20, 20), (13096, 3, 40, 20)]
    resume = sorted((r.area_v2, r.page) for r in landing.resume_requests(pages, runs, districts_df(spark)).collect())
    assert resume == [(13096, 3)]
    no_first = sorted((r.area_v2, r.page) for r in
                      landing.resume_requests(pages.where("area_v2 = 13098"), runs, districts_df(spark)).collect())
    assert no_first == [(13096, 1)]


def test_page_reports_run_on_landed_tables(spark):
    base = data_dir("sf0.01")
    assert landing.crawl_run_health(spark, base).count() >= 1
    cov = landing.crawl_coverage(spark, base).collect()
    assert all(r.pages_landed >= 0 for r in cov)
    late = landing.late_ad_report(spark, base)
    assert set(r.bucket for r in late.collect()) <= {"future", "0", "1", "2-6", "7-29", "30+"}
    days = landing.listing_day_in_zone(spark, base).where(F.col("local_day") < F.col("utc_day")).count()
    assert days == 0


def test_ingest_funnel_adds_up(spark):
    base = data_dir("sf0.01")
    rows = ingest.ingest_funnel(spark, base).collect()
    appended = ingest.ingest_pages_to_raw(spark, base).count()
    assert sum(r.to_append for r in rows) == appended
    for r in rows:
        assert r.ads == r.missing_keys + r.outside_districts + r.not_after_mark + r.to_append
        assert r.landed_pages >= r.usable_pages >= r.quota_pages


def test_ingest_quarantines_unusable_pages(spark, scratch):
    rows = [(1, 13096, 1, 0, 200, page_body([ad(1)], 1)), (1, 13096, 2, 1, 502, "<html>bad gateway</html>")]
    ingest.run_ingest(spark, pages_df(spark, rows), runs_df(spark), districts_df(spark), f"{scratch}/raw",
                      quarantine_path=f"{scratch}/quarantine")
    q = spark.read.parquet(f"{scratch}/quarantine").collect()
    assert [(r.page, r.reason, r.payload) for r in q] == [(2, "status", "<html>bad gateway</html>")]


def test_inclusive_rerun_appends_nothing(spark, scratch):
    raw_path = f"{scratch}/raw"
    day1 = 1704153600000
    first = pages_df(spark, [(1, 13096, 1, 0, 200, page_body([ad(1, ms=day1)], 1))])
    ingest.run_ingest(spark, first, runs_df(spark), districts_df(spark), raw_path)
    second = pages_df(spark, [(2, 13096, 1, 60, 200, page_body([ad(1, ms=day1), ad(3, ms=day1), ad(None, ms=day1)], 3))])
    runs2 = runs_df(spark, crawls=(2,))
    assert ingest.run_ingest(spark, second, runs2, districts_df(spark), raw_path,
                             raw=spark.read.parquet(raw_path), inclusive=True)[1] == 2
    assert ingest.run_ingest(spark, second, runs2, districts_df(spark), raw_path,
                             raw=spark.read.parquet(raw_path), inclusive=True)[1] == 0
