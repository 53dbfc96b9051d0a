"""Backfill, first run, replayed crawl, sharing and price index on small made-up tables; shuffles of page reports."""

from __future__ import annotations

import contextlib
import datetime as dt
import io
import math
import re

import numpy as np
import pytest

from parcelframe.operators.spatial import nearest_within
from parcelframe.plans import bootstrap, crawl, ingest, landing, price_index, sharing
from parcelframe.schema import AD_COLUMNS, RAW_SCHEMA
from tests.conftest import data_dir
from tests.pages_fixture import ad, district_pages, districts_df, page_body, pages_df, runs_df

DAY = 86_400_000
JAN2 = 1704153600000


def test_late_ads_are_loaded_once_from_their_latest_fetch(spark, scratch):
    raw_path = f"{scratch}/raw"
    first = pages_df(spark, [(1, 13096, 1, 0, 200, page_body([ad(1), ad(2, ms=JAN2 + DAY)], 2))])
    ingest.run_ingest(spark, first, runs_df(spark), districts_df(spark), raw_path)
    later = pages_df(spark, [
        (2, 13096, 1, 60, 200, page_body([ad(1), ad(3, price=5), ad(4, ms=JAN2 + 2 * DAY), ad(None)], 4)),
        (2, 13096, 2, 61, 200, page_body([ad(3, price=6), ad(5, area=99999)], 4)),
        (2, 13096, 3, 62, 500, page_body([ad(6)], 4))])
    assert ingest.run_late_backfill(spark, later, districts_df(spark), raw_path) == 1
    raw = spark.read.parquet(raw_path)
    assert sorted((r.ad_id, r.price) for r in raw.collect()) == [(1, 2500000000), (2, 2500000000), (3, 6)]
    assert set(raw.columns) == set(AD_COLUMNS)
    assert ingest.run_late_backfill(spark, later, districts_df(spark), raw_path) == 0


def test_an_empty_raw_table_has_no_late_ads(spark):
    pages = pages_df(spark, [(1, 13096, 1, 0, 200, page_body([ad(1)], 1))])
    assert ingest.late_ads(pages, districts_df(spark), spark.createDataFrame([], RAW_SCHEMA)).count() == 0


def test_bootstrap_builds_all_tables_and_a_second_run_adds_nothing(spark, scratch):
    paths = [f"{scratch}/{name}" for name in ("raw", "house", "analysis")]
    twice = [ad(1, price=2_000_000_000), ad(1, price=2_000_000_000), ad(2, price=3_000_000_000)]
    pages = pages_df(spark, [(1, 13096, 1, 0, 200, page_body(twice, 3))])
    assert bootstrap.run_bootstrap(spark, pages, runs_df(spark), districts_df(spark), *paths) == 3
    assert bootstrap.run_bootstrap(spark, pages, runs_df(spark), districts_df(spark), *paths) == 0
    raw, house, analysis = (spark.read.parquet(p) for p in paths)
    assert (raw.count(), house.count()) == (3, 2)
    assert [(r.average_price, r.number_list) for r in analysis.collect()] == [(2.33, 3)]


def test_bootstrap_without_ads_leaves_empty_tables(spark, scratch):
    pages = pages_df(spark, [(1, 13096, 1, 0, 200, page_body([], 0))])
    paths = [f"{scratch}/{name}" for name in ("raw", "house", "analysis")]
    assert bootstrap.run_bootstrap(spark, pages, runs_df(spark), districts_df(spark), *paths) == 0
    assert spark.read.schema(RAW_SCHEMA).parquet(paths[0]).count() == 0
    assert spark.read.parquet(paths[2]).count() == 0


def test_replayed_crawl_takes_the_last_answers_up_to_the_first_gap(spark):
    rows = [(1, 13096, 1, 0, 200, page_body([ad(1)], 9)), (2, 13096, 1, 5, 200, page_body([ad(2)], 9)),
            (3, 13096, 1, 9, 503, "busy"), (1, 13096, 2, 1, 200, page_body([ad(3)], 9)),
            (1, 13096, 4, 1, 200, page_body([ad(4)], 9)), (1, 99999, 1, 0, 200, page_body([ad(5)], 9))]
    answers = crawl.latest_answers(pages_df(spark, rows), districts_df(spark), 7)
    assert sorted((r.crawl_id, r.page) for r in answers.collect()) == [(7, 1), (7, 2)]
    ads = ingest.typed_ads(answers, runs_df(spark, crawls=(7,)), districts_df(spark))
    assert sorted(r.ad_id for r in ads.collect()) == [2, 3]


def test_shared_ads_hide_phones_and_accounts(spark):
    # numbers and accounts are made up for the test
    texts = [("Call 0901234567 now", "17.0"), ("ID 10901234567", " 17 "), ("090 123.4567, 0901234568", "18"), (None, "NaN")]
    rows = [{**dict.fromkeys(AD_COLUMNS), "ad_id": i, "body": t, "account_id": a} for i, (t, a) in enumerate(texts)]
    raw = spark.createDataFrame([tuple(r[c] for c in AD_COLUMNS) for r in rows + rows[:1]], RAW_SCHEMA)
    got = sharing.shareable_ads(raw, b"key").orderBy("ad_id").collect()
    assert [r.body for r in got] == ["Call [phone] now", "ID 10901234567", "[phone], [phone]", None]
    tokens = [r.account_token for r in got]
    assert tokens[0] == tokens[1] != tokens[2] and tokens[3] is None
    other = sharing.shareable_ads(raw, b"other").orderBy("ad_id").first().account_token
    assert other != tokens[0] and "17" != tokens[0]


def _priced(spark, rows):
    """Raw ads from (month, district, size, price per m2)."""
    full = [(i, a, 1, dt.date(2025, m, 1 + i % 28), 1010, i, float(p), float(s), 10.7, 106.6) for i, (m, a, s, p) in enumerate(rows)]
    return spark.createDataFrame(full, "ad_id long, area_v2 long, ward long, list_time date, category long, price long, "
                                       "price_million_per_m2 double, size double, latitude double, longitude double")


def test_price_index_ignores_a_changed_mix(spark):
    month, district = {1: 1.0, 2: 1.1, 3: 0.9}, {1: 5000.0, 2: 20000.0}
    mix = [(m, a, s) for m, a, n in ((1, 1, 9), (1, 2, 2), (2, 1, 2), (2, 2, 9), (3, 2, 5)) for s in range(30, 30 + 7 * n, 7)]
    rows = [(m, a, s, month[m] * district[a] * s ** -0.3) for m, a, s in mix]
    for factor in (1, 10):
        got = price_index.monthly_index(_priced(spark, [(m, a, s, factor * p) for m, a, s, p in rows])).orderBy("month").collect()
        assert [r.n for r in got] == [11, 11, 5]
        assert [r.price_index for r in got] == pytest.approx([100, 110, 90], rel=1e-4)


def test_price_index_is_null_for_months_without_a_link_to_the_first(spark):
    rows = [(1, 1, 50, 100), (1, 1, 60, 90), (2, 2, 50, 100), (2, 2, 70, 80)]
    got = price_index.monthly_index(_priced(spark, rows)).orderBy("month").collect()
    assert got[0].price_index == pytest.approx(100) and got[1].price_index is None


@pytest.mark.parametrize("report", [landing.district_quota, landing.page_requests, landing.crawl_coverage,
                                    landing.crawl_resume_requests, landing.district_listing_totals])
def test_page_reports_shuffle_no_bodies(spark, report):
    text = io.StringIO()
    with contextlib.redirect_stdout(text):
        report(spark, data_dir("sf0.001")).explain("formatted")
    moved = re.findall(r"\) Exchange\nInput \[\d+\]: \[(.*)\]", text.getvalue())
    assert moved and not any(re.search(r"\b(payload|body|ads)#", columns) for columns in moved)


def test_nearest_points_are_exact_where_points_are_dense(spark):
    rng = np.random.default_rng(1)
    at = np.column_stack([10.7 + rng.random(1500) * 0.02, 106.6 + rng.random(1500) * 0.02])
    points = spark.createDataFrame([(i, 1, float(a), float(b)) for i, (a, b) in enumerate(at)],
                                   "id long, g long, latitude double, longitude double")
    got = {(r.id, r.rank): r.nid for r in nearest_within(points, "id", "g", 5, 1000.0).collect()}
    lat, lon = np.radians(at).T
    h = np.sin((lat[:, None] - lat) / 2) ** 2 + np.cos(lat[:, None]) * np.cos(lat) * np.sin((lon[:, None] - lon) / 2) ** 2
    np.fill_diagonal(h, math.inf)
    nearest = np.argsort(h, axis=1)[:, :5]
    assert got == {(i, r + 1): int(nearest[i, r]) for i in range(1500) for r in range(5)}
