"""Market, quality and sketch reports against SQL oracles and brute-force checks."""

from __future__ import annotations

import math
import re

import pytest
from pyspark.sql import functions as F

from parcelframe.functions.text import PHONE_PATTERN
from parcelframe.plans import ingest, landing, market, quality, refresh, sketches
from parcelframe.operators.components import connected_components
from tests.conftest import assert_same_rows, data_dir, oracle_rows, rows_of

ORACLES = [
    (market.price_change_history, "price_steps_per_ad.sql"),
    (market.ad_lifetime, "ad_lifetimes.sql"),
    (market.new_vs_returning_ads, "new_and_returning_per_day.sql"),
    (market.active_inventory_daily, "active_ads_per_day_brute_force.sql"),
    (market.relisted_ads, "relisted_pairs.sql"),
    (market.price_outliers, "price_per_m2_mad_outliers.sql"),
    (market.price_per_m2_histogram, "price_per_m2_buckets.sql"),
    (market.district_daily_summary, "district_day_category_means.sql"),
    (market.weekly_district_price_trend, "weekly_price_per_m2_change.sql"),
    (market.rolling_7day_ward_price, "ward_seven_day_price.sql"),
    (market.geo_grid_density, "grid_cell_density.sql"),
    (market.ward_summary_with_info, "ward_day_ads_with_dimension.sql"),
    (market.top_wards_daily, "top_five_wards_per_day.sql"),
    (market.top_agencies_by_district, "top_ten_accounts_per_district.sql"),
    (market.category_mix_by_district, "category_share_per_district.sql"),
    (market.account_activity_daily, "account_day_activity.sql"),
    (market.legal_document_mentions, "title_certificate_mentions.sql"),
    (market.comparable_listings, "nearest_served_ads_brute_force.sql"),
    (quality.price_consistency_check, "price_per_m2_mismatches.sql"),
    (quality.coordinate_quarantine, "rows_with_bad_coordinates.sql"),
    (quality.unlisted_district_ads, "ads_outside_configured_districts.sql"),
    (quality.wards_missing_from_dimension, "wards_absent_from_dimension.sql"),
    (quality.summary_log_dedup, "summary_log_distinct_rows.sql"),
    (quality.house_served_stale_rows, "served_rows_superseded.sql"),
    (quality.raw_ads_dedup, "raw_distinct_rows.sql"),
    (quality.data_quality_profile, "raw_column_profile.sql"),
    (landing.page_error_rates, "landed_pages_per_day_status.sql"),
    (landing.crawl_run_health, "crawl_health_rows.sql"),
    (landing.district_quota, "pages_within_quota.sql"),
    (landing.crawl_coverage, "crawl_district_coverage.sql"),
    (landing.district_listing_totals, "reported_district_totals.sql"),
    (landing.page_requests, "planned_page_requests.sql"),
    (landing.page_decode, "ads_of_decodable_pages.sql"),
    (landing.require_keys_rejects, "ads_missing_required_keys.sql"),
    (landing.late_ad_report, "ad_lateness_buckets.sql"),
    (landing.ad_crawl_presence, "ad_presence_in_crawls.sql"),
    (refresh.house_merge_latest, "house_latest_per_ad.sql"),
    (refresh.high_water_mark, "table_marks.sql"),
    (quality.ward_dimension_latest, "current_ward_rows.sql"),
    (ingest.ingest_pages_to_raw, "typed_ads_after_raw_mark.sql"),
    (landing.landed_page_quarantine, "unusable_landed_pages.sql"),
    (landing.crawl_resume_requests, "stopped_crawl_missing_pages.sql"),
    (refresh.refresh_if_new_data, "raw_and_serving_marks.sql"),
]


@pytest.mark.parametrize("query,sql", ORACLES, ids=[q.__name__ for q, _ in ORACLES])
@pytest.mark.parametrize("folder", ["sf0.01", "sf0.1", "odd"])
def test_report_matches_sql(spark, query, sql, folder):
    base = data_dir(folder)
    assert_same_rows(rows_of(query(spark, base)), oracle_rows(base, sql), float_tol=1e-5)


def test_phone_mentions_against_python_scan(spark):
    base = data_dir("odd")
    raw = spark.read.parquet(f"{base}/raw_ads.parquet")
    got = sorted((r.ad_id or 0, r.list_time, r.mentions) for r in market.phone_exposures(raw).collect())
    distinct = raw.dropDuplicates().select("ad_id", "list_time", "body").collect()
    expected = sorted((r.ad_id or 0, r.list_time, len(re.findall(PHONE_PATTERN, r.body)))
                      for r in distinct if r.body and re.search(PHONE_PATTERN, r.body))
    assert got == expected


def test_components_match_union_find(spark):
    # made-up links: a chain across keys, a star, and singletons
    links = [(1, "a"), (2, "a"), (2, "b"), (3, "b"), (3, "c"), (4, "c"), (10, "x"), (11, "x"), (12, "x"),
             (20, "y"), (30, "z"), (31, "w")]
    df = spark.createDataFrame(links, "n bigint, k string")
    got = {r.n: r.component for r in connected_components(df, "n", ["k"]).collect()}
    assert got == {1: 1, 2: 1, 3: 1, 4: 1, 10: 10, 11: 10, 12: 10, 20: 20, 30: 30, 31: 31}


def test_duplicate_clusters_match_python(spark):
    base = data_dir("sf0.01")
    got = {r.ad_id: (r.cluster_id, r.cluster_size) for r in market.duplicate_ad_clusters(spark, base).collect()}
    from parcelframe.functions.text import normalized_subject
    links = (spark.read.parquet(f"{base}/raw_ads.parquet").where("ad_id IS NOT NULL")
             .select("ad_id", "ward", normalized_subject("subject").alias("s")).where("s IS NOT NULL").distinct().collect())
    parent = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for r in links:
        a, b = find(("ad", r.ad_id)), find(("key", r.ward, r.s))
        if a != b:
            parent[a] = b
    comps = {}
    for r in links:
        comps.setdefault(find(("ad", r.ad_id)), set()).add(r.ad_id)
    expected = {a: (min(c), len(c)) for c in comps.values() if len(c) >= 2 for a in c}
    assert got == expected


def test_quantile_ranks_within_tolerance(spark):
    raw = spark.read.parquet(f"{data_dir('sf0.01')}/raw_ads.parquet")
    got = {(r.area_v2, r.ward, r.category): r for r in sketches.price_quartiles(raw).collect()}
    from parcelframe.operators.clean import analysis_rows
    vals = {}
    for r in analysis_rows(raw).where("price_million_per_m2 IS NOT NULL").collect():
        vals.setdefault((r.area_v2, r.ward, r.category), []).append(r.price_million_per_m2)
    for key, v in vals.items():
        v.sort()
        g = got[key]
        assert g.n == len(v)
        for q, x in ((0.25, g.p25), (0.5, g.p50), (0.75, g.p75)):
            ranks = [i + 1 for i, y in enumerate(v) if y == x]
            assert any(abs(rk - math.ceil(q * len(v))) <= 0.01 * len(v) for rk in ranks)


def test_price_index_and_distinct_accounts(spark):
    raw = spark.read.parquet(f"{data_dir('odd')}/raw_ads.parquet")
    idx = sketches.price_index(raw).collect()
    assert all(r.n > 0 and r.median_price_per_m2 is not None for r in idx)
    from parcelframe.functions.text import normalized_account
    exact = {(r.area_v2, r.list_time): r.c for r in
             raw.select("area_v2", "list_time", normalized_account("account_id").alias("a")).where("a IS NOT NULL")
             .groupBy("area_v2", "list_time").agg(F.countDistinct("a").alias("c")).collect()}
    est = {(r.area_v2, r.list_time): r.accounts for r in sketches.distinct_accounts(raw).collect()}
    assert est.keys() == exact.keys()
    for k, n in exact.items():
        assert est[k] == n if n < 100 else abs(est[k] - n) <= 0.05 * n


def test_heavy_hitters_and_sample(spark):
    raw = spark.read.parquet(f"{data_dir('sf0.01')}/raw_ads.parquet")
    n = raw.count()
    counts = {(r.area_v2, r.ward): r.c for r in raw.groupBy("area_v2", "ward").agg(F.count("*").alias("c")).collect()}
    got = {(r.area_v2, r.ward): r.rows for r in sketches.heavy_hitters(raw).collect()}
    assert {k for k, c in counts.items() if c >= 0.05 * n} <= set(got)
    assert all(counts[k] >= 0.04 * n and abs(v - counts[k]) <= 0.01 * n for k, v in got.items())
    s = sketches.district_sample(raw, seed=5)
    sizes = {r.area_v2: r.c for r in s.groupBy("area_v2").agg(F.count("*").alias("c")).collect()}
    pop = {r.area_v2: r.c for r in raw.where("ad_id IS NOT NULL").groupBy("area_v2")
           .agg(F.countDistinct("ad_id").alias("c")).collect()}
    assert sizes == {a: math.ceil(0.01 * c) for a, c in pop.items()}
    assert s.join(raw.select("area_v2", "ad_id"), ["area_v2", "ad_id"], "left_anti").count() == 0
    assert sorted(map(tuple, s.collect())) == sorted(map(tuple, sketches.district_sample(raw, seed=5).collect()))


def test_sample_is_roughly_uniform(spark):
    # made-up stratum of 2000 members, drawn 30 times with different seeds
    members = spark.range(2000).select(F.lit(1).alias("s"), F.col("id").alias("m"))
    from parcelframe.operators.sampling import sample_per_stratum
    hits = {}
    for seed in range(30):
        for r in sample_per_stratum(members, "s", "m", F.lit(100), seed).collect():
            hits[r.m] = hits.get(r.m, 0) + 1
    low = sum(1 for m in range(1000) if m in hits)
    high = sum(1 for m in range(1000, 2000) if m in hits)
    assert sum(hits.values()) == 3000 and abs(low - high) < 150


def test_nearest_within_dense_and_sparse_points(spark):
    # made-up points: a dense block of 600 sites in about 30 m, a site holding 12 ids, sparse points,
    # a second category, and points near the equator and at a high latitude
    import random
    from parcelframe.operators.spatial import EARTH_RADIUS_M, nearest_within
    rnd = random.Random(3)
    pts = []
    for i in range(600):
        pts.append((i, 1, 10.8 + rnd.random() * 0.0003, 106.7 + rnd.random() * 0.0003))
    for i in range(600, 612):
        pts.append((i, 1, 10.81, 106.71))
    for i in range(612, 700):
        pts.append((i, 1, 10.7 + rnd.random() * 0.05, 106.6 + rnd.random() * 0.05))
    for i in range(700, 760):
        pts.append((i, 2, 10.8 + rnd.random() * 0.01, 106.7 + rnd.random() * 0.01))
    for i in range(760, 800):
        pts.append((i, 3, rnd.random() * 0.01, rnd.random() * 0.01))
        pts.append((i + 100, 3, 70 + rnd.random() * 0.01, 20 + rnd.random() * 0.01))
    df = spark.createDataFrame(pts, "id bigint, g bigint, latitude double, longitude double")
    got = {(r.id, r.rank): (r.nid, round(r.distance_m, 6)) for r in nearest_within(df, "id", "g", 5, 1000.0).collect()}

    def dist(a, b):
        p1, p2 = math.radians(a[2]), math.radians(b[2])
        dl = math.radians(b[3]) - math.radians(a[3])
        h = math.sin((p2 - p1) / 2) ** 2 + math.cos(p1) * math.cos(p2) * math.sin(dl / 2) ** 2
        return 2 * EARTH_RADIUS_M * math.asin(math.sqrt(min(1.0, h)))

    expected = {}
    for a in pts:
        near = sorted((dist(a, b), b[0]) for b in pts if b[1] == a[1] and b[0] != a[0])
        near = [x for x in near if x[0] <= 1000.0][:5]
        for rank, (d, nid) in enumerate(near, start=1):
            expected[(a[0], rank)] = (nid, round(d, 6))
    assert got.keys() == expected.keys()
    assert all(got[k][0] == expected[k][0] and abs(got[k][1] - expected[k][1]) < 1e-4 for k in got)
