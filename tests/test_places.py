"""Coordinates that do not fit their ward, and storage ordered by place and day."""

from __future__ import annotations

import datetime
import math

import numpy as np
import pytest

from parcelframe.operators.layout import write_along_curve
from parcelframe.operators.outline import METRES_PER_DEGREE, beyond_outline
from parcelframe.plans import places
from tests.conftest import data_dir, rows_of


def test_planted_wrong_coordinates_are_found(spark):
    day = datetime.date(2026, 1, 1)
    draw = np.random.default_rng(5).uniform(-0.02, 0.02, (400, 2))
    rows = [(i, 1, 1 + i % 2, day, 10.8 + float(a), 106.7 + 0.1 * (i % 2) + float(b)) for i, (a, b) in enumerate(draw)]
    # made up for the test: ten ads carry the other ward's place, one has its latitude missing, one lies at sea
    wrong = [(1000 + i, 1, 1, day, 10.8, 106.8 + i / 1e4) for i in range(10)] + [(2000, 1, 2, day, 0.0, 106.8)]
    odd = [(3000, 1, 1, day, float("nan"), 106.7), (None, 1, 1, day, 0.0, 0.0), (3001, 1, 9, day, 50.0, 50.0)]
    ads = spark.createDataFrame(rows + wrong * 3 + odd, "ad_id long, area_v2 long, ward long, list_time date, latitude double, longitude double")
    assert sorted(r.ad_id for r in places.misplaced_ads(ads).collect()) == [*range(1000, 1010), 2000]


def _polygon_distance(p, points):
    """Largest distance of ``p`` beyond a line through two of the points that has all others on one side."""
    worst = 0.0
    for a in points:
        for b in points:
            edge = b - a
            if (length := math.hypot(*edge)) > 0:
                side = (edge[0] * (points[:, 1] - a[1]) - edge[1] * (points[:, 0] - a[0])) / length
                if side.min() >= -1e-6:
                    worst = max(worst, -(edge[0] * (p[1] - a[1]) - edge[1] * (p[0] - a[0])) / length)
    return worst


def test_distance_beyond_the_outline_is_near_that_from_the_polygon(spark):
    draw = np.random.default_rng(6).normal(0, 0.01, (60, 2))
    rows = [(1, float(a), float(b)) for a, b in draw]
    got = beyond_outline(spark.createDataFrame(rows, "ward long, latitude double, longitude double"), ["ward"], core=1.5).collect()
    lat0, lon0 = (np.median(np.round(draw[:, i], 4)) for i in (0, 1))
    flat = lambda lat, lon: np.array([(lon - lon0) * math.cos(math.radians(lat0)), lat - lat0]) * METRES_PER_DEGREE
    points = np.array([flat(a, b) for a, b in draw])
    away = np.hypot(*points.T)
    core = points[away <= 1.5 * np.median(np.round(away, -1)) + 10]
    assert 5 < len(core) < 60
    for r in got:
        exact = _polygon_distance(flat(r.latitude, r.longitude), core)
        assert r.beyond_m <= exact + 1e-6 or exact == 0.0 and r.beyond_m == 0.0
        assert r.beyond_m >= exact - 0.1 * np.hypot(*core.T).max()


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_few_stored_ads_are_misplaced(spark, folder):
    far = places.ads_far_from_ward(spark, data_dir(folder))
    stored = spark.read.parquet(f"{data_dir(folder)}/raw_ads.parquet").select("ad_id").distinct().count()
    assert far.count() < 0.05 * stored


def test_a_filter_on_district_and_day_opens_few_files(spark, scratch):
    raw = spark.read.parquet(f"{data_dir('sf0.01')}/raw_ads.parquet")
    opened = {}
    for name, columns in {"day": ["list_time"], "both": ["area_v2", "list_time"]}.items():
        write_along_curve(raw, f"{scratch}/{name}", columns, rows_per_file=100)
        files = places.file_ranges(spark.read.parquet(f"{scratch}/{name}")).collect()
        assert sum(f.rows for f in files) == raw.count() and max(f.rows for f in files) < 400
        asked = raw.select("area_v2", "list_time").distinct().collect()
        opened[name] = sum(f.first_district <= a.area_v2 <= f.last_district and f.first_day <= a.list_time <= f.last_day
                           for a in asked for f in files) / len(asked)
        opened[f"{name} by district"] = sum(f.first_district <= a.area_v2 <= f.last_district for a in asked for f in files) / len(asked)
    assert opened["both by district"] < opened["day by district"] / 3
    assert rows_of(spark.read.parquet(f"{scratch}/both").select("list_id", "area_v2", "body")) == rows_of(raw.select("list_id", "area_v2", "body"))


def test_layout_of_rows_at_one_place_and_of_missing_values(spark, scratch):
    rows = spark.range(1000).selectExpr("id", "IF(id % 3 = 0, id, 7) AS a", "IF(id % 5 = 0, NULL, 1) AS b")
    write_along_curve(rows, f"{scratch}/t", ["a", "b"], rows_per_file=50)
    back = spark.read.parquet(f"{scratch}/t")
    assert rows_of(back) == rows_of(rows)
    assert max(r["count"] for r in back.groupBy("_metadata.file_name").count().collect()) < 200
