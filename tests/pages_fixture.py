"""Builders of landed pages for tests; every ad and body here is made up."""

from __future__ import annotations

import datetime as dt
import json

from parcelframe.schema import AD_PAGES_SCHEMA

T0 = dt.datetime(2024, 1, 10, 8, 0, tzinfo=dt.timezone.utc)


def ad(ad_id, area=13096, ms=1704153600000, **extra):
    a = {"ad_id": ad_id, "list_time": ms, "category": 1020, "area": area - 13000, "region": 13,
         "region_v2": 13000, "area_v2": area, "ward": 9001, "price": 2500000000, "size": 50.0,
         "latitude": 10.7, "longitude": 106.6, "subject": f"ad {ad_id}"}
    a.update(extra)
    return a


def page_body(ads, total):
    return json.dumps({"total": total, "ads": ads})


def pages_df(spark, rows):
    """rows: (crawl_id, area_v2, page, minutes after T0, status, payload)."""
    data = [(c, a, p, T0 + dt.timedelta(minutes=m), s, body) for c, a, p, m, s, body in rows]
    return spark.createDataFrame(data, AD_PAGES_SCHEMA)


def runs_df(spark, quota=200, page_size=20, crawls=(1,), status="succeeded"):
    return spark.createDataFrame([(c, T0, None, status, 13000, page_size, quota) for c in crawls],
                                 "crawl_id bigint, started_at timestamp, finished_at timestamp, status string, "
                                 "region_v2 bigint, page_size int, quota int")


def districts_df(spark, areas=(13096, 13098)):
    return spark.createDataFrame([(a, 13000, f"d{a}") for a in areas], "area_v2 bigint, region_v2 bigint, district_name string")


def district_pages(area, sizes, total, crawl=1, start_id=0):
    """Pages of one district with the given ad counts."""
    rows, n = [], start_id
    for i, k in enumerate(sizes, start=1):
        ads = [ad(area * 10000 + n + j, area) for j in range(k)]
        n += k
        rows.append((crawl, area, i, i, 200, page_body(ads, total)))
    return rows
