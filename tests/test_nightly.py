"""A nightly run, the history table of ads and changes of the API's fields, on small made-up tables and against SQL."""

from __future__ import annotations

import datetime
import json

import pytest

from parcelframe.plans import drift, nightly, refresh
from parcelframe.schema import AD_COLUMNS, RAW_SCHEMA, SUMMARY_LOG_SCHEMA, WARD_INFO_SCHEMA
from parcelframe.sources.sinks import append_table
from tests.conftest import assert_same_rows, data_dir, duck, rows_of
from tests.pages_fixture import ad, districts_df, page_body, pages_df, runs_df

DAY_MS = 86_400_000
JAN = lambda n: datetime.date(2024, 1, n)
AT = lambda n: 1704067200000 + (n - 1) * DAY_MS


def make_store(spark, folder: str, raw: list[tuple], log: list[tuple]) -> nightly.Store:
    store = nightly.Store(*[f"{folder}/{name}" for name in ("raw", "house", "analysis", "log")])
    raw = [dict(zip(("ad_id", "list_time", "price", "category", "region_v2", "area_v2", "ward", "latitude", "longitude"), r)) for r in raw]
    append_table(spark.createDataFrame([tuple(r.get(c) for c in AD_COLUMNS) for r in raw], RAW_SCHEMA), store.raw_ads, partition_by=["list_time"])
    append_table(spark.createDataFrame(log, SUMMARY_LOG_SCHEMA), store.summary_log, partition_by=["list_time"])
    return store


def logged(spark, store):
    log = spark.read.schema(SUMMARY_LOG_SCHEMA).parquet(store.summary_log)
    return sorted((r.list_time, r.number_list, r.average_price, r.ward_name) for r in log.collect())


def test_nightly_run_replaces_recomputed_days_and_can_be_repeated(spark, scratch):
    place = (1020, 13000, 13096, 9001, 10.0, 106.0)
    old = lambda day, n: (13000, 13096, 9001, JAN(day), 1020, 1.0, None, None, n, "Old name", "NhaTot")
    store = make_store(spark, scratch, [(1, JAN(2), 2_000_000_000, *place), (2, JAN(3), 4_000_000_000, *place)],
                       [old(2, 7), old(2, 7), old(3, 8)])
    wards = spark.createDataFrame([(9001, 13096, name, None, None, None, datetime.datetime(2024, 1, day)) for name, day in (("first", 1), ("new  name", 2))],
                                  WARD_INFO_SCHEMA)
    pages = pages_df(spark, [(1, 13096, 1, 0, 200, page_body([ad(2, ms=AT(3)), ad(3, ms=AT(5)), ad(4, ms=AT(5))], 3))])
    run = lambda p: nightly.run_nightly(spark, p, runs_df(spark), districts_df(spark), wards, store)
    assert run(pages_df(spark, [])) == nightly.NightlyResult(0, False)
    assert not (spark._jvm.java.io.File(store.house)).exists()
    assert run(pages) == nightly.NightlyResult(2, True)
    # the mark's own day is computed anew, the repeated rows of the day before stay
    expected = [(JAN(2), 7, 1.0, "Old name")] * 2 + [(JAN(3), 1, 4.0, "New Name"), (JAN(5), 2, 2.5, "New Name")]
    assert logged(spark, store) == expected
    assert spark.read.parquet(store.house).count() == 3
    assert run(pages) == nightly.NightlyResult(0, False) and logged(spark, store) == expected


def test_a_run_after_one_that_stopped_before_the_log_does_the_rest(spark, scratch):
    # the raw table already holds the new day, the log does not
    store = make_store(spark, scratch, [(1, JAN(5), 3_000_000_000, 1020, 13000, 13096, 9001, 10.0, 106.0)], [])
    wards = spark.createDataFrame([], WARD_INFO_SCHEMA)
    assert nightly.run_nightly(spark, pages_df(spark, []), runs_df(spark), districts_df(spark), wards, store) == nightly.NightlyResult(0, True)
    assert logged(spark, store) == [(JAN(5), 1, 3.0, None)]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_nightly_log_holds_the_refreshed_days_and_the_older_ones(spark, folder):
    """Against the refresh of raw ads and landed ads put together, without any table being written."""
    from parcelframe.operators.marks import mark_value
    from parcelframe.plans.ingest import after_mark, typed_ads
    from parcelframe.plans.quality import clean_ward_dimension
    from parcelframe.sources.tables import ListingTables

    base = data_dir(folder)
    t = ListingTables(spark, base)
    grown = t.raw_ads().unionByName(after_mark(typed_ads(t.ad_pages(), t.crawl_runs(), t.districts()), mark_value(t.raw_ads())))
    mark, log = mark_value(t.summary_log()), t.summary_log()
    if mark_value(grown) > mark:
        new = refresh.summary_for_export(refresh.house_analysis_rows(grown, mark), clean_ward_dimension(t.ward_info())).cache()
        log = new.unionByName(log.join(new.select("list_time").distinct(), "list_time", "left_anti").select(*new.columns))
    assert_same_rows(rows_of(nightly.nightly_run(spark, base)), rows_of(log))


def types_by_brute_force(base: str) -> list[tuple]:
    pages = duck(base).sql("SELECT crawl_id, area_v2, page, payload FROM ad_pages WHERE http_status = 200 ORDER BY fetched_at").fetchall()
    latest = {}
    for *key, payload in pages:
        try:
            body = json.loads(payload)
        except (TypeError, ValueError):
            continue
        if isinstance(body, dict) and isinstance(body.get("ads"), list):
            latest[tuple(key)] = body["ads"]
    names = {str: "string", bool: "boolean", int: "number", float: "number", dict: "object", list: "array", type(None): "null"}
    crawls, counts = {}, {}
    for (crawl, *_), ads in latest.items():
        crawls.setdefault(crawl, []).extend(a for a in ads if isinstance(a, dict))
    for crawl, ads in crawls.items():
        fields = set(AD_COLUMNS).union(*ads) if ads else ()
        for a in ads:
            for f in fields:
                key = crawl, f, names[type(a[f])] if f in a else "absent"
                counts[key] = counts.get(key, 0) + 1
    return sorted((*k, n) for k, n in counts.items())


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_field_types_equal_brute_force(spark, folder):
    base = data_dir(folder)
    got = drift.api_field_drift(spark, base).collect()
    assert sorted((r.crawl_id, r.field, r.json_type, r.ads) for r in got) == types_by_brute_force(base)


def test_field_types_of_odd_ads(spark):
    ads = ['{"price": "1", "new one": [1], "price": 2}', '{"price": 1e3, "image": {"a": 1, "a": 2}, "has_video": true, "ward": null}', '"text"', "7"]
    pages = pages_df(spark, [(1, 13096, 1, 0, 200, '{"ads": [{"gone": 1}]}'), (1, 13096, 1, 5, 200, '{"ads": [%s]}' % ",".join(ads)),
                             (1, 13096, 2, 5, 500, '{"ads": [{"gone": 1}]}'), (2, 13096, 1, 5, 200, '{"ads": []}')])
    got = {}
    for r in drift.field_types(pages).collect():
        got.setdefault(r.field, {})[r.json_type] = r.ads
    assert sum(got.pop("price").values()) == 2  # which of a repeated name's types counts is open
    assert {f: t for f, t in got.items() if t != {"absent": 2}} == {
        "new one": {"array": 1, "absent": 1}, "image": {"object": 1, "absent": 1}, "has_video": {"boolean": 1, "absent": 1},
        "ward": {"null": 1, "absent": 1}}
    assert len(got) == 65 and "gone" not in got
