"""The listing API crawler: paging rules and the partitioned data source."""

from __future__ import annotations

import json
import os

from pyspark.sql import functions as F

from parcelframe.plans import crawl
from parcelframe.sources.listing_api import crawl_district
from parcelframe.sources.tables import ListingTables
from tests.conftest import data_dir
from tests.stored_api import StoredApiSource


class FakeApi:
    """A made-up API serving fixed pages per district; records every request."""

    def __init__(self, pages: dict[int, list], total: int, status: dict[int, int] | None = None):
        self.pages, self.total, self.status, self.calls = pages, total, status or {}, []

    def get(self, region, area, page, limit):
        self.calls.append(page)
        if page in self.status:
            return self.status[page], "<html>error</html>"
        ads = [{"ad_id": i} for i in range(self.pages.get(page, 0))]
        return 200, json.dumps({"total": self.total, "ads": ads})


def fetched(api, quota=200):
    rows = list(crawl_district(api, 1, 13000, 13096, 20, quota, 0))
    return [r[2] for r in rows]


def test_district_of_more_than_a_thousand_pages_is_fetched_whole():
    api = FakeApi({page: 20 for page in range(1, 1201)}, 24_000)
    assert fetched(api, quota=24_000) == list(range(1, 1201))


def test_small_district_stops_at_its_total():
    assert fetched(FakeApi({1: 20, 2: 20, 3: 5, 4: 20}, 45)) == [1, 2, 3]


def test_large_district_stops_at_the_quota():
    assert fetched(FakeApi({p: 20 for p in range(1, 30)}, 500)) == list(range(1, 11))


def test_uneven_pages_keep_the_reaching_page():
    assert fetched(FakeApi({1: 190, 2: 20, 3: 20}, 500)) == [1, 2]


def test_short_pages_are_fetched_until_the_quota():
    assert fetched(FakeApi({p: 10 for p in range(1, 60)}, 500)) == list(range(1, 21))
    assert fetched(FakeApi({p: 7 for p in range(1, 60)}, 30)) == [1, 2, 3, 4, 5]


def test_overstated_total_stops_at_an_empty_page():
    assert fetched(FakeApi({1: 20}, 45)) == [1, 2]


def test_empty_first_page_and_errors_stop_the_district():
    assert fetched(FakeApi({}, 0)) == [1]
    assert fetched(FakeApi({1: 20, 2: 20, 3: 20}, 100, status={2: 503})) == [1, 2]


def test_latest_crawl_lands_what_the_api_source_fetches(spark):
    base = data_dir("sf0.01")
    tables = ListingTables(spark, base)
    run = tables.crawl_runs().orderBy(F.col("started_at").desc(), F.col("crawl_id").desc()).first()
    source = crawl.crawl_pages(spark, tables.districts(), run["crawl_id"], run["region_v2"], run["page_size"], run["quota"],
                               {"pages_path": tables.path("ad_pages"), "pause_s": "0"}, StoredApiSource)
    kept = source.where((F.col("http_status") == 200) & (F.get_json_object("payload", "$.ads[0]").isNotNull()))
    columns = ["crawl_id", "area_v2", "page", "http_status", "payload"]
    got = crawl.crawl_listing_api(spark, base).select(*columns)
    assert sorted(map(tuple, got.collect())) == sorted(map(tuple, kept.select(*columns).collect())) != []


def test_crawl_without_a_raw_table_loads_everything(spark, tmp_path):
    for name in ("ad_pages", "districts"):
        os.symlink(f"{data_dir('sf0.001')}/{name}.parquet", f"{tmp_path}/{name}.parquet")
    everything = crawl.crawl_and_ingest(spark, str(tmp_path)).count()
    assert everything > crawl.crawl_and_ingest(spark, data_dir("sf0.001")).count()


def test_crawl_then_ingest(spark, tmp_path):
    base = data_dir("sf0.01")
    tables = ListingTables(spark, base)
    latest = tables.crawl_runs().orderBy(F.col("started_at").desc()).first()
    n = crawl.run_crawl_and_ingest(spark, tables, f"{tmp_path}/landed", f"{tmp_path}/raw", f"{tmp_path}/q",
                                   int(latest["crawl_id"]),
                                   options={"pages_path": tables.path("ad_pages"), "pause_s": "0"}, source=StoredApiSource)
    assert n > 0 and spark.read.parquet(f"{tmp_path}/raw").count() == n
    again = crawl.run_crawl_and_ingest(spark, tables, f"{tmp_path}/landed", f"{tmp_path}/raw", f"{tmp_path}/q",
                                       int(latest["crawl_id"]),
                                       options={"pages_path": tables.path("ad_pages"), "pause_s": "0"}, source=StoredApiSource)
    assert again == 0


def test_command_line_report(spark, tmp_path):
    from parcelframe.__main__ import main
    out = f"{tmp_path}/report"
    assert main(["report", "--base", data_dir("sf0.001"), "--name", "district_daily_summary", "--out", out]) == 0
    assert spark.read.parquet(out).count() > 0


def test_resume_fetches_only_missing_pages(spark, tmp_path):
    from parcelframe.plans.landing import resume_requests
    base = data_dir("sf0.1")
    tables = ListingTables(spark, base)
    stopped = tables.crawl_runs().where("status = 'stopped'").first()
    landed = f"{tmp_path}/landed"
    spark.read.parquet(tables.path("ad_pages")).write.parquet(landed)
    before = resume_requests(spark.read.parquet(landed), tables.crawl_runs(), tables.districts()).count()
    n = crawl.run_resume(spark, tables, landed, int(stopped["crawl_id"]),
                         options={"pages_path": tables.path("ad_pages"), "pause_s": "0"}, source=StoredApiSource)
    assert n == before > 0
    fetched = spark.read.parquet(landed).count() - spark.read.parquet(tables.path("ad_pages")).count()
    assert fetched == n


def test_keep_history_job_replaces_days_from_the_mark(spark, tmp_path):
    from parcelframe.plans import refresh
    base = data_dir("sf0.01")
    tables = ListingTables(spark, base)
    house = f"{tmp_path}/house"
    tables.house_served().write.partitionBy("list_time").parquet(house)
    refresh.run_keep_history(spark, tables, house)
    cols = sorted(tables.house_served().columns)
    got = sorted(map(tuple, spark.read.parquet(house).select(*cols).collect()), key=repr)
    expected = sorted(map(tuple, refresh.refresh_house_keep_history(spark, base).select(*cols).collect()), key=repr)
    assert got == expected
