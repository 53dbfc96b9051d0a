"""The listing API as a stream, against a made-up API and clock."""

from __future__ import annotations

import json
import sys
from pathlib import Path

from pyspark import cloudpickle

from parcelframe.sources.listing_stream import ListingStreamReader, ListingStreamSource

cloudpickle.register_pickle_by_value(sys.modules[__name__])


class TwoPages:
    """Made up for the test: every district has 30 ads."""

    def get(self, region, area, page, limit):
        return 200, json.dumps({"total": 30, "ads": [{"ad_id": area * 100 + i} for i in range(30)[limit * (page - 1):limit * page]]})


class TestClockReader(ListingStreamReader):
    __test__ = False

    def due_crawl(self):
        return int(Path(self.o["clock"]).read_text())

    def transport(self):
        return TwoPages()


class TestClockSource(ListingStreamSource):
    __test__ = False

    @classmethod
    def name(cls):
        return "listing_api_stream_test"

    def streamReader(self, schema):
        return TestClockReader(dict(self.options))


def test_restarts_neither_lose_nor_repeat_pages(spark, tmp_path):
    spark.dataSource.register(TestClockSource)
    clock, landed = tmp_path / "clock", str(tmp_path / "landed")

    def run(crawl):
        clock.write_text(str(crawl))
        pages = (spark.readStream.format("listing_api_stream_test").option("clock", str(clock)).option("districts", "1,2,3")
                 .option("region", "13000").option("pause_s", "0").load())
        query = pages.writeStream.format("parquet").option("checkpointLocation", str(tmp_path / "offsets")).trigger(availableNow=True).start(landed)
        assert query.awaitTermination(120)
        return sorted(tuple(r) for r in spark.read.parquet(landed).select("crawl_id", "area_v2", "page").collect())

    crawl = lambda n: [(n, a, p) for a in (1, 2, 3) for p in (1, 2)]
    assert run(5) == crawl(5)
    assert run(5) == crawl(5)
    assert run(8) == crawl(5) + crawl(8)


def test_a_repeated_batch_fetches_the_same_crawl():
    reader = ListingStreamReader({"districts": "1,2", "region": "13000"})
    again = [reader.partitions({"crawl": 5}, {"crawl": 6}) for _ in range(2)]
    assert again[0] == again[1] and [(p.crawl_id, p.area) for p in again[0]] == [(6, 1), (6, 2)]
