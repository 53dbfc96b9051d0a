"""The listing API as a stream: one crawl of all districts after another, landed as they are fetched.

``spark.readStream.format("listing_api_stream")`` starts a crawl whenever
``every_s`` seconds have passed.  The offset is the number of the crawl, which
is also its ``crawl_id``.  A batch that a restart repeats is fetched again under
the same number, so a sink that writes each batch once holds each crawl once.
Crawls that fell due while the stream was down are not made up for: the API
only shows the present, which the next crawl fetches.
"""

from __future__ import annotations

import sys
import time
from dataclasses import dataclass

from pyspark import cloudpickle
from pyspark.sql.datasource import DataSource, DataSourceStreamReader, InputPartition

from parcelframe.sources.listing_api import LANDED_SCHEMA, HttpTransport, crawl_district

# Executors receive the reader by value, so they need not have this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


@dataclass
class DistrictCrawl(InputPartition):
    crawl_id: int
    area: int


class ListingStreamReader(DataSourceStreamReader):
    def __init__(self, options: dict[str, str]):
        self.o = options

    def due_crawl(self) -> int:
        """Number of the crawl that is due now."""
        return int(time.time() // float(self.o.get("every_s", "86400")))

    def transport(self):
        """What fetches a page: an object with ``get(region, area, page, limit)``, which returns status and body."""
        o = self.o
        return HttpTransport(o["base_url"], float(o.get("timeout_s", "30")), int(o.get("retries", "3")),
                             float(o.get("backoff_s", "5")))

    def initialOffset(self) -> dict:
        return {"crawl": self.due_crawl() - 1}

    def latestOffset(self) -> dict:
        return {"crawl": self.due_crawl()}

    def partitions(self, start: dict, end: dict) -> list[DistrictCrawl]:
        if end["crawl"] <= start["crawl"]:
            return []
        return [DistrictCrawl(end["crawl"], int(a)) for a in self.o["districts"].split(",") if a.strip()]

    def read(self, partition: DistrictCrawl):
        o = self.o
        yield from crawl_district(self.transport(), partition.crawl_id, int(o["region"]), partition.area, int(o.get("page_size", "20")),
                                  int(o.get("quota", "200")), float(o.get("pause_s", "5")))


class ListingStreamSource(DataSource):
    """Options: districts (comma list), region, every_s, page_size, quota, pause_s, base_url, timeout_s, retries, backoff_s."""

    @classmethod
    def name(cls) -> str:
        return "listing_api_stream"

    def schema(self) -> str:
        return LANDED_SCHEMA

    def streamReader(self, schema):
        return ListingStreamReader(dict(self.options))
