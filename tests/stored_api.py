"""A stand-in for the listing API that serves the bodies of an earlier crawl, for tests without a network."""

from __future__ import annotations

import sys

import pyarrow.parquet as pq
from pyspark import cloudpickle

from parcelframe.sources.listing_api import ListingApiReader, ListingApiSource

cloudpickle.register_pickle_by_value(sys.modules[__name__])


class StoredPages:
    """The latest landed body of each page of one crawl."""

    def __init__(self, path: str, crawl_id: int):
        rows = pq.read_table(path, filters=[("crawl_id", "=", crawl_id)]).sort_by("fetched_at").to_pylist()
        self.bodies = {(r["area_v2"], r["page"]): (r["http_status"], r["payload"]) for r in rows}

    def get(self, region, area, page, limit):
        return self.bodies.get((area, page), (404, "not landed"))


class StoredApiReader(ListingApiReader):
    def transport(self):
        return StoredPages(self.o["pages_path"], int(self.o["crawl_id"]))


class StoredApiSource(ListingApiSource):
    @classmethod
    def name(cls) -> str:
        return "stored_listing_api"

    def reader(self, schema):
        return StoredApiReader(dict(self.options))
