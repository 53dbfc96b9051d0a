"""A Spark data source that crawls the paged listing API, one district per partition.

``spark.read.format("listing_api")`` plans one input partition per district,
so districts are fetched in parallel across executors while pages of one
district are fetched in order, with a pause between pages.  A district goes on
until its running ad count reaches ``min(total, quota)``, however short its
pages are, or until an empty or unusable page.  The page that reaches the count
is kept whole.  Every fetched body is landed as is, with its status, for the
ingest job to decode.

Requests have timeouts and bounded retries with back-off on 429 and 5xx.  A
subclass of the reader can bring another ``transport``.
"""

from __future__ import annotations

import datetime
import json
import sys
import time
import urllib.error
import urllib.request

from pyspark import cloudpickle
from pyspark.sql.datasource import DataSource, DataSourceReader, InputPartition

# Executors receive the reader by value, so they need not have this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

LANDED_SCHEMA = ("crawl_id bigint, area_v2 bigint, page int, fetched_at timestamp, "
                 "http_status int, payload string")

# Query string of one listing page: region and district codes, the category
# group, the offset of the page's first ad, the page number, the sort key,
# the page size, and the flag asking for the ads' parameters.
PAGE_QUERY = ("region_v2={region}&area_v2={area}&cg=1000&o={offset}&page={page}"
              "&st=s,k&limit={limit}&key_param_included=true")


class HttpTransport:
    """GET ``{base_url}?{query}`` with a timeout and bounded retries on throttling and server errors."""

    def __init__(self, base_url: str, timeout_s: float = 30.0, retries: int = 3, backoff_s: float = 5.0,
                 user_agent: str = "Mozilla/5.0"):
        self.base_url, self.timeout_s, self.retries, self.backoff_s = base_url, timeout_s, retries, backoff_s
        self.user_agent = user_agent

    def get(self, region: int, area: int, page: int, limit: int) -> tuple[int, str]:
        url = f"{self.base_url}?" + PAGE_QUERY.format(region=region, area=area, offset=limit * (page - 1),
                                                       page=page, limit=limit)
        status, body = 0, ""
        for attempt in range(self.retries + 1):
            try:
                req = urllib.request.Request(url, headers={"User-Agent": self.user_agent})
                with urllib.request.urlopen(req, timeout=self.timeout_s) as resp:
                    return resp.status, resp.read().decode("utf-8", errors="replace")
            except urllib.error.HTTPError as err:
                status, body = err.code, err.read().decode("utf-8", errors="replace")
                if status != 429 and status < 500:
                    return status, body
            except (urllib.error.URLError, TimeoutError) as err:
                status, body = 599, str(err)
            time.sleep(self.backoff_s * (2 ** attempt))
        return status, body


def _ads_and_total(status: int, body: str) -> tuple[int | None, int | None]:
    """Number of ads and the reported total of a body; (None, None) when unusable."""
    if status != 200:
        return None, None
    try:
        doc = json.loads(body)
    except (ValueError, TypeError):
        return None, None
    if not isinstance(doc, dict) or not isinstance(doc.get("ads"), list):
        return None, None
    total = doc.get("total")
    try:
        total = int(total) if total is not None else None
    except (TypeError, ValueError):
        total = None
    return len(doc["ads"]), total


def crawl_district(transport, crawl_id: int, region: int, area: int, page_size: int, quota: int,
                   pause_s: float):
    """Fetch one district's pages in order; yield one landed row per fetched page."""
    page, running = 1, 0
    while True:
        status, body = transport.get(region, area, page, page_size)
        yield (crawl_id, area, page, datetime.datetime.now(datetime.timezone.utc), status, body)
        n_ads, total = _ads_and_total(status, body)
        if n_ads is None or n_ads == 0:
            return
        running += n_ads
        if running >= (quota if total is None else min(total, quota)):
            return
        page += 1
        if pause_s:
            time.sleep(pause_s)


def fetch_pages(transport, crawl_id: int, region: int, area: int, pages: list[int], page_size: int,
                pause_s: float):
    """Fetch exactly the given pages of one district, in order (resuming a stopped crawl)."""
    for i, page in enumerate(sorted(pages)):
        if i and pause_s:
            time.sleep(pause_s)
        status, body = transport.get(region, area, page, page_size)
        yield (crawl_id, area, page, datetime.datetime.now(datetime.timezone.utc), status, body)


def _requested_pages(spec: str) -> dict[int, list[int]]:
    """Parse ``"area:page,area:page,..."`` into pages per district."""
    out: dict[int, list[int]] = {}
    for item in spec.split(","):
        if item.strip():
            area, page = item.split(":")
            out.setdefault(int(area), []).append(int(page))
    return out


class ListingApiReader(DataSourceReader):
    def __init__(self, options: dict[str, str]):
        self.o = options

    def partitions(self):
        if self.o.get("pages"):
            return [InputPartition(a) for a in sorted(_requested_pages(self.o["pages"]))]
        return [InputPartition(int(a)) for a in self.o["districts"].split(",") if a.strip()]

    def transport(self):
        """What fetches a page: an object with ``get(region, area, page, limit)``, which returns status and body."""
        o = self.o
        return HttpTransport(o["base_url"], float(o.get("timeout_s", "30")), int(o.get("retries", "3")),
                             float(o.get("backoff_s", "5")))

    def read(self, partition):
        o, transport = self.o, self.transport()
        if o.get("pages"):
            yield from fetch_pages(transport, int(o["crawl_id"]), int(o["region"]), partition.value,
                                   _requested_pages(o["pages"])[partition.value], int(o.get("page_size", "20")),
                                   float(o.get("pause_s", "5")))
            return
        yield from crawl_district(transport, int(o["crawl_id"]), int(o["region"]), partition.value,
                                  int(o.get("page_size", "20")), int(o.get("quota", "200")),
                                  float(o.get("pause_s", "5")))


class ListingApiSource(DataSource):
    """Options: districts (comma list) or pages (``area:page`` list, fetched as given), region,
    crawl_id, page_size, quota, pause_s, base_url, timeout_s, retries, backoff_s."""

    @classmethod
    def name(cls) -> str:
        return "listing_api"

    def schema(self) -> str:
        return LANDED_SCHEMA

    def reader(self, schema):
        return ListingApiReader(dict(self.options))

