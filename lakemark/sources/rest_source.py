"""A Spark data source that pages through the shop REST API in parallel.

``spark.read.format("shop_api")`` with options:

* ``base_url`` - API root, e.g. ``https://shop.example`` (required unless a
  fetcher is given);
* ``endpoints`` - comma-separated, default ``/products,/users,/carts``;
* ``page_size`` (100), ``timeout`` seconds (10), ``retries`` (3),
  ``backoff`` seconds (0.5), ``pages_per_partition`` (16);
* ``run_id_base`` - run ids are ``run_id_base + i`` for the i-th endpoint.

The driver requests the first page of each endpoint to learn ``total``;
the remaining pages are split into input partitions of page ranges and
fetched by the executors.  Every HTTP response becomes one row shaped like
the recorded ``api_pages`` table, failed attempts included, so the paging
checks in :mod:`lakemark.sources.shop_api` decide afterwards whether a run
is complete.  Requests are retried on errors up to ``retries`` times.

A fetcher other than HTTP (for tests or recorded traffic) is any picklable
callable ``fetch(endpoint, skip, limit, timeout) -> (status, body)`` passed
to :func:`register` and selected with the ``fetcher`` option.
"""

from __future__ import annotations

import datetime as dt
import json
import math
import sys
import time
import urllib.error
import urllib.request
from dataclasses import dataclass

from pyspark import cloudpickle
from pyspark.sql import SparkSession
from pyspark.sql.datasource import DataSource, DataSourceReader, InputPartition

SCHEMA = ("page_id bigint, run_id bigint, endpoint string, fetched_at timestamp_ntz, skip bigint, "
          "page_limit bigint, http_status int, body string")

_FETCHERS: dict[str, object] = {}


def http_fetch(base_url: str):
    """A fetcher doing ``GET <base_url><endpoint>?limit=..&skip=..``."""
    def fetch(endpoint: str, skip: int, limit: int, timeout: float) -> tuple[int, str]:
        url = f"{base_url.rstrip('/')}{endpoint}?limit={limit}&skip={skip}"
        try:
            with urllib.request.urlopen(url, timeout=timeout) as resp:
                return resp.status, resp.read().decode("utf-8")
        except urllib.error.HTTPError as err:
            return err.code, err.read().decode("utf-8", "replace")
        except (urllib.error.URLError, TimeoutError, OSError) as err:
            return 599, json.dumps({"message": f"request failed: {err}"})
    return fetch


@dataclass
class PageRange(InputPartition):
    run_id: int
    endpoint: str
    first_page: int
    last_page: int


def _fetch_with_retries(fetch, endpoint: str, skip: int, limit: int, timeout: float,
                        retries: int, backoff: float, run_id: int):
    """Every attempt for one page, as api_pages rows; stops after a 200."""
    rows = []
    for attempt in range(retries + 1):
        status, body = fetch(endpoint, skip, limit, timeout)
        page_id = (run_id * 10_000_000 + skip // max(limit, 1)) * 10 + attempt
        now = dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
        rows.append((page_id, run_id, endpoint, now, skip, limit,
                     int(status), body))
        if status == 200:
            break
        time.sleep(backoff * (2 ** attempt))
    return rows


class ShopApiReader(DataSourceReader):
    def __init__(self, options: dict[str, str]):
        self.options = options
        self.limit = int(options.get("page_size", 100))
        self.timeout = float(options.get("timeout", 10))
        self.retries = int(options.get("retries", 3))
        self.backoff = float(options.get("backoff", 0.5))
        self.per_partition = int(options.get("pages_per_partition", 16))
        self.endpoints = [e.strip() for e in options.get("endpoints", "/products,/users,/carts").split(",")]
        self.run_id_base = int(options.get("run_id_base", 1))

    def _fetcher(self):
        name = self.options.get("fetcher")
        if name:
            return _FETCHERS[name] if name in _FETCHERS else _load_fetcher(name)
        return http_fetch(self.options["base_url"])

    def _total(self, endpoint: str) -> int:
        """Number of records of an endpoint; fails when its first page doesn't tell it."""
        rows = _fetch_with_retries(self._fetcher(), endpoint, 0, self.limit, self.timeout,
                                   self.retries, self.backoff, 0)
        status, body = rows[-1][6], rows[-1][7]
        try:
            total = json.loads(body).get("total") if status == 200 else None
        except (ValueError, AttributeError):
            total = None
        if not isinstance(total, int):
            raise RuntimeError(f"the first page of {endpoint} gives no total (status {status})")
        return total

    def partitions(self):
        parts = []
        for i, endpoint in enumerate(self.endpoints):
            run_id = self.run_id_base + i
            total = self._total(endpoint)
            pages = max(1, math.ceil(total / self.limit))
            for first in range(0, pages, self.per_partition):
                parts.append(PageRange(run_id, endpoint, first, min(pages, first + self.per_partition) - 1))
        return parts

    def read(self, partition: PageRange):
        fetch = self._fetcher()
        for page in range(partition.first_page, partition.last_page + 1):
            yield from _fetch_with_retries(fetch, partition.endpoint, page * self.limit, self.limit,
                                           self.timeout, self.retries, self.backoff, partition.run_id)


def _load_fetcher(name: str):
    module, _, attr = name.partition(":")
    mod = __import__(module, fromlist=[attr])
    return getattr(mod, attr)


class ShopApiDataSource(DataSource):
    @classmethod
    def name(cls) -> str:
        return "shop_api"

    def schema(self) -> str:
        return SCHEMA

    def reader(self, schema):
        return ShopApiReader(self.options)


def register(spark: SparkSession, fetchers: dict[str, object] | None = None) -> None:
    """Register the ``shop_api`` format; ``fetchers`` become selectable by name.

    The data source and the fetchers are shipped to the executors by value,
    so the executors need no copy of this package.
    """
    for fetcher in (fetchers or {}).values():
        module = getattr(fetcher, "__module__", None) or type(fetcher).__module__
        if module and module != "__main__" and not module.startswith(("pyspark", "builtins")):
            cloudpickle.register_pickle_by_value(sys.modules[module])
    cloudpickle.register_pickle_by_value(sys.modules[__name__])
    _FETCHERS.update(fetchers or {})
    spark.dataSource.register(ShopApiDataSource)
