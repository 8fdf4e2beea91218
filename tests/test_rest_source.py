"""The shop_api data source with an in-test fetcher (all responses are made up)."""
import json

from lakemark.sources import rest_source, shop_api


class FlakyShop:
    """Made-up API: 250 products; the page at skip 100 fails once with 429."""

    def __init__(self, total=250, short_skip=None):
        self.total, self.short_skip = total, short_skip

    def __call__(self, endpoint, skip, limit, timeout):
        if skip == 100 and not getattr(self, "_failed", False):
            self._failed = True
            return 429, json.dumps({"message": "Too many requests"})
        n = max(0, min(limit, self.total - skip))
        if skip == self.short_skip:
            n -= 1
        recs = [{"id": skip + i + 1, "title": f"item {skip + i + 1}"} for i in range(n)]
        return 200, json.dumps({"products": recs, "total": self.total, "skip": skip, "limit": limit})


def _read(spark, name):
    return (spark.read.format("shop_api").option("fetcher", name).option("endpoints", "/products")
            .option("backoff", "0").option("pages_per_partition", "1").load())


def test_parallel_paging_with_retry(spark):
    rest_source.register(spark, {"flaky": FlakyShop()})
    pages = _read(spark, "flaky").cache()
    statuses = sorted((r.skip, r.http_status) for r in pages.collect())
    assert (100, 200) in statuses and (0, 200) in statuses and (200, 200) in statuses
    records = shop_api.paged_records(pages)
    assert sorted(r.record_pos for r in records.collect()) == list(range(250))


def test_short_page_fails_the_run(spark):
    rest_source.register(spark, {"short": FlakyShop(short_skip=100)})
    pages = _read(spark, "short")
    assert shop_api.paged_records(pages).count() == 0
    assert not shop_api.page_audit(pages).collect()[0].complete
