"""Paging checks and record flattening on hand-built API responses.

Every page body below is made up for the test.
"""
import datetime as dt
import json
import re

import pytest
from pyspark.sql import functions as F

from lakemark.operators import flatten
from lakemark.sources import shop_api

SCHEMA = ("page_id bigint, run_id bigint, endpoint string, fetched_at timestamp_ntz, skip bigint, "
          "page_limit bigint, http_status int, body string")


def _pages(spark, runs):
    rows, page_id = [], 0
    for run_id, endpoint, total, pages in runs:
        key = endpoint.strip("/")
        for skip, count, status, *extra in pages:
            page_id += 1
            at = dt.datetime(2024, 12, 2, 2, 0) + dt.timedelta(seconds=page_id)
            if status != 200:
                body = json.dumps({"message": "Too many requests"})
            else:
                recs = extra[0] if extra else [{"id": skip + i + 1} for i in range(count)]
                body = json.dumps({key: recs, "total": total, "skip": skip, "limit": 100})
            rows.append((page_id, run_id, endpoint, at, skip, 100, status, body))
    return spark.createDataFrame(rows, SCHEMA)


@pytest.mark.parametrize("total,pages", [(0, 1), (100, 1), (101, 2), (250, 3)])
def test_complete_runs_return_every_record(spark, total, pages):
    page_list = [(100 * k, min(100, total - 100 * k), 200) for k in range(pages)]
    df = _pages(spark, [(1, "/products", total, page_list)])
    recs = shop_api.paged_records(df).collect()
    assert len(recs) == total
    assert sorted(r.record_pos for r in recs) == list(range(total))
    audit = shop_api.page_audit(df).collect()[0]
    assert audit.complete and audit.total == total and audit.records_received == total


def test_records_keep_their_json_text(spark):
    records = ["plain", "12", 12, None, {"id": 1}, [2], "{}", True]
    pages = _pages(spark, [(1, "/users", len(records), [(0, len(records), 200, records)])])
    found = shop_api.paged_records(pages).orderBy("record_pos").collect()
    assert [json.loads(r.record) for r in found] == records


def test_short_middle_page_makes_run_incomplete(spark):
    df = _pages(spark, [(1, "/users", 250, [(0, 100, 200), (100, 99, 200), (200, 50, 200)])])
    assert shop_api.paged_records(df).count() == 0
    audit = shop_api.page_audit(df).collect()[0]
    assert not audit.complete and audit.records_received == 249


def test_errors_retries_and_repeats_do_not_change_records(spark):
    pages = [(0, 100, 429), (0, 100, 200), (100, 50, 200), (100, 50, 200)]
    df = _pages(spark, [(7, "/carts", 150, pages)])
    assert shop_api.paged_records(df).count() == 150
    a = shop_api.page_audit(df).collect()[0]
    assert (a.pages_received, a.error_pages, a.repeated_pages, a.complete) == (4, 1, 1, True)


def test_text_after_the_json_makes_run_incomplete(spark):
    df = _pages(spark, [(1, "/users", 2, [(0, 2, 200)])])
    for ending in ("", " ", " }", ", {}", "{}", " gateway timeout"):
        cut_off = df.withColumn("body", F.concat("body", F.lit(ending)))
        assert shop_api.page_audit(cut_off).first().complete == (ending.strip() == "")


def test_records_stay_where_they_are_read(spark, data_dir):
    pages = spark.read.parquet(f"{data_dir}/sf0.001/api_pages.parquet").where("endpoint = '/users'")
    plan = shop_api.paged_records(pages)._jdf.queryExecution().executedPlan().toString()
    assert "EqualTo(endpoint,/users)" in plan
    # The only shuffle is that of the repeated pages' check, which spreads a run over its pages.
    assert re.findall(r"hashpartitioning\((.*?), \d+\)", plan) and plan.count("hashpartitioning") == 1
    assert re.search(r"hashpartitioning\(run_id#\w+, skip#\w+", plan)


def test_missing_skip_is_incomplete(spark):
    df = _pages(spark, [(1, "/products", 250, [(0, 100, 200), (200, 50, 200)])])
    assert shop_api.paged_records(df).count() == 0


def _records(spark, endpoint, recs):
    df = _pages(spark, [(1, endpoint, len(recs), [(0, len(recs), 200, recs)])])
    return shop_api.paged_records(df)


def test_product_validation_and_quarantine(spark):
    good = {"id": 1, "title": "Lamp ", "category": "Lighting", "price": 19.99, "rating": 4,
            "stock": 3, "brand": "Ello"}
    recs = [
        good,
        {**good, "id": 2, "brand": None},
        {k: v for k, v in good.items() if k != "brand"} | {"id": 3},
        {**good, "id": 4, "brand": 7},
        {k: v for k, v in good.items() if k != "title"} | {"id": 5},
        {**good, "id": 6, "title": None},
        {**good, "id": 7, "price": "19.99"},
        {**good, "id": 8, "stock": 2.5},
    ]
    c = flatten.classify_records(_records(spark, "/products", recs))
    rows = {r.product_id: r for r in flatten.products_from_classified(c).collect()}
    assert sorted(rows) == [1, 2, 3, 4]
    assert rows[1].product_name == "Lamp " and str(rows[1].price) == "19.99" and rows[1].rating == 4.0
    assert [rows[i].brand for i in (1, 2, 3, 4)] == ["Ello", None, None, None]
    reasons = sorted(r.reason for r in flatten.quarantined(c).collect())
    assert reasons == ["price: not a number", "stock: not an integer", "title: missing", "title: null"]


def test_user_and_cart_flattening(spark):
    addr = {"city": "Losu", "state": "Loash", "country": "Kalmora"}
    users = [{"id": 1, "firstName": " Ana", "lastName": "B", "age": 30, "gender": "f", "address": addr},
             {"id": 2, "firstName": "C", "lastName": "D", "age": 40, "gender": "m"},
             {"id": 3, "firstName": "E", "lastName": "F", "age": None, "gender": "m", "address": addr}]
    c = flatten.classify_records(_records(spark, "/users", users))
    got = flatten.users_from_classified(c).collect()
    assert [(u.user_id, u.first_name, u.city) for u in got] == [(1, " Ana", "Losu")]
    assert sorted(r.reason for r in flatten.quarantined(c).collect()) == ["address: missing", "age: null"]

    line = {"id": 5, "quantity": 2, "price": 10, "total": 20, "discountedTotal": 18.5}
    carts = [{"id": 1, "userId": 9, "products": [line, line, {**line, "quantity": 0, "total": 0}]},
             {"id": 2, "userId": 9, "products": []},
             {"id": 60, "userId": 9, "products": [{**line, "price": None}]},
             {"id": 367, "userId": 9, "products": [line]}]
    c = flatten.classify_records(_records(spark, "/carts", carts))
    lines = flatten.cart_lines_from_classified(c).collect()
    assert [(r.cart_id, r.quantity) for r in lines] == [(1, 2), (1, 2), (1, 0), (367, 2)]
    assert lines[0].order_date == dt.date(2024, 1, 1)
    assert lines[-1].order_date == dt.date(2025, 1, 1)
    assert str(lines[0].discounted_total) == "18.50"
    assert [r.reason for r in flatten.quarantined(c).collect()] == ["products[0].price: null"]


def test_every_record_accounted_once(spark, data_dir):
    pages = spark.read.parquet(f"{data_dir}/odd/api_pages.parquet")
    records = shop_api.paged_records(pages)
    c = flatten.classify_records(records)
    n_valid = (flatten.products_from_classified(c).count() + flatten.users_from_classified(c).count()
               + c.where("endpoint = '/carts' AND reason IS NULL").count())
    assert n_valid + flatten.quarantined(c).count() == records.count()


def test_newest_complete_runs_stop_at_the_first_day_that_has_one(spark, monkeypatch):
    pages = _pages(spark, [(run, "/users", 2, [(0, 1 if run == 4 else 2, 200)]) for run in (1, 2, 3, 4)]) \
        .withColumn("fetched_at", F.expr("fetched_at + make_dt_interval(cast(run_id AS int))"))
    checked, check = [], shop_api.complete_runs
    monkeypatch.setattr(shop_api, "complete_runs", lambda own: checked.append(own.count()) or check(own))
    assert shop_api.newest_complete_runs(pages) == [(3, dt.date(2024, 12, 5))] and len(checked) == 2
    assert shop_api.newest_complete_runs(pages.where("run_id = 4")) == []
