"""Paging and record rules checked against a plain-Python reading of the same rules."""
import datetime as dt
import json
from decimal import Decimal

import pyarrow.parquet as pq
import pytest

from lakemark.operators import flatten
from lakemark.sources import shop_api

COLL = {"/products": "products", "/users": "users", "/carts": "carts"}


def brute_force_runs(rows):
    runs = {}
    for r in rows:
        runs.setdefault(r["run_id"], []).append(r)
    out = {}
    for run_id, pages in runs.items():
        best = {}
        for p in pages:
            if p["http_status"] != 200:
                continue
            k = p["skip"]
            if k not in best or (p["fetched_at"], p["page_id"]) > (best[k]["fetched_at"], best[k]["page_id"]):
                best[k] = p
        ok, totals, limits, recs = True, set(), set(), {}
        for k, p in best.items():
            try:
                body = json.loads(p["body"])
            except ValueError:
                ok = False
                continue
            lst = body.get(COLL.get(p["endpoint"], ""))
            total = body.get("total")
            if not isinstance(lst, list) or not isinstance(total, int) or isinstance(total, bool):
                ok = False
                continue
            totals.add(total)
            limits.add(p["page_limit"])
            recs[k] = lst
        if ok and len(totals) == 1 and len(limits) == 1:
            t, lim = totals.pop(), limits.pop()
            want = {0} if t == 0 else set(range(0, t, lim))
            ok = set(best) == want and all(len(recs[k]) == min(lim, t - k) for k in best)
        else:
            ok = False
        day = min(p["fetched_at"] for p in pages).date()
        out[run_id] = (ok, day, {k + i: rec for k, lst in recs.items() for i, rec in enumerate(lst)})
    return out


def json_kind(v):
    if v is None:
        return "null"
    if isinstance(v, bool):
        return "bool"
    if isinstance(v, int):
        return "int" if -2**63 <= v < 2**63 else "bigint-overflow"
    if isinstance(v, float):
        return "float"
    return type(v).__name__


def brute_force_product(rec):
    if not isinstance(rec, dict):
        return None
    need = [("id", "int"), ("title", "str"), ("category", "str"), ("price", "num"),
            ("rating", "num"), ("stock", "int")]
    for key, kind in need:
        k = json_kind(rec.get(key)) if key in rec else "missing"
        if kind == "num" and k not in ("int", "float"):
            return None
        if kind != "num" and k != kind:
            return None
    brand = rec.get("brand") if isinstance(rec.get("brand"), str) else None
    return (rec["id"], rec["title"], rec["category"], Decimal(str(rec["price"])).quantize(Decimal("0.01")),
            brand, float(rec["rating"]), rec["stock"])


def _key(row):
    return tuple(str(x) for x in row)


@pytest.mark.parametrize("folder", ["sf0.1", "odd"])
def test_paging_and_products_match_brute_force(spark, data_dir, folder):
    path = f"{data_dir}/{folder}/api_pages.parquet"
    rows = pq.read_table(path).to_pylist()
    expected = brute_force_runs(rows)
    pages = spark.read.parquet(path)
    audit = {r.run_id: (r.complete, r.snapshot_date) for r in shop_api.page_audit(pages).collect()}
    assert audit == {k: (v[0], v[1]) for k, v in expected.items()}
    records = shop_api.paged_records(pages)
    got = {(r.run_id, r.record_pos): json.loads(r.record) for r in records.collect()}
    want = {(run, pos): rec for run, (ok, _, recs) in expected.items() if ok for pos, rec in recs.items()}
    assert got == want
    endpoint = {r["run_id"]: r["endpoint"] for r in rows}
    bf_products = sorted((
        (day, *p) for run, (ok, day, recs) in expected.items() if ok and endpoint[run] == "/products"
        for p in (brute_force_product(rec) for rec in recs.values()) if p is not None), key=_key)
    sp = flatten.products_from_classified(flatten.classify_records(records)).collect()
    assert sorted((tuple(r) for r in sp), key=_key) == bf_products
    assert dt.date(2024, 12, 2) in {d for _, d in audit.values()}
