import datetime as dt

import pytest
from pyspark.sql import functions as F

from lakemark.operators import flatten
from lakemark.operators.lake import NoSnapshotError
from lakemark.plans import retail_jobs, retail_queries
from lakemark.plans.retail_queries import read_pages, workspace
from lakemark.sources import rest_source


def test_loads_per_fetch_day(spark, data_dir):
    tables = f"{data_dir}/sf0.01"
    lake, wh = workspace(spark, "t_retail_loads")
    ext, loads = retail_jobs.retail_extract_and_load(spark, read_pages(spark, tables), lake, wh)
    by_load = {}
    for load_no, table, action, rows, skipped in loads:
        by_load.setdefault(load_no, {})[table] = (action, rows, skipped)
    assert by_load[1]["fct_orders"][0] == "initial"
    assert by_load[2]["fct_orders"][0] == "append"
    first_orders = [r for r in ext.landed if r[0] == "orders"][0]
    fact = wh.table("core", "fct_orders")
    appended = by_load[2]["fct_orders"][1]
    assert fact.count() == first_orders[2] + appended
    dims = wh.table("core", "dim_products").count()
    newest_products = max((r for r in ext.landed if r[0] == "products"), key=lambda r: r[1])
    assert dims == newest_products[2]
    assert [r for r in ext.landed if r[0] == "dates"] == [
        ("dates", d, 366, 0) for d in sorted({r[1] for r in ext.landed})]


def test_lake_profile_counts_match_extract(spark, data_dir):
    tables = f"{data_dir}/odd"
    profile = {(r.table_name, r.snapshot_date): r.row_count
               for r in retail_queries.lake_profile(spark, tables).collect()}
    extract = {(r.table_name, r.snapshot_date): r.row_count
               for r in retail_queries.retail_extract_job(spark, tables).collect()}
    assert profile == extract
    assert all(isinstance(d, dt.date) for _, d in profile)


def test_rejected_records_land_with_their_reasons(spark, data_dir):
    pages = read_pages(spark, f"{data_dir}/odd")
    lake, _ = workspace(spark, "t_quarantine")
    extract = retail_jobs.retail_extract_job(spark, pages, lake)
    want = retail_queries.rest_record_quarantine(spark, f"{data_dir}/odd").collect()
    got = [row for table in {t for t, _, _, rejected in extract.landed if rejected}
           for row in lake.scan_all("retail_quarantine", table).select(*want[0].__fields__).collect()]
    assert want and sorted(got) == sorted(want)


def test_second_run_on_the_same_lake_changes_nothing(spark, data_dir):
    pages = read_pages(spark, f"{data_dir}/sf0.001")
    lake, wh = workspace(spark, "t_elt_retail")

    def run():
        checks = sorted(map(tuple, retail_jobs.elt_retail(spark, pages, lake, wh).collect()))
        return checks, [sorted(map(repr, wh.table("core", t).collect()))
                        for t in ("dim_products", "dim_users", "dim_dates", "fct_orders")]

    first = run()
    loads = [tuple(r) for r in wh.ledger().where("table_name = 'fct_orders'").select("action", "rows", "skipped").collect()]
    assert [action for action, _, _ in loads] == ["initial", "append"] and loads[1][1] > 0 and loads[1][2] > 0
    assert run() == first


def test_one_failed_table_fails_the_job_after_the_others(spark, data_dir, monkeypatch):
    pages = read_pages(spark, f"{data_dir}/sf0.001")
    users = flatten.users_from_classified
    monkeypatch.setattr(flatten, "users_from_classified",
                        lambda rows, keep=(): users(rows, keep).withColumn("city", F.raise_error(F.lit("offline")).cast("string")))
    lake, wh = workspace(spark, "t_failed_table")
    with pytest.raises(retail_jobs.StepFailed, match="extract users.*offline"):
        retail_jobs.retail_extract_job(spark, pages, lake)
    assert [bool(lake.committed_batches("retail", t)) for t in ("products", "users", "dates", "orders")] == [
        True, False, True, True]

    scan = lake.scan_latest

    def broken_scan(source, table):
        if table == "products":
            raise OSError("offline")
        return scan(source, table)

    monkeypatch.setattr(lake, "scan_latest", broken_scan)
    with pytest.raises(retail_jobs.StepFailed, match="dim_products"):
        retail_jobs.retail_load_job(lake, wh)
    assert not wh.exists("core", "dim_products") and wh.table("core", "fct_orders").count() > 0


def test_elt_retail_is_repeatable(spark, data_dir):
    tables = f"{data_dir}/sf0.001"
    first = sorted(tuple(r) for r in retail_queries.elt_retail(spark, tables).collect())
    second = sorted(tuple(r) for r in retail_queries.elt_retail(spark, tables).collect())
    assert first == second and len(first) == 13
    starter = {(r[0], r[2]): (r[3], r[4]) for r in first if r[0].startswith("starter")}
    assert starter == {("starter_union", "not_null"): (1, False), ("starter_union", "unique"): (0, True),
                       ("starter_filter", "not_null"): (0, True), ("starter_filter", "unique"): (0, True)}


def test_scans_of_a_lake_without_snapshots(spark, tmp_path):
    # A response made up for the test: it holds one of two products, so its run is incomplete.
    body = '{"products": [{"id": 1}], "total": 2}'
    spark.createDataFrame([(1, 1, "/products", dt.datetime(2024, 12, 2), 0, 100, 200, body)], rest_source.SCHEMA) \
        .write.parquet(f"{tmp_path}/api_pages.parquet")
    found = retail_queries.snapshot_scan_all(spark, str(tmp_path))
    assert found.schema == retail_queries.flatten_products(spark, str(tmp_path)).schema and found.count() == 0
    with pytest.raises(NoSnapshotError):
        retail_queries.snapshot_scan_latest(spark, str(tmp_path))
