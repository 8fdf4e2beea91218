"""Stopped and failed writes, retried: on small made-up tables."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from lakemark.operators.lake import Lake
from lakemark.operators.warehouse import Warehouse
from lakemark.plans import sales_jobs
from lakemark.session import new_workspace

DAY = dt.date(2025, 1, 1)


def test_failed_retry_keeps_the_committed_batch(spark):
    lake = Lake(spark, new_workspace(spark, "t_failed_retry"))
    lake.land(spark.range(10), "sales", "products", DAY)
    broken = spark.range(10).select(F.when(F.col("id") > 7, F.raise_error(F.lit("stopped"))).otherwise(F.col("id")).alias("id"))
    with pytest.raises(Exception, match="stopped"):
        lake.land(broken, "sales", "products", DAY)
    assert lake.scan_all("sales", "products").count() == 10
    assert Lake(spark, lake.root).scan_latest("sales", "products").count() == 10
    lake.land(spark.range(3), "sales", "products", DAY)
    assert lake.scan_all("sales", "products").count() == 3


def test_load_stopped_before_its_record_is_repeated_once(spark):
    root = new_workspace(spark, "t_stopped_load")
    rows = [(1, DAY), (2, DAY + dt.timedelta(days=1)), (3, DAY + dt.timedelta(days=2))]
    days = spark.createDataFrame(rows, "id bigint, day date")

    def warehouse():
        wh = Warehouse(spark, root, "t_stopped_load")
        wh.create_schemas()
        return wh

    for staged in (days.limit(1), days.limit(1), days, days):
        # Every second load stops between writing its rows and recording them.
        warehouse().load_fact("fct", staged, "day")
        wh = warehouse()
        result, mark = wh.load_fact("fct", staged, "day")
        wh.record_loads(wh.next_load_no(), [result], {"fct": mark})
        assert wh.table("core", "fct").count() == warehouse().table("core", "fct").count() == staged.count()


def test_other_tables_land_when_one_is_offline(spark, data_dir):
    source = sales_jobs.SalesSource.from_parquet(spark, f"{data_dir}/sf0.001")
    lake = Lake(spark, new_workspace(spark, "t_offline"))
    dimension = source.dimension

    class Offline:
        def __getattr__(self, name):
            return getattr(source, name)

        def dimension(self, table):
            if table == "products":
                raise OSError("offline")
            return dimension(table)

    with pytest.raises(Exception, match="products"):
        sales_jobs.sales_extract_job(Offline(), lake, DAY)
    landed = {t for t in ("channels", "products", "customers", "times", "sales") if lake.committed_batches("sales", t)}
    assert landed == {"channels", "customers", "times", "sales"}

    # Without products no load is whole, but every other core table is there and recorded.
    wh = Warehouse(spark, new_workspace(spark, "t_offline_load"), "t_offline_load")
    with pytest.raises(Exception, match="dim_products"):
        sales_jobs.sales_load_job(lake, wh)
    assert {r.table_name for r in wh.ledger().collect()} == {"dim_channels", "dim_customers", "dim_times", "fct_sales"}


def test_failed_fact_leaves_loaded_dimensions_on_record(spark, data_dir, monkeypatch):
    source = sales_jobs.SalesSource.from_parquet(spark, f"{data_dir}/sf0.001")
    lake = Lake(spark, new_workspace(spark, "t_failed_fact"))
    sales_jobs.sales_extract_job(source, lake, DAY)
    wh = Warehouse(spark, new_workspace(spark, "t_failed_fact_load"), "t_failed_fact")
    with monkeypatch.context() as patch:
        patch.setattr(lake, "scan_batches", lambda source, table, batches, scan=lake.scan_batches:
                      scan(source, table, batches if table != "sales" else [(DAY, 99)]))
        with pytest.raises(Exception, match="load fct_sales"):
            sales_jobs.sales_load_job(lake, wh)
    assert wh.ledger().count() == 4
    assert ("fct_sales", "initial") in [row[:2] for row in sales_jobs.sales_load_job(lake, wh)]
