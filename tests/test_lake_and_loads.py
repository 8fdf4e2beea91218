import datetime as dt
from decimal import Decimal

import pytest

from lakemark.operators import quality
from lakemark.operators.lake import Lake, NoSnapshotError
from lakemark.plans import retail_models as rm
from lakemark.plans import sales_jobs
from lakemark.plans.retail_queries import workspace
from lakemark.sources.sales_db import FACT_COLUMNS, SalesSource

DAY = dt.date(2024, 12, 2)


def test_snapshot_retry_replaces_only_its_batch(spark):
    lake, _ = workspace(spark, "t_snapshot")
    df = spark.createDataFrame([(1, "Toys"), (2, "Home"), (3, "Toys")], "prod_id bigint, prod_category string")
    lake.land(df, "sales", "products", DAY, batch_id=1)
    lake.land(df, "sales", "products", DAY, batch_id=2)
    lake.land(df.where("prod_category = 'Toys'"), "sales", "products", DAY, batch_id=1)
    got = sorted((r.prod_id, r.batch_id) for r in lake.scan_all("sales", "products").collect())
    assert got == [(1, 1), (1, 2), (2, 2), (3, 1), (3, 2)]


def test_uncommitted_batch_is_invisible_and_latest_needs_a_snapshot(spark):
    lake, _ = workspace(spark, "t_uncommitted")
    with pytest.raises(NoSnapshotError):
        lake.scan_latest("retail", "products")
    df = spark.createDataFrame([(1,)], "product_id bigint")
    lake.write_batch(df, "retail", "products", DAY, 1)
    with pytest.raises(NoSnapshotError):
        lake.scan_all("retail", "products")
    lake.land(df, "retail", "products", DAY + dt.timedelta(days=7), 1)
    assert [r.snapshot_date for r in lake.scan_latest("retail", "products").collect()] == [DAY + dt.timedelta(days=7)]
    with pytest.raises(ValueError):
        lake.table_path("retail", "calendar")


def test_mart_and_fact_on_hand_sized_carts(spark):
    # Made-up products, carts and lines.
    products = spark.createDataFrame(
        [(1, "beauty"), (2, "beauty"), (3, "groceries"), (4, "furniture")], "product_id bigint, category string")
    lines = spark.createDataFrame([
        (1, 1, 1, dt.date(2024, 1, 1), 2, Decimal("10"), Decimal("20"), Decimal("18")),
        (1, 1, 2, dt.date(2024, 1, 1), 1, Decimal("20"), Decimal("20"), Decimal("15")),
        (60, 2, 3, dt.date(2024, 2, 29), 5, Decimal("2"), Decimal("10"), Decimal("10")),
        (60, 2, 3, dt.date(2024, 2, 29), 0, Decimal("2"), Decimal("0"), Decimal("0")),
        (366, 9, 1, dt.date(2024, 12, 31), 8, Decimal("10"), Decimal("80"), Decimal("76")),
        (367, 1, 99, dt.date(2025, 1, 1), 1, Decimal("7"), Decimal("7"), Decimal("7")),
    ], "cart_id bigint, user_id bigint, product_id bigint, order_date date, quantity bigint, "
       "price decimal(18,2), total decimal(18,2), discounted_total decimal(18,2)")
    from lakemark.functions.calendar import calendar_days
    dates = calendar_days(spark, dt.date(2024, 1, 1), dt.date(2024, 12, 31))
    assert dates.count() == 366
    fct = rm.fct_orders(lines, dates)
    keys = sorted((r.cart_id, r.date_id) for r in fct.collect())
    assert keys == [(1, 20240101), (1, 20240101), (60, 20240229), (60, 20240229), (366, 20241231), (367, None)]
    mart = {r.category: r for r in rm.mart_revenue_by_category(fct, products).collect()}
    assert set(mart) == {"beauty", "groceries"}
    assert (mart["beauty"].total_orders, mart["beauty"].total_revenue) == (3, Decimal("120.00"))
    assert round(mart["beauty"].avg_discount_pct, 4) == 13.3333
    assert (mart["groceries"].total_orders, mart["groceries"].avg_discount_pct) == (2, 0.0)


def test_assertions_count_nulls_duplicates_and_orphans(spark):
    child = spark.createDataFrame([(1,), (1,), (None,), (None,)], "k bigint")
    parent = spark.createDataFrame([(2,)], "k bigint")
    tables = {"child": child, "parent": parent}
    checks = [quality.Check("child", "k", "not_null"), quality.Check("child", "k", "unique"),
              quality.Check("child", "k", "relationships", "parent", "k")]
    got = {(r.test): (r.failures, r.passed) for r in quality.assertion_suite(checks, tables).collect()}
    assert got == {"not_null": (2, False), "unique": (1, False), "relationships": (2, False)}
    starter = rm.starter_union(spark)
    tables = {"starter_union": starter, "starter_filter": rm.starter_filter(starter)}
    rows = quality.assertion_suite([c for c in quality.RETAIL_CHECKS if c.model.startswith("starter")],
                                   tables).collect()
    assert [(r.model, r.test, r.failures) for r in rows if not r.passed] == [("starter_union", "not_null", 1)]


def _made_up_source(spark):
    # Made-up source fact: rows arrive over three months; one is late, one has no day.
    ts = dt.datetime
    rows = [
        (10, 1, ts(2020, 12, 30), 1, 1, Decimal("1.00"), Decimal("100.10"), ts(2020, 12, 30, 9)),
        (11, 1, ts(2020, 12, 31), 2, 1, Decimal("1.00"), Decimal("60.05"), ts(2020, 12, 31, 9)),
        (12, 1, None, 2, 1, Decimal("1.00"), Decimal("1.00"), ts(2020, 12, 31, 10)),
        (12, 1, ts(2020, 12, 31), 3, 1, Decimal("1.00"), Decimal("5.00"), ts(2021, 1, 5)),
        (12, 1, ts(2021, 1, 1), 3, 1, Decimal("1.00"), Decimal("30.00"), ts(2021, 1, 2)),
        (12, 1, ts(2021, 1, 1), 3, 1, Decimal("1.00"), Decimal("30.00"), ts(2021, 1, 2)),
        (13, 1, ts(2021, 2, 3), 3, 1, Decimal("1.00"), Decimal("7.00"), ts(2021, 2, 4)),
        (13, 1, None, 3, 1, Decimal("1.00"), Decimal("7.00"), ts(2021, 2, 4)),
    ]
    df = spark.createDataFrame(rows, "PROD_ID bigint, CUST_ID bigint, TIME_ID timestamp_ntz, CHANNEL_ID bigint, "
                                     "PROMO_ID bigint, QUANTITY_SOLD decimal(10,2), AMOUNT_SOLD decimal(10,2), "
                                     "ROW_INSERTED_AT timestamp_ntz")
    return SalesSource(spark, lambda name: df)


def _bag(df):
    return sorted((tuple(r) for r in df.select(*FACT_COLUMNS).collect()), key=lambda r: tuple(map(str, r)))


def test_one_pass_replay_equals_run_by_run(spark):
    source = _made_up_source(spark)
    instants = [dt.datetime(2020, 12, 1), dt.datetime(2021, 1, 1), dt.datetime(2021, 2, 1),
                dt.datetime(2021, 3, 1), dt.datetime(2021, 4, 1)]
    lake_a, wh_a = workspace(spark, "t_replay_a")
    lake_b, wh_b = workspace(spark, "t_replay_b")
    runs_a = sales_jobs.replay_schedule(source, lake_a, wh_a, instants)
    runs_b = sales_jobs.run_schedule(source, lake_b, wh_b, instants)
    assert runs_a == runs_b
    assert [r.rows_landed for r in runs_a] == [0, 3, 2, 1, 0]
    assert [r.high_water_mark for r in runs_a] == [None, dt.date(2020, 12, 31), dt.date(2021, 1, 1),
                                                    dt.date(2021, 2, 3), dt.date(2021, 2, 3)]
    fa = _bag(wh_a.table("core", "fct_sales"))
    fb = _bag(wh_b.table("core", "fct_sales"))
    assert fa == fb and len(fa) == 6
    lake_c, wh_c = workspace(spark, "t_replay_c")
    runs_c = sales_jobs.replay_with_restart(source, lake_c, wh_c, instants, stop_at_run=3)
    assert runs_c == runs_a
    fc = _bag(wh_c.table("core", "fct_sales"))
    assert fc == fa


def test_rerun_of_extract_and_load_adds_nothing(spark):
    source = _made_up_source(spark)
    lake, wh = workspace(spark, "t_rerun")
    day = dt.date(2021, 3, 1)
    first = sales_jobs.extract_fact(source, lake, day)
    sales_jobs.SalesLoader(lake, wh).load(dimensions=False)
    second = sales_jobs.extract_fact(source, lake, day)
    results = sales_jobs.SalesLoader(lake, wh).load(dimensions=False)
    assert first.rows_landed == 8 and second.rows_landed == 0
    assert results[-1].rows == 0
    assert wh.table("core", "fct_sales").count() == 8


def _fixture_source(spark, rows):
    df = spark.createDataFrame(rows, "PROD_ID bigint, CUST_ID bigint, TIME_ID timestamp_ntz, CHANNEL_ID bigint, "
                                     "PROMO_ID bigint, QUANTITY_SOLD decimal(10,2), AMOUNT_SOLD decimal(10,2), "
                                     "ROW_INSERTED_AT timestamp_ntz")
    return SalesSource(spark, lambda name: df)


def test_strict_mark_skips_rows_on_the_mark_day(spark):
    ts = dt.datetime
    # Made-up rows: the fourth arrives after the mark reached its sale day.
    rows = [
        (10, 1, ts(2020, 12, 30), 1, 1, Decimal("1"), Decimal("100.10"), ts(2020, 12, 30, 12)),
        (11, 1, ts(2020, 12, 31), 2, 1, Decimal("1"), Decimal("60.05"), ts(2020, 12, 31, 12)),
        (12, 1, ts(2020, 12, 31), 2, 1, Decimal("1"), Decimal("40.05"), ts(2020, 12, 31, 13)),
        (12, 1, ts(2020, 12, 31), 3, 1, Decimal("1"), Decimal("5.00"), ts(2021, 1, 1, 9)),
        (12, 1, ts(2021, 1, 1), 3, 1, Decimal("1"), Decimal("30.00"), ts(2021, 1, 1, 10)),
    ]
    source = _fixture_source(spark, rows)
    lake, wh = workspace(spark, "t_strict_mark")
    run1 = sales_jobs.extract_fact(source, lake, dt.date(2021, 1, 1), as_of=ts(2021, 1, 1))
    first = sales_jobs.SalesLoader(lake, wh).load(dimensions=False)
    run2 = sales_jobs.extract_fact(source, lake, dt.date(2021, 1, 2), as_of=ts(2021, 1, 2))
    second = sales_jobs.SalesLoader(lake, wh).load(dimensions=False)
    run3 = sales_jobs.extract_fact(source, lake, dt.date(2021, 1, 3), as_of=ts(2021, 1, 3))
    third = sales_jobs.SalesLoader(lake, wh).load(dimensions=False)
    assert (run1.rows_landed, run1.mark) == (3, dt.date(2020, 12, 31))
    assert (run2.rows_landed, run2.mark) == (1, dt.date(2021, 1, 1))
    assert run3.rows_landed == 0
    assert [(r.action, r.rows) for r in first + second + third] == [("initial", 3), ("append", 1), ("append", 0)]
    amounts = sorted(r.amount_sold for r in wh.table("core", "fct_sales").collect())
    assert amounts == [Decimal("30.00"), Decimal("40.05"), Decimal("60.05"), Decimal("100.10")]


def test_two_deltas_before_one_load_are_both_loaded(spark):
    ts = dt.datetime
    # Made-up rows arriving in two extracts on the same day.
    rows = [
        (1, 1, ts(2021, 1, 1), 1, 1, Decimal("1"), Decimal("1.00"), ts(2021, 1, 1, 8)),
        (2, 1, ts(2021, 1, 2), 1, 1, Decimal("1"), Decimal("2.00"), ts(2021, 1, 2, 8)),
    ]
    source = _fixture_source(spark, rows)
    lake, wh = workspace(spark, "t_two_deltas")
    day = dt.date(2021, 1, 3)
    a = sales_jobs.extract_fact(source, lake, day, as_of=ts(2021, 1, 2))
    b = sales_jobs.extract_fact(source, lake, day, as_of=ts(2021, 1, 3))
    assert (a.batch_id, b.batch_id) == (1, 2)
    assert lake.committed_batches("sales", "sales") == [(day, 1), (day, 2)]
    result = sales_jobs.SalesLoader(lake, wh).load(dimensions=False)
    assert [(r.action, r.rows) for r in result] == [("initial", 2)]
    again = sales_jobs.SalesLoader(lake, wh).load(dimensions=False)
    assert [(r.action, r.rows) for r in again] == [("append", 0)]


def test_all_snapshots_versus_latest(spark):
    lake, _ = workspace(spark, "t_two_snapshots")
    df = spark.createDataFrame([(i,) for i in range(1, 5)], "product_id bigint")
    lake.land(df, "retail", "products", DAY)
    lake.land(df, "retail", "products", DAY + dt.timedelta(days=7))
    every = lake.scan_all("retail", "products")
    assert every.count() == 8
    dup = quality.unique_report([quality.Check("products", "product_id", "unique")], {"products": every})
    assert dup.count() == 4
    assert lake.scan_latest("retail", "products").count() == 4
