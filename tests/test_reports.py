import datetime as dt
from decimal import Decimal

import pytest

from lakemark.operators import quality
from lakemark.plans import reports, sales_queries, sales_star
from reference_rows import duckdb_rows


def _row_key(row):
    return tuple((x is None, str(x)) for x in row)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name,sql,ordered", [
    ("revenue_by_channel", reports.REVENUE_BY_CHANNEL_SQL, True),
    ("top_products", reports.TOP_PRODUCTS_SQL, True),
    ("revenue_by_year", reports.REVENUE_BY_YEAR_SQL, True),
    ("channel_rank", reports.CHANNEL_RANK_SQL, True),
    ("stg_sales_channels", sales_star.STG_SALES_CHANNELS_SQL, False),
    ("stg_sales_products", sales_star.STG_SALES_PRODUCTS_SQL, False),
    ("stg_sales_times", sales_star.STG_SALES_TIMES_SQL, False),
    ("stg_sales_customers", sales_star.STG_SALES_CUSTOMERS_SQL, False),
    ("sales_quality_suite", quality.SALES_QUALITY_SUITE_SQL, True),
])
def test_matches_reference_sql(spark, data_dir, folder, name, sql, ordered):
    tables = f"{data_dir}/{folder}"
    got = [tuple(r) for r in getattr(sales_queries, name)(spark, tables).collect()]
    want = duckdb_rows(tables, sql)
    if ordered:
        assert got == want
    else:
        assert sorted(got, key=_row_key) == sorted(want, key=_row_key)


def _hand_star(spark):
    # Made-up sales rows: two channels tie, two product ids share a name.
    channels = spark.createDataFrame(
        [(1, "Direct"), (2, "Internet"), (3, "Partners"), (4, "Catalog")], "channel_id bigint, channel_desc string")
    products = spark.createDataFrame([(10, "Mouse"), (11, "Mouse"), (12, "Cable")],
                                     "prod_id bigint, prod_name string")
    times = spark.createDataFrame(
        [(dt.date(2020, 12, 30), 2020), (dt.date(2020, 12, 31), 2020), (dt.date(2021, 1, 1), 2021)],
        "time_id date, calendar_year bigint")
    fact = spark.createDataFrame([
        (10, dt.date(2020, 12, 30), 1, Decimal("100.10")),
        (11, dt.date(2020, 12, 31), 2, Decimal("60.05")),
        (12, dt.date(2020, 12, 31), 2, Decimal("40.05")),
        (12, dt.date(2021, 1, 1), 3, Decimal("30.00")),
        (12, None, 3, None),
        (99, dt.date(2021, 1, 1), 9, Decimal("5.00")),
    ], "prod_id bigint, time_id date, channel_id bigint, amount_sold decimal(10,2)")
    return fact, channels, products, times


def test_hand_sized_reports(spark):
    fact, channels, products, times = _hand_star(spark)
    assert [tuple(r) for r in reports.channel_rank(fact, channels).collect()] == [
        ("Direct", Decimal("100.10"), 1), ("Internet", Decimal("100.10"), 1), ("Partners", Decimal("30.00"), 2)]
    assert [tuple(r) for r in reports.top_products(fact, products).collect()] == [
        ("Mouse", Decimal("160.15")), ("Cable", Decimal("70.05"))]
    assert [tuple(r) for r in reports.revenue_by_year(fact, times).collect()] == [
        (2020, Decimal("200.20")), (2021, Decimal("35.00"))]


def test_top_products_tie_at_cut_is_broken_by_name(spark):
    names = [f"name{i:02d}" for i in range(11)]
    products = spark.createDataFrame([(i, n) for i, n in enumerate(reversed(names))],
                                     "prod_id bigint, prod_name string")
    fact = spark.createDataFrame([(i, Decimal("5.00")) for i in range(11)],
                                 "prod_id bigint, amount_sold decimal(10,2)")
    got = [r.prod_name for r in reports.top_products(fact, products).collect()]
    assert got == names[:10]


def test_report_job_positions(spark):
    fact, channels, products, times = _hand_star(spark)
    rows = reports.sales_report(fact, channels, products, times).collect()
    by_report = {}
    for r in rows:
        by_report.setdefault(r.report, []).append((r.label, r.position, r.channel_rank))
    assert list(by_report) == reports.REPORT_ORDER
    assert by_report["revenue_by_channel"] == [("Direct", 1, None), ("Internet", 2, None), ("Partners", 3, None)]
    assert by_report["channel_rank"] == [("Direct", 1, 1), ("Internet", 2, 1), ("Partners", 3, 2)]
    assert by_report["revenue_by_year"] == [("2020", 1, None), ("2021", 2, None)]


def test_fact_scan_reads_only_needed_columns(spark, data_dir):
    df = sales_queries.revenue_by_channel(spark, f"{data_dir}/sf0.001")
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "ReadSchema: struct<CHANNEL_ID:bigint,AMOUNT_SOLD:decimal(10,2)>" in plan
