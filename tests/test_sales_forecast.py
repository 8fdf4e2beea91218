"""The demand forecast against the sales that followed, and on small made-up sales."""

import datetime as dt
import math

import pytest

from lakemark.plans import sales_queries
from lakemark.plans.sales_forecast import demand_forecast
from lakemark.plans.sales_star import SalesStar
from reference_rows import duckdb_rows

# Units per product and month of a year, beside those of the same month a year before.
SOLD_AND_YEAR_BEFORE_SQL = """
WITH sold AS (
  SELECT PROD_ID, date_trunc('month', TIME_ID) AS month, SUM(QUANTITY_SOLD) AS units
  FROM sh_sales WHERE TIME_ID IS NOT NULL AND PROD_ID IN (SELECT PROD_ID FROM sh_products) GROUP BY ALL),
months AS (SELECT UNNEST(generate_series(DATE '{year}-01-01', DATE '{year}-12-01', INTERVAL 1 MONTH)) AS month)
SELECT p.PROD_ID, CAST(m.month AS DATE), CAST(n.units AS DECIMAL(20,2)), COALESCE(b.units, 0)
FROM (SELECT DISTINCT PROD_ID FROM sold WHERE month < DATE '{year}-01-01') p CROSS JOIN months m
LEFT JOIN sold n ON n.PROD_ID = p.PROD_ID AND n.month = m.month
LEFT JOIN sold b ON b.PROD_ID = p.PROD_ID AND b.month = m.month - INTERVAL 1 YEAR
"""


@pytest.mark.parametrize("folder,year", [("sf0.01", 2022), ("sf0.01", 2024), ("odd", 2024)])
def test_better_than_the_year_before(spark, data_dir, folder, year):
    tables = f"{data_dir}/{folder}"
    found = sales_queries.sales_demand_forecast_job(spark, tables, dt.date(year - 1, 12, 31)).collect()
    want = {row[:2]: row[2:] for row in duckdb_rows(tables, SOLD_AND_YEAR_BEFORE_SQL.format(year=year))}
    assert len(found) == len(want)
    assert {(r.prod_id, r.month): r.quantity_sold for r in found} == {key: sold for key, (sold, _) in want.items()}
    missed = sum(abs(r.forecast - float(r.quantity_sold or 0)) for r in found)
    assert missed <= 0.85 * sum(abs(float(before) - float(sold or 0)) for sold, before in want.values())


def _forecast(spark, sales, through=dt.date(2023, 12, 31)):
    fact = spark.createDataFrame(sales, "prod_id long, time_id date, units long") \
        .selectExpr("prod_id", "time_id", "CAST(units AS DECIMAL(10,2)) AS quantity_sold")
    products = spark.createDataFrame([(i,) for i in (1, 2, 3, 4, 4)], "prod_id long")
    star = SalesStar(fact=fact, products=products, channels=None, customers=None, times=None)
    return {(r.prod_id, r.month): (r.forecast, r.quantity_sold) for r in demand_forecast(star, through).collect()}


def test_levels_of_old_new_and_returned_products(spark):
    months = [dt.date(y, m, 15) for y in (2022, 2023) for m in range(1, 13)]
    sales = [(1, day, 10) for day in months] + [(2, months[-2], 6), (2, months[-1], 6), (2, None, 99), (9, months[-1], 99)] \
        + [(3, months[0], -12), (4, dt.date(2024, 1, 5), 7)]
    found = _forecast(spark, sales)
    assert {key[0] for key in found} == {1, 2, 3} and len(found) == 36
    growth = (120 + 12) / (120 - 12)
    for place in range(12):
        ahead = growth ** ((place + 6.5) / 12)
        month = dt.date(2024, place + 1, 1)
        assert found[1, month][0] == pytest.approx((120 + 120 * growth) / 24 * ahead)
        assert found[2, month][0] == pytest.approx(6 * ahead)
        assert found[3, month] == (0, None)
    # Later sales change what was sold, never the forecast.
    later = _forecast(spark, sales + [(1, dt.date(2024, 3, 1), 5), (1, dt.date(2024, 3, 1), 5)])
    assert later[1, dt.date(2024, 3, 1)] == (found[1, dt.date(2024, 3, 1)][0], 10)
    assert {key: row[0] for key, row in later.items()} == {key: row[0] for key, row in found.items()}


def test_without_a_year_before(spark):
    assert _forecast(spark, []) == {}
    assert all(math.isfinite(row[0]) for row in _forecast(spark, [(1, dt.date(2023, 12, 31), None)]).values())
