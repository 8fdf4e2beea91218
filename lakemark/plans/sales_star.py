"""The sales star: staging views and the core tables the reports read.

Staging views project the landed source tables to the columns the warehouse
uses, with lower-case names.  The core star holds the dimensions as whole
tables and the fact as loaded (see :mod:`lakemark.operators.warehouse`).
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakemark.sources.sales_db import DIMENSIONS, SalesSource

# Staged columns of each sales table, in order.
STAGED_COLUMNS = {
    "channels": ["channel_id", "channel_desc", "channel_class"],
    "customers": ["cust_id", "cust_first_name", "cust_last_name", "cust_gender",
                  "cust_year_of_birth", "cust_marital_status", "cust_city",
                  "cust_state_province", "country_id", "cust_income_level",
                  "cust_credit_limit"],
    "products": ["prod_id", "prod_name", "prod_desc", "prod_subcategory", "prod_category",
                 "prod_category_desc", "prod_status", "prod_list_price", "prod_min_price"],
    "times": ["time_id", "day_name", "day_number_in_week", "day_number_in_month",
              "calendar_week_number", "calendar_month_number", "calendar_month_desc",
              "calendar_month_name", "calendar_quarter_desc", "calendar_quarter_number",
              "calendar_year"],
    "sales": ["prod_id", "cust_id", "time_id", "channel_id", "quantity_sold", "amount_sold"],
}


def stage_columns(table: str, df: DataFrame) -> DataFrame:
    """Project a landed sales table to its staged columns.

    Day keys become dates (the source holds them as midnight timestamps).
    """
    cols = []
    for name in STAGED_COLUMNS[table]:
        col = F.col(name)
        if name == "time_id":
            col = F.to_date(col).alias("time_id")
        cols.append(col)
    return df.select(*cols)


def stg_sales_channels(channels: DataFrame) -> DataFrame:
    return stage_columns("channels", channels)


def stg_sales_customers(customers: DataFrame) -> DataFrame:
    return stage_columns("customers", customers)


def stg_sales_products(products: DataFrame) -> DataFrame:
    return stage_columns("products", products)


def stg_sales_times(times: DataFrame) -> DataFrame:
    return stage_columns("times", times)


def stg_sales_sales(sales: DataFrame) -> DataFrame:
    return stage_columns("sales", sales)


class SalesStar(NamedTuple):
    """Core tables of the sales star, lower-case columns, ``time_id`` as a date."""

    fact: DataFrame
    channels: DataFrame
    products: DataFrame
    customers: DataFrame
    times: DataFrame


def star_after_full_load(source: SalesSource) -> SalesStar:
    """The core star that one full extract and load of ``source`` produces.

    Dimensions are the whole source tables; the fact holds every source row.
    This reads the source directly and writes nothing; the warehouse path
    (:func:`lakemark.plans.sales_jobs.sales_load_job`) builds the same tables.
    """
    dims = {name: source.dimension(name) for name in DIMENSIONS}
    times = dims["times"].withColumn("time_id", F.to_date("time_id"))
    return SalesStar(fact=source.sales(), channels=dims["channels"],
                     products=dims["products"], customers=dims["customers"], times=times)


# Reference SQL (DuckDB dialect) for the staging views, over the source tables
# registered as views: after one full extract the newest snapshot of each
# table is the whole source table.
STG_SALES_CHANNELS_SQL = """
SELECT CHANNEL_ID AS channel_id, CHANNEL_DESC AS channel_desc, CHANNEL_CLASS AS channel_class
FROM sh_channels
"""

STG_SALES_CUSTOMERS_SQL = """
SELECT CUST_ID AS cust_id, CUST_FIRST_NAME AS cust_first_name, CUST_LAST_NAME AS cust_last_name,
       CUST_GENDER AS cust_gender, CUST_YEAR_OF_BIRTH AS cust_year_of_birth,
       CUST_MARITAL_STATUS AS cust_marital_status, CUST_CITY AS cust_city,
       CUST_STATE_PROVINCE AS cust_state_province, COUNTRY_ID AS country_id,
       CUST_INCOME_LEVEL AS cust_income_level, CUST_CREDIT_LIMIT AS cust_credit_limit
FROM sh_customers
"""

STG_SALES_PRODUCTS_SQL = """
SELECT PROD_ID AS prod_id, PROD_NAME AS prod_name, PROD_DESC AS prod_desc,
       PROD_SUBCATEGORY AS prod_subcategory, PROD_CATEGORY AS prod_category,
       PROD_CATEGORY_DESC AS prod_category_desc, PROD_STATUS AS prod_status,
       PROD_LIST_PRICE AS prod_list_price, PROD_MIN_PRICE AS prod_min_price
FROM sh_products
"""

STG_SALES_TIMES_SQL = """
SELECT CAST(TIME_ID AS DATE) AS time_id, DAY_NAME AS day_name, DAY_NUMBER_IN_WEEK AS day_number_in_week,
       DAY_NUMBER_IN_MONTH AS day_number_in_month, CALENDAR_WEEK_NUMBER AS calendar_week_number,
       CALENDAR_MONTH_NUMBER AS calendar_month_number, CALENDAR_MONTH_DESC AS calendar_month_desc,
       CALENDAR_MONTH_NAME AS calendar_month_name, CALENDAR_QUARTER_DESC AS calendar_quarter_desc,
       CALENDAR_QUARTER_NUMBER AS calendar_quarter_number, CALENDAR_YEAR AS calendar_year
FROM sh_times
"""

STG_SALES_SALES_SQL = """
SELECT PROD_ID AS prod_id, CUST_ID AS cust_id, CAST(TIME_ID AS DATE) AS time_id,
       CHANNEL_ID AS channel_id, QUANTITY_SOLD AS quantity_sold, AMOUNT_SOLD AS amount_sold
FROM sh_sales
"""

FULL_EXTRACT_SQL = """
SELECT PROD_ID AS prod_id, CUST_ID AS cust_id, CAST(TIME_ID AS DATE) AS time_id,
       CHANNEL_ID AS channel_id, PROMO_ID AS promo_id, QUANTITY_SOLD AS quantity_sold,
       AMOUNT_SOLD AS amount_sold, ROW_INSERTED_AT AS row_inserted_at
FROM sh_sales
"""
