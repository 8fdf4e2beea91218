"""Retail-family runs over a folder holding the recorded ``api_pages`` table.

Each function takes a session and the folder and returns one DataFrame.
Functions that land or load data work in a fresh folder under the shared
work folder (``spark.checkpoint.dir``), so runs never see each other's files.
"""

from __future__ import annotations

import datetime as dt
import uuid
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakemark.functions.calendar import calendar_per_day
from lakemark.operators import flatten, quality
from lakemark.operators.lake import Lake, NoSnapshotError
from lakemark.operators.warehouse import Warehouse
from lakemark.plans import retail_jobs as jobs
from lakemark.plans import retail_models as models
from lakemark.plans import sales_jobs
from lakemark.session import ensure_checkpoint_dir, new_workspace
from lakemark.sources import shop_api
from lakemark.sources.sales_db import SalesSource


def read_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/api_pages.parquet")


def workspace(spark: SparkSession, name: str) -> tuple[Lake, Warehouse]:
    root = new_workspace(spark, name)
    prefix = f"{name}_{uuid.uuid4().hex[:8]}"
    return Lake(spark, f"{root}/lake"), Warehouse(spark, f"{root}/warehouse", prefix)


def stored(spark: SparkSession, name: str, model: DataFrame) -> DataFrame:
    """A model written as a table of a new warehouse, and read from there."""
    _, wh = workspace(spark, name)
    wh.create_schemas()
    wh.replace_table("models", name, model)
    return wh.table("models", name)


# paging and flattening

def rest_paginated_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    return shop_api.paged_records(read_pages(spark, tables_dir))


def rest_page_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    return shop_api.page_audit(read_pages(spark, tables_dir))


def _classified(spark: SparkSession, tables_dir: str, endpoint: str) -> DataFrame:
    own = read_pages(spark, tables_dir).where(F.col("endpoint") == endpoint)
    return flatten.classify_records(shop_api.paged_records(own))


def flatten_products(spark: SparkSession, tables_dir: str) -> DataFrame:
    return flatten.products_from_classified(_classified(spark, tables_dir, "/products"))


def flatten_users(spark: SparkSession, tables_dir: str) -> DataFrame:
    return flatten.users_from_classified(_classified(spark, tables_dir, "/users"))


def explode_cart_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return flatten.cart_lines_from_classified(_classified(spark, tables_dir, "/carts"))


def rest_record_quarantine(spark: SparkSession, tables_dir: str) -> DataFrame:
    return flatten.record_quarantine(rest_paginated_scan(spark, tables_dir))


def date_dimension(spark: SparkSession, tables_dir: str,
                   first: dt.date = jobs.CALENDAR_FIRST, last: dt.date = jobs.CALENDAR_LAST) -> DataFrame:
    days = shop_api.fetch_days(read_pages(spark, tables_dir))
    return calendar_per_day(days, first, last)


# models built straight from the newest complete runs, each from what it depends on

def _newest(spark: SparkSession, tables_dir: str, endpoint: str) -> DataFrame:
    """The endpoint's rows of its newest day with a complete run; no row without one."""
    own = read_pages(spark, tables_dir).where(F.col("endpoint") == endpoint)
    records = shop_api.paged_records(own, shop_api.newest_complete_runs(own))
    return jobs.flatten_for(endpoint, flatten.classify_records(records))


def stg_retail_products(spark: SparkSession, tables_dir: str) -> DataFrame:
    return models.stg_retail_products(_newest(spark, tables_dir, "/products"))


def stg_retail_users(spark: SparkSession, tables_dir: str) -> DataFrame:
    return models.stg_retail_users(_newest(spark, tables_dir, "/users"))


def stg_retail_dates(spark: SparkSession, tables_dir: str) -> DataFrame:
    newest = shop_api.fetch_days(read_pages(spark, tables_dir)).agg(F.max("snapshot_date").alias("snapshot_date"))
    return models.stg_retail_dates(calendar_per_day(
        newest.where(F.col("snapshot_date").isNotNull()), jobs.CALENDAR_FIRST, jobs.CALENDAR_LAST))


def stg_retail_orders(spark: SparkSession, tables_dir: str) -> DataFrame:
    return models.stg_retail_orders(_newest(spark, tables_dir, "/carts"))


def dim_products(spark: SparkSession, tables_dir: str) -> DataFrame:
    return stored(spark, "dim_products", models.dim_products(stg_retail_products(spark, tables_dir)))


def dim_users(spark: SparkSession, tables_dir: str) -> DataFrame:
    return stored(spark, "dim_users", models.dim_users(stg_retail_users(spark, tables_dir)))


def dim_dates(spark: SparkSession, tables_dir: str) -> DataFrame:
    return stored(spark, "dim_dates", models.dim_dates(stg_retail_dates(spark, tables_dir)))


def fct_orders(spark: SparkSession, tables_dir: str) -> DataFrame:
    dates = models.dim_dates(stg_retail_dates(spark, tables_dir))
    return stored(spark, "fct_orders", models.fct_orders(stg_retail_orders(spark, tables_dir), dates))


def mart_revenue_by_category(spark: SparkSession, tables_dir: str) -> DataFrame:
    products = models.dim_products(stg_retail_products(spark, tables_dir))
    return stored(spark, "mart_revenue_by_category", models.mart_revenue_by_category(fct_orders(spark, tables_dir), products))


def mart_product_pairs(spark: SparkSession, tables_dir: str) -> DataFrame:
    ensure_checkpoint_dir(spark)
    lines = models.fct_orders(stg_retail_orders(spark, tables_dir), models.dim_dates(stg_retail_dates(spark, tables_dir)))
    baskets = lines.select("cart_id", "product_id").distinct().checkpoint()
    return stored(spark, "mart_product_pairs", models.mart_product_pairs(baskets))


def retail_dimension_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Build both dimensions' histories over all fetch days; returns that of the products."""
    _, wh = workspace(spark, "dimension_history")
    jobs.dimension_history_job(read_pages(spark, tables_dir), wh)
    return wh.table("core", "products_history")


def mart_price_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    return stored(spark, "mart_price_check", models.mart_price_check(
        explode_cart_lines(spark, tables_dir), retail_dimension_history(spark, tables_dir)))


def _transformed(spark: SparkSession, tables_dir: str, name: str) -> Warehouse:
    """A warehouse after the whole retail transform of the newest snapshots."""
    lake, wh = workspace(spark, name)
    status = jobs.JobStatus()
    jobs.retail_extract_job(spark, read_pages(spark, tables_dir), lake)
    jobs.stage_retail(lake, wh, status)
    status.raise_if_failed(name)
    jobs.retail_transform_job(spark, wh, count_views=False)
    return wh


def starter_union(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _transformed(spark, tables_dir, "starter_union").table("models", "starter_union")


def starter_filter(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _transformed(spark, tables_dir, "starter_filter").table("models", "starter_filter")


def _checked_models(spark: SparkSession, tables_dir: str) -> dict[str, DataFrame]:
    """The models that the assertions read; each is built once, as the assertions scan it once."""
    starter, dates = models.starter_union(spark), models.dim_dates(stg_retail_dates(spark, tables_dir))
    return {"dim_products": models.dim_products(stg_retail_products(spark, tables_dir)),
            "dim_users": models.dim_users(stg_retail_users(spark, tables_dir)), "dim_dates": dates,
            "fct_orders": models.fct_orders(stg_retail_orders(spark, tables_dir), dates),
            "starter_union": starter, "starter_filter": models.starter_filter(starter)}


def dq_not_null(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.not_null_report(quality.RETAIL_CHECKS, _checked_models(spark, tables_dir))


def dq_unique(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.unique_report(quality.RETAIL_CHECKS, _checked_models(spark, tables_dir))


def dq_relationships(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.relationships_report(quality.RETAIL_CHECKS, _checked_models(spark, tables_dir))


def dq_suite(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.assertion_suite(quality.RETAIL_CHECKS, _checked_models(spark, tables_dir))


# jobs through the lake and the warehouse

def retail_extract_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    lake, _ = workspace(spark, "retail_extract")
    ext = jobs.retail_extract_job(spark, read_pages(spark, tables_dir), lake)
    return jobs.extract_report(spark, ext)


def _extracted_lake(spark: SparkSession, tables_dir: str, name: str) -> Lake:
    lake, _ = workspace(spark, name)
    jobs.retail_extract_job(spark, read_pages(spark, tables_dir), lake)
    return lake


def _loaded(spark: SparkSession, tables_dir: str, name: str) -> tuple[Lake, Warehouse, list[tuple]]:
    lake, wh = workspace(spark, name)
    _, loads = jobs.retail_extract_and_load(spark, read_pages(spark, tables_dir), lake, wh)
    return lake, wh, loads


def retail_load_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    _, _, loads = _loaded(spark, tables_dir, "retail_load")
    return spark.createDataFrame(loads, jobs.LOAD_SCHEMA)


def retail_fact_incremental_append(spark: SparkSession, tables_dir: str) -> DataFrame:
    _, wh, _ = _loaded(spark, tables_dir, "retail_fact_append")
    return wh.table("core", "fct_orders")


def dimension_full_refresh(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Refresh the core dimensions of both families, each in its own warehouse; returns the retail products."""
    sales_jobs.refresh_dimensions(SalesSource.from_parquet(spark, tables_dir), *workspace(spark, "sales_dimension_refresh"))
    _, wh, _ = _loaded(spark, tables_dir, "dimension_refresh")
    return wh.table("core", "dim_products")


def retail_transform_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    _, wh, _ = _loaded(spark, tables_dir, "retail_transform")
    rows = jobs.retail_transform_job(spark, wh)
    return spark.createDataFrame(rows, "model string, rows bigint")


def elt_retail(spark: SparkSession, tables_dir: str) -> DataFrame:
    lake, wh = workspace(spark, "elt_retail")
    return jobs.elt_retail(spark, read_pages(spark, tables_dir), lake, wh)


def snapshot_scan_all(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Product rows of every committed snapshot; none when no day had a complete run."""
    lake = _extracted_lake(spark, tables_dir, "snapshot_scan_all")
    try:
        return lake.scan_all("retail", "products").select("snapshot_date", *flatten.PRODUCT_COLUMNS)
    except NoSnapshotError:
        return spark.createDataFrame([], f"snapshot_date date, {flatten.PRODUCT_SCHEMA}")


def snapshot_scan_latest(spark: SparkSession, tables_dir: str) -> DataFrame:
    lake = _extracted_lake(spark, tables_dir, "snapshot_scan_latest")
    return lake.scan_latest("retail", "products").select("snapshot_date", *flatten.PRODUCT_COLUMNS)


def lake_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    lake = _extracted_lake(spark, tables_dir, "lake_profile")
    return (lake.profile().where(F.col("source") == "retail")
            .select("table_name", "snapshot_date", "row_count", "column_types"))


# Reference SQL (DuckDB dialect) for the calendar snapshots: the 2024
# calendar once per fetch day of the recorded responses in api_pages.
DATE_DIMENSION_SQL = """
WITH fetch_days AS (
  SELECT DISTINCT CAST(MIN(fetched_at) AS DATE) AS snapshot_date FROM api_pages GROUP BY run_id),
days AS (
  SELECT CAST(d AS DATE) AS date
  FROM generate_series(DATE '2024-01-01', DATE '2024-12-31', INTERVAL 1 DAY) AS t(d))
SELECT f.snapshot_date, CAST(strftime(d.date, '%Y%m%d') AS BIGINT) AS date_id, d.date,
       CAST(day(d.date) AS BIGINT) AS day, CAST(month(d.date) AS BIGINT) AS month,
       CAST(year(d.date) AS BIGINT) AS year, CAST(quarter(d.date) AS BIGINT) AS quarter
FROM fetch_days f, days d
ORDER BY f.snapshot_date, date_id
"""


# Reference SQL (DuckDB dialect, JSON functions) over the recorded responses
# registered as the view api_pages.  The shared part finds the complete
# paging runs and lists their records; the product and mart queries then
# apply the validation rules and the star's joins independently of the
# DataFrame code.
_COMPLETE_RECORDS_SQL = """
WITH runs AS (
  SELECT run_id, CAST(MIN(fetched_at) AS DATE) AS snapshot_date FROM api_pages GROUP BY run_id),
usable AS (
  SELECT *, '$.' || substr(endpoint, 2) AS coll FROM (
    SELECT *, ROW_NUMBER() OVER (PARTITION BY run_id, skip ORDER BY fetched_at DESC, page_id DESC) AS rn
    FROM api_pages WHERE http_status = 200) WHERE rn = 1),
pages AS (
  SELECT run_id, skip, page_limit, endpoint, body, coll,
         CASE WHEN json_valid(body) AND json_type(body, coll) = 'ARRAY'
              THEN json_array_length(body, coll) END AS n,
         CASE WHEN json_valid(body) AND json_type(body, '$.total') IN ('UBIGINT', 'BIGINT')
              THEN CAST(json_extract(body, '$.total') AS BIGINT) END AS total
  FROM usable),
complete AS (
  SELECT run_id FROM pages GROUP BY run_id
  HAVING BOOL_AND(n IS NOT NULL AND total IS NOT NULL AND page_limit > 0 AND skip >= 0
                  AND skip % page_limit = 0
                  AND (CASE WHEN total = 0 THEN skip = 0 ELSE skip < total END)
                  AND n = LEAST(page_limit, total - skip))
     AND MIN(total) = MAX(total) AND MIN(page_limit) = MAX(page_limit)
     AND COUNT(*) = CASE WHEN MIN(total) = 0 THEN 1 ELSE (MIN(total) + MIN(page_limit) - 1) // MIN(page_limit) END),
recs AS (
  SELECT p.run_id, p.endpoint, r.snapshot_date,
         unnest(CAST(json_extract(p.body, p.coll) AS JSON[])) AS rec, p.skip + unnest(range(CAST(p.n AS BIGINT))) AS record_pos
  FROM pages p JOIN complete USING (run_id) JOIN runs r USING (run_id))
"""

_PRODUCT_ROWS_SQL = """
       snapshot_date,
       CAST(json_extract(rec, '$.id') AS BIGINT) AS product_id,
       json_extract_string(rec, '$.title') AS product_name,
       json_extract_string(rec, '$.category') AS category,
       CAST(json_extract_string(rec, '$.price') AS DECIMAL(18,2)) AS price,
       CASE WHEN json_type(rec, '$.brand') = 'VARCHAR' THEN json_extract_string(rec, '$.brand') END AS brand,
       CAST(json_extract(rec, '$.rating') AS DOUBLE) AS rating,
       CAST(json_extract(rec, '$.stock') AS BIGINT) AS stock
FROM recs
WHERE endpoint = '/products' AND json_type(rec) = 'OBJECT'
  AND json_type(rec, '$.id') IN ('BIGINT', 'UBIGINT')
  AND json_type(rec, '$.title') = 'VARCHAR'
  AND json_type(rec, '$.category') = 'VARCHAR'
  AND json_type(rec, '$.price') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
  AND json_type(rec, '$.rating') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
  AND json_type(rec, '$.stock') IN ('BIGINT', 'UBIGINT')
"""

FLATTEN_PRODUCTS_SQL = _COMPLETE_RECORDS_SQL + "SELECT" + _PRODUCT_ROWS_SQL

# Successive snapshots with equal attributes share the difference of the
# snapshot's number and the number of such rows before.
RETAIL_DIMENSION_HISTORY_SQL = _COMPLETE_RECORDS_SQL + f""",
products AS (SELECT run_id, record_pos, {_PRODUCT_ROWS_SQL}),
newest AS (
  SELECT * FROM products
  QUALIFY ROW_NUMBER() OVER (PARTITION BY snapshot_date, product_id ORDER BY run_id DESC, record_pos DESC) = 1),
days AS (
  SELECT snapshot_date, ROW_NUMBER() OVER (ORDER BY snapshot_date) AS place,
         LEAD(snapshot_date) OVER (ORDER BY snapshot_date) AS next_day
  FROM (SELECT DISTINCT snapshot_date FROM complete JOIN runs USING (run_id)
        WHERE run_id IN (SELECT run_id FROM pages WHERE endpoint = '/products'))),
placed AS (
  SELECT *, place - ROW_NUMBER() OVER (
    PARTITION BY product_id, product_name, category, price, brand, rating, stock ORDER BY place) AS stretch
  FROM newest JOIN days USING (snapshot_date))
SELECT product_id, product_name, category, price, brand, rating, stock,
       MIN(snapshot_date) AS valid_from, ARG_MAX_NULL(next_day, place) AS valid_to
FROM placed GROUP BY product_id, product_name, category, price, brand, rating, stock, stretch
"""

MART_REVENUE_BY_CATEGORY_SQL = _COMPLETE_RECORDS_SQL + """
,
products AS (
  SELECT snapshot_date, CAST(json_extract(rec, '$.id') AS BIGINT) AS product_id,
         json_extract_string(rec, '$.category') AS category
  FROM recs
  WHERE endpoint = '/products' AND json_type(rec) = 'OBJECT'
    AND json_type(rec, '$.id') IN ('BIGINT', 'UBIGINT') AND json_type(rec, '$.title') = 'VARCHAR'
    AND json_type(rec, '$.category') = 'VARCHAR'
    AND json_type(rec, '$.price') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
    AND json_type(rec, '$.rating') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
    AND json_type(rec, '$.stock') IN ('BIGINT', 'UBIGINT')),
carts AS (
  SELECT snapshot_date, rec, CAST(json_extract(rec, '$.products') AS JSON[]) AS lines
  FROM recs
  WHERE endpoint = '/carts' AND json_type(rec) = 'OBJECT'
    AND json_type(rec, '$.id') IN ('BIGINT', 'UBIGINT') AND json_type(rec, '$.userId') IN ('BIGINT', 'UBIGINT')
    AND json_type(rec, '$.products') = 'ARRAY'),
valid_carts AS (
  SELECT * FROM carts
  WHERE COALESCE(list_bool_and(list_transform(lines, lambda x:
          json_type(x) = 'OBJECT'
          AND json_type(x, '$.id') IN ('BIGINT', 'UBIGINT')
          AND json_type(x, '$.quantity') IN ('BIGINT', 'UBIGINT')
          AND json_type(x, '$.price') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
          AND json_type(x, '$.total') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
          AND json_type(x, '$.discountedTotal') IN ('BIGINT', 'UBIGINT', 'DOUBLE'))), TRUE)),
lines AS (
  SELECT snapshot_date, unnest(lines) AS line FROM valid_carts),
orders AS (
  SELECT snapshot_date, CAST(json_extract(line, '$.id') AS BIGINT) AS product_id,
         CAST(json_extract_string(line, '$.total') AS DECIMAL(18,2)) AS total,
         CAST(json_extract_string(line, '$.discountedTotal') AS DECIMAL(18,2)) AS discounted_total
  FROM lines),
newest_products AS (SELECT * FROM products WHERE snapshot_date = (
  SELECT MAX(r.snapshot_date) FROM runs r JOIN complete USING (run_id)
  WHERE r.run_id IN (SELECT run_id FROM api_pages WHERE endpoint = '/products'))),
newest_orders AS (SELECT * FROM orders WHERE snapshot_date = (
  SELECT MAX(r.snapshot_date) FROM runs r JOIN complete USING (run_id)
  WHERE r.run_id IN (SELECT run_id FROM api_pages WHERE endpoint = '/carts')))
SELECT p.category, CAST(COUNT(*) AS BIGINT) AS total_orders,
       CAST(SUM(o.total) AS DECIMAL(28,2)) AS total_revenue,
       AVG(CASE WHEN o.total <> 0
                THEN (1 - CAST(o.discounted_total AS DOUBLE) / CAST(o.total AS DOUBLE)) * 100 END)
         AS avg_discount_pct
FROM newest_orders o JOIN newest_products p ON o.product_id = p.product_id
GROUP BY p.category
"""

# Typed rows of the valid records of complete runs, and the newest complete
# snapshot day of each endpoint, for the retail queries below.
_INT = "('BIGINT', 'UBIGINT')"
_NUM = "('BIGINT', 'UBIGINT', 'DOUBLE')"
_TYPED_SQL = _COMPLETE_RECORDS_SQL.rstrip() + f""",
products_all AS (
  SELECT snapshot_date, CAST(json_extract(rec, '$.id') AS BIGINT) AS product_id,
         json_extract_string(rec, '$.title') AS product_name, json_extract_string(rec, '$.category') AS category,
         CAST(json_extract_string(rec, '$.price') AS DECIMAL(18,2)) AS price,
         CASE WHEN json_type(rec, '$.brand') = 'VARCHAR' THEN json_extract_string(rec, '$.brand') END AS brand,
         CAST(json_extract(rec, '$.rating') AS DOUBLE) AS rating, CAST(json_extract(rec, '$.stock') AS BIGINT) AS stock
  FROM recs
  WHERE endpoint = '/products' AND json_type(rec) = 'OBJECT' AND json_type(rec, '$.id') IN {_INT}
    AND json_type(rec, '$.title') = 'VARCHAR' AND json_type(rec, '$.category') = 'VARCHAR'
    AND json_type(rec, '$.price') IN {_NUM} AND json_type(rec, '$.rating') IN {_NUM}
    AND json_type(rec, '$.stock') IN {_INT}),
users_all AS (
  SELECT snapshot_date, CAST(json_extract(rec, '$.id') AS BIGINT) AS user_id,
         json_extract_string(rec, '$.firstName') AS first_name, json_extract_string(rec, '$.lastName') AS last_name,
         CAST(json_extract(rec, '$.age') AS BIGINT) AS age, json_extract_string(rec, '$.gender') AS gender,
         json_extract_string(rec, '$.address.city') AS city, json_extract_string(rec, '$.address.state') AS state,
         json_extract_string(rec, '$.address.country') AS country
  FROM recs
  WHERE endpoint = '/users' AND json_type(rec) = 'OBJECT' AND json_type(rec, '$.id') IN {_INT}
    AND json_type(rec, '$.firstName') = 'VARCHAR' AND json_type(rec, '$.lastName') = 'VARCHAR'
    AND json_type(rec, '$.age') IN {_INT} AND json_type(rec, '$.gender') = 'VARCHAR'
    AND json_type(rec, '$.address') = 'OBJECT' AND json_type(rec, '$.address.city') = 'VARCHAR'
    AND json_type(rec, '$.address.state') = 'VARCHAR' AND json_type(rec, '$.address.country') = 'VARCHAR'),
carts_all AS (
  SELECT snapshot_date, CAST(json_extract(rec, '$.id') AS BIGINT) AS cart_id,
         CAST(json_extract(rec, '$.userId') AS BIGINT) AS user_id,
         CAST(json_extract(rec, '$.products') AS JSON[]) AS lines
  FROM recs
  WHERE endpoint = '/carts' AND json_type(rec) = 'OBJECT' AND json_type(rec, '$.id') IN {_INT}
    AND json_type(rec, '$.userId') IN {_INT} AND json_type(rec, '$.products') = 'ARRAY'),
valid_carts AS (
  SELECT * FROM carts_all
  WHERE COALESCE(list_bool_and(list_transform(lines, lambda x:
          json_type(x) = 'OBJECT' AND json_type(x, '$.id') IN {_INT}
          AND json_type(x, '$.quantity') IN {_INT} AND json_type(x, '$.price') IN {_NUM}
          AND json_type(x, '$.total') IN {_NUM} AND json_type(x, '$.discountedTotal') IN {_NUM})), TRUE)),
cart_lines_all AS (
  SELECT snapshot_date, cart_id, user_id,
         CAST(json_extract(line, '$.id') AS BIGINT) AS product_id,
         CASE WHEN cart_id >= 1 AND cart_id - 1 <= DATE '9999-12-31' - DATE '2024-01-01'
              THEN CAST(DATE '2024-01-01' + CAST(cart_id - 1 AS INTEGER) AS DATE) END AS order_date,
         CAST(json_extract(line, '$.quantity') AS BIGINT) AS quantity,
         CAST(json_extract_string(line, '$.price') AS DECIMAL(18,2)) AS price,
         CAST(json_extract_string(line, '$.total') AS DECIMAL(18,2)) AS total,
         CAST(json_extract_string(line, '$.discountedTotal') AS DECIMAL(18,2)) AS discounted_total
  FROM (SELECT *, unnest(lines) AS line FROM valid_carts)),
newest AS (
  SELECT e.endpoint, MAX(r.snapshot_date) AS snapshot_date
  FROM runs r JOIN complete USING (run_id)
  JOIN (SELECT DISTINCT run_id, endpoint FROM api_pages) e USING (run_id)
  GROUP BY e.endpoint),
stg_products AS (
  SELECT product_id, product_name, category, price, brand, rating, stock FROM products_all
  WHERE snapshot_date = (SELECT snapshot_date FROM newest WHERE endpoint = '/products')),
stg_users AS (
  SELECT user_id, first_name, last_name, age, gender, city, state, country FROM users_all
  WHERE snapshot_date = (SELECT snapshot_date FROM newest WHERE endpoint = '/users')),
stg_orders AS (
  SELECT cart_id, user_id, product_id, order_date, quantity, price, total, discounted_total FROM cart_lines_all
  WHERE snapshot_date = (SELECT snapshot_date FROM newest WHERE endpoint = '/carts')),
dates AS (
  SELECT CAST(strftime(d, '%Y%m%d') AS BIGINT) AS date_id, CAST(d AS DATE) AS date,
         CAST(day(d) AS BIGINT) AS day, CAST(month(d) AS BIGINT) AS month,
         CAST(year(d) AS BIGINT) AS year, CAST(quarter(d) AS BIGINT) AS quarter
  FROM generate_series(DATE '2024-01-01', DATE '2024-12-31', INTERVAL 1 DAY) AS t(d))
"""

FLATTEN_USERS_SQL = _TYPED_SQL + "SELECT * FROM users_all"
EXPLODE_CART_LINES_SQL = _TYPED_SQL + "SELECT * FROM cart_lines_all"
STG_RETAIL_PRODUCTS_SQL = _TYPED_SQL + "SELECT * FROM stg_products"
STG_RETAIL_USERS_SQL = _TYPED_SQL + "SELECT * FROM stg_users"
STG_RETAIL_ORDERS_SQL = _TYPED_SQL + "SELECT * FROM stg_orders"
STG_RETAIL_DATES_SQL = _TYPED_SQL + "SELECT * FROM dates"
DIM_PRODUCTS_SQL = _TYPED_SQL + (
    "SELECT product_id, product_name, category, brand, price, rating, stock FROM stg_products")
FCT_ORDERS_SQL = _TYPED_SQL + """
SELECT o.cart_id, o.user_id, o.product_id, d.date_id, o.quantity, o.price, o.total, o.discounted_total
FROM stg_orders o LEFT JOIN dates d ON o.order_date = d.date
"""
MART_PRODUCT_PAIRS_SQL = f"""
WITH baskets AS (SELECT DISTINCT cart_id, product_id FROM ({FCT_ORDERS_SQL})),
single AS (SELECT product_id, COUNT(*) AS carts FROM baskets GROUP BY product_id)
SELECT a.product_id AS product_a, b.product_id AS product_b, COUNT(*) AS carts_together,
       ANY_VALUE(sa.carts) AS carts_a, ANY_VALUE(sb.carts) AS carts_b,
       CAST(COUNT(*) AS DOUBLE) * (SELECT COUNT(DISTINCT cart_id) FROM baskets)
         / (CAST(ANY_VALUE(sa.carts) AS DOUBLE) * ANY_VALUE(sb.carts)) AS lift
FROM baskets a JOIN baskets b ON a.cart_id = b.cart_id AND a.product_id < b.product_id
JOIN single sa ON sa.product_id = a.product_id JOIN single sb ON sb.product_id = b.product_id
GROUP BY 1, 2
"""
MART_PRICE_CHECK_SQL = f"""
SELECT l.snapshot_date, l.product_id, v.price AS list_price, COUNT(*) AS cart_lines,
       COUNT(*) FILTER (l.price <> v.price) AS lines_off, CAST(SUM(l.total) AS DECIMAL(28,2)) AS total_charged,
       CAST(SUM(l.quantity * CAST(v.price AS DECIMAL(38,2))) AS DECIMAL(38,2)) AS total_at_list
FROM ({EXPLODE_CART_LINES_SQL}) l JOIN ({RETAIL_DIMENSION_HISTORY_SQL}) v
  ON v.product_id = l.product_id AND v.valid_from <= l.snapshot_date
  AND (v.valid_to IS NULL OR v.valid_to > l.snapshot_date)
GROUP BY l.snapshot_date, l.product_id, v.price
"""
STARTER_UNION_SQL = "SELECT CAST(1 AS INTEGER) AS id UNION ALL SELECT CAST(NULL AS INTEGER)"
STARTER_FILTER_SQL = "SELECT CAST(1 AS INTEGER) AS id"

DQ_NOT_NULL_SQL = _TYPED_SQL + """
SELECT model, column_name, CAST(failures AS BIGINT) AS failures FROM (
  SELECT 0 AS k, 'dim_products' AS model, 'product_id' AS column_name,
         (SELECT COUNT(*) FROM stg_products WHERE product_id IS NULL) AS failures
  UNION ALL SELECT 1, 'dim_users', 'user_id', (SELECT COUNT(*) FROM stg_users WHERE user_id IS NULL)
  UNION ALL SELECT 2, 'dim_dates', 'date_id', (SELECT COUNT(*) FROM dates WHERE date_id IS NULL)
  UNION ALL SELECT 3, 'fct_orders', 'cart_id', (SELECT COUNT(*) FROM stg_orders WHERE cart_id IS NULL)
  UNION ALL SELECT 4, 'starter_union', 'id', 1
  UNION ALL SELECT 5, 'starter_filter', 'id', 0)
ORDER BY k
"""

DQ_UNIQUE_SQL = _TYPED_SQL + """
SELECT 'dim_products' AS model, 'product_id' AS column_name, CAST(product_id AS VARCHAR) AS value,
       CAST(COUNT(*) AS BIGINT) AS occurrences
FROM stg_products WHERE product_id IS NOT NULL GROUP BY product_id HAVING COUNT(*) > 1
UNION ALL
SELECT 'dim_users', 'user_id', CAST(user_id AS VARCHAR), CAST(COUNT(*) AS BIGINT)
FROM stg_users WHERE user_id IS NOT NULL GROUP BY user_id HAVING COUNT(*) > 1
UNION ALL
SELECT 'dim_dates', 'date_id', CAST(date_id AS VARCHAR), CAST(COUNT(*) AS BIGINT)
FROM dates GROUP BY date_id HAVING COUNT(*) > 1
"""

_ORPHANS_SQL = """,
orphans AS (
  SELECT 'product_id' AS column_name, product_id AS value, COUNT(*) AS n FROM stg_orders o
  WHERE product_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM stg_products p WHERE p.product_id = o.product_id)
  GROUP BY product_id
  UNION ALL
  SELECT 'user_id', user_id, COUNT(*) FROM stg_orders o
  WHERE user_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM stg_users u WHERE u.user_id = o.user_id)
  GROUP BY user_id)
"""

DQ_RELATIONSHIPS_SQL = _TYPED_SQL.rstrip() + _ORPHANS_SQL + """
SELECT 'fct_orders' AS model, column_name, CAST(value AS BIGINT) AS value, CAST(n AS BIGINT) AS rows
FROM orphans
"""

DQ_SUITE_SQL = _TYPED_SQL.rstrip() + _ORPHANS_SQL + """
SELECT model, column_name, test, CAST(failures AS BIGINT) AS failures, failures = 0 AS passed FROM (
  SELECT 0 AS k, 'dim_products' AS model, 'product_id' AS column_name, 'not_null' AS test,
         (SELECT COUNT(*) FROM stg_products WHERE product_id IS NULL) AS failures
  UNION ALL SELECT 1, 'dim_products', 'product_id', 'unique',
         (SELECT COUNT(*) FROM (SELECT product_id FROM stg_products WHERE product_id IS NOT NULL
                                GROUP BY product_id HAVING COUNT(*) > 1))
  UNION ALL SELECT 2, 'dim_users', 'user_id', 'not_null', (SELECT COUNT(*) FROM stg_users WHERE user_id IS NULL)
  UNION ALL SELECT 3, 'dim_users', 'user_id', 'unique',
         (SELECT COUNT(*) FROM (SELECT user_id FROM stg_users WHERE user_id IS NOT NULL
                                GROUP BY user_id HAVING COUNT(*) > 1))
  UNION ALL SELECT 4, 'dim_dates', 'date_id', 'not_null', 0
  UNION ALL SELECT 5, 'dim_dates', 'date_id', 'unique',
         (SELECT COUNT(*) FROM (SELECT date_id FROM dates GROUP BY date_id HAVING COUNT(*) > 1))
  UNION ALL SELECT 6, 'fct_orders', 'cart_id', 'not_null', (SELECT COUNT(*) FROM stg_orders WHERE cart_id IS NULL)
  UNION ALL SELECT 7, 'fct_orders', 'product_id', 'relationships',
         (SELECT COALESCE(SUM(n), 0) FROM orphans WHERE column_name = 'product_id')
  UNION ALL SELECT 8, 'fct_orders', 'user_id', 'relationships',
         (SELECT COALESCE(SUM(n), 0) FROM orphans WHERE column_name = 'user_id')
  UNION ALL SELECT 9, 'starter_union', 'id', 'unique', 0
  UNION ALL SELECT 10, 'starter_union', 'id', 'not_null', 1
  UNION ALL SELECT 11, 'starter_filter', 'id', 'unique', 0
  UNION ALL SELECT 12, 'starter_filter', 'id', 'not_null', 0)
ORDER BY k
"""

SNAPSHOT_SCAN_ALL_SQL = _TYPED_SQL + "SELECT * FROM products_all"
SNAPSHOT_SCAN_LATEST_SQL = _TYPED_SQL + """
SELECT * FROM products_all WHERE snapshot_date = (SELECT snapshot_date FROM newest WHERE endpoint = '/products')
"""
DIMENSION_FULL_REFRESH_SQL = _TYPED_SQL + "SELECT * FROM stg_products"

_LANDED_SQL = """,
complete_days AS (
  SELECT DISTINCT r.snapshot_date, e.endpoint
  FROM runs r JOIN complete USING (run_id) JOIN (SELECT DISTINCT run_id, endpoint FROM api_pages) e USING (run_id)),
fetch_days AS (SELECT DISTINCT snapshot_date FROM runs),
landed AS (
  SELECT d.snapshot_date, 0 AS k, 'products' AS table_name,
         (SELECT COUNT(*) FROM products_all p WHERE p.snapshot_date = d.snapshot_date) AS row_count,
         (SELECT COUNT(*) FROM recs r WHERE r.endpoint = '/products' AND r.snapshot_date = d.snapshot_date)
           - (SELECT COUNT(*) FROM products_all p WHERE p.snapshot_date = d.snapshot_date) AS quarantined
  FROM complete_days d WHERE d.endpoint = '/products'
  UNION ALL
  SELECT d.snapshot_date, 1, 'users',
         (SELECT COUNT(*) FROM users_all u WHERE u.snapshot_date = d.snapshot_date),
         (SELECT COUNT(*) FROM recs r WHERE r.endpoint = '/users' AND r.snapshot_date = d.snapshot_date)
           - (SELECT COUNT(*) FROM users_all u WHERE u.snapshot_date = d.snapshot_date)
  FROM complete_days d WHERE d.endpoint = '/users'
  UNION ALL
  SELECT snapshot_date, 2, 'dates', 366, 0 FROM fetch_days
  UNION ALL
  SELECT d.snapshot_date, 3, 'orders',
         (SELECT COUNT(*) FROM cart_lines_all c WHERE c.snapshot_date = d.snapshot_date),
         (SELECT COUNT(*) FROM recs r WHERE r.endpoint = '/carts' AND r.snapshot_date = d.snapshot_date)
           - (SELECT COUNT(*) FROM valid_carts c WHERE c.snapshot_date = d.snapshot_date)
  FROM complete_days d WHERE d.endpoint = '/carts')
"""

RETAIL_EXTRACT_JOB_SQL = _TYPED_SQL.rstrip() + _LANDED_SQL + """
SELECT table_name, snapshot_date, CAST(row_count AS BIGINT) AS row_count, CAST(quarantined AS BIGINT) AS quarantined
FROM landed ORDER BY snapshot_date, k
"""

LAKE_PROFILE_SQL = _TYPED_SQL.rstrip() + _LANDED_SQL + """
SELECT table_name, snapshot_date, CAST(row_count AS BIGINT) AS row_count,
       CASE table_name
         WHEN 'products' THEN 'product_id:bigint,product_name:string,category:string,price:decimal(18,2),'
                              || 'brand:string,rating:double,stock:bigint'
         WHEN 'users' THEN 'user_id:bigint,first_name:string,last_name:string,age:bigint,gender:string,'
                           || 'city:string,state:string,country:string'
         WHEN 'dates' THEN 'date_id:bigint,date:date,day:bigint,month:bigint,year:bigint,quarter:bigint'
         ELSE 'cart_id:bigint,user_id:bigint,product_id:bigint,order_date:date,quantity:bigint,'
              || 'price:decimal(18,2),total:decimal(18,2),discounted_total:decimal(18,2)'
       END AS column_types
FROM landed ORDER BY table_name, snapshot_date
"""

RETAIL_TRANSFORM_JOB_SQL = _TYPED_SQL + """
SELECT model, CAST(n AS BIGINT) AS rows FROM (
  SELECT 0 AS k, 'stg_retail_products' AS model, (SELECT COUNT(*) FROM stg_products) AS n
  UNION ALL SELECT 1, 'stg_retail_users', (SELECT COUNT(*) FROM stg_users)
  UNION ALL SELECT 2, 'stg_retail_dates', (SELECT COUNT(*) FROM dates)
  UNION ALL SELECT 3, 'stg_retail_orders', (SELECT COUNT(*) FROM stg_orders)
  UNION ALL SELECT 4, 'dim_products', (SELECT COUNT(*) FROM stg_products)
  UNION ALL SELECT 5, 'dim_users', (SELECT COUNT(*) FROM stg_users)
  UNION ALL SELECT 6, 'dim_dates', (SELECT COUNT(*) FROM dates)
  UNION ALL SELECT 7, 'fct_orders', (SELECT COUNT(*) FROM stg_orders)
  UNION ALL SELECT 8, 'mart_revenue_by_category',
            (SELECT COUNT(DISTINCT p.category) FROM stg_orders o JOIN stg_products p USING (product_id))
  UNION ALL SELECT 9, 'starter_union', 2
  UNION ALL SELECT 10, 'starter_filter', 1)
ORDER BY k
"""

# Staging row counts of both families after one retail extract and one full
# sales extract (the sales tables are also registered as views).
STAGING_LOAD_SQL = _TYPED_SQL + """
SELECT family, table_name, CAST(n AS BIGINT) AS row_count FROM (
  SELECT 0 AS k, 'retail' AS family, 'products' AS table_name, (SELECT COUNT(*) FROM stg_products) AS n
  UNION ALL SELECT 1, 'retail', 'users', (SELECT COUNT(*) FROM stg_users)
  UNION ALL SELECT 2, 'retail', 'dates', (SELECT COUNT(*) FROM dates)
  UNION ALL SELECT 3, 'retail', 'orders', (SELECT COUNT(*) FROM stg_orders)
  UNION ALL SELECT 4, 'sales', 'channels', (SELECT COUNT(*) FROM sh_channels)
  UNION ALL SELECT 5, 'sales', 'products', (SELECT COUNT(*) FROM sh_products)
  UNION ALL SELECT 6, 'sales', 'customers', (SELECT COUNT(*) FROM sh_customers)
  UNION ALL SELECT 7, 'sales', 'times', (SELECT COUNT(*) FROM sh_times)
  UNION ALL SELECT 8, 'sales', 'sales', (SELECT COUNT(*) FROM sh_sales))
ORDER BY k
"""

# Every record of every complete run with its position, as JSON text.
REST_PAGINATED_SCAN_SQL = _COMPLETE_RECORDS_SQL.rstrip() + """,
numbered AS (
  SELECT p.run_id, p.endpoint, r.snapshot_date, p.skip,
         unnest(CAST(json_extract(p.body, p.coll) AS JSON[])) AS rec,
         unnest(range(CAST(json_array_length(p.body, p.coll) AS BIGINT))) AS i
  FROM pages p JOIN complete USING (run_id) JOIN runs r USING (run_id))
SELECT run_id, endpoint, snapshot_date, CAST(skip + i AS BIGINT) AS record_pos, CAST(rec AS VARCHAR) AS record
FROM numbered
"""

# Records rejected by validation, with the reason text of the first failing field.
RECORD_QUARANTINE_SQL = (Path(__file__).with_name("record_quarantine.sql")).read_text(encoding="utf-8")
