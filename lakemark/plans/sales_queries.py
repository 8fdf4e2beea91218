"""Sales-family runs over a folder of source tables.

Each function takes a session and the folder holding the ``sh_*`` source
tables and returns one DataFrame.  Reports run on the core star as one full
load leaves it; the staging views project the newest landed snapshot, which
after one full extract is the whole source table.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakemark.operators import quality
from lakemark.operators.run_log import RunLog
from lakemark.plans import reports, retail_jobs, sales_forecast, sales_jobs, sales_marts, sales_star, sales_upkeep
from lakemark.plans.retail_queries import read_pages, stored, workspace
from lakemark.sources.sales_db import DIMENSIONS, FACT_COLUMNS, SalesSource

# Default cut between the initial load and the later append.
DEFAULT_CUT = dt.datetime(2023, 1, 1)
# Default mark of a stand-alone incremental extract: the day before the cut.
DEFAULT_INCREMENTAL_MARK = dt.date(2022, 12, 31)
# Day under which a stand-alone extract lands its snapshots when none is given.
DEFAULT_RUN_DAY = dt.date(2025, 2, 1)
# Last day whose sales a forecast knows.
DEFAULT_FORECAST_THROUGH = dt.date(2023, 12, 31)


def _star(spark: SparkSession, tables_dir: str) -> sales_star.SalesStar:
    return sales_star.star_after_full_load(SalesSource.from_parquet(spark, tables_dir))


def revenue_by_channel(spark: SparkSession, tables_dir: str) -> DataFrame:
    star = _star(spark, tables_dir)
    return reports.revenue_by_channel(star.fact, star.channels)


def top_products(spark: SparkSession, tables_dir: str) -> DataFrame:
    star = _star(spark, tables_dir)
    return reports.top_products(star.fact, star.products)


def revenue_by_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    star = _star(spark, tables_dir)
    return reports.revenue_by_year(star.fact, star.times)


def channel_rank(spark: SparkSession, tables_dir: str) -> DataFrame:
    star = _star(spark, tables_dir)
    return reports.channel_rank(star.fact, star.channels)


def mart_sales_monthly(spark: SparkSession, tables_dir: str) -> DataFrame:
    return stored(spark, "mart_sales_monthly", sales_marts.mart_sales_monthly(_star(spark, tables_dir)))


def mart_customer_value(spark: SparkSession, tables_dir: str) -> DataFrame:
    return stored(spark, "mart_customer_value", sales_marts.mart_customer_value(_star(spark, tables_dir)))


def mart_customer_cohorts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return stored(spark, "mart_customer_cohorts", sales_marts.mart_customer_cohorts(_star(spark, tables_dir)))


def mart_sales_cube(spark: SparkSession, tables_dir: str) -> DataFrame:
    return stored(spark, "mart_sales_cube", sales_marts.mart_sales_cube(_star(spark, tables_dir)))


def sales_demand_forecast_job(spark: SparkSession, tables_dir: str,
                              through: dt.date = DEFAULT_FORECAST_THROUGH) -> DataFrame:
    return stored(spark, "sales_demand_forecast", sales_forecast.demand_forecast(_star(spark, tables_dir), through))


def stg_sales_channels(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sales_star.stg_sales_channels(SalesSource.from_parquet(spark, tables_dir).dimension("channels"))


def stg_sales_customers(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sales_star.stg_sales_customers(SalesSource.from_parquet(spark, tables_dir).dimension("customers"))


def stg_sales_products(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sales_star.stg_sales_products(SalesSource.from_parquet(spark, tables_dir).dimension("products"))


def stg_sales_times(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sales_star.stg_sales_times(SalesSource.from_parquet(spark, tables_dir).dimension("times"))


def stg_sales_sales(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sales_star.stg_sales_sales(SalesSource.from_parquet(spark, tables_dir).sales())



def _source(spark: SparkSession, tables_dir: str) -> SalesSource:
    return SalesSource.from_parquet(spark, tables_dir)


def sales_quality_suite(spark: SparkSession, tables_dir: str) -> DataFrame:
    star = _star(spark, tables_dir)
    tables = {"dim_channels": star.channels, "dim_products": star.products,
              "dim_customers": star.customers, "dim_times": star.times, "fct_sales": star.fact}
    return quality.assertion_suite(quality.SALES_CHECKS, tables)


# jobs through the lake and the warehouse

def jdbc_dimension_extract(spark: SparkSession, tables_dir: str,
                           run_day: dt.date = DEFAULT_RUN_DAY) -> DataFrame:
    lake, _ = workspace(spark, "dimension_extract")
    rows = sales_jobs.extract_dimensions(_source(spark, tables_dir), lake, run_day)
    return spark.createDataFrame(rows, "table_name string, snapshot_date date, row_count bigint")


def jdbc_full_extract(spark: SparkSession, tables_dir: str,
                      as_of: dt.datetime | None = None) -> DataFrame:
    lake, _ = workspace(spark, "full_extract")
    sales_jobs.extract_fact(_source(spark, tables_dir), lake, DEFAULT_RUN_DAY, as_of=as_of)
    return _landed_fact(spark, lake)


def _landed_fact(spark: SparkSession, lake) -> DataFrame:
    batches = lake.committed_batches(sales_jobs.SALES, "sales")
    df = lake.scan_batches(sales_jobs.SALES, "sales", batches)
    if df is None:
        return spark.createDataFrame([], sales_jobs.FACT_SCHEMA)
    return df.select(*FACT_COLUMNS)


def jdbc_incremental_extract(spark: SparkSession, tables_dir: str,
                             mark: dt.date = DEFAULT_INCREMENTAL_MARK,
                             as_of: dt.datetime | None = None) -> DataFrame:
    lake, _ = workspace(spark, "incremental_extract")
    sales_jobs.extract_fact(_source(spark, tables_dir), lake, DEFAULT_RUN_DAY, as_of=as_of, mark=mark)
    return _landed_fact(spark, lake)


def _replayed(spark: SparkSession, tables_dir: str, name: str, stop_at_run: int | None = None):
    """The monthly schedule replayed into a fresh lake and warehouse."""
    lake, wh = workspace(spark, name)
    source, instants = _source(spark, tables_dir), sales_jobs.monthly_instants()
    try:
        if stop_at_run is None:
            runs = sales_jobs.replay_schedule(source, lake, wh, instants)
        else:
            runs = sales_jobs.replay_with_restart(source, lake, wh, instants, stop_at_run)
    except sales_jobs.ReplayNeedsRuns:
        # The one-pass replay checks its preconditions before writing anything.
        lake, wh = workspace(spark, name)
        runs = sales_jobs.run_schedule(source, lake, wh, instants, stop_at_run=stop_at_run)
    return lake, wh, runs


def high_water_mark(spark: SparkSession, tables_dir: str) -> DataFrame:
    _, _, runs = _replayed(spark, tables_dir, "high_water_mark")
    return sales_jobs.schedule_report(spark, runs)


def sales_incremental_replay(spark: SparkSession, tables_dir: str) -> DataFrame:
    _, wh, _ = _replayed(spark, tables_dir, "incremental_replay")
    return wh.table("core", "fct_sales").select(*FACT_COLUMNS)


def sales_restart_after_crash(spark: SparkSession, tables_dir: str, stop_at_run: int = 25) -> DataFrame:
    _, wh, _ = _replayed(spark, tables_dir, "restart_after_crash", stop_at_run=stop_at_run)
    return wh.table("core", "fct_sales").select(*FACT_COLUMNS)


def sales_fact_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    _, wh, _ = _replayed(spark, tables_dir, "fact_history")
    return sales_star.stg_sales_sales(wh.table("core", "fct_sales"))


def late_rows_skipped(spark: SparkSession, tables_dir: str) -> DataFrame:
    source, instants = _source(spark, tables_dir), sales_jobs.monthly_instants()
    lake, wh = workspace(spark, "late_rows")
    try:
        return sales_jobs.late_rows(source, lake, instants)
    except sales_jobs.ReplayNeedsRuns:
        sales_jobs.run_schedule(source, lake, wh, instants)
        return sales_jobs.bag_difference(source.sales(as_of=instants[-1]),
                                         wh.table("core", "fct_sales").select(*FACT_COLUMNS))


def sales_backfill_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Repair the core fact that the monthly schedule leaves."""
    _, wh, _ = _replayed(spark, tables_dir, "sales_backfill")
    return sales_upkeep.sales_backfill_job(_source(spark, tables_dir), wh, sales_jobs.monthly_instants()[-1])


def lake_compaction_job(spark: SparkSession, tables_dir: str, stop_at_run: int = 25) -> DataFrame:
    """Merge the batches that the monthly schedule leaves, one of its runs stopped and repeated."""
    lake, wh, _ = _replayed(spark, tables_dir, "lake_compaction", stop_at_run=stop_at_run)
    return spark.createDataFrame(sales_upkeep.lake_compaction_job(lake, wh),
                                 "landed_year bigint, batches_before bigint, batches_after bigint, row_count bigint")


def _initial_load(spark: SparkSession, tables_dir: str, name: str, cut: dt.datetime):
    source = _source(spark, tables_dir)
    lake, wh = workspace(spark, name)
    sales_jobs.extract_dimensions(source, lake, cut.date())
    sales_jobs.extract_fact(source, lake, cut.date(), as_of=cut)
    first = sales_jobs.SalesLoader(lake, wh).load()
    return source, lake, wh, first


def fact_initial_load(spark: SparkSession, tables_dir: str, cut: dt.datetime = DEFAULT_CUT) -> DataFrame:
    _, _, wh, _ = _initial_load(spark, tables_dir, "fact_initial_load", cut)
    return wh.table("core", "fct_sales").select(*FACT_COLUMNS)


def _append_full_snapshot(source: SalesSource, wh, cut: dt.datetime):
    """Second load: dimensions refreshed, the whole source staged, strict-mark append."""
    load_no = wh.next_load_no()
    results = []
    for table, core in sales_jobs.CORE_DIMS.items():
        n = wh.replace_table("core", core, source.dimension(table))
        results.append(sales_jobs.LoadResult(core, "replace", n))
    wh.replace_table("staging", "sales", source.sales())
    result, mark = wh.load_fact("fct_sales", wh.table("staging", "sales"), "time_id")
    results.append(result)
    wh.record_loads(load_no, results, {"fct_sales": mark})
    return load_no, results


def fact_incremental_append(spark: SparkSession, tables_dir: str,
                            cut: dt.datetime = DEFAULT_CUT) -> DataFrame:
    source, _, wh, _ = _initial_load(spark, tables_dir, "fact_append", cut)
    _append_full_snapshot(source, wh, cut)
    return wh.table("core", "fct_sales").select(*FACT_COLUMNS)


def load_audit(spark: SparkSession, tables_dir: str, cut: dt.datetime = DEFAULT_CUT) -> DataFrame:
    source, _, wh, first = _initial_load(spark, tables_dir, "load_audit", cut)
    load_no, second = _append_full_snapshot(source, wh, cut)
    rows = [(1, r.table_name, r.action, r.rows, r.skipped) for r in first]
    rows += [(load_no, r.table_name, r.action, r.rows, r.skipped) for r in second]
    return spark.createDataFrame(rows, retail_jobs.LOAD_SCHEMA)


def sales_extract_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    lake, _ = workspace(spark, "sales_extract")
    rows = sales_jobs.sales_extract_job(_source(spark, tables_dir), lake, DEFAULT_RUN_DAY)
    return spark.createDataFrame(rows, "table_name string, row_count bigint, high_water_mark date")


def _extracted_and_loaded(spark: SparkSession, tables_dir: str, name: str):
    lake, wh = workspace(spark, name)
    sales_jobs.sales_extract_job(_source(spark, tables_dir), lake, DEFAULT_RUN_DAY)
    loads = sales_jobs.sales_load_job(lake, wh)
    return lake, wh, loads


def sales_load_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    _, _, loads = _extracted_and_loaded(spark, tables_dir, "sales_load")
    return spark.createDataFrame(loads, "table_name string, action string, rows bigint, skipped bigint")


def sales_report_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    _, wh, _ = _extracted_and_loaded(spark, tables_dir, "sales_report")
    return sales_jobs.sales_report_job(wh)


def sales_transform_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    _, wh, _ = _extracted_and_loaded(spark, tables_dir, "sales_transform")
    return spark.createDataFrame(sales_marts.sales_transform_job(wh), "model string, rows bigint")


def elt_sales(spark: SparkSession, tables_dir: str) -> DataFrame:
    lake, wh = workspace(spark, "elt_sales")
    log = RunLog(spark, f"{lake.root}/_runs/{DEFAULT_RUN_DAY}")
    return sales_jobs.elt_sales(_source(spark, tables_dir), lake, wh, log, DEFAULT_RUN_DAY)


def snapshot_write(spark: SparkSession, tables_dir: str,
                   day: dt.date = dt.date(2024, 12, 2)) -> DataFrame:
    """Land products as batch 1, batch 2, then retry batch 1 with only the Toys rows."""
    lake, _ = workspace(spark, "snapshot_write")
    products = _source(spark, tables_dir).dimension("products")
    lake.land(products, sales_jobs.SALES, "products", day, batch_id=1)
    lake.land(products, sales_jobs.SALES, "products", day, batch_id=2)
    lake.land(products.where(F.col("prod_category") == "Toys"), sales_jobs.SALES, "products", day, batch_id=1)
    return lake.scan_all(sales_jobs.SALES, "products").select("prod_id", "prod_category",
                                                               "snapshot_date", "batch_id")


def staging_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Land both families, then stage them: one (family, table_name, row_count) row per table."""
    lake, wh = workspace(spark, "staging_load")
    retail_jobs.retail_extract_job(spark, read_pages(spark, tables_dir), lake)
    source = _source(spark, tables_dir)
    sales_jobs.extract_dimensions(source, lake, DEFAULT_RUN_DAY)
    sales_jobs.extract_fact(source, lake, DEFAULT_RUN_DAY)
    status = retail_jobs.JobStatus()
    retail_counts = retail_jobs.stage_retail(lake, wh, status)
    loader = sales_jobs.SalesLoader(lake, wh)
    sales_counts = loader.stage_dimensions(status)
    sales_counts["sales"], _ = loader.stage_fact()
    status.raise_if_failed("staging_load")
    rows = [("retail", t, retail_counts[t]) for t in retail_jobs.RETAIL_TABLES]
    rows += [("sales", t, sales_counts[t]) for t in DIMENSIONS + ("sales",)]
    return spark.createDataFrame(rows, "family string, table_name string, row_count bigint")


# Reference SQL (DuckDB dialect) over the source tables registered as views,
# for the runs above with their default parameters.
_FACT_COLUMNS_SQL = """
SELECT PROD_ID AS prod_id, CUST_ID AS cust_id, CAST(TIME_ID AS DATE) AS time_id, CHANNEL_ID AS channel_id,
       PROMO_ID AS promo_id, QUANTITY_SOLD AS quantity_sold, AMOUNT_SOLD AS amount_sold,
       ROW_INSERTED_AT AS row_inserted_at
FROM sh_sales
"""

INCREMENTAL_EXTRACT_SQL = _FACT_COLUMNS_SQL + "WHERE CAST(TIME_ID AS DATE) > DATE '2022-12-31'"

FACT_INITIAL_LOAD_SQL = _FACT_COLUMNS_SQL + "WHERE ROW_INSERTED_AT < TIMESTAMP '2023-01-01'"

FACT_INCREMENTAL_APPEND_SQL = f"""
WITH initial AS ({FACT_INITIAL_LOAD_SQL}),
mark AS (SELECT MAX(time_id) AS m FROM initial)
SELECT * FROM initial
UNION ALL
SELECT f.* FROM ({_FACT_COLUMNS_SQL}) f, mark
WHERE f.time_id IS NOT NULL AND (mark.m IS NULL OR f.time_id > mark.m)
"""

LOAD_AUDIT_SQL = f"""
WITH initial AS ({FACT_INITIAL_LOAD_SQL}),
mark AS (SELECT MAX(time_id) AS m FROM initial),
appended AS (
  SELECT COUNT(*) AS n FROM ({_FACT_COLUMNS_SQL}) f, mark
  WHERE f.time_id IS NOT NULL AND (mark.m IS NULL OR f.time_id > mark.m)),
dims AS (
  SELECT 0 AS k, 'dim_channels' AS table_name, (SELECT COUNT(*) FROM sh_channels) AS n
  UNION ALL SELECT 1, 'dim_products', (SELECT COUNT(*) FROM sh_products)
  UNION ALL SELECT 2, 'dim_customers', (SELECT COUNT(*) FROM sh_customers)
  UNION ALL SELECT 3, 'dim_times', (SELECT COUNT(*) FROM sh_times))
SELECT CAST(load_no AS BIGINT) AS load_no, table_name, action, CAST(rows AS BIGINT) AS rows,
       CAST(skipped AS BIGINT) AS skipped
FROM (
  SELECT l.load_no, d.k, d.table_name, 'replace' AS action, d.n AS rows, 0 AS skipped
  FROM dims d CROSS JOIN (SELECT 1 AS load_no UNION ALL SELECT 2) l
  UNION ALL SELECT 1, 4, 'fct_sales', 'initial', (SELECT COUNT(*) FROM initial), 0
  UNION ALL SELECT 2, 4, 'fct_sales', 'append', (SELECT n FROM appended),
                   (SELECT COUNT(*) FROM sh_sales) - (SELECT n FROM appended))
ORDER BY load_no, k
"""

SALES_EXTRACT_JOB_SQL = """
SELECT table_name, CAST(row_count AS BIGINT) AS row_count, high_water_mark FROM (
  SELECT 0 AS k, 'channels' AS table_name, (SELECT COUNT(*) FROM sh_channels) AS row_count,
         CAST(NULL AS DATE) AS high_water_mark
  UNION ALL SELECT 1, 'products', (SELECT COUNT(*) FROM sh_products), NULL
  UNION ALL SELECT 2, 'customers', (SELECT COUNT(*) FROM sh_customers), NULL
  UNION ALL SELECT 3, 'times', (SELECT COUNT(*) FROM sh_times), NULL
  UNION ALL SELECT 4, 'sales', (SELECT COUNT(*) FROM sh_sales),
                   (SELECT MAX(CAST(TIME_ID AS DATE)) FROM sh_sales))
ORDER BY k
"""

SALES_LOAD_JOB_SQL = """
SELECT table_name, action, CAST(rows AS BIGINT) AS rows, CAST(0 AS BIGINT) AS skipped FROM (
  SELECT 0 AS k, 'dim_channels' AS table_name, 'replace' AS action, (SELECT COUNT(*) FROM sh_channels) AS rows
  UNION ALL SELECT 1, 'dim_products', 'replace', (SELECT COUNT(*) FROM sh_products)
  UNION ALL SELECT 2, 'dim_customers', 'replace', (SELECT COUNT(*) FROM sh_customers)
  UNION ALL SELECT 3, 'dim_times', 'replace', (SELECT COUNT(*) FROM sh_times)
  UNION ALL SELECT 4, 'fct_sales', 'initial', (SELECT COUNT(*) FROM sh_sales))
ORDER BY k
"""

JDBC_DIMENSION_EXTRACT_SQL = """
SELECT table_name, DATE '2025-02-01' AS snapshot_date, CAST(row_count AS BIGINT) AS row_count FROM (
  SELECT 0 AS k, 'channels' AS table_name, (SELECT COUNT(*) FROM sh_channels) AS row_count
  UNION ALL SELECT 1, 'products', (SELECT COUNT(*) FROM sh_products)
  UNION ALL SELECT 2, 'customers', (SELECT COUNT(*) FROM sh_customers)
  UNION ALL SELECT 3, 'times', (SELECT COUNT(*) FROM sh_times))
ORDER BY k
"""

SNAPSHOT_WRITE_SQL = """
SELECT PROD_ID AS prod_id, PROD_CATEGORY AS prod_category, DATE '2024-12-02' AS snapshot_date,
       CAST(2 AS BIGINT) AS batch_id
FROM sh_products
UNION ALL
SELECT PROD_ID, PROD_CATEGORY, DATE '2024-12-02', CAST(1 AS BIGINT) FROM sh_products
WHERE PROD_CATEGORY = 'Toys'
"""

SALES_REPORT_JOB_SQL = """
WITH by_channel AS (
  SELECT c.CHANNEL_DESC AS label, CAST(SUM(s.AMOUNT_SOLD) AS DECIMAL(20,2)) AS total_sold
  FROM sh_sales s JOIN sh_channels c ON s.CHANNEL_ID = c.CHANNEL_ID GROUP BY c.CHANNEL_DESC),
by_product AS (
  SELECT p.PROD_NAME AS label, CAST(SUM(s.AMOUNT_SOLD) AS DECIMAL(20,2)) AS total_sold
  FROM sh_sales s JOIN sh_products p ON s.PROD_ID = p.PROD_ID GROUP BY p.PROD_NAME
  ORDER BY total_sold DESC NULLS LAST, label LIMIT 10),
by_year AS (
  SELECT CAST(t.CALENDAR_YEAR AS BIGINT) AS y, CAST(SUM(s.AMOUNT_SOLD) AS DECIMAL(20,2)) AS total_sold
  FROM sh_sales s JOIN sh_times t ON CAST(s.TIME_ID AS DATE) = CAST(t.TIME_ID AS DATE)
  GROUP BY t.CALENDAR_YEAR),
ranked AS (
  SELECT label, total_sold,
         CAST(DENSE_RANK() OVER (ORDER BY total_sold DESC NULLS LAST) AS BIGINT) AS channel_rank
  FROM by_channel)
SELECT report, label, total_sold, channel_rank, position FROM (
  SELECT 0 AS k, 'revenue_by_channel' AS report, label, total_sold, CAST(NULL AS BIGINT) AS channel_rank,
         CAST(ROW_NUMBER() OVER (ORDER BY total_sold DESC NULLS LAST, label) AS BIGINT) AS position
  FROM by_channel
  UNION ALL
  SELECT 1, 'top_products', label, total_sold, NULL,
         ROW_NUMBER() OVER (ORDER BY total_sold DESC NULLS LAST, label) FROM by_product
  UNION ALL
  SELECT 2, 'revenue_by_year', CAST(y AS VARCHAR), total_sold, NULL,
         ROW_NUMBER() OVER (ORDER BY y) FROM by_year
  UNION ALL
  SELECT 3, 'channel_rank', label, total_sold, channel_rank,
         ROW_NUMBER() OVER (ORDER BY channel_rank, label) FROM ranked)
ORDER BY k, position
"""
