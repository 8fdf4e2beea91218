import pytest

from lakemark.plans import retail_queries
from reference_rows import duckdb_rows


def _key(row):
    return tuple(str(x) for x in row)


@pytest.mark.parametrize("folder", ["sf0.01", "sf0.1", "odd"])
def test_products_match_reference_sql(spark, data_dir, folder):
    tables = f"{data_dir}/{folder}"
    got = sorted((tuple(r) for r in retail_queries.flatten_products(spark, tables).collect()), key=_key)
    assert got == sorted(duckdb_rows(tables, retail_queries.FLATTEN_PRODUCTS_SQL), key=_key)


@pytest.mark.parametrize("folder", ["sf0.001", "sf0.01", "odd"])
def test_mart_matches_reference_sql(spark, data_dir, folder):
    tables = f"{data_dir}/{folder}"
    got = sorted(tuple(r) for r in retail_queries.mart_revenue_by_category(spark, tables).collect())
    want = sorted(duckdb_rows(tables, retail_queries.MART_REVENUE_BY_CATEGORY_SQL))
    assert [r[:3] for r in got] == [r[:3] for r in want]
    for a, b in zip(got, want):
        assert (a[3] is None and b[3] is None) or a[3] == pytest.approx(b[3], rel=1e-12, abs=1e-9)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name,sql", [
    ("flatten_users", retail_queries.FLATTEN_USERS_SQL),
    ("explode_cart_lines", retail_queries.EXPLODE_CART_LINES_SQL),
    ("stg_retail_products", retail_queries.STG_RETAIL_PRODUCTS_SQL),
    ("stg_retail_users", retail_queries.STG_RETAIL_USERS_SQL),
    ("stg_retail_orders", retail_queries.STG_RETAIL_ORDERS_SQL),
    ("stg_retail_dates", retail_queries.STG_RETAIL_DATES_SQL),
    ("dim_products", retail_queries.DIM_PRODUCTS_SQL),
    ("dim_users", retail_queries.STG_RETAIL_USERS_SQL),
    ("dim_dates", retail_queries.STG_RETAIL_DATES_SQL),
    ("fct_orders", retail_queries.FCT_ORDERS_SQL),
    ("starter_union", retail_queries.STARTER_UNION_SQL),
    ("starter_filter", retail_queries.STARTER_FILTER_SQL),
])
def test_retail_tables_match_reference_sql(spark, data_dir, folder, name, sql):
    tables = f"{data_dir}/{folder}"
    got = sorted((tuple(r) for r in getattr(retail_queries, name)(spark, tables).collect()), key=_key)
    assert got == sorted(duckdb_rows(tables, sql), key=_key)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name,sql", [
    ("dq_not_null", retail_queries.DQ_NOT_NULL_SQL),
    ("dq_unique", retail_queries.DQ_UNIQUE_SQL),
    ("dq_relationships", retail_queries.DQ_RELATIONSHIPS_SQL),
    ("dq_suite", retail_queries.DQ_SUITE_SQL),
    ("snapshot_scan_all", retail_queries.SNAPSHOT_SCAN_ALL_SQL),
    ("snapshot_scan_latest", retail_queries.SNAPSHOT_SCAN_LATEST_SQL),
    ("dimension_full_refresh", retail_queries.DIMENSION_FULL_REFRESH_SQL),
    ("retail_extract_job", retail_queries.RETAIL_EXTRACT_JOB_SQL),
    ("lake_profile", retail_queries.LAKE_PROFILE_SQL),
])
def test_retail_reports_match_reference_sql(spark, data_dir, folder, name, sql):
    tables = f"{data_dir}/{folder}"
    got = sorted((tuple(r) for r in getattr(retail_queries, name)(spark, tables).collect()), key=_key)
    assert got == sorted(duckdb_rows(tables, sql), key=_key)


@pytest.mark.parametrize("name,sql", [
    ("retail_transform_job", retail_queries.RETAIL_TRANSFORM_JOB_SQL),
    ("elt_retail", retail_queries.DQ_SUITE_SQL),
])
def test_retail_jobs_match_reference_sql(spark, data_dir, name, sql):
    tables = f"{data_dir}/odd"
    got = sorted((tuple(r) for r in getattr(retail_queries, name)(spark, tables).collect()), key=_key)
    assert got == sorted(duckdb_rows(tables, sql), key=_key)


def test_staging_load_matches_reference_sql(spark, data_dir):
    from lakemark.plans import sales_queries
    tables = f"{data_dir}/sf0.01"
    got = [tuple(r) for r in sales_queries.staging_load(spark, tables).collect()]
    assert got == duckdb_rows(tables, retail_queries.STAGING_LOAD_SQL)


@pytest.mark.parametrize("folder", ["sf0.01", "sf0.1", "odd"])
def test_paged_records_match_reference_sql(spark, data_dir, folder):
    tables = f"{data_dir}/{folder}"
    got = sorted(tuple(r) for r in retail_queries.rest_paginated_scan(spark, tables).collect())
    assert got == sorted(duckdb_rows(tables, retail_queries.REST_PAGINATED_SCAN_SQL))


@pytest.mark.parametrize("folder", ["sf0.01", "sf0.1", "odd"])
def test_quarantine_matches_reference_sql(spark, data_dir, folder):
    tables = f"{data_dir}/{folder}"
    got = sorted(tuple(r) for r in retail_queries.rest_record_quarantine(spark, tables).collect())
    assert got == sorted(duckdb_rows(tables, retail_queries.RECORD_QUARANTINE_SQL))
