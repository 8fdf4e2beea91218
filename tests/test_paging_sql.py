import pytest

from lakemark.plans import retail_queries
from lakemark.sources import shop_api
from reference_rows import duckdb_rows


@pytest.mark.parametrize("folder", ["sf0.01", "sf0.1", "odd"])
def test_page_audit_matches_reference_sql(spark, data_dir, folder):
    tables = f"{data_dir}/{folder}"
    got = sorted(tuple(r) for r in retail_queries.rest_page_audit(spark, tables).collect())
    assert got == duckdb_rows(tables, shop_api.PAGE_AUDIT_SQL)


def test_date_dimension_matches_reference_sql(spark, data_dir):
    tables = f"{data_dir}/odd"
    got = sorted(tuple(r) for r in retail_queries.date_dimension(spark, tables).collect())
    assert got == duckdb_rows(tables, retail_queries.DATE_DIMENSION_SQL)
