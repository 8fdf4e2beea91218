import pytest

from lakemark.plans import sales_queries as q
from reference_rows import duckdb_rows


def _key(row):
    return tuple(str(x) for x in row)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name,sql,ordered", [
    ("jdbc_incremental_extract", q.INCREMENTAL_EXTRACT_SQL, False),
    ("fact_initial_load", q.FACT_INITIAL_LOAD_SQL, False),
    ("fact_incremental_append", q.FACT_INCREMENTAL_APPEND_SQL, False),
    ("load_audit", q.LOAD_AUDIT_SQL, True),
    ("sales_extract_job", q.SALES_EXTRACT_JOB_SQL, True),
    ("sales_load_job", q.SALES_LOAD_JOB_SQL, True),
    ("jdbc_dimension_extract", q.JDBC_DIMENSION_EXTRACT_SQL, True),
    ("snapshot_write", q.SNAPSHOT_WRITE_SQL, False),
    ("sales_report_job", q.SALES_REPORT_JOB_SQL, True),
    ("elt_sales", q.SALES_REPORT_JOB_SQL, True),
])
def test_sales_jobs_match_reference_sql(spark, data_dir, folder, name, sql, ordered):
    tables = f"{data_dir}/{folder}"
    got = [tuple(r) for r in getattr(q, name)(spark, tables).collect()]
    want = duckdb_rows(tables, sql)
    if not ordered:
        got, want = sorted(got, key=_key), sorted(want, key=_key)
    assert got == want
