import pytest

from lakemark.plans import sales_jobs, sales_queries
from reference_rows import duckdb_rows


def _key(row):
    return tuple(str(x) for x in row)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name,sql,ordered", [
    ("high_water_mark", sales_jobs.HIGH_WATER_MARK_SQL, True),
    ("sales_incremental_replay", sales_jobs.SALES_INCREMENTAL_REPLAY_SQL, False),
    ("late_rows_skipped", sales_jobs.LATE_ROWS_SKIPPED_SQL, False),
])
def test_schedule_matches_reference_sql(spark, data_dir, folder, name, sql, ordered):
    tables = f"{data_dir}/{folder}"
    got = [tuple(r) for r in getattr(sales_queries, name)(spark, tables).collect()]
    want = duckdb_rows(tables, sql)
    if not ordered:
        got, want = sorted(got, key=_key), sorted(want, key=_key)
    assert got == want
