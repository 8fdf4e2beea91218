"""Merged batches, repaired facts and dimension histories, on small made-up tables."""

import datetime as dt
import random
from collections import Counter

import pytest

from lakemark.operators.history import extend_history
from lakemark.operators.lake import Lake
from lakemark.operators.warehouse import Warehouse
from lakemark.plans import retail_jobs, retail_queries, sales_jobs, sales_marts, sales_queries, sales_star, sales_upkeep
from lakemark.session import new_workspace
from reference_rows import duckdb_rows

DAYS = [dt.date(2025, 1, d) for d in range(1, 7)]


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=lambda row: tuple(map(str, row)))


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("query,sql", [
    (sales_queries.mart_sales_monthly, sales_marts.MART_SALES_MONTHLY_SQL),
    (sales_queries.mart_customer_value, sales_marts.MART_CUSTOMER_VALUE_SQL),
    (sales_queries.mart_customer_cohorts, sales_marts.MART_CUSTOMER_COHORTS_SQL),
    (sales_queries.mart_sales_cube, sales_marts.MART_SALES_CUBE_SQL),
    (sales_queries.sales_transform_job, sales_marts.SALES_TRANSFORM_JOB_SQL),
    (sales_queries.sales_backfill_job, sales_upkeep.SALES_BACKFILL_JOB_SQL),
    (sales_queries.lake_compaction_job, sales_upkeep.LAKE_COMPACTION_JOB_SQL),
    (retail_queries.mart_product_pairs, retail_queries.MART_PRODUCT_PAIRS_SQL),
    (retail_queries.mart_price_check, retail_queries.MART_PRICE_CHECK_SQL),
    (retail_queries.retail_dimension_history, retail_queries.RETAIL_DIMENSION_HISTORY_SQL),
])
def test_matches_reference_sql(spark, data_dir, folder, query, sql):
    tables = f"{data_dir}/{folder}"
    want = sorted(duckdb_rows(tables, sql), key=lambda row: tuple(map(str, row)))
    assert _rows(query(spark, tables)) == want


def _versions(snapshots):
    """Plain-Python history of {day: {id: value}}."""
    found, days = [], sorted(snapshots)
    for key in {k for rows in snapshots.values() for k in rows}:
        start = None
        for day, before, after in zip(days, [None, *days], [*days[1:], None]):
            held = snapshots[day]
            if key not in held:
                continue
            if before is None or key not in snapshots[before] or snapshots[before][key] != held[key]:
                start = day
            if after is None or key not in snapshots[after] or snapshots[after][key] != held[key]:
                found.append((key, held[key], start, after))
    return sorted(found, key=lambda row: tuple(map(str, row)))


def test_history_grows_by_days_or_at_once(spark):
    rng = random.Random(4)
    snapshots = {day: {k: rng.choice(["a", "A", None]) for k in range(12) if rng.random() < 0.7} for day in DAYS}
    snapshots[DAYS[3]] = {}

    def table(days):
        return spark.createDataFrame([(d, k, v) for d in days for k, v in snapshots[d].items()],
                                     "snapshot_date date, id long, name string")

    want = _versions(snapshots)
    assert _rows(extend_history(None, table(DAYS), DAYS, "id")) == want
    history = None
    for day in [*DAYS, DAYS[-1]]:
        grown = extend_history(history, table([day]), [day], "id")
        history = spark.createDataFrame(grown.collect(), grown.schema)
    assert _rows(history) == want


def test_history_job_day_by_day(spark, data_dir):
    pages = retail_queries.read_pages(spark, f"{data_dir}/odd")
    days = [r[0] for r in pages.selectExpr("to_date(fetched_at) AS day").distinct().orderBy("day").collect()]
    found = []
    for name, steps in (("once", days[-1:]), ("daily", [*days, days[-1]])):
        wh = Warehouse(spark, new_workspace(spark, f"t_history_{name}"), f"t_history_{name}")
        for day in steps:
            retail_jobs.dimension_history_job(pages.where(f"to_date(fetched_at) <= '{day}'"), wh)
        found.append([_rows(wh.table("core", table)) for table in ("products_history", "users_history")])
    assert found[0] == found[1] and all(found[0])


def test_merged_batches_read_the_same(spark):
    lake = Lake(spark, new_workspace(spark, "t_merge"))
    days = [dt.date(2023, 5, 1), dt.date(2023, 6, 1), dt.date(2024, 1, 1), dt.date(2024, 2, 1)]
    for number, day in enumerate(days, 1):
        rows = spark.createDataFrame([(number, day), (None, day), (None, day)], "id long, time_id date")
        lake.land(rows, "sales", "sales", day, number, mark_column="time_id")
    lake.write_batch(spark.range(3), "sales", "sales", days[-1], 5)
    old_reader = lake.scan_all("sales", "sales").drop("snapshot_date", "batch_id")
    before = _rows(old_reader)
    for _ in range(2):
        lake.merge_by_year("sales", "sales", [b for b in lake.committed_batches("sales", "sales") if b[1] < 4])
        for reader in (lake, Lake(spark, lake.root)):
            assert reader.committed_batches("sales", "sales") == [(days[1], 2), (days[2], 3), (days[3], 4)]
            assert _rows(reader.scan_all("sales", "sales").drop("snapshot_date", "batch_id")) == before == _rows(old_reader)
            assert reader.mark("sales", "sales") == days[-1] and reader.next_batch_id("sales", "sales") == 5
    assert len(lake.remove_leftovers()) == 1 and lake.remove_leftovers() == []
    assert Lake(spark, lake.root).remove_leftovers() == []
    assert _rows(lake.scan_all("sales", "sales").drop("snapshot_date", "batch_id")) == before


def test_compaction_and_backfill_hold_up_to_repeats(spark, data_dir):
    source = sales_jobs.SalesSource.from_parquet(spark, f"{data_dir}/sf0.001")
    root, instants = new_workspace(spark, "t_upkeep"), sales_jobs.monthly_instants()
    lake, wh = Lake(spark, f"{root}/lake"), Warehouse(spark, f"{root}/warehouse", "t_upkeep")
    sales_jobs.replay_schedule(source, lake, wh, instants)
    mark = lake.mark("sales", "sales")
    visible = source.sales(as_of=instants[-1])

    # A repair that stops before its record leaves nothing behind.
    record, wh.record_loads = wh.record_loads, lambda *args: (_ for _ in ()).throw(OSError("stopped"))
    with pytest.raises(OSError):
        sales_upkeep.sales_backfill_job(source, wh, instants[-1])
    wh.record_loads = record
    wh = Warehouse(spark, wh.root, wh.prefix)
    assert sales_upkeep.sales_backfill_job(source, wh, instants[-1]).count() > 0
    assert _rows(wh.table("core", "fct_sales")) == _rows(visible)
    assert sales_upkeep.sales_backfill_job(source, wh, instants[-1]).count() == 0

    merged = sales_upkeep.lake_compaction_job(lake, wh)
    assert [row[2] for row in merged] == [1] * len(merged) and max(row[1] for row in merged) > 1
    assert [(y, 1, 1, n) for y, _, _, n in merged] == sales_upkeep.lake_compaction_job(lake, wh)

    # The next extract and load bring only what the mark has not covered.
    assert lake.mark("sales", "sales") == mark
    assert sales_jobs.extract_fact(source, lake, instants[-1].date(), as_of=instants[-1]).rows_landed == 0
    assert [r.rows for r in sales_jobs.SalesLoader(lake, wh).load(dimensions=False)] == [0]
    assert _rows(wh.table("core", "fct_sales")) == _rows(visible)


def test_repair_ahead_of_the_schedule(spark, data_dir):
    source = sales_jobs.SalesSource.from_parquet(spark, f"{data_dir}/sf0.001")
    root, instants = new_workspace(spark, "t_early_repair"), sales_jobs.monthly_instants()
    lake, wh = Lake(spark, f"{root}/lake"), Warehouse(spark, f"{root}/warehouse", "t_early_repair")
    sales_jobs.replay_schedule(source, lake, wh, instants[:40])
    # The repair looks at everything the source will ever show, the next run at the rest.
    assert sales_upkeep.sales_backfill_job(source, wh, instants[-1]).count() > 0
    sales_jobs.extract_fact(source, lake, instants[-1].date(), as_of=instants[-1])
    sales_jobs.SalesLoader(lake, wh).load(dimensions=False)
    assert _rows(wh.table("core", "fct_sales")) == _rows(source.sales(as_of=instants[-1]))


def test_rows_are_compared_in_tasks_of_bounded_size(spark, monkeypatch, capsys):
    monkeypatch.setattr(sales_jobs, "ROWS_COMPARED_PER_TASK", 10)
    left = [(i % 40, None if i % 3 else i % 5) for i in range(90)] + [(None, None)] * 3
    right = left[::2] + [(7, 7)]
    found = sales_jobs.bag_difference(*[spark.createDataFrame(rows, "a int, b int") for rows in (left, right)])
    # No rows are counted before equal ones have met.
    found.explain()
    plan = capsys.readouterr().out
    assert plan.rindex("HashAggregate") < plan.index("Exchange")
    assert Counter(map(tuple, found.collect())) == Counter(left) - Counter(right)
    assert found.rdd.getNumPartitions() == 15


def test_only_days_that_differ_are_compared(spark):
    day = DAYS[0]
    left = [(day, 1, None), (day, 1, None), (DAYS[1], None, 2), (None, 3, 3), (DAYS[2], 5, 5), (DAYS[3], 6, 6)]
    right = [(day, 1, None), (DAYS[1], 2, None), (None, 3, 4), (DAYS[2], 5, 5), (DAYS[4], 6, 6)]
    both = [spark.createDataFrame(rows, "time_id date, a long, b long") for rows in (left, right)]
    days = sales_upkeep.differing_days(*both)
    assert sorted(days, key=str) == sorted([day, DAYS[1], None, DAYS[3], DAYS[4]], key=str)
    assert _rows(sales_upkeep.on_days(both[0], days)) == sorted(
        [row for row in left if row[0] != DAYS[2]], key=lambda row: tuple(map(str, row)))


def test_cube_counts_buyers_without_copying_them_for_each_level(spark, capsys):
    sales = [("2024-01-01", 1, 1, 7), ("2024-02-01", 1, 2, 7), ("2024-02-01", 2, 1, 8), (None, 1, 1, 9)]
    star = sales_star.SalesStar(
        fact=spark.createDataFrame(sales, "time_id string, channel_id int, prod_id int, cust_id int").selectExpr(
            "to_date(time_id) as time_id", "channel_id", "prod_id", "cust_id", "1 as quantity_sold", "2.50 as amount_sold"),
        channels=spark.createDataFrame([(1, "a", "b"), (2, "a", "c")], "channel_id int, channel_class string, channel_desc string"),
        products=spark.createDataFrame([(1, "p", None), (2, "p", "q")], "prod_id int, prod_category string, prod_subcategory string"),
        customers=None,
        times=spark.sql("select d as time_id, 2024 as calendar_year, 1 as calendar_quarter_number, month(d) as calendar_month_number "
                        "from values (date'2024-01-01'), (date'2024-02-01') as t(d)"))
    cube = sales_marts.mart_sales_cube(star)
    cube.explain()
    assert "Expand" not in capsys.readouterr().out
    found = {(r.time_level, r.calendar_month_number, r.product_level, r.prod_subcategory, r.channel_level): (r.sales_rows, r.customers)
             for r in cube.where("channel_level = 0").collect()}
    assert found[0, None, 0, None, 0] == (3, 2) and found[3, 2, 0, None, 0] == (2, 2)
    assert found[0, None, 1, None, 0] == (3, 2) and found[0, None, 2, None, 0] == (2, 2) and found[0, None, 2, "q", 0] == (1, 1)
