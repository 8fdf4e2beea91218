"""Upkeep of the sales lake and the core sales fact.

* :func:`sales_backfill_job` - add the source rows that the mark-based
  schedule left out, mostly sales entered late.
* :func:`lake_compaction_job` - merge the many small sales batches into one for
  each landing year and remove what stopped runs have left.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakemark.operators.lake import Lake
from lakemark.operators.warehouse import Warehouse
from lakemark.plans.sales_jobs import HIGH_WATER_MARK_SQL, LATE_ROWS_SKIPPED_SQL, SALES, SALES_INCREMENTAL_REPLAY_SQL, bag_difference
from lakemark.sources.sales_db import SalesSource


def _day_digests(rows: DataFrame, name: str) -> DataFrame:
    """Row count and an order-free checksum of each sale day (NULL is a day of its own).

    The checksum sums both halves of a 64-bit hash of every row, so repeats
    count.  NULL flags are hashed too, as the hash itself skips NULLs.
    """
    digest = F.xxhash64(*rows.columns, *[F.col(c).isNull() for c in rows.columns])
    return rows.groupBy(F.col("time_id").alias("day")).agg(F.struct(
        F.count("*"), F.sum(digest.bitwiseAND(0xFFFFFFFF)), F.sum(F.shiftrightunsigned(digest, 32))).alias(name))


def differing_days(left: DataFrame, right: DataFrame) -> list[dt.date | None]:
    """Sale days on which two facts with the same columns hold different rows; None stands for rows without a day.

    One digest for each day is compared; at most one date for each day of
    the calendar reaches the driver.
    """
    both = _day_digests(left, "a").join(_day_digests(right, "b").withColumnRenamed("day", "other"),
                                        F.col("day").eqNullSafe(F.col("other")), "full_outer")
    return [row[0] for row in both.where(~F.col("a").eqNullSafe(F.col("b"))).select(F.coalesce("day", "other")).collect()]


def on_days(rows: DataFrame, days: list[dt.date | None]) -> DataFrame:
    """The rows of the given sale days."""
    dated = [day for day in days if day is not None]
    chosen = F.col("time_id").isin(dated) if dated else F.lit(False)
    return rows.where(chosen | F.col("time_id").isNull() if None in days else chosen)


def sales_backfill_job(source: SalesSource, wh: Warehouse, as_of: dt.datetime) -> DataFrame:
    """Add to the core sales fact what it lacks of the source as visible at ``as_of``; one row per repaired day.

    Only sale days at or before the fact's mark, and rows without a sale day,
    are repaired: later days are left to the scheduled loads, which therefore
    never bring a repaired row again.  Days whose digests agree are not
    compared further; on the others rows are compared as a bag on all
    columns, repeats and NULLs included.  The mark stays.
    """
    mark = wh.fact_mark("fct_sales")
    loaded = F.col("time_id").isNull() if mark is None else \
        F.col("time_id").isNull() | (F.col("time_id") <= F.lit(dt.date.fromisoformat(mark)))
    fact = wh.table("core", "fct_sales")
    visible = source.sales(as_of=as_of).where(loaded).select(*fact.columns)
    days = differing_days(visible, fact)
    # Many tasks compare rows, but the few missing ones go to few files.
    missing = bag_difference(on_days(visible, days), on_days(fact, days)).hint("rebalance")
    _, repaired = wh.repair_fact("fct_sales", missing)
    before, amount = ~F.col("added"), F.col("amount_sold")
    return (on_days(repaired, days).groupBy("time_id")
            .agg(F.count_if(before).alias("rows_before"), F.count("*").alias("rows_after"),
                 F.sum(F.when(before, amount)).cast("decimal(20,2)").alias("amount_before"),
                 F.sum(amount).cast("decimal(20,2)").alias("amount_after"))
            .where("rows_after > rows_before"))


def lake_compaction_job(lake: Lake, wh: Warehouse) -> list[tuple[int, int, int, int]]:
    """One committed sales batch for each landing year; (year, batches before, after, rows) each.

    Only batches that the core fact has loaded are merged: the merged batch
    keeps the id of its newest one and so stays loaded.  Newer batches wait for
    the next run.
    """
    loaded = wh.loaded_batches("fct_sales")
    before = [batch for batch in lake.committed_batches(SALES, "sales") if batch[1] in loaded]
    lake.merge_by_year(SALES, "sales", before)
    lake.remove_leftovers()
    rows = {(r["snapshot_date"], r["batch_id"]): r["row_count"] for r in
            lake.commits().where((F.col("source") == SALES) & (F.col("table_name") == "sales")).collect()}
    after = [batch for batch in lake.committed_batches(SALES, "sales") if batch[1] in loaded]
    return [(year, sum(day.year == year for day, _ in before), sum(day.year == year for day, _ in after),
             sum(rows[batch] for batch in after if batch[0].year == year))
            for year in sorted({day.year for day, _ in before})]


# Reference SQL (DuckDB dialect) after the monthly schedule, over the source
# fact registered as the view sh_sales.
SALES_BACKFILL_JOB_SQL = f"""
WITH core AS ({SALES_INCREMENTAL_REPLAY_SQL}), late AS ({LATE_ROWS_SKIPPED_SQL}),
whole AS (SELECT time_id, amount_sold, FALSE AS added FROM core UNION ALL SELECT time_id, amount_sold, TRUE FROM late)
SELECT time_id, COUNT(*) FILTER (WHERE NOT added) AS rows_before, COUNT(*) AS rows_after,
       CAST(SUM(amount_sold) FILTER (WHERE NOT added) AS DECIMAL(20,2)) AS amount_before,
       CAST(SUM(amount_sold) AS DECIMAL(20,2)) AS amount_after
FROM whole GROUP BY time_id HAVING BOOL_OR(added)
"""

LAKE_COMPACTION_JOB_SQL = f"""
WITH marks AS ({HIGH_WATER_MARK_SQL})
SELECT year(as_of) AS landed_year, COUNT(*) AS batches_before, CAST(1 AS BIGINT) AS batches_after,
       CAST(SUM(rows_landed) AS BIGINT) AS row_count
FROM marks WHERE rows_landed > 0 GROUP BY 1
"""
