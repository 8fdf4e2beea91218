"""Calendar helpers: integer day keys, calendar parts and derived order dates."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

LAST_DATE = dt.date(9999, 12, 31)


def date_key(day: Column) -> Column:
    """The day written as ``yyyyMMdd`` read as an integer (20240229 for a leap day)."""
    return (F.year(day) * 10000 + F.month(day) * 100 + F.dayofmonth(day)).cast("bigint")


def order_date_from_cart_id(cart_id: Column, base_date: dt.date) -> Column:
    """``base_date`` plus ``cart_id - 1`` days; NULL below 1 or past 9999-12-31."""
    max_offset = (LAST_DATE - base_date).days
    offset = cart_id - F.lit(1)
    in_range = (cart_id >= 1) & (offset <= F.lit(max_offset))
    return F.when(in_range, F.date_add(F.lit(base_date), offset.cast("int")))


def calendar_days(spark: SparkSession, first: dt.date, last: dt.date) -> DataFrame:
    """One row per day from ``first`` to ``last``, both included.

    Columns: date_id, date, day, month, year, quarter.  The row count is
    ``(last - first).days + 1``, known before anything runs.
    """
    if last < first:
        raise ValueError(f"calendar range is empty: {first} .. {last}")
    days = spark.range(1).select(
        F.explode(F.sequence(F.lit(first), F.lit(last), F.expr("interval 1 day"))).alias("date"))
    return with_calendar_parts(days, "date")


def with_calendar_parts(df: DataFrame, date_col: str) -> DataFrame:
    """Add date_id, day, month, year and quarter for a date column."""
    d = F.col(date_col)
    return df.select(
        *[c for c in df.columns if c != date_col],
        date_key(d).alias("date_id"), d.alias("date"),
        F.dayofmonth(d).cast("bigint").alias("day"), F.month(d).cast("bigint").alias("month"),
        F.year(d).cast("bigint").alias("year"), F.quarter(d).cast("bigint").alias("quarter"))


def calendar_per_day(snapshot_days: DataFrame, first: dt.date, last: dt.date) -> DataFrame:
    """The calendar ``first`` .. ``last`` once for every row of ``snapshot_days``.

    Each snapshot day expands to its calendar with a generator, so the work is
    spread over the snapshot days' partitions.
    """
    if last < first:
        raise ValueError(f"calendar range is empty: {first} .. {last}")
    days = snapshot_days.select(
        "snapshot_date",
        F.explode(F.sequence(F.lit(first), F.lit(last), F.expr("interval 1 day"))).alias("date"))
    return with_calendar_parts(days, "date")
