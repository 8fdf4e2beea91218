"""Revenue reports on the core sales star.

Each report sums ``amount_sold`` exactly (decimal) by a dimension label.  The
fact is first reduced to one partial sum per dimension key (a map-side
combined aggregate, so a hot product or customer never lands in one task),
and only those sums are joined to the dimension and re-grouped by label.
Summing partial sums gives the same exact decimal, and a label whose rows are
all NULL stays NULL.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

TOTAL_TYPE = DecimalType(20, 2)
REPORT_ORDER = ["revenue_by_channel", "top_products", "revenue_by_year", "channel_rank"]


def _sum_by_key(fact: DataFrame, key: str) -> DataFrame:
    return (fact.where(F.col(key).isNotNull())
            .groupBy(key).agg(F.sum("amount_sold").alias("key_sold")))


def _sum_by_label(fact: DataFrame, dim: DataFrame, key: str, label: str) -> DataFrame:
    per_key = _sum_by_key(fact, key)
    labels = dim.select(key, label)
    return (per_key.join(labels, key, "inner")
            .groupBy(label)
            .agg(F.sum("key_sold").cast(TOTAL_TYPE).alias("total_sold")))


def revenue_by_channel(fact: DataFrame, channels: DataFrame) -> DataFrame:
    """Total ``amount_sold`` per channel description, highest first, NULLs last."""
    totals = _sum_by_label(fact, channels, "channel_id", "channel_desc")
    return totals.orderBy(F.desc_nulls_last("total_sold"), F.asc("channel_desc"))


def top_products(fact: DataFrame, products: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` product names with the largest total; ids sharing a name add up.

    Ties are broken by name in binary order, so the cut is deterministic.
    """
    totals = _sum_by_label(fact, products, "prod_id", "prod_name")
    return totals.orderBy(F.desc_nulls_last("total_sold"), F.asc("prod_name")).limit(k)


def revenue_by_year(fact: DataFrame, times: DataFrame) -> DataFrame:
    """Total per calendar year of the calendar dimension, oldest first.

    Sale days that are NULL or outside the calendar drop out in the join.
    """
    cal = times.select("time_id", F.col("calendar_year").cast("bigint").alias("calendar_year"))
    totals = _sum_by_label(fact, cal, "time_id", "calendar_year")
    return totals.orderBy(F.asc_nulls_last("calendar_year"))


def channel_rank(fact: DataFrame, channels: DataFrame) -> DataFrame:
    """Channel totals with a dense rank, 1 for the highest total, NULL totals last.

    The rank window has no partition key; it runs over one row per channel
    description, a small dimension-sized input.
    """
    totals = _sum_by_label(fact, channels, "channel_id", "channel_desc")
    order = Window.orderBy(F.desc_nulls_last("total_sold"))
    ranked = totals.withColumn("channel_rank", F.dense_rank().over(order).cast("bigint"))
    return ranked.orderBy("channel_rank", F.asc("channel_desc"))


def _positioned(df: DataFrame, report: str, label: Column, order: list,
                with_rank: bool = False) -> DataFrame:
    pos = F.row_number().over(Window.orderBy(*order)).cast("bigint")
    return df.select(
        F.lit(report).alias("report"),
        label.alias("label"),
        F.col("total_sold"),
        (F.col("channel_rank") if with_rank else F.lit(None).cast("bigint")).alias("channel_rank"),
        pos.alias("position"))



def sales_report(fact: DataFrame, channels: DataFrame, products: DataFrame,
                 times: DataFrame, k: int = 10) -> DataFrame:
    """The four reports in one table: report, label, total, rank, position.

    ``position`` is the 1-based place in the report's own order; equal channel
    totals are ordered by label.  Rows come in report order, then position.
    """
    by_channel = _sum_by_label(fact, channels, "channel_id", "channel_desc")
    tie = F.asc("channel_desc")
    parts = [
        _positioned(by_channel, "revenue_by_channel", F.col("channel_desc"),
                    [F.desc_nulls_last("total_sold"), tie]),
        _positioned(top_products(fact, products, k), "top_products", F.col("prod_name"),
                    [F.desc_nulls_last("total_sold"), F.asc("prod_name")]),
        _positioned(revenue_by_year(fact, times), "revenue_by_year",
                    F.col("calendar_year").cast("string"), [F.asc_nulls_last("calendar_year")]),
        _positioned(
            by_channel.withColumn("channel_rank", F.dense_rank().over(
                Window.orderBy(F.desc_nulls_last("total_sold"))).cast("bigint")),
            "channel_rank", F.col("channel_desc"),
            [F.asc("channel_rank"), tie], with_rank=True),
    ]
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    report_no = F.array_position(F.array(*[F.lit(r) for r in REPORT_ORDER]), F.col("report"))
    return out.orderBy(report_no, "position")


# Reference SQL (DuckDB dialect) for each report, over the source tables
# sh_sales, sh_channels, sh_products and sh_times registered as views.  The
# core star after one full load holds exactly these rows, so the reports must
# return the same result.
REVENUE_BY_CHANNEL_SQL = """
SELECT c.CHANNEL_DESC AS channel_desc, CAST(SUM(s.AMOUNT_SOLD) AS DECIMAL(20,2)) AS total_sold
FROM sh_sales s JOIN sh_channels c ON s.CHANNEL_ID = c.CHANNEL_ID
GROUP BY c.CHANNEL_DESC
ORDER BY total_sold DESC NULLS LAST, channel_desc
"""

TOP_PRODUCTS_SQL = """
SELECT p.PROD_NAME AS prod_name, CAST(SUM(s.AMOUNT_SOLD) AS DECIMAL(20,2)) AS total_sold
FROM sh_sales s JOIN sh_products p ON s.PROD_ID = p.PROD_ID
GROUP BY p.PROD_NAME
ORDER BY total_sold DESC NULLS LAST, prod_name
LIMIT 10
"""

REVENUE_BY_YEAR_SQL = """
SELECT CAST(t.CALENDAR_YEAR AS BIGINT) AS calendar_year,
       CAST(SUM(s.AMOUNT_SOLD) AS DECIMAL(20,2)) AS total_sold
FROM sh_sales s JOIN sh_times t ON CAST(s.TIME_ID AS DATE) = CAST(t.TIME_ID AS DATE)
GROUP BY t.CALENDAR_YEAR
ORDER BY calendar_year
"""

CHANNEL_RANK_SQL = """
WITH totals AS (
  SELECT c.CHANNEL_DESC AS channel_desc, CAST(SUM(s.AMOUNT_SOLD) AS DECIMAL(20,2)) AS total_sold
  FROM sh_sales s JOIN sh_channels c ON s.CHANNEL_ID = c.CHANNEL_ID
  GROUP BY c.CHANNEL_DESC)
SELECT channel_desc, total_sold,
       CAST(DENSE_RANK() OVER (ORDER BY total_sold DESC NULLS LAST) AS BIGINT) AS channel_rank
FROM totals
ORDER BY channel_rank, channel_desc
"""
