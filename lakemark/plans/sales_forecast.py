"""Forecast of the units that each product will sell in each of the next twelve months."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakemark.plans.sales_star import SalesStar
from lakemark.session import ensure_checkpoint_dir


def demand_forecast(star: SalesStar, through: dt.date) -> DataFrame:
    """Units expected per product and month in the year after ``through``, beside those sold.

    ``through`` is the last day of a month.  A product's level is its monthly
    mean over the last two years, or since its first sale if that is later,
    with the older year raised by the growth of all sales between the two.
    The same growth carries the level on to each month.  Single products sell
    too few units for a season of their own.

    Products without a sale by then have no rows.  Sales without a day count
    nowhere, and returns never make a forecast negative.
    """
    ensure_checkpoint_dir(star.fact.sparkSession)
    start = F.lit(through + dt.timedelta(days=1))
    sold = (star.fact.where("time_id is not null").groupBy("prod_id", F.trunc("time_id", "month").alias("month"))
            .agg(F.sum("quantity_sold").alias("units"))
            .join(star.products.select("prod_id"), "prod_id", "left_semi").checkpoint())
    past = sold.where(F.col("month") < start).withColumn("age", F.months_between(start, "month"))
    last_year = F.coalesce(F.sum(F.when(F.col("age") <= 12, F.col("units"))), F.lit(0)).cast("double")
    year_before = F.coalesce(F.sum(F.when(F.col("age").between(13, 24), F.col("units"))), F.lit(0)).cast("double")

    newer, older = past.agg(last_year, year_before).first()
    growth = newer / older if newer > 0 and older > 0 else 1.0
    level = (F.col("newer") + F.col("older") * growth) / F.least("age", F.lit(24))
    # The level stands for the middle of the last year, six and a half months before the first month ahead.
    ahead = F.pow(F.lit(growth), (F.col("place") + 6.5) / 12)
    return (past.groupBy("prod_id").agg(last_year.alias("newer"), year_before.alias("older"), F.max("age").alias("age"))
            .select("prod_id", F.greatest(level, F.lit(0.0)).alias("level"),
                    F.posexplode(F.sequence(start, F.add_months(start, 11), F.expr("interval 1 month"))).alias("place", "month"))
            .join(sold, ["prod_id", "month"], "left")
            .select(F.col("prod_id").cast("bigint").alias("prod_id"), "month", (F.col("level") * ahead).alias("forecast"),
                    F.col("units").cast("decimal(20,2)").alias("quantity_sold")))
