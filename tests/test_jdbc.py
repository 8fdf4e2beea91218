"""Parallel database reads, without a database: the conditions are tried on made-up rows."""

import pytest
from pyspark.sql import functions as F

from lakemark.sources.jdbc import bucket_predicates


def test_every_row_is_in_one_even_bucket(spark):
    # One product holds half of all rows; ids may be negative, large or NULL.
    rows = spark.range(20_000).select(
        F.when(F.col("id") % 2 == 0, 7).when(F.col("id") % 97 == 0, None).otherwise(F.col("id") * 10 ** 12).alias("PROD_ID"),
        F.when(F.col("id") % 89 == 0, None).otherwise(F.xxhash64("id") % 5000).alias("CUST_ID"))
    conditions = bucket_predicates(["PROD_ID", "CUST_ID"], 8)
    hits = rows.select("PROD_ID", *[F.expr(c).cast("int").alias(f"b{k}") for k, c in enumerate(conditions)])
    every = hits.select(sum(F.coalesce(f"b{k}", F.lit(0)) for k in range(8)).alias("n")).groupBy("n").count().collect()
    assert [tuple(r) for r in every] == [(1, 20_000)]
    hot = hits.where("PROD_ID = 7").agg(*[F.sum(f"b{k}") for k in range(8)]).first()
    assert max(hot) < 1.5 * min(hot)
    with pytest.raises(ValueError):
        bucket_predicates([], 8)
