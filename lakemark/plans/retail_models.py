"""Retail star models: staging views, dimensions, the order-line fact and the mart.

Every model is a function from DataFrames to a DataFrame; lineage is the
dependency graph.  The transform job in :mod:`lakemark.plans.retail_jobs` stores
the core models and the mart as tables and the staging models as views.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType, IntegerType, StructField, StructType

from lakemark.operators.flatten import ORDER_COLUMNS, PRODUCT_COLUMNS, USER_COLUMNS

DATE_COLUMNS = ["date_id", "date", "day", "month", "year", "quarter"]
FACT_COLUMNS = ["cart_id", "user_id", "product_id", "date_id", "quantity", "price", "total",
                "discounted_total"]
DIM_PRODUCT_COLUMNS = ["product_id", "product_name", "category", "brand", "price", "rating", "stock"]


def stg_retail_products(products: DataFrame) -> DataFrame:
    return products.select(*PRODUCT_COLUMNS)


def stg_retail_users(users: DataFrame) -> DataFrame:
    return users.select(*USER_COLUMNS)


def stg_retail_dates(dates: DataFrame) -> DataFrame:
    return dates.select(*DATE_COLUMNS)


def stg_retail_orders(orders: DataFrame) -> DataFrame:
    return orders.select(*ORDER_COLUMNS)


def dim_products(stg_products: DataFrame) -> DataFrame:
    """Products with brand before price; repeats kept for the uniqueness check."""
    return stg_products.select(*DIM_PRODUCT_COLUMNS)


def dim_users(stg_users: DataFrame) -> DataFrame:
    return stg_users.select(*USER_COLUMNS)


def dim_dates(stg_dates: DataFrame) -> DataFrame:
    return stg_dates.select(*DATE_COLUMNS)


def fct_orders(stg_orders: DataFrame, dates: DataFrame) -> DataFrame:
    """Order lines with ``order_date`` replaced by the calendar key.

    A left join keeps lines whose date is NULL or outside the calendar (NULL
    key).
    """
    cal = dates.select(F.col("date").alias("order_date"), "date_id")
    joined = stg_orders.join(cal, "order_date", "left")
    return joined.select(*FACT_COLUMNS)


def mart_revenue_by_category(fct: DataFrame, products: DataFrame) -> DataFrame:
    """Per category: matched order lines, gross revenue and mean discount percent.

    Lines join products on ``product_id`` (inner; a product id present twice
    doubles its lines).  ``avg_discount_pct`` is the unweighted mean of
    ``(1 - discounted_total / total) * 100`` over lines with a non-zero total.

    The fact is first reduced per product id (count, sum of totals, sum and
    count of percentages), then joined; each product row adds its partial
    sums, which is the line-level join's result without moving lines.
    """
    total = F.col("total").cast("double")
    pct = F.when(total != 0, (F.lit(1.0) - F.col("discounted_total").cast("double") / total) * 100)
    per_product = (fct.where(F.col("product_id").isNotNull())
                   .groupBy("product_id")
                   .agg(F.count(F.lit(1)).alias("n_lines"),
                        F.sum("total").alias("sum_total"),
                        F.sum(pct).alias("sum_pct"),
                        F.count(pct).alias("n_pct")))
    matched = per_product.join(products.select("product_id", "category"), "product_id", "inner")
    agg = matched.groupBy("category").agg(
        F.sum("n_lines").cast("bigint").alias("total_orders"),
        F.sum("sum_total").cast(DecimalType(28, 2)).alias("total_revenue"),
        F.sum("sum_pct").alias("sum_pct"),
        F.sum("n_pct").alias("n_pct"))
    return agg.select("category", "total_orders", "total_revenue",
                      F.when(F.col("n_pct") > 0, F.col("sum_pct") / F.col("n_pct"))
                      .alias("avg_discount_pct"))


def mart_product_pairs(baskets: DataFrame) -> DataFrame:
    """Products bought together: carts with both, carts with each, and the lift over chance.

    ``baskets`` holds the distinct (cart_id, product_id) of the order lines;
    it is read three times, so it should be stored.  Carts meet only
    themselves in the join, and every pair that some cart holds is returned.
    """
    held = baskets.where("cart_id is not null and product_id is not null")
    all_carts = baskets.agg(F.count_distinct("cart_id")).first()[0]
    one = held.select("cart_id", F.col("product_id").alias("product_a"))
    other = held.select("cart_id", F.col("product_id").alias("product_b"))
    together = one.join(other, "cart_id").where("product_a < product_b") \
        .groupBy("product_a", "product_b").agg(F.count("*").alias("carts_together"))
    single = held.groupBy("product_id").agg(F.count("*").alias("carts"))
    return (together
            .join(single.select(F.col("product_id").alias("product_a"), F.col("carts").alias("carts_a")), "product_a")
            .join(single.select(F.col("product_id").alias("product_b"), F.col("carts").alias("carts_b")), "product_b")
            .select("product_a", "product_b", "carts_together", "carts_a", "carts_b",
                    (F.col("carts_together").cast("double") * all_carts
                     / (F.col("carts_a").cast("double") * F.col("carts_b"))).alias("lift")))


STARTER_SCHEMA = StructType([StructField("id", IntegerType(), True)])


def mart_price_check(lines: DataFrame, products_history: DataFrame) -> DataFrame:
    """Per fetch day and product: cart lines, those charged another price than the catalogue's, and both sums.

    ``lines`` are the cart lines of all fetch days.  The catalogue price is
    that of the product's version valid on the lines' day; lines without one
    drop out.  Lines are summed per price before they meet the versions.
    """
    charged = lines.groupBy("snapshot_date", "product_id", "price").agg(
        F.count("*").alias("lines"), F.sum("total").alias("total"),
        F.sum(F.col("quantity").cast("decimal(19,0)")).alias("quantity"))
    versions = products_history.select("product_id", F.col("price").alias("list_price"), "valid_from", "valid_to")
    valid = (F.col("valid_from") <= F.col("snapshot_date")) \
        & (F.col("valid_to").isNull() | (F.col("valid_to") > F.col("snapshot_date")))
    off = F.when(~F.col("price").eqNullSafe(F.col("list_price")), F.col("lines")).otherwise(0)
    return charged.join(versions, "product_id").where(valid).groupBy("snapshot_date", "product_id", "list_price").agg(
        F.sum("lines").alias("cart_lines"), F.sum(off).alias("lines_off"),
        F.sum("total").cast("decimal(28,2)").alias("total_charged"),
        (F.sum("quantity") * F.col("list_price")).cast("decimal(38,2)").alias("total_at_list"))


def starter_union(spark: SparkSession) -> DataFrame:
    """Shipped scaffolding: the id 1 and a NULL id, as a bag union."""
    one = spark.createDataFrame([(1,)], STARTER_SCHEMA)
    null = spark.createDataFrame([(None,)], STARTER_SCHEMA)
    return one.unionByName(null)


def starter_filter(starter: DataFrame) -> DataFrame:
    """Rows of the starter union whose id equals 1 (the NULL row drops out)."""
    return starter.where(F.col("id") == 1)
