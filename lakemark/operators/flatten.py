"""Validate and flatten shop API records into typed warehouse rows.

Input is :func:`lakemark.sources.shop_api.paged_records`: one row per record
of a complete run, with the record's JSON text.  Each record is parsed once
into a VARIANT and checked field by field (see
:mod:`lakemark.functions.json_fields`).  Valid records become typed rows;
invalid ones carry the first failing field as ``reason`` and go to
quarantine, so every record is accounted for exactly once.

All of this is a map-side projection: no shuffle, no Python per record.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakemark.functions.calendar import order_date_from_cart_id
from lakemark.functions.json_fields import (ARRAY, INTEGER, NUMBER, OBJECT, STRING, Field,
                                            element_failures_sql, record_failure_sql)

MONEY = "decimal(18,2)"

# Required fields of each record kind, in the order they are checked.
PRODUCT_FIELDS = [
    Field("id", "$.id", INTEGER), Field("title", "$.title", STRING),
    Field("category", "$.category", STRING), Field("price", "$.price", NUMBER),
    Field("rating", "$.rating", NUMBER), Field("stock", "$.stock", INTEGER),
]
USER_FIELDS = [
    Field("id", "$.id", INTEGER), Field("firstName", "$.firstName", STRING),
    Field("lastName", "$.lastName", STRING), Field("age", "$.age", INTEGER),
    Field("gender", "$.gender", STRING), Field("address", "$.address", OBJECT),
    Field("address.city", "$.address.city", STRING),
    Field("address.state", "$.address.state", STRING),
    Field("address.country", "$.address.country", STRING),
]
CART_FIELDS = [
    Field("id", "$.id", INTEGER), Field("userId", "$.userId", INTEGER),
    Field("products", "$.products", ARRAY),
]
CART_LINE_FIELDS = [
    Field("id", "$.id", INTEGER), Field("quantity", "$.quantity", INTEGER),
    Field("price", "$.price", NUMBER), Field("total", "$.total", NUMBER),
    Field("discountedTotal", "$.discountedTotal", NUMBER),
]

PRODUCT_SCHEMA = ("product_id bigint, product_name string, category string, price decimal(18,2), "
                  "brand string, rating double, stock bigint")
USER_SCHEMA = ("user_id bigint, first_name string, last_name string, age bigint, gender string, "
               "city string, state string, country string")
ORDER_SCHEMA = ("cart_id bigint, user_id bigint, product_id bigint, order_date date, quantity bigint, "
                "price decimal(18,2), total decimal(18,2), discounted_total decimal(18,2)")

PRODUCT_COLUMNS = ["product_id", "product_name", "category", "price", "brand", "rating", "stock"]
USER_COLUMNS = ["user_id", "first_name", "last_name", "age", "gender", "city", "state", "country"]
ORDER_COLUMNS = ["cart_id", "user_id", "product_id", "order_date", "quantity", "price", "total",
                 "discounted_total"]


def _money_range_sql(var_sql: str, path: str, label: str) -> str:
    return (f"CASE WHEN try_variant_get({var_sql}, '{path}', '{MONEY}') IS NULL "
            f"THEN '{label}: out of range' END")


def _product_reason() -> str:
    return (f"coalesce({record_failure_sql('v', PRODUCT_FIELDS)}, "
            f"{_money_range_sql('v', '$.price', 'price')})")


def _user_reason() -> str:
    return record_failure_sql("v", USER_FIELDS)


def _cart_reason() -> str:
    lines = "try_variant_get(v, '$.products', 'array<variant>')"
    money = [f"CASE WHEN try_variant_get(x, '$.{f}', '{MONEY}') IS NULL "
             f"THEN concat('products[', i, '].{f}: out of range') END"
             for f in ("price", "total", "discountedTotal")]
    money_sql = (f"try_element_at(filter(transform({lines}, (x, i) -> coalesce({', '.join(money)})), "
                 f"r -> r IS NOT NULL), 1)")
    return (f"coalesce({record_failure_sql('v', CART_FIELDS)}, "
            f"{element_failures_sql(lines, 'products', CART_LINE_FIELDS)}, {money_sql})")


def classify_records(records: DataFrame) -> DataFrame:
    """Add ``v`` (the parsed record) and ``reason`` (NULL for valid records).

    Records of endpoints other than products, users and carts are rejected
    with reason ``endpoint: unknown``.
    """
    parsed = records.withColumn("v", F.try_parse_json("record"))
    reason = (F.when(F.col("endpoint") == "/products", F.expr(_product_reason()))
              .when(F.col("endpoint") == "/users", F.expr(_user_reason()))
              .when(F.col("endpoint") == "/carts", F.expr(_cart_reason()))
              .otherwise(F.lit("endpoint: unknown")))
    return parsed.withColumn("reason", reason)


def _get(path: str, type_: str):
    return F.expr(f"variant_get(v, '{path}', '{type_}')")


def products_from_classified(classified: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Typed product rows of the valid /products records; columns named in ``keep`` come first."""
    brand_is_string = F.expr("schema_of_variant(variant_get(v, '$.brand', 'variant')) = 'STRING'")
    return (classified.where((F.col("endpoint") == "/products") & F.col("reason").isNull())
            .select(*keep, "snapshot_date",
                    _get("$.id", "bigint").alias("product_id"),
                    _get("$.title", "string").alias("product_name"),
                    _get("$.category", "string").alias("category"),
                    _get("$.price", MONEY).alias("price"),
                    F.when(brand_is_string, _get("$.brand", "string")).alias("brand"),
                    _get("$.rating", "double").alias("rating"),
                    _get("$.stock", "bigint").alias("stock")))


def users_from_classified(classified: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Typed user rows of the valid /users records, address fields lifted; columns named in ``keep`` come first."""
    return (classified.where((F.col("endpoint") == "/users") & F.col("reason").isNull())
            .select(*keep, "snapshot_date",
                    _get("$.id", "bigint").alias("user_id"),
                    _get("$.firstName", "string").alias("first_name"),
                    _get("$.lastName", "string").alias("last_name"),
                    _get("$.age", "bigint").alias("age"),
                    _get("$.gender", "string").alias("gender"),
                    _get("$.address.city", "string").alias("city"),
                    _get("$.address.state", "string").alias("state"),
                    _get("$.address.country", "string").alias("country")))


def cart_lines_from_classified(classified: DataFrame,
                               base_date: dt.date = dt.date(2024, 1, 1),
                               keep: tuple[str, ...] = ()) -> DataFrame:
    """One order row per line of each valid /carts record.

    Empty carts give no row (``explode``, not ``explode_outer``); repeated
    products and zero quantities stay.  ``order_date`` is ``base_date`` plus
    ``cart_id - 1`` days.  Columns named in ``keep`` are carried first.
    """
    carts = (classified.where((F.col("endpoint") == "/carts") & F.col("reason").isNull())
             .select(*keep, "snapshot_date",
                     _get("$.id", "bigint").alias("cart_id"),
                     _get("$.userId", "bigint").alias("user_id"),
                     F.explode(F.expr("try_variant_get(v, '$.products', 'array<variant>')")).alias("line")))

    def line(path: str, type_: str):
        return F.expr(f"variant_get(line, '{path}', '{type_}')")
    return carts.select(
        *keep, "snapshot_date", "cart_id", "user_id",
        line("$.id", "bigint").alias("product_id"),
        order_date_from_cart_id(F.col("cart_id"), base_date).alias("order_date"),
        line("$.quantity", "bigint").alias("quantity"),
        line("$.price", MONEY).alias("price"),
        line("$.total", MONEY).alias("total"),
        line("$.discountedTotal", MONEY).alias("discounted_total"))


def quarantined(classified: DataFrame) -> DataFrame:
    """Rejected records with the first failing field as ``reason``."""
    return (classified.where(F.col("reason").isNotNull())
            .select("run_id", "endpoint", "snapshot_date", "record_pos", "record", "reason"))


def flatten_products(records: DataFrame) -> DataFrame:
    return products_from_classified(classify_records(records.where(F.col("endpoint") == "/products")))


def flatten_users(records: DataFrame) -> DataFrame:
    return users_from_classified(classify_records(records.where(F.col("endpoint") == "/users")))


def explode_cart_lines(records: DataFrame, base_date: dt.date = dt.date(2024, 1, 1)) -> DataFrame:
    return cart_lines_from_classified(
        classify_records(records.where(F.col("endpoint") == "/carts")), base_date)


def record_quarantine(records: DataFrame) -> DataFrame:
    return quarantined(classify_records(records))
