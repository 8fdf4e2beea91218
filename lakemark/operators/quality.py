"""Declared data assertions: not-null, unique and relationships.

All kinds of check read the same key profile: for every checked or referenced
column its values and how many rows hold each.  It is built in one pass over
each model, and counts are combined before the shuffle, so a hot key costs one
row for each task.  NULLs are then one row of the profile, duplicates are rows
with a count above one, and orphans are values without a row of the referenced
column.  :func:`assertion_suite` turns a list of checks into one report row
each: model, column, test, failures, passed.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakemark.session import ensure_checkpoint_dir


@dataclass(frozen=True)
class Check:
    """One declared assertion on ``model.column``.

    For ``relationships``, ``parent`` / ``parent_column`` name the referenced
    table and column.
    """

    model: str
    column: str
    test: str
    parent: str | None = None
    parent_column: str | None = None


PROFILE = ["model", "column_name"]
TESTS = ("not_null", "unique", "relationships")


def key_profile(checks: list[Check], tables: dict[str, DataFrame]) -> DataFrame:
    """model, column_name, value (as text) and its row count, for every column that ``checks`` need.

    Written once as a checkpoint, as every kind of check reads it.  Values of
    a referencing column are compared as the type of the referenced one.
    """
    for check in checks:
        if check.test not in TESTS:
            raise ValueError(f"unknown test {check.test!r}")
    needed: dict[str, dict[str, Column]] = {}
    for c in checks:
        needed.setdefault(c.model, {}).setdefault(c.column, F.col(c.column))
    for c in checks:
        if c.parent:
            needed.setdefault(c.parent, {}).setdefault(c.parent_column, F.col(c.parent_column))
            needed[c.model][c.column] = F.col(c.column).cast(tables[c.parent].schema[c.parent_column].dataType)
    keys = [tables[model].select(F.lit(model).alias("model"), F.explode(F.array(*[
        F.struct(F.lit(name).alias("column_name"), value.cast("string").alias("value")) for name, value in columns.items()])).alias("key"))
        for model, columns in needed.items()]
    every = reduce(DataFrame.unionByName, keys)
    ensure_checkpoint_dir(every.sparkSession)
    return every.groupBy("model", "key.column_name", "key.value").agg(F.count("*").alias("n")).checkpoint()


def _checked(profile: DataFrame, checks: list[Check]) -> DataFrame:
    """The profile's rows of the columns that ``checks`` name, with their place in the list."""
    columns = profile.sparkSession.createDataFrame(pa.table({
        "place": range(len(checks)), "model": [c.model for c in checks], "column_name": [c.column for c in checks],
        "parent": pa.array([c.parent for c in checks], pa.string()),
        "parent_column": pa.array([c.parent_column for c in checks], pa.string())}))
    return profile.join(F.broadcast(columns), PROFILE)


def _orphans(profile: DataFrame, checks: list[Check]) -> DataFrame:
    """Non-NULL values of referencing columns without an equal value in the referenced one."""
    referenced = profile.where("value is not null").select(
        F.col("model").alias("parent"), F.col("column_name").alias("parent_column"), "value")
    return _checked(profile.where("value is not null"), checks).join(referenced, ["parent", "parent_column", "value"], "left_anti")


def assertion_suite(checks: list[Check], tables: dict[str, DataFrame]) -> DataFrame:
    """One row per check: model, column_name, test, failures, passed.

    failures is the NULL row count (not_null), the number of distinct
    duplicated values (unique) or the number of orphan child rows
    (relationships).  Every check yields a row, passing or not.
    """
    profile = key_profile(checks, tables)
    found = {"not_null": lambda own: _checked(profile.where("value is null"), own).select("place", "n"),
             "unique": lambda own: _checked(profile.where("value is not null and n > 1"), own).select("place", F.lit(1).alias("n")),
             "relationships": lambda own: _orphans(profile, own).select("place", "n")}
    numbered = {test: checks_of(checks, test) for test in TESTS}
    failures = reduce(DataFrame.union, [
        found[test](own).select(F.lit(test).alias("test"), "place", "n") for test, own in numbered.items() if own]) \
        .groupBy("test", "place").agg(F.sum("n").alias("failures"))
    every = profile.sparkSession.createDataFrame(pa.table({
        "at": range(len(checks)), "test": [c.test for c in checks], "place": [numbered[c.test].index(c) for c in checks],
        "model": [c.model for c in checks], "column_name": [c.column for c in checks]}))
    count = F.coalesce("failures", F.lit(0)).cast("bigint")
    return every.join(failures, ["test", "place"], "left").orderBy("at").select(
        "model", "column_name", "test", count.alias("failures"), (count == 0).alias("passed"))


# The thirteen assertions declared on the retail star and the starter models.
RETAIL_CHECKS = [
    Check("dim_products", "product_id", "not_null"),
    Check("dim_products", "product_id", "unique"),
    Check("dim_users", "user_id", "not_null"),
    Check("dim_users", "user_id", "unique"),
    Check("dim_dates", "date_id", "not_null"),
    Check("dim_dates", "date_id", "unique"),
    Check("fct_orders", "cart_id", "not_null"),
    Check("fct_orders", "product_id", "relationships", "dim_products", "product_id"),
    Check("fct_orders", "user_id", "relationships", "dim_users", "user_id"),
    Check("starter_union", "id", "unique"),
    Check("starter_union", "id", "not_null"),
    Check("starter_filter", "id", "unique"),
    Check("starter_filter", "id", "not_null"),
]

# The same kinds of assertions on the sales star.
SALES_CHECKS = [
    Check("dim_channels", "channel_id", "not_null"),
    Check("dim_channels", "channel_id", "unique"),
    Check("dim_products", "prod_id", "not_null"),
    Check("dim_products", "prod_id", "unique"),
    Check("dim_customers", "cust_id", "not_null"),
    Check("dim_customers", "cust_id", "unique"),
    Check("dim_times", "time_id", "not_null"),
    Check("dim_times", "time_id", "unique"),
    Check("fct_sales", "channel_id", "relationships", "dim_channels", "channel_id"),
    Check("fct_sales", "prod_id", "relationships", "dim_products", "prod_id"),
    Check("fct_sales", "cust_id", "relationships", "dim_customers", "cust_id"),
    Check("fct_sales", "time_id", "relationships", "dim_times", "time_id"),
]


def checks_of(checks: list[Check], test: str) -> list[Check]:
    return [c for c in checks if c.test == test]


def not_null_report(checks: list[Check], tables: dict[str, DataFrame]) -> DataFrame:
    """model, column_name and failures (NULL rows) of every not-null check."""
    return assertion_suite(checks_of(checks, "not_null"), tables).select("model", "column_name", "failures")


def unique_report(checks: list[Check], tables: dict[str, DataFrame]) -> DataFrame:
    """Every non-NULL value that a column declared unique holds in two or more rows, and how often."""
    own = checks_of(checks, "unique")
    return _checked(key_profile(own, tables).where("value is not null and n > 1"), own).select(
        "model", "column_name", "value", F.col("n").alias("occurrences"))


def relationships_report(checks: list[Check], tables: dict[str, DataFrame]) -> DataFrame:
    """Every value without its referenced row, and the rows that hold it; keys are whole numbers."""
    own = checks_of(checks, "relationships")
    return _orphans(key_profile(own, tables), own).select(
        "model", "column_name", F.col("value").cast("bigint").alias("value"), F.col("n").alias("rows"))


# Reference SQL (DuckDB dialect) for the sales assertions over the source
# tables registered as views (the core star after one full load holds the
# same rows): NULL keys, duplicated key values, and fact rows whose non-NULL
# key has no parent.
SALES_QUALITY_SUITE_SQL = """
WITH
fact AS (SELECT CHANNEL_ID AS channel_id, PROD_ID AS prod_id, CUST_ID AS cust_id,
                CAST(TIME_ID AS DATE) AS time_id FROM sh_sales),
checks AS (
  SELECT 0 AS n, 'dim_channels' AS model, 'channel_id' AS column_name, 'not_null' AS test,
         (SELECT COUNT(*) FROM sh_channels WHERE CHANNEL_ID IS NULL) AS failures
  UNION ALL SELECT 1, 'dim_channels', 'channel_id', 'unique',
         (SELECT COUNT(*) FROM (SELECT CHANNEL_ID FROM sh_channels WHERE CHANNEL_ID IS NOT NULL
                                GROUP BY CHANNEL_ID HAVING COUNT(*) > 1))
  UNION ALL SELECT 2, 'dim_products', 'prod_id', 'not_null',
         (SELECT COUNT(*) FROM sh_products WHERE PROD_ID IS NULL)
  UNION ALL SELECT 3, 'dim_products', 'prod_id', 'unique',
         (SELECT COUNT(*) FROM (SELECT PROD_ID FROM sh_products WHERE PROD_ID IS NOT NULL
                                GROUP BY PROD_ID HAVING COUNT(*) > 1))
  UNION ALL SELECT 4, 'dim_customers', 'cust_id', 'not_null',
         (SELECT COUNT(*) FROM sh_customers WHERE CUST_ID IS NULL)
  UNION ALL SELECT 5, 'dim_customers', 'cust_id', 'unique',
         (SELECT COUNT(*) FROM (SELECT CUST_ID FROM sh_customers WHERE CUST_ID IS NOT NULL
                                GROUP BY CUST_ID HAVING COUNT(*) > 1))
  UNION ALL SELECT 6, 'dim_times', 'time_id', 'not_null',
         (SELECT COUNT(*) FROM sh_times WHERE TIME_ID IS NULL)
  UNION ALL SELECT 7, 'dim_times', 'time_id', 'unique',
         (SELECT COUNT(*) FROM (SELECT CAST(TIME_ID AS DATE) AS d FROM sh_times WHERE TIME_ID IS NOT NULL
                                GROUP BY d HAVING COUNT(*) > 1))
  UNION ALL SELECT 8, 'fct_sales', 'channel_id', 'relationships',
         (SELECT COUNT(*) FROM fact f WHERE f.channel_id IS NOT NULL
            AND NOT EXISTS (SELECT 1 FROM sh_channels c WHERE c.CHANNEL_ID = f.channel_id))
  UNION ALL SELECT 9, 'fct_sales', 'prod_id', 'relationships',
         (SELECT COUNT(*) FROM fact f WHERE f.prod_id IS NOT NULL
            AND NOT EXISTS (SELECT 1 FROM sh_products p WHERE p.PROD_ID = f.prod_id))
  UNION ALL SELECT 10, 'fct_sales', 'cust_id', 'relationships',
         (SELECT COUNT(*) FROM fact f WHERE f.cust_id IS NOT NULL
            AND NOT EXISTS (SELECT 1 FROM sh_customers c WHERE c.CUST_ID = f.cust_id))
  UNION ALL SELECT 11, 'fct_sales', 'time_id', 'relationships',
         (SELECT COUNT(*) FROM fact f WHERE f.time_id IS NOT NULL
            AND NOT EXISTS (SELECT 1 FROM sh_times t WHERE CAST(t.TIME_ID AS DATE) = f.time_id)))
SELECT model, column_name, test, CAST(failures AS BIGINT) AS failures, failures = 0 AS passed
FROM checks ORDER BY n
"""
