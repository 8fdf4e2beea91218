"""Parallel JDBC reads.

A table is read in ``num_partitions`` buckets of a hash over a few whole-number
columns, one query each, so that a frequent value of one column is still
spread over all buckets.  Rows are fetched by the executors, ``fetch_size``
rows per round trip, and nothing has to be asked of the database first.
Filters applied to the returned DataFrame are pushed into each query's WHERE
clause by Spark.

Options such as ``user``, ``password``, ``driver`` and wallet or TLS
properties pass straight through to the JDBC driver.  ``customSchema`` can pin
decimal columns so that money stays exact.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def bucket_predicates(columns: list[str], buckets: int) -> list[str]:
    """SQL conditions of which every row meets exactly one, whatever its values, NULL included.

    Only functions that databases share are used.  Factors are primes, so
    that rows equal in all columns but one still differ in their bucket.
    """
    factors = [1, 7919, 104729, 1299709]
    if not 0 < len(columns) <= len(factors):
        raise ValueError(f"between 1 and {len(factors)} columns are needed, got {columns}")
    mixed = " + ".join(f"COALESCE(MOD({column}, 1000003), 1) * {factor}" for column, factor in zip(columns, factors))
    return [f"MOD(ABS({mixed}), {buckets}) = {bucket}" for bucket in range(buckets)]


def jdbc_table(spark: SparkSession, url: str, table: str,
               options: dict[str, str] | None = None,
               bucket_columns: list[str] | None = None, num_partitions: int = 8,
               fetch_size: int = 50_000) -> DataFrame:
    """Read ``table`` over JDBC, in parallel buckets when columns for them are given."""
    properties = dict(options or {}) | {"fetchsize": str(fetch_size)}
    if bucket_columns and num_partitions > 1:
        return spark.read.jdbc(url, table, predicates=bucket_predicates(bucket_columns, num_partitions), properties=properties)
    return spark.read.jdbc(url, table, properties=properties)
