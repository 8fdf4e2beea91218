"""The relational sales schema as a source.

A :class:`SalesSource` hands out the five tables of the sales schema
(channels, products, customers, times, sales) as DataFrames with lower-case
column names.  It is backed either by JDBC (the production case: a database
read in parallel partitions) or by Parquet copies of the source tables (the
same relations, used for tests and replays).

Extraction rules:

* a dimension is copied whole, every column, types unchanged;
* the fact is read "as visible at" an instant: rows whose ``row_inserted_at``
  is before it; with a committed mark only rows whose sale day is strictly
  after the mark are read.  Both predicates are plain column comparisons, so
  they reach the Parquet scan or the database as pushed filters.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# Source table names of the sales schema, keyed by the name used in the lake.
SALES_TABLES = {
    "channels": "sh_channels",
    "products": "sh_products",
    "customers": "sh_customers",
    "times": "sh_times",
    "sales": "sh_sales",
}
DIMENSIONS = ("channels", "products", "customers", "times")

# Columns of an extracted fact batch, in landing order.
FACT_COLUMNS = ["prod_id", "cust_id", "time_id", "channel_id", "promo_id",
                "quantity_sold", "amount_sold", "row_inserted_at"]
# Those that a source may lack; batches then land without them.
OPTIONAL_FACT_COLUMNS = {"promo_id", "row_inserted_at"}


def lower_case_columns(df: DataFrame) -> DataFrame:
    """Rename every column to lower case, keeping order and types."""
    return df.toDF(*[c.lower() for c in df.columns])


def day_after(mark: dt.date) -> dt.datetime:
    """Midnight after ``mark``: ``day(ts) > mark`` is ``ts >= day_after(mark)``."""
    return dt.datetime.combine(mark + dt.timedelta(days=1), dt.time())


def sale_day_after(col: Column, mark: dt.date) -> Column:
    """Rows whose sale day is strictly after ``mark``, written pushdown-friendly."""
    return col.isNotNull() & (col >= F.lit(day_after(mark)))


class SalesSource:
    """Reads the sales schema through a table reader.

    ``read_table`` takes a lake table name (``channels`` ... ``sales``) and
    returns the source relation with its original column names.
    """

    def __init__(self, spark: SparkSession, read_table: Callable[[str], DataFrame]):
        self.spark = spark
        self._read_table = read_table

    @classmethod
    def from_parquet(cls, spark: SparkSession, tables_dir: str) -> "SalesSource":
        """Source tables held as Parquet files named ``sh_<table>.parquet``.

        Each table's DataFrame is created once and reused (it stays lazy, so
        every action still reads the files).
        """
        frames: dict[str, DataFrame] = {}

        def read(name: str) -> DataFrame:
            if name not in frames:
                frames[name] = spark.read.parquet(f"{tables_dir}/{SALES_TABLES[name]}.parquet")
            return frames[name]
        return cls(spark, read)

    @classmethod
    def from_jdbc(cls, spark: SparkSession, url: str, schema: str = "SH",
                  options: dict[str, str] | None = None,
                  fact_partitions: int = 8, fetch_size: int = 50_000,
                  fact_bucket_columns: tuple[str, ...] = ("PROD_ID", "CUST_ID")) -> "SalesSource":
        """A live database read over JDBC.

        Credentials, wallet and driver settings pass through ``options``.  The
        fact is read in ``fact_partitions`` parallel buckets by a hash of its
        keys, so the rows of a frequent product or customer are shared out.
        """
        from lakemark.sources.jdbc import jdbc_table
        opts = dict(options or {})

        def read(name: str) -> DataFrame:
            table = f"{schema}.{SALES_TABLES[name][3:].upper()}" if schema else SALES_TABLES[name]
            if name == "sales":
                return jdbc_table(spark, url, table, opts, bucket_columns=list(fact_bucket_columns),
                                  num_partitions=fact_partitions, fetch_size=fetch_size)
            return jdbc_table(spark, url, table, opts, fetch_size=fetch_size)
        return cls(spark, read)

    def check_table(self, name: str) -> str:
        if name not in SALES_TABLES:
            raise ValueError(f"unknown sales table: {name!r}; expected one of {sorted(SALES_TABLES)}")
        return name

    def dimension(self, name: str) -> DataFrame:
        """A whole dimension table, all columns, lower-case names, types unchanged."""
        name = self.check_table(name)
        if name not in DIMENSIONS:
            raise ValueError(f"{name!r} is not a dimension table")
        return lower_case_columns(self._read_table(name))

    def sales(self, as_of: dt.datetime | None = None,
              mark: dt.date | None = None) -> DataFrame:
        """Fact rows visible before ``as_of``; with a ``mark``, only later sale days.

        Returns the fact columns that the source has, ``time_id`` as a date.
        A source without ``row_inserted_at`` can only be read as it is now.
        """
        raw = lower_case_columns(self._read_table("sales"))
        if as_of is not None:
            raw = raw.where(F.col("row_inserted_at") < F.lit(as_of))
        if mark is not None:
            raw = raw.where(sale_day_after(F.col("time_id"), mark))
        held = [c for c in FACT_COLUMNS if c in raw.columns or c not in OPTIONAL_FACT_COLUMNS]
        return raw.select(*[F.to_date(c).alias(c) if c == "time_id" else c for c in held])
