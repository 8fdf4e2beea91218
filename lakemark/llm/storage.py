"""Intermediate tables and binary files in the shared work folder."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lakemark.session import new_workspace


def land(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` as Parquet under the shared work folder and read it back.

    Cuts the lineage: a lost executor costs a re-read of the files, not a
    second run of everything before them.
    """
    folder = new_workspace(df.sparkSession, name)
    df.write.option("compression", "zstd").parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)


def never_broadcast(df: DataFrame) -> DataFrame:
    """``df`` for a join of two tables that both grow with the input: both sides are shuffled.

    Spark judges a table by the size of its files or plain rows.  One just
    small enough to be broadcast would fill the driver with several copies
    of it, in a hash map of several times that size.
    """
    return df.hint("merge")


def write_binary(df: DataFrame, data: str, folder: str, ending: bytes,
                 one_file_per_row: bool = False, partition_by: str | None = None) -> None:
    """Write the bytes of column ``data`` as plain files on any file system Spark knows.

    Spark's text writer copies a value's bytes as they are and puts a
    separator after each; here the separator is ``ending``, so every value
    must be given without its own last ``len(ending)`` bytes.  The writer's
    commit protocol makes retried and lost tasks harmless.
    """
    columns = [F.col(data).cast("string").alias("value")]
    if partition_by:
        columns.append(F.col(partition_by))
    writer = (df.select(*columns).write
              .option("encoding", "ISO-8859-1").option("lineSep", ending.decode("latin-1")))
    if one_file_per_row:
        writer = writer.option("maxRecordsPerFile", 1)
    if partition_by:
        writer = writer.partitionBy(partition_by)
    writer.text(folder)


def read_binary(spark: SparkSession, folder: str) -> DataFrame:
    """The files of a folder, one row each: path and content (and partition columns)."""
    return spark.read.format("binaryFile").load(folder).drop("modificationTime", "length")


def text_or_empty(column: str | Column) -> Column:
    """The text, or the empty string where it is NULL."""
    return F.coalesce(F.col(column) if isinstance(column, str) else column, F.lit(""))


def row_key(*columns: str) -> Column:
    """A 128-bit key of the given columns' values, never NULL; only equal values share it.

    Identifies a row across two reads of a table without relying on unique
    ids or on the order of rows.
    """
    return F.struct(F.xxhash64(*columns).alias("k1"), F.xxhash64(*reversed(columns), F.lit("k2")).alias("k2"))
