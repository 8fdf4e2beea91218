"""Continuous ingestion of source sales rows into the core fact.

The source publishes newly visible fact rows as Parquet files in a landing
folder; a Structured Streaming query picks them up.

* :func:`start_fact_ingest` appends each micro-batch to the warehouse's core
  fact, as a load of its own that the load ledger records under the batch's
  number.  A batch replayed after a failure (same number, same input files, as
  recorded in the checkpoint) counts once, so every source row lands exactly
  once, late rows and NULL sale days included.
* :func:`start_channel_totals` keeps per-channel totals in the query's
  checkpointed state and rewrites the small result table after each batch.

Both survive stops and restarts: progress and state live in the checkpoint
folder, which must be on shared storage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from lakemark.operators.warehouse import Warehouse
from lakemark.sources.sales_db import FACT_COLUMNS, lower_case_columns

SOURCE_SCHEMA = ("PROD_ID bigint, CUST_ID bigint, CHANNEL_ID bigint, PROMO_ID bigint, "
                 "TIME_ID timestamp_ntz, QUANTITY_SOLD decimal(10,2), AMOUNT_SOLD decimal(10,2), "
                 "ROW_INSERTED_AT timestamp_ntz")


def read_landing(spark: SparkSession, landing: str, files_per_batch: int = 12) -> DataFrame:
    """The landing folder as a stream of source fact rows."""
    return (spark.readStream.schema(SOURCE_SCHEMA)
            .option("maxFilesPerTrigger", files_per_batch)
            .option("recursiveFileLookup", "true")
            .parquet(landing))


def fact_rows(stream: DataFrame) -> DataFrame:
    """Source rows shaped as the core fact: lower-case names, sale day as a date."""
    rows = lower_case_columns(stream)
    return rows.select(*[F.to_date("time_id").alias("time_id") if c == "time_id" else F.col(c)
                         for c in FACT_COLUMNS])


def start_fact_ingest(stream: DataFrame, wh: Warehouse, checkpoint: str) -> StreamingQuery:
    """Append every available source row to the core fact, then stop.

    Uses the available-now trigger: all files present at start are
    processed in micro-batches of ``maxFilesPerTrigger`` files, and the query
    ends; starting it again later picks up only new files.
    """
    rows = fact_rows(stream)
    # The fact exists from the start, also when nothing has arrived yet.
    wh.append_batch("fct_sales", wh.spark.createDataFrame([], rows.schema), checkpoint, "time_id")

    def write_batch(batch: DataFrame, epoch_id: int) -> None:
        wh.append_batch("fct_sales", batch, f"{checkpoint}/{epoch_id}", "time_id")

    return (rows.writeStream.foreachBatch(write_batch)
            .option("checkpointLocation", checkpoint)
            .trigger(availableNow=True).start())


def start_channel_totals(stream: DataFrame, channels: DataFrame, totals_path: str,
                         checkpoint: str) -> StreamingQuery:
    """Keep total ``amount_sold`` per channel description up to date.

    Rows join the channel dimension (a static table, small) and are summed
    per description in streaming state; after each micro-batch the complete
    result replaces the totals table.
    """
    chans = lower_case_columns(channels).select("channel_id", "channel_desc")
    totals = (fact_rows(stream).join(chans, "channel_id", "inner")
              .groupBy("channel_desc")
              .agg(F.sum("amount_sold").cast("decimal(20,2)").alias("total_sold")))

    def write_totals(batch: DataFrame, epoch_id: int) -> None:
        batch.write.mode("overwrite").parquet(totals_path)

    return (totals.writeStream.outputMode("complete").foreachBatch(write_totals)
            .option("checkpointLocation", checkpoint)
            .trigger(availableNow=True).start())


def read_totals(spark: SparkSession, totals_path: str) -> DataFrame:
    return (spark.read.parquet(totals_path)
            .orderBy(F.desc_nulls_last("total_sold"), F.asc("channel_desc")))
