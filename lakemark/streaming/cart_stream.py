"""Cart lines from API responses as they arrive.

Responses stream in (fetched_at order); a paging run's cart lines may only
appear once the run is complete under the paging rules of
:mod:`lakemark.sources.shop_api`.  Each micro-batch:

1. appends its responses to the state table ``<state>/pages/run_id=<r>/epoch=<n>``
   (partial runs wait there between batches and across restarts) and their
   small per-page facts (record count, total) to ``<state>/stats``, laid out
   alike, parsing each body once;
2. re-checks only the runs the batch touched, from the small facts in those
   runs' folders (neither the stored bodies nor other runs are read);
3. parses the bodies again only for touched runs that are complete, and
   writes their cart lines and quarantined carts to ``<state>/lines/epoch=<n>``
   and ``<state>/quarantine/epoch=<n>``; every touched run's status goes to
   ``<state>/status/epoch=<n>``.

Folders are keyed by epoch and written with overwrite, so a micro-batch
replayed after a failure replaces its own output.  A run's current lines are
those of the latest epoch whose status row for it says complete; a run that
never completes contributes nothing, and a run re-checked later (a repeated
page) is answered by its newest status.  Nothing in a batch is collected to
the driver except the ids of the runs it touched.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from lakemark.operators import flatten
from lakemark.operators.fs import path_exists
from lakemark.sources import shop_api

PAGE_SCHEMA = ("page_id bigint, run_id bigint, endpoint string, fetched_at timestamp_ntz, skip bigint, "
               "page_limit bigint, http_status int, body string")
STATS_SCHEMA = PAGE_SCHEMA.replace("body string", "total bigint, n_records int")
PAGE_COLUMNS = ["page_id", "run_id", "endpoint", "fetched_at", "skip", "page_limit", "http_status", "body"]


def read_responses(spark: SparkSession, landing: str, files_per_batch: int = 8) -> DataFrame:
    """The landing folder of recorded responses as a stream."""
    return (spark.readStream.schema(PAGE_SCHEMA)
            .option("maxFilesPerTrigger", files_per_batch)
            .option("recursiveFileLookup", "true")
            .parquet(landing))


def _process(spark: SparkSession, state: str, batch: DataFrame, epoch_id: int) -> None:
    def keep(rows: DataFrame, kind: str) -> None:
        (rows.withColumn("epoch", F.lit(epoch_id)).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("run_id", "epoch").parquet(f"{state}/{kind}"))

    def so_far(kind: str, schema: str) -> DataFrame:
        return (spark.read.schema(schema + ", epoch bigint").option("basePath", f"{state}/{kind}")
                .parquet(*[f"{state}/{kind}/run_id={run}" for run in touched])
                .where(F.col("epoch") <= epoch_id).drop("epoch"))

    carts = batch.where((F.col("endpoint") == "/carts") & F.col("run_id").isNotNull()).select(*PAGE_COLUMNS)
    touched = [r.run_id for r in carts.select("run_id").distinct().collect()]
    if not touched:
        return
    keep(carts, "pages")
    pages = so_far("pages", PAGE_SCHEMA)
    arrived = spark.read.schema(PAGE_SCHEMA).option("basePath", f"{state}/pages").parquet(
        *[f"{state}/pages/run_id={run}/epoch={epoch_id}" for run in touched])
    keep(shop_api.page_stats(arrived), "stats")
    stats = so_far("stats", STATS_SCHEMA)
    # Completeness from the small per-page facts; the pages are read without bodies.
    audit = shop_api.page_audit(pages.drop("body"), stats=stats)
    audit.select("run_id", "complete").write.mode("overwrite").parquet(f"{state}/status/epoch={epoch_id}")
    done = [(r.run_id, r.snapshot_date) for r in audit.where("complete").select("run_id", "snapshot_date").collect()]
    if not done:
        return
    # Bodies are parsed again only for the runs complete at this batch.
    records = shop_api.paged_records(pages.where(F.col("run_id").isin([run for run, _ in done])), complete=done)
    classified = flatten.classify_records(records)
    (flatten.cart_lines_from_classified(classified, keep=("run_id",))
     .write.mode("overwrite").parquet(f"{state}/lines/epoch={epoch_id}"))
    flatten.quarantined(classified).write.mode("overwrite").parquet(f"{state}/quarantine/epoch={epoch_id}")


def start_cart_lines(stream: DataFrame, state: str, checkpoint: str) -> StreamingQuery:
    """Process every available response, then stop (available-now trigger)."""
    spark = stream.sparkSession

    def process(batch: DataFrame, epoch_id: int) -> None:
        _process(spark, state, batch, epoch_id)

    return (stream.writeStream.foreachBatch(process)
            .option("checkpointLocation", checkpoint)
            .trigger(availableNow=True).start())


def _current(spark: SparkSession, state: str, kind: str, schema: str) -> DataFrame:
    if not (path_exists(spark, f"{state}/status") and path_exists(spark, f"{state}/{kind}")):
        return spark.createDataFrame([], schema)
    status = spark.read.parquet(f"{state}/status")
    latest = Window.partitionBy("run_id").orderBy(F.desc("epoch"))
    newest = (status.withColumn("_r", F.row_number().over(latest)).where("_r = 1 AND complete")
              .select("run_id", "epoch"))
    rows = spark.read.parquet(f"{state}/{kind}")
    return rows.join(newest, ["run_id", "epoch"], "left_semi")


def read_cart_lines(spark: SparkSession, state: str) -> DataFrame:
    """Current cart lines of every complete run."""
    return _current(spark, state, "lines", "run_id bigint, " + flatten.ORDER_SCHEMA.replace(
        "cart_id", "snapshot_date date, cart_id", 1) + ", epoch int").select(
        "snapshot_date", "cart_id", "user_id", "product_id", "order_date", "quantity", "price",
        "total", "discounted_total")


def read_quarantine(spark: SparkSession, state: str) -> DataFrame:
    """Current rejected carts of every complete run."""
    return _current(spark, state, "quarantine",
                    "run_id bigint, endpoint string, snapshot_date date, record_pos bigint, "
                    "record string, reason string, epoch int").select(
        "run_id", "endpoint", "snapshot_date", "record_pos", "record", "reason")
