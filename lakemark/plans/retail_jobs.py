"""Retail family jobs: extract to the lake, load the warehouse, transform, test.

* :func:`retail_extract_job` - per fetch day (oldest first): validate paging
  per run, validate and flatten records, quarantine rejects, and land dated
  snapshots of products, users, dates and orders.  An endpoint without a
  complete run that day lands nothing; the others still land.
* :func:`retail_load_job` - stage the newest committed snapshots, replace
  the core dimensions and load the core order fact initially or by
  order-date mark.
* :func:`retail_transform_job` - staging views, star dimensions and fact,
  the revenue mart and the starter models, in dependency order.
* :func:`elt_retail` - all of the above, then the declared assertions.

Paging is checked, and each page parsed and validated, once for all fetch days.
Every table is written in one pass split by day; the days then become visible
one after another.  Rejected records are landed too, with their reasons.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable
from dataclasses import dataclass, field
from typing import TypeVar

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakemark.functions.calendar import calendar_per_day
from lakemark.operators import flatten, quality
from lakemark.operators.fs import ControlLog
from lakemark.operators.history import extend_history
from lakemark.operators.lake import Lake, NoSnapshotError
from lakemark.operators.warehouse import LoadResult, Warehouse
from lakemark.plans import retail_models as rm
from lakemark.session import ensure_checkpoint_dir
from lakemark.sources import shop_api

RETAIL = "retail"
QUARANTINE = "retail_quarantine"
CALENDAR_FIRST = dt.date(2024, 1, 1)
CALENDAR_LAST = dt.date(2024, 12, 31)

# Lake table landed from each endpoint.
ENDPOINT_TABLES = {"/products": "products", "/users": "users", "/carts": "orders"}
RETAIL_TABLES = ("products", "users", "dates", "orders")
RETAIL_TABLE_SCHEMAS = {"products": flatten.PRODUCT_SCHEMA, "users": flatten.USER_SCHEMA,
                        "dates": "date_id bigint, date date, day bigint, month bigint, year bigint, "
                                 "quarter bigint",
                        "orders": flatten.ORDER_SCHEMA}


T = TypeVar("T")


class StepFailed(RuntimeError):
    """Raised after a job finished its independent steps when some step failed."""

    def __init__(self, message: str, status: list[tuple[str, str, str]]):
        super().__init__(message)
        self.status = status


@dataclass
class JobStatus:
    """Per-step status of a job: (step, outcome, detail); with a ``log``, each is stored as its step ends."""

    steps: list[tuple[str, str, str]] = field(default_factory=list)
    log: ControlLog | None = None

    def _ended(self, step: str, outcome: str, detail: str) -> None:
        self.steps.append((step, outcome, detail))
        if self.log:
            self.log.append([{"step": step, "outcome": outcome, "detail": detail}], f"{len(self.steps):06d}")

    def ok(self, step: str, detail: str = "") -> None:
        self._ended(step, "ok", detail)

    def failed(self, step: str, detail: str) -> None:
        self._ended(step, "failed", detail)

    def missing(self, step: str, detail: str) -> None:
        """Record that a step had nothing to work on, which fails no job."""
        self._ended(step, "missing", detail)

    def attempt(self, step: str, action: Callable[[], T]) -> T | None:
        """Result of ``action``; an error is recorded and gives None, so that other steps go on."""
        try:
            result = action()
        except Exception as err:
            self.failed(step, f"{type(err).__name__}: {err}")
            return None
        self.ok(step)
        return result

    @property
    def failures(self) -> list[tuple[str, str, str]]:
        return [s for s in self.steps if s[1] == "failed"]

    def raise_if_failed(self, job: str) -> None:
        if self.failures:
            raise StepFailed(f"{job}: {len(self.failures)} step(s) failed: {self.failures}",
                             self.steps)


def flatten_for(endpoint: str, classified: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    if endpoint == "/products":
        return flatten.products_from_classified(classified, keep)
    if endpoint == "/users":
        return flatten.users_from_classified(classified, keep)
    if endpoint == "/carts":
        return flatten.cart_lines_from_classified(classified, keep=keep)
    raise ValueError(f"unknown shop endpoint {endpoint!r}")


@dataclass
class RetailExtract:
    """Written snapshots (table_name, snapshot_date, row_count, quarantined), the fetch days in order, and status."""

    days: list[dt.date]
    landed: list[tuple[str, dt.date, int, int]]
    status: JobStatus

    def publish(self, lake: Lake, day: dt.date) -> None:
        """Commit the snapshots and rejected records of one day together."""
        own = [row for row in self.landed if row[1] == day]
        lake.commit_many([(RETAIL, table, day, 1, rows, None) for table, _, rows, _ in own]
                         + [(QUARANTINE, table, day, 1, rejected, None) for table, _, _, rejected in own if rejected])


def write_snapshots(spark: SparkSession, pages: DataFrame, lake: Lake,
                    endpoints: tuple[str, ...] = tuple(ENDPOINT_TABLES),
                    first: dt.date = CALENDAR_FIRST, last: dt.date = CALENDAR_LAST,
                    status: JobStatus | None = None) -> RetailExtract:
    """Write the snapshots of all fetch days, one pass for each table, without committing them.

    Endpoint names are checked before anything runs.  An endpoint without a
    complete run on a day has no snapshot of that day; a table that can't be
    written has none at all.  Both are in the status, and the others are
    written.
    """
    for e in endpoints:
        shop_api.collection_name(e)
    status = status or JobStatus()
    # One paging report per run: bounded by the number of runs, not by data.
    audit = shop_api.page_audit(pages).select("run_id", "endpoint", "snapshot_date", "complete").collect()
    fetch_days = sorted({r.snapshot_date for r in audit})
    landed = []
    ensure_checkpoint_dir(spark)

    def write(endpoint: str, runs: list[tuple[int, dt.date]], days: list[dt.date]) -> list[tuple]:
        table, own = ENDPOINT_TABLES[endpoint], pages.where(F.col("endpoint") == endpoint)
        classified = flatten.classify_records(shop_api.paged_records(own, runs)).checkpoint()
        rows = lake.write_days(flatten_for(endpoint, classified), RETAIL, table, days)
        rejected = flatten.quarantined(classified)
        counts = {r["snapshot_date"]: r["count"] for r in rejected.groupBy("snapshot_date").count().collect()}
        if counts:
            lake.write_days(rejected, QUARANTINE, table, sorted(counts))
        return [(table, day, rows[day], counts.get(day, 0)) for day in days]

    for endpoint in endpoints:
        runs = [(r.run_id, r.snapshot_date) for r in audit if r.complete and r.endpoint == endpoint]
        days = sorted({day for _, day in runs})
        for day in fetch_days:
            if day not in days:
                status.missing(f"extract {ENDPOINT_TABLES[endpoint]} {day}", f"no complete {endpoint} run")
        if days:
            landed += status.attempt(f"extract {ENDPOINT_TABLES[endpoint]}", lambda: write(endpoint, runs, days)) or []
    if fetch_days:
        calendar = calendar_per_day(spark.createDataFrame([(d,) for d in fetch_days], "snapshot_date date"), first, last)
        dates = status.attempt("extract dates", lambda: lake.write_days(calendar, RETAIL, "dates", fetch_days))
        landed += [("dates", day, rows, 0) for day, rows in (dates or {}).items()]
    return RetailExtract(fetch_days, landed, status)


def retail_extract_job(spark: SparkSession, pages: DataFrame, lake: Lake,
                       endpoints: tuple[str, ...] = tuple(ENDPOINT_TABLES),
                       first: dt.date = CALENDAR_FIRST, last: dt.date = CALENDAR_LAST) -> RetailExtract:
    """Land each fetch day's snapshots, oldest day first; raises after landing the rest if a table failed."""
    extract = write_snapshots(spark, pages, lake, endpoints, first, last)
    for day in extract.days:
        extract.publish(lake, day)
    extract.status.raise_if_failed("retail_extract_job")
    return extract


def extract_report(spark: SparkSession, extract: RetailExtract) -> DataFrame:
    order = {t: i for i, t in enumerate(RETAIL_TABLES)}
    rows = sorted(extract.landed, key=lambda r: (r[1], order[r[0]]))
    return spark.createDataFrame(
        rows, "table_name string, snapshot_date date, row_count bigint, quarantined bigint")


def stage_retail(lake: Lake, wh: Warehouse, status: JobStatus) -> dict[str, int]:
    """Replace each retail staging table from its newest committed snapshot.

    A table with no committed snapshot yet (no complete run so far) is staged
    empty; any other error fails that table's staging and is recorded.
    """
    wh.create_schemas()

    def stage(table: str) -> int:
        try:
            df = lake.scan_latest(RETAIL, table).drop("snapshot_date", "batch_id")
        except NoSnapshotError:
            status.missing(f"stage {table}", "no committed snapshot; staged empty")
            df = wh.spark.createDataFrame([], RETAIL_TABLE_SCHEMAS[table])
        return wh.replace_table("staging", table, df)

    counts = {table: status.attempt(f"stage {table}", lambda: stage(table)) for table in RETAIL_TABLES}
    return {table: rows for table, rows in counts.items() if rows is not None}


def retail_load_job(lake: Lake, wh: Warehouse, status: JobStatus | None = None) -> list[tuple]:
    """Stage, replace core dimensions, load the core order fact; one row per table.

    Rows are (load_no, table_name, action, rows, skipped).  Tables whose
    staging failed are skipped.  Failures are recorded in ``status``; without
    one, the job raises them after the other tables are loaded.
    """
    steps = status or JobStatus()
    load_no = wh.next_load_no()
    staged = stage_retail(lake, wh, steps)
    results: list[LoadResult] = []
    marks = {}
    for table in ("products", "users", "dates"):
        if table not in staged:
            steps.failed(f"load dim_{table}", "staging failed")
            continue
        n = steps.attempt(f"load dim_{table}",
                          lambda: wh.replace_table("core", f"dim_{table}", wh.table("staging", table)))
        if n is not None:
            results.append(LoadResult(f"dim_{table}", "replace", n))
    if "orders" in staged:
        loaded = steps.attempt("load fct_orders",
                               lambda: wh.load_fact("fct_orders", wh.table("staging", "orders"), "order_date"))
        if loaded:
            results.append(loaded[0])
            marks["fct_orders"] = loaded[1]
    else:
        steps.failed("load fct_orders", "staging failed")
    wh.record_loads(load_no, results, marks)
    if status is None:
        steps.raise_if_failed("retail_load_job")
    return [(load_no, r.table_name, r.action, r.rows, r.skipped) for r in results]


LOAD_SCHEMA = "load_no bigint, table_name string, action string, rows bigint, skipped bigint"


def retail_extract_and_load(spark: SparkSession, pages: DataFrame, lake: Lake, wh: Warehouse,
                            status: JobStatus | None = None) -> tuple[RetailExtract, list[tuple]]:
    """Each fetch day oldest first: that day's snapshots become visible, then a load.

    After a failed load the later days are landed but not loaded, since each
    load goes on from the one before.  Failures are recorded in ``status``;
    without one, they are raised at the end.
    """
    steps = status or JobStatus()
    extract = write_snapshots(spark, pages, lake, status=steps)
    before, loads = len(steps.failures), []
    for day in extract.days:
        extract.publish(lake, day)
        if len(steps.failures) > before:
            steps.failed(f"load {day}", "an earlier load failed")
        else:
            loads += retail_load_job(lake, wh, steps)
    if status is None:
        steps.raise_if_failed("retail_extract_and_load")
    return extract, loads


HISTORIES = {"products": ("/products", "product_id"), "users": ("/users", "user_id")}


def dimension_history_job(pages: DataFrame, wh: Warehouse) -> None:
    """Bring core.products_history and core.users_history up to the newest fetch day.

    Days with a complete run count as snapshots.  Where an id repeats within a
    day, the record of the latest run and, in it, the last one counts.  Days
    before the last change in a history are in it already and not read again.
    """
    wh.create_schemas()
    for table, (endpoint, key) in HISTORIES.items():
        name = f"{table}_history"
        history = wh.table("core", name) if wh.exists("core", name) else None
        known = None if history is None else history.agg(F.greatest(F.max("valid_from"), F.max("valid_to"))).first()[0]
        own = pages.where(F.col("endpoint") == endpoint)
        runs = [run for run in shop_api.complete_runs(own) if known is None or run[1] >= known]
        classified = flatten.classify_records(shop_api.paged_records(own, runs))
        rows = flatten_for(endpoint, classified, ("run_id", "record_pos"))
        columns = [c for c in rows.columns if c not in ("run_id", "record_pos")]
        last = rows.groupBy("snapshot_date", key).agg(
            F.max_by(F.struct(*columns), F.struct("run_id", "record_pos")).alias("row")).select("row.*")
        # Written to a new table first, as the old history is read meanwhile.
        wh.replace_table("staging", name, extend_history(history, last, sorted({day for _, day in runs}), key))
        wh.replace_table("core", name, wh.table("staging", name))


MODEL_ORDER = ["stg_retail_products", "stg_retail_users", "stg_retail_dates", "stg_retail_orders",
               "dim_products", "dim_users", "dim_dates", "fct_orders", "mart_revenue_by_category",
               "starter_union", "starter_filter"]


def retail_transform_job(spark: SparkSession, wh: Warehouse,
                         count_views: bool = True) -> list[tuple[str, int | None]]:
    """Build the retail models from the staging tables; one (model, rows) per model.

    Staging models are views; dimensions, fact, mart and starter models are
    tables in the models schema.  Table row counts come from the writes;
    views are counted only when ``count_views`` is set.
    """
    wh.create_schemas()
    stg = {"stg_retail_products": ("products", rm.stg_retail_products),
           "stg_retail_users": ("users", rm.stg_retail_users),
           "stg_retail_dates": ("dates", rm.stg_retail_dates),
           "stg_retail_orders": ("orders", rm.stg_retail_orders)}
    counts = {}
    for model, (table, fn) in stg.items():
        cols = ", ".join(fn(wh.table("staging", table)).columns)
        wh.create_view("models", model, f"SELECT {cols} FROM {wh.name('staging', table)}")

    def m(name: str) -> DataFrame:
        return wh.table("models", name)
    counts["dim_products"] = wh.replace_table("models", "dim_products", rm.dim_products(m("stg_retail_products")))
    counts["dim_users"] = wh.replace_table("models", "dim_users", rm.dim_users(m("stg_retail_users")))
    counts["dim_dates"] = wh.replace_table("models", "dim_dates", rm.dim_dates(m("stg_retail_dates")))
    counts["fct_orders"] = wh.replace_table(
        "models", "fct_orders", rm.fct_orders(m("stg_retail_orders"), m("dim_dates")))
    counts["mart_revenue_by_category"] = wh.replace_table(
        "models", "mart_revenue_by_category",
        rm.mart_revenue_by_category(m("fct_orders"), m("dim_products")))
    counts["starter_union"] = wh.replace_table("models", "starter_union", rm.starter_union(spark))
    counts["starter_filter"] = wh.replace_table("models", "starter_filter", rm.starter_filter(m("starter_union")))
    for model in stg:
        counts[model] = m(model).count() if count_views else None
    return [(model, counts[model]) for model in MODEL_ORDER]


def retail_model_tables(wh: Warehouse) -> dict[str, DataFrame]:
    names = ["dim_products", "dim_users", "dim_dates", "fct_orders", "starter_union", "starter_filter"]
    return {n: wh.table("models", n) for n in names}


def elt_retail(spark: SparkSession, pages: DataFrame, lake: Lake, wh: Warehouse) -> DataFrame:
    """Extract and load per fetch day, transform, then run the thirteen assertions.

    Independent steps run even when one fails; the job then raises
    :class:`StepFailed` with every step's status.  Every run stores its
    statuses in a log of its own under ``_runs`` in the lake.
    """
    started = dt.datetime.now(dt.timezone.utc).strftime("%Y%m%dT%H%M%S%f")
    status, suite = JobStatus(log=ControlLog(spark, f"{lake.root}/_runs/retail-{started}")), None
    retail_extract_and_load(spark, pages, lake, wh, status)
    if len(stage_retail(lake, wh, status)) < len(RETAIL_TABLES):
        status.failed("transform", "staging failed")
    elif status.attempt("transform", lambda: retail_transform_job(spark, wh, count_views=False)):
        suite = status.attempt("test", lambda: quality.assertion_suite(quality.RETAIL_CHECKS, retail_model_tables(wh)))
    status.raise_if_failed("elt_retail")
    return suite
