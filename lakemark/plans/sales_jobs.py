"""Sales family jobs: extract by high-water mark, load the core star, report.

* :func:`sales_extract_job` - copy the four dimensions whole as snapshots of
  the run day, then extract the fact (fully without a committed mark, else
  only sale days strictly after it) as a new batch, and only then commit the
  batch together with its mark.
* :func:`sales_load_job` - stage the newest dimension snapshots and every
  committed fact batch not loaded yet, replace the core dimensions, and
  create or append the core fact; loaded batches are recorded so they are
  never staged again.
* :func:`run_schedule` - the extract and load repeated at a list of
  instants, as a scheduler would run them; optionally one run stops between
  writing its batch and committing it and is retried.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakemark.operators.lake import Lake
from lakemark.operators.run_log import RunLog, Step
from lakemark.operators.warehouse import LoadResult, Warehouse
from lakemark.plans import reports
from lakemark.plans.retail_jobs import JobStatus
from lakemark.plans.sales_star import SalesStar
from lakemark.sources.sales_db import DIMENSIONS, FACT_COLUMNS, SalesSource

SALES = "sales"
FACT_SCHEMA = ("prod_id bigint, cust_id bigint, time_id date, channel_id bigint, promo_id bigint, "
               "quantity_sold decimal(10,2), amount_sold decimal(10,2), row_inserted_at timestamp_ntz")
CORE_DIMS = {"channels": "dim_channels", "products": "dim_products",
             "customers": "dim_customers", "times": "dim_times"}

# Rows of both tables together that one task of a bag difference compares.
ROWS_COMPARED_PER_TASK = 1 << 18


class StopBeforeCommit(RuntimeError):
    """Raised by a run told to stop after writing its batch and before committing it."""


def utc_today() -> dt.date:
    return dt.datetime.now(dt.timezone.utc).date()


@dataclass(frozen=True)
class FactExtract:
    batch_id: int | None
    rows_landed: int
    mark: dt.date | None


def extract_fact(source: SalesSource, lake: Lake, run_day: dt.date,
                 as_of: dt.datetime | None = None, stop_before_commit: bool = False,
                 mark: dt.date | None = None) -> FactExtract:
    """Land the fact rows visible at ``as_of`` that the committed mark has not covered.

    Without a mark this is a full extract; with one, only rows whose sale day
    is strictly after it.  A non-empty batch is written to a new batch folder
    and then committed with its largest sale day as the new mark.  An empty
    result lands nothing and keeps the mark.  An explicit ``mark`` (for a
    backfill from a chosen day) takes the place of the committed one.
    """
    if mark is None:
        mark = lake.mark(SALES, "sales")
    rows = source.sales(as_of=as_of, mark=mark)
    batch_id = lake.next_batch_id(SALES, "sales")
    written = lake.write_batch(rows, SALES, "sales", run_day, batch_id, mark_column="time_id")
    if written.row_count == 0:
        return FactExtract(None, 0, mark)
    if stop_before_commit:
        raise StopBeforeCommit(f"stopped after writing sales batch {batch_id}, before its commit")
    new_mark = max([m for m in (mark, written.max_mark) if m is not None], default=None)
    lake.commit(SALES, "sales", run_day, batch_id, written.row_count, new_mark)
    return FactExtract(batch_id, written.row_count, new_mark)


def extract_dimensions(source: SalesSource, lake: Lake, run_day: dt.date,
                       tables: tuple[str, ...] = DIMENSIONS) -> list[tuple[str, dt.date, int]]:
    """Copy each dimension whole as the run day's snapshot (a rerun replaces it)."""
    out = []
    for table in tables:
        source.check_table(table)
        written = lake.land(source.dimension(table), SALES, table, run_day, batch_id=1)
        out.append((table, run_day, written.row_count))
    return out


def sales_extract_job(source: SalesSource, lake: Lake, run_day: dt.date | None = None,
                      as_of: dt.datetime | None = None,
                      tables: tuple[str, ...] = DIMENSIONS + ("sales",)) -> list[tuple]:
    """Dimensions, then the fact batch, then its mark; one (table, rows, mark) row each.

    Every table is tried; if any failed the job fails after the last one.
    """
    run_day = run_day or utc_today()
    for t in tables:
        source.check_table(t)
    status, rows = JobStatus(), []

    def extract(table: str) -> tuple:
        if table == "sales":
            return table, extract_fact(source, lake, run_day, as_of).rows_landed, lake.mark(SALES, "sales")
        [(_, _, landed)] = extract_dimensions(source, lake, run_day, (table,))
        return table, landed, None

    for table in [t for t in tables if t in DIMENSIONS] + ["sales"] * ("sales" in tables):
        row = status.attempt(f"extract {table}", lambda: extract(table))
        if row:
            rows.append(row)
    status.raise_if_failed("sales_extract_job")
    return rows


# loading

class SalesLoader:
    """Stages committed lake data and loads the sales core star."""

    def __init__(self, lake: Lake, wh: Warehouse):
        self.lake, self.wh, self.spark = lake, wh, wh.spark

    def unloaded_batches(self) -> list[tuple[dt.date, int]]:
        done = self.wh.loaded_batches("fct_sales")
        return [(d, b) for d, b in self.lake.committed_batches(SALES, "sales") if b not in done]

    def stage_dimension(self, table: str) -> int:
        """Replace one staging table with the newest snapshot; returns its rows."""
        df = self.lake.scan_latest(SALES, table).drop("snapshot_date", "batch_id")
        return self.wh.replace_table("staging", table, df)

    def stage_dimensions(self, status: JobStatus) -> dict[str, int]:
        counts = {table: status.attempt(f"stage {table}", lambda: self.stage_dimension(table)) for table in DIMENSIONS}
        return {table: rows for table, rows in counts.items() if rows is not None}

    def refresh_dimension(self, table: str) -> LoadResult:
        """Replace a core dimension with its staged rows."""
        core = CORE_DIMS[table]
        return LoadResult(core, "replace", self.wh.replace_table("core", core, self.wh.table("staging", table)))

    def staged_fact(self) -> tuple[DataFrame, list[int]]:
        """Every committed, not yet loaded fact batch, read straight from the lake."""
        batches = self.unloaded_batches()
        df = self.lake.scan_batches(SALES, "sales", batches)
        if df is None:
            df = self.spark.createDataFrame([], FACT_SCHEMA)
            if self.wh.exists("core", "fct_sales"):
                df = df.select(*[c for c in FACT_COLUMNS if c in self.wh.table("core", "fct_sales").columns])
        else:
            df = df.drop("snapshot_date", "batch_id")
        return df, [b for _, b in batches]

    def stage_fact(self) -> tuple[int, list[int]]:
        """Replace the staging fact table with the unloaded batches."""
        df, batch_ids = self.staged_fact()
        return self.wh.replace_table("staging", "sales", df), batch_ids

    def load_fact(self, stage_as_table: bool = True) -> tuple[LoadResult, object, list[int]]:
        """Create or append the core fact; the result, its mark and the batches it took, not yet recorded."""
        if stage_as_table:
            _, batch_ids = self.stage_fact()
            staged = self.wh.table("staging", "sales")
        else:
            staged, batch_ids = self.staged_fact()
        return *self.wh.load_fact("fct_sales", staged, "time_id"), batch_ids

    def load_table(self, table: str) -> int:
        """Stage and load one table as a load of its own; returns the rows of the core table."""
        self.wh.create_schemas()
        load_no = self.wh.next_load_no()
        if table != "sales":
            self.stage_dimension(table)
            result = self.refresh_dimension(table)
            self.wh.record_loads(load_no, [result])
            return result.rows
        result, mark, batch_ids = self.load_fact()
        self.wh.record_loads(load_no, [result], {"fct_sales": mark}, {"fct_sales": batch_ids})
        return self.wh.table("core", "fct_sales").count()

    def load(self, status: JobStatus | None = None, dimensions: bool = True,
             stage_as_table: bool = True) -> list[LoadResult]:
        """One load: stage, refresh dimensions, then create or append the fact.

        With ``stage_as_table`` False the staged batches are read in place
        from the lake (a view over the lake) instead of being copied first.
        Failures are recorded in ``status``; without one, they are raised
        after the other tables are loaded.
        """
        steps = status or JobStatus()
        self.wh.create_schemas()
        load_no = self.wh.next_load_no()
        results: list[LoadResult] = []
        if dimensions:
            staged_dimensions = self.stage_dimensions(steps)
            for table, core in CORE_DIMS.items():
                if table not in staged_dimensions:
                    steps.failed(f"load {core}", "staging failed")
                    continue
                refreshed = steps.attempt(f"load {core}", lambda: self.refresh_dimension(table))
                if refreshed:
                    results.append(refreshed)
        loaded = steps.attempt("load fct_sales", lambda: self.load_fact(stage_as_table))
        marks, batches = {}, {}
        if loaded:
            result, marks["fct_sales"], batches["fct_sales"] = loaded
            results.append(result)
        self.wh.record_loads(load_no, results, marks, batches)
        if status is None:
            steps.raise_if_failed("load")
        return results


def refresh_dimensions(source: SalesSource, lake: Lake, wh: Warehouse, run_day: dt.date | None = None) -> dict[str, int]:
    """Copy, stage and replace the four core dimensions without touching the fact; rows of each table."""
    extract_dimensions(source, lake, run_day or utc_today())
    loader = SalesLoader(lake, wh)
    return {table: loader.load_table(table) for table in DIMENSIONS}


def sales_load_job(lake: Lake, wh: Warehouse) -> list[tuple]:
    """Load once; one (table_name, action, rows, skipped) row per core table."""
    status = JobStatus()
    results = SalesLoader(lake, wh).load(status)
    status.raise_if_failed("sales_load_job")
    return [(r.table_name, r.action, r.rows, r.skipped) for r in results]


def core_star(wh: Warehouse) -> SalesStar:
    """The core sales star as the reports read it (``time_id`` as a date)."""
    t = wh.table
    return SalesStar(fact=t("core", "fct_sales"), channels=t("core", "dim_channels"),
                     products=t("core", "dim_products"), customers=t("core", "dim_customers"),
                     times=t("core", "dim_times").withColumn("time_id", F.to_date("time_id")))


# Tables that each report reads.
REPORT_TABLES = {"revenue_by_channel": ("sales", "channels"), "top_products": ("sales", "products"),
                 "revenue_by_year": ("sales", "times"), "channel_rank": ("sales", "channels")}


def report(wh: Warehouse, name: str) -> DataFrame:
    """One of the four reports on the core tables."""
    fact, dimension = (wh.table("core", {**CORE_DIMS, "sales": "fct_sales"}[t]) for t in REPORT_TABLES[name])
    if name == "revenue_by_year":
        dimension = dimension.withColumn("time_id", F.to_date("time_id"))
    return getattr(reports, name)(fact, dimension)


def sales_report_job(wh: Warehouse) -> DataFrame:
    """The four reports on the core tables, in report order."""
    star = core_star(wh)
    return reports.sales_report(star.fact, star.channels, star.products, star.times)


def elt_steps(source: SalesSource, lake: Lake, wh: Warehouse, run_day: dt.date | None = None,
              as_of: dt.datetime | None = None) -> list[Step]:
    """The end-to-end run as steps: extract and load of every table, then the reports."""
    run_day, loader = run_day or utc_today(), SalesLoader(lake, wh)

    def extract(table: str) -> int:
        if table == "sales":
            return extract_fact(source, lake, run_day, as_of).rows_landed
        return extract_dimensions(source, lake, run_day, (table,))[0][2]

    tables = DIMENSIONS + ("sales",)
    return [*[Step("extract", t, lambda t=t: extract(t)) for t in tables],
            *[Step("load", t, lambda t=t: loader.load_table(t), (("extract", t),)) for t in tables],
            *[Step("report", name, lambda name=name: report(wh, name).count(), tuple(("load", t) for t in reads))
              for name, reads in REPORT_TABLES.items()]]


def elt_sales(source: SalesSource, lake: Lake, wh: Warehouse, log: RunLog, run_day: dt.date | None = None,
              as_of: dt.datetime | None = None) -> DataFrame:
    """Extract, load and report; a step failure fails the run after the rest finish.

    ``log`` keeps every step's status.  Run again with the same log after a
    failure, and only the steps that are not done yet run.
    """
    log.attempt(elt_steps(source, lake, wh, run_day, as_of))
    return sales_report_job(wh)


# schedules

def monthly_instants(first: dt.date = dt.date(2019, 2, 1),
                     last: dt.date = dt.date(2025, 2, 1)) -> list[dt.datetime]:
    """00:00 on the first day of every month from ``first`` to ``last``."""
    out, y, m = [], first.year, first.month
    while dt.date(y, m, 1) <= last:
        out.append(dt.datetime(y, m, 1))
        y, m = (y + 1, 1) if m == 12 else (y, m + 1)
    return out


@dataclass(frozen=True)
class ScheduledRun:
    run_no: int
    as_of: dt.datetime
    rows_landed: int
    high_water_mark: dt.date | None


def run_schedule(source: SalesSource, lake: Lake, wh: Warehouse,
                 instants: list[dt.datetime], stop_at_run: int | None = None) -> list[ScheduledRun]:
    """Extract at each instant and load each landed batch into the core fact.

    With ``stop_at_run`` = k, run k stops after writing its batch and before
    committing it; it is retried at the same instant (the retry replaces the
    uncommitted files), and the schedule goes on.
    """
    runs = []
    loader = SalesLoader(lake, wh)
    for i, instant in enumerate(instants, start=1):
        run_day = instant.date()
        try:
            fact = extract_fact(source, lake, run_day, as_of=instant,
                                stop_before_commit=(i == stop_at_run))
        except StopBeforeCommit:
            fact = extract_fact(source, lake, run_day, as_of=instant)
        if fact.rows_landed > 0:
            loader.load(dimensions=False, stage_as_table=False)
        runs.append(ScheduledRun(i, instant, fact.rows_landed, lake.mark(SALES, "sales")))
    return runs


SCHEDULE_SCHEMA = "run_no bigint, as_of timestamp_ntz, rows_landed bigint, high_water_mark date"


def schedule_report(spark: SparkSession, runs: list[ScheduledRun]) -> DataFrame:
    return spark.createDataFrame([(r.run_no, r.as_of, r.rows_landed, r.high_water_mark) for r in runs],
                                 SCHEDULE_SCHEMA)


def bag_difference(left: DataFrame, right: DataFrame) -> DataFrame:
    """Rows of ``left`` not matched by rows of ``right``, as a bag (n - m copies).

    Rows are counted only where equal ones have met, in as many tasks as the
    number of rows calls for.  A task's memory so stays the same for larger
    tables; ``exceptAll`` would first count whole input splits of mostly
    different rows.
    """
    tasks = max(1, -(-(left.count() + right.count()) // ROWS_COMPARED_PER_TASK))
    columns = left.columns
    return (left.withColumn("_copies", F.lit(1)).union(right.withColumn("_copies", F.lit(-1)))
            .repartition(tasks, *columns).groupBy(*columns).agg(F.sum("_copies").alias("_copies")).where("_copies > 0")
            .withColumn("_copies", F.explode(F.sequence(F.lit(1).cast("long"), "_copies"))).drop("_copies"))


# one-pass backfill of a schedule

class ReplayNeedsRuns(RuntimeError):
    """The one-pass replay cannot reproduce this schedule; run it run by run."""


def _visible_run(instants: list[dt.datetime]):
    """1-based index of the first instant after ``row_inserted_at`` (n + 1: never).

    A balanced tree of comparisons (a binary search over the sorted
    instants), so each row costs about log2(n) comparisons inside generated
    code.
    """
    ts = F.col("row_inserted_at")

    def pick(lo: int, hi: int):
        if lo == hi:
            return F.lit(lo)
        mid = (lo + hi) // 2
        return F.when(ts < F.lit(instants[mid - 1]), pick(lo, mid)).otherwise(pick(mid + 1, hi))
    return pick(1, len(instants) + 1).cast("int")


def landing_runs(source: SalesSource, lake: Lake,
                 instants: list[dt.datetime]) -> tuple[DataFrame, list[dt.date | None]]:
    """The source rows with the run of a schedule that lands them, and the mark after each run.

    ``_run`` is the 1-based number of the run, NULL for late rows, which no
    run lands.  It follows from the marks alone:

    * a row first visible at run v (its ``row_inserted_at`` is before t_v and
      not before t_(v-1)) can land only at run v, or at the first landing run
      f when the lake has no mark yet (a full extract takes everything
      visible, NULL sale days included);
    * after a landing run the mark is the largest sale day visible so far,
      so a row first visible at v > f lands exactly when its sale day is
      after the cumulative maximum at v - 1; otherwise it is late and
      never lands.

    Only per-run maxima (one row per instant) reach the driver.
    """
    n = len(instants)
    if any(a >= b for a, b in zip(instants, instants[1:])):
        raise ValueError("schedule instants must be strictly increasing")
    start_mark = lake.mark(SALES, "sales")
    if start_mark is None and lake.committed_batches(SALES, "sales"):
        raise ReplayNeedsRuns("the lake has fact batches but no mark")
    rows = source.sales(as_of=instants[-1]).withColumn("_vis", _visible_run(instants))
    stats = {r["_vis"]: (r["n"], r["m"]) for r in
             rows.groupBy("_vis").agg(F.count(F.lit(1)).alias("n"), F.max("time_id").alias("m")).collect()}
    # Marks in force before each run, and the first (full) landing run.
    cum_n, cum_max = 0, None
    mark = start_mark
    first_full = None
    before: list[dt.date | None] = []
    after: list[dt.date | None] = []
    for i in range(1, n + 1):
        before.append(mark)
        cnt, mx = stats.get(i, (0, None))
        cum_n += cnt
        cum_max = mx if cum_max is None else (cum_max if mx is None else max(cum_max, mx))
        if mark is None:
            if cum_n > 0:
                if cum_max is None:
                    raise ReplayNeedsRuns("a full extract would land rows without any sale day")
                first_full = i
                mark = cum_max
        elif cum_max is not None and cum_max > mark:
            mark = cum_max
        after.append(mark)
    vis = F.col("_vis")
    mark_before = F.element_at(F.array(*[F.lit(m).cast("date") for m in before]), vis)
    land = F.when(vis > n, F.lit(None))
    if first_full is not None:
        land = land.when(vis <= first_full, F.lit(first_full))
    land = land.when(F.col("time_id").isNotNull() & (F.col("time_id") > mark_before), vis)
    return rows.withColumn("_run", land).drop("_vis"), after


def late_rows(source: SalesSource, lake: Lake, instants: list[dt.datetime]) -> DataFrame:
    """The rows visible before the last instant that no run of the schedule lands."""
    rows, _ = landing_runs(source, lake, instants)
    return rows.where(F.col("_run").isNull()).select(*FACT_COLUMNS)


def replay_schedule(source: SalesSource, lake: Lake, wh: Warehouse,
                    instants: list[dt.datetime]) -> list[ScheduledRun]:
    """Extract and load a whole schedule of instants in one pass over the source.

    Gives the same batches, marks and core fact as :func:`run_schedule`,
    which rescans the source once per instant.  Batches are written with one
    partitioned write and committed in run order, each with its mark; then
    each batch is loaded into the core fact in order.
    """
    if not instants:
        return []
    start_mark = lake.mark(SALES, "sales")
    rows, after = landing_runs(source, lake, instants)
    base = lake.next_batch_id(SALES, "sales")
    days = F.array(*[F.lit(t.date()) for t in instants])
    landed = (rows.where(F.col("_run").isNotNull())
              .withColumns({"snapshot_date": F.element_at(days, F.col("_run")),
                            "batch_id": (F.col("_run") + F.lit(base - 1)).cast("bigint")}).drop("_run"))
    attempt_path = lake.attempt_path(SALES, "sales", lake.new_attempt(
        SALES, "sales", [(instant.date(), base + k) for k, instant in enumerate(instants)], landed.schema))
    # Large batches are split over several tasks, small ones share one.
    (landed.hint("rebalance", "batch_id").write.partitionBy("snapshot_date", "batch_id").parquet(attempt_path))
    written = lake.spark.read.schema("batch_id bigint").parquet(attempt_path).groupBy("batch_id").count().collect()
    counts = {int(r["batch_id"]) - base + 1: int(r["count"]) for r in written}
    runs = []
    loaded_batches = []
    in_force = start_mark
    for i, instant in enumerate(instants, start=1):
        landed_n = counts.get(i, 0)
        if landed_n:
            loaded_batches.append((instant.date(), base + i - 1, landed_n, after[i - 1]))
            in_force = after[i - 1]
        runs.append(ScheduledRun(i, instant, landed_n, in_force))
    lake.commit_many([(SALES, "sales", d, b, cnt, m) for d, b, cnt, m in loaded_batches])
    _load_batches_in_order(lake, wh, loaded_batches)
    return runs


def _load_batches_in_order(lake: Lake, wh: Warehouse, batches: list[tuple]) -> None:
    """Load landed batches as consecutive loads, one ledger entry per batch.

    Every row of a later batch has a sale day after the marks of the earlier
    ones, so loading them one by one appends every row; the rows are written
    with at most two writes (the initial batch, then the rest).
    """
    if not batches:
        return
    wh.create_schemas()
    first_load = wh.next_load_no()
    pending = list(batches)
    if not wh.has_loaded_rows("fct_sales") and (
            not wh.exists("core", "fct_sales") or wh.table("core", "fct_sales").isEmpty()):
        day, batch, n, mark = pending.pop(0)
        staged = lake.scan_batches(SALES, "sales", [(day, batch)]).drop("snapshot_date", "batch_id")
        result, _ = wh.load_fact("fct_sales", staged, "time_id")
        wh.record_loads(first_load, [result], {"fct_sales": mark}, {"fct_sales": [batch]})
        first_load += 1
    if pending:
        staged = lake.scan_batches(SALES, "sales", [(d, b) for d, b, _, _ in pending]).drop("snapshot_date", "batch_id")
        result, _ = wh.load_fact("fct_sales", staged, "time_id")
        if result.skipped:
            raise RuntimeError(f"replayed batches lost {result.skipped} rows on append")
        wh.record_ledger_rows([("fct_sales", first_load + k, "append", n, 0, str(mark), [batch])
                               for k, (_, batch, n, mark) in enumerate(pending)])


def replay_with_restart(source: SalesSource, lake: Lake, wh: Warehouse,
                        instants: list[dt.datetime], stop_at_run: int) -> list[ScheduledRun]:
    """Replay a schedule where run ``stop_at_run`` stops between write and commit.

    Runs before it are replayed in one pass; the stopped run writes its batch
    files and stops; its retry at the same instant reuses the uncommitted
    batch id (replacing those files), commits, and loads; the rest of the
    schedule is replayed in one pass.
    """
    k = stop_at_run
    runs = replay_schedule(source, lake, wh, instants[:k - 1])
    instant = instants[k - 1]
    try:
        extract_fact(source, lake, instant.date(), as_of=instant, stop_before_commit=True)
    except StopBeforeCommit:
        pass
    fact = extract_fact(source, lake, instant.date(), as_of=instant)
    if fact.rows_landed > 0:
        SalesLoader(lake, wh).load(dimensions=False, stage_as_table=False)
    runs.append(ScheduledRun(k, instant, fact.rows_landed, lake.mark(SALES, "sales")))
    rest = replay_schedule(source, lake, wh, instants[k:])
    runs.extend(ScheduledRun(r.run_no + k, r.as_of, r.rows_landed, r.high_water_mark) for r in rest)
    return runs


def replay_with_new_columns(before: SalesSource, after: SalesSource, lake: Lake, wh: Warehouse,
                            instants: list[dt.datetime], change: dt.datetime) -> list[ScheduledRun]:
    """Replay a schedule whose source gains columns at ``change``; runs at or after it see them.

    The batches before the change stay in the lake as they landed.  Ahead of
    the first load with a new column, the column is added to the core fact,
    NULL in the rows loaded so far.
    """
    earlier = [instant for instant in instants if instant < change]
    runs = replay_schedule(before, lake, wh, earlier)
    if wh.exists("core", "fct_sales"):
        wh.add_columns("fct_sales", after.sales().schema)
    rest = replay_schedule(after, lake, wh, instants[len(earlier):])
    return runs + [ScheduledRun(r.run_no + len(earlier), r.as_of, r.rows_landed, r.high_water_mark) for r in rest]


# Reference SQL (DuckDB dialect) for the monthly schedule replay over the
# source fact registered as the view sh_sales.  A run lands everything
# visible while no mark exists (the first run with visible rows), and
# afterwards the rows that became visible since the previous run with a sale
# day after the previous run's mark, which is the largest sale day visible
# at that run.
_SCHEDULE_CTES = """
WITH inst AS (
  SELECT CAST(t AS TIMESTAMP) AS as_of, ROW_NUMBER() OVER (ORDER BY t) AS run_no
  FROM generate_series(TIMESTAMP '2019-02-01', TIMESTAMP '2025-02-01', INTERVAL 1 MONTH) AS g(t)),
src AS (SELECT *, CAST(TIME_ID AS DATE) AS d FROM sh_sales),
cum AS (
  SELECT i.run_no, i.as_of,
         (SELECT MAX(d) FROM src WHERE ROW_INSERTED_AT < i.as_of) AS m,
         (SELECT COUNT(*) FROM src WHERE ROW_INSERTED_AT < i.as_of) AS n_vis
  FROM inst i),
first_run AS (SELECT MIN(run_no) AS f FROM cum WHERE n_vis > 0),
runs AS (
  SELECT c.run_no, c.as_of, c.m, c.n_vis, fr.f,
         LAG(c.m) OVER (ORDER BY c.run_no) AS m_prev,
         LAG(c.as_of) OVER (ORDER BY c.run_no) AS prev_as_of
  FROM cum c CROSS JOIN first_run fr),
landed AS (
  SELECT s.* FROM src s JOIN runs r
    ON s.ROW_INSERTED_AT < r.as_of AND (r.prev_as_of IS NULL OR s.ROW_INSERTED_AT >= r.prev_as_of)
  WHERE r.run_no <= r.f OR (r.run_no > r.f AND s.d > r.m_prev))
"""

HIGH_WATER_MARK_SQL = _SCHEDULE_CTES + """
SELECT CAST(run_no AS BIGINT) AS run_no, as_of,
       CAST(CASE WHEN f IS NULL OR run_no < f THEN 0
                 WHEN run_no = f THEN n_vis
                 ELSE (SELECT COUNT(*) FROM src WHERE ROW_INSERTED_AT >= prev_as_of
                         AND ROW_INSERTED_AT < as_of AND d > m_prev) END AS BIGINT) AS rows_landed,
       CASE WHEN f IS NULL OR run_no < f THEN NULL ELSE m END AS high_water_mark
FROM runs ORDER BY run_no
"""

_FACT_SELECT = """
SELECT PROD_ID AS prod_id, CUST_ID AS cust_id, d AS time_id, CHANNEL_ID AS channel_id, PROMO_ID AS promo_id,
       QUANTITY_SOLD AS quantity_sold, AMOUNT_SOLD AS amount_sold, ROW_INSERTED_AT AS row_inserted_at
"""

SALES_INCREMENTAL_REPLAY_SQL = _SCHEDULE_CTES + _FACT_SELECT + "FROM landed"

SALES_FACT_HISTORY_SQL = _SCHEDULE_CTES + """
SELECT PROD_ID AS prod_id, CUST_ID AS cust_id, d AS time_id, CHANNEL_ID AS channel_id,
       QUANTITY_SOLD AS quantity_sold, AMOUNT_SOLD AS amount_sold
FROM landed
"""

LATE_ROWS_SKIPPED_SQL = _SCHEDULE_CTES + _FACT_SELECT + """
FROM src WHERE ROW_INSERTED_AT < TIMESTAMP '2025-02-01'
EXCEPT ALL
""" + _FACT_SELECT + "FROM landed"
