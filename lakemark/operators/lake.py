"""The lake: dated, batch-partitioned Parquet tables with a commit log.

Layout under the lake root::

    <family>/<table>/attempt=<id>/snapshot_date=YYYY-MM-DD/batch_id=N/part-*.parquet
    _commits/                      control log, one record per committed batch

Every attempt to write a batch gets a folder of its own.  Only after the write
succeeds is a commit row appended; it names the attempt and carries the row
count and, for incremental facts, the high-water mark.  Readers look at the
commit log first and read exactly the folders it names, so a half-written
batch is never visible, a failed retry leaves the committed batch as it was,
and a successful one replaces it whole.  A commit may also name batches that it
replaces: merged batches leave and the one that holds their rows comes in
together.

A commit also records its batch's own columns and types.  Batches with
different columns are read together by column name, NULL where a batch lacks
one; a batch in which a known column has another type is refused.

The commit log holds one small row per batch; reading it on the driver is
bounded by the number of batches, not by data volume.
"""

from __future__ import annotations

import datetime as dt
import uuid
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (DateType, LongType, StringType, StructField, StructType,
                               TimestampNTZType)

from lakemark.operators.fs import ControlLog, remove_folder

COMMIT_SCHEMA = StructType([
    StructField("source", StringType(), False),
    StructField("table_name", StringType(), False),
    StructField("snapshot_date", DateType(), False),
    StructField("batch_id", LongType(), False),
    StructField("row_count", LongType(), False),
    StructField("high_water_mark", DateType(), True),
    StructField("committed_at", TimestampNTZType(), False),
])

LAKE_TABLES = {
    "retail": ("products", "users", "dates", "orders"),
    "sales": ("channels", "products", "customers", "times", "sales"),
    # Rejected records of the retail extract, under the table they would have joined.
    "retail_quarantine": ("products", "users", "orders"),
}


PARTITION_COLUMNS = ("snapshot_date", "batch_id")


class Commit(NamedTuple):
    """One committed batch; ``columns`` is the schema of its data columns."""

    source: str
    table_name: str
    snapshot_date: dt.date
    batch_id: int
    row_count: int
    high_water_mark: dt.date | None
    committed_at: dt.datetime
    attempt: str
    replaces: list[tuple[dt.date, int]]
    columns: StructType

    @classmethod
    def from_record(cls, record: dict) -> Commit:
        day = dt.date.fromisoformat
        mark = record["high_water_mark"]
        return cls(record["source"], record["table_name"], day(record["snapshot_date"]), int(record["batch_id"]),
                   int(record["row_count"]), None if mark is None else day(mark),
                   dt.datetime.fromisoformat(record["committed_at"]), record["attempt"],
                   [(day(d), int(b)) for d, b in record["replaces"]], StructType.fromJson(record["columns"]))

    def to_record(self) -> dict:
        return self._asdict() | {"columns": self.columns.jsonValue()}


def merged_columns(schemas: list[StructType]) -> StructType:
    """All columns of some batches, each once, in the order they first appear."""
    found: dict[str, StructField] = {}
    for schema in schemas:
        for field in schema.fields:
            found.setdefault(field.name.lower(), field)
    return StructType(list(found.values()))


class ColumnTypeError(ValueError):
    """Raised when a batch holds a known column with another type."""


class NoSnapshotError(RuntimeError):
    """Raised when a lake table has no committed snapshot to read."""


@dataclass(frozen=True)
class BatchWrite:
    """What a batch write landed: its row count and the largest mark value."""

    row_count: int
    max_mark: object = None


def check_table(source: str, table: str) -> None:
    if source not in LAKE_TABLES:
        raise ValueError(f"unknown source {source!r}; expected one of {sorted(LAKE_TABLES)}")
    if table not in LAKE_TABLES[source]:
        raise ValueError(f"unknown {source} table {table!r}; expected one of "
                         f"{list(LAKE_TABLES[source])}")


class Lake:
    """Dated Parquet snapshots and delta batches under one root folder."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self._control = ControlLog(spark, f"{self.root}/_commits")
        self._log_cache: list[Commit] | None = None
        self._attempts: dict[tuple, tuple[str, StructType]] = {}
        self._own_folders: dict[str, str] = {}

    # paths
    def table_path(self, source: str, table: str) -> str:
        check_table(source, table)
        return f"{self.root}/{source}/{table}"

    def attempt_path(self, source: str, table: str, attempt: str) -> str:
        return f"{self.table_path(source, table)}/attempt={attempt}"

    def batch_path(self, source: str, table: str, snapshot_date: dt.date, batch_id: int, attempt: str) -> str:
        return (f"{self.attempt_path(source, table, attempt)}/snapshot_date={snapshot_date.isoformat()}"
                f"/batch_id={int(batch_id)}")

    # writing
    def new_attempt(self, source: str, table: str, batches: list[tuple[dt.date, int]], schema: StructType) -> str:
        """A new attempt id for rows of ``schema``; the next commit of each of these batches names it."""
        columns = StructType([f for f in schema.fields if f.name not in PARTITION_COLUMNS])
        known = {f.name.lower(): f.dataType.simpleString() for f in self.columns(source, table).fields}
        for field in columns.fields:
            is_type = field.dataType.simpleString()
            if known.get(field.name.lower(), is_type) != is_type:
                raise ColumnTypeError(f"{source}/{table}: column {field.name} is {is_type} in this batch, "
                                      f"{known[field.name.lower()]} so far")
        attempt = uuid.uuid4().hex
        self._attempts.update({(source, table, day, int(batch_id)): (attempt, columns) for day, batch_id in batches})
        self._own_folders[attempt] = self.attempt_path(source, table, attempt)
        return attempt

    def write_batch(self, df: DataFrame, source: str, table: str, snapshot_date: dt.date,
                    batch_id: int, mark_column: str | None = None) -> BatchWrite:
        """Write ``df`` as a new attempt of one batch; earlier attempts stay as they are.

        The row count (and the largest ``mark_column`` value) are observed on
        the write itself, so the data is produced once.  Nothing is committed.
        """
        metrics = [F.count(F.lit(1)).alias("rows")]
        if mark_column:
            metrics.append(F.max(mark_column).alias("mark"))
        obs = Observation()
        attempt = self.new_attempt(source, table, [(snapshot_date, batch_id)], df.schema)
        df.observe(obs, *metrics).write.parquet(
            self.batch_path(source, table, snapshot_date, batch_id, attempt))
        got = obs.get
        return BatchWrite(int(got.get("rows", 0) or 0), got.get("mark"))

    def write_days(self, df: DataFrame, source: str, table: str, days: list[dt.date]) -> dict[dt.date, int]:
        """Write one snapshot for each of ``days`` in one pass; returns their row counts.

        ``df`` holds the rows of all days with their ``snapshot_date``.
        Nothing is committed: each day becomes visible with its own commit.
        """
        path = self.attempt_path(source, table, self.new_attempt(source, table, [(day, 1) for day in days], df.schema))
        # Large days are split over several tasks, small ones share one.
        (df.withColumn("batch_id", F.lit(1)).hint("rebalance", "snapshot_date")
         .write.partitionBy("snapshot_date", "batch_id").parquet(path))
        written = self.spark.read.schema("snapshot_date date").parquet(path).groupBy("snapshot_date").count().collect()
        counts = dict.fromkeys(days, 0) | {r["snapshot_date"]: int(r["count"]) for r in written}
        for day in days:
            if not counts[day]:  # an empty snapshot still needs a file that holds its columns
                self.write_batch(df.drop("snapshot_date").where(F.lit(False)), source, table, day, 1)
        return counts

    def commit(self, source: str, table: str, snapshot_date: dt.date, batch_id: int,
               row_count: int, high_water_mark: dt.date | None = None) -> None:
        """Append the commit row that makes a written batch visible."""
        self.commit_many([(source, table, snapshot_date, batch_id, row_count, high_water_mark)])

    def commit_many(self, commits: list[tuple]) -> None:
        """Commit several written batches at once, in the given order.

        Each item is (source, table, snapshot_date, batch_id, row_count, mark),
        and may end in a list of batches (day, id) of that table that it
        replaces; all changes become visible together.
        """
        if not commits:
            return
        now = dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
        rows = []
        for k, (source, table, day, batch_id, row_count, mark, *replaces) in enumerate(commits):
            check_table(source, table)
            attempt, columns = self._attempts[(source, table, day, int(batch_id))]
            rows.append(Commit(source, table, day, int(batch_id), int(row_count), mark,
                               now + dt.timedelta(microseconds=k), attempt, *(replaces or [[]]), columns))
        log = self._log()
        self._control.append([row.to_record() for row in rows], now.strftime("%Y%m%d%H%M%S%f"))
        log.extend(rows)

    def land(self, df: DataFrame, source: str, table: str, snapshot_date: dt.date,
             batch_id: int = 1, mark_column: str | None = None) -> BatchWrite:
        """Write a batch and commit it, unless it is an empty delta with a mark.

        Snapshots (no ``mark_column``) are committed even when empty.
        """
        written = self.write_batch(df, source, table, snapshot_date, batch_id, mark_column)
        if mark_column is None or written.row_count > 0:
            mark = written.max_mark if mark_column else None
            self.commit(source, table, snapshot_date, batch_id, written.row_count, mark)
        return written

    # upkeep
    def merge_by_year(self, source: str, table: str, batches: list[tuple[dt.date, int]]) -> None:
        """Merge the given committed batches into one for each calendar year of their days.

        The merged batch takes the day, the id and the largest mark of the
        year's newest batch, so ids and marks go on as before.  All years are
        written in one pass and change together, with one record; readers that
        started earlier still find the old files.  Years with one batch are
        left alone.
        """
        commits = {(r[2], int(r[3])): r for r in self._latest_commits(source, table)}
        years: dict[int, list[tuple[dt.date, int]]] = {}
        for day, batch_id in sorted(batches):
            years.setdefault(day.year, []).append((day, batch_id))
        years = {year: own for year, own in years.items() if len(own) > 1}
        if not years:
            return
        newest = [own[-1] for own in years.values()]
        target = F.create_map(*[F.lit(x) for day, batch_id in newest for x in (day.year, batch_id)])
        day_of = F.create_map(*[F.lit(x) for day, _ in newest for x in (day.year, day)])
        year = F.year("snapshot_date")
        merged = self.scan_batches(source, table, [b for own in years.values() for b in own]) \
            .withColumns({"snapshot_date": day_of[year], "batch_id": target[year]})
        path = self.attempt_path(source, table, self.new_attempt(source, table, newest, merged.schema))
        # Large years are split over several tasks, small ones share one.
        merged.hint("rebalance", "batch_id").write.partitionBy("snapshot_date", "batch_id").parquet(path)
        written = self.spark.read.schema("batch_id bigint").parquet(path).groupBy("batch_id").count().collect()
        counts = {int(r["batch_id"]): int(r["count"]) for r in written}
        changes = []
        for own in years.values():
            rows = sum(commits[b][4] for b in own)
            if counts.get(own[-1][1], 0) != rows:
                raise RuntimeError(f"merged batch {own[-1]} has {counts.get(own[-1][1], 0)} rows instead of {rows}")
            mark = max((commits[b][5] for b in own if commits[b][5] is not None), default=None)
            changes.append((source, table, *own[-1], rows, mark, own[:-1]))
        self.commit_many(changes)

    def remove_leftovers(self) -> list[str]:
        """Remove the files of attempts that this object made and never committed.

        Call it when none of its writes is under way.  Attempts of other runs
        are left alone: no reader sees them.
        """
        committed = {r[7] for r in self._log()}
        gone = [path for attempt, path in self._own_folders.items() if attempt not in committed]
        for path in gone:
            remove_folder(self.spark, path)
        self._own_folders = {a: path for a, path in self._own_folders.items() if a in committed}
        return gone

    # reading the commit log
    def _log(self) -> list[Commit]:
        """Commit rows, read from storage once per Lake object and kept current.

        One writer per lake is assumed; a new Lake object (for example after
        a restart) reads the log again.
        """
        if self._log_cache is None:
            self._log_cache = [Commit.from_record(r) for r in self._control.read()]
        return self._log_cache

    def _latest_commits(self, source: str | None = None, table: str | None = None) -> list[Commit]:
        latest: dict[tuple, Commit] = {}
        for row in sorted(self._log(), key=lambda r: r[6]):
            if (source is None or row[0] == source) and (table is None or row[1] == table):
                for day, batch_id in row[8]:
                    latest.pop((*row[:2], day, batch_id), None)
                latest[row[:4]] = row
        return sorted(latest.values(), key=lambda r: (r[0], r[1], r[2], r[3]))

    def commits(self) -> DataFrame:
        """The latest commit row of every committed batch."""
        return self.spark.createDataFrame([r[:7] for r in self._latest_commits()], COMMIT_SCHEMA)

    def committed_batches(self, source: str, table: str) -> list[tuple[dt.date, int]]:
        check_table(source, table)
        return [(r[2], int(r[3])) for r in self._latest_commits(source, table)]

    def mark(self, source: str, table: str) -> dt.date | None:
        """The committed high-water mark of a table, or None when none exists."""
        marks = [r[5] for r in self._latest_commits(source, table) if r[5] is not None]
        return max(marks, default=None)

    def next_batch_id(self, source: str, table: str) -> int:
        """The id for the next batch: one past the largest committed id.

        An uncommitted attempt does not advance it, so its retry gets the same id.
        """
        batches = self.committed_batches(source, table)
        return max((b for _, b in batches), default=0) + 1

    def columns(self, source: str, table: str) -> StructType:
        """Every data column that some committed batch of a table holds."""
        return merged_columns([c.columns for c in self._latest_commits(source, table)])

    # reading data
    def scan_batches(self, source: str, table: str,
                     batches: list[tuple[dt.date, int]]) -> DataFrame | None:
        """Read the given committed batches, with snapshot_date and batch_id columns.

        One scan with the columns of all these batches, taken from the commit
        log: no file is opened to learn them, and a column that a batch lacks
        is NULL in its rows.
        """
        if not batches:
            return None
        commits = {(c.snapshot_date, c.batch_id): c for c in self._latest_commits(source, table)}
        chosen = [commits[day, int(batch_id)] for day, batch_id in batches]
        schema = merged_columns([c.columns for c in chosen]).add("snapshot_date", "date").add("batch_id", "long")
        paths = [self.batch_path(source, table, c.snapshot_date, c.batch_id, c.attempt) for c in chosen]
        return (self.spark.read.schema(schema).option("basePath", self.table_path(source, table))
                .parquet(*paths).select(*schema.names))

    def scan_all(self, source: str, table: str) -> DataFrame:
        """Every committed batch of a table as one bag, repeats kept."""
        df = self.scan_batches(source, table, self.committed_batches(source, table))
        if df is None:
            raise NoSnapshotError(f"lake table {source}/{table} has no committed snapshot")
        return df

    def latest_snapshot_date(self, source: str, table: str) -> dt.date:
        batches = self.committed_batches(source, table)
        if not batches:
            raise NoSnapshotError(f"lake table {source}/{table} has no committed snapshot")
        return max(d for d, _ in batches)

    def scan_latest(self, source: str, table: str) -> DataFrame:
        """Only the newest committed snapshot day of a table; fails when there is none."""
        latest = self.latest_snapshot_date(source, table)
        batches = [(d, b) for d, b in self.committed_batches(source, table) if d == latest]
        return self.scan_batches(source, table, batches)

    def profile(self) -> DataFrame:
        """Row count, columns and types of every committed snapshot of every table.

        All of it comes from the commit log; each snapshot shows the columns
        it landed with, partition columns left out.
        """
        snapshots: dict[tuple, list[Commit]] = {}
        for commit in self._latest_commits():
            snapshots.setdefault(commit[:3], []).append(commit)
        rows = [(*key, sum(c.row_count for c in own),
                 ",".join(f"{f.name}:{f.dataType.simpleString()}" for f in merged_columns([c.columns for c in own])))
                for key, own in snapshots.items()]
        return self.spark.createDataFrame(
            rows, "source string, table_name string, snapshot_date date, row_count bigint, column_types string")
