"""The warehouse: staging, core and model schemas as Spark catalog tables.

Each schema is a catalog database whose files live under the warehouse root,
so a run's tables are isolated by a name prefix.  Tables are Parquet; models
marked as views are catalog views over other tables.

Loads:

* ``replace_table`` - full refresh: rows gone from the source disappear.  Every
  refresh writes a table of its own, and the name, a view, then moves on to
  it in one step; a refresh that fails leaves the old rows readable;
* ``load_fact`` - create the fact from every staged row when it is missing
  or empty, otherwise append staged rows whose mark column is strictly
  after the fact's current maximum.  The maximum is kept in a load ledger
  (one small row per load), so no load rescans the fact.  Appends match
  columns by name and fail on any mismatch.

Row counts are observed on the writes themselves.
"""

from __future__ import annotations

import datetime as dt
import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType, StringType, StructField, StructType

from lakemark.operators.fs import ControlLog

# Partition column of core facts: the load that wrote a row.
LOAD_ID = "load_id"

LEDGER_SCHEMA = StructType([
    StructField("table_name", StringType(), False),
    StructField("load_no", LongType(), False),
    StructField("action", StringType(), False),
    StructField("rows", LongType(), False),
    StructField("skipped", LongType(), False),
    StructField("max_mark", StringType(), True),
    StructField("batch_ids", ArrayType(LongType()), True),
])


@dataclass(frozen=True)
class LoadResult:
    table_name: str
    action: str
    rows: int
    skipped: int = 0


class SchemaMismatchError(ValueError):
    """Raised when staged columns differ from the target table's columns."""


class Warehouse:
    """Catalog schemas ``<prefix>_staging``, ``<prefix>_core``, ``<prefix>_models``."""

    SCHEMAS = ("staging", "core", "models")

    def __init__(self, spark: SparkSession, root: str, prefix: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self.prefix = prefix
        self._control = ControlLog(spark, f"{self.root}/_loads")
        self._ledger_cache: list[tuple] | None = None
        self._schemas_created = False
        self._load_ids: dict[str, str] = {}
        self._recorded_ids: set[str] = set()
        self._batch_keys: set[str] = set()

    def db(self, schema: str) -> str:
        if schema not in self.SCHEMAS:
            raise ValueError(f"unknown warehouse schema {schema!r}")
        return f"{self.prefix}_{schema}"

    def name(self, schema: str, table: str) -> str:
        return f"{self.db(schema)}.{table}"

    def create_schemas(self) -> None:
        """Create the staging, core and model schemas if they are missing."""
        if self._schemas_created:
            return
        self._schemas_created = True
        for schema in self.SCHEMAS:
            self.spark.sql(f"CREATE DATABASE IF NOT EXISTS {self.db(schema)} "
                           f"LOCATION '{self.root}/{schema}'")

    def exists(self, schema: str, table: str) -> bool:
        return self.spark.catalog.tableExists(self.name(schema, table))

    def table(self, schema: str, table: str) -> DataFrame:
        """A table as loaded; of a core fact only the rows of loads that the ledger records."""
        return self._recorded(schema, table).drop(LOAD_ID)

    def _recorded(self, schema: str, table: str) -> DataFrame:
        df = self.spark.table(self.name(schema, table))
        if LOAD_ID not in df.columns:
            return df
        self._ledger()
        return df.where(F.col(LOAD_ID).isin(*self._recorded_ids))

    def replace_table(self, schema: str, table: str, df: DataFrame) -> int:
        """Replace a table whole with ``df``; returns the rows written.

        ``df`` may read the table that it replaces.  Readers that started
        earlier still find the old rows.
        """
        obs = Observation()
        version = f"{table}__{uuid.uuid4().hex}"
        df.observe(obs, F.count(F.lit(1)).alias("rows")).write.format("parquet").saveAsTable(self.name(schema, version))
        self.create_view(schema, table, f"SELECT * FROM {self.name(schema, version)}")
        return int(obs.get.get("rows", 0) or 0)

    def create_view(self, schema: str, view: str, select_sql: str) -> None:
        self.spark.sql(f"CREATE OR REPLACE VIEW {self.name(schema, view)} AS {select_sql}")

    # load ledger
    def _ledger(self) -> list[tuple]:
        """Ledger rows, read once per Warehouse object and kept current (one loader)."""
        if self._ledger_cache is None:
            records = self._control.read()
            self._ledger_cache = [tuple(r[f] for f in LEDGER_SCHEMA.fieldNames()) for r in records]
            self._recorded_ids = {r[LOAD_ID] for r in records if r[LOAD_ID]}
            self._batch_keys = {r["batch_key"] for r in records if r.get("batch_key")}
        return self._ledger_cache

    def ledger(self) -> DataFrame:
        return self.spark.createDataFrame(self._ledger(), LEDGER_SCHEMA)

    def record_loads(self, load_no: int, results: list[LoadResult],
                     marks: dict[str, object] | None = None,
                     batch_ids: dict[str, list[int]] | None = None) -> None:
        """Append one ledger row per load result.

        Fact rows carry the fact's mark after the load and the lake batches
        the load consumed, so those batches are never staged again.
        """
        marks, batch_ids = marks or {}, batch_ids or {}
        rows = [(r.table_name, int(load_no), r.action, int(r.rows), int(r.skipped),
                 None if marks.get(r.table_name) is None else str(marks[r.table_name]),
                 [int(b) for b in batch_ids.get(r.table_name, [])])
                for r in results]
        if not rows:
            return
        self.record_ledger_rows(rows)

    def record_ledger_rows(self, rows: list[tuple], batch_key: str | None = None) -> None:
        """Publish ledger rows (in LEDGER_SCHEMA order) together, in one record file.

        ``batch_key`` names a batch that must never be loaded again.
        """
        if not rows:
            return
        ledger = self._ledger()
        self._control.append([dict(zip(LEDGER_SCHEMA.fieldNames(), r)) 
                               | {LOAD_ID: self._load_ids.get(r[0]), "batch_key": batch_key} for r in rows],
                             f"{int(rows[0][1]):012d}")
        ledger.extend(rows)
        self._recorded_ids |= {self._load_ids[r[0]] for r in rows if r[0] in self._load_ids}
        self._batch_keys |= {batch_key} - {None}

    def next_load_no(self) -> int:
        return max((r[1] for r in self._ledger()), default=0) + 1

    def loaded_batches(self, table: str) -> set[int]:
        """Lake batch ids already loaded into ``table``."""
        return {b for r in self._ledger() if r[0] == table for b in (r[6] or [])}

    def has_loaded_rows(self, table: str) -> bool:
        """True when the ledger shows rows written to ``table`` by an earlier load."""
        return any(r[0] == table and r[3] > 0 for r in self._ledger())

    def fact_mark(self, table: str) -> str | None:
        """The fact's largest mark value after its last load, from the ledger."""
        rows = [r for r in self._ledger() if r[0] == table]
        if not rows:
            return None
        return max(rows, key=lambda r: r[1])[5]

    # fact loads
    def load_fact(self, table: str, staged: DataFrame, mark_column: str) -> tuple[LoadResult, object]:
        """Initial load into a missing or empty core fact, else a strict-mark append.

        Returns the load result and the fact's largest mark value afterwards.
        The rows go to a partition of their own and are part of the fact once
        ``record_loads`` has recorded the load; what a stopped load has left
        never counts.
        """
        load_id = uuid.uuid4().hex
        name = self.name("core", table)
        if not self.has_loaded_rows(table) and (
                not self.exists("core", table) or self.table("core", table).isEmpty()):
            obs = Observation()
            (staged.observe(obs, F.count(F.lit(1)).alias("rows"), F.max(mark_column).alias("mark"))
             .withColumn(LOAD_ID, F.lit(load_id)).write.mode("overwrite").format("parquet")
             .partitionBy(LOAD_ID).saveAsTable(name))
            got = obs.get
            self._load_ids[table] = load_id
            return LoadResult(table, "initial", int(got.get("rows", 0) or 0), 0), got.get("mark")
        target_cols = self.table("core", table).columns
        if sorted(target_cols) != sorted(staged.columns):
            raise SchemaMismatchError(
                f"staged columns {staged.columns} do not match core.{table} columns {target_cols}")
        mark = self.fact_mark(table)
        if mark is None:
            mark = self.table("core", table).agg(F.max(mark_column)).first()[0]
        mark_value = dt.date.fromisoformat(str(mark)) if mark is not None else None
        keep = F.col(mark_column).isNotNull()
        if mark_value is not None:
            keep = keep & (F.col(mark_column) > F.lit(mark_value))
        all_obs, kept_obs = Observation(), Observation()
        kept = (staged.observe(all_obs, F.count(F.lit(1)).alias("staged"))
                .where(keep)
                .observe(kept_obs, F.count(F.lit(1)).alias("rows"), F.max(mark_column).alias("mark")))
        kept.select(*target_cols, F.lit(load_id).alias(LOAD_ID)).write.mode("append").insertInto(name)
        self._load_ids[table] = load_id
        staged_n = int(all_obs.get.get("staged", 0) or 0)
        rows = int(kept_obs.get.get("rows", 0) or 0)
        new_mark = kept_obs.get.get("mark")
        after = max([m for m in (mark_value, new_mark) if m is not None], default=None)
        return LoadResult(table, "append", rows, staged_n - rows), after

    def append_batch(self, table: str, rows: DataFrame, batch_key: str, mark_column: str) -> LoadResult | None:
        """Add all rows of a batch to a core fact whatever their mark, once for each ``batch_key``.

        The key is recorded together with the load, so a batch that comes
        again after a stop is skipped if it was recorded, and loaded if not.
        """
        self.create_schemas()
        self._ledger()
        if batch_key in self._batch_keys:
            return None
        load_id, obs = uuid.uuid4().hex, Observation()
        rows = rows.observe(obs, F.count(F.lit(1)).alias("rows"), F.max(mark_column).alias("mark")) \
            .withColumn(LOAD_ID, F.lit(load_id))
        if self.exists("core", table):
            rows.select(*self.table("core", table).columns, LOAD_ID).write.mode("append").insertInto(self.name("core", table))
        else:
            rows.write.format("parquet").partitionBy(LOAD_ID).saveAsTable(self.name("core", table))
        result = LoadResult(table, "stream", int(obs.get.get("rows", 0) or 0))
        marks = [m for m in (self.fact_mark(table), obs.get.get("mark")) if m is not None]
        self._load_ids[table] = load_id
        self.record_ledger_rows([(table, self.next_load_no(), result.action, result.rows, 0, max(map(str, marks), default=None), [])],
                                batch_key)
        return result

    def add_columns(self, table: str, columns: StructType) -> list[str]:
        """Add the columns that a core fact lacks, NULL in the rows it holds; returns their names."""
        known = {c.lower() for c in self.table("core", table).columns}
        new = [field for field in columns.fields if field.name.lower() not in known]
        if new:
            listed = ", ".join(f"`{field.name}` {field.dataType.simpleString()}" for field in new)
            self.spark.sql(f"ALTER TABLE {self.name('core', table)} ADD COLUMNS ({listed})")
        return [field.name for field in new]

    def repair_fact(self, table: str, missing: DataFrame) -> tuple[LoadResult, DataFrame]:
        """Add rows to a core fact whatever their mark, record it, and keep the fact's mark.

        Returns the result and the fact's rows with ``added`` (true for the
        new ones).  Without missing rows nothing is recorded.  A repair that
        stops before its record leaves nothing that counts.
        """
        load_id, obs = uuid.uuid4().hex, Observation()
        columns = self.table("core", table).columns
        missing.observe(obs, F.count(F.lit(1)).alias("rows")) \
            .select(*columns, F.lit(load_id).alias(LOAD_ID)).write.mode("append").insertInto(self.name("core", table))
        result = LoadResult(table, "repair", int(obs.get.get("rows", 0) or 0))
        if result.rows:
            mark = self.fact_mark(table)
            self._load_ids[table] = load_id
            self.record_loads(self.next_load_no(), [result], {table: mark})
        return result, self._recorded("core", table).withColumn("added", F.col(LOAD_ID) == load_id).drop(LOAD_ID)
