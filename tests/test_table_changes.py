"""Columns that come later, refreshes that fail, long control logs: on small made-up tables."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from lakemark.operators import fs
from lakemark.operators.lake import ColumnTypeError, Lake
from lakemark.operators.run_log import RunFailed, RunLog, Step
from lakemark.operators.warehouse import Warehouse
from lakemark.session import new_workspace

DAYS = [dt.date(2025, 1, 1), dt.date(2025, 1, 2), dt.date(2025, 1, 3)]


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=lambda row: tuple(map(str, row)))


@pytest.mark.parametrize("late_first", [True, False])
def test_a_later_column_is_always_read(spark, late_first):
    # Attempt ids are random, so a few lakes show any dependence on them.
    for turn in range(3):
        lake = Lake(spark, new_workspace(spark, "t_new_column"))
        short = spark.createDataFrame([(1, "a")], "id long, name string")
        long = spark.createDataFrame([(2, "b", 7)], "id long, name string, size int")
        for day, rows in zip(DAYS, [long, short] if late_first else [short, long]):
            lake.land(rows, "sales", "products", day)
        for reader in (lake, Lake(spark, lake.root)):
            assert _rows(reader.scan_all("sales", "products").select("id", "name", "size")) == [(1, "a", None), (2, "b", 7)]
            shown = {r.snapshot_date: (r.row_count, r.column_types) for r in reader.profile().collect()}
            types = ["id:bigint,name:string,size:int", "id:bigint,name:string"]
            assert shown == dict(zip(DAYS, [(1, t) for t in (types if late_first else types[::-1])]))


def test_a_changed_type_is_refused(spark):
    lake = Lake(spark, new_workspace(spark, "t_type"))
    lake.land(spark.range(3), "sales", "products", DAYS[0])
    with pytest.raises(ColumnTypeError, match="ID is int"):
        lake.land(spark.createDataFrame([(1,)], "ID int"), "sales", "products", DAYS[1])
    assert lake.committed_batches("sales", "products") == [(DAYS[0], 1)]


def test_failed_refresh_keeps_the_old_rows(spark):
    wh = Warehouse(spark, new_workspace(spark, "t_refresh"), "t_refresh")
    wh.create_schemas()
    wh.replace_table("core", "dim_products", spark.range(5))
    reader = wh.table("core", "dim_products")
    broken = spark.range(9).select(F.when(F.col("id") > 7, F.raise_error(F.lit("stopped"))).otherwise(F.col("id")).alias("id"))
    with pytest.raises(Exception, match="stopped"):
        wh.replace_table("core", "dim_products", broken)
    assert wh.table("core", "dim_products").count() == 5
    # A table may be replaced from its own rows, and with other columns.
    assert wh.replace_table("core", "dim_products", wh.table("core", "dim_products").selectExpr("id + 1 AS next", "'x' AS name")) == 5
    assert wh.table("core", "dim_products").columns == ["next", "name"] and reader.count() == 5


def test_long_log_is_read_from_its_snapshot(spark, monkeypatch):
    folder = new_workspace(spark, "t_log")
    writers = [fs.ControlLog(spark, folder, snapshot_every=4) for _ in range(2)]
    for number in range(23):
        writers[number % 2].append([{"n": number}, {"n": -number}], f"{number:04d}")
    opened = []
    read = fs._read_text
    monkeypatch.setattr(fs, "_read_text", lambda spark, path: opened.append(path) or read(spark, path))
    found = fs.ControlLog(spark, folder).read()
    assert [r["n"] for r in found] == [sign * n for n in range(23) for sign in (1, -1)]
    assert len(opened) <= 4
    assert fs.ControlLog(spark, f"{folder}/none").read() == []


def test_restart_runs_only_what_is_not_done(spark):
    folder, calls = new_workspace(spark, "t_run_log"), []

    def step(name, needs=(), fails=False):
        def action():
            calls.append(name)
            if fails:
                raise OSError("offline")
            return 3
        return Step("load", name, action, tuple(("load", n) for n in needs))

    with pytest.raises(RunFailed, match="load b: OSError: offline"):
        RunLog(spark, folder).attempt([step("a"), step("b", fails=True), step("c", ["b"]), step("d", ["a"])])
    assert calls == ["a", "b", "d"]
    again = [step("a"), step("b"), step("c", ["b"]), step("d", ["a"])]
    assert [s.item for s in RunLog(spark, folder).attempt(again)] == ["b", "c"]
    assert RunLog(spark, folder).attempt(again) == [] and calls == ["a", "b", "d", "b", "c"]
    assert [s[:5] for s in RunLog(spark, folder).statuses()] == [
        (1, "load", "a", "done", 3), (1, "load", "b", "failed", None), (1, "load", "c", "skipped", None),
        (1, "load", "d", "done", 3), (2, "load", "b", "done", 3), (2, "load", "c", "done", 3)]
