"""Histories of dimension rows: which version of a row was valid from when to when."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def extend_history(history: DataFrame | None, snapshots: DataFrame, days: list[dt.date], key: str) -> DataFrame:
    """``history`` (None: empty) continued with newer snapshots.

    ``snapshots`` holds ``snapshot_date``, ``key`` (once a day) and the
    attributes; ``days`` lists the snapshots' days, also those without rows.  A
    version is a longest stretch of successive snapshots with the same
    attributes: ``valid_from`` is its first day, ``valid_to`` the first
    snapshot after it (NULL: still valid).  A row that vanishes ends its version
    and starts a new one if it returns.

    Rows still valid are taken as one more, older snapshot.  So it makes no
    difference whether days are added one by one or together, and adding the
    newest day again changes nothing.  Each row's versions are found in one
    task: as many rows as there are new days.
    """
    days = sorted(days)
    attributes = [c for c in snapshots.columns if c not in ("snapshot_date", key)]
    calendar = F.array(*map(F.lit, days)) if days else F.array().cast("array<date>")
    rows = snapshots.select(key, *attributes, F.col("snapshot_date").alias("valid_from"),
                            F.array_position(calendar, F.col("snapshot_date")).alias("place"))
    if history is not None:
        still_valid = history.where("valid_to is null")
        rows = rows.unionByName(still_valid.drop("valid_to").withColumn("place", F.lit(0).cast("long")))
    order = Window.partitionBy(key).orderBy("place")
    same = F.struct(*attributes).eqNullSafe(F.lag(F.struct(*attributes)).over(order)) \
        & (F.lag("place").over(order) == F.col("place") - 1)
    versions = (rows.withColumn("starts", F.when(same, 0).otherwise(1))
                .withColumn("version", F.sum("starts").over(order))
                .groupBy(key, "version").agg(*[F.min_by(c, "place").alias(c) for c in attributes],
                                             F.min_by("valid_from", "place").alias("valid_from"),
                                             F.max("place").alias("last"))
                # Places start at 1, so the day after place n is element n + 1.
                .select(key, *attributes, "valid_from",
                        F.try_element_at(calendar, (F.col("last") + 1).cast("int")).alias("valid_to")))
    return versions if history is None else history.where("valid_to is not null").unionByName(versions)
