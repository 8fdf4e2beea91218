"""Paging passes over the shop REST API, as recorded responses.

Every HTTP response of a paging pass (a *run*) is one row: ``page_id``,
``run_id``, ``endpoint``, ``fetched_at``, ``skip``, ``page_limit``,
``http_status`` and the JSON ``body``.  This module decides which runs are
complete and turns their pages into records.

Rules:

* usable pages are the HTTP 200 responses; when one ``skip`` arrived more than
  once the latest ``fetched_at`` wins, then the highest ``page_id``;
* a run is complete when every usable body is JSON with a list under the
  endpoint's collection name and the same integer ``total`` T, the usable
  skips are exactly 0, L, 2L, ... below T (only 0 when T is 0) for the page
  size L, and the page at skip k holds min(L, T - k) records;
* a run's snapshot day is the UTC day of its earliest response.

Plan: completeness is decided first, from small per-page numbers; no body is
shuffled for it.  The complete runs (one small row each) then select the
pages whose records are wanted.  The de-duplication window is partitioned by
(run, skip), so one large run spreads over all tasks, and Spark keeps only the
top row per key before the shuffle.
"""

from __future__ import annotations

import datetime as dt

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

# Collection key under which each endpoint returns its records.
ENDPOINT_COLLECTIONS = {"/products": "products", "/users": "users", "/carts": "carts"}

_BODY_SCHEMA = ("struct<" + ", ".join(f"{c}: array<string>" for c in ENDPOINT_COLLECTIONS.values())
                + ", total: bigint>")


def collection_name(endpoint: str) -> str:
    """The collection key of an endpoint; unknown endpoints are rejected."""
    if endpoint not in ENDPOINT_COLLECTIONS:
        raise ValueError(f"unknown shop endpoint {endpoint!r}; expected one of "
                         f"{sorted(ENDPOINT_COLLECTIONS)}")
    return ENDPOINT_COLLECTIONS[endpoint]


def run_summary(pages: DataFrame) -> DataFrame:
    """One row per run over all its responses: endpoint, snapshot day, counts."""
    return pages.groupBy("run_id").agg(
        F.min("endpoint").alias("endpoint"),
        F.to_date(F.min("fetched_at")).alias("snapshot_date"),
        F.count(F.lit(1)).alias("pages_received"),
        F.count(F.when(F.col("http_status") != 200, 1)).alias("error_pages"),
        (F.count(F.when(F.col("http_status") == 200, 1))
         - F.count_distinct(F.when(F.col("http_status") == 200, F.col("skip")))).alias("repeated_pages"),
    )


def latest_per_skip(pages: DataFrame) -> DataFrame:
    """The winning HTTP 200 response per (run, skip): latest fetched_at, then page_id."""
    latest = Window.partitionBy("run_id", "skip").orderBy(F.desc("fetched_at"), F.desc("page_id"))
    return (pages.where(F.col("http_status") == 200)
            .withColumn("_rank", F.row_number().over(latest))
            .where(F.col("_rank") == 1).drop("_rank"))


def parse_bodies(pages: DataFrame) -> DataFrame:
    """Replace ``body`` with ``records`` (record JSON texts), ``n_records`` and ``total``.

    ``records`` is NULL when the body does not hold a list under the
    endpoint's collection name; ``total`` is NULL unless an integer.  Each
    body is parsed once, but for pages with records that are no objects: the
    first parse gives a plain string without its quotes, like other values.
    """
    keep = [c for c in pages.columns if c != "body"]
    # As the only element of a list, since the parser stops at the end of a value whatever follows it.
    parsed = pages.select(*keep, "body", F.from_json(F.concat(F.lit("["), "body", F.lit("]")), f"array<{_BODY_SCHEMA}>").alias("list")) \
        .withColumn("p", F.when(F.size("list") == 1, F.get("list", F.lit(0))))
    keys = F.create_map(*[x for e, c in ENDPOINT_COLLECTIONS.items() for x in (F.lit(e), F.lit(c))])
    coll = keys[F.col("endpoint")]
    records = F.when(coll == "products", F.col("p.products")) \
        .when(coll == "users", F.col("p.users")).when(coll == "carts", F.col("p.carts"))
    texts = F.coalesce(*[F.when(coll == c, F.expr(
        f"transform(try_variant_get(try_parse_json(body), '$.{c}', 'array<variant>'), record -> to_json(record))"))
        for c in ENDPOINT_COLLECTIONS.values()])
    all_objects = F.forall("records", lambda record: F.coalesce(record.startswith("{"), F.lit(False)))
    return (parsed.select(*keep, "body", records.alias("records"), F.col("p.total").alias("total"))
            .select(*keep, F.when(F.col("records").isNull() | all_objects, F.col("records")).otherwise(texts).alias("records"), "total")
            .withColumn("n_records", F.when(F.col("records").isNotNull(), F.size("records"))))


def usable_pages(pages: DataFrame) -> DataFrame:
    """The winning HTTP 200 response per (run, skip), with its body parsed."""
    return parse_bodies(latest_per_skip(pages).select(
        "page_id", "run_id", "endpoint", "fetched_at", "skip", "page_limit", "body"))


def page_stats(pages: DataFrame) -> DataFrame:
    """Small per-response facts (no body, no records) for completeness checks."""
    return parse_bodies(pages).drop("records")


def _page_checks(usable: DataFrame) -> DataFrame:
    t, lim, k, n = F.col("total"), F.col("page_limit"), F.col("skip"), F.col("n_records")
    parsed = n.isNotNull() & t.isNotNull()
    skip_ok = (F.when(lim > 0, (k >= 0) & (k % lim == 0))
               & F.when(t == 0, k == 0).otherwise(k < t))
    count_ok = n == F.least(lim, t - k)
    return usable.select(
        "run_id", "skip", "page_limit", "total", "n_records",
        parsed.alias("parsed"),
        F.coalesce(parsed & skip_ok & count_ok, F.lit(False)).alias("page_ok"))


def run_completeness(usable: DataFrame) -> DataFrame:
    """Per run with usable pages: first total, records received, completeness.

    ``usable`` holds one row per (run, skip) with ``total`` and ``n_records``
    (from :func:`usable_pages`, or :func:`page_stats` after
    :func:`latest_per_skip`).
    """
    checks = _page_checks(usable)
    agg = checks.groupBy("run_id").agg(
        F.count(F.lit(1)).alias("n_usable"),
        F.min_by("total", "skip").alias("first_total"),
        F.sum(F.when(F.col("n_records") >= 0, F.col("n_records"))).alias("records_received"),
        F.min(F.col("page_ok").cast("int")).alias("all_pages_ok"),
        F.min("total").alias("t_min"), F.max("total").alias("t_max"),
        F.min("page_limit").alias("l_min"), F.max("page_limit").alias("l_max"),
    )
    t, lim = F.col("t_min"), F.col("l_min")
    expected_pages = F.when(t == 0, F.lit(1)).when(lim > 0, F.expr("(t_min + l_min - 1) div l_min"))
    complete = ((F.col("all_pages_ok") == 1) & (t == F.col("t_max")) & (lim == F.col("l_max"))
                & (F.col("n_usable") == expected_pages))
    return agg.select("run_id", "first_total",
                      F.coalesce("records_received", F.lit(0)).cast("bigint").alias("records_received"),
                      F.coalesce(complete, F.lit(False)).alias("complete"))


def page_audit(pages: DataFrame, stats: DataFrame | None = None) -> DataFrame:
    """One paging report per run: arrivals, errors, repeats, total, completeness.

    With ``stats`` (from :func:`page_stats` over the same responses) no body
    is parsed again.
    """
    summary = run_summary(pages)
    status = run_completeness(latest_per_skip(page_stats(pages) if stats is None else stats))
    return (summary.join(status, "run_id", "left")
            .select("run_id", "endpoint", "snapshot_date",
                    F.col("pages_received").cast("bigint"), F.col("error_pages").cast("bigint"),
                    F.col("repeated_pages").cast("bigint"),
                    F.col("first_total").cast("bigint").alias("total"),
                    F.coalesce("records_received", F.lit(0)).cast("bigint").alias("records_received"),
                    F.coalesce("complete", F.lit(False)).alias("complete")))


def run_table(spark: SparkSession, runs: list[tuple[int, dt.date]]) -> DataFrame:
    """(run_id, snapshot_date) of some runs as a local table.

    Spark knows the size of a local table, so a join with it moves no records
    as long as it is small.
    """
    ids, days = zip(*runs) if runs else ((), ())
    return spark.createDataFrame(pa.table({"run_id": pa.array(ids, pa.int64()),
                                           "snapshot_date": pa.array(days, pa.date32())}))


def complete_runs(pages: DataFrame) -> list[tuple[int, dt.date]]:
    """Run id and snapshot day of every complete run."""
    found = page_audit(pages).where("complete").select("run_id", "snapshot_date").collect()
    return [tuple(run) for run in found]


def newest_complete_runs(pages: DataFrame) -> list[tuple[int, dt.date]]:
    """The complete runs of the newest day that has any.

    Days are checked from the newest back, so the bodies of older days are
    not parsed unless the newer ones have no complete run.
    """
    days: dict[dt.date, list[int]] = {}
    for run, day in run_summary(pages).select("run_id", "snapshot_date").collect():
        days.setdefault(day, []).append(run)
    for day in sorted(days, reverse=True):
        found = complete_runs(pages.where(F.col("run_id").isin(days[day])))
        if found:
            return found
    return []


def paged_records(pages: DataFrame, complete: list[tuple[int, dt.date]] | None = None) -> DataFrame:
    """Every record of every complete run, in page order.

    Columns: run_id, endpoint, snapshot_date, record_pos (skip plus the place
    in the page) and record (the record's JSON text).  ``complete`` (run_id
    and snapshot_date of the runs to read) may be passed when already known;
    otherwise the runs are checked first.  For the records of one endpoint,
    pass only its pages.
    """
    runs = run_table(pages.sparkSession, complete_runs(pages) if complete is None else complete)
    # posexplode_outer plus an explicit filter: the inner generator would make
    # Spark infer a filter on the parsed array and parse each body twice.
    exploded = (usable_pages(pages.join(runs.select("run_id"), "run_id", "left_semi")).join(runs, "run_id")
                .select("run_id", "endpoint", "snapshot_date", "skip",
                        F.posexplode_outer("records").alias("pos", "record"))
                .where(F.col("pos").isNotNull()))
    return exploded.select("run_id", "endpoint", "snapshot_date",
                           (F.col("skip") + F.col("pos")).cast("bigint").alias("record_pos"),
                           "record")


def incomplete_runs(pages: DataFrame) -> DataFrame:
    """The runs that :func:`paged_records` leaves out, for reporting."""
    return page_audit(pages).where(~F.col("complete"))


def fetch_days(pages: DataFrame) -> DataFrame:
    """Distinct snapshot days of all runs, complete or not."""
    return run_summary(pages).select("snapshot_date").distinct()


# Reference SQL (DuckDB dialect, JSON functions) for the paging report over
# the recorded responses registered as the view api_pages: the same rules
# stated independently of the DataFrame code above.
PAGE_AUDIT_SQL = """
WITH runs AS (
  SELECT run_id, MIN(endpoint) AS endpoint, CAST(MIN(fetched_at) AS DATE) AS snapshot_date,
         COUNT(*) AS pages_received,
         COUNT(*) FILTER (WHERE http_status <> 200) AS error_pages,
         COUNT(*) FILTER (WHERE http_status = 200)
           - COUNT(DISTINCT skip) FILTER (WHERE http_status = 200) AS repeated_pages
  FROM api_pages GROUP BY run_id),
usable AS (
  SELECT *, '$.' || substr(endpoint, 2) AS coll FROM (
    SELECT *, ROW_NUMBER() OVER (PARTITION BY run_id, skip ORDER BY fetched_at DESC, page_id DESC) AS rn
    FROM api_pages WHERE http_status = 200) WHERE rn = 1),
pages AS (
  SELECT run_id, skip, page_limit,
         CASE WHEN json_valid(body) AND json_type(body, coll) = 'ARRAY'
              THEN json_array_length(body, coll) END AS n,
         CASE WHEN json_valid(body) AND json_type(body, '$.total') IN ('UBIGINT', 'BIGINT')
              THEN CAST(json_extract(body, '$.total') AS BIGINT) END AS total
  FROM usable),
checked AS (
  SELECT run_id,
         COUNT(*) AS n_usable,
         arg_min(total, skip) AS first_total,
         SUM(n) AS records_received,
         MIN(total) AS t_min, MAX(total) AS t_max, MIN(page_limit) AS l_min, MAX(page_limit) AS l_max,
         BOOL_AND(n IS NOT NULL AND total IS NOT NULL AND page_limit > 0 AND skip >= 0
                  AND skip % page_limit = 0
                  AND (CASE WHEN total = 0 THEN skip = 0 ELSE skip < total END)
                  AND n = LEAST(page_limit, total - skip)) AS pages_ok
  FROM pages GROUP BY run_id)
SELECT r.run_id, r.endpoint, r.snapshot_date,
       CAST(r.pages_received AS BIGINT) AS pages_received, CAST(r.error_pages AS BIGINT) AS error_pages,
       CAST(r.repeated_pages AS BIGINT) AS repeated_pages, CAST(c.first_total AS BIGINT) AS total,
       CAST(COALESCE(c.records_received, 0) AS BIGINT) AS records_received,
       COALESCE(c.pages_ok AND c.t_min = c.t_max AND c.l_min = c.l_max
                AND c.n_usable = CASE WHEN c.t_min = 0 THEN 1 ELSE (c.t_min + c.l_min - 1) // c.l_min END,
                FALSE) AS complete
FROM runs r LEFT JOIN checked c USING (run_id)
ORDER BY r.run_id
"""
