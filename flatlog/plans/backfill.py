"""Backfills: re-processing ranges of staging days.

* :func:`backfill_range` runs a service's job once for every day of a range
  (days without input are skipped); it is one multi-day run, so any failure
  fails the whole run and nothing is reported as done.
* :func:`backfill_batches` cuts a range into consecutive batches of a fixed
  number of days and runs one backfill per batch, in date order.  Finished
  batches are recorded in a progress table, so a restarted backfill resumes
  at the first unfinished batch.
* :func:`restart_backfill` reads the run ledger and re-runs only the dataset
  days whose latest attempt did not succeed or that were never attempted,
  recording a new attempt per day.
"""

from __future__ import annotations

import logging
from dataclasses import replace
from datetime import date, datetime, timedelta, timezone

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from flatlog.plans.jobs import JobRun, job_report, run_service_job
from flatlog.plans.services import services
from flatlog.settings import fresh_dir
from flatlog.sources.logs import SERVICE_LOGS, read_logs, read_table
from flatlog.sources.tables import path_exists

log = logging.getLogger(__name__)


def days_between(start: date, end: date) -> list[date]:
    """Every calendar day from ``start`` to ``end``, both included."""
    return [start + timedelta(days=i) for i in range((end - start).days + 1)]


def backfill_range(
    spark: SparkSession, service_name: str, source: DataFrame, out_root: str, start: date, end: date, **job_args
) -> JobRun:
    """Run ``service_name``'s job for every day from ``start`` to ``end``."""
    service = services()[service_name]
    return run_service_job(spark, service, source, out_root, days_between(start, end), **job_args)


def batches(start: date, end: date, interval: int) -> list[tuple[int, date, date]]:
    """Consecutive batches of ``interval`` days; the last one ends at ``end``."""
    if interval < 1:
        raise ValueError("interval must be at least one day")
    out, first, n = [], start, 1
    while first <= end:
        last = min(first + timedelta(days=interval - 1), end)
        out.append((n, first, last))
        first, n = last + timedelta(days=1), n + 1
    return out


def backfill_batches(
    spark: SparkSession,
    service_name: str,
    source: DataFrame,
    out_root: str,
    start: date,
    end: date,
    interval: int,
    progress: str | None = None,
) -> DataFrame:
    """Backfill ``start``..``end`` in batches of ``interval`` days.

    Batches of the same service and days that the ``progress`` table (default:
    ``{out_root}/_batches``) has are skipped; each finished batch is appended
    to it.  A failing batch raises and stops the backfill.  Returns one row per
    batch with the number of its days that have input.
    """
    progress = progress or f"{out_root.rstrip('/')}/_batches"
    plan = batches(start, end, interval)
    done: set[tuple[date, date]] = set()
    if path_exists(spark, progress):
        finished = spark.read.parquet(progress).filter(F.col("service") == service_name)
        done = {(r.first_dt, r.last_dt) for r in finished.select("first_dt", "last_dt").distinct().collect()}
    for n, first, last in plan:
        if (first, last) in done:
            log.info("batch %d (%s..%s) already done", n, first, last)
            continue
        backfill_range(spark, service_name, source, out_root, first, last)
        spark.createDataFrame(
            [(service_name, n, first, last, datetime.now(timezone.utc))],
            "service STRING, batch_no INT, first_dt DATE, last_dt DATE, finished_at TIMESTAMP",
        ).write.mode("append").parquet(progress)
    return batch_summary(spark, source, start, end, interval)


def batch_summary(spark: SparkSession, source: DataFrame, start: date, end: date, interval: int) -> DataFrame:
    """One row per batch: its bounds and how many of its days have input."""
    plan = spark.createDataFrame(batches(start, end, interval), "batch_no INT, first_dt DATE, last_dt DATE")
    days = source.filter(F.col("dt").between(F.lit(start), F.lit(end))).select("dt").distinct()
    numbered = days.select((F.floor(F.date_diff("dt", F.lit(start)) / interval) + 1).cast("int").alias("batch_no"))
    counts = numbered.groupBy("batch_no").agg(F.count(F.lit(1)).cast("int").alias("days_with_input"))
    return plan.join(counts, "batch_no", "left").select(
        "batch_no", "first_dt", "last_dt", F.coalesce("days_with_input", F.lit(0)).alias("days_with_input")
    )


def days_to_rerun(ledger: DataFrame, logs: DataFrame, start: date, end: date) -> DataFrame:
    """Dataset days of the range whose latest attempt did not succeed or that
    were never attempted, with whether the log has input for them.

    The grid of datasets x days is generated per dataset with ``sequence``
    (no cross join); the latest attempt is the highest attempt number, ties
    broken by the latest start.
    """
    key = ["service", "consumer", "direction"]
    datasets = ledger.select(*key).distinct()
    grid = datasets.select(*key, F.explode(F.sequence(F.lit(start), F.lit(end))).alias("dt"))
    w = Window.partitionBy(*key, "dt").orderBy(F.col("attempt").desc(), F.col("started_at").desc_nulls_last())
    latest = (
        ledger.filter(F.col("dt").between(F.lit(start), F.lit(end)))
        .withColumn("_rank", F.row_number().over(w))
        .filter(F.col("_rank") == 1)
        .select(*key, "dt", F.upper(F.trim(F.col("status"))).alias("latest_status"), "attempt")
    )
    inputs = logs.select(*key, "dt").distinct().withColumn("has_input", F.lit(True))
    todo = grid.join(latest, key + ["dt"], "left").filter(
        F.col("latest_status").isNull() | (F.col("latest_status") != "SUCCEEDED")
    )
    return todo.join(inputs, key + ["dt"], "left").select(
        *key, "dt", F.coalesce("has_input", F.lit(False)).alias("has_input"),
        F.coalesce("attempt", F.lit(0)).alias("last_attempt"),
    )


ATTEMPTS = ("service STRING, consumer STRING, direction STRING, dt DATE, attempt INT, status STRING, "
            "started_at TIMESTAMP, ended_at TIMESTAMP")


def restart_job(service: str, direction: str) -> str:
    """The job whose tables read a logged service's messages of a direction."""
    return "hold_daily" if (service, direction) == ("hold", "request") else service


def restart_backfill(
    spark: SparkSession,
    root: str,
    start: date = date(2022, 1, 3),
    end: date = date(2022, 3, 31),
    out_root: str | None = None,
    ledger_out: str | None = None,
) -> DataFrame:
    """Re-run the failed or never-attempted days recorded in ``run_ledger``.

    Each dataset (service, consumer, direction) runs on its own, for all its
    selected days with input, and writes the base table and the tables of its
    direction only; those of datasets that succeeded stay as they are.  A new
    attempt per re-run day is appended to ``ledger_out``, whose earlier
    attempts count together with those of ``run_ledger``.  Returns the
    selected days.
    """
    out = out_root or fresh_dir(spark, "restart")
    ledger_out = ledger_out or f"{out.rstrip('/')}/_run_ledger"
    ledger = read_table(spark, root, "run_ledger").select("service", "consumer", "direction", "dt", "attempt", "status", "started_at")
    if path_exists(spark, ledger_out):
        ledger = ledger.unionByName(spark.read.schema(ATTEMPTS).parquet(ledger_out).drop("ended_at"))
    # The plan is a list of dataset days (bounded by datasets x calendar days).
    todo = days_to_rerun(ledger, read_logs(spark, root), start, end)
    plan = todo.collect()
    for dataset in sorted({(r.service, r.consumer, r.direction) for r in plan if r.has_input}):
        name, consumer, direction = dataset
        service = services()[restart_job(name, direction)]
        last = {r.dt: r.last_attempt for r in plan if (r.service, r.consumer, r.direction) == dataset and r.has_input
                and service.valid_from <= r.dt <= service.valid_to}
        if not last:
            continue
        tables = {t.name for ep in service.endpoints if ep.route.direction == direction for t in ep.tables}
        started, status = datetime.now(timezone.utc), "FAILED"
        try:
            run_service_job(spark, replace(service, consumers=(consumer,)), read_table(spark, root, SERVICE_LOGS[name]), out, sorted(last), tables | {"base"})
            status = "SUCCEEDED"
        finally:
            ended = datetime.now(timezone.utc)
            attempts = [(*dataset, day, int(n) + 1, status, started, ended) for day, n in last.items()]
            spark.createDataFrame(attempts, ATTEMPTS).write.mode("append").parquet(ledger_out)
    return spark.createDataFrame([tuple(r)[:5] for r in plan], "service STRING, consumer STRING, direction STRING, dt DATE, has_input BOOLEAN")


#: The profile backfill range and batch size of the registered runs.
PROFILE_RANGE = (date(2021, 10, 31), date(2022, 2, 14))
PROFILE_INTERVAL = 15


def profile_backfill_range(spark: SparkSession, root: str) -> DataFrame:
    """Profile job over 2021-10-31..2022-02-14 as one run."""
    run = backfill_range(spark, "profile", read_table(spark, root, "profile_log"), fresh_dir(spark, "backfill"),
                         *PROFILE_RANGE)
    return job_report(spark, run)


def profile_backfill_batches(spark: SparkSession, root: str) -> DataFrame:
    """Profile backfill over 2021-10-31..2022-02-14 in batches of 15 days."""
    source = read_table(spark, root, "profile_log")
    return backfill_batches(spark, "profile", source, fresh_dir(spark, "batches"), *PROFILE_RANGE, PROFILE_INTERVAL)


# Reference SQL (DuckDB) for the backfill plans.

PROFILE_BATCHES_SQL = """
WITH b AS (
  SELECT CAST(i + 1 AS INTEGER) AS batch_no,
         CAST(DATE '2021-10-31' + CAST(15 * i AS INTEGER) AS DATE) AS first_dt,
         CAST(least(DATE '2021-10-31' + CAST(15 * i + 14 AS INTEGER), DATE '2022-02-14') AS DATE) AS last_dt
  FROM range(0, 8) AS t(i)
)
SELECT b.batch_no, b.first_dt, b.last_dt,
       CAST((SELECT count(DISTINCT p.dt) FROM profile_log p WHERE p.dt BETWEEN b.first_dt AND b.last_dt) AS INTEGER)
         AS days_with_input
FROM b
"""

RESTART_DAYS_SQL = """
WITH ds AS (SELECT DISTINCT service, consumer, direction FROM run_ledger),
days AS (SELECT CAST(d AS DATE) AS dt FROM generate_series(DATE '2022-01-03', DATE '2022-03-31', INTERVAL 1 DAY) AS t(d)),
grid AS (SELECT ds.service, ds.consumer, ds.direction, days.dt FROM ds CROSS JOIN days),
latest AS (
  SELECT service, consumer, direction, dt, upper(trim(status)) AS st,
         row_number() OVER (PARTITION BY service, consumer, direction, dt
                            ORDER BY attempt DESC, started_at DESC NULLS LAST) AS rn
  FROM run_ledger
),
inputs AS (
  SELECT DISTINCT 'profile' AS service, consumer, direction, dt FROM profile_log
  UNION SELECT DISTINCT 'harvest', consumer, direction, dt FROM harvest_log
  UNION SELECT DISTINCT 'rebalance', consumer, direction, dt FROM rebalance_log
  UNION SELECT DISTINCT 'hold', consumer, direction, dt FROM hold_log
)
SELECT g.service, g.consumer, g.direction, g.dt, (i.dt IS NOT NULL) AS has_input
FROM grid g
LEFT JOIN latest l ON l.service = g.service AND l.consumer = g.consumer AND l.direction = g.direction
                   AND l.dt = g.dt AND l.rn = 1
LEFT JOIN inputs i ON i.service = g.service AND i.consumer = g.consumer AND i.direction = g.direction AND i.dt = g.dt
WHERE l.st IS NULL OR l.st <> 'SUCCEEDED'
"""
