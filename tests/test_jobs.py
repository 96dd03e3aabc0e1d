"""Sinks and daily jobs: per-day overwrite, clearing, skipping, selection,
multi-day runs, schema validity, catalog and backfill batches."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from flatlog.plans import backfill, staging
from flatlog.plans.services import services
from flatlog.sources.logs import read_table
from flatlog.sources.tables import publish, write_partitions
from tests.conftest import data_dir

D1, D2, D3 = dt.date(2022, 2, 1), dt.date(2022, 2, 2), dt.date(2022, 2, 3)


def test_write_partitions_replaces_only_written_days(spark, scratch):
    path = f"{scratch}/t"
    rows = spark.createDataFrame([(1, D1), (2, D1), (3, D2), (4, D3)], "v INT, dt DATE")
    assert write_partitions(rows, path, [D1, D2, D3]) == {D1: 2, D2: 1, D3: 1}
    assert write_partitions(rows, path, [D1, D2, D3]) == {D1: 2, D2: 1, D3: 1}
    assert sorted(r[0] for r in spark.read.parquet(path).collect()) == [1, 2, 3, 4]
    # Day 2 re-run with input but no rows is cleared; day 3 is not written and stays.
    again = spark.createDataFrame([(5, D1)], "v INT, dt DATE")
    assert write_partitions(again, path, [D1, D2]) == {D1: 1, D2: 0}
    assert sorted((r[0], r[1]) for r in spark.read.parquet(path).collect()) == [(4, D3), (5, D1)]


def test_large_day_has_no_more_files_than_the_cap(spark, scratch):
    rows = spark.range(5000).selectExpr("id", "if(id < 4000, date '2022-02-01', date '2022-02-02') dt").repartition(20)
    for days, expected in (([D1, D2], None), ([D1], {D1: 10 ** 9})):
        write_partitions(rows, f"{scratch}/t", days, expected=expected, rows_per_file=1000, max_files=3)
        files = [f for f in os.listdir(f"{scratch}/t/dt=2022-02-01") if f.endswith(".parquet")]
        assert 1 <= len(files) <= 3
        assert spark.read.parquet(f"{scratch}/t").count() == 5000
    assert len([f for f in os.listdir(f"{scratch}/t/dt=2022-02-02") if f.endswith(".parquet")]) == 1


def test_backfill_batches_resume(spark, scratch):
    svc = services()["profile"]
    log = read_table(spark, data_dir("sf0.001"), svc.log)
    start, end = dt.date(2022, 1, 3), dt.date(2022, 1, 12)
    plan = backfill.batches(start, end, 4)
    assert plan == [(1, start, dt.date(2022, 1, 6)), (2, dt.date(2022, 1, 7), dt.date(2022, 1, 10)),
                    (3, dt.date(2022, 1, 11), end)]
    progress = f"{scratch}/_batches"
    spark.createDataFrame([("profile", 1, start, dt.date(2022, 1, 6), None)],
                          "service STRING, batch_no INT, first_dt DATE, last_dt DATE, finished_at TIMESTAMP").write.parquet(progress)
    summary = backfill.backfill_batches(spark, "profile", log, scratch, start, end, 4, progress)
    assert [r[0] for r in summary.orderBy("batch_no").collect()] == [1, 2, 3]
    written = spark.read.parquet(f"{scratch}/profile/pas_base").select("dt").distinct().collect()
    assert all(r[0] > dt.date(2022, 1, 6) for r in written)
    assert sorted(r.batch_no for r in spark.read.parquet(progress).collect()) == [1, 2, 3]
    # another range of days is not taken for finished
    later = dt.date(2022, 1, 20)
    backfill.backfill_batches(spark, "profile", log, scratch, later, later, 4, progress)
    days = {r[0] for r in spark.read.parquet(f"{scratch}/profile/pas_base").select("dt").distinct().collect()}
    assert later in days and len(days) > 1


def test_moved_table_shows_only_its_new_folder(spark, scratch):
    for folder, day in (("a", "2022-01-03"), ("b", "2022-01-04")):
        rows = spark.sql(f"select 1 as x, date '{day}' as dt")
        rows.write.partitionBy("dt").parquet(f"{scratch}/{folder}")
        publish(spark, "moved_tables", "t", f"{scratch}/{folder}", f"{scratch}/moved_tables.db", rows.schema)
    assert [str(r.dt) for r in spark.table("moved_tables.t").collect()] == ["2022-01-04"]


def test_both_hold_jobs_keep_their_base_tables():
    assert services()["hold"].database != services()["hold_daily"].database


def test_compaction_of_a_day_without_records(spark, scratch):
    raw = read_table(spark, data_dir("sf0.001"), "gateway_raw")
    assert staging.compact_logs(spark, raw, f"{scratch}/staged", [dt.date(2020, 1, 1)]).collect() == []


def test_compaction_replaces_whole_days(spark, scratch):
    raw = read_table(spark, data_dir("sf0.001"), "gateway_raw")
    first, second = sorted(r[0] for r in raw.select("dt").distinct().collect())[:2]
    whole = {tuple(r) for r in staging.compact_logs(spark, raw, f"{scratch}/staged", [first, second]).collect()}
    gone = raw.filter(F.col("dt") == first).agg(F.min("service")).first()[0]
    fewer = staging.compact_logs(spark, raw.filter(F.col("service") != gone), f"{scratch}/staged", [first])
    left = {tuple(r) for r in fewer.collect()}
    assert left < {r for r in whole if r[3] == first}
    stored = spark.read.parquet(f"{scratch}/staged")
    assert {r[0] for r in stored.filter(F.col("dt") == first).select("service").distinct().collect()} == {r[0] for r in left}
    assert stored.filter(F.col("dt") == second).count() == sum(r[4] for r in whole if r[3] == second)


def test_second_restart_repeats_no_finished_day(spark, sf001, scratch):
    days = (dt.date(2022, 2, 14), dt.date(2022, 2, 16))
    first = {tuple(r) for r in backfill.restart_backfill(spark, sf001, *days, out_root=scratch).collect()}
    again = {tuple(r) for r in backfill.restart_backfill(spark, sf001, *days, out_root=scratch).collect()}
    assert any(r[4] for r in first)
    assert again == {r for r in first if not r[4]}
