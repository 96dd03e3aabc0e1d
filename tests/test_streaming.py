"""Streaming tables: any batching, repeats across batches and restarts from
the checkpoint give exactly the batch tables."""

from __future__ import annotations

import os

import pyarrow.parquet as pq

from flatlog.plans.entities import entity_table
from flatlog.plans.services import services
from flatlog.sources.logs import read_table, table_path
from flatlog.streaming import tables as streams
from tests.conftest import data_dir
from tests.sqlcheck import spark_multiset


def split_log(src: str, folder: str, parts: int, start: int = 0) -> list[str]:
    """Write the log as ``parts`` files, each repeating a few rows of the previous one."""
    table = pq.read_table(src)
    n = table.num_rows
    step = max(1, n // parts)
    paths = []
    for i in range(parts):
        lo = max(0, i * step - 3)
        hi = n if i == parts - 1 else (i + 1) * step
        path = os.path.join(folder, f"part-{start + i:03d}.parquet")
        pq.write_table(table.slice(lo, hi - lo), path)
        paths.append(path)
    return paths


def stored(spark, path):
    return spark.read.parquet(path) if os.path.exists(path) else None


def test_harvest_tables_survive_restart_and_repeats(spark, scratch):
    root = data_dir("sf0.001")
    svc = services()["harvest"]
    src = os.path.join(scratch, "incoming")
    os.makedirs(src)
    files = split_log(table_path(root, svc.log), src, 6)
    # First run sees only half of the files.
    for f in files[3:]:
        os.rename(f, f + ".hold")
    out, ckpt = os.path.join(scratch, "tables"), os.path.join(scratch, "ckpt")
    stream = streams.read_log_stream(spark, src, max_files_per_trigger=1)
    streams.run_stream(stream, streams.tables_batch_writer(svc, out), ckpt)
    for f in files[3:]:
        os.rename(f + ".hold", f)
    # The restart resumes after the committed batches.
    streams.run_stream(streams.read_log_stream(spark, src, max_files_per_trigger=1),
                       streams.tables_batch_writer(svc, out), ckpt)
    log = read_table(spark, root, svc.log)
    for ep in svc.endpoints:
        for spec in ep.tables:
            want = entity_table(log, svc, spec.name)
            got = None
            for consumer in svc.consumers:
                part = stored(spark, os.path.join(out, f"{consumer}_{spec.name}"))
                if part is not None:
                    part = part.select(*want.columns)
                    got = part if got is None else got.unionByName(part)
            assert spark_multiset(got) == spark_multiset(want), spec.name


def test_base_table_stream_adds_repeats_once(spark, scratch):
    root = data_dir("sf0.001")
    svc = services()["harvest"]
    src = os.path.join(scratch, "incoming")
    os.makedirs(src)
    split_log(table_path(root, svc.log), src, 4)
    split_log(table_path(root, svc.log), src, 2, start=10)  # every row arrives a second time
    out, ckpt = os.path.join(scratch, "tables"), os.path.join(scratch, "ckpt")
    streams.run_stream(streams.read_log_stream(spark, src, max_files_per_trigger=2),
                       streams.base_batch_writer(svc, out), ckpt)
    cols = ["consumer", "direction", "dt", "profileId", "correlationId", "sessionId", "consumerId", "req_resp_ts"]
    got = None
    for c in svc.consumers:
        part = spark.read.parquet(os.path.join(out, f"{c}_base")).select(*cols)
        got = part if got is None else got.unionByName(part)
    want = read_table(spark, root, svc.log).select(*cols).distinct()
    assert spark_multiset(got) == spark_multiset(want)


def test_batch_reads_only_hashes_of_stored_rows(spark, scratch, capsys):
    rows = spark.sql("select 1 a, null b, timestamp '2022-01-01 00:00:00.000001' t, date '2022-01-01' dt union all select null, 1, null, date '2022-01-01'")
    day = [rows.first().dt]
    streams.merge_new_rows(rows, scratch + "/t", day)
    streams.merge_new_rows(rows.union(rows), scratch + "/t", day)
    assert spark.read.parquet(scratch + "/t").count() == 2
    found = streams.new_rows(rows, scratch + "/t", day)
    assert found.count() == 0
    found.explain("formatted")
    assert "ReadSchema: struct<row_hash:binary>" in capsys.readouterr().out


def test_tables_of_a_batch_read_no_cached_bodies(spark, scratch, monkeypatch):
    """A cached body would be read whole by the tasks of every table."""
    svc, plans = services()["hold"], []
    monkeypatch.setattr(streams, "merge_new_rows", lambda rows, path, days: plans.append(rows._jdf.queryExecution().toString()))
    streams.tables_batch_writer(svc, scratch)(read_table(spark, data_dir("sf0.001"), svc.log), 0)
    assert plans and not any("InMemoryRelation" in plan for plan in plans)
