"""The whole way from raw gateway records to tables, and JSON lines as input."""

from __future__ import annotations

import datetime as dt
import json
import os
from collections import Counter

import pyarrow.parquet as pq
import pytest

from flatlog.operators.masking import load_rules, mask_payloads
from flatlog.plans import staging
from flatlog.plans.services import services
from flatlog.sources.gateway import CONSUMER_NAMES, SERVICE_NAMES
from flatlog.sources.lines import read_json_lines
from flatlog.sources.logs import read_table, table_path
from tests import brute
from tests.conftest import data_dir
from tests.test_views_reports import masked_by_plain_rules


def staged_by_hand(root: str) -> dict[str, list[dict]]:
    """Masked messages of each service as the staged logs hold them."""
    out: dict[str, list[dict]] = {s: [] for s in SERVICE_NAMES.values()}
    for r, doc, _ in masked_by_plain_rules(root):
        direction, consumer = r["direction"].strip().lower(), CONSUMER_NAMES.get(r["caller"]["consumerId"])
        if direction in ("request", "response") and consumer:
            at = None if r["logged_at_ms"] is None else r["logged_at_ms"] * 1000
            out[SERVICE_NAMES[r["service"]]].append({**r["caller"], "dt": r["dt"], "direction": direction, "consumer": consumer, "req_resp_ts": at,
                                                     "httpMethod": r["http"]["method"], "uri": r["http"]["uri"], "body": doc})
    return out


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_gateway_job_equals_plain_version(spark, folder):
    want = Counter()
    for name, messages in staged_by_hand(data_dir(folder)).items():
        svc = services()[name]
        mine = [m for m in messages if m["consumer"] in svc.consumers and m["direction"] in svc.directions and m["dt"] >= svc.valid_from]
        for row in {tuple(m[c] for c in (*svc.base_columns, "consumer", "dt")) for m in mine}:
            want[name, f"{row[-2]}_base", row[-1]] += 1
        for endpoint in svc.endpoints:
            for spec in endpoint.tables:
                for row in brute.table_rows(mine, endpoint, spec, endpoint.schema):
                    want[name, f"{row[0]}_{spec.name}", row[1]] += 1
    found = {(r.service, r.table_name, r.dt): r.row_count for r in staging.gateway_job(spark, data_dir(folder)).collect()}
    assert {k[0] for k in found} == set(SERVICE_NAMES.values()) and found == dict(want)


def test_second_run_of_a_day_changes_nothing(spark, scratch):
    root = data_dir("sf0.01")
    days = sorted({r["dt"] for r in pq.read_table(table_path(root, "gateway_raw")).to_pylist()})[-3:]
    first = {tuple(r) for r in staging.gateway_job(spark, root, scratch, days).collect()}
    tables = lambda: {t.name: spark.table(f"harvest.{t.name}").count() for t in spark.catalog.listTables("harvest")}
    before = tables()
    again = {tuple(r) for r in staging.gateway_job(spark, root, scratch, days[-1:]).collect()}
    assert again == {r for r in first if r[2] == days[-1]} and tables() == before and sum(before.values())


def test_masking_keeps_every_other_value(spark):
    """Made-up payloads: numbers of any length and form, also in and beside masked values, and text that only looks like numbers."""
    rules = spark.createDataFrame([(1, "*", "$.h", "hash", None, True), (2, "*", "$.m", "mask", 3, True)],
                                  "rule_id long, service string, field_path string, action string, keep_last int, active boolean")
    long = "123456789" * 8
    texts = [f'{{"a":{long}.{long},"b":[-0.50,1E5,0],"m":{long},"s":"x 12, \\"7\\": 8 \\\\"}}', '{"h":{"x":1.50},"é":[{"k":-1e-7}]}',
             '{"a":01}', '{1:2}', '{"a":1.}', '{"a":- 1}', '{"a":1}{', '{"a":1,"a":2}', '{"a" : 12 , "b":' + "[1," * 3000 + "1" + "]" * 3000 + "}", '{"a":"' + "9 " * 50_000 + '"}']
    table = spark.createDataFrame([(k, "s", t) for k, t in enumerate(texts)], "k int, service string, payload string")
    found = [r[0] for r in table.orderBy("k").select(mask_payloads(load_rules(rules))).collect()]
    read = lambda text: json.loads(text, parse_int=lambda x: ("number", x), parse_float=lambda x: ("number", x))
    assert read(found[0]) == {**read(texts[0]), "m": "*" * 69 + "789"}
    assert read(found[1])["é"] == read(texts[1])["é"] and len(read(found[1])["h"]) == 64
    assert found[2:8] == [None] * 6
    assert read(found[9]) == read(texts[9])


def test_json_lines_survive_broken_ones(spark, scratch):
    """Made-up lines: whole, blank and broken ones, ids of 64 bits and texts with every kind of character."""
    body = '{"a": "\\u00e9\\n  \\\\ \\"x\\"",\t"n": 1.0}\r\n'
    lines = [json.dumps({"id": 2 ** 63 - 1, "body": body, "extra": 1}), "", "   ", '{"id":5,"body":"x', '{"id":6', "[1]", "7", '{"at":"2022-01-01T00:00:00.123456Z"}',
             json.dumps({"id": None, "body": "é"}, ensure_ascii=False)]
    os.makedirs(f"{scratch}/dt=2022-01-03")
    with open(f"{scratch}/dt=2022-01-03/part-0.txt", "w", encoding="utf-8", newline="") as f:
        f.write("\n".join(lines))
    found = read_json_lines(spark, scratch, "id BIGINT, body STRING, at TIMESTAMP")
    assert found.count() == 3
    day, at = dt.date(2022, 1, 3), 1640995200123456
    assert brute.spark_rows(found) == {(2 ** 63 - 1, body, None, day), (None, None, at, day), (None, "é", None, day)}
