"""Recommended trades, body shapes and masking coverage against plain-Python versions."""

from __future__ import annotations

import datetime as dt
import json
import re
from collections import Counter, defaultdict
from decimal import Decimal

import pyarrow.parquet as pq
import pytest

from flatlog.operators.places import place_counts, places
from flatlog.plans import reports, trades
from flatlog.plans.services import services
from flatlog.sources.logs import SERVICE_LOGS, table_path
from tests import brute
from tests.conftest import data_dir
from tests.test_clients import EPOCH, FOLDERS, entity_rows, rows


@pytest.mark.parametrize("folder", FOLDERS)
def test_trade_flows(spark, folder):
    made_up = {r["correlationId"] for r in entity_rows(folder, "rebalance", "rebalancerequest_req") if r["runType"] == "HYPOTHETICAL"} - {None}
    positions = {tuple((k, v) for k, v in r.items() if k != "dt") for r in entity_rows(folder, "rebalance", "positions_resp") if r["req_resp_ts"] is not None}
    positions = [r for r in map(dict, positions) if r["correlationId"] not in made_up]
    day = lambda r: EPOCH + dt.timedelta(days=r["req_resp_ts"] // 86_400_000_000)
    rank = lambda r: (r["req_resp_ts"], r["correlationId"] is not None, r["correlationId"] or "")
    last = {}
    for r in positions:
        last[r["profileId"], day(r)] = max(last.get((r["profileId"], day(r)), (0,)), rank(r))
    flows = defaultdict(lambda: [Decimal(0), Decimal(0), set()])
    for r in positions:
        if r["profileId"] is None or rank(r) == last[r["profileId"], day(r)]:
            flow = flows[day(r), r["securityId"], r["securityIdType"]]
            flow[2].add((r["profileId"], r["correlationId"], r["req_resp_ts"]))
            if None not in (r["recommendedValue"], r["currentValue"]):
                change = r["recommendedValue"] - r["currentValue"]
                flow[change < 0] += abs(change)
    assert flows
    assert rows(trades.rebalance_trade_flows(spark, data_dir(folder))) == {(*k, buy, sell, len(n)) for k, (buy, sell, n) in flows.items()}


def excluded_by_hand(path: str) -> set:
    svc = services()["rebalance"]
    endpoint, _ = svc.table("goals_conf_req")
    out = set()
    for m in brute.read_messages(path):
        body = brute.parse_object(m["body"]) if brute.route_ok(m, endpoint.route) else None
        for goal in (body or {}).get("goals") or []:
            ids = ((goal or {}).get("configuration") or {}).get("accountIdsExcludedFromRecommendations")
            out |= {(m["correlationId"], brute.t_string(goal.get("goalId")), brute.t_string(i)) for i in ids or [] if isinstance(ids, list)}
    return {x for x in out if None not in x}


@pytest.mark.parametrize("folder", FOLDERS)
def test_excluded_account_trades(spark, folder):
    excluded = excluded_by_hand(table_path(data_dir(folder), "rebalance_log"))
    names = ["profileId", "correlationId", "goalId", "accountsId", "positionId", "securityId", "currentValue", "recommendedValue"]
    want = {tuple(r[n] for n in names) for r in entity_rows(folder, "rebalance", "positions_resp")
            if (r["correlationId"], r["goalId"], r["accountsId"]) in excluded and None not in (r["currentValue"], r["recommendedValue"])
            and r["currentValue"] != r["recommendedValue"]}
    assert want or folder == "odd"
    assert rows(trades.excluded_account_trades(spark, data_dir(folder))) == want


def test_exclusions_hold_for_their_goal_and_call(spark, scratch):
    """Made-up calls: ids are compared as exact text, and integers give their digits."""
    route = services()["rebalance"].table("goals_conf_req")[0].route
    uri = "https://" + re.sub(r"[\\$]|^\.\*", "", route.pattern)
    asked = {"goals": [{"goalId": "g1", "configuration": {"accountIdsExcludedFromRecommendations": [7, "08", None]}}, {"goalId": "g2"}]}
    account = lambda i: {"accountId": i, "positions": [{"positionId": "p", "currentValue": 1, "recommendedValue": 2}, {"positionId": "q", "currentValue": 3, "recommendedValue": "3.00"}]}
    told = {"goals": [{"goalId": g, "accounts": [account(i) for i in ("7", "8", "08", None)]} for g in ("g1", "g2")]}
    log = spark.read.parquet(table_path(data_dir("sf0.01"), "rebalance_log"))
    messages = [("c1", "request", asked, 1), ("c1", "request", asked, 2), ("c1", "response", told, 1), ("c1", "response", told, 3), ("c2", "response", told, 1)]
    values = [{"correlationId": c, "direction": d, "body": json.dumps(body), "uri": uri, "httpMethod": "POST", "consumer": "pas", "record_id": n,
               "dt": dt.date(2022, 3, day)} for n, (c, d, body, day) in enumerate(messages)]
    spark.createDataFrame([tuple(v.get(c) for c in log.columns) for v in values], log.schema).write.parquet(f"{scratch}/rebalance_log.parquet")
    found = trades.excluded_account_trades(spark, scratch).collect()
    assert sorted((r.correlationId, r.goalId, r.accountId, r.positionId) for r in found) == [("c1", "g1", "08", "p"), ("c1", "g1", "7", "p")]


def walked(value, path: str = "$"):
    """Paths and types of a document that was read with decimals for all numbers but integers."""
    kind = next(name for types, name in [(dict, "object"), (list, "array"), (str, "string"), (bool, "boolean"), (type(None), "null"), (int, "integer"),
                                         (Decimal, "decimal")] if isinstance(value, types))
    yield path, kind
    for name, inner in value.items() if kind == "object" else [("[*]", x) for x in value] if kind == "array" else ():
        yield from walked(inner, path + name if kind == "array" else f"{path}.{name}")


@pytest.mark.parametrize("folder", FOLDERS)
def test_body_schemas(spark, folder):
    root = data_dir(folder)
    routes, want = pq.read_table(table_path(root, "endpoint_routes")).to_pylist(), defaultdict(set)
    for service in SERVICE_LOGS:
        own = [r for r in routes if r["service"] == service]
        for m in brute.read_messages(table_path(root, services()[service].log)):
            ids = [r["route_id"] for r in own if (r["consumer"], r["direction"]) == (m["consumer"], m["direction"]) and r["http_method"] in (None, m["httpMethod"])
                   and r["valid_from"] <= m["dt"] <= r["valid_to"] and m["uri"] is not None and re.search(r["uri_pattern"], m["uri"])]
            body = brute.parse_object(m["body"]) if ids else None
            for place in set(walked(body)) if body is not None else ():
                for i in ids:
                    want[i, *place].add((m["record_id"], m["dt"]))
    found = rows(reports.discover_body_schemas(spark, root))
    assert found == {(*k, len({i for i, _ in v}), min(d for _, d in v), max(d for _, d in v)) for k, v in want.items()}


@pytest.mark.parametrize("folder", FOLDERS)
def test_masking_coverage(spark, folder):
    root = data_dir(folder)
    rules = [(r["service"], re.sub("^headers.*", lambda m: m[0].lower(), r["field_path"].strip(), flags=re.I), r["action"].strip().lower())
             for r in pq.read_table(table_path(root, "mask_rules")).to_pylist() if r["active"]]
    records = defaultdict(set)
    for r in pq.read_table(table_path(root, "gateway_raw")).to_pylist():
        body = brute.parse_object(r["payload"])
        held = {p for p, kind in walked(body) if kind not in ("object", "array", "null")} if body is not None else set()
        for p in held | {f"headers.{h['name'].lower()}" for h in r["headers"] if h and None not in (h["name"], h["value"])}:
            records[r["service"], p].add(r["record_id"])
    want = set()
    for (service, path), ids in records.items():
        actions = {a for s, p, a in rules if s in ("*", service) and (path == p or path.startswith((f"{p}.", f"{p}[")))}
        want.add((service, path, len(ids), next((a for a in ("redact", "hash", "mask") if a in actions), None)))
    assert {None, "hash"} <= {r[3] for r in want}
    assert rows(reports.masking_coverage(spark, root)) == want


def test_places_of_odd_texts():
    assert places('{"a":[1,1.0,1e2,"1",{}],"b":[]}') == {("$", "object"), ("$.a", "array"), ("$.b", "array"), ("$.a[*]", "integer"), ("$.a[*]", "decimal"),
                                                        ("$.a[*]", "string"), ("$.a[*]", "object")}
    assert places('{"n":' + "9" * 5000 + "}") == {("$", "object"), ("$.n", "integer")}
    for text in (None, "", "[1]", '{"a":1,"a":2}', '{"a":NaN}', '{"a":1} x', '{"a":' + "[" * 200_000):
        assert places(text) == set()


def test_places_are_counted_before_they_leave_a_task(spark):
    """Made-up bodies: the rows to be grouped grow with the places, not with the messages."""
    rows = spark.range(3000, numPartitions=2).selectExpr("array(1L, id % 2) routes", "nullif(id, 5) id", "date_add(date '2022-01-01', cast(id % 7 as int)) dt",
                                                         """concat('{"a":[', id, ',1.5]}') body""")
    found = place_counts(rows, "body", "routes", "dt", "id").collect()
    assert len(found) <= 2 * 2 * 4
    total = Counter()
    for r in found:
        total[tuple(r.routes), r.path, r.value_type] += r.n
    assert total == {((1, k), *place): 1500 - k for k in (0, 1) for place in places('{"a":[1,1.5]}')}
    assert {r["first"] for r in found} == {dt.date(2022, 1, 1)} and {r["last"] for r in found} == {dt.date(2022, 1, 7)}
