"""Views of single messages, job reports and the evaluation stream against plain-Python versions."""

from __future__ import annotations

import datetime as dt
from collections import Counter

import pytest

from flatlog.functions.json import parse_body
from flatlog.plans import staging, views
from flatlog.plans.services import body_schema, harvest, profile, rebalance, services
from flatlog.sources.logs import table_path
from flatlog.streaming import tables as streams
from tests import brute
from tests.conftest import data_dir

FOLDERS = ["sf0.01", "odd"]


def plain(v):
    """Nested rows and arrays as tuples, timestamps as microseconds."""
    if isinstance(v, dict):
        v = tuple(v.values())
    if isinstance(v, (list, tuple)):
        return tuple(map(plain, v))
    return round(v.timestamp() * 1_000_000) if isinstance(v, dt.datetime) else v


def same(df, want: list[dict]) -> None:
    found = Counter(tuple(plain(v) for v in r) for r in df.collect())
    expected = Counter(tuple(plain(r[c]) for c in df.columns) for r in want)
    assert want and found == expected, f"missing {list(expected - found)[:1]} extra {list(found - expected)[:1]}"


def routed(folder: str, log: str, *routes) -> list[dict]:
    return [m for m in brute.read_messages(table_path(data_dir(folder), log)) if any(brute.route_ok(m, r, dated=False) for r in routes)]


def elements(parent, name: str, dtype) -> list:
    """Typed elements of an array; one null where it has none."""
    return (None if not isinstance(parent, dict) else brute.typed(parent.get(name), dtype[name].dataType)) or [None]


def goals(folder: str, route, ddl: str) -> list[tuple[dict, dict]]:
    schema = body_schema(ddl)
    return [(m, g or {}) for m in routed(folder, "rebalance_log", route) for g in elements(brute.parse_object(m["body"]), "goals", schema)]


def prefixed(name: str, value: dict | None, dtype) -> dict:
    return {f"{name}_{f}": (value or {}).get(f) for f in dtype.fieldNames()}


@pytest.mark.parametrize("folder", FOLDERS)
def test_flattened_structs(spark, folder):
    goal = body_schema(rebalance.REQUEST_DDL)["goals"].dataType.elementType
    settings = goal["configuration"].dataType
    statement = settings["withdrawalStatement"].dataType
    requests = goals(folder, rebalance.request_route(), rebalance.REQUEST_DDL)
    ids = lambda m, g: {"record_id": m["record_id"], "dt": m["dt"], "goalId": g.get("goalId")}
    same(views.flatten_struct_view(spark, data_dir(folder)),
         [{**ids(m, g), **{f: (g.get("configuration") or {}).get(f) for f in settings.fieldNames()}} for m, g in requests])
    want = []
    for m, g in requests:
        found = (g.get("configuration") or {}).get("withdrawalStatement") or {}
        want.append({**ids(m, g), **prefixed("withdrawalStatement", found, statement), **prefixed("withdrawalStatement_amount", found.get("amount"), statement["amount"].dataType)})
    same(views.flatten_prefixed(spark, data_dir(folder)), want)

    account = body_schema(rebalance.RESPONSE_DDL)["goals"].dataType.elementType["accounts"].dataType.elementType
    want = []
    for m, g in goals(folder, rebalance.response_route(), rebalance.RESPONSE_DDL):
        for a in g.get("accounts") or [None]:
            cash = {k: v for name in ("cashPosition", "CashInPosition") for k, v in prefixed(name, (a or {}).get(name), account[name].dataType).items()}
            want.append({**ids(m, g), "accountId": (a or {}).get("accountId"), **cash})
    same(views.flatten_many(spark, data_dir(folder)), want)


@pytest.mark.parametrize("folder", FOLDERS)
def test_exploded_child_of_distinct_parents(spark, folder):
    schema, parents = body_schema(harvest.REQUEST_DDL), {}
    for m in routed(folder, "harvest_log", harvest.request_route()):
        doc = brute.parse_object(m["body"])
        found = None if doc is None else brute.typed(doc.get("financialSecurities"), schema["financialSecurities"].dataType)
        envelope = {c: m[c] for c in views.ENVELOPE}
        parents[plain(envelope), plain(found)] = envelope, found
    own = {"accountPositionId", "costBasisMethod", "securityId", "securityIdType"}
    same(views.explode_child(spark, data_dir(folder)), [{**e, **{c: (x or {}).get(c) for c in own}} for e, found in parents.values() for x in found or [None]])


@pytest.mark.parametrize("folder", FOLDERS)
def test_parsed_bodies(spark, folder):
    schema, want = body_schema(profile.BODY_DDL), []
    for m in routed(folder, "profile_log", *profile.routes()):
        doc = brute.parse_object(m["body"])
        body = {f.name: brute.typed((doc or {}).get(f.name), f.dataType) for f in schema.fields}
        want.append({**body, "body_profileId": body["profileId"], **{k: v for k, v in m.items() if k != "body"}, "parse_failed": m["body"] is not None and doc is None})
    same(views.parse_body_view(spark, data_dir(folder)), want)


def table_counts(folder: str, service: str) -> Counter:
    """Rows of every table of a service per stored name and day, from the plain version."""
    svc, out = services()[service], Counter()
    messages = [m for m in brute.read_messages(table_path(data_dir(folder), svc.log)) if m["consumer"] in svc.consumers and m["direction"] in svc.directions]
    for row in {tuple(m[c] for c in (*svc.base_columns, "consumer", "dt")) for m in messages if svc.valid_from <= m["dt"] <= svc.valid_to}:
        out[f"{row[-2]}_base", row[-1]] += 1
    for endpoint in svc.endpoints:
        for spec in endpoint.tables:
            for row in brute.table_rows(messages, endpoint, spec, endpoint.schema):
                out[f"{row[0]}_{spec.name}", row[1]] += 1
    return out


def reported(df) -> dict:
    return {(r.table_name, r.dt): r.row_count for r in df.collect() if r.row_count}


@pytest.mark.parametrize("folder", FOLDERS)
def test_rerun_without_rows_and_evaluation_stream(spark, folder):
    for query, service, table, gone in ((staging.write_table_rerun, "harvest", "req_financial_securities", staging.RERUN_DAYS),
                                        (streams.stream_hold_evaluations, "hold", "resp_get_skp_profile_process_set", [])):
        svc = services()[service]
        endpoint, spec = svc.table(table)
        want = brute.table_rows(brute.read_messages(table_path(data_dir(folder), svc.log)), endpoint, spec, endpoint.schema)
        df = query(spark, data_dir(folder))
        found = brute.spark_rows(df)
        assert found == {r for r in want if r[1] not in gone} and df.count() == len(found)


def test_whole_numbers_and_dates_in_other_fields(spark):
    """Made-up body: a number with a zero fraction where text belongs, a date where a timestamp does."""
    schema = body_schema("s STRING, t TIMESTAMP")
    table = spark.createDataFrame([('{"s":500.0,"t":"2022-01-05"}',), ('{"s":500.5,"t":"2022-13-05"}',)], "body string")
    found = table.select(views.finish(parse_body("body", schema), schema).alias("b")).select("b.s", "b.t")
    assert brute.spark_rows(found) == {("500", 1641340800000000), (None, None)}
