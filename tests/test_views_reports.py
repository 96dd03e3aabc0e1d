"""View queries and reports against brute-force versions computed in Python."""

from __future__ import annotations

import datetime as dt
import hashlib
import json
import re
from collections import Counter

import pyarrow.parquet as pq
import pytest
from pyspark.sql import types as T

from flatlog.plans import reports, state, staging, views
from flatlog.plans.services import services
from flatlog.sources.logs import table_path
from tests import brute
from tests.conftest import data_dir
from tests.sqlcheck import spark_multiset

TLC = r".*example\.com/tax-loss-harvesting-calculator$"
EVALUATE = r".*example\.com/profiles/.*/evaluate$"
HOLD = r".*example\.com/clients/rebalance-hold$"
FOLDERS = ["sf0.01", "odd"]


def messages(folder, log):
    return brute.read_messages(table_path(data_dir(folder), log))


def matches(m, direction=None, method=None, pattern=None):
    if direction and m["direction"] != direction:
        return False
    if method and m["httpMethod"] != method:
        return False
    return pattern is None or (m["uri"] is not None and re.search(pattern, m["uri"]) is not None)


def evaluate_ddl():
    return T.StructType.fromDDL(
        "details ARRAY<STRUCT<applicationCode STRING, message STRING>>, "
        "eligiblePortfolioManagementTriggers ARRAY<STRING>, skipClient BOOLEAN"
    )


def details_of(m, schema):
    doc = brute.parse_object(m["body"])
    return None if doc is None else brute.typed(doc.get("details"), schema["details"].dataType)


@pytest.mark.parametrize("folder", FOLDERS)
def test_explode_views(spark, folder):
    schema = evaluate_ddl()
    want_plain, want_pos = Counter(), Counter()
    for m in messages(folder, "hold_log"):
        if not matches(m, "response", "GET", EVALUATE):
            continue
        details = details_of(m, schema)
        items = list(enumerate(details)) if details else [(None, None)]
        for i, d in items:
            code = d["applicationCode"] if d else None
            msg = d["message"] if d else None
            want_plain[(m["record_id"], m["dt"], code, msg)] += 1
            want_pos[(m["record_id"], m["dt"], i, code, msg)] += 1
    root = data_dir(folder)
    assert spark_multiset(views.explode_records(spark, root)) == want_plain
    assert spark_multiset(views.explode_with_position(spark, root)) == want_pos


@pytest.mark.parametrize("folder", FOLDERS)
def test_columns_to_json_and_distinct_projection(spark, folder):
    schema = evaluate_ddl()
    want_json, want_distinct = Counter(), set()
    for m in messages(folder, "hold_log"):
        if not matches(m, "response", "GET", EVALUATE):
            continue
        doc = brute.parse_object(m["body"]) or {}
        details = brute.typed(doc.get("details"), schema["details"].dataType)
        trig = brute.typed(doc.get("eligiblePortfolioManagementTriggers"), schema["eligiblePortfolioManagementTriggers"].dataType)
        want_json[(m["record_id"], m["dt"], json.dumps(details), json.dumps(trig))] += 1
        env = tuple(m[c] for c in ("consumer", "dt", "profileId", "correlationId", "sessionId", "consumerId", "req_resp_ts"))
        flat = None if details is None else tuple(
            None if d is None else (d["applicationCode"], d["message"]) for d in details
        )
        want_distinct.add(env + (flat,))
    root = data_dir(folder)
    got = Counter()
    for r in views.columns_to_json(spark, root).collect():
        norm = [json.dumps(None if v is None else json.loads(v)) for v in (r[2], r[3])]
        got[(r[0], r[1], *norm)] += 1
    assert got == want_json
    got_d = spark_multiset(views.distinct_projection(spark, root))
    assert max(got_d.values()) == 1
    assert set(got_d) == want_distinct


@pytest.mark.parametrize("folder", FOLDERS)
def test_element_key_and_dates(spark, folder):
    want_keys, want_dates = set(), set()
    for m in messages(folder, "harvest_log"):
        if not matches(m, "response", None, TLC):
            continue
        doc = brute.parse_object(m["body"])
        opps = doc.get("harvestOpportunities") if doc else None
        if not isinstance(opps, list):
            continue
        for i, o in enumerate(opps):
            k = brute.key(m["correlationId"], None if m["req_resp_ts"] is None else m["req_resp_ts"] // 1000, i)
            want_keys.add((m["correlationId"], m["req_resp_ts"], i, k))
            want_dates.add((k, brute.date_from_parts(o.get("opportunityDate") if isinstance(o, dict) else None)))
    root = data_dir(folder)
    assert set(spark_multiset(views.element_key(spark, root))) == want_keys
    assert set(spark_multiset(views.date_from_parts(spark, root))) == want_dates


@pytest.mark.parametrize("folder", FOLDERS)
def test_coerce_fields_and_keep_any_present(spark, folder):
    hold_resp = T.StructType.fromDDL("holdRebalance BOOLEAN, lastUpdatedBy STRING, expirationDate DATE, lastUpdated TIMESTAMP")
    want_c, want_k = Counter(), Counter()
    for m in messages(folder, "hold_log"):
        body = m["body"]
        doc = brute.parse_object(body)
        if matches(m, "response", None, HOLD):
            vals = tuple(brute.typed((doc or {}).get(f.name), f.dataType) for f in hold_resp.fields)
            want_c[(m["record_id"], m["dt"], *vals, body is not None and doc is None)] += 1
        if matches(m, "request", "POST", HOLD):
            hr = brute.t_bool((doc or {}).get("holdRebalance"))
            by = brute.t_string((doc or {}).get("lastUpdatedBy"))
            if hr is not None or by is not None:
                want_k[(m["record_id"], m["dt"], hr, by)] += 1
    root = data_dir(folder)
    assert spark_multiset(views.coerce_fields(spark, root)) == want_c
    assert spark_multiset(views.keep_any_present(spark, root)) == want_k


@pytest.mark.parametrize("folder", FOLDERS)
def test_resolve_identity(spark, folder):
    want = set()
    for m in messages(folder, "harvest_log"):
        doc = brute.parse_object(m["body"])
        uid = brute.t_string(doc.get("clientUid")) if doc else None
        want.add((m["record_id"], m["dt"], uid if uid is not None else m["profileId"]))
    assert set(spark_multiset(views.resolve_identity(spark, data_dir(folder)))) == want


@pytest.mark.parametrize("folder", FOLDERS)
def test_versioned_parse(spark, folder):
    want = Counter()
    for m in messages(folder, "rebalance_log"):
        if not matches(m, "request", "POST", r".*example\.com/calculate$"):
            continue
        if dt.date(2022, 1, 21) <= m["dt"] <= dt.date(2022, 2, 27):
            version = 1
        elif m["dt"] >= dt.date(2022, 2, 28):
            version = 2
        else:
            continue
        doc = brute.parse_object(m["body"]) or {}
        user = brute.t_string(doc.get("rebalanceRequestedUserId")) if version == 2 else None
        want[(m["record_id"], m["dt"], version, brute.t_string(doc.get("processType")),
              brute.t_string(doc.get("runType")), user)] += 1
    assert spark_multiset(views.versioned_parse(spark, data_dir(folder))) == want


@pytest.mark.parametrize("folder", FOLDERS)
def test_body_reports(spark, folder):
    want_counts, want_bad, want_drift = Counter(), set(), {}
    declared = {"request": {"clientUid", "financialSecurities", "historicalTransactions", "realizedTaxLots"},
                "response": {"aggregateMinimumHarvestableMarketValue", "clientUid", "harvestOpportunities"}}
    for service, log in (("profile", "profile_log"), ("harvest", "harvest_log"),
                         ("rebalance", "rebalance_log"), ("hold", "hold_log")):
        for m in messages(folder, log):
            if m["body"] is None:
                continue
            key = (service, m["consumer"], m["direction"], m["dt"])
            failed = brute.parse_object(m["body"]) is None
            c = want_counts.get(key, (0, 0))
            want_counts[key] = (c[0] + 1, c[1] + int(failed))
    for m in messages(folder, "harvest_log"):
        if not matches(m, None, None, TLC):
            continue
        kind = failure_kind(m["body"])
        if kind:
            want_bad.add((m["record_id"], m["dt"], m["consumer"], m["direction"], kind))
        doc = brute.parse_object(m["body"])
        if doc is not None:
            for field in doc:
                if field not in declared.get(m["direction"], set()):
                    ids, lo, hi = want_drift.get((m["direction"], field), (set(), m["dt"], m["dt"]))
                    ids.add(m["record_id"])
                    want_drift[(m["direction"], field)] = (ids, min(lo, m["dt"]), max(hi, m["dt"]))
    root = data_dir(folder)
    got = {(r[0], r[1], r[2], r[3]): (r[4], r[5]) for r in reports.parse_failure_counts(spark, root).collect()}
    assert got == want_counts
    assert set(spark_multiset(reports.quarantine_bad_bodies(spark, root))) == want_bad
    drift = {(d, f): (len(ids), lo, hi) for (d, f), (ids, lo, hi) in want_drift.items()}
    assert {(r[0], r[1]): (r[2], r[3], r[4]) for r in reports.schema_drift_report(spark, root).collect()} == drift


def failure_kind(body):
    if body is None:
        return "null"
    if body.strip() == "":
        return "empty"
    try:
        doc = json.loads(body, object_pairs_hook=brute._pairs)
    except brute.DuplicateKey:
        return "duplicate_key"
    except ValueError:
        return "invalid"
    return None if isinstance(doc, dict) else "not_object"


@pytest.mark.parametrize("folder", FOLDERS)
def test_orphans_and_hold_state(spark, folder):
    root = data_dir(folder)
    svc = services()["harvest"]
    msgs = messages(folder, "harvest_log")
    ep, opp_spec = svc.table("resp_harvest_opp_sell_trans")
    names = opp_spec.output_names()
    parents = {(r[names.index("consumer")], r[names.index("dt")], r[names.index("harvestOpportunityId")])
               for r in brute.table_rows(msgs, ep, opp_spec, ep.schema)}
    want = Counter()
    for display, stored in reports.HARVEST_CHILDREN.items():
        cep, spec = svc.table(stored)
        cn = spec.output_names()
        for r in brute.table_rows(msgs, cep, spec, cep.schema):
            k = (r[cn.index("consumer")], r[cn.index("dt")], r[cn.index("harvestOpportunityId")])
            if k not in parents:
                want[(display, k[0], k[1])] += 1
    got = {(r[0], r[1], r[2]): r[3] for r in reports.harvest_orphan_children(spark, root).collect()}
    assert got == dict(want)

    hold = services()["hold"]
    best = {}
    for table in ("resp_post_skp_rebalance_process_set", "resp_get_skp_rebalance_process_set"):
        hep, hspec = hold.table(table)
        for m in messages(folder, "hold_log"):
            rows = brute.table_rows([m], hep, hspec, hep.schema)
            for r in rows:
                row = dict(zip(hspec.output_names(), r))
                if row["profileId"] is None:
                    continue
                rank = (row["lastUpdated"], -1 if m["req_resp_ts"] is None else m["req_resp_ts"], m["record_id"],
                        -m["dt"].toordinal())
                key = (row["consumer"], row["profileId"])
                if key not in best or rank > best[key][0]:
                    best[key] = (rank, (row["holdRebalance"], row["lastUpdatedBy"], row["expirationDate"],
                                        row["lastUpdated"], m["dt"]))
    want_state = {k + v[1] for k, v in best.items()}
    assert set(spark_multiset(state.hold_state_upsert(spark, root))) == want_state


@pytest.mark.parametrize("folder", ["sf0.01"])
def test_approximate_reports_are_within_bounds(spark, folder):
    root = data_dir(folder)
    exact_profiles, sizes = {}, {}
    for service, log in (("profile", "profile_log"), ("harvest", "harvest_log"),
                         ("rebalance", "rebalance_log"), ("hold", "hold_log")):
        for m in messages(folder, log):
            if m["profileId"] is not None:
                exact_profiles.setdefault((service, m["dt"]), set()).add(m["profileId"])
            if m["body"] is not None:
                sizes.setdefault((service, m["direction"]), []).append(len(m["body"]))
    for r in reports.approx_distinct_profiles(spark, root).collect():
        exact = len(exact_profiles[(r[0], r[1])])
        assert abs(r[2] - exact) <= 0.05 * exact
    for r in reports.approx_body_size_quantiles(spark, root).collect():
        s = sorted(sizes[(r[0], r[1])])
        assert r[2] == len(s)
        for q, v in zip((0.5, 0.9, 0.99), (r[3], r[4], r[5])):
            lo, hi = s.index(v), len(s) - 1 - s[::-1].index(v)
            target = q * len(s)
            assert lo - 0.01 * len(s) - 1 <= target <= hi + 0.01 * len(s) + 1


def masked_by_hand(value, path: str, action: str, keep: int):
    """``value`` with one rule applied, for documents whose masked values are strings or objects."""
    head, _, rest = path.partition(".")
    if head.endswith("[*]"):
        if isinstance(value, dict) and isinstance(value.get(head[:-3]), list):
            value[head[:-3]] = [masked_by_hand(x, rest, action, keep) for x in value[head[:-3]]]
    elif isinstance(value, dict) and value.get(head) is not None:
        old = value[head]
        if rest:
            value[head] = masked_by_hand(old, rest, action, keep)
        elif action == "redact":
            value[head] = None
        else:
            text = old if isinstance(old, str) else json.dumps(old, separators=(",", ":"))
            shown = text[max(len(text) - keep, 0):] if keep else ""
            value[head] = hashlib.sha256(text.encode()).hexdigest() if action == "hash" else "*" * (len(text) - len(shown)) + shown
    return value


def masked_by_plain_rules(root: str) -> list[tuple]:
    """Each raw record with its masked payload, as a document, and its masked headers."""
    rules = [r for r in pq.read_table(table_path(root, "mask_rules")).to_pylist() if r["active"]]
    strength = ["mask", "hash", "redact"]
    out = []
    for r in pq.read_table(table_path(root, "gateway_raw")).to_pylist():
        doc, headers, own = brute.parse_object(r["payload"]), r["headers"], {}
        for rule in rules:
            action, path = rule["action"].lower(), rule["field_path"]
            if rule["service"] in ("*", r["service"]) and strength.index(action) >= strength.index(own.get(path, ("mask", 0))[0]):
                own[path] = (action, rule["keep_last"] or 0)
        for path, (action, keep) in own.items():
            if path.startswith("headers."):
                headers = headers and [h | {"value": None} if h["name"].lower() == path[8:] else h for h in headers]
            elif doc is not None:
                doc = masked_by_hand(doc, path[2:], action, keep)
        out.append((r, doc, headers))
    return out


@pytest.mark.parametrize("folder", FOLDERS)
def test_masking(spark, scratch, folder):
    root = data_dir(folder)
    want = [(r["record_id"], r["service"], r["dt"], plain(doc), repr(headers)) for r, doc, headers in masked_by_plain_rules(root)]
    got = [(r["record_id"], r["service"], r["dt"], plain(r["payload"] and json.loads(r["payload"])), repr(r["headers"] and [h.asDict() for h in r["headers"]]))
           for r in staging.mask_gateway(spark, root, f"{scratch}/masked").collect()]
    assert sorted(got, key=repr) == sorted(want, key=repr)


def plain(document) -> str:
    """Text that is equal for equal JSON values: 2 and 2.0 are the same number."""
    return json.dumps(json.loads(json.dumps(document, default=float), parse_int=float), sort_keys=True)


def test_masking_of_odd_payloads(spark):
    """Made-up payloads: text that is no JSON, a lone surrogate, arrays in the way, a rule inside another's value."""
    rules = spark.createDataFrame([(1, "*", "$.a[*].b", "HASH", None, True), (2, "s", "$.c", "mask", 2, True), (3, "*", "$.c", "mask", None, False),
                                   (4, "*", "$.d.e", "mask", 1, True), (5, "s", "$.d", "redact", None, True)],
                                  "rule_id long, service string, field_path string, action string, keep_last int, active boolean")
    rows = {'{"b":NaN}': None, '{"a":1} x': None, "[1]": None, "": None, None: None, '{"a":[{"b":"\\ud800"},3,{"b":null}]}': ...,
            '{"c":12345,"d":{"e":"xyz"}}': {"c": "***45", "d": None}, '{"a":{"b":"x"},"c":"1"}': {"a": {"b": "x"}, "c": "1"}}
    raw = spark.createDataFrame([(k, "s", dt.date(2022, 1, 1), p, None) for k, p in enumerate(rows)],
                                "record_id long, service string, dt date, payload string, headers array<struct<name:string,value:string>>")
    for r, want in zip(sorted(staging.mask_records(raw, rules).collect()), rows.values()):
        found = r["payload"] and json.loads(r["payload"])
        if want is ...:
            assert len(found["a"][0]["b"]) == 64 and found["a"][1:] == [3, {"b": None}]
        else:
            assert found == want


@pytest.mark.parametrize("folder", FOLDERS)
def test_versioned_transform(spark, folder):
    svc = views.versioned_goals_service()
    names = svc.table("goals_resp")[1].output_names()
    want = set()
    msgs = messages(folder, "rebalance_log")
    for ep, spec in svc.table_versions("goals_resp"):
        own = spec.output_names()
        for r in brute.table_rows(msgs, ep, spec, ep.schema):
            row = dict(zip(own, r))
            want.add(tuple(row.get(n) for n in names))
    got = spark_multiset(views.versioned_transform(spark, data_dir(folder)))
    assert max(got.values()) == 1 and set(got) == want


@pytest.mark.parametrize("folder", FOLDERS)
def test_select_output_and_parse_by_example(spark, folder):
    schema = evaluate_ddl()
    want_sel, want_ex = set(), Counter()
    for m in messages(folder, "hold_log"):
        doc = brute.parse_object(m["body"])
        if matches(m, "response", "GET", HOLD):
            hr = brute.t_bool((doc or {}).get("holdRebalance"))
            if brute.t_timestamp((doc or {}).get("lastUpdated")) is not None:
                want_sel.add((m["profileId"], m["dt"], hr))
        if matches(m, "response", "GET", EVALUATE):
            vals = tuple(brute._hashable(brute.typed((doc or {}).get(f.name), f.dataType)) for f in schema.fields)
            want_ex[(m["record_id"], m["dt"], *vals, m["body"] is not None and doc is None)] += 1
    root = data_dir(folder)
    got_sel = spark_multiset(views.select_output(spark, root))
    assert max(got_sel.values(), default=1) == 1 and set(got_sel) == want_sel
    got_ex = Counter()
    for r in views.parse_by_example(spark, root).collect():
        details = None if r[2] is None else tuple(None if d is None else (("applicationCode", d[0]), ("message", d[1])) for d in r[2])
        trig = None if r[3] is None else tuple(r[3])
        got_ex[(r[0], r[1], details, trig, r[4], r[5])] += 1
    assert got_ex == want_ex
