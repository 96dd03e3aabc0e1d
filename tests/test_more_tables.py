"""Tables over several endpoints or with merged arrays, and error counts, against plain-Python versions."""

from __future__ import annotations

import dataclasses
from collections import defaultdict

import pytest

from flatlog.functions.json import parse_failed
from flatlog.operators.normalize import ENVELOPE, Key
from flatlog.plans import entities, reports
from flatlog.plans.services import harvest, profile, rebalance, services
from flatlog.sources.logs import SERVICE_LOGS, table_path
from tests import brute
from tests.conftest import data_dir

FOLDERS = ["sf0.01", "odd"]


def same(found: set, want: set) -> None:
    assert want and found == want, f"missing {sorted(want - found, key=str)[:2]} extra {sorted(found - want, key=str)[:2]}"


@pytest.mark.parametrize("folder", FOLDERS)
@pytest.mark.parametrize("query,service,spec,route", [
    (entities.profile_accounts, "profile", profile.ACCOUNTS, None),
    (entities.profile_alternate_securities, "profile", profile.ALTERNATE_SECURITIES, None),
    (entities.rebalance_fee_invoices, "rebalance", rebalance.FEE_INVOICES, "req_calculate"),
])
def test_table_over_endpoints(spark, folder, query, service, spec, route):
    svc = services()[service]
    messages = brute.read_messages(table_path(data_dir(folder), svc.log))
    want = set()
    for endpoint in svc.endpoints:
        if route in (None, endpoint.route.name):
            want |= brute.table_rows(messages, endpoint, spec, endpoint.schema)
    df = query(spark, data_dir(folder))
    assert df.columns == spec.output_names()
    found = brute.spark_rows(df)
    assert df.count() == len(found)
    same(found, want)


@pytest.mark.parametrize("folder", FOLDERS)
def test_share_classes_keep_parents_without_alternates(spark, folder):
    svc = services()["harvest"]
    messages = [m for m in brute.read_messages(table_path(data_dir(folder), svc.log)) if brute.parse_object(m["body"]) is not None]
    own, want = [c.name for c in harvest.SELL_ALTERNATES.columns], set()
    for side, table in (("sell", harvest.SELL_ALTERNATES), ("buy", harvest.BUY_ALTERNATES)):
        endpoint, _ = svc.table(table.name)
        spec = dataclasses.replace(table, envelope=ENVELOPE + ("record_id",), gate=None, key=Key("harvestOpportunityId", "opp", ("record_id",)))
        for row in brute.table_rows(messages, endpoint, spec, endpoint.schema):
            named = {**dict(zip(spec.output_names(), row)), "side": side}
            want.add(tuple(named[c] for c in (*ENVELOPE, "side", "harvestOpportunityId", *own)))
    assert any(r[-5:] == (None,) * 5 for r in want)
    same(brute.spark_rows(entities.harvest_share_classes(spark, data_dir(folder))), want)


@pytest.mark.parametrize("folder", FOLDERS)
def test_service_errors(spark, folder):
    found = defaultdict(set)
    for service, log in SERVICE_LOGS.items():
        for m in brute.read_messages(table_path(data_dir(folder), log)):
            if m["direction"] == "response" and (m["httpStatus"] or 0) >= 400:
                errors = (brute.parse_object(m["body"]) or {}).get("errors")
                codes = {brute.t_string(e.get("code")) for e in errors if isinstance(e, dict)} if isinstance(errors, list) else set()
                for code in codes - {None} or {None}:
                    found[service, m["dt"], m["httpStatus"], code].add(m["record_id"])
    same(brute.spark_rows(reports.service_errors(spark, data_dir(folder))), {(*k, len(v)) for k, v in found.items()})


def test_text_after_an_object_is_rejected_whatever_it_says(spark):
    texts = ['{"a":1},11]', '{"a":1},"x"]', '{"a":1}]', '{"a":1} ', '{"a":1},12],[1']
    table = spark.createDataFrame([(t,) for t in texts], "body string")
    assert [r[0] for r in table.select(parse_failed("body")).collect()] == [True, True, True, False, True]
