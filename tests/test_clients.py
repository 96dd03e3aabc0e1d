"""Client timelines against plain-Python versions over the same entity rows."""

from __future__ import annotations

import datetime as dt
from collections import defaultdict
from decimal import Decimal

import pytest

from flatlog.operators.timelines import change_periods, join_within_days, last_before
from flatlog.plans import clients
from flatlog.plans.services import services
from flatlog.sources.logs import table_path
from tests import brute
from tests.conftest import data_dir

FOLDERS = ["sf0.01", "odd"]
EPOCH = dt.date(1970, 1, 1)


def entity_rows(folder: str, service: str, *tables: str) -> list[dict]:
    """Rows of entity tables by column name, from the plain version."""
    svc = services()[service]
    messages = brute.read_messages(table_path(data_dir(folder), svc.log))
    out = []
    for table in tables:
        endpoint, spec = svc.table(table)
        out += [dict(zip(spec.output_names(), r)) for r in brute.table_rows(messages, endpoint, spec, endpoint.schema)]
    return out


def rows(df) -> set:
    found = brute.spark_rows(df)
    assert len(found) == df.count()
    return found


@pytest.mark.parametrize("folder", FOLDERS)
def test_rebalances_on_hold(spark, folder):
    states = defaultdict(lambda: defaultdict(list))
    for r in entity_rows(folder, "hold", "resp_post_skp_rebalance_process_set", "resp_get_skp_rebalance_process_set"):
        if r["profileId"] is not None and r["req_resp_ts"] is not None:
            states[r["profileId"]][r["req_resp_ts"]].append((r["holdRebalance"], r["expirationDate"]))
    want = set()
    for r in entity_rows(folder, "rebalance", "rebalancerequest_req"):
        client, at = r["profileId"], r["req_resp_ts"]
        earlier = [] if client is None or at is None else [t for t in states[client] if t <= at]
        if earlier:
            day = EPOCH + dt.timedelta(days=at // 86_400_000_000)
            if any(on and (end is None or end >= day) for on, end in states[client][max(earlier)]):
                want.add((client, r["correlationId"], at, r["processTriggeredBy"], r["runType"], max(earlier)))
    assert want or folder == "odd"
    assert rows(clients.rebalances_on_hold(spark, data_dir(folder))) == want


@pytest.mark.parametrize("folder", FOLDERS)
def test_wash_sale_conflicts(spark, folder):
    buys = defaultdict(set)
    for r in entity_rows(folder, "harvest", "req_historical_trans"):
        if r["tradeType"] == "BUY" and None not in (r["profileId"], r["securityId"], r["tradeDate"]):
            buys[r["profileId"], r["securityId"]].add((r["accountPositionId"], r["tradeDate"], r["tradeStatus"]))
    want = set()
    for r in entity_rows(folder, "harvest", "resp_harvest_opp_sell_trans"):
        security, day = r["sellTransaction_securityId"], r["opportunityDate"]
        for buy in buys[r["profileId"], security] if day else ():
            if abs((buy[1] - day).days) <= 30:
                want.add((r["profileId"], r["harvestOpportunityId"], security, day, r["sellTransaction_washSaleImminent"], *buy))
    assert want
    assert rows(clients.wash_sale_conflicts(spark, data_dir(folder))) == want


def tax_periods(folder: str) -> dict[str, list[tuple]]:
    seen = defaultdict(dict)
    rank = lambda values: tuple((v is not None, v) if v is not None else (False,) for v in values)
    for r in entity_rows(folder, "profile", "resp_create_portfolio", "resp_retrieve_portfolio", "resp_update_portfolio"):
        if r["profileId"] is not None and r["req_resp_ts"] is not None:
            row = r["version"], r["lastUpdatedDateTime"], r["taxBracket"], r["shortTermTaxRate"]
            old = seen[r["profileId"]].get(r["req_resp_ts"])
            seen[r["profileId"]][r["req_resp_ts"]] = row if old is None else max(old, row, key=rank)
    out = {}
    for client, at in seen.items():
        periods = []
        for t in sorted(at):
            if not periods or periods[-1][1:] != at[t][2:]:
                periods.append((t, *at[t][2:]))
        out[client] = [(p[0], n[0] if n else None, *p[1:]) for p, n in zip(periods, [*periods[1:], None])]
    return out


@pytest.mark.parametrize("folder", FOLDERS)
def test_profile_tax_history(spark, folder):
    want = {(client, *p) for client, periods in tax_periods(folder).items() for p in periods}
    assert len(want) > len(tax_periods(folder))
    assert rows(clients.profile_tax_history(spark, data_dir(folder))) == want


@pytest.mark.parametrize("folder", FOLDERS)
def test_harvest_opportunity_value(spark, folder):
    sums = defaultdict(lambda: {"SHORT_TERM": Decimal(0), "LONG_TERM": Decimal(0)})
    for r in entity_rows(folder, "harvest", "resp_tax_lots"):
        if r["term"] in ("SHORT_TERM", "LONG_TERM"):
            sums[r["consumer"], r["dt"], r["harvestOpportunityId"]][r["term"]] += r["gainOrLossAmount"] or 0
    history, want = tax_periods(folder), set()
    for r in entity_rows(folder, "harvest", "resp_harvest_opp_sell_trans"):
        key, at = (r["consumer"], r["dt"], r["harvestOpportunityId"]), r["req_resp_ts"]
        known = [p[2:] for p in history.get(r["profileId"], []) if at is not None and p[0] <= at and (p[1] is None or at < p[1])]
        want.add((*key, r["profileId"], at, sums[key]["SHORT_TERM"], sums[key]["LONG_TERM"], *(known[0] if known else (None, None))))
    assert any(r[-1] is not None for r in want)
    assert rows(clients.harvest_opportunity_value(spark, data_dir(folder))) == want


def test_last_value_over_days_and_instants(spark):
    """A value is carried over days without rows, and counts for rows of the same instant."""
    table = spark.sql("""select * from values ('a', timestamp '2022-01-01 10:00:00', 1, 0), ('a', timestamp '2022-01-05 09:00:00', null, 1),
        ('a', timestamp '2022-01-05 10:00:00', 2, 2), ('a', timestamp '2022-01-05 10:00:00', null, 3), ('a', timestamp '2022-01-09 00:00:00', null, 4),
        ('b', timestamp '2022-01-09 00:00:00', null, 5), ('a', null, null, 6) t(k, at, v, n)""")
    assert {r.n: r.before for r in last_before(table, ["k"], "at", "v").collect()} == {0: None, 1: 1, 2: 1, 3: 2, 4: 2, 5: None, 6: None}


def test_periods_join_up_in_any_order(spark):
    seen = [("a", dt.datetime(2022, 1, day), v) for day, v in [(1, "x"), (2, "x"), (3, None), (5, None), (6, "x"), (7, "y")]]
    want = {("a", 1, 3, "x"), ("a", 3, 6, None), ("a", 6, 7, "x"), ("a", 7, None, "y")}
    for order in (seen, seen[::-1]):
        found = change_periods(spark.createDataFrame(order, "k string, at timestamp, v string"), ["k"], "at", ["v"])
        assert {(r.k, r.valid_from.day, r.valid_to and r.valid_to.day, r.v) for r in found.collect()} == want


def test_days_apart_are_joined_once_and_by_period(spark, capsys):
    dates = [EPOCH + dt.timedelta(days=d) for d in range(-100, 100, 3)]
    left, right = spark.createDataFrame([(1, d) for d in dates], "k int, a date"), spark.createDataFrame([(1, d) for d in dates], "k int, b date")
    pairs = join_within_days(left, right, ["k"], "a", "b", 30)
    found = [(r.a, r.b) for r in pairs.collect()]
    assert len(found) == len(set(found)) and set(found) == {(a, b) for a in dates for b in dates if abs((a - b).days) <= 30}
    pairs.explain()
    assert "_period" in next(line for line in capsys.readouterr().out.splitlines() if "Join" in line)
