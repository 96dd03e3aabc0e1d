"""Plan shape: work stays in the JVM, filters reach the scan, one generator
per array level, configuration tables are broadcast."""

from __future__ import annotations

import pytest

from flatlog.plans import entities, reports
from flatlog.plans.services import services
from tests.conftest import data_dir

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "FlatMapGroupsInPandas", "PythonUDF")


def plan_text(df, capsys) -> str:
    df.explain(mode="formatted")
    return capsys.readouterr().out


@pytest.mark.parametrize(
    "fn,levels",
    [
        (entities.harvest_buy_alternates, 3),
        (entities.rebalance_positions, 3),
        (entities.harvest_unrealized_lots, 2),
        (entities.profile_resp_update_goals, 1),
        (entities.hold_set, 0),
    ],
)
def test_entity_plan(spark, capsys, fn, levels):
    text = plan_text(fn(spark, data_dir("sf0.001")), capsys)
    assert not any(node in text for node in PYTHON_NODES)
    generates = sum(1 for line in text.splitlines() if line.lstrip("+- :").startswith("Generate"))
    assert generates == levels
    assert "PushedFilters: [" in text and "EqualTo(direction," in text


def test_job_scan_is_pruned_to_requested_days(spark, capsys):
    import datetime as dt

    from flatlog.sources.logs import read_table

    svc = services()["hold"]
    log = read_table(spark, data_dir("sf0.001"), svc.log)
    day = dt.date(2022, 2, 1)
    text = plan_text(log.filter(log.dt.isin([day])).select("dt", "body"), capsys)
    assert "In(dt," in text or "EqualTo(dt," in text
    assert "ReadSchema: struct<body:string,dt:date>" in text


def test_route_report_needs_no_join(spark, capsys):
    text = plan_text(reports.unrouted_messages(spark, data_dir("sf0.001")), capsys)
    assert "Join" not in text
