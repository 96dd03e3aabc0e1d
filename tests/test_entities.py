"""Every entity table equals its brute-force version, on regular data and on
the copy with nulls, repeated rows and repeated keys."""

from __future__ import annotations

import pytest

from flatlog.plans.entities import entity_table
from flatlog.plans.services import services
from flatlog.sources.logs import read_table, table_path
from tests import brute
from tests.conftest import data_dir

TABLES = [(svc, t.name) for svc, s in services().items() for ep in s.endpoints for t in ep.tables]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("service,table", TABLES)
def test_table_matches_brute_force(spark, folder, service, table):
    root = data_dir(folder)
    svc = services()[service]
    endpoint, spec = svc.table(table)
    got = brute.spark_rows(entity_table(read_table(spark, root, svc.log), svc, table))
    messages = brute.read_messages(table_path(root, svc.log))
    want = brute.table_rows(messages, endpoint, spec, endpoint.schema)
    missing, extra = want - got, got - want
    assert not missing and not extra, f"missing {sorted(missing, key=str)[:3]} extra {sorted(extra, key=str)[:3]}"
