"""Queries that plain SQL can state equal their reference SQL run in DuckDB."""

from __future__ import annotations

import pytest

from flatlog.plans import backfill, reports, staging, views
from flatlog.streaming import calls
from tests.conftest import data_dir
from tests.sqlcheck import duckdb_rows, spark_multiset

CASES = {
    "filter_regex": (views.filter_regex_view, views.FILTER_REGEX_SQL),
    "filter_method": (views.filter_method_view, views.FILTER_METHOD_SQL),
    "route_endpoint": (views.route_endpoint_view, views.ROUTE_ENDPOINT_SQL),
    "epoch_millis": (views.epoch_millis_view, views.EPOCH_MILLIS_SQL),
    "read_envelopes": (staging.gateway_envelopes, staging.READ_ENVELOPES_SQL),
    "compact_logs": (staging.compact_gateway, staging.COMPACT_LOGS_SQL),
    "scan_staged": (staging.scan_day, staging.SCAN_STAGED_SQL),
    "base_table": (staging.base_table, staging.BASE_TABLE_SQL),
    "unrouted_messages": (reports.unrouted_messages, reports.UNROUTED_MESSAGES_SQL),
    "daily_volume_by_endpoint": (reports.daily_volume_by_endpoint, reports.DAILY_VOLUME_BY_ENDPOINT_SQL),
    "late_arrival_report": (reports.late_arrival_report, reports.LATE_ARRIVAL_REPORT_SQL),
    "pair_request_response": (reports.pair_request_response, reports.PAIR_REQUEST_RESPONSE_SQL),
    "stream_unanswered_calls": (calls.stream_unanswered_calls, calls.UNANSWERED_CALLS_SQL),
    "validate_envelopes": (reports.validate_envelopes, reports.VALIDATE_ENVELOPES_SQL),
    "backfill_batches": (backfill.profile_backfill_batches, backfill.PROFILE_BATCHES_SQL),
    "restart_backfill": (backfill.restart_backfill, backfill.RESTART_DAYS_SQL),
}

SLOW = {"backfill_batches", "restart_backfill", "base_table"}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_query_equals_reference_sql(spark, folder, name):
    if folder == "sf0.01" and name in SLOW:
        folder = "sf0.001"
    fn, sql = CASES[name]
    root = data_dir(folder)
    got = spark_multiset(fn(spark, root))
    want = duckdb_rows(root, sql)
    missing, extra = want - got, got - want
    assert not missing and not extra, f"missing {list(missing)[:3]} extra {list(extra)[:3]}"
