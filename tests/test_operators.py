"""Generic operators on small rows built here (odd rows included)."""

from __future__ import annotations

import pytest

from flatlog.operators import tables
from flatlog.operators.routing import Route, filter_method, filter_regex, route_endpoint

DETAILS = "id INT, details ARRAY<STRUCT<code STRING, msg STRING>>"


@pytest.fixture()
def arrays(spark):
    rows = [
        (1, [{"code": "A", "msg": "x"}, {"code": "B", "msg": None}]),
        (2, None),
        (3, []),
        (4, [None]),
        (5, [{"code": "A", "msg": "x"}, {"code": "A", "msg": "x"}]),
    ]
    return spark.createDataFrame(rows, DETAILS)


def test_select_output_gate_and_null_equality(spark):
    df = spark.createDataFrame(
        [("p", None, 1), ("p", None, 2), ("p", True, None), (None, None, 3), (None, None, 4)],
        "profileId STRING, flag BOOLEAN, gate INT",
    )
    out = tables.select_output(df, ["profileId", "flag"], gate="gate")
    assert sorted((tuple(r) for r in out.collect()), key=str) == sorted([("p", None), (None, None)], key=str)


def test_keep_any_present_counts_false_zero_and_empty(spark):
    df = spark.createDataFrame([(False, None), (None, ""), (None, None), (None, "x")], "a BOOLEAN, b STRING")
    assert tables.keep_any_present(df, ["a", "b"]).count() == 3


def test_resolve_identity(spark):
    df = spark.createDataFrame([("env", "body"), ("env", None), (None, None)], "profileId STRING, uid STRING")
    got = [r["profileId"] for r in tables.resolve_identity(df, "uid").collect()]
    assert got == ["body", "env", None]


def test_routing(spark):
    rows = [
        (1, "response", "GET", "https://api.example.com/profiles/1"),
        (2, "response", "get", "https://api.example.com/profiles/1"),
        (3, "response", "POST", "https://api.example.com/profiles?x=1"),
        (4, "response", "POST", None),
        (5, "response", "PUT", "https://api.example.com/profiles/1/accounts"),
    ]
    df = spark.createDataFrame(rows, "record_id INT, direction STRING, httpMethod STRING, uri STRING")
    assert [r[0] for r in filter_method(df, "GET").collect()] == [1]
    assert sorted(r[0] for r in filter_regex(df, "uri", r".*example\.com/profiles/.+").collect()) == [1, 2, 5]
    routes = [
        Route("get", "response", "GET", r".*example\.com/profiles/.+"),
        Route("any", "response", None, r".*example\.com/profiles"),
        Route("create", "response", "POST", r".*example\.com/profiles$"),
    ]
    got = sorted(tuple(r) for r in route_endpoint(df, routes, keep=["record_id"]).collect())
    assert got == [(1, "any"), (1, "get"), (2, "any"), (3, "any"), (5, "any")]
