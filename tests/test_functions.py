"""Column functions: body typing, failure kinds, keys, dates and JSON text."""

from __future__ import annotations

import datetime as dt
import hashlib
from decimal import Decimal

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from flatlog.functions import (
    body_failure,
    date_from_parts,
    element_key,
    epoch_millis,
    finish,
    parse_body,
    parse_failed,
    utc_date,
)
from flatlog.functions.json import parse_json

DDL = "b BOOLEAN, i BIGINT, s STRING, d DATE, t TIMESTAMP, m DECIMAL(38,2), arr ARRAY<STRUCT<x BIGINT>>"


def typed_rows(spark, bodies):
    schema = T.StructType.fromDDL(DDL)
    df = spark.createDataFrame([(b,) for b in bodies], "body STRING")
    wire = parse_body("body", schema)
    return [r["p"] for r in df.select(finish(wire, schema).alias("p")).collect()]


def test_leaves_are_read_leniently_but_strictly(spark):
    # Made-up bodies covering each leaf rule.
    rows = typed_rows(spark, [
        '{"b":"true","i":"7","s":12345,"d":"","t":"2021-02-26T14:59:19Z","m":"1.005"}',
        '{"b":"yes","i":7.9,"s":{"a":1},"d":"2022-2-3","t":"2021-02-26T14:59:19","m":1.004}',
        '{"b":2,"i":" 7","s":"0012","d":"2022-02-30","t":"2021-02-26T09:59:19-05:00","m":12345678901234567890123456.125}',
    ])
    assert rows[0]["b"] is True and rows[0]["i"] == 7 and rows[0]["s"] == "12345"
    assert rows[0]["d"] is None and rows[0]["m"] == Decimal("1.01")
    assert rows[1]["b"] is None and rows[1]["i"] is None and rows[1]["s"] is None and rows[1]["d"] is None
    assert rows[1]["m"] == Decimal("1.00")
    assert rows[2]["b"] is None and rows[2]["i"] is None and rows[2]["s"] == "0012" and rows[2]["d"] is None
    assert rows[2]["m"] == Decimal("12345678901234567890123456.13")


def test_zone_less_timestamps_are_utc_in_any_session_zone(spark):
    df = spark.createDataFrame([('{"t":"2021-02-26T14:59:19"}',), ('{"t":"2021-02-26T09:59:19-05:00"}',)], "body STRING")
    schema = T.StructType.fromDDL("t TIMESTAMP")
    old = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/New_York")
        micros = [r[0] for r in df.select(F.unix_micros(finish(parse_body("body", schema), schema)["t"])).collect()]
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)
    assert micros[0] == micros[1] == 1614351559000000


def test_bad_bodies_give_no_struct(spark):
    # Made-up malformed bodies: repeated key, truncated, root array, empty.
    rows = typed_rows(spark, ['{"b":true,"b":false}', '{"b":tru', "[1,2]", "", None, '{"arr":{"x":1}}'])
    assert rows[:5] == [None] * 5
    assert rows[5] is not None and rows[5]["arr"] is None


def test_failure_kinds(spark):
    # Made-up bodies; the last ones are no standard JSON or have text after the value.
    wrong = ["{'a':1}", '{"a":"\t"}', '{"a":1,"a":NaN}', '{"a":1,"a":2} x', '{"a":1}{"b":2}', '{"a":1},{"b":2}', '{"a":1}],[{"b":2}']
    bodies = [None, "  ", '{"a":', "[1]", '{"a":{"b":1,"b":2}}', '{"a":1}', "null", *wrong]
    df = spark.createDataFrame([(b,) for b in bodies], "body STRING")
    got = [(r[0], r[1]) for r in df.select(body_failure("body"), parse_failed("body")).collect()]
    assert got == [
        ("null", False), ("empty", True), ("invalid", True), ("not_object", True),
        ("duplicate_key", True), (None, False), ("not_object", True), *[("invalid", True)] * len(wrong),
    ]


def test_epoch_millis_is_exact(spark):
    values = [1_100_000_000_123 + i for i in range(0, 5000, 7)] + [None]
    df = spark.createDataFrame([(v,) for v in values], "ms BIGINT")
    out = df.select("ms", F.unix_millis(epoch_millis("ms")).alias("back")).collect()
    assert all(r["ms"] == r["back"] for r in out)


def test_date_from_parts(spark):
    rows = [
        ({"year": 2022, "month": 2, "day": 28},), ({"year": 2022, "month": None, "day": 5},),
        ({"year": 2022, "month": 2, "day": 30},), ({"year": 2022, "month": 13, "day": 1},), (None,),
    ]
    df = spark.createDataFrame(rows, "p STRUCT<year BIGINT, month BIGINT, day BIGINT>")
    got = [r[0] for r in df.select(date_from_parts("p")).collect()]
    assert got == [dt.date(2022, 2, 28), None, None, None, None]
    text = spark.createDataFrame([({"year": "2022", "month": "03", "day": "1"},)], "p STRUCT<year STRING, month STRING, day STRING>")
    assert text.select(date_from_parts("p")).first()[0] == dt.date(2022, 3, 1)


def test_element_key_hashes_the_compact_json_array(spark):
    df = spark.createDataFrame([("c", "1641000000000", "0"), ("c", None, "0")], "a STRING, b STRING, c STRING")
    got = [r[0] for r in df.select(element_key("a", "b", "c")).collect()]
    assert got[0] == hashlib.sha256(b'["c","1641000000000","0"]').hexdigest()
    assert got[1] == hashlib.sha256(b'["c",null,"0"]').hexdigest()


def test_utc_date_ignores_session_zone(spark):
    df = spark.createDataFrame([(dt.datetime(2022, 1, 3, 23, 30, tzinfo=dt.timezone.utc),)], "ts TIMESTAMP")
    old = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "Asia/Tokyo")
        assert df.select(utc_date("ts")).first()[0] == dt.date(2022, 1, 3)
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)


def test_json_text_of_nested_values(spark):
    schema = T.StructType.fromDDL("details ARRAY<STRUCT<applicationCode STRING, message STRING>>, tags ARRAY<STRING>")
    df = spark.createDataFrame(
        [('{"details":[],"tags":null}',), ('{"details":[{"applicationCode":"A","message":"é x"}],"tags":["F"]}',)],
        "body STRING",
    )
    p = finish(parse_body("body", schema), schema)
    got = df.select(F.to_json(p["details"]), F.to_json(p["tags"])).collect()
    assert got[0][0] == "[]" and got[0][1] is None
    assert got[1][0] == '[{"applicationCode":"A","message":"é x"}]' and got[1][1] == '["F"]'


@pytest.mark.parametrize("body, whole", [
    ('{"a":1}', True), (' {"a":1} ', True), ('{"a":1} x', False), ('{"a":1}{"b":2}', False), ('{"a":1},{"b":2}', False),
    ('{"a":1}],[{"b":2}', False), ('{"a":1},10', False), ('{"a":1,"a":2}', False), ("", False), ("[1]", True), ("{'a':1}", False),
])
def test_a_body_is_parsed_only_as_a_whole(spark, body, whole):
    row = spark.createDataFrame([(body,)], "body string").select(parse_json("body").isNotNull()).first()
    assert row[0] is whole


def test_string_fields_take_strings_and_integers_only(spark):
    body = '{"a":"x","b":7,"c":true,"d":1.50,"e":{"f":1},"g":123456789012345678901234567890}'
    schema = T.StructType([T.StructField(c, T.StringType()) for c in "abcdeg"])
    wire = spark.createDataFrame([(body,)], "body string").select(parse_body("body", schema).alias("w"))
    assert tuple(wire.select(finish(F.col("w"), schema).alias("v")).select("v.*").first()) == (
        "x", "7", None, None, None, "123456789012345678901234567890")
