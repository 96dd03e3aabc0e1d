"""Message views built from single operators: the building blocks of the
entity tables applied to real log messages, one operator at a time.

Each function takes a session and the folder holding the logs.
"""

from __future__ import annotations

import dataclasses
import json
import re
from dataclasses import dataclass
from datetime import date
from decimal import Decimal

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from flatlog.functions.json import finish, is_json_object, parse_failed, parse_json, prune_schema, read_typed
from flatlog.functions.scalars import date_from_parts as parts_to_date
from flatlog.functions.scalars import epoch_millis, message_element_key
from flatlog.operators import nested, tables
from flatlog.operators.normalize import ENVELOPE, TableSpec
from flatlog.operators.routing import Route, filter_method, filter_regex, route_endpoint, route_filter
from flatlog.plans.entities import entity_table
from flatlog.plans.services import DEFAULT_HOST, Endpoint, body_schema, services
from flatlog.plans.services import harvest, hold, profile, rebalance
from flatlog.sources.logs import read_table


def _typed(wire: Column, schema: T.StructType, field: str) -> Column:
    """The finished value of one top-level body field."""
    return finish(wire.getField(field), schema[field].dataType)


def _evaluations(spark: SparkSession, root: str, host: str = DEFAULT_HOST) -> tuple[DataFrame, T.StructType]:
    """GET evaluate responses of the hold log with the parsed body in ``b``."""
    schema = body_schema(hold.EVALUATE_DDL)
    log = read_table(spark, root, "hold_log")
    msgs = route_filter(log, hold.evaluate_route(host))
    return msgs.withColumn("b", read_typed(parse_json("body"), schema)), schema


def explode_records(spark: SparkSession, root: str) -> DataFrame:
    """Evaluation details, one row per element, fields lifted to columns."""
    msgs, schema = _evaluations(spark, root)
    df = msgs.select("record_id", "dt", _typed(F.col("b"), schema, "details").alias("details"))
    return nested.explode_records(df, "details")


def explode_with_position(spark: SparkSession, root: str) -> DataFrame:
    """Evaluation details with each element's 0-based position."""
    msgs, schema = _evaluations(spark, root)
    df = msgs.select("record_id", "dt", _typed(F.col("b"), schema, "details").alias("details"))
    return nested.explode_with_position(df, "details", "pos")


def explode_child(spark: SparkSession, root: str) -> DataFrame:
    """Financial securities of harvest requests, exploded after de-duplicating
    their parent messages (so the other arrays never multiply them)."""
    schema = body_schema(harvest.REQUEST_DDL)
    log = read_table(spark, root, "harvest_log")
    msgs = route_filter(log, harvest.request_route())
    sec_type = schema["financialSecurities"].dataType
    wire = read_typed(parse_json("body"), schema)
    df = msgs.select(*ENVELOPE, finish(wire.getField("financialSecurities"), sec_type).alias("financialSecurities"))
    out = nested.explode_child(df, "financialSecurities", list(ENVELOPE))
    return out.select(*ENVELOPE, "accountPositionId", "costBasisMethod", "securityId", "securityIdType")


def _rebalance_goals(spark: SparkSession, root: str, route: Route, ddl: str, paths: list[tuple[str, ...]]):
    schema = body_schema(ddl)
    narrowed = prune_schema(schema, paths)
    log = read_table(spark, root, "rebalance_log")
    msgs = route_filter(log, route)
    b = read_typed(parse_json("body"), narrowed)
    goals = msgs.select("record_id", "dt", finish(b.getField("goals"), narrowed["goals"].dataType).alias("goals"))
    return goals.select("record_id", "dt", F.explode_outer("goals").alias("goal"))


def flatten_prefixed(spark: SparkSession, root: str) -> DataFrame:
    """Withdrawal statements of rebalance request goals, flattened with
    prefixes twice: ``withdrawalStatement_*`` then ``withdrawalStatement_amount_*``."""
    goals = _rebalance_goals(
        spark, root, rebalance.request_route(), rebalance.REQUEST_DDL,
        [("goals", "goalId"), ("goals", "configuration", "withdrawalStatement")],
    )
    df = goals.select(
        "record_id", "dt", F.col("goal.goalId").alias("goalId"),
        F.col("goal.configuration.withdrawalStatement").alias("withdrawalStatement"),
    )
    df = nested.flatten_prefixed(df, "withdrawalStatement")
    return nested.flatten_prefixed(df, "withdrawalStatement_amount")


def flatten_many(spark: SparkSession, root: str) -> DataFrame:
    """Cash positions of rebalance response accounts, two structs flattened at once."""
    goals = _rebalance_goals(
        spark, root, rebalance.response_route(), rebalance.RESPONSE_DDL,
        [("goals", "goalId"), ("goals", "accounts", "accountId"), ("goals", "accounts", "cashPosition"),
         ("goals", "accounts", "CashInPosition")],
    )
    accounts = goals.select("record_id", "dt", F.col("goal.goalId").alias("goalId"),
                            F.explode_outer("goal.accounts").alias("account"))
    df = accounts.select(
        "record_id", "dt", "goalId", F.col("account.accountId").alias("accountId"),
        F.col("account.cashPosition").alias("cashPosition"), F.col("account.CashInPosition").alias("CashInPosition"),
    )
    return nested.flatten_many(df, ["cashPosition", "CashInPosition"])


def _opportunity_elements(spark: SparkSession, root: str) -> DataFrame:
    """One row per opportunity element (null elements too) of harvest responses."""
    schema = body_schema(harvest.RESPONSE_DDL)
    narrowed = T.StructType([
        T.StructField("harvestOpportunities", T.ArrayType(T.StructType([
            T.StructField("opportunityDate", schema["harvestOpportunities"].dataType.elementType["opportunityDate"].dataType),
        ])))
    ])
    log = read_table(spark, root, "harvest_log")
    msgs = route_filter(log, harvest.response_route())
    wire = read_typed(parse_json("body"), narrowed)
    df = msgs.select("correlationId", "req_resp_ts", wire.getField("harvestOpportunities").alias("opps"))
    df = df.select("correlationId", "req_resp_ts", F.posexplode("opps").alias("position", "opp"))
    return df.withColumn("harvestOpportunityId", message_element_key("correlationId", "req_resp_ts", "position"))


def element_key(spark: SparkSession, root: str) -> DataFrame:
    """The deterministic key of every harvest opportunity element."""
    df = _opportunity_elements(spark, root)
    return df.select("correlationId", "req_resp_ts", F.col("position").cast("int").alias("position"),
                     "harvestOpportunityId").distinct()


def date_from_parts(spark: SparkSession, root: str) -> DataFrame:
    """Each opportunity's ``{year, month, day}`` as a date (null when invalid)."""
    df = _opportunity_elements(spark, root)
    return df.select("harvestOpportunityId", parts_to_date(F.col("opp.opportunityDate")).alias("opportunityDate")).distinct()


def distinct_projection(spark: SparkSession, root: str) -> DataFrame:
    """Distinct evaluation messages over the envelope and the parsed details."""
    msgs, schema = _evaluations(spark, root)
    df = msgs.withColumn("details", _typed(F.col("b"), schema, "details"))
    return tables.distinct_projection(df, list(ENVELOPE) + ["details"])


def epoch_millis_view(spark: SparkSession, root: str) -> DataFrame:
    """Gateway records' logged time as exact timestamps."""
    raw = read_table(spark, root, "gateway_raw")
    return raw.select("record_id", "logged_at_ms", epoch_millis("logged_at_ms").alias("logged_at"))


def columns_to_json(spark: SparkSession, root: str) -> DataFrame:
    """Evaluation details and triggers as compact JSON text."""
    msgs, schema = _evaluations(spark, root)
    df = msgs.select(
        "record_id", "dt",
        _typed(F.col("b"), schema, "details").alias("details"),
        _typed(F.col("b"), schema, "eligiblePortfolioManagementTriggers").alias("eligiblePortfolioManagementTriggers"),
    )
    return df.withColumns({c: F.to_json(c) for c in ["details", "eligiblePortfolioManagementTriggers"]})


def filter_regex_view(spark: SparkSession, root: str) -> DataFrame:
    """Harvest log rows whose URI names the harvesting calculator."""
    return filter_regex(read_table(spark, root, "harvest_log"), "uri", harvest.request_route().pattern)


def filter_method_view(spark: SparkSession, root: str) -> DataFrame:
    """Profile log rows sent with method PUT exactly."""
    return filter_method(read_table(spark, root, "profile_log"), "PUT")


def route_endpoint_view(spark: SparkSession, root: str) -> DataFrame:
    """Profile messages with every endpoint they match."""
    routes = [Route(r.name, r.direction, r.method, r.pattern) for r in profile.routes()]
    return route_endpoint(read_table(spark, root, "profile_log"), routes, keep=["record_id", "dt"]).select(
        "endpoint", "record_id", "dt"
    )


def coerce_fields(spark: SparkSession, root: str) -> DataFrame:
    """Hold responses with their fields coerced leniently, and a parse-failure flag."""
    schema = body_schema(hold.RESPONSE_DDL)
    log = read_table(spark, root, "hold_log")
    msgs = log.filter((F.col("direction") == "response") & F.col("uri").rlike(hold.hold_set_route().pattern))
    b = read_typed(parse_json("body"), schema)
    return msgs.select(
        "record_id", "dt", *[finish(b.getField(f.name), f.dataType).alias(f.name) for f in schema.fields],
        parse_failed("body").alias("parse_failed"),
    )


def schema_from_example(example: str | dict, decimal_scale: int = 2, infer_dates: bool = True) -> T.StructType:
    """The Spark type of an example document (decided on the driver from the
    example alone, never from data): booleans, integers, decimals of the given
    scale, dates and timestamps recognised from ISO text, strings, arrays
    typed by their elements and objects as structs in key order."""
    doc = json.loads(example, parse_float=Decimal) if isinstance(example, str) else example
    dtype = _example_type(doc, decimal_scale, infer_dates)
    if not isinstance(dtype, T.StructType):
        raise ValueError("the example must be a JSON object")
    return dtype


def _example_type(v, scale: int, infer_dates: bool) -> T.DataType:
    if isinstance(v, bool):
        return T.BooleanType()
    if isinstance(v, int):
        return T.LongType()
    if isinstance(v, (float, Decimal)):
        return T.DecimalType(38, scale)
    if isinstance(v, str):
        if infer_dates and re.fullmatch(r"\d{4}-\d{2}-\d{2}", v):
            return T.DateType()
        if infer_dates and re.fullmatch(r"\d{4}-\d{2}-\d{2}T\d{2}:\d{2}(:\d{2}(\.\d+)?)?(Z|[+-]\d{2}:?\d{2})?", v):
            return T.TimestampType()
        return T.StringType()
    if isinstance(v, list):
        elements = [e for e in v if e is not None]
        return T.ArrayType(_example_type(elements[0], scale, infer_dates) if elements else T.StringType())
    if isinstance(v, dict):
        return T.StructType([T.StructField(k, _example_type(x, scale, infer_dates)) for k, x in v.items()])
    return T.StringType()


#: Example evaluation document the skip-evaluation body shape is declared by.
EVALUATION_EXAMPLE = (
    '{"details":[{"applicationCode":"ISF","message":"SETTLEMENT_PENDING"}],'
    '"eligiblePortfolioManagementTriggers":["FEES"],"skipClient":true}'
)


def parse_by_example(spark: SparkSession, root: str) -> DataFrame:
    """Evaluation bodies parsed into the shape of an example document."""
    schema = schema_from_example(EVALUATION_EXAMPLE)
    log = read_table(spark, root, "hold_log")
    msgs = route_filter(log, hold.evaluate_route())
    b = read_typed(parse_json("body"), schema)
    return msgs.select(
        "record_id", "dt", *[finish(b.getField(f.name), f.dataType).alias(f.name) for f in schema.fields],
        parse_failed("body").alias("parse_failed"),
    )


@dataclass(frozen=True)
class Version:
    """A definition in force from ``start`` to ``end`` (both inclusive)."""

    number: int
    start: date
    end: date


def versioned(df: DataFrame, versions: list[tuple[Version, object]], day: str = "dt") -> DataFrame:
    """Apply to each row the transform of the version in force on its day and
    unite the results; columns a version lacks are null in its rows.

    Each branch filters on the day column, which reaches the scan as a
    partition or row-group filter; rows outside every version give nothing.
    Overlapping versions are rejected.
    """
    ordered = sorted(versions, key=lambda v: v[0].start)
    for (a, _), (b, _) in zip(ordered, ordered[1:]):
        if b.start <= a.end:
            raise ValueError(f"versions {a.number} and {b.number} overlap")
    out = None
    for v, fn in ordered:
        part = fn(df.filter(F.col(day).between(F.lit(v.start), F.lit(v.end))), v)
        out = part if out is None else out.unionByName(part, allowMissingColumns=True)
    return out


#: Rebalance request body versions: the user id field arrived on 2022-02-28.
REQUEST_VERSIONS = (
    (Version(1, date(2022, 1, 21), date(2022, 2, 27)), "processType STRING, runType STRING"),
    (Version(2, date(2022, 2, 28), date(9999, 12, 31)), "processType STRING, runType STRING, rebalanceRequestedUserId STRING"),
)


def versioned_parse(spark: SparkSession, root: str) -> DataFrame:
    """Rebalance requests parsed with the body schema in force on their day."""
    log = read_table(spark, root, "rebalance_log")
    msgs = log.filter(
        (F.col("direction") == "request") & (F.col("httpMethod") == "POST")
        & F.col("uri").rlike(rebalance.request_route().pattern)
    )

    def parse_with(ddl: str):
        def fn(df: DataFrame, v: Version) -> DataFrame:
            schema = body_schema(ddl)
            b = read_typed(parse_json("body"), schema)
            return df.select("record_id", "dt", F.lit(v.number).alias("schema_version"),
                             *[finish(b.getField(f.name), f.dataType).alias(f.name) for f in schema.fields])
        return fn

    out = versioned(msgs, [(v, parse_with(ddl)) for v, ddl in REQUEST_VERSIONS])
    return out.select("record_id", "dt", "schema_version", "processType", "runType", "rebalanceRequestedUserId")


#: Definitions of the rebalance goal table: goal id and value only until
#: 2022-02-27, every column from 2022-02-28.
GOAL_TABLE_VERSIONS = (
    (date(2022, 1, 21), date(2022, 2, 27), ("goalId", "goalValue")),
    (date(2022, 2, 28), date(9999, 12, 31), None),
)


def versioned_goals_service(host: str = DEFAULT_HOST):
    """The rebalance service with two versions of its goal table."""
    svc = services(host)["rebalance"]
    response = rebalance.response_route(host)
    endpoints = [ep for ep in svc.endpoints if ep.route.name != response.name]
    for start, end, names in GOAL_TABLE_VERSIONS:
        spec = rebalance.GOALS
        if names is not None:
            spec = TableSpec(spec.name, columns=tuple(c for c in spec.columns if c.name in names),
                             levels=spec.levels, gate=spec.gate)
        route = Route(response.name, response.direction, response.method, response.pattern, start, end)
        endpoints.append(Endpoint(route, rebalance.RESPONSE_DDL, (spec,)))
    return dataclasses.replace(svc, endpoints=tuple(endpoints))


def versioned_transform(spark: SparkSession, root: str) -> DataFrame:
    """Rebalance goals shaped by the table definition in force on each day;
    columns an older definition lacks are null in its rows."""
    svc = versioned_goals_service()
    return entity_table(read_table(spark, root, svc.log), svc, "goals_resp")


def select_output(spark: SparkSession, root: str) -> DataFrame:
    """Hold reads gated on ``lastUpdated``, projected to profile, day and hold flag."""
    schema = body_schema(hold.RESPONSE_DDL)
    log = read_table(spark, root, "hold_log")
    msgs = route_filter(log, hold.hold_status_route())
    b = read_typed(parse_json("body"), schema)
    df = msgs.select("profileId", "dt", _typed(b, schema, "holdRebalance").alias("holdRebalance"),
                     _typed(b, schema, "lastUpdated").alias("lastUpdated"))
    return tables.select_output(df, ["profileId", "dt", "holdRebalance"], gate="lastUpdated")


def keep_any_present(spark: SparkSession, root: str) -> DataFrame:
    """Hold requests with at least one present payload field."""
    schema = body_schema(hold.REQUEST_DDL)
    log = read_table(spark, root, "hold_log")
    msgs = route_filter(log, hold.hold_request_route())
    b = read_typed(parse_json("body"), schema)
    df = msgs.select("record_id", "dt", *[_typed(b, schema, f).alias(f) for f in ("holdRebalance", "lastUpdatedBy")])
    return tables.keep_any_present(df, ["holdRebalance", "lastUpdatedBy"])


def resolve_identity(spark: SparkSession, root: str) -> DataFrame:
    """Each harvest message's client id: the body's ``clientUid`` wins."""
    log = read_table(spark, root, "harvest_log")
    v = parse_json("body")
    uid = F.when(is_json_object(v), finish(F.try_variant_get(v, "$.clientUid", "variant"), T.StringType()))
    df = tables.resolve_identity(log.select("record_id", "dt", "profileId", "body"), uid)
    return df.select("record_id", "dt", "profileId").distinct()


# Reference SQL (DuckDB) for the views plain SQL can state.

FILTER_REGEX_SQL = r"""
SELECT * FROM harvest_log WHERE regexp_matches(uri, '.*example\.com/tax-loss-harvesting-calculator$')
"""

FILTER_METHOD_SQL = """
SELECT * FROM profile_log WHERE httpMethod = 'PUT'
"""

ROUTE_ENDPOINT_SQL = r"""
SELECT e.endpoint, p.record_id, p.dt
FROM profile_log p
JOIN (VALUES
  ('resp_create', 'response', 'POST', '.*example\.com/profiles$'),
  ('resp_retrieve', 'response', 'GET', '.*example\.com/profiles/.+'),
  ('resp_update', 'response', 'PUT', '.*example\.com/profiles/.+'),
  ('req_create', 'request', 'POST', '.*example\.com/profiles$'),
  ('req_update', 'request', 'PUT', '.*example\.com/profiles/.+')
) AS e(endpoint, direction, method, pattern)
  ON p.direction = e.direction AND p.httpMethod = e.method AND regexp_matches(p.uri, e.pattern)
"""

EPOCH_MILLIS_SQL = """
SELECT record_id, logged_at_ms, epoch_ms(logged_at_ms) AS logged_at FROM gateway_raw
"""


def parse_body_columns(df: DataFrame, schema: T.StructType, body: str = "body", prefix: str = "body_") -> DataFrame:
    """Parse ``body`` into ``schema`` and put its top-level fields beside the
    other columns; a field whose name is already taken gets ``prefix``.
    ``parse_failed`` flags non-null bodies that are not JSON objects with
    unique keys."""
    b = read_typed(parse_json(body), schema)
    taken = set(df.columns)
    fields = [
        finish(b.getField(f.name), f.dataType).alias(prefix + f.name if f.name in taken else f.name)
        for f in schema.fields
    ]
    return df.select(*[c for c in df.columns if c != body], *fields, parse_failed(body).alias("parse_failed"))


def parse_body_view(spark: SparkSession, root: str) -> DataFrame:
    """Investor-profile messages of every profile endpoint with their body's
    top-level fields beside the envelope (the body's ``profileId`` becomes
    ``body_profileId``)."""
    log = read_table(spark, root, "profile_log")
    routed = F.lit(False)
    for route in profile.routes():
        routed = routed | F.coalesce(route.matches(dated=True), F.lit(False))
    msgs = (log.filter(routed).select(*ENVELOPE, "record_id", "direction", "httpMethod", "body"))
    return parse_body_columns(msgs, body_schema(profile.BODY_DDL))


def flatten_struct_view(spark: SparkSession, root: str) -> DataFrame:
    """Goal configuration of rebalance requests flattened one level without
    prefixes, one row per goals[] element (outer)."""
    goals = _rebalance_goals(
        spark, root, rebalance.request_route(), rebalance.REQUEST_DDL, [("goals", "goalId"), ("goals", "configuration")]
    )
    df = goals.select("record_id", "dt", F.col("goal.goalId").alias("goalId"),
                      F.col("goal.configuration").alias("configuration"))
    return nested.flatten_struct(df, "configuration")
