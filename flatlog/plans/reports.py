"""Operational reports over the staged logs: routing gaps, endpoint volumes,
parse failures, schema drift, late arrivals, call latency, orphaned child
rows, quarantines, the current hold state and approximate statistics.

Every report is a single Spark plan over the logs (aggregations use partial,
map-side aggregation, so a hot profile or day never lands whole in one task).
The endpoint table is configuration and becomes constant predicates.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from flatlog.functions.json import body_failure, finish, is_json_object, parse_json, read_typed
from flatlog.functions.scalars import unix_millis, utc_date
from flatlog.operators.masking import field_action, load_rules
from flatlog.operators.normalize import derive_table, needed_schema, parse_messages
from flatlog.operators.places import place_counts, value_places
from flatlog.plans import entities
from flatlog.plans.services import harvest, services
from flatlog.settings import fresh_dir
from flatlog.sources.logs import read_logs, read_table
from flatlog.sources.tables import read_written, write_partitions

def _matching_routes(spark: SparkSession, root: str) -> Column:
    """The ids of the configured endpoints that a message matches.

    The endpoint table is configuration: one predicate per endpoint, with its
    pattern as a constant, needs no join.
    """
    def matches(r: Row) -> Column:
        found = ((F.col("service") == r.service) & (F.col("consumer") == r.consumer) & (F.col("direction") == r.direction)
                 & F.col("dt").between(F.lit(r.valid_from), F.lit(r.valid_to)) & F.col("uri").rlike(r.uri_pattern))
        return found if r.http_method is None else found & (F.col("httpMethod") == r.http_method)

    routes = read_table(spark, root, "endpoint_routes").collect()
    return F.array_compact(F.array(F.lit(None).cast("long"), *[F.when(matches(r), F.lit(r.route_id).cast("long")) for r in routes]))


def unrouted_messages(spark: SparkSession, root: str) -> DataFrame:
    """Logged messages that match no configured endpoint (distinct)."""
    logs = read_logs(spark, root).select("service", "record_id", "dt", "consumer", "direction", "httpMethod", "uri")
    return logs.filter(F.size(_matching_routes(spark, root)) == 0).distinct()


def daily_volume_by_endpoint(spark: SparkSession, root: str) -> DataFrame:
    """Distinct messages each configured endpoint receives per staging day."""
    logs = read_logs(spark, root).select("service", "record_id", "dt", "consumer", "direction", "httpMethod", "uri")
    matched = logs.select(F.explode(_matching_routes(spark, root)).alias("route_id"), "dt", "record_id")
    return matched.groupBy("route_id", "dt").agg(F.count_distinct("record_id").alias("messages"))


def discover_body_schemas(spark: SparkSession, root: str) -> DataFrame:
    """Every path and type found in the bodies of each configured endpoint, with the messages and days that have it.

    Tasks count the rows that have a place.  Only records with several rows are
    kept apart by their id, to take off the rows that count a record again.
    """
    logs = (read_logs(spark, root).select(_matching_routes(spark, root).alias("routes"), "service", "record_id", "dt", "body")
            .filter("size(routes) > 0 and body is not null"))
    record = ["service", "record_id"]
    repeated = logs.filter("record_id is not null").groupBy(*record).count().filter("count > 1").select(*record)
    again = (value_places(logs.join(repeated, record, "left_semi").select("routes", "record_id", "body"), "body")
             .select(F.explode("routes").alias("route_id"), "path", "value_type", "record_id")
             .groupBy("route_id", "path", "value_type", "record_id").agg((1 - F.count("*")).alias("n"))
             .groupBy("route_id", "path", "value_type").agg(F.sum("n").alias("n")))
    found = place_counts(logs, "body", "routes", "dt", "record_id").withColumn("route_id", F.explode("routes")).drop("routes")
    return found.unionByName(again, allowMissingColumns=True).groupBy("route_id", "path", "value_type").agg(
        F.sum("n").alias("messages"), F.min("first").alias("first_dt"), F.max("last").alias("last_dt"))


def masking_coverage(spark: SparkSession, root: str) -> DataFrame:
    """Every field of raw payloads and headers by service, the records that hold it, and what masking does to it.

    A field that no rule reaches has a null action.
    """
    raw = read_table(spark, root, "gateway_raw")
    fields = (value_places(raw.select("service", "record_id", "payload"), "payload").filter("value_type not in ('object', 'array', 'null')")
              .select("service", F.col("path").alias("field_path"), "record_id"))
    header = raw.select("service", F.explode("headers").alias("header"), "record_id").filter("header.name is not null and header.value is not null")
    fields = fields.union(header.select("service", F.concat(F.lit("headers."), F.lower("header.name")), "record_id"))
    action = field_action(load_rules(read_table(spark, root, "mask_rules")))
    return fields.groupBy("service", "field_path").agg(F.count_distinct("record_id").alias("records")).withColumn("action", action)


def parse_failure_counts(spark: SparkSession, root: str) -> DataFrame:
    """Messages with a body per dataset and day, and how many fail to parse."""
    logs = (read_logs(spark, root).filter(F.col("body").isNotNull()).select(
        "service", "consumer", "direction", "dt", "body"))
    v = parse_json("body")
    ok = v.isNotNull() & is_json_object(v)
    return logs.groupBy("service", "consumer", "direction", "dt").agg(
        F.count(F.lit(1)).alias("messages"), F.count_if(~ok).alias("failures")
    )


#: Body shape of error responses.
ERRORS = T.StructType().add("errors", T.ArrayType(T.StructType().add("code", T.StringType())))


def service_errors(spark: SparkSession, root: str) -> DataFrame:
    """Error responses per service, staging day, status and error code.

    A message counts once under each code of its body, or under a null code if
    it has none, for instance because its body cannot be read.
    """
    failed = read_logs(spark, root).filter("direction = 'response' and httpStatus >= 400")
    errors = finish(read_typed(parse_json("body"), ERRORS), ERRORS)["errors"]
    codes = F.array_distinct(F.filter(F.transform(errors, lambda e: e["code"]), lambda code: code.isNotNull()))
    coded = failed.select("service", "dt", "httpStatus", "record_id", F.explode_outer(codes).alias("error_code"))
    return coded.groupBy("service", "dt", "httpStatus", "error_code").agg(F.count_distinct("record_id").alias("messages"))


def late_arrival_report(spark: SparkSession, root: str) -> DataFrame:
    """Messages staged after the UTC day they were logged, per service and day."""
    logs = read_logs(spark, root).filter(F.col("req_resp_ts").isNotNull())
    lag = F.date_diff(F.col("dt"), utc_date("req_resp_ts"))
    return (
        logs.select("service", "dt", lag.alias("lag"))
        .groupBy("service", "dt")
        .agg(
            F.count(F.lit(1)).alias("messages"),
            F.count_if(F.col("lag") >= 1).alias("late_messages"),
            F.max(F.when(F.col("lag") >= 1, F.col("lag"))).cast("int").alias("max_lag_days"),
        )
    )


def pair_request_response(spark: SparkSession, root: str) -> DataFrame:
    """Each harvesting call's earliest request and response, and the latency.

    One aggregation keyed by correlation id (ids are per call, so no key is
    hot); conditional ``min_by`` picks each side's earliest message.
    """
    log = read_table(spark, root, "harvest_log")
    calls = log.filter(
        F.col("uri").rlike(harvest.request_route().pattern)
        & F.col("correlationId").isNotNull()
        & F.col("req_resp_ts").isNotNull()
    )
    is_req, is_resp = F.col("direction") == "request", F.col("direction") == "response"
    req_ts = F.when(is_req, F.col("req_resp_ts"))
    resp_ts = F.when(is_resp, F.col("req_resp_ts"))
    paired = calls.groupBy("correlationId").agg(
        F.min(req_ts).alias("request_ts"),
        F.min(resp_ts).alias("response_ts"),
        F.min_by(F.col("consumer"), req_ts).alias("consumer"),
        # Among responses at the earliest time, a known status wins.
        F.min_by(F.col("httpStatus"), F.when(is_resp, F.struct(resp_ts, F.col("httpStatus").isNull()))).alias(
            "httpStatus"
        ),
    )
    paired = paired.filter(F.col("request_ts").isNotNull() & F.col("response_ts").isNotNull())
    return paired.select(
        "correlationId", "consumer", "request_ts", "response_ts",
        (unix_millis("response_ts") - unix_millis("request_ts")).alias("latency_ms"), "httpStatus",
    )


#: Top-level body fields the harvesting calculator declares, per direction.
DECLARED_FIELDS = {
    "request": ["clientUid", "financialSecurities", "historicalTransactions", "realizedTaxLots"],
    "response": ["aggregateMinimumHarvestableMarketValue", "clientUid", "harvestOpportunities"],
}


def schema_drift_report(spark: SparkSession, root: str) -> DataFrame:
    """Top-level body fields the declared harvest schema does not know."""
    log = read_table(spark, root, "harvest_log")
    msgs = (log.filter(F.col("uri").rlike(harvest.request_route().pattern)).select(
        "record_id", "dt", "direction", "body"))
    v = parse_json("body")
    keys = msgs.filter(v.isNotNull() & is_json_object(v)).select(
        "record_id", "dt", "direction", F.explode(F.json_object_keys("body")).alias("field")
    )
    declared = F.lit(None).cast("boolean")
    for direction, fields in DECLARED_FIELDS.items():
        declared = F.when(F.col("direction") == direction, F.col("field").isin(fields)).otherwise(declared)
    drift = keys.filter(~F.coalesce(declared, F.lit(False)))
    return drift.groupBy("direction", "field").agg(
        F.count_distinct("record_id").alias("messages"), F.min("dt").alias("first_dt"), F.max("dt").alias("last_dt")
    )


#: Child tables of harvest responses, by query name and stored name.
HARVEST_CHILDREN = {
    "harvest_sell_alternates": "resp_sell_trans_alt_share_classes",
    "harvest_sell_lots": "resp_tax_lots",
    "harvest_buys": "resp_buy_trans",
    "harvest_buy_alternates": "resp_buy_trans_alt_share_classes",
}


def harvest_orphan_children(spark: SparkSession, root: str) -> DataFrame:
    """Child rows of harvest responses whose opportunity has no row of its own.

    The response bodies are parsed once into the fields the five tables read
    and checkpointed to the shared work folder; the opportunity keys and the
    four child tables are all derived from that copy.
    """
    svc = services()["harvest"]
    log = read_table(spark, root, svc.log)
    endpoint, parent_spec = svc.table("resp_harvest_opp_sell_trans")
    specs = [parent_spec] + [svc.table(t)[1] for t in HARVEST_CHILDREN.values()]
    schema = needed_schema(endpoint.schema, specs)
    parsed = parse_messages(entities.endpoint_messages(log, endpoint), schema).drop("body").checkpoint()
    key = ["consumer", "dt", "harvestOpportunityId"]
    parents = derive_table(parsed, schema, parent_spec).select(*key).distinct()
    out = None
    for name, table in HARVEST_CHILDREN.items():
        child = derive_table(parsed, schema, svc.table(table)[1]).select(*key)
        orphans = child.join(parents, key, "left_anti").groupBy("consumer", "dt").agg(
            F.count(F.lit(1)).alias("orphan_rows")
        ).select(F.lit(name).alias("child_table"), "consumer", "dt", "orphan_rows")
        out = orphans if out is None else out.unionByName(orphans)
    return out


def envelope_problems(logs: DataFrame) -> DataFrame:
    """One row per (service, record, day, reason) whose envelope cannot be
    routed or keyed."""
    reasons = F.array_compact(F.array(
        F.when(F.col("correlationId").isNull() | F.col("correlationId").rlike(r"^\s*$"), F.lit("no_correlation_id")),
        F.when(F.col("req_resp_ts").isNull(), F.lit("no_timestamp")),
        F.when(~F.coalesce(F.col("httpMethod").isin("GET", "POST", "PUT"), F.lit(False)), F.lit("bad_method")),
        F.when(F.col("uri").isNull(), F.lit("no_uri")),
    ))
    return logs.select("service", "record_id", "dt", F.explode(reasons).alias("reason")).distinct()


def validate_envelopes(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Quarantine of staged messages with unusable envelopes, written by day
    to ``out`` (a fresh shared folder when not given) and read back."""
    bad = envelope_problems(read_logs(spark, root))
    return _write_and_read(spark, bad, out, "quarantine-envelopes")


def bad_bodies(log: DataFrame) -> DataFrame:
    """Harvest calculator messages whose body cannot be read, with the kind."""
    msgs = log.filter(F.col("uri").rlike(harvest.request_route().pattern))
    return (
        msgs.select("record_id", "dt", "consumer", "direction", body_failure("body").alias("failure"))
        .filter(F.col("failure").isNotNull())
        .distinct()
    )


def quarantine_bad_bodies(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Bad harvest bodies written to a day-partitioned quarantine table; the
    messages stay in the base table, which is written from the whole log."""
    bad = bad_bodies(read_table(spark, root, "harvest_log"))
    return _write_and_read(spark, bad, out, "quarantine-bodies")


def _write_and_read(spark: SparkSession, df: DataFrame, out: str | None, label: str) -> DataFrame:
    path = out or fresh_dir(spark, label)
    days = [r[0] for r in df.select("dt").distinct().collect()]
    write_partitions(df, path, days)
    return read_written(spark, path, df.schema).select(*df.columns)


def approx_distinct_profiles(spark: SparkSession, root: str, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct calling profiles per service and day."""
    logs = read_logs(spark, root).filter(F.col("profileId").isNotNull())
    return logs.groupBy("service", "dt").agg(
        F.approx_count_distinct("profileId", rsd).cast("double").alias("profiles_estimate")
    )


def approx_body_size_quantiles(spark: SparkSession, root: str, accuracy: int = 10_000) -> DataFrame:
    """Approximate body-size percentiles per service and direction (rank error
    at most 1/accuracy of the rows)."""
    logs = read_logs(spark, root).filter(F.col("body").isNotNull())
    q = F.percentile_approx(F.length("body"), [0.5, 0.9, 0.99], accuracy)
    agg = logs.groupBy("service", "direction").agg(F.count(F.lit(1)).alias("messages"), q.alias("q"))
    return agg.select(
        "service", "direction", "messages",
        *[F.col("q")[i].cast("bigint").alias(n) for i, n in enumerate(["p50", "p90", "p99"])],
    )


def base_rows(spark: SparkSession, root: str) -> DataFrame:
    """Distinct envelopes of every logged message of the four services (the
    harvest base table keeps no method or URI)."""
    logs = read_logs(spark, root)
    is_harvest = F.col("service") == "harvest"
    return logs.select(
        "service", "consumer", "direction", "dt", "profileId", "correlationId", "sessionId", "consumerId",
        "req_resp_ts",
        F.when(~is_harvest, F.col("httpMethod")).alias("httpMethod"),
        F.when(~is_harvest, F.col("uri")).alias("uri"),
    ).distinct()


# Reference SQL (DuckDB) for the reports plain SQL can state, over the
# tables registered as views under their names.

ALL_LOGS_SQL = """
  SELECT 'profile' AS service, * FROM profile_log
  UNION ALL SELECT 'harvest' AS service, * FROM harvest_log
  UNION ALL SELECT 'rebalance' AS service, * FROM rebalance_log
  UNION ALL SELECT 'hold' AS service, * FROM hold_log
"""

ROUTE_MATCH_SQL = """
  r.service = l.service AND r.consumer = l.consumer AND r.direction = l.direction
  AND l.dt BETWEEN r.valid_from AND r.valid_to
  AND (r.http_method IS NULL OR r.http_method = l.httpMethod)
  AND l.uri IS NOT NULL AND regexp_matches(l.uri, r.uri_pattern)
"""

UNROUTED_MESSAGES_SQL = f"""
WITH logs AS ({ALL_LOGS_SQL})
SELECT DISTINCT l.service, l.record_id, l.dt, l.consumer, l.direction, l.httpMethod, l.uri
FROM logs l
WHERE NOT EXISTS (SELECT 1 FROM endpoint_routes r WHERE {ROUTE_MATCH_SQL})
"""

DAILY_VOLUME_BY_ENDPOINT_SQL = f"""
WITH logs AS ({ALL_LOGS_SQL})
SELECT r.route_id, l.dt, count(DISTINCT l.record_id) AS messages
FROM logs l JOIN endpoint_routes r ON {ROUTE_MATCH_SQL}
GROUP BY r.route_id, l.dt
"""

LATE_ARRIVAL_REPORT_SQL = f"""
WITH logs AS ({ALL_LOGS_SQL}),
lags AS (
  SELECT service, dt, date_diff('day', CAST(timezone('UTC', req_resp_ts) AS DATE), dt) AS lag
  FROM logs WHERE req_resp_ts IS NOT NULL
)
SELECT service, dt, count(*) AS messages,
       count(*) FILTER (WHERE lag >= 1) AS late_messages,
       CAST(max(lag) FILTER (WHERE lag >= 1) AS INTEGER) AS max_lag_days
FROM lags GROUP BY service, dt
"""

PAIR_REQUEST_RESPONSE_SQL = r"""
WITH calls AS (
  SELECT * FROM harvest_log
  WHERE regexp_matches(uri, '.*example\.com/tax-loss-harvesting-calculator$')
    AND correlationId IS NOT NULL AND req_resp_ts IS NOT NULL
),
paired AS (
  SELECT correlationId,
         arg_min(consumer, req_resp_ts) FILTER (WHERE direction = 'request') AS consumer,
         min(req_resp_ts) FILTER (WHERE direction = 'request') AS request_ts,
         min(req_resp_ts) FILTER (WHERE direction = 'response') AS response_ts,
         arg_min(httpStatus, (req_resp_ts, httpStatus IS NULL)) FILTER (WHERE direction = 'response') AS httpStatus
  FROM calls GROUP BY correlationId
)
SELECT correlationId, consumer, request_ts, response_ts,
       epoch_ms(response_ts) - epoch_ms(request_ts) AS latency_ms, httpStatus
FROM paired WHERE request_ts IS NOT NULL AND response_ts IS NOT NULL
"""

VALIDATE_ENVELOPES_SQL = f"""
WITH logs AS ({ALL_LOGS_SQL}),
problems AS (
  SELECT service, record_id, dt, 'no_correlation_id' AS reason FROM logs
    WHERE correlationId IS NULL OR regexp_matches(correlationId, '^\\s*$')
  UNION ALL SELECT service, record_id, dt, 'no_timestamp' FROM logs WHERE req_resp_ts IS NULL
  UNION ALL SELECT service, record_id, dt, 'bad_method' FROM logs
    WHERE httpMethod IS NULL OR httpMethod NOT IN ('GET', 'POST', 'PUT')
  UNION ALL SELECT service, record_id, dt, 'no_uri' FROM logs WHERE uri IS NULL
)
SELECT DISTINCT service, record_id, dt, reason FROM problems
"""
