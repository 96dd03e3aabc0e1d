"""Raw gateway records: envelopes, compaction into staged datasets."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flatlog.functions.scalars import epoch_millis

#: Gateway service names and the short names of their staged datasets.
SERVICE_NAMES = {
    "investor-profile": "profile",
    "harvest-calculator": "harvest",
    "rebalance-calculator": "rebalance",
    "rebalance-hold": "hold",
}

#: Calling application ids and the consumer short names they stage under.
CONSUMER_NAMES = {"ADVICE-PORTAL-SVC": "pas", "DIGITAL-ADVICE-SVC": "da"}


def read_envelopes(raw: DataFrame) -> DataFrame:
    """Message envelopes of raw gateway records, one row per record.

    Text is kept exactly except ``direction``, which is trimmed and
    lower-cased; ``req_resp_ts`` is the exact instant of ``logged_at_ms``.
    """
    return raw.select(
        "record_id",
        "service",
        "dt",
        F.col("caller.profileId").alias("profileId"),
        F.col("caller.correlationId").alias("correlationId"),
        F.col("caller.sessionId").alias("sessionId"),
        F.col("caller.consumerId").alias("consumerId"),
        epoch_millis("logged_at_ms").alias("req_resp_ts"),
        F.col("http.method").alias("httpMethod"),
        F.col("http.uri").alias("uri"),
        F.col("http.status").alias("httpStatus"),
        F.col("payload").alias("body"),
        F.lower(F.trim(F.col("direction"))).alias("direction"),
    )


def _mapping(mapping: dict[str, str], column: str):
    expr = F.lit(None).cast("string")
    for k, v in mapping.items():
        expr = F.when(F.col(column) == F.lit(k), F.lit(v)).otherwise(expr)
    return expr


def staged_records(raw: DataFrame, dates: list[date] | None = None) -> DataFrame:
    """Raw records as staged rows with ``service`` and ``consumer`` short names.

    Records whose direction is neither request nor response, or whose calling
    application is not a known consumer, are left out; repeats are kept.
    """
    if dates is not None:
        raw = raw.filter(F.col("dt").isin(list(dates)))
    env = read_envelopes(raw)
    staged = env.withColumn("service", _mapping(SERVICE_NAMES, "service")).withColumn(
        "consumer", _mapping(CONSUMER_NAMES, "consumerId")
    )
    return staged.filter(
        F.col("direction").isin("request", "response") & F.col("consumer").isNotNull() & F.col("service").isNotNull()
    ).select(
        "service", "consumer", "direction", "record_id", "correlationId", "profileId", "sessionId", "consumerId",
        "req_resp_ts", "httpMethod", "uri", "httpStatus", "body", "dt",
    )
