"""Records stored as JSON lines, in one folder per day."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

#: Fields of a raw gateway record and of a staged message, without the day, which is the folder's name.
GATEWAY_RECORD = (
    "record_id BIGINT, logged_at_ms BIGINT, service STRING, direction STRING, "
    "http STRUCT<method STRING, uri STRING, status INT>, "
    "caller STRUCT<profileId STRING, consumerId STRING, sessionId STRING, correlationId STRING>, "
    "headers ARRAY<STRUCT<name STRING, value STRING>>, payload STRING"
)
LOG_MESSAGE = (
    "record_id BIGINT, correlationId STRING, profileId STRING, sessionId STRING, consumerId STRING, req_resp_ts TIMESTAMP, "
    "httpMethod STRING, uri STRING, httpStatus INT, body STRING, direction STRING, consumer STRING"
)


def read_json_lines(spark: SparkSession, path: str, fields: str) -> DataFrame:
    """One row per line of the files below ``path/dt=.../`` that holds a whole JSON object.

    ``fields`` is the records' schema; a missing key is null.  Blank lines and
    lines that are no whole object, as left by an interrupted writer, give no
    row and fail nothing.  Lines end at a line feed only.
    """
    lines = spark.read.schema("value STRING, dt DATE").option("lineSep", "\n").text(path)
    options = {"mode": "PERMISSIVE", "columnNameOfCorruptRecord": "_broken"}
    parsed = lines.select("dt", F.from_json("value", f"{fields}, _broken STRING", options).alias("record"))
    return parsed.filter("record is not null and record._broken is null").select("record.*", "dt").drop("_broken")
