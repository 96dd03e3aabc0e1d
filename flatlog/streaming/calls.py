"""A live list of calls that nobody has answered yet.

The logs of all services are read as one stream.  Each micro-batch appends
what it learned of its calls: that one was answered, or its first request.
Those notes can be merged in any order and more than once, so messages may
arrive late, out of order or again, and a batch that is replayed after a
failure changes nothing.  The list is what the merged notes leave open; an
answered call keeps a note of its id alone, so that a request repeated later
does not bring it back.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flatlog.plans.reports import ALL_LOGS_SQL
from flatlog.settings import fresh_dir
from flatlog.sources.logs import SERVICE_LOGS, table_path
from flatlog.sources.tables import path_exists
from flatlog.streaming.tables import FILES_PER_BATCH, read_log_stream, run_stream

#: Notes on calls, as stored.  The first fields of a request decide which one is the first.
NOTES = ("service STRING, correlationId STRING, answered BOOLEAN, request STRUCT<record_id: BIGINT, dt: DATE, "
         "consumer: STRING, profileId: STRING, httpMethod: STRING, uri: STRING, req_resp_ts: TIMESTAMP>")


def read_calls(spark: SparkSession, paths: dict[str, str], max_files_per_trigger: int = FILES_PER_BATCH) -> DataFrame:
    """The logs at ``paths`` (by service) as one stream with a ``service`` column."""
    return reduce(DataFrame.unionByName, [read_log_stream(spark, path, max_files_per_trigger).withColumn("service", F.lit(service))
                                          for service, path in paths.items()])


def merge_notes(notes: DataFrame) -> DataFrame:
    """One note per call: whether it is answered, and if not, its first request."""
    merged = notes.groupBy("service", "correlationId").agg(F.bool_or("answered").alias("answered"), F.min("request").alias("request"))
    return merged.withColumn("request", F.when(~F.col("answered"), F.col("request")))


def call_notes(messages: DataFrame) -> DataFrame:
    """The notes that logged messages give; messages without a correlation id belong to no call."""
    request = F.struct("record_id", "dt", "consumer", "profileId", "httpMethod", "uri", "req_resp_ts")
    return merge_notes(messages.filter("correlationId is not null").select(
        "service", "correlationId", (F.col("direction") == "response").alias("answered"),
        F.when(F.col("direction") == "request", request).alias("request")))


def notes_writer(path: str):
    """``foreachBatch`` function that appends the notes of each batch to ``path``."""
    def per_batch(batch: DataFrame, batch_id: int) -> None:
        call_notes(batch).write.mode("append").parquet(path)

    return per_batch


def unanswered_calls(spark: SparkSession, path: str) -> DataFrame:
    """The calls that the notes at ``path`` leave open, each with its first request."""
    notes = spark.read.schema(NOTES).parquet(path) if path_exists(spark, path) else spark.createDataFrame([], NOTES)
    return merge_notes(notes).filter("request is not null").select(
        "service", "correlationId", "request.consumer", "request.profileId", "request.httpMethod", "request.uri",
        F.col("request.req_resp_ts").alias("request_ts"))


def stream_unanswered_calls(spark: SparkSession, root: str) -> DataFrame:
    """Calls of all services without a logged response, from the logs read as a stream."""
    work = fresh_dir(spark, "stream-calls")
    paths = {service: table_path(root, log) for service, log in SERVICE_LOGS.items()}
    run_stream(read_calls(spark, paths), notes_writer(f"{work}/notes"), f"{work}/checkpoint")
    return unanswered_calls(spark, f"{work}/notes")


UNANSWERED_CALLS_SQL = f"""
WITH logs AS ({ALL_LOGS_SQL}),
requests AS (
  SELECT *, row_number() OVER (PARTITION BY service, correlationId ORDER BY record_id, dt) AS place
  FROM logs WHERE direction = 'request' AND correlationId IS NOT NULL
)
SELECT service, correlationId, consumer, profileId, httpMethod, uri, req_resp_ts AS request_ts
FROM requests
WHERE place = 1 AND (service, correlationId) NOT IN (
  SELECT (service, correlationId) FROM logs WHERE direction = 'response' AND correlationId IS NOT NULL)
"""
