"""The list of unanswered calls: order, batching, repeats and restarts do not matter."""

from __future__ import annotations

import os
from datetime import date, datetime

from flatlog.streaming import calls
from flatlog.streaming.tables import LOG_SCHEMA, run_stream


def message(record_id, call, direction, day=3, uri="/a"):
    """A made-up message."""
    return (record_id, call, None, "s", "c", datetime(2022, 1, day), "GET", uri, None, None, direction, "pas", date(2022, 1, day))


def deliver(spark, folder, rows):
    spark.createDataFrame(rows, LOG_SCHEMA).coalesce(1).write.mode("append").parquet(folder)


def test_a_response_takes_its_call_off_the_list_for_good(spark, scratch):
    paths = {service: os.path.join(scratch, service) for service in ("hold", "profile")}
    notes, checkpoint = f"{scratch}/notes", f"{scratch}/checkpoint"

    def listed():
        run_stream(calls.read_calls(spark, paths, 1), calls.notes_writer(notes), checkpoint)
        return {(r.service, r.correlationId, r.uri) for r in calls.unanswered_calls(spark, notes).collect()}

    assert calls.unanswered_calls(spark, notes).count() == 0
    deliver(spark, paths["hold"], [message(5, "x", "request", uri="/later"), message(7, "y", "request"), message(8, None, "request")])
    deliver(spark, paths["profile"], [message(1, "x", "response"), message(2, "z", "response"), message(3, "", "request", uri=None)])
    assert listed() == {("hold", "x", "/later"), ("hold", "y", "/a"), ("profile", "", None)}
    # an earlier request arrives late, one call is answered, and an answer comes before its request
    deliver(spark, paths["hold"], [message(4, "x", "request", 9, "/first"), message(9, "y", "response", 20)])
    deliver(spark, paths["profile"], [message(2, "z", "request")])
    assert listed() == {("hold", "x", "/first"), ("profile", "", None)}
    # repeated requests do not bring a call back
    deliver(spark, paths["hold"], [message(7, "y", "request", 21), message(4, "x", "request", 22, "/repeated")])
    assert listed() == {("hold", "x", "/first"), ("profile", "", None)}


def test_a_replayed_batch_changes_nothing(spark, scratch):
    batch = spark.createDataFrame([message(1, "a", "request"), message(2, "b", "request"), message(3, "b", "response")], LOG_SCHEMA).selectExpr("*", "'hold' service")
    write = calls.notes_writer(f"{scratch}/notes")
    write(batch, 0)
    once = calls.unanswered_calls(spark, f"{scratch}/notes").collect()
    write(batch, 0)
    assert calls.unanswered_calls(spark, f"{scratch}/notes").collect() == once and [r.correlationId for r in once] == ["a"]
