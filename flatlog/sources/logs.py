"""Reading staged message logs."""

from __future__ import annotations

import logging
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

log = logging.getLogger(__name__)

#: Envelope columns of a logged message, besides the body.
ENVELOPE_COLUMNS = ("consumer", "dt", "profileId", "correlationId", "sessionId", "consumerId", "req_resp_ts")

#: Log table of each service.
SERVICE_LOGS = {"profile": "profile_log", "harvest": "harvest_log", "rebalance": "rebalance_log", "hold": "hold_log"}


def table_path(root: str, name: str) -> str:
    """Location of table ``name`` under folder ``root``."""
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """A Parquet table stored as ``{root}/{name}.parquet``."""
    return spark.read.parquet(table_path(root, name))


def read_logs(spark: SparkSession, root: str, services: list[str] | None = None) -> DataFrame:
    """The staged logs of several services, united, with a ``service`` column."""
    names = services or list(SERVICE_LOGS)
    frames = [read_table(spark, root, SERVICE_LOGS[s]).withColumn("service", F.lit(s)) for s in names]
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


@dataclass
class StagedDay:
    """One staging day of one dataset, and whether it holds any message."""

    frame: DataFrame
    has_data: bool


def scan_staged(source: DataFrame, consumer: str, direction: str, day: date) -> StagedDay:
    """Rows of one dataset (consumer, direction) on one staging day.

    A day without rows is reported and returned empty; it is not an error.
    The emptiness probe reads at most one row of the pruned partition.
    """
    frame = source.filter(
        (F.col("consumer") == F.lit(consumer)) & (F.col("direction") == F.lit(direction)) & (F.col("dt") == F.lit(day))
    )
    has_data = not frame.isEmpty()
    if not has_data:
        log.warning("no data for consumer=%s direction=%s dt=%s", consumer, direction, day)
    return StagedDay(frame, has_data)
