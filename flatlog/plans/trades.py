"""What rebalance calculations recommend to buy and sell."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flatlog.functions.scalars import utc_date
from flatlog.operators.normalize import ENVELOPE, TableSpec
from flatlog.plans import entities
from flatlog.plans.services import rebalance, services
from flatlog.sources.logs import read_table
from flatlog.sources.tables import stored


def _rows_over_days(spark: SparkSession, root: str, table: str, spec: TableSpec) -> DataFrame:
    """Distinct rows of ``spec`` from the messages that feed ``table``, whatever day they were staged on."""
    svc = services()["rebalance"]
    endpoint, _ = svc.table(table)
    return entities.table_over_endpoints(read_table(spark, root, svc.log), [endpoint], spec)


def rebalance_trade_flows(spark: SparkSession, root: str) -> DataFrame:
    """Amounts of each security that the clients' latest calculations of each day would buy and sell.

    Calculations that were requested as hypothetical are left out before the
    latest is chosen.  Calculations without a client all count.
    """
    calculation = ["profileId", "correlationId", "req_resp_ts"]
    spec = replace(rebalance.POSITIONS, envelope=tuple(c for c in ENVELOPE if c != "dt"))
    positions = _rows_over_days(spark, root, rebalance.POSITIONS.name, spec).filter("req_resp_ts is not null")
    change = F.col("recommendedValue") - F.col("currentValue")
    zero = F.lit(0).cast("decimal(38,2)")
    held = positions.groupBy(*calculation, "securityId", "securityIdType").agg(
        F.sum(F.when(change > 0, change)).alias("bought"), F.sum(F.when(change < 0, -change)).alias("sold"))
    hypothetical = entities.rebalance_requests(spark, root).filter("runType = 'HYPOTHETICAL'").select("correlationId").distinct()
    held = stored(held.join(hypothetical, "correlationId", "left_anti").withColumn("trade_date", utc_date("req_resp_ts")), "trades")

    latest = (held.filter("profileId is not null").groupBy("profileId", "trade_date")
              .agg(F.max(F.struct("req_resp_ts", "correlationId")).alias("last"))
              .select("profileId", "last.req_resp_ts", F.col("last.correlationId").alias("last_id")))
    counted = (held.join(latest, ["profileId", "req_resp_ts"]).filter(F.col("correlationId").eqNullSafe(F.col("last_id")))
               .select(held.columns).union(held.filter("profileId is null")))
    total = lambda c: F.coalesce(F.sum(c).cast("decimal(38,2)"), zero)
    return counted.groupBy("trade_date", "securityId", "securityIdType").agg(
        total("bought").alias("buy_amount"), total("sold").alias("sell_amount"), F.count("*").alias("calculations"))


def excluded_account_trades(spark: SparkSession, root: str) -> DataFrame:
    """Recommended changes of positions in accounts that the call's request had excluded for the same goal."""
    names = ("goalId", "accountsId", "positionId", "securityId", "currentValue", "recommendedValue")
    spec = replace(rebalance.POSITIONS, envelope=("profileId", "correlationId"),
                   columns=tuple(c for c in rebalance.POSITIONS.columns if c.name in names))
    changed = (_rows_over_days(spark, root, rebalance.POSITIONS.name, spec).filter("currentValue != recommendedValue")
               .withColumnRenamed("accountsId", "accountId"))
    excluded = _rows_over_days(spark, root, rebalance.GOAL_SETTINGS.name, rebalance.EXCLUDED_ACCOUNTS)
    found = changed.join(excluded, ["correlationId", "goalId", "accountId"], "left_semi")
    return found.select("profileId", "correlationId", "goalId", "accountId", "positionId", "securityId", "currentValue", "recommendedValue")
