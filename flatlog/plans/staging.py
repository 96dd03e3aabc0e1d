"""Staging: raw gateway records to masked, compacted, per-dataset logs, and
the sink behaviours the daily jobs rely on (per-day overwrite, catalog)."""

from __future__ import annotations

import dataclasses
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flatlog.operators.masking import keeps_raw_values, load_rules, mask_headers, mask_payloads
from flatlog.operators.normalize import ENVELOPE, derive_table, needed_schema, parse_messages
from flatlog.operators.routing import route_filter
from flatlog.plans import entities, jobs
from flatlog.plans.services import services
from flatlog.settings import fresh_dir
from flatlog.sources.gateway import read_envelopes, staged_records
from flatlog.sources.lines import GATEWAY_RECORD, LOG_MESSAGE, read_json_lines
from flatlog.sources.logs import SERVICE_LOGS, read_table, scan_staged
from flatlog.sources.tables import clear_partition, path_exists, read_written, write_partitions

DATASET_KEYS = ["service", "consumer", "direction"]


def compact_logs(
    spark: SparkSession, raw: DataFrame, out: str, dates: list[date] | None = None
) -> DataFrame:
    """Compact raw gateway records of ``dates`` (default: all) into staged
    datasets ``service=/consumer=/direction=/dt=`` below ``out``.

    Only the requested days are replaced, and all of them: datasets that an
    earlier run wrote for such a day and that have no records now are emptied.
    Bodies are copied unchanged.  A
    ``REBALANCE`` on the dataset keys and day lets adaptive execution size the
    files (a day of the hot service is split, small datasets are merged).
    Returns the rows written per dataset and day, read back from ``out``.
    """
    if dates is None:
        dates = sorted(r[0] for r in raw.select("dt").distinct().collect())
    staged = staged_records(raw, dates)
    keys = [*DATASET_KEYS, "dt"]
    stale = set()
    if path_exists(spark, out):
        stored = read_written(spark, out, staged.schema).filter(F.col("dt").isin(dates)).select(*keys).distinct()
        stale = set(stored.collect()) - set(staged.select(*keys).distinct().collect())
    (
        staged.hint("rebalance", *DATASET_KEYS, "dt")
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*DATASET_KEYS, "dt")
        .parquet(out)
    )
    for *dataset, day in stale:
        folder = "/".join([out.rstrip("/"), *(f"{k}={v}" for k, v in zip(DATASET_KEYS, dataset))])
        clear_partition(spark, staged.drop(*DATASET_KEYS), folder, "dt", day)
    written = read_written(spark, out, staged.schema).filter(F.col("dt").isin(dates))
    return written.groupBy(*DATASET_KEYS, "dt").agg(F.count(F.lit(1)).alias("row_count"))


def compact_gateway(spark: SparkSession, root: str) -> DataFrame:
    """Compaction of every raw day of ``gateway_raw`` into a fresh folder."""
    return compact_logs(spark, read_table(spark, root, "gateway_raw"), fresh_dir(spark, "staged"))


def gateway_envelopes(spark: SparkSession, root: str) -> DataFrame:
    """Envelope columns of every raw gateway record."""
    return read_envelopes(read_table(spark, root, "gateway_raw"))


def mask_records(raw: DataFrame, rules: DataFrame) -> DataFrame:
    """Raw records, with all their columns, whose payloads and headers are masked by the active rules.

    A record whose masked paths or headers kept a raw value fails the run.
    """
    config = load_rules(rules)
    masked = raw.withColumns({"_payload": mask_payloads(config), "_headers": mask_headers(config)})
    leak = keeps_raw_values(config, "service", "payload", "_payload", "headers", "_headers")
    checked = F.when(leak, F.raise_error(F.lit("masking left a raw value in place"))).otherwise(F.col("_payload"))
    return masked.withColumns({"payload": checked, "headers": F.col("_headers")}).select(raw.columns)


def mask_gateway(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Mask every raw record and write the result by day to ``out``.

    The raw input is only read.  Each record is checked as it is written, so a
    run that would leave a raw value in place fails before it publishes a day.
    """
    raw = read_table(spark, root, "gateway_raw")
    masked = mask_records(raw, read_table(spark, root, "mask_rules")).select("record_id", "service", "dt", "payload", "headers")
    path = out or fresh_dir(spark, "masked")
    write_partitions(masked, path, sorted(r[0] for r in raw.select("dt").distinct().collect()))
    return read_written(spark, path, masked.schema)


def gateway_job(spark: SparkSession, root: str, out_root: str | None = None, dates: list[date] | None = None) -> DataFrame:
    """Raw gateway records of ``dates`` (default: all) to the published tables of all four services.

    Records are masked before anything is staged, staged by service, consumer,
    direction and day below ``out_root``, and normalized by each service's job.
    Only the requested days are replaced; days before a service's body schema
    are left out of its job.  Returns the rows per service, table and day with
    rows.  Without ``out_root`` the run has folders and databases of its own.
    """
    out = out_root or fresh_dir(spark, "gateway-job")
    raw = read_table(spark, root, "gateway_raw")
    days = sorted(set(dates)) if dates is not None else sorted(r[0] for r in raw.select("dt").distinct().collect())
    masked = mask_records(raw, read_table(spark, root, "mask_rules"))
    compact_logs(spark, masked, f"{out}/staged", days)
    staged = read_written(spark, f"{out}/staged", staged_records(masked).schema)
    written = []
    for name in SERVICE_LOGS:
        svc = services()[name]
        covered = [d for d in days if svc.valid_from <= d <= svc.valid_to]
        run = jobs.run_service_job(spark, svc, staged.filter(F.col("service") == name), out, covered,
                                   database=svc.database if out_root else jobs.own_database(svc, out))
        written += [(name, *row) for row in run.written if row[2]]
    return spark.createDataFrame(written, "service STRING, table_name STRING, dt DATE, row_count BIGINT")


def scan_lines(spark: SparkSession, gateway: str, log: str) -> DataFrame:
    """Raw gateway records and staged messages that are stored as JSON lines in the folders ``gateway`` and ``log``."""
    raw = read_envelopes(read_json_lines(spark, gateway, GATEWAY_RECORD)).drop("service")
    messages = read_json_lines(spark, log, LOG_MESSAGE).select(raw.columns)
    return raw.select(F.lit("gateway_raw").alias("source"), "*").union(messages.select(F.lit("harvest_log"), "*"))


def scan_day(spark: SparkSession, root: str) -> DataFrame:
    """One staging day (2022-02-15) of the harvest request dataset of ``pas``."""
    return scan_staged(read_table(spark, root, "harvest_log"), "pas", "request", date(2022, 2, 15)).frame


def write_base_tables(spark: SparkSession, root: str, out: str) -> DataFrame:
    """Write ``{consumer}_base`` of every service (all messages, routed or not)
    by day below ``out``; return all base rows read back with their service."""
    frames = []
    for name, log_name in SERVICE_LOGS.items():
        svc = services()[name]
        src = read_table(spark, root, log_name)
        consumers = [r[0] for r in src.select("consumer").distinct().collect()]
        for consumer in consumers:
            rows = src.filter(F.col("consumer") == consumer).select(*svc.base_columns, "consumer", "dt").distinct()
            days = [r[0] for r in src.filter(F.col("consumer") == consumer).select("dt").distinct().collect()]
            path = f"{out.rstrip('/')}/{svc.database}/{consumer}_base"
            write_partitions(rows, path, days)
            back = read_written(spark, path, rows.schema).withColumn("service", F.lit(name))
            for c in ("httpMethod", "uri"):
                if c not in back.columns:
                    back = back.withColumn(c, F.lit(None).cast("string"))
            frames.append(back)
    out_df = frames[0]
    for f in frames[1:]:
        out_df = out_df.unionByName(f)
    return out_df.select(
        "service", "consumer", "direction", "dt", "profileId", "correlationId", "sessionId", "consumerId",
        "req_resp_ts", "httpMethod", "uri",
    )


def base_table(spark: SparkSession, root: str) -> DataFrame:
    """Base tables of the four services, written to a fresh folder and read back."""
    return write_base_tables(spark, root, fresh_dir(spark, "base"))


#: Days the sink re-run replaces with response-only input.
RERUN_DAYS = [date(2022, 2, 1), date(2022, 2, 2)]


def write_table_rerun(spark: SparkSession, root: str) -> DataFrame:
    """Write harvest securities for every day, then re-run two days from input
    holding only responses: those two partitions are emptied, the rest stay."""
    svc = services()["harvest"]
    log_df = read_table(spark, root, svc.log)
    path = fresh_dir(spark, "securities")
    all_days = sorted(r[0] for r in log_df.select("dt").distinct().collect())
    table = entities.entity_table(log_df, svc, "req_financial_securities")
    write_partitions(table, path, all_days)
    rerun_input = log_df.filter(F.col("dt").isin(RERUN_DAYS) & (F.col("direction") == "response"))
    write_partitions(entities.entity_table(rerun_input, svc, "req_financial_securities"), path, RERUN_DAYS)
    _, spec = svc.table("req_financial_securities")
    return read_written(spark, path, table.schema).select(*spec.output_names())


#: Day the catalog re-run processes again.
CATALOG_RERUN_DAY = date(2022, 3, 1)


def publish_catalog(spark: SparkSession, root: str, database: str = "hold") -> DataFrame:
    """Run the hold job for every day publishing in ``database``, re-run one
    day, then count every table's rows per day through the catalog."""
    svc = services()["hold"]
    out = fresh_dir(spark, "catalog")
    source = read_table(spark, root, svc.log)
    first = jobs.run_service_job(spark, svc, source, out, database=database)
    jobs.run_service_job(spark, svc, source, out, dates=[CATALOG_RERUN_DAY], database=database)
    grid = spark.createDataFrame([(t, d) for t, d, _ in first.written], "table_name STRING, dt DATE")
    counts = None
    for stored in sorted(first.paths):
        c = (
            spark.table(f"`{database}`.`{stored}`")
            .groupBy("dt")
            .agg(F.count(F.lit(1)).alias("row_count"))
            .select(F.lit(stored).alias("table_name"), "dt", "row_count")
        )
        counts = c if counts is None else counts.unionByName(c)
    joined = grid.join(counts, ["table_name", "dt"], "left")
    return joined.select("table_name", "dt", F.coalesce("row_count", F.lit(0)).cast("bigint").alias("row_count"))


#: Request tables of the harvesting calculator, by query name.
HARVEST_REQUEST_TABLES = {
    "harvest_securities": "req_financial_securities",
    "harvest_unrealized_lots": "req_unrealized_tax_lots",
    "harvest_history": "req_historical_trans",
    "harvest_realized_lots": "req_realized_tax_lots",
}


def normalize_tables(spark: SparkSession, root: str) -> DataFrame:
    """The four harvest request tables from one parse of the bodies, written
    by day; rows per table (query name) and day over both consumers."""
    svc = services()["harvest"]
    run = jobs.run_service_job(
        spark, svc, read_table(spark, root, svc.log), fresh_dir(spark, "normalize"),
        tables=set(HARVEST_REQUEST_TABLES.values()), database=None,
    )
    by_stored = {f"{c}_{t}": q for q, t in HARVEST_REQUEST_TABLES.items() for c in svc.consumers}
    rows = spark.createDataFrame(
        [(by_stored[t], d, n) for t, d, n in run.written if t in by_stored], "table_name STRING, dt DATE, row_count BIGINT"
    )
    return rows.groupBy("table_name", "dt").agg(F.sum("row_count").cast("bigint").alias("row_count")).filter(
        F.col("row_count") > 0
    )


def hold_candidates(spark: SparkSession, root: str) -> DataFrame:
    """Rows of the hold set and hold status tables with their record ids."""
    svc = services()["hold"]
    log_df = read_table(spark, root, svc.log)
    out = None
    for table in ("resp_post_skp_rebalance_process_set", "resp_get_skp_rebalance_process_set"):
        endpoint, spec = svc.table(table)
        keyed = dataclasses.replace(spec, envelope=ENVELOPE + ("record_id",))
        schema = needed_schema(endpoint.schema, [keyed])
        msgs = route_filter(log_df, endpoint.route, dated=True).select(*ENVELOPE, "record_id", "body")
        rows = derive_table(parse_messages(msgs, schema), schema, keyed)
        out = rows if out is None else out.unionByName(rows)
    return out.filter(F.col("profileId").isNotNull())


# Reference SQL (DuckDB) for the staging queries plain SQL can state.

READ_ENVELOPES_SQL = """
SELECT record_id, service, dt,
       caller.profileId AS profileId, caller.correlationId AS correlationId,
       caller.sessionId AS sessionId, caller.consumerId AS consumerId,
       epoch_ms(logged_at_ms) AS req_resp_ts,
       http.method AS httpMethod, http.uri AS uri, http.status AS httpStatus,
       payload AS body, lower(trim(direction)) AS direction
FROM gateway_raw
"""

COMPACT_LOGS_SQL = """
WITH staged AS (
  SELECT CASE service WHEN 'investor-profile' THEN 'profile' WHEN 'harvest-calculator' THEN 'harvest'
                      WHEN 'rebalance-calculator' THEN 'rebalance' WHEN 'rebalance-hold' THEN 'hold' END AS service,
         CASE caller.consumerId WHEN 'ADVICE-PORTAL-SVC' THEN 'pas' WHEN 'DIGITAL-ADVICE-SVC' THEN 'da' END AS consumer,
         lower(trim(direction)) AS direction, dt
  FROM gateway_raw
)
SELECT service, consumer, direction, dt, count(*) AS row_count
FROM staged
WHERE service IS NOT NULL AND consumer IS NOT NULL AND direction IN ('request', 'response')
GROUP BY service, consumer, direction, dt
"""

SCAN_STAGED_SQL = """
SELECT * FROM harvest_log WHERE consumer = 'pas' AND direction = 'request' AND dt = DATE '2022-02-15'
"""

BASE_TABLE_SQL = """
SELECT DISTINCT 'profile' AS service, consumer, direction, dt, profileId, correlationId, sessionId, consumerId,
       req_resp_ts, httpMethod, uri FROM profile_log
UNION ALL
SELECT DISTINCT 'harvest', consumer, direction, dt, profileId, correlationId, sessionId, consumerId,
       req_resp_ts, NULL, NULL FROM harvest_log
UNION ALL
SELECT DISTINCT 'rebalance', consumer, direction, dt, profileId, correlationId, sessionId, consumerId,
       req_resp_ts, httpMethod, uri FROM rebalance_log
UNION ALL
SELECT DISTINCT 'hold', consumer, direction, dt, profileId, correlationId, sessionId, consumerId,
       req_resp_ts, httpMethod, uri FROM hold_log
"""
