"""Continuous versions of the base and entity tables.

A stream of logged messages (a folder of Parquet files that grows) is read
with Structured Streaming.  Each micro-batch derives its table rows with the
same operators as the daily jobs and merges them into day-partitioned
tables: only rows not already stored in the batch's days are appended.
Because the merge compares against the stored rows themselves, a batch that
is replayed after a failure, a repeat arriving in a later batch, or a
restart from the checkpoint never adds a row twice, and no unbounded
de-duplication state is kept in memory: the tables are the state.  Each stored
row has its hash beside it, so a batch reads back only the hashes of the days it
touches.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from flatlog.operators.normalize import ENVELOPE, derive_table, needed_schema, parse_messages
from flatlog.operators.routing import route_filter
from flatlog.plans.services import Service, services
from flatlog.settings import fresh_dir
from flatlog.sources.logs import table_path
from flatlog.sources.tables import has_data_files, is_file, path_exists, read_written, remove_own_dir

#: Columns of a staged log, in stored order.
LOG_SCHEMA = (
    "record_id BIGINT, correlationId STRING, profileId STRING, sessionId STRING, consumerId STRING, "
    "req_resp_ts TIMESTAMP, httpMethod STRING, uri STRING, httpStatus INT, body STRING, direction STRING, "
    "consumer STRING, dt DATE"
)


#: Files read per micro-batch, so that a backlog is worked off in batches of bounded size.
FILES_PER_BATCH = 1000
#: Column of stored rows with their hash.
ROW_HASH = "row_hash"


def source_pattern(spark: SparkSession, path: str) -> str:
    """A path the file stream source accepts: a folder as is, a single file
    as a glob that matches exactly that file."""
    if is_file(spark, path):
        return path[:-1] + "[" + path[-1] + "]"
    return path


def read_log_stream(spark: SparkSession, path: str, max_files_per_trigger: int = FILES_PER_BATCH) -> DataFrame:
    """Logged messages arriving as Parquet files under ``path``."""
    reader = spark.readStream.schema(LOG_SCHEMA).option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(source_pattern(spark, path))


def row_hash(df: DataFrame) -> Column:
    """128 bits over all columns; nulls and names count, timestamps to the microsecond."""
    exact = [F.unix_micros(f.name).alias(f.name) if isinstance(f.dataType, T.TimestampType) else F.col(f.name) for f in df.schema.fields]
    return F.unhex(F.md5(F.to_json(F.struct(*exact))))


def new_rows(rows: DataFrame, path: str, days: list) -> DataFrame:
    """The rows that the day-partitioned table at ``path`` does not hold yet, each once (nulls compare equal)."""
    spark = rows.sparkSession
    fresh = rows.distinct().withColumn(ROW_HASH, row_hash(rows))
    if path_exists(spark, path):
        stored = read_written(spark, path, fresh.schema).filter(F.col("dt").isin(days)).select("dt", ROW_HASH)
        fresh = fresh.join(stored, ["dt", ROW_HASH], "left_anti").select(fresh.columns)
    return fresh


def merge_new_rows(rows: DataFrame, path: str, days: list) -> None:
    """Append to the table at ``path`` the rows that it does not hold yet."""
    new_rows(rows, path, days).hint("rebalance", "dt").write.mode("append").partitionBy("dt").parquet(path)


def run_stream(stream: DataFrame, per_batch, checkpoint: str, once: bool = True):
    """Run ``per_batch`` over the stream with progress kept in ``checkpoint``.

    With ``once`` the query processes what is available and stops (a restart
    resumes after the last committed batch); otherwise it keeps running.
    """
    writer = stream.writeStream.foreachBatch(per_batch).option("checkpointLocation", checkpoint)
    if once:
        query = writer.trigger(availableNow=True).start()
        query.awaitTermination()
        return None
    return writer.start()


def _touched(batch: DataFrame) -> dict[str, list]:
    out: dict[str, list] = {}
    for consumer, day in batch.select("consumer", "dt").distinct().collect():
        out.setdefault(consumer, []).append(day)
    return out


def base_batch_writer(service: Service, out: str):
    """``foreachBatch`` function maintaining ``{consumer}_base`` below ``out``."""

    def per_batch(batch: DataFrame, batch_id: int) -> None:
        batch = batch.filter(F.col("consumer").isNotNull() & F.col("dt").isNotNull())
        for consumer, days in _touched(batch).items():
            rows = batch.filter(F.col("consumer") == consumer).select(*service.base_columns, "consumer", "dt")
            merge_new_rows(rows, f"{out.rstrip('/')}/{consumer}_base", days)

    return per_batch


def tables_batch_writer(service: Service, out: str, tables: list[str] | None = None, parallel_writes: int = 8):
    """``foreachBatch`` function maintaining ``{consumer}_{table}`` below ``out``
    for the chosen tables (default: all) of ``service``.  Each batch parses
    its bodies once per endpoint, into files that are kept for the batch only,
    and merges the independent tables from a few driver threads at once.  A
    table reads only its own fields there; a cache would hand it whole bodies."""

    def per_batch(batch: DataFrame, batch_id: int) -> None:
        spark, merges, stores = batch.sparkSession, [], []
        try:
            touched = _touched(batch.filter(F.col("consumer").isNotNull() & F.col("dt").isNotNull()))
            if not touched:
                return
            for ep in service.endpoints:
                specs = [t for t in ep.tables if tables is None or t.name in tables]
                if not specs:
                    continue
                schema = needed_schema(ep.schema, specs)
                msgs = route_filter(batch, ep.route, dated=True).select(*ENVELOPE, "body")
                parsed = parse_messages(msgs, schema).drop("body")
                stores.append(fresh_dir(spark, f"{service.name}-batch"))
                parsed.write.partitionBy("consumer").parquet(stores[-1])
                parsed = read_written(spark, stores[-1], parsed.schema)
                for spec in specs:
                    for consumer, days in touched.items():
                        rows = derive_table(parsed.filter(F.col("consumer") == consumer), schema, spec, distinct=False)
                        merges.append((rows, f"{out.rstrip('/')}/{consumer}_{spec.name}", days))
            with ThreadPoolExecutor(max_workers=max(1, min(parallel_writes, len(merges)))) as pool:
                list(pool.map(lambda m: merge_new_rows(*m), merges))
        finally:
            for path in stores:
                remove_own_dir(spark, path)

    return per_batch


def read_tables(spark: SparkSession, out: str, names: dict[str, str], consumers: tuple[str, ...]) -> DataFrame:
    """Rows per table (by the given display name), consumer and day."""
    frames = []
    for display, stored in names.items():
        for consumer in consumers:
            path = f"{out.rstrip('/')}/{consumer}_{stored}"
            if has_data_files(spark, path):
                frames.append(
                    spark.read.parquet(path).groupBy("dt").agg(F.count(F.lit(1)).alias("row_count")).select(
                        F.lit(display).alias("table_name"), F.lit(consumer).alias("consumer"), "dt", "row_count"
                    )
                )
    out_df = frames[0]
    for f in frames[1:]:
        out_df = out_df.unionByName(f)
    return out_df.filter(F.col("row_count") > 0)


def stream_base_table(spark: SparkSession, root: str) -> DataFrame:
    """The harvest base table maintained from the harvest log read as a stream."""
    svc = services()["harvest"]
    work = fresh_dir(spark, "stream-base")
    run_stream(read_log_stream(spark, table_path(root, svc.log)), base_batch_writer(svc, f"{work}/tables"),
               f"{work}/checkpoint")
    frames = [spark.read.parquet(f"{work}/tables/{c}_base") for c in svc.consumers
              if has_data_files(spark, f"{work}/tables/{c}_base")]
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out.select("consumer", "direction", "dt", "profileId", "correlationId", "sessionId", "consumerId", "req_resp_ts")


#: The nine harvest tables by query name and stored name.
HARVEST_TABLES = {
    "harvest_securities": "req_financial_securities",
    "harvest_unrealized_lots": "req_unrealized_tax_lots",
    "harvest_history": "req_historical_trans",
    "harvest_realized_lots": "req_realized_tax_lots",
    "harvest_opportunities": "resp_harvest_opp_sell_trans",
    "harvest_sell_alternates": "resp_sell_trans_alt_share_classes",
    "harvest_sell_lots": "resp_tax_lots",
    "harvest_buys": "resp_buy_trans",
    "harvest_buy_alternates": "resp_buy_trans_alt_share_classes",
}


def stream_harvest_tables(spark: SparkSession, root: str) -> DataFrame:
    """The nine harvest tables maintained from the harvest log read as a stream."""
    svc = services()["harvest"]
    work = fresh_dir(spark, "stream-harvest")
    run_stream(read_log_stream(spark, table_path(root, svc.log)), tables_batch_writer(svc, f"{work}/tables"),
               f"{work}/checkpoint")
    return read_tables(spark, f"{work}/tables", HARVEST_TABLES, svc.consumers)


def stream_hold_evaluations(spark: SparkSession, root: str) -> DataFrame:
    """Skip evaluations maintained from the hold log read as a stream."""
    svc = services()["hold"]
    table = "resp_get_skp_profile_process_set"
    work = fresh_dir(spark, "stream-hold")
    run_stream(read_log_stream(spark, table_path(root, svc.log)), tables_batch_writer(svc, f"{work}/tables", [table]),
               f"{work}/checkpoint")
    _, spec = svc.table(table)
    frames = [spark.read.parquet(f"{work}/tables/{c}_{table}") for c in svc.consumers
              if has_data_files(spark, f"{work}/tables/{c}_{table}")]
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out.select(*spec.output_names())
