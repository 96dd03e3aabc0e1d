"""Current hold state per consumer and client, kept by idempotent upserts.

Each day's hold responses are merged into a state table keyed by
``(consumer, profileId)``.  The surviving row is the one with the greatest
``lastUpdated``, then the latest ``req_resp_ts`` (nulls lowest), then the
greatest ``record_id``, then the earliest ``dt``.  That choice is a maximum
under a total order, so merging is associative, commutative and idempotent:
days can arrive late, out of order or twice and the state never rolls back.

A merge is one aggregation (``max`` of an ordered struct per key) with
partial, map-side aggregation, so a client with a third of all rows is
reduced inside every task before the shuffle.  Each merge writes a new
version of the state; readers take the latest complete one.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flatlog.settings import fresh_dir
from flatlog.sources.tables import path_exists

KEY = ["consumer", "profileId"]
PAYLOAD = ["holdRebalance", "lastUpdatedBy", "expirationDate", "lastUpdated"]
STATE_COLUMNS = KEY + PAYLOAD + ["source_dt"]


def _ranked(candidates: DataFrame) -> DataFrame:
    """Candidates in state form with their ordering key."""
    return candidates.select(
        *KEY,
        F.struct(
            F.col("lastUpdated").alias("k1"),
            F.col("req_resp_ts").alias("k2"),
            F.col("record_id").alias("k3"),
            (-F.unix_date(F.col("source_dt"))).alias("k4"),
            *[F.col(c) for c in PAYLOAD],
            F.col("source_dt"),
        ).alias("best"),
    )


def merge(state: DataFrame | None, updates: DataFrame) -> DataFrame:
    """Merge candidate rows (``updates``: payload, ``req_resp_ts``, ``record_id``,
    ``dt``) into ``state`` (as returned by this function, or None)."""
    cand = updates.filter(F.col("profileId").isNotNull()).withColumnRenamed("dt", "source_dt")
    ranked = _ranked(cand)
    if state is not None:
        ranked = ranked.unionByName(state.select(*KEY, "best"))
    return ranked.groupBy(*KEY).agg(F.max("best").alias("best"))


def state_rows(merged: DataFrame) -> DataFrame:
    return merged.select(*KEY, *[F.col(f"best.{c}").alias(c) for c in PAYLOAD + ["source_dt"]])


def upsert(spark: SparkSession, state_path: str, updates: DataFrame) -> str:
    """Merge ``updates`` into the state stored under ``state_path`` and write
    the next version; returns the path of the version written."""
    versions = _versions(spark, state_path)
    current = spark.read.parquet(f"{state_path}/v={versions[-1]}") if versions else None
    nxt = (versions[-1] + 1) if versions else 1
    target = f"{state_path}/v={nxt}"
    merge(current, updates).write.mode("overwrite").parquet(target)
    return target


def read_state(spark: SparkSession, state_path: str) -> DataFrame:
    """The latest version of the state as flat rows."""
    versions = _versions(spark, state_path)
    if not versions:
        raise FileNotFoundError(state_path)
    return state_rows(spark.read.parquet(f"{state_path}/v={versions[-1]}"))


def _versions(spark: SparkSession, state_path: str) -> list[int]:
    if not path_exists(spark, state_path):
        return []
    jvm = spark.sparkContext._jvm
    root = jvm.org.apache.hadoop.fs.Path(state_path)
    fs = root.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    out = []
    for st in fs.listStatus(root):
        name = st.getPath().getName()
        if name.startswith("v=") and fs.exists(jvm.org.apache.hadoop.fs.Path(st.getPath(), "_SUCCESS")):
            out.append(int(name[2:]))
    return sorted(out)


def hold_state_upsert(spark: SparkSession, root: str) -> DataFrame:
    """Merge all hold responses into a fresh state table in three out-of-order
    batches (latest days first, then the earliest, then a re-run of the
    latest) and return the final state."""
    from flatlog.plans.staging import hold_candidates

    candidates = hold_candidates(spark, root)
    path = fresh_dir(spark, "hold-state")
    split = date(2022, 2, 15)
    late, early = candidates.filter(F.col("dt") >= F.lit(split)), candidates.filter(F.col("dt") < F.lit(split))
    for batch in (late, early, late):
        upsert(spark, path, batch)
    return read_state(spark, path)
