"""Writing date-partitioned tables and publishing them in the catalog.

Writes replace exactly the ``dt`` partitions being written (dynamic
partition overwrite) and leave every other day untouched.  A day that had
input but yields no rows is cleared by overwriting that one partition with
no rows, so a re-run never leaves stale data behind.
"""

from __future__ import annotations

import logging
import uuid
from datetime import date

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from flatlog.settings import fresh_dir

log = logging.getLogger(__name__)

#: Rows per output file aimed at, and the most files of one partition.
ROWS_PER_FILE, MAX_FILES = 5_000_000, 64


def write_partitions(
    df: DataFrame,
    path: str,
    days: list[date],
    partition: str = "dt",
    expected: dict[date, int] | None = None,
    restricted: bool = False,
    rows_per_file: int = ROWS_PER_FILE,
    max_files: int = MAX_FILES,
) -> dict[date, int]:
    """Write ``df`` into ``path`` partitioned by ``partition``, replacing only
    the partitions of ``days``; a day of ``days`` without rows is cleared.

    Returns the rows written per day.  The counts are observed metrics of the
    write itself, computed in its final stage.

    Each day is dealt to as many files as its size asks for, ``max_files`` at
    most; adaptive execution puts small days together into one task.
    ``expected`` gives the rows of each day, where the caller knows them
    roughly; otherwise they are counted first.

    ``restricted`` says the caller already limited ``df`` to ``days`` at its
    source.  The day filter is then not repeated on top of the plan, where,
    over wide projections of nested fields, Catalyst's constraint
    propagation can grow without bound.
    """
    days = sorted(set(days))
    if not days:
        return {}
    spark = df.sparkSession
    rows = df if restricted else df.filter(F.col(partition).isin(days))
    if expected is None:
        expected = dict(rows.groupBy(partition).count().collect())
    files = {d: min(max_files, -(-n // rows_per_file)) for d, n in expected.items() if n > rows_per_file}
    file = F.lit(0).cast("long")
    if files:
        count = F.create_map(*[F.lit(x) for item in files.items() for x in item])[F.col(partition)]
        file = F.pmod(F.xxhash64(*df.columns), F.coalesce(count, F.lit(1)))
    obs = Observation(f"written_{uuid.uuid4().hex}")
    metrics = [F.count_if(F.col(partition) == F.lit(d)).alias(d.isoformat()) for d in days]
    (
        rows.repartition(partition, file)
        .observe(obs, *metrics)
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(partition)
        .parquet(path)
    )
    counts = {d: int(obs.get.get(d.isoformat(), 0) or 0) for d in days}
    for day, n in counts.items():
        if n == 0 and path_exists(spark, f"{path.rstrip('/')}/{partition}={day.isoformat()}"):
            clear_partition(spark, df, path, partition, day)
    return counts


def has_data_files(spark: SparkSession, path: str, partition: str = "dt") -> bool:
    """Whether a day-partitioned table holds any Parquet file."""
    hpath, fs = _hadoop_path(spark, f"{path.rstrip('/')}/{partition}=*/*.parquet")
    found = fs.globStatus(hpath)
    return found is not None and len(found) > 0


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder exists (a metadata lookup, no data read)."""
    hpath, fs = _hadoop_path(spark, path)
    return bool(fs.exists(hpath))


def is_file(spark: SparkSession, path: str) -> bool:
    """Whether a path of any store is a single file."""
    hpath, fs = _hadoop_path(spark, path)
    return bool(fs.exists(hpath) and fs.getFileStatus(hpath).isFile())


def _hadoop_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath, hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def clear_partition(spark: SparkSession, like: DataFrame, path: str, partition: str, day: date) -> None:
    """Empty one partition of a table written by :func:`write_partitions`."""
    empty = like.drop(partition).limit(0)
    empty.write.mode("overwrite").parquet(f"{path.rstrip('/')}/{partition}={day.isoformat()}")
    log.info("cleared %s partition %s=%s", path, partition, day)


def read_written(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """A table written by :func:`write_partitions`, read with its known schema
    (so a table whose days all came out empty reads as empty)."""
    return spark.read.schema(schema).parquet(path)


def stored(df: DataFrame, label: str) -> DataFrame:
    """``df`` written below the shared work folder and read back, so that what
    reads it several times parses no message again."""
    path = fresh_dir(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def table_ddl(schema: T.StructType, partition: str = "dt") -> str:
    cols = [f for f in schema.fields if f.name != partition] + [f for f in schema.fields if f.name == partition]
    return ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in cols)


def publish(
    spark: SparkSession,
    database: str,
    table: str,
    path: str,
    database_location: str | None = None,
    schema: T.StructType | None = None,
) -> str:
    """Register the table stored at ``path`` as ``database.table``.

    The database is created if missing (at ``database_location`` when
    given).  The table is external, so dropping it never deletes data; a
    registration of another folder is dropped with its partitions and made anew.  A managed table of the
    same name is refused rather than replaced.  Writers keep writing by path
    with dynamic partition overwrite, so re-running one day through the
    catalog never replaces the other days.
    """
    location = f" LOCATION '{database_location}'" if database_location else ""
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}`{location}")
    name = f"`{database}`.`{table}`"
    if spark.catalog.tableExists(f"{database}.{table}"):
        info = {r[0]: r[1] for r in spark.sql(f"DESCRIBE TABLE EXTENDED {name}").collect()}
        if (info.get("Type") or "").upper() == "MANAGED":
            raise ValueError(f"{database}.{table} is a managed table; refusing to re-point it")
        if (info.get("Location") or "").rstrip("/") not in (path.rstrip("/"), "file:" + path.rstrip("/")):
            spark.sql(f"DROP TABLE {name}")
    if spark.catalog.tableExists(f"{database}.{table}"):
        pass
    elif schema is not None:
        spark.sql(f"CREATE TABLE {name} ({table_ddl(schema)}) USING parquet PARTITIONED BY (dt) LOCATION '{path}'")
    else:
        spark.sql(f"CREATE TABLE {name} USING parquet LOCATION '{path}'")
    if spark.table(name).columns and "dt" in [p.name for p in spark.catalog.listColumns(table, database) if p.isPartition]:
        spark.sql(f"ALTER TABLE {name} RECOVER PARTITIONS")
    spark.sql(f"REFRESH TABLE {name}")
    return f"{database}.{table}"


def remove_own_dir(spark: SparkSession, path: str) -> None:
    """Delete a folder this run created itself (scratch stores only)."""
    hpath, fs = _hadoop_path(spark, path)
    fs.delete(hpath, True)
