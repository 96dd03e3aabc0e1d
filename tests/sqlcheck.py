"""Running reference SQL in DuckDB over the test tables and comparing results."""

from __future__ import annotations

import datetime as dt
import glob
import os
from collections import Counter

import duckdb

from tests.brute import spark_rows

UTC = dt.timezone.utc
EPOCH = dt.datetime(1970, 1, 1, tzinfo=UTC)


def duckdb_rows(folder: str, sql: str) -> Counter:
    """Rows of ``sql`` over every table of ``folder`` (as views by name);
    timestamps as epoch microseconds."""
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for path in glob.glob(os.path.join(folder, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return Counter(tuple(_norm(v) for v in row) for row in con.execute(sql).fetchall())


def _norm(v):
    if isinstance(v, dt.datetime):
        if v.tzinfo is None:
            v = v.replace(tzinfo=UTC)
        return round((v - EPOCH) / dt.timedelta(microseconds=1))
    if isinstance(v, list):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dict):
        return tuple((k, _norm(x)) for k, x in v.items())
    return v


def spark_multiset(df) -> Counter:
    from pyspark.sql import functions as F
    from pyspark.sql import types as T

    cols = [
        F.unix_micros(F.col(f.name)).alias(f.name) if isinstance(f.dataType, T.TimestampType) else F.col(f.name)
        for f in df.schema.fields
    ]
    return Counter(tuple(_norm(v) for v in r) for r in df.select(*cols).collect())


__all__ = ["duckdb_rows", "spark_multiset", "spark_rows"]
