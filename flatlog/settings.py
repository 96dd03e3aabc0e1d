"""Session-level settings the jobs rely on."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared work folder: the session's checkpoint directory.

    Intermediate results, job outputs of ad-hoc runs and stream checkpoints
    go below it, so they survive the loss of any executor.  A session that
    names none gets one in the warehouse, which all executors reach as well.
    """
    path = spark.sparkContext.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if not path:
        spark.sparkContext.setCheckpointDir(f"{spark.conf.get('spark.sql.warehouse.dir').rstrip('/')}/_work")
        path = spark.sparkContext.getCheckpointDir()
    return path.rstrip("/")


def fresh_dir(spark: SparkSession, label: str) -> str:
    """A new, unique folder name below the shared work folder."""
    return f"{shared_dir(spark)}/flatlog-{label}-{uuid.uuid4().hex[:12]}"
