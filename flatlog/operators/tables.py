"""Final table steps: identity resolution, presence gates, projection and
de-duplication."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def select_output(df: DataFrame, columns: list[str], gate: str | None = None) -> DataFrame:
    """Optional not-null gate on ``gate`` (need not be output), projection of
    ``columns``, then de-duplication; nulls compare equal to each other."""
    if gate is not None:
        df = df.filter(F.col(gate).isNotNull())
    return df.select(*columns).distinct()


def any_present(columns: list[str]) -> Column:
    """True when some column is non-null; false, 0 and "" count as present."""
    cond = F.lit(False)
    for c in columns:
        cond = cond | F.col(c).isNotNull()
    return cond


def keep_any_present(df: DataFrame, columns: list[str]) -> DataFrame:
    """Keep rows in which at least one of ``columns`` is present."""
    return df.filter(any_present(columns))


def resolve_identity(df: DataFrame, body_id: Column | str, target: str = "profileId") -> DataFrame:
    """The id found in the body wins; the envelope's ``target`` is the fallback."""
    body_col = F.col(body_id) if isinstance(body_id, str) else body_id
    return df.withColumn(target, F.coalesce(body_col, F.col(target)))


def distinct_projection(df: DataFrame, columns: list[str]) -> DataFrame:
    """Distinct rows over ``columns``, nested ones included (arrays compare
    element by element, order and nulls included)."""
    return df.select(*columns).distinct()
