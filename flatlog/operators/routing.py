"""Routing of logged messages to endpoints by direction, HTTP method and URI."""

from __future__ import annotations

import re
from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def uri_pattern(host: str, path_regex: str) -> str:
    """Regex for a URI on ``host`` whose path matches ``path_regex``."""
    return ".*" + re.escape(host) + path_regex


def regex_found(column: Column | str, pattern: str) -> Column:
    """``pattern`` (Java regex, case-sensitive) is found anywhere in the column.

    Null input gives null, which a filter or ``when`` treats as no match; the
    plain predicate lets equality tests beside it reach the Parquet scan.
    """
    c = F.col(column) if isinstance(column, str) else column
    return c.rlike(pattern)


def method_is(method: str | None, column: str = "httpMethod") -> Column:
    """Exact, case-sensitive method test; ``None`` accepts any method."""
    if method is None:
        return F.lit(True)
    return F.col(column) == F.lit(method)


def filter_regex(df: DataFrame, column: str, pattern: str) -> DataFrame:
    """Keep rows where ``pattern`` is found in ``column`` (nulls drop)."""
    return df.filter(regex_found(column, pattern))


def filter_method(df: DataFrame, method: str, column: str = "httpMethod") -> DataFrame:
    """Keep rows whose HTTP method equals ``method`` exactly."""
    return df.filter(method_is(method, column))


@dataclass(frozen=True)
class Route:
    """Which messages an endpoint receives.  Bounds of validity are inclusive."""

    name: str
    direction: str
    method: str | None
    pattern: str
    valid_from: date = date(1970, 1, 1)
    valid_to: date = date(9999, 12, 31)

    def matches(self, dated: bool = False) -> Column:
        """Predicate (null counts as false) selecting this endpoint's messages."""
        cond = (F.col("direction") == F.lit(self.direction)) & method_is(self.method) & regex_found("uri", self.pattern)
        if dated and (self.valid_from > date(1970, 1, 1) or self.valid_to < date(9999, 12, 30)):
            cond = cond & F.col("dt").between(F.lit(self.valid_from), F.lit(self.valid_to))
        return cond


def route_filter(df: DataFrame, route: Route, dated: bool = False) -> DataFrame:
    """Messages of one endpoint: direction, exact method and URI regex."""
    return df.filter(route.matches(dated))


def route_endpoint(df: DataFrame, routes: list[Route], keep: list[str] | None = None) -> DataFrame:
    """One row per (message, matching endpoint) with column ``endpoint``.

    Endpoints are tested independently, so a message may match none or
    several.  The endpoint list is a small fixed configuration, so matching is
    a narrow projection plus one generator, with no join or shuffle.
    """
    names = F.array_compact(F.array(*[F.when(r.matches(), F.lit(r.name)) for r in routes]))
    cols = keep if keep is not None else df.columns
    return df.select(*cols, F.explode(names).alias("endpoint"))
