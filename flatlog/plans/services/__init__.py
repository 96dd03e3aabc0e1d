"""Table definitions of the four investment-advice services.

Each service is data: its log, consumers, body shapes, endpoints (a route
plus the tables derived from its messages) and the envelope columns of its
base table.  The jobs in ``flatlog.plans.jobs`` run any of them.
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date
from functools import lru_cache

from pyspark.sql import types as T

from flatlog.operators.normalize import TableSpec
from flatlog.operators.routing import Route

DEFAULT_HOST = "example.com"


@dataclass(frozen=True)
class Endpoint:
    """A route, the body shape of its messages (Spark DDL) and the tables it feeds."""

    route: Route
    ddl: str
    tables: tuple[TableSpec, ...]

    @property
    def schema(self) -> T.StructType:
        return body_schema(self.ddl)


@dataclass(frozen=True)
class Service:
    """A service's datasets and how they become tables.

    An endpoint may appear in several versions (same route name, disjoint
    validity windows, each with its own body shape and table definitions);
    every message is read with the version in force on its staging day.

    ``valid_from`` / ``valid_to`` bound the staging days the body schemas
    cover; with ``reject_outside`` a requested day outside them fails the run
    before anything is written.
    """

    name: str
    log: str
    database: str
    consumers: tuple[str, ...]
    directions: tuple[str, ...]
    base_columns: tuple[str, ...]
    endpoints: tuple[Endpoint, ...]
    valid_from: date = date(1970, 1, 1)
    valid_to: date = date(9999, 12, 31)
    reject_outside: bool = False

    def __post_init__(self) -> None:
        # Versions of one endpoint (same route name) must not overlap in time.
        by_route: dict[str, list[Route]] = {}
        for ep in self.endpoints:
            by_route.setdefault(ep.route.name, []).append(ep.route)
        for name, routes in by_route.items():
            routes = sorted(routes, key=lambda r: r.valid_from)
            for a, b in zip(routes, routes[1:]):
                if b.valid_from <= a.valid_to:
                    raise ValueError(f"{self.name}: versions of endpoint {name} overlap")

    def table_names(self) -> list[str]:
        names: list[str] = []
        for ep in self.endpoints:
            names += [t.name for t in ep.tables if t.name not in names]
        return names

    def table_versions(self, name: str) -> list[tuple[Endpoint, TableSpec]]:
        """Every (endpoint version, definition) of a table, oldest first."""
        found = [(ep, t) for ep in self.endpoints for t in ep.tables if t.name == name]
        if not found:
            raise KeyError(f"{self.name} has no table {name}")
        return sorted(found, key=lambda et: et[0].route.valid_from)

    def table(self, name: str) -> tuple[Endpoint, TableSpec]:
        """The latest version of a table and its endpoint."""
        return self.table_versions(name)[-1]


@lru_cache(maxsize=None)
def body_schema(ddl: str) -> T.StructType:
    """Struct type of a body DDL (needs an active Spark session)."""
    return T.StructType.fromDDL(ddl)


ENVELOPE_BASE = ("profileId", "correlationId", "sessionId", "consumerId", "req_resp_ts", "httpMethod", "uri", "direction")


def services(host: str = DEFAULT_HOST) -> dict[str, Service]:
    """All services by name, with URIs on ``host``."""
    from flatlog.plans.services import harvest, hold, profile, rebalance

    return {
        "profile": profile.service(host),
        "harvest": harvest.service(host),
        "rebalance": rebalance.service(host),
        "hold": hold.service(host),
        "hold_daily": hold.daily_service(host),
    }
