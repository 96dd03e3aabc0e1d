"""Rebalance holds and skip evaluations.

The current job reads responses only: holds as set (POST) and as read back
(GET), and skip evaluations with one row per reason detail.  The older daily
tables also read hold requests and gate hold reads on the updating user.
"""

from __future__ import annotations

from datetime import date

from flatlog.operators.normalize import Level, Out, TableSpec
from flatlog.operators.routing import Route, uri_pattern
from flatlog.plans.services import DEFAULT_HOST, ENVELOPE_BASE, Endpoint, Service

HOLD_PATH = "/clients/rebalance-hold$"
EVALUATE_PATH = "/profiles/.*/evaluate$"

# Body shape of hold requests.
REQUEST_DDL = "holdRebalance BOOLEAN, lastUpdatedBy STRING"
# Body shape of hold responses (set and read back).
RESPONSE_DDL = "holdRebalance BOOLEAN, lastUpdatedBy STRING, expirationDate DATE, lastUpdated TIMESTAMP"
# Body shape of skip evaluations.
EVALUATE_DDL = """
details ARRAY<STRUCT<applicationCode STRING, message STRING>>,
eligiblePortfolioManagementTriggers ARRAY<STRING>, skipClient BOOLEAN
"""

_HOLD = tuple(Out(n, f"root.{n}") for n in "holdRebalance lastUpdatedBy expirationDate lastUpdated".split())

HOLD_SET = TableSpec("resp_post_skp_rebalance_process_set", columns=_HOLD, gate="lastUpdated")
HOLD_STATUS = TableSpec("resp_get_skp_rebalance_process_set", columns=_HOLD, gate="lastUpdated")
EVALUATIONS = TableSpec(
    "resp_get_skp_profile_process_set",
    levels=(Level("detail", "root.details"),),
    columns=(
        Out("applicationCode", "detail.applicationCode"),
        Out("message", "detail.message"),
        Out("eligiblePortfolioManagementTriggers", "root.eligiblePortfolioManagementTriggers", "json"),
        Out("skipClient", "root.skipClient"),
    ),
    gate="skipClient",
)

DAILY_DETAILS = TableSpec(
    "resp_dly_details",
    levels=(Level("detail", "root.details"),),
    columns=(
        Out("skipClient", "root.skipClient"),
        Out("details_applicationcode", "detail.applicationCode"),
        Out("details_message", "detail.message"),
        Out("eligiblePortfolioManagementTriggers", "root.eligiblePortfolioManagementTriggers", "json"),
    ),
    gate="skipClient",
)
DAILY_REQUESTS = TableSpec(
    "req_dly_rebalance",
    columns=tuple(Out(n, f"root.{n}") for n in "holdRebalance lastUpdatedBy".split()),
    gate="lastUpdatedBy",
)
DAILY_FEES = TableSpec("resp_dly_fees", columns=_HOLD, gate="lastUpdatedBy")

VALID_FROM = date(2020, 7, 1)
DAILY_FROM, DAILY_TO = date(1970, 1, 1), date(9999, 12, 30)


def hold_set_route(host: str = DEFAULT_HOST) -> Route:
    return Route("resp_post_hold", "response", "POST", uri_pattern(host, HOLD_PATH), VALID_FROM)


def hold_status_route(host: str = DEFAULT_HOST) -> Route:
    return Route("resp_get_hold", "response", "GET", uri_pattern(host, HOLD_PATH), VALID_FROM)


def evaluate_route(host: str = DEFAULT_HOST) -> Route:
    return Route("resp_get_evaluate", "response", "GET", uri_pattern(host, EVALUATE_PATH), VALID_FROM)


def hold_request_route(host: str = DEFAULT_HOST) -> Route:
    return Route("req_post_hold", "request", "POST", uri_pattern(host, HOLD_PATH), DAILY_FROM, DAILY_TO)


def service(host: str = DEFAULT_HOST) -> Service:
    return Service(
        name="hold",
        log="hold_log",
        database="hold",
        consumers=("da", "pas"),
        directions=("response",),
        base_columns=ENVELOPE_BASE,
        endpoints=(
            Endpoint(hold_set_route(host), RESPONSE_DDL, (HOLD_SET,)),
            Endpoint(hold_status_route(host), RESPONSE_DDL, (HOLD_STATUS,)),
            Endpoint(evaluate_route(host), EVALUATE_DDL, (EVALUATIONS,)),
        ),
        valid_from=VALID_FROM,
    )


def daily_service(host: str = DEFAULT_HOST) -> Service:
    def daily(route: Route) -> Route:
        return Route(route.name, route.direction, route.method, route.pattern, DAILY_FROM, DAILY_TO)

    return Service(
        name="hold_daily",
        log="hold_log",
        database="hold_daily",
        consumers=("da", "pas"),
        directions=("request", "response"),
        base_columns=ENVELOPE_BASE,
        endpoints=(
            Endpoint(daily(evaluate_route(host)), EVALUATE_DDL, (DAILY_DETAILS,)),
            Endpoint(hold_request_route(host), REQUEST_DDL, (DAILY_REQUESTS,)),
            Endpoint(daily(hold_status_route(host)), RESPONSE_DDL, (DAILY_FEES,)),
        ),
        valid_from=DAILY_FROM,
        valid_to=DAILY_TO,
    )
