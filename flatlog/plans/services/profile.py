"""Investor profiles: portfolio-level fields and goals of created, retrieved
and updated profiles, from requests and responses.

All five endpoints share one body shape.  The body's ``profileId`` replaces
the envelope's when present.
"""

from __future__ import annotations

from datetime import date

from flatlog.operators.normalize import ANY, ENVELOPE, Level, Out, TableSpec
from flatlog.operators.routing import Route, uri_pattern
from flatlog.plans.services import DEFAULT_HOST, ENVELOPE_BASE, Endpoint, Service

# Body shape shared by every profile endpoint.
BODY_DDL = """
shortTermTaxRate DECIMAL(38,15), nextRebalanceDate DATE, taxBracket STRING,
accounts ARRAY<STRUCT<
  accountId STRING,
  defaultSecurityPositionInstructions ARRAY<STRUCT<securityId STRING, securityIdType STRING, positionInstruction STRING>>,
  newSpendingPosition STRUCT<securityId STRING, securityIdType STRING, positionInstruction STRING>,
  positions ARRAY<STRUCT<positionId STRING, positionInstruction STRING>>,
  accountRecordKeeper STRING>>,
goals ARRAY<STRUCT<
  goalId STRING,
  alternateSecurities ARRAY<STRUCT<securityId STRING, securityIdType STRING, subAssetClass STRING,
    lastUpdatedDateTime TIMESTAMP, lastUpdatedUserId STRING>>,
  spendingFund STRUCT<targetAmount DECIMAL(38,15), ceilingAmount DECIMAL(38,15), floorAmount DECIMAL(38,15), accountId STRING>,
  subAssetClassOverrides ARRAY<STRUCT<subAssetClass STRING, target BIGINT, lastUpdatedDateTime TIMESTAMP, lastUpdatedUserId STRING>>,
  tilts STRUCT<
    bond STRUCT<tilt STRING, lastUpdatedDateTime TIMESTAMP, lastUpdatedUserId STRING>,
    fund STRUCT<tilt STRING, lastUpdatedDateTime TIMESTAMP, lastUpdatedUserId STRING>,
    equity STRUCT<tilt STRING, activeEquityTarget BIGINT, lastUpdatedDateTime TIMESTAMP, lastUpdatedUserId STRING>>>>,
version BIGINT, lastUpdatedDateTime TIMESTAMP, lastSavedDateTime TIMESTAMP, lastUpdatedUserId STRING, profileId STRING
"""

IDENTITY = "root.profileId"
VALID_FROM, VALID_TO = date(2021, 9, 1), date(9999, 12, 30)

_PORTFOLIO = "shortTermTaxRate nextRebalanceDate taxBracket version lastUpdatedDateTime lastSavedDateTime lastUpdatedUserId"

_GOAL_COLUMNS = (
    (Out("goalId", "goal.goalId"),)
    + tuple(Out(f"spendingFund_{n}", f"goal.spendingFund.{n}") for n in "targetAmount ceilingAmount floorAmount accountId".split())
    + tuple(Out(f"bond_{n}", f"goal.tilts.bond.{n}") for n in "tilt lastUpdatedDateTime lastUpdatedUserId".split())
    + tuple(Out(f"fund_{n}", f"goal.tilts.fund.{n}") for n in "tilt lastUpdatedDateTime lastUpdatedUserId".split())
    + tuple(
        Out(f"equity_{n}", f"goal.tilts.equity.{n}")
        for n in "tilt activeEquityTarget lastUpdatedDateTime lastUpdatedUserId".split()
    )
)


def portfolio(name: str) -> TableSpec:
    """Root-level profile fields, one row per message."""
    return TableSpec(name, columns=tuple(Out(n, f"root.{n}") for n in _PORTFOLIO.split()), gate=ANY, identity=IDENTITY)


def goals(name: str) -> TableSpec:
    """One row per goal, with the spending fund and the three tilts flattened."""
    return TableSpec(name, levels=(Level("goal", "root.goals"),), columns=_GOAL_COLUMNS, gate=ANY, identity=IDENTITY)


# Tables over the messages of all endpoints, which direction and method tell apart.
_CALL = ENVELOPE + ("direction", "httpMethod")


def _own(level: str, names: str, prefix: str = "") -> tuple[Out, ...]:
    return tuple(Out(f"{prefix}{n}", f"{level}.{n}") for n in names.split())


#: One row per instruction of an account, for a position or by default; an account without any has one row.
ACCOUNTS = TableSpec(
    "accounts",
    envelope=_CALL,
    levels=(
        Level("account", "root.accounts"),
        Level("entry", "account", merge=(
            ("positions", ("positionId", "positionInstruction")),
            ("defaultSecurityPositionInstructions", ("securityId", "securityIdType", "positionInstruction")),
        )),
    ),
    columns=_own("account", "accountId accountRecordKeeper")
    + _own("account.newSpendingPosition", "securityId securityIdType positionInstruction", "newSpendingPosition_")
    + _own("entry", "item positionId securityId securityIdType positionInstruction"),
    identity=IDENTITY,
)

#: One row per alternate security or sub-asset-class override of a goal.
ALTERNATE_SECURITIES = TableSpec(
    "alternate_securities",
    envelope=_CALL,
    levels=(
        Level("goal", "root.goals"),
        Level("entry", "goal", merge=(
            ("alternateSecurities", ("securityId", "securityIdType", "subAssetClass", "lastUpdatedDateTime", "lastUpdatedUserId")),
            ("subAssetClassOverrides", ("subAssetClass", "target", "lastUpdatedDateTime", "lastUpdatedUserId")),
        )),
    ),
    columns=_own("goal", "goalId")
    + _own("entry", "item securityId securityIdType subAssetClass target lastUpdatedDateTime lastUpdatedUserId"),
    gate="item",
    identity=IDENTITY,
)


# (endpoint, direction, method, path regex, portfolio table, goals table)
ENDPOINTS = (
    ("resp_create", "response", "POST", "/profiles$", "resp_create_portfolio", "resp_create_investor_goals"),
    ("resp_retrieve", "response", "GET", "/profiles/.+", "resp_retrieve_portfolio", "resp_retrieve_investor_goals"),
    ("resp_update", "response", "PUT", "/profiles/.+", "resp_update_portfolio", "resp_update_investor_goals"),
    ("req_create", "request", "POST", "/profiles$", "req_create_portfolio", "req_create_investor_goals"),
    ("req_update", "request", "PUT", "/profiles/.+", "req_update_portfolio", "req_update_investor_goals"),
)


def routes(host: str = DEFAULT_HOST) -> list[Route]:
    return [Route(n, d, m, uri_pattern(host, p), VALID_FROM, VALID_TO) for n, d, m, p, _, _ in ENDPOINTS]


def service(host: str = DEFAULT_HOST) -> Service:
    endpoints = tuple(
        Endpoint(route, BODY_DDL, (portfolio(pt), goals(gt))) for route, (_, _, _, _, pt, gt) in zip(routes(host), ENDPOINTS)
    )
    return Service(
        name="profile",
        log="profile_log",
        database="profile",
        consumers=("pas",),
        directions=("request", "response"),
        base_columns=ENVELOPE_BASE,
        endpoints=endpoints,
        valid_from=VALID_FROM,
        valid_to=VALID_TO,
    )
