"""Portfolio rebalance calculations: run settings and per-goal configuration
sent in requests; goal, account, position and configuration results returned
in responses.  The body schemas start on 2022-01-21, when the service went
live; earlier requested days are rejected.
"""

from __future__ import annotations

from datetime import date

from flatlog.operators.normalize import Level, Out, TableSpec
from flatlog.operators.routing import Route, uri_pattern
from flatlog.plans.services import DEFAULT_HOST, ENVELOPE_BASE, Endpoint, Service

VALID_FROM, VALID_TO = date(2022, 1, 21), date(9999, 12, 31)
PATH = "/calculate$"

# Body shape of rebalance requests.
REQUEST_DDL = """
goals ARRAY<STRUCT<
  configuration STRUCT<
    accountIdsExcludedFromRecommendations ARRAY<STRING>,
    feeInvoices ARRAY<STRUCT<feeAmount DECIMAL(38,2), feeCollectionEntity STRING, invoiceId STRING,
      payingAccounts ARRAY<STRUCT<payingAccountId STRING, sweepAccountPositionId STRING>>>>,
    includeRecommendationsForHypoManaged BOOLEAN, includeRecommendationsForPreManaged BOOLEAN,
    oneTimeWithdrawalAccountId STRING, oneTimeWithdrawalAmount DECIMAL(38,2), oneTimeWithdrawalGoalId STRING,
    rebalanceType STRING, shouldSellAllExistingRetailPositions BOOLEAN,
    withdrawalStatement STRUCT<accountId STRING, amount STRUCT<currencyCode STRING, value DECIMAL(38,2)>,
      goalId STRING, purpose STRING, statementId STRING, sweepPositionId STRING,
      withdrawalDate DATE, withdrawalDueDate DATE, withdrawalType STRING>>,
  goalId STRING>>,
includePreviousDayBalance BOOLEAN, processTriggeredBy STRING, processType STRING,
rebalanceRequestedUserId STRING, runType STRING
"""

# Body shape of rebalance responses.
RESPONSE_DDL = """
goals ARRAY<STRUCT<
  goalId STRING, bondAggregatedRange BOOLEAN, containsNewRecommendation BOOLEAN, goalValue DECIMAL(38,2),
  rebalanceType STRING, withdrawalNotifyAdvisor BOOLEAN,
  configuration STRUCT<oneTimeWithdrawalAmount DECIMAL(38,2), rebalanceType STRING,
    spendingFundCeilingAmount DECIMAL(38,2), spendingFundFloorAmount DECIMAL(38,2), spendingFundTargetAmount DECIMAL(38,2)>,
  accounts ARRAY<STRUCT<
    accountId STRING, accountManagementType STRING, accountType STRING, balance DECIMAL(38,2),
    totalGainLoss DECIMAL(38,2), totalRealizedGainOrLoss DECIMAL(38,2), yearToDateContributionAmount DECIMAL(38,2),
    cashPosition STRUCT<buyOrSellPercentage DECIMAL(38,2), currentValue DECIMAL(38,2), recommendedValue DECIMAL(38,2)>,
    CashInPosition STRUCT<currentValue DECIMAL(38,2), recommendedValue DECIMAL(38,2)>,
    positions ARRAY<STRUCT<
      buyOrSellPercentage DECIMAL(38,2), costBasis DECIMAL(38,2), costBasisMethod STRING,
      costBasisMethodUsedForProcessing STRING, currentValue DECIMAL(38,2), estimatedGainLoss DECIMAL(38,2),
      exchangeableValue DECIMAL(38,2), harvestableLossAmountToSell DECIMAL(38,2), linkedAccountId STRING,
      minimumMarketOrderAdjustment BOOLEAN, newPosition BOOLEAN, positionGroupId STRING, positionGroupIdType STRING,
      positionId STRING, positionInstruction STRING, realizedGainOrLoss DECIMAL(38,2), recommendedPercentage DECIMAL(38,2),
      recommendedPositionUnrealizedGainOrLossAmount DECIMAL(38,2), recommendedSharesToSell DECIMAL(38,2),
      recommendedValue DECIMAL(38,2), securityId STRING, securityIdType STRING, securityName STRING,
      settlementFund BOOLEAN, shareClass STRING, shareClassUpgraded BOOLEAN, shouldHarvestLosses BOOLEAN,
      totalRealizedGainOrLoss DECIMAL(38,2), unrealizedGainOrLoss DECIMAL(38,2),
      identification STRUCT<cusip STRING, securityIdentification STRING, sedol STRING>,
      washSaleTransactions STRUCT<washSaleAccountPositionId STRING, washSaleExpirationDate DATE>>>>>>>
"""


def _cols(level: str, names: str, prefix: str = "") -> tuple[Out, ...]:
    return tuple(Out(f"{prefix}{n}", f"{level}.{n}") for n in names.split())


GOAL = Level("goal", "root.goals")
ACCOUNT = Level("account", "goal.accounts")
POSITION = Level("position", "account.positions")

REQUESTS = TableSpec(
    "rebalancerequest_req",
    columns=_cols("root", "includePreviousDayBalance processTriggeredBy processType rebalanceRequestedUserId runType"),
)

_WS = "goal.configuration.withdrawalStatement"
GOAL_SETTINGS = TableSpec(
    "goals_conf_req",
    levels=(GOAL,),
    columns=(Out("goalId", "goal.goalId"),)
    + _cols(
        "goal.configuration",
        "includeRecommendationsForHypoManaged includeRecommendationsForPreManaged oneTimeWithdrawalAccountId "
        "oneTimeWithdrawalAmount oneTimeWithdrawalGoalId rebalanceType shouldSellAllExistingRetailPositions",
    )
    + (Out("withdrawalStatement_accountID", f"{_WS}.accountId"),)
    + _cols(_WS, "purpose statementId sweepPositionId withdrawalDate withdrawalDueDate withdrawalType", "withdrawalStatement_")
    + _cols(f"{_WS}.amount", "currencyCode value", "withdrawalStatement_amount_"),
)

#: One row per account that pays a fee invoice, with the whole invoice's amount; an invoice without any has one row.
FEE_INVOICES = TableSpec(
    "fee_invoices",
    levels=(GOAL, Level("invoice", "goal.configuration.feeInvoices"), Level("payer", "invoice.payingAccounts")),
    columns=_cols("goal", "goalId") + _cols("invoice", "invoiceId feeAmount feeCollectionEntity")
    + _cols("payer", "payingAccountId sweepAccountPositionId"),
    inherited=("goalId",),
)

#: Accounts for which a call wants no recommendations, by goal.
EXCLUDED_ACCOUNTS = TableSpec(
    "excluded_accounts",
    levels=(GOAL, Level("excluded", "goal.configuration.accountIdsExcludedFromRecommendations")),
    columns=(Out("goalId", "goal.goalId"), Out("accountId", "excluded")),
    gate="accountId",
    envelope=("correlationId",),
)

GOALS = TableSpec(
    "goals_resp",
    levels=(GOAL,),
    columns=_cols("goal", "goalId bondAggregatedRange containsNewRecommendation goalValue rebalanceType withdrawalNotifyAdvisor"),
)

ACCOUNTS = TableSpec(
    "accounts_resp",
    levels=(GOAL, ACCOUNT),
    columns=(Out("goalId", "goal.goalId"), Out("accountsId", "account.accountId"))
    + _cols(
        "account",
        "accountManagementType accountType balance totalGainLoss totalRealizedGainOrLoss yearToDateContributionAmount",
    )
    + _cols("account.cashPosition", "buyOrSellPercentage currentValue recommendedValue", "cashPosition_")
    + _cols("account.CashInPosition", "currentValue recommendedValue", "CashInPosition_"),
    inherited=("goalId",),
)

_POSITION_FIELDS = (
    "buyOrSellPercentage costBasis costBasisMethod costBasisMethodUsedForProcessing currentValue estimatedGainLoss "
    "exchangeableValue harvestableLossAmountToSell linkedAccountId minimumMarketOrderAdjustment newPosition "
    "positionGroupId positionGroupIdType positionId positionInstruction realizedGainOrLoss recommendedPercentage "
    "recommendedPositionUnrealizedGainOrLossAmount recommendedSharesToSell recommendedValue securityId securityIdType "
    "securityName settlementFund shareClass shareClassUpgraded shouldHarvestLosses totalRealizedGainOrLoss "
    "unrealizedGainOrLoss"
)

POSITIONS = TableSpec(
    "positions_resp",
    levels=(GOAL, ACCOUNT, POSITION),
    columns=(Out("goalId", "goal.goalId"), Out("accountsId", "account.accountId"))
    + _cols("position", _POSITION_FIELDS)
    + _cols("position.identification", "cusip securityIdentification sedol", "identification_")
    + _cols("position.washSaleTransactions", "washSaleAccountPositionId washSaleExpirationDate", "washSaleTransactions_"),
    inherited=("goalId", "accountsId"),
)

CONFIGURATION = TableSpec(
    "configuration_resp",
    levels=(GOAL, ACCOUNT),
    columns=(Out("goalId", "goal.goalId"), Out("accountsId", "account.accountId"))
    + _cols(
        "goal.configuration",
        "oneTimeWithdrawalAmount rebalanceType spendingFundCeilingAmount spendingFundFloorAmount spendingFundTargetAmount",
    ),
    inherited=("goalId", "accountsId"),
)

REQUEST_TABLES = (REQUESTS, GOAL_SETTINGS)
RESPONSE_TABLES = (GOALS, ACCOUNTS, POSITIONS, CONFIGURATION)


def request_route(host: str = DEFAULT_HOST) -> Route:
    return Route("req_calculate", "request", "POST", uri_pattern(host, PATH), VALID_FROM, VALID_TO)


def response_route(host: str = DEFAULT_HOST) -> Route:
    return Route("resp_calculate", "response", "POST", uri_pattern(host, PATH), VALID_FROM, VALID_TO)


def service(host: str = DEFAULT_HOST) -> Service:
    return Service(
        name="rebalance",
        log="rebalance_log",
        database="rebalance",
        consumers=("pas",),
        directions=("request", "response"),
        base_columns=ENVELOPE_BASE,
        endpoints=(
            Endpoint(request_route(host), REQUEST_DDL, REQUEST_TABLES),
            Endpoint(response_route(host), RESPONSE_DDL, RESPONSE_TABLES),
        ),
        valid_from=VALID_FROM,
        valid_to=VALID_TO,
        reject_outside=True,
    )
