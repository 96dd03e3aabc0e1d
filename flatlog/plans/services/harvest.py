"""Tax-loss-harvesting calculator: requests (securities, lots, history) and
responses (opportunities with their sale, lots, buys and alternates).

The opportunity key ``harvestOpportunityId`` is derived from the message
(correlation id, logged time) and the opportunity's position, so every
descendant table carries the same key in every run.
"""

from __future__ import annotations

from datetime import date

from flatlog.operators.normalize import ANY, Key, Level, Out, TableSpec
from flatlog.operators.routing import Route, uri_pattern
from flatlog.plans.services import DEFAULT_HOST, Endpoint, Service

PATH = "/tax-loss-harvesting-calculator$"

# Body shape of requests sent to the calculator.
REQUEST_DDL = """
clientUid STRING,
financialSecurities ARRAY<STRUCT<
  accountPositionId STRING, costBasisMethod STRING, securityId STRING, securityIdType STRING,
  unrealizedTaxLots ARRAY<STRUCT<averageCostPerShare DECIMAL(38,2), covered BOOLEAN, gainOrLossAmount DECIMAL(38,2),
    hasPartialCost BOOLEAN, id STRING, lotType STRING, quantity DECIMAL(38,2), securityId STRING, term STRING,
    tradeDateTime TIMESTAMP, tradeType STRING>>>>,
historicalTransactions ARRAY<STRUCT<accountPositionId STRING, securityId STRING, securityIdType STRING,
  tradeDate DATE, tradeStatus STRING, tradeType STRING>>,
realizedTaxLots ARRAY<STRUCT<accountPositionId STRING, gainOrLossAmount DECIMAL(38,2), id STRING, lotType STRING,
  securityId STRING, securityIdType STRING, tradeDateTime TIMESTAMP, tradeType STRING>>
"""

# Body shape of the calculator's responses.
RESPONSE_DDL = """
aggregateMinimumHarvestableMarketValue STRING, clientUid STRING,
harvestOpportunities ARRAY<STRUCT<
  buyTransactions ARRAY<STRUCT<
    accountPositionId STRING,
    alternateShareClasses ARRAY<STRUCT<securityId STRING, tradeType STRING, washSaleAccountPositionId STRING,
      washSaleExpirationDate DATE, washSaleImminent STRING>>,
    securityId STRING, tradeType STRING, washSaleExpirationDate DATE, washSaleImminent STRING>>,
  opportunityCodes ARRAY<STRING>,
  opportunityDate STRUCT<year BIGINT, month BIGINT, day BIGINT>,
  sellTransaction STRUCT<
    accountPositionId STRING,
    alternateShareClasses ARRAY<STRUCT<securityId STRING, tradeType STRING, washSaleAccountPositionId STRING,
      washSaleExpirationDate DATE, washSaleImminent STRING>>,
    costBasisMethod STRING, securityId STRING,
    taxLots ARRAY<STRUCT<averageCostPerShare DECIMAL(38,2), covered BOOLEAN, gainOrLossAmount DECIMAL(38,2),
      hasPartialCost BOOLEAN, id STRING, lotType STRING, quantity DECIMAL(38,2), securityId STRING, term STRING,
      tradeDateTimeString TIMESTAMP, tradeDateTime TIMESTAMP, tradeType STRING>>,
    tradeType STRING, washSaleExpirationDate DATE, washSaleImminent STRING>>>
"""

IDENTITY = "root.clientUid"
OPP_KEY = Key("harvestOpportunityId", "opp")
OPP = Level("opp", "root.harvestOpportunities", position=True)


def _cols(level: str, names: str) -> tuple[Out, ...]:
    return tuple(Out(n, f"{level}.{n}") for n in names.split())


SECURITIES = TableSpec(
    "req_financial_securities",
    levels=(Level("sec", "root.financialSecurities"),),
    columns=_cols("sec", "accountPositionId costBasisMethod securityId securityIdType"),
    gate="accountPositionId",
    identity=IDENTITY,
)

UNREALIZED_LOTS = TableSpec(
    "req_unrealized_tax_lots",
    levels=(Level("sec", "root.financialSecurities"), Level("lot", "sec.unrealizedTaxLots")),
    columns=_cols(
        "lot",
        "id averageCostPerShare covered gainOrLossAmount hasPartialCost lotType quantity securityId term "
        "tradeDateTime tradeType",
    )
    + (Out("accountPositionId", "sec.accountPositionId"),),
    gate="id",
    identity=IDENTITY,
    inherited=("accountPositionId",),
)

HISTORY = TableSpec(
    "req_historical_trans",
    levels=(Level("hist", "root.historicalTransactions"),),
    columns=_cols("hist", "accountPositionId securityIdType securityId tradeDate tradeStatus tradeType"),
    gate="accountPositionId",
    identity=IDENTITY,
)

REALIZED_LOTS = TableSpec(
    "req_realized_tax_lots",
    levels=(Level("lot", "root.realizedTaxLots"),),
    columns=_cols("lot", "accountPositionId gainOrLossAmount id lotType securityId securityIdType tradeDateTime tradeType"),
    gate="id",
    identity=IDENTITY,
)

OPPORTUNITIES = TableSpec(
    "resp_harvest_opp_sell_trans",
    levels=(OPP,),
    columns=(
        Out("harvestOpportunityId", "", "key"),
        Out("opportunityDate", "opp.opportunityDate", "date_parts"),
        Out("aggregateMinimumHarvestableMarketValue", "root.aggregateMinimumHarvestableMarketValue"),
        Out("opportunityCodes", "opp.opportunityCodes", "json"),
    )
    + tuple(
        Out(f"sellTransaction_{n}", f"opp.sellTransaction.{n}")
        for n in "accountPositionId costBasisMethod securityId tradeType washSaleExpirationDate washSaleImminent".split()
    ),
    gate="sellTransaction_accountPositionId",
    identity=IDENTITY,
    key=OPP_KEY,
)

_ALT = "securityId tradeType washSaleAccountPositionId washSaleExpirationDate washSaleImminent"

SELL_ALTERNATES = TableSpec(
    "resp_sell_trans_alt_share_classes",
    levels=(OPP, Level("alt", "opp.sellTransaction.alternateShareClasses")),
    columns=_cols("alt", _ALT),
    gate=ANY,
    identity=IDENTITY,
    key=OPP_KEY,
    inherited=("harvestOpportunityId",),
)

SELL_LOTS = TableSpec(
    "resp_tax_lots",
    levels=(OPP, Level("lot", "opp.sellTransaction.taxLots")),
    columns=_cols(
        "lot",
        "id averageCostPerShare covered gainOrLossAmount hasPartialCost lotType quantity securityId term "
        "tradeDateTimeString tradeType",
    ),
    gate="id",
    identity=IDENTITY,
    key=OPP_KEY,
)

BUYS = TableSpec(
    "resp_buy_trans",
    levels=(OPP, Level("buy", "opp.buyTransactions")),
    columns=_cols("buy", "accountPositionId securityId tradeType washSaleExpirationDate washSaleImminent"),
    gate="accountPositionId",
    identity=IDENTITY,
    key=OPP_KEY,
)

BUY_ALTERNATES = TableSpec(
    "resp_buy_trans_alt_share_classes",
    levels=(OPP, Level("buy", "opp.buyTransactions"), Level("alt", "buy.alternateShareClasses")),
    columns=_cols("alt", _ALT),
    gate=ANY,
    identity=IDENTITY,
    key=OPP_KEY,
    inherited=("harvestOpportunityId",),
)

REQUEST_TABLES = (SECURITIES, UNREALIZED_LOTS, HISTORY, REALIZED_LOTS)
RESPONSE_TABLES = (OPPORTUNITIES, SELL_ALTERNATES, SELL_LOTS, BUYS, BUY_ALTERNATES)

BASE_COLUMNS = ("profileId", "correlationId", "sessionId", "consumerId", "req_resp_ts", "direction")


def request_route(host: str = DEFAULT_HOST) -> Route:
    return Route("req_tlc", "request", None, uri_pattern(host, PATH))


def response_route(host: str = DEFAULT_HOST) -> Route:
    return Route("resp_tlc", "response", None, uri_pattern(host, PATH))


def service(host: str = DEFAULT_HOST) -> Service:
    return Service(
        name="harvest",
        log="harvest_log",
        database="harvest",
        consumers=("da", "pas"),
        directions=("request", "response"),
        base_columns=BASE_COLUMNS,
        endpoints=(
            Endpoint(request_route(host), REQUEST_DDL, REQUEST_TABLES),
            Endpoint(response_route(host), RESPONSE_DDL, RESPONSE_TABLES),
        ),
        valid_from=date(2020, 7, 1),
    )
