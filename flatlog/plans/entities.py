"""Entity tables of the four services, each derived from a service log.

Each function takes a session and the folder holding the logs and returns
the table's rows over every staging day and consumer: route the messages of
the table's endpoint, parse the bodies into the part of the schema the table
reads, explode along the table's array path, gate, and de-duplicate per day.
"""

from __future__ import annotations

import dataclasses
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flatlog.operators.normalize import ENVELOPE, ROOT, Key, TableSpec, derive_table, needed_schema, parse_messages
from flatlog.operators.routing import route_filter
from flatlog.plans.services import DEFAULT_HOST, Endpoint, Service, harvest, profile, rebalance, services
from flatlog.sources.logs import ENVELOPE_COLUMNS, read_table

MESSAGE_COLUMNS = ENVELOPE_COLUMNS + ("record_id", "direction", "httpMethod", "body")


def endpoint_messages(log: DataFrame, endpoint: Endpoint) -> DataFrame:
    """The envelope and body of every message routed to ``endpoint``."""
    return route_filter(log, endpoint.route, dated=True).select(*MESSAGE_COLUMNS)


def entity_table(log: DataFrame, service: Service, table: str) -> DataFrame:
    """Rows of one table of ``service`` from its log (all days and consumers).

    With several versions of the table, each day's messages are shaped by the
    version in force on that day and the results are united; columns a
    version lacks are null in its rows.
    """
    versions = service.table_versions(table)
    out = None
    for endpoint, spec in versions:
        schema = needed_schema(endpoint.schema, [spec])
        rows = derive_table(parse_messages(endpoint_messages(log, endpoint), schema), schema, spec)
        out = rows if out is None else out.unionByName(rows, allowMissingColumns=True)
    return out.select(*versions[-1][1].output_names())


def table_over_endpoints(log: DataFrame, endpoints: list[Endpoint], spec: TableSpec) -> DataFrame:
    """Rows of ``spec`` from the messages of several endpoints with one body shape, read in one scan."""
    matches = reduce(lambda a, b: a | b, [F.coalesce(e.route.matches(dated=True), F.lit(False)) for e in endpoints])
    schema = needed_schema(endpoints[0].schema, [spec])
    return derive_table(parse_messages(log.filter(matches).select(*MESSAGE_COLUMNS), schema), schema, spec)


def service_table(spark: SparkSession, root: str, service: str, table: str, host: str = DEFAULT_HOST) -> DataFrame:
    svc = services(host)[service]
    return entity_table(read_table(spark, root, svc.log), svc, table)


# Harvest requests and responses.
def harvest_securities(spark: SparkSession, root: str) -> DataFrame:
    return service_table(spark, root, "harvest", "req_financial_securities")


def harvest_unrealized_lots(spark: SparkSession, root: str) -> DataFrame:
    return service_table(spark, root, "harvest", "req_unrealized_tax_lots")


def harvest_history(spark: SparkSession, root: str) -> DataFrame:
    return service_table(spark, root, "harvest", "req_historical_trans")


def harvest_realized_lots(spark: SparkSession, root: str) -> DataFrame:
    return service_table(spark, root, "harvest", "req_realized_tax_lots")


def harvest_opportunities(spark: SparkSession, root: str) -> DataFrame:
    return service_table(spark, root, "harvest", "resp_harvest_opp_sell_trans")


def harvest_sell_alternates(spark: SparkSession, root: str) -> DataFrame:
    return service_table(spark, root, "harvest", "resp_sell_trans_alt_share_classes")


def harvest_sell_lots(spark: SparkSession, root: str) -> DataFrame:
    return service_table(spark, root, "harvest", "resp_tax_lots")


def harvest_buys(spark: SparkSession, root: str) -> DataFrame:
    return service_table(spark, root, "harvest", "resp_buy_trans")


def harvest_buy_alternates(spark: SparkSession, root: str) -> DataFrame:
    return service_table(spark, root, "harvest", "resp_buy_trans_alt_share_classes")


def harvest_share_classes(spark: SparkSession, root: str) -> DataFrame:
    """Alternate share classes of all sales and buys, keyed by record instead of correlation id.

    For feeds whose correlation ids do not identify a message.  Nothing is
    dropped for being empty: a missing opportunity, buy or alternate leaves one
    row of nulls in its place.
    """
    svc = services()["harvest"]
    out = None
    for side, table in (("sell", harvest.SELL_ALTERNATES), ("buy", harvest.BUY_ALTERNATES)):
        endpoint, _ = svc.table(table.name)
        spec = dataclasses.replace(table, envelope=ENVELOPE + ("record_id",), gate=None, key=Key("harvestOpportunityId", "opp", ("record_id",)))
        schema = needed_schema(endpoint.schema, [spec])
        parsed = parse_messages(endpoint_messages(read_table(spark, root, svc.log), endpoint), schema).filter(F.col(ROOT).isNotNull())
        rows = derive_table(parsed, schema, spec, distinct=False).withColumn("side", F.lit(side))
        out = rows if out is None else out.unionByName(rows)
    own = [c.name for c in harvest.SELL_ALTERNATES.columns]
    return out.select(*ENVELOPE, "side", "harvestOpportunityId", *own).distinct()


# Investor profiles.
def profile_resp_create(spark: SparkSession, root: str) -> DataFrame:
    return service_table(spark, root, "profile", "resp_create_portfolio")


def profile_resp_create_goals(spark: SparkSession, root: str) -> DataFrame:
    return service_table(spark, root, "profile", "resp_create_investor_goals")


def profile_resp_retrieve(spark: SparkSession, root: str) -> DataFrame:
    return service_table(spark, root, "profile", "resp_retrieve_portfolio")


def profile_resp_retrieve_goals(spark: SparkSession, root: str) -> DataFrame:
    return service_table(spark, root, "profile", "resp_retrieve_investor_goals")


def profile_resp_update(spark: SparkSession, root: str) -> DataFrame:
    return service_table(spark, root, "profile", "resp_update_portfolio")


def profile_resp_update_goals(spark: SparkSession, root: str) -> DataFrame:
    return service_table(spark, root, "profile", "resp_update_investor_goals")


def profile_req_create(spark: SparkSession, root: str) -> DataFrame:
    return service_table(spark, root, "profile", "req_create_portfolio")


def profile_req_create_goals(spark: SparkSession, root: str) -> DataFrame:
    return service_table(spark, root, "profile", "req_create_investor_goals")


def profile_req_update(spark: SparkSession, root: str) -> DataFrame:
    return service_table(spark, root, "profile", "req_update_portfolio")


def profile_req_update_goals(spark: SparkSession, root: str) -> DataFrame:
    return service_table(spark, root, "profile", "req_update_investor_goals")


def profile_accounts(spark: SparkSession, root: str) -> DataFrame:
    """Accounts of investor profiles with the instructions for their positions and their defaults."""
    svc = services()["profile"]
    return table_over_endpoints(read_table(spark, root, svc.log), list(svc.endpoints), profile.ACCOUNTS)


def profile_alternate_securities(spark: SparkSession, root: str) -> DataFrame:
    """Alternate securities and sub-asset-class overrides set for the goals of investor profiles."""
    svc = services()["profile"]
    return table_over_endpoints(read_table(spark, root, svc.log), list(svc.endpoints), profile.ALTERNATE_SECURITIES)


# Portfolio rebalance calculations.
def rebalance_fee_invoices(spark: SparkSession, root: str) -> DataFrame:
    """Fee invoices sent in rebalance requests with the accounts that pay them."""
    svc = services()["rebalance"]
    endpoint, _ = svc.table(rebalance.REQUESTS.name)
    return table_over_endpoints(read_table(spark, root, svc.log), [endpoint], rebalance.FEE_INVOICES)


def rebalance_requests(spark: SparkSession, root: str) -> DataFrame:
    return service_table(spark, root, "rebalance", "rebalancerequest_req")


def rebalance_goal_settings(spark: SparkSession, root: str) -> DataFrame:
    return service_table(spark, root, "rebalance", "goals_conf_req")


def rebalance_goals(spark: SparkSession, root: str) -> DataFrame:
    return service_table(spark, root, "rebalance", "goals_resp")


def rebalance_accounts(spark: SparkSession, root: str) -> DataFrame:
    return service_table(spark, root, "rebalance", "accounts_resp")


def rebalance_positions(spark: SparkSession, root: str) -> DataFrame:
    return service_table(spark, root, "rebalance", "positions_resp")


def rebalance_configuration(spark: SparkSession, root: str) -> DataFrame:
    return service_table(spark, root, "rebalance", "configuration_resp")


# Rebalance holds and skip evaluations.
def hold_set(spark: SparkSession, root: str) -> DataFrame:
    return service_table(spark, root, "hold", "resp_post_skp_rebalance_process_set")


def hold_status(spark: SparkSession, root: str) -> DataFrame:
    return service_table(spark, root, "hold", "resp_get_skp_rebalance_process_set")


def hold_evaluations(spark: SparkSession, root: str) -> DataFrame:
    return service_table(spark, root, "hold", "resp_get_skp_profile_process_set")


def hold_daily_details(spark: SparkSession, root: str) -> DataFrame:
    return service_table(spark, root, "hold_daily", "resp_dly_details")


def hold_daily_requests(spark: SparkSession, root: str) -> DataFrame:
    return service_table(spark, root, "hold_daily", "req_dly_rebalance")


def hold_daily_fees(spark: SparkSession, root: str) -> DataFrame:
    return service_table(spark, root, "hold_daily", "resp_dly_fees")
