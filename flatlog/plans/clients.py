"""What happened to a client over time, across messages and services."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flatlog.functions.scalars import utc_date
from flatlog.operators.timelines import change_periods, join_within_days, last_before
from flatlog.plans import entities
from flatlog.sources.tables import stored

#: Days before and after a sale at a loss in which a purchase makes it a wash sale.
WASH_SALE_DAYS = 30


def rebalances_on_hold(spark: SparkSession, root: str) -> DataFrame:
    """Rebalance calculations requested while the client's rebalancing was on hold.

    The latest hold state not after the request counts, whichever call set or
    read it.  It holds until the end of its expiration date (UTC), or for good.
    """
    known = F.col("profileId").isNotNull() & F.col("req_resp_ts").isNotNull()
    # Of states at the same instant the longest hold counts; null means no hold.
    until = F.when(F.col("holdRebalance"), F.coalesce("expirationDate", F.lit("9999-12-31").cast("date")))
    states = entities.hold_set(spark, root).unionByName(entities.hold_status(spark, root)).filter(known)
    states = (states.groupBy("profileId", "req_resp_ts").agg(F.max(until).alias("until"))
              .select("profileId", "req_resp_ts", F.struct(F.col("req_resp_ts").alias("hold_ts"), "until").alias("state")))
    requests = entities.rebalance_requests(spark, root).filter(known)
    requests = requests.select("profileId", "req_resp_ts", "correlationId", "processTriggeredBy", "runType").distinct()
    both = stored(requests.withColumn("request", F.lit(True)).unionByName(states, allowMissingColumns=True), "holds")
    found = last_before(both, ["profileId"], "req_resp_ts", "state", "hold")
    return found.filter(F.col("request") & (F.col("hold.until") >= utc_date("req_resp_ts"))).select(
        "profileId", "correlationId", F.col("req_resp_ts").alias("request_ts"), "processTriggeredBy", "runType", "hold.hold_ts")


def wash_sale_conflicts(spark: SparkSession, root: str) -> DataFrame:
    """Proposed sales at a loss with a purchase of the same security by the same client close to them."""
    sales = entities.harvest_opportunities(spark, root).select(
        "profileId", "harvestOpportunityId", F.col("sellTransaction_securityId").alias("securityId"), "opportunityDate",
        F.col("sellTransaction_washSaleImminent").alias("washSaleImminent"),
    ).filter("opportunityDate is not null").distinct()
    purchases = entities.harvest_history(spark, root).filter("tradeType = 'BUY' and tradeDate is not null").select(
        "profileId", "securityId", F.col("accountPositionId").alias("buy_accountPositionId"), "tradeDate", "tradeStatus").distinct()
    pairs = join_within_days(sales, purchases, ["profileId", "securityId"], "opportunityDate", "tradeDate", WASH_SALE_DAYS)
    return pairs.select("profileId", "harvestOpportunityId", "securityId", "opportunityDate", "washSaleImminent",
                        "buy_accountPositionId", "tradeDate", "tradeStatus")


def profile_tax_history(spark: SparkSession, root: str) -> DataFrame:
    """Periods in which a client's tax bracket and short-term tax rate stayed the same, from all profile responses.

    Of several responses at one instant the greatest version counts, then the
    latest update, then the greater values; nulls rank lowest.
    """
    seen = None
    for table in (entities.profile_resp_create, entities.profile_resp_retrieve, entities.profile_resp_update):
        rows = table(spark, root).select("profileId", "req_resp_ts", "version", "lastUpdatedDateTime", "taxBracket", "shortTermTaxRate")
        seen = rows if seen is None else seen.unionByName(rows)
    best = F.max(F.struct("version", "lastUpdatedDateTime", "taxBracket", "shortTermTaxRate")).alias("best")
    seen = seen.filter("profileId is not null and req_resp_ts is not null").groupBy("profileId", "req_resp_ts").agg(best)
    seen = stored(seen.select("profileId", "req_resp_ts", "best.taxBracket", "best.shortTermTaxRate"), "tax-rates")
    return change_periods(seen, ["profileId"], "req_resp_ts", ["taxBracket", "shortTermTaxRate"])


def harvest_opportunity_value(spark: SparkSession, root: str) -> DataFrame:
    """Gain or loss of each opportunity's lots by holding term, with the client's tax bracket and rate at that time."""
    key = ["consumer", "dt", "harvestOpportunityId"]
    opportunities = entities.harvest_opportunities(spark, root).select(*key, "profileId", "req_resp_ts").distinct()

    def total(term: str):
        amount = F.sum(F.when(F.col("term") == term, F.col("gainOrLossAmount")))
        return amount.cast("decimal(38,2)").alias(f"{term.lower()}_gain_loss")

    sums = entities.harvest_sell_lots(spark, root).groupBy(*key).agg(total("SHORT_TERM"), total("LONG_TERM"))
    valued = opportunities.join(sums, key, "left")
    rates = profile_tax_history(spark, root).select(
        "profileId", F.col("valid_from").alias("req_resp_ts"), F.struct("taxBracket", "shortTermTaxRate").alias("rates"))
    both = stored(valued.unionByName(rates, allowMissingColumns=True), "opportunity-values")
    found = last_before(both, ["profileId"], "req_resp_ts", "rates", "known").filter("harvestOpportunityId is not null")
    zero = F.lit(0).cast("decimal(38,2)")
    return found.select(*key, "profileId", "req_resp_ts", *[F.coalesce(c, zero).alias(c) for c in ("short_term_gain_loss", "long_term_gain_loss")],
                        "known.taxBracket", "known.shortTermTaxRate")
