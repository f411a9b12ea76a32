"""Commerce operators on a shop's own tables: as-of pricing, order totals,
regional shipping, campaign traffic shares and numbering, session identity
and UTM enrichment."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shoplens.functions.money import MONEY, money, to_money
from shoplens.functions.ranking import rank_within
from shoplens.plans.lookups import unique_lookup

# Brazilian macro-regions and the states in each.
MACRO_REGIONS = {
    "N": ("AC", "AP", "AM", "PA", "RO", "RR", "TO"),
    "NE": ("AL", "BA", "CE", "MA", "PB", "PE", "PI", "RN", "SE"),
    "CO": ("DF", "GO", "MT", "MS"),
    "SE": ("ES", "MG", "RJ", "SP"),
    "S": ("PR", "RS", "SC"),
}
# Shipping rate multiplier per macro-region, applied to a base charge.
REGION_MULTIPLIER = {"N": 2.5, "NE": 1.9, "CO": 1.6, "SE": 1.0, "S": 1.3}


def price_intervals(changes: DataFrame) -> DataFrame:
    """Price changes as [valid_from, valid_to) intervals per product (exact
    repeats collapse; the last interval is open-ended). The window runs per
    product over its changes only, never over sales."""
    dedup = changes.select("product_id", "change_date", "cost", "markup").dropDuplicates(
        ["product_id", "change_date"])
    nxt = F.lead("change_date").over(Window.partitionBy("product_id").orderBy("change_date"))
    return dedup.select("product_id", F.col("change_date").alias("valid_from"),
                        nxt.alias("valid_to"), "cost", "markup")


def price_items_asof(lines: DataFrame, orders: DataFrame, changes: DataFrame,
                     products: DataFrame) -> DataFrame:
    """Price each order line at the cost and markup in force on its order
    day (a change on that day applies), falling back to the catalogue row of
    a product listed once, then to cost 0 and markup 1."""
    rows = lines.select("order_item_id", "order_id", "product_id", "quantity").join(
        orders.select("order_id", F.to_date("order_date").alias("order_day")), "order_id", "inner")
    iv = price_intervals(changes).withColumnRenamed("product_id", "_pid")
    # Equi-join on the product plus a range test on the interval.
    in_force = ((F.col("product_id") == F.col("_pid")) & (F.col("order_day") >= F.col("valid_from"))
                & (F.col("valid_to").isNull() | (F.col("order_day") < F.col("valid_to"))))
    priced = rows.join(iv, in_force, "left").drop("_pid", "valid_from", "valid_to")
    catalogue = (products.groupBy("product_id").agg(
        F.count(F.lit(1)).alias("_n"), F.first("cost").alias("_cost"), F.first("markup").alias("_markup"))
        .where(F.col("_n") == 1).drop("_n"))
    out = priced.join(catalogue, "product_id", "left")
    known = F.col("cost").isNotNull()
    cost = F.when(known, F.col("cost")).when(F.col("_cost").isNotNull(), F.col("_cost")).otherwise(F.lit(0.0))
    markup = F.when(known, F.col("markup")).when(F.col("_cost").isNotNull(), F.col("_markup")).otherwise(F.lit(1.0))
    unit_cost = to_money(money(cost))
    price = to_money(money(cost) * money(markup))
    return out.select("order_item_id", "product_id", "order_day", unit_cost.alias("unit_cost"),
                      price.alias("price"),
                      to_money(price * F.col("quantity").cast("decimal(20,0)")).alias("item_value"))


def order_totals(orders: DataFrame, lines: DataFrame, rate: float = 0.10,
                 rule: str = "returning") -> DataFrame:
    """Order gross from its lines, a discount under `rule` ('returning':
    customers with an earlier order; 'multi_item': more than one unit;
    'all'), and net = gross − discount, plus shipping unless free."""
    gross = lines.groupBy("order_id").agg(
        F.sum(money(F.col("item_value"))).alias("_gross"), F.sum("quantity").alias("_qty"))
    first = orders.groupBy("customer_id").agg(F.min("order_date").alias("_first"))
    rows = orders.join(gross, "order_id", "left").join(first, "customer_id", "left")
    g = to_money(F.coalesce(F.col("_gross"), F.lit(0)))
    returning = F.coalesce(F.col("_first") < F.col("order_date"), F.lit(False))
    applies = {"returning": returning, "multi_item": F.coalesce(F.col("_qty") > 1, F.lit(False)),
               "all": F.lit(True)}[rule]
    disc = F.when(applies, to_money(g * F.lit(str(rate)).cast("decimal(10,4)"))).otherwise(
        F.lit(0).cast(MONEY))
    ship = F.when(F.col("free_shipping") != 1, money(F.coalesce(F.col("shipping_cost"), F.lit(0.0)))) \
        .otherwise(F.lit(0))
    return rows.select("order_id", g.alias("gross"), returning.alias("returning"),
                       disc.alias("discount"), to_money(g - disc + ship).alias("net"))


def region_table(spark: SparkSession, base: float = 15.0,
                 multipliers: dict[str, float] = REGION_MULTIPLIER) -> DataFrame:
    rows = [(state, region, round(base * multipliers[region], 2))
            for region, states in MACRO_REGIONS.items() for state in states]
    return spark.createDataFrame(rows, "state string, region string, _rate double")


def shipping_by_region(orders: DataFrame, customers: DataFrame, base: float = 15.0) -> DataFrame:
    """Shipping charge per order from its customer's state's macro-region:
    base × the region's multiplier; 0 for an unknown region."""
    regions = F.broadcast(region_table(orders.sparkSession, base))  # 27 rows
    rows = orders.select("order_id", "customer_id").join(
        customers.select("customer_id", "state"), "customer_id", "left").join(regions, "state", "left")
    return rows.select("order_id", "state", "region",
                       F.coalesce(to_money(money(F.col("_rate"))), F.lit(0).cast(MONEY)).alias("shipping"))


def campaign_daily_share(actions: DataFrame, start: dt.date, end: dt.date,
                         always_on_campaign: int = 1, seasonal_share: float = 0.05) -> DataFrame:
    """Daily traffic share per active action: seasonal actions keep their
    share, always-on shares shrink by 1 − min(1, Σ seasonal), and the day's
    shares are rescaled to sum to 1.

    Stand-in shares: an always-on action's budget over the always-on total;
    a seasonal action's share is `seasonal_share`. Days are generated per
    action, so no action × calendar join is needed."""
    always = F.col("campaign_id") == always_on_campaign
    total_on = actions.where(always).agg(F.sum("budget")).scalar()
    lo, hi = F.lit(start), F.lit(end)
    first = F.when(always, lo).otherwise(F.greatest(F.col("start_date"), lo))
    last = F.when(always, hi).otherwise(F.least(F.col("end_date"), hi))
    days = actions.select(
        "action_id", always.alias("_on"),
        F.when(always & (total_on == 0), F.lit(0.0)).when(always, F.col("budget") / total_on).otherwise(F.lit(seasonal_share)).alias("_share"),
        F.when(always | (F.col("start_date").isNotNull() & F.col("end_date").isNotNull()
                         & (first <= last)),
               F.sequence(first, last, F.expr("interval 1 day"))).alias("_days"))
    rows = days.select("action_id", "_on", "_share", F.explode("_days").alias("day"))
    # One row per action active that day: a handful per day.
    per_day = Window.partitionBy("day")
    seasonal = F.coalesce(F.sum(F.when(~F.col("_on"), F.col("_share"))).over(per_day), F.lit(0.0))
    shrunk = F.when(F.col("_on"), F.col("_share") * (F.lit(1.0) - F.least(F.lit(1.0), seasonal))) \
        .otherwise(F.col("_share"))
    rows = rows.withColumn("_s", shrunk)
    total = F.sum("_s").over(per_day)
    share = F.when(total == 0, F.lit(0.0)).otherwise(F.col("_s") / total)
    return rows.select("day", "action_id", share.alias("share"))


def campaign_catalog(actions: DataFrame, campaigns: DataFrame,
                     always_on_campaign: int = 1) -> DataFrame:
    """Number campaigns and actions from an always-on plan and a seasonal
    plan (taken here from the existing actions in action_id order): the
    always-on campaign is 1, other codes follow in order of first appearance;
    actions are numbered over the always-on plan, then the seasonal one;
    action codes read CODE-SOURCE-OBJECTIVE in upper case, spaces removed."""
    plan = actions.select("action_id", "campaign_id", "source", "objective").distinct().join(
        campaigns.select("campaign_id", "code"), "campaign_id", "inner")
    plan = plan.withColumn("_seasonal", (F.col("campaign_id") != always_on_campaign).cast("int"))
    numbered = rank_within(plan, [], [F.col("_seasonal").asc(), F.col("action_id").asc()],
                           rank_col="new_action_id")
    firsts = numbered.where(F.col("_seasonal") == 1).groupBy("code").agg(
        F.min("new_action_id").alias("_first"))
    codes = rank_within(firsts, [], [F.col("_first").asc()], rank_col="_code_rank")
    out = numbered.join(codes.select("code", "_code_rank"), "code", "left")
    campaign = F.when(F.col("_seasonal") == 0, F.lit(1)).otherwise(F.col("_code_rank") + 1)
    code = F.upper(F.concat_ws("-", F.col("code"), F.col("source"),
                               F.regexp_replace(F.col("objective"), " ", "")))
    return out.select(F.col("new_action_id").cast("bigint").alias("action_id"),
                      campaign.cast("bigint").alias("campaign_id"), "code", code.alias("action_code"))


def stitch_session_identity(events: DataFrame, orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Copy the buyer's customer id and state onto every event of a session
    whose purchase matches an ERP order; other events get NULLs."""
    purchases = events.where((F.col("event_name") == "purchase") & F.col("ga_session_id").isNotNull()
                             & F.col("transaction_id").isNotNull()).select("ga_session_id", "transaction_id")
    buyers = (purchases.join(orders.select("transaction_id", "customer_id"), "transaction_id", "inner")
              .groupBy("ga_session_id").agg(F.min("customer_id").alias("user_id"))
              .join(customers.select(F.col("customer_id").alias("user_id"), F.col("state").alias("region")),
                    "user_id", "left"))
    out = events.select("ga_session_id", "event_name", "event_timestamp", "user_pseudo_id").join(
        buyers, "ga_session_id", "left")
    return out.select("ga_session_id", "event_name", "event_timestamp", "user_pseudo_id", "user_id", "region")


def enrich_utm(orders: DataFrame, actions: DataFrame, campaigns: DataFrame) -> DataFrame:
    """Each order's traffic source, medium and campaign code from its
    marketing action code; unknown codes read as direct traffic."""
    acts = unique_lookup(actions, ["action_code"], ["source", "medium", "campaign_id", "action_id"],
                         "mkt_actions.action_code")
    codes = unique_lookup(campaigns, ["campaign_id"], ["code"], "mkt_campaigns.campaign_id")
    rows = orders.select("order_id", "action_code").join(acts, "action_code", "left").join(
        codes, "campaign_id", "left")
    matched = F.col("action_id").isNotNull()
    return rows.select(
        "order_id", "action_code",
        F.when(matched, F.col("source")).otherwise(F.lit("direct")).alias("source"),
        F.when(matched, F.col("medium")).otherwise(F.lit("(none)")).alias("medium"),
        F.when(matched, F.col("code")).otherwise(F.lit("BAU")).alias("campaign"))
