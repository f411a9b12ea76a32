"""Business measures on top of the gold models.

Measures with a standard formula (CAC, ROAS, churn) follow it; for the
others each docstring states the definition used.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shoplens.functions.money import MONEY, zero_money
from shoplens.functions.ranking import rank_within
from shoplens.plans.stats import month_spine


def _ratio(num: Column, den: Column) -> Column:
    """num / den as a double, NULL when den is 0 or NULL."""
    return F.when(den != 0, num.cast("double") / den.cast("double"))


def _in_period(col: Column, start: dt.date, end: dt.date) -> Column:
    return col.between(F.last_day(F.lit(start)), F.lit(end))


def channel_of(actions: DataFrame) -> DataFrame:
    """action_id → channel (the action's source)."""
    return actions.select("action_id", F.col("source").alias("channel"))


def kpi_cac(dim_customer: DataFrame, payback: DataFrame, actions: DataFrame,
            start: dt.date, end: dt.date) -> DataFrame:
    """Acquisition cost per month and channel: the channel's ad spend over
    the customers whose first purchase falls in the month and whose
    first-touch action belongs to the channel."""
    channels = channel_of(actions)
    spend = (payback.join(channels, "action_id", "inner")
             .select("month_end", "channel", F.col("spend"), F.lit(0).alias("_new")))
    new = (dim_customer.where(F.col("action_id").isNotNull())
           .join(channels, "action_id", "inner")
           .withColumn("month_end", F.last_day("first_purchase_date"))
           .where(_in_period(F.col("month_end"), start, end))
           .select("month_end", "channel", F.lit(None).cast(MONEY).alias("spend"),
                   F.lit(1).alias("_new")))
    both = spend.unionByName(new).groupBy("month_end", "channel").agg(
        F.coalesce(F.sum("spend"), zero_money()).cast(MONEY).alias("spend"),
        F.sum("_new").cast("bigint").alias("new_customers"))
    return both.where((F.col("spend") > 0) | (F.col("new_customers") > 0)).select(
        "month_end", "channel", "spend", "new_customers",
        _ratio(F.col("spend"), F.col("new_customers")).alias("cac"))


def _payback_ratio(spend: Column, profit: Column, months: int = 6) -> Column:
    ratio = spend.cast("decimal(20,2)") / profit.cast("decimal(16,2)")
    return F.when(profit > 0, F.round(ratio * months, 2).cast("double"))


def kpi_channel_return(payback: DataFrame, actions: DataFrame) -> DataFrame:
    """Per channel and in total (channel NULL): spend, 180-day revenue and
    profit, ROAS (revenue / spend), profit per spend, net return and payback
    months, all from the summed grid. ROAS is the documented formula; the
    rest are our definitions of the named indicators."""
    rows = payback.join(channel_of(actions), "action_id", "inner")
    sums = rows.rollup("channel").agg(
        F.coalesce(F.sum("spend"), zero_money()).cast(MONEY).alias("spend"),
        F.coalesce(F.sum("revenue"), zero_money()).cast(MONEY).alias("revenue"),
        F.coalesce(F.sum("profit"), zero_money()).cast(MONEY).alias("profit"),
        F.grouping_id().alias("_total"))
    return sums.select(
        F.when(F.col("_total") == 0, F.col("channel")).alias("channel"),
        "spend", "revenue", "profit",
        _ratio(F.col("revenue"), F.col("spend")).alias("roas"),
        _ratio(F.col("profit"), F.col("spend")).alias("profit_per_spend"),
        (F.col("profit") - F.col("spend")).cast(MONEY).alias("net_return"),
        _payback_ratio(F.col("spend"), F.col("profit")).alias("payback_months"))


def kpi_cumulative_return(payback: DataFrame) -> DataFrame:
    """Running spend against running attributed profit, month by month, with
    a break-even flag (our definition of the dashboard's return curve)."""
    monthly = payback.groupBy("month_end").agg(
        F.coalesce(F.sum("spend"), zero_money()).cast(MONEY).alias("spend"),
        F.coalesce(F.sum("profit"), zero_money()).cast(MONEY).alias("profit"))
    # One row per month of the period: a bounded, tiny window.
    upto = Window.orderBy("month_end").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    out = monthly.select(
        "month_end", "spend", "profit",
        F.sum("spend").over(upto).cast(MONEY).alias("cumulative_spend"),
        F.sum("profit").over(upto).cast(MONEY).alias("cumulative_profit"))
    return out.withColumn("break_even", F.col("cumulative_profit") >= F.col("cumulative_spend"))


def first_sale_dates(fact_sales: DataFrame) -> DataFrame:
    return fact_sales.groupBy("customer_id").agg(F.min("sale_date").alias("first_sale_date"))


def kpi_customer_base(history: DataFrame, fact_sales: DataFrame,
                      start: dt.date, end: dt.date, active_days: int = 90) -> DataFrame:
    """Per month-end: buyers to date, buyers whose first sale is in the month,
    and buyers active within `active_days` (our definitions)."""
    h = history.join(first_sale_dates(fact_sales), "customer_id", "left")
    buyer = F.col("orders") > 0
    agg = h.groupBy("month_end").agg(
        F.count_if(buyer).alias("acquired_to_date"),
        F.count_if(buyer & (F.last_day("first_sale_date") == F.col("month_end"))).alias("new_in_month"),
        F.count_if(F.col("days_since_purchase") <= active_days).alias("active_90d"))
    spine = F.broadcast(month_spine(history.sparkSession, start, end))
    out = spine.join(agg, "month_end", "left")
    return out.select("month_end", *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c)
                                     for c in ("acquired_to_date", "new_in_month", "active_90d")])


def kpi_churn_retention(history: DataFrame, start: dt.date, end: dt.date,
                        churn_days: int = 90) -> DataFrame:
    """Churn among buyers to date: more than `churn_days` without a purchase
    (the documented rule); retention = 1 − churn."""
    agg = history.groupBy("month_end").agg(
        F.count_if(F.col("orders") > 0).alias("buyers"),
        F.count_if((F.col("orders") > 0) & (F.col("days_since_purchase") > churn_days)).alias("churned"))
    spine = F.broadcast(month_spine(history.sparkSession, start, end))
    out = spine.join(agg, "month_end", "left").select(
        "month_end", F.coalesce("buyers", F.lit(0)).cast("bigint").alias("buyers"),
        F.coalesce("churned", F.lit(0)).cast("bigint").alias("churned"))
    rate = _ratio(F.col("churned"), F.col("buyers"))
    return out.select("month_end", "buyers", "churned", rate.alias("churn_rate"),
                      (F.lit(1.0) - rate).alias("retention_rate"))


def kpi_average_ticket(fact_sales: DataFrame, start: dt.date, end: dt.date) -> DataFrame:
    """Net revenue over distinct completed orders, per month with sales."""
    rows = fact_sales.withColumn("month_end", F.last_day("sale_date")).where(
        _in_period(F.col("month_end"), start, end))
    agg = rows.groupBy("month_end").agg(
        F.countDistinct("order_id").alias("orders"),
        F.sum("net_revenue").cast(MONEY).alias("net_revenue"))
    return agg.select("month_end", "orders", "net_revenue",
                      _ratio(F.col("net_revenue"), F.col("orders")).alias("avg_ticket"))


def kpi_segment_mix(segments: DataFrame) -> DataFrame:
    """Customers and cumulative revenue per RFM segment and month, with
    their shares of the month."""
    agg = segments.groupBy("month_end", "segment", "segment_rank").agg(
        F.count(F.lit(1)).alias("customers"),
        F.sum("revenue").cast(MONEY).alias("revenue"))
    # At most a dozen segments per month: a small window.
    month = Window.partitionBy("month_end")
    return agg.select(
        "month_end", "segment", "segment_rank", "customers", "revenue",
        _ratio(F.col("customers"), F.sum("customers").over(month)).alias("customer_share"),
        _ratio(F.col("revenue"), F.sum("revenue").over(month)).alias("revenue_share"))


def kpi_recurrence(stats: DataFrame) -> DataFrame:
    """Recurring over active buyers per month (may be negative, as recurring
    can be)."""
    return stats.select("month_end", "recurring_customers", "active_customers",
                        _ratio(F.col("recurring_customers"), F.col("active_customers"))
                        .alias("recurrence_rate"))


def _stage_pivot(funnel: DataFrame) -> DataFrame:
    return funnel.groupBy("month_end").agg(*[
        F.coalesce(F.sum(F.when(F.col("stage") == s, F.col("sessions"))), F.lit(0))
        .cast("bigint").alias(f"s{s}") for s in range(1, 6)])


def kpi_funnel_conversion(funnel: DataFrame) -> DataFrame:
    """Visits, carts, purchases, overall conversion, cart abandonment and the
    step with the weakest conversion, per month (our definitions of the
    dashboard's funnel indicators)."""
    p = _stage_pivot(funnel)
    steps = F.array(*[F.struct(_ratio(F.col(f"s{s}"), F.col(f"s{s - 1}")).alias("c"),
                               F.lit(s).alias("stage")) for s in range(2, 6)])
    defined = F.filter(steps, lambda x: x["c"].isNotNull())
    worst = F.when(F.size(defined) > 0, F.array_min(defined)["stage"])
    return p.select(
        "month_end", F.col("s1").alias("visits"), F.col("s3").alias("carts"),
        F.col("s5").alias("purchases"),
        _ratio(F.col("s5"), F.col("s1")).alias("overall_conversion"),
        (F.lit(1.0) - _ratio(F.col("s5"), F.col("s3"))).alias("cart_abandonment"),
        worst.cast("int").alias("worst_stage"))


def kpi_abandonment_loss(funnel: DataFrame, ticket: DataFrame) -> DataFrame:
    """Sessions that reached the cart but did not buy, valued at the month's
    average ticket (our definition)."""
    p = _stage_pivot(funnel).select("month_end", (F.col("s3") - F.col("s5")).alias("lost_sessions"))
    out = p.join(ticket.select("month_end", "avg_ticket"), "month_end", "left")
    return out.select("month_end", "lost_sessions", "avg_ticket",
                      (F.col("lost_sessions") * F.col("avg_ticket")).alias("lost_revenue"))


def kpi_year_over_year(stats: DataFrame) -> DataFrame:
    """Monthly revenue against the same month a year earlier, in percent."""
    prior = stats.select(F.last_day(F.add_months("month_end", 12)).alias("month_end"),
                         F.col("revenue").alias("revenue_prior_year"))
    out = stats.select("month_end", "revenue").join(prior, "month_end", "left")
    change = F.when(F.col("revenue_prior_year") != 0,
                    (F.col("revenue") - F.col("revenue_prior_year")).cast("double") * 100
                    / F.col("revenue_prior_year").cast("double"))
    return out.select("month_end", "revenue", "revenue_prior_year", change.alias("pct_change"))


def kpi_executive_summary(stats: DataFrame, payback: DataFrame, churn: DataFrame,
                          cac: DataFrame) -> DataFrame:
    """Revenue, ROAS, churn rate and CAC in one row per month."""
    roas = payback.groupBy("month_end").agg(
        _ratio(F.sum("revenue"), F.sum("spend")).alias("roas"))
    cac_m = cac.groupBy("month_end").agg(
        _ratio(F.sum("spend"), F.sum("new_customers")).alias("cac"))
    out = (stats.select("month_end", "revenue")
           .join(roas, "month_end", "left")
           .join(churn.select("month_end", "churn_rate"), "month_end", "left")
           .join(cac_m, "month_end", "left"))
    return out.select("month_end", "revenue", "roas", "churn_rate", "cac")


def kpi_ltv_12m(fact_sales: DataFrame, start: dt.date, end: dt.date, months: int = 12) -> DataFrame:
    """Trailing-twelve-month net revenue per buying customer, per month-end.

    Sales are reduced to one row per customer and month, and each such row
    is generated into the (at most twelve) month-ends whose window contains
    it, so a distinct count per month-end needs no sliding distinct window.
    """
    cm = fact_sales.where(F.col("customer_id").isNotNull() & F.col("sale_date").isNotNull()).groupBy(
        "customer_id", F.trunc("sale_date", "month").alias("_m")).agg(
        F.sum("net_revenue").alias("_rev"))
    spread = cm.select(
        "customer_id", "_rev",
        F.explode(F.sequence(F.col("_m"), F.add_months("_m", months - 1),
                             F.expr("interval 1 month"))).alias("_w"))
    spread = spread.withColumn("month_end", F.last_day("_w")).where(
        _in_period(F.col("month_end"), start, end))
    agg = spread.groupBy("month_end").agg(
        F.countDistinct("customer_id").alias("buyers_12m"),
        F.sum("_rev").cast(MONEY).alias("revenue_12m"))
    spine = F.broadcast(month_spine(fact_sales.sparkSession, start, end))
    out = spine.join(agg, "month_end", "left").select(
        "month_end", F.coalesce("buyers_12m", F.lit(0)).cast("bigint").alias("buyers_12m"),
        "revenue_12m")
    return out.withColumn("ltv_12m", _ratio(F.col("revenue_12m"), F.col("buyers_12m")))


def kpi_cohort_retention(fact_sales: DataFrame) -> DataFrame:
    """Share of each first-purchase month's customers who buy again n months
    later."""
    cm = fact_sales.where(F.col("customer_id").isNotNull() & F.col("sale_date").isNotNull()).select(
        "customer_id", F.trunc("sale_date", "month").alias("_m")).distinct()
    cohort = cm.groupBy("customer_id").agg(F.min("_m").alias("cohort_month"))
    rows = cm.join(cohort, "customer_id", "inner").withColumn(
        "months_after", F.months_between("_m", "cohort_month").cast("int"))
    agg = rows.groupBy("cohort_month", "months_after").agg(F.count(F.lit(1)).alias("buyers"))
    # A cohort's size is its month-0 buyer count; cohorts × ages is small.
    size = F.max(F.when(F.col("months_after") == 0, F.col("buyers"))).over(
        Window.partitionBy("cohort_month"))
    return agg.select("cohort_month", "months_after", size.alias("cohort_size"), "buyers").withColumn(
        "retention", _ratio(F.col("buyers"), F.col("cohort_size")))


def kpi_top_customers(fact_sales: DataFrame, share: float = 0.10) -> DataFrame:
    """The top `share` of customers by net revenue, with their revenue share
    and most bought product. Ranking is distributed (range partitions plus
    offsets), so no single task sees every customer."""
    rows = fact_sales.where(F.col("customer_id").isNotNull())
    per_cust = rows.groupBy("customer_id").agg(F.sum("net_revenue").cast(MONEY).alias("revenue"))
    per_prod = rows.where(F.col("product_id").isNotNull()).groupBy("customer_id", "product_id").agg(
        F.sum("quantity").alias("_qty"))
    top_prod = per_prod.groupBy("customer_id").agg(
        F.max(F.struct(F.col("_qty"), (-F.col("product_id")).alias("_neg"))).alias("_best"))
    top_prod = top_prod.select("customer_id", (-F.col("_best._neg")).alias("top_product_id"))
    ranked = rank_within(per_cust, [], [F.col("revenue").desc_nulls_last(), F.col("customer_id").asc()],
                         rank_col="revenue_rank", size_col="_n")
    # The grand total is a scalar subquery over the ranked (already
    # materialised) per-customer rows, not a second pass over the sales.
    total = ranked.agg(F.sum("revenue")).scalar()
    cut = F.ceil(F.col("_n") * F.lit(str(share)).cast("decimal(10,6)"))
    kept = ranked.where(F.col("revenue_rank") <= cut)
    out = kept.join(top_prod, "customer_id", "left")
    return out.select("customer_id", F.col("revenue_rank").cast("int").alias("revenue_rank"),
                      "revenue", _ratio(F.col("revenue"), total).alias("revenue_share"),
                      "top_product_id")


def kpi_promo_only_customers(orders: DataFrame) -> DataFrame:
    """Customers whose every completed order carried a discount."""
    done = orders.where(F.upper(F.col("order_status")) == "COMPLETED")
    agg = done.groupBy("customer_id").agg(
        F.bool_and(F.col("discount") > 0).alias("_all"),
        F.count(F.lit(1)).alias("orders"),
        F.sum(F.col("discount").cast("decimal(20,4)")).alias("_disc"))
    return agg.where(F.col("_all")).select(
        "customer_id", "orders", F.round("_disc", 2).cast(MONEY).alias("total_discount"))


def kpi_at_risk_list(segments: DataFrame, dim_customer: DataFrame, legend: DataFrame,
                     as_of: dt.date, segment: str = "At risk") -> DataFrame:
    """Customers in a segment at a month-end, with contact data and the
    segment's recommended action."""
    rec = legend.where(F.col("segment") == segment).select(F.max("recommendation")).scalar()
    rows = segments.where((F.col("month_end") == F.last_day(F.lit(as_of)))
                          & (F.col("segment") == segment))
    out = rows.join(dim_customer.select("customer_id", "name", "state"), "customer_id", "left")
    return out.select("customer_id", "name", "state", "days_since_purchase", "orders", "revenue",
                      rec.alias("recommendation"))


def reconcile_orders_events(orders: DataFrame, events: DataFrame) -> DataFrame:
    """Purchases in the ERP, in the clickstream, or both, by transaction id.
    Both sides are tagged and grouped (map-side combined), which is a full
    outer join without joining."""
    erp = orders.where(F.col("transaction_id").isNotNull()).select(
        "transaction_id", F.lit(True).alias("e"), F.lit(False).alias("c"))
    web = events.where((F.col("event_name") == "purchase") & F.col("transaction_id").isNotNull()).select(
        "transaction_id", F.lit(False).alias("e"), F.lit(True).alias("c"))
    agg = erp.unionByName(web).groupBy("transaction_id").agg(
        F.bool_or("e").alias("in_erp"), F.bool_or("c").alias("in_clickstream"))
    match = (F.when(F.col("in_erp") & F.col("in_clickstream"), "both")
             .when(F.col("in_erp"), "erp_only").otherwise("clickstream_only"))
    return agg.withColumn("match", match)


def approx_order_value_quantiles(orders: DataFrame, start: dt.date, end: dt.date,
                                 accuracy: int = 10_000) -> DataFrame:
    """Approximate median and 90th percentile of completed order net value
    per month (Greenwald-Khanna sketches merged map-side; rank error at most
    n / accuracy)."""
    done = orders.where((F.upper(F.col("order_status")) == "COMPLETED")
                        & (F.to_date("order_date").between(F.lit(start), F.lit(end))))
    agg = done.groupBy(F.last_day(F.to_date("order_date")).alias("month_end")).agg(
        F.count(F.lit(1)).alias("orders"),
        F.percentile_approx("net_amount", [0.5, 0.9], accuracy).alias("_q"))
    return agg.select("month_end", "orders", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"))


def category_sales_monthly(fact_sales: DataFrame, dim_product: DataFrame,
                           start: dt.date, end: dt.date) -> DataFrame:
    """Per month-end, category and sub-category: distinct orders and
    customers, units, gross and net revenue and profit of completed order
    lines (lines of products missing from the catalogue fall in a NULL
    category)."""
    lines = fact_sales.where(F.col("item_id").isNotNull()).withColumn(
        "month_end", F.last_day("sale_date")).where(_in_period(F.col("month_end"), start, end))
    rows = lines.join(dim_product.select("product_id", "category", "sub_category"), "product_id", "left")
    return rows.groupBy("month_end", "category", "sub_category").agg(
        F.countDistinct("order_id").alias("orders"),
        F.countDistinct("customer_id").alias("customers"),
        F.sum("quantity").cast("bigint").alias("units"),
        F.sum("gross_revenue").cast(MONEY).alias("gross_revenue"),
        F.sum("net_revenue").cast(MONEY).alias("net_revenue"),
        F.sum("profit").cast(MONEY).alias("profit"))


def campaign_performance(payback: DataFrame, dim_customer: DataFrame, actions: DataFrame,
                         campaigns: DataFrame, start: dt.date, end: dt.date) -> DataFrame:
    """Per campaign over the period: spend, 180-day attributed revenue and
    profit, ROAS, customers acquired (first purchase in the period through
    one of its actions) and acquisition cost. Campaigns without actions or
    activity report zeros."""
    to_campaign = actions.select("action_id", "campaign_id")
    money = payback.join(to_campaign, "action_id", "inner").groupBy("campaign_id").agg(
        F.sum("spend").alias("_spend"), F.sum("revenue").alias("_revenue"), F.sum("profit").alias("_profit"))
    acquired = (dim_customer.where(_in_period(F.last_day("first_purchase_date"), start, end))
                .join(to_campaign, "action_id", "inner")
                .groupBy("campaign_id").agg(F.count(F.lit(1)).alias("_new")))
    out = campaigns.select("campaign_id", F.col("name").alias("campaign"), "code").join(
        money, "campaign_id", "left").join(acquired, "campaign_id", "left")
    spend = F.coalesce(F.col("_spend"), zero_money()).cast(MONEY)
    revenue = F.coalesce(F.col("_revenue"), zero_money()).cast(MONEY)
    new = F.coalesce(F.col("_new"), F.lit(0)).cast("bigint")
    return out.select("campaign_id", "campaign", "code", spend.alias("spend"), revenue.alias("revenue"),
                      F.coalesce(F.col("_profit"), zero_money()).cast(MONEY).alias("profit"),
                      _ratio(revenue, spend).alias("roas"), new.alias("new_customers"),
                      _ratio(spend, new).alias("cac"))


def customer_summary(dim_customer: DataFrame, fact_sales: DataFrame, segments: DataFrame,
                     as_of: dt.date) -> DataFrame:
    """One row per customer: profile, first-touch traffic, first and last
    purchase, completed orders, net revenue, profit, average ticket and the
    RFM segment at the month-end of `as_of` (NULL when not yet signed up)."""
    sales = fact_sales.groupBy("customer_id").agg(
        F.max("sale_date").alias("last_purchase_date"),
        F.countDistinct("order_id").alias("orders"),
        F.sum("net_revenue").cast(MONEY).alias("net_revenue"),
        F.sum("profit").cast(MONEY).alias("profit"))
    latest = segments.where(F.col("month_end") == F.last_day(F.lit(as_of))).select("customer_id", "segment")
    out = (dim_customer.select("customer_id", "name", "state", "traffic", "signup_date", "first_purchase_date")
           .join(sales, "customer_id", "left").join(latest, "customer_id", "left"))
    orders = F.coalesce(F.col("orders"), F.lit(0)).cast("bigint")
    return out.select("customer_id", "name", "state", "traffic", "signup_date", "first_purchase_date",
                      "last_purchase_date", orders.alias("orders"), "net_revenue", "profit",
                      _ratio(F.col("net_revenue"), orders).alias("avg_ticket"), "segment")


def delivery_lead_times(orders: DataFrame, customers: DataFrame, start: dt.date, end: dt.date) -> DataFrame:
    """Per month-end of the order date and customer state: orders shipped,
    average days from order to shipment and from shipment to delivery, and
    deliveries recorded before their shipment (a data-quality signal)."""
    rows = orders.where(_in_period(F.last_day(F.to_date("order_date")), start, end)).join(
        customers.select("customer_id", "state"), "customer_id", "left")
    to_ship = F.datediff(F.to_date("shipped_date"), F.to_date("order_date"))
    to_deliver = F.datediff(F.to_date("delivery_date"), F.to_date("shipped_date"))
    return rows.groupBy(F.last_day(F.to_date("order_date")).alias("month_end"), "state").agg(
        F.count(F.lit(1)).alias("orders"),
        F.count_if(F.col("shipped_date").isNotNull()).alias("shipped_orders"),
        F.avg(to_ship).alias("avg_days_to_ship"),
        F.avg(to_deliver).alias("avg_days_to_deliver"),
        F.count_if(F.col("delivery_date") < F.col("shipped_date")).alias("delivered_before_shipped"))


def payment_mix_monthly(orders: DataFrame, start: dt.date, end: dt.date) -> DataFrame:
    """Per month-end and payment method, completed orders, their net amount
    and the method's share of the month's completed orders."""
    done = orders.where((F.upper(F.col("order_status")) == "COMPLETED")
                        & _in_period(F.last_day(F.to_date("order_date")), start, end))
    agg = done.groupBy(F.last_day(F.to_date("order_date")).alias("month_end"), "payment_method").agg(
        F.count(F.lit(1)).alias("orders"),
        F.sum(F.col("net_amount").cast("decimal(20,4)")).cast(MONEY).alias("net_amount"))
    month = Window.partitionBy("month_end")  # a few methods per month
    return agg.withColumn("order_share", _ratio(F.col("orders"), F.sum("orders").over(month)))


def revenue_new_vs_returning(fact_sales: DataFrame, start: dt.date, end: dt.date) -> DataFrame:
    """Monthly buyers, orders and revenue of new and of returning customers. A
    customer is new throughout the month of their first sale; a month without
    sales has zeros and no share."""
    month = F.last_day("sale_date").alias("month_end")
    months = fact_sales.where("customer_id is not null and sale_date is not null").groupBy("customer_id", month).agg(
        F.countDistinct("order_id").alias("orders"), F.sum("net_revenue").alias("revenue"))
    # A customer has one row a month here, so the window stays small for any buyer.
    first = F.min("month_end").over(Window.partitionBy("customer_id"))
    months = months.withColumn("new", F.col("month_end") == first)
    kinds = {"new": F.col("new"), "returning": ~F.col("new")}
    sums = months.groupBy("month_end").agg(
        *[F.count(F.when(kind, 1)).alias(f"{name}_buyers") for name, kind in kinds.items()],
        *[F.sum(F.when(kind, F.col("orders"))).alias(f"{name}_orders") for name, kind in kinds.items()],
        *[F.sum(F.when(kind, F.col("revenue"))).cast(MONEY).alias(f"{name}_revenue") for name, kind in kinds.items()])
    out = F.broadcast(month_spine(fact_sales.sparkSession, start, end)).join(sums, "month_end", "left").na.fill(0)
    return out.withColumn("returning_share", _ratio(
        F.col("returning_revenue"), F.col("new_revenue") + F.col("returning_revenue")))


def cross_sell_pairs(fact_sales: DataFrame) -> DataFrame:
    """Products bought in the same order: how many orders hold both, how often a
    buyer of one also takes the other, and the lift over chance. Pairs are made
    within an order, so their number grows with the orders."""
    baskets = fact_sales.where("product_id is not null").select("order_id", "product_id").distinct()
    pairs = baskets.withColumnRenamed("product_id", "product_a").join(
        baskets.withColumnRenamed("product_id", "product_b"), "order_id").where("product_a < product_b").groupBy(
        "product_a", "product_b").agg(F.count("*").alias("orders_together"))
    held = baskets.groupBy("product_id").agg(F.count("*").alias("n"))
    both = F.col("orders_together").cast("double")
    orders = baskets.agg(F.countDistinct("order_id")).scalar()
    return pairs.join(held.toDF("product_a", "n_a"), "product_a").join(held.toDF("product_b", "n_b"), "product_b").select(
        "product_a", "product_b", "orders_together", (both / F.col("n_a")).alias("confidence_ab"),
        (both / F.col("n_b")).alias("confidence_ba"),
        (both * orders / (F.col("n_a").cast("double") * F.col("n_b"))).alias("lift"))
