"""Who comes back: segment moves, repurchase timing, and what channels and
campaigns bring in the long run."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shoplens.functions.money import MONEY, zero_money
from shoplens.plans.dims import dim_calendar


def rfm_segment_moves(segments: DataFrame, start: dt.date) -> DataFrame:
    """Customers moving from each segment to each other one, per month-end after
    the first, with their share of the segment they came from and their revenue.
    A customer without a snapshot a month earlier comes from NULL, which counts as
    a segment."""
    w = Window.partitionBy("customer_id").orderBy("month_end")
    was_there = F.lag("month_end").over(w) == F.last_day(F.add_months("month_end", -1))
    moves = segments.select("month_end", "revenue", F.when(was_there, F.lag("segment").over(w)).alias("from_segment"),
                            F.col("segment").alias("to_segment")).where(F.col("month_end") > F.last_day(F.lit(start)))
    counts = moves.groupBy("month_end", "from_segment", "to_segment").agg(
        F.count("*").alias("customers"), F.sum("revenue").cast(MONEY).alias("revenue"))
    left = F.sum("customers").over(Window.partitionBy("month_end", "from_segment"))
    return counts.select("month_end", "from_segment", "to_segment", "customers", (F.col("customers") / left).alias("share"), "revenue")


def purchase_days(sales: DataFrame) -> DataFrame:
    """One row per known customer and day with a purchase: its orders, revenue and
    profit, the customer's acquisition action and first purchase day. Days are
    aggregated before anything is ordered within a customer, so one who places a
    third of all orders is as small as any other."""
    days = sales.where("customer_id IS NOT NULL").groupBy("customer_id", "sale_date").agg(
        F.countDistinct("order_id").alias("orders"), F.coalesce(F.sum("net_revenue"), zero_money()).alias("revenue"),
        F.coalesce(F.sum("profit"), zero_money()).alias("profit"), F.max("action_id").alias("action_id"))
    return days.withColumn("first_day", F.min("sale_date").over(Window.partitionBy("customer_id")))


def repurchase_timing(sales: DataFrame) -> DataFrame:
    """How many customers have bought again so many days after their first, second
    and later purchases (Kaplan-Meier: waits that are still open count until the
    last day on record)."""
    days = sales.where("customer_id IS NOT NULL").select("customer_id", "sale_date").distinct()
    w = Window.partitionBy("customer_id").orderBy("sale_date")
    after = F.lead("sale_date").over(w)
    waits = days.select(F.least(F.row_number().over(w), F.lit(3)).alias("purchase"), after.isNotNull().alias("ended"),
                        F.datediff(F.coalesce(after, days.agg(F.max("sale_date")).scalar()), "sale_date").alias("days"))
    counts = waits.groupBy("purchase", "days").agg(F.count("*").alias("waits"), F.count_if("ended").alias("repurchases"))
    # From here on there is a row per purchase and day, however many customers there are.
    longer = Window.partitionBy("purchase").orderBy(F.desc("days"))
    rates = counts.withColumn("waiting", F.sum("waits").over(longer)).where("repurchases > 0")
    so_far = Window.partitionBy("purchase").orderBy("days")
    # When all who waited have bought there is no logarithm, and nobody is left.
    kept = F.exp(F.sum(F.log1p(-F.col("repurchases") / F.col("waiting"))).over(so_far))
    share = F.when(F.col("repurchases") == F.col("waiting"), 1.0).otherwise(1 - kept)
    return rates.select("purchase", "days", "waiting", "repurchases", share.alias("returned_share"))


def channel_customer_value(sales: DataFrame, payback: DataFrame, actions: DataFrame, year: int = 2024) -> DataFrame:
    """Per acquisition channel, the customers who first bought in `year`: how many
    placed a single order in their first 365 days, what they brought in those days,
    and the channel's spend in that year per customer won."""
    channels = actions.select("action_id", F.col("source").alias("channel"))
    first_year = purchase_days(sales).where((F.year("first_day") == year) & (F.datediff("sale_date", "first_day") <= 364))
    customers = first_year.groupBy("customer_id").agg(
        F.sum("orders").alias("orders"), F.sum("revenue").alias("revenue"), F.sum("profit").alias("profit"), F.max("action_id").alias("action_id"))
    won = customers.join(channels, "action_id", "left").select("channel", F.lit(1).alias("customers"), F.when(F.col("orders") == 1, 1).otherwise(0).alias("one_time"),
                                                               "revenue", "profit", zero_money().alias("spend"))
    spent = payback.where(F.year("month_end") == year).join(channels, "action_id").select(
        "channel", F.lit(0).alias("customers"), F.lit(0).alias("one_time"), zero_money().alias("revenue"), zero_money().alias("profit"), F.coalesce("spend", zero_money()).alias("spend"))
    total = won.unionByName(spent).groupBy("channel").agg(
        F.sum("customers").alias("customers"), F.sum("one_time").alias("one_time_buyers"),
        *[F.sum(c).cast(MONEY).alias(c) for c in ("revenue", "profit", "spend")]).where("customers > 0 OR spend > 0")
    won_any = F.col("customers") > 0
    return total.select("channel", "customers", "one_time_buyers", "revenue", "profit",
                        F.when(won_any, F.col("revenue").cast("double") / F.col("customers")).alias("ltv"), "spend",
                        F.when(won_any, F.col("spend").cast("double") / F.col("customers")).alias("cac"))


def seasonal_campaign_effect(sales: DataFrame, budgets: DataFrame, start: dt.date, end: dt.date, always_on: int = 1,
                             return_days: int = 90) -> DataFrame:
    """Daily revenue before, during and after each seasonal campaign, the customers
    who first bought during it and the share of them who came back within
    `return_days`. The always-on campaign stands for the days without a seasonal one."""
    last = sales.agg(F.max("sale_date")).scalar()
    buyers = purchase_days(sales)
    again = F.datediff("sale_date", "first_day").between(1, return_days)
    newcomers = buyers.groupBy("customer_id").agg(F.first("first_day").alias("day"), F.max(again).alias("returned")).withColumn(
        "ripe", F.date_add("day", return_days) <= last)
    # One row per day, to which each campaign's days are matched.
    new_by_day = newcomers.groupBy("day").agg(F.count("*").alias("new"), F.count_if("ripe").alias("ripe"),
                                              F.count_if(F.col("ripe") & F.col("returned")).alias("returned"))
    by_day = sales.groupBy(F.col("sale_date").alias("day")).agg(F.sum("net_revenue").alias("revenue")).join(new_by_day, "day", "left")

    seasonal = budgets.where((F.col("campaign_id") != always_on) & (F.col("start_date") <= F.col("end_date"))).select(
        "campaign_id", F.col("start_date").alias("first"), F.col("end_date").alias("final"), (F.datediff("end_date", "start_date") + 1).alias("days"))
    around = seasonal.select("campaign_id", "days", "first", "final", F.explode(F.sequence(
        F.expr("date_sub(first, days)"), F.expr("date_add(final, days)"), F.expr("interval 1 day"))).alias("day"))
    when = F.when(F.col("day") < F.col("first"), "before").when(F.col("day") > F.col("final"), "after").otherwise("during")
    covered = seasonal.select(F.explode(F.sequence("first", "final", F.expr("interval 1 day"))).alias("day"))
    quiet = dim_calendar(sales.sparkSession, start, end).select(F.col("date").alias("day")).join(covered, "day", "left_anti")
    spans = around.select("campaign_id", "day", when.alias("when"), (F.expr("date_add(final, days)") <= last).alias("after_known")).unionByName(
        quiet.select(F.lit(always_on).cast("bigint").alias("campaign_id"), "day", F.lit("during").alias("when"), F.lit(False).alias("after_known")))

    def within(part: str, column: str):
        return F.coalesce(F.sum(F.when(F.col("when") == part, F.col(column))), F.lit(0))

    found = spans.join(by_day, "day", "left").groupBy("campaign_id").agg(
        F.count_if(F.col("when") == "during").alias("days"), F.first("after_known").alias("after_known"),
        *[within(part, "revenue").cast("double").alias(part) for part in ("before", "during", "after")],
        *[within("during", c).alias(c) for c in ("new", "ripe", "returned")])
    seasonal_one = F.col("campaign_id") != always_on
    return found.select(
        "campaign_id", F.col("days").cast("int").alias("days"), F.when(seasonal_one, F.col("before") / F.col("days")).alias("daily_before"),
        (F.col("during") / F.col("days")).alias("daily_revenue"),
        F.when(seasonal_one & F.col("after_known"), F.col("after") / F.col("days")).alias("daily_after"),
        F.col("new").alias("new_customers"), F.when(F.col("ripe") > 0, F.col("returned") / F.col("ripe")).alias("return_share"))


def campaign_overlap(sales: DataFrame, budgets: DataFrame, always_on: int = 1) -> DataFrame:
    """Revenue in each seasonal campaign's days, the part of it from days when another
    seasonal campaign ran too, and the revenue to credit it with when each day's is
    split evenly among the campaigns running. Credits add up to the revenue of all
    campaign days. Campaigns without dates, or that end before they start, are left out."""
    running = budgets.where((F.col("campaign_id") != always_on) & (F.col("start_date") <= F.col("end_date"))).select(
        "campaign_id", F.explode(F.sequence("start_date", "end_date", F.expr("interval 1 day"))).alias("day"))
    together = running.groupBy("day").agg(F.count("*").alias("campaigns"))
    by_day = sales.groupBy(F.col("sale_date").alias("day")).agg(F.sum("net_revenue").cast("double").alias("revenue"))
    revenue, shared = F.coalesce("revenue", F.lit(0.0)), F.col("campaigns") > 1
    return running.join(together, "day").join(by_day, "day", "left").groupBy("campaign_id").agg(
        F.count("*").alias("days"), F.count_if(shared).alias("shared_days"), F.sum(revenue).alias("revenue"),
        F.sum(F.when(shared, revenue).otherwise(0.0)).alias("shared_revenue"), F.sum(revenue / F.col("campaigns")).alias("credited_revenue"))
