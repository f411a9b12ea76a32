"""Multi-touch attribution over customer journeys.

A journey is the sessions of an identified customer that lead to a
conversion (a completed order): each session belongs to the first
conversion at or after its start, if that conversion is at most
`lookback_days` later. Credit for the conversion and its net revenue is
shared among the journey's sessions by several models at once:

- first_touch / last_touch: all credit to the earliest / latest session;
- linear: equal shares;
- position_based: 40% to the first, 40% to the last, 20% shared by the
  sessions between (a lone session gets all, two sessions get half each);
- time_decay: shares proportional to 2^(−age / half_life), age being the
  time from session start to conversion.

Conversions without any session are reported with a NULL action, so every
model's credit adds up to the number of conversions and their revenue.

Scale: sessions meet conversions through an equi-join on (customer, day)
against conversions generated over their lookback days, so a session only
meets the conversions of the following `lookback_days`, never all of its
customer's orders; journey sizes and positions come from per-conversion
aggregates joined back, not from windows over a customer's history.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoplens.functions.money import MONEY
from shoplens.plans.lookups import unique_lookup

MODELS = ("first_touch", "last_touch", "linear", "position_based", "time_decay")
_MICROS_PER_DAY = 86_400_000_000


def ntz_micros(ts: Column) -> Column:
    """Epoch microseconds of a zone-free timestamp read as UTC wall clock."""
    day = F.unix_date(F.to_date(ts)).cast("bigint")
    secs = F.hour(ts) * 3600 + F.minute(ts) * 60 + F.second(ts)
    return day * _MICROS_PER_DAY + secs.cast("bigint") * 1_000_000


def touches(events: DataFrame, campaigns: DataFrame, actions: DataFrame) -> DataFrame:
    """One row per session of an identified customer: its start and the
    marketing action its campaign, source and medium resolve to."""
    sessions = events.where(F.col("user_id").isNotNull() & F.col("ga_session_id").isNotNull()
                            & F.col("event_timestamp").isNotNull()).groupBy(
        F.col("user_id").alias("customer_id"), "ga_session_id").agg(
        F.min("event_timestamp").alias("touch_ts"),
        F.min_by(F.struct("campaign", "source", "medium"), "event_timestamp").alias("_utm"))
    sessions = sessions.select("customer_id", "ga_session_id", "touch_ts", "_utm.*")
    by_code = unique_lookup(campaigns, ["code"], ["campaign_id"], "mkt_campaigns.code")
    by_channel = unique_lookup(actions, ["campaign_id", "source", "medium"], ["action_id"],
                               "mkt_actions (campaign_id, source, medium)")
    out = sessions.join(by_code, sessions["campaign"] == by_code["code"], "left").drop("code")
    out = out.join(by_channel, ["campaign_id", "source", "medium"], "left")
    return out.select("customer_id", "ga_session_id", "touch_ts", F.col("source").alias("channel"),
                      "action_id")


def conversions(fact_sales: DataFrame) -> DataFrame:
    """One row per completed order: customer, time and net revenue."""
    orders = fact_sales.where(F.col("customer_id").isNotNull()).groupBy("order_id").agg(
        F.first("customer_id").alias("customer_id"),
        F.first("sale_date").alias("sale_date"),
        F.coalesce(F.sum("net_revenue"), F.lit(0)).cast(MONEY).alias("revenue"))
    return orders


def attribute_journeys(touch: DataFrame, orders: DataFrame, order_ts: DataFrame,
                       lookback_days: int = 30, half_life_days: float = 7.0) -> DataFrame:
    """Per (model, order, session) the share of the conversion credited to
    the session; orders without sessions get one row with a NULL session."""
    conv = orders.join(order_ts, "order_id", "inner").select(
        "order_id", "customer_id", "conv_ts", "revenue", "sale_date")
    # Each conversion is generated over the days its lookback covers.
    span = conv.select(
        "order_id", "customer_id", "conv_ts",
        F.explode(F.sequence(F.floor((F.col("conv_ts") - lookback_days * _MICROS_PER_DAY) / _MICROS_PER_DAY),
                             F.floor(F.col("conv_ts") / _MICROS_PER_DAY))).alias("_day"))
    t = touch.withColumn("_day", F.floor(F.col("touch_ts") / _MICROS_PER_DAY))
    pairs = t.join(span, ["customer_id", "_day"], "inner").where(
        (F.col("touch_ts") <= F.col("conv_ts"))
        & (F.col("touch_ts") >= F.col("conv_ts") - lookback_days * _MICROS_PER_DAY))
    # A session serves the first conversion at or after it.
    owner = pairs.groupBy("customer_id", "ga_session_id").agg(
        F.min(F.struct("conv_ts", "order_id")).alias("_c"))
    journey = t.join(owner, ["customer_id", "ga_session_id"], "inner").select(
        "customer_id", "ga_session_id", "touch_ts", "channel", "action_id",
        F.col("_c.order_id").alias("order_id"), F.col("_c.conv_ts").alias("conv_ts"))
    decay = F.pow(F.lit(2.0), -(F.col("conv_ts") - F.col("touch_ts")) / F.lit(half_life_days * _MICROS_PER_DAY))
    journey = journey.withColumn("_decay", decay).withColumn(
        "_pos", F.struct("touch_ts", "ga_session_id"))
    sizes = journey.groupBy("order_id").agg(
        F.count(F.lit(1)).alias("_n"), F.min("_pos").alias("_first"), F.max("_pos").alias("_last"),
        F.sum("_decay").alias("_decay_sum"))
    j = journey.join(sizes, "order_id", "inner")
    first = F.col("_pos") == F.col("_first")
    last = F.col("_pos") == F.col("_last")
    n = F.col("_n")
    position = (F.when(n == 1, F.lit(1.0)).when(n == 2, F.lit(0.5))
                .when(first | last, F.lit(0.4)).otherwise(F.lit(0.2) / (n - 2)))
    weights = F.array(
        F.struct(F.lit("first_touch").alias("model"), first.cast("double").alias("weight")),
        F.struct(F.lit("last_touch").alias("model"), last.cast("double").alias("weight")),
        F.struct(F.lit("linear").alias("model"), (F.lit(1.0) / n).alias("weight")),
        F.struct(F.lit("position_based").alias("model"), position.alias("weight")),
        F.struct(F.lit("time_decay").alias("model"), (F.col("_decay") / F.col("_decay_sum")).alias("weight")))
    credited = j.select("order_id", "ga_session_id", "channel", "action_id",
                        F.explode(weights).alias("_w")).select(
        "order_id", "ga_session_id", "channel", "action_id", "_w.model", "_w.weight")
    unmatched = conv.join(journey.select("order_id").distinct(), "order_id", "left_anti").select(
        "order_id", F.lit(None).cast("string").alias("ga_session_id"), F.lit(None).cast("string").alias("channel"),
        F.lit(None).cast("bigint").alias("action_id"), F.explode(F.array(*[F.lit(m) for m in MODELS])).alias("model"),
        F.lit(1.0).alias("weight"))
    return credited.unionByName(unmatched).join(conv.select("order_id", "sale_date", "revenue"), "order_id")


def attribution_model(fact_sales: DataFrame, orders: DataFrame, events: DataFrame,
                      campaigns: DataFrame, actions: DataFrame, start: dt.date, end: dt.date,
                      lookback_days: int = 30, half_life_days: float = 7.0) -> DataFrame:
    """Conversions and net revenue credited per model, month of conversion,
    channel and action."""
    conv = conversions(fact_sales)
    ts = orders.select("order_id", ntz_micros(F.col("order_date")).alias("conv_ts"))
    rows = attribute_journeys(touches(events, campaigns, actions), conv, ts, lookback_days, half_life_days)
    rows = rows.withColumn("month_end", F.last_day("sale_date")).where(
        F.col("month_end").between(F.last_day(F.lit(start)), F.lit(end)))
    return rows.groupBy("model", "month_end", "channel", "action_id").agg(
        F.sum("weight").alias("conversions"),
        F.sum(F.col("weight") * F.col("revenue").cast("double")).alias("revenue"))
