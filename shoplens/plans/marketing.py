"""Marketing models: campaigns and actions, daily spend, and payback."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplens.functions.money import MONEY, to_money
from shoplens.operators.contract import MKT_ACTIONS, MKT_CAMPAIGNS
from shoplens.operators.quality import clean_to_contract, duplicate_key_flag

NO_MEDIUM = "(no medium)"


def clean_campaigns(raw: DataFrame) -> DataFrame:
    """Campaigns with trimmed text and dates read as yyyy-MM-dd."""
    return clean_to_contract(raw, MKT_CAMPAIGNS)


def unique_actions(raw: DataFrame) -> DataFrame:
    """Actions whose action_id occurs on exactly one row, cleaned (text
    trimmed, empty as NULL, dates read as yyyy-MM-dd)."""
    cleaned = clean_to_contract(raw, MKT_ACTIONS)
    return duplicate_key_flag(cleaned, ("action_id",)).where(~F.col("_dup_key")).drop("_dup_key")


def dim_marketing_action(campaigns: DataFrame, actions: DataFrame) -> DataFrame:
    """Every campaign with each of its actions (a campaign without actions
    keeps one row); channel is the action's source and a missing or '(none)'
    medium becomes one placeholder."""
    a = actions.select("action_id", "campaign_id", "action_code", "objective",
                       "source", "medium", "start_date", "end_date")
    joined = campaigns.select("campaign_id", F.col("name").alias("campaign")).join(
        a, "campaign_id", "left")
    medium = F.when(F.col("medium").isNull() | (F.col("medium") == "(none)"),
                    F.lit(NO_MEDIUM)).otherwise(F.col("medium"))
    return joined.select(
        "action_id", "action_code", "campaign", "objective",
        F.col("source").alias("channel"), medium.alias("medium"),
        "start_date", "end_date")


def fact_marketing_spend(spend: DataFrame, actions: DataFrame) -> DataFrame:
    """Daily spend, clicks and impressions by action code; spend of unknown
    actions is dropped."""
    return spend.join(actions.select("action_id", "action_code"), "action_id", "inner").select(
        "date", "action_code", to_money(F.col("spend_amount")).alias("spend"),
        "clicks", "impressions")


def _month_grid(actions: DataFrame, start: dt.date, end: dt.date) -> DataFrame:
    """Every (month_end, action_id) of the period, generated per action
    (a generator, not a join)."""
    first = F.last_day(F.lit(start))
    last = F.last_day(F.lit(end))
    months = F.sequence(F.trunc(first, "month"), F.trunc(last, "month"), F.expr("interval 1 month"))
    return (actions.select("action_id").distinct()
            .select(F.explode(months).alias("_m"), "action_id")
            .select(F.last_day("_m").alias("month_end"), "action_id"))


def marketing_payback(fact_sales: DataFrame, spend: DataFrame, actions: DataFrame,
                      start: dt.date, end: dt.date, horizon_days: int = 180,
                      paid_only: bool = False) -> DataFrame:
    """Month × action grid of attributed revenue and profit (sales at most
    `horizon_days` after the customer's first purchase, by sale month), spend,
    clicks, impressions and payback; empty cells stay NULL.

    By default, sales count for every action as soon as any spend is
    positive anywhere; `paid_only=True` keeps only actions that themselves
    have positive spend.
    """
    grid = _month_grid(actions, start, end)
    sales = fact_sales.where(F.col("action_id").isNotNull()
                             & (F.col("days_since_first_purchase") <= horizon_days))
    positive = spend.where(F.col("spend_amount") > 0)
    if paid_only:
        sales = sales.join(positive.select("action_id").distinct(), "action_id", "left_semi")
    else:
        sales = sales.join(positive.select(F.lit(1).alias("_any")).limit(1), how="left_semi")
    revenue = (sales.groupBy(F.last_day("sale_date").alias("month_end"), "action_id")
               .agg(F.sum("net_revenue").cast(MONEY).alias("revenue"),
                    F.sum("profit").cast(MONEY).alias("profit")))
    costs = (spend.join(actions.select("action_id"), "action_id", "left_semi")
             .groupBy(F.last_day("date").alias("month_end"), "action_id")
             .agg(to_money(F.sum(F.col("spend_amount").cast("decimal(20,4)"))).alias("spend"),
                  F.sum("clicks").alias("clicks"), F.sum("impressions").alias("impressions")))
    out = grid.join(revenue, ["month_end", "action_id"], "left").join(
        costs, ["month_end", "action_id"], "left")
    ok = F.col("profit").isNotNull() & (F.col("profit") > 0) & F.col("spend").isNotNull()
    ratio = (F.col("spend").cast("decimal(20,2)") / F.col("profit").cast("decimal(16,2)"))
    return out.select(
        "month_end", "action_id", "revenue", "profit", "spend", "clicks", "impressions",
        F.when(ok, F.round(ratio * 6, 2).cast("double")).alias("payback_months"),
        F.when(ok, F.round(ratio * 180, 0).cast("int")).alias("payback_days"))


def budget_rollup(spend: DataFrame, actions: DataFrame, campaigns: DataFrame,
                  uplift: float = 1.05) -> DataFrame:
    """Action budget = spend × uplift (0 without spend); campaign budget = the
    sum over its actions, with the earliest action start and latest end."""
    spent = spend.groupBy("action_id").agg(
        F.sum(F.col("spend_amount").cast("decimal(20,4)")).alias("_spent"))
    per_action = actions.select("action_id", "campaign_id", "start_date", "end_date").join(
        spent, "action_id", "left").withColumn(
        "_budget", F.coalesce(to_money(F.col("_spent") * F.lit(str(uplift)).cast("decimal(10,4)")),
                              F.lit(0).cast(MONEY)))
    per_campaign = per_action.groupBy("campaign_id").agg(
        F.sum("_budget").alias("_budget"), F.min("start_date").alias("start_date"),
        F.max("end_date").alias("end_date"))
    return campaigns.select("campaign_id").join(per_campaign, "campaign_id", "left").select(
        "campaign_id", F.coalesce(F.col("_budget"), F.lit(0)).cast(MONEY).alias("budget"),
        "start_date", "end_date")
