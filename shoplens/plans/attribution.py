"""First-touch attribution and traffic classification."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoplens.plans.lookups import unique_lookup

# The traffic classes, first matching rule wins: (class, media, sources).
# None means "any". Comparison is exact, so 'Google' is not 'google'.
TRAFFIC_RULES: tuple[tuple[str, tuple[str, ...] | None, tuple[str, ...] | None], ...] = (
    ("Paid", ("cpc",), ("instagram", "google", "tiktok", "facebook")),
    ("Organic", ("organic",), ("google",)),
    ("Email", ("email",), ("crm",)),
    ("Direct", None, ("direct",)),
)
OTHER = "Other"


def traffic_class(source: Column, medium: Column,
                  rules: Sequence = TRAFFIC_RULES, fallback: str = OTHER) -> Column:
    """Class of a (source, medium) pair by the ordered rules; NULLs fall
    through to the fallback."""
    expr = None
    for label, media, sources in rules:
        cond = F.lit(True)
        if media is not None:
            cond = cond & medium.isin(*media)
        if sources is not None:
            cond = cond & source.isin(*sources)
        cond = F.coalesce(cond, F.lit(False))
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return expr.otherwise(F.lit(fallback))


def classify_traffic(events: DataFrame) -> DataFrame:
    """One row per distinct (source, medium) pair of the events, with its class."""
    pairs = events.select("source", "medium").distinct()
    return pairs.withColumn("traffic", traffic_class(F.col("source"), F.col("medium")))


def first_sessions(events: DataFrame, order: str = "session_id") -> DataFrame:
    """Per identified user, the first session: the smallest session id as
    text (`order="session_id"`, the default, although ids are random), or the session whose earliest event is first (`"time"`); ties
    are broken by campaign, source and medium (NULLs last).

    A min over a struct is an aggregate, so it is computed map-side first and
    a heavy user costs no more than a light one.
    """
    sessions = events.where(F.col("user_id").isNotNull())
    if order == "time":
        sessions = sessions.groupBy("user_id", "ga_session_id", "campaign", "source", "medium").agg(
            F.min("event_timestamp").alias("_t"))
    else:
        sessions = sessions.select("user_id", "ga_session_id", "campaign", "source", "medium",
                                   F.lit(0).alias("_t"))
    # NULLs sort first in a struct, so each nullable part carries an
    # is-null flag ahead of it to sort NULLs last.
    key = F.struct(
        F.col("_t").isNull().alias("nt"), F.col("_t").alias("t"),
        F.col("ga_session_id").isNull().alias("n0"), F.col("ga_session_id").alias("s"),
        F.col("campaign").isNull().alias("n1"), F.col("campaign").alias("c"),
        F.col("source").isNull().alias("n2"), F.col("source").alias("so"),
        F.col("medium").isNull().alias("n3"), F.col("medium").alias("m"))
    first = sessions.groupBy("user_id").agg(F.min(key).alias("_first"))
    return first.select(
        F.col("user_id").alias("customer_id"),
        F.col("_first.s").alias("session_id"),
        F.col("_first.c").alias("campaign"),
        F.col("_first.so").alias("source"),
        F.col("_first.m").alias("medium"))


def first_touch_attribution(events: DataFrame, campaigns: DataFrame, actions: DataFrame,
                            order: str = "session_id") -> DataFrame:
    """Each identified user's first session, resolved to a campaign by code
    and to an action by (campaign, source, medium); action dates are ignored."""
    first = first_sessions(events, order)
    by_code = unique_lookup(campaigns, ["code"], ["campaign_id"], "mkt_campaigns.code")
    by_channel = unique_lookup(actions, ["campaign_id", "source", "medium"], ["action_id"],
                               "mkt_actions (campaign_id, source, medium)")
    out = first.join(by_code, first["campaign"] == by_code["code"], "left").drop("code")
    out = out.join(by_channel, ["campaign_id", "source", "medium"], "left")
    return out.select("customer_id", "session_id", "source", "medium", "campaign_id", "action_id")
