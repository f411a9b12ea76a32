"""Conversion funnel over the clickstream."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shoplens.functions.text import clean_text

# Funnel stages in order: (stage number, event name).
STAGES: tuple[tuple[int, str], ...] = (
    (1, "session_start"),
    (2, "view_item"),
    (3, "add_to_cart"),
    (4, "begin_checkout"),
    (5, "purchase"),
)

_MICROS_PER_DAY = 86_400_000_000


def utc_day(micros: Column) -> Column:
    """UTC calendar day of an epoch-microsecond timestamp, independent of
    the session time zone."""
    return F.date_from_unix_date(F.floor(micros / F.lit(_MICROS_PER_DAY)).cast("int"))


def stage_of(event_name: Column, stages=STAGES) -> Column:
    expr = None
    for number, name in stages:
        cond = event_name == name
        expr = F.when(cond, F.lit(number)) if expr is None else expr.when(cond, F.lit(number))
    return expr


def stage_name(stage: Column, stages=STAGES) -> Column:
    expr = None
    for number, name in stages:
        expr = F.when(stage == number, F.lit(name)) if expr is None else expr.when(stage == number, F.lit(name))
    return expr


def session_key() -> Column:
    """A session is the pair (session id, pseudo user id); a NULL part is a
    value of its own, so the pair never collapses to NULL."""
    return F.struct(F.col("ga_session_id").alias("s"), F.col("user_pseudo_id").alias("u"))


def staged_events(events: DataFrame, start: dt.date, end: dt.date) -> DataFrame:
    """Funnel events with their stage, UTC day and month-end, restricted to
    month-ends inside the period."""
    staged = events.select(
        stage_of(F.col("event_name")).alias("stage"),
        utc_day(F.col("event_timestamp")).alias("event_day"),
        "ga_session_id", "user_pseudo_id", "region")
    staged = staged.where(F.col("stage").isNotNull() & F.col("event_day").isNotNull())
    staged = staged.withColumn("month_end", F.last_day("event_day"))
    return staged.where(F.col("month_end").between(F.last_day(F.lit(start)), F.lit(end)))


def with_previous_stage(counts: DataFrame, group: list[str]) -> DataFrame:
    """Add the previous present stage's sessions and the drop-off; the
    lowest stage present reports itself."""
    w = Window.partitionBy(*group).orderBy("stage")
    prev = F.coalesce(F.lag("sessions").over(w), F.col("sessions"))
    return counts.withColumn("previous_sessions", prev).withColumn(
        "drop_offs", F.col("previous_sessions") - F.col("sessions"))


def funnel_monthly(events: DataFrame, start: dt.date, end: dt.date) -> DataFrame:
    """Distinct sessions per month and stage, the previous stage's sessions
    and the drop-off (stages are counted independently, so it may be
    negative)."""
    staged = staged_events(events, start, end)
    counts = staged.groupBy("month_end", "stage").agg(
        F.countDistinct(session_key()).alias("sessions"))
    out = with_previous_stage(counts, ["month_end"])
    return out.select("month_end", F.col("stage").cast("int").alias("stage"),
                      stage_name(F.col("stage")).alias("stage_name"),
                      "sessions", "previous_sessions", "drop_offs")


def _funnel_split(events: DataFrame, start: dt.date, end: dt.date, per_session: DataFrame,
                  name: str) -> DataFrame:
    """Monthly stage counts split by a per-session attribute (`per_session`
    has the session key and `_value`), with each value's share of the
    month's and stage's sessions.

    Events collapse to one row per session and month, with a flag for each
    stage, before meeting the per-session attribute, so the join carries
    sessions, not events. Sessions that `per_session` lacks have a NULL value.
    """
    stages = {str(number): F.col("stage") == number for number, _ in STAGES}
    visits = staged_events(events, start, end).groupBy("month_end", "ga_session_id", "user_pseudo_id").agg(
        *[F.bool_or(reached).alias(stage) for stage, reached in stages.items()])
    # NULL-safe join: NULL session ids and pseudo ids are values too.
    s = visits.alias("e").join(
        per_session.alias("a"),
        F.col("e.ga_session_id").eqNullSafe(F.col("a.ga_session_id"))
        & F.col("e.user_pseudo_id").eqNullSafe(F.col("a.user_pseudo_id")), "left")
    counts = s.groupBy("month_end", F.col("a._value").alias(name)).agg(*[F.count_if(stage).alias(stage) for stage in stages])
    counts = counts.unpivot(["month_end", name], [*stages], "stage", "sessions").where(F.col("sessions") > 0)
    total = F.sum("sessions").over(Window.partitionBy("month_end", "stage"))
    return counts.select("month_end", name, F.col("stage").cast("int").alias("stage"),
                         "sessions", (F.col("sessions") / total).alias("share"))


def funnel_by_region(events: DataFrame, start: dt.date, end: dt.date) -> DataFrame:
    """Monthly stage counts split by the session's region (the smallest
    region any of its events carries, NULL when none), with each region's
    share of the month's and stage's sessions."""
    known = events.where(F.col("region").isNotNull())
    region = known.groupBy("ga_session_id", "user_pseudo_id").agg(F.min("region").alias("_value"))
    return _funnel_split(events, start, end, region, "region")


def approx_distinct_sessions(events: DataFrame, start: dt.date, end: dt.date,
                             lg_k: int = 14) -> DataFrame:
    """Estimated distinct sessions per month and stage from mergeable HLL
    sketches (DataSketches). Small groups stay in the sketch's exact list
    mode; large ones have a relative standard error of about 1.04 / 2^(lg_k/2)
    (0.8% at the default). Per-day sketches could be stored and unioned."""
    staged = staged_events(events, start, end)
    key = F.xxhash64(F.col("ga_session_id"), F.col("user_pseudo_id"),
                     F.col("ga_session_id").isNull(), F.col("user_pseudo_id").isNull())
    counts = staged.groupBy("month_end", "stage").agg(
        F.hll_sketch_agg(key, lg_k).alias("_sketch"))
    return counts.select("month_end", F.col("stage").cast("int").alias("stage"),
                         stage_name(F.col("stage")).alias("stage_name"),
                         F.hll_sketch_estimate("_sketch").cast("double").alias("sessions_approx"))


def funnel_by_traffic(events: DataFrame, start: dt.date, end: dt.date) -> DataFrame:
    """Monthly stage counts split by the session's traffic class (Paid,
    Organic, Email, Direct, Other), taken from the source and medium of the
    session's earliest event, with each class's share of the month's and
    stage's sessions. Unlike region, traffic is known for every session."""
    from shoplens.plans.attribution import traffic_class

    first = events.groupBy("ga_session_id", "user_pseudo_id").agg(
        F.min_by(F.struct("source", "medium"),
                 F.struct(F.col("event_timestamp").isNull(), F.col("event_timestamp"),
                          F.col("source"), F.col("medium"))).alias("_utm"))
    traffic = first.select("ga_session_id", "user_pseudo_id",
                           traffic_class(F.col("_utm.source"), F.col("_utm.medium")).alias("_value"))
    return _funnel_split(events, start, end, traffic, "traffic")


def funnel_by_device(events: DataFrame, devices: DataFrame, start: dt.date, end: dt.date) -> DataFrame:
    """Monthly funnel per device category, with the conversion from the previous
    stage present and the stage at which most visitors are lost (of equal ones
    the lower). Sessions without a known device have a NULL device."""
    visits = staged_events(events, start, end).select(
        "month_end", "stage", "ga_session_id", "user_pseudo_id").distinct()
    known = devices.select("ga_session_id", F.lower(clean_text(F.col("device_category"))).alias("device"))
    counts = visits.join(known, "ga_session_id", "left").groupBy("month_end", "device", "stage").agg(
        F.count("*").alias("sessions"))
    group = Window.partitionBy("month_end", "device")
    lower = F.lag("sessions").over(group.orderBy("stage"))
    steps = counts.withColumns({"previous_sessions": F.coalesce(lower, "sessions"), "_step": lower.isNotNull()}).withColumn(
        "conversion", F.col("sessions") / F.col("previous_sessions"))
    worst = F.min(F.when(F.col("_step"), F.struct("conversion", "stage"))).over(group)
    return steps.withColumn("_worst", worst).select(
        "month_end", "device", F.col("stage").cast("int").alias("stage"), stage_name(F.col("stage")).alias("stage_name"),
        "sessions", "previous_sessions", "conversion",
        F.coalesce(F.col("stage") == F.col("_worst.stage"), F.lit(False)).alias("bottleneck"))
