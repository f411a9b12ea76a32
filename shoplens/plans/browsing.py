"""What visitors did before they bought, or instead: abandoned carts, product
pages, and browsing ahead of churn."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shoplens.operators.contract import LONG
from shoplens.operators.quality import cast_to_contract
from shoplens.plans.funnel import STAGES, session_key, stage_of, utc_day

SESSION = ["ga_session_id", "user_pseudo_id"]


def product_number() -> Column:
    """The product id of an event, held as text, as a number."""
    return cast_to_contract(F.col("product_id"), T.StringType(), LONG)


def cart_recovery_list(events: DataFrame, customers: DataFrame, orders: DataFrame, products: DataFrame) -> DataFrame:
    """Sessions that reached the cart or checkout without a purchase, whose one known
    customer has not ordered since, with the products put in the cart and their
    list value."""
    known = events.where("ga_session_id IS NOT NULL AND user_pseudo_id IS NOT NULL")
    carts = known.groupBy(*SESSION).agg(
        F.max("event_timestamp").alias("_left"), F.max(F.col("event_name").isin("add_to_cart", "begin_checkout")).alias("_cart"),
        F.max(F.col("event_name") == "purchase").alias("_bought")).where("_cart AND NOT coalesce(_bought, false) AND _left IS NOT NULL")
    owners = events.where("user_id IS NOT NULL AND user_pseudo_id IS NOT NULL").groupBy("user_pseudo_id").agg(
        F.min("user_id").alias("customer_id"), F.max("user_id").alias("_other")).where("customer_id = _other").drop("_other")
    # Order dates have no zone and are read as UTC, so both sides compare as wall-clock times.
    ordered = orders.groupBy("customer_id").agg(F.max("order_date").alias("_last_order"))
    left_at = F.expr("timestampadd(MICROSECOND, _left, TIMESTAMP_NTZ'1970-01-01 00:00:00')")
    open_carts = carts.join(owners, "user_pseudo_id").join(customers.select("customer_id", "email"), "customer_id").join(
        ordered, "customer_id", "left").where(F.col("_last_order").isNull() | (F.col("_last_order") < left_at))
    chosen = known.where("event_name = 'add_to_cart'").select(*SESSION, product_number().alias("product_id")).distinct().join(
        products.select("product_id", (F.col("cost") * F.col("markup")).alias("_value")), "product_id").groupBy(*SESSION).agg(
        F.sort_array(F.collect_list("product_id")).alias("products"), F.sum("_value").alias("cart_value"))
    return open_carts.join(chosen, SESSION, "left").select(
        *SESSION, "customer_id", "email", F.timestamp_micros("_left").alias("abandoned_at"),
        F.coalesce("products", F.array().cast("array<bigint>")).alias("products"), F.coalesce("cart_value", F.lit(0.0)).alias("cart_value"))


def product_page_conversion(events: DataFrame, products: DataFrame) -> DataFrame:
    """Per product, the sessions that viewed it and that put it in the cart, and the
    carts to expect if its views converted like those of its sub-category."""
    seen = events.where(F.col("event_name").isin("view_item", "add_to_cart")).select(
        product_number().alias("product_id"), "event_name", session_key().alias("session")).distinct()
    counts = seen.groupBy("product_id").agg(F.count_if(F.col("event_name") == "view_item").alias("views"),
                                            F.count_if(F.col("event_name") == "add_to_cart").alias("carts"))
    pages = products.join(counts, "product_id", "left").withColumns({c: F.coalesce(c, F.lit(0)) for c in ("views", "carts")})
    group = Window.partitionBy("sub_category_id")
    all_views, all_carts = F.sum("views").over(group), F.sum("carts").over(group)
    return pages.select("product_id", "name", "sub_category", "views", "carts",
                        F.when(F.col("views") > 0, F.col("carts") / F.col("views")).alias("cart_rate"),
                        F.when(all_views > 0, F.col("views") * all_carts / all_views).otherwise(F.lit(0.0)).alias("expected_carts"))


def _stages(spark: SparkSession) -> DataFrame:
    return spark.createDataFrame(list(STAGES), "stage int, stage_name string")


def churn_browsing_signals(segments: DataFrame, sales: DataFrame, events: DataFrame, until: dt.date, churn_days: int = 90,
                           watched_days: int = 30) -> DataFrame:
    """For each funnel stage, how often loyal customers reached it in the
    `watched_days` up to a month-end: those who then bought nothing for `churn_days`
    against the others, and the correlation with leaving."""
    loyal = segments.where(F.col("segment").isin("Champions", "Loyal") & (F.col("days_since_purchase") <= churn_days)
                           & (F.col("month_end") <= F.lit(until))).select("month_end", "customer_id")

    def month_ends(day: str, first: int, last: int) -> Column:
        """The month-ends of the month of a day and of so many months around it."""
        return F.explode(F.array(*[F.last_day(F.add_months(F.trunc(day, "month"), m)) for m in range(first, last + 1)]))

    # Each purchase and each visit is sent to the few month-ends it bears on.
    bought = sales.select("customer_id", "sale_date").distinct().select("customer_id", "sale_date", month_ends("sale_date", -4, -1).alias("month_end")).where(
        F.datediff("sale_date", "month_end").between(1, churn_days)).select("customer_id", "month_end").distinct().withColumn("stayed", F.lit(True))
    visits = events.where("ga_session_id IS NOT NULL AND user_pseudo_id IS NOT NULL").select(
        *SESSION, stage_of(F.col("event_name")).alias("stage"), utc_day(F.col("event_timestamp")).alias("day")).where("stage IS NOT NULL AND day IS NOT NULL")
    per_visitor = visits.select(*SESSION, "stage", "day", month_ends("day", 0, 1).alias("month_end")).where(
        F.datediff("month_end", "day") < watched_days).groupBy("user_pseudo_id", "month_end", "stage").agg(F.countDistinct("ga_session_id").alias("n"))
    visitors = events.where("user_id IS NOT NULL").select("user_pseudo_id", F.col("user_id").alias("customer_id")).distinct()
    reached = per_visitor.join(visitors, "user_pseudo_id").groupBy("customer_id", "month_end", "stage").agg(F.sum("n").alias("n"))

    stages = F.broadcast(_stages(segments.sparkSession))
    watched = loyal.join(bought, ["customer_id", "month_end"], "left").select(
        "customer_id", "month_end", F.col("stayed").isNull().alias("churned"), F.explode(F.array(*[F.lit(s) for s, _ in STAGES])).alias("stage")).join(
        reached, ["customer_id", "month_end", "stage"], "left").withColumn("n", F.coalesce("n", F.lit(0)))
    left = F.col("churned").cast("int")
    varied = (F.min("n") < F.max("n")) & (F.min(left) < F.max(left))
    found = watched.groupBy("stage").agg(
        F.avg(F.when(F.col("churned"), F.col("n"))).alias("churned_mean"), F.avg(F.when(~F.col("churned"), F.col("n"))).alias("retained_mean"),
        F.when(varied, F.corr("n", left)).alias("correlation"))
    return stages.join(found, "stage", "left").select("stage", "stage_name", "churned_mean", "retained_mean", "correlation")
