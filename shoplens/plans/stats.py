"""Monthly business statistics."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.functions.dates import month_ends
from shoplens.functions.money import MONEY


def month_spine(spark: SparkSession, start: dt.date, end: dt.date) -> DataFrame:
    """One row per month-end of the period (a handful of rows)."""
    return spark.createDataFrame([(d,) for d in month_ends(start, end)], "month_end date")


def monthly_stats(dim_customer: DataFrame, fact_sales: DataFrame,
                  start: dt.date, end: dt.date, recurring: str = "active_minus_new") -> DataFrame:
    """New customers (by signup), active buyers, recurring buyers, revenue
    and profit per month-end; a month without data stays NULL.

    Recurring is active − new (`"active_minus_new"`, the default, which can
    be negative), or the month's buyers who bought in an earlier
    month (`"repeat_buyers"`)."""
    spine = F.broadcast(month_spine(fact_sales.sparkSession, start, end))
    new = dim_customer.groupBy(F.last_day("signup_date").alias("month_end")).agg(
        F.countDistinct("customer_id").alias("new_customers"))
    sales = fact_sales.groupBy(F.last_day("sale_date").alias("month_end")).agg(
        F.countDistinct("customer_id").alias("active_customers"),
        F.sum("net_revenue").cast(MONEY).alias("revenue"),
        F.sum("profit").cast(MONEY).alias("profit"))
    out = spine.join(new, "month_end", "left").join(sales, "month_end", "left")
    if recurring == "repeat_buyers":
        months = fact_sales.select("customer_id", F.last_day("sale_date").alias("month_end")).distinct()
        first = months.groupBy("customer_id").agg(F.min("month_end").alias("_first"))
        repeat = months.join(first, "customer_id").where(F.col("month_end") > F.col("_first")).groupBy(
            "month_end").agg(F.count(F.lit(1)).alias("recurring_customers"))
        out = out.join(repeat, "month_end", "left")
        rec = F.col("recurring_customers")
    else:
        rec = F.col("active_customers") - F.col("new_customers")
    return out.select("month_end", "new_customers", "active_customers", rec.alias("recurring_customers"),
                      "revenue", "profit")
