"""Forecast of each customer's revenue over the next twelve months.

A customer's own past says more the more often they bought, so the forecast is a
credibility average: `z` times their revenue of the past year plus `1 - z` times a
common level, with z = orders / (orders + k). Both `k` and the level come from an
earlier forecast that can already be checked: the half-year before `as_of` from the
half-year before that.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoplens.functions.money import MONEY

SHRINKAGE = tuple(2 ** i for i in range(11))


def _weight(orders: Column, k: int) -> Column:
    return orders / (orders + F.lit(float(k)))


def fit_credibility(customers: DataFrame) -> tuple[int, float]:
    """The `k` and the common level that predict `target` best, in squared error,
    from `orders` and `revenue`. All candidates are compared in one aggregation."""
    sums = []
    for k in SHRINKAGE:
        z = _weight(F.col("orders"), k)
        rest = F.col("target") - z * F.col("revenue")
        sums += [F.sum(rest * rest).alias(f"a{k}"), F.sum((1 - z) * rest).alias(f"b{k}"), F.sum((1 - z) * (1 - z)).alias(f"c{k}")]
    found = customers.agg(*sums).first().asDict()
    if not found["c1"]:
        return SHRINKAGE[-1], 0.0
    best = min(SHRINKAGE, key=lambda k: found[f"a{k}"] - found[f"b{k}"] ** 2 / found[f"c{k}"])
    return best, max(found[f"b{best}"] / found[f"c{best}"], 0.0)


def customer_value_forecast(sales: DataFrame, as_of: dt.date) -> DataFrame:
    """Past, forecast and actual revenue of every customer who bought before `as_of`:
    the twelve months before it, the forecast for the twelve from it on, and what
    they came to. Only sales before `as_of` enter the forecast."""
    year_ago, year_on = as_of.replace(year=as_of.year - 1), as_of.replace(year=as_of.year + 1)
    half_ago = year_ago + (as_of - year_ago) / 2

    def between(first: dt.date | None, last: dt.date) -> Column:
        day = F.col("sale_date")
        return day < F.lit(last) if first is None else (day >= F.lit(first)) & (day < F.lit(last))

    def revenue(first: dt.date, last: dt.date) -> Column:
        return F.coalesce(F.sum(F.when(between(first, last), F.col("net_revenue"))), F.lit(0)).cast(MONEY)

    def orders(first: dt.date, last: dt.date) -> Column:
        return F.sum(F.when(between(first, last), F.col("orders")).otherwise(F.lit(0)))

    # Days first: a customer with very many orders is then no larger than others.
    days = sales.where("customer_id IS NOT NULL").groupBy("customer_id", "sale_date").agg(
        F.sum("net_revenue").alias("net_revenue"), F.countDistinct("order_id").alias("orders"))
    customers = days.groupBy("customer_id").agg(
        F.min("sale_date").alias("first_day"), revenue(year_ago, as_of).alias("past_revenue"), revenue(as_of, year_on).alias("actual_revenue"),
        orders(year_ago, as_of).alias("orders"), revenue(year_ago, half_ago).alias("early_revenue"),
        orders(year_ago, half_ago).alias("early_orders"), revenue(half_ago, as_of).alias("late_revenue")).where(F.col("first_day") < F.lit(as_of))
    k, half_level = fit_credibility(customers.where(F.col("first_day") < F.lit(half_ago)).select(
        F.col("early_orders").alias("orders"), F.col("early_revenue").cast("double").alias("revenue"), F.col("late_revenue").cast("double").alias("target")))
    z = _weight(F.col("orders"), k)
    return customers.select("customer_id", "past_revenue", "actual_revenue",
                            (z * F.col("past_revenue").cast("double") + (1 - z) * F.lit(2 * half_level)).alias("predicted_revenue"))
