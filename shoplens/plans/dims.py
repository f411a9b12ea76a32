"""Dimensions: calendar, product and customer."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.functions.text import clean_text
from shoplens.plans.attribution import OTHER, traffic_class


def dim_calendar(spark: SparkSession, start: dt.date, end: dt.date) -> DataFrame:
    """One row per day of [start, end]: date, year, yyyyMM and month-end."""
    days = spark.range(1).select(
        F.explode(F.sequence(F.lit(start), F.lit(end), F.expr("interval 1 day"))).alias("date"))
    return days.select(
        "date",
        F.year("date").cast("int").alias("year"),
        F.date_format("date", "yyyyMM").cast("int").alias("year_month"),
        F.last_day("date").alias("month_end"))


def catalogue_products(raw_products: DataFrame) -> DataFrame:
    """Products whose id occurs on exactly one row and whose cost and markup
    are positive, with text trimmed and empty text as NULL."""
    from shoplens.operators.contract import PRODUCTS
    from shoplens.operators.quality import clean_to_contract, duplicate_key_flag

    cleaned = duplicate_key_flag(clean_to_contract(raw_products, PRODUCTS), ("product_id",))
    return cleaned.where(~F.col("_dup_key") & (F.col("cost") > 0) & (F.col("markup") > 0)).drop("_dup_key")


def dim_product(products: DataFrame, sub_categories: DataFrame, categories: DataFrame) -> DataFrame:
    """Products flattened with their sub-category and category names. The
    sub-category id is taken from the sub-category row, so an orphan
    reference reads as NULL; the product is kept."""
    sub = sub_categories.select(
        F.col("sub_category_id").alias("_sub_id"),
        F.col("sub_category_id").alias("sub_category_ref"),
        clean_text(F.col("name")).alias("sub_category"),
        F.col("category_id").alias("_cat_id"))
    cat = categories.select(F.col("category_id").alias("_cat_ref"),
                            clean_text(F.col("name")).alias("category"))
    out = (products.select("product_id", "name", F.col("sub_category_id").alias("_psub"))
           .join(sub, F.col("_psub") == F.col("_sub_id"), "left")
           .join(cat, F.col("_cat_id") == F.col("_cat_ref"), "left"))
    return out.select("product_id", "category", "sub_category", "name",
                      F.col("sub_category_ref").alias("sub_category_id"))


def dim_customer(customers: DataFrame, orders: DataFrame, first_touch: DataFrame,
                 completed_only: bool = False) -> DataFrame:
    """Customers with full name, demographics, first-touch action and traffic
    class, and the date of their first order: of any status by default, or
    only among completed orders with `completed_only`."""
    if completed_only:
        orders = orders.where(F.upper(F.col("order_status")) == "COMPLETED")
    first_order = orders.groupBy("customer_id").agg(
        F.to_date(F.min("order_date")).alias("first_purchase_date"))
    touch = first_touch.select(
        "customer_id", "action_id",
        traffic_class(F.col("source"), F.col("medium")).alias("_traffic"))
    out = customers.join(touch, "customer_id", "left").join(first_order, "customer_id", "left")
    name = F.concat(F.col("first_name"), F.lit(" "), F.coalesce(F.col("last_name"), F.lit("")))
    return out.select(
        "customer_id", name.alias("name"), "gender", "birth_date", "city", "state",
        "signup_date", "action_id",
        F.coalesce(F.col("_traffic"), F.lit(OTHER)).alias("traffic"),
        "first_purchase_date")
