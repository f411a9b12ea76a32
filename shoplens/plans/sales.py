"""The item-level sales fact and the proration of order charges."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoplens.functions.money import MONEY, money, money_share, to_money


def _base(gross: Column, discount: Column, shipping: Column) -> Column:
    """Proration base: gross + discount − shipping, NULL shipping read as 0."""
    return money(gross) + money(discount) - money(F.coalesce(shipping, F.lit(0.0)))


def charge_allocations(base: Column, value: Column, discount: Column, shipping: Column,
                       free_shipping: Column) -> dict[str, Column]:
    """Discount and shipping prorated by value / base, rounded to cents; the
    shipping is the company's when free, else the customer's; a NULL result
    (no value, zero base) becomes 0."""
    zero = F.lit(0).cast(MONEY)
    ship = money_share(shipping, value, base)
    return {
        "discount": F.coalesce(money_share(discount, value, base), zero),
        "company_shipping": F.when(free_shipping == 1, F.coalesce(ship, zero)).otherwise(zero),
        "customer_shipping": F.when(free_shipping == 0, F.coalesce(ship, zero)).otherwise(zero),
    }


def allocate_order_charges(orders: DataFrame, items: DataFrame) -> DataFrame:
    """Each line of a known order with its share of the order's discount and
    shipping."""
    o = orders.select("order_id", "gross_amount", "discount", "shipping_cost", "free_shipping")
    lines = items.select("order_item_id", "order_id", "item_value").join(o, "order_id", "inner")
    alloc = charge_allocations(
        _base(F.col("gross_amount"), F.col("discount"), F.col("shipping_cost")),
        F.col("item_value"), F.col("discount"), F.col("shipping_cost"), F.col("free_shipping"))
    return lines.select("order_id", "order_item_id",
                        alloc["discount"].alias("discount_alloc"),
                        alloc["company_shipping"].alias("company_shipping"),
                        alloc["customer_shipping"].alias("customer_shipping"))


def fact_sales(orders: DataFrame, items: DataFrame, dim_customer: DataFrame,
               net_of_allocated_discount: bool = False, proration_base: str = "header") -> DataFrame:
    """One row per line of a completed order (an order without lines keeps
    one row), with prorated charges, revenue, cost, profit and the days
    since the customer's first purchase.

    The acquisition action is the customer's first-touch action, not the
    order's. Net revenue subtracts the whole order's discount from each line
    unless `net_of_allocated_discount` is set; profit ignores discount and
    shipping. Charges are prorated over gross + discount − shipping
    (`proration_base="header"`, the default, whose shares
    need not add up to one) or over the sum of the order's line values
    (`"lines"`, whose shares always do).
    """
    done = orders.where(F.upper(F.col("order_status")) == "COMPLETED")
    lines = items.select("order_item_id", "order_id", "product_id", "quantity",
                         "unit_cost", "item_value", "price")
    cust = dim_customer.select("customer_id", "action_id", "first_purchase_date")
    rows = done.join(lines, "order_id", "left").join(cust, "customer_id", "left")
    if proration_base == "lines":
        totals = lines.groupBy("order_id").agg(F.sum(money(F.col("item_value"))).alias("_lines_total"))
        rows = rows.join(totals, "order_id", "left")
        base = F.col("_lines_total")
    else:
        base = _base(F.col("gross_amount"), F.col("discount"), F.col("shipping_cost"))
    alloc = charge_allocations(base, F.col("item_value"), F.col("discount"), F.col("shipping_cost"),
                               F.col("free_shipping"))
    qty = F.col("quantity").cast("decimal(20,0)")
    gross_rev = money(F.col("price")) * qty
    line_cost = money(F.col("unit_cost")) * qty
    disc = alloc["discount"] if net_of_allocated_discount else money(F.col("discount"))
    sale_date = F.to_date("order_date")
    return rows.select(
        "order_id",
        F.col("order_item_id").alias("item_id"),
        "product_id", "customer_id",
        sale_date.alias("sale_date"),
        F.to_date("shipped_date").alias("ship_date"),
        F.to_date("delivery_date").alias("delivery_date"),
        F.col("order_status").alias("status"),
        "transaction_id", "action_id", "quantity",
        to_money(money(F.col("unit_cost"))).alias("unit_cost"),
        to_money(money(F.col("price"))).alias("price"),
        alloc["discount"].alias("discount"),
        to_money(gross_rev).alias("gross_revenue"),
        to_money(line_cost).alias("cost"),
        to_money(gross_rev - disc).alias("net_revenue"),
        alloc["company_shipping"].alias("company_shipping"),
        alloc["customer_shipping"].alias("customer_shipping"),
        to_money(money(F.col("item_value")) - line_cost).alias("profit"),
        F.datediff(sale_date, F.col("first_purchase_date")).cast("int").alias("days_since_first_purchase"),
    )
