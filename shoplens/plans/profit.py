"""Where profit and turnover go: the year-on-year profit bridge and the share of
the ERP's turnover that reaches the sales fact."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoplens.functions.money import MONEY, to_money
from shoplens.operators.quality import OK, REASON

# The bridge's steps in order: what each adds to or takes from the first year's profit.
BRIDGE = ("net_profit_{first}", "volume", "price", "cost", "new_products", "dropped_products", "discounts", "free_shipping", "marketing",
          "net_profit_{second}")


def _exact(amount: Column) -> Column:
    return F.sum(amount.cast("decimal(20,4)"))


def _steps(totals: DataFrame, amounts: dict[int, Column]) -> DataFrame:
    """A one-row table as (step, amount) rows, missing amounts as 0."""
    rows = [F.struct(F.lit(step).alias("step"), F.coalesce(amount.cast("double"), F.lit(0.0)).alias("amount")) for step, amount in amounts.items()]
    return totals.select(F.inline(F.array(*rows)))


def net_profit_bridge(orders: DataFrame, items: DataFrame, spend: DataFrame, first: int = 2024, second: int = 2025) -> DataFrame:
    """Net profit of one year, what changed it, and net profit of the next.

    Volume, price and cost compare products sold in both years: more or fewer units
    at the old margin, then the new price and the new unit cost. `spend` has a date
    and an amount per row. The steps add up, to the cent or so of their rounding.
    """
    done = orders.where(F.upper("order_status") == "COMPLETED").withColumn("year", F.year("order_date")).where(F.col("year").isin(first, second))
    lines = done.select("order_id", "year").join(items, "order_id")

    def of(year: int, amount: Column) -> Column:
        return _exact(F.when(F.col("year") == year, amount))

    parts = {"q": F.col("quantity"), "r": F.col("item_value"), "c": F.col("unit_cost").cast("decimal(20,4)") * F.col("quantity")}
    sold = lines.groupBy("product_id").agg(*[of(year, amount).cast("double").alias(f"{name}{i}") for name, amount in parts.items()
                                             for i, year in enumerate((first, second))])
    both = F.col("q0").isNotNull() & F.col("q1").isNotNull()
    margin0, margin1 = F.col("r0") - F.col("c0"), F.col("r1") - F.col("c1")
    products = _steps(sold.agg(
        F.sum(margin0).alias("margin0"), F.sum(margin1).alias("margin1"),
        F.sum(F.when(both, F.expr("(q1 - q0) * (r0 - c0) / q0"))).alias("volume"), F.sum(F.when(both, F.expr("r1 - q1 * r0 / q0"))).alias("price"),
        F.sum(F.when(both, F.expr("q1 * c0 / q0 - c1"))).alias("cost"), F.sum(F.when(F.col("q0").isNull(), margin1)).alias("new"),
        F.sum(F.when(F.col("q1").isNull(), -margin0)).alias("dropped")),
        {1: F.col("margin0"), 10: F.col("margin1"), 2: F.col("volume"), 3: F.col("price"), 4: F.col("cost"), 5: F.col("new"), 6: F.col("dropped")})

    def charge(table: DataFrame, step: int, amount: Column) -> DataFrame:
        totals = table.agg(F.coalesce(of(first, amount), F.lit(0)).alias("before"), F.coalesce(of(second, amount), F.lit(0)).alias("after"))
        return _steps(totals, {1: -F.col("before"), 10: -F.col("after"), step: F.col("before") - F.col("after")})

    charges = charge(done, 7, F.col("discount")).unionByName(
        charge(done, 8, F.when(F.col("free_shipping") == 1, F.col("shipping_cost")))).unionByName(
        charge(spend.withColumn("year", F.year("date")), 9, F.col("spend")))
    names = F.array(*[F.lit(name.format(first=first, second=second)) for name in BRIDGE])
    return products.unionByName(charges).groupBy("step").agg(to_money(F.sum("amount")).alias("amount")).select(
        "step", F.element_at(names, F.col("step")).alias("item"), "amount")


def sales_coverage(tagged_orders: DataFrame, sales: DataFrame) -> DataFrame:
    """Orders and their header amounts per month and outcome: the rule that rejected
    an order, `not_completed`, `no_lines` or `reported`, beside the revenue the sales
    fact has for them. An order sent several times counts once, at its largest
    amount and in its earliest month."""
    orders = tagged_orders.groupBy("order_id").agg(
        F.last_day(F.to_date(F.min("order_date"))).alias("month_end"), F.max("gross_amount").alias("amount"), F.min(REASON).alias("reason"))
    reported = sales.groupBy("order_id").agg(F.count("item_id").alias("lines"), F.sum("gross_revenue").alias("revenue"))
    outcome = F.when(F.col("reason") != OK, F.col("reason")).when(F.col("lines").isNull(), "not_completed").when(
        F.col("lines") == 0, "no_lines").otherwise("reported")
    return orders.join(reported, "order_id", "left").groupBy("month_end", outcome.alias("outcome")).agg(
        F.count("*").alias("orders"), F.coalesce(F.sum("amount"), F.lit(0.0)).alias("amount"),
        F.coalesce(F.sum("revenue"), F.lit(0)).cast(MONEY).alias("reported_amount"))
