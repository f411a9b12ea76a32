"""Demand forecast per category (or product) and month.

The forecast for a future month is the series' recent level (mean of the
last `level_months` observed months) times the month's seasonal index (the
same calendar month a year before the last observation, over that year's
monthly mean), or the level alone when a year of history is missing.
`backtest` holds out the last months of history, forecasts them from the
rest and reports the error next to a last-value baseline; each series keeps
whichever of the two did better.

Each series is a handful of monthly rows, so windows per series are small;
the monthly totals before them are ordinary distributed group-bys.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shoplens.session import materialize


def monthly_demand(fact_sales: DataFrame, dim_product: DataFrame, level: str = "category") -> DataFrame:
    """Units sold per series and month, with a zero for every month between
    a series' first sale and the last month of the data."""
    rows = fact_sales.where(F.col("product_id").isNotNull() & F.col("quantity").isNotNull())
    if level == "category":
        rows = rows.join(dim_product.select("product_id", F.col("category").alias("series")), "product_id", "left")
        rows = rows.withColumn("series", F.coalesce(F.col("series"), F.lit("(unknown)")))
    else:
        rows = rows.withColumn("series", F.col("product_id").cast("string"))
    qty = rows.groupBy("series", F.trunc("sale_date", "month").alias("month")).agg(
        F.sum("quantity").cast("double").alias("quantity"))
    last = qty.agg(F.max("month")).scalar()
    firsts = qty.groupBy("series").agg(F.min("month").alias("_first"))
    spine = firsts.select("series", F.explode(F.sequence("_first", last, F.expr("interval 1 month"))).alias("month"))
    return spine.join(qty, ["series", "month"], "left").fillna(0.0, subset=["quantity"])


def forecast_from(history: DataFrame, horizon: int = 3, level_months: int = 3) -> DataFrame:
    """Forecast `horizon` months after each series' last month."""
    last = Window.partitionBy("series").orderBy(F.col("month").desc())
    ranked = history.withColumn("_age", F.row_number().over(last) - 1)  # months back from the end
    stats = ranked.groupBy("series").agg(
        F.max("month").alias("_last"),
        F.avg(F.when(F.col("_age") < level_months, F.col("quantity"))).alias("_level"),
        F.avg(F.when(F.col("_age") < 12, F.col("quantity"))).alias("_year_mean"),
        F.count(F.lit(1)).alias("_n"))
    future = stats.select("series", "_last", "_level", "_year_mean", "_n",
                          F.explode(F.sequence(F.lit(1), F.lit(horizon))).alias("h"))
    future = future.withColumn("month", F.add_months("_last", F.col("h")))
    # The same calendar month within the last observed year.
    season = ranked.select("series", F.col("month").alias("_m"), F.col("quantity").alias("_q"), "_age")
    joined = future.join(season, (future["series"] == season["series"])
                         & (season["_m"] == F.add_months(future["month"], -12)), "left").drop(season["series"])
    index = F.when((F.col("_n") >= 12) & (F.col("_year_mean") > 0) & F.col("_q").isNotNull(),
                   F.col("_q") / F.col("_year_mean")).otherwise(F.lit(1.0))
    return joined.select("series", F.last_day("month").alias("month_end"), "h",
                         (F.col("_level") * index).alias("forecast_quantity"),
                         F.col("_level").alias("level"), index.alias("seasonal_index"))


def backtest(history: DataFrame, horizon: int = 3, level_months: int = 3) -> DataFrame:
    """Forecast the last `horizon` months from the earlier ones; per series
    the mean absolute error of the model and of the last-value baseline."""
    cut = F.add_months(history.agg(F.max("month")).scalar(), -horizon)
    train = history.where(F.col("month") <= cut)
    test = history.where(F.col("month") > cut)
    fc = forecast_from(train, horizon, level_months)
    naive = train.groupBy("series").agg(F.max_by("quantity", "month").alias("_naive"))
    rows = test.join(fc.withColumn("month", F.trunc("month_end", "month")), ["series", "month"], "inner").join(
        naive, "series", "left")
    return rows.groupBy("series").agg(
        F.avg(F.abs(F.col("forecast_quantity") - F.col("quantity"))).alias("mae"),
        F.avg(F.abs(F.col("_naive") - F.col("quantity"))).alias("naive_mae"))


def demand_forecast(fact_sales: DataFrame, dim_product: DataFrame, end, horizon: int = 3,
                    level: str = "category") -> DataFrame:
    """Monthly demand per series for the `horizon` months after `end`.

    History is cut at the last complete month of the period. Each series
    uses the seasonal-level forecast when its backtest error is no worse
    than the last-value baseline's, and the last value otherwise; both
    errors are reported so a reader can judge the forecast.
    """
    # A few rows per series, read by the forecast, the backtest and the
    # baseline: fix them once rather than recompute the sales fact each time.
    history = materialize(monthly_demand(fact_sales.where(F.col("sale_date") <= F.lit(end)), dim_product, level))
    fc = forecast_from(history, horizon)
    errors = backtest(history, horizon)
    last_value = history.groupBy("series").agg(F.max_by("quantity", "month").alias("_last_value"))
    out = fc.join(errors, "series", "left").join(last_value, "series", "left")
    seasonal = F.col("naive_mae").isNull() | (F.col("mae") <= F.col("naive_mae"))
    return out.select(
        "series", "month_end", "h",
        F.when(seasonal, F.col("forecast_quantity")).otherwise(F.col("_last_value")).alias("forecast_quantity"),
        F.when(seasonal, F.lit("seasonal_level")).otherwise(F.lit("last_value")).alias("method"),
        "level", "seasonal_index", "mae", "naive_mae")
