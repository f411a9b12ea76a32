"""Marketing-mix model: each channel's contribution to weekly sales.

Weekly spend per channel is carried over with geometric adstock
(a_t = Σ_k decay^k · spend_{t−k}, k ≤ `carryover_weeks`) and weekly net revenue is
regressed on the channels' adstock with Spark MLlib. A channel's
contribution is its coefficient times its total adstock; the intercept
times the number of weeks is the base that no channel explains.

The regression runs on one row per week (a bounded table); the weekly
aggregates before it are ordinary distributed group-bys.
"""

from __future__ import annotations

import datetime as dt

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shoplens.session import materialize


def weekly_spend(spend: DataFrame, actions: DataFrame) -> DataFrame:
    return spend.join(actions.select("action_id", F.col("source").alias("channel")), "action_id", "inner").groupBy(
        F.date_trunc("week", F.col("date")).cast("date").alias("week"), "channel").agg(
        F.sum("spend_amount").alias("spend"))


def weekly_revenue(fact_sales: DataFrame) -> DataFrame:
    return fact_sales.groupBy(F.date_trunc("week", F.col("sale_date")).cast("date").alias("week")).agg(
        F.coalesce(F.sum("net_revenue"), F.lit(0)).cast("double").alias("revenue"))


def adstock(weekly: DataFrame, weeks: DataFrame, decay: float, carryover_weeks: int) -> DataFrame:
    """Geometric adstock per channel over a complete week spine."""
    per_channel = weekly.groupBy("channel").agg(F.min("week").alias("_first"))
    last = weeks.agg(F.max("week")).scalar()
    full = per_channel.select("channel", F.explode(F.sequence("_first", last, F.expr("interval 1 week"))).alias("week"))
    series = full.join(weekly, ["channel", "week"], "left").fillna(0.0, subset=["spend"])
    w = Window.partitionBy("channel").orderBy("week")  # one row per week of one channel
    carried = sum((F.lit(decay ** k) * F.coalesce(F.lag("spend", k).over(w), F.lit(0.0))
                   for k in range(1, carryover_weeks + 1)), F.col("spend"))
    return series.withColumn("adstock", carried)


def marketing_mix_model(spend: DataFrame, actions: DataFrame, fact_sales: DataFrame,
                        start: dt.date, end: dt.date, decay: float = 0.5,
                        carryover_weeks: int = 8, reg: float = 0.0) -> DataFrame:
    """Per channel: spend, coefficient, contribution, share and return; one
    row with a NULL channel holds the base."""
    in_period = (F.col("week") >= F.date_trunc("week", F.lit(start)).cast("date")) & (F.col("week") <= F.lit(end))
    # Weekly rows (one per week, and per channel and week) are read several
    # times below; fix them once.
    sales = materialize(weekly_revenue(fact_sales).where(in_period))
    stock = materialize(adstock(weekly_spend(spend, actions), sales.select("week"), decay,
                                carryover_weeks).where(in_period))
    # Channel names may differ only in case, so columns get positional names.
    channels = sorted(r[0] for r in stock.select("channel").distinct().collect() if r[0] is not None)
    slots = {c: f"_ch{i}" for i, c in enumerate(channels)}
    slot = F.create_map(*[x for c, n in slots.items() for x in (F.lit(c), F.lit(n))])
    wide = stock.withColumn("_slot", slot[F.col("channel")]).groupBy("week").pivot(
        "_slot", list(slots.values())).agg(F.first("adstock"))
    rows = sales.join(wide, "week", "left").fillna(0.0, subset=list(slots.values()))
    assembled = VectorAssembler(inputCols=list(slots.values()), outputCol="features").transform(rows)
    model = LinearRegression(featuresCol="features", labelCol="revenue", regParam=reg,
                             elasticNetParam=0.0, standardization=False).fit(assembled)
    coef = dict(zip(channels, model.coefficients.toArray().tolist()))
    totals = stock.groupBy("channel").agg(F.sum("spend").alias("spend"), F.sum("adstock").alias("_stock"))
    n_weeks = rows.count()
    coefs = rows.sparkSession.createDataFrame(list(coef.items()), "channel string, coefficient double")
    out = totals.join(coefs, "channel", "inner").withColumn(
        "contribution", F.col("coefficient") * F.col("_stock"))
    base = rows.sparkSession.createDataFrame(
        [(None, 0.0, float(model.intercept), float(model.intercept) * n_weeks)],
        "channel string, spend double, coefficient double, contribution double")
    allrows = out.select("channel", "spend", "coefficient", "contribution").unionByName(base)
    total = allrows.agg(F.sum("contribution")).scalar()
    return allrows.select(
        "channel", "spend", "coefficient", "contribution",
        (F.col("contribution") / total).alias("contribution_share"),
        F.when(F.col("spend") > 0, F.col("contribution") / F.col("spend")).alias("return_per_spend"))
