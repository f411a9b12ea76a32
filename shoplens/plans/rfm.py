"""RFM: a monthly customer snapshot, quintile scores and segments.

The snapshot is cumulative: each month-end row holds everything the customer
bought up to that day. Instead of joining every sale to every later month,
sales are first aggregated per customer and month and then accumulated with
a running window over the customer's (at most one per month) rows.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shoplens.functions.money import MONEY
from shoplens.functions.ranking import rank_within, tile_of

TILES = 5

# Segment grid on recency (R) and frequency (F) scores, first match wins:
# (segment, rank, allowed R scores, allowed F scores). Everything else,
# non-buyers (scores 0) included, is "Other". "Can't lose" (rank 9) is in the
# legend only: "At risk" covers all its scores.
SEGMENT_RULES: tuple[tuple[str, int, tuple[int, ...], tuple[int, ...]], ...] = (
    ("Champions", 1, (5,), (4, 5)),
    ("Loyal", 2, (3, 4), (4, 5)),
    ("Potential loyal", 3, (4, 5), (2, 3)),
    ("Recent", 4, (5,), (1,)),
    ("Promising", 5, (4,), (1,)),
    ("Need attention", 6, (3,), (3,)),
    ("About to sleep", 7, (3,), (1, 2)),
    ("At risk", 8, (1, 2), (3, 4, 5)),
    ("Hibernating", 10, (2,), (1, 2)),
    ("Lost", 11, (1,), (1, 2)),
)
OTHER_SEGMENT = ("Other", 12)

# Our own wording of what each segment means and what to do about it.
SEGMENT_LEGEND: tuple[tuple[str, str, str, int], ...] = (
    ("Champions", "Bought recently and often; the best customers.",
     "Reward them, ask for reviews and offer early access to launches.", 1),
    ("Loyal", "Buy often, though not always very recently.",
     "Offer loyalty benefits and cross-sell related categories.", 2),
    ("Potential loyal", "Recent buyers with a few orders.",
     "Invite them to a loyalty programme and suggest a next purchase.", 3),
    ("Recent", "Bought for the first time very recently.",
     "Welcome them and help them succeed with the first purchase.", 4),
    ("Promising", "Recent first-time buyers, a little less recent.",
     "Send a tailored offer that builds a second purchase.", 5),
    ("Need attention", "Middle fifth on both days since purchase and order count.",
     "Reactivate with limited-time offers based on their history.", 6),
    ("About to sleep", "Fading recency with few orders.",
     "Share popular products and a reminder before they drift away.", 7),
    ("At risk", "More orders than most, yet among the two fifths with the oldest last purchase.",
     "Win them back with a personal message and a strong offer.", 8),
    ("Can't lose", "Were among the best but have gone quiet.",
     "Contact them directly and find out what went wrong.", 9),
    ("Hibernating", "Low recency and few orders.",
     "Offer relevant products at a discount; keep contact light.", 10),
    ("Lost", "Few orders, the last of them among the oldest fifth.",
     "Try one reactivation campaign, then stop spending on them.", 11),
    ("Other", "No purchase yet or no clear pattern.",
     "Encourage a first purchase with onboarding content.", 12),
)


def rfm_history(dim_customer: DataFrame, fact_sales: DataFrame,
                start: dt.date, end: dt.date) -> DataFrame:
    """Per month-end of the period and customer signed up by then: last
    purchase, days since it, distinct orders, revenue and profit over all
    history up to that day (before signup and before the period included)."""
    first_me = F.last_day(F.lit(start))
    last_me = F.last_day(F.lit(end))
    cust = dim_customer.select(
        "customer_id",
        F.greatest(F.last_day("signup_date"), first_me).alias("_from"))
    cust = cust.where(F.col("_from") <= last_me)
    spine = cust.select(
        "customer_id", "_from",
        F.explode(F.sequence(F.trunc("_from", "month"), F.trunc(last_me, "month"),
                             F.expr("interval 1 month"))).alias("_m")
    ).select("customer_id", "_from", F.last_day("_m").alias("month_end"))
    # Sales up to the period end, each attributed to its month-end, or to
    # the customer's first snapshot month when earlier.
    sales = (fact_sales.where(F.col("sale_date") <= last_me)
             .join(cust, "customer_id", "inner")
             .withColumn("month_end", F.greatest(F.last_day("sale_date"), F.col("_from"))))
    monthly = sales.groupBy("customer_id", "month_end").agg(
        F.max("sale_date").alias("_last"),
        F.countDistinct("order_id").alias("_orders"),
        F.sum("net_revenue").alias("_revenue"),
        F.sum("profit").alias("_profit"))
    upto = Window.partitionBy("customer_id").orderBy("month_end").rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    rows = spine.join(monthly, ["customer_id", "month_end"], "left")
    last = F.max("_last").over(upto)
    return rows.select(
        "month_end", "customer_id",
        last.alias("last_purchase_date"),
        F.coalesce(F.sum("_orders").over(upto), F.lit(0)).cast("bigint").alias("orders"),
        F.coalesce(F.sum("_revenue").over(upto), F.lit(0)).cast(MONEY).alias("revenue"),
        F.coalesce(F.sum("_profit").over(upto), F.lit(0)).cast(MONEY).alias("profit"),
        F.datediff(F.col("month_end"), last).cast("int").alias("days_since_purchase"),
    )


def score_history(history: DataFrame, tiles: int = TILES, buyers_only: bool = False,
                  monetary: str = "profit") -> DataFrame:
    """The snapshot with quintile scores per month-end: R by days since
    purchase descending (NULLs last), F by orders, M by `monetary` (profit by
    default, or revenue), ties by customer id. Customers without orders take
    part in the tiling but score 0, unless `buyers_only`, which tiles the
    buyers alone."""
    buyer = F.col("orders") > 0
    rows = history.where(buyer) if buyers_only else history
    orders = {"score_r": F.col("days_since_purchase").desc_nulls_last(), "score_f": F.col("orders").asc(),
              "score_m": F.col(monetary).asc_nulls_first()}
    for score, order in orders.items():
        rows = rank_within(rows, ["month_end"], [order, F.col("customer_id").asc()], rank_col="_rank", size_col="_n")
        tile = tile_of(F.col("_rank"), F.col("_n"), tiles)
        rows = rows.withColumn(score, F.when(buyer, tile).otherwise(0).cast("int")).drop("_rank", "_n")
    if buyers_only:
        rows = rows.unionByName(history.where(~buyer).withColumns({score: F.lit(0) for score in orders}))
    return rows.withColumn("score_total", (F.col("score_r") + F.col("score_f") + F.col("score_m")).cast("int"))


def rfm_scores(history: DataFrame, tiles: int = TILES, buyers_only: bool = False,
               monetary: str = "profit") -> DataFrame:
    """The scores of `score_history` per month-end and customer."""
    return score_history(history, tiles, buyers_only, monetary).select(
        "month_end", "customer_id", "score_r", "score_f", "score_m", "score_total")


def segment_of(r, f, rules=SEGMENT_RULES, other=OTHER_SEGMENT):
    """(segment, rank) columns for R and F scores by the ordered grid."""
    name = rank = None
    for label, order, rs, fs in rules:
        cond = r.isin(*rs) & f.isin(*fs)
        name = F.when(cond, F.lit(label)) if name is None else name.when(cond, F.lit(label))
        rank = F.when(cond, F.lit(order)) if rank is None else rank.when(cond, F.lit(order))
    return name.otherwise(F.lit(other[0])), rank.otherwise(F.lit(other[1])).cast("int")


def rfm_segments(history: DataFrame) -> DataFrame:
    """The snapshot with its scores, segment and segment sort rank."""
    segment, rank = segment_of(F.col("score_r"), F.col("score_f"))
    return score_history(history).select(
        "month_end", "customer_id", "last_purchase_date", "orders", "revenue", "profit",
        "days_since_purchase", "score_r", "score_f", "score_m", "score_total",
        segment.alias("segment"), rank.alias("segment_rank"))


def rfm_legend(spark: SparkSession) -> DataFrame:
    """The twelve segments with a description, a recommendation and rank."""
    return spark.createDataFrame(
        list(SEGMENT_LEGEND),
        "segment string, description string, recommendation string, segment_rank int")
