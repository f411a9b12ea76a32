"""Invariants over the sf0.01 tables."""

from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from shoplens import jobs
from tests.oracle import diff, rows_of_spark


def test_cumulative_orders_never_fall(spark, sf001):
    rows = jobs.rfm_history(spark, sf001).select("customer_id", "month_end", "orders", "revenue").collect()
    by_customer = defaultdict(list)
    for r in rows:
        by_customer[r.customer_id].append((r.month_end, r.orders))
    for series in by_customer.values():
        counts = [o for _, o in sorted(series)]
        assert counts == sorted(counts)


def test_quintile_tiles_differ_by_at_most_one(spark, sf001):
    from shoplens.functions.ranking import rank_within, tile_of

    hist = jobs.rfm_history(spark, sf001)
    ranked = rank_within(hist, ["month_end"], [F.col("profit").asc(), F.col("customer_id").asc()],
                         rank_col="r", size_col="n")
    tiles = ranked.select("month_end", tile_of(F.col("r"), F.col("n"), 5).alias("t")).collect()
    per_month = defaultdict(Counter)
    for r in tiles:
        per_month[r.month_end][r.t] += 1
    for counts in per_month.values():
        sizes = [counts[t] for t in range(1, 6)]
        assert max(sizes) - min(sizes) <= 1
        assert sizes == sorted(sizes, reverse=True)


def test_daily_shares_sum_to_one(spark, sf001):
    sums = jobs.campaign_daily_share(spark, sf001).groupBy("day").agg(F.sum("share").alias("s")).collect()
    assert sums and all(abs(r.s - 1.0) < 1e-9 for r in sums)


def test_silver_plus_quarantine_is_bronze(spark, sf001):
    for r in jobs.quality_log(spark, sf001).collect():
        assert r.rows_kept + r.rows_quarantined == r.rows_read


@pytest.mark.parametrize("name", ["rfm_scores", "kpi_top_customers", "fact_sales", "funnel_monthly"])
def test_results_survive_repartitioning(spark, sf001, name):
    before = rows_of_spark(getattr(jobs, name)(spark, sf001))
    old = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "3")
    try:
        after = rows_of_spark(getattr(jobs, name)(spark, sf001))
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", old)
    assert diff(before, after) is None
