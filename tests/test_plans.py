"""Plan checks: batch jobs stay in the JVM, and big groups are split."""

import re

import pytest
from pyspark.sql import functions as F

from shoplens import jobs
from shoplens.functions.ranking import rank_within

PYTHON_NODES = re.compile(r"BatchEvalPython|ArrowEvalPython|FlatMapGroupsInPandas|MapInPandas|"
                          r"FlatMapCoGroupsInPandas|PythonUDF")

BATCH_JOBS = ["fact_sales", "dim_customer", "marketing_payback", "rfm_history", "funnel_monthly",
              "monthly_stats", "kpi_cac", "kpi_ltv_12m", "kpi_cohort_retention", "reconcile_orders_events",
              "price_items_asof", "order_totals", "stitch_session_identity", "audit_primary_key",
              "audit_foreign_keys", "profile_categorical", "quality_gate_orders", "quality_gate_clickstream",
              "kpi_funnel_by_region", "approx_distinct_sessions_monthly", "attribution_model"]


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", BATCH_JOBS)
def test_no_python_in_plan(spark, sf001, name):
    assert not PYTHON_NODES.search(_plan(getattr(jobs, name)(spark, sf001)))


def test_detail_scans_are_pruned(spark, sf001):
    import contextlib
    import io

    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        jobs.funnel_monthly(spark, sf001).explain("formatted")
    plan = out.getvalue()
    schemas = re.findall(r"ReadSchema: struct<([^>]*)>", plan)
    assert schemas
    assert all("page_location" not in s and "load_file" not in s for s in schemas)


def test_one_hot_group_is_ranked_across_tasks(spark):
    # Two thirds of the rows share one group; ranks must still be exact and
    # the hot group must be spread over several range partitions.
    hot = spark.range(0, 6000).select(F.lit("hot").alias("g"), (F.col("id") * 7 % 6000).alias("v"))
    cold = spark.range(0, 3000).select((F.col("id") % 30).cast("string").alias("g"), F.col("id").alias("v"))
    df = hot.unionByName(cold)
    ranked = rank_within(df, ["g"], [F.col("v").asc()], rank_col="r", size_col="n", partitions=8)
    rows = ranked.where(F.col("g") == "hot").select("v", "r", "n").collect()
    assert all(r.r == r.v + 1 and r.n == 6000 for r in rows)
    parts = (hot.repartitionByRange(8, F.col("g"), F.col("v"))
             .select(F.spark_partition_id().alias("p")).distinct().count())
    assert parts > 1


def test_duplicate_keys_and_buyers_are_joined_without_a_forced_broadcast(spark, sf001):
    from shoplens.lake import Lake

    lake = Lake(spark, sf001)
    for df in (lake.tagged("shop_orders"), jobs.stitch_session_identity(spark, sf001)):
        assert "ResolvedHint" not in df._jdf.queryExecution().analyzed().toString()


def test_segments_come_from_the_scored_rows_alone(spark, sf001):
    # The ranked rows are checkpointed; a join back to the snapshot would scan the tables again.
    from shoplens.lake import Lake

    assert "FileScan" not in _plan(Lake(spark, sf001).rfm_segments)


def test_a_value_that_most_rows_share_is_ranked_as_one_row(spark):
    import numpy as np

    from shoplens.operators.profiling import profile_numeric, value_ranks

    # Three quarters of the rows are 1.0.
    data = [1.0] * 3000 + [float(i * 37 % 1000) / 8 for i in range(1000)]
    df = spark.createDataFrame([(v,) for v in data] + [(None,)], "v double")
    ranks = value_ranks(df.where("v is not null").select(F.lit("v").alias("g"), F.col("v").alias("value")), "g")
    rows = sorted(ranks.collect(), key=lambda r: r.value)
    assert [r.value for r in rows] == sorted(set(data))
    assert rows[0].first_rank == 1 and rows[-1].last_rank == len(data) == rows[0].size
    assert all(a.last_rank + 1 == b.first_rank for a, b in zip(rows, rows[1:]))
    profile = profile_numeric(df, ["v"]).first()
    assert [profile.q25, profile.q50, profile.q75] == pytest.approx(list(np.quantile(data, [0.25, 0.5, 0.75])))


def test_daily_shares_with_zero_budgets_are_zero(spark):
    import datetime as dt

    from shoplens.plans.commerce import campaign_daily_share

    actions = spark.createDataFrame([(1, 1, 0.0, None, None), (2, 1, 0.0, None, None)],
                                    "action_id long, campaign_id long, budget double, start_date date, end_date date")
    day = dt.date(2024, 1, 1)
    assert [r.share for r in campaign_daily_share(actions, day, day).collect()] == [0.0, 0.0]


def test_the_region_funnel_shuffles_sessions_not_their_stages(spark):
    import datetime as dt

    from shoplens.plans.funnel import funnel_by_region

    january, february, march = (1704103200000000 + days * 86_400_000_000 for days in (0, 31, 60))
    # Made-up events: a session over two months with its regions on other events, one without ids, one without a region.
    rows = [("session_start", january, "a", "p", None), ("view_item", january, "a", "p", None), ("view_item", january, "a", "p", "SP"),
            ("purchase", february, "a", "p", None), ("scroll", january, "a", "p", "RJ"), ("view_item", march, "a", "p", "AC"),
            ("view_item", january, None, None, "SP"), ("view_item", january, "b", "p", None), ("view_item", None, "b", "p", None)]
    events = spark.createDataFrame(rows, "event_name string, event_timestamp long, ga_session_id string, user_pseudo_id string, region string")
    funnel = funnel_by_region(events, dt.date(2024, 1, 1), dt.date(2024, 2, 29))
    keys = re.findall(r"Exchange hashpartitioning\((.*?), \d+\)", _plan(funnel))
    assert keys and not any("stage" in k and "ga_session_id" in k for k in keys)
    got = {(r.month_end.month, r.region, r.stage): (r.sessions, round(r.share, 3)) for r in funnel.collect()}
    assert got == {(1, "AC", 1): (1, 1.0), (1, "AC", 2): (1, 0.333), (1, "SP", 2): (1, 0.333), (1, None, 2): (1, 0.333), (2, "AC", 5): (1, 1.0)}
