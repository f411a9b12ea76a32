"""Retention, browsing and profit analyses against their reference SQL."""

import pytest

from shoplens import jobs
from shoplens.plans import growth_sql as G
from tests.oracle import diff, rows_of_spark, rows_of_sql

CASES = [
    ("sales_coverage", jobs.sales_coverage, G.SALES_COVERAGE_SQL),
    ("net_profit_bridge", jobs.net_profit_bridge, G.NET_PROFIT_BRIDGE_SQL),
    ("product_page_conversion", jobs.product_page_conversion, G.PRODUCT_PAGE_CONVERSION_SQL),
    ("repurchase_timing", jobs.repurchase_timing, G.REPURCHASE_TIMING_SQL),
    ("channel_customer_value", jobs.channel_customer_value, G.CHANNEL_CUSTOMER_VALUE_SQL),
    ("seasonal_campaign_effect", jobs.seasonal_campaign_effect, G.SEASONAL_CAMPAIGN_EFFECT_SQL),
    ("campaign_overlap", jobs.campaign_overlap, G.CAMPAIGN_OVERLAP_SQL),
    ("cart_recovery_list", jobs.cart_recovery_list, G.CART_RECOVERY_LIST_SQL),
    ("rfm_segment_moves", jobs.rfm_segment_moves, G.RFM_SEGMENT_MOVES_SQL),
    ("churn_browsing_signals", jobs.churn_browsing_signals, G.CHURN_BROWSING_SIGNALS_SQL),
]


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_reference_sql(spark, sf001, duck001, name, job, sql):
    got = rows_of_spark(job(spark, sf001))
    assert got, f"{name} returned no rows"
    problem = diff(got, rows_of_sql(duck001, sql))
    assert problem is None, f"{name}: {problem}"
