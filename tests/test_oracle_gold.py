"""Each gold and quality query against its reference SQL, at sf0.01."""

import pytest

from shoplens import jobs
from shoplens.operators import quality_sql as qs
from shoplens.plans import gold_sql as gs
from tests.oracle import diff, rows_of_spark, rows_of_sql

CASES = [
    ("quality_gate_orders", jobs.quality_gate_orders, qs.QUALITY_GATE_ORDERS_SQL),
    ("quality_gate_order_items", jobs.quality_gate_order_items, qs.QUALITY_GATE_ORDER_ITEMS_SQL),
    ("quality_gate_customers", jobs.quality_gate_customers, qs.QUALITY_GATE_CUSTOMERS_SQL),
    ("quality_gate_clickstream", jobs.quality_gate_clickstream, qs.QUALITY_GATE_CLICKSTREAM_SQL),
    ("quality_gate_marketing_spend", jobs.quality_gate_marketing_spend, qs.QUALITY_GATE_MARKETING_SPEND_SQL),
    ("quality_gate_marketing_actions", jobs.quality_gate_marketing_actions, qs.QUALITY_GATE_MARKETING_ACTIONS_SQL),
    ("quality_gate_products", jobs.quality_gate_products, qs.QUALITY_GATE_PRODUCTS_SQL),
    ("quality_log", jobs.quality_log, qs.QUALITY_LOG_SQL),
    ("dim_product", jobs.dim_product, gs.DIM_PRODUCT_SQL),
    ("first_touch_attribution", jobs.first_touch_attribution, gs.FIRST_TOUCH_ATTRIBUTION_SQL),
    ("classify_traffic", jobs.classify_traffic, gs.CLASSIFY_TRAFFIC_SQL),
    ("dim_customer", jobs.dim_customer, gs.DIM_CUSTOMER_SQL),
    ("fact_sales", jobs.fact_sales, gs.FACT_SALES_SQL),
    ("allocate_order_charges", jobs.allocate_order_charges, gs.ALLOCATE_ORDER_CHARGES_SQL),
    ("dim_marketing_action", jobs.dim_marketing_action, gs.DIM_MARKETING_ACTION_SQL),
    ("fact_marketing_spend", jobs.fact_marketing_spend, gs.FACT_MARKETING_SPEND_SQL),
    ("marketing_payback", jobs.marketing_payback, gs.MARKETING_PAYBACK_SQL),
    ("rfm_history", jobs.rfm_history, gs.RFM_HISTORY_SQL),
    ("rfm_scores", jobs.rfm_scores, gs.RFM_SCORES_SQL),
    ("rfm_segments", jobs.rfm_segments, gs.RFM_SEGMENTS_SQL),
    ("funnel_monthly", jobs.funnel_monthly, gs.FUNNEL_MONTHLY_SQL),
    ("monthly_stats", jobs.monthly_stats, gs.MONTHLY_STATS_SQL),
]


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_reference_sql(spark, sf001, duck001, name, job, sql):
    got = rows_of_spark(job(spark, sf001))
    want = rows_of_sql(duck001, sql)
    assert got, f"{name} returned no rows"
    problem = diff(got, want)
    assert problem is None, f"{name}: {problem}"
