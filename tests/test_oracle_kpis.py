"""Each business measure against its reference SQL, at sf0.01."""

import pytest

from shoplens import jobs
from shoplens.plans import kpis_sql as ks
from tests.oracle import diff, rows_of_spark, rows_of_sql

CASES = [
    ("kpi_cac", jobs.kpi_cac, ks.KPI_CAC_SQL),
    ("kpi_channel_return", jobs.kpi_channel_return, ks.KPI_CHANNEL_RETURN_SQL),
    ("kpi_cumulative_return", jobs.kpi_cumulative_return, ks.KPI_CUMULATIVE_RETURN_SQL),
    ("kpi_customer_base", jobs.kpi_customer_base, ks.KPI_CUSTOMER_BASE_SQL),
    ("kpi_churn_retention", jobs.kpi_churn_retention, ks.KPI_CHURN_RETENTION_SQL),
    ("kpi_average_ticket", jobs.kpi_average_ticket, ks.KPI_AVERAGE_TICKET_SQL),
    ("kpi_segment_mix", jobs.kpi_segment_mix, ks.KPI_SEGMENT_MIX_SQL),
    ("kpi_recurrence", jobs.kpi_recurrence, ks.KPI_RECURRENCE_SQL),
    ("kpi_funnel_conversion", jobs.kpi_funnel_conversion, ks.KPI_FUNNEL_CONVERSION_SQL),
    ("kpi_abandonment_loss", jobs.kpi_abandonment_loss, ks.KPI_ABANDONMENT_LOSS_SQL),
    ("kpi_year_over_year", jobs.kpi_year_over_year, ks.KPI_YEAR_OVER_YEAR_SQL),
    ("kpi_ltv_12m", jobs.kpi_ltv_12m, ks.KPI_LTV_12M_SQL),
    ("kpi_cohort_retention", jobs.kpi_cohort_retention, ks.KPI_COHORT_RETENTION_SQL),
    ("kpi_top_customers", jobs.kpi_top_customers, ks.KPI_TOP_CUSTOMERS_SQL),
    ("kpi_promo_only_customers", jobs.kpi_promo_only_customers, ks.KPI_PROMO_ONLY_CUSTOMERS_SQL),
    ("kpi_at_risk_list", jobs.kpi_at_risk_list, ks.KPI_AT_RISK_LIST_SQL),
    ("reconcile_orders_events", jobs.reconcile_orders_events, ks.RECONCILE_ORDERS_EVENTS_SQL),
    ("kpi_funnel_by_region", jobs.kpi_funnel_by_region, ks.KPI_FUNNEL_BY_REGION_SQL),
    ("kpi_funnel_by_traffic", jobs.kpi_funnel_by_traffic, ks.KPI_FUNNEL_BY_TRAFFIC_SQL),
    ("category_sales_monthly", jobs.category_sales_monthly, ks.CATEGORY_SALES_MONTHLY_SQL),
    ("campaign_performance", jobs.campaign_performance, ks.CAMPAIGN_PERFORMANCE_SQL),
    ("customer_summary", jobs.customer_summary, ks.CUSTOMER_SUMMARY_SQL),
    ("delivery_lead_times", jobs.delivery_lead_times, ks.DELIVERY_LEAD_TIMES_SQL),
    ("payment_mix_monthly", jobs.payment_mix_monthly, ks.PAYMENT_MIX_MONTHLY_SQL),
]


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_reference_sql(spark, sf001, duck001, name, job, sql):
    got = rows_of_spark(job(spark, sf001))
    want = rows_of_sql(duck001, sql)
    assert got, f"{name} returned no rows"
    problem = diff(got, want)
    assert problem is None, f"{name}: {problem}"


def test_executive_summary_combines_its_parts(spark, sf001):
    summary = {r.month_end: r for r in jobs.kpi_executive_summary(spark, sf001).collect()}
    churn = {r.month_end: r.churn_rate for r in jobs.kpi_churn_retention(spark, sf001).collect()}
    assert len(summary) == 24
    for month, row in summary.items():
        assert row.churn_rate == churn[month]


def test_approx_sessions_within_bounds(spark, sf001):
    exact = {(r.month_end, r.stage): r.sessions for r in jobs.funnel_monthly(spark, sf001).collect()}
    approx = {(r.month_end, r.stage): r.sessions_approx
              for r in jobs.approx_distinct_sessions_monthly(spark, sf001).collect()}
    assert set(exact) == set(approx)
    for k, n in exact.items():
        if n < 100:
            assert approx[k] == n
        else:
            assert abs(approx[k] - n) <= 0.05 * n


def test_order_value_quantiles_rank_error(spark, sf001, duck001):
    got = {r.month_end: r for r in jobs.approx_order_value_quantiles(spark, sf001).collect()}
    values = {}
    for m, v in duck001.execute(
            f"WITH {__import__('shoplens.operators.quality_sql', fromlist=['x']).ORDERS_TAGGED_CTE} "
            "SELECT last_day(CAST(order_date AS DATE)), net_amount FROM silver_orders "
            "WHERE upper(order_status) = 'COMPLETED' "
            "AND CAST(order_date AS DATE) BETWEEN DATE '2024-01-01' AND DATE '2025-12-31'").fetchall():
        values.setdefault(m, []).append(v)
    assert set(got) == set(values)
    for m, vs in values.items():
        vs.sort()
        n = len(vs)
        assert got[m].orders == n
        for p, q in ((0.5, got[m].p50), (0.9, got[m].p90)):
            ranks = [i + 1 for i, v in enumerate(vs) if v == q]
            assert ranks, "quantile must be one of the values"
            assert min(abs(r - p * n) for r in ranks) <= max(1, 0.01 * n)
