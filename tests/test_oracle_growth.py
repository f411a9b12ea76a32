"""Measures of new buyers, baskets and devices against their reference SQL."""

import pytest

from shoplens import jobs
from shoplens.plans import kpis_sql as K
from tests.oracle import diff, rows_of_spark, rows_of_sql

CASES = [
    ("revenue_new_vs_returning", jobs.revenue_new_vs_returning, K.REVENUE_NEW_VS_RETURNING_SQL),
    ("cross_sell_pairs", jobs.cross_sell_pairs, K.CROSS_SELL_PAIRS_SQL),
    ("kpi_funnel_by_device", jobs.kpi_funnel_by_device, K.KPI_FUNNEL_BY_DEVICE_SQL),
]


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_reference_sql(spark, sf001, duck001, name, job, sql):
    got = rows_of_spark(job(spark, sf001))
    assert got, f"{name} returned no rows"
    problem = diff(got, rows_of_sql(duck001, sql))
    assert problem is None, f"{name}: {problem}"
