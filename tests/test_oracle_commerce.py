"""Commerce operators against their reference SQL, at sf0.01."""

import pytest

from shoplens import jobs
from shoplens.plans import commerce_sql as C
from tests.oracle import diff, rows_of_spark, rows_of_sql

CASES = [
    ("price_items_asof", jobs.price_items_asof, C.PRICE_ITEMS_ASOF_SQL),
    ("order_totals", jobs.order_totals, C.ORDER_TOTALS_SQL),
    ("shipping_by_region", jobs.shipping_by_region, C.SHIPPING_BY_REGION_SQL),
    ("campaign_daily_share", jobs.campaign_daily_share, C.CAMPAIGN_DAILY_SHARE_SQL),
    ("campaign_catalog", jobs.campaign_catalog, C.CAMPAIGN_CATALOG_SQL),
    ("budget_rollup", jobs.budget_rollup, C.BUDGET_ROLLUP_SQL),
    ("stitch_session_identity", jobs.stitch_session_identity, C.STITCH_SESSION_IDENTITY_SQL),
    ("enrich_utm", jobs.enrich_utm, C.ENRICH_UTM_SQL),
]


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_reference_sql(spark, sf001, duck001, name, job, sql):
    got = rows_of_spark(job(spark, sf001))
    want = rows_of_sql(duck001, sql)
    assert got, f"{name} returned no rows"
    problem = diff(got, want)
    assert problem is None, f"{name}: {problem}"
