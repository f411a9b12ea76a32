"""Revenue that seasonal campaigns share, on made-up sales."""

import datetime as dt

from shoplens.plans.retention import campaign_overlap


def test_shared_days_are_split(spark):
    """Campaigns 2 and 3 share 3 January; 4 ends before it starts and 5 has no dates."""
    first, second, third, fourth, fifth, ninth = (dt.date(2024, 1, d) for d in (1, 2, 3, 4, 5, 9))
    sales = spark.createDataFrame([(first, 10.0), (third, 40.0), (third, 20.0), (fourth, 5.0), (ninth, 99.0)],
                                  "sale_date date, net_revenue double")
    budgets = spark.createDataFrame(
        [(1, first, ninth), (2, first, third), (3, third, fourth), (4, fifth, second), (5, None, None)],
        "campaign_id long, start_date date, end_date date")
    got = {row[0]: tuple(row)[1:] for row in campaign_overlap(sales, budgets).collect()}
    assert got == {2: (3, 1, 70.0, 60.0, 40.0), 3: (2, 1, 65.0, 60.0, 35.0)}
    assert campaign_overlap(sales, budgets.limit(0)).count() == 0
