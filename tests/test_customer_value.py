"""The customer value forecast: right sums, better than last year's, and blind to the future."""

import datetime as dt
import os
import random

import pytest
from pyspark.sql import functions as F

from shoplens import jobs
from shoplens.plans.value import customer_value_forecast

from tests.conftest import data_dir

SCHEMA = "customer_id long, order_id long, sale_date date, net_revenue decimal(18,2)"


@pytest.fixture(scope="module")
def sales(spark):
    """Made-up sales: many occasional buyers and one reseller."""
    rng = random.Random(5)
    rows = []
    for order in range(6000):
        day = dt.date(2023, 10, 1) + dt.timedelta(rng.randrange(820))
        rows.append((1 if order % 20 == 0 else rng.randrange(2, 1800), order, day, rng.randrange(1000, 30000) / 100))
    rows += [(None, 9000, dt.date(2024, 5, 5), 10.0), (1900, 9001, dt.date(2023, 12, 1), None)]
    return spark.createDataFrame(rows, "customer_id long, order_id long, sale_date date, net_revenue double").select(
        "customer_id", "order_id", "sale_date", F.col("net_revenue").cast("decimal(18,2)")).cache()


def errors(rows):
    return [sum((float(getattr(r, c)) - float(r.actual_revenue)) ** 2 for r in rows) for c in ("predicted_revenue", "past_revenue")]


def test_forecast_beats_last_years_revenue(spark, sales):
    rows = customer_value_forecast(sales, dt.date(2025, 1, 1)).collect()
    ours, last_year = errors(rows)
    assert len(rows) > 1000
    assert ours < 0.8 * last_year
    reseller = next(r for r in rows if r.customer_id == 1)
    assert reseller.predicted_revenue > 0.7 * float(reseller.past_revenue)
    assert next(r for r in rows if r.customer_id == 1900).past_revenue == 0
    shop = jobs.customer_value_forecast(spark, os.path.join(data_dir(), "sf0.1")).collect()
    ours, last_year = errors(shop)
    assert len(shop) > 1000
    assert ours < last_year


def test_later_sales_change_no_forecast(spark, sales):
    def forecasts(rows):
        return {r.customer_id: r.predicted_revenue for r in customer_value_forecast(rows, dt.date(2025, 1, 1)).collect()}

    later = spark.createDataFrame([(i, 20000 + i, dt.date(2025, 1 + i % 12, 1), None) for i in range(3000)], SCHEMA)
    before = sales.where("sale_date < '2025-01-01'")
    expected = forecasts(sales)
    for rows in (before, before.unionByName(later)):
        got = forecasts(rows)
        assert got.keys() == expected.keys()
        assert all(abs(got[c] - expected[c]) < 1e-6 for c in got)
    assert forecasts(sales.limit(0)) == {}
