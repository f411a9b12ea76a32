"""Models built by purpose: brute-force, round-trip and held-out checks
(input rows here are made up for the tests)."""

import datetime as dt
import itertools

import pytest
from pyspark.sql import functions as F

from shoplens import jobs
from shoplens.plans.forecast import forecast_from
from shoplens.plans.journeys import MODELS, attribute_journeys
from shoplens.plans.mix import marketing_mix_model

DAY = 86_400_000_000


def _brute_force(touches, convs, lookback, half_life):
    """Attribution by direct enumeration, for comparison."""
    owner = {}
    for cust, sid, ts, _ch, _a in touches:
        cands = [(cts, oid) for oid, c, cts, _rev in convs if c == cust and ts <= cts and ts >= cts - lookback * DAY]
        if cands:
            owner[(cust, sid)] = min(cands)
    out = {}
    for oid, cust, cts, _rev in convs:
        j = sorted((ts, sid) for (c, sid), (ots, o) in owner.items() if o == oid
                   for (cc, s2, ts, _ch, _a) in touches if cc == c and s2 == sid)
        if not j:
            for m in MODELS:
                out[(m, oid, None)] = 1.0
            continue
        n = len(j)
        decay = [2 ** (-(cts - ts) / (half_life * DAY)) for ts, _ in j]
        for i, (ts, sid) in enumerate(j):
            out[("first_touch", oid, sid)] = 1.0 if i == 0 else 0.0
            out[("last_touch", oid, sid)] = 1.0 if i == n - 1 else 0.0
            out[("linear", oid, sid)] = 1.0 / n
            pos = 1.0 if n == 1 else 0.5 if n == 2 else 0.4 if i in (0, n - 1) else 0.2 / (n - 2)
            out[("position_based", oid, sid)] = pos
            out[("time_decay", oid, sid)] = decay[i] / sum(decay)
    return out


def test_attribution_matches_enumeration(spark):
    t0 = 1_700_000_000_000_000
    touches = [(1, "a", t0, "google", 1), (1, "b", t0 + 2 * DAY, "crm", 2), (1, "c", t0 + 2 * DAY, "crm", 2),
               (1, "d", t0 + 9 * DAY, "google", 1), (1, "old", t0 - 40 * DAY, "google", 1),
               (1, "after", t0 + 30 * DAY, "tiktok", None), (2, "x", t0, None, None)]
    convs = [(10, 1, t0 + 3 * DAY, 100.0), (11, 1, t0 + 10 * DAY, 50.0), (12, 1, t0 + 10 * DAY, 5.0),
             (13, 3, t0, 7.0), (14, 2, t0 + DAY, 1.0)]
    tdf = spark.createDataFrame(touches, "customer_id bigint, ga_session_id string, touch_ts bigint, "
                                         "channel string, action_id bigint")
    cdf = spark.createDataFrame([(o, c, dt.date(2024, 1, 1), r) for o, c, _, r in convs],
                                "order_id bigint, customer_id bigint, sale_date date, revenue double")
    tsdf = spark.createDataFrame([(o, ts) for o, _, ts, _ in convs], "order_id bigint, conv_ts bigint")
    got = {(r.model, r.order_id, r.ga_session_id): r.weight
           for r in attribute_journeys(tdf, cdf, tsdf, lookback_days=30, half_life_days=7.0).collect()}
    want = _brute_force(touches, convs, 30, 7.0)
    assert set(got) == set(want)
    for k in want:
        assert got[k] == pytest.approx(want[k])
    for m, o in itertools.product(MODELS, [10, 11, 12, 13, 14]):
        assert sum(w for (mm, oo, _), w in got.items() if mm == m and oo == o) == pytest.approx(1.0)


def test_attribution_conserves_conversions(spark, sf001):
    totals = jobs.attribution_model(spark, sf001).groupBy("model").agg(
        F.sum("conversions").alias("c"), F.sum("revenue").alias("r")).collect()
    assert {t.model for t in totals} == set(MODELS)
    assert max(t.c for t in totals) == pytest.approx(min(t.c for t in totals))
    assert max(t.r for t in totals) == pytest.approx(min(t.r for t in totals))


def test_churn_model_beats_chance_on_held_out_months(spark, sf001):
    rows = jobs.churn_prediction(spark, sf001).collect()
    assert rows
    r = rows[0]
    assert r.holdout_auc > 0.55
    assert r.holdout_accuracy >= max(r.holdout_churn_rate, 1 - r.holdout_churn_rate) - 0.02
    assert all(0.0 <= x.churn_probability <= 1.0 for x in rows)


def test_mix_model_recovers_known_coefficients(spark):
    weeks = [dt.date(2024, 1, 1) + dt.timedelta(weeks=i) for i in range(40)]
    spend_a = [((i * 37) % 11) * 10.0 for i in range(40)]
    spend_b = [((i * 13) % 7) * 20.0 for i in range(40)]

    def stock(xs):
        return [sum(0.5 ** k * xs[i - k] for k in range(0, 9) if i - k >= 0) for i in range(len(xs))]

    sa, sb = stock(spend_a), stock(spend_b)
    revenue = [100.0 + 2.0 * a + 0.5 * b for a, b in zip(sa, sb)]
    spend = spark.createDataFrame(
        [(w, 1, x) for w, x in zip(weeks, spend_a)] + [(w, 2, x) for w, x in zip(weeks, spend_b)],
        "date date, action_id bigint, spend_amount double")
    actions = spark.createDataFrame([(1, "alpha"), (2, "Alpha")], "action_id bigint, source string")
    sales = spark.createDataFrame([(w, r) for w, r in zip(weeks, revenue)],
                                  "sale_date date, net_revenue double")
    got = {r.channel: r.coefficient
           for r in marketing_mix_model(spend, actions, sales, weeks[0], weeks[-1]).collect()}
    assert got["alpha"] == pytest.approx(2.0, rel=1e-6)
    assert got["Alpha"] == pytest.approx(0.5, rel=1e-6)
    assert got[None] == pytest.approx(100.0, rel=1e-6)


def test_forecast_level_and_season(spark):
    months = [dt.date(2023, 1, 1) + dt.timedelta(days=31 * i) for i in range(24)]
    months = sorted({m.replace(day=1) for m in months})[:24]
    qty = [10.0 + (i % 12) for i in range(len(months))]
    hist = spark.createDataFrame([("s", m, q) for m, q in zip(months, qty)],
                                 "series string, month date, quantity double")
    rows = {r.h: r for r in forecast_from(hist, horizon=2, level_months=3).collect()}
    level = sum(qty[-3:]) / 3
    year_mean = sum(qty[-12:]) / 12
    assert rows[1].level == pytest.approx(level)
    assert rows[1].forecast_quantity == pytest.approx(level * qty[-12] / year_mean)
    assert rows[2].forecast_quantity == pytest.approx(level * qty[-11] / year_mean)
