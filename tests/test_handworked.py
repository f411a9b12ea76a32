"""Hand-worked cases on small rows built here (all values are made up)."""

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from shoplens.functions.parsing import parse_list_column, parse_percent_column
from shoplens.functions.ranking import rank_within, tile_of
from shoplens.operators.audits import audit_foreign_key, audit_primary_key, audit_unique
from shoplens.operators.contract import Field, TableContract
from shoplens.operators.quality import quality_summary, tag_table
from shoplens.plans.commerce import campaign_daily_share, price_items_asof
from shoplens.plans.funnel import funnel_monthly
from shoplens.plans.marketing import marketing_payback
from shoplens.plans.rfm import rfm_history, rfm_scores, segment_of
from shoplens.plans.sales import fact_sales

D = dt.date
ORDER_SCHEMA = ("order_id bigint, customer_id bigint, order_date timestamp_ntz, shipped_date timestamp_ntz, "
                "delivery_date timestamp_ntz, order_status string, payment_method string, "
                "transaction_id string, action_code string, free_shipping bigint, shipping_cost double, "
                "discount double, net_amount double, gross_amount double")
ITEM_SCHEMA = ("order_item_id bigint, order_id bigint, product_id bigint, quantity bigint, "
               "unit_cost double, item_value double, price double")
CUST_SCHEMA = "customer_id bigint, action_id bigint, first_purchase_date date"


def _order(oid, cust=1, day=dt.datetime(2024, 3, 5, 10), status="completed", free=1, ship=20.0,
           disc=10.0, gross=100.0):
    return (oid, cust, day, None, None, status, "pix", f"T{oid}", "DIRECT", free, ship, disc, gross - disc, gross)


def test_allocation_worked_case(spark):
    orders = spark.createDataFrame([_order(1)], ORDER_SCHEMA)
    items = spark.createDataFrame([(11, 1, 5, 2, 10.0, 60.0, 30.0), (12, 1, 6, 1, 25.0, 40.0, 40.0)],
                                  ITEM_SCHEMA)
    cust = spark.createDataFrame([(1, 7, D(2024, 3, 5))], CUST_SCHEMA)
    rows = {r.item_id: r for r in fact_sales(orders, items, cust).collect()}
    assert rows[11].discount == Decimal("6.67") and rows[12].discount == Decimal("4.44")
    assert rows[11].company_shipping == Decimal("13.33") and rows[12].company_shipping == Decimal("8.89")
    assert rows[11].customer_shipping == 0
    assert rows[11].net_revenue == Decimal("50.00") and rows[12].net_revenue == Decimal("30.00")
    assert rows[11].profit == Decimal("40.00") and rows[12].profit == Decimal("15.00")
    fixed = {r.item_id: r for r in fact_sales(orders, items, cust, net_of_allocated_discount=True).collect()}
    assert fixed[11].net_revenue == Decimal("53.33")


def test_order_without_lines_keeps_one_row(spark):
    orders = spark.createDataFrame([_order(2, status=" COMPLETED".strip())], ORDER_SCHEMA)
    items = spark.createDataFrame([], ITEM_SCHEMA)
    cust = spark.createDataFrame([], CUST_SCHEMA)
    (row,) = fact_sales(orders, items, cust).collect()
    assert row.item_id is None and row.discount == 0 and row.company_shipping == 0
    assert row.net_revenue is None and row.profit is None


def test_payback_worked_case(spark):
    sales = spark.createDataFrame(
        [(D(2024, 1, 10), 1, Decimal("1000.00"), Decimal("900.00"), 0),
         (D(2024, 1, 11), 2, Decimal("10.00"), Decimal("0.00"), 0),
         (D(2024, 1, 12), 1, Decimal("5.00"), Decimal("5.00"), 181)],
        "sale_date date, action_id bigint, net_revenue decimal(18,2), profit decimal(18,2), "
        "days_since_first_purchase int")
    spend = spark.createDataFrame([(D(2024, 1, 3), 1, 300.0, 10, 100), (D(2024, 1, 3), 2, 50.0, None, None)],
                                  "date date, action_id bigint, spend_amount double, clicks bigint, "
                                  "impressions bigint")
    actions = spark.createDataFrame([(1,), (2,)], "action_id bigint")
    rows = {(r.month_end, r.action_id): r
            for r in marketing_payback(sales, spend, actions, D(2024, 1, 1), D(2024, 2, 29)).collect()}
    assert len(rows) == 4
    jan = rows[(D(2024, 1, 31), 1)]
    assert jan.profit == Decimal("900.00") and jan.payback_months == 2.0 and jan.payback_days == 60
    assert rows[(D(2024, 1, 31), 2)].payback_months is None
    assert rows[(D(2024, 2, 29), 1)].revenue is None and rows[(D(2024, 2, 29), 1)].spend is None


def test_tiles_with_non_buyers(spark):
    history = spark.createDataFrame(
        [(D(2024, 1, 31), i, days, orders, Decimal(profit))
         for i, days, orders, profit in [(1, 50, 1, "5"), (2, 40, 2, "4"), (3, 30, 1, "3"),
                                         (4, 20, 3, "2"), (5, 10, 1, "1"), (6, None, 0, "0"),
                                         (7, None, 0, "0")]],
        "month_end date, customer_id bigint, days_since_purchase int, orders bigint, profit decimal(18,2)")
    scores = {r.customer_id: r for r in rfm_scores(history).collect()}
    assert [scores[i].score_r for i in range(1, 8)] == [1, 1, 2, 2, 3, 0, 0]
    assert scores[6].score_total == 0


def test_tile_formula_matches_ntile(spark):
    df = spark.range(1, 24).select(F.col("id").alias("k"), (F.col("id") % 3).alias("g"))
    ranked = rank_within(df, ["g"], [F.col("k").asc()], rank_col="r", size_col="n", partitions=4)
    got = {r.k: r.t for r in ranked.select("k", tile_of(F.col("r"), F.col("n"), 5).alias("t")).collect()}
    from pyspark.sql import Window
    want = {r.k: r.t for r in df.select("k", F.ntile(5).over(Window.partitionBy("g").orderBy("k"))
                                        .alias("t")).collect()}
    assert got == want


def test_segment_grid(spark):
    df = spark.createDataFrame([(1, 5), (5, 4), (3, 3), (2, 1), (0, 0), (1, 4)], "r int, f int")
    name, rank = segment_of(F.col("r"), F.col("f"))
    got = [(r.n, r.k) for r in df.select(name.alias("n"), rank.alias("k")).collect()]
    assert got == [("At risk", 8), ("Champions", 1), ("Need attention", 6), ("Hibernating", 10),
                   ("Other", 12), ("At risk", 8)]


def test_history_counts_sales_before_signup(spark):
    cust = spark.createDataFrame([(1, D(2024, 3, 10))], "customer_id bigint, signup_date date")
    sales = spark.createDataFrame([(1, 100, D(2024, 1, 5), Decimal("10.00"), Decimal("4.00"))],
                                  "customer_id bigint, order_id bigint, sale_date date, "
                                  "net_revenue decimal(18,2), profit decimal(18,2)")
    rows = rfm_history(cust, sales, D(2024, 1, 1), D(2024, 4, 30)).orderBy("month_end").collect()
    assert [r.month_end for r in rows] == [D(2024, 3, 31), D(2024, 4, 30)]
    assert rows[0].orders == 1 and rows[0].last_purchase_date == D(2024, 1, 5)
    assert rows[1].days_since_purchase == (D(2024, 4, 30) - D(2024, 1, 5)).days


def test_funnel_worked_case(spark):
    ts = 1706000000000000  # 2024-01-23 UTC
    rows = ([("session_start", ts, f"s{i}", "u") for i in range(10)]
            + [("view_item", ts, f"s{i}", "u") for i in range(6)]
            + [("begin_checkout", ts, f"s{i}", "u") for i in range(2)]
            + [("SESSION_START", ts, "x", "u"), ("purchase", None, "y", "u"),
               ("session_start", ts, None, None), ("session_start", ts, None, None)])
    events = spark.createDataFrame(rows, "event_name string, event_timestamp bigint, "
                                         "ga_session_id string, user_pseudo_id string").withColumn(
        "region", F.lit(None).cast("string"))
    got = [(r.stage, r.sessions, r.previous_sessions, r.drop_offs)
           for r in funnel_monthly(events, D(2024, 1, 1), D(2024, 12, 31)).orderBy("stage").collect()]
    assert got == [(1, 11, 11, 0), (2, 6, 11, 5), (4, 2, 6, 4)]


def test_duplicate_key_rejects_every_copy_first(spark):
    contract = TableContract("t", (Field("id", "long", required=True),
                                   Field("price", "double", allow_negative=False),
                                   Field("n", "long", required=True)), key=("id",))
    raw = spark.createDataFrame([(1, -5.0, "7"), (1, 3.0, "8"), (2, 1.0, "abc"), (3, 1.0, " 1.0 ")],
                                "id bigint, price double, n string")
    got = sorted((r.id, r.n, r.reject_reason) for r in tag_table(raw, contract).collect())
    assert got == [(1, 7, "duplicate_key"), (1, 8, "duplicate_key"), (2, None, "required:n"), (3, 1, "OK")]


def test_breaker_tolerance(spark):
    def summary(bad):
        rows = [("OK",)] * (100 - bad) + [("x",)] * bad
        df = spark.createDataFrame(rows, "reject_reason string")
        return quality_summary(df, "t", 2.0).first()

    assert summary(2).status == "warnings" and summary(2).reject_pct == 2.0
    assert summary(3).status == "critical"
    assert summary(0).status == "clean"


def test_key_audits(spark):
    df = spark.createDataFrame([(1,), (1,), (1,), (2,), (None,), (None,)], "k bigint")
    unique = audit_unique(df, "t", ["k"]).first()
    pk = audit_primary_key(df, "t", ["k"]).first()
    fk = audit_foreign_key(spark.createDataFrame([(1,), (9,), (9,), (None,)], "k bigint"), "c", "k",
                           df, "t", "k").first()
    assert unique.errors == 3 and pk.errors == 5
    assert fk.orphan_rows == 2 and fk.duplicated_parent_keys == 1


def test_cell_parsers(spark):
    df = spark.createDataFrame([("1; 2,x,,3.9",), (None,), ("12,5%",), ("50",), ("1",), ("150%",),
                                ("250",), ("-3",), ("n/d",)], "c string")
    lists = [r[0] for r in df.select(parse_list_column(F.col("c"))).collect()]
    assert lists[0] == [1, 2, 3] and lists[1] == []
    pcts = [r[0] for r in df.select(parse_percent_column(F.col("c"), default=0.5)).collect()][2:]
    assert pcts == [0.125, 0.5, 1.0, 0.015, 1.0, 0.0, 0.5]


def test_asof_price_change_applies_on_its_day(spark):
    lines = spark.createDataFrame([(1, 1, 7, 2, 0.0, 0.0, 0.0), (2, 2, 7, 1, 0.0, 0.0, 0.0),
                                   (3, 1, None, 1, 0.0, 0.0, 0.0), (4, 1, 8, 1, 0.0, 0.0, 0.0)],
                                  ITEM_SCHEMA)
    orders = spark.createDataFrame([_order(1, day=dt.datetime(2024, 5, 9, 23)),
                                    _order(2, day=dt.datetime(2024, 5, 10, 1))], ORDER_SCHEMA)
    changes = spark.createDataFrame([(D(2024, 5, 10), 7, 20.0, 1.5), (D(2024, 5, 10), 7, 20.0, 1.5)],
                                    "change_date date, product_id bigint, cost double, markup double")
    products = spark.createDataFrame([(7, 10.0, 2.005), (8, 3.0, 2.0), (8, 4.0, 2.0)],
                                     "product_id bigint, cost double, markup double")
    got = {r.order_item_id: (r.unit_cost, r.price, r.item_value)
           for r in price_items_asof(lines, orders, changes, products).collect()}
    assert got[1] == (Decimal("10.00"), Decimal("20.05"), Decimal("40.10"))
    assert got[2] == (Decimal("20.00"), Decimal("30.00"), Decimal("30.00"))
    assert got[3] == (Decimal("0.00"), Decimal("0.00"), Decimal("0.00"))
    assert got[4] == (Decimal("0.00"), Decimal("0.00"), Decimal("0.00"))


def test_daily_share_worked_case(spark):
    actions = spark.createDataFrame(
        [(1, 1, 60.0, None, None), (2, 1, 40.0, None, None), (3, 5, 0.0, D(2024, 1, 2), D(2024, 1, 2))],
        "action_id bigint, campaign_id bigint, budget double, start_date date, end_date date")
    rows = campaign_daily_share(actions, D(2024, 1, 1), D(2024, 1, 2), seasonal_share=0.25).collect()
    day2 = {r.action_id: round(r.share, 10) for r in rows if r.day == D(2024, 1, 2)}
    day1 = {r.action_id: round(r.share, 10) for r in rows if r.day == D(2024, 1, 1)}
    assert day2 == {1: 0.45, 2: 0.30, 3: 0.25}
    assert day1 == {1: 0.6, 2: 0.4}


def test_trim_matches_unicode_space_rule(spark):
    import re

    from shoplens.functions.text import WHITE_SPACE, clean_text

    samples = ["  a b ", " x\u3000", "\t\n", "", None, "\u200bz", "\u00e9\u00a0", "\u2028\u2009 "]
    df = spark.createDataFrame([(s,) for s in samples], "s string")
    got = [r[0] for r in df.select(clean_text(F.col("s"))).collect()]
    # Python's \s covers exactly the ASCII and Unicode spaces trimmed here.
    pattern = re.compile(r"^\s+|\s+$")
    want = [None if s is None or pattern.sub("", s) == "" else pattern.sub("", s) for s in samples]
    assert got == want
    assert all(c.isspace() for c in WHITE_SPACE)


def test_corrected_allocation_options(spark):
    orders = spark.createDataFrame([_order(1)], ORDER_SCHEMA)
    items = spark.createDataFrame([(11, 1, 5, 2, 10.0, 60.0, 30.0), (12, 1, 6, 1, 25.0, 40.0, 40.0)],
                                  ITEM_SCHEMA)
    cust = spark.createDataFrame([(1, 7, D(2024, 3, 5))], CUST_SCHEMA)
    rows = {r.item_id: r for r in fact_sales(orders, items, cust, net_of_allocated_discount=True,
                                             proration_base="lines").collect()}
    assert (rows[11].discount, rows[12].discount) == (Decimal("6.00"), Decimal("4.00"))
    assert (rows[11].net_revenue, rows[12].net_revenue) == (Decimal("54.00"), Decimal("36.00"))


def test_buyers_only_tiling(spark):
    history = spark.createDataFrame(
        [(D(2024, 1, 31), i, days, orders, Decimal(profit), Decimal(profit))
         for i, days, orders, profit in [(1, 50, 1, "5"), (2, 40, 2, "4"), (3, 30, 1, "3"),
                                         (4, 20, 3, "2"), (5, 10, 1, "1"), (6, None, 0, "0")]],
        "month_end date, customer_id bigint, days_since_purchase int, orders bigint, "
        "profit decimal(18,2), revenue decimal(18,2)")
    scores = {r.customer_id: r for r in rfm_scores(history, buyers_only=True).collect()}
    assert [scores[i].score_r for i in range(1, 7)] == [1, 2, 3, 4, 5, 0]
    assert scores[6].score_total == 0


def test_first_session_by_time(spark):
    from shoplens.plans.attribution import first_sessions

    events = spark.createDataFrame(
        [(1, "9", 200, "c", "s", "m"), (1, "10", 100, "c", "s", "m"), (1, "10", 300, "c", "s", "m")],
        "user_id bigint, ga_session_id string, event_timestamp bigint, campaign string, source string, "
        "medium string")
    assert first_sessions(events).first().session_id == "10"
    assert first_sessions(events, order="time").first().session_id == "10"
    late = events.where("event_timestamp > 150")
    assert first_sessions(late, order="time").first().session_id == "9"


def test_recurring_as_repeat_buyers(spark):
    from shoplens.plans.stats import monthly_stats

    cust = spark.createDataFrame([(1, D(2024, 1, 3)), (2, D(2024, 2, 3))], "customer_id bigint, signup_date date")
    sales = spark.createDataFrame(
        [(1, 10, D(2024, 1, 5), Decimal("1.00"), Decimal("1.00")),
         (1, 11, D(2024, 2, 5), Decimal("1.00"), Decimal("1.00")),
         (2, 12, D(2024, 2, 6), Decimal("1.00"), Decimal("1.00"))],
        "customer_id bigint, order_id bigint, sale_date date, net_revenue decimal(18,2), profit decimal(18,2)")
    rows = {r.month_end: r for r in monthly_stats(cust, sales, D(2024, 1, 1), D(2024, 3, 31),
                                                  recurring="repeat_buyers").collect()}
    assert rows[D(2024, 1, 31)].recurring_customers is None
    assert rows[D(2024, 2, 29)].recurring_customers == 1
    default = {r.month_end: r for r in monthly_stats(cust, sales, D(2024, 1, 1), D(2024, 3, 31)).collect()}
    assert default[D(2024, 2, 29)].recurring_customers == 1 and default[D(2024, 1, 31)].recurring_customers == 0
    assert default[D(2024, 3, 31)].recurring_customers is None


def test_contract_file_loading(spark):
    import pytest as _pytest

    from shoplens.operators.contract import contract_from_json

    doc = {"esquema": [{"tabela": "t", "tolerancia_erros_percentual": 2, "campos": [
        {"nome": "id", "tipo": "INTEGER", "requerido": True, "pk": True, "aceita_zero": False,
         "aceita_negativo": False, "formato": None},
        {"nome": "uf", "tipo": "VARCHAR", "lista_validacao": "SP, RJ"},
        {"nome": "qty", "tipo": "FLOAT", "aceita_negativo": None}]}]}
    t = contract_from_json(doc)["t"]
    assert t.key == ("id",) and t.tolerance_pct == 2.0
    assert not t.field("id").allow_zero and t.field("qty").allow_negative
    raw = spark.createDataFrame([(1, "SP", -1.0), (2, "MG", 1.0), (0, "RJ", 1.0)], "id bigint, uf string, qty double")
    got = sorted((r.id, r.reject_reason) for r in tag_table(raw, t).collect())
    assert got == [(0, "zero:id"), (1, "OK"), (2, "domain:uf")]
    bad = {"esquema": [{"tabela": "t", "campos": [{"nome": "x", "requirido": True}]}]}
    with _pytest.raises(ValueError, match="requirido"):
        contract_from_json(bad)


def test_recurring_is_null_without_signups(spark):
    from shoplens.plans.stats import monthly_stats

    cust = spark.createDataFrame([(i, D(2024, 1, 3)) for i in (1, 2, 3)], "customer_id bigint, signup_date date")
    sales = spark.createDataFrame(
        [(i, 10 + i, D(2024, 2, 5), Decimal("1.00"), Decimal("1.00")) for i in (1, 2, 3)],
        "customer_id bigint, order_id bigint, sale_date date, net_revenue decimal(18,2), profit decimal(18,2)")
    feb = {r.month_end: r for r in monthly_stats(cust, sales, D(2024, 1, 1), D(2024, 2, 29)).collect()}[D(2024, 2, 29)]
    assert feb.active_customers == 3 and feb.new_customers is None and feb.recurring_customers is None


def test_churn_boundary_is_more_than_ninety_days(spark):
    from shoplens.plans.kpis import kpi_churn_retention

    history = spark.createDataFrame(
        [(D(2024, 5, 31), 1, 1, 90), (D(2024, 5, 31), 2, 1, 91), (D(2024, 5, 31), 3, 0, None)],
        "month_end date, customer_id bigint, orders bigint, days_since_purchase int")
    row = {r.month_end: r for r in kpi_churn_retention(history, D(2024, 5, 1), D(2024, 5, 31)).collect()}[D(2024, 5, 31)]
    assert (row.buyers, row.churned, row.churn_rate, row.retention_rate) == (2, 1, 0.5, 0.5)


def test_first_purchase_counts_cancelled_orders(spark):
    from shoplens.plans.dims import dim_customer

    customers = spark.createDataFrame(
        [(1, "Ana", None, "a@b.example", "F", D(1990, 1, 1), "X", "SP", D(2023, 12, 1))],
        "customer_id bigint, first_name string, last_name string, email string, gender string, "
        "birth_date date, city string, state string, signup_date date")
    orders = spark.createDataFrame([_order(1, day=dt.datetime(2024, 1, 9, 8), status="cancelled"),
                                    _order(2, day=dt.datetime(2024, 3, 2, 8))], ORDER_SCHEMA)
    touch = spark.createDataFrame([], "customer_id bigint, source string, medium string, action_id bigint")
    (row,) = dim_customer(customers, orders, touch).collect()
    assert row.first_purchase_date == D(2024, 1, 9) and row.name == "Ana " and row.traffic == "Other"
    (done,) = dim_customer(customers, orders, touch, completed_only=True).collect()
    assert done.first_purchase_date == D(2024, 3, 2)


def test_sketched_quartiles_stay_within_rank_bound(spark):
    from shoplens.operators.profiling import profile_numeric

    values = [float((i * 7919) % 1000) for i in range(5000)] + [None, None]
    df = spark.createDataFrame([(v,) for v in values], "x double")
    exact = profile_numeric(df, ["x"]).first()
    approx = profile_numeric(df, ["x"], exact=False, accuracy=100).first()
    data = sorted(v for v in values if v is not None)
    n = len(data)
    assert approx["count"] == exact["count"] == n
    for p, q in ((0.25, approx.q25), (0.5, approx.q50), (0.75, approx.q75)):
        ranks = [i for i, v in enumerate(data) if v == q]
        assert ranks and min(abs(r - p * n) for r in ranks) <= n / 100 + 1
