"""Audits and profiles against their reference SQL, at sf0.01."""

import pytest

from shoplens import jobs
from shoplens.operators import audits_sql as A
from tests.oracle import diff, rows_of_spark, rows_of_sql

CASES = [
    ("audit_primary_key", jobs.audit_primary_key, A.AUDIT_PRIMARY_KEY_SQL),
    ("audit_foreign_keys", jobs.audit_foreign_keys, A.AUDIT_FOREIGN_KEYS_SQL),
    ("audit_nulls_blanks", jobs.audit_nulls_blanks, A.AUDIT_NULLS_BLANKS_SQL),
    ("audit_types", jobs.audit_types, A.AUDIT_TYPES_SQL),
    ("audit_unique", jobs.audit_unique, A.AUDIT_UNIQUE_SQL),
    ("audit_numeric", jobs.audit_numeric, A.AUDIT_NUMERIC_SQL),
    ("audit_regex", jobs.audit_regex, A.AUDIT_REGEX_SQL),
    ("audit_domain", jobs.audit_domain, A.AUDIT_DOMAIN_SQL),
    ("reconcile_order_totals", jobs.reconcile_order_totals, A.RECONCILE_ORDER_TOTALS_SQL),
    ("profile_numeric", jobs.profile_numeric, A.PROFILE_NUMERIC_SQL),
    ("profile_categorical", jobs.profile_categorical, A.PROFILE_CATEGORICAL_SQL),
    ("audit_sql_rule", jobs.audit_sql_rule, A.AUDIT_SQL_RULE_SQL),
]


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_reference_sql(spark, sf001, duck001, name, job, sql):
    got = rows_of_spark(job(spark, sf001))
    want = rows_of_sql(duck001, sql)
    assert got, f"{name} returned no rows"
    problem = diff(got, want)
    assert problem is None, f"{name}: {problem}"


def test_sql_rules_report(spark, sf001, duck001):
    got = {r.rule_name: (r.errors, r.status) for r in jobs.audit_sql_rule(spark, sf001).collect()}
    assert set(got) == {"delivered_before_shipped", "ordered_before_signup"}
    for errors, status in got.values():
        assert status == ("approved" if errors == 0 else "divergent")


def test_audit_report_covers_every_table(spark, sf001, duck001):
    rows = jobs.audit_report(spark, sf001).collect()
    tables = {r.table_name for r in rows}
    assert {"shop_orders", "order_items", "customers", "ga_events", "mkt_spend"} <= tables
    fk = {(r.table_name, r.column_name): r.errors for r in rows if r.rule == "foreign_key"}
    orphans = duck001.execute(
        "SELECT count(*) FROM order_items WHERE product_id IS NOT NULL "
        "AND product_id NOT IN (SELECT product_id FROM products)").fetchone()[0]
    assert fk.get(("order_items", "product_id"), 0) == orphans


def test_audit_schema_ok(spark, sf001):
    rows = {r.table_name: r for r in jobs.audit_schema(spark, sf001).collect()}
    assert rows["shop_orders"].status == "OK"
    assert rows["ga_events"].extra == ["load_file"]
    assert rows["ga_events"].status == "divergent"
