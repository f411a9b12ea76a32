r"""Reference SQL (DuckDB dialect) for the audits and profiles of raw tables."""

from __future__ import annotations

from shoplens.operators.quality_sql import STATE_CODES_LIST, ts_text


def _verdicts(rows: str) -> str:
    """From rows (t, c, r, e): violated rules, or one approved row per table."""
    return f"""WITH r AS ({rows})
SELECT t AS table_name, c AS column_name, r AS rule, CAST(e AS BIGINT) AS errors FROM r WHERE e > 0
UNION ALL
SELECT t, NULL, 'approved', 0 FROM r GROUP BY t HAVING max(e) = 0"""


def _dups(table: str, key: str, label: str, rule: str, ignore_nulls: bool = False) -> str:
    where = f"WHERE {key} IS NOT NULL" if ignore_nulls else ""
    return (f"SELECT '{table}' AS t, '{label}' AS c, '{rule}' AS r, coalesce(sum(n), 0) AS e "
            f"FROM (SELECT count(*) AS n FROM {table} {where} GROUP BY {key} HAVING count(*) > 1)")


_PK = [("shop_orders", "order_id"), ("order_items", "order_item_id"), ("customers", "customer_id"),
       ("products", "product_id"), ("categories", "category_id"),
       ("sub_categories", "sub_category_id"), ("mkt_campaigns", "campaign_id"),
       ("mkt_actions", "action_id")]

AUDIT_PRIMARY_KEY_SQL = _verdicts(" UNION ALL ".join(
    [_dups(t, k, k, "primary_key") for t, k in _PK]
    + [_dups("mkt_spend", "date, action_id", "date, action_id", "primary_key")]))

_FK = [("sub_categories", "category_id", "categories", "category_id"),
       ("products", "sub_category_id", "sub_categories", "sub_category_id"),
       ("shop_orders", "customer_id", "customers", "customer_id"),
       ("order_items", "order_id", "shop_orders", "order_id"),
       ("order_items", "product_id", "products", "product_id"),
       ("mkt_spend", "action_id", "mkt_actions", "action_id"),
       ("mkt_actions", "campaign_id", "mkt_campaigns", "campaign_id")]

AUDIT_FOREIGN_KEYS_SQL = " UNION ALL ".join(
    f"""SELECT '{c}' AS child_table, '{cc}' AS child_column, '{p}' AS parent_table, '{pc}' AS parent_column,
  (SELECT count(*) FROM {c} WHERE {cc} IS NOT NULL AND {cc} NOT IN (SELECT {pc} FROM {p} WHERE {pc} IS NOT NULL)) AS orphan_rows,
  (SELECT count(*) FROM (SELECT {pc} FROM {p} WHERE {pc} IS NOT NULL GROUP BY 1 HAVING count(*) > 1)) AS duplicated_parent_keys"""
    for c, cc, p, pc in _FK)

_REQUIRED_CUSTOMER = ["customer_id", "first_name", "email", "gender", "birth_date", "city", "state",
                      "signup_date"]
AUDIT_NULLS_BLANKS_SQL = _verdicts(" UNION ALL ".join(
    [f"SELECT 'customers' t, '{c}' c, 'null' r, count(*) FILTER (WHERE {c} IS NULL) e FROM customers"
     for c in _REQUIRED_CUSTOMER]
    + [rf"SELECT 'customers', '{c}', 'blank', count(*) FILTER (WHERE {c} IS NOT NULL AND "
       rf"regexp_replace({c}, '^[\s\p{{Z}}]+|[\s\p{{Z}}]+$', '', 'g') = '') FROM customers"
       for c in ("first_name", "email", "city", "state")]))

_TS_OK = (r"(regexp_full_match({c}, '\d{{4}}-\d{{2}}-\d{{2}}') AND try_strptime({c}, '%Y-%m-%d') IS NOT NULL) OR "
          r"(regexp_full_match({c}, '\d{{4}}-\d{{2}}-\d{{2}}[ T]\d{{2}}:\d{{2}}:\d{{2}}') AND "
          r"try_strptime(replace({c}, 'T', ' '), '%Y-%m-%d %H:%M:%S') IS NOT NULL)")
AUDIT_TYPES_SQL = _verdicts(" UNION ALL ".join(
    f"SELECT 'shop_orders' t, '{c}' c, 'type' r, count(*) FILTER (WHERE {c} IS NOT NULL AND NOT ({_TS_OK.format(c=c)})) e FROM shop_orders"
    for c in ("order_date", "shipped_date", "delivery_date")))

AUDIT_UNIQUE_SQL = _verdicts(
    _dups("customers", "customer_id", "customer_id", "unique", True) + " UNION ALL "
    + _dups("products", "name", "name", "unique", True))

_ITEM_COLS = ["order_item_id", "order_id", "product_id", "quantity", "unit_cost", "item_value", "price"]
AUDIT_NUMERIC_SQL = _verdicts(" UNION ALL ".join(
    f"SELECT 'order_items' t, '{c}' c, 'zero' r, count(*) FILTER (WHERE {c} = 0) e FROM order_items "
    f"UNION ALL SELECT 'order_items', '{c}', 'negative', count(*) FILTER (WHERE {c} < 0) FROM order_items"
    for c in _ITEM_COLS))

AUDIT_REGEX_SQL = _verdicts(
    r"SELECT 'customers' t, 'email' c, 'pattern' r, count(*) FILTER (WHERE email IS NOT NULL AND NOT "
    r"regexp_full_match(email, '[\p{L}0-9._%+-]+@[\p{L}0-9.-]+\.[\p{L}]{2,}')) e FROM customers")

AUDIT_DOMAIN_SQL = _verdicts(
    f"SELECT 'customers' t, 'state' c, 'domain' r, count(*) FILTER (WHERE state IS NOT NULL AND "
    f"state NOT IN ({STATE_CODES_LIST})) e FROM customers")

RECONCILE_ORDER_TOTALS_SQL = r"""
WITH l AS (SELECT order_id, sum(CAST(price AS DECIMAL(20,4)) * quantity) AS lines_total
           FROM order_items GROUP BY 1)
SELECT count(*) AS orders_checked,
       count(*) FILTER (WHERE round(CAST(o.gross_amount AS DECIMAL(20,4)), 2)
                              IS DISTINCT FROM round(l.lines_total - CAST(o.discount AS DECIMAL(20,4)), 2)) AS mismatched
FROM shop_orders o JOIN l USING (order_id)
WHERE upper(regexp_replace(o.order_status, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g')) = 'COMPLETED'"""

PROFILE_NUMERIC_SQL = " UNION ALL ".join(
    f"""SELECT '{c}' AS column_name, count({c}) AS count, avg({c}) AS mean, stddev_samp({c}) AS std,
  CAST(min({c}) AS DOUBLE) AS min, quantile_cont({c}, 0.25) AS q25, quantile_cont({c}, 0.5) AS q50,
  quantile_cont({c}, 0.75) AS q75, CAST(max({c}) AS DOUBLE) AS max FROM order_items"""
    for c in _ITEM_COLS)

_TEXT_ORDER_COLS = ["order_date", "shipped_date", "delivery_date", "order_status", "payment_method",
                    "transaction_id", "action_code"]
PROFILE_CATEGORICAL_SQL = " UNION ALL ".join(
    f"""SELECT '{c}' AS column_name, count({c}) AS count, count(DISTINCT {c}) AS distinct,
  (SELECT v FROM (SELECT {c} AS v, count(*) AS n FROM shop_orders WHERE {c} IS NOT NULL GROUP BY 1)
   ORDER BY n DESC, v LIMIT 1) AS top,
  (SELECT max(n) FROM (SELECT count(*) AS n FROM shop_orders WHERE {c} IS NOT NULL GROUP BY {c})) AS freq
FROM shop_orders""" for c in _TEXT_ORDER_COLS)

AUDIT_SQL_RULE_SQL = f"""
WITH o AS (SELECT customer_id, {ts_text('order_date')} AS od, {ts_text('shipped_date')} AS sd,
                  {ts_text('delivery_date')} AS dd FROM shop_orders),
c AS (SELECT customer_id, {ts_text('signup_date')} AS su FROM customers),
r AS (SELECT 'delivered_before_shipped' AS rule_name, (SELECT count(*) FROM o WHERE dd < sd) AS errors
      UNION ALL
      SELECT 'ordered_before_signup',
             (SELECT count(*) FROM o JOIN c USING (customer_id) WHERE CAST(CAST(od AS DATE) AS TIMESTAMP) < su))
SELECT rule_name, errors, CASE WHEN errors = 0 THEN 'approved' ELSE 'divergent' END AS status FROM r"""
