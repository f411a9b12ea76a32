r"""Reference SQL (DuckDB dialect) for the quality gate and the silver layer.

These queries restate the cleaning and tagging rules independently of the
Spark code, over the raw tables registered as views under their own names.
They serve as test oracles; the production path is `shoplens.operators.quality`.
"""

from __future__ import annotations


def clean(col: str) -> str:
    """Trim white space (Unicode spaces too); empty text becomes NULL."""
    return rf"NULLIF(regexp_replace(CAST({col} AS VARCHAR), '^[\s\p{{Z}}]+|[\s\p{{Z}}]+$', '', 'g'), '')"


def ts_text(col: str) -> str:
    """yyyy-MM-dd[( |T)HH:mm:ss] text as a timestamp, else NULL."""
    t = clean(col)
    return (rf"CASE WHEN regexp_full_match({t}, '\d{{4}}-\d{{2}}-\d{{2}}') "
            rf"THEN try_strptime({t}, '%Y-%m-%d') "
            rf"WHEN regexp_full_match({t}, '\d{{4}}-\d{{2}}-\d{{2}}[ T]\d{{2}}:\d{{2}}:\d{{2}}') "
            rf"THEN try_strptime(replace({t}, 'T', ' '), '%Y-%m-%d %H:%M:%S') END")


def date_text(col: str) -> str:
    """yyyy-MM-dd text as a date, else NULL."""
    t = clean(col)
    return (rf"CASE WHEN regexp_full_match({t}, '\d{{4}}-\d{{2}}-\d{{2}}') "
            rf"THEN CAST(try_strptime({t}, '%Y-%m-%d') AS DATE) END")


STATE_CODES_LIST = ("'AC','AL','AP','AM','BA','CE','DF','ES','GO','MA','MT','MS','MG','PA',"
              "'PB','PR','PE','PI','RJ','RN','RS','RO','RR','SC','SP','SE','TO'")

ORDERS_TAGGED_CTE = f"""
orders_clean AS (
  SELECT order_id, customer_id,
         {ts_text('order_date')} AS order_date,
         {ts_text('shipped_date')} AS shipped_date,
         {ts_text('delivery_date')} AS delivery_date,
         {clean('order_status')} AS order_status,
         {clean('payment_method')} AS payment_method,
         {clean('transaction_id')} AS transaction_id,
         {clean('action_code')} AS action_code,
         free_shipping, shipping_cost, discount, net_amount, gross_amount
  FROM shop_orders),
orders_tagged AS (
  SELECT *, CASE
    WHEN count(*) OVER (PARTITION BY order_id) > 1 THEN 'duplicate_key'
    WHEN order_id IS NULL THEN 'required:order_id'
    WHEN order_id = 0 THEN 'zero:order_id'
    WHEN order_id < 0 THEN 'negative:order_id'
    WHEN customer_id IS NULL THEN 'required:customer_id'
    WHEN customer_id = 0 THEN 'zero:customer_id'
    WHEN customer_id < 0 THEN 'negative:customer_id'
    WHEN order_date IS NULL THEN 'required:order_date'
    WHEN order_status IS NULL THEN 'required:order_status'
    WHEN action_code IS NULL THEN 'required:action_code'
    WHEN free_shipping IS NULL THEN 'required:free_shipping'
    WHEN free_shipping < 0 THEN 'negative:free_shipping'
    WHEN discount IS NULL THEN 'required:discount'
    WHEN discount < 0 THEN 'negative:discount'
    WHEN net_amount IS NULL THEN 'required:net_amount'
    WHEN net_amount = 0 THEN 'zero:net_amount'
    WHEN net_amount < 0 THEN 'negative:net_amount'
    WHEN gross_amount IS NULL THEN 'required:gross_amount'
    WHEN gross_amount = 0 THEN 'zero:gross_amount'
    WHEN gross_amount < 0 THEN 'negative:gross_amount'
    ELSE 'OK' END AS reject_reason
  FROM orders_clean),
silver_orders AS (SELECT * EXCLUDE (reject_reason) FROM orders_tagged WHERE reject_reason = 'OK')"""


def _positive_checks(cols, required_except=()):
    out = []
    for c in cols:
        if c not in required_except:
            out.append(f"WHEN {c} IS NULL THEN 'required:{c}'")
        out.append(f"WHEN {c} = 0 THEN 'zero:{c}'")
        out.append(f"WHEN {c} < 0 THEN 'negative:{c}'")
    return "\n    ".join(out)


ITEMS_TAGGED_CTE = f"""
items_tagged AS (
  SELECT order_item_id, order_id, product_id, quantity, unit_cost, item_value, price, CASE
    WHEN count(*) OVER (PARTITION BY order_item_id) > 1 THEN 'duplicate_key'
    {_positive_checks(['order_item_id', 'order_id', 'product_id', 'quantity', 'unit_cost', 'item_value', 'price'], ('product_id',))}
    ELSE 'OK' END AS reject_reason
  FROM order_items),
silver_items AS (SELECT * EXCLUDE (reject_reason) FROM items_tagged WHERE reject_reason = 'OK')"""

CUSTOMERS_TAGGED_CTE = rf"""
customers_clean AS (
  SELECT customer_id, {clean('first_name')} AS first_name, {clean('last_name')} AS last_name,
         {clean('email')} AS email, {clean('gender')} AS gender,
         {date_text('birth_date')} AS birth_date, {clean('city')} AS city,
         {clean('state')} AS state, {date_text('signup_date')} AS signup_date
  FROM customers),
customers_tagged AS (
  SELECT *, CASE
    WHEN count(*) OVER (PARTITION BY customer_id) > 1 THEN 'duplicate_key'
    WHEN customer_id IS NULL THEN 'required:customer_id'
    WHEN first_name IS NULL THEN 'required:first_name'
    WHEN email IS NULL THEN 'required:email'
    WHEN NOT regexp_full_match(email, '[\p{{L}}0-9._%+-]+@[\p{{L}}0-9.-]+\.[\p{{L}}]{{2,}}') THEN 'pattern:email'
    WHEN gender IS NULL THEN 'required:gender'
    WHEN birth_date IS NULL THEN 'required:birth_date'
    WHEN city IS NULL THEN 'required:city'
    WHEN state IS NULL THEN 'required:state'
    WHEN state NOT IN ({STATE_CODES_LIST}) THEN 'domain:state'
    WHEN signup_date IS NULL THEN 'required:signup_date'
    ELSE 'OK' END AS reject_reason
  FROM customers_clean),
silver_customers AS (SELECT * EXCLUDE (reject_reason) FROM customers_tagged WHERE reject_reason = 'OK')"""

EVENTS_TAGGED_CTE = f"""
events_clean AS (
  SELECT {clean('event_name')} AS event_name, {date_text('event_date')} AS event_date,
         event_timestamp, user_id, {clean('user_pseudo_id')} AS user_pseudo_id,
         {clean('region')} AS region, {clean('ga_session_id')} AS ga_session_id,
         {clean('product_id')} AS product_id, {clean('page_location')} AS page_location,
         {clean('source')} AS source, {clean('medium')} AS medium, {clean('campaign')} AS campaign,
         campaign_id, {clean('transaction_id')} AS transaction_id
  FROM ga_events),
events_tagged AS (
  SELECT *, CASE
    WHEN event_date IS NULL THEN 'required:event_date'
    WHEN campaign_id = 0 THEN 'zero:campaign_id'
    WHEN campaign_id < 0 THEN 'negative:campaign_id'
    ELSE 'OK' END AS reject_reason
  FROM events_clean),
silver_events AS (SELECT * EXCLUDE (reject_reason) FROM events_tagged WHERE reject_reason = 'OK')"""

SPEND_TAGGED_CTE = f"""
spend_clean AS (
  SELECT {date_text('date')} AS date, action_id, spend_amount, clicks, impressions FROM mkt_spend),
spend_tagged AS (
  SELECT *, CASE
    WHEN count(*) OVER (PARTITION BY date, action_id) > 1 THEN 'duplicate_key'
    WHEN date IS NULL THEN 'required:date'
    WHEN action_id IS NULL THEN 'required:action_id'
    WHEN action_id = 0 THEN 'zero:action_id'
    WHEN action_id < 0 THEN 'negative:action_id'
    WHEN spend_amount IS NULL THEN 'required:spend_amount'
    WHEN spend_amount < 0 THEN 'negative:spend_amount'
    ELSE 'OK' END AS reject_reason
  FROM spend_clean),
silver_spend AS (SELECT * EXCLUDE (reject_reason) FROM spend_tagged WHERE reject_reason = 'OK')"""

ACTIONS_CLEAN_CTE = f"""
actions_clean AS (
  SELECT action_id, campaign_id, {clean('action_code')} AS action_code,
         {clean('objective')} AS objective, {clean('source')} AS source, {clean('medium')} AS medium,
         {date_text('start_date')} AS start_date, {date_text('end_date')} AS end_date, budget
  FROM mkt_actions),
actions_tagged AS (
  SELECT *, CASE
    WHEN count(*) OVER (PARTITION BY action_id) > 1 THEN 'duplicate_key'
    WHEN action_id IS NULL THEN 'required:action_id'
    WHEN action_id = 0 THEN 'zero:action_id'
    WHEN action_id < 0 THEN 'negative:action_id'
    WHEN campaign_id IS NULL THEN 'required:campaign_id'
    WHEN campaign_id = 0 THEN 'zero:campaign_id'
    WHEN campaign_id < 0 THEN 'negative:campaign_id'
    WHEN action_code IS NULL THEN 'required:action_code'
    WHEN objective IS NULL THEN 'required:objective'
    ELSE 'OK' END AS reject_reason
  FROM actions_clean),
actions AS (SELECT * EXCLUDE (reject_reason) FROM actions_tagged
            WHERE action_id IN (SELECT action_id FROM mkt_actions GROUP BY 1 HAVING count(*) = 1)),
campaigns AS (
  SELECT campaign_id, {clean('name')} AS name, {clean('code')} AS code,
         {clean('description')} AS description, {date_text('start_date')} AS start_date,
         {date_text('end_date')} AS end_date, budget
  FROM mkt_campaigns)"""

PRODUCTS_TAGGED_CTE = f"""
products_clean AS (
  SELECT product_id, {clean('name')} AS name, {clean('sku')} AS sku, sub_category_id,
         {clean('brand')} AS brand, cost, markup FROM products),
products_tagged AS (
  SELECT *, CASE
    WHEN count(*) OVER (PARTITION BY product_id) > 1 THEN 'duplicate_key'
    WHEN product_id IS NULL THEN 'required:product_id'
    WHEN product_id = 0 THEN 'zero:product_id'
    WHEN product_id < 0 THEN 'negative:product_id'
    WHEN name IS NULL THEN 'required:name'
    {_positive_checks(['sub_category_id', 'cost', 'markup'])}
    ELSE 'OK' END AS reject_reason
  FROM products_clean)"""

SILVER_CTES = ",".join([ORDERS_TAGGED_CTE, ITEMS_TAGGED_CTE, CUSTOMERS_TAGGED_CTE,
                        EVENTS_TAGGED_CTE, SPEND_TAGGED_CTE, ACTIONS_CLEAN_CTE])

QUALITY_GATE_ORDERS_SQL = f"WITH {ORDERS_TAGGED_CTE} SELECT * FROM orders_tagged"
QUALITY_GATE_ORDER_ITEMS_SQL = f"WITH {ITEMS_TAGGED_CTE} SELECT * FROM items_tagged"
QUALITY_GATE_CUSTOMERS_SQL = f"WITH {CUSTOMERS_TAGGED_CTE} SELECT * FROM customers_tagged"
QUALITY_GATE_CLICKSTREAM_SQL = f"WITH {EVENTS_TAGGED_CTE} SELECT * FROM events_tagged"
QUALITY_GATE_MARKETING_SPEND_SQL = f"WITH {SPEND_TAGGED_CTE} SELECT * FROM spend_tagged"
QUALITY_GATE_MARKETING_ACTIONS_SQL = f"WITH {ACTIONS_CLEAN_CTE} SELECT * FROM actions_tagged"
QUALITY_GATE_PRODUCTS_SQL = f"WITH {PRODUCTS_TAGGED_CTE} SELECT * FROM products_tagged"


def _log_row(name: str, tagged: str, tolerance: int) -> str:
    return f"""SELECT '{name}' AS table_name, count(*) AS rows_read,
      count(*) FILTER (WHERE reject_reason = 'OK') AS rows_kept,
      count(*) FILTER (WHERE reject_reason <> 'OK') AS rows_quarantined,
      CASE WHEN count(*) = 0 THEN 0.0 ELSE round(100.0 * count(*) FILTER (WHERE reject_reason <> 'OK') / count(*), 2) END AS reject_pct,
      CASE WHEN 100 * count(*) FILTER (WHERE reject_reason <> 'OK') > {tolerance} * count(*) THEN 'critical'
           WHEN count(*) FILTER (WHERE reject_reason <> 'OK') > 0 THEN 'warnings' ELSE 'clean' END AS status
    FROM {tagged}"""


QUALITY_LOG_SQL = (f"WITH {ORDERS_TAGGED_CTE}, {ITEMS_TAGGED_CTE}, {CUSTOMERS_TAGGED_CTE}, "
                   f"{EVENTS_TAGGED_CTE}, {SPEND_TAGGED_CTE} "
                   + " UNION ALL ".join([
                       _log_row("shop_orders", "orders_tagged", 0),
                       _log_row("order_items", "items_tagged", 0),
                       _log_row("customers", "customers_tagged", 0),
                       _log_row("ga_events", "events_tagged", 5),
                       _log_row("mkt_spend", "spend_tagged", 2)]))


def _replayed(table: str, prefix: str, source: str, ctes: str) -> str:
    """Old and new reasons of a table's quarantined rows when copies count once: the
    same cleaning and tagging, read from distinct cleaned rows."""
    again = ctes.replace(f"{prefix}_clean AS (", "c_clean AS (").replace(f"{prefix}_tagged", "c_tagged").replace(
        f"silver_{prefix}", "c_silver").replace(f"FROM {source})", f"FROM (SELECT DISTINCT * FROM {source.replace(f'{prefix}_clean', 'c_clean')}))")
    row = "hash(*COLUMNS(* EXCLUDE (reject_reason))) AS row_hash, reject_reason"
    return f"""SELECT * FROM (WITH {ctes}, {again},
      b AS (SELECT {row} FROM {prefix}_tagged WHERE reject_reason <> 'OK'),
      a AS (SELECT {row} FROM c_tagged)
      SELECT '{table}' AS table_name, b.reject_reason AS old_reason, a.reject_reason AS new_reason, count(*) AS rows_before,
             count(DISTINCT row_hash) AS rows_after
      FROM b JOIN a USING (row_hash) GROUP BY 1, 2, 3)"""


REPLAY_QUARANTINE_SQL = " UNION ALL ".join([
    _replayed("customers", "customers", "customers_clean", CUSTOMERS_TAGGED_CTE), _replayed("shop_orders", "orders", "orders_clean", ORDERS_TAGGED_CTE),
    _replayed("order_items", "items", "order_items", ITEMS_TAGGED_CTE)])
