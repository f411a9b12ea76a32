r"""Reference SQL (DuckDB dialect) for the ingestion and export jobs."""

from __future__ import annotations

from shoplens.operators.quality_sql import clean, ts_text
from shoplens.plans.gold_sql import GOLD_CTES

EXTRACT_SINCE_CUTOFF_SQL = f"""
WITH o AS (SELECT order_id, {ts_text('order_date')} AS order_ts FROM shop_orders),
l AS (SELECT order_id, count(*) AS lines FROM order_items GROUP BY 1)
SELECT o.order_id, o.order_ts, coalesce(l.lines, 0) AS lines
FROM o LEFT JOIN l USING (order_id) WHERE o.order_ts >= TIMESTAMP '2024-01-01 00:00:00'"""

INGEST_ERP_EXTRACT_SQL = f"""
WITH o AS (SELECT * FROM shop_orders WHERE {ts_text('order_date')} >= TIMESTAMP '2024-01-01 00:00:00')
SELECT 'customers' AS table_name, 'ok' AS status, count(*) AS rows FROM customers
UNION ALL SELECT 'products', 'ok', count(*) FROM products
UNION ALL SELECT 'sub_categories', 'ok', count(*) FROM sub_categories
UNION ALL SELECT 'categories', 'ok', count(*) FROM categories
UNION ALL SELECT 'shop_orders', 'ok', count(*) FROM o
UNION ALL SELECT 'order_items', 'ok', count(*) FROM order_items WHERE order_id IN (SELECT order_id FROM o)"""

_DATE_OK = rf"""CASE WHEN regexp_full_match({clean('event_date')}, '\d{{4}}-\d{{2}}-\d{{2}}')
  THEN CAST(try_strptime({clean('event_date')}, '%Y-%m-%d') AS DATE) END"""

INGEST_MANIFEST_SQL = rf"""
WITH e AS (SELECT load_file, {_DATE_OK} AS d,
                  CAST(try_strptime(regexp_extract(load_file, 'ga_export_(\d{{8}})', 1), '%Y%m%d') AS DATE) AS fd
           FROM ga_events)
SELECT load_file, count(*) AS rows, count(*) FILTER (WHERE d IS NULL) AS bad_date_rows,
       min(d) AS first_event_date, max(d) AS last_event_date,
       count(*) FILTER (WHERE d < fd) AS late_rows
FROM e GROUP BY 1"""

NORMALIZE_LOCALE_SQL = rf"""
WITH t AS (SELECT *, regexp_replace(order_date, '^[\s\p{{Z}}]+|[\s\p{{Z}}]+$', '', 'g') AS od FROM shop_orders)
SELECT order_id,
  coalesce({ts_text('od')},
           CASE WHEN regexp_full_match(od, '\d{{2}}/\d{{2}}/\d{{4}}( \d{{2}}:\d{{2}})?')
                THEN coalesce(try_strptime(od, '%d/%m/%Y %H:%M'), try_strptime(od, '%d/%m/%Y')) END) AS order_ts,
  lower(regexp_replace(order_status, '^[\s\p{{Z}}]+|[\s\p{{Z}}]+$', '', 'g')) AS status,
  upper({clean('action_code')}) AS action_code,
  coalesce(upper(regexp_replace(CAST(free_shipping AS VARCHAR), '^[\s\p{{Z}}]+|[\s\p{{Z}}]+$', '', 'g'))
           IN ('SIM', 'S', 'TRUE', '1'), false) AS free_shipping_flag
FROM t"""

INGEST_MARKETING_API_SQL = """
WITH p AS (SELECT endpoint, page, arg_max(body, fetched_at) AS body FROM api_pages GROUP BY 1, 2),
j AS (SELECT endpoint, page, CAST(json_extract(body, '$.metadata.total_paginas') AS BIGINT) AS total,
             CAST(json_extract(body, '$.metadata.tem_proxima_pagina') AS BOOLEAN) AS has_next,
             json_array_length(json_extract(body, '$.data')) AS n FROM p)
SELECT endpoint, count(*) AS pages, sum(n) AS rows,
       count(*) = max(total) AND NOT arg_max(has_next, page) AS complete
FROM j GROUP BY 1"""

EXPORT_JSONL_SQL = "SELECT * FROM shop_orders"

EXPORT_RELATIONAL_SQL = f"""WITH {GOLD_CTES}
SELECT order_id, item_id, product_id, customer_id, sale_date, ship_date, delivery_date, status,
       transaction_id, action_id, quantity, CAST(unit_cost AS DOUBLE) AS unit_cost,
       CAST(price AS DOUBLE) AS price, CAST(discount AS DOUBLE) AS discount,
       CAST(gross_revenue AS DOUBLE) AS gross_revenue, CAST(cost AS DOUBLE) AS cost,
       CAST(net_revenue AS DOUBLE) AS net_revenue, CAST(company_shipping AS DOUBLE) AS company_shipping,
       CAST(customer_shipping AS DOUBLE) AS customer_shipping, CAST(profit AS DOUBLE) AS profit,
       days_since_first_purchase
FROM fact_sales"""

SINK_PARQUET_SQL = f"""
WITH ev AS (SELECT *, {_DATE_OK} AS d FROM ga_events)
SELECT load_file, count(*) AS rows, min(event_timestamp) AS min_ts, max(event_timestamp) AS max_ts
FROM ev WHERE d IS NOT NULL AND (campaign_id IS NULL OR campaign_id > 0) GROUP BY 1"""

LOAD_CONTRACT_TABLES_SQL = " UNION ALL ".join(
    f"SELECT '{t}' AS table_name, true AS found, count(*) AS rows FROM {t}"
    for t in ("categories", "sub_categories", "products", "customers", "shop_orders", "order_items",
              "mkt_campaigns", "mkt_actions", "mkt_spend", "ga_events"))



# Pages are asked for until one says that there is no next one; the first page that
# is missing or bad fails its read.
LIVE_MARKETING_API_SQL = """
WITH e AS (SELECT DISTINCT recording, endpoint FROM (SELECT DISTINCT recording FROM api_responses), (VALUES ('campaigns'), ('actions'), ('spend')) n(endpoint)),
v AS (SELECT recording, endpoint, page, status, CASE WHEN json_valid(body) THEN body END AS body FROM api_responses),
r AS (SELECT recording, endpoint, page, body, coalesce(status = 200 AND json_type(body, '$.metadata.tem_proxima_pagina') = 'BOOLEAN'
                                                       AND json_type(body, '$.data') = 'ARRAY', false) AS good FROM v),
g AS (SELECT *, CASE WHEN good THEN json_extract_string(body, '$.metadata.tem_proxima_pagina') = 'false' END AS final FROM r),
stop AS (SELECT e.*, coalesce((SELECT min(page) FROM g WHERE g.recording = e.recording AND g.endpoint = e.endpoint AND final), 1000000) AS last FROM e),
k AS (SELECT s.recording, s.endpoint, s.last,
             (SELECT count(*) FROM g WHERE g.recording = s.recording AND g.endpoint = s.endpoint AND page <= s.last AND good) = s.last AS complete FROM stop s),
d AS (SELECT g.recording, g.endpoint, unnest(CAST(json_extract(body, '$.data[*]') AS JSON[])) AS item
      FROM g JOIN k ON k.recording = g.recording AND k.endpoint = g.endpoint AND complete AND page <= last)
SELECT k.recording, k.endpoint, CASE WHEN complete THEN 'success' ELSE 'error' END AS status, CASE WHEN complete THEN last END AS pages,
       CASE WHEN complete THEN (SELECT count(*) FROM d WHERE d.recording = k.recording AND d.endpoint = k.endpoint) END AS rows,
       CASE WHEN complete THEN (SELECT coalesce(sum(CAST(item ->> CASE k.endpoint WHEN 'spend' THEN '$.spend_amount' ELSE '$.budget' END AS DOUBLE)), 0)
                                FROM d WHERE d.recording = k.recording AND d.endpoint = k.endpoint) END AS amount
FROM k"""
