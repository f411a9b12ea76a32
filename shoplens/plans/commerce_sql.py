"""Reference SQL (DuckDB dialect) for the commerce operators."""

from __future__ import annotations

from shoplens.plans.gold_sql import cents_to_money, money4, rdiv, u4
from shoplens.plans.kpis_sql import with_gold

_PRICE_CENTS = rdiv(f"{u4('cost')} * {u4('markup')}", "1000000")

PRICE_ITEMS_ASOF_SQL = with_gold("""
pc AS (SELECT DISTINCT product_id, change_date, cost, markup FROM price_changes),
cat AS (SELECT product_id, min(cost) AS cost, min(markup) AS markup FROM products
        GROUP BY 1 HAVING count(*) = 1),
li AS (SELECT i.order_item_id, i.product_id, i.quantity, CAST(o.order_date AS DATE) AS order_day
       FROM silver_items i JOIN silver_orders o USING (order_id)),
px AS (SELECT li.*, pc.cost AS c1, pc.markup AS m1
       FROM li ASOF LEFT JOIN pc ON li.product_id = pc.product_id AND li.order_day >= pc.change_date),
pr AS (SELECT px.*, CASE WHEN c1 IS NOT NULL THEN c1 WHEN cat.cost IS NOT NULL THEN cat.cost ELSE 0 END AS cost,
              CASE WHEN c1 IS NOT NULL THEN m1 WHEN cat.cost IS NOT NULL THEN cat.markup ELSE 1 END AS markup
       FROM px LEFT JOIN cat USING (product_id))""", f"""
SELECT order_item_id, product_id, order_day,
       {money4(u4('cost'))} AS unit_cost,
       {cents_to_money(_PRICE_CENTS)} AS price,
       {cents_to_money(f"{_PRICE_CENTS} * quantity")} AS item_value
FROM pr""")

ORDER_TOTALS_SQL = with_gold(f"""
g AS (SELECT order_id, sum({u4('item_value')}) AS g4 FROM silver_items GROUP BY 1),
f AS (SELECT customer_id, min(order_date) AS first_at FROM silver_orders GROUP BY 1),
t AS (SELECT o.order_id, {rdiv('coalesce(g.g4, 0)', '100')} AS gross_c,
             coalesce(f.first_at < o.order_date, false) AS is_returning,
             CASE WHEN o.free_shipping <> 1 THEN {u4('coalesce(o.shipping_cost, 0)')} ELSE 0 END AS ship4
      FROM silver_orders o LEFT JOIN g USING (order_id) LEFT JOIN f USING (customer_id))""", f"""
SELECT order_id, {cents_to_money('gross_c')} AS gross, is_returning AS "returning",
       {cents_to_money(f"CASE WHEN is_returning THEN {rdiv('gross_c * 10', '100')} ELSE 0 END")} AS discount,
       {cents_to_money(rdiv(f"(gross_c - CASE WHEN is_returning THEN {rdiv('gross_c * 10', '100')} ELSE 0 END) * 100 + ship4", '100'))} AS net
FROM t""")

_REGIONS = ("('AC','N'),('AP','N'),('AM','N'),('PA','N'),('RO','N'),('RR','N'),('TO','N'),"
            "('AL','NE'),('BA','NE'),('CE','NE'),('MA','NE'),('PB','NE'),('PE','NE'),('PI','NE'),"
            "('RN','NE'),('SE','NE'),('DF','CO'),('GO','CO'),('MT','CO'),('MS','CO'),"
            "('ES','SE'),('MG','SE'),('RJ','SE'),('SP','SE'),('PR','S'),('RS','S'),('SC','S')")

SHIPPING_BY_REGION_SQL = with_gold(f"""
rg AS (SELECT * FROM (VALUES {_REGIONS}) v(state, region)),
mult AS (SELECT * FROM (VALUES ('N', 2.5), ('NE', 1.9), ('CO', 1.6), ('SE', 1.0), ('S', 1.3)) v(region, m))""", """
SELECT o.order_id, c.state, rg.region,
       CAST(coalesce(round(CAST(15.00 AS DECIMAL(10,2)) * CAST(mult.m AS DECIMAL(10,2)), 2), 0) AS DECIMAL(18,2)) AS shipping
FROM silver_orders o LEFT JOIN silver_customers c USING (customer_id)
LEFT JOIN rg USING (state) LEFT JOIN mult USING (region)""")

CAMPAIGN_DAILY_SHARE_SQL = with_gold("""
days AS (SELECT CAST(d AS DATE) AS day FROM range(DATE '2024-01-01', DATE '2026-01-01', INTERVAL 1 DAY) t(d)),
sh AS (SELECT action_id, campaign_id = 1 AS always_on, start_date, end_date,
              CASE WHEN campaign_id = 1 THEN budget / (SELECT sum(budget) FROM actions WHERE campaign_id = 1)
                   ELSE 0.05 END AS share
       FROM actions),
act AS (SELECT d.day, s.action_id, s.always_on, s.share FROM days d JOIN sh s
        ON s.always_on OR (d.day BETWEEN s.start_date AND s.end_date)),
adj AS (SELECT *, CASE WHEN always_on THEN share * (1 - least(1, coalesce(sum(share) FILTER (WHERE NOT always_on) OVER (PARTITION BY day), 0)))
                       ELSE share END AS s
        FROM act)""", """
SELECT day, action_id, s / sum(s) OVER (PARTITION BY day) AS share FROM adj""")

CAMPAIGN_CATALOG_SQL = """
WITH plan AS (SELECT DISTINCT a.action_id, a.campaign_id, a.source, a.objective, c.code
              FROM mkt_actions a JOIN mkt_campaigns c USING (campaign_id)),
n AS (SELECT *, row_number() OVER (ORDER BY campaign_id <> 1, action_id) AS new_action_id FROM plan),
codes AS (SELECT code, row_number() OVER (ORDER BY min(new_action_id)) + 1 AS new_campaign_id
          FROM n WHERE campaign_id <> 1 GROUP BY code)
SELECT n.new_action_id AS action_id,
       CASE WHEN n.campaign_id = 1 THEN 1 ELSE codes.new_campaign_id END AS campaign_id,
       n.code, upper(n.code || '-' || n.source || '-' || replace(n.objective, ' ', '')) AS action_code
FROM n LEFT JOIN codes USING (code)"""

BUDGET_ROLLUP_SQL = with_gold(f"""
sp AS (SELECT action_id, sum({u4('spend_amount')}) AS s4 FROM silver_spend GROUP BY 1),
ab AS (SELECT a.action_id, a.campaign_id, a.start_date, a.end_date,
              coalesce({rdiv('sp.s4 * 105', '10000')}, 0) AS b_c
       FROM actions a LEFT JOIN sp USING (action_id))""", f"""
SELECT c.campaign_id, {cents_to_money('coalesce(sum(ab.b_c), 0)')} AS budget,
       min(ab.start_date) AS start_date, max(ab.end_date) AS end_date
FROM campaigns c LEFT JOIN ab USING (campaign_id) GROUP BY c.campaign_id""")

STITCH_SESSION_IDENTITY_SQL = with_gold("""
b AS (SELECT e.ga_session_id, min(o.customer_id) AS user_id
      FROM silver_events e JOIN silver_orders o ON o.transaction_id = e.transaction_id
      WHERE e.event_name = 'purchase' AND e.ga_session_id IS NOT NULL GROUP BY 1)""", """
SELECT e.ga_session_id, e.event_name, e.event_timestamp, e.user_pseudo_id, b.user_id, c.state AS region
FROM silver_events e LEFT JOIN b USING (ga_session_id)
LEFT JOIN silver_customers c ON c.customer_id = b.user_id""")

ENRICH_UTM_SQL = with_gold("", """
SELECT o.order_id, o.action_code,
       CASE WHEN a.action_id IS NULL THEN 'direct' ELSE a.source END AS source,
       CASE WHEN a.action_id IS NULL THEN '(none)' ELSE a.medium END AS medium,
       CASE WHEN a.action_id IS NULL THEN 'BAU' ELSE c.code END AS campaign
FROM silver_orders o LEFT JOIN actions a ON a.action_code = o.action_code
LEFT JOIN campaigns c ON c.campaign_id = a.campaign_id""")
