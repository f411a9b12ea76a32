"""Reference SQL (DuckDB dialect) for retention, browsing and profit analyses.

Each restates its result from the gold reference tables in the plainest form.
"""

from __future__ import annotations

from shoplens.operators.quality_sql import PRODUCTS_TAGGED_CTE
from shoplens.plans.gold_sql import DIM_PRODUCT_SQL
from shoplens.plans.kpis_sql import with_gold

RFM_SEGMENT_MOVES_SQL = with_gold("""
m AS (SELECT b.month_end, a.segment AS from_segment, b.segment AS to_segment, b.revenue
      FROM rfm_segments b LEFT JOIN rfm_segments a
        ON a.customer_id = b.customer_id AND a.month_end = last_day(b.month_end - INTERVAL 40 DAY)
      WHERE b.month_end > DATE '2024-01-31'),
k AS (SELECT month_end, from_segment, to_segment, count(*) AS customers, sum(revenue) AS revenue FROM m GROUP BY ALL)""", """
SELECT month_end, from_segment, to_segment, customers,
       customers / sum(customers) OVER (PARTITION BY month_end, from_segment) AS share, CAST(revenue AS DECIMAL(18,2)) AS revenue
FROM k""")

REPURCHASE_TIMING_SQL = with_gold("""
d AS (SELECT DISTINCT customer_id, sale_date FROM fact_sales WHERE customer_id IS NOT NULL),
n AS (SELECT *, row_number() OVER (PARTITION BY customer_id ORDER BY sale_date) AS i,
             lead(sale_date) OVER (PARTITION BY customer_id ORDER BY sale_date) AS after FROM d),
w AS (SELECT CAST(least(i, 3) AS INTEGER) AS purchase, after IS NOT NULL AS ended,
             CAST(coalesce(after, (SELECT max(sale_date) FROM d)) - sale_date AS INTEGER) AS days FROM n),
r AS (SELECT purchase, days, count(*) AS repurchases FROM w WHERE ended GROUP BY 1, 2),
s AS (SELECT r.purchase, r.days, count(*) AS waiting, any_value(repurchases) AS repurchases
      FROM r JOIN w ON w.purchase = r.purchase AND w.days >= r.days GROUP BY 1, 2)""", """
SELECT purchase, days, waiting, repurchases,
       1 - (SELECT product(1 - t.repurchases / t.waiting) FROM s t WHERE t.purchase = s.purchase AND t.days <= s.days) AS returned_share
FROM s""")

CHANNEL_CUSTOMER_VALUE_SQL = with_gold("""
f AS (SELECT customer_id, min(sale_date) AS day FROM fact_sales WHERE customer_id IS NOT NULL GROUP BY 1),
y AS (SELECT s.customer_id, max(a.source) AS channel, count(DISTINCT s.order_id) AS orders, coalesce(sum(net_revenue), 0) AS revenue,
             coalesce(sum(profit), 0) AS profit
      FROM fact_sales s JOIN f USING (customer_id) LEFT JOIN actions a ON a.action_id = s.action_id
      WHERE f.day BETWEEN DATE '2024-01-01' AND DATE '2024-12-31' AND s.sale_date <= f.day + 364 GROUP BY 1),
c AS (SELECT channel, count(*) AS customers, count(*) FILTER (orders = 1) AS one_time_buyers, sum(revenue) AS revenue, sum(profit) AS profit
      FROM y GROUP BY 1),
p AS (SELECT a.source AS channel, coalesce(sum(m.spend), 0) AS spend
      FROM marketing_payback m JOIN actions a USING (action_id) WHERE year(m.month_end) = 2024 GROUP BY 1)""", """
SELECT coalesce(c.channel, p.channel) AS channel, coalesce(customers, 0) AS customers, coalesce(one_time_buyers, 0) AS one_time_buyers,
       coalesce(revenue, 0) AS revenue, coalesce(profit, 0) AS profit, CAST(revenue AS DOUBLE) / customers AS ltv, coalesce(spend, 0) AS spend,
       CAST(coalesce(spend, 0) AS DOUBLE) / customers AS cac
FROM c FULL JOIN p ON p.channel = c.channel WHERE customers > 0 OR spend > 0""")

SEASONAL_CAMPAIGN_EFFECT_SQL = with_gold("""
last AS (SELECT max(sale_date) AS day FROM fact_sales),
days AS (SELECT DISTINCT customer_id, sale_date FROM fact_sales WHERE customer_id IS NOT NULL),
f AS (SELECT customer_id, min(sale_date) AS day FROM days GROUP BY 1),
n AS (SELECT f.day, f.day + 90 <= (SELECT day FROM last) AS ripe,
             EXISTS (SELECT 1 FROM days d WHERE d.customer_id = f.customer_id AND d.sale_date BETWEEN f.day + 1 AND f.day + 90) AS back FROM f),
b AS (SELECT campaign_id, min(start_date) AS a, max(end_date) AS z FROM actions WHERE campaign_id IN (SELECT campaign_id FROM campaigns) GROUP BY 1),
s AS (SELECT campaign_id, a, z, CAST(z - a AS INTEGER) + 1 AS days FROM b WHERE campaign_id <> 1 AND a <= z),
q AS (SELECT CAST(t.d AS DATE) AS day FROM range(DATE '2024-01-01', DATE '2026-01-01', INTERVAL 1 DAY) t(d)
      WHERE NOT EXISTS (SELECT 1 FROM s WHERE CAST(t.d AS DATE) BETWEEN a AND z)),
r AS (SELECT sale_date AS day, CAST(coalesce(sum(net_revenue), 0) AS DOUBLE) AS revenue FROM fact_sales GROUP BY 1)""", """
SELECT campaign_id, days, (SELECT coalesce(sum(revenue), 0) FROM r WHERE day BETWEEN a - days AND a - 1) / days AS daily_before,
       (SELECT coalesce(sum(revenue), 0) FROM r WHERE day BETWEEN a AND z) / days AS daily_revenue,
       CASE WHEN z + days <= (SELECT day FROM last)
            THEN (SELECT coalesce(sum(revenue), 0) FROM r WHERE day BETWEEN z + 1 AND z + days) / days END AS daily_after,
       (SELECT count(*) FROM n WHERE day BETWEEN a AND z) AS new_customers,
       (SELECT avg(CAST(back AS INTEGER)) FROM n WHERE ripe AND day BETWEEN a AND z) AS return_share
FROM s
UNION ALL
SELECT 1, count(*), NULL, (SELECT coalesce(sum(revenue), 0) FROM r WHERE day IN (SELECT day FROM q)) / count(*), NULL,
       (SELECT count(*) FROM n WHERE day IN (SELECT day FROM q)), (SELECT avg(CAST(back AS INTEGER)) FROM n WHERE ripe AND day IN (SELECT day FROM q))
FROM q HAVING count(*) > 0""")

CAMPAIGN_OVERLAP_SQL = with_gold("""
b AS (SELECT campaign_id, min(start_date) AS a, max(end_date) AS z FROM actions WHERE campaign_id IN (SELECT campaign_id FROM campaigns) GROUP BY 1),
s AS (SELECT campaign_id, CAST(unnest(generate_series(a, z, INTERVAL 1 DAY)) AS DATE) AS day FROM b WHERE campaign_id <> 1 AND a <= z),
d AS (SELECT s.*, (SELECT count(*) FROM s o WHERE o.day = s.day) AS n,
             (SELECT CAST(coalesce(sum(net_revenue), 0) AS DOUBLE) FROM fact_sales WHERE sale_date = s.day) AS revenue FROM s)""", """
SELECT campaign_id, count(*) AS days, count(*) FILTER (n > 1) AS shared_days, sum(revenue) AS revenue,
       coalesce(sum(revenue) FILTER (n > 1), 0) AS shared_revenue, sum(revenue / n) AS credited_revenue
FROM d GROUP BY 1""")

CART_RECOVERY_LIST_SQL = with_gold(PRODUCTS_TAGGED_CTE + """,
e AS (SELECT * FROM silver_events WHERE ga_session_id IS NOT NULL AND user_pseudo_id IS NOT NULL),
s AS (SELECT ga_session_id, user_pseudo_id, max(event_timestamp) AS t FROM e GROUP BY 1, 2
      HAVING bool_or(event_name IN ('add_to_cart', 'begin_checkout')) AND NOT coalesce(bool_or(event_name = 'purchase'), false)),
o AS (SELECT user_pseudo_id, min(user_id) AS customer_id FROM silver_events WHERE user_id IS NOT NULL GROUP BY 1 HAVING count(DISTINCT user_id) = 1),
p AS (SELECT DISTINCT ga_session_id, user_pseudo_id, x.product_id, x.cost * x.markup AS value
      FROM e JOIN products_tagged x ON x.product_id = TRY_CAST(e.product_id AS BIGINT) AND x.reject_reason = 'OK' WHERE event_name = 'add_to_cart')""", """
SELECT s.ga_session_id, s.user_pseudo_id, o.customer_id, c.email, make_timestamp(s.t) AS abandoned_at,
       coalesce((SELECT list(product_id ORDER BY product_id) FROM p WHERE p.ga_session_id = s.ga_session_id AND p.user_pseudo_id = s.user_pseudo_id), []) AS products,
       coalesce((SELECT sum(value) FROM p WHERE p.ga_session_id = s.ga_session_id AND p.user_pseudo_id = s.user_pseudo_id), 0) AS cart_value
FROM s JOIN o USING (user_pseudo_id) JOIN silver_customers c USING (customer_id)
WHERE s.t IS NOT NULL AND NOT EXISTS (SELECT 1 FROM silver_orders r WHERE r.customer_id = o.customer_id AND r.order_date >= make_timestamp(s.t))""")

PRODUCT_PAGE_CONVERSION_SQL = with_gold(f"""
dim_product AS ({DIM_PRODUCT_SQL}),
e AS (SELECT DISTINCT TRY_CAST(product_id AS BIGINT) AS product_id, event_name, ga_session_id, user_pseudo_id FROM silver_events),
k AS (SELECT p.*, (SELECT count(*) FROM e WHERE e.product_id = p.product_id AND event_name = 'view_item') AS views,
             (SELECT count(*) FROM e WHERE e.product_id = p.product_id AND event_name = 'add_to_cart') AS carts FROM dim_product p),
g AS (SELECT sub_category_id, sum(views) AS views, sum(carts) AS carts FROM k GROUP BY 1)""", """
SELECT product_id, name, sub_category, k.views, k.carts, CASE WHEN k.views > 0 THEN k.carts / k.views END AS cart_rate,
       CASE WHEN g.views > 0 THEN k.views * g.carts / g.views ELSE 0 END AS expected_carts
FROM k JOIN g ON g.sub_category_id IS NOT DISTINCT FROM k.sub_category_id""")

CHURN_BROWSING_SIGNALS_SQL = with_gold("""
stages AS (SELECT * FROM (VALUES (1, 'session_start'), (2, 'view_item'), (3, 'add_to_cart'), (4, 'begin_checkout'), (5, 'purchase')) v(stage, stage_name)),
l AS (SELECT month_end, customer_id, NOT EXISTS (SELECT 1 FROM fact_sales f WHERE f.customer_id = r.customer_id
                                                 AND f.sale_date BETWEEN r.month_end + 1 AND r.month_end + 90) AS churned
      FROM rfm_segments r WHERE segment IN ('Champions', 'Loyal') AND days_since_purchase <= 90 AND month_end <= DATE '2025-09-30'),
u AS (SELECT DISTINCT user_pseudo_id, user_id FROM silver_events WHERE user_id IS NOT NULL),
v AS (SELECT DISTINCT u.user_id AS customer_id, e.stage, e.event_day, e.ga_session_id, e.user_pseudo_id
      FROM funnel_events e JOIN u USING (user_pseudo_id) WHERE ga_session_id IS NOT NULL),
n AS (SELECT l.month_end, l.customer_id, l.churned, s.stage,
             count(DISTINCT {'s': v.ga_session_id, 'u': v.user_pseudo_id}) FILTER (v.ga_session_id IS NOT NULL) AS n
      FROM l CROSS JOIN stages s LEFT JOIN v ON v.customer_id = l.customer_id AND v.stage = s.stage
                                            AND v.event_day BETWEEN l.month_end - 29 AND l.month_end GROUP BY ALL)""", """
SELECT s.stage, s.stage_name, avg(n) FILTER (churned) AS churned_mean, avg(n) FILTER (NOT churned) AS retained_mean,
       CASE WHEN min(n) < max(n) AND bool_or(churned) AND NOT bool_and(churned) THEN corr(n, CAST(churned AS INTEGER)) END AS correlation
FROM stages s LEFT JOIN n USING (stage) GROUP BY 1, 2""")

NET_PROFIT_BRIDGE_SQL = with_gold("""
o AS (SELECT *, year(order_date) AS y FROM silver_orders WHERE upper(order_status) = 'COMPLETED'),
p AS (SELECT product_id, sum(quantity) FILTER (y = 2024) AS q0, sum(quantity) FILTER (y = 2025) AS q1, sum(item_value) FILTER (y = 2024) AS r0,
             sum(item_value) FILTER (y = 2025) AS r1, sum(unit_cost * quantity) FILTER (y = 2024) AS c0, sum(unit_cost * quantity) FILTER (y = 2025) AS c1
      FROM o JOIN silver_items USING (order_id) WHERE y IN (2024, 2025) GROUP BY 1),
t AS (SELECT coalesce(sum(discount) FILTER (y = 2024), 0) AS d0, coalesce(sum(discount) FILTER (y = 2025), 0) AS d1,
             coalesce(sum(shipping_cost) FILTER (y = 2024 AND free_shipping = 1), 0) AS f0,
             coalesce(sum(shipping_cost) FILTER (y = 2025 AND free_shipping = 1), 0) AS f1 FROM o),
m AS (SELECT coalesce(sum(spend_amount) FILTER (year(date) = 2024), 0) AS m0, coalesce(sum(spend_amount) FILTER (year(date) = 2025), 0) AS m1
      FROM silver_spend WHERE action_id IN (SELECT action_id FROM actions)),
b AS (SELECT (SELECT coalesce(sum(r0 - c0), 0) FROM p) - d0 - f0 - m0 AS first, (SELECT coalesce(sum(r1 - c1), 0) FROM p) - d1 - f1 - m1 AS second,
             (SELECT sum((q1 - q0) * (r0 - c0) / q0) FROM p WHERE q0 > 0 AND q1 > 0) AS volume, (SELECT sum(r1 - q1 * r0 / q0) FROM p WHERE q0 > 0 AND q1 > 0) AS price,
             (SELECT sum(q1 * c0 / q0 - c1) FROM p WHERE q0 > 0 AND q1 > 0) AS cost, (SELECT sum(r1 - c1) FROM p WHERE q0 IS NULL) AS fresh,
             (SELECT -sum(r0 - c0) FROM p WHERE q1 IS NULL) AS dropped, d0 - d1 AS discounts, f0 - f1 AS shipping, m0 - m1 AS marketing FROM t, m)""", """
SELECT x.step, x.item, CAST(coalesce(x.amount, 0) AS DECIMAL(18,2)) AS amount FROM b, LATERAL (VALUES
  (1, 'net_profit_2024', first), (2, 'volume', volume), (3, 'price', price), (4, 'cost', cost), (5, 'new_products', fresh),
  (6, 'dropped_products', dropped), (7, 'discounts', discounts), (8, 'free_shipping', shipping), (9, 'marketing', marketing),
  (10, 'net_profit_2025', second)) x(step, item, amount)""")

SALES_COVERAGE_SQL = with_gold("""
o AS (SELECT order_id, CAST(last_day(CAST(min(order_date) AS DATE)) AS DATE) AS month_end, max(gross_amount) AS amount, min(reject_reason) AS reason
      FROM orders_tagged GROUP BY 1),
f AS (SELECT order_id, count(item_id) AS lines, sum(gross_revenue) AS revenue FROM fact_sales GROUP BY 1)""", """
SELECT month_end, CASE WHEN reason <> 'OK' THEN reason WHEN lines IS NULL THEN 'not_completed' WHEN lines = 0 THEN 'no_lines' ELSE 'reported' END AS outcome,
       count(*) AS orders, sum(amount) AS amount, coalesce(sum(revenue), 0) AS reported_amount
FROM o LEFT JOIN f ON f.order_id = o.order_id GROUP BY 1, 2""")
