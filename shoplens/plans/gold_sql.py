r"""Reference SQL (DuckDB dialect) for the gold models.

Written independently of the Spark plans, in the most direct form (RFM, for
instance, joins every sale to every later month and uses NTILE), over the
raw tables registered as views. Money is rounded half away from zero with
exact integer arithmetic in units of 1e-4, so the oracle never depends on
binary floating point.
"""

from __future__ import annotations

from shoplens.operators.quality_sql import SILVER_CTES, clean


def u4(x: str) -> str:
    """A double amount in exact units of 1e-4."""
    return f"CAST(round(CAST({x} AS DOUBLE) * 10000) AS HUGEINT)"


def rdiv(n: str, d: str) -> str:
    """n / d rounded half away from zero, on integers."""
    return (f"(CASE WHEN ({n} < 0) <> ({d} < 0) THEN -1 ELSE 1 END) * "
            f"((2 * abs({n}) + abs({d})) // (2 * abs({d})))")


def cents_to_money(c: str) -> str:
    return f"CAST(CAST({c} AS DECIMAL(38,0)) * CAST(0.01 AS DECIMAL(3,2)) AS DECIMAL(18,2))"


def money4(x4: str) -> str:
    """Money from an amount in 1e-4 units."""
    return cents_to_money(rdiv(x4, "100"))


def share(amount: str, value: str, base4: str) -> str:
    """round(amount × value / base, 2); NULL when the base is 0."""
    return (f"CASE WHEN {base4} <> 0 THEN "
            f"{cents_to_money(rdiv(f'{u4(amount)} * {u4(value)}', f'{base4} * 100'))} END")


MONTHS_CTE = """
months AS (SELECT CAST(last_day(d) AS DATE) AS month_end
           FROM range(DATE '2024-01-01', DATE '2026-01-01', INTERVAL 1 MONTH) t(d))"""

_BASE4 = f"({u4('o.gross_amount')} + {u4('o.discount')} - {u4('coalesce(o.shipping_cost, 0)')})"

GOLD_CTES = SILVER_CTES + f""",
{MONTHS_CTE.strip()},
ft_sessions AS (
  SELECT DISTINCT user_id, ga_session_id, campaign, source, medium
  FROM silver_events WHERE user_id IS NOT NULL),
ft_first AS (
  SELECT * FROM ft_sessions
  QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY ga_session_id ASC NULLS LAST,
          campaign ASC NULLS LAST, source ASC NULLS LAST, medium ASC NULLS LAST) = 1),
first_touch AS (
  SELECT f.user_id AS customer_id, f.ga_session_id AS session_id, f.source, f.medium,
         c.campaign_id, a.action_id
  FROM ft_first f
  LEFT JOIN campaigns c ON c.code = f.campaign
  LEFT JOIN actions a ON a.campaign_id = c.campaign_id AND a.source = f.source AND a.medium = f.medium),
dim_customer AS (
  SELECT c.customer_id, c.first_name || ' ' || coalesce(c.last_name, '') AS name, c.gender,
         c.birth_date, c.city, c.state, c.signup_date, t.action_id,
         CASE WHEN t.medium = 'cpc' AND t.source IN ('instagram', 'google', 'tiktok', 'facebook') THEN 'Paid'
              WHEN t.source = 'google' AND t.medium = 'organic' THEN 'Organic'
              WHEN t.source = 'crm' AND t.medium = 'email' THEN 'Email'
              WHEN t.source = 'direct' THEN 'Direct'
              ELSE 'Other' END AS traffic,
         (SELECT CAST(min(o.order_date) AS DATE) FROM silver_orders o
          WHERE o.customer_id = c.customer_id) AS first_purchase_date
  FROM silver_customers c LEFT JOIN first_touch t ON t.customer_id = c.customer_id),
fact_sales AS (
  SELECT o.order_id, i.order_item_id AS item_id, i.product_id, o.customer_id,
         CAST(o.order_date AS DATE) AS sale_date, CAST(o.shipped_date AS DATE) AS ship_date,
         CAST(o.delivery_date AS DATE) AS delivery_date, o.order_status AS status,
         o.transaction_id, d.action_id, i.quantity,
         {money4(u4('i.unit_cost'))} AS unit_cost,
         {money4(u4('i.price'))} AS price,
         coalesce({share('o.discount', 'i.item_value', _BASE4)}, 0) AS discount,
         {money4(f"{u4('i.price')} * i.quantity")} AS gross_revenue,
         {money4(f"{u4('i.unit_cost')} * i.quantity")} AS cost,
         {money4(f"{u4('i.price')} * i.quantity - {u4('o.discount')}")} AS net_revenue,
         CASE WHEN o.free_shipping = 1 THEN coalesce({share('o.shipping_cost', 'i.item_value', _BASE4)}, 0) ELSE 0 END AS company_shipping,
         CASE WHEN o.free_shipping = 0 THEN coalesce({share('o.shipping_cost', 'i.item_value', _BASE4)}, 0) ELSE 0 END AS customer_shipping,
         {money4(f"{u4('i.item_value')} - {u4('i.unit_cost')} * i.quantity")} AS profit,
         CAST(CAST(o.order_date AS DATE) - d.first_purchase_date AS INTEGER) AS days_since_first_purchase
  FROM silver_orders o
  LEFT JOIN silver_items i ON i.order_id = o.order_id
  LEFT JOIN dim_customer d ON d.customer_id = o.customer_id
  WHERE upper(o.order_status) = 'COMPLETED'),
rfm_history AS (
  SELECT m.month_end, c.customer_id, max(f.sale_date) AS last_purchase_date,
         count(DISTINCT f.order_id) AS orders,
         CAST(coalesce(sum(f.net_revenue), 0) AS DECIMAL(18,2)) AS revenue,
         CAST(coalesce(sum(f.profit), 0) AS DECIMAL(18,2)) AS profit,
         CAST(m.month_end - max(f.sale_date) AS INTEGER) AS days_since_purchase
  FROM months m
  JOIN dim_customer c ON c.signup_date <= m.month_end
  LEFT JOIN fact_sales f ON f.customer_id = c.customer_id AND f.sale_date <= m.month_end
  GROUP BY m.month_end, c.customer_id),
rfm_tiles AS (
  SELECT month_end, customer_id, orders,
         ntile(5) OVER (PARTITION BY month_end ORDER BY days_since_purchase DESC NULLS LAST, customer_id) AS r,
         ntile(5) OVER (PARTITION BY month_end ORDER BY orders, customer_id) AS f,
         ntile(5) OVER (PARTITION BY month_end ORDER BY profit, customer_id) AS m
  FROM rfm_history),
rfm_scores AS (
  SELECT month_end, customer_id,
         CAST(CASE WHEN orders > 0 THEN r ELSE 0 END AS INTEGER) AS score_r,
         CAST(CASE WHEN orders > 0 THEN f ELSE 0 END AS INTEGER) AS score_f,
         CAST(CASE WHEN orders > 0 THEN m ELSE 0 END AS INTEGER) AS score_m,
         CAST(CASE WHEN orders > 0 THEN r + f + m ELSE 0 END AS INTEGER) AS score_total
  FROM rfm_tiles),
rfm_segments AS (
  SELECT h.*, s.score_r, s.score_f, s.score_m, s.score_total,
    CASE WHEN score_r = 5 AND score_f >= 4 THEN 'Champions'
         WHEN score_r IN (3, 4) AND score_f >= 4 THEN 'Loyal'
         WHEN score_r IN (4, 5) AND score_f IN (2, 3) THEN 'Potential loyal'
         WHEN score_r = 5 AND score_f = 1 THEN 'Recent'
         WHEN score_r = 4 AND score_f = 1 THEN 'Promising'
         WHEN score_r = 3 AND score_f = 3 THEN 'Need attention'
         WHEN score_r = 3 AND score_f IN (1, 2) THEN 'About to sleep'
         WHEN score_r IN (1, 2) AND score_f >= 3 THEN 'At risk'
         WHEN score_r = 2 AND score_f IN (1, 2) THEN 'Hibernating'
         WHEN score_r = 1 AND score_f IN (1, 2) THEN 'Lost'
         ELSE 'Other' END AS segment,
    CAST(CASE WHEN score_r = 5 AND score_f >= 4 THEN 1
         WHEN score_r IN (3, 4) AND score_f >= 4 THEN 2
         WHEN score_r IN (4, 5) AND score_f IN (2, 3) THEN 3
         WHEN score_r = 5 AND score_f = 1 THEN 4
         WHEN score_r = 4 AND score_f = 1 THEN 5
         WHEN score_r = 3 AND score_f = 3 THEN 6
         WHEN score_r = 3 AND score_f IN (1, 2) THEN 7
         WHEN score_r IN (1, 2) AND score_f >= 3 THEN 8
         WHEN score_r = 2 AND score_f IN (1, 2) THEN 10
         WHEN score_r = 1 AND score_f IN (1, 2) THEN 11
         ELSE 12 END AS INTEGER) AS segment_rank
  FROM rfm_history h JOIN rfm_scores s USING (month_end, customer_id)),
funnel_events AS (
  SELECT CASE event_name WHEN 'session_start' THEN 1 WHEN 'view_item' THEN 2
              WHEN 'add_to_cart' THEN 3 WHEN 'begin_checkout' THEN 4 WHEN 'purchase' THEN 5 END AS stage,
         event_name,
         CAST(last_day(CAST(make_timestamp(event_timestamp) AS DATE)) AS DATE) AS month_end,
         CAST(make_timestamp(event_timestamp) AS DATE) AS event_day,
         ga_session_id, user_pseudo_id, region
  FROM silver_events
  WHERE event_timestamp IS NOT NULL
    AND event_name IN ('session_start', 'view_item', 'add_to_cart', 'begin_checkout', 'purchase')),
funnel_counts AS (
  SELECT month_end, stage, min(event_name) AS stage_name,
         count(DISTINCT {{'s': ga_session_id, 'u': user_pseudo_id}}) AS sessions
  FROM funnel_events WHERE month_end BETWEEN DATE '2024-01-31' AND DATE '2025-12-31'
  GROUP BY 1, 2),
funnel_monthly AS (
  SELECT month_end, CAST(stage AS INTEGER) AS stage, stage_name, sessions,
         coalesce(lag(sessions) OVER (PARTITION BY month_end ORDER BY stage), sessions) AS previous_sessions,
         coalesce(lag(sessions) OVER (PARTITION BY month_end ORDER BY stage), sessions) - sessions AS drop_offs
  FROM funnel_counts),
monthly_stats AS (
  SELECT m.month_end,
         (SELECT nullif(count(DISTINCT customer_id), 0) FROM dim_customer c
           WHERE last_day(c.signup_date) = m.month_end) AS new_customers,
         (SELECT nullif(count(DISTINCT customer_id), 0) FROM fact_sales f
           WHERE last_day(f.sale_date) = m.month_end) AS active_customers,
         (SELECT CAST(sum(net_revenue) AS DECIMAL(18,2)) FROM fact_sales f
           WHERE last_day(f.sale_date) = m.month_end) AS revenue,
         (SELECT CAST(sum(profit) AS DECIMAL(18,2)) FROM fact_sales f
           WHERE last_day(f.sale_date) = m.month_end) AS profit
  FROM months m),
grid AS (SELECT m.month_end, a.action_id FROM months m, (SELECT DISTINCT action_id FROM actions) a),
payback_sales AS (
  SELECT last_day(sale_date) AS month_end, action_id,
         CAST(sum(net_revenue) AS DECIMAL(18,2)) AS revenue, CAST(sum(profit) AS DECIMAL(18,2)) AS profit
  FROM fact_sales
  WHERE action_id IS NOT NULL AND days_since_first_purchase <= 180
    AND EXISTS (SELECT 1 FROM silver_spend WHERE spend_amount > 0)
  GROUP BY 1, 2),
payback_spend AS (
  SELECT last_day(date) AS month_end, action_id,
         {money4(f"sum({u4('spend_amount')})")} AS spend,
         sum(clicks) AS clicks, sum(impressions) AS impressions
  FROM silver_spend WHERE action_id IN (SELECT action_id FROM actions)
  GROUP BY 1, 2),
marketing_payback AS (
  SELECT g.month_end, g.action_id, s.revenue, s.profit, p.spend, p.clicks, p.impressions,
         CASE WHEN s.profit > 0 AND p.spend IS NOT NULL THEN round(6 * CAST(p.spend AS DOUBLE) / CAST(s.profit AS DOUBLE), 2) END AS payback_months,
         CASE WHEN s.profit > 0 AND p.spend IS NOT NULL THEN CAST(round(180 * CAST(p.spend AS DOUBLE) / CAST(s.profit AS DOUBLE)) AS INTEGER) END AS payback_days
  FROM grid g
  LEFT JOIN payback_sales s ON s.month_end = g.month_end AND s.action_id = g.action_id
  LEFT JOIN payback_spend p ON p.month_end = g.month_end AND p.action_id = g.action_id)"""


def gold(select: str) -> str:
    return f"WITH {GOLD_CTES} {select}"


DIM_PRODUCT_SQL = f"""
WITH products_c AS (
  SELECT product_id, {clean('name')} AS name, sub_category_id FROM products
  WHERE product_id IN (SELECT product_id FROM products GROUP BY 1 HAVING count(*) = 1)
    AND cost > 0 AND markup > 0)
SELECT p.product_id, {clean('c.name')} AS category, {clean('s.name')} AS sub_category, p.name,
       s.sub_category_id
FROM products_c p
LEFT JOIN sub_categories s ON s.sub_category_id = p.sub_category_id
LEFT JOIN categories c ON c.category_id = s.category_id"""

FIRST_TOUCH_ATTRIBUTION_SQL = gold("SELECT * FROM first_touch")

CLASSIFY_TRAFFIC_SQL = gold("""
SELECT DISTINCT source, medium,
  CASE WHEN medium = 'cpc' AND source IN ('instagram', 'google', 'tiktok', 'facebook') THEN 'Paid'
       WHEN source = 'google' AND medium = 'organic' THEN 'Organic'
       WHEN source = 'crm' AND medium = 'email' THEN 'Email'
       WHEN source = 'direct' THEN 'Direct'
       ELSE 'Other' END AS traffic
FROM silver_events""")

DIM_CUSTOMER_SQL = gold("SELECT * FROM dim_customer")
FACT_SALES_SQL = gold("SELECT * FROM fact_sales")

ALLOCATE_ORDER_CHARGES_SQL = gold(f"""
SELECT i.order_id, i.order_item_id,
  coalesce({share('o.discount', 'i.item_value', _BASE4)}, 0) AS discount_alloc,
  CASE WHEN o.free_shipping = 1 THEN coalesce({share('o.shipping_cost', 'i.item_value', _BASE4)}, 0) ELSE 0 END AS company_shipping,
  CASE WHEN o.free_shipping = 0 THEN coalesce({share('o.shipping_cost', 'i.item_value', _BASE4)}, 0) ELSE 0 END AS customer_shipping
FROM silver_items i JOIN silver_orders o ON o.order_id = i.order_id""")

DIM_MARKETING_ACTION_SQL = gold("""
SELECT a.action_id, a.action_code, c.name AS campaign, a.objective, a.source AS channel,
  CASE WHEN a.medium IS NULL OR a.medium = '(none)' THEN '(no medium)' ELSE a.medium END AS medium,
  a.start_date, a.end_date
FROM campaigns c LEFT JOIN actions a ON a.campaign_id = c.campaign_id""")

FACT_MARKETING_SPEND_SQL = gold(f"""
SELECT s.date, a.action_code, {money4(u4('s.spend_amount'))} AS spend, s.clicks, s.impressions
FROM silver_spend s JOIN actions a ON a.action_id = s.action_id""")

MARKETING_PAYBACK_SQL = gold("SELECT * FROM marketing_payback")
RFM_HISTORY_SQL = gold("SELECT * FROM rfm_history")
RFM_SCORES_SQL = gold("SELECT * FROM rfm_scores")
RFM_SEGMENTS_SQL = gold("SELECT * FROM rfm_segments")
FUNNEL_MONTHLY_SQL = gold("SELECT * FROM funnel_monthly")
MONTHLY_STATS_SQL = gold("""
SELECT month_end, new_customers, active_customers, active_customers - new_customers AS recurring_customers,
       revenue, profit FROM monthly_stats""")
