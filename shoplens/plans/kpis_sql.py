"""Reference SQL (DuckDB dialect) for the business measures.

Each query restates a measure from the gold reference CTEs in the plainest
form, as a test oracle for `shoplens.plans.kpis`.
"""

from __future__ import annotations

from shoplens.operators.quality_sql import clean
from shoplens.plans.gold_sql import GOLD_CTES


def with_gold(ctes: str, select: str) -> str:
    """A query over the gold reference CTEs plus some of its own."""
    more = f", {ctes}" if ctes else ""
    return f"WITH {GOLD_CTES}{more} {select}"


_CHANNELS = "(SELECT action_id, source AS channel FROM actions)"
_PERIOD = "BETWEEN DATE '2024-01-31' AND DATE '2025-12-31'"

KPI_CAC_SQL = with_gold(f"""
sp AS (SELECT p.month_end, c.channel, sum(p.spend) AS spend FROM marketing_payback p
       JOIN {_CHANNELS} c USING (action_id) GROUP BY 1, 2),
nc AS (SELECT last_day(d.first_purchase_date) AS month_end, c.channel, count(*) AS new_customers
       FROM dim_customer d JOIN {_CHANNELS} c USING (action_id)
       WHERE last_day(d.first_purchase_date) {_PERIOD}
       GROUP BY 1, 2),
k AS (SELECT coalesce(sp.month_end, nc.month_end) AS month_end,
             CASE WHEN sp.month_end IS NOT NULL THEN sp.channel ELSE nc.channel END AS channel,
             CAST(coalesce(sp.spend, 0) AS DECIMAL(18,2)) AS spend,
             coalesce(nc.new_customers, 0) AS new_customers
      FROM sp FULL JOIN nc ON sp.month_end = nc.month_end AND sp.channel IS NOT DISTINCT FROM nc.channel)""", """
SELECT month_end, channel, spend, new_customers,
       CASE WHEN new_customers <> 0 THEN CAST(spend AS DOUBLE) / new_customers END AS cac
FROM k WHERE spend > 0 OR new_customers > 0""")

_CHANNEL_SUMS = f"""
cs AS (SELECT c.channel, CAST(coalesce(sum(p.spend), 0) AS DECIMAL(18,2)) AS spend,
              CAST(coalesce(sum(p.revenue), 0) AS DECIMAL(18,2)) AS revenue,
              CAST(coalesce(sum(p.profit), 0) AS DECIMAL(18,2)) AS profit
       FROM marketing_payback p JOIN {_CHANNELS} c USING (action_id) GROUP BY 1
       UNION ALL
       SELECT NULL, CAST(coalesce(sum(p.spend), 0) AS DECIMAL(18,2)),
              CAST(coalesce(sum(p.revenue), 0) AS DECIMAL(18,2)),
              CAST(coalesce(sum(p.profit), 0) AS DECIMAL(18,2))
       FROM marketing_payback p JOIN {_CHANNELS} c USING (action_id))"""

KPI_CHANNEL_RETURN_SQL = with_gold(_CHANNEL_SUMS, """
SELECT channel, spend, revenue, profit,
       CASE WHEN spend <> 0 THEN CAST(revenue AS DOUBLE) / CAST(spend AS DOUBLE) END AS roas,
       CASE WHEN spend <> 0 THEN CAST(profit AS DOUBLE) / CAST(spend AS DOUBLE) END AS profit_per_spend,
       profit - spend AS net_return,
       CASE WHEN profit > 0 THEN round(6 * CAST(spend AS DOUBLE) / CAST(profit AS DOUBLE), 2) END AS payback_months
FROM cs""")

KPI_CUMULATIVE_RETURN_SQL = with_gold("""
m AS (SELECT month_end, CAST(coalesce(sum(spend), 0) AS DECIMAL(18,2)) AS spend,
             CAST(coalesce(sum(profit), 0) AS DECIMAL(18,2)) AS profit
      FROM marketing_payback GROUP BY 1)""", """
SELECT month_end, spend, profit,
       CAST(sum(spend) OVER (ORDER BY month_end) AS DECIMAL(18,2)) AS cumulative_spend,
       CAST(sum(profit) OVER (ORDER BY month_end) AS DECIMAL(18,2)) AS cumulative_profit,
       sum(profit) OVER (ORDER BY month_end) >= sum(spend) OVER (ORDER BY month_end) AS break_even
FROM m""")

KPI_CUSTOMER_BASE_SQL = with_gold("""
fs AS (SELECT customer_id, min(sale_date) AS first_sale FROM fact_sales GROUP BY 1)""", """
SELECT m.month_end,
       (SELECT count(*) FROM rfm_history h WHERE h.month_end = m.month_end AND h.orders > 0) AS acquired_to_date,
       (SELECT count(*) FROM rfm_history h JOIN fs USING (customer_id)
         WHERE h.month_end = m.month_end AND h.orders > 0 AND last_day(fs.first_sale) = m.month_end) AS new_in_month,
       (SELECT count(*) FROM rfm_history h WHERE h.month_end = m.month_end AND h.days_since_purchase <= 90) AS active_90d
FROM months m""")

KPI_CHURN_RETENTION_SQL = with_gold("""
c AS (SELECT m.month_end,
             (SELECT count(*) FROM rfm_history h WHERE h.month_end = m.month_end AND h.orders > 0) AS buyers,
             (SELECT count(*) FROM rfm_history h WHERE h.month_end = m.month_end AND h.orders > 0
                 AND h.days_since_purchase > 90) AS churned
      FROM months m)""", """
SELECT month_end, buyers, churned,
       CASE WHEN buyers > 0 THEN churned / buyers END AS churn_rate,
       CASE WHEN buyers > 0 THEN 1 - churned / buyers END AS retention_rate
FROM c""")

_TICKET = f"""
ticket AS (SELECT last_day(sale_date) AS month_end, count(DISTINCT order_id) AS orders,
                  CAST(sum(net_revenue) AS DECIMAL(18,2)) AS net_revenue,
                  CAST(sum(net_revenue) AS DOUBLE) / count(DISTINCT order_id) AS avg_ticket
           FROM fact_sales WHERE last_day(sale_date) {_PERIOD} GROUP BY 1)"""

KPI_AVERAGE_TICKET_SQL = with_gold(_TICKET, "SELECT * FROM ticket")

KPI_SEGMENT_MIX_SQL = with_gold("""
s AS (SELECT month_end, segment, segment_rank, count(*) AS customers,
             CAST(sum(revenue) AS DECIMAL(18,2)) AS revenue FROM rfm_segments GROUP BY 1, 2, 3)""", """
SELECT month_end, segment, segment_rank, customers, revenue,
       customers / sum(customers) OVER (PARTITION BY month_end) AS customer_share,
       CASE WHEN sum(revenue) OVER (PARTITION BY month_end) <> 0
            THEN CAST(revenue AS DOUBLE) / CAST(sum(revenue) OVER (PARTITION BY month_end) AS DOUBLE) END AS revenue_share
FROM s""")

KPI_RECURRENCE_SQL = with_gold("", """
SELECT month_end, active_customers - new_customers AS recurring_customers, active_customers,
       CASE WHEN active_customers <> 0 THEN (active_customers - new_customers) / active_customers END AS recurrence_rate
FROM monthly_stats""")

_PIVOT = """
pv AS (SELECT month_end,
              coalesce(max(sessions) FILTER (WHERE stage = 1), 0) AS s1,
              coalesce(max(sessions) FILTER (WHERE stage = 2), 0) AS s2,
              coalesce(max(sessions) FILTER (WHERE stage = 3), 0) AS s3,
              coalesce(max(sessions) FILTER (WHERE stage = 4), 0) AS s4,
              coalesce(max(sessions) FILTER (WHERE stage = 5), 0) AS s5
       FROM funnel_monthly GROUP BY 1)"""

KPI_FUNNEL_CONVERSION_SQL = with_gold(_PIVOT + """,
steps AS (SELECT month_end, st, conv FROM pv,
            LATERAL (VALUES (2, CASE WHEN s1 <> 0 THEN s2 / s1 END), (3, CASE WHEN s2 <> 0 THEN s3 / s2 END),
                            (4, CASE WHEN s3 <> 0 THEN s4 / s3 END), (5, CASE WHEN s4 <> 0 THEN s5 / s4 END)) v(st, conv)
          WHERE conv IS NOT NULL),
worst AS (SELECT month_end, st FROM steps
          QUALIFY row_number() OVER (PARTITION BY month_end ORDER BY conv, st) = 1)""", """
SELECT pv.month_end, s1 AS visits, s3 AS carts, s5 AS purchases,
       CASE WHEN s1 <> 0 THEN s5 / s1 END AS overall_conversion,
       CASE WHEN s3 <> 0 THEN 1 - s5 / s3 END AS cart_abandonment,
       CAST(w.st AS INTEGER) AS worst_stage
FROM pv LEFT JOIN worst w USING (month_end)""")

KPI_ABANDONMENT_LOSS_SQL = with_gold(_PIVOT + "," + _TICKET, """
SELECT pv.month_end, s3 - s5 AS lost_sessions, t.avg_ticket, (s3 - s5) * t.avg_ticket AS lost_revenue
FROM pv LEFT JOIN ticket t USING (month_end)""")

KPI_YEAR_OVER_YEAR_SQL = with_gold("", """
SELECT m.month_end, m.revenue, p.revenue AS revenue_prior_year,
       CASE WHEN p.revenue <> 0 THEN CAST(m.revenue - p.revenue AS DOUBLE) * 100 / CAST(p.revenue AS DOUBLE) END AS pct_change
FROM monthly_stats m LEFT JOIN monthly_stats p ON p.month_end = last_day(m.month_end - INTERVAL 12 MONTH)""")

KPI_LTV_12M_SQL = with_gold("""
l AS (SELECT m.month_end, count(DISTINCT f.customer_id) AS buyers_12m,
             CAST(sum(f.net_revenue) AS DECIMAL(18,2)) AS revenue_12m
      FROM months m LEFT JOIN fact_sales f
        ON f.customer_id IS NOT NULL
       AND f.sale_date > last_day(m.month_end - INTERVAL 12 MONTH) AND f.sale_date <= m.month_end
      GROUP BY 1)""", """
SELECT month_end, buyers_12m, revenue_12m,
       CASE WHEN buyers_12m > 0 THEN CAST(revenue_12m AS DOUBLE) / buyers_12m END AS ltv_12m FROM l""")

KPI_COHORT_RETENTION_SQL = with_gold("""
s AS (SELECT customer_id, date_trunc('month', sale_date) AS m FROM fact_sales
      WHERE customer_id IS NOT NULL AND sale_date IS NOT NULL),
c AS (SELECT customer_id, min(m) AS cohort_month FROM s GROUP BY 1),
sz AS (SELECT cohort_month, count(*) AS cohort_size FROM c GROUP BY 1),
b AS (SELECT c.cohort_month, CAST(datediff('month', c.cohort_month, s.m) AS INTEGER) AS months_after,
             count(DISTINCT s.customer_id) AS buyers
      FROM s JOIN c USING (customer_id) GROUP BY 1, 2)""", """
SELECT CAST(b.cohort_month AS DATE) AS cohort_month, months_after, cohort_size, buyers,
       buyers / cohort_size AS retention
FROM b JOIN sz USING (cohort_month)""")

KPI_TOP_CUSTOMERS_SQL = with_gold("""
r AS (SELECT customer_id, CAST(sum(net_revenue) AS DECIMAL(18,2)) AS revenue FROM fact_sales
      WHERE customer_id IS NOT NULL GROUP BY 1),
rk AS (SELECT *, row_number() OVER (ORDER BY revenue DESC NULLS LAST, customer_id) AS revenue_rank,
              count(*) OVER () AS n, sum(revenue) OVER () AS total FROM r),
tp AS (SELECT customer_id, product_id FROM (
         SELECT customer_id, product_id, sum(quantity) AS q FROM fact_sales
         WHERE customer_id IS NOT NULL AND product_id IS NOT NULL GROUP BY 1, 2)
       QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY q DESC, product_id) = 1)""", """
SELECT rk.customer_id, CAST(revenue_rank AS INTEGER) AS revenue_rank, revenue,
       CASE WHEN total <> 0 THEN CAST(revenue AS DOUBLE) / CAST(total AS DOUBLE) END AS revenue_share,
       tp.product_id AS top_product_id
FROM rk LEFT JOIN tp USING (customer_id)
WHERE revenue_rank <= (n + 9) // 10""")

KPI_PROMO_ONLY_CUSTOMERS_SQL = with_gold("", """
SELECT customer_id, count(*) AS orders,
       CAST(round(sum(CAST(discount AS DECIMAL(20,4))), 2) AS DECIMAL(18,2)) AS total_discount
FROM silver_orders WHERE upper(order_status) = 'COMPLETED'
GROUP BY 1 HAVING bool_and(discount > 0)""")

KPI_AT_RISK_LIST_SQL = with_gold("", """
SELECT s.customer_id, d.name, d.state, s.days_since_purchase, s.orders, s.revenue,
       'Win them back with a personal message and a strong offer.' AS recommendation
FROM rfm_segments s LEFT JOIN dim_customer d USING (customer_id)
WHERE s.month_end = DATE '2025-12-31' AND s.segment = 'At risk'""")

RECONCILE_ORDERS_EVENTS_SQL = with_gold("""
e AS (SELECT DISTINCT transaction_id FROM silver_orders WHERE transaction_id IS NOT NULL),
w AS (SELECT DISTINCT transaction_id FROM silver_events
      WHERE event_name = 'purchase' AND transaction_id IS NOT NULL)""", """
SELECT coalesce(e.transaction_id, w.transaction_id) AS transaction_id,
       e.transaction_id IS NOT NULL AS in_erp, w.transaction_id IS NOT NULL AS in_clickstream,
       CASE WHEN e.transaction_id IS NOT NULL AND w.transaction_id IS NOT NULL THEN 'both'
            WHEN e.transaction_id IS NOT NULL THEN 'erp_only' ELSE 'clickstream_only' END AS match
FROM e FULL JOIN w ON e.transaction_id = w.transaction_id""")

KPI_FUNNEL_BY_REGION_SQL = with_gold("""
sr AS (SELECT ga_session_id, user_pseudo_id, min(region) AS region FROM silver_events GROUP BY 1, 2),
fr AS (SELECT f.month_end, sr.region, f.stage,
              count(DISTINCT {'s': f.ga_session_id, 'u': f.user_pseudo_id}) AS sessions
       FROM funnel_events f
       JOIN sr ON sr.ga_session_id IS NOT DISTINCT FROM f.ga_session_id
              AND sr.user_pseudo_id IS NOT DISTINCT FROM f.user_pseudo_id
       WHERE f.month_end BETWEEN DATE '2024-01-31' AND DATE '2025-12-31'
       GROUP BY 1, 2, 3)""", """
SELECT month_end, region, CAST(stage AS INTEGER) AS stage, sessions,
       sessions / sum(sessions) OVER (PARTITION BY month_end, stage) AS share FROM fr""")

CATEGORY_SALES_MONTHLY_SQL = with_gold(f"""
products_c AS (
  SELECT p.product_id, {clean('c.name')} AS category, {clean('s.name')} AS sub_category
  FROM products p
  LEFT JOIN sub_categories s ON s.sub_category_id = p.sub_category_id
  LEFT JOIN categories c ON c.category_id = s.category_id
  WHERE p.product_id IN (SELECT product_id FROM products GROUP BY 1 HAVING count(*) = 1)
    AND p.cost > 0 AND p.markup > 0)""", f"""
SELECT last_day(f.sale_date) AS month_end, p.category, p.sub_category,
       count(DISTINCT f.order_id) AS orders, count(DISTINCT f.customer_id) AS customers,
       sum(f.quantity) AS units, CAST(sum(f.gross_revenue) AS DECIMAL(18,2)) AS gross_revenue,
       CAST(sum(f.net_revenue) AS DECIMAL(18,2)) AS net_revenue, CAST(sum(f.profit) AS DECIMAL(18,2)) AS profit
FROM fact_sales f LEFT JOIN products_c p USING (product_id)
WHERE f.item_id IS NOT NULL AND last_day(f.sale_date) {_PERIOD}
GROUP BY 1, 2, 3""")

KPI_FUNNEL_BY_TRAFFIC_SQL = with_gold("""
st AS (SELECT ga_session_id, user_pseudo_id,
              arg_min({'source': source, 'medium': medium},
                      {'n': event_timestamp IS NULL, 't': event_timestamp, 's': source, 'm': medium}) AS utm
       FROM silver_events GROUP BY 1, 2),
tc AS (SELECT ga_session_id, user_pseudo_id,
              CASE WHEN utm.medium = 'cpc' AND utm.source IN ('instagram', 'google', 'tiktok', 'facebook') THEN 'Paid'
                   WHEN utm.source = 'google' AND utm.medium = 'organic' THEN 'Organic'
                   WHEN utm.source = 'crm' AND utm.medium = 'email' THEN 'Email'
                   WHEN utm.source = 'direct' THEN 'Direct'
                   ELSE 'Other' END AS traffic
       FROM st),
ft AS (SELECT f.month_end, tc.traffic, f.stage,
              count(DISTINCT {'s': f.ga_session_id, 'u': f.user_pseudo_id}) AS sessions
       FROM funnel_events f
       JOIN tc ON tc.ga_session_id IS NOT DISTINCT FROM f.ga_session_id
              AND tc.user_pseudo_id IS NOT DISTINCT FROM f.user_pseudo_id
       WHERE f.month_end BETWEEN DATE '2024-01-31' AND DATE '2025-12-31'
       GROUP BY 1, 2, 3)""", """
SELECT month_end, traffic, CAST(stage AS INTEGER) AS stage, sessions,
       sessions / sum(sessions) OVER (PARTITION BY month_end, stage) AS share FROM ft""")

CAMPAIGN_PERFORMANCE_SQL = with_gold(f"""
m AS (SELECT a.campaign_id, sum(p.spend) AS spend, sum(p.revenue) AS revenue, sum(p.profit) AS profit
      FROM marketing_payback p JOIN actions a USING (action_id) GROUP BY 1),
n AS (SELECT a.campaign_id, count(*) AS new_customers
      FROM dim_customer d JOIN actions a USING (action_id)
      WHERE last_day(d.first_purchase_date) {_PERIOD} GROUP BY 1)""", """
SELECT c.campaign_id, c.name AS campaign, c.code,
       CAST(coalesce(m.spend, 0) AS DECIMAL(18,2)) AS spend,
       CAST(coalesce(m.revenue, 0) AS DECIMAL(18,2)) AS revenue,
       CAST(coalesce(m.profit, 0) AS DECIMAL(18,2)) AS profit,
       CASE WHEN coalesce(m.spend, 0) <> 0 THEN CAST(coalesce(m.revenue, 0) AS DOUBLE) / CAST(m.spend AS DOUBLE) END AS roas,
       coalesce(n.new_customers, 0) AS new_customers,
       CASE WHEN coalesce(n.new_customers, 0) <> 0 THEN CAST(coalesce(m.spend, 0) AS DOUBLE) / n.new_customers END AS cac
FROM campaigns c LEFT JOIN m USING (campaign_id) LEFT JOIN n USING (campaign_id)""")

CUSTOMER_SUMMARY_SQL = with_gold("""
s AS (SELECT customer_id, max(sale_date) AS last_purchase_date, count(DISTINCT order_id) AS orders,
             CAST(sum(net_revenue) AS DECIMAL(18,2)) AS net_revenue, CAST(sum(profit) AS DECIMAL(18,2)) AS profit
      FROM fact_sales GROUP BY 1)""", """
SELECT d.customer_id, d.name, d.state, d.traffic, d.signup_date, d.first_purchase_date,
       s.last_purchase_date, coalesce(s.orders, 0) AS orders, s.net_revenue, s.profit,
       CASE WHEN coalesce(s.orders, 0) <> 0 THEN CAST(s.net_revenue AS DOUBLE) / s.orders END AS avg_ticket,
       g.segment
FROM dim_customer d LEFT JOIN s USING (customer_id)
LEFT JOIN rfm_segments g ON g.customer_id = d.customer_id AND g.month_end = DATE '2025-12-31'""")

DELIVERY_LEAD_TIMES_SQL = with_gold("", f"""
SELECT last_day(CAST(o.order_date AS DATE)) AS month_end, c.state, count(*) AS orders,
       count(o.shipped_date) AS shipped_orders,
       avg(CAST(o.shipped_date AS DATE) - CAST(o.order_date AS DATE)) AS avg_days_to_ship,
       avg(CAST(o.delivery_date AS DATE) - CAST(o.shipped_date AS DATE)) AS avg_days_to_deliver,
       count(*) FILTER (WHERE o.delivery_date < o.shipped_date) AS delivered_before_shipped
FROM silver_orders o LEFT JOIN silver_customers c USING (customer_id)
WHERE last_day(CAST(o.order_date AS DATE)) {_PERIOD}
GROUP BY 1, 2""")

PAYMENT_MIX_MONTHLY_SQL = with_gold("", f"""
SELECT last_day(CAST(order_date AS DATE)) AS month_end, payment_method, count(*) AS orders,
       CAST(sum(CAST(net_amount AS DECIMAL(20,4))) AS DECIMAL(18,2)) AS net_amount,
       count(*) / sum(count(*)) OVER (PARTITION BY last_day(CAST(order_date AS DATE))) AS order_share
FROM silver_orders
WHERE upper(order_status) = 'COMPLETED' AND last_day(CAST(order_date AS DATE)) {_PERIOD}
GROUP BY 1, 2""")

REVENUE_NEW_VS_RETURNING_SQL = with_gold("""
f AS (SELECT customer_id, last_day(min(sale_date)) AS first_month FROM fact_sales
      WHERE customer_id IS NOT NULL GROUP BY 1),
s AS (SELECT last_day(x.sale_date) AS month_end, x.customer_id, x.order_id, x.net_revenue,
             last_day(x.sale_date) = f.first_month AS is_new
      FROM fact_sales x JOIN f ON f.customer_id = x.customer_id),
spine AS (SELECT last_day(CAST(d AS DATE)) AS month_end
          FROM range(DATE '2024-01-01', DATE '2026-01-01', INTERVAL 1 MONTH) t(d)),
r AS (SELECT month_end, count(DISTINCT customer_id) FILTER (is_new) AS new_buyers,
             count(DISTINCT customer_id) FILTER (NOT is_new) AS returning_buyers,
             count(DISTINCT order_id) FILTER (is_new) AS new_orders,
             count(DISTINCT order_id) FILTER (NOT is_new) AS returning_orders,
             coalesce(sum(net_revenue) FILTER (is_new), 0) AS new_revenue,
             coalesce(sum(net_revenue) FILTER (NOT is_new), 0) AS returning_revenue
      FROM spine LEFT JOIN s USING (month_end) GROUP BY 1)""", """
SELECT *, CAST(returning_revenue AS DOUBLE) / nullif(CAST(new_revenue + returning_revenue AS DOUBLE), 0) AS returning_share
FROM r""")

CROSS_SELL_PAIRS_SQL = with_gold("""
b AS (SELECT DISTINCT order_id, product_id FROM fact_sales WHERE product_id IS NOT NULL),
h AS (SELECT product_id, count(*) AS n FROM b GROUP BY 1),
p AS (SELECT x.product_id AS product_a, y.product_id AS product_b, count(*) AS orders_together
      FROM b x JOIN b y ON x.order_id = y.order_id AND x.product_id < y.product_id GROUP BY 1, 2)""", """
SELECT product_a, product_b, orders_together, orders_together / ha.n AS confidence_ab, orders_together / hb.n AS confidence_ba,
       orders_together * (SELECT count(DISTINCT order_id) FROM b) / (ha.n * hb.n) AS lift
FROM p JOIN h ha ON ha.product_id = product_a JOIN h hb ON hb.product_id = product_b""")

KPI_FUNNEL_BY_DEVICE_SQL = with_gold("""
stages AS (SELECT * FROM (VALUES (1, 'session_start'), (2, 'view_item'), (3, 'add_to_cart'), (4, 'begin_checkout'),
                                 (5, 'purchase')) v(stage, stage_name)),
v AS (SELECT DISTINCT last_day(CAST(make_timestamp(event_timestamp) AS DATE)) AS month_end, stage, stage_name,
             ga_session_id, user_pseudo_id
      FROM silver_events JOIN stages ON event_name = stage_name WHERE event_timestamp IS NOT NULL),
c AS (SELECT month_end, nullif(lower(trim(device_category)), '') AS device, stage, stage_name, count(*) AS sessions
      FROM v LEFT JOIN ga_devices USING (ga_session_id)
      WHERE month_end BETWEEN DATE '2024-01-31' AND DATE '2025-12-31' GROUP BY 1, 2, 3, 4),
s AS (SELECT *, lag(sessions) OVER (PARTITION BY month_end, device ORDER BY stage) AS lower_sessions FROM c),
k AS (SELECT *, row_number() OVER (PARTITION BY month_end, device
                                   ORDER BY lower_sessions IS NULL, sessions / lower_sessions, stage) AS place FROM s)""", """
SELECT month_end, device, stage, stage_name, sessions, coalesce(lower_sessions, sessions) AS previous_sessions,
       sessions / coalesce(lower_sessions, sessions) AS conversion, place = 1 AND lower_sessions IS NOT NULL AS bottleneck
FROM k""")
