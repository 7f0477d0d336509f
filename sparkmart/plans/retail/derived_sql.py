"""SQL statements built on the period comparison statement (DuckDB dialect)."""

from sparkmart.plans.sql import statement

_PERIOD_COMPARISON = statement("sparkmart.plans.retail", "period_comparison")

# Nine headline cards per shop with display text of the current value.
KPI_CARDS_SQL = f"""
WITH pc AS ({_PERIOD_COMPARISON}),
cards AS (
    SELECT * FROM (VALUES
        (1, 'paid_gmv', 'currency'), (2, 'net_sales', 'currency'), (3, 'paid_orders', 'count'),
        (4, 'average_order_value', 'currency'), (5, 'visitors', 'count'),
        (6, 'payment_conversion_rate', 'percent'), (7, 'refund_rate', 'percent'),
        (8, 'ad_spend', 'currency'), (9, 'roas', 'ratio')) AS v(position, metric, unit)
)
SELECT pc.shop_id, CAST(cards.position AS INTEGER) AS position, pc.metric, pc.current_value, pc.previous_value, pc.change,
       CASE WHEN pc.current_value IS NULL THEN '无法计算'
            WHEN unit = 'currency' THEN '¥' || format('{{:,.2f}}', pc.current_value)
            WHEN unit = 'percent' THEN format('{{:.2f}}', pc.current_value * 100) || '%'
            WHEN unit = 'ratio' THEN format('{{:.2f}}', pc.current_value)
            ELSE format('{{:,.0f}}', round(pc.current_value)) END AS formatted
FROM pc JOIN cards ON pc.metric = cards.metric
"""

# Which diagnosis rules fire per shop (no rows without a comparison period).
DIAGNOSIS_RULE_HITS_SQL = f"""
WITH pc AS ({_PERIOD_COMPARISON}),
w AS (
    SELECT shop_id,
           max(change) FILTER (WHERE metric = 'paid_gmv') AS c_gmv,
           max(change) FILTER (WHERE metric = 'visitors') AS c_vis,
           max(change) FILTER (WHERE metric = 'payment_conversion_rate') AS c_conv,
           max(change) FILTER (WHERE metric = 'ad_spend') AS c_spend,
           max(change) FILTER (WHERE metric = 'ad_revenue') AS c_rev,
           max(change) FILTER (WHERE metric = 'roas') AS c_roas,
           max(current_value) FILTER (WHERE metric = 'refund_rate') AS refund_rate,
           max(change) FILTER (WHERE metric = 'refund_rate') AS c_refund_rate,
           max(current_value) FILTER (WHERE metric = 'impressions') AS impressions,
           max(change) FILTER (WHERE metric = 'ctr') AS c_ctr,
           max(change) FILTER (WHERE metric = 'add_to_cart_users') AS c_cart,
           max(change) FILTER (WHERE metric = 'payment_buyers') AS c_buyers,
           bool_or(previous_value IS NOT NULL) AS any_prev
    FROM pc GROUP BY shop_id
), has AS (
    SELECT count(*) FILTER (WHERE previous_value IS NOT NULL) > 0 AS h FROM pc
), r AS (
    SELECT shop_id, 'gmv_drop_conversion' AS rule,
           coalesce(c_gmv < -0.20, false) AND coalesce(abs(c_vis) <= 0.05, false) AND coalesce(c_conv < -0.15, false) AS fired FROM w
    UNION ALL SELECT shop_id, 'traffic_up_sales_flat',
           coalesce(c_vis > 0.20, false) AND coalesce(c_gmv < 0.05, false) AND coalesce(c_conv < -0.10, false) FROM w
    UNION ALL SELECT shop_id, 'ad_efficiency_drop',
           (coalesce(c_spend > 0.20, false) AND coalesce(c_rev < 0, false)) OR coalesce(c_roas < -0.20, false) FROM w
    UNION ALL SELECT shop_id, 'refund_risk', coalesce(refund_rate > 0.15, false) OR coalesce(c_refund_rate > 0.02, false) FROM w
    UNION ALL SELECT shop_id, 'ctr_drop', coalesce(impressions > 0, false) AND coalesce(c_ctr < -0.15, false) FROM w
    UNION ALL SELECT shop_id, 'checkout_drop', coalesce(c_cart >= -0.05, false) AND coalesce(c_buyers < -0.15, false) FROM w
)
SELECT shop_id, rule, fired FROM r WHERE (SELECT h FROM has)
"""
