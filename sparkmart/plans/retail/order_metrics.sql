-- Eight order metrics per shop over effective orders of all days.
WITH ranked AS (
    SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY line_id DESC) AS rn
    FROM order_lines
), eff AS (
    SELECT shop_id, order_id, buyer_id,
           coalesce(quantity, 0) AS quantity,
           coalesce(CASE WHEN regexp_full_match(trim(payment_amount), '-?[0-9]+(\.[0-9]+)?') THEN CAST(trim(payment_amount) AS DOUBLE) END, 0) AS pay,
           coalesce(CASE WHEN regexp_full_match(trim(refund_amount), '-?[0-9]+(\.[0-9]+)?') THEN CAST(trim(refund_amount) AS DOUBLE) END, 0) AS refund
    FROM ranked
    WHERE rn = 1 AND trim(order_status) IN ('paid', 'completed', 'shipped', '已支付', '已发货', '已完成', '交易成功')
), per_shop AS (
    SELECT shop_id, sum(pay) AS gmv, CAST(count(DISTINCT order_id) AS DOUBLE) AS orders,
           CAST(count(DISTINCT buyer_id) AS DOUBLE) AS buyers, sum(quantity) AS units, sum(refund) AS refund
    FROM eff GROUP BY shop_id
)
SELECT shop_id, metric, value FROM (
    SELECT shop_id, 'paid_gmv' AS metric, gmv AS value FROM per_shop
    UNION ALL SELECT shop_id, 'paid_orders', orders FROM per_shop
    UNION ALL SELECT shop_id, 'paid_buyers', buyers FROM per_shop
    UNION ALL SELECT shop_id, 'units_sold', units FROM per_shop
    UNION ALL SELECT shop_id, 'refund_amount', refund FROM per_shop
    UNION ALL SELECT shop_id, 'net_sales', gmv - refund FROM per_shop
    UNION ALL SELECT shop_id, 'average_order_value', CASE WHEN orders <> 0 THEN gmv / orders END FROM per_shop
    UNION ALL SELECT shop_id, 'refund_rate', CASE WHEN gmv <> 0 THEN refund / gmv END FROM per_shop
)
