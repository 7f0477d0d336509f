-- Per shop: paid GMV, minus refunds, ending at net sales.
WITH ranked AS (
    SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY line_id DESC) AS rn FROM order_lines
), g AS (
    SELECT shop_id,
           sum(coalesce(CASE WHEN regexp_full_match(trim(payment_amount), '-?[0-9]+(\.[0-9]+)?') THEN CAST(trim(payment_amount) AS DOUBLE) END, 0)) AS gmv,
           sum(coalesce(CASE WHEN regexp_full_match(trim(refund_amount), '-?[0-9]+(\.[0-9]+)?') THEN CAST(trim(refund_amount) AS DOUBLE) END, 0)) AS refund
    FROM ranked
    WHERE rn = 1 AND trim(order_status) IN ('paid', 'completed', 'shipped', '已支付', '已发货', '已完成', '交易成功')
    GROUP BY shop_id
)
SELECT shop_id, 1 AS step, 'paid_gmv' AS label, 'absolute' AS kind, gmv AS delta, gmv AS running FROM g
UNION ALL SELECT shop_id, 2, 'refunds', 'relative', -refund, gmv - refund FROM g
UNION ALL SELECT shop_id, 3, 'net_sales', 'total', gmv - refund, gmv - refund FROM g
