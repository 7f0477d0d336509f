-- Per exported product id and name: GMV, refunds, units, orders and refund rate of effective orders.
WITH ranked AS (
    SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY line_id DESC) AS rn
    FROM order_lines
), eff AS (
    SELECT product_id, product_name, order_id, coalesce(quantity, 0) AS quantity,
           coalesce(CASE WHEN regexp_full_match(trim(payment_amount), '-?[0-9]+(\.[0-9]+)?') THEN CAST(trim(payment_amount) AS DOUBLE) END, 0) AS pay,
           coalesce(CASE WHEN regexp_full_match(trim(refund_amount), '-?[0-9]+(\.[0-9]+)?') THEN CAST(trim(refund_amount) AS DOUBLE) END, 0) AS refund
    FROM ranked
    WHERE rn = 1 AND trim(order_status) IN ('paid', 'completed', 'shipped', '已支付', '已发货', '已完成', '交易成功')
)
SELECT product_id, product_name, sum(pay) AS paid_gmv, sum(refund) AS refund_amount, sum(quantity) AS units_sold,
       count(DISTINCT order_id) AS paid_orders,
       CASE WHEN sum(pay) <> 0 THEN sum(refund) / sum(pay) END AS refund_rate
FROM eff GROUP BY product_id, product_name
