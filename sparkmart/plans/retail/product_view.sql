-- Product traffic left-joined with product order results on non-null product id.
WITH ranked AS (
    SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY line_id DESC) AS rn
    FROM order_lines
), eff AS (
    SELECT product_id, product_name,
           coalesce(CASE WHEN regexp_full_match(trim(payment_amount), '-?[0-9]+(\.[0-9]+)?') THEN CAST(trim(payment_amount) AS DOUBLE) END, 0) AS pay,
           coalesce(CASE WHEN regexp_full_match(trim(refund_amount), '-?[0-9]+(\.[0-9]+)?') THEN CAST(trim(refund_amount) AS DOUBLE) END, 0) AS refund
    FROM ranked
    WHERE rn = 1 AND trim(order_status) IN ('paid', 'completed', 'shipped', '已支付', '已发货', '已完成', '交易成功')
), po AS (
    SELECT product_id, product_name AS order_product_name, sum(pay) AS paid_gmv, sum(refund) AS refund_amount,
           CASE WHEN sum(pay) <> 0 THEN sum(refund) / sum(pay) END AS refund_rate
    FROM eff GROUP BY product_id, product_name
), pt AS (
    SELECT product_id, product_name,
           sum(coalesce(impressions, 0)) AS impressions, sum(coalesce(clicks, 0)) AS clicks,
           sum(coalesce(visitors, 0)) AS visitors, sum(coalesce(add_to_cart_users, 0)) AS add_to_cart_users,
           sum(coalesce(payment_buyers, 0)) AS payment_buyers,
           CASE WHEN sum(coalesce(impressions, 0)) <> 0 THEN sum(coalesce(clicks, 0)) / sum(coalesce(impressions, 0)) END AS ctr,
           CASE WHEN sum(coalesce(visitors, 0)) <> 0 THEN sum(coalesce(payment_buyers, 0)) / sum(coalesce(visitors, 0)) END AS payment_conversion_rate
    FROM traffic_daily GROUP BY product_id, product_name
)
SELECT pt.product_id, pt.product_name, impressions, clicks, visitors, add_to_cart_users, payment_buyers, ctr,
       payment_conversion_rate, po.order_product_name, po.paid_gmv, po.refund_amount, po.refund_rate
FROM pt LEFT JOIN po ON pt.product_id = po.product_id
