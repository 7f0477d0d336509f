-- Current state of each paid order: latest line per order id, kept when its trimmed status is paid.
WITH ranked AS (
    SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY line_id DESC) AS rn
    FROM order_lines
)
SELECT
    order_id,
    line_id,
    shop_id,
    CASE WHEN regexp_full_match(trim(order_date), '([0-9]{4}-[0-9]{2}-[0-9]{2}|[0-9]{4}/[0-9]{2}/[0-9]{2})( [0-9]{2}:[0-9]{2}:[0-9]{2})?')
         THEN CAST(try_strptime(replace(substr(trim(order_date), 1, 10), '/', '-'), '%Y-%m-%d') AS DATE) END AS order_day,
    product_id,
    buyer_id,
    coalesce(quantity, 0) AS quantity,
    coalesce(CASE WHEN regexp_full_match(trim(payment_amount), '-?[0-9]+(\.[0-9]+)?') THEN CAST(trim(payment_amount) AS DOUBLE) END, 0) AS payment_amount,
    coalesce(CASE WHEN regexp_full_match(trim(refund_amount), '-?[0-9]+(\.[0-9]+)?') THEN CAST(trim(refund_amount) AS DOUBLE) END, 0) AS refund_amount,
    trim(order_status) AS order_status
FROM ranked
WHERE rn = 1
  AND trim(order_status) IN ('paid', 'completed', 'shipped', '已支付', '已发货', '已完成', '交易成功')
