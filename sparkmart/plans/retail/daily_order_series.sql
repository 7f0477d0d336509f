-- Daily paid GMV, refunds and net sales per shop from effective orders with a readable day.
WITH ranked AS (
    SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY line_id DESC) AS rn
    FROM order_lines
), eff AS (
    SELECT shop_id,
           CASE WHEN regexp_full_match(trim(order_date), '([0-9]{4}-[0-9]{2}-[0-9]{2}|[0-9]{4}/[0-9]{2}/[0-9]{2})( [0-9]{2}:[0-9]{2}:[0-9]{2})?')
                THEN CAST(try_strptime(replace(substr(trim(order_date), 1, 10), '/', '-'), '%Y-%m-%d') AS DATE) END AS day,
           coalesce(CASE WHEN regexp_full_match(trim(payment_amount), '-?[0-9]+(\.[0-9]+)?') THEN CAST(trim(payment_amount) AS DOUBLE) END, 0) AS pay,
           coalesce(CASE WHEN regexp_full_match(trim(refund_amount), '-?[0-9]+(\.[0-9]+)?') THEN CAST(trim(refund_amount) AS DOUBLE) END, 0) AS refund
    FROM ranked
    WHERE rn = 1 AND trim(order_status) IN ('paid', 'completed', 'shipped', '已支付', '已发货', '已完成', '交易成功')
)
SELECT shop_id, day, sum(pay) AS paid_gmv, sum(refund) AS refund_amount, sum(pay) - sum(refund) AS net_sales
FROM eff WHERE day IS NOT NULL
GROUP BY shop_id, day
