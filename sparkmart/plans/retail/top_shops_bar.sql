-- The 10 shops with the highest paid GMV.
WITH ranked AS (
    SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY line_id DESC) AS rn FROM order_lines
), g AS (
    SELECT shop_id,
           sum(coalesce(CASE WHEN regexp_full_match(trim(payment_amount), '-?[0-9]+(\.[0-9]+)?') THEN CAST(trim(payment_amount) AS DOUBLE) END, 0)) AS value
    FROM ranked
    WHERE rn = 1 AND trim(order_status) IN ('paid', 'completed', 'shipped', '已支付', '已发货', '已完成', '交易成功')
    GROUP BY shop_id
)
SELECT CAST(row_number() OVER (ORDER BY value DESC, shop_id) AS INTEGER) AS rank, shop_id, value
FROM g ORDER BY value DESC, shop_id LIMIT 10
