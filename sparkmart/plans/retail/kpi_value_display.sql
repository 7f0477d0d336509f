-- Display text of each shop's paid GMV.
WITH ranked AS (
    SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY line_id DESC) AS rn FROM order_lines
), g AS (
    SELECT shop_id,
           sum(coalesce(CASE WHEN regexp_full_match(trim(payment_amount), '-?[0-9]+(\.[0-9]+)?') THEN CAST(trim(payment_amount) AS DOUBLE) END, 0)) AS v
    FROM ranked
    WHERE rn = 1 AND trim(order_status) IN ('paid', 'completed', 'shipped', '已支付', '已发货', '已完成', '交易成功')
    GROUP BY shop_id
)
SELECT shop_id, v AS value,
       CASE WHEN abs(v) >= 100000000 THEN printf('%.2f', v / 100000000) || ' 亿'
            WHEN abs(v) >= 10000 THEN printf('%.1f', v / 10000) || ' 万'
            WHEN v = floor(v) THEN CAST(CAST(v AS BIGINT) AS VARCHAR)
            ELSE printf('%.2f', v) END AS display
FROM g
