-- Pairs of products that the same buyers bought, with support and lift.
WITH ranked AS (
    SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY line_id DESC) AS rn FROM order_lines
), eff AS (
    SELECT *, nullif(trim(product_id), '') AS product, nullif(trim(buyer_id), '') AS buyer,
           CASE WHEN regexp_full_match(trim(order_date), '([0-9]{4}-[0-9]{2}-[0-9]{2}|[0-9]{4}/[0-9]{2}/[0-9]{2})( [0-9]{2}:[0-9]{2}:[0-9]{2})?')
                THEN CAST(try_strptime(replace(substr(trim(order_date), 1, 10), '/', '-'), '%Y-%m-%d') AS DATE) END AS day,
           CASE WHEN regexp_full_match(trim(payment_amount), '-?[0-9]+(\.[0-9]+)?') THEN CAST(trim(payment_amount) AS DOUBLE) END AS pay
    FROM ranked
    WHERE rn = 1 AND trim(order_status) IN ('paid', 'completed', 'shipped', '已支付', '已发货', '已完成', '交易成功')
), bought AS (SELECT DISTINCT buyer, product FROM eff WHERE buyer IS NOT NULL AND product IS NOT NULL),
n AS (SELECT product, count(*) AS buyers FROM bought GROUP BY product),
b AS (SELECT count(DISTINCT buyer) AS buyers FROM bought),
pairs AS (
    SELECT x.product AS product_a, y.product AS product_b, count(*) AS buyers_both
    FROM bought x JOIN bought y ON x.buyer = y.buyer AND x.product < y.product GROUP BY ALL
)
SELECT product_a, product_b, buyers_both, na.buyers AS buyers_a, nb.buyers AS buyers_b, buyers_both / b.buyers AS support,
       buyers_both * b.buyers / (na.buyers * nb.buyers) AS lift
FROM pairs JOIN n na ON na.product = product_a JOIN n nb ON nb.product = product_b CROSS JOIN b
