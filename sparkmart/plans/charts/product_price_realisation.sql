-- Price paid per unit against the list price.
WITH ranked AS (
    SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY line_id DESC) AS rn FROM order_lines
), eff AS (
    SELECT *, nullif(trim(product_id), '') AS product, nullif(trim(buyer_id), '') AS buyer,
           CASE WHEN regexp_full_match(trim(order_date), '([0-9]{4}-[0-9]{2}-[0-9]{2}|[0-9]{4}/[0-9]{2}/[0-9]{2})( [0-9]{2}:[0-9]{2}:[0-9]{2})?')
                THEN CAST(try_strptime(replace(substr(trim(order_date), 1, 10), '/', '-'), '%Y-%m-%d') AS DATE) END AS day,
           CASE WHEN regexp_full_match(trim(payment_amount), '-?[0-9]+(\.[0-9]+)?') THEN CAST(trim(payment_amount) AS DOUBLE) END AS pay
    FROM ranked
    WHERE rn = 1 AND trim(order_status) IN ('paid', 'completed', 'shipped', '已支付', '已发货', '已完成', '交易成功')
), sold AS (SELECT product, sum(quantity) AS units, sum(pay) AS paid FROM eff WHERE quantity > 0 AND pay >= 0 GROUP BY product)
SELECT s.product AS product_id, units, paid / units AS actual_price, list_price, CASE WHEN list_price <> 0 THEN paid / units / list_price END AS attainment
FROM sold s JOIN products p ON trim(p.product_id) = s.product WHERE list_price >= 0
