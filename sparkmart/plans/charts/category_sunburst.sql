-- Paid GMV over every prefix of category, sub-category and brand.
WITH ranked AS (
    SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY line_id DESC) AS rn FROM order_lines
), eff AS (
    SELECT order_id, product_id, channel, ship_city,
           coalesce(lower(trim(channel)), 'unknown') AS ch,
           CASE WHEN regexp_full_match(trim(order_date), '([0-9]{4}-[0-9]{2}-[0-9]{2}|[0-9]{4}/[0-9]{2}/[0-9]{2})( [0-9]{2}:[0-9]{2}:[0-9]{2})?')
                THEN CAST(try_strptime(replace(substr(trim(order_date), 1, 10), '/', '-'), '%Y-%m-%d') AS DATE) END AS day,
           coalesce(CASE WHEN regexp_full_match(trim(payment_amount), '-?[0-9]+(\.[0-9]+)?') THEN CAST(trim(payment_amount) AS DOUBLE) END, 0) AS pay
    FROM ranked
    WHERE rn = 1 AND trim(order_status) IN ('paid', 'completed', 'shipped', '已支付', '已发货', '已完成', '交易成功')
), effc AS (
    SELECT eff.*, coalesce(p.category, 'unknown') AS category
    FROM eff LEFT JOIN products p ON trim(eff.product_id) = trim(p.product_id)
)

, r AS (
    SELECT coalesce(trim(p.category), 'unknown') AS l1, coalesce(trim(p.sub_category), 'unknown') AS l2,
           coalesce(trim(p.brand), 'unknown') AS l3, pay
    FROM eff JOIN products p ON trim(eff.product_id) = trim(p.product_id) WHERE pay > 0
)
SELECT 'category=' || l1 AS id, '' AS parent, 1 AS depth, l1 AS label, sum(pay) AS value FROM r GROUP BY l1
UNION ALL
SELECT 'category=' || l1 || '|sub_category=' || l2, 'category=' || l1, 2, l2, sum(pay) FROM r GROUP BY l1, l2
UNION ALL
SELECT 'category=' || l1 || '|sub_category=' || l2 || '|brand=' || l3, 'category=' || l1 || '|sub_category=' || l2, 3, l3, sum(pay)
FROM r GROUP BY l1, l2, l3
