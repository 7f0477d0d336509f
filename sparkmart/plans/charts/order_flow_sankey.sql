-- Orders flowing channel -> category -> status group, each order judged by its latest line.
WITH ranked AS (
    SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY line_id DESC) AS rn FROM order_lines
), o AS (
    SELECT 'channel:' || coalesce(lower(trim(r.channel)), 'unknown') AS c,
           'category:' || coalesce(p.category, 'unknown') AS k,
           CASE WHEN coalesce(trim(r.order_status) IN ('paid', 'completed', 'shipped', '已支付', '已发货', '已完成', '交易成功'), false)
                THEN 'status:paid' ELSE 'status:other' END AS s
    FROM ranked r LEFT JOIN products p ON trim(r.product_id) = trim(p.product_id)
    WHERE r.rn = 1
)
SELECT c AS source, k AS target, count(*) AS value, 0 AS layer FROM o GROUP BY c, k
UNION ALL
SELECT k, s, count(*), 1 FROM o GROUP BY k, s
