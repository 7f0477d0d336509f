-- Marimekko: category columns by GMV share, channel segments by share within the category.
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

, pr AS (SELECT category, ch AS channel, sum(pay) AS value FROM effc GROUP BY 1, 2),
c AS (SELECT category, sum(value) AS g FROM pr GROUP BY category),
cw AS (SELECT category, g, g / sum(g) OVER () AS width FROM c),
cl AS (SELECT category, g, width, coalesce(sum(width) OVER (ORDER BY g DESC, category ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS lft FROM cw)
SELECT pr.category, pr.channel, pr.value, CASE WHEN cl.g <> 0 THEN pr.value / cl.g END AS share, cl.width, cl.lft AS "left", cl.lft + cl.width / 2 AS centre
FROM pr JOIN cl ON pr.category = cl.category
