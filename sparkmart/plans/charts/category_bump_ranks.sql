-- Weekly category GMV ranks, tracked for the top five categories of the last week.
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

, w AS (SELECT CAST(date_trunc('week', day) AS DATE) AS week, category, sum(pay) AS gmv FROM effc WHERE day IS NOT NULL GROUP BY 1, 2),
r AS (SELECT week, category, gmv, CAST(rank() OVER (PARTITION BY week ORDER BY gmv DESC) AS INTEGER) AS rank FROM w),
t AS (SELECT category FROM r WHERE week = (SELECT max(week) FROM w) ORDER BY rank, category LIMIT 5)
SELECT week, category, gmv, rank FROM r WHERE category IN (SELECT category FROM t)
