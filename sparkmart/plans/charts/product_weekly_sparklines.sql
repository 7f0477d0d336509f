-- Weekly paid GMV of every product as one list, with its first and last value.
WITH ranked AS (
    SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY line_id DESC) AS rn FROM order_lines
), eff AS (
    SELECT *, nullif(trim(product_id), '') AS product, nullif(trim(buyer_id), '') AS buyer,
           CASE WHEN regexp_full_match(trim(order_date), '([0-9]{4}-[0-9]{2}-[0-9]{2}|[0-9]{4}/[0-9]{2}/[0-9]{2})( [0-9]{2}:[0-9]{2}:[0-9]{2})?')
                THEN CAST(try_strptime(replace(substr(trim(order_date), 1, 10), '/', '-'), '%Y-%m-%d') AS DATE) END AS day,
           CASE WHEN regexp_full_match(trim(payment_amount), '-?[0-9]+(\.[0-9]+)?') THEN CAST(trim(payment_amount) AS DOUBLE) END AS pay
    FROM ranked
    WHERE rn = 1 AND trim(order_status) IN ('paid', 'completed', 'shipped', '已支付', '已发货', '已完成', '交易成功')
), w AS (SELECT *, CAST(date_trunc('week', day) AS DATE) AS week FROM eff WHERE day IS NOT NULL),
weeks AS (SELECT unnest(generate_series(min(week), max(week), INTERVAL 7 DAY))::DATE AS week FROM w),
grid AS (
    SELECT p.product, k.week, coalesce(sum(w.pay), 0) AS gmv
    FROM (SELECT DISTINCT product FROM w WHERE product IS NOT NULL) p CROSS JOIN weeks k
    LEFT JOIN w ON w.product = p.product AND w.week = k.week GROUP BY ALL
), lists AS (SELECT product AS product_id, list(gmv ORDER BY week) AS weekly_gmv FROM grid GROUP BY product)
SELECT product_id, weekly_gmv, weekly_gmv[1] AS start_value, weekly_gmv[-1] AS end_value, weekly_gmv[-1] - weekly_gmv[1] AS change,
       CASE WHEN weekly_gmv[-1] >= weekly_gmv[1] THEN 'up' ELSE 'down' END AS trend
FROM lists
