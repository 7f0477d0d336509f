-- Paid GMV and orders of every place shipped to.
WITH o AS (
    SELECT *, CASE WHEN regexp_full_match(trim(order_date), '([0-9]{4}-[0-9]{2}-[0-9]{2}|[0-9]{4}/[0-9]{2}/[0-9]{2})( [0-9]{2}:[0-9]{2}:[0-9]{2})?')
                   THEN CAST(try_strptime(replace(substr(trim(order_date), 1, 10), '/', '-'), '%Y-%m-%d') AS DATE) END AS day,
           coalesce(CASE WHEN regexp_full_match(trim(payment_amount), '-?[0-9]+(\.[0-9]+)?') THEN CAST(trim(payment_amount) AS DOUBLE) END, 0) AS pay,
           coalesce(CASE WHEN regexp_full_match(trim(refund_amount), '-?[0-9]+(\.[0-9]+)?') THEN CAST(trim(refund_amount) AS DOUBLE) END, 0) AS refund,
           trim(order_status) IN ('paid', 'completed', 'shipped', '已支付', '已发货', '已完成', '交易成功') AS valid
    FROM order_lines
), t AS (
    SELECT *, CASE WHEN regexp_full_match(trim(stat_date), '([0-9]{4}-[0-9]{2}-[0-9]{2}|[0-9]{4}/[0-9]{2}/[0-9]{2})( [0-9]{2}:[0-9]{2}:[0-9]{2})?')
                   THEN CAST(try_strptime(replace(substr(trim(stat_date), 1, 10), '/', '-'), '%Y-%m-%d') AS DATE) END AS day
    FROM traffic_daily
), a AS (
    SELECT *, CASE WHEN regexp_full_match(trim(stat_date), '([0-9]{4}-[0-9]{2}-[0-9]{2}|[0-9]{4}/[0-9]{2}/[0-9]{2})( [0-9]{2}:[0-9]{2}:[0-9]{2})?')
                   THEN CAST(try_strptime(replace(substr(trim(stat_date), 1, 10), '/', '-'), '%Y-%m-%d') AS DATE) END AS day
    FROM ad_daily
), eff AS (
    SELECT *, trim(ship_city) AS city FROM (SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY line_id DESC) AS rn FROM o) WHERE rn = 1 AND valid
), x AS (
    SELECT eff.*, coalesce(a1.name, a2.name, a3.name) AS name FROM eff LEFT JOIN place_points a1 ON a1.name = city
    LEFT JOIN place_points a2 ON a2.name = regexp_replace(city, '[市县区镇]$', '') LEFT JOIN place_points a3 ON a3.name = city || '市' WHERE city <> ''
)
SELECT coalesce(x.name, city) AS place, longitude, latitude, sum(pay) AS gmv, count(*) AS orders
FROM x LEFT JOIN place_points USING (name) GROUP BY ALL
