-- Per shop, the five traffic stages of the current 7-day period with stage-to-stage rates.
WITH days AS (
    SELECT trim(order_date) AS t FROM order_lines
    UNION ALL SELECT trim(stat_date) FROM traffic_daily
    UNION ALL SELECT trim(stat_date) FROM ad_daily
), b AS (
    SELECT min(day) AS first, max(day) AS last FROM (
        SELECT CASE WHEN regexp_full_match(t, '([0-9]{4}-[0-9]{2}-[0-9]{2}|[0-9]{4}/[0-9]{2}/[0-9]{2})( [0-9]{2}:[0-9]{2}:[0-9]{2})?')
                    THEN CAST(try_strptime(replace(substr(t, 1, 10), '/', '-'), '%Y-%m-%d') AS DATE) END AS day
        FROM days
    )
), p AS (
    SELECT greatest(first, CAST(last - INTERVAL 6 DAY AS DATE)) AS cs, last AS ce FROM b
), tr AS (
    SELECT shop_id, impressions, clicks, visitors, add_to_cart_users, payment_buyers,
           CASE WHEN regexp_full_match(trim(stat_date), '([0-9]{4}-[0-9]{2}-[0-9]{2}|[0-9]{4}/[0-9]{2}/[0-9]{2})( [0-9]{2}:[0-9]{2}:[0-9]{2})?')
                THEN CAST(try_strptime(replace(substr(trim(stat_date), 1, 10), '/', '-'), '%Y-%m-%d') AS DATE) END AS day
    FROM traffic_daily
), s AS (
    SELECT shop_id,
           coalesce(sum(coalesce(impressions, 0)) FILTER (WHERE day BETWEEN cs AND ce), 0) AS s1,
           coalesce(sum(coalesce(clicks, 0)) FILTER (WHERE day BETWEEN cs AND ce), 0) AS s2,
           coalesce(sum(coalesce(visitors, 0)) FILTER (WHERE day BETWEEN cs AND ce), 0) AS s3,
           coalesce(sum(coalesce(add_to_cart_users, 0)) FILTER (WHERE day BETWEEN cs AND ce), 0) AS s4,
           coalesce(sum(coalesce(payment_buyers, 0)) FILTER (WHERE day BETWEEN cs AND ce), 0) AS s5
    FROM tr CROSS JOIN p GROUP BY shop_id
)
SELECT shop_id, 1 AS stage_order, 'impressions' AS stage, s1 AS value, CAST(NULL AS DOUBLE) AS rate_from_previous FROM s
UNION ALL SELECT shop_id, 2, 'clicks', s2, CASE WHEN s1 <> 0 THEN s2 / s1 END FROM s
UNION ALL SELECT shop_id, 3, 'visitors', s3, CASE WHEN s2 <> 0 THEN s3 / s2 END FROM s
UNION ALL SELECT shop_id, 4, 'add_to_cart_users', s4, CASE WHEN s3 <> 0 THEN s4 / s3 END FROM s
UNION ALL SELECT shop_id, 5, 'payment_buyers', s5, CASE WHEN s4 <> 0 THEN s5 / s4 END FROM s
