-- Change of each product's GMV since last week, split into traffic, conversion and order value.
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
), b AS (SELECT min(day) AS first, max(day) AS last FROM (SELECT day FROM o UNION ALL SELECT day FROM t UNION ALL SELECT day FROM a)),
c AS (SELECT first, last, greatest(first, last - 6) AS start FROM b),
p AS (SELECT start, last, start - 1 AS before, start - 1 - CAST(last - start AS INT) AS early, start - 1 - CAST(last - start AS INT) >= first AS compared FROM c),
op AS (SELECT o.*, CASE WHEN day BETWEEN start AND last THEN 1 WHEN day BETWEEN early AND before THEN 0 END AS period FROM o CROSS JOIN p),
tp AS (SELECT t.*, CASE WHEN day BETWEEN start AND last THEN 1 WHEN day BETWEEN early AND before THEN 0 END AS period FROM t CROSS JOIN p),
ap AS (SELECT a.*, CASE WHEN day BETWEEN start AND last THEN 1 WHEN day BETWEEN early AND before THEN 0 END AS period FROM a CROSS JOIN p),
eff AS (
    SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY order_id, period ORDER BY line_id DESC) AS rn FROM op WHERE period IS NOT NULL)
    WHERE rn = 1 AND valid
), x AS (
    SELECT shop_id, coalesce(trim(product_id), '') AS product_id, period, pay AS g, 1 AS o, 0 AS v FROM eff
    UNION ALL SELECT shop_id, coalesce(trim(product_id), ''), period, 0, 0, coalesce(visitors, 0) FROM tp WHERE period IS NOT NULL
), s AS (
    SELECT shop_id, product_id, coalesce(sum(g) FILTER (WHERE period = 0), 0) AS g0, coalesce(sum(g) FILTER (WHERE period = 1), 0) AS g1,
           coalesce(sum(o) FILTER (WHERE period = 0), 0) AS o0, coalesce(sum(o) FILTER (WHERE period = 1), 0) AS o1,
           coalesce(sum(v) FILTER (WHERE period = 0), 0) AS v0, coalesce(sum(v) FILTER (WHERE period = 1), 0) AS v1
    FROM x GROUP BY ALL
)
SELECT shop_id, product_id, g0 AS previous_gmv, g1 AS current_gmv,
       round(CASE WHEN v0 > 0 AND v1 > 0 AND o0 > 0 THEN g0 * (v1 / v0 - 1) ELSE 0 END, 6) AS traffic_effect,
       round(CASE WHEN v0 > 0 AND v1 > 0 AND o0 > 0 THEN g0 * (o1 / o0 - v1 / v0) ELSE 0 END, 6) AS conversion_effect,
       round(CASE WHEN v0 > 0 AND v1 > 0 AND o0 > 0 THEN g1 - g0 * o1 / o0 ELSE 0 END, 6) AS order_value_effect,
       round(CASE WHEN v0 > 0 AND v1 > 0 AND o0 > 0 THEN 0 ELSE g1 - g0 END, 6) AS unexplained
FROM s CROSS JOIN p WHERE compared
