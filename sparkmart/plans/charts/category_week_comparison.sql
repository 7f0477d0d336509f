-- Six measures of every product category, this week against last.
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
), long AS (
    SELECT product_id, period, 'paid_gmv' AS measure, pay AS v FROM eff UNION ALL SELECT product_id, period, 'refund_amount', refund FROM eff
    UNION ALL SELECT product_id, period, 'visitors', visitors FROM tp UNION ALL SELECT product_id, period, 'payment_buyers', payment_buyers FROM tp
    UNION ALL SELECT product_id, period, 'ad_spend', ad_spend FROM ap UNION ALL SELECT product_id, period, 'ad_revenue', ad_revenue FROM ap
), x AS (
    SELECT coalesce(category, 'unknown') AS category, period, measure, v, compared
    FROM long LEFT JOIN products r ON trim(long.product_id) = trim(r.product_id) CROSS JOIN p WHERE period = 1 OR (period = 0 AND compared)
), m AS (SELECT DISTINCT measure FROM long), k AS (SELECT DISTINCT category FROM x),
s AS (
    SELECT m.measure, k.category, coalesce(sum(v) FILTER (WHERE period = 1), 0) AS now, coalesce(sum(v) FILTER (WHERE period = 0), 0) AS earlier
    FROM m CROSS JOIN k LEFT JOIN x ON x.measure = m.measure AND x.category = k.category GROUP BY ALL
)
SELECT measure, category, now AS current_value, CASE WHEN compared THEN earlier END AS previous_value,
       CASE WHEN compared THEN now - earlier END AS change, CASE WHEN compared THEN (now + earlier) / 2 END AS midpoint
FROM s CROSS JOIN p
