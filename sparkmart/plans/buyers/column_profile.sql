-- Profile of every buyer_profiles column in table order.
WITH t AS (SELECT * FROM buyer_profiles), n AS (SELECT count(*) AS rows FROM t),
num AS (
    SELECT 'age' AS c, 5 AS pos, 'double' AS type, age AS x FROM t
    UNION ALL SELECT 'visits_90d', 7, 'bigint', visits_90d FROM t
    UNION ALL SELECT 'orders_90d', 8, 'bigint', orders_90d FROM t
    UNION ALL SELECT 'spend_90d', 9, 'double', spend_90d FROM t
    UNION ALL SELECT 'refund_count', 10, 'bigint', refund_count FROM t
    UNION ALL SELECT 'avg_discount', 11, 'double', avg_discount FROM t
    UNION ALL SELECT 'days_since_last', 12, 'double', days_since_last FROM t
    UNION ALL SELECT 'churned', 13, 'int', churned FROM t
), ns AS (
    SELECT pos, c, type, count(*) FILTER (WHERE x IS NULL) AS nulls, avg(x) AS mean, stddev_samp(x) AS std, min(x) AS mn,
           quantile_cont(x, 0.25) AS q1, quantile_cont(x, 0.5) AS med, quantile_cont(x, 0.75) AS q3, max(x) AS mx
    FROM num GROUP BY pos, c, type
), other AS (
    SELECT 1 AS pos, 'buyer_id' AS c, 'string' AS type, count(*) FILTER (WHERE buyer_id IS NULL) AS nulls FROM t
    UNION ALL SELECT 2, 'signup_date', 'date', count(*) FILTER (WHERE signup_date IS NULL) FROM t
    UNION ALL SELECT 3, 'city', 'string', count(*) FILTER (WHERE city IS NULL) FROM t
    UNION ALL SELECT 4, 'gender', 'string', count(*) FILTER (WHERE gender IS NULL) FROM t
    UNION ALL SELECT 6, 'member_level', 'string', count(*) FILTER (WHERE member_level IS NULL) FROM t
    UNION ALL SELECT 14, 'segment', 'string', count(*) FILTER (WHERE segment IS NULL) FROM t
), u AS (
    SELECT pos, c, type, nulls, mean, std, mn, q1, med, q3, mx FROM ns
    UNION ALL SELECT pos, c, type, nulls, NULL, NULL, NULL, NULL, NULL, NULL, NULL FROM other
)
SELECT CAST(pos AS INTEGER) AS position, c AS column_name, type, rows, nulls,
       CASE WHEN rows > 0 THEN round(nulls / rows * 100, 2) END AS null_pct,
       CAST(mean AS DOUBLE) AS mean, CAST(std AS DOUBLE) AS std, CAST(mn AS DOUBLE) AS min, CAST(q1 AS DOUBLE) AS q1,
       CAST(med AS DOUBLE) AS median, CAST(q3 AS DOUBLE) AS q3, CAST(mx AS DOUBLE) AS max
FROM u CROSS JOIN n
