-- Median fill of every numeric buyer column: fill value and null counts before and after.
WITH t AS (SELECT * FROM buyer_profiles),
v AS (
    SELECT 'age' AS c, CAST(age AS DOUBLE) AS x FROM t
    UNION ALL SELECT 'visits_90d', visits_90d FROM t
    UNION ALL SELECT 'orders_90d', orders_90d FROM t
    UNION ALL SELECT 'spend_90d', spend_90d FROM t
    UNION ALL SELECT 'refund_count', refund_count FROM t
    UNION ALL SELECT 'avg_discount', avg_discount FROM t
    UNION ALL SELECT 'days_since_last', days_since_last FROM t
    UNION ALL SELECT 'churned', churned FROM t
), s AS (SELECT c, quantile_cont(x, 0.5) AS f, count(*) FILTER (WHERE x IS NULL) AS nb FROM v GROUP BY c)
SELECT c AS column_name, 'median' AS method, CAST(f AS DOUBLE) AS fill_value, nb AS nulls_before,
       CASE WHEN f IS NULL THEN nb ELSE 0 END AS nulls_after, nb - CASE WHEN f IS NULL THEN nb ELSE 0 END AS filled
FROM s
