-- First and last readable day per retail table and over all three.
WITH days AS (
    SELECT 'order_lines' AS source, trim(order_date) AS t FROM order_lines
    UNION ALL SELECT 'traffic_daily', trim(stat_date) FROM traffic_daily
    UNION ALL SELECT 'ad_daily', trim(stat_date) FROM ad_daily
), parsed AS (
    SELECT source,
           CASE WHEN regexp_full_match(t, '([0-9]{4}-[0-9]{2}-[0-9]{2}|[0-9]{4}/[0-9]{2}/[0-9]{2})( [0-9]{2}:[0-9]{2}:[0-9]{2})?')
                THEN CAST(try_strptime(replace(substr(t, 1, 10), '/', '-'), '%Y-%m-%d') AS DATE) END AS day
    FROM days
), names AS (
    SELECT * FROM (VALUES ('order_lines'), ('traffic_daily'), ('ad_daily')) AS v(source)
)
SELECT n.source, min(p.day) AS first_day, max(p.day) AS last_day
FROM names n LEFT JOIN parsed p ON p.source = n.source
GROUP BY n.source
UNION ALL
SELECT 'all', min(day), max(day) FROM parsed
