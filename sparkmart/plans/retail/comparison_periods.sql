-- Latest 7 days and the equal span before them, over readable days of all three tables.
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
), c AS (
    SELECT first, last, greatest(first, CAST(last - INTERVAL 6 DAY AS DATE)) AS cs FROM b
)
SELECT cs AS current_start, last AS current_end,
       CAST(cs - INTERVAL 1 DAY - (last - cs) * INTERVAL 1 DAY AS DATE) AS previous_start,
       CAST(cs - INTERVAL 1 DAY AS DATE) AS previous_end,
       coalesce(CAST(cs - INTERVAL 1 DAY - (last - cs) * INTERVAL 1 DAY AS DATE) >= first, false) AS has_comparison
FROM c
