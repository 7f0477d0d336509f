-- Visitors per category around the year; months without rows lie on the line between their neighbours.
WITH t AS (
    SELECT coalesce(p.category, 'unknown') AS category, month(day) AS month, coalesce(visitors, 0) AS visitors
    FROM (SELECT *, CASE WHEN regexp_full_match(trim(stat_date), '([0-9]{4}-[0-9]{2}-[0-9]{2}|[0-9]{4}/[0-9]{2}/[0-9]{2})( [0-9]{2}:[0-9]{2}:[0-9]{2})?')
            THEN CAST(try_strptime(replace(substr(trim(stat_date), 1, 10), '/', '-'), '%Y-%m-%d') AS DATE) END AS day FROM traffic_daily) d LEFT JOIN products p ON trim(d.product_id) = trim(p.product_id)
    WHERE day IS NOT NULL
), months AS (SELECT month, row_number() OVER (ORDER BY month) - 1 AS i, count(*) OVER () AS n FROM (SELECT DISTINCT month FROM t)),
known AS (SELECT category, i, sum(visitors) AS v FROM t JOIN months USING (month) GROUP BY ALL),
grid AS (
    SELECT c.category, m.month, m.i, m.n, max(k.i) FILTER (WHERE k.i <= m.i) AS lo, min(k.i) FILTER (WHERE k.i >= m.i) AS hi
    FROM (SELECT DISTINCT category FROM t) c CROSS JOIN months m JOIN known k ON k.category = c.category GROUP BY ALL
)
SELECT g.category, CAST(month AS INT) AS month, 360.0::DOUBLE * g.i / n AS angle,
       CASE WHEN lo < hi THEN l.v + (h.v - l.v) * (g.i - lo) / (hi - lo) ELSE l.v END AS visitors, coalesce(lo <> hi, true) AS filled
FROM grid g JOIN known l ON l.category = g.category AND l.i = coalesce(lo, hi) JOIN known h ON h.category = g.category AND h.i = coalesce(hi, lo)
