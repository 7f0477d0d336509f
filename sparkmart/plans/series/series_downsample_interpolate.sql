-- Daily means of hourly series on a complete day grid, missing days interpolated linearly.
WITH r AS (
    SELECT series_id, ts, arg_min(value, received_at) AS value
    FROM kpi_readings WHERE value IS NOT NULL AND series_id LIKE '%:1h' GROUP BY series_id, ts
), d AS (SELECT series_id, CAST(ts AS DATE) AS day, avg(value) AS mean FROM r GROUP BY 1, 2),
s AS (SELECT series_id, min(day) AS d0, max(day) AS d1 FROM d GROUP BY series_id),
grid AS (SELECT series_id, CAST(unnest(generate_series(d0, d1, INTERVAL 1 DAY)) AS DATE) AS day FROM s),
j AS (SELECT grid.series_id, grid.day, d.mean FROM grid LEFT JOIN d USING (series_id, day))
SELECT series_id, day,
       coalesce(mean,
         (SELECT p.mean + (n.mean - p.mean) * (j.day - p.day) / (n.day - p.day)
          FROM (SELECT day, mean FROM d WHERE d.series_id = j.series_id AND d.day < j.day ORDER BY day DESC LIMIT 1) p,
               (SELECT day, mean FROM d WHERE d.series_id = j.series_id AND d.day > j.day ORDER BY day LIMIT 1) n)) AS value,
       mean IS NULL AS interpolated
FROM j
