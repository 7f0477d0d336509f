-- Season length per series from its median step and number of readings.
WITH d AS (SELECT DISTINCT series_id, ts FROM kpi_readings WHERE value IS NOT NULL),
g AS (SELECT series_id, (epoch_us(ts) - lag(epoch_us(ts)) OVER (PARTITION BY series_id ORDER BY ts)) / 1000000.0 AS gap FROM d),
m AS (SELECT series_id, count(*) AS n, quantile_cont(gap, 0.5) AS step FROM g GROUP BY series_id HAVING count(*) >= 2),
k AS (SELECT series_id, n, CASE WHEN step = 3600 THEN 24 WHEN step = 86400 THEN 7 ELSE 12 END AS m FROM m)
SELECT series_id, CAST(CASE WHEN n < 2 * m + 4 THEN 2 ELSE m END AS INTEGER) AS season_length FROM k
