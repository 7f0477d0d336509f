-- Median gap between distinct readings of each series, in days.
WITH d AS (SELECT DISTINCT series_id, ts FROM kpi_readings WHERE value IS NOT NULL),
g AS (SELECT series_id, (epoch_us(ts) - lag(epoch_us(ts)) OVER (PARTITION BY series_id ORDER BY ts)) / 86400000000.0 AS gap FROM d)
SELECT series_id, count(*) AS readings, quantile_cont(gap, 0.5) AS median_step_days FROM g GROUP BY series_id
