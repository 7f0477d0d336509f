-- Additive decomposition of daily series: centred 7-point trend, weekly phase means, residual.
WITH r AS (
    SELECT series_id, ts, arg_min(value, received_at) AS value
    FROM kpi_readings WHERE value IS NOT NULL AND series_id LIKE '%:1d' GROUP BY series_id, ts
), g AS (
    SELECT series_id, ts, epoch_us(ts) - lag(epoch_us(ts)) OVER (PARTITION BY series_id ORDER BY ts) AS gap FROM r
), s AS (
    SELECT series_id, min(ts) AS t0, max(ts) AS t1, min(gap) FILTER (WHERE gap > 0) AS step FROM g GROUP BY series_id
), grid AS (
    SELECT series_id, t0, unnest(CASE WHEN step IS NULL THEN [t0]
                                      ELSE generate_series(t0, t1, to_microseconds(step)) END) AS ts
    FROM s
), v AS (
    SELECT grid.series_id, grid.t0, grid.ts, r.value FROM grid LEFT JOIN r ON r.series_id = grid.series_id AND r.ts = grid.ts
), f AS (
    SELECT series_id, t0, ts,
           coalesce(value,
             (SELECT p.value + (n.value - p.value) * (epoch_us(v.ts) - epoch_us(p.ts)) / (epoch_us(n.ts) - epoch_us(p.ts))
              FROM (SELECT ts, value FROM r WHERE r.series_id = v.series_id AND r.ts < v.ts ORDER BY ts DESC LIMIT 1) p,
                   (SELECT ts, value FROM r WHERE r.series_id = v.series_id AND r.ts > v.ts ORDER BY ts LIMIT 1) n)) AS value
    FROM v
), t AS (
    SELECT series_id, ts, value,
           CASE WHEN count(value) OVER w7 = 7 THEN avg(value) OVER w7 END AS trend,
           (CAST(ts AS DATE) - CAST(t0 AS DATE)) % 7 AS phase
    FROM f WINDOW w7 AS (PARTITION BY series_id ORDER BY ts ROWS BETWEEN 3 PRECEDING AND 3 FOLLOWING)
), pm AS (
    SELECT series_id, phase, avg(value - trend) AS m FROM t WHERE trend IS NOT NULL GROUP BY series_id, phase
), pc AS (
    SELECT series_id, phase, m - avg(m) OVER (PARTITION BY series_id) AS seasonal FROM pm
)
SELECT t.series_id, t.ts, t.value, t.trend, pc.seasonal, t.value - t.trend - pc.seasonal AS residual
FROM t LEFT JOIN pc ON pc.series_id = t.series_id AND pc.phase = t.phase
