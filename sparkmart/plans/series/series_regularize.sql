-- Regular grid per series from first to last kept reading in steps of the smallest gap.
WITH r AS (
    SELECT series_id, ts, arg_min(value, received_at) AS value
    FROM kpi_readings WHERE value IS NOT NULL GROUP BY series_id, ts
), g AS (
    SELECT series_id, ts, epoch_us(ts) - lag(epoch_us(ts)) OVER (PARTITION BY series_id ORDER BY ts) AS gap FROM r
), s AS (
    SELECT series_id, min(ts) AS t0, max(ts) AS t1, min(gap) FILTER (WHERE gap > 0) AS step FROM g GROUP BY series_id
), grid AS (
    SELECT series_id, unnest(CASE WHEN step IS NULL THEN [t0]
                                  ELSE generate_series(t0, t1, to_microseconds(step)) END) AS ts
    FROM s
)
SELECT grid.series_id, grid.ts, r.value FROM grid LEFT JOIN r ON r.series_id = grid.series_id AND r.ts = grid.ts
