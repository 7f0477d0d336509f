-- Hourly series folded into three bands of equal height.
WITH r AS (
    SELECT series_id, ts, arg_min(value, received_at) AS v
    FROM kpi_readings WHERE value IS NOT NULL AND series_id LIKE '%:1h' GROUP BY series_id, ts
), b AS (SELECT max(abs(v)) / 3 AS b FROM r), k AS (SELECT range AS band FROM range(0, 3))
SELECT series_id, ts, CAST(band AS INTEGER) AS band,
       least(greatest(v - band * b, 0), b) AS positive, least(greatest(-v - band * b, 0), b) AS negative
FROM r CROSS JOIN b CROSS JOIN k
