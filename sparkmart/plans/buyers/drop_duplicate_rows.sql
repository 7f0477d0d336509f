-- Distinct traffic export rows.
SELECT DISTINCT * FROM traffic_daily
