-- Share of traffic products with orders, and of advertised products with traffic (trimmed ids).
WITH t AS (SELECT DISTINCT trim(product_id) AS pid FROM traffic_daily WHERE trim(product_id) <> ''),
     o AS (SELECT DISTINCT trim(product_id) AS pid FROM order_lines WHERE trim(product_id) <> ''),
     a AS (SELECT DISTINCT trim(product_id) AS pid FROM ad_daily WHERE trim(product_id) <> ''),
     c AS (
        SELECT 'traffic_to_orders' AS "check", (SELECT count(*) FROM t) AS base,
               (SELECT count(*) FROM t WHERE pid IN (SELECT pid FROM o)) AS covered
        UNION ALL
        SELECT 'ads_to_traffic', (SELECT count(*) FROM a), (SELECT count(*) FROM a WHERE pid IN (SELECT pid FROM t))
     )
SELECT "check", base, covered, CASE WHEN base <> 0 THEN covered / base END AS coverage,
       coalesce(CASE WHEN base <> 0 THEN covered / base END < 0.8, false) AS warning
FROM c
