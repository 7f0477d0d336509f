-- Eight traffic metrics per shop over all traffic rows, repeats included.
WITH s AS (
    SELECT shop_id,
           sum(coalesce(impressions, 0)) AS impressions, sum(coalesce(clicks, 0)) AS clicks,
           sum(coalesce(visitors, 0)) AS visitors, sum(coalesce(add_to_cart_users, 0)) AS cart,
           sum(coalesce(payment_buyers, 0)) AS buyers
    FROM traffic_daily GROUP BY shop_id
)
SELECT shop_id, metric, value FROM (
    SELECT shop_id, 'impressions' AS metric, impressions AS value FROM s
    UNION ALL SELECT shop_id, 'clicks', clicks FROM s
    UNION ALL SELECT shop_id, 'visitors', visitors FROM s
    UNION ALL SELECT shop_id, 'add_to_cart_users', cart FROM s
    UNION ALL SELECT shop_id, 'payment_buyers', buyers FROM s
    UNION ALL SELECT shop_id, 'ctr', CASE WHEN impressions <> 0 THEN clicks / impressions END FROM s
    UNION ALL SELECT shop_id, 'add_to_cart_rate', CASE WHEN visitors <> 0 THEN cart / visitors END FROM s
    UNION ALL SELECT shop_id, 'payment_conversion_rate', CASE WHEN visitors <> 0 THEN buyers / visitors END FROM s
)
