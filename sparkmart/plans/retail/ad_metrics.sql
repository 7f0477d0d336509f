-- Seven advertising metrics per shop over all ad rows, repeats included.
WITH s AS (
    SELECT shop_id,
           sum(coalesce(impressions, 0)) AS impressions, sum(coalesce(clicks, 0)) AS clicks,
           sum(coalesce(ad_spend, 0)) AS spend, sum(coalesce(ad_orders, 0)) AS orders,
           sum(coalesce(ad_revenue, 0)) AS revenue
    FROM ad_daily GROUP BY shop_id
)
SELECT shop_id, metric, value FROM (
    SELECT shop_id, 'ad_spend' AS metric, spend AS value FROM s
    UNION ALL SELECT shop_id, 'ad_revenue', revenue FROM s
    UNION ALL SELECT shop_id, 'ad_ctr', CASE WHEN impressions <> 0 THEN clicks / impressions END FROM s
    UNION ALL SELECT shop_id, 'cpc', CASE WHEN clicks <> 0 THEN spend / clicks END FROM s
    UNION ALL SELECT shop_id, 'ad_conversion_rate', CASE WHEN clicks <> 0 THEN orders / clicks END FROM s
    UNION ALL SELECT shop_id, 'roas', CASE WHEN spend <> 0 THEN revenue / spend END FROM s
    UNION ALL SELECT shop_id, 'ad_net_return_rate', CASE WHEN spend <> 0 THEN (revenue - spend) / spend END FROM s
)
