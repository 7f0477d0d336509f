-- Per exported product id and name: traffic sums, CTR and payment conversion.
SELECT product_id, product_name,
       sum(coalesce(impressions, 0)) AS impressions, sum(coalesce(clicks, 0)) AS clicks,
       sum(coalesce(visitors, 0)) AS visitors, sum(coalesce(add_to_cart_users, 0)) AS add_to_cart_users,
       sum(coalesce(payment_buyers, 0)) AS payment_buyers,
       CASE WHEN sum(coalesce(impressions, 0)) <> 0 THEN sum(coalesce(clicks, 0)) / sum(coalesce(impressions, 0)) END AS ctr,
       CASE WHEN sum(coalesce(visitors, 0)) <> 0 THEN sum(coalesce(payment_buyers, 0)) / sum(coalesce(visitors, 0)) END AS payment_conversion_rate
FROM traffic_daily
GROUP BY product_id, product_name
