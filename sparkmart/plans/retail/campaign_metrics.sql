-- Per campaign, campaign name and promoted product: ad sums, ROAS and CTR.
SELECT campaign_id, campaign_name, product_id,
       sum(coalesce(impressions, 0)) AS impressions, sum(coalesce(clicks, 0)) AS clicks,
       sum(coalesce(ad_spend, 0)) AS ad_spend, sum(coalesce(ad_orders, 0)) AS ad_orders,
       sum(coalesce(ad_revenue, 0)) AS ad_revenue,
       CASE WHEN sum(coalesce(ad_spend, 0)) <> 0 THEN sum(coalesce(ad_revenue, 0)) / sum(coalesce(ad_spend, 0)) END AS roas,
       CASE WHEN sum(coalesce(impressions, 0)) <> 0 THEN sum(coalesce(clicks, 0)) / sum(coalesce(impressions, 0)) END AS ad_ctr
FROM ad_daily
GROUP BY campaign_id, campaign_name, product_id
