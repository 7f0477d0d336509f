-- Spend, return and budget share of every campaign, with the size of its bubble.
WITH names AS (
    SELECT shop_id, campaign_id, trim(campaign_name) AS name, count(*) AS n FROM ad_daily WHERE trim(campaign_name) <> '' GROUP BY ALL
), best AS (
    SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY shop_id, campaign_id ORDER BY n DESC, name) AS rn FROM names) WHERE rn = 1
), s AS (
    SELECT shop_id, campaign_id, sum(coalesce(ad_spend, 0)) AS spend, sum(coalesce(ad_revenue, 0)) AS revenue FROM ad_daily GROUP BY ALL
), x AS (SELECT *, min(revenue) OVER () AS low, max(revenue) OVER () AS high, sum(spend) OVER (PARTITION BY shop_id) AS budget FROM s)
SELECT x.shop_id, x.campaign_id, name AS campaign_name, spend AS ad_spend, revenue AS ad_revenue, CASE WHEN spend <> 0 THEN revenue / spend END AS roas,
       CASE WHEN budget <> 0 THEN spend / budget END AS spend_share, CASE WHEN high = low THEN 40 ELSE 18 + 62 * (revenue - low) / (high - low) END AS diameter
FROM x LEFT JOIN best USING (shop_id, campaign_id)
