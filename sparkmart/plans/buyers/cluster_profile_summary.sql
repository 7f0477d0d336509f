-- Size, share, mean attributes and dominant segment per member level.
WITH s AS (
    SELECT member_level, count(*) AS count, avg(visits_90d) AS mv, avg(orders_90d) AS mo, avg(spend_90d) AS ms,
           avg(days_since_last) AS md
    FROM buyer_profiles GROUP BY member_level
), seg AS (
    SELECT member_level, segment, count(*) AS c,
           row_number() OVER (PARTITION BY member_level ORDER BY count(*) DESC, segment) AS rn
    FROM buyer_profiles GROUP BY member_level, segment
)
SELECT s.member_level, count, count / (SELECT count(*) FROM buyer_profiles) * 100 AS pct,
       CAST(mv AS DOUBLE) AS mean_visits_90d, CAST(mo AS DOUBLE) AS mean_orders_90d, ms AS mean_spend_90d,
       md AS mean_days_since_last, seg.segment AS dominant_segment, seg.c / count AS purity
FROM s JOIN seg ON seg.member_level IS NOT DISTINCT FROM s.member_level AND seg.rn = 1
