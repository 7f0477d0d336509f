-- Entropy, information gain, gain ratio and Gini of splitting buyers by member level, gender and city.
WITH l AS (
    SELECT 'member_level' AS f, member_level AS v, segment AS y FROM buyer_profiles
    UNION ALL SELECT 'gender', gender, segment FROM buyer_profiles
    UNION ALL SELECT 'city', city, segment FROM buyer_profiles
), n AS (SELECT f, count(*) AS n FROM l GROUP BY f),
h AS (SELECT f, -sum(p * log2(p)) AS hs FROM (SELECT l.f, count(*) / any_value(n.n) AS p FROM l JOIN n USING (f) GROUP BY l.f, y) GROUP BY f),
vc AS (SELECT f, v, y, count(*) AS c FROM l GROUP BY f, v, y),
vs AS (
    SELECT f, v, sum(c) AS nv, -sum(c / tot * log2(c / tot)) AS hv, 1 - sum((c / tot) * (c / tot)) AS gv
    FROM (SELECT f, v, y, c, sum(c) OVER (PARTITION BY f, v) AS tot FROM vc) GROUP BY f, v
), a AS (
    SELECT vs.f, sum(nv / n * hv) AS cond, -sum(nv / n * log2(nv / n)) AS si, sum(nv / n * gv) AS gini
    FROM vs JOIN n USING (f) GROUP BY vs.f
)
SELECT a.f AS feature, hs AS entropy_before, hs - cond AS info_gain, si AS split_info,
       CASE WHEN si <> 0 THEN (hs - cond) / si END AS gain_ratio, gini AS gini_after
FROM a JOIN h USING (f)
