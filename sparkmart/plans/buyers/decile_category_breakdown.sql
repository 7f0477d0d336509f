-- Buyers and spend per spend bin and member level.
WITH v AS (SELECT member_level, spend_90d AS x FROM buyer_profiles WHERE spend_90d IS NOT NULL),
q AS (SELECT list_sort(list_distinct(quantile_cont(x, [0.0, 0.1, 0.2, 0.3, 0.4, 0.5, 0.6, 0.7, 0.8, 0.9, 1.0]))) AS e FROM v)
SELECT CAST(1 + len(list_filter(e[2:len(e) - 1], lambda k: k < x)) AS INTEGER) AS bin, member_level, count(*) AS count, sum(x) AS sum
FROM v CROSS JOIN q GROUP BY 1, 2
