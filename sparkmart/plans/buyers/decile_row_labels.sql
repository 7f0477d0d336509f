-- Every buyer with its spend bin and bin label.
WITH q AS (
    SELECT list_sort(list_distinct(quantile_cont(spend_90d, [0.0, 0.1, 0.2, 0.3, 0.4, 0.5, 0.6, 0.7, 0.8, 0.9, 1.0]))) AS e
    FROM buyer_profiles WHERE spend_90d IS NOT NULL
), b AS (
    SELECT buyer_id,
           CASE WHEN spend_90d IS NOT NULL THEN 1 + len(list_filter(e[2:len(e) - 1], lambda k: k < spend_90d)) END AS bin,
           greatest(len(e) - 1, 1) AS nb
    FROM buyer_profiles CROSS JOIN q
)
SELECT buyer_id, CAST(bin AS INTEGER) AS bin,
       CASE WHEN bin IS NULL THEN NULL
            ELSE 'D' || lpad(CAST(bin AS VARCHAR), CAST(length(CAST(nb AS VARCHAR)) AS INTEGER), '0')
                 || CASE WHEN bin = 1 THEN '（最低）' WHEN bin = nb THEN '（最高）' ELSE '' END END AS label
FROM b
