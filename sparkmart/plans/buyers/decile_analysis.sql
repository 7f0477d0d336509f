-- Ten quantile bins of 90-day spend with summary per non-empty bin.
WITH v AS (SELECT spend_90d AS x FROM buyer_profiles WHERE spend_90d IS NOT NULL),
q AS (SELECT list_sort(list_distinct(quantile_cont(x, [0.0, 0.1, 0.2, 0.3, 0.4, 0.5, 0.6, 0.7, 0.8, 0.9, 1.0]))) AS e FROM v),
b AS (SELECT x, 1 + len(list_filter(e[2:len(e) - 1], lambda k: k < x)) AS bin FROM v CROSS JOIN q),
s AS (
    SELECT bin, count(*) AS count, sum(x) AS sum, avg(x) AS mean, quantile_cont(x, 0.5) AS median,
           coalesce(stddev_samp(x), 0) AS std, min(x) AS min, max(x) AS max
    FROM b GROUP BY bin
), p AS (SELECT *, round(sum / sum(sum) OVER () * 100, 2) AS pct_of_total FROM s)
SELECT CAST(bin AS INTEGER) AS bin, count, sum, mean, median, std, min, max, pct_of_total,
       sum(pct_of_total) OVER (ORDER BY bin ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS cumulative_pct
FROM p
