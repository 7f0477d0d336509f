-- How the rates of each shop compare with those of all shops that have every rate.
WITH o AS (
    SELECT *, CASE WHEN regexp_full_match(trim(order_date), '([0-9]{4}-[0-9]{2}-[0-9]{2}|[0-9]{4}/[0-9]{2}/[0-9]{2})( [0-9]{2}:[0-9]{2}:[0-9]{2})?')
                   THEN CAST(try_strptime(replace(substr(trim(order_date), 1, 10), '/', '-'), '%Y-%m-%d') AS DATE) END AS day,
           coalesce(CASE WHEN regexp_full_match(trim(payment_amount), '-?[0-9]+(\.[0-9]+)?') THEN CAST(trim(payment_amount) AS DOUBLE) END, 0) AS pay,
           coalesce(CASE WHEN regexp_full_match(trim(refund_amount), '-?[0-9]+(\.[0-9]+)?') THEN CAST(trim(refund_amount) AS DOUBLE) END, 0) AS refund,
           trim(order_status) IN ('paid', 'completed', 'shipped', '已支付', '已发货', '已完成', '交易成功') AS valid
    FROM order_lines
), t AS (
    SELECT *, CASE WHEN regexp_full_match(trim(stat_date), '([0-9]{4}-[0-9]{2}-[0-9]{2}|[0-9]{4}/[0-9]{2}/[0-9]{2})( [0-9]{2}:[0-9]{2}:[0-9]{2})?')
                   THEN CAST(try_strptime(replace(substr(trim(stat_date), 1, 10), '/', '-'), '%Y-%m-%d') AS DATE) END AS day
    FROM traffic_daily
), a AS (
    SELECT *, CASE WHEN regexp_full_match(trim(stat_date), '([0-9]{4}-[0-9]{2}-[0-9]{2}|[0-9]{4}/[0-9]{2}/[0-9]{2})( [0-9]{2}:[0-9]{2}:[0-9]{2})?')
                   THEN CAST(try_strptime(replace(substr(trim(stat_date), 1, 10), '/', '-'), '%Y-%m-%d') AS DATE) END AS day
    FROM ad_daily
), eff AS (
    SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY line_id DESC) AS rn FROM o) WHERE rn = 1 AND valid
), so AS (SELECT shop_id, sum(pay) AS g, count(*) AS n, sum(refund) AS r FROM eff GROUP BY ALL),
st AS (SELECT shop_id, sum(impressions) AS i, sum(clicks) AS c, sum(visitors) AS v, sum(add_to_cart_users) AS k, sum(payment_buyers) AS b FROM t GROUP BY ALL),
sa AS (SELECT shop_id, sum(impressions) AS ai, sum(clicks) AS ac, sum(ad_spend) AS s, sum(ad_orders) AS ao, sum(ad_revenue) AS ar FROM a GROUP BY ALL),
r AS (
    SELECT shop_id, g / nullif(n, 0) AS average_order_value, r / nullif(g, 0) AS refund_rate, c / nullif(i, 0) AS ctr, k / nullif(v, 0) AS add_to_cart_rate,
           b / nullif(v, 0) AS payment_conversion_rate, ac / nullif(ai, 0) AS ad_ctr, s / nullif(ac, 0) AS cpc, ao / nullif(ac, 0) AS ad_conversion_rate,
           ar / nullif(s, 0) AS roas
    FROM so JOIN st USING (shop_id) JOIN sa USING (shop_id)
), x AS (
    UNPIVOT (SELECT * FROM r WHERE average_order_value + refund_rate + ctr + add_to_cart_rate + payment_conversion_rate + ad_ctr + cpc + ad_conversion_rate + roas
             IS NOT NULL) ON COLUMNS(* EXCLUDE shop_id) INTO NAME metric VALUE value
)
SELECT shop_id, metric, value, coalesce((value - min(value) OVER m) / nullif(max(value) OVER m - min(value) OVER m, 0), 0.5) AS scaled,
       median(value) OVER m AS median
FROM x WINDOW m AS (PARTITION BY metric)
