-- Sales, traffic and advertising of each shop, day by day.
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
), so AS (SELECT shop_id, day, sum(pay) AS paid_gmv, count(*) AS paid_orders FROM eff WHERE day IS NOT NULL GROUP BY ALL),
st AS (SELECT shop_id, day, sum(coalesce(visitors, 0)) AS visitors, sum(coalesce(payment_buyers, 0)) AS payment_buyers FROM t WHERE day IS NOT NULL GROUP BY ALL),
sa AS (SELECT shop_id, day, sum(coalesce(ad_spend, 0)) AS ad_spend, sum(coalesce(ad_revenue, 0)) AS ad_revenue FROM a WHERE day IS NOT NULL GROUP BY ALL)
SELECT shop_id, day, paid_gmv, paid_orders, visitors, payment_buyers, CASE WHEN visitors <> 0 THEN payment_buyers / visitors END AS payment_conversion_rate,
       ad_spend, ad_revenue, CASE WHEN ad_spend <> 0 THEN ad_revenue / ad_spend END AS roas
FROM so FULL JOIN st USING (shop_id, day) FULL JOIN sa USING (shop_id, day)
