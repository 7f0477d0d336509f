-- Per shop, every order, traffic and ad metric in the current and previous 7-day period, with change.
WITH days AS (
    SELECT trim(order_date) AS t FROM order_lines
    UNION ALL SELECT trim(stat_date) FROM traffic_daily
    UNION ALL SELECT trim(stat_date) FROM ad_daily
), b AS (
    SELECT min(day) AS first, max(day) AS last FROM (
        SELECT CASE WHEN regexp_full_match(t, '([0-9]{4}-[0-9]{2}-[0-9]{2}|[0-9]{4}/[0-9]{2}/[0-9]{2})( [0-9]{2}:[0-9]{2}:[0-9]{2})?')
                    THEN CAST(try_strptime(replace(substr(t, 1, 10), '/', '-'), '%Y-%m-%d') AS DATE) END AS day
        FROM days
    )
), c AS (
    SELECT first, last, greatest(first, CAST(last - INTERVAL 6 DAY AS DATE)) AS cs FROM b
), p AS (
    SELECT cs, last AS ce,
           CAST(cs - INTERVAL 1 DAY - (last - cs) * INTERVAL 1 DAY AS DATE) AS ps,
           CAST(cs - INTERVAL 1 DAY AS DATE) AS pe,
           coalesce(CAST(cs - INTERVAL 1 DAY - (last - cs) * INTERVAL 1 DAY AS DATE) >= first, false) AS has_cmp
    FROM c
), periods AS (
    SELECT * FROM (VALUES ('current'), ('previous')) AS v(period)
), ol AS (
    SELECT order_id, line_id, shop_id, buyer_id, trim(order_status) AS status, coalesce(quantity, 0) AS qty,
           coalesce(CASE WHEN regexp_full_match(trim(payment_amount), '-?[0-9]+(\.[0-9]+)?') THEN CAST(trim(payment_amount) AS DOUBLE) END, 0) AS pay,
           coalesce(CASE WHEN regexp_full_match(trim(refund_amount), '-?[0-9]+(\.[0-9]+)?') THEN CAST(trim(refund_amount) AS DOUBLE) END, 0) AS refund,
           CASE WHEN regexp_full_match(trim(order_date), '([0-9]{4}-[0-9]{2}-[0-9]{2}|[0-9]{4}/[0-9]{2}/[0-9]{2})( [0-9]{2}:[0-9]{2}:[0-9]{2})?')
                THEN CAST(try_strptime(replace(substr(trim(order_date), 1, 10), '/', '-'), '%Y-%m-%d') AS DATE) END AS day
    FROM order_lines
), ol_tagged AS (
    SELECT ol.*, CASE WHEN day BETWEEN p.cs AND p.ce THEN 'current' WHEN day BETWEEN p.ps AND p.pe THEN 'previous' END AS period
    FROM ol CROSS JOIN p
), ol_ranked AS (
    SELECT *, row_number() OVER (PARTITION BY order_id, period ORDER BY line_id DESC) AS rn
    FROM ol_tagged WHERE period IS NOT NULL
), o_agg AS (
    SELECT shop_id, period, sum(pay) AS gmv, count(*) AS orders, count(DISTINCT buyer_id) AS buyers,
           sum(qty) AS units, sum(refund) AS refund
    FROM ol_ranked
    WHERE rn = 1 AND status IN ('paid', 'completed', 'shipped', '已支付', '已发货', '已完成', '交易成功')
    GROUP BY shop_id, period
), o_full AS (
    SELECT s.shop_id, pr.period, coalesce(a.gmv, 0) AS gmv, CAST(coalesce(a.orders, 0) AS DOUBLE) AS orders,
           CAST(coalesce(a.buyers, 0) AS DOUBLE) AS buyers, coalesce(a.units, 0) AS units, coalesce(a.refund, 0) AS refund
    FROM (SELECT DISTINCT shop_id FROM order_lines) s CROSS JOIN periods pr
    LEFT JOIN o_agg a ON a.shop_id = s.shop_id AND a.period = pr.period
), o_long AS (
    SELECT shop_id, period, 'paid_gmv' AS metric, gmv AS v FROM o_full
    UNION ALL SELECT shop_id, period, 'paid_orders', orders FROM o_full
    UNION ALL SELECT shop_id, period, 'paid_buyers', buyers FROM o_full
    UNION ALL SELECT shop_id, period, 'units_sold', units FROM o_full
    UNION ALL SELECT shop_id, period, 'refund_amount', refund FROM o_full
    UNION ALL SELECT shop_id, period, 'net_sales', gmv - refund FROM o_full
    UNION ALL SELECT shop_id, period, 'average_order_value', CASE WHEN orders <> 0 THEN gmv / orders END FROM o_full
    UNION ALL SELECT shop_id, period, 'refund_rate', CASE WHEN gmv <> 0 THEN refund / gmv END FROM o_full
), tr AS (
    SELECT t.*, CASE WHEN day BETWEEN p.cs AND p.ce THEN 'current' WHEN day BETWEEN p.ps AND p.pe THEN 'previous' END AS period
    FROM (
        SELECT shop_id, impressions, clicks, visitors, add_to_cart_users, payment_buyers,
               CASE WHEN regexp_full_match(trim(stat_date), '([0-9]{4}-[0-9]{2}-[0-9]{2}|[0-9]{4}/[0-9]{2}/[0-9]{2})( [0-9]{2}:[0-9]{2}:[0-9]{2})?')
                    THEN CAST(try_strptime(replace(substr(trim(stat_date), 1, 10), '/', '-'), '%Y-%m-%d') AS DATE) END AS day
        FROM traffic_daily
    ) t CROSS JOIN p
), t_full AS (
    SELECT s.shop_id, pr.period,
           coalesce(sum(coalesce(impressions, 0)) FILTER (WHERE tr.period = pr.period), 0) AS imp,
           coalesce(sum(coalesce(clicks, 0)) FILTER (WHERE tr.period = pr.period), 0) AS clk,
           coalesce(sum(coalesce(visitors, 0)) FILTER (WHERE tr.period = pr.period), 0) AS vis,
           coalesce(sum(coalesce(add_to_cart_users, 0)) FILTER (WHERE tr.period = pr.period), 0) AS cart,
           coalesce(sum(coalesce(payment_buyers, 0)) FILTER (WHERE tr.period = pr.period), 0) AS buy
    FROM (SELECT DISTINCT shop_id FROM traffic_daily) s CROSS JOIN periods pr
    LEFT JOIN tr ON tr.shop_id = s.shop_id
    GROUP BY s.shop_id, pr.period
), t_long AS (
    SELECT shop_id, period, 'impressions' AS metric, imp AS v FROM t_full
    UNION ALL SELECT shop_id, period, 'clicks', clk FROM t_full
    UNION ALL SELECT shop_id, period, 'visitors', vis FROM t_full
    UNION ALL SELECT shop_id, period, 'add_to_cart_users', cart FROM t_full
    UNION ALL SELECT shop_id, period, 'payment_buyers', buy FROM t_full
    UNION ALL SELECT shop_id, period, 'ctr', CASE WHEN imp <> 0 THEN clk / imp END FROM t_full
    UNION ALL SELECT shop_id, period, 'add_to_cart_rate', CASE WHEN vis <> 0 THEN cart / vis END FROM t_full
    UNION ALL SELECT shop_id, period, 'payment_conversion_rate', CASE WHEN vis <> 0 THEN buy / vis END FROM t_full
), ad AS (
    SELECT a.*, CASE WHEN day BETWEEN p.cs AND p.ce THEN 'current' WHEN day BETWEEN p.ps AND p.pe THEN 'previous' END AS period
    FROM (
        SELECT shop_id, impressions, clicks, ad_spend, ad_orders, ad_revenue,
               CASE WHEN regexp_full_match(trim(stat_date), '([0-9]{4}-[0-9]{2}-[0-9]{2}|[0-9]{4}/[0-9]{2}/[0-9]{2})( [0-9]{2}:[0-9]{2}:[0-9]{2})?')
                    THEN CAST(try_strptime(replace(substr(trim(stat_date), 1, 10), '/', '-'), '%Y-%m-%d') AS DATE) END AS day
        FROM ad_daily
    ) a CROSS JOIN p
), a_full AS (
    SELECT s.shop_id, pr.period,
           coalesce(sum(coalesce(impressions, 0)) FILTER (WHERE ad.period = pr.period), 0) AS imp,
           coalesce(sum(coalesce(clicks, 0)) FILTER (WHERE ad.period = pr.period), 0) AS clk,
           coalesce(sum(coalesce(ad_spend, 0)) FILTER (WHERE ad.period = pr.period), 0) AS spend,
           coalesce(sum(coalesce(ad_orders, 0)) FILTER (WHERE ad.period = pr.period), 0) AS ord,
           coalesce(sum(coalesce(ad_revenue, 0)) FILTER (WHERE ad.period = pr.period), 0) AS rev
    FROM (SELECT DISTINCT shop_id FROM ad_daily) s CROSS JOIN periods pr
    LEFT JOIN ad ON ad.shop_id = s.shop_id
    GROUP BY s.shop_id, pr.period
), a_long AS (
    SELECT shop_id, period, 'ad_spend' AS metric, spend AS v FROM a_full
    UNION ALL SELECT shop_id, period, 'ad_revenue', rev FROM a_full
    UNION ALL SELECT shop_id, period, 'ad_ctr', CASE WHEN imp <> 0 THEN clk / imp END FROM a_full
    UNION ALL SELECT shop_id, period, 'cpc', CASE WHEN clk <> 0 THEN spend / clk END FROM a_full
    UNION ALL SELECT shop_id, period, 'ad_conversion_rate', CASE WHEN clk <> 0 THEN ord / clk END FROM a_full
    UNION ALL SELECT shop_id, period, 'roas', CASE WHEN spend <> 0 THEN rev / spend END FROM a_full
    UNION ALL SELECT shop_id, period, 'ad_net_return_rate', CASE WHEN spend <> 0 THEN (rev - spend) / spend END FROM a_full
), all_long AS (
    SELECT * FROM o_long UNION ALL SELECT * FROM t_long UNION ALL SELECT * FROM a_long
), wide AS (
    SELECT shop_id, metric,
           max(v) FILTER (WHERE period = 'current') AS current_value,
           CASE WHEN (SELECT has_cmp FROM p) THEN max(v) FILTER (WHERE period = 'previous') END AS previous_value
    FROM all_long GROUP BY shop_id, metric
)
SELECT shop_id, metric, current_value, previous_value,
       CASE WHEN previous_value <> 0 THEN (current_value - previous_value) / abs(previous_value) END AS change
FROM wide
