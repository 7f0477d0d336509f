-- Top-20 rankings of the current 7-day period: products by GMV, high-traffic low-conversion
-- products, campaigns by ROAS (weakest first) and products by refunds.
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
), p AS (
    SELECT greatest(first, CAST(last - INTERVAL 6 DAY AS DATE)) AS cs, last AS ce FROM b
), ol AS (
    SELECT o.*,
           CASE WHEN regexp_full_match(trim(order_date), '([0-9]{4}-[0-9]{2}-[0-9]{2}|[0-9]{4}/[0-9]{2}/[0-9]{2})( [0-9]{2}:[0-9]{2}:[0-9]{2})?')
                THEN CAST(try_strptime(replace(substr(trim(order_date), 1, 10), '/', '-'), '%Y-%m-%d') AS DATE) END AS day
    FROM order_lines o
), ranked AS (
    SELECT ol.*, row_number() OVER (PARTITION BY order_id ORDER BY line_id DESC) AS rn
    FROM ol CROSS JOIN p WHERE day BETWEEN cs AND ce
), po AS (
    SELECT product_id AS entity_id, product_name AS entity_name,
           sum(coalesce(CASE WHEN regexp_full_match(trim(payment_amount), '-?[0-9]+(\.[0-9]+)?') THEN CAST(trim(payment_amount) AS DOUBLE) END, 0)) AS gmv,
           sum(coalesce(CASE WHEN regexp_full_match(trim(refund_amount), '-?[0-9]+(\.[0-9]+)?') THEN CAST(trim(refund_amount) AS DOUBLE) END, 0)) AS refund
    FROM ranked
    WHERE rn = 1 AND trim(order_status) IN ('paid', 'completed', 'shipped', '已支付', '已发货', '已完成', '交易成功')
    GROUP BY product_id, product_name
), pt AS (
    SELECT product_id AS entity_id, product_name AS entity_name, sum(coalesce(visitors, 0)) AS visitors,
           CASE WHEN sum(coalesce(visitors, 0)) <> 0 THEN sum(coalesce(payment_buyers, 0)) / sum(coalesce(visitors, 0)) END AS conv
    FROM traffic_daily CROSS JOIN p
    WHERE CASE WHEN regexp_full_match(trim(stat_date), '([0-9]{4}-[0-9]{2}-[0-9]{2}|[0-9]{4}/[0-9]{2}/[0-9]{2})( [0-9]{2}:[0-9]{2}:[0-9]{2})?')
               THEN CAST(try_strptime(replace(substr(trim(stat_date), 1, 10), '/', '-'), '%Y-%m-%d') AS DATE) END BETWEEN cs AND ce
    GROUP BY product_id, product_name
), pc AS (
    SELECT campaign_id AS entity_id, campaign_name AS entity_name,
           CASE WHEN sum(coalesce(ad_spend, 0)) <> 0 THEN sum(coalesce(ad_revenue, 0)) / sum(coalesce(ad_spend, 0)) END AS roas
    FROM ad_daily CROSS JOIN p
    WHERE CASE WHEN regexp_full_match(trim(stat_date), '([0-9]{4}-[0-9]{2}-[0-9]{2}|[0-9]{4}/[0-9]{2}/[0-9]{2})( [0-9]{2}:[0-9]{2}:[0-9]{2})?')
               THEN CAST(try_strptime(replace(substr(trim(stat_date), 1, 10), '/', '-'), '%Y-%m-%d') AS DATE) END BETWEEN cs AND ce
    GROUP BY campaign_id, campaign_name, product_id
), r AS (
    SELECT 'gmv' AS ranking, row_number() OVER (ORDER BY gmv DESC, entity_id ASC NULLS LAST, entity_name ASC NULLS LAST) AS rank,
           entity_id, entity_name, round(gmv, 6) AS value FROM po
    UNION ALL
    SELECT 'traffic_low_conversion', row_number() OVER (ORDER BY visitors DESC, conv ASC NULLS LAST, entity_id ASC NULLS LAST, entity_name ASC NULLS LAST),
           entity_id, entity_name, round(visitors, 6) FROM pt
    UNION ALL
    SELECT 'roas', row_number() OVER (ORDER BY roas ASC NULLS LAST, entity_id ASC NULLS LAST, entity_name ASC NULLS LAST),
           entity_id, entity_name, round(roas, 6) FROM pc
    UNION ALL
    SELECT 'refund', row_number() OVER (ORDER BY refund DESC, entity_id ASC NULLS LAST, entity_name ASC NULLS LAST),
           entity_id, entity_name, round(refund, 6) FROM po
)
SELECT ranking, CAST(rank AS INTEGER) AS rank, entity_id, entity_name, value FROM r WHERE rank <= 20
