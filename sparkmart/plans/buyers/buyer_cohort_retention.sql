-- Retention and value of the buyers of each month of first orders.
WITH ranked AS (
    SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY line_id DESC) AS rn FROM order_lines
), eff AS (
    SELECT nullif(trim(buyer_id), '') AS buyer,
           CASE WHEN regexp_full_match(trim(order_date), '([0-9]{4}-[0-9]{2}-[0-9]{2}|[0-9]{4}/[0-9]{2}/[0-9]{2})( [0-9]{2}:[0-9]{2}:[0-9]{2})?')
                THEN CAST(date_trunc('month', try_strptime(replace(substr(trim(order_date), 1, 10), '/', '-'), '%Y-%m-%d')) AS DATE) END AS month,
           coalesce(CASE WHEN regexp_full_match(trim(payment_amount), '-?[0-9]+(\.[0-9]+)?') THEN CAST(trim(payment_amount) AS DOUBLE) END, 0) AS pay
    FROM ranked WHERE rn = 1 AND trim(order_status) IN ('paid', 'completed', 'shipped', '已支付', '已发货', '已完成', '交易成功')
), o AS (SELECT *, min(month) OVER (PARTITION BY buyer) AS cohort FROM eff WHERE buyer IS NOT NULL AND month IS NOT NULL),
c AS (SELECT cohort, count(DISTINCT buyer) AS buyers FROM o GROUP BY ALL),
grid AS (SELECT cohort, buyers, unnest(generate_series(cohort, (SELECT max(month) FROM o), INTERVAL 1 MONTH))::DATE AS month FROM c),
s AS (
    SELECT g.cohort, date_diff('month', g.cohort, g.month) AS months_since, g.buyers, count(DISTINCT o.buyer) AS active, coalesce(sum(pay), 0) AS gmv
    FROM grid g LEFT JOIN o ON o.cohort = g.cohort AND o.month = g.month GROUP BY ALL
)
SELECT cohort, months_since, buyers, active AS active_buyers, active / buyers AS retention, gmv,
       sum(gmv) OVER (PARTITION BY cohort ORDER BY months_since) / buyers AS value_per_buyer
FROM s
