-- Daily paid GMV per channel on the full day x channel grid, channels ranked by total.
WITH ranked AS (
    SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY line_id DESC) AS rn FROM order_lines
), eff AS (
    SELECT order_id, product_id, channel, ship_city,
           coalesce(lower(trim(channel)), 'unknown') AS ch,
           CASE WHEN regexp_full_match(trim(order_date), '([0-9]{4}-[0-9]{2}-[0-9]{2}|[0-9]{4}/[0-9]{2}/[0-9]{2})( [0-9]{2}:[0-9]{2}:[0-9]{2})?')
                THEN CAST(try_strptime(replace(substr(trim(order_date), 1, 10), '/', '-'), '%Y-%m-%d') AS DATE) END AS day,
           coalesce(CASE WHEN regexp_full_match(trim(payment_amount), '-?[0-9]+(\.[0-9]+)?') THEN CAST(trim(payment_amount) AS DOUBLE) END, 0) AS pay
    FROM ranked
    WHERE rn = 1 AND trim(order_status) IN ('paid', 'completed', 'shipped', '已支付', '已发货', '已完成', '交易成功')
), effc AS (
    SELECT eff.*, coalesce(p.category, 'unknown') AS category
    FROM eff LEFT JOIN products p ON trim(eff.product_id) = trim(p.product_id)
)

, d AS (SELECT day, ch, sum(pay) AS gmv FROM eff WHERE day IS NOT NULL GROUP BY 1, 2),
days AS (SELECT DISTINCT day FROM d), chans AS (SELECT ch, sum(gmv) AS t FROM d GROUP BY ch),
ranks AS (SELECT ch, CAST(rank() OVER (ORDER BY t DESC, ch) AS INTEGER) AS channel_rank FROM chans)
SELECT days.day, ranks.ch AS channel, coalesce(d.gmv, 0) AS gmv, ranks.channel_rank
FROM days CROSS JOIN ranks LEFT JOIN d ON d.day = days.day AND d.ch = ranks.ch
