-- Normalised order table: one row per exported line.
SELECT
    line_id,
    shop_id,
    CASE WHEN regexp_full_match(trim(order_date), '([0-9]{4}-[0-9]{2}-[0-9]{2}|[0-9]{4}/[0-9]{2}/[0-9]{2})( [0-9]{2}:[0-9]{2}:[0-9]{2})?')
         THEN CAST(try_strptime(replace(substr(trim(order_date), 1, 10), '/', '-'), '%Y-%m-%d') AS DATE) END AS order_day,
    order_id,
    nullif(trim(product_id), '') AS product_id,
    nullif(trim(buyer_id), '') AS buyer_id,
    quantity,
    CASE WHEN regexp_full_match(trim(payment_amount), '-?[0-9]+(\.[0-9]+)?') THEN CAST(trim(payment_amount) AS DOUBLE) END AS payment_amount,
    CASE WHEN regexp_full_match(trim(refund_amount), '-?[0-9]+(\.[0-9]+)?') THEN CAST(trim(refund_amount) AS DOUBLE) END AS refund_amount,
    trim(order_status) AS order_status,
    coalesce(trim(order_status) IN ('paid', 'completed', 'shipped', '已支付', '已发货', '已完成', '交易成功'), false) AS status_valid
FROM order_lines
