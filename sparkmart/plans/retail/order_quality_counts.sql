-- Per shop, lines breaking each order data-quality rule (count > 0), before any deduplication.
WITH l AS (
    SELECT shop_id, order_id, quantity, order_date, product_id, payment_amount, refund_amount,
           trim(order_status) AS status,
           CASE WHEN regexp_full_match(trim(payment_amount), '-?[0-9]+(\.[0-9]+)?') THEN CAST(trim(payment_amount) AS DOUBLE) END AS pay,
           CASE WHEN regexp_full_match(trim(refund_amount), '-?[0-9]+(\.[0-9]+)?') THEN CAST(trim(refund_amount) AS DOUBLE) END AS refund,
           CASE WHEN regexp_full_match(trim(order_date), '([0-9]{4}-[0-9]{2}-[0-9]{2}|[0-9]{4}/[0-9]{2}/[0-9]{2})( [0-9]{2}:[0-9]{2}:[0-9]{2})?')
                THEN CAST(try_strptime(replace(substr(trim(order_date), 1, 10), '/', '-'), '%Y-%m-%d') AS DATE) END AS day,
           count(*) OVER (PARTITION BY order_id) AS id_lines
    FROM order_lines
), s AS (
    SELECT shop_id, count(*) AS total,
           count(*) FILTER (WHERE day IS NULL) AS invalid_date,
           count(*) FILTER (WHERE payment_amount IS NOT NULL AND pay IS NULL) AS non_numeric_payment,
           count(*) FILTER (WHERE refund_amount IS NOT NULL AND refund IS NULL) AS non_numeric_refund,
           count(*) FILTER (WHERE quantity < 0) AS negative_quantity,
           count(*) FILTER (WHERE pay < 0) AS negative_payment,
           count(*) FILTER (WHERE refund < 0) AS negative_refund,
           count(*) FILTER (WHERE id_lines > 1) AS duplicate_order_id,
           count(*) FILTER (WHERE product_id IS NULL OR trim(product_id) = '') AS empty_product_id,
           count(*) FILTER (WHERE coalesce(refund, 0) > coalesce(pay, 0)) AS refund_gt_payment,
           count(*) FILTER (WHERE coalesce(pay, 0) = 0 AND status IN ('completed', 'shipped', '已完成', '已发货', '交易成功')) AS zero_payment_completed
    FROM l GROUP BY shop_id
), u AS (
    SELECT shop_id, 'invalid_date' AS issue, 'critical' AS severity, invalid_date AS count, total FROM s
    UNION ALL SELECT shop_id, 'non_numeric_payment', 'critical', non_numeric_payment, total FROM s
    UNION ALL SELECT shop_id, 'non_numeric_refund', 'critical', non_numeric_refund, total FROM s
    UNION ALL SELECT shop_id, 'negative_quantity', 'warning', negative_quantity, total FROM s
    UNION ALL SELECT shop_id, 'negative_payment', 'warning', negative_payment, total FROM s
    UNION ALL SELECT shop_id, 'negative_refund', 'warning', negative_refund, total FROM s
    UNION ALL SELECT shop_id, 'duplicate_order_id', 'warning', duplicate_order_id, total FROM s
    UNION ALL SELECT shop_id, 'empty_product_id', 'critical', empty_product_id, total FROM s
    UNION ALL SELECT shop_id, 'refund_gt_payment', 'warning', refund_gt_payment, total FROM s
    UNION ALL SELECT shop_id, 'zero_payment_completed', 'warning', zero_payment_completed, total FROM s
)
SELECT shop_id, issue, severity, count, total FROM u WHERE count > 0
