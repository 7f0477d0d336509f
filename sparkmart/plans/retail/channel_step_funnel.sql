-- Placed, paid, fulfilled and kept orders per channel, each order judged by its latest line.
WITH ranked AS (
    SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY line_id DESC) AS rn FROM order_lines
), o AS (
    SELECT coalesce(lower(trim(channel)), 'unknown') AS segment,
           coalesce(trim(order_status) IN ('paid', 'completed', 'shipped', '已支付', '已发货', '已完成', '交易成功'), false) AS paid,
           coalesce(trim(order_status) IN ('completed', 'shipped', '已发货', '已完成', '交易成功'), false) AS fulfilled,
           coalesce(CASE WHEN regexp_full_match(trim(refund_amount), '-?[0-9]+(\.[0-9]+)?') THEN CAST(trim(refund_amount) AS DOUBLE) END, 0) AS refund
    FROM ranked WHERE rn = 1
), c AS (
    SELECT segment, count(*) AS n1, count(*) FILTER (WHERE paid) AS n2, count(*) FILTER (WHERE fulfilled) AS n3,
           count(*) FILTER (WHERE fulfilled AND refund = 0) AS n4
    FROM o GROUP BY segment
)
SELECT segment, 1 AS stage_order, 'placed' AS stage, n1 AS orders, 1.0 AS step_rate,
       CASE WHEN n1 <> 0 THEN n1 / n1 END AS cumulative_rate, 0 AS lost FROM c
UNION ALL SELECT segment, 2, 'paid', n2, CASE WHEN n1 <> 0 THEN n2 / n1 END, CASE WHEN n1 <> 0 THEN n2 / n1 END, n1 - n2 FROM c
UNION ALL SELECT segment, 3, 'fulfilled', n3, CASE WHEN n2 <> 0 THEN n3 / n2 END, CASE WHEN n1 <> 0 THEN n3 / n1 END, n2 - n3 FROM c
UNION ALL SELECT segment, 4, 'kept', n4, CASE WHEN n3 <> 0 THEN n4 / n3 END, CASE WHEN n1 <> 0 THEN n4 / n1 END, n3 - n4 FROM c
