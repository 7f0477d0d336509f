-- Order day texts as ISO day text.
SELECT line_id,
       strftime(CASE WHEN regexp_full_match(trim(order_date), '([0-9]{4}-[0-9]{2}-[0-9]{2}|[0-9]{4}/[0-9]{2}/[0-9]{2})( [0-9]{2}:[0-9]{2}:[0-9]{2})?')
                     THEN CAST(try_strptime(replace(substr(trim(order_date), 1, 10), '/', '-'), '%Y-%m-%d') AS DATE) END, '%Y-%m-%d') AS order_day_text
FROM order_lines
