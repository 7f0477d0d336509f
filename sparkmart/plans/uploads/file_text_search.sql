-- Lines of uploaded files containing 退款 or refund.
WITH l AS (
    SELECT file_id, path, unnest(string_split(content, chr(10))) AS line, generate_subscripts(string_split(content, chr(10)), 1) AS n
    FROM upload_files
)
SELECT file_id, path, CAST(n AS INTEGER) AS line_number, substr(regexp_replace(line, '\r$', ''), 1, 500) AS snippet
FROM l WHERE regexp_matches(regexp_replace(line, '\r$', ''), '退款|refund')
