-- Status of every visible file version by content hash against the previous version of its path.
WITH v AS (
    SELECT file_id, path, modified_at, sha256(content) AS hash
    FROM upload_files
    WHERE NOT (regexp_extract(path, '([^/]*)$', 1) LIKE '.%' OR regexp_extract(path, '([^/]*)$', 1) LIKE '~%')
), c AS (
    SELECT file_id, path, hash, lag(hash) OVER (PARTITION BY path ORDER BY modified_at, file_id) AS prev FROM v
)
SELECT file_id, path, hash,
       CASE WHEN prev IS NULL THEN 'new' WHEN prev <> hash THEN 'changed' ELSE 'unchanged' END AS status,
       prev IS NULL OR prev <> hash AS load
FROM c
