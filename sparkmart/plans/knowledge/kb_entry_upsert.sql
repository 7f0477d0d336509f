-- Latest save per kind and trimmed lower-case name, deleted records removed.
WITH r AS (
    SELECT *, lower(trim(name)) AS name_key,
           row_number() OVER (PARTITION BY kind, lower(trim(name)) ORDER BY updated_at DESC, entry_id DESC) AS rn
    FROM kb_entries
)
SELECT kind, name_key, entry_id, name, aliases, definition, formula FROM r WHERE rn = 1 AND NOT is_deleted
