WITH files AS (
    SELECT
        file_path,
        regexp_replace(string_split(file_path, '/')[-2], '^[\s\pZ\x0B\x85]+|[\s\pZ\x0B\x85]+$', '', 'g') AS source_name,
        regexp_replace(string_split(file_path, '/')[-1], '\.[^.]*$', '') AS file_name
    FROM landing_files
),
sources AS (
    SELECT * FROM source_registry QUALIFY entry_no = max(entry_no) OVER (PARTITION BY source_name)
),
judged AS (
    SELECT *, CASE
        WHEN source_name IS NULL THEN 'in_root'
        WHEN entry_no IS NULL THEN 'unregistered'
        WHEN file_path LIKE '%.csv' OR file_path LIKE '%.xlsx' THEN 'accepted'
        ELSE 'unsupported'
    END AS status
    FROM files LEFT JOIN sources USING (source_name)
)
SELECT file_path, source_name, file_name, status, source_id, source_type, file_type,
    row_number() OVER (PARTITION BY source_name ORDER BY file_path) AS file_id
FROM judged WHERE status = 'accepted'
UNION ALL
SELECT file_path, source_name, file_name, status, NULL, NULL, NULL, NULL
FROM judged WHERE status != 'accepted'
