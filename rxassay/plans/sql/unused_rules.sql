SELECT
    lower(regexp_replace(file_name, '^[\s\pZ\x0B\x85]+|[\s\pZ\x0B\x85]+$', '', 'g')) AS dataset,
    count(*) AS rule_count,
    min(rule_id) AS first_rule_id
FROM file_rules
WHERE file_name IS NOT NULL
GROUP BY dataset
HAVING dataset NOT IN (
    SELECT lower(regexp_extract(file_path, '([^/]*)\.(csv|xlsx)$', 1))
    FROM landing_files
    WHERE regexp_matches(file_path, '\.(csv|xlsx)$')
)
