WITH rules AS (
    SELECT
        rule_id,
        lower(regexp_replace(file_name, '^[\s\pZ\x0B\x85]+|[\s\pZ\x0B\x85]+$', '', 'g')) AS dataset,
        trim(regexp_replace(column_name, '[\s\pZ\x0B\x85]+', ' ', 'g')) AS name,
        coalesce(regexp_full_match(upper(is_mandatory), '[\s\pZ\x0B\x85]*(YES|Y|TRUE|1)[\s\pZ\x0B\x85]*'), false) AS is_mandatory,
        coalesce(regexp_full_match(upper(is_unique), '[\s\pZ\x0B\x85]*(YES|Y|TRUE|1)[\s\pZ\x0B\x85]*'), false) AS is_unique,
        coalesce(regexp_full_match(upper(is_sensitive), '[\s\pZ\x0B\x85]*(YES|Y|TRUE|1)[\s\pZ\x0B\x85]*'), false) AS is_sensitive,
        coalesce(regexp_full_match(upper(is_encrypted), '[\s\pZ\x0B\x85]*(YES|Y|TRUE|1)[\s\pZ\x0B\x85]*'), false) AS is_encrypted,
        upper(is_currency) = 'YES' AS is_currency
    FROM file_rules
    WHERE file_name IS NOT NULL
)
SELECT
    dataset,
    coalesce(string_agg(name, ', ' ORDER BY rule_id) FILTER (is_mandatory), 'None') AS mandatory_columns,
    coalesce(string_agg(name, ', ' ORDER BY rule_id) FILTER (is_unique), 'None') AS unique_columns,
    coalesce(string_agg(name, ', ' ORDER BY rule_id) FILTER (is_sensitive), 'None') AS sensitive_columns,
    coalesce(string_agg(name, ', ' ORDER BY rule_id) FILTER (is_encrypted), 'None') AS encrypted_columns,
    coalesce(string_agg(name, ', ' ORDER BY rule_id) FILTER (is_currency), 'None') AS currency_columns
FROM rules
GROUP BY dataset
