SELECT
    rule_id,
    lower(regexp_replace(file_name, '^[\s\pZ\x0B\x85]+|[\s\pZ\x0B\x85]+$', '', 'g')) AS dataset,
    trim(regexp_replace(column_name, '[\s\pZ\x0B\x85]+', ' ', 'g')) AS column_name,
    coalesce(regexp_full_match(upper(is_mandatory), '[\s\pZ\x0B\x85]*(YES|Y|TRUE|1)[\s\pZ\x0B\x85]*'), false) AS is_mandatory,
    coalesce(regexp_full_match(upper(is_unique), '[\s\pZ\x0B\x85]*(YES|Y|TRUE|1)[\s\pZ\x0B\x85]*'), false) AS is_unique,
    coalesce(regexp_full_match(upper(is_sensitive), '[\s\pZ\x0B\x85]*(YES|Y|TRUE|1)[\s\pZ\x0B\x85]*'), false) AS is_sensitive,
    coalesce(regexp_full_match(upper(is_encrypted), '[\s\pZ\x0B\x85]*(YES|Y|TRUE|1)[\s\pZ\x0B\x85]*'), false) AS is_encrypted,
    coalesce(upper(is_currency) = 'YES', false) AS is_currency
FROM file_rules
