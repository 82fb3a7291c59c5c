WITH votes AS (
    SELECT
        lower(regexp_replace(file_name, '^[\s\pZ\x0B\x85]+|[\s\pZ\x0B\x85]+$', '', 'g')) AS dataset,
        trim(regexp_replace(column_name, '[\s\pZ\x0B\x85]+', ' ', 'g')) AS name,
        flag_name[4:] AS check_name,
        bool_or(coalesce(regexp_full_match(upper(flag), '[\s\pZ\x0B\x85]*(YES|Y|TRUE|1)[\s\pZ\x0B\x85]*'), false)) AS flagged
    FROM file_rules UNPIVOT INCLUDE NULLS (flag FOR flag_name IN (is_mandatory, is_unique, is_sensitive, is_encrypted))
    WHERE file_name IS NOT NULL AND column_name IS NOT NULL
    GROUP BY ALL
)
SELECT
    name AS column_name,
    check_name,
    count(*) FILTER (flagged) AS flagged_datasets,
    count(*) FILTER (NOT flagged) AS unflagged_datasets,
    min(dataset) FILTER (NOT flagged) AS first_unflagged
FROM votes
GROUP BY ALL
HAVING flagged_datasets > 0 AND unflagged_datasets > 0
