WITH encounters_text AS (
    SELECT row_no, created_at::DATE AS created_on, COLUMNS(* EXCLUDE (row_no))::VARCHAR
    FROM (
        SELECT * REPLACE (
            CASE WHEN isfinite(unit_price) THEN unit_price + 0.0 END AS unit_price,
            CASE WHEN isfinite(copay) THEN copay + 0.0 END AS copay,
            CASE WHEN isfinite(claim_amount) THEN claim_amount + 0.0 END AS claim_amount
        )
        FROM encounters
    )
),
mandatory AS (
    SELECT regexp_replace(column_name, '^[\s\pZ\x0B\x85]+|[\s\pZ\x0B\x85]+$', '', 'g') AS column_name
    FROM table_rules
    WHERE lower(regexp_replace(file_name, '^[\s\pZ\x0B\x85]+|[\s\pZ\x0B\x85]+$', '', 'g')) = 'encounters'
        AND coalesce(regexp_full_match(upper(is_mandatory), '[\s\pZ\x0B\x85]*(YES|Y|TRUE|1)[\s\pZ\x0B\x85]*'), false)
),
judged AS (
    SELECT
        row_no,
        created_on,
        count(*) FILTER (
            column_name IN (FROM mandatory) AND coalesce(regexp_full_match(cell, '[\s\pZ\x0B\x85]*|NA|NaN|None'), true)
        ) AS missing
    FROM encounters_text UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(* EXCLUDE (row_no, created_on))))
    WHERE created_on IS NOT NULL
    GROUP BY row_no, created_on
)
SELECT
    created_on,
    count(*) AS total_rows,
    sum(missing)::BIGINT AS missing_cells,
    count(*) FILTER (missing > 0) AS incomplete_rows
FROM judged
GROUP BY created_on
