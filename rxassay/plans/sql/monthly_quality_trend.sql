WITH encounters_text AS (
    SELECT date_trunc('month', created_at)::DATE AS month_start, COLUMNS(* EXCLUDE (row_no))::VARCHAR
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
months AS (
    SELECT
        month_start,
        column_name,
        count(*) AS total_records,
        count(*) FILTER (coalesce(regexp_full_match(cell, '[\s\pZ\x0B\x85]*|NA|NaN|None'), true)) AS hits,
        round_even(10000.0 * hits / total_records, 0) / 100 AS pct
    FROM encounters_text UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(* EXCLUDE (month_start))))
    WHERE month_start IS NOT NULL AND column_name IN (FROM mandatory)
    GROUP BY month_start, column_name
)
SELECT months.*, round(months.pct - earlier.pct, 2) AS pct_change
FROM months
LEFT JOIN months AS earlier
    ON earlier.column_name = months.column_name AND earlier.month_start + INTERVAL 1 MONTH = months.month_start
