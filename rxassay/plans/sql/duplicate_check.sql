WITH patients_text AS (
    SELECT COLUMNS(* EXCLUDE (row_no))::VARCHAR
    FROM (
        SELECT * REPLACE (
            CASE WHEN isfinite(age) THEN age + 0.0 END AS age
        )
        FROM patients
    )
),
stock_lots_text AS (
    SELECT COLUMNS(* EXCLUDE (row_no))::VARCHAR
    FROM (
        SELECT * REPLACE (
            CASE WHEN isfinite(price) THEN price + 0.0 END AS price
        )
        FROM stock_lots
    )
),
prescriptions_text AS (
    SELECT COLUMNS(* EXCLUDE (row_no))::VARCHAR
    FROM prescriptions
),
till_receipts_text AS (
    SELECT COLUMNS(* EXCLUDE (row_no))::VARCHAR
    FROM (
        SELECT * REPLACE (
            CASE WHEN isfinite(total_sale) THEN total_sale + 0.0 END AS total_sale
        )
        FROM till_receipts
    )
),
encounters_text AS (
    SELECT COLUMNS(* EXCLUDE (row_no))::VARCHAR
    FROM (
        SELECT * REPLACE (
            CASE WHEN isfinite(unit_price) THEN unit_price + 0.0 END AS unit_price,
            CASE WHEN isfinite(copay) THEN copay + 0.0 END AS copay,
            CASE WHEN isfinite(claim_amount) THEN claim_amount + 0.0 END AS claim_amount
        )
        FROM encounters
    )
),
cells AS (
    SELECT 'patients' AS dataset, * FROM patients_text UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'stock_lots' AS dataset, * FROM stock_lots_text UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'prescriptions' AS dataset, * FROM prescriptions_text UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'till_receipts' AS dataset, * FROM till_receipts_text UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'encounters' AS dataset, * FROM encounters_text UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
)
SELECT
    dataset,
    column_name,
    sum(if(copies > 1, copies, 0))::BIGINT AS hits,
    count(cell) FILTER (copies > 1) AS duplicate_values,
    sum(copies)::BIGINT AS total_records,
    round_even(10000.0 * hits / total_records, 0) / 100 AS pct
FROM (SELECT dataset, column_name, cell, count(*) AS copies FROM cells GROUP BY ALL)
GROUP BY dataset, column_name
