WITH numbers AS (
    SELECT row_no, COLUMNS('^(pharmacy_code|qty|patient_id|patient_phone|age|unit_price|copay|claim_amount)$')::DOUBLE
    FROM encounters
),
cells AS (
    SELECT row_no, name, if(isfinite(cell), cell, NULL) AS number
    FROM numbers UNPIVOT INCLUDE NULLS (cell FOR name IN (COLUMNS(* EXCLUDE (row_no))))
),
fences AS (
    SELECT
        name,
        quantile_cont(number, 0.25) AS q1,
        quantile_cont(number, 0.75) AS q3,
        round(q1 - 1.5 * (q3 - q1), 8) AS low,
        round(q3 + 1.5 * (q3 - q1), 8) AS high
    FROM cells
    GROUP BY name
),
capped AS (
    SELECT row_no, name, CASE WHEN number < low THEN low WHEN number > high THEN high ELSE number END AS number
    FROM cells JOIN fences USING (name)
)
SELECT
    row_no,
    max(number) FILTER (name = 'pharmacy_code') AS pharmacy_code,
    max(number) FILTER (name = 'qty') AS qty,
    max(number) FILTER (name = 'patient_id') AS patient_id,
    max(number) FILTER (name = 'patient_phone') AS patient_phone,
    max(number) FILTER (name = 'age') AS age,
    max(number) FILTER (name = 'unit_price') AS unit_price,
    max(number) FILTER (name = 'copay') AS copay,
    max(number) FILTER (name = 'claim_amount') AS claim_amount
FROM capped
GROUP BY row_no
