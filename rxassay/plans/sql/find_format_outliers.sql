WITH cells AS (
    SELECT 'patients' AS dataset, * FROM (
        UNPIVOT (SELECT * EXCLUDE (age) FROM patients)
        ON COLUMNS(* EXCLUDE (row_no)) INTO NAME column_name VALUE cell_text)
    UNION ALL
    SELECT 'stock_lots', * FROM (
        UNPIVOT (SELECT * EXCLUDE (item_id, quantity, price) FROM stock_lots)
        ON COLUMNS(* EXCLUDE (row_no)) INTO NAME column_name VALUE cell_text)
    UNION ALL
    SELECT 'prescriptions', * FROM (
        UNPIVOT (SELECT * EXCLUDE (medication_id) FROM prescriptions)
        ON COLUMNS(* EXCLUDE (row_no)) INTO NAME column_name VALUE cell_text)
    UNION ALL
    SELECT 'till_receipts', * FROM (
        UNPIVOT (SELECT * EXCLUDE (product_id, quantity_sold, total_sale) FROM till_receipts)
        ON COLUMNS(* EXCLUDE (row_no)) INTO NAME column_name VALUE cell_text)
    UNION ALL
    SELECT 'encounters', * FROM (
        UNPIVOT (
            SELECT * EXCLUDE (
                pharmacy_code, qty, patient_id, patient_phone, age, unit_price, copay, claim_amount,
                created_at, modified_at)
            FROM encounters)
        ON COLUMNS(* EXCLUDE (row_no)) INTO NAME column_name VALUE cell_text)
), formatted AS (
    SELECT *, regexp_replace(regexp_replace(cell_text, '[\p{L}\p{M}]+', 'A', 'g'), '\p{Nd}', '9', 'g') AS cell_format
    FROM cells
    WHERE NOT regexp_full_match(cell_text, '[\p{Z}\t-\r\x{85}]*')
        AND cell_text NOT IN (
            'NA', 'NaN', 'null', 'NULL', 'None', 'N/A', 'n/a', 'nan', '-nan', '-NaN', '<NA>',
            '#NA', '#N/A', '#N/A N/A', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN')
), counted AS (
    SELECT *,
        count(*) OVER (PARTITION BY dataset, column_name, cell_format) AS format_cells,
        count(*) OVER (PARTITION BY dataset, column_name) AS checked_cells,
        100 * format_cells < checked_cells AS is_rare
    FROM formatted
)
SELECT dataset, column_name, row_no, cell_text, cell_format,
    first(cell_format) OVER (PARTITION BY dataset, column_name ORDER BY format_cells DESC, cell_format) AS usual_format,
    format_cells, checked_cells
FROM counted
QUALIFY is_rare AND 100 * count_if(is_rare) OVER (PARTITION BY dataset, column_name) <= 5 * checked_cells
