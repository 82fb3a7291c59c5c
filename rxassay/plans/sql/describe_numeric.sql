WITH cells AS (
    SELECT 'patients' AS dataset, row_no, ['age'] AS names, [age::VARCHAR] AS texts FROM patients
    UNION ALL
    SELECT 'stock_lots', row_no, ['quantity', 'price'], [quantity::VARCHAR, price::VARCHAR] FROM stock_lots
    UNION ALL
    SELECT 'till_receipts', row_no, ['quantity_sold', 'total_sale'], [quantity_sold::VARCHAR, total_sale::VARCHAR]
    FROM till_receipts
    UNION ALL
    SELECT 'encounters', row_no, ['qty', 'age', 'unit_price', 'copay', 'claim_amount'],
        [qty::VARCHAR, age::VARCHAR, unit_price::VARCHAR, copay::VARCHAR, claim_amount::VARCHAR]
    FROM encounters
), measures AS (
    SELECT *, CASE WHEN isfinite(text::DOUBLE) THEN text::DOUBLE END AS number
    FROM (
        SELECT dataset, row_no, unnest(names) AS column_name, unnest(texts) AS text,
            generate_subscripts(names, 1) AS place
        FROM cells)
    QUALIFY count(DISTINCT CASE WHEN number = 0 THEN '0' WHEN number IS NOT NULL THEN text END)
        OVER (PARTITION BY dataset, place) < count(*) OVER (PARTITION BY dataset, place)
), figures AS (
    SELECT dataset, column_name, avg(number) AS mean, quantile_cont(number, 0.5) AS median, stddev_samp(number) AS std,
        min(number) AS min, max(number) AS max, quantile_cont(number, 0.25) AS q1, quantile_cont(number, 0.75) AS q3
    FROM measures
    GROUP BY ALL
)
SELECT dataset, column_name, round_even(COLUMNS(* EXCLUDE (dataset, column_name))::DECIMAL(30, 8), 2)::DOUBLE
FROM figures
