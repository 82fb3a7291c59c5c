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
), fences AS (
    SELECT dataset, column_name, quantile_cont(number, 0.25) AS q1, quantile_cont(number, 0.75) AS q3,
        round(q1 - 1.5 * (q3 - q1), 8) AS low, round(q3 + 1.5 * (q3 - q1), 8) AS high
    FROM measures
    GROUP BY dataset, column_name
)
SELECT dataset, column_name, count(*) FILTER (WHERE number NOT BETWEEN low AND high) AS hits,
    round_even((100 * hits / count(*))::DECIMAL(30, 8), 2)::DOUBLE AS pct,
    round_even(low::DECIMAL(30, 8), 2)::DOUBLE AS lower_bound,
    round_even(high::DECIMAL(30, 8), 2)::DOUBLE AS upper_bound
FROM measures JOIN fences USING (dataset, column_name)
GROUP BY dataset, column_name, low, high
